"""Promote newly landed trip files into the raw table as a file stream.

The landing tree is read as a Structured Streaming file source with a
declared schema; the checkpoint records which files were processed, so a
restart picks up only files landed since. Each micro-batch is applied with
delete+insert on (vendor_id, pickup_datetime, _filename), rewriting only the
partitions it touches, so a replayed batch changes nothing. The trigger
processes what is available and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.plans import taxi
from layerwise.sources import storage


def promote_new_files(spark: SparkSession, landing_path: str, raw_path: str, checkpoint: str, max_files: int | None = None) -> None:
    """Run the stream until all available files are processed, then stop."""
    reader = spark.readStream.schema(taxi.LANDING_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(landing_path).withColumn("_filename", F.col("_metadata.file_path"))

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = taxi.raw_trips(batch).select(*taxi.RAW_COLUMNS)
        storage.upsert_partitions(rows, raw_path, taxi.RAW_KEYS, ["year", "month", "day"])

    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_promote_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the trips, then promote the landed files into an empty raw
    table with the restartable file stream; returns the raw table."""
    run = storage.new_run_dir(spark, "landed_files_stream_promote")
    landing = taxi.land_trips(spark.read.parquet(f"{root.rstrip('/')}/taxi_trips.parquet"), run)
    raw = f"{run}/raw_trips"
    promote_new_files(spark, landing, raw, f"{run}/_stream_checkpoint")
    return taxi.read_raw_trips(spark, raw)
