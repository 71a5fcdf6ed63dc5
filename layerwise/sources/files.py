"""File sources: strict delimited loads, GeoJSON feature files and CSV.

All readers take a declared schema where the layout is known, so no pass is
spent on inference and malformed input fails instead of being guessed.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerwise.operators.incremental import sync_columns
from layerwise.operators.reshape import concat_frames
from layerwise.sources import storage


def load_delimited_strict(
    spark: SparkSession, src: str, dst: str, schema: T.StructType | str, sep: str = "|"
) -> DataFrame:
    """Append headerless delimited files to a Parquet table.

    The read is FAILFAST: a line with the wrong number of fields or a value
    that does not fit its type fails the job, and since the write commits
    only when every task succeeds, nothing is appended then. Empty fields
    are NULL. Returns the table read back."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = (
        spark.read.schema(schema)
        .option("header", False)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(src)
    )
    rows.write.mode("append").parquet(dst)
    return spark.read.schema(schema).parquet(dst)


def scan_geojson(spark: SparkSession, path: str, properties: T.StructType | str) -> DataFrame:
    """One row per feature of GeoJSON FeatureCollection files: the typed
    properties, the geometry kept as GeoJSON text and the source file."""
    props = T.StructType.fromDDL(properties) if isinstance(properties, str) else properties
    schema = T.StructType(
        [
            T.StructField(
                "features",
                T.ArrayType(
                    T.StructType(
                        [T.StructField("properties", props), T.StructField("geometry", T.StringType())]
                    )
                ),
            )
        ]
    )
    fc = spark.read.schema(schema).option("multiLine", True).json(path).withColumn(
        "_filename", F.col("_metadata.file_path")
    )
    feats = fc.select(F.explode("features").alias("f"), "_filename")
    return feats.select("f.properties.*", F.col("f.geometry").alias("geometry_json"), "_filename")


def scan_csv(spark: SparkSession, root: str, text_columns: Sequence[str] = ()) -> DataFrame:
    """All CSV files below a folder, with one header and inferred types;
    ``text_columns`` stay text, so that codes keep their leading zeros."""
    reader = spark.read.option("header", True).option("recursiveFileLookup", True)
    inferred = reader.option("inferSchema", True).csv(root).schema
    fields = [T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType) for f in inferred.fields]
    return reader.schema(T.StructType(fields)).csv(root)


def scan_csv_layouts(spark: SparkSession, root: str) -> DataFrame:
    """All CSV files below a folder, aligned by column name where their
    headers differ. Every column is text, NULL where a file lacks it.

    A first pass finds each file's header, and files of one header are then
    read together, so large files are split over tasks and the number of plans
    follows from the number of layouts. Of columns that share a name within a
    file, the first counts."""
    lines = spark.read.option("recursiveFileLookup", True).text(root).where("_metadata.file_block_start = 0")
    placed = lines.select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("place"))
    first = placed.groupBy("path").agg(F.min_by("value", "place").alias("header"))
    layouts = first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header").collect()
    parts = []
    for header, paths in layouts:
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        places = {name: f"c{i}" for i, name in reversed(list(enumerate(names)))}
        rows = (
            spark.read.schema(", ".join(f"c{i} string" for i in range(len(names))))
            .option("header", True)
            .option("recursiveFileLookup", True)
            .csv([re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(p)) for p in paths])  # names are no patterns
        )
        parts.append(rows.select(*[F.col(places[name]).alias(name) for name in dict.fromkeys(names)]))
    return concat_frames(*parts)


def sync_table_to_batch(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Make a versioned table follow a batch's columns (new ones NULL on old
    rows, removed ones dropped, types cast to the batch's), append the batch
    and write the result as the table's next version; returns it."""
    current = storage.read_table(spark, table_dir)
    merged = batch if current is None else sync_columns(current, batch.schema).unionByName(batch)
    storage.write_table(merged, table_dir)
    return storage.read_table(spark, table_dir, schema=batch.schema)
