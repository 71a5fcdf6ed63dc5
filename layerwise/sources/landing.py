"""Landing-area writers and readers.

Landed datasets live under ``<root>/landing_area/<dataset>/year=Y/month=M/day=D``
(unpadded integers). Runs on the same day accumulate: landing only appends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING_PARTITIONS = ("year", "month", "day")


def landing_dir(root: str, dataset: str) -> str:
    if not dataset:
        raise ValueError("a landing dataset name is required")
    return f"{root.rstrip('/')}/landing_area/{dataset}"


def with_landing_date(df: DataFrame, ts: Column | str) -> DataFrame:
    """Add the integer landing partition (year, month, day) of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return df.withColumns(
        {"year": F.year(t).cast("int"), "month": F.month(t).cast("int"), "day": F.dayofmonth(t).cast("int")}
    )


def write_landing(df: DataFrame, root: str, dataset: str, fmt: str = "parquet") -> str:
    """Append a frame that carries year, month, day to its landing dataset."""
    path = landing_dir(root, dataset)
    missing = [c for c in LANDING_PARTITIONS if c not in df.columns]
    if missing:
        raise ValueError(f"landing rows need partition columns {missing}")
    writer = df.write.mode("append").partitionBy(*LANDING_PARTITIONS)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported landing format {fmt!r}")
    return path


def read_landing(spark: SparkSession, path: str, schema: T.StructType, with_filename: bool = True) -> DataFrame:
    """Read a landing tree with a declared schema (partition columns
    included) and tag each row with the file it came from as ``_filename``."""
    df = spark.read.schema(schema).parquet(path)
    if with_filename:
        df = df.withColumn("_filename", F.col("_metadata.file_path"))
    return df


def partition_filter(cols: Sequence[str], values: Sequence) -> Column:
    cond = None
    for c, v in zip(cols, values):
        e = F.col(c) == F.lit(v)
        cond = e if cond is None else cond & e
    return cond
