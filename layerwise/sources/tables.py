"""Reading the landed source tables of a warehouse folder.

A source folder holds one Parquet dataset per source table
(``<root>/<name>.parquet``). Reads declare nothing beyond the path, so Spark
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table of a warehouse folder."""
    return spark.read.parquet(source_path(root, name))
