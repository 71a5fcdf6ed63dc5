"""Where jobs write, and how a table is replaced safely.

Jobs write only below a shared folder named by the session: the Spark
checkpoint directory (``spark.checkpoint.dir``), which a cluster points at
shared storage. Nothing is written to a machine-local temporary folder.

Plain Parquet has no transactions, and overwriting a path while reading
it fails, so a table is a folder of numbered versions: a rewrite goes to the
next version and readers take the highest complete one (marked by Spark's
``_SUCCESS`` file). One writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators import incremental as inc

#: Partition column of tables that ``load_since`` keeps.
DAY = "on_day"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and tables."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared work root."""
    return f"{work_root(spark)}/layerwise/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a (partitioned) Parquet table folder holds any data entry."""
    return any(not n.startswith(("_", ".")) for n in list_dir(spark, path))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of all files below ``path``, recursively, sorted."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        p = str(it.next().getPath().toString())
        name = p.rsplit("/", 1)[-1]
        if name.startswith(("_", ".")):
            continue
        if p.endswith(suffix):
            out.append(p)
    return sorted(out)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file (a marker or a fixture) through Hadoop FS."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _version_names(spark: SparkSession, table_dir: str) -> list[str]:
    names = [n for n in list_dir(spark, table_dir) if n.startswith("v") and n[1:].isdigit()]
    return sorted(names, key=lambda n: int(n[1:]))


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    for name in reversed(_version_names(spark, table_dir)):
        path = f"{table_dir}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_table(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The current version of a table, or None when it was never written."""
    path = current_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a table and return its path.

    ``df`` may read the current version: the new one goes to another folder."""
    spark = df.sparkSession
    names = _version_names(spark, table_dir)
    nxt = int(names[-1][1:]) + 1 if names else 1
    path = f"{table_dir}/v{nxt:06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def upsert_partitions(batch: DataFrame, table_path: str, keys: list[str], partition_by: list[str]) -> None:
    """Delete+insert of a batch into a partitioned Parquet table, rewriting
    only the partitions the batch touches.

    The key must determine the partition (for example it includes the
    source file, which lies in one partition). The merged rows of the
    touched partitions are checkpointed to the shared checkpoint folder
    before those partitions are overwritten in place, so the write never
    reads the files it replaces; a first load has nothing to merge and is
    written directly. Replaying a batch changes nothing."""
    spark = batch.sparkSession
    if table_exists(spark, table_path):
        touched = batch.select(*partition_by).distinct()
        existing = spark.read.schema(batch.schema).parquet(table_path).join(touched, partition_by, "left_semi")
        merged = inc.upsert_delete_insert(existing, batch, keys).select(*batch.columns).checkpoint(eager=True)
    else:
        merged = batch
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table_path)
    )


def load_since(
    source: DataFrame, table_path: str, time_col: str, keys: list[str], build: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """One incremental run of a table whose key determines its ``time_col``.

    Takes the source rows at or after the table's largest time (all for an
    absent table), builds the table's rows from them, deletes those with the
    same key and inserts the batch. The table is partitioned by day, so a run
    rewrites only the days it brings. Returns the whole table."""
    spark = source.sparkSession
    target = spark.read.parquet(table_path) if table_exists(spark, table_path) else None
    batch = build(inc.filter_since_max(source, target, time_col))
    columns = batch.columns
    batch = batch.withColumn(DAY, F.to_date(time_col))
    if target is not None:
        batch = batch.checkpoint(eager=True)  # read for its days, its keys and its rows
    # one or a few files per day, however many tasks built the rows
    upsert_partitions(batch.hint("rebalance", DAY), table_path, keys, [DAY])
    return spark.read.schema(batch.schema).parquet(table_path).select(*columns)
