"""What the corpus operators share: words, hashes of word runs, work tables
and files that tasks read or write."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from layerwise.sources import storage

#: Words are separated by runs of ASCII white space, as bytes.split() does.
SPACE = r"[\x20\x09-\x0D]"
SPACE_RUN = SPACE + "+"
WORD = r"[^\x20\x09-\x0D]+"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table in the session's shared work folder and
    read it back: later steps neither repeat its work nor depend on executors
    that computed it."""
    path = f"{storage.new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(batch: pa.RecordBatch | pa.Table, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mixed(columns: list[np.ndarray]) -> np.ndarray:
    """One hash per row of equally long hash columns; their order matters."""
    out = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        out = (out ^ column) * _ODD
        out ^= out >> _HALF
    return out


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, given the words'
    hashes. Fewer words make one run; no words make none."""
    width = min(width, len(words))
    return mixed([words[j : len(words) - width + 1 + j] for j in range(width)]) if width else words


def file_system(uri: str):
    """Arrow's file system and path for a URI as Spark writes it."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if "://" in uri else f"file://{uri}")


class TaskFile:
    """A file that one task writes into a shared folder.

    Bytes go to a hidden name that no reader lists and no other attempt uses;
    ``commit`` gives the file its final name, so a repeated attempt replaces
    the file of the same rows and a lost one leaves nothing visible."""

    def __init__(self, folder: str, name: str):
        self.fs, path = file_system(folder)
        self.fs.create_dir(path, recursive=True)
        self.final, self.hidden = f"{path}/{name}", f"{path}/_{name}-{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.hidden, compression=None)

    def write(self, data: bytes) -> None:
        self.out.write(data)

    def commit(self) -> str:
        self.out.close()
        self.fs.move(self.hidden, self.final)
        return self.final


def byte_ranges(spark, folder: str, pattern: str, range_bytes: int) -> DataFrame:
    """One row (path, size, start, stop) per byte range of the matching files,
    dealt so that each range is a task of its own. Only names and sizes are
    read here."""
    from pyspark.sql import functions as F

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(folder)
        .where("length > 0").select("path", F.col("length").alias("size"))
    )
    ranges = files.select("path", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))).alias("start"))
    n = ranges.count()
    return ranges.withColumn("stop", F.least(F.col("start") + range_bytes, "size")).repartition(max(1, n))
