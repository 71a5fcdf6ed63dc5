"""Token counts of flat token files.

A flat file holds nothing but token ids of a fixed width; an id of its own
ends each document. There is no index, so documents are found by scanning.
Tasks search blocks of bytes for the separator with vectorised comparisons.
Where a document runs over block borders, a prefix scan over one summary row
per block supplies what the block can't know: how many documents ended before
it, and where the last of them did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.llm.common import byte_ranges, file_system

BLOCK_BYTES = 64 << 20


def document_lengths(spark: SparkSession, folder: str, separator: int, id_type: str = "<u2", pattern: str = "*.bin", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of all matching files: (path, ordinal, start,
    n_tokens). Ordinals count from 0 within a file, ``start`` is the
    document's first token, and the separator isn't counted.

    Two separators in a row enclose an empty document. Tokens after the last
    separator are a document too; a file that ends with a separator has none
    there, and an empty file has none at all. A file whose size isn't a
    multiple of the id's width is refused."""
    width = np.dtype(id_type).itemsize
    block_bytes -= block_bytes % width

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                if part["size"] % width:
                    raise ValueError(f"{part['path']} ends inside a token id")
                fs, path = file_system(part["path"])
                found, at = [], part["start"]
                with fs.open_input_file(path) as file:
                    file.seek(at)
                    while at < part["stop"]:
                        data = file.read(min(8 << 20, part["stop"] - at))
                        found.append(np.flatnonzero(np.frombuffer(data, id_type) == separator) + at // width)
                        at += len(data)
                ends = np.concatenate(found)
                if part["stop"] == part["size"] and (not len(ends) or ends[-1] + 1 < part["size"] // width):
                    ends = np.r_[ends, part["size"] // width]  # the end of the file ends the last document
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["path"]]), pa.array([part["start"]]), pa.array([ends.astype(np.int64)], pa.list_(pa.int64()))], names=["path", "block", "ends"]
                )

    blocks = byte_ranges(spark, folder, pattern, block_bytes).mapInArrow(scan, "path string, block long, ends array<long>")
    # what comes before a block: a running count and a running maximum over the summaries of its file
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ended"), F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_from")
    )
    found = blocks.join(carried, ["path", "block"]).select(
        "path", "ended", F.posexplode(F.arrays_zip(F.col("ends").alias("end"), F.concat(F.array("open_from"), F.transform("ends", lambda e: e + 1)).alias("start")))
    )
    return found.where(F.col("col.end").isNotNull()).select(
        "path", (F.col("ended") + F.col("pos")).alias("ordinal"), F.col("col.start").alias("start"), (F.col("col.end") - F.col("col.start")).alias("n_tokens")
    )
