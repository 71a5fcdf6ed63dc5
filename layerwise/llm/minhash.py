"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The hash's high bits choose one of 256
bins, and each bin keeps its smallest hash. An empty bin borrows from the
first filled bin on a pseudo-random route that depends on the bin alone
(optimal densification), so two documents borrow alike. Of each bin only the
low 8 bits are stored. Unequal bins agree in them once in 256 times, which
the likeness corrects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.llm.common import run_hashes, text_bytes, word_hashes

SHINGLE_WORDS = 5
BINS = 256
#: Chance that two unequal bins agree in the stored 8 bits.
CHANCE = 1 / 256

_ROUTE_STEP = 64


def _routes(first: int) -> np.ndarray:
    """Bins that each bin asks in its attempts first, first + 1, ... (attempts x bins)."""
    attempt = np.arange(first, first + _ROUTE_STEP, dtype=np.uint64)[:, None]
    x = (attempt * np.uint64(BINS) + np.arange(BINS, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(56)).astype(np.int64)


_FIRST_ROUTES = _routes(0)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """One byte per bin. Texts of equal words have equal fingerprints; a text
    shorter than a shingle is one shingle; without words, no bytes at all."""
    hashes = run_hashes(word_hashes(text.split()), shingle_words)
    if not len(hashes):
        return b""
    hashes = np.sort(hashes)
    bins = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.r_[True, bins[1:] != bins[:-1]]
    filled = np.zeros(BINS, bool)
    values = np.zeros(BINS, np.uint8)
    filled[bins[first]] = True
    values[bins[first]] = hashes[first].astype(np.uint8)
    if first.sum() == 1:
        return bytes([int(values[filled][0])]) * BINS
    attempts = 0
    empty = np.flatnonzero(~filled)
    while len(empty):
        routes = (_routes(attempts) if attempts else _FIRST_ROUTES)[:, empty]
        hit = filled[routes]
        done = hit.any(axis=0)
        values[empty[done]] = values[routes[hit.argmax(axis=0), np.arange(len(empty))][done]]
        empty, attempts = empty[~done], attempts + _ROUTE_STEP
    return values.tobytes()


def with_fingerprints(df: DataFrame, columns: dict[str, str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace text columns by their fingerprints (binary): ``columns`` maps a
    text column to the new column's name. Other columns pass through; null and
    empty texts get an empty fingerprint."""
    kept = [f for f in df.schema.fields if f.name not in columns]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{x}` binary" for x in columns.values())])

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([fingerprint(x, shingle_words) for x in text_bytes(batch, c)], pa.binary()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *made], names=[*(f.name for f in kept), *columns.values()])

    return df.mapInArrow(prints, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1.
    Two texts without words are alike; one such text and another are not;
    null with anything gives null."""

    @F.pandas_udf("double")
    def share(x: pd.Series, y: pd.Series) -> pd.Series:
        def one(p: bytes | None, q: bytes | None) -> float | None:
            if p is None or q is None:
                return None
            if not p or not q:
                return float(p == q)
            same = np.mean(np.frombuffer(p, np.uint8) == np.frombuffer(q, np.uint8))
            return float(max(0.0, (same - CHANCE) / (1 - CHANCE)))

        return pd.Series([one(p, q) for p, q in zip(x, y, strict=True)], dtype="object").astype("float64")

    return share(a, b)
