"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: bit i is set when more than half of the document's
word-shingle hashes have it set. Documents are linked when their fingerprints
differ in few bits.

Links are found through an inverted index over byte positions. A pair that
differs in at most d bits differs in at most d of the 8 bytes, so at least
8 - d positions hold equal bytes. Tallying single bytes would pair nearly
every document with every other; instead a posting stands for 8 - d positions
and their bytes together, and each fingerprint enters one posting for every
choice of positions. Two fingerprints meet in a posting exactly if their tally
of equal bytes reaches the guaranteed minimum; their distance is then
verified. With d = 3 a posting fixes 40 bits, so chance meetings stay rare up
to billions of documents and a posting holds at most 2**24 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import settle, text_bytes
from layerwise.llm.components import connected_components
from layerwise.sources.tables import read_source

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: A-Z in lower case, words joined by one space. Fewer
    words than a shingle make one shingle; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) per row; the fingerprint is a signed long with the same 64 bits."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle_words) for x in text_bytes(batch, "text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(prints, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all distinct fingerprints within ``max_bits`` of one
    another, one for each fingerprint at most: those already reached leave
    the comparison, so a dense group of copies costs little more than its size."""
    left = prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield at, found


def _links_in_postings(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of each posting, from rows sorted by posting."""
    kept_keys, kept = np.empty(0, np.int64), np.empty(0, np.uint64)

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(keys)])
        a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            for at, found in _spanning_links(prints[start : start + size], max_bits):
                a.append(np.full(len(found), at, np.uint64))
                b.append(found)
        pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    for batch in batches:
        keys = np.r_[kept_keys, batch.column("posting").to_numpy()]
        prints = np.r_[kept, batch.column("fingerprint").to_numpy().view(np.uint64)]
        whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last posting may go on in the next batch
        yield links(keys[:whole], prints[:whole])
        kept_keys, kept = keys[whole:], prints[whole:]
    yield links(kept_keys, kept)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints within ``max_bits``, enough of
    them to connect every group; ``prints`` has a column fingerprint without
    repeats."""
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be from 0 to 7: beyond that no byte is sure to be shared")

    def posting(free: tuple[int, ...], number: int):
        mask = sum(0xFF << 8 * i for i in range(8) if i not in free)
        tag = number << 8 * free[0] if free else 0  # sets the choices of positions apart
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        return F.col("fingerprint").bitwiseAND(F.lit(signed(mask)).cast("long")).bitwiseOR(F.lit(signed(tag)).cast("long"))

    postings = [posting(free, i) for i, free in enumerate(combinations(range(8), max_bits))]
    index = prints.select(F.explode(F.array(*postings)).alias("posting"), "fingerprint")
    return (
        index.repartition("posting").sortWithinPartitions("posting")
        .mapInArrow(lambda batches: _links_in_postings(batches, max_bits), "a long, b long").distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per input row: (id, fingerprint as 16 hex digits, component_id),
    the component being the smallest id reachable over links.

    Rows of equal fingerprints are one node of the graph, however many they
    are. Null and empty texts have fingerprint zero and are linked like any
    other; repeated rows stay repeated; an empty table gives an empty result."""
    prints = settle(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(nodes.select("fingerprint"), max_bits), "a", "b")
    named = nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint, component_id."""
    return near_duplicates(read_source(spark, root, "documents"))
