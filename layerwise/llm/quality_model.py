"""Text quality by logistic regression over hashed word n-grams.

Features are words and word pairs, hashed into a fixed table of weights.
Marks count as words of their own, and a word that repeats the one before it
adds a feature that says so. A document's features weigh their count divided
by the square root of their number. Weights are learned with
follow-the-regularised-leader updates on a bounded sample; a score is the
logistic function of one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerwise.llm.common import run_hashes, text_bytes, word_hashes
from layerwise.sources.tables import read_source

TABLE_BITS = 18
#: Rows of the training sample at most; all labelled rows up to that number.
SAMPLE_ROWS = 12_000
EPOCHS = 3
#: Rates and penalties of the updates.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.3, 1.0
GOOD_FROM = 0.3

_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]")


def features(text: bytes) -> np.ndarray:
    """Table positions of a text's features, repeats included."""
    words = word_hashes(_TOKEN.findall(text.lower()))
    pairs = run_hashes(words, 2) if len(words) > 1 else words[:0]
    again = np.full(np.count_nonzero(words[1:] == words[:-1]), 1, np.uint64) << np.uint64(63)
    return (np.concatenate([words, pairs, again]) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def train(rows: Iterator[tuple[np.ndarray, float]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights learned from (features, label) rows in their order; the last
    weight is the constant term."""
    size = (1 << TABLE_BITS) + 1
    z, n = np.zeros(size, np.float32), np.zeros(size, np.float32)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zs = z[at]
        return np.where(np.abs(zs) <= L1, 0, -(zs - np.sign(zs) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    seen = []
    for found, label in rows:
        at, count = np.unique(found, return_counts=True)
        x = count / np.sqrt(max(1, len(found)))
        seen.append((np.r_[at, size - 1].astype(np.int32), np.r_[x, 1].astype(np.float32), label))
    for _ in range(epochs):
        for at, x, label in seen:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    return weights(slice(None)).astype(np.float32)


def score(weights: np.ndarray, text: bytes) -> float:
    """Chance of label 1, from 0 to 1; a text without words gets that of the constant term."""
    found = features(text)
    total = weights[-1] + weights[found].sum(dtype=np.float64) / np.sqrt(max(1, len(found)))
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def held_out(id_col: str) -> Column:
    """A fifth of all ids, by their checksum, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights from the documents that ``labels`` marks with 0 or 1, or from
    ``sample_rows`` of them.

    The sample is drawn from the labels, by a hash of the id, before any text
    is read; one task then learns from its texts, whose number is bounded.
    Null labels are left out. Without rows every score is one half."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (features(text), float(label))
            for batch in batches
            for text, label in zip(text_bytes(batch, "text"), batch.column("label").to_pylist(), strict=True)
        )
        yield pa.RecordBatch.from_arrays([pa.array([train(rows).tobytes()], pa.binary())], names=["weights"])

    known = labels.where(F.col(label_col).isNotNull()).select(
        F.xxhash64(F.col(id_col).cast("string")).alias("place"), F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    drawn = known.orderBy("place", "id", "label").limit(sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "id")  # sample_rows small rows
    learned = texts.repartition(1).sortWithinPartitions("place", "text").select("text", "label").mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learned["weights"], np.float32) if learned else np.zeros((1 << TABLE_BITS) + 1, np.float32)


def with_scores(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns, with the score of each row's text as a new last column."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # one table of 2**18 floats, whatever the input
    at = docs.columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(shared.value, x) for x in text_bytes(batch.select([at]), text_col)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def scores(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # one table of 2**18 floats, whatever the input

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score(shared.value, x) for x in text_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def fit_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights for ``labels.quality``, without the held-out documents."""
    return fit(docs, labels.where(~held_out("doc_id")), "quality")


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a
    score of 0.3). Only the text enters a score."""
    docs = read_source(spark, root, "documents")
    weights = fit_quality(docs, read_source(spark, root, "labels"))
    return scores(docs, weights).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
