"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are exact integers although the products run in 32-bit floats. The
components are taken modulo several small primes, so small that a sum of products
stays below 2**24, where such floats are exact. One matrix product per prime then
gives the residues of all scores, and the Chinese remainder theorem gives the
signed scores.

Anchors are dealt into blocks and rows into parts of bounded size. Every block
meets every part once for the positives and once for the negatives, and hands on
the best few of each anchor only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwise.llm.common import settle

ANCHOR_BYTES = 4 << 20
PART_BYTES = 32 << 20
#: Scores that are worked on at once.
SCORES = 1 << 21
#: 32-bit floats hold every integer up to this one.
EXACT = 1 << 24
#: Components that are multiplied in one go.
COMPONENTS = 1024
#: Squared lengths of vectors, and so all scores, stay below this.
LARGEST = 2.0**62


def moduli(components: int, largest: float) -> list[int]:
    """Primes whose product exceeds twice the ``largest`` score, each small
    enough for exact sums over ``components`` products of balanced residues."""
    most, found, product = 2 * math.isqrt(EXACT // min(components, COMPONENTS)), [], 1
    candidate = most - 1 + most % 2
    while product <= 2 * largest + 1:
        if all(candidate % x for x in range(3, math.isqrt(candidate) + 1, 2)):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """The residue of least magnitude; exact for integers below 2**52."""
    return x - prime * np.rint(x / prime)


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Integer vectors modulo every prime, as 32-bit floats."""
    return [(((vectors % p) + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def signed_scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of a with all rows of b, from their residues.

    The digits of a score to the mixed base 1, p1, p1*p2, ... follow one by one;
    balanced digits give the sign."""
    digits: list[np.ndarray] = []
    for k, prime in enumerate(primes):
        runs = range(0, a[k].shape[1], COMPONENTS)
        digit = balanced(sum((a[k][:, i : i + COMPONENTS] @ b[k][:, i : i + COMPONENTS].T).astype(np.float64) for i in runs), prime)
        for earlier, other in zip(digits, primes, strict=False):
            digit = balanced((digit - earlier) * pow(other, -1, prime), prime)
        digits.append(digit)
    total = np.zeros(digits[0].shape, np.int64)
    for digit, prime in zip(reversed(digits), reversed(primes), strict=True):
        total = total * prime + digit.astype(np.int64)
    return total


def first_best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest allowed scores of every row; of equal
    scores those further left."""
    lowest = np.iinfo(np.int64).min
    kept = np.where(allowed, scores, lowest)
    if kept.shape[1] > k:
        limit = np.partition(kept, -k, axis=1)[:, [-k]]
        above, equal = kept > limit, kept == limit
        allowed = allowed & (above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))))
    return np.nonzero(allowed)


def _vectors(table: pa.Table, width: int) -> np.ndarray:
    """Integer components of all rows; shorter vectors end in zeros."""
    return np.frombuffer(b"".join(x.ljust(8 * width, b"\0") for x in table.column("vector").to_pylist()), np.int64).reshape(-1, width)


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    anchor_bytes: int = ANCHOR_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become ``floor(scale * x)`` and a score is an inner product.
    Every row where ``anchor`` holds is an anchor. Its positives are its first
    ``positives`` other rows of its label; for each, the first ``negatives``
    rows of other labels follow whose score lies within ``window`` percent of the
    positive's. Higher scores come first, then smaller ids.

    Rows with a null id, label or vector, or a null or non-finite component, take
    no part. Repeated rows are rows of their own, as anchors too. Shorter vectors
    count as filled up with zeros. Scores must fit 62 bits: larger components
    raise an error. An empty table gives an empty result."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), anchor.alias("anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null")
    kind = {x: rows.schema[x].dataType.simpleString() for x in ("id", "label")}

    def whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            lists = batch.column("vector")
            raw = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(np.r_[0, pc.list_value_length(lists).to_numpy(zero_copy_only=False)])
            bad = np.r_[0, np.cumsum(~np.isfinite(raw))][ends]
            own = [np.floor(raw[a:b] * scale) if ok else raw[:0] for a, b, ok in zip(ends, ends[1:], bad[1:] == bad[:-1], strict=False)]
            norms = [float(x @ x) for x in own]
            packed = pa.array([(x if norm < LARGEST else x[:0]).astype(np.int64).tobytes() for x, norm in zip(own, norms, strict=True)], pa.binary())
            out = [batch.column("id"), batch.column("label"), batch.column("anchor"), pa.array(range(row, row + len(lists)), pa.int64()), pa.array(norms, pa.float64()), packed]
            yield pa.RecordBatch.from_arrays(out, names=["id", "label", "anchor", "row", "norm", "vector"]).filter(pa.array(bad[1:] == bad[:-1]))
            row += len(lists)

    whole = settle(rows.mapInArrow(whole_numbers, f"id {kind['id']}, label {kind['label']}, anchor boolean, row long, norm double, vector binary"), "negatives")
    size = whole.agg(
        F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max("norm").alias("norm"), F.max(F.octet_length("vector")).alias("bytes")
    ).first()
    if (size["norm"] or 0) >= LARGEST:
        raise ValueError("scores do not fit 62 bits")
    width = max(1, (size["bytes"] or 0) // 8)
    primes = moduli(width, size["norm"] or 0)
    blocks, parts = (max(1, -(-n * width * 8 // most)) for n, most in ((size["anchors"], anchor_bytes), (size["rows"], part_bytes)))

    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every_row = whole.select(dealt(parts).alias("part"), numbers(blocks).alias("block"), "id", "label", "row", "vector")

    def meet(anchors: DataFrame, search, schema: str) -> DataFrame:
        left = anchors.withColumns({"block": dealt(blocks), "part": numbers(parts)})
        return left.groupBy("block", "part").cogroup(every_row.groupBy("block", "part")).applyInArrow(search, schema)

    def prepared(asked: pa.Table, part: pa.Table):
        """Chunks of anchors with their scores against a part sorted by id."""
        b = residues(_vectors(part, width), primes)
        step = max(1, SCORES // max(1, len(part)))
        for start in range(0, len(asked) if len(part) else 0, step):
            chunk = asked.slice(start, step)
            yield chunk, residues(_vectors(chunk, width), primes), b

    def best_positives(asked: pa.Table, part: pa.Table) -> pa.Table:
        part, out = part.sort_by("id"), []
        for label in pc.unique(asked.column("label")):
            same = part.filter(pc.equal(part.column("label"), label))
            for chunk, a, b in prepared(asked.filter(pc.equal(asked.column("label"), label)), same):
                scores = signed_scores(a, b, primes)
                other = chunk.column("row").to_numpy()[:, None] != same.column("row").to_numpy()
                at, of = first_best(scores, other, positives)
                out.append(pa.table({"anchor": chunk.column("row").take(pa.array(at)), "id": same.column("id").take(pa.array(of)), "score": scores[at, of]}))
        return pa.concat_tables(out) if out else empty(("anchor", pa.int64()), ("id", part.schema.field("id").type), ("score", pa.int64()))

    def best_negatives(asked: pa.Table, part: pa.Table) -> pa.Table:
        part, out = part.sort_by("id"), []
        codes = pc.index_in(part.column("label"), pc.unique(part.column("label"))).to_numpy()
        for chunk, a, b in prepared(asked, part):
            scores = signed_scores(a, b, primes)
            own = pc.fill_null(pc.index_in(chunk.column("label"), pc.unique(part.column("label"))), -1).to_numpy()
            other = own[:, None] != codes
            limits = chunk.column("positives").to_pylist()
            for place in range(max(map(len, limits))):
                scored = [x[place] if place < len(x) else None for x in limits]
                # a window without whole numbers in it, for anchors with fewer positives
                low = np.array([1 if s is None else -(-window[0] * s // 100) for s in scored], np.int64)[:, None]
                high = np.array([0 if s is None else window[1] * s // 100 for s in scored], np.int64)[:, None]
                at, of = first_best(scores, other & (scores >= low) & (scores <= high), negatives)
                out.append(pa.table({
                    "anchor": chunk.column("row").take(pa.array(at)), "place": np.full(len(at), place + 1, np.int32),
                    "id": part.column("id").take(pa.array(of)), "score": scores[at, of],
                }))
        return pa.concat_tables(out) if out else empty(("anchor", pa.int64()), ("place", pa.int32()), ("id", part.schema.field("id").type), ("score", pa.int64()))

    def empty(*fields: tuple) -> pa.Table:
        return pa.schema(fields).empty_table()

    def ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = whole.where("anchor").select("id", "label", "row", "vector")
    chosen = settle(ranked(meet(anchors, best_positives, f"anchor long, id {kind['id']}, score long"), ["anchor"], positives), "negatives")
    scores = chosen.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("positives"))
    asked = settle(anchors.drop("id").join(scores, F.col("row") == F.col("anchor")).drop("anchor"), "negatives")
    near = ranked(meet(asked, best_negatives, f"anchor long, place int, id {kind['id']}, score long"), ["anchor", "place"], negatives)
    pairs = chosen.select(F.col("anchor").alias("of"), F.col("rank").alias("at"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = anchors.select(F.col("row").alias("key"), F.col("id").alias("anchor_id"))
    return near.join(pairs, (F.col("anchor") == F.col("of")) & (F.col("place") == F.col("at"))).join(named, F.col("anchor") == F.col("key")).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
