"""Passages that repeat across documents.

A window is a run of 50 consecutive words. Each word of a document that lies
in a window whose words also start in a document of a smaller id is removed.

1. Every window is represented by one short phrase of it, the one with the
   smallest hash. Equal windows choose equal phrases, so only phrases that
   occur in two different texts can lead to repeated windows. They are compared
   as text.
2. Documents are dealt into shards of a bounded size. Each shard compiles an
   Aho-Corasick automaton of the recurring phrases that its documents hold
   and streams all its documents through it. Only its hits name places, and only
   windows around them are looked at. The work grows with the input, since no
   shard searches for the phrases of another.
3. The neighbouring windows of one phrase make up a span. Equal spans of
   different documents are settled as a whole: all but the first repeat.
   Single windows are compared, by a hash of their words, only for the first
   document of each span, and only where a phrase has spans that differ, as at
   the ends of a shared passage. A span or window that a document holds many
   times is one row with a list of places.

Documents with the very same words as one of a smaller id are settled before
step 2: everything in them repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import mixed, run_hashes, settle, text_bytes, word_hashes
from layerwise.sources.tables import read_source

WINDOW_WORDS = 50
PHRASE_WORDS = 6
SHARD_BYTES = 8 << 20

SPAN = pa.struct({"phrase": pa.int64(), "span": pa.int64(), "n": pa.int64(), "starts": pa.list_(pa.int64())})


def _running(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest value of every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = best(values[:-step], values[step:]), done + step
    return values


def chosen_phrases(phrases: np.ndarray, width: int) -> np.ndarray:
    """Mask of the phrases that represent a window: those with the least hash
    among the ``width`` phrases of some window."""
    if len(phrases) < width:
        return np.zeros(len(phrases), bool)
    least = _running(np.minimum, phrases, width)
    return _running(np.maximum, np.pad(least, width - 1), width) == phrases


def _covered(starts: np.ndarray, stops: np.ndarray, n: int) -> np.ndarray:
    """Mask over n places that lie in one of the given ranges."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, stops, -1)
    return np.cumsum(edge[:-1]) > 0


def _occurrences(automaton: ahocorasick.Automaton, words: list[bytes], phrase: int) -> np.ndarray:
    """Word places at which a recurring phrase starts."""
    # one character per byte, so that places in the string are places in the text
    hits = [at for at, _ in automaton.iter((b" %b " % b" ".join(words)).decode("latin-1"))]
    if not hits:
        return np.empty(0, np.int64)
    ends = np.cumsum([len(w) + 1 for w in words])
    return np.searchsorted(ends, hits) + 1 - phrase  # a hit ends with the blank after the phrase's last word


def _places(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """For every distinct hash of a document: the number of its first row, and
    the list of its starts. What a document repeats within itself, such as a
    line copied a thousand times, thus makes one row."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    return order[first], pa.ListArray.from_arrays(np.r_[first, len(hashes)].astype(np.int32), starts[order])


def _spans(words: list[bytes], hits: np.ndarray, window: int, phrase: int) -> pa.StructArray:
    """Distinct runs of windows that one recurring phrase represents: hash of
    the phrase, hash of the whole span, windows in it, places it starts at."""
    near = _covered(np.maximum(hits - window + phrase, 0), np.minimum(hits + window, len(words)), len(words))
    edges = np.flatnonzero(np.diff(np.r_[False, near, False]))
    found = np.zeros(len(words), bool)
    found[hits] = True
    parts = [np.empty((4, 0), np.int64)]
    for start, stop in edges.reshape(-1, 2).tolist():
        if stop - start < window:
            continue
        hashes = word_hashes(words[start:stop])
        phrases, windows = run_hashes(hashes, phrase), run_hashes(hashes, window)
        chosen = np.arange(len(windows)) + np.lib.stride_tricks.sliding_window_view(phrases, window - phrase + 1).argmin(axis=1)
        starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        n = np.diff(np.r_[starts, len(chosen)])
        # the first and the last window overlap, so together they tell every word
        spans = mixed([windows[starts], windows[starts + n - 1], n.astype(np.uint64)])
        recurs = found[start + chosen[starts]]
        parts.append(np.stack([phrases[chosen[starts]].view(np.int64), spans.view(np.int64), n, starts + start])[:, recurs])
    *columns, starts = np.concatenate(parts, axis=1)
    rows, places = _places(columns[1], starts)
    return pa.StructArray.from_arrays([*(pa.array(x[rows]) for x in columns), places], fields=list(SPAN))


def _starts(runs: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of all runs of a document."""
    return np.concatenate([x["starts"] for x in runs]), np.repeat([x["n"] for x in runs], [len(x["starts"]) for x in runs])


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """One row per input row: (id, n_words, n_removed, kept_text, kept_sha256).

    ``kept_text`` holds the kept words joined by one space, or null where
    nothing is removed; the digest is of the kept words in either case. Null
    and empty texts have no words. Of rows with one id, none removes words of
    another; a null id neither loses words nor makes others lose them."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def representatives(words: list[bytes]) -> list[bytes]:
        if len(words) < window:
            return []
        places = np.flatnonzero(chosen_phrases(run_hashes(word_hashes(words), phrase), window - phrase + 1))
        return list({b" ".join(words[at : at + phrase]) for at in places.tolist()})

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [x.split() for x in text_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(map(len, split), pa.int64()),
                    pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in split]),
                    pa.array([representatives(w) for w in split], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
                ],
                names=["id", "n_words", "sha", "phrases"],
            )

    seen = settle(rows.mapInArrow(summary, f"id {id_type}, n_words long, sha string, phrases array<string>"), "repeats")
    shards = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")

    # texts with the words of a document of a smaller id, whole
    owners = seen.where(F.col("n_words") >= window).groupBy("sha").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last")
    copies = settle(
        seen.where(F.col("n_words") >= window).select("id", "sha").join(owners.select("sha", "owner"), "sha").where("id > owner").select("id", "sha").distinct(), "repeats"
    )

    recurring = (
        seen.select(F.explode("phrases").alias("phrase"), F.xxhash64("sha").alias("of"), shard)
        .groupBy("phrase").agg(F.min("of").alias("a"), F.max("of").alias("b"), F.collect_set("shard").alias("shards"))  # a number per shard at most
        .where("a != b").select("phrase", F.explode("shards").alias("shard"))
    )
    # a copied document joins its shard's list, so that its text is passed over
    wanted = recurring.select("shard", "phrase", F.lit(None).cast(id_type).alias("copy"), F.lit(None).cast("string").alias("sha")).union(
        copies.select(shard, F.lit(None), "id", "sha")
    )

    def locate(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        copied = dict.fromkeys(zip(wanted.column("copy").to_pylist(), wanted.column("sha").to_pylist(), strict=True))
        copied_ids = {i for i, _ in copied}  # null among them, which no text is searched for
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for text in text_bytes(wanted.filter(wanted.column("phrase").is_valid()), "phrase"):
            automaton.add_word((b" %b " % text).decode("latin-1"))
        automaton.make_automaton()
        ids, kept, spans = [], [], [pa.array([], SPAN)]
        documents = dict.fromkeys(zip(texts.column("id").to_pylist(), text_bytes(texts, "text"), strict=True))  # a repeated row counts once
        for i, text in documents if len(automaton) else ():
            if i is None or len(words := text.split()) < window:
                continue
            if i in copied_ids and (i, hashlib.sha256(b" ".join(words)).hexdigest()) in copied:
                continue
            hits = _occurrences(automaton, words, phrase)
            if len(hits) and len(own := _spans(words, hits, window, phrase)):
                ids.append(i)
                kept.append(b" ".join(words))
                spans.append(own)
        runs = pa.ListArray.from_arrays(np.cumsum([len(x) for x in spans]).astype(np.int32), pa.concat_arrays(spans))
        return pa.table(
            [pa.array(ids, texts.schema.field("id").type), pa.array(kept, pa.binary()).cast(pa.string()), runs], names=["id", "text", "spans"]
        )

    located = settle(
        rows.select(shard, "id", "text").groupBy("shard").cogroup(wanted.groupBy("shard"))
        .applyInArrow(locate, f"id {id_type}, text string, spans array<struct<phrase:long,span:long,n:long,starts:array<long>>>"),
        "repeats",
    )
    spans = located.select("id", F.inline("spans"))
    # sums are written before they are joined: a join of two plain shuffles can split a passage that very many documents share
    marked = spans.join(settle(spans.groupBy("span").agg(F.min("id").alias("owner")), "repeats"), "span")
    varied = settle(spans.groupBy("phrase").agg(F.min("span").alias("a"), F.max("span").alias("b")).where("a != b"), "repeats")
    runs = F.collect_list(F.struct("starts", "n")).alias("runs")  # of one document
    texts = located.select("id", "text")
    open_spans = marked.where("id = owner").join(varied, "phrase", "left_semi").groupBy("id").agg(runs)

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, own in zip(batch.column("id"), text_bytes(batch, "text"), batch.column("runs").to_pylist(), strict=True):
                windows = run_hashes(word_hashes(text.split()), window).view(np.int64)
                starts, n = _starts(own)
                starts = np.flatnonzero(_covered(starts, starts + n, len(windows)))
                rows, places = _places(windows[starts], starts)
                yield pa.RecordBatch.from_arrays([pa.repeat(i, len(rows)), pa.array(windows[starts[rows]]), places], names=["id", "window", "starts"])

    windows = settle(texts.join(open_spans, "id").mapInArrow(single_windows, f"id {id_type}, window long, starts array<long>"), "repeats")
    owned = settle(windows.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last"), "repeats")
    single = windows.join(owned, "window").where("id > owner").select("id", F.lit(1).cast("long").alias("n"), "starts")
    removed = marked.where("id > owner").select("id", "n", "starts").union(single).groupBy("id").agg(runs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, own in zip(text_bytes(batch, "text"), batch.column("runs").to_pylist(), strict=True):
                words = text.split()
                starts, n = _starts(own)
                gone = _covered(starts, starts + n - 1 + window, len(words))
                kept = b" ".join([w for w, x in zip(words, gone.tolist(), strict=True) if not x])
                out.append((hashlib.sha256(b" ".join(words)).hexdigest(), int(gone.sum()), kept, hashlib.sha256(kept).hexdigest()))
            sha, n, kept, new_sha = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sha, pa.string()), pa.array(n, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(new_sha, pa.string())],
                names=["id", "sha", "n_removed", "kept_text", "kept_sha256"],
            )

    changed = texts.join(removed, "id").mapInArrow(cut, f"id {id_type}, sha string, n_removed long, kept_text string, kept_sha256 string")
    emptied = copies.select("id", "sha", F.lit(None).cast("long"), F.lit(""), F.lit(hashlib.sha256(b"").hexdigest()))
    return seen.drop("phrases").join(changed.union(emptied), ["id", "sha"], "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.when(F.col("kept_sha256").isNull(), 0).otherwise(F.coalesce("n_removed", "n_words")).cast("long").alias("n_removed"),
        "kept_text",
        F.coalesce("kept_sha256", "sha").alias("kept_sha256"),
    )


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages repeated from earlier
    documents: doc_id, n_words, n_removed, kept_sha256."""
    return repeated_passages(read_source(spark, root, "documents")).drop("kept_text")
