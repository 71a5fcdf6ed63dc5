"""Words that are spelled almost alike.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. They then agree on a first or a last part, so each word is listed
under both halves of its letters, and lists that are still long are halved again
until only one free letter is left. Lists are dealt into shards.

In a shard, words of one length and the next are searched together. For every
position and letter, a bit set tells which words have it there. The letters of a
word are then read one by one, each step handling 64 words at once:

* ``exact``: words that agree so far;
* ``swapped``: words with one other letter so far, at the same positions;
* ``longer``: words with one letter more so far, from there on a position later.
"""

from __future__ import annotations

import string
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.llm.common import settle

#: Runs of Latin letters, those with accents included.
LETTERS = "[A-Za-zÀ-ÿ]+"

SHARD_WORDS = 16384
LIST_WORDS = 4096
#: 64-bit cells of the sets that are worked on at once.
CELLS = 1 << 16


def letter_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column run: a row for every maximal run of letters of
    the whole text, A to Z in lower case. Null texts have none."""
    text = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return docs.withColumn("run", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))))


def vocabulary(runs: DataFrame, word_col: str, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) of all words long and frequent enough."""
    words = runs.select(F.col(word_col).alias("word")).where(F.length("word") >= least_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Which of some words have a given letter at a given position, as bits."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.cells = codes, -(-len(codes) // 64)

    def at(self, position: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters at a position and a bit set for each; the last set is empty."""
        letters, which = np.unique(self.codes[:, position], return_inverse=True)
        bits = np.zeros((len(letters) + 1, self.cells * 64), np.uint8)
        bits[which, np.arange(len(which))] = 1
        return letters, np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def mask(self, members: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(members, (0, self.cells * 64 - len(members))), bitorder="little").view(np.uint64)


def _having(letters: np.ndarray, sets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The set of each wanted letter."""
    at = np.minimum(np.searchsorted(letters, wanted), len(letters) - 1)
    return sets[np.where(letters[at] == wanted, at, len(letters))]


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set, word) of every bit that is set."""
    of, cell = np.nonzero(sets)
    row, bit = np.nonzero(np.unpackbits(sets[of, cell].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return of[row], cell[row] * 64 + bit


def near_pairs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (a, b) of near words in both orders, among distinct words of
    one length or one letter more. Two of the longer words are not compared."""
    length = int(lengths.min())
    codes = np.pad(words.view(np.uint32).reshape(len(words), -1), ((0, 0), (0, 1)))
    index, short = PositionIndex(codes), lengths == length
    same, longer_ones = index.mask(short), index.mask(~short)
    asked, found = np.flatnonzero(short), []
    step = max(1, CELLS // index.cells)
    chunks = [asked[i : i + step] for i in range(0, len(asked), step)]
    state = [[np.tile(same | longer_ones, (len(c), 1)), *np.zeros((2, len(c), index.cells), np.uint64)] for c in chunks]
    here = index.at(0)
    for position in range(length):
        following = index.at(position + 1)
        for chunk, sets in zip(chunks, state, strict=True):
            exact, swapped, longer = sets
            letters = codes[chunk, position]
            now, later = _having(*here, letters), _having(*following, letters)
            sets[:] = exact & now, (swapped & now) | (exact & ~now), (longer | exact) & later
        here = following
    for chunk, (exact, swapped, longer) in zip(chunks, state, strict=True):
        a, b = _members(swapped & same)
        found.append((chunk[a], b))
        a, b = _members((longer | exact) & longer_ones)
        found += [(chunk[a], b), (b, chunk[a])]
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _halved(entries: DataFrame) -> DataFrame:
    """List words under each half of the letters that are still free. Of two
    near words whose first ``head`` and last ``tail`` letters agree, the free
    letters of the shorter one have an unchanged first or second half."""
    free = F.col("size") - F.col("head") - F.col("tail")
    half = F.floor(free / 2).cast("int")
    place = lambda head, tail: F.struct(head.cast("int").alias("head"), tail.cast("int").alias("tail"))
    places = F.when(free > 1, F.array(place(F.col("head") + half, F.col("tail")), place(F.col("head"), F.col("tail") + free - half))).otherwise(
        F.array(place(F.col("head"), F.col("tail")))
    )
    listed = entries.select("word", "n", "size", F.inline(places))
    return listed.withColumn("list", F.xxhash64("size", "head", "tail", F.left("word", F.col("head")), F.right("word", F.col("tail"))))


def near_words(words: DataFrame, list_words: int = LIST_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(word, near, near_n): every ordered pair of near words among the
    distinct words of ``words`` (word, n)."""
    size = F.length("word")
    entries = _halved(words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size"), F.lit(0).alias("head"), F.lit(0).alias("tail")).where("size > 0"))
    done = []
    while True:
        entries = settle(entries, "spelling")
        long = settle(entries.where("size - head - tail > 1").groupBy("list").count().where(F.col("count") > list_words).select("list"), "spelling")
        done.append(entries.join(long, "list", "left_anti"))
        if long.isEmpty():
            break
        entries = _halved(entries.join(long, "list", "left_semi"))
    listed = reduce(DataFrame.unionByName, done)
    shards = max(1, -(-listed.count() // shard_words))

    def search(shard: pa.Table) -> pa.Table:
        out = [pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})]
        sizes = shard.column("size").to_numpy()
        for size in np.unique(sizes):
            own = shard.filter(pa.array(sizes == size))
            count = dict(zip(own.column("word").to_pylist(), own.column("n").to_pylist(), strict=True))
            names = list(count)
            lengths = np.fromiter(map(len, names), np.int64)
            if lengths.min() > size:
                continue  # only longer words, which their own size compares
            a, b = near_pairs(np.array(names), lengths)
            names, counts = pa.array(names, pa.string()), pa.array(list(count.values()), pa.int64())
            out.append(pa.table({"word": names.take(pa.array(a)), "near": names.take(pa.array(b)), "near_n": counts.take(pa.array(b))}))
        return pa.concat_tables(out)

    pairs = listed.select(F.pmod("list", F.lit(shards)).alias("shard"), "word", "n", "size").groupBy("shard").applyInArrow(search, "word string, near string, near_n long")
    return pairs.distinct()  # words may meet in several lists


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of every word that has a form, following forms to the
    last. Each pass doubles the steps taken."""
    reached = settle(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = reached.select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = settle(reached.join(onward, F.col("root") == F.col("at"), "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, times: int = 2, **limits: int) -> DataFrame:
    """One row per word of ``words`` (word, n): (word, form, root, n, n_near,
    form_n).

    The form is the near word with the largest n, if that is at least ``times``
    the word's own; ties go to the first in code-point order. The root is reached
    by following forms, the word itself without one. Rows of one word count
    together; null and empty words are left out."""
    if times < 2:
        raise ValueError("times must be 2 or more, so that forms never lead in a circle")
    words = settle(words.where("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "spelling")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, **limits).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.col("best.less") <= -times * F.col("n")
    found = settle(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.less")).alias("form_n")
        ),
        "spelling",
    )
    return found.join(_roots(found.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
