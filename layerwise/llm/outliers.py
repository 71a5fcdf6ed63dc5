"""Quality rules with robust multivariate outlier detection.

Base rules reject very short and very repetitive texts. The rest are judged
within their language and source: a minimum-covariance-determinant estimate
gives the usual mean and spread of four text statistics, and texts too far
from it by Mahalanobis distance are rejected. Everything is DataFrame
expressions.

The estimate is the mean and covariance of that half of a group whose
covariance has the least determinant, so it holds as long as most of a group
is sound. It is approached from two starts by concentration steps: measure all
distances, keep the nearest half, estimate again. Each step is one approximate
percentile and one aggregation per group, which combine before the shuffle, so
a group may hold most of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import SPACE, SPACE_RUN, WORD, settle
from layerwise.sources.tables import read_source

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Share of a group that the estimate rests on, and concentration steps.
CORE_SHARE = 0.5
STEPS = 3
#: Chance that an ordinary text lies beyond the limit.
TAIL = 1e-5
#: Spread that each transformed statistic has at least: differences of this
#: size are harmless however uniform a source is.
VECTOR = {"word_length": 0.12, "symbol_share": 0.12, "line_repeats": 0.15, "word_repeats": 0.15}
#: The least spread counts as so many further texts of every group, so that small groups lean on it.
PRIOR_TEXTS = 20


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(starts: Column, width: int) -> Column:
    """Places covered by runs of ``width`` from the sorted ``starts``."""
    steps = F.transform(starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def repeated_words(text: Column, width: int = REPEAT_WINDOW) -> Column:
    """Words in runs of ``width`` words that occur twice or more in the text.

    Runs are compared by a 64-bit hash; only texts with an equal pair are
    sorted to find the places."""

    def places(runs: Column) -> Column:
        in_order = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def met(x: Column, i: Column, all_: Column) -> Column:
            before, after = F.get(all_, i - 1)["h"], F.get(all_, i + 1)["h"]
            return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

        found = _let(in_order, lambda s: F.sort_array(F.transform(F.filter(s, lambda x, i: met(x, i, s)), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(_let(found, lambda p: _covered(p, width)))

    def runs(words: Column) -> Column:
        starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))

    words = F.transform(F.filter(F.split(text, SPACE_RUN), lambda w: w != ""), lambda w: F.xxhash64(w))
    return _let(_let(words, runs), places)


def text_statistics(docs: DataFrame, keys: dict[str, str], text_col: str = "text") -> DataFrame:
    """Counts per row, as longs: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines (lines with a word). ``keys`` maps columns to carry
    along to their new names. Null texts count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    rows = docs.select(*(F.col(c).alias(to) for c, to in keys.items()), text.alias("text"), lines.alias("lines"))
    counts = {
        "n_words": F.regexp_count("text", F.lit(WORD)),
        "word_chars": F.length("text") - F.regexp_count("text", F.lit(SPACE)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("text")),
        "n_lines": F.size("lines"),
    }
    return rows.select(*keys.values(), *(c.cast("long").alias(name) for name, c in counts.items()))


def _chi_square_4(x: float) -> float:
    return 1 - math.exp(-x / 2) * (1 + x / 2)


def _chi_square_6(x: float) -> float:
    return 1 - math.exp(-x / 2) * (1 + x / 2 + x * x / 8)


def _inverse(cdf: Callable[[float], float], p: float) -> float:
    low, high = 0.0, 200.0
    for _ in range(80):
        low, high = ((low + high) / 2, high) if cdf((low + high) / 2) < p else (low, (low + high) / 2)
    return high


#: Squared distance beyond which a text is rejected, and the factor by which
#: the covariance of a normal population's core falls short of the whole.
LIMIT = _inverse(_chi_square_4, 1 - TAIL)
CORE_FACTOR = CORE_SHARE / _chi_square_6(_inverse(_chi_square_4, CORE_SHARE))

_X = list(VECTOR)
_PAIRS = [(a, b) for i, a in enumerate(_X) for b in _X[: i + 1]]


def _vector() -> dict[str, Column]:
    """Transformed statistics: logarithm of the mean word length, square roots of shares."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return {
        "word_length": F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1)),
        "symbol_share": share("n_symbols", "n_words"),
        "line_repeats": share("n_dup_lines", "n_lines"),
        "word_repeats": share("n_repeat_words", "n_words"),
    }


def _estimate(rows: DataFrame, group: list[str], factor: float) -> DataFrame:
    """Mean, Cholesky factor of the covariance and its log determinant per group."""
    n = F.count("*")
    made = rows.groupBy(*group).agg(
        n.alias("n"), *(F.avg(a).alias(f"m_{a}") for a in _X), *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in _PAIRS)
    )
    spread = lambda a, b: F.lit(factor) * F.col(f"c_{a}_{b}") * F.col("n") / (F.col("n") + PRIOR_TEXTS) + (VECTOR[a] ** 2 if a == b else 0.0)
    made = made.select(*group, *(f"m_{a}" for a in _X), *(spread(a, b).alias(f"c_{a}_{b}") for a, b in _PAIRS))
    for i, a in enumerate(_X):  # one column after another, each from those before
        for j, b in enumerate(_X[: i + 1]):
            rest = F.col(f"c_{a}_{b}") - sum((F.col(f"l_{a}_{x}") * F.col(f"l_{b}_{x}") for x in _X[:j]), F.lit(0.0))
            made = made.withColumn(f"l_{a}_{b}", F.sqrt(rest) if a == b else rest / F.col(f"l_{b}_{b}"))
    determinant = reduce(lambda x, y: x + y, (F.log(f"l_{a}_{a}") for a in _X))
    return made.select(*group, *(f"m_{a}" for a in _X), *(f"l_{a}_{b}" for a, b in _PAIRS), determinant.alias("determinant"))


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution."""
    solved: dict[str, Column] = {}
    for i, a in enumerate(_X):
        rest = F.col(a) - F.col(f"m_{a}") - sum((F.col(f"l_{a}_{x}") * solved[x] for x in _X[:i]), F.lit(0.0))
        solved[a] = rest / F.col(f"l_{a}_{a}")
    return reduce(lambda x, y: x + y, (z * z for z in solved.values()))


def _join_groups(rows: DataFrame, estimates: DataFrame, group: list[str]) -> DataFrame:
    named = estimates.withColumnsRenamed({g: f"of_{g}" for g in group})
    same = reduce(lambda x, y: x & y, (F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in group))
    return rows.join(named, same, "left").drop(*(f"of_{g}" for g in group))


def robust_estimates(vectors: DataFrame, group: list[str]) -> DataFrame:
    """The minimum-covariance-determinant estimate of every group of ``vectors``."""
    by_start = [*group, "start"]
    # one start from the texts nearest to the medians, one from a random half
    middles = vectors.groupBy(*group).agg(*(F.percentile_approx(a, 0.5, 1000).alias(f"middle_{a}") for a in _X))
    away = reduce(lambda x, y: x + y, (F.pow((F.col(a) - F.col(f"middle_{a}")) / VECTOR[a], 2) for a in _X))
    near = _join_groups(vectors, middles, group).withColumn("distance", away)
    limits = near.groupBy(*group).agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
    first = _join_groups(near, limits, group).where("distance <= half").select(*group, *_X, F.lit(0).alias("start"))
    second = vectors.where(F.col("draw") < 0.5).select(*group, *_X, F.lit(1).alias("start"))
    estimates = settle(_estimate(first.union(second), by_start, 1.0), "outliers")
    both = vectors.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    for _ in range(STEPS):
        measured = _join_groups(both, estimates, by_start).withColumn("distance", _distance()).select(*by_start, *_X, "distance")
        cores = measured.groupBy(*by_start).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("core"))
        core = _join_groups(measured, cores, by_start).where("distance <= core")
        estimates = settle(_estimate(core, by_start, CORE_FACTOR), "outliers")
    best = estimates.groupBy(*group).agg(F.min_by(F.struct(*(c for c in estimates.columns if c not in by_start)), F.struct("determinant", "start")).alias("e"))
    return best.select(*group, "e.*")


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """One row per input row: (id, the counts, base_failed, distance, kept).

    ``base_failed``: fewer than 20 words, or over 30% of the words in runs of
    eight that repeat. Such texts are neither kept nor part of an estimate.
    ``distance`` is the squared Mahalanobis distance within the text's group
    and null for them. Null group columns form groups of their own; in a group
    of one text it is kept, since its distance is zero."""
    group = [f"group_{i}" for i in range(len(group_cols))]
    rows = text_statistics(docs, {id_col: "id", **dict(zip(group_cols, group, strict=True))}, text_col)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = settle(rows.withColumn("base_failed", failed), "outliers")
    draw = (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)).alias("draw")
    vectors = rows.where("not base_failed").select(*group, draw, *(c.alias(a) for a, c in _vector().items()))
    measured = _join_groups(rows.withColumns(_vector()), robust_estimates(vectors, group), group)
    distance = F.when(~F.col("base_failed"), _distance())
    return measured.withColumn("distance", distance).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True))).alias("kept"),
    )


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and verdict of every document, judged within its language
    and source."""
    return quality_rules(read_source(spark, root, "documents"))
