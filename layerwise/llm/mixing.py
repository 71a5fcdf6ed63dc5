"""Mixing sources to target weights.

Every source gets a target number of words from its weight, at most a fixed
multiple of what it has. A source is first taken whole as often as its target
allows; the rest is a weighted random selection after Efraimidis and
Spirakis: each document draws an exponential key, divided by its quality
weight, and the smallest keys are taken until their sizes reach what is left.

Keys depend on the document's id only, so reruns agree. A source's prefix sum
is taken over the totals of key intervals first, and over single documents
only within the interval where the budget ends. Intervals are equally wide in
the key's logarithm, where an exponential key of any weight has a density of at
most 1/e; none holds more than a small share of a source, however low its
documents weigh, and no source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.llm.common import WORD, settle
from layerwise.sources.tables import read_source

MAX_REPEATS = 3
#: Key intervals for each unit of the key's logarithm.
INTERVALS = 512
SEED = 17


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column | str) -> Column:
    """A quality weight from the text alone: words among all blank-separated
    runs that hold no mark besides ordinary punctuation, never below 0.05."""
    marks = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]\\^~_=]+")), F.lit(0))
    return F.greatest(F.lit(0.05), 1 - marks / F.greatest(word_count(text), F.lit(1)))


def rank_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources (source), in code point order with null last, the
    weights in turn. One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), (place % len(weights)).cast("int")).cast("double").alias("weight"))


def targets(totals: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size, weight).

    Targets share the size of the whole corpus by weight. One that exceeds
    ``max_repeats`` times its source stops there, and the others share the
    excess by weight until none is above. In order of the level at which they
    stop, the sources that stop are a prefix, so one running sum finds them.
    One row per source."""
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(all_rows) - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(rest)
    levels = totals.withColumn("level", level).withColumn("stops", F.col("level") * F.col("weight") > max_repeats * F.col("source_size"))
    shared = F.min(F.when(~F.col("stops"), F.struct(F.col("source_size") / F.col("weight"), F.col("level").alias("level")))).over(all_rows)
    return levels.select(
        "source", "source_size",
        F.coalesce(F.least(max_repeats * F.col("source_size"), shared["level"] * F.col("weight")), max_repeats * F.col("source_size")).cast("double").alias("target"),
    )


def _key(doc_id: Column, quality: Column) -> Column:
    """Exponential key of a document: small keys are taken first, and a
    document of twice the quality weight has half the key on average."""
    even = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(SEED)), 11) + 0.5) / float(1 << 53)
    return -F.log(even) / quality


def _interval(key: Column) -> Column:
    return F.floor(F.log(F.greatest(key, F.lit(1e-30))) * INTERVALS).cast("int")


def mix(
    docs: DataFrame, weights: tuple[float, ...], id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", max_repeats: int = MAX_REPEATS,
    quality_col: str | None = None,
) -> DataFrame:
    """One row per input row: (id, size, source, source_size, target, copies,
    taken). ``copies`` says how often the mix takes the document and ``taken``
    how many words that makes.

    Whole documents are taken, so a source's words come as near to its target
    as one last document allows. Documents without words are taken as often as
    the whole source is, null sources form a source of their own, and rows of
    one id and source are taken together.

    ``quality_col`` names the documents' quality weights, such as a
    classifier's scores; null or below 0.01, they count as 0.01. Without it,
    ``letter_share`` weighs the texts."""
    quality = F.greatest(F.lit(0.01), quality_col) if quality_col else letter_share(text_col)
    rows = settle(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), _key(F.col(id_col), quality).alias("key")
        ),
        "mixing",
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = rank_weights(totals.select("source"), weights).withColumnRenamed("source", "named")
    plan = targets(totals.join(weighted, F.col("source").eqNullSafe(F.col("named"))).drop("named"), max_repeats)
    plan = settle(
        plan.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")) + 1e-9), F.lit(0)).cast("int"))
        .withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))),
        "mixing",
    ).withColumnRenamed("source", "named")
    of_source = F.col("source").eqNullSafe(F.col("named"))

    interval = _interval(F.col("key"))
    placed = rows.where("size > 0").withColumn("interval", interval)
    in_order = Window.partitionBy("source").orderBy("interval")
    sums = (
        placed.groupBy("source", "interval").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .join(plan.select("named", "left"), of_source)
        .where("before <= left and before + words > left")
        .select("named", F.col("interval").alias("last_interval"), "before", "left")
    )
    by_key = Window.partitionBy("source").orderBy("key")  # equal keys are summed together
    edge = (
        placed.join(sums, of_source & (F.col("interval") == F.col("last_interval")))
        .withColumn("upto", F.col("before") + F.sum("size").over(by_key))
    )
    # the last whole document below the budget, then the one that lands nearest to it
    cut = edge.groupBy("named").agg(
        F.first("last_interval").alias("last_interval"),
        F.max(F.when(F.col("upto") <= F.col("left"), F.col("key"))).alias("last_key"),
        F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))).alias("reached"),
        F.first("before").alias("before"),
        F.first("left").alias("left"),
    ).withColumn("gap", F.col("left") - F.coalesce("reached", "before"))
    later = (F.col("interval") > F.col("last_interval")) | ((F.col("interval") == F.col("last_interval")) & (F.col("key") > F.coalesce("last_key", F.lit(-1.0))))
    last = (
        placed.join(cut, of_source).where(later & (F.col("size") < 2 * F.col("gap")))
        .groupBy("source", "gap").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("miss"), "key", "id")).alias("nearest"))
        .select(F.col("source").alias("last_source"), F.col("nearest.id").alias("last_id"))
    )
    decided = settle(
        plan.join(cut.select(F.col("named").alias("cut_source"), "last_interval", "last_key"), F.col("named").eqNullSafe(F.col("cut_source")), "left")
        .join(last, F.col("named").eqNullSafe(F.col("last_source")), "left").drop("cut_source", "last_source"),
        "mixing",
    )
    chosen = F.when(F.col("last_interval").isNull(), F.col("left") >= F.col("source_size")).otherwise(
        (interval < F.col("last_interval")) | ((interval == F.col("last_interval")) & (F.col("key") <= F.coalesce("last_key", F.lit(-1.0)))) | F.coalesce(F.col("id") == F.col("last_id"), F.lit(False))
    )
    copies = F.col("epochs") + F.when((F.col("size") > 0) & chosen, 1).otherwise(0)
    return rows.join(decided, of_source).select(
        F.col("id").alias(id_col), "size", "source", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents: sources in code point order weigh 5, 2, 1 and so on
    in turn. Returns doc_id, size, source_size, target, taken."""
    return mix(read_source(spark, root, "documents"), (5.0, 2.0, 1.0)).select("doc_id", "size", "source_size", "target", "taken")
