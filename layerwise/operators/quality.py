"""Data-quality checks.

Each check returns the offending rows or groups as a DataFrame; an empty
result passes. Checks that take ``where`` filter their input first; those
that take ``group_by`` run per group. All are distributed: counts are
aggregations with partial combine, key tests are anti joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerwise.operators.cleaning import select_except


def _filtered(df: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def check_not_null(df: DataFrame, col: str, where=None) -> DataFrame:
    """Rows whose column is NULL."""
    return _filtered(df, where).where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, where=None) -> DataFrame:
    """Values that occur more than once, with their number of rows."""
    return (
        _filtered(df, where)
        .where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str], where=None) -> DataFrame:
    """Combinations of columns that occur more than once, with their count."""
    return (
        _filtered(df, where)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(df: DataFrame, col: str, parent: DataFrame, field: str, where=None) -> DataFrame:
    """Child rows with a non-null key that no parent row holds."""
    parents = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    child = _filtered(df, where).where(F.col(col).isNotNull())
    return child.join(parents, child[col] == parents["__parent_key"], "left_anti")


def check_relationships_where(
    df: DataFrame, col: str, parent: DataFrame, field: str, from_condition=None, to_condition=None
) -> DataFrame:
    """``check_relationships`` with the child and parent sides filtered."""
    return check_relationships(_filtered(df, from_condition), col, _filtered(parent, to_condition), field)


def check_accepted_values(df: DataFrame, col: str, values: Sequence, where=None) -> DataFrame:
    """Distinct non-null values outside the accepted list, with row counts."""
    return (
        _filtered(df, where)
        .where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_not_accepted_values(df: DataFrame, col: str, values: Sequence, where=None) -> DataFrame:
    """Rows whose value is in a forbidden list (NULL passes)."""
    return _filtered(df, where).where(F.col(col).isin(*values)).select(F.col(col).alias("value_field"))


def check_expression(df: DataFrame, expression: Column | str, where=None) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return _filtered(df, where).where(~e)


def check_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True, where=None) -> DataFrame:
    """Rows whose value lies outside [lo, hi] (or the open range); NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < F.lit(lo)) if inclusive else (c <= F.lit(lo)))
    if hi is not None:
        bad = bad | ((c > F.lit(hi)) if inclusive else (c >= F.lit(hi)))
    return _filtered(df, where).where(bad)


def check_at_least_one(df: DataFrame, col: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups in which the column is never filled."""
    return (
        _filtered(df, where)
        .groupBy(*group_by)
        .agg(F.count(col).alias("non_null_count"))
        .where(F.col("non_null_count") == 0)
    )


def check_not_constant(df: DataFrame, col: str, group_by: Sequence[str] = (), where=None) -> DataFrame:
    """Groups with exactly one distinct non-null value."""
    return (
        _filtered(df, where)
        .groupBy(*group_by)
        .agg(F.count_distinct(col).alias("distinct_values"))
        .where(F.col("distinct_values") == 1)
    )


def check_not_empty_string(df: DataFrame, col: str, trim_whitespace: bool = True, where=None) -> DataFrame:
    """Rows whose text is '' (after removing surrounding white space); NULL passes."""
    c = F.col(col)
    if trim_whitespace:
        c = F.regexp_replace(c, r"^\s+|\s+$", "")
    return _filtered(df, where).where(c == "")


def check_not_null_proportion(
    df: DataFrame, col: str, at_least: float, at_most: float = 1.0, where=None, group_by: Sequence[str] = ()
) -> DataFrame:
    """Groups whose non-null share of a column lies outside the bounds. A
    table without rows has no share and passes."""
    p = _filtered(df, where).groupBy(*group_by).agg(
        F.try_divide(F.count(col).cast("double"), F.count(F.lit(1)).cast("double")).alias("not_null_proportion")
    )
    return p.where((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most))


def check_cardinality_equality(a: DataFrame, col_a: str, b: DataFrame, col_b: str) -> DataFrame:
    """Values whose number of rows differs between two columns (missing counts 0)."""
    ca = a.groupBy(F.col(col_a).alias("value")).agg(F.count(F.lit(1)).alias("count_a"))
    cb = b.groupBy(F.col(col_b).alias("value")).agg(F.count(F.lit(1)).alias("count_b"))
    j = ca.join(cb, ca["value"].eqNullSafe(cb["value"]), "full_outer")
    return j.select(
        F.coalesce(ca["value"], cb["value"]).alias("value"),
        F.coalesce(F.col("count_a"), F.lit(0)).cast("bigint").alias("count_a"),
        F.coalesce(F.col("count_b"), F.lit(0)).cast("bigint").alias("count_b"),
    ).where(F.col("count_a") != F.col("count_b"))


def _paired_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Row counts of two relations, per group if there are any. A group on
    one side only counts 0 on the other, and NULL keys form one group."""
    na = a.groupBy(*group_by).agg(F.count(F.lit(1)).alias("count_a"))
    nb = select_except(b.groupBy(*group_by).agg(F.count(F.lit(1)).alias("count")), prefix="b_")
    if not group_by:
        return na.crossJoin(nb.withColumnRenamed("b_count", "count_b"))  # one row each
    na = na.alias("a")
    same = reduce(and_, [F.col(f"a.{g}").eqNullSafe(nb[f"b_{g}"]) for g in group_by])
    return na.join(nb, same, "full_outer").select(
        *[F.coalesce(F.col(f"a.{g}"), nb[f"b_{g}"]).alias(g) for g in group_by],
        F.coalesce("count_a", F.lit(0)).cast("bigint").alias("count_a"),
        F.coalesce("b_count", F.lit(0)).cast("bigint").alias("count_b"),
    )


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose row counts differ between two relations."""
    counts = _paired_counts(a, b, group_by)
    return counts.withColumn("difference", F.col("count_a") - F.col("count_b")).where(F.col("difference") != 0)


def check_fewer_rows(a: DataFrame, b: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Both counts of every group in which ``a`` does not have fewer rows than ``b``."""
    return _paired_counts(a, b, group_by).where(F.col("count_a") >= F.col("count_b"))


def check_equality(a: DataFrame, b: DataFrame, columns: Sequence[str], precision: int | None = None) -> DataFrame:
    """Rows of each side missing from the other, compared as sets after
    rounding numeric columns to ``precision`` decimals."""
    def prep(df):
        cols = []
        for c in columns:
            dtype = dict(df.dtypes)[c]
            if precision is not None and dtype in ("double", "float") or (precision is not None and dtype.startswith("decimal")):
                cols.append(F.round(F.col(c), precision).cast("double").alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*cols)

    pa, pb = prep(a), prep(b)
    return (
        pa.subtract(pb).select(F.lit("a_minus_b").alias("side"), *columns)
        .unionByName(pb.subtract(pa).select(F.lit("b_minus_a").alias("side"), *columns))
    )


def check_recency(df: DataFrame, field: str, as_of: dt.datetime, days: int, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose newest value is before ``as_of - days``."""
    threshold = as_of - dt.timedelta(days=days)
    return (
        df.groupBy(*group_by)
        .agg(F.max(field).alias("most_recent"))
        .withColumn("threshold", F.lit(threshold).cast("timestamp_ntz"))
        .where(F.col("most_recent").isNull() | (F.col("most_recent") < F.col("threshold")))
    )


def check_exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Ranges [lower, upper) that overlap the next one of their partition
    (ordered by lower, then upper), that are empty, or that break the gap rule."""
    w = Window.partitionBy(*partition_by).orderBy(lower, upper)
    nxt = F.lead(lower).over(w)
    with_next = df.withColumn("next_time", nxt)
    lo, hi, nx = F.col(lower), F.col(upper), F.col("next_time")
    bad_len = (lo > hi) if zero_length_allowed else (lo >= hi)
    if gaps == "allowed":
        bad_next = nx < hi
    elif gaps == "not_allowed":
        bad_next = nx != hi
    elif gaps == "required":
        bad_next = nx <= hi
    else:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    return with_next.where(bad_len | F.coalesce(bad_next, F.lit(False)))


def check_sequential(df: DataFrame, col: str, interval: int = 1, partition_by: Sequence[str] = (), unit: str = "day") -> DataFrame:
    """Rows not exactly one interval after the previous row of their
    partition; the first row of a partition passes. Numbers advance by
    ``interval``, dates and timestamps by as many ``unit`` (hour, month and so on)."""
    previous = F.col("previous_" + col)
    kind = df.schema[col].dataType
    if isinstance(kind, T.NumericType):
        expected = previous + interval
    elif isinstance(kind, T.DateType) and unit == "day":
        expected = F.date_add(previous, interval)
    else:
        expected = F.timestamp_add(unit, F.lit(interval), previous).cast(kind)
    out = df.withColumn("previous_" + col, F.lag(col).over(Window.partitionBy(*partition_by).orderBy(col)))
    return out.where(previous.isNotNull() & (F.col(col) != expected))


def check_contract(
    df: DataFrame,
    dataset: str,
    required: Sequence[str] = (),
    forbidden: Sequence[str] = (),
    constants: dict | None = None,
) -> DataFrame:
    """Output contract of a block: non-empty, required columns present,
    forbidden ones absent and constant columns holding their value.
    One row (dataset, rule) per broken rule, from a single aggregation."""
    spark = df.sparkSession
    cols = set(df.columns)
    static = [(dataset, f"missing:{c}") for c in required if c not in cols]
    static += [(dataset, f"forbidden:{c}") for c in forbidden if c in cols]
    aggs = [F.count(F.lit(1)).alias("__n")]
    consts = [(c, v) for c, v in (constants or {}).items() if c in cols]
    for i, (c, v) in enumerate(consts):
        aggs.append(F.count_if(~F.col(c).eqNullSafe(F.lit(v))).alias(f"__bad{i}"))
    stats = df.agg(*aggs)
    dynamic = [F.when(F.col("__n") == 0, F.lit("empty"))]
    for i, (c, _) in enumerate(consts):
        dynamic.append(F.when(F.col(f"__bad{i}") > 0, F.lit(f"constant:{c}")))
    found = stats.select(F.explode(F.array(*dynamic)).alias("rule")).where(F.col("rule").isNotNull())
    found = found.select(F.lit(dataset).alias("dataset"), "rule")
    if static:
        found = found.unionByName(spark.createDataFrame(static, "dataset string, rule string"))
    return found
