"""Reshaping, window and set operators: pivot, unpivot, unions over a
column superset, latest row per key, first row per key, top-k, frequent
values.

Pivots are one aggregation with a conditional aggregate per value (no
``pivot()`` discovery job); unpivots use ``DataFrame.unpivot``, which keeps
NULLs. Latest/first-per-key use ``max_by``/``min_by`` so they combine
partially before the shuffle instead of sorting whole partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pivot_values(
    df: DataFrame,
    by: Sequence[str],
    col: str,
    values: Sequence,
    agg: str = "sum",
    cmp: str = "=",
    then_value: Column | str | int = 1,
    else_value: Column | str | int = 0,
    distinct: bool = False,
    prefix: str = "",
    suffix: str = "",
    aliases: Sequence[str] | None = None,
) -> DataFrame:
    """One column per value: ``agg(CASE WHEN col <cmp> value THEN then ELSE else END)``.
    Empty cells get ``else_value`` (0 by default), not NULL."""
    ops = {
        "=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b,
    }
    then_c = then_value if isinstance(then_value, Column) else (F.col(then_value) if isinstance(then_value, str) else F.lit(then_value))
    else_c = else_value if isinstance(else_value, Column) else F.lit(else_value)
    fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "avg": F.avg}[agg]
    over_distinct = {
        "sum": F.sum_distinct, "count": F.count_distinct, "max": F.max, "min": F.min,
        "avg": lambda c: F.try_divide(F.sum_distinct(c), F.count_distinct(c)),
    }
    exprs = []
    for i, v in enumerate(values):
        case = F.when(ops[cmp](F.col(col), F.lit(v)), then_c).otherwise(else_c)
        name = aliases[i] if aliases else f"{prefix}{v}{suffix}"
        if distinct:
            exprs.append(over_distinct[agg](case).alias(name))
        else:
            exprs.append(fn(case).alias(name))
    return df.groupBy(*by).agg(*exprs)


def unpivot_columns(
    df: DataFrame,
    keep: Sequence[str],
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Wide to long with a common cast; NULL values stay as rows and
    booleans become 'true'/'false' when cast to text."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keep and c not in remove]
    typed = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in cols])
    return typed.unpivot(list(keep), cols, field_name, value_name)


def concat_frames(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by name; columns missing from an input are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_relations(
    named: Sequence[tuple[str, DataFrame]],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_override: dict | None = None,
    source_column_name: str = "source_relation",
    where: Column | str | None = None,
) -> DataFrame:
    """Union over the column superset, in order of first appearance. A column
    takes the first type seen unless overridden; missing columns are NULL;
    a column names each row's input."""
    if include and exclude:
        raise ValueError("include and exclude cannot both be given")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for _, d in named:
        for f in d.schema.fields:
            if f.name not in types:
                types[f.name] = f.dataType
                order.append(f.name)
    if include:
        order = [c for c in order if c in set(include)]
    if exclude:
        order = [c for c in order if c not in set(exclude)]
    overrides = column_override or {}
    parts = []
    for name, d in named:
        present = set(d.columns)
        sel = []
        for c in order:
            t = overrides.get(c, types[c])
            sel.append((F.col(c).cast(t) if c in present else F.lit(None).cast(t)).alias(c))
        part = d.select(*sel, F.lit(name).alias(source_column_name))
        if where is not None:
            part = part.where(F.expr(where) if isinstance(where, str) else where)
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """The row from the newest (year, month, day) per key; ties keep any one
    whole row. An aggregation with partial combine, not a sort."""
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("__r"))
    return picked.select(*key, *[F.col(f"__r.{c}").alias(c) for c in rest]).select(*df.columns)


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """First row per key under any ordering expressions; rows holding NULLs
    are kept like any other."""
    w = Window.partitionBy(*partition_by).orderBy(*[_c(o) for o in order_by])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows under a total order, numbered from 1. Spark plans
    this as a per-partition top-k followed by a merge of k rows each."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def column_values(df: DataFrame, col: str, where=None, order_by: str = "count(*) desc", max_records: int | None = None) -> DataFrame:
    """Distinct values of a column with their frequency, most frequent first."""
    d = df if where is None else df.where(F.expr(where) if isinstance(where, str) else where)
    counts = d.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    if order_by == "count(*) desc":
        ordered = counts.orderBy(F.desc("n"), F.asc(col))
    else:
        ordered = counts.orderBy(F.expr(order_by))
    return ordered.limit(max_records) if max_records else ordered


def group_by_ordinals(df: DataFrame, n: int, *aggs: Column) -> DataFrame:
    """Group by the first n columns."""
    return df.groupBy(*df.columns[:n]).agg(*aggs)


def sort_report(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Multi-key ordering with explicit directions; NULLs last in ascending
    keys and first in descending ones, as in the warehouse's SQL."""
    cols = []
    for name, direction in keys:
        cols.append(F.col(name).asc_nulls_last() if direction == "asc" else F.col(name).desc_nulls_first())
    return df.orderBy(*cols)
