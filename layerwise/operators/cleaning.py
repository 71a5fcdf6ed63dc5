"""Row cleaning operators: NULL filling, blank strings, column selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def upper_medians(df: DataFrame, cols: Sequence[str]) -> dict:
    """Upper median of each column: the non-null values sorted ascending,
    element at 0-based position floor(n / 2).

    The columns are melted to (column, value) pairs and reduced to distinct
    values with counts (partial aggregation before the shuffle). A running
    count over each column's distinct values then finds the element, so only
    the distinct values of one column meet in a task, never its rows."""
    if not cols:
        return {}
    melted = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in cols])
        ).alias("kv")
    ).select("kv.name", "kv.v").where(F.col("v").isNotNull())
    counts = melted.groupBy("name", "v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("name").orderBy("v")
    ranked = counts.withColumns(
        {
            "upto": F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "total": F.sum("n").over(Window.partitionBy("name")),
        }
    )
    k = F.floor(F.col("total") / 2)
    picked = ranked.where((F.col("upto") - F.col("n") <= k) & (k < F.col("upto")))
    return {r["name"]: r["v"] for r in picked.select("name", "v").collect()}


def impute_upper_median(df: DataFrame) -> DataFrame:
    """Keep the numeric columns and fill each column's NULLs with its upper
    median over the whole table; a column without values stays NULL."""
    cols = numeric_columns(df)
    medians = upper_medians(df, cols)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in cols:
        m = medians.get(c)
        if m is None:
            out.append(F.col(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(m).cast(types[c])).alias(c))
    return df.select(*out)


def blank_to_null(df: DataFrame) -> DataFrame:
    """'' becomes NULL in every string column; other columns are unchanged."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def select_except(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns except the excluded ones (case-insensitive), optionally renamed."""
    drop = {c.lower() for c in exclude}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in drop])
