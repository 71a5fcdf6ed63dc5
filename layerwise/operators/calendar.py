"""Calendar generators: date spines and the date, month and year dimensions.

Spines are generated with ``sequence`` + ``explode`` (no driver loops), and
``as_of`` replaces the database's current date so results repeat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.functions.scalar import surrogate_key

CALENDAR_START = dt.date(2015, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def generate_series(spark: SparkSession, n: int) -> DataFrame:
    """Integers 1..n as column ``generated_number``."""
    return spark.range(1, n + 1).withColumnRenamed("id", "generated_number")


def date_spine(spark: SparkSession, part: str, start: dt.date, end: dt.date) -> DataFrame:
    """One row per period start in ``date_<part>``; the end is excluded."""
    step = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}[part]
    if start >= end:
        return spark.createDataFrame([], f"date_{part} date")
    seq = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {step}"))
    return (
        spark.range(1)
        .select(F.explode(seq).alias(f"date_{part}"))
        .where(F.col(f"date_{part}") < F.lit(end))
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, as_of: dt.date | None = None) -> DataFrame:
    """Day dimension, ``start`` to ``end`` inclusive."""
    as_of = as_of or dt.date.today()
    d = date_spine(spark, "day", start, end + dt.timedelta(days=1)).withColumnRenamed("date_day", "date")
    return d.select(
        surrogate_key("date").alias("sk_date"),
        "date",
        surrogate_key(F.trunc("date", "month")).alias("sk_month"),
        surrogate_key(F.year("date")).alias("sk_year"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        (F.dayofweek("date") - 1).alias("day_of_week"),
        F.dayofyear("date").alias("day_of_year"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.weekofyear("date").alias("iso_week"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
        (F.col("date") == F.lit(as_of)).alias("is_current_date"),
    )


MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def dim_month(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, as_of: dt.date | None = None) -> DataFrame:
    """Month dimension: keys, names, quarter, first and last day."""
    as_of = as_of or dt.date.today()
    m = date_spine(spark, "month", start.replace(day=1), end + dt.timedelta(days=1)).withColumnRenamed("date_month", "first_day")
    return m.select(
        surrogate_key("first_day").alias("sk_month"),
        surrogate_key(F.year("first_day")).alias("sk_year"),
        F.year("first_day").alias("year"),
        F.month("first_day").alias("month"),
        F.date_format("first_day", "MMMM").alias("month_name"),
        F.date_format("first_day", "MMM").alias("month_abbr"),
        F.quarter("first_day").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter("first_day").cast("string")).alias("quarter_label"),
        "first_day",
        F.last_day("first_day").alias("last_day"),
        (F.trunc(F.lit(as_of), "month") == F.col("first_day")).alias("is_current_month"),
    )


def dim_year(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END, as_of: dt.date | None = None) -> DataFrame:
    """Year dimension with the Gregorian leap-year flag."""
    as_of = as_of or dt.date.today()
    y = spark.range(start.year, end.year + 1).select(F.col("id").cast("int").alias("year"))
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    return y.select(
        surrogate_key("year").alias("sk_year"),
        "year",
        F.make_date("year", F.lit(1), F.lit(1)).alias("first_day"),
        F.make_date("year", F.lit(12), F.lit(31)).alias("last_day"),
        leap.alias("is_leap_year"),
        (F.col("year") == F.lit(as_of.year)).alias("is_current_year"),
    )
