"""Daily ward weather from stored API responses.

A response holds one ward's daily series as parallel arrays over
[time, time_end) with a fixed step. ``expand_daily_weather`` turns each
response into one row per local day (``posexplode`` of the zipped arrays,
no driver loop); ``stage_daily_weather`` keeps the latest fetch per
(date, ward) with ``max_by`` (partial aggregation), turns zero rain into
NULL and sunshine seconds into hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators.calendar import dim_month
from layerwise.operators.quality import (
    check_at_least_one,
    check_exclusive_ranges,
    check_relationships_where,
    check_sequential,
    check_unique_combination,
)
from layerwise.operators.reshape import unpivot_columns
from layerwise.plans import wards as W
from layerwise.sources.tables import read_source

VARIABLES = [
    "weather_code", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum",
    "rain_sum", "sunshine_duration", "shortwave_radiation_sum", "wind_speed_10m_max", "et0_fao_evapotranspiration",
]
WARD_ATTRS = ["ten_xa", "ma_tinh", "ten_tinh", "lat", "long"]
EXPANDED_COLUMNS = ["date", "ma_xa", *WARD_ATTRS, *VARIABLES, "fetched_at"]
STAGED_MEASURES = [
    "weather_code", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum",
    "rain_sum", "sunshine_duration_hours", "shortwave_radiation_sum", "wind_speed_10m_max", "et0_fao_evapotranspiration",
]
STAGED_COLUMNS = ["date", "ma_xa", *WARD_ATTRS, *STAGED_MEASURES]


def expand_daily_weather(responses: DataFrame, staged_wards: DataFrame) -> DataFrame:
    """One row per response and local day; responses for unknown wards drop
    out. The date is the UTC calendar date of time + offset + k * interval."""
    attrs = W.ward_attributes(staged_wards)
    n = ((F.col("time_end") - F.col("time")) / F.col("interval")).cast("int")
    zipped = F.arrays_zip(*[F.col(v) for v in VARIABLES])
    rows = responses.join(F.broadcast(attrs), "ma_xa").select(
        "ma_xa", *WARD_ATTRS, "fetched_at", "time", "utc_offset_seconds", "interval",
        F.posexplode(F.slice(zipped, 1, n)).alias("k", "z"),
    )
    secs = F.col("time") + F.col("utc_offset_seconds") + F.col("k") * F.col("interval")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / 86400).cast("int"))

    def clean(v: str):
        x = F.col(f"z.{v}")
        x = F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
        return (x.cast("int") if v == "weather_code" else x).alias(v)

    return rows.select(day.alias("date"), "ma_xa", *WARD_ATTRS, *[clean(v) for v in VARIABLES], "fetched_at")


def stage_daily_weather(expanded: DataFrame) -> DataFrame:
    """Latest fetch per (date, ward); zero rain -> NULL; sunshine in hours
    rounded half away from zero to 2 decimals."""
    rest = [c for c in EXPANDED_COLUMNS if c not in ("date", "ma_xa", "fetched_at")]
    latest = (
        expanded.where(F.col("date").isNotNull() & F.col("ma_xa").isNotNull())
        .groupBy("date", "ma_xa")
        .agg(F.max_by(F.struct(*rest), F.col("fetched_at")).alias("r"))
        .select("date", "ma_xa", *[F.col(f"r.{c}").alias(c) for c in rest])
    )
    return latest.select(
        "date", "ma_xa", *WARD_ATTRS, "weather_code", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
        F.nullif(F.col("precipitation_sum"), F.lit(0.0)).alias("precipitation_sum"),
        F.nullif(F.col("rain_sum"), F.lit(0.0)).alias("rain_sum"),
        F.round((F.col("sunshine_duration") / 3600).cast("decimal(38,18)"), 2).cast("double").alias("sunshine_duration_hours"),
        "shortwave_radiation_sum", "wind_speed_10m_max", "et0_fao_evapotranspiration",
    )


def weather_long(staged: DataFrame) -> DataFrame:
    return unpivot_columns(staged, ["date", "ma_xa"], cast_to="double", columns=STAGED_MEASURES)


def province_monthly_weather(staged: DataFrame, months: DataFrame) -> DataFrame:
    agg = (
        staged.withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy("ma_tinh", "year", "month")
        .agg(
            F.min("ten_tinh").alias("ten_tinh"),
            F.count(F.lit(1)).alias("ward_days"),
            F.count("precipitation_sum").alias("rain_days"),
            F.sum("precipitation_sum").alias("total_precip_mm"),
            F.avg("temperature_2m_mean").alias("mean_temp_c"),
            F.avg("sunshine_duration_hours").alias("mean_sunshine_hours"),
        )
    )
    m = months.select("year", "month", "month_name", "quarter_label")
    return agg.join(F.broadcast(m), ["year", "month"], "left").select(
        "ma_tinh", "ten_tinh", "year", "month", "month_name", "quarter_label", "ward_days", "rain_days",
        "total_precip_mm", "mean_temp_c", "mean_sunshine_hours",
    )


# ---------------------------------------------------------------- jobs over a source folder


def _expanded(spark, root):
    return expand_daily_weather(read_source(spark, root, "weather_responses"), W.staged_new_wards(spark, root))


def _staged(spark, root):
    return stage_daily_weather(_expanded(spark, root))


def expand_job(spark: SparkSession, root: str) -> DataFrame:
    return _expanded(spark, root)


def stage_job(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root)


def unpivot_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_long(_staged(spark, root))


def province_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return province_monthly_weather(_staged(spark, root), dim_month(spark))


def precipitation_filled_job(spark: SparkSession, root: str) -> DataFrame:
    """Wards whose staged precipitation is never filled."""
    return check_at_least_one(_staged(spark, root), "precipitation_sum", ["ma_xa"])


def populated_ward_job(spark: SparkSession, root: str) -> DataFrame:
    """Second-half-year weather rows whose ward has no populated ward record."""
    dim = W.dim_ward(W.staged_new_wards(spark, root))
    bad = check_relationships_where(
        _staged(spark, root), "ma_xa", dim, "ma_xa",
        from_condition=F.col("date") >= F.lit("2024-07-01").cast("date"),
        to_condition=F.col("dan_so").isNotNull(),
    )
    return bad.select("date", "ma_xa")


def response_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored responses whose [time, time_end) ranges overlap per ward."""
    r = read_source(spark, root, "weather_responses").select("ma_xa", "time", "time_end")
    return check_exclusive_ranges(r, "time", "time_end", ["ma_xa"]).select("ma_xa", "time", "time_end", "next_time")


def sequential_dates_job(spark: SparkSession, root: str) -> DataFrame:
    s = _staged(spark, root).select("ma_xa", "date")
    return check_sequential(s, "date", 1, ["ma_xa"]).select("ma_xa", "date", "previous_date")


def ward_day_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return check_unique_combination(_expanded(spark, root), ["date", "ma_xa"])
