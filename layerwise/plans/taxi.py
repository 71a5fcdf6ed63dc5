"""Taxi trips: from downloaded monthly files to daily and zone marts.

Layers, each a function of DataFrames:

* ``standardize_trips``: one time-column pair, rows without times, zones,
  distance or fare dropped; landed by download date (``land_trips``).
* ``raw_trips``: the landed rows with warehouse names and ``_filename``,
  loaded incrementally by partition watermark and delete+insert.
* ``stage_trips``: cleaned, floored and defaulted measures, duration and labels.
* ``trip_fact``: content-hash ``trip_id`` and pickup date, hour and weekday.
* ``taxi_daily_summary`` / ``taxi_zone_stats``: marts rebuilt in full.

Money and distance aggregates are summed as decimals and rounded once, so
results do not depend on the order in which partial sums arrive.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerwise.functions.scalar import (
    number_text,
    safe_add,
    safe_divide,
    safe_subtract,
    timestamp_text,
    width_bucket,
)
from layerwise.operators import incremental as inc
from layerwise.operators.quality import check_recency
from layerwise.operators.reshape import (
    column_values,
    concat_frames,
    group_by_ordinals,
    pivot_values,
    sort_report,
    unpivot_columns,
)
from layerwise.operators.steps import identity, run_step
from layerwise.sources import landing as ld
from layerwise.sources import storage
from layerwise.sources.tables import read_source

# Trip file types the loader accepts.
TAXI_TYPES = ("yellow", "green", "fhv", "fhvhv")

# Payment type codes and rate code ids with their labels.
PAYMENT_TYPE_NAMES = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
RATE_CODE_NAMES = {1: "Standard", 2: "JFK", 3: "Newark", 4: "Nassau/Westchester", 5: "Negotiated", 6: "Group Ride"}

# Exact arithmetic type for aggregates that are rounded afterwards.
EXACT = "decimal(38,12)"

SOURCE_MEASURES = [
    "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee",
]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

RAW_COLUMNS = [
    "vendor_id", "taxi_type", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "rate_code_id", "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee", "_filename", "year", "month", "day",
]
RAW_KEYS = ["vendor_id", "pickup_datetime", "_filename"]
STAGE_KEYS = ["vendor_id", "pickup_datetime", "pu_location_id", "do_location_id"]

STAGE_COLUMNS = [
    "vendor_id", "taxi_type", "pu_location_id", "do_location_id", "rate_code_id", "payment_type",
    "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee",
    "total_amount", "store_and_fwd_flag", "year", "month", "day", "trip_duration_minutes",
    "payment_type_name", "rate_code_name",
]

FACT_COLUMNS = [
    "trip_id", "taxi_type", "vendor_id", "year", "month", "day", "trip_date", "pickup_hour", "pickup_dow",
    "pu_location_id", "do_location_id", "rate_code_id", "rate_code_name", "payment_type", "payment_type_name",
    "store_and_fwd_flag", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "trip_duration_minutes", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount",
]

#: Columns that hold codes of the trip files' data dictionary.
CODED_COLUMNS = ["vendor_id", "rate_code_id", "payment_type", "store_and_fwd_flag"]

# ---------------------------------------------------------------- landing


def scan_trip_files(spark: SparkSession, root: str, months: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Rows of the monthly files ``<type>_tripdata_YYYY-MM.parquet`` below
    ``root``, tagged with taxi_type, year and month. ``months`` names the files
    by these three. Files may differ in columns and in the width of numbers;
    an unknown taxi type or a missing file fails."""
    unknown = {kind for kind, _, _ in months} - set(TAXI_TYPES)
    if unknown:
        raise ValueError(f"unsupported taxi types: {sorted(unknown)}")
    return concat_frames(*[
        spark.read.parquet(f"{root}/{kind}_tripdata_{year:04d}-{month:02d}.parquet")
        .withColumns({"taxi_type": F.lit(kind), "year": F.lit(year), "month": F.lit(month)})
        for kind, year, month in months
    ])


def trip_file_audit(files: DataFrame) -> DataFrame:
    """Per monthly file: its rows, those that standardization keeps, and kept
    ones whose pickup lies outside the file's month."""
    file = ["taxi_type", "year", "month"]
    inside = (F.year("pickup_datetime") == F.col("year")) & (F.month("pickup_datetime") == F.col("month"))
    kept = standardize_trips(files, passthrough=("year", "month")).groupBy(*file).agg(
        F.count(F.lit(1)).alias("kept_rows"), F.count_if(~inside).alias("outside_month")
    )
    counted = files.groupBy(*file).agg(F.count(F.lit(1)).alias("file_rows")).join(kept, file, "left")
    return counted.fillna(0, ["kept_rows", "outside_month"])


def standardize_trips(df: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Downloaded trip rows -> one pickup/dropoff pair and valid rows only.

    Yellow files use the ``tpep_`` pair, all others ``lpep_``. A taxi type
    outside the accepted list fails the job. Each rule applies only when its
    columns exist, so files without fares pass through the same code.
    ``passthrough`` names extra input columns to keep (such as the download
    time that decides the landing partition)."""
    cols = set(df.columns)
    checked_type = F.when(F.col("taxi_type").isin(*TAXI_TYPES), F.col("taxi_type")).otherwise(
        F.raise_error(F.concat(F.lit("unsupported taxi type: "), F.coalesce(F.col("taxi_type"), F.lit("NULL"))))
    )
    yellow = F.col("taxi_type") == "yellow"

    def pick(kind: str):
        y, g = f"tpep_{kind}_datetime", f"lpep_{kind}_datetime"
        if y in cols and g in cols:
            return F.when(yellow, F.col(y)).otherwise(F.col(g))
        if y in cols or g in cols:
            return F.col(y if y in cols else g)
        return F.col(f"{kind}_datetime")

    out = df.withColumns(
        {"taxi_type": checked_type, "pickup_datetime": pick("pickup"), "dropoff_datetime": pick("dropoff")}
    )
    cond = F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
    cond &= F.col("dropoff_datetime") > F.col("pickup_datetime")
    for c in ("PULocationID", "DOLocationID"):
        if c in cols:
            cond &= F.col(c).isNotNull()
    if "trip_distance" in cols:
        cond &= F.col("trip_distance") > 0
    if "fare_amount" in cols:
        cond &= F.col("fare_amount") > 0
    out = out.where(cond)
    out = out.withColumns({c: F.col(c).cast("int") for c in ("PULocationID", "DOLocationID") if c in cols})
    keep = ["VendorID", "pickup_datetime", "dropoff_datetime"] + [c for c in SOURCE_MEASURES if c in cols]
    return out.select(*[c for c in keep if c in out.columns], "taxi_type", *passthrough)


def landed_trip_rows(trips: DataFrame) -> DataFrame:
    """Standardized trips with their landing partition: the calendar date
    of the download (``fetched_at``), so a re-downloaded file lands again
    under its own later date."""
    std = standardize_trips(trips, passthrough=("fetched_at",))
    return ld.with_landing_date(std, "fetched_at").select(*LANDING_SCHEMA.fieldNames())


def check_landing_contract(df: DataFrame) -> None:
    """Landed trips must carry the standardized time and zone columns and no
    source-specific time columns."""
    required = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"landed trips lack columns {missing}")
    forbidden = [c for c in df.columns if c.startswith(("tpep_", "lpep_"))]
    if forbidden:
        raise ValueError(f"landed trips still carry {forbidden}")


def land_trips(trips: DataFrame, root: str, dataset: str = "nyc_taxi") -> str:
    """Append standardized trips to ``<root>/landing_area/<dataset>`` and
    fail when nothing landed."""
    rows = landed_trip_rows(trips)
    check_landing_contract(rows)
    path = ld.write_landing(rows, root, dataset)
    if read_landed_trips(trips.sparkSession, path).isEmpty():
        raise ValueError("no trips landed")
    return path


def read_landed_trips(spark: SparkSession, landing_path: str, with_filename: bool = False) -> DataFrame:
    return ld.read_landing(spark, landing_path, LANDING_SCHEMA, with_filename=with_filename)


def export_to_lake(trips: DataFrame, lake_path: str) -> None:
    """Append standardized trips to a lake table partitioned by taxi type and
    the file's year and month. Not idempotent: exporting twice doubles rows."""
    std = standardize_trips(trips, passthrough=("year", "month"))
    std.write.mode("append").partitionBy("taxi_type", "year", "month").parquet(lake_path)


# ---------------------------------------------------------------- raw


def raw_trips(landed: DataFrame) -> DataFrame:
    """Landed rows under warehouse names and types (``_filename`` kept)."""
    if "_filename" not in landed.columns:
        landed = landed.withColumn("_filename", F.lit(None).cast("string"))
    return landed.select(
        F.col("VendorID").alias("vendor_id"),
        "taxi_type",
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        F.col("RatecodeID").alias("rate_code_id"),
        "store_and_fwd_flag",
        F.col("PULocationID").cast("bigint").alias("pu_location_id"),
        F.col("DOLocationID").cast("bigint").alias("do_location_id"),
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
        "airport_fee",
        "_filename",
        "year",
        "month",
        "day",
    )


_RAW_TYPES = {
    "vendor_id": T.LongType(), "taxi_type": T.StringType(), "pickup_datetime": T.TimestampNTZType(),
    "dropoff_datetime": T.TimestampNTZType(), "store_and_fwd_flag": T.StringType(), "pu_location_id": T.LongType(),
    "do_location_id": T.LongType(), "payment_type": T.LongType(), "_filename": T.StringType(),
    "year": T.IntegerType(), "month": T.IntegerType(), "day": T.IntegerType(),
}
RAW_SCHEMA = T.StructType([T.StructField(c, _RAW_TYPES.get(c, T.DoubleType())) for c in RAW_COLUMNS])


def read_raw_trips(spark: SparkSession, raw_path: str) -> DataFrame | None:
    if not storage.table_exists(spark, raw_path):
        return None
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*RAW_COLUMNS)


def load_raw_trips(spark: SparkSession, landing_path: str, raw_path: str) -> DataFrame:
    """One incremental run of the raw trip table.

    Reads only landing partitions at or after the target's largest
    (year, month, day) (everything for an empty target), then deletes
    target rows whose (vendor_id, pickup_datetime, _filename) is in the
    batch and inserts the batch, rewriting only the touched partitions."""
    target = read_raw_trips(spark, raw_path)
    wm = inc.partition_watermark(target)
    landed = inc.scan_since_partition(read_landed_trips(spark, landing_path, with_filename=True), wm)
    batch = raw_trips(landed).select(*RAW_COLUMNS)
    storage.upsert_partitions(batch, raw_path, RAW_KEYS, ["year", "month", "day"])
    return read_raw_trips(spark, raw_path)


# ---------------------------------------------------------------- staged


def stage_trips(raw: DataFrame) -> DataFrame:
    """Clean raw trips, floor and default measures, add duration and labels."""
    valid = (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & F.col("pu_location_id").isNotNull()
        & F.col("do_location_id").isNotNull()
        & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
        & (F.col("trip_distance") > 0)
        & (F.col("total_amount") > 0)
    )
    payment = F.lit("Unknown")
    for code, name in reversed(PAYMENT_TYPE_NAMES.items()):
        payment = F.when(F.col("payment_type") == code, F.lit(name)).otherwise(payment)
    rate_int = F.rint(F.col("rate_code_id"))
    rate = F.lit("Unknown")
    for code, name in reversed(RATE_CODE_NAMES.items()):
        rate = F.when(rate_int == float(code), F.lit(name)).otherwise(rate)
    micros = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime)")
    return (
        raw.where(valid)
        .withColumns(
            {
                "passenger_count": F.greatest(F.col("passenger_count"), F.lit(0.0)),
                "trip_distance": F.greatest(F.col("trip_distance"), F.lit(0.0)),
                "congestion_surcharge": F.coalesce(F.col("congestion_surcharge"), F.lit(0.0)),
                "airport_fee": F.coalesce(F.col("airport_fee"), F.lit(0.0)),
                "store_and_fwd_flag": F.coalesce(F.col("store_and_fwd_flag") == "Y", F.lit(False)),
                "trip_duration_minutes": micros.cast("double") / F.lit(60_000_000.0),
                "payment_type_name": payment,
                "rate_code_name": rate,
            }
        )
        .select(*STAGE_COLUMNS)
    )


# ---------------------------------------------------------------- conformed


def trip_id(df: DataFrame):
    """Lower-case hex MD5 of the trip's identifying fields joined by '|',
    NULL printed as ''."""
    parts = [
        F.col("taxi_type"),
        timestamp_text("pickup_datetime"),
        timestamp_text("dropoff_datetime"),
        F.col("pu_location_id").cast("string"),
        F.col("do_location_id").cast("string"),
        number_text("total_amount"),
    ]
    return F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]))


def trip_fact(staged: DataFrame) -> DataFrame:
    """Conformed trip fact with ``trip_id`` and pickup date, hour and weekday
    (0 = Sunday). Exact repeats share a trip_id."""
    return staged.withColumns(
        {
            "trip_id": trip_id(staged),
            "trip_date": F.to_date("pickup_datetime"),
            "pickup_hour": F.hour("pickup_datetime").cast("int"),
            "pickup_dow": (F.dayofweek("pickup_datetime") - 1).cast("int"),
        }
    ).select(*FACT_COLUMNS)


def trip_fact_from_source(trips: DataFrame) -> DataFrame:
    """The trip fact of a full build from downloaded trips, as one lazy plan:
    landing, raw, staged and conformed layers fused by Catalyst."""
    return trip_fact(stage_trips(raw_trips(landed_trip_rows(trips))))


# ---------------------------------------------------------------- marts


def _exact(c: str):
    return F.col(c).cast(EXACT)


def _r2(c):
    return F.round(c, 2).cast("double")


def taxi_daily_summary(fact: DataFrame) -> DataFrame:
    """Daily mart per (trip_date, taxi_type, landing year, month, day)."""
    sum_min = F.sum(_exact("trip_duration_minutes"))
    sum_dist = F.sum(_exact("trip_distance"))
    # narrow enough that the quotient keeps its decimals and is rounded once
    narrow = lambda c: c.cast("decimal(20,8)")
    speed = F.when(sum_min > 0, narrow(sum_dist) * F.lit(60) / narrow(sum_min))
    return (
        fact.groupBy("trip_date", "taxi_type", "year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("passenger_count").cast("double").alias("total_passengers"),
            _r2(sum_dist).alias("total_miles"),
            _r2(F.avg(_exact("trip_distance"))).alias("avg_trip_miles"),
            _r2(F.avg(_exact("trip_duration_minutes"))).alias("avg_trip_duration_min"),
            _r2(F.sum(_exact("total_amount"))).alias("total_revenue"),
            _r2(F.avg(_exact("total_amount"))).alias("avg_fare"),
            _r2(F.sum(_exact("tip_amount"))).alias("total_tips"),
            _r2(F.avg(_exact("tip_amount"))).alias("avg_tip"),
            _r2(F.sum(_exact("congestion_surcharge"))).alias("total_congestion_surcharge"),
            _r2(F.sum(_exact("airport_fee"))).alias("total_airport_fees"),
            _r2(speed).alias("avg_speed_mph"),
            F.count_if(F.col("payment_type") == 1).alias("credit_card_trips"),
            F.count_if(F.col("payment_type") == 2).alias("cash_trips"),
        )
        .orderBy("trip_date", "taxi_type", "year", "month", "day")
    )


def taxi_zone_stats(fact: DataFrame) -> DataFrame:
    """Monthly pickup-zone mart; the busiest hour and weekday take the
    smallest value on ties."""
    return (
        fact.groupBy("year", "month", "taxi_type", "pu_location_id")
        .agg(
            F.count(F.lit(1)).alias("pickup_trips"),
            _r2(F.sum(_exact("trip_distance"))).alias("pickup_total_miles"),
            _r2(F.avg(_exact("trip_distance"))).alias("pickup_avg_miles"),
            _r2(F.sum(_exact("total_amount"))).alias("pickup_total_revenue"),
            _r2(F.avg(_exact("total_amount"))).alias("pickup_avg_fare"),
            _r2(F.avg(_exact("trip_duration_minutes"))).alias("pickup_avg_duration_min"),
            F.mode("pickup_hour", deterministic=True).cast("int").alias("peak_pickup_hour"),
            F.mode("pickup_dow", deterministic=True).cast("int").alias("peak_pickup_dow"),
        )
        .orderBy("year", "month", "taxi_type", F.desc("pickup_trips"), "pu_location_id")
    )


def trip_charge_arithmetic(fact: DataFrame) -> DataFrame:
    """NULL-safe surcharge total, net amount after tips and tolls, tip share."""
    return fact.select(
        "trip_id",
        safe_add("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee")
        .cast("double")
        .alias("surcharges"),
        safe_subtract("total_amount", "tip_amount", "tolls_amount").cast("double").alias("net_amount"),
        safe_divide("tip_amount", "fare_amount").alias("tip_share"),
    )


DEDUP_COLUMNS = [
    "trip_id", "taxi_type", "vendor_id", "year", "month", "day", "trip_date", "pu_location_id",
    "do_location_id", "payment_type", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "trip_duration_minutes", "fare_amount", "tip_amount", "total_amount",
]


def dedup_trips(fact: DataFrame, columns: list[str] = DEDUP_COLUMNS) -> DataFrame:
    """One row per trip_id, the earliest landed (smallest year, month, day).

    ``min_by`` keeps a whole row and aggregates partially before the
    shuffle, so repeated trips collapse map-side."""
    rest = [c for c in columns if c != "trip_id"]
    picked = fact.groupBy("trip_id").agg(
        F.min_by(F.struct(*rest), F.struct("year", "month", "day")).alias("r")
    )
    return picked.select("trip_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def distance_buckets(staged: DataFrame, lo: float = 0.0, hi: float = 20.0, n: int = 10) -> DataFrame:
    """Trips per taxi type and equal-width distance bucket."""
    return (
        staged.groupBy("taxi_type", width_bucket("trip_distance", lo, hi, n).alias("distance_bucket"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def code_frequencies(raw: DataFrame) -> DataFrame:
    """How often every value of the coded columns occurs per taxi type, most
    frequent first: what a list of accepted values has to cover."""
    long = unpivot_columns(raw, ["taxi_type"], columns=CODED_COLUMNS, field_name="field")
    counted = group_by_ordinals(long, 3, F.count(F.lit(1)).alias("trips"))
    return sort_report(counted, [("taxi_type", "asc"), ("field", "asc"), ("trips", "desc"), ("value", "asc")])


def zone_payment_mix(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone with one column for every payment type that
    occurs, the most frequent first."""
    found = [r[0] for r in column_values(fact, "payment_type_name", "payment_type_name is not null").collect()]
    names = ["trips_" + re.sub(r"\W+", "_", name.lower()) for name in found]
    return pivot_values(fact, ["pu_location_id"], "payment_type_name", found, else_value=F.lit(0), aliases=names)


def late_arrivals(staged: DataFrame) -> DataFrame:
    """Per landing date and taxi type: trips, and those that incremental runs
    never stage because a newer pickup landed on an earlier date.

    The newest pickup before each date is a running maximum over one row per
    date. That table grows with the calendar, not with the trips, and is
    broadcast to them."""
    landed = ["year", "month", "day"]
    earlier = Window.orderBy(*landed).rowsBetween(Window.unboundedPreceding, -1)
    seen = staged.groupBy(*landed).agg(F.max("pickup_datetime").alias("newest")).withColumn("seen", F.max("newest").over(earlier))
    late = F.coalesce(F.col("pickup_datetime") < F.col("seen"), F.lit(False))
    return staged.join(F.broadcast(seen.drop("newest")), landed).groupBy(*landed, "taxi_type").agg(
        F.count("*").alias("trips"),
        F.count_if(late).alias("late_trips"),
        _r2(F.coalesce(F.sum(F.when(late, _exact("total_amount"))), F.lit(0))).alias("late_revenue"),
        F.min(F.when(late, F.col("pickup_datetime"))).alias("oldest_late_pickup"),
    )


# ---------------------------------------------------------------- jobs over a source folder


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(source_staged_trips(spark, root))


def custom_step_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage the landed trips with a user's step in between; here the step
    passes them on as they are."""
    landed = raw_trips(landed_trip_rows(read_source(spark, root, "taxi_trips")))
    return stage_trips(run_step(landed, identity, "raw_trips", not_null=["taxi_type", "pickup_datetime", "dropoff_datetime"]))


def source_trip_fact(spark: SparkSession, root: str) -> DataFrame:
    return trip_fact_from_source(read_source(spark, root, "taxi_trips"))


def source_staged_trips(spark: SparkSession, root: str) -> DataFrame:
    return stage_trips(raw_trips(landed_trip_rows(read_source(spark, root, "taxi_trips"))))


def ingest_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """Standardize the downloaded trips and land them by download date;
    returns the landed rows read back."""
    run = storage.new_run_dir(spark, "taxi_ingest_landing")
    path = land_trips(read_source(spark, root, "taxi_trips"), run)
    return read_landed_trips(spark, path)


LAKE_COLUMNS = [f for f in LANDING_SCHEMA.fieldNames() if f != "day"]


def lake_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Export all standardized trips once into an empty lake location and
    read the table back (partition columns come back as columns)."""
    lake = storage.new_run_dir(spark, "taxi_lake_export") + "/lake"
    export_to_lake(read_source(spark, root, "taxi_trips"), lake)
    return spark.read.parquet(lake).select(*LAKE_COLUMNS)


def raw_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the trips, then load the raw table incrementally from the
    landing tree into an empty target."""
    run = storage.new_run_dir(spark, "taxi_raw_load")
    path = land_trips(read_source(spark, root, "taxi_trips"), run)
    return load_raw_trips(spark, path, f"{run}/raw_trips")


def landing_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest landed (year, month, day) partition of the trip landing area."""
    run = storage.new_run_dir(spark, "landing_partition_watermark")
    path = land_trips(read_source(spark, root, "taxi_trips"), run)
    y, m, d = inc.partition_watermark(read_landed_trips(spark, path))
    return spark.createDataFrame([(y, m, d)], "year int, month int, day int")


def stage_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return source_staged_trips(spark, root)


def trip_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return source_trip_fact(spark, root)


def daily_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return taxi_daily_summary(source_trip_fact(spark, root))


def zone_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return taxi_zone_stats(source_trip_fact(spark, root))


def charge_arithmetic_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_charge_arithmetic(source_trip_fact(spark, root))


def dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup_trips(source_trip_fact(spark, root))


def distance_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    return distance_buckets(source_staged_trips(spark, root))


def median_impute_job(spark: SparkSession, root: str) -> DataFrame:
    from layerwise.operators.cleaning import impute_upper_median

    return impute_upper_median(read_source(spark, root, "taxi_trips"))


def expression_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose total amount is below the fare (NULL passes)."""
    from layerwise.operators.quality import check_expression

    fact = source_trip_fact(spark, root)
    return check_expression(fact, F.col("total_amount") >= F.col("fare_amount")).select(
        "trip_id", "fare_amount", "total_amount"
    )


def recency_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Taxi types without a trip in the 30 days before the run."""
    return check_recency(source_trip_fact(spark, root), "pickup_datetime", dt.datetime(2025, 1, 10), 30, ["taxi_type"])


def code_frequencies_job(spark: SparkSession, root: str) -> DataFrame:
    return code_frequencies(raw_trips(landed_trip_rows(read_source(spark, root, "taxi_trips"))))


def zone_payment_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_payment_mix(source_trip_fact(spark, root))


def rate_code_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips carrying the unknown rate code 99."""
    from layerwise.operators.quality import check_not_accepted_values

    return check_not_accepted_values(source_staged_trips(spark, root), "rate_code_id", [99.0])
