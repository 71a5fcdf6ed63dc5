import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from layerwise.plans import reference_sql, taxi
from layerwise.sources import storage

TRIP_COLUMNS = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, passenger_count double, "
    "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double, "
    "taxi_type string, year int, month int, source_file string, fetched_at timestamp_ntz"
)


def trip(taxi_type="yellow", pickup=dt.datetime(2024, 1, 5, 8, 0), minutes=12, dist=2.5, fare=10.0, total=12.5,
         passengers=1.0, rate=1.0, flag="N", pu=132, do=48, pay=1, fetched=dt.datetime(2024, 2, 3, 10, 0), tip=2.0):
    drop = None if pickup is None else pickup + dt.timedelta(minutes=minutes)
    y = taxi_type == "yellow"
    return (1, pickup if y else None, drop if y else None, None if y else pickup, None if y else drop, passengers,
            dist, rate, flag, pu, do, pay, fare, 0.5, 0.5, tip, 0.0, 0.3, total, None, None, taxi_type, 2024, 1,
            "f.parquet", fetched)


def test_stage_and_fact_rules(spark):
    rows = [
        trip(),
        trip(taxi_type="green", passengers=None, rate=99.0, flag=None, pay=0),
        trip(minutes=0),              # dropoff not after pickup
        trip(dist=0.0),               # no distance
        trip(fare=-3.0, total=-3.0),  # refund
        trip(pickup=None),            # no time
        trip(pu=None),                # no zone
        trip(total=0.0),              # kept on landing, dropped by staging
    ]
    src = spark.createDataFrame(rows, TRIP_COLUMNS)
    landed = taxi.landed_trip_rows(src)
    assert landed.count() == 3
    staged = taxi.stage_trips(taxi.raw_trips(landed)).orderBy("taxi_type").collect()
    assert len(staged) == 2
    green, yellow = staged
    assert green.passenger_count == 0.0 and green.store_and_fwd_flag is False
    assert green.rate_code_name == "Unknown" and green.payment_type_name == "Unknown"
    assert yellow.trip_duration_minutes == 12.0 and yellow.rate_code_name == "Standard"
    assert (yellow.year, yellow.month, yellow.day) == (2024, 2, 3)
    fact = taxi.trip_fact(taxi.stage_trips(taxi.raw_trips(landed))).where("taxi_type = 'yellow'").first()
    import hashlib
    text = "yellow|2024-01-05 08:00:00|2024-01-05 08:12:00|132|48|12.5"
    assert fact.trip_id == hashlib.md5(text.encode()).hexdigest()
    assert (fact.pickup_hour, fact.pickup_dow, fact.trip_date) == (8, 5, dt.date(2024, 1, 5))


def test_unsupported_taxi_type_fails(spark):
    src = spark.createDataFrame([trip(taxi_type="limo")], TRIP_COLUMNS)
    with pytest.raises(Exception):
        taxi.landed_trip_rows(src).collect()


def test_zone_mode_tie_takes_smallest(spark):
    hours = [3, 3, 1, 1, 2]
    rows = [trip(pickup=dt.datetime(2024, 1, 1, h, 0)) for h in hours]
    fact = taxi.trip_fact_from_source(spark.createDataFrame(rows, TRIP_COLUMNS))
    assert taxi.taxi_zone_stats(fact).first().peak_pickup_hour == 1


def test_dedup_keeps_earliest_landing(spark):
    rows = [trip(fetched=dt.datetime(2024, 3, 1)), trip(fetched=dt.datetime(2024, 2, 1)), trip(fetched=dt.datetime(2024, 2, 1))]
    out = taxi.dedup_trips(taxi.trip_fact_from_source(spark.createDataFrame(rows, TRIP_COLUMNS))).collect()
    assert len(out) == 1 and (out[0].month, out[0].day) == (2, 1)


def test_median_impute_upper_median(spark):
    from layerwise.operators.cleaning import impute_upper_median

    df = spark.createDataFrame([(1.0, "a", None), (2.0, "b", None), (3.0, "c", None), (4.0, "d", None), (None, "e", None)], "x double, s string, n double")
    out = impute_upper_median(df).collect()
    assert [r.x for r in out] == [1.0, 2.0, 3.0, 4.0, 3.0] and all(r.n is None for r in out) and out[0].__fields__ == ["x", "n"]


def test_staged_loads_equal_one_full_load(spark, scratch):
    rows = [trip(pickup=dt.datetime(2024, 1, d, 9), fetched=dt.datetime(2024, 2, d, 1)) for d in range(1, 6)]
    rows += [trip(pickup=dt.datetime(2024, 1, 2, 9), fetched=dt.datetime(2024, 2, 2, 1))]  # exact repeat
    src = spark.createDataFrame(rows, TRIP_COLUMNS)
    early, late = src.where("fetched_at < '2024-02-04'"), src.where("fetched_at >= '2024-02-04'")
    staged_root, full_root = f"{scratch}/staged", f"{scratch}/full"
    land1 = taxi.land_trips(early, staged_root)
    taxi.load_raw_trips(spark, land1, f"{staged_root}/raw")
    key = lambda df: sorted((r.vendor_id, r.pickup_datetime, r.year, r.month, r.day) for r in df.collect())
    taxi.land_trips(late, staged_root)
    staged = key(taxi.load_raw_trips(spark, land1, f"{staged_root}/raw"))
    again = key(taxi.load_raw_trips(spark, land1, f"{staged_root}/raw"))
    full = key(taxi.load_raw_trips(spark, taxi.land_trips(src, full_root), f"{full_root}/raw"))
    assert staged == full == again
    assert len(staged) == 6


@pytest.mark.parametrize("name", ["taxi_daily_summary", "taxi_zone_stats", "trip_distance_buckets"])
def test_marts_match_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW taxi_trips AS SELECT * FROM read_parquet('{root}/taxi_trips.parquet')")
    expected = con.execute(reference_sql.load(reference_sql.QUERY_SQL[name])).fetchall()
    job = {"taxi_daily_summary": taxi.daily_summary_job, "taxi_zone_stats": taxi.zone_stats_job,
           "trip_distance_buckets": taxi.distance_buckets_job}[name]
    got = [tuple(r) for r in job(spark, root).collect()]
    assert len(got) == len(expected)
    norm = lambda rows: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=str)
    for a, b in zip(norm(got), norm(expected)):
        for x, y in zip(a, b):
            assert x == pytest.approx(y, abs=0.011) if isinstance(x, float) else x == y


def test_monthly_files_are_tagged_and_audited(spark, scratch):
    at = [dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 1, 5, 9), dt.datetime(2024, 2, 1, 9)]
    columns = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID {0}, DOLocationID {0}, fare_amount double"
    yellow = [(at[0], at[1], 1, 2, 5.0), (at[2], at[2] + dt.timedelta(hours=1), 1, 2, 5.0), (at[1], at[0], 1, 2, 5.0)]
    for name, kind, rows in [("yellow_tripdata_2024-01", "int", yellow), ("yellow_tripdata_2024-02", "long", yellow[2:])]:
        renamed = {"pickup_datetime": "tpep_pickup_datetime", "dropoff_datetime": "tpep_dropoff_datetime"}
        spark.createDataFrame(rows, columns.format(kind)).withColumnsRenamed(renamed).write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([(at[0], at[1], 7)], "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, trip_type int").write.parquet(f"{scratch}/green_tripdata_2024-01.parquet")
    files = taxi.scan_trip_files(spark, scratch, [("yellow", 2024, 1), ("yellow", 2024, 2)])
    assert sorted(map(tuple, taxi.trip_file_audit(files).collect())) == [("yellow", 2024, 1, 3, 2, 1), ("yellow", 2024, 2, 1, 0, 0)]
    green = taxi.scan_trip_files(spark, scratch, [("green", 2024, 1)])
    assert taxi.trip_file_audit(green).first()["kept_rows"] == 1
    with pytest.raises(ValueError, match="boat"):
        taxi.scan_trip_files(spark, scratch, [("boat", 2024, 1)])


def test_code_frequencies_and_payment_mix(spark):
    raw = spark.createDataFrame([("green", 1, 1.0, 2, "N"), ("green", 2, 1.0, None, "N"), ("green", 2, 99.0, 1, "Y")], "taxi_type string, vendor_id int, rate_code_id double, payment_type int, store_and_fwd_flag string")
    got = [(r["field"], r["value"], r["trips"]) for r in taxi.code_frequencies(raw).collect()]
    assert got == [
        ("payment_type", "1", 1), ("payment_type", "2", 1), ("payment_type", None, 1), ("rate_code_id", "1.0", 2), ("rate_code_id", "99.0", 1),
        ("store_and_fwd_flag", "N", 2), ("store_and_fwd_flag", "Y", 1), ("vendor_id", "2", 2), ("vendor_id", "1", 1),
    ]
    fact = spark.createDataFrame([(1, "Cash"), (1, "No Charge"), (1, "Cash"), (2, None)], "pu_location_id int, payment_type_name string")
    mix = taxi.zone_payment_mix(fact)
    assert mix.columns == ["pu_location_id", "trips_cash", "trips_no_charge"]
    assert sorted(map(tuple, mix.collect())) == [(1, 2, 1), (2, 0, 0)]
