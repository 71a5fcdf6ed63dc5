"""Runs day by day end with the tables of one load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerwise.plans import daily
from layerwise.sources import storage


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.fixture()
def sources(spark, data_dir):
    """Trips of three downloads, all wards, and pixels of which some land late."""
    every = daily.arrivals(spark, f"{data_dir}/sf0.001")
    trips = every["taxi_trips"].where(F.col("landed").isin([dt.date(2024, 7, 4), dt.date(2024, 8, 4), dt.date(2024, 8, 5)]))
    late = F.when((F.col("lon") * 800).cast("int") % 3 == 0, dt.date(2025, 8, 1)).otherwise(F.col("landed"))
    pixels = every["ndvi_pixels"].where("image_date < '2024-03-01'").withColumn("landed", late)
    return {"taxi_trips": trips, "ward_features": every["ward_features"].where("_filename not like '%2025-10%'"), "ndvi_pixels": pixels}


def test_broken_runs_resume_and_late_pixels_load(spark, scratch, sources, monkeypatch):
    whole = daily.DailyWarehouse(sources, f"{scratch}/whole")
    whole.run(dt.date(2025, 12, 31))

    record, calls = daily.Ledger.record, []

    def breaks(self, table, dates, basis):
        calls.append(table)
        if calls.count("stg/trips") == 2 and table == "stg/trips" or table == "stg/ndvi" and calls.count(table) == 1:
            raise ConnectionError("lost while the load was written down")
        record(self, table, dates, basis)

    monkeypatch.setattr(daily.Ledger, "record", breaks)
    for _ in range(2):
        with pytest.raises(ConnectionError):
            daily.bring_up_to_date(sources, f"{scratch}/daily")
    summary = {r.table_name: r for r in daily.bring_up_to_date(sources, f"{scratch}/daily").collect()}
    by_day = daily.DailyWarehouse(sources, f"{scratch}/daily")
    assert not by_day.run(dt.date(2025, 12, 31))  # nothing is left

    stats = ["image_date", "ma_xa", "ndvi_mean", "ndvi_p25", "pixel_count"]
    assert rows(by_day.parts("stg/ndvi"), *stats) == rows(whole.parts("stg/ndvi"), *stats)
    trips = ["trip_id", "landed", "total_amount"]
    assert rows(by_day.parts("bdh/trips"), *trips) == rows(whole.parts("bdh/trips"), *trips)

    # made from the definition: a trip is late if a newer pickup landed earlier
    from layerwise.plans import taxi

    staged = taxi.stage_trips(taxi.raw_trips(taxi.landed_trip_rows(sources["taxi_trips"])))
    late = taxi.late_arrivals(staged).agg(F.sum("trips"), F.sum("late_trips")).first()
    assert summary["bdh/trips"].row_count == late[0] - late[1] and late[1] > 0
    assert summary["stg/ndvi"].last_landed == dt.date(2025, 8, 1)


def test_one_pass_lands_all_dates_and_tasks_share_a_date(spark, scratch, monkeypatch):
    # trips made up for the test: 1,000 for each of three download days
    measures = ["passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]
    trips = spark.range(0, 3000, 1, 1).selectExpr(
        "1L VendorID", "'yellow' taxi_type", "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(0, 0, id) tpep_pickup_datetime",
        "timestamp_ntz '2024-01-01 00:10:00' + make_dt_interval(0, 0, id) tpep_dropoff_datetime", *(f"5D {m}" for m in measures),
        "'N' store_and_fwd_flag", "1L PULocationID", "2L DOLocationID", "1L payment_type",
        "timestamp_ntz '2024-02-01 09:00:00' + make_dt_interval(id div 1000) fetched_at", "to_date(fetched_at) landed",
    )
    monkeypatch.setattr(daily, "ROWS_A_FILE", 200)
    loads, record = [], daily.Ledger.record
    monkeypatch.setattr(daily.Ledger, "record", lambda self, table, dates, basis: (loads.append((table, len(dates))), record(self, table, dates, basis)))
    summary = {r.table_name: r.row_count for r in daily.bring_up_to_date({"taxi_trips": trips}, scratch).collect()}

    assert summary == {"landing/taxi_trips": 3000, "stg/trips": 3000, "bdh/trips": 3000}
    assert loads == [("landing/taxi_trips", 3)] + [("stg/trips", 1), ("bdh/trips", 1)] * 3
    files = storage.list_files(spark, scratch, ".parquet")
    for table in ("stg/trips", "bdh/trips"):
        assert [sum(f"/{table}/landed=2024-02-0{day}/" in f for f in files) for day in (1, 2, 3)] == [5, 5, 5]
