"""Tables loaded in several runs equal those loaded at once, and a repeated
run changes nothing."""
import datetime as dt
import os

from pyspark.sql import functions as F

from layerwise.operators.calendar import dim_date
from layerwise.plans import mapfeatures as M
from layerwise.plans import taxi, zonal
from layerwise.sources import storage


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_trips_in_two_runs(spark, scratch, data_dir):
    raw = taxi.raw_trips(taxi.landed_trip_rows(spark.read.parquet(os.path.join(data_dir, "sf0.001", "taxi_trips.parquet"))))
    middle = raw.agg(F.percentile_approx("pickup_datetime", 0.5).alias("m")).first()["m"]

    def run(source):
        staged = storage.load_since(source, f"{scratch}/staged", "pickup_datetime", taxi.STAGE_KEYS, taxi.stage_trips)
        return staged, storage.load_since(staged, f"{scratch}/fact", "pickup_datetime", ["trip_id"], taxi.trip_fact)

    first = run(raw.where(F.col("pickup_datetime") <= F.lit(middle)))[1].count()
    full = rows(taxi.trip_fact(taxi.stage_trips(raw)))
    assert 0 < first < len(full)
    for _ in range(2):
        staged, fact = run(raw)
        assert rows(staged) == rows(taxi.stage_trips(raw))
        assert rows(fact) == full


def test_zonal_fact_in_two_runs(spark, scratch):
    wards = spark.createDataFrame([("1", "k1"), ("2", "k2")], "ma_xa string, sk_ward string")
    days = [dt.date(2024, 1, d) for d in (1, 17)] + [dt.date(2024, 2, 2)]
    stats = spark.createDataFrame(
        [(d, w, 0.5, 0.1, 0.9, 0.3, 0.7, 10 + i) for i, d in enumerate(days) for w in ("1", "2", "unknown")],
        "image_date date, ma_xa string, ndvi_mean double, ndvi_min double, ndvi_max double, ndvi_p25 double, ndvi_p75 double, pixel_count long",
    )
    build = lambda new: zonal.fact_ndvi(new, wards, dim_date(spark))
    run = lambda source: storage.load_since(source, f"{scratch}/ndvi", "image_date", ["sk_ndvi"], build)
    assert run(stats.where(F.col("image_date") <= F.lit(days[1]))).count() == 4
    assert rows(run(stats)) == rows(build(stats)) == rows(run(stats))
    # what came before the newest day is not read again
    assert rows(run(stats.withColumn("pixel_count", F.lit(99).cast("long"))).groupBy("pixel_count").count()) == [(10, 2), (11, 2), (99, 2)]


def square(x, y, d):
    return f"POLYGON (({x} {y}, {x + d} {y}, {x + d} {y + d}, {x} {y + d}, {x} {y}))"


def test_map_facts_in_two_runs(spark, scratch):
    # made-up wards, places and land features
    wards = spark.createDataFrame([("1", "k1", square(0, 0, 1)), ("2", "k2", square(1, 0, 1))], "ma_xa string, sk_ward string, geometry_wkt string")
    dates = dim_date(spark)
    place = lambda i, category, x, day: (i, f"place {i}", category, None, None, None, 0.5, x, f"POINT ({x} 0.5)", 2024, 3, day)
    places = spark.createDataFrame(
        [place("a", "food", 0.5, 1), place("b", "food", 0.5, 1), place("c", "food", 0.2, 2), place("d", "shop", 5.0, 2),
         place("a", "food", 1.5, 9), place("b", None, 0.5, 9), place("e", "shop", 1.2, 9)],
        "id string, place_name string, primary_category string, address string, phone string, social_link string, "
        "latitude double, longitude double, geometry_wkt string, year int, month int, day int",
    )
    part = lambda i, shape, day: (i, "land", "forest", f"land {i}", 0.5, 0.5, shape, 2024, 3, day)
    land = spark.createDataFrame(
        [part("x", square(0.5, 0.2, 0.8), 1), part("y", square(0.1, 0.1, 0.2), 2), part("x", square(1.2, 0.2, 0.3), 9)],
        "id string, subtype string, class string, land_name string, latitude double, longitude double, geometry_wkt string, year int, month int, day int",
    )
    categories, classes = M.dim_place_category(places), M.dim_land_class(land)
    for name, load, full, source in (
        ("place", M.load_fact_place, M.fact_place, places), ("land", M.load_fact_land_feature, M.fact_land_feature, land),
    ):
        dimension = categories if name == "place" else classes
        table = f"{scratch}/{name}"
        for seen in (source.where("day < 5"), source, source):
            storage.write_table(load(seen, storage.read_table(spark, table), wards, dimension, dates), table)
            assert rows(storage.read_table(spark, table)) == rows(full(seen, wards, dimension, dates))
    assert {(r.place_id, r.ma_xa) for r in storage.read_table(spark, f"{scratch}/place").collect()} == {("a", "2"), ("c", "1"), ("d", None), ("e", "2")}
    assert {(r.land_feature_id, r.ma_xa) for r in storage.read_table(spark, f"{scratch}/land").collect()} == {("x", "2"), ("y", "1")}
