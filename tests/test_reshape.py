from pyspark.sql import functions as F

from layerwise.operators.reshape import pivot_values
from layerwise.plans import zonal


def test_distinct_pivot_counts_and_sums_each_value_once(spark):
    df = spark.createDataFrame([("a", "x", 5), ("a", "x", 5), ("a", "x", 2), ("a", "y", 7), ("b", "y", 1)], "k string, c string, v int")
    for agg, expected in {"sum": {("a", 7, 7), ("b", 0, 1)}, "count": {("a", 3, 2), ("b", 1, 1)}}.items():
        wide = pivot_values(df, ["k"], "c", ["x", "y"], agg=agg, then_value=F.col("v"), distinct=True)
        assert {tuple(r) for r in wide.collect()} == expected


def test_land_cover_shares_are_rounded_once(spark, monkeypatch):
    # 413 of 3997 pixels are 10.33274956 percent
    located = spark.range(3997).select(F.lit(2020).alias("year"), F.lit("w").alias("ma_xa"), F.when(F.col("id") < 413, 1).otherwise(2).alias("class_code"))
    monkeypatch.setattr(zonal, "locate_pixels", lambda *_: located)
    monkeypatch.setattr(zonal.W, "ward_zones", lambda _: None)
    monkeypatch.setattr(zonal.W, "ward_attributes", lambda _: spark.createDataFrame([("w", "n", "1", "p")], "ma_xa string, ten_xa string, ma_tinh string, ten_tinh string"))
    pixels = spark.createDataFrame([], "year int, lon double, lat double, class_code int")
    found = {r.class_code: r.pct_area for r in zonal.landcover_histogram(pixels, None).collect()}
    assert found == {1: 10.3327, 2: 89.6673}
