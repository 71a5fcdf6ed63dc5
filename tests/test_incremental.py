import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerwise.operators import incremental as inc


def test_watermark_is_a_tuple_maximum(spark):
    df = spark.createDataFrame([(2025, 12, 31), (2026, 2, 1), (2025, 12, 1)], "year int, month int, day int")
    assert inc.partition_watermark(df) == (2026, 2, 1)
    assert inc.partition_watermark(df.where(F.lit(False))) == (1900, 1, 1)
    assert inc.partition_watermark(None) == (1900, 1, 1)


def test_scan_since_partition_rereads_boundary_day(spark):
    df = spark.createDataFrame([(2025, 12, 31), (2026, 1, 31), (2026, 2, 1), (2027, 1, 1)], "year int, month int, day int")
    kept = {tuple(r) for r in inc.scan_since_partition(df, (2026, 1, 31)).collect()}
    assert kept == {(2026, 1, 31), (2026, 2, 1), (2027, 1, 1)}


def test_delete_insert_keeps_batch_duplicates(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 2, "old"), (None, 3, "old")], "k string, v int, tag string")
    batch = spark.createDataFrame([("a", 10, "new"), ("a", 11, "new"), (None, 12, "new")], "k string, v int, tag string")
    out = sorted((tuple(r) for r in inc.upsert_delete_insert(target, batch, ["k"]).collect()), key=str)
    assert out == sorted([("b", 2, "old"), ("a", 10, "new"), ("a", 11, "new"), (None, 12, "new")], key=str)
    again = inc.upsert_delete_insert(inc.upsert_delete_insert(target, batch, ["k"]), batch, ["k"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(out, key=str)


def test_filter_since_max_and_empty_target(spark):
    src = spark.createDataFrame([(1,), (5,), (9,)], "x int")
    tgt = spark.createDataFrame([(5,)], "x int")
    assert sorted(r[0] for r in inc.filter_since_max(src, tgt, "x").collect()) == [5, 9]
    assert inc.filter_since_max(src, tgt.where(F.lit(False)), "x").count() == 3


def test_changed_rows_null_safe(spark):
    target = spark.createDataFrame([("w1", None, "x"), ("w2", 7.0, "y")], "k string, pop double, name string")
    source = spark.createDataFrame([("w1", 5.0, "x"), ("w2", 7.0, "renamed"), ("w3", None, "z")], "k string, pop double, name string")
    got = sorted(r["k"] for r in inc.changed_rows(source, target, "k", ["pop"]).collect())
    assert got == ["w1", "w3"]


def test_sync_columns(spark):
    target = spark.createDataFrame([(1, "2", 3.0)], "a int, p string, gone double")
    schema = T.StructType.fromDDL("a int, p bigint, new double")
    row = inc.sync_columns(target, schema).first()
    assert row.asDict() == {"a": 1, "p": 2, "new": None}


def test_pending_range():
    assert inc.pending_range(dt.date(2024, 12, 31), dt.date(2015, 1, 1), dt.date(2025, 1, 5), cap_days=30) == (dt.date(2025, 1, 1), dt.date(2025, 1, 5))
    assert inc.pending_range(dt.date(2024, 1, 1), dt.date(2015, 1, 1), dt.date(2025, 1, 5), cap_days=30) == (dt.date(2024, 1, 2), dt.date(2024, 1, 31))
    assert inc.pending_range(dt.date(2025, 1, 9), dt.date(2015, 1, 1), dt.date(2025, 1, 5)) is None


def test_pending_load_periods(spark):
    from layerwise.plans.zonal import pending_load_periods

    era5 = spark.createDataFrame([(dt.date(2024, 12, 31),)], "observation_date date")
    ndvi = spark.createDataFrame([(dt.date(2024, 12, 18),)], "image_date date")
    lc = spark.createDataFrame([(2023,)], "year int")
    got = {r.dataset: (r.period_start, r.period_end, r.periods) for r in pending_load_periods(spark, era5, ndvi, lc, dt.date(2025, 1, 10)).collect()}
    assert got["era5"] == (dt.date(2025, 1, 1), dt.date(2025, 1, 5), 5)
    assert got["ndvi"] == (dt.date(2024, 12, 19), dt.date(2025, 1, 10), 23)
    assert got["landcover"] == (dt.date(2023, 1, 1), dt.date(2025, 1, 1), 3)
    assert got["weather"] == (dt.date(2024, 1, 11), dt.date(2025, 1, 9), 365)
    empty = pending_load_periods(spark, None, None, None, dt.date(2025, 1, 10)).collect()
    starts = {r.dataset: r.period_start for r in empty}
    assert starts["ndvi"] == dt.date(2015, 1, 1) and starts["landcover"] == dt.date(2015, 1, 1)
    assert "era5" in starts
