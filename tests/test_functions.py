import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerwise.functions import scalar as S


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_surrogate_key_separates_null_and_empty(spark):
    keys = one(spark, S.surrogate_key("a", "b"), [("x", None), ("x", ""), ("x", None)], "a string, b string")
    assert keys[0] == keys[2] and keys[0] != keys[1]
    legacy = one(spark, S.surrogate_key("a", "b", nulls_as_empty=True), [("x", None), ("x", "")], "a string, b string")
    assert legacy[0] == legacy[1]


def test_safe_arithmetic(spark):
    rows = [(1.0, None, 2.0), (None, None, None)]
    assert one(spark, S.safe_add("a", "b", "c"), rows, "a double, b double, c double") == [3.0, 0.0]
    assert one(spark, S.safe_subtract("a", "b", "c"), rows, "a double, b double, c double") == [-1.0, 0.0]
    assert one(spark, S.safe_divide("a", "c"), [(1.0, 0.0, 0.0), (1.0, 0.0, 4.0), (None, 0.0, 2.0)], "a double, b double, c double") == [None, 0.25, None]


def test_width_bucket_edges(spark):
    xs = [(-1.0,), (0.0,), (1.9,), (2.0,), (19.99,), (20.0,), (100.0,), (None,)]
    got = one(spark, S.width_bucket("x", 0.0, 20.0, 10), xs, "x double")
    assert got == [0, 1, 1, 2, 10, 11, 11, None]
    assert one(spark, S.width_bucket("x", 1.0, 11.0, 5), [(3.0,)], "x double") == [2]


def test_url_parts(spark):
    rows = [("https://www.example.com:8080/a/b?ref=map&x=1",), ("android-app://host.example/p",), ("bare.example",), ("http://h.example?ref=",)]
    assert one(spark, S.url_host("u"), rows, "u string") == ["www.example.com:8080", "host.example", "bare.example", "h.example"]
    assert one(spark, S.url_path("u"), rows, "u string") == ["a/b", "/host.example/p", "bare.example", "h.example"]
    assert one(spark, S.url_parameter("u", "ref"), rows, "u string") == ["map", None, None, ""]


def test_text_helpers(spark):
    # made-up store names and addresses
    rows = [("  (Cửa hàng*) \tAn\nBình ",), ("no digits",), ("Số 12A/34 đường",)]
    assert one(spark, S.clean_text("s"), rows, "s string")[0] == "Cửa hàng AnBình"
    assert one(spark, S.extract_number("s"), rows, "s string") == [None, None, 12]
    assert one(spark, S.split_change("s"), [("1.5 (2.3%)",), ("| 4 |",)], "s string") == [["1.5", "2.3"], ["4"]]


def test_parse_date_fails_on_bad_text(spark):
    ok = one(spark, S.parse_date("s", "yyyy"), [("2023",)], "s string")
    assert ok == [dt.datetime(2023, 1, 1)]
    assert one(spark, S.reformat_date("s", "yyyy", "dd/MM/yyyy"), [("2023",)], "s string") == ["01/01/2023"]
    with pytest.raises(Exception):
        spark.createDataFrame([("20x3",)], "s string").select(S.parse_date("s", "yyyy")).collect()


def test_number_and_timestamp_text(spark):
    nums = one(spark, S.number_text("x"), [(12.5,), (12.0,), (7.25,), (1e7,), (0.1,)], "x double")
    assert nums == ["12.5", "12", "7.25", "10000000", "0.1"]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),), (dt.datetime(2024, 1, 2, 3, 4, 5, 500000),)], "t timestamp_ntz")
    assert [r[0] for r in ts.select(S.timestamp_text("t")).collect()] == ["2024-01-02 03:04:05", "2024-01-02 03:04:05.5"]


def test_haversine(spark):
    km = one(spark, S.haversine_distance("a", "b", "c", "d", unit="km"), [(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    assert km[0] == pytest.approx(111.195, abs=0.01)
    mi = one(spark, S.haversine_distance("a", "b", "c", "d"), [(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    assert mi[0] == pytest.approx(111.195 / 1.609344, abs=0.01)
