import datetime as dt

from pyspark.sql import functions as F

from layerwise.operators import quality as Q


def test_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id int, k string")
    assert Q.check_not_null(df, "k").count() == 1
    assert Q.check_not_null(df, "id").count() == 0
    assert [tuple(r) for r in Q.check_unique(df, "k").collect()] == [("a", 2)]
    assert Q.check_unique(df, "id").count() == 0
    parent = spark.createDataFrame([("b",)], "k string")
    assert Q.check_relationships(df, "k", parent, "k").count() == 2
    assert Q.check_relationships_where(df, "k", parent, "k", from_condition=F.col("id") > 5).count() == 0


def test_value_checks(spark):
    df = spark.createDataFrame([("Xã",), ("xã",), ("Phường ",), (None,), ("Xã",)], "v string")
    got = sorted(tuple(r) for r in Q.check_accepted_values(df, "v", ["Xã", "Phường"]).collect())
    assert got == [("Phường ", 1), ("xã", 1)]
    assert Q.check_not_accepted_values(df, "v", ["Xã"]).count() == 2
    nums = spark.createDataFrame([(-0.3,), (1.01,), (1.02,), (None,)], "x double")
    assert [r[0] for r in Q.check_range(nums, "x", -0.3, 1.01).collect()] == [1.02]
    assert Q.check_expression(spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (None, 1.0)], "t double, f double"), F.col("t") >= F.col("f")).count() == 1


def test_group_checks(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0), ("c", 2.0), ("c", 2.0), ("d", 1.0), ("d", 2.0)], "g string, v double")
    assert [r["g"] for r in Q.check_at_least_one(df, "v", ["g"]).collect()] == ["a"]
    assert sorted(r["g"] for r in Q.check_not_constant(df, "v", ["g"]).collect()) == ["b", "c"]
    assert Q.check_not_null_proportion(df, "v", 0.8).first()[0] == 5 / 7
    assert Q.check_not_null_proportion(df, "v", 0.5).count() == 0
    assert Q.check_unique_combination(df, ["g", "v"]).count() == 2


def test_strings_and_cardinality(spark):
    # made-up store addresses, some blank
    df = spark.createDataFrame([("",), (" \t ",), ("x",), (None,)], "a string")
    assert Q.check_not_empty_string(df, "a").count() == 2
    a = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "v string")
    b = spark.createDataFrame([("x",), ("z",), (None,)], "v string")
    got = sorted((r["value"], r["count_a"], r["count_b"]) for r in Q.check_cardinality_equality(a, "v", b, "v").collect())
    assert got == [("x", 2, 1), ("y", 1, 0), ("z", 0, 1)]


def test_rowcount_checks(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "d int")
    b = spark.createDataFrame([(1,), (3,), (None,)], "d int")
    got = sorted(((r["d"], r["count_a"], r["count_b"], r["difference"]) for r in Q.check_equal_rowcount(a, b, ["d"]).collect()), key=str)
    assert got == sorted([(1, 2, 1, 1), (2, 1, 0, 1), (3, 0, 1, -1)], key=str)
    assert Q.check_fewer_rows(b, a).count() == 0
    assert Q.check_fewer_rows(a, b).first().asDict() == {"count_a": 4, "count_b": 3}


def test_ranges_sequences_recency(spark):
    r = spark.createDataFrame([("w", 0, 10), ("w", 10, 20), ("w", 15, 30), ("w", 40, 40), ("v", 0, 5)], "k string, lo int, hi int")
    bad = sorted((x["lo"], x["next_time"]) for x in Q.check_exclusive_ranges(r, "lo", "hi", ["k"]).collect())
    assert bad == [(10, 15), (40, None)]
    d = spark.createDataFrame([("w", dt.date(2024, 1, 1)), ("w", dt.date(2024, 1, 2)), ("w", dt.date(2024, 1, 4)), ("v", dt.date(2024, 1, 9))], "k string, d date")
    got = [(x["d"], x["previous_d"]) for x in Q.check_sequential(d, "d", 1, ["k"]).collect()]
    assert got == [(dt.date(2024, 1, 4), dt.date(2024, 1, 2))]
    t = spark.createDataFrame([("a", dt.datetime(2024, 12, 31)), ("b", dt.datetime(2024, 11, 1))], "g string, ts timestamp_ntz")
    assert [x["g"] for x in Q.check_recency(t, "ts", dt.datetime(2025, 1, 10), 30, ["g"]).collect()] == ["b"]


def test_equality_and_contract(spark):
    a = spark.createDataFrame([("w", 1.0000001), ("x", 2.0)], "k string, v double")
    b = spark.createDataFrame([("w", 1.0), ("y", 2.0)], "k string, v double")
    got = sorted((r["side"], r["k"]) for r in Q.check_equality(a, b, ["k", "v"], precision=6).collect())
    assert got == [("a_minus_b", "x"), ("b_minus_a", "y")]
    df = spark.createDataFrame([("VN", 1), ("LA", 2)], "country string, id int")
    rules = sorted(r["rule"] for r in Q.check_contract(df, "d", required=["id", "geometry_wkt"], forbidden=["id"], constants={"country": "VN"}).collect())
    assert rules == ["constant:country", "forbidden:id", "missing:geometry_wkt"]
    assert [r["rule"] for r in Q.check_contract(df.where("id > 5"), "d").collect()] == ["empty"]


def test_grouped_counts_and_shares(spark):
    a = spark.createDataFrame([("x", 1), ("x", None), ("y", 1), (None, 1)], "g string, v int")
    b = spark.createDataFrame([("x",), ("x",), ("x",), ("y",), ("z",)], "g string")
    got = {r["g"]: (r["count_a"], r["count_b"]) for r in Q.check_fewer_rows(a, b, ["g"]).collect()}
    assert got == {"y": (1, 1), None: (1, 0)}
    assert [tuple(r) for r in Q.check_not_null_proportion(a, "v", 0.6, group_by=["g"]).collect()] == [("x", 0.5)]
    assert Q.check_not_null_proportion(a.where("false"), "v", 0.6).count() == 0


def test_sequences_of_numbers_and_times(spark):
    n = spark.createDataFrame([(0,), (10,), (25,), (None,)], "n int")
    assert [(r["n"], r["previous_n"]) for r in Q.check_sequential(n, "n", 10).collect()] == [(25, 10)]
    times = [dt.datetime(2024, 1, 1, h) for h in (0, 6, 13)]
    t = spark.createDataFrame([(x,) for x in times], "t timestamp_ntz")
    assert [r["t"] for r in Q.check_sequential(t, "t", 6, unit="hour").collect()] == times[2:]
    d = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 2, 1),), (dt.date(2024, 3, 2),)], "d date")
    assert [r["d"] for r in Q.check_sequential(d, "d", 1, unit="month").collect()] == [dt.date(2024, 3, 2)]
