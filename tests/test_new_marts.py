"""Late trips, land-cover changes, agreement of weather sources, boundary files
and user steps against plain versions."""

import datetime as dt
import json
import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from layerwise.operators.steps import BrokenStep, identity, run_step
from layerwise.plans import taxi, wards, zonal


def test_late_arrivals_equal_a_loop_over_dates(spark, data_dir):
    staged = taxi.source_staged_trips(spark, f"{data_dir}/sf0.001").cache()
    rows = sorted(staged.select("year", "month", "day", "taxi_type", "pickup_datetime", F.col("total_amount").cast("decimal(20,2)")).collect())
    expected, seen = {}, None
    for date in sorted({r[:3] for r in rows}):
        own = [r for r in rows if r[:3] == date]
        for kind in {r.taxi_type for r in own}:
            late = [r for r in own if r.taxi_type == kind and seen and r.pickup_datetime < seen]
            expected[(*date, kind)] = (sum(r.taxi_type == kind for r in own), len(late), float(sum(r.total_amount for r in late)), min((r.pickup_datetime for r in late), default=None))
        seen = max([r.pickup_datetime for r in own] + ([seen] if seen else []))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in taxi.late_arrivals(staged).collect()}
    assert found == expected and any(x[1] for x in found.values())


def square(x, y, side=1.0, hole=""):
    return f'{{"type":"MultiPolygon","coordinates":[[[[{x},{y}],[{x + side},{y}],[{x + side},{y + side}],[{x},{y + side}],[{x},{y}]]{hole}]]}}'


def test_landcover_changes_count_a_pixel_once_per_province(spark):
    staged = spark.createDataFrame([("a", "01", square(0, 0)), ("b", "01", square(0.5, 0)), ("c", "02", square(0.25, 0.25)), ("d", None, square(0, 0))], "ma_xa string, ma_tinh string, geometry_json string")
    inside = {"01": lambda x, y: 0 < x < 1.5 and 0 < y < 1, "02": lambda x, y: 0.25 < x < 1.25 and 0.25 < y < 1.25}
    pixels = {(year, i / 8, j / 8): 1 + (i * j + year * (i % 3)) % 3 for year in (2019, 2020, 2022, 2023) for i in range(14) for j in range(11) if (i + j + year) % 5}
    counts = Counter()
    for (year, x, y), code in pixels.items():
        later = pixels.get((year + 1, x, y))
        for province, holds in inside.items():
            if later and holds(x, y):
                counts[province, year, code, later] += 1
    whole = Counter()
    for (*start, _), n in counts.items():
        whole[tuple(start)] += n
    found = zonal.landcover_changes(spark.createDataFrame([(*k, v) for k, v in pixels.items()], "year int, lon double, lat double, class_code int"), staged)
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()}
    assert rows == {k: (n, round(n * 0.0009, 6), pytest.approx(100 * n / whole[k[:3]], abs=5.1e-5)) for k, n in counts.items()}


def test_agreement_of_weather_sources(spark):
    staged = spark.createDataFrame([("a", "01", square(0, 0)), ("b", "01", square(1, 0)), ("c", "02", square(5, 5))], "ma_xa string, ma_tinh string, geometry_json string")
    days = [dt.date(2024, 1, 30) + dt.timedelta(d) for d in range(4)]
    pixels = [(d, x, 0.5, 290.0 + i * (x + 1) % 7 + x) for i, d in enumerate(days) for x in (0.25, 0.75, 1.5)]
    fetched = [(w, "01", d, None if (w, i) == ("b", 1) else 18.0 + i * 1.5) for i, d in enumerate(days) for w in "ab"] + [("c", "02", days[0], 1.0)]
    found = zonal.source_agreement(
        spark.createDataFrame(pixels, "observation_date date, lon double, lat double, temperature_2m double"), staged,
        spark.createDataFrame(fetched, "ma_xa string, ma_tinh string, date date, temperature_2m_mean double"),
    )
    pairs = defaultdict(list)
    for ward, province, day, value in fetched:
        own = [t for d, x, _, t in pixels if d == day and (0 < x < 1 if ward == "a" else 1 < x < 2 and ward == "b")]
        if own and value is not None:
            pairs[province, day.year, day.month].append((statistics.mean(own) - 273.15, value))
    rows = {tuple(r)[:3]: r for r in found.collect()}
    assert rows.keys() == pairs.keys()
    for key, own in pairs.items():
        apart = [a - b for a, b in own]
        assert rows[key].ward_days == len(own)
        assert rows[key].mean_bias_c == pytest.approx(statistics.mean(apart)) and rows[key].rmse_c == pytest.approx(math.sqrt(statistics.mean(x * x for x in apart)))
        assert rows[key].correlation == pytest.approx(statistics.correlation(*zip(*own)))


def test_a_single_pair_or_a_constant_side_has_no_correlation(spark):
    from layerwise.functions.paired import paired_agreement

    pairs = spark.createDataFrame([(1, 0.1, 5.0), (2, 0.1, 1.0), (2, 0.1, 2.0), (3, 1.0, 2.0), (3, 2.0, 4.0)], "k int, a double, b double")
    found = {r.k: r.r for r in pairs.groupBy("k").agg(paired_agreement("a", "b")["correlation"].alias("r")).collect()}
    assert found == {1: None, 2: None, 3: pytest.approx(1.0)}


def test_boundary_files_load_into_typed_tables(spark, scratch):
    # made-up features: a leading zero, text with blanks and quotes, missing and null properties, a null geometry, a repeat
    new = [
        {"type": "Feature", "properties": {"ma_xa": "00123", "ten_xa": ' An "Phú" ', "cap": 3, "dan_so": 12, "ma_huyen": None}, "geometry": json.loads(square(0, 0))},
        {"type": "Feature", "properties": {"ma_xa": "00123"}, "geometry": None},
        {"type": "Feature", "properties": {"ma_xa": "00123"}, "geometry": None},
    ]
    import pathlib

    for name, features in {"new_ward/2025-07-01/w.geojson": new, "new_ward/2025-10-01/w.geojson": new[:1], "old_ward/2024-12-31/w.geojson": []}.items():
        path = pathlib.Path(scratch, "vn_gis", name)
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps({"type": "FeatureCollection", "features": features}, ensure_ascii=False, indent=1))
    runs = [wards.load_boundary_files(spark, scratch, f"{scratch}/out").collect() for _ in range(2)]
    assert sorted(runs[0], key=str) == sorted(runs[1], key=str) and len(runs[0]) == 4
    assert Counter(r._filename for r in runs[0]) == {"vn_gis/new_ward/2025-07-01/w.geojson": 3, "vn_gis/new_ward/2025-10-01/w.geojson": 1}
    first = next(r for r in runs[0] if r.geometry_json)
    assert (first.ma_xa, first.ten_xa, first.cap, first.dan_so, first.tru_so) == ("00123", ' An "Phú" ', 3, 12.0, None)
    assert json.loads(first.geometry_json) == json.loads(square(0, 0))


def test_a_step_hands_on_only_what_keeps_the_contract(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert run_step(table, identity, "t", not_null=["k"], unique=["k"]).orderBy("k").collect() == table.orderBy("k").collect()
    more = run_step(table, lambda df: df.withColumn("more", F.rand()), "t")
    assert more.collect() == more.collect() and more.columns == ["k", "v", "more"]
    broken = {
        "missing:v": lambda df: df.drop("v"), "type:k": lambda df: df.withColumn("k", F.col("k").cast("long")), "empty": lambda df: df.limit(0),
        "null:k": lambda df: df.withColumn("k", F.nullif("k", F.lit(1))), "repeated:k": lambda df: df.union(df), "not a table": lambda df: df.collect(),
    }
    for rule, step in broken.items():
        with pytest.raises(BrokenStep, match=rule):
            run_step(table, step, "t", not_null=["k"], unique=["k"])
