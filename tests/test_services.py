"""Nearest places and service coverage against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerwise.operators.nearest import DEEPEST, _may_be_nearer, nearest_distances
from layerwise.plans import services


def km(a, b):
    (p, l), (q, m) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("few", [3, 64])
def test_nearest_distances_equal_all_pairs(spark, few):
    rng = np.random.default_rng(2)
    city = [(*rng.normal((10.8, 106.7), 0.01), "food") for _ in range(400)]
    places = [*map(tuple, city), city[0], city[0], (10.8, 106.7, "rare"), (-89.9, 10.0, "pole"), (10.0, 179.99, "edge"), (10.0, -170.0, "edge"), (1.0, 1.0, None), (None, 2.0, "food")]
    places = [(None if a is None else float(a), float(b), g) for a, b, g in places]
    points = [tuple(map(float, rng.normal((10.8, 106.7), s))) for s in (0.005, 0.05, 1, 8) for _ in range(25)]
    points += [(-89.95, -170.0), (10.0, -179.99), (places[3][0], places[3][1]), points[0]]
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate([*points, (None, 1.0)])], "n int, latitude double, longitude double")
    found = nearest_distances(table, spark.createDataFrame(places, "latitude double, longitude double, kind string"), "kind", few=few)
    rows = {(r.n, r.kind): r.distance_km for r in found.collect()}
    expected = {
        (i, g): min(km(p, x[:2]) for x in places if x[2] == g and x[0] is not None) for i, p in enumerate(points) for g in ("food", "rare", "pole", "edge")
    }
    assert rows.keys() == expected.keys() and found.count() == len(expected)
    assert all(rows[k] == pytest.approx(expected[k], abs=1e-6) for k in rows)


def test_far_cells_keep_few_cells_of_places(spark):
    """Of a long straight row of cells, seen from afar, only those stay that are
    as near as the known place if their own lies at the near side."""
    level, at = 12, 1 << (DEEPEST - 12)
    number = lambda x, y, z: F.lit((x << 2 * DEEPEST) + (z)).cast("long") + F.shiftleft(F.lit(y).cast("long") if isinstance(y, int) else y, DEEPEST)
    known = F.struct(*(F.lit(v * at).cast("long").alias(c) for v, c in ((100, "__x"), (1000, "__y"), (0, "__z"))))
    row = spark.range(0, 2000).where(_may_be_nearer(number(3000, 1000, 0), number(100, F.col("id"), 0), known, level))
    kept = {r.id for r in row.collect()}
    assert {999, 1000, 1001} <= kept and len(kept) < 160  # 2 * sqrt(2 * 2900)


def test_no_places_give_no_distances(spark):
    points = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double")
    places = points.withColumn("kind", F.lit("a"))
    assert nearest_distances(points, places.limit(0), "kind").collect() == []
    assert nearest_distances(points.limit(0), places, "kind").collect() == []


def square(x, y, side=1.0):
    return f'{{"type":"MultiPolygon","coordinates":[[[[{x},{y}],[{x + side},{y}],[{x + side},{y + side}],[{x},{y + side}],[{x},{y}]]]]}}'


def test_ward_service_access(spark):
    wards = spark.createDataFrame([("a", square(0, 0)), ("a", square(0, 0, 0.5)), ("b", square(0.25, 0.25)), ("c", square(5, 5))], "ma_xa string, geometry_json string")
    points = [(0.1, 0.1, 4.0), (0.4, 0.4, 0.0), (1.1, 1.1, 0.0), (1.2, 0.5, 0.0), (0.5, 0.0, 9.0)]
    fact = spark.createDataFrame([("k1", 0.1, 0.2), ("k1", 3.0, 3.0), ("k2", -40.0, 100.0), ("k3", 0.0, 0.0)], "sk_place_category string, latitude double, longitude double")
    categories = spark.createDataFrame([("k1", "food"), ("k2", "Food"), ("k4", "none")], "sk_place_category string, category_group string")
    found = services.ward_service_access(spark.createDataFrame(points, "latitude double, longitude double, population_2020 double"), wards, fact, categories)
    inside = {"a": points[:2], "b": points[1:4]}  # the last point lies on an edge
    near = {"food": [(0.1, 0.2), (3.0, 3.0)], "Food": [(-40.0, 100.0)]}
    rows = {(r.ma_xa, r.category_group): r for r in found.collect()}
    assert rows.keys() == {(w, g) for w in inside for g in near}
    for (w, g), r in rows.items():
        away = [min(km(p[:2], x) for x in near[g]) for p in inside[w]]
        people = sum(p[2] for p in inside[w])
        assert r.population == people and r.max_km == pytest.approx(max(away))
        assert r.mean_km == (pytest.approx(sum(d * p[2] for d, p in zip(away, inside[w])) / people) if people else None)


def test_province_service_coverage(spark):
    wards = spark.createDataFrame([("a", "01", "P"), ("a", "01", "P"), ("b", "01", "P"), ("c", "02", "Q")], "ma_xa string, ma_tinh string, ten_tinh string")
    fact = spark.createDataFrame([("a", "k1"), ("a", "k1"), ("b", "k1"), ("b", "k2"), (None, "k1"), ("a", "k3")], "ma_xa string, sk_place_category string")
    categories = spark.createDataFrame([("k1", "food"), ("k2", "health"), ("k3", "Food")], "sk_place_category string, category_group string")
    rows = {r.ma_tinh: r for r in services.province_service_coverage(wards, fact, categories).collect()}
    assert (rows["01"].wards, rows["01"].wards_food, rows["01"].wards_health, rows["01"].wards_lodging) == (2, 2, 1, 0)
    assert (rows["02"].ten_tinh, rows["02"].wards, rows["02"].wards_food) == ("Q", 1, 0)
