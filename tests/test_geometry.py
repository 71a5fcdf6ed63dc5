import random

import pytest
from pyspark.sql import functions as F

from layerwise.operators import geometry as G


def shapes(spark, rows, key="id"):
    return G.with_shape(spark.createDataFrame(rows, f"{key} string, wkt string"), "wkt")


def test_golden_square_area(spark):
    df = shapes(spark, [("sq", "POLYGON ((105 10, 105.01 10, 105.01 10.01, 105 10.01, 105 10))")])
    assert df.select(G.shape_area_km2()).first()[0] == pytest.approx(1.21267832, abs=1e-7)


def test_parse_kinds_centroids_and_holes(spark):
    df = shapes(spark, [
        ("holed", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 3, 3 3, 3 1, 1 1))"),
        ("cw", "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0))"),
        ("mp", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((2 0, 3 0, 3 1, 2 1, 2 0)))"),
        ("ln", "LINESTRING (0 0, 2 0, 2 2)"),
        ("pt", "POINT (106.5 10.25)"),
        ("bad", "GEOMETRYCOLLECTION EMPTY"),
    ])
    got = {r["id"]: r for r in df.select("id", "gkind", G.planar_area().alias("a"), G.centroid().alias("c")).collect()}
    assert got["holed"]["a"] == pytest.approx(12.0) and got["cw"]["a"] == pytest.approx(16.0)
    assert (got["mp"]["c"]["x"], got["mp"]["c"]["y"]) == pytest.approx((1.5, 0.5))
    assert got["ln"]["gkind"] == "line" and (got["ln"]["c"]["x"], got["ln"]["c"]["y"]) == pytest.approx((1.5, 0.5))
    assert (got["pt"]["c"]["x"], got["pt"]["c"]["y"]) == (106.5, 10.25)
    assert got["bad"]["gkind"] is None


def test_geojson_and_wkt_round_trip(spark):
    gj = '{"type": "MultiPolygon", "coordinates": [[[[104.0, 9.0], [104.5, 9.0], [104.5, 9.5], [104.0, 9.0]]]]}'
    df = spark.createDataFrame([("a", gj)], "id string, g string").withColumn("c", G.parse_geojson("g")["coords"])
    wkt = df.select(G.multipolygon_wkt(F.col("c"))).first()[0]
    assert wkt == "MULTIPOLYGON (((104 9, 104.5 9, 104.5 9.5, 104 9)))"
    back = G.with_shape(spark.createDataFrame([(wkt,)], "w string"), "w").select("coords").first()[0]
    assert back == df.select("c").first()[0]


ZONES = [
    ("A", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 3, 3 3, 3 1, 1 1))"),
    ("B", "POLYGON ((4 0, 8 0, 8 4, 4 4, 4 0))"),
    ("C", "MULTIPOLYGON (((0 4, 4 4, 4 8, 0 8, 0 4)), ((10 10, 11 10, 11 11, 10 11, 10 10)))"),
    ("T", "POLYGON ((20 0, 24 0, 22 3, 20 0))"),
]


def test_point_location_boundaries_and_holes(spark):
    zones = shapes(spark, ZONES, "zid")
    pts = spark.createDataFrame(
        [(1, 0.5, 0.5), (2, 2.0, 2.0), (3, 4.0, 2.0), (4, 4.0, 4.0), (5, 6.0, 1.0), (6, 10.5, 10.5), (7, 50.0, 1.0), (8, 1.0, 2.0), (9, 22.0, 3.0)],
        "pid int, x double, y double",
    )
    idx = G.build_point_index(zones, "zid")
    strict = {(r.pid, r.zone_key) for r in G.locate_points(pts, idx, "x", "y", how="left").collect()}
    assert strict == {(1, "A"), (2, None), (3, None), (4, None), (5, "B"), (6, "C"), (7, None), (8, None), (9, None)}
    closed = {(r.pid, r.zone_key) for r in G.locate_points(pts, idx, "x", "y", boundary="include").collect()}
    assert {(3, "A"), (3, "B"), (4, "A"), (4, "B"), (4, "C"), (8, "A"), (9, "T")} <= closed
    assert (2, "A") not in closed


def test_scanline_matches_edge_index_on_a_grid(spark):
    zones = shapes(spark, ZONES, "zid")
    rnd = random.Random(7)
    pts = [(i, rnd.choice([0.0, 0.5, 1.0, 2.0, 4.0, 7.5, 10.5, 21.0, 22.0]), rnd.choice([0.0, 1.0, 1.5, 2.0, 3.0, 4.0, 10.5])) for i in range(300)]
    df = spark.createDataFrame(pts, "pid int, x double, y double")
    idx = G.build_point_index(zones, "zid")
    for b in ("exclude", "include"):
        a = sorted((r.pid, r.zone_key) for r in G.locate_points(df, idx, "x", "y", boundary=b).collect())
        s = sorted((r.pid, r.zone_key) for r in G.locate_grid_points(df, zones, "zid", "x", "y", boundary=b).collect())
        assert a == s


def test_overlaps_touching_and_holes(spark):
    zones = shapes(spark, ZONES, "zid")
    feats = shapes(spark, [
        ("corner", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
        ("touch", "POLYGON ((8 0, 9 0, 9 1, 8 1, 8 0))"),
        ("span", "POLYGON ((3 3.5, 5 3.5, 5 4.5, 3 4.5, 3 3.5))"),
        ("inner", "POLYGON ((5 1, 6 1, 6 2, 5 2, 5 1))"),
        ("inhole", "POLYGON ((1.5 1.5, 2.5 1.5, 2.5 2.5, 1.5 2.5, 1.5 1.5))"),
        ("line", "LINESTRING (3.5 0.5, 4.5 0.5)"),
        ("pt", "POINT (6 3)"),
        ("far", "POINT (50 50)"),
        ("around", "POLYGON ((9 9, 12 9, 12 12, 9 12, 9 9))"),
    ]).withColumn("total", G.shape_area_km2())
    ov = {(r.id, r.zid): r.overlap_km2 for r in G.overlap_pairs(feats, zones, "id", "zid").collect()}
    totals = {r.id: r.total for r in feats.select("id", "total").collect()}
    quarter = shapes(spark, [("q", "POLYGON ((1 1, 2 1, 2 2, 1 2, 1 1))")]).select(G.shape_area_km2()).first()[0]
    assert ov[("corner", "A")] == pytest.approx(totals["corner"] - quarter, rel=1e-9)
    assert ov[("touch", "B")] == 0.0
    assert ov[("inner", "B")] == pytest.approx(totals["inner"], rel=1e-9)
    assert ("inhole", "A") not in ov
    assert ov[("line", "A")] == 0.0 and ov[("line", "B")] == 0.0
    assert ov[("pt", "B")] == 0.0 and not any(k[0] == "far" for k in ov)
    assert ov[("around", "C")] > 0


def test_overlaps_over_a_tiling_sum_to_the_feature_area(spark):
    tiles = [(f"t{i}{j}", f"POLYGON (({i} {j}, {i + 1} {j}, {i + 1} {j + 1}, {i} {j + 1}, {i} {j}))") for i in range(4) for j in range(4)]
    zones = shapes(spark, tiles, "zid")
    rnd = random.Random(3)
    feats = []
    for k in range(15):
        x, y = rnd.uniform(0.2, 2.5), rnd.uniform(0.2, 2.5)
        w, h = rnd.uniform(0.1, 1.4), rnd.uniform(0.1, 1.4)
        feats.append((f"f{k}", f"POLYGON (({x} {y}, {x + w} {y}, {x + w / 2} {y + h}, {x} {y}))"))
    f = shapes(spark, feats).withColumn("total", G.shape_area_km2())
    ov = G.overlap_pairs(f, zones, "id", "zid").groupBy("id").agg(F.sum("overlap_km2").alias("s"))
    for r in ov.join(f.select("id", "total"), "id").collect():
        assert r.s == pytest.approx(r.total, rel=1e-9)


def test_key_with_two_shapes_counts_a_point_once(spark):
    zones = shapes(spark, [
        ("A", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"),
        ("A", "POLYGON ((1 1, 5 1, 5 5, 1 5, 1 1))"),
        ("B", "POLYGON ((4 0, 8 0, 8 4, 4 4, 4 0))"),
    ], "zid")
    pts = spark.createDataFrame([(1, 2.0, 2.0), (2, 0.5, 0.5), (3, 6.0, 2.0)], "pid int, x double, y double")
    got = sorted((r.pid, r.zone_key) for r in G.locate_grid_points(pts, zones, "zid", "x", "y").collect())
    assert got == [(1, "A"), (2, "A"), (3, "B")]
    idx = G.build_point_index(zones, "zid")
    assert sorted((r.pid, r.zone_key) for r in G.locate_points(pts, idx, "x", "y").collect()) == got


def test_tiny_polygon_inside_a_country_sized_zone(spark):
    zones = shapes(spark, [("land", "POLYGON ((100 5, 110 5, 110 15, 100 15, 100 5), (104 9, 106 9, 106 11, 104 11, 104 9))")], "zid")
    square = lambda x, y, d=0.0001: f"POLYGON (({x} {y}, {x + d} {y}, {x + d} {y + d}, {x} {y + d}, {x} {y}))"
    feats = shapes(spark, [("pond", square(102, 7)), ("in_hole", square(105, 10)), ("outside", square(99, 7))]).withColumn("total", G.shape_area_km2())
    found = {r.id: r.overlap_km2 for r in G.overlap_pairs(feats, zones, "id", "zid").collect()}
    pond = feats.where("id = 'pond'").first().total
    assert set(found) == {"pond"} and found["pond"] == pytest.approx(pond, rel=1e-3)


def test_a_small_feature_across_the_border_of_a_large_zone_keeps_its_area(spark):
    zone = "POLYGON ((104 9, 109 9, 109 13, 104 13, 104 9))"
    shapes = {}
    for n, side in enumerate((1.2e-4, 1e-5, 1e-6)):
        for corner, (x, y, share) in {"edge": (109 - side / 2, 11.123, 0.5), "corner": (104 - side / 2, 13 - side / 2, 0.25), "touching": (109, 10.5, 0.0), "inside": (106.1, 11.2, 1.0)}.items():
            shapes[f"{corner}{n}"] = (f"POLYGON (({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y}))", share)
    features = G.with_shape(spark.createDataFrame([(k, w) for k, (w, _) in shapes.items()], "id string, wkt string"), "wkt")
    zones = G.with_shape(spark.createDataFrame([("z", zone)], "zone string, wkt string"), "wkt")
    area = {r.id: r.a for r in features.select("id", G.polygon_area_km2().alias("a")).collect()}
    found = {r.id: r.overlap_km2 for r in G.overlap_pairs(features, zones, "id", "zone").collect()}
    assert found.keys() == shapes.keys()
    for k, (_, share) in shapes.items():
        # coordinates near 100 degrees are exact to 1e-14, so the smallest squares to 1e-8 of their side
        assert found[k] == (pytest.approx(share * area[k], rel=1e-3) if share else 0.0), k


def test_planar_overlaps_are_in_squared_degrees(spark):
    features = G.with_shape(spark.createDataFrame([("f", "POLYGON ((0 0, 2 0, 0 2, 0 0))")], "id string, wkt string"), "wkt")
    zones = G.with_shape(spark.createDataFrame([("z", "POLYGON ((0.5 0.5, 3 0.5, 3 3, 0.5 3, 0.5 0.5))")], "zone string, wkt string"), "wkt")
    assert G.overlap_pairs(features, zones, "id", "zone", planar=True).first().overlap_deg2 == pytest.approx(0.5)


def test_zone_with_a_distant_island_is_indexed_by_its_parts(spark):
    """Its box as a whole would hold every zone in between."""
    zones = shapes(spark, [
        ("A", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((100 0, 101 0, 101 1, 100 1, 100 0)))"),
        ("B", "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))"),
    ], "zid")
    prepared = G.prepare_zones(zones, "zid")
    assert prepared.cell == pytest.approx(0.25)
    assert prepared.point_index().table.select(F.sum(F.size("edges"))).first()[0] < 2000
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 50.0, 0.5), (3, 100.5, 0.5), (4, 1.5, 0.5)], "pid int, x double, y double")
    for found in (G.locate_points(pts, prepared.point_index(), "x", "y"), G.locate_grid_points(pts, zones, "zid", "x", "y")):
        assert sorted((r.pid, r.zone_key) for r in found.collect()) == [(1, "A"), (3, "A"), (4, "B")]
    feature = shapes(spark, [("f", "POLYGON ((0.5 0.25, 100.5 0.25, 100.5 0.75, 0.5 0.75, 0.5 0.25))")])
    shared = {r.zid: r.overlap_deg2 for r in G.overlap_pairs(feature, zones, "id", "zid", planar=True).collect()}
    assert shared == {"A": pytest.approx(0.5), "B": pytest.approx(0.5)}
