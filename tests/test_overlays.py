"""Overlays of polygon layers on boxes, whose shared areas are known."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from layerwise.operators import geometry as G
from layerwise.plans import mapfeatures, overlays


def ring(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def geojson(*boxes):
    return json.dumps({"type": "MultiPolygon", "coordinates": [[ring(*b)] for b in boxes]})


def wkt(x0, y0, x1, y1):
    return f"POLYGON (({', '.join(f'{x} {y}' for x, y in ring(x0, y0, x1, y1))}))"


def test_crosswalk_keeps_what_is_left_over(spark):
    old = [("o1", "Xã  An Phú", "Xã", geojson((0, 0, 1, 1))), ("o2", "Lộc", "Xã", geojson((1, 0, 2, 1))), ("o3", None, None, geojson((9, 9, 10, 10))), ("o4", "Tân", "Xã", geojson((2, 0, 3, 1)))]
    new = [("n1", "A", "An Phú, Lộ", geojson((0, 0, 1.5, 1))), ("n1", "A again", "Lộc", geojson((1.5, 0, 2, 1))), ("n2", "B", None, geojson((2, 0, 2.9995, 1))), ("n3", "C", "x", geojson((20, 0, 21, 1)))]
    found = overlays.ward_scheme_crosswalk(
        spark.createDataFrame(old, "ma_xa string, ten_xa string, loai string, geometry_json string"), spark.createDataFrame(new, "ma_xa string, ten_xa string, sap_nhap string, geometry_json string")
    )
    assert found.columns == ["old_ma_xa", "old_ten_xa", "new_ma_xa", "new_ten_xa", "shared_km2", "share_of_old", "share_of_new", "named_in_merger"]
    rows = {(r.old_ma_xa, r.new_ten_xa): (r.share_of_old, r.share_of_new, r.named_in_merger) for r in found.collect()}
    close = pytest.approx
    assert rows == {
        ("o1", "A"): (close(1), close(2 / 3), True), ("o2", "A"): (close(0.5), close(1 / 3), False), ("o2", "A again"): (close(0.5), close(1), True),
        ("o4", "B"): (close(0.9995), close(1), None), ("o3", None): (None, None, None), (None, "C"): (None, None, None),
    }
    assert found.count() == len(rows)


def test_tiling_finds_gaps_and_overlaps(spark):
    region = mapfeatures.country_zones(spark.createDataFrame([("VN", "country", wkt(100, 0, 110, 10), "c", 2024, 1, 1)], "country string, subtype string, geometry_wkt string, id string, year int, month int, day int"))
    wards = spark.createDataFrame([(wkt(100, 0, 103, 10),), (wkt(103, 0, 106, 10),), (wkt(103, 0, 106, 5),), (wkt(107, 0, 110, 10),)], "geometry_wkt string")
    shapes = {"fine": wkt(101, 1, 104, 2).replace("104", "103"), "across": wkt(102, 6, 105, 7), "twice": wkt(102, 1, 104, 2), "gap": wkt(105.9, 8, 106.1, 8.001), "small gap": wkt(106.1, 8, 106.10012, 8.00012), "border": wkt(109.99994, 3, 110.00006, 3.00012), "line": "LINESTRING (105 1, 108 2)"}
    rows = [(k, None, None, w, 2024, 1, 2) for k, w in shapes.items()] + [("fine", "s", "c", wkt(105.9, 8, 106.1, 8.1), 2024, 1, 1)]
    land = spark.createDataFrame(rows, "id string, subtype string, class string, geometry_wkt string, year int, month int, day int")
    found = {r.land_feature_id: r for r in overlays.land_overlap_tiling(land, wards, region).collect()}
    assert {k: r.finding for k, r in found.items()} == {"twice": "overlap", "gap": "gap", "small gap": "gap"}
    assert found["twice"].wards_km2 == pytest.approx(1.5 * found["twice"].region_km2) and found["gap"].wards_km2 == pytest.approx(found["gap"].region_km2 / 2)


def test_small_areas_have_weather(spark):
    day = dt.date(2024, 1, 1)
    pixels = spark.createDataFrame(
        [(day, 100.0, 10.0, 300.0, 301.0, 0.001, 3.0, 4.0, None), (day, 100.025, 10.0, 290.0, 295.0, 0.0, 3.0, -4.0, 0.5)],
        "observation_date date, lon double, lat double, temperature_2m double, temperature_2m_max double, total_precipitation_sum double, u_component_of_wind_10m double, v_component_of_wind_10m double, volumetric_soil_water_layer_1 double",
    )
    areas = {"inside": wkt(100.001, 10.001, 100.002, 10.002), "across": wkt(100.0, 10.0, 100.0375, 10.01), "half": wkt(99.9875, 10.0, 100.0125, 10.025), "away": wkt(1, 1, 2, 2)}
    divisions = spark.createDataFrame([(k, k, "locality", w, 2024, 1, 1) for k, w in areas.items()], "id string, location_name string, subtype string, geometry_wkt string, year int, month int, day int")
    found = {r.division_area_id: r for r in overlays.division_weather(pixels, divisions).collect()}
    close = pytest.approx
    assert {k: (r.pixels, r.covered_share, r.avg_temp_c, r.precip_mm, r.wind_speed_ms, r.soil_moisture) for k, r in found.items()} == {
        "inside": (1, close(1), close(26.85), close(1), close(5), None),
        "across": (2, close(1), close((300 + 2 * 290) / 3 - 273.15), close(1 / 3), close((9 + (4 / 3) ** 2) ** 0.5), close(0.5)),
        "half": (1, close(0.5), close(26.85), close(1), close(5), None),
    }


def test_stated_areas_are_reconciled(spark):
    areas = spark.createDataFrame([("a", 10.0, 9.0), ("b", 10.0, 10.4), ("c", 10.0, None), ("d", 10.0, 0.0)], "ma_xa string, area_km2 double, stated_km2 double")
    register = [("a", dt.date(2024, 1, 1), 20.0), ("a", dt.date(2024, 2, 1), 10.0), ("b", dt.date(2024, 1, 1), 1000.0), ("c", dt.date(2024, 1, 1), 5.0), ("c", dt.date(2024, 2, 1), None), ("x", dt.date(2024, 1, 1), 1.0)]
    found = overlays.ward_area_reconcile(areas, spark.createDataFrame(register, "ma_xa string, reported_on date, area_km2 double"))
    assert {(r.ma_xa, r.source, round(r.difference_pct, 3)) for r in found.select("ma_xa", "source", "area_km2", "stated_km2", "difference_pct").collect()} == {("a", "boundary", 11.111), ("b", "register", -99.0)}
