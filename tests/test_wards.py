import json

from pyspark.sql import functions as F

from layerwise.plans import wards as W

RAW = (
    "ma_xa string, ten_xa string, loai string, cap int, stt int, ma_tinh string, ten_tinh string, ma_huyen string, "
    "ten_huyen string, sap_nhap string, tru_so string, dtich_km2 double, dan_so double, matdo_km2 double, "
    "geometry_json string, _filename string"
)


def square(x, y, d=1.0, spacing=""):
    ring = [[x, y], [x + d, y], [x + d, y + d], [x, y + d], [x, y]]
    return json.dumps({"type": "MultiPolygon", "coordinates": [[ring]]}, separators=(",", ":" + spacing))


def ward(code, name, loai, pop, geom, file, merger=None, area=10.0):
    return (code, name, loai, 3, 1, "01", "Tỉnh A", None, None, merger, None, area, pop, 0.0, geom, file)


def test_boundary_loads_detect_changes(spark):
    # made-up ward codes, names and shapes
    f1, f2 = "vn_gis/new_ward/2025-07-01/w.geojson", "vn_gis/new_ward/2025-10-01/w.geojson"
    rows = [
        ward("1", "Xã A", "Xã", None, square(0, 0), f1),
        ward("2", "Phường B", "Phường", 7.0, square(1, 0), f1),
        ward("3", "Thị trấn C", "Thị trấn", 9.0, square(2, 0), f1),
        ward("4", "Bad", "Xã", 1.0, None, f1),
        ward("1", "Xã A", "Xã", 5.0, square(0, 0), f2),          # population filled in
        ward("2", "Phường B mới", "Phường", 7.0, square(1, 0), f2),  # name only
        ward("3", "Thị trấn C", "thị trấn ", 9.0, square(2, 0, spacing=" "), f2),  # reformatted text
        ward("5", "Xã E", "Xã", 0.0, square(3, 0), f2),          # new, zero population
    ]
    raw = spark.createDataFrame(rows, RAW)
    staged = {r.ma_xa: r for r in W.stage_new_wards(raw).collect()}
    assert sorted(staged) == ["1", "2", "3", "5"]
    assert staged["1"].dan_so == 5.0 and staged["2"].ten_xa == "Phường B"
    assert staged["3"].loai_en == "Unknown" and staged["5"].dan_so is None and staged["5"].matdo_km2 is None
    assert (staged["1"].long, staged["1"].lat) == (0.5, 0.5)
    changes = sorted((r.ma_xa, r.change_kind) for r in W.ward_change_set(raw).collect())
    assert changes == [("1", "changed"), ("3", "changed"), ("5", "new")]


def test_dim_ward_parts_and_area(spark):
    f1 = "vn_gis/new_ward/2025-07-01/w.geojson"
    two_parts = json.dumps({"type": "MultiPolygon", "coordinates": [
        [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [1, 2], [2, 2], [2, 1], [1, 1]]],
        [[[10, 10], [11, 10], [11, 11], [10, 10]]],
    ]})
    raw = spark.createDataFrame([ward("9", "Xã Z", "Xã", 3.0, two_parts, f1, area=None)], RAW)
    staged = W.stage_new_wards(raw)
    dim = W.dim_ward(staged).first()
    assert dim.geometry_wkt == "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1)), ((10 10, 11 10, 11 11, 10 10)))"
    parts = sorted((r.part, r.ring_count, r.point_count) for r in W.ward_polygon_parts(staged).collect())
    assert parts == [(0, 2, 10), (1, 1, 4)]
    area = W.ward_area_km2(staged).first()
    assert area.area_km2 > 0 and area.stated_km2 is None and area.area_ratio is None


def test_unit_type_check_and_union(spark):
    f1, f0 = "vn_gis/new_ward/2025-07-01/w.geojson", "vn_gis/old_ward/2024-12-31/w.geojson"
    raw = spark.createDataFrame([
        ward("1", "Xã A", "xã", 1.0, square(0, 0), f1),
        ward("2", "Xã B", None, 1.0, square(1, 0), f1),
        ("11", "Xã A1", "Xã", 4, 1, "01", "Tỉnh A", "001", "Huyện", None, None, None, None, None, square(0, 0, 0.5), f0),
    ], RAW)
    from layerwise.operators.quality import check_accepted_values
    assert [tuple(r) for r in check_accepted_values(raw, "loai", list(W.UNIT_TYPE_LABELS)).collect()] == [("xã", 1)]
    u = W.union_ward_schemes(W.stage_new_wards(raw), W.stage_old_wards(raw))
    assert u.columns[-3:] == ["ma_huyen", "ten_huyen", "source_relation"]
    assert sorted(r.source_relation for r in u.collect()) == ["new_ward", "new_ward", "old_ward"]
