import datetime as dt
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from layerwise.plans import hexgrid, taxi, wards as W, weather
from layerwise.streaming import promote

RESP = (
    "ma_xa string, latitude double, longitude double, utc_offset_seconds int, time bigint, time_end bigint, "
    "interval bigint, fetched_at timestamp_ntz, " + ", ".join(f"{v} array<double>" for v in weather.VARIABLES)
)


def staged_one_ward(spark, ring=((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))):
    geo = json.dumps({"type": "MultiPolygon", "coordinates": [[ring]]})
    raw = spark.createDataFrame(
        [("w1", "Xã A", "Xã", 3, 1, "01", "Tỉnh A", None, None, None, None, 1.0, 1.0, 1.0, geo, "vn_gis/new_ward/2025-07-01/a")],
        "ma_xa string, ten_xa string, loai string, cap int, stt int, ma_tinh string, ten_tinh string, ma_huyen string, "
        "ten_huyen string, sap_nhap string, tru_so string, dtich_km2 double, dan_so double, matdo_km2 double, geometry_json string, _filename string",
    )
    return W.stage_new_wards(raw)


def response(code, start_local_day, days, fetched, value):
    t0 = int(dt.datetime(2024, 1, 1).timestamp()) - 7 * 3600 + start_local_day * 86400
    arrays = []
    for v in weather.VARIABLES:
        vals = [value] * days
        if v == "precipitation_sum":
            vals[0] = 0.0
        if v == "rain_sum":
            vals[-1] = float("nan")
        if v == "sunshine_duration":
            vals = [3600 * 2.345] * days
        arrays.append(vals)
    return (code, 0.5, 0.5, 25200, t0, t0 + days * 86400, 86400, fetched, *arrays)


def test_expand_and_stage(spark):
    wards = staged_one_ward(spark)
    # made-up weather responses: a first fetch and a later revision overlapping it
    rows = [response("w1", 0, 4, dt.datetime(2024, 2, 1), 1.0), response("w1", 2, 3, dt.datetime(2024, 2, 8), 2.0),
            response("unknown", 0, 2, dt.datetime(2024, 2, 1), 9.0)]
    exp = weather.expand_daily_weather(spark.createDataFrame(rows, RESP), wards)
    got = exp.orderBy("date", "fetched_at").collect()
    assert len(got) == 7 and got[0].date == dt.date(2024, 1, 1) and got[-1].date == dt.date(2024, 1, 5)
    assert got[0].ten_tinh == "Tỉnh A" and got[0].weather_code == 1
    assert got[4].rain_sum is None and got[6].rain_sum is None and got[3].rain_sum == 2.0
    staged = {r.date: r for r in weather.stage_daily_weather(exp).collect()}
    assert sorted(staged) == [dt.date(2024, 1, d) for d in range(1, 6)]
    assert staged[dt.date(2024, 1, 3)].temperature_2m_max == 2.0 and staged[dt.date(2024, 1, 2)].temperature_2m_max == 1.0
    assert staged[dt.date(2024, 1, 1)].precipitation_sum is None and staged[dt.date(2024, 1, 1)].sunshine_duration_hours == 2.35
    long = weather.weather_long(weather.stage_daily_weather(exp))
    assert long.count() == 50 and long.where("value is null").count() > 0


def test_hex_cells_are_nearest_centres(spark):
    rnd = random.Random(11)
    pts = [(rnd.uniform(104, 105), rnd.uniform(9, 10)) for _ in range(400)]
    df = spark.createDataFrame(pts, "longitude double, latitude double")
    i, j = hexgrid.cell_of(F.col("longitude"), F.col("latitude"))
    s, rs = hexgrid.CELL_SIZE_DEG, hexgrid.CELL_SIZE_DEG * math.sqrt(3) / 2
    for r in df.select("longitude", "latitude", i.alias("i"), j.alias("j")).collect():
        best = None
        jj0 = round(r.latitude / rs)
        for jj in range(jj0 - 2, jj0 + 3):
            ii0 = round(r.longitude / s - jj / 2)
            for ii in range(ii0 - 2, ii0 + 3):
                d = (r.longitude - s * (ii + jj / 2)) ** 2 + (r.latitude - rs * jj) ** 2
                if best is None or d < best[0] - 1e-18:
                    best = (d, ii, jj)
        assert (r.i, r.j) == best[1:]


def test_hex_cover_of_one_ward(spark):
    cover = hexgrid.province_hex_cover(staged_one_ward(spark)).collect()
    s, rs = hexgrid.CELL_SIZE_DEG, hexgrid.CELL_SIZE_DEG * math.sqrt(3) / 2
    expected = 0
    for jj in range(0, int(1 / rs) + 2):
        for ii in range(-200, 400):
            x, y = s * (ii + jj / 2), rs * jj
            if 0 < x < 1 and 0 < y < 1:
                expected += 1
    assert len(cover) == expected and {r.province for r in cover} == {"Tỉnh A"}
    assert len({r.hex_id for r in cover}) == expected


def test_hex_cover_of_slanted_and_thin_wards(spark):
    s, rs = hexgrid.CELL_SIZE_DEG, hexgrid.CELL_SIZE_DEG * math.sqrt(3) / 2
    for ring in (((0, 0), (1, 0.31), (0.37, 0.9), (0, 0)), ((0.001, 0.0013), (0.9, 0.0017), (0.9, 0.0153), (0.001, 0.0013)), ((0.4001, 0), (0.4005, 0), (0.4005, 1), (0.4001, 1), (0.4001, 0))):
        expected = set()
        for jj in range(0, int(1 / rs) + 2):
            for ii in range(-200, 400):
                x, y = s * (ii + jj / 2), rs * jj
                crossed = [a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in zip(ring, ring[1:]) if (a[1] > y) != (b[1] > y)]
                if sum(x < c for c in crossed) % 2:
                    expected.add((round(y, 9), round(x, 9)))
        cover = hexgrid.province_hex_cover(staged_one_ward(spark, ring)).collect()
        assert {(round(r.center_lat, 9), round(r.center_lon, 9)) for r in cover} == expected


def test_stream_restart_adds_no_duplicates(spark, scratch, data_dir):
    trips = spark.read.parquet(os.path.join(data_dir, "sf0.001", "taxi_trips.parquet"))
    days = sorted({r[0] for r in trips.select(F.to_date("fetched_at")).distinct().collect()})
    first, rest = trips.where(F.to_date("fetched_at") < F.lit(days[len(days) // 2])), trips.where(F.to_date("fetched_at") >= F.lit(days[len(days) // 2]))
    landing = taxi.land_trips(first, scratch)
    raw, ckpt = f"{scratch}/raw", f"{scratch}/ckpt"
    promote.promote_new_files(spark, landing, raw, ckpt)
    promote.promote_new_files(spark, landing, raw, ckpt)
    taxi.land_trips(rest, scratch)
    promote.promote_new_files(spark, landing, raw, ckpt, max_files=1)
    streamed = sorted(map(tuple, taxi.read_raw_trips(spark, raw).drop("_filename").collect()), key=str)
    batch = taxi.load_raw_trips(spark, taxi.land_trips(trips, f"{scratch}/full"), f"{scratch}/full/raw")
    assert streamed == sorted(map(tuple, batch.drop("_filename").collect()), key=str)


def test_era5_locality_means(spark):
    from layerwise.plans import zonal

    # made-up localities and reanalysis pixels
    divisions = spark.createDataFrame(
        [("L1", "locality", "Một", "VN", "R1", 0.5, 0.5, "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))", 2025, 3, 5),
         ("L2", "locality", "Hai", "VN", "R1", 2.5, 0.5, "POLYGON ((2 0, 3 0, 3 1, 2 1, 2 0))", 2025, 3, 5)],
        "id string, subtype string, location_name string, country string, region string, latitude double, "
        "longitude double, geometry_wkt string, year int, month int, day int",
    )
    d = dt.date(2024, 1, 2)
    pixels = spark.createDataFrame(
        [(d, 0.25, 0.5, 300.0, 305.0, 0.002, 3.0, 0.0, 0.3), (d, 0.75, 0.5, 302.0, 307.0, 0.0, -3.0, 0.0, None),
         (d, 5.0, 5.0, 250.0, 250.0, 1.0, 9.0, 9.0, 1.0)],
        "observation_date date, lon double, lat double, temperature_2m double, temperature_2m_max double, "
        "total_precipitation_sum double, u_component_of_wind_10m double, v_component_of_wind_10m double, "
        "volumetric_soil_water_layer_1 double",
    )
    out = zonal.era5_zonal_weather(pixels, divisions, dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2025, 1, 10))
    rows = {(r.location_id, r.observation_date): r for r in out.collect()}
    assert len(rows) == 6
    r = rows[("L1", d)]
    assert r.avg_temp_c == pytest.approx(27.85) and r.max_temp_c == pytest.approx(32.85)
    assert r.precip_mm == pytest.approx(1.0) and r.wind_speed_ms == pytest.approx(0.0) and r.soil_moisture == pytest.approx(0.3)
    assert r.image_key == "20240102"
    assert rows[("L2", d)].avg_temp_c is None and rows[("L1", dt.date(2024, 1, 1))].precip_mm is None
