"""Overlays of polygon layers: which old wards became which new ones, whether the
wards tile the country, weather of areas smaller than a pixel, and stated areas
against measured ones.

All of them sum shared areas of pairs of shapes. What a layer has left over shows
up too: unmatched wards, gaps and overlaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators import geometry as G
from layerwise.operators.reshape import latest_per_key
from layerwise.plans import mapfeatures as M
from layerwise.plans import wards as W
from layerwise.plans.zonal import KELVIN
from layerwise.sources.tables import read_source

ERA5_PIXEL_DEG = 0.025


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number for every row, fixed by writing it once."""
    return df.withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)


def ward_scheme_crosswalk(old: DataFrame, new: DataFrame, least_share: float = 0.001) -> DataFrame:
    """Pairs of an old and a new ward row that share at least ``least_share`` of
    the old area, with both shares and whether the new ward's merger history
    names the old one. Rows without a pair follow by themselves."""
    shape = G.parse_geojson("geometry_json")
    sides = {}
    for name, staged in (("old", old), ("new", new)):
        shaped = staged.select("*", shape["gkind"].alias("gkind"), shape["coords"].alias("coords"))
        sides[name] = _numbered(shaped).withColumn("area", G.polygon_area_km2()).withColumnRenamed("row", f"{name}_row")
    shared = G.overlap_pairs(sides["old"], sides["new"], "old_row", "new_row")

    # the old name without its unit type, such as a commune's
    bare = F.when(F.startswith("ten_xa", "loai"), F.ltrim(F.substr("ten_xa", F.length("loai") + 1))).otherwise(F.col("ten_xa"))
    a = sides["old"].select("old_row", F.col("ma_xa").alias("old_ma_xa"), F.col("ten_xa").alias("old_ten_xa"), bare.alias("bare"), F.col("area").alias("old_km2"))
    b = sides["new"].select("new_row", F.col("ma_xa").alias("new_ma_xa"), F.col("ten_xa").alias("new_ten_xa"), "sap_nhap", F.col("area").alias("new_km2"))
    pairs = shared.join(a, "old_row").join(b, "new_row").where(F.col("overlap_km2") >= least_share * F.col("old_km2")).where("overlap_km2 > 0")
    pairs = pairs.select(
        "old_row", "new_row", "old_ma_xa", "old_ten_xa", "new_ma_xa", "new_ten_xa", F.col("overlap_km2").alias("shared_km2"),
        (F.col("overlap_km2") / F.col("old_km2")).alias("share_of_old"), (F.col("overlap_km2") / F.col("new_km2")).alias("share_of_new"),
        F.contains("sap_nhap", "bare").alias("named_in_merger"),
    ).checkpoint(eager=True)
    alone = [side.join(pairs, key, "left_anti").select(f"{n}_ma_xa", f"{n}_ten_xa") for side, key, n in ((a, "old_row", "old"), (b, "new_row", "new"))]
    out = pairs.drop("old_row", "new_row")
    for rows in alone:
        out = out.unionByName(rows, allowMissingColumns=True)
    return out


def land_overlap_tiling(staged_land: DataFrame, dim_ward: DataFrame, region: G.ZoneSet, least_share: float = 0.001, least_km2: float = 1e-6) -> DataFrame:
    """Land features whose area over all wards differs from their area inside
    the region: wards leave a gap there, or overlap. Every ward row counts."""
    features = G.with_shape(latest_per_key(staged_land, ["id"]), "geometry_wkt").where("gkind = 'polygon'").select("id", "gkind", "coords").checkpoint(eager=True)
    wards = _numbered(G.with_shape(dim_ward.select("geometry_wkt"), "geometry_wkt"))
    total = lambda zones, key, name: G.overlap_pairs(features, zones, "id", key).groupBy("id").agg(F.sum("overlap_km2").alias(name))
    both = total(region, "zone", "region_km2").join(total(wards, "row", "wards_km2"), "id", "full")
    both = both.select("id", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("wards_km2", "region_km2")))
    apart = F.abs(F.col("wards_km2") - F.col("region_km2"))
    return both.where((apart > least_share * F.col("region_km2")) & (apart > least_km2)).select(
        F.col("id").alias("land_feature_id"), "wards_km2", "region_km2",
        F.when(F.col("wards_km2") < F.col("region_km2"), "gap").otherwise("overlap").alias("finding"),
    )


def division_weather(pixels: DataFrame, staged_divisions: DataFrame, side: float = ERA5_PIXEL_DEG) -> DataFrame:
    """Daily weather of every administrative area, its pixels weighted by the
    part of them that lies inside.

    Shared areas are computed once per pixel position and not per day. Pixels
    of which less than a millionth lies inside don't count."""
    areas = G.with_shape(latest_per_key(staged_divisions, ["id"]), "geometry_wkt").where("gkind = 'polygon'").checkpoint(eager=True)
    h = side / 2
    corner = lambda x, y: F.array(F.col("lon") + x * h, F.col("lat") + y * h)
    square = F.array(F.array(F.array(corner(-1, -1), corner(1, -1), corner(1, 1), corner(-1, 1), corner(-1, -1))))
    cells = _numbered(pixels.select("lon", "lat").distinct()).select("row", "lon", "lat", F.lit("polygon").alias("gkind"), square.alias("coords"))
    shared = G.overlap_pairs(cells, areas, "row", "id", planar=True).where(F.col("overlap_deg2") > 1e-6 * side * side)
    weights = shared.join(cells.select("row", "lon", "lat"), "row").select("id", "lon", "lat", F.col("overlap_deg2").alias("w")).checkpoint(eager=True)

    def mean(column: str):
        known = F.when(F.col(column).isNotNull(), F.col("w"))
        return F.try_divide(F.sum(F.col(column) * F.col("w")), F.sum(known))

    days = pixels.join(weights, ["lon", "lat"]).groupBy("id", "observation_date").agg(
        F.count("*").alias("pixels"), F.sum("w").alias("w"),
        mean("temperature_2m").alias("t"), mean("temperature_2m_max").alias("hottest"), mean("total_precipitation_sum").alias("rain"),
        mean("u_component_of_wind_10m").alias("u"), mean("v_component_of_wind_10m").alias("v"), mean("volumetric_soil_water_layer_1").alias("soil_moisture"),
    )
    named = areas.select("id", "location_name", "subtype", G.planar_area().alias("area"))
    return days.join(named, "id").select(
        F.col("id").alias("division_area_id"), "location_name", "subtype", "observation_date", "pixels", (F.col("w") / F.col("area")).alias("covered_share"),
        (F.col("t") - KELVIN).alias("avg_temp_c"), (F.col("hottest") - KELVIN).alias("max_temp_c"), (F.col("rain") * 1000).alias("precip_mm"),
        F.hypot("u", "v").alias("wind_speed_ms"), "soil_moisture",
    )


def ward_area_reconcile(areas: DataFrame, register: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Wards whose measured area differs from a stated one by more than
    ``tolerance``: that of the boundary file, or the register's newest."""
    newest = register.groupBy("ma_xa").agg(F.max_by("area_km2", "reported_on").alias("stated_km2"))
    stated = areas.select("ma_xa", F.lit("boundary").alias("source"), "area_km2", "stated_km2").unionByName(
        areas.select("ma_xa", "area_km2").join(newest, "ma_xa").withColumn("source", F.lit("register"))
    )
    part = F.try_divide(F.col("area_km2") - F.col("stated_km2"), F.col("stated_km2"))
    return stated.where((F.col("stated_km2") > 0) & (F.abs(part) > tolerance)).withColumn("difference_pct", part * 100)


def crosswalk_job(spark: SparkSession, root: str) -> DataFrame:
    raw = W.raw_wards(spark, root)
    return ward_scheme_crosswalk(W.stage_old_wards(raw), W.stage_new_wards(raw))


def tiling_job(spark: SparkSession, root: str) -> DataFrame:
    m = M.MapLayers(spark, root)
    return land_overlap_tiling(m.staged_land(), m.dim_ward(), m.country())


def division_weather_job(spark: SparkSession, root: str) -> DataFrame:
    return division_weather(read_source(spark, root, "era5_pixels"), M.divisions_ingest(read_source(spark, root, "map_divisions")))


def area_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return ward_area_reconcile(W.ward_area_km2(W.staged_new_wards(spark, root)), read_source(spark, root, "ward_area_register"))
