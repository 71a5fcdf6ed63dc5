"""Hexagonal grid cover of provinces and population points tagged by cell.

The grid is a planar hexagonal lattice in degrees: cell (i, j) has its
centre at lon = s (i + j / 2), lat = s (sqrt(3) / 2) j, and each cell is the
set of points nearest its centre. A point's cell is found by cube-coordinate
rounding (pure column arithmetic), so tagging points is an equi-join on the
cell id. The cover lists cells whose centre lies strictly inside a ward,
labelled with the ward's province; it is generated row by row of the
lattice from each ward's inside intervals, so no centre is tested point by
point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators import geometry as G
from layerwise.plans import wards as W
from layerwise.sources.tables import read_source

CELL_SIZE_DEG = 0.005
RESOLUTION = 8
COUNTRY_NAME = "Vietnam"
ROW_STEP = math.sqrt(3) / 2
ID_OFFSET = 1 << 31


def hex_id(i: Column, j: Column) -> Column:
    """One-to-one BIGINT id of lattice cell (i, j)."""
    return F.shiftleft((i + F.lit(ID_OFFSET)).cast("bigint"), 32) + (j + F.lit(ID_OFFSET)).cast("bigint")


def cell_of(lon: Column, lat: Column, size: float = CELL_SIZE_DEG) -> tuple[Column, Column]:
    """Lattice cell (i, j) nearest to a point, by cube rounding."""
    jf = lat / F.lit(size * ROW_STEP)
    iff = lon / F.lit(size) - jf / 2
    x, z = iff, jf
    y = -x - z
    rx, ry, rz = F.round(x), F.round(y), F.round(z)
    dx, dy, dz = F.abs(rx - x), F.abs(ry - y), F.abs(rz - z)
    fix_x = (dx > dy) & (dx > dz)
    fix_y = ~fix_x & (dy > dz)
    i = F.when(fix_x, -ry - rz).otherwise(rx)
    j = F.when(fix_x | fix_y, rz).otherwise(-rx - ry)
    return i.cast("bigint"), j.cast("bigint")


def province_hex_cover(staged_wards: DataFrame, size: float = CELL_SIZE_DEG) -> DataFrame:
    """Cells whose centre lies strictly inside a ward, with its province.

    Generated, not tested point by point: for each lattice row crossing a
    ward, the ward's inside intervals on that row (even-odd crossings) give
    the range of cell columns directly; centres on a horizontal edge or a
    vertex are removed."""
    rs = size * ROW_STEP
    zones = W.ward_zones(staged_wards)
    prov = W.ward_attributes(staged_wards).select(F.col("ma_xa").alias("zk"), "ten_tinh")
    b = zones.select(G.bbox("coords").alias("b"))
    rows = (
        b.select(F.explode(F.sequence(F.ceil(F.col("b.ymin") / rs), F.floor(F.col("b.ymax") / rs))).alias("j"))
        .distinct()
        .withColumn("y", F.col("j") * F.lit(rs))
    )
    zs = G.prepare_zones(zones, "ma_xa")
    iv = G.row_intervals(zs, rows.select("y")).join(F.broadcast(rows), "y")
    first = (F.floor(F.col("xa") / size - F.col("j") / 2) + 1).cast("bigint")
    last = (F.ceil(F.col("xb") / size - F.col("j") / 2) - 1).cast("bigint")
    # an interval between two centres holds none; sequence() would count down there
    cells = iv.select("zk", "vk", "y", "j", F.explode(F.when(first <= last, F.sequence(first, last))).alias("i"))
    cells = cells.withColumn("x", F.lit(size) * (F.col("i") + F.col("j") / 2))
    bd = G.row_boundary(zs, rows.select("y")).select(
        "vk", F.col("y").alias("__by"), F.col("xa").alias("__ba"), F.col("xb").alias("__bb")
    )
    strict = cells.join(
        F.broadcast(bd),
        (cells["vk"] == bd["vk"]) & (cells["y"] == bd["__by"]) & (cells["x"] >= bd["__ba"]) & (cells["x"] <= bd["__bb"]),
        "left_anti",
    )
    out = strict.join(F.broadcast(prov), "zk").select(
        hex_id(F.col("i"), F.col("j")).alias("hex_id"),
        F.col("ten_tinh").alias("province"),
        F.lit(COUNTRY_NAME).alias("country"),
        F.lit(RESOLUTION).alias("resolution"),
        F.col("y").alias("center_lat"),
        F.col("x").alias("center_lon"),
    )
    return out.dropDuplicates(["hex_id", "province"])


def population_by_province_cell(points: DataFrame, cover: DataFrame, size: float = CELL_SIZE_DEG) -> DataFrame:
    i, j = cell_of(F.col("longitude"), F.col("latitude"), size)
    tagged = points.withColumn("hex_id", hex_id(i, j))
    return tagged.join(cover, "hex_id").select(
        "latitude", "longitude", "population_2020", "hex_id", "province", "country", "resolution", "center_lat", "center_lon"
    )


def province_hex_cover_job(spark: SparkSession, root: str) -> DataFrame:
    return province_hex_cover(W.staged_new_wards(spark, root))


def population_by_cell_job(spark: SparkSession, root: str) -> DataFrame:
    cover = province_hex_cover(W.staged_new_wards(spark, root))
    return population_by_province_cell(read_source(spark, root, "population_points"), cover)


def population_stamped_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Tag population points by cell and province, stamp the batch ids of
    the run and write them as CSV batches; returns the stamped rows."""
    from layerwise.plans.finance import RUN_TS, export_stamped_csv
    from layerwise.sources import storage

    rows = population_by_cell_job(spark, root)
    out_root = storage.new_run_dir(spark, "population_stamped_export")
    return export_stamped_csv(rows, out_root, RUN_TS)

