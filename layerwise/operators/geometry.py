"""Vector geometry on Spark built-ins.

Shapes are held as a ``coords`` column of type
``array<array<array<array<double>>>>``: parts -> rings -> points -> [x, y],
lon/lat in degrees (EPSG:4326), plus a ``gkind`` column ('polygon', 'line'
or 'point'). Points and lines use one ring per part. Outer rings come
first in each part, holes after; orientation is normalised when measuring.

Per-shape measures (centroid, area, bounding box, WKT text) are
higher-order array expressions, evaluated inside whole-stage code
generation. Joins between shapes are equi-joins on grid keys:

* ``locate_points`` tests points against zones with a broadcast edge index
  keyed by (y band, x cell). Each key holds the zone edges a ray from a
  point in that cell towards +x can cross, so a point is tested map-side
  with ray-crossing parity and no shuffle.
* ``overlap_pairs`` pairs features with the zones they intersect (touching
  included) and measures the shared area. The shared area of two polygons
  is ``-1/2 * sum_e sum_f s_e s_f * integral |y_e - y_f| dx`` over pairs of
  their edges with overlapping x ranges (``s`` is the direction sign of an
  edge along x), computed in the WGS84 cylindrical equal-area projection,
  so areas are ellipsoidal. No polygon clipping is needed: it is a join
  and a sum.
* ``locate_grid_points`` serves points on few distinct latitudes (raster
  pixels, lattice cells): each zone's inside intervals are computed once per
  latitude (a scanline), and points meet those of their x cell in a broadcast
  equi-join.

Zones are reference data. ``prepare_zones`` persists their shapes and edges
once and derives grid sizes and upper bounds on every derived table from one
aggregation, so each broadcast is decided on a proven size bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDS_TYPE = "array<array<array<array<double>>>>"

# WGS84 ellipsoid: semi-major axis in km and first eccentricity squared.
WGS84_A_KM = 6378.137
WGS84_E2 = 0.0066943799901413165

# Tolerance of the on-edge test (cross product in squared degrees).
ON_EDGE_EPS = 1e-12

# Rounding error of a shared area in squared degrees, per degree of x range.
AREA_NOISE = 1e-13

_NUM = r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


# ------------------------------------------------------------------ parsing


def parse_wkt(wkt: Column | str) -> Column:
    """WKT text -> struct(gkind, coords). Handles POINT, LINESTRING,
    POLYGON and their MULTI forms; other or empty shapes give NULL coords."""
    w = F.col(wkt) if isinstance(wkt, str) else wkt
    kind = F.upper(F.regexp_extract(w, r"^\s*([A-Za-z]+)", 1))
    body = F.trim(F.regexp_replace(w, r"^\s*[A-Za-z]+\s*(?:ZM|Z|M)?\s*", ""))
    pairs = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})(?:\s+{_NUM})*", "[$1,$2]")
    js = F.translate(pairs, "()", "[]")
    flat = F.regexp_replace(pairs, r"[()]", "")
    d2 = F.from_json(js, "array<array<double>>")
    d3 = F.from_json(js, "array<array<array<double>>>")
    d4 = F.from_json(js, COORDS_TYPE)
    mpoints = F.from_json(F.concat(F.lit("["), flat, F.lit("]")), "array<array<double>>")
    coords = (
        F.when(kind == "POINT", F.array(F.array(d2)))
        .when(kind == "LINESTRING", F.array(F.array(d2)))
        .when(kind == "POLYGON", F.array(d3))
        .when(kind == "MULTIPOINT", F.transform(mpoints, lambda p: F.array(F.array(p))))
        .when(kind == "MULTILINESTRING", F.transform(d3, lambda ln: F.array(ln)))
        .when(kind == "MULTIPOLYGON", d4)
    )
    gkind = (
        F.when(kind.isin("POINT", "MULTIPOINT"), F.lit("point"))
        .when(kind.isin("LINESTRING", "MULTILINESTRING"), F.lit("line"))
        .when(kind.isin("POLYGON", "MULTIPOLYGON"), F.lit("polygon"))
    )
    return F.struct(gkind.alias("gkind"), coords.alias("coords"))


def parse_geojson(text: Column | str) -> Column:
    """GeoJSON geometry text -> struct(gkind, coords)."""
    t = F.col(text) if isinstance(text, str) else text
    gtype = F.get_json_object(t, "$.type")
    c4 = F.from_json(t, f"struct<coordinates:{COORDS_TYPE}>")["coordinates"]
    c3 = F.from_json(t, "struct<coordinates:array<array<array<double>>>>")["coordinates"]
    c2 = F.from_json(t, "struct<coordinates:array<array<double>>>")["coordinates"]
    c1 = F.from_json(t, "struct<coordinates:array<double>>")["coordinates"]
    coords = (
        F.when(gtype == "MultiPolygon", c4)
        .when(gtype == "Polygon", F.array(c3))
        .when(gtype == "MultiLineString", F.transform(c3, lambda ln: F.array(ln)))
        .when(gtype == "LineString", F.array(F.array(c2)))
        .when(gtype == "MultiPoint", F.transform(c2, lambda p: F.array(F.array(p))))
        .when(gtype == "Point", F.array(F.array(F.array(c1))))
    )
    gkind = (
        F.when(gtype.isin("Point", "MultiPoint"), F.lit("point"))
        .when(gtype.isin("LineString", "MultiLineString"), F.lit("line"))
        .when(gtype.isin("Polygon", "MultiPolygon"), F.lit("polygon"))
    )
    return F.struct(gkind.alias("gkind"), coords.alias("coords"))


def with_shape(df: DataFrame, text_col: str, fmt: str = "wkt") -> DataFrame:
    """Add ``gkind`` and ``coords`` parsed from a WKT or GeoJSON column."""
    parsed = parse_wkt(text_col) if fmt == "wkt" else parse_geojson(text_col)
    return df.withColumn("__shape", parsed).withColumns(
        {"gkind": F.col("__shape.gkind"), "coords": F.col("__shape.coords")}
    ).drop("__shape")


# ------------------------------------------------------------------ WKT output


def _fmt_num(x: Column) -> Column:
    s = x.cast("string")
    return F.regexp_replace(s, r"\.0$", "")


def polygon_wkt(rings: Column) -> Column:
    """One polygon part (array of rings) as WKT POLYGON text."""
    ring_txt = F.transform(
        rings,
        lambda r: F.concat(
            F.lit("("),
            F.array_join(F.transform(r, lambda p: F.concat_ws(" ", _fmt_num(p[0]), _fmt_num(p[1]))), ", "),
            F.lit(")"),
        ),
    )
    return F.concat(F.lit("POLYGON ("), F.array_join(ring_txt, ", "), F.lit(")"))


def multipolygon_wkt(coords: Column) -> Column:
    """All parts as WKT MULTIPOLYGON text, parts and rings in order."""
    part_txt = F.transform(
        coords,
        lambda rings: F.concat(
            F.lit("("),
            F.array_join(
                F.transform(
                    rings,
                    lambda r: F.concat(
                        F.lit("("),
                        F.array_join(
                            F.transform(r, lambda p: F.concat_ws(" ", _fmt_num(p[0]), _fmt_num(p[1]))), ", "
                        ),
                        F.lit(")"),
                    ),
                ),
                ", ",
            ),
            F.lit(")"),
        ),
    )
    return F.concat(F.lit("MULTIPOLYGON ("), F.array_join(part_txt, ", "), F.lit(")"))


# ------------------------------------------------------------------ per-shape measures

_RING_STATS = """
aggregate(IF(size({r}) < 2, array(), sequence(1, size({r}) - 1)),
          named_struct('a', 0D, 'mx', 0D, 'my', 0D),
          (acc, i) -> named_struct(
             'a',  acc.a  + (({X0}) * ({Y1}) - ({X1}) * ({Y0})),
             'mx', acc.mx + (({X0}) + ({X1})) * (({X0}) * ({Y1}) - ({X1}) * ({Y0})),
             'my', acc.my + (({Y0}) + ({Y1})) * (({X0}) * ({Y1}) - ({X1}) * ({Y0}))))
"""


def _ring_stats_sql(r: str, x: str, y: str, ox: str, oy: str) -> str:
    """Shoelace sums of one ring with coordinate expressions ``x``/``y``
    applied to a point ``p`` and shifted by origin (ox, oy)."""
    def at(expr, idx):
        return expr.replace("@P", f"{r}[{idx}]")

    return _RING_STATS.format(
        r=r,
        X0=f"{at(x, 'i - 1')} - {ox}",
        Y0=f"{at(y, 'i - 1')} - {oy}",
        X1=f"{at(x, 'i')} - {ox}",
        Y1=f"{at(y, 'i')} - {oy}",
    )


def _close_ring_sql(r: str) -> str:
    return f"IF(size({r}) > 1 AND ({r}[0][0] != {r}[size({r}) - 1][0] OR {r}[0][1] != {r}[size({r}) - 1][1]), concat({r}, array({r}[0])), {r})"


def _polygon_sums_sql(coords: str, x: str, y: str) -> str:
    """Sum over parts and rings of orientation-normalised shoelace sums:
    outer rings count positive, holes negative, whatever their winding."""
    ox = x.replace("@P", f"{coords}[0][0][0]")
    oy = y.replace("@P", f"{coords}[0][0][0]")
    ring_expr = _ring_stats_sql("rc", x, y, ox, oy)
    # Spark SQL has no let-binding; evaluate the ring sums through a
    # one-element transform instead.
    per_ring = f"""
      transform(rings, (rr, j) ->
        element_at(transform(array({_close_ring_sql('rr')}), rc ->
          (element_at(transform(array({ring_expr}), s -> named_struct(
            'a',  IF(j = 0, 1D, -1D) * signum(s.a) * s.a,
            'mx', IF(j = 0, 1D, -1D) * signum(s.a) * s.mx,
            'my', IF(j = 0, 1D, -1D) * signum(s.a) * s.my)), 1))), 1))"""
    return f"""
      aggregate(flatten(transform({coords}, rings -> {per_ring})),
                named_struct('a', 0D, 'mx', 0D, 'my', 0D),
                (acc, s) -> named_struct('a', acc.a + s.a, 'mx', acc.mx + s.mx, 'my', acc.my + s.my))"""


def _planar_xy():
    return "@P[0]", "@P[1]"


def _projected_xy():
    a, e2 = WGS84_A_KM, WGS84_E2
    e = math.sqrt(e2)
    x = f"({a}D * radians(@P[0]))"
    s = "sin(radians(@P[1]))"
    y = f"({a}D / 2D * (1D - {e2}D) * ({s} / (1D - {e2}D * {s} * {s}) + atanh({e}D * {s}) / {e}D))"
    return x, y


def polygon_area_km2(coords: str = "coords") -> Column:
    """Area on the WGS84 ellipsoid in km² (holes subtracted), by the
    shoelace sum in the cylindrical equal-area projection."""
    x, y = _projected_xy()
    projected = (
        f"transform({coords}, rings -> transform(rings, r -> transform(r, p -> "
        f"array({x.replace('@P', 'p')}, {y.replace('@P', 'p')}))))"
    )
    return F.expr(
        f"element_at(transform(array({projected}), pc -> ({_polygon_sums_sql('pc', '@P[0]', '@P[1]')}).a / 2D), 1)"
    )


def planar_area(coords: str = "coords") -> Column:
    """Planar area in squared degrees (holes subtracted)."""
    return F.expr(f"({_polygon_sums_sql(coords, '@P[0]', '@P[1]')}).a / 2D")


def polygon_centroid(coords: str = "coords") -> Column:
    """Planar area-weighted centroid struct(x, y) of all parts, holes
    subtracted; NULL for shapes without area."""
    sums = _polygon_sums_sql(coords, "@P[0]", "@P[1]")
    ox, oy = f"{coords}[0][0][0][0]", f"{coords}[0][0][0][1]"
    return F.expr(
        f"""element_at(transform(array({sums}), s -> IF(s.a = 0D, CAST(NULL AS struct<x:double,y:double>),
              named_struct('x', {ox} + s.mx / (3D * s.a), 'y', {oy} + s.my / (3D * s.a)))), 1)"""
    )


def line_centroid(coords: str = "coords") -> Column:
    """Length-weighted planar centroid struct(x, y) of line parts."""
    seg = f"""
      aggregate(flatten(transform({coords}, rings -> flatten(transform(rings, r ->
          transform(IF(size(r) < 2, array(), sequence(1, size(r) - 1)), i -> named_struct(
             'l', hypot(r[i][0] - r[i - 1][0], r[i][1] - r[i - 1][1]),
             'x', (r[i][0] + r[i - 1][0]) / 2D,
             'y', (r[i][1] + r[i - 1][1]) / 2D)))))),
        named_struct('l', 0D, 'x', 0D, 'y', 0D),
        (acc, s) -> named_struct('l', acc.l + s.l, 'x', acc.x + s.l * s.x, 'y', acc.y + s.l * s.y))"""
    return F.expr(
        f"""element_at(transform(array({seg}), s -> IF(s.l = 0D, CAST(NULL AS struct<x:double,y:double>),
              named_struct('x', s.x / s.l, 'y', s.y / s.l))), 1)"""
    )


def point_centroid(coords: str = "coords") -> Column:
    """Mean of the vertices struct(x, y) (a point's own position)."""
    return F.expr(
        f"""element_at(transform(array(flatten(flatten({coords}))), pts -> named_struct(
              'x', aggregate(pts, 0D, (a, p) -> a + p[0]) / size(pts),
              'y', aggregate(pts, 0D, (a, p) -> a + p[1]) / size(pts))), 1)"""
    )


def centroid(kind: str = "gkind", coords: str = "coords") -> Column:
    """Planar centroid by shape kind: area-weighted for polygons,
    length-weighted for lines, the point itself for points."""
    k = F.col(kind)
    return (
        F.when(k == "polygon", polygon_centroid(coords))
        .when(k == "line", line_centroid(coords))
        .when(k == "point", point_centroid(coords))
    )


def shape_area_km2(kind: str = "gkind", coords: str = "coords") -> Column:
    """Ellipsoidal area in km²; points and lines have area 0."""
    return F.when(F.col(kind) == "polygon", polygon_area_km2(coords)).otherwise(F.lit(0.0))


def bbox(coords: str = "coords") -> Column:
    """struct(xmin, ymin, xmax, ymax) of all vertices."""
    return F.expr(
        f"""named_struct(
          'xmin', array_min(transform(flatten(flatten({coords})), p -> p[0])),
          'ymin', array_min(transform(flatten(flatten({coords})), p -> p[1])),
          'xmax', array_max(transform(flatten(flatten({coords})), p -> p[0])),
          'ymax', array_max(transform(flatten(flatten({coords})), p -> p[1])))"""
    )


def ring_count(rings: Column) -> Column:
    return F.size(rings)


def point_count(rings: Column) -> Column:
    return F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r))


# ------------------------------------------------------------------ edge tables


def shape_edges(df: DataFrame, keys: Sequence[str], kind: str = "gkind", coords: str = "coords") -> DataFrame:
    """One row per edge: keys, part, ring, x1, y1, x2, y2 and ``o``, the
    ring's orientation factor (+1 when the ring runs counter-clockwise as an
    outer ring or clockwise as a hole, -1 for the opposite, 0 for lines and
    rings without area). Polygon rings are closed if needed."""
    parts = df.select(*keys, F.col(kind).alias("__k"), F.posexplode(coords).alias("part", "__rings"))
    rings = parts.select(*keys, "__k", "part", F.posexplode("__rings").alias("ring", "__pts"))
    closed = F.when(F.col("__k") == "polygon", F.expr(_close_ring_sql("__pts"))).otherwise(F.col("__pts"))
    rings = rings.withColumn("__pts", closed)
    ring_area = F.expr(
        "aggregate(IF(size(__pts) < 2, array(), sequence(1, size(__pts) - 1)), 0D, (a, i) -> a + ((__pts[i-1][0] - __pts[0][0]) * (__pts[i][1] - __pts[0][1]) - (__pts[i][0] - __pts[0][0]) * (__pts[i-1][1] - __pts[0][1])))"
    )
    o = F.when(F.col("__k") == "polygon", F.when(F.col("ring") == 0, 1.0).otherwise(-1.0) * F.signum(ring_area)).otherwise(0.0)
    rings = rings.withColumn("o", o)
    segs = F.expr(
        "transform(IF(size(__pts) < 2, array(), sequence(1, size(__pts) - 1)), i -> named_struct('x1', __pts[i-1][0], 'y1', __pts[i-1][1], 'x2', __pts[i][0], 'y2', __pts[i][1]))"
    )
    out = rings.where(F.size("__pts") >= 2).select(*keys, "part", "ring", "o", F.explode(segs).alias("__e"))
    return out.select(*keys, "part", "ring", "o", "__e.x1", "__e.y1", "__e.x2", "__e.y2")


def _projected_cols(xc: str, yc: str) -> tuple[Column, Column]:
    a, e2 = WGS84_A_KM, WGS84_E2
    e = math.sqrt(e2)
    s = F.sin(F.radians(F.col(yc)))
    x = F.lit(a) * F.radians(F.col(xc))
    y = F.lit(a / 2 * (1 - e2)) * (s / (F.lit(1.0) - F.lit(e2) * s * s) + F.atanh(F.lit(e) * s) / F.lit(e))
    return x, y


# ------------------------------------------------------------------ point location


@dataclass
class PointIndex:
    """Zone edges grouped by (band, cell) grid key for map-side point tests."""

    table: DataFrame
    band: float
    cell: float
    broadcastable: bool


BROADCAST_EDGE_LIMIT = 5_000_000


@dataclass
class ZoneSet:
    """Polygon zones prepared once for joins: the parts of their shapes and
    their edges (persisted), grid sizes derived from the parts' extents, and
    upper bounds on the size of every table derived from them, so broadcasts are
    decided without counting.

    Every part has its own box ``zb``: the box of a whole zone with a distant
    island would hold many other zones.

    ``band`` and ``cell`` key the point index, ``grid`` the candidate cells
    of overlap joins and ``slab`` their edge pairs."""

    shapes: DataFrame
    edges: DataFrame
    band: float
    cell: float
    grid: float
    slab: float
    index_bound: float
    cell_bound: float
    slab_bound: float
    shared_keys: bool = False
    _index: "PointIndex | None" = None

    def point_index(self) -> "PointIndex":
        if self._index is None:
            self._index = _point_index(self)
        return self._index


def prepare_zones(zones: DataFrame, key: str, coords: str = "coords", kind: str = "gkind") -> ZoneSet:
    """Prepare polygon zones (reference data such as wards or a country) for
    ``locate_points``, ``overlap_pairs`` and the scanline join. One small
    aggregation gives the mean extents and edge lengths of their parts, from
    which grid sizes and table-size bounds follow."""
    whole = (
        zones.where(F.col(coords).isNotNull())
        .select(
            F.col(key).alias("zk"),
            F.xxhash64(F.col(key), F.col(coords)).alias("vk"),
            F.col(coords).alias("coords"),
            F.col(kind).alias("gkind"),
        )
        .dropDuplicates(["vk"])
    )
    parts = whole.select("zk", "vk", "gkind", F.posexplode("coords").alias("zpart", "rings"))
    shapes = parts.select("zk", "vk", "zpart", "gkind", F.array("rings").alias("coords")).withColumn("zb", bbox("coords")).persist()
    edges = shape_edges(shapes, ["zk", "vk", "zpart", "zb"]).persist()
    w_z = F.col("zb.xmax") - F.col("zb.xmin")
    h_z = F.col("zb.ymax") - F.col("zb.ymin")
    per_part = edges.groupBy("vk", "zpart").agg(
        F.first("zk").alias("zk"), F.first(w_z).alias("w"), F.first(h_z).alias("h"), F.count(F.lit(1)).alias("ne"),
        F.sum(F.abs(F.col("y2") - F.col("y1"))).alias("sdy"), F.sum(F.abs(F.col("x2") - F.col("x1"))).alias("sdx"),
    )
    st = per_part.agg(
        F.count(F.lit(1)).alias("nz"), F.count_distinct("vk").alias("nv"), F.count_distinct("zk").alias("nk"), F.sum("w").alias("sw"), F.sum("h").alias("sh"), F.sum(F.col("w") * F.col("h")).alias("swh"),
        F.sum("ne").alias("n"), F.sum("sdx").alias("sdx"), F.sum("sdy").alias("sdy"),
        F.sum(F.col("sdy") * F.col("w")).alias("sdyw"), F.sum(F.col("ne") * F.col("w")).alias("new"),
    ).first()
    nz, n = st["nz"] or 0, st["n"] or 0
    w = (st["sw"] or 0.0) / nz if nz else 0.0
    h = (st["sh"] or 0.0) / nz if nz else 0.0
    band, cell = max(h / 32.0, 1e-5), max(w / 4.0, 1e-4)
    grid = max(cell * 2, 1e-4)
    slab = max(min((st["sdx"] or 0.0) / n if n else grid, grid), 1e-5)
    # Each edge is listed once per band its y range covers and per cell from
    # its part's left bound to its right end: at most (dy/band + 2)(w/cell + 2).
    index_bound = ((st["sdyw"] or 0.0) / (band * cell) + 2 * (st["sdy"] or 0.0) / band
                   + 2 * (st["new"] or 0.0) / cell + 4 * n)
    cell_bound = (st["swh"] or 0.0) / grid ** 2 + 2 * ((st["sw"] or 0.0) + (st["sh"] or 0.0)) / grid + 4 * nz
    slab_bound = (st["sdx"] or 0.0) / slab + 2 * n
    # Zones sharing a key with different shapes could both contain a point.
    shared = (st["nk"] or 0) < (st["nv"] or 0)
    return ZoneSet(shapes, edges, band, cell, grid, slab, index_bound, cell_bound, slab_bound, shared)


def _point_index(zs: ZoneSet) -> "PointIndex":
    band, cell = zs.band, zs.cell
    e = zs.edges.select(
        "zk", "vk", "x1", "y1", "x2", "y2",
        F.sequence(
            F.floor(F.least("y1", "y2") / band), F.floor(F.greatest("y1", "y2") / band)
        ).alias("bands"),
        F.sequence(F.floor(F.col("zb.xmin") / cell), F.floor(F.greatest("x1", "x2") / cell)).alias("cells"),
    )
    e = e.select("zk", "vk", "x1", "y1", "x2", "y2", F.explode("bands").alias("band"), "cells")
    e = e.select("zk", "vk", "x1", "y1", "x2", "y2", "band", F.explode("cells").alias("cell"))
    table = e.groupBy("band", "cell").agg(F.collect_list(F.struct("zk", "vk", "x1", "y1", "x2", "y2")).alias("edges"))
    return PointIndex(table=table, band=band, cell=cell, broadcastable=zs.index_bound <= BROADCAST_EDGE_LIMIT)


def build_point_index(zones: DataFrame | ZoneSet, key: str = "zk", coords: str = "coords", kind: str = "gkind") -> PointIndex:
    """Index polygon zones for ``locate_points``.

    Every edge is listed under each (band, cell) where a point may see it:
    bands its y range covers, and x cells from its part's left bound to the
    edge's right end (a ray towards +x from such a point can cross it; from
    further left it crosses a part an even number of times). The
    index size depends on the zones' shapes only, not on the points; it is
    broadcast when its size bound allows."""
    zs = zones if isinstance(zones, ZoneSet) else prepare_zones(zones, key, coords, kind)
    return zs.point_index()


def _zones_hit(px: str, py: str, boundary: str) -> Column:
    """Zones of the edge list ``__edges`` that contain point (px, py).

    Parity is counted per shape variant (``vk``) so that two rows sharing a
    zone key with different shapes are tested separately; the result lists
    distinct zone keys."""
    crosses = (
        f"((e.y1 > {py}) != (e.y2 > {py})) AND "
        f"({px} < e.x1 + ({py} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))"
    )
    on_edge = (
        f"({py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AND "
        f"({px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AND "
        f"abs((e.x2 - e.x1) * ({py} - e.y1) - (e.y2 - e.y1) * ({px} - e.x1)) <= {ON_EDGE_EPS}D"
    )
    inside = f"(size(filter(__edges, e -> e.vk = v.vk AND {crosses})) % 2 = 1)"
    touching = f"exists(__edges, e -> e.vk = v.vk AND {on_edge})"
    if boundary == "exclude":
        keep = f"{inside} AND NOT {touching}"
    elif boundary == "include":
        keep = f"{inside} OR {touching}"
    else:
        raise ValueError("boundary must be 'exclude' or 'include'")
    variants = "array_distinct(transform(__edges, e -> named_struct('vk', e.vk, 'zk', e.zk)))"
    return F.expr(f"array_distinct(transform(filter({variants}, v -> {keep}), v -> v.zk))")


def locate_points(
    points: DataFrame,
    index: PointIndex,
    x: str,
    y: str,
    boundary: str = "exclude",
    how: str = "inner",
    zone_col: str = "zone_key",
) -> DataFrame:
    """Attach to each point every zone containing it: one row per point and
    zone (``how='inner'``), or also one row with a NULL zone for points in
    no zone (``how='left'``). ``boundary='exclude'`` tests strict containment
    (points on an edge or vertex are in no zone), 'include' closed sets."""
    idx = index.table.withColumnRenamed("edges", "__edges")
    if index.broadcastable:
        idx = F.broadcast(idx)
    keyed = points.withColumns(
        {
            "__band": F.floor(F.col(y) / index.band),
            "__cell": F.floor(F.col(x) / index.cell),
        }
    )
    joined = keyed.join(
        idx, (keyed["__band"] == idx["band"]) & (keyed["__cell"] == idx["cell"]), "left"
    ).drop("band", "cell")
    hits = F.coalesce(_zones_hit(x, y, boundary), F.array().cast("array<" + _zk_type(index) + ">"))
    located = joined.withColumn("__hits", hits).drop("__edges", "__band", "__cell")
    exploder = F.explode_outer if how == "left" else F.explode
    return located.select(*[c for c in located.columns if c != "__hits"], exploder("__hits").alias(zone_col))


def _zk_type(index: PointIndex) -> str:
    return index.table.schema["edges"].dataType.elementType["zk"].dataType.simpleString()


# ------------------------------------------------------------------ overlaps


def _edges_array_sql(coords: str = "coords", kind: str = "gkind") -> str:
    """All edges of one shape as array<struct<o, x1, y1, x2, y2>>, rings
    closed for polygons and ``o`` the ring's orientation factor."""
    area = (
        "aggregate(IF(size(r) < 2, array(), sequence(1, size(r) - 1)), 0D, (a, i) -> a + "
        "((r[i-1][0] - r[0][0]) * (r[i][1] - r[0][1]) - (r[i][0] - r[0][0]) * (r[i-1][1] - r[0][1])))"
    )
    segs = (
        "transform(IF(size(r) < 2, array(), sequence(1, size(r) - 1)), i -> "
        "named_struct('o', o, 'x1', r[i-1][0], 'y1', r[i-1][1], 'x2', r[i][0], 'y2', r[i][1]))"
    )
    per_ring = (
        f"element_at(transform(array(IF({kind} = 'polygon', {_close_ring_sql('r0')}, r0)), r -> "
        f"element_at(transform(array(IF({kind} = 'polygon', IF(ri = 0, 1D, -1D) * signum({area}), 0D)), o -> {segs}), 1)), 1)"
    )
    return f"flatten(flatten(transform({coords}, rings -> transform(rings, (r0, ri) -> {per_ring}))))"


def overlap_pairs(
    features: DataFrame,
    zones: DataFrame,
    fkey: str,
    zkey: str,
    coords: str = "coords",
    kind: str = "gkind",
    planar: bool = False,
) -> DataFrame:
    """Every (feature, zone) pair whose closed shapes intersect, with the
    shared area in km² on the WGS84 ellipsoid.

    Returns columns (fkey, zkey, overlap_km2). Zones must be polygons;
    features may be polygons, lines or points (area 0 for the latter). With
    ``planar`` the area is in squared degrees instead, in overlap_deg2.

    A shared area counts as zero below the rounding error of its own sum,
    which grows with the x range that both shapes cover, not with their sizes.

    Plan, with zones as the small, broadcast side and no shuffle of the
    features before the final aggregation:
    (1) candidate pairs of a feature and a part of a zone by bounding boxes on
        a grid-cell equi-join, each pair kept only in the cell holding the
        lower-left corner of the boxes' intersection;
    (2) the feature's edges (an array bounded by its vertex count) are
        exploded per pair and per x slab beside the part, and meet the part's
        edges of the same slab; each edge pair with overlapping x ranges adds its area
        term, and an intersection test, once: in the slab holding the left
        end of the shared range;
    (3) containment without edge contact is caught by testing one vertex
        of each part of a feature against the zones, however small it is;
    (4) one aggregation per pair (partial before the shuffle)."""
    f = (
        features.select(F.col(fkey).alias("fk"), F.col(kind).alias("gkind"), F.col(coords).alias("coords"))
        .where(F.col("coords").isNotNull())
        .withColumn("fb", bbox("coords"))
        .persist()
    )
    zs = zones if isinstance(zones, ZoneSet) else prepare_zones(zones, zkey, coords, kind)
    z = zs.shapes
    g, s = zs.grid, zs.slab
    ze = zs.edges

    zc = z.select("zk", "vk", "zpart", "zb", F.explode(F.expr(_cells_sql("zb", g))).alias("c"))
    zc = zc.select("zk", "vk", "zpart", "zb", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))
    if zs.cell_bound <= BROADCAST_EDGE_LIMIT:
        zc = F.broadcast(zc)
    fc = f.withColumn("fedges", F.expr(_edges_array_sql())).select(
        "fk", "fb", "fedges", F.explode(F.expr(_cells_sql("fb", g))).alias("c")
    )
    cand = fc.join(zc, (fc["c.cx"] == zc["cx"]) & (fc["c.cy"] == zc["cy"]))
    fb, zb = F.col("fb"), F.col("zb")
    overlap_box = (fb["xmin"] <= zb["xmax"]) & (zb["xmin"] <= fb["xmax"]) & (fb["ymin"] <= zb["ymax"]) & (zb["ymin"] <= fb["ymax"])
    owner = (F.floor(F.greatest(fb["xmin"], zb["xmin"]) / g) == F.col("c.cx")) & (
        F.floor(F.greatest(fb["ymin"], zb["ymin"]) / g) == F.col("c.cy")
    )
    # only edges above or below the part have terms with it
    beside = F.filter("fedges", lambda e: (F.greatest(e["x1"], e["x2"]) >= zb["xmin"]) & (F.least(e["x1"], e["x2"]) <= zb["xmax"]))
    pairs = cand.where(overlap_box & owner).select("fk", "zk", "vk", "zpart", zb["xmin"].alias("za"), zb["xmax"].alias("zz"), beside.alias("fedges"))

    # (2) edge pairs on (part, slab). explode_outer keeps Catalyst from
    # inferring a filter that would evaluate the edge arrays twice.
    fe = pairs.withColumn("e", F.explode_outer("fedges")).where(F.col("e").isNotNull()).select("fk", "zk", "vk", "zpart", "za", "zz", "e.*")
    # heights are projected once per edge, not per pair of edges
    high = (lambda y: F.col(y)) if planar else (lambda y: _proj_y(F.col(y)))
    fe = fe.withColumns({"v1": high("y1"), "v2": high("y2")})
    # a long edge has no more slabs than the part is wide
    left, right = F.greatest(F.least("x1", "x2"), "za"), F.least(F.greatest("x1", "x2"), "zz")
    fe = fe.withColumn("slab", F.explode(F.sequence(F.floor(left / s), F.floor(right / s)))).drop("za", "zz")
    zslab = ze.select(
        "vk", "zpart", F.col("o").alias("zo"), F.col("x1").alias("zx1"), F.col("y1").alias("zy1"),
        F.col("x2").alias("zx2"), F.col("y2").alias("zy2"), high("y1").alias("zv1"), high("y2").alias("zv2"),
        F.explode(F.sequence(F.floor(F.least("x1", "x2") / s), F.floor(F.greatest("x1", "x2") / s))).alias("slab"),
    )
    if zs.slab_bound <= BROADCAST_EDGE_LIMIT:
        zslab = F.broadcast(zslab)
    ep = fe.join(zslab, ["vk", "zpart", "slab"])
    lo = F.greatest(F.least("x1", "x2"), F.least("zx1", "zx2"))
    hi = F.least(F.greatest("x1", "x2"), F.greatest("zx1", "zx2"))
    ep = ep.withColumns({"lo": lo, "hi": hi}).where((F.col("lo") <= F.col("hi")) & (F.floor(F.col("lo") / s) == F.col("slab")))
    # What is used more than once is a column of its own. Written out in place
    # it makes the generated method too large for the JVM to compile.
    ep = ep.withColumn("live", _has_area()).withColumns(_edge_gaps() | _edge_turns())
    edge_rows = ep.select("fk", "zk", _area_term(planar).alias("t"), (F.col("hi") - F.col("lo")).alias("wide"), _segments_intersect().alias("hit"), F.lit(False).alias("vin"))

    # (3) without edge contact, a part of a feature lies inside a zone if one
    # of its vertices does; a zone inside a feature shows up as a shared area.
    first = f.select("fk", F.explode(F.transform("coords", lambda part: part[0][0])).alias("v")).select(
        "fk", F.col("v")[0].alias("vx"), F.col("v")[1].alias("vy")
    )
    vin = locate_points(first, zs.point_index(), "vx", "vy", boundary="include", zone_col="zk")
    vin_rows = vin.select("fk", "zk", F.lit(0.0).alias("t"), F.lit(0.0).alias("wide"), F.lit(False).alias("hit"), F.lit(True).alias("vin"))

    agg = edge_rows.unionByName(vin_rows).groupBy("fk", "zk").agg(
        F.sum("t").alias("area2"), F.sum("wide").alias("wide"), F.max("hit").alias("hit"), F.max("vin").alias("vin")
    )
    raw_area = -F.col("area2") / 2.0
    noise = F.col("wide") * F.lit(AREA_NOISE if planar else AREA_NOISE * math.radians(WGS84_A_KM) ** 2)
    area = F.when((raw_area > noise) | (F.col("vin") & ~F.col("hit") & (raw_area > 0)), raw_area).otherwise(F.lit(0.0))
    keep = F.col("hit") | F.col("vin") | (area > 0)
    return agg.where(keep).select(F.col("fk").alias(fkey), F.col("zk").alias(zkey), area.alias("overlap_deg2" if planar else "overlap_km2"))


def _proj_y(y: Column) -> Column:
    e2 = WGS84_E2
    e = math.sqrt(e2)
    s = F.sin(F.radians(y))
    return F.lit(WGS84_A_KM / 2 * (1 - e2)) * (s / (F.lit(1.0) - F.lit(e2) * s * s) + F.atanh(F.lit(e) * s) / F.lit(e))


def _has_area() -> Column:
    """Both edges belong to rings with area and share a range along x."""
    return (F.col("o") != 0) & (F.col("zo") != 0) & (F.col("x1") != F.col("x2")) & (F.col("zx1") != F.col("zx2")) & (F.col("hi") > F.col("lo"))


def _edge_gaps() -> dict[str, Column]:
    """``d0`` and ``d1``: how far the feature's edge lies above the zone's at
    both ends of the shared x range [lo, hi]. ``v1``, ``v2``, ``zv1`` and ``zv2``
    hold the heights of the edges' ends.

    Places along an edge are shares of its x range in degrees, so far from the
    origin they are as exact as the coordinates."""

    def at(x1, v1, x2, v2, x):
        return F.col(v1) + (F.col(v2) - F.col(v1)) * ((F.col(x) - F.col(x1)) / (F.col(x2) - F.col(x1)))

    gap = lambda x: F.when(F.col("live"), at("x1", "v1", "x2", "v2", x) - at("zx1", "zv1", "zx2", "zv2", x))
    return {"d0": gap("lo"), "d1": gap("hi")}


def _area_term(planar: bool = False) -> Column:
    """s_e s_f * integral of |y_e - y_f| over the shared x range, in the
    equal-area projection (x maps linearly) or in plain degrees."""
    d0, d1, wide = F.col("d0"), F.col("d1"), F.col("hi") - F.col("lo")
    w = wide if planar else F.lit(WGS84_A_KM) * F.radians(wide)
    same = F.signum(d0) * F.signum(d1) >= 0
    integral = F.when(same, w * (F.abs(d0) + F.abs(d1)) / 2).otherwise(w * (d0 * d0 + d1 * d1) / (2 * (F.abs(d0) + F.abs(d1))))
    sign = F.col("o") * F.col("zo") * F.signum(F.col("x2") - F.col("x1")) * F.signum(F.col("zx2") - F.col("zx1"))
    return F.when(F.col("live"), sign * integral).otherwise(F.lit(0.0))


def _edge_turns() -> dict[str, Column]:
    """On which side of each edge the ends of the other one lie."""

    def turn(p, q, r):
        (px, py), (qx, qy), (rx, ry) = ((F.col(x), F.col(y)) for x, y in (p, q, r))
        return F.signum((qx - px) * (ry - py) - (qy - py) * (rx - px))

    a, b, c, d = ("x1", "y1"), ("x2", "y2"), ("zx1", "zy1"), ("zx2", "zy2")
    return {"o1": turn(a, b, c), "o2": turn(a, b, d), "o3": turn(c, d, a), "o4": turn(c, d, b)}


def _segments_intersect() -> Column:
    """Closed segments (x1, y1)-(x2, y2) and (zx1, zy1)-(zx2, zy2) meet."""
    ax, ay, bx, by = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    cx, cy, dx, dy = F.col("zx1"), F.col("zy1"), F.col("zx2"), F.col("zy2")

    def on_seg(px, py, qx, qy, rx, ry):
        return rx.between(F.least(px, qx), F.greatest(px, qx)) & ry.between(F.least(py, qy), F.greatest(py, qy))

    o1, o2, o3, o4 = (F.col(f"o{i}") for i in range(1, 5))
    return (
        ((o1 * o2 < 0) & (o3 * o4 < 0))
        | ((o1 == 0) & on_seg(ax, ay, bx, by, cx, cy))
        | ((o2 == 0) & on_seg(ax, ay, bx, by, dx, dy))
        | ((o3 == 0) & on_seg(cx, cy, dx, dy, ax, ay))
        | ((o4 == 0) & on_seg(cx, cy, dx, dy, bx, by))
    )


def _cells_sql(b: str, g: float) -> str:
    return (
        f"flatten(transform(sequence(CAST(floor({b}.xmin / {g}D) AS BIGINT), CAST(floor({b}.xmax / {g}D) AS BIGINT)), cx -> "
        f"transform(sequence(CAST(floor({b}.ymin / {g}D) AS BIGINT), CAST(floor({b}.ymax / {g}D) AS BIGINT)), cy -> named_struct('cx', cx, 'cy', cy))))"
    )


# ------------------------------------------------------------------ scanline location for gridded points

SCANLINE_BROADCAST_LIMIT = 5_000_000


def row_intervals(zones: DataFrame | ZoneSet, rows: DataFrame, key: str = "zk", y: str = "y", coords: str = "coords", kind: str = "gkind") -> DataFrame:
    """For every scan row (a latitude) and zone, the open x intervals inside
    the zone: the crossings of the row with the zone's edges (half-open rule
    in y), sorted and paired by even-odd parity. Holes and multiple parts
    fall out of the parity. Columns: zk, vk, y, xa, xb.

    ``rows`` holds distinct latitudes. For raster grids their number is the
    grid's row count, which does not grow with the number of images."""
    zs = zones if isinstance(zones, ZoneSet) else prepare_zones(zones, key, coords, kind)
    e = zs.edges.where(F.col("y1") != F.col("y2"))
    e = e.select("zk", "vk", "x1", "y1", "x2", "y2", F.least("y1", "y2").alias("ylo"), F.greatest("y1", "y2").alias("yhi"))
    bucket = zs.band * 4
    eb = e.withColumn("b", F.explode(F.sequence(F.floor(F.col("ylo") / bucket), F.floor(F.col("yhi") / bucket))))
    rb = rows.select(F.col(y).alias("y")).withColumn("b", F.floor(F.col("y") / bucket))
    cross = rb.join(eb, "b").where((F.col("y") >= F.col("ylo")) & (F.col("y") < F.col("yhi")))
    cross = cross.select(
        "zk", "vk", "y",
        (F.col("x1") + (F.col("y") - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))).alias("x"),
    )
    xs = cross.groupBy("zk", "vk", "y").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    pairs = xs.select(
        "zk", "vk", "y", "xs",
        F.explode(F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1)).alias("k"),
    ).where(F.size("xs") >= 2)
    return pairs.select("zk", "vk", "y", F.col("xs")[F.col("k") * 2].alias("xa"), F.col("xs")[F.col("k") * 2 + 1].alias("xb"))


def row_boundary(zones: DataFrame | ZoneSet, rows: DataFrame, key: str = "zk", y: str = "y", coords: str = "coords", kind: str = "gkind") -> DataFrame:
    """Boundary pieces lying on scan rows: horizontal edges and vertices,
    as closed x intervals (zk, vk, y, xa, xb)."""
    zs = zones if isinstance(zones, ZoneSet) else prepare_zones(zones, key, coords, kind)
    e = zs.edges
    flat = e.where(F.col("y1") == F.col("y2")).select(
        "zk", "vk", F.col("y1").alias("y"), F.least("x1", "x2").alias("xa"), F.greatest("x1", "x2").alias("xb")
    )
    verts = e.select("zk", "vk", F.col("y1").alias("y"), F.col("x1").alias("xa"), F.col("x1").alias("xb"))
    pieces = flat.unionByName(verts)
    return pieces.join(rows.select(F.col(y).alias("y")), "y", "left_semi")


def locate_grid_points(
    points: DataFrame, zones: DataFrame, key: str, x: str, y: str, boundary: str = "exclude", zone_col: str = "zone_key"
) -> DataFrame:
    """``locate_points`` for points on a few distinct latitudes (raster
    pixel centres, lattice cells): one row per point and containing zone.

    Each zone's inside intervals are computed once per latitude and listed in
    x cells as wide as a mean zone. Points meet them in a broadcast equi-join on
    latitude and cell with an x-range condition, so a point is compared with
    the few zones around it, however many lie on its latitude.
    ``boundary='exclude'`` keeps points strictly inside (off every edge and
    vertex), 'include' keeps the closed sets."""
    rows = points.select(F.col(y).alias("y")).distinct()
    zs = zones if isinstance(zones, ZoneSet) else prepare_zones(zones, key)
    iv = row_intervals(zs, rows)
    bd = row_boundary(zs, rows)
    width = zs.cell * 4
    points = points.withColumn("__cell", F.floor(F.col(x) / width))
    in_cells = lambda df: df.withColumn("__in", F.explode(F.sequence(F.floor(F.col("xa") / width), F.floor(F.col("xb") / width))))
    iv_side = in_cells(iv).persist()
    n = iv_side.count()
    if n <= SCANLINE_BROADCAST_LIMIT:
        iv_side = F.broadcast(iv_side)
    if boundary == "exclude":
        hit = points.join(
            iv_side,
            (points[y] == iv_side["y"]) & (F.col("__cell") == F.col("__in")) & (points[x] > iv_side["xa"]) & (points[x] < iv_side["xb"]),
        ).drop(iv_side["y"]).drop("xa", "xb")
        on_edge = bd.select("vk", F.col("y").alias("__by"), F.col("xa").alias("__ba"), F.col("xb").alias("__bb"))
        hit = hit.join(
            F.broadcast(on_edge),
            (hit["vk"] == on_edge["vk"]) & (hit[y] == on_edge["__by"]) & (hit[x] >= on_edge["__ba"]) & (hit[x] <= on_edge["__bb"]),
            "left_anti",
        )
    elif boundary == "include":
        closed = in_cells(iv.unionByName(bd)).persist()
        if n <= SCANLINE_BROADCAST_LIMIT:
            closed = F.broadcast(closed)
        hit = points.join(
            closed,
            (points[y] == closed["y"]) & (F.col("__cell") == F.col("__in")) & (points[x] >= closed["xa"]) & (points[x] <= closed["xb"]),
        ).drop(closed["y"]).drop("xa", "xb").dropDuplicates([*points.columns, "zk"])
    else:
        raise ValueError("boundary must be 'exclude' or 'include'")
    hit = hit.drop("vk")
    if zs.shared_keys and boundary == "exclude":
        # A key with several differing shapes: report each point once per key.
        hit = hit.dropDuplicates([*points.columns, "zk"])
    return hit.drop("__cell", "__in").withColumnRenamed("zk", zone_col)
