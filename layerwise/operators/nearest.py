"""Exact distances to the nearest place of every group, on a sphere.

Points and places are put on the unit sphere, whose surrounding cube is divided
into cells that halve in width from level to level. Chords grow with great-circle
distances, so what is nearest in space is nearest on the ground, also across the
date line or a pole.

The search goes from wide cells to narrow ones. For every cell that holds points,
it keeps the cells of a group that may hold the nearest place of any point in
there: those with room for a place that some point of the cell is nearer to than to
a known place. Once they hold few places, they become a list. Blocks of neighbouring
points are compared with it at once, after leaving out the places that another one
beats for the whole block. Work thus follows occupied cells: no point meets all
places, however far its nearest is or however dense a city.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerwise.functions.scalar import EARTH_RADIUS_KM

#: Cells of the last level are about 12 m wide.
DEEPEST = 20
#: Places that a list holds at most, unless they lie within a few of the narrowest cells.
FEW = 1024
#: Points that are compared with a list at once, at most.
BLOCK = 256


def _on_sphere(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add the narrowest cell of every position: __x, __y, __z."""
    p, q = F.radians(lat), F.radians(lon)
    half = 1 << (DEEPEST - 1)
    cell = lambda v: F.least(F.floor((v + 1) * half), F.lit(2 * half - 1)).cast("long")
    return df.withColumns({"__x": cell(F.cos(p) * F.cos(q)), "__y": cell(F.cos(p) * F.sin(q)), "__z": cell(F.sin(p))})


def _cell(level: int) -> Column:
    """Number of the cell that a row lies in."""
    x, y, z = (F.shiftright(c, DEEPEST - level) for c in ("__x", "__y", "__z"))
    return F.shiftleft(x, 2 * DEEPEST) + F.shiftleft(y, DEEPEST) + z


def _corner(cell: Column, level: int) -> list[Column]:
    """Lower corner of a cell, in widths of the narrowest ones."""
    mask = F.lit((1 << DEEPEST) - 1).cast("long")
    return [F.shiftleft(F.shiftright(cell, i * DEEPEST).bitwiseAND(mask), DEEPEST - level) for i in (2, 1, 0)]


def _off_centre(cell: Column, place: Column, level: int) -> Column:
    """Squared distance of a place from the middle of a cell."""
    half = (1 << (DEEPEST - level)) // 2
    return sum((low + half - place[c]) * (low + half - place[c]) for low, c in zip(_corner(cell, level), ("__x", "__y", "__z")))


def _may_be_nearer(cell: Column, near: Column, place: Column, level: int) -> Column:
    """Whether cell ``near`` has room for a place that is nearer than ``place``
    to some point of ``cell``.

    The difference of the two squared distances is linear in the point, so on
    every axis it is least at an end of the cell."""
    width = 1 << (DEEPEST - level)

    def least(low: Column, other: Column, known: Column) -> Column:
        ends = []
        for x in (low, low + width):
            gap = F.greatest(other - x, x - other - width, F.lit(0).cast("long"))
            away = F.greatest(x - known, known + 1 - x)
            ends.append(gap * gap - away * away)
        return F.least(*ends)

    axes = zip(_corner(cell, level), _corner(near, level), ("__x", "__y", "__z"))
    return sum(least(low, other, place[c]) for low, other, c in axes) <= 0


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _nearest_km(lats: pd.Series, lons: pd.Series, place_lats: pd.Series, place_lons: pd.Series) -> pd.Series:
    """Per row, the distance of each point to the nearest of the places."""
    found = []
    for row in zip(lats, lons, place_lats, place_lons):
        p, l, q, m = map(np.radians, row)
        at, of = (np.stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)]) for a, b in ((p, l), (q, m)))
        # as for cells: leave out places that another one beats for every point of the block
        low, high = at.min(axis=1)[:, None], at.max(axis=1)[:, None]
        known = of[:, [((of - (low + high) / 2) ** 2).sum(axis=0).argmin()]]
        lead = np.minimum((low - of) ** 2 - (low - known) ** 2, (high - of) ** 2 - (high - known) ** 2).sum(axis=0)
        kept = lead <= 1e-15
        q, m, of = q[kept], m[kept], of[:, kept]
        best = sum(np.subtract.outer(a, b) ** 2 for a, b in zip(at, of)).argmin(axis=1)
        q, m = q[best], m[best]
        h = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin((m - l) / 2) ** 2
        found.append(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0))))
    return pd.Series(found, dtype=object)


def _levels(points: DataFrame, places: DataFrame) -> list[int]:
    """Levels of the search. In the first one, everything lies in eight
    neighbouring cells at most."""
    ends = [f(c) for c in ("__x", "__y", "__z") for f in (F.min, F.max)]
    row = points.select("__x", "__y", "__z").union(places.select("__x", "__y", "__z")).agg(*ends).first()
    width = max((row[i + 1] or 0) - (row[i] or 0) for i in (0, 2, 4))
    return [*range(max(1, DEEPEST - width.bit_length()), DEEPEST + 1)]


def nearest_distances(
    points: DataFrame, places: DataFrame, group: str, lat: str = "latitude", lon: str = "longitude", distance: str = "distance_km", few: int = FEW
) -> DataFrame:
    """One row per point and group of ``places``: the point's columns, the
    group, and the great-circle distance to the group's nearest place.

    Both tables have columns ``lat`` and ``lon``. Rows without coordinates, and
    places without a group, take no part. Repeated points stay repeated."""
    known = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    own = points.columns
    # neighbours follow each other, so that blocks of points lie in few cells
    order = [*(_cell(level) for level in range(5, DEEPEST + 1, 3)), F.monotonically_increasing_id()]
    points = _on_sphere(points.where(known), lat, lon).orderBy(*order).checkpoint(eager=True)
    points = points.withColumn("__block", F.floor(F.monotonically_increasing_id() / BLOCK))
    places = places.where(known).select(F.col(group).alias("__group"), F.col(lat).alias("__lat"), F.col(lon).alias("__lon")).distinct()
    places = _on_sphere(places.where("__group is not null"), "__lat", "__lon").checkpoint(eager=True)

    found, above = [], 0
    left = places.select("__group").distinct().select("__group", F.lit(0).cast("long").alias("__of"), F.lit(0).cast("long").alias("__in"))
    for level in _levels(points, places):
        of = points.select(_cell(above).alias("__of"), _cell(level).alias("__cell")).distinct()
        held = places.groupBy("__group", _cell(above).alias("__in"), _cell(level).alias("__near")).agg(F.count("*").alias("n"), F.min(F.struct("__x", "__y", "__z")).alias("one"))
        pairs = left.join(of, "__of").join(held, ["__group", "__in"])
        central = F.min_by("one", _off_centre(F.col("__cell"), F.col("one"), level))
        listed = pairs.groupBy("__group", "__cell").agg(central.alias("one"), F.collect_list(F.struct("__near", "n")).alias("cells"))
        nearer = lambda c: _may_be_nearer(F.col("__cell"), c["__near"], F.col("one"), level)
        kept = listed.select("__group", "__cell", F.filter("cells", nearer).alias("cells"))
        total = F.aggregate("cells", F.lit(0).cast("long"), lambda a, c: a + c["n"])
        kept = kept.withColumn("done", (total <= few) | F.lit(level == DEEPEST)).checkpoint(eager=True)

        cells = kept.where("done").select("__group", "__cell", F.explode("cells.__near").alias("__near"))
        packed = places.groupBy("__group", _cell(level).alias("__near")).agg(F.collect_list(F.struct("__lat", "__lon")).alias("__places"))
        lists = cells.join(packed, ["__group", "__near"]).groupBy("__cell", "__group").agg(F.flatten(F.collect_list("__places")).alias("__places"))
        inside = points.withColumn("__cell", _cell(level)).join(kept.where("done").select("__cell").distinct(), "__cell", "left_semi")
        blocks = inside.groupBy("__cell", "__block").agg(F.collect_list(F.struct(*own)).alias("__points"))
        found.append(blocks.join(lists, "__cell").select("__group", "__points", "__places"))
        left = kept.where("not done").select("__group", F.col("__cell").alias("__of"), F.explode("cells.__near").alias("__in"))
        above = level
        if left.isEmpty():
            break
    away = _nearest_km(F.col("__points")[lat], F.col("__points")[lon], "__places.__lat", "__places.__lon")
    near = reduce(DataFrame.union, found).select("__group", "__points", away.alias("__km"))
    near = near.select("__group", F.inline(F.arrays_zip("__points", "__km")))
    return near.select(*[F.col("__points")[c].alias(c) for c in own], F.col("__group").alias(group), F.col("__km").alias(distance))
