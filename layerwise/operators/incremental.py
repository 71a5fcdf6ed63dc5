"""Incremental loading: watermarks, delete+insert upserts, schema sync and
change detection.

Watermarks are a single row collected to the driver and folded into the
next plan as literals, so the filter reaches the scan as a partition filter.
Upserts are a ``left_anti`` join plus a union: one shuffle on the key, no
row ever passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY_PARTITION_WATERMARK = (1900, 1, 1)


def partition_watermark(target: DataFrame | None, cols: Sequence[str] = ("year", "month", "day")) -> tuple:
    """Largest (year, month, day) of a target, compared as a tuple.

    An absent or empty target gives (1900, 1, 1)."""
    if target is None:
        return EMPTY_PARTITION_WATERMARK
    row = target.agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("wm")).first()
    if row is None or row["wm"] is None:
        return EMPTY_PARTITION_WATERMARK
    return tuple(row["wm"][c] for c in cols)


def tuple_at_or_after(cols: Sequence[str], values: Sequence) -> Column:
    """``(c1, c2, ...) >= (v1, v2, ...)`` as an expanded boolean, which the
    Parquet reader turns into partition and row-group filters."""
    cond = F.col(cols[-1]) >= F.lit(values[-1])
    for c, v in zip(reversed(cols[:-1]), reversed(values[:-1])):
        cond = (F.col(c) > F.lit(v)) | ((F.col(c) == F.lit(v)) & cond)
    return cond


def scan_since_partition(source: DataFrame, watermark: Sequence, cols: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """Rows of partitions at or after the watermark; the boundary day is read again."""
    return source.where(tuple_at_or_after(list(cols), list(watermark)))


def max_value(target: DataFrame | None, col: str):
    """Largest value of a column, or None for an absent or empty target."""
    if target is None:
        return None
    row = target.agg(F.max(col).alias("m")).first()
    return None if row is None else row["m"]


def filter_since_max(source: DataFrame, target: DataFrame | None, col: str) -> DataFrame:
    """Rows with ``col >= max(target.col)``; an empty target takes everything."""
    m = max_value(target, col)
    if m is None:
        return source
    return source.where(F.col(col) >= F.lit(m))


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_delete_insert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key occurs in the batch (NULL matching NULL),
    then insert the whole batch. Duplicates within the batch survive."""
    if target is None:
        return batch
    batch_keys = batch.select(*keys).dropDuplicates()
    kept = target.join(batch_keys, null_safe_keys(target, batch_keys, keys), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def replace_entities(target: DataFrame | None, batch: DataFrame, read: DataFrame, key: str, read_key: str) -> DataFrame:
    """Delete all target rows of the entities that a run has read, then insert
    what it made of them. An entity that now yields fewer rows, or none, leaves
    no stale ones behind."""
    if target is None:
        return batch
    gone = read.select(F.col(read_key).alias("__read")).distinct()
    return target.join(gone, F.col(key) == F.col("__read"), "left_anti").unionByName(batch)


def sync_columns(target: DataFrame, batch_schema: T.StructType) -> DataFrame:
    """Make the target follow a batch's columns: new ones are NULL on old
    rows, removed ones are dropped, types follow the batch (cast)."""
    existing = set(target.columns)
    cols = []
    for f in batch_schema.fields:
        if f.name in existing:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def changed_rows(source: DataFrame, target: DataFrame | None, key: str, tracked: Sequence[str]) -> DataFrame:
    """Source rows whose key is new to the target, or whose tracked columns
    differ NULL-safely from some target row with that key."""
    if target is None:
        return source
    tgt = target.select(key, *tracked).dropDuplicates()
    new_keys = source.join(tgt.select(key).dropDuplicates(), on=key, how="left_anti")
    differs = None
    for c in tracked:
        d = ~source[c].eqNullSafe(tgt[c])
        differs = d if differs is None else differs | d
    changed = source.join(tgt, (source[key] == tgt[key]) & differs, "left_semi")
    return new_keys.unionByName(changed)


def pending_range(watermark, start_default: dt.date, end: dt.date, cap_days: int | None = None, step_days: int = 1):
    """(start, end) of the periods still to load after a watermark, or None
    when nothing is pending."""
    start = start_default if watermark is None else watermark + dt.timedelta(days=step_days)
    if cap_days is not None:
        end = min(end, start + dt.timedelta(days=cap_days - 1))
    return (start, end) if start <= end else None
