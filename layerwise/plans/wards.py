"""Administrative wards: boundary files -> staged wards -> ward dimension.

Each boundary file is one load, applied in the order of the date in its
path. The first load takes every eligible row; a later load takes only
wards that are new or whose tracked raw columns differ (NULL-safely) from
the staged row, and those replace all staged rows of their code. Deletions
do not propagate. Boundary files are reference data of a few thousand rows
per country, so the loads are composed lazily into one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.functions.scalar import surrogate_key
from layerwise.operators import geometry as G
from layerwise.operators.incremental import changed_rows
from layerwise.operators.quality import check_accepted_values, check_equality
from layerwise.operators.reshape import union_relations
from layerwise.sources import storage
from layerwise.sources.files import scan_geojson
from layerwise.sources.tables import read_source

NEW_WARD_PREFIX = "vn_gis/new_ward/"
OLD_WARD_PREFIX = "vn_gis/old_ward/"

# Ward unit types (Vietnamese) and their English labels.
UNIT_TYPE_LABELS = {"Xã": "Commune", "Phường": "Ward", "Thị trấn": "Township"}

NEW_TRACKED = ["geometry_json", "dan_so", "sap_nhap"]
OLD_TRACKED = ["geometry_json", "loai"]

# Properties of boundary features. Codes are text, so leading zeros stay.
RAW_PROPERTIES = (
    "ma_xa string, ten_xa string, loai string, cap int, stt int, ma_tinh string, ten_tinh string, ma_huyen string, ten_huyen string, "
    "sap_nhap string, tru_so string, dtich_km2 double, dan_so double, matdo_km2 double"
)

NEW_COLUMNS = [
    "ma_xa", "ten_xa", "ma_tinh", "ten_tinh", "loai", "loai_en", "cap", "stt", "sap_nhap", "tru_so",
    "dtich_km2", "dan_so", "matdo_km2", "geometry_json", "lat", "long",
]
OLD_COLUMNS = [
    "ma_xa", "ten_xa", "ma_huyen", "ten_huyen", "ma_tinh", "ten_tinh", "loai", "loai_en", "cap", "stt",
    "geometry_json", "lat", "long",
]


def boundary_files(raw: DataFrame, prefix: str) -> list[str]:
    """File names of one boundary scheme, ordered by the date in their path
    (a handful of names, collected to order the loads)."""
    rows = (
        raw.where(F.col("_filename").startswith(prefix))
        .select("_filename", F.regexp_extract("_filename", prefix + r"([^/]+)/", 1).alias("d"))
        .distinct()
        .collect()
    )
    return [r["_filename"] for r in sorted(rows, key=lambda r: (r["d"], r["_filename"]))]


def unit_type_label(col: str = "loai"):
    label = F.lit("Unknown")
    for vi, en in reversed(UNIT_TYPE_LABELS.items()):
        label = F.when(F.col(col) == vi, F.lit(en)).otherwise(label)
    return label


def _centroid_cols(df: DataFrame) -> DataFrame:
    shaped = df.withColumn("__coords", G.parse_geojson("geometry_json")["coords"])
    c = G.polygon_centroid("__coords")
    return shaped.withColumns({"lat": c["y"], "long": c["x"]}).drop("__coords")


def clean_new_wards(rows: DataFrame) -> DataFrame:
    """English unit label, zero measures as NULL, planar centroid."""
    out = rows.withColumns(
        {
            "loai_en": unit_type_label(),
            "dtich_km2": F.nullif(F.col("dtich_km2"), F.lit(0.0)),
            "dan_so": F.nullif(F.col("dan_so"), F.lit(0.0)),
            "matdo_km2": F.nullif(F.col("matdo_km2"), F.lit(0.0)),
        }
    )
    return _centroid_cols(out).select(*NEW_COLUMNS)


def clean_old_wards(rows: DataFrame) -> DataFrame:
    return _centroid_cols(rows.withColumn("loai_en", unit_type_label())).select(*OLD_COLUMNS)


def _eligible(df: DataFrame) -> DataFrame:
    return df.where(F.col("ma_xa").isNotNull() & F.col("ma_tinh").isNotNull() & F.col("geometry_json").isNotNull())


def stage_boundaries(raw: DataFrame, prefix: str, tracked: list[str], clean) -> DataFrame:
    """Apply every boundary file of a scheme as one load, in date order."""
    staged = None
    for name in boundary_files(raw, prefix):
        batch = _eligible(raw.where(F.col("_filename") == name))
        taken = batch if staged is None else changed_rows(batch, staged, "ma_xa", tracked)
        cleaned = clean(taken)
        if staged is None:
            staged = cleaned
        else:
            replaced = taken.select("ma_xa").distinct()
            staged = staged.join(replaced, "ma_xa", "left_anti").unionByName(cleaned)
    if staged is None:
        staged = clean(_eligible(raw.where(F.lit(False))))
    return staged


def stage_new_wards(raw: DataFrame) -> DataFrame:
    return stage_boundaries(raw, NEW_WARD_PREFIX, NEW_TRACKED, clean_new_wards)


def stage_old_wards(raw: DataFrame) -> DataFrame:
    return stage_boundaries(raw, OLD_WARD_PREFIX, OLD_TRACKED, clean_old_wards)


def ward_change_set(raw: DataFrame) -> DataFrame:
    """Wards new or changed between the two newest new-scheme files."""
    files = boundary_files(raw, NEW_WARD_PREFIX)
    if len(files) < 2:
        return raw.sparkSession.createDataFrame([], "ma_xa string, change_kind string")
    target = raw.where(F.col("_filename") == files[-2])
    source = raw.where((F.col("_filename") == files[-1]) & F.col("ma_xa").isNotNull())
    tgt_keys = target.select("ma_xa").where(F.col("ma_xa").isNotNull()).distinct()
    new = source.join(tgt_keys, "ma_xa", "left_anti").select("ma_xa", F.lit("new").alias("change_kind"))
    changed = changed_rows(source, target, "ma_xa", NEW_TRACKED).join(tgt_keys, "ma_xa", "left_semi")
    changed = changed.select("ma_xa", F.lit("changed").alias("change_kind"))
    return new.unionByName(changed).distinct()


def dim_ward(staged: DataFrame) -> DataFrame:
    """Ward dimension keyed by ward code, geometry as WKT MULTIPOLYGON."""
    coords = G.parse_geojson("geometry_json")["coords"]
    return staged.select(
        surrogate_key("ma_xa").alias("sk_ward"),
        "ma_xa", "ten_xa", "ma_tinh", "ten_tinh", "loai", "loai_en", "dtich_km2", "dan_so", "matdo_km2",
        F.col("lat").alias("centroid_lat"),
        F.col("long").alias("centroid_long"),
        G.multipolygon_wkt(coords).alias("geometry_wkt"),
    )


def ward_zones(staged: DataFrame) -> DataFrame:
    """Staged wards as zone shapes: ma_xa, gkind, coords."""
    shape = G.parse_geojson("geometry_json")
    return staged.select("ma_xa", shape["gkind"].alias("gkind"), shape["coords"].alias("coords"))


def ward_attributes(staged: DataFrame) -> DataFrame:
    """One attribute row per ward code (names, province, centroid)."""
    picked = staged.groupBy("ma_xa").agg(
        F.min(F.struct("ten_xa", "ma_tinh", "ten_tinh", "lat", "long")).alias("a")
    )
    return picked.select("ma_xa", "a.ten_xa", "a.ma_tinh", "a.ten_tinh", "a.lat", "a.long")


def ward_polygon_parts(staged: DataFrame) -> DataFrame:
    """One row per ward and polygon part with ring and vertex counts."""
    coords = G.parse_geojson("geometry_json")["coords"]
    parts = staged.select("ma_xa", F.posexplode(coords).alias("part", "rings"))
    return parts.select(
        "ma_xa",
        F.col("part").cast("int"),
        G.ring_count(F.col("rings")).cast("int").alias("ring_count"),
        G.point_count(F.col("rings")).cast("int").alias("point_count"),
        G.polygon_wkt(F.col("rings")).alias("part_wkt"),
    )


def ward_area_km2(staged: DataFrame) -> DataFrame:
    """Ellipsoidal area of each ward next to the stated area."""
    shaped = staged.withColumn("__coords", G.parse_geojson("geometry_json")["coords"])
    area = G.polygon_area_km2("__coords")
    return shaped.select(
        "ma_xa",
        area.alias("area_km2"),
        F.col("dtich_km2").alias("stated_km2"),
        F.try_divide(area, F.col("dtich_km2")).alias("area_ratio"),
    )


def union_ward_schemes(new: DataFrame, old: DataFrame) -> DataFrame:
    return union_relations([("new_ward", new), ("old_ward", old)])


def load_boundary_files(spark: SparkSession, files: str, warehouse: str) -> DataFrame:
    """Rebuild the raw tables of both ward schemes from the GeoJSON files below
    ``files`` (``vn_gis/<scheme>/<date>/<name>.geojson``), and return both.

    Each run writes whole tables, so loading the same files again changes
    nothing. ``_filename`` is the path below ``files``, whose date orders the
    staged loads."""
    tables = []
    for prefix in (NEW_WARD_PREFIX, OLD_WARD_PREFIX):
        features = scan_geojson(spark, f"{files}/{prefix}*/*.geojson", RAW_PROPERTIES)
        features = features.withColumn("_filename", F.regexp_extract("_filename", rf"{prefix}.*?\.geojson", 0))
        table = f"{warehouse}/raw/{prefix.split('/')[1]}"
        storage.write_table(features, table)
        tables.append(storage.read_table(spark, table))
    return tables[0].unionByName(tables[1])


# ---------------------------------------------------------------- jobs over a source folder


def raw_wards(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "ward_features")


def staged_new_wards(spark: SparkSession, root: str) -> DataFrame:
    """Staged new-scheme wards of a source folder. Boundary files are small
    reference data reused by many jobs, so the result is cached."""
    return stage_new_wards(raw_wards(spark, root)).persist()


def new_ward_stage_job(spark: SparkSession, root: str) -> DataFrame:
    return staged_new_wards(spark, root)


def old_ward_stage_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_old_wards(raw_wards(spark, root))


def ward_change_set_job(spark: SparkSession, root: str) -> DataFrame:
    return ward_change_set(raw_wards(spark, root))


def dim_ward_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_ward(staged_new_wards(spark, root))


def ward_polygon_parts_job(spark: SparkSession, root: str) -> DataFrame:
    return ward_polygon_parts(staged_new_wards(spark, root))


def ward_area_job(spark: SparkSession, root: str) -> DataFrame:
    return ward_area_km2(staged_new_wards(spark, root))


def union_ward_schemes_job(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_wards(spark, root)
    return union_ward_schemes(stage_new_wards(raw), stage_old_wards(raw))


def accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Ward unit types outside the accepted list, with row counts."""
    return check_accepted_values(raw_wards(spark, root), "loai", list(UNIT_TYPE_LABELS))


def centroid_equality_job(spark: SparkSession, root: str) -> DataFrame:
    """Ward dimension centroids against staged centroids, as sets, 6 decimals."""
    staged = staged_new_wards(spark, root)
    a = dim_ward(staged).select("ma_xa", "centroid_lat", "centroid_long")
    b = staged.select("ma_xa", F.col("lat").alias("centroid_lat"), F.col("long").alias("centroid_long"))
    return check_equality(a, b, ["ma_xa", "centroid_lat", "centroid_long"], precision=6)
