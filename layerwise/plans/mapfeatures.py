"""Open map features: places, land cover features and administrative
divisions, staged and conformed into the star schema.

* Ingest: flatten nested places, project land features and divisions,
  clip places and land to the country boundary (edges included).
* Dimensions: place categories, land classes, each division's main ward.
* Facts: the latest version of each place with its containing ward, and of
  each land feature split over the wards it intersects with ellipsoidal
  areas in and out of each ward.

Point-in-ward tests use the broadcast edge index of the ward shapes, so the
place table is never shuffled for them; overlaps are an edge-pair join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.functions.scalar import haversine_distance, surrogate_key, url_host, url_parameter, url_path
from layerwise.operators import geometry as G
from layerwise.operators.calendar import dim_date
from layerwise.operators.cleaning import blank_to_null
from layerwise.operators.incremental import max_value, replace_entities, scan_since_partition
from layerwise.operators.quality import (
    check_cardinality_equality,
    check_contract,
    check_fewer_rows,
    check_not_null_proportion,
)
from layerwise.operators.reshape import latest_per_key, top_k
from layerwise.plans import wards as W
from layerwise.sources import landing as ld
from layerwise.sources import storage
from layerwise.sources.tables import read_source

COUNTRY = "VN"

PLACE_COLUMNS = [
    "id", "place_name", "primary_category", "address", "phone", "social_link", "latitude", "longitude",
    "geometry_wkt", "year", "month", "day",
]
LAND_COLUMNS = ["id", "subtype", "class", "land_name", "latitude", "longitude", "geometry_wkt", "year", "month", "day"]
DIVISION_COLUMNS = [
    "id", "subtype", "location_name", "country", "region", "latitude", "longitude", "geometry_wkt", "year", "month", "day",
]


def country_boundary(divisions: DataFrame, country: str = COUNTRY) -> DataFrame:
    """Shape of the newest country row: one row (zone key 'country')."""
    row = (
        divisions.where((F.col("country") == country) & (F.col("subtype") == "country") & F.col("geometry_wkt").isNotNull())
        .orderBy(F.desc("year"), F.desc("month"), F.desc("day"), F.asc("id"))
        .limit(1)
    )
    return G.with_shape(row.select(F.lit("country").alias("zone"), "geometry_wkt"), "geometry_wkt")


def flatten_places(places: DataFrame) -> DataFrame:
    """One row per named place: first address, phone and social link (NULL
    for NULL or empty lists) and the point's coordinates."""
    pt = G.parse_wkt("geometry_wkt")["coords"]
    return places.where(F.col("names.primary").isNotNull()).select(
        "id",
        F.col("names.primary").alias("place_name"),
        F.col("categories.primary").alias("primary_category"),
        F.get(F.col("addresses"), 0)["freeform"].alias("address"),
        F.get(F.col("phones"), 0).alias("phone"),
        F.get(F.col("socials"), 0).alias("social_link"),
        pt[0][0][0][1].alias("latitude"),
        pt[0][0][0][0].alias("longitude"),
        "geometry_wkt",
        "year",
        "month",
        "day",
    )


def country_zones(divisions: DataFrame, country: str = COUNTRY) -> G.ZoneSet:
    """The country boundary prepared for point location and overlaps."""
    return G.prepare_zones(country_boundary(divisions, country), "zone")


def ward_zone_set(dim_ward_df: DataFrame) -> G.ZoneSet:
    """All distinct ward shapes prepared for overlaps; a ward code can have several."""
    shapes = dim_ward_df.select("ma_xa", "geometry_wkt").distinct()
    keyed = shapes.withColumn("ward_shape", F.concat_ws("/", "ma_xa", F.md5("geometry_wkt")))
    return G.prepare_zones(G.with_shape(keyed, "geometry_wkt"), "ward_shape")


def _ward_overlaps(features: DataFrame, wards: G.ZoneSet) -> DataFrame:
    """(id, ma_xa, overlap_km2) of features and wards, summed over a ward's shapes."""
    pairs = G.overlap_pairs(features, wards, "id", "ward_shape")
    code = F.substring_index("ward_shape", "/", 1)
    return pairs.groupBy("id", code.alias("ma_xa")).agg(F.sum("overlap_km2").alias("overlap_km2"))


def places_ingest(places: DataFrame, divisions: DataFrame, country: G.ZoneSet | None = None) -> DataFrame:
    """Flattened places inside the country boundary (edges included).

    A place there without an id, or any without coordinates, fails the job that
    reads the result, so nothing of such a load is written."""
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    flat = flatten_places(places).where(_or_fail(known, "a place has no coordinates"))
    idx = (country or country_zones(divisions)).point_index()
    inside = G.locate_points(flat, idx, "longitude", "latitude", boundary="include")
    # asking for the zone keeps this check behind the location
    return inside.where(_or_fail(F.col("id").isNotNull() | F.col("zone_key").isNull(), "a place has no id")).select(*PLACE_COLUMNS)


def _or_fail(holds: Column, message: str) -> Column:
    """A condition that stops the job where it doesn't hold."""
    return F.when(holds, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean"))


def land_and_stage(rows: DataFrame, dataset: str) -> DataFrame:
    """Append rows to a landing dataset by fetch date, write the staged table
    from what landed, and return that table."""
    spark = rows.sparkSession
    root = storage.new_run_dir(spark, dataset)
    landed = ld.read_landing(spark, ld.write_landing(rows, root, dataset), rows.schema, with_filename=False)
    storage.write_table(landed, f"{root}/staged/{dataset}")
    return storage.read_table(spark, f"{root}/staged/{dataset}", rows.schema).select(*rows.columns)


def _inside_country(features: DataFrame, divisions: DataFrame, country: G.ZoneSet | None = None) -> DataFrame:
    """Rows whose shape intersects the country boundary (touching counts),
    tested once per distinct shape text; pairs carry the text's hash."""
    keyed = features.withColumn("shape_hash", F.sha2("geometry_wkt", 256))
    shapes = G.with_shape(keyed.groupBy("shape_hash").agg(F.first("geometry_wkt").alias("geometry_wkt")), "geometry_wkt")
    hit = G.overlap_pairs(shapes, country or country_zones(divisions), "shape_hash", "zone")
    return keyed.join(hit.select("shape_hash").distinct(), "shape_hash", "left_semi").select(*features.columns)


def land_ingest(land: DataFrame, divisions: DataFrame, country: G.ZoneSet | None = None) -> DataFrame:
    """Land features inside the country with name and planar centroid."""
    rows = land.where(F.col("id").isNotNull() & F.col("geometry_wkt").isNotNull())
    kept = G.with_shape(_inside_country(rows, divisions, country), "geometry_wkt")
    c = G.centroid()
    return kept.select(
        "id", "subtype", "class", F.col("names.primary").alias("land_name"),
        c["y"].alias("latitude"), c["x"].alias("longitude"), "geometry_wkt", "year", "month", "day",
    )


def divisions_ingest(divisions: DataFrame, country: str = COUNTRY) -> DataFrame:
    """The country's administrative areas with name and planar centroid."""
    rows = divisions.where(
        (F.col("country") == country) & F.col("id").isNotNull() & F.col("geometry_wkt").isNotNull()
    )
    shaped = G.with_shape(rows, "geometry_wkt")
    c = G.centroid()
    return shaped.select(
        "id", "subtype", F.col("names.primary").alias("location_name"), "country", "region",
        c["y"].alias("latitude"), c["x"].alias("longitude"), "geometry_wkt", "year", "month", "day",
    )


def assert_divisions(staged: DataFrame, country: str = COUNTRY) -> None:
    """Fail when the staged divisions are empty or hold another country."""
    broken = check_contract(staged, "divisions", required=["id", "geometry_wkt"], constants={"country": country})
    rules = [r["rule"] for r in broken.collect()]
    if rules:
        raise ValueError(f"staged divisions break their contract: {rules}")


# ---------------------------------------------------------------- dimensions


def dim_place_category(staged_places: DataFrame) -> DataFrame:
    cats = staged_places.where(F.col("primary_category").isNotNull()).select("primary_category").distinct()
    return cats.select(
        surrogate_key("primary_category").alias("sk_place_category"),
        "primary_category",
        F.substring_index("primary_category", ".", 1).alias("category_group"),
    )


def dim_land_class(staged_land: DataFrame) -> DataFrame:
    pairs = staged_land.where(F.col("subtype").isNotNull() & F.col("class").isNotNull()).select("subtype", "class").distinct()
    return pairs.select(surrogate_key("subtype", "class").alias("sk_land_class"), "subtype", "class")


def _date_key(dates: DataFrame, y="year", m="month", d="day"):
    return F.make_date(F.col(y), F.col(m), F.col(d))


# ---------------------------------------------------------------- facts


def fact_place(
    staged_places: DataFrame, dim_ward_df: DataFrame, categories: DataFrame, dates: DataFrame, wards: G.ZoneSet | None = None
) -> DataFrame:
    """Latest version of each place, its containing ward (strictly inside,
    or NULL), its category and ingestion date."""
    latest = latest_per_key(staged_places, ["id"])
    with_cat = latest.join(
        F.broadcast(categories.select("sk_place_category", "primary_category")), "primary_category", "inner"
    )
    if wards is None:
        wards = G.prepare_zones(G.with_shape(dim_ward_df.select("ma_xa", "geometry_wkt"), "geometry_wkt"), "ma_xa")
    idx = wards.point_index()
    located = G.locate_points(with_cat, idx, "longitude", "latitude", boundary="exclude", how="left", zone_col="ma_xa")
    keys = dim_ward_df.select("ma_xa", "sk_ward").distinct()
    d = dates.select(F.col("sk_date").alias("sk_date_ingested"), F.col("date").alias("__d"))
    out = (
        located.join(F.broadcast(keys), "ma_xa", "left")
        .withColumn("__d", _date_key(located))
        .join(F.broadcast(d), "__d", "inner")
    )
    return out.select(
        surrogate_key("id").alias("sk_place"),
        "sk_ward", "ma_xa", "sk_place_category", "sk_date_ingested",
        F.col("id").alias("place_id"),
        "place_name", "address", "phone", "social_link", "latitude", "longitude", "geometry_wkt",
    )


def fact_land_feature(
    staged_land: DataFrame, dim_ward_df: DataFrame, classes: DataFrame, dates: DataFrame, wards: G.ZoneSet | None = None
) -> DataFrame:
    """Latest version of each land feature, one row per intersecting ward,
    with ellipsoidal areas inside the ward and in total."""
    latest = latest_per_key(staged_land, ["id"])
    with_class = latest.join(F.broadcast(classes), ["subtype", "class"], "inner")
    feats = G.with_shape(with_class, "geometry_wkt")
    pairs = _ward_overlaps(feats, wards or ward_zone_set(dim_ward_df))
    keys = dim_ward_df.select("ma_xa", "sk_ward").distinct()
    d = dates.select(F.col("sk_date").alias("sk_date_ingested"), F.col("date").alias("__d"))
    base = feats.select(
        "id", "land_name", "sk_land_class", _date_key(feats).alias("__d"),
        G.shape_area_km2().alias("area_km2_total"),
    )
    out = pairs.join(base, "id").join(F.broadcast(keys), "ma_xa").join(F.broadcast(d), "__d", "inner")
    return out.select(
        surrogate_key("id", "ma_xa").alias("sk_land_feature"),
        "sk_ward", "ma_xa", "sk_land_class", "sk_date_ingested",
        F.col("id").alias("land_feature_id"),
        "land_name",
        F.col("overlap_km2").alias("area_km2_in_ward"),
        "area_km2_total",
        F.try_divide(F.col("overlap_km2"), F.nullif(F.col("area_km2_total"), F.lit(0.0))).alias("overlap_ratio"),
    )


def fetched_since(staged: DataFrame, fact: DataFrame | None, dates: DataFrame) -> DataFrame:
    """Staged rows fetched on or after the newest ingestion date of a fact."""
    if fact is None:
        return staged
    days = dates.select(F.col("sk_date").alias("sk_date_ingested"), "date")
    newest = max_value(fact.select("sk_date_ingested").distinct().join(days, "sk_date_ingested"), "date")
    return staged if newest is None else scan_since_partition(staged, (newest.year, newest.month, newest.day))


def load_fact_place(
    staged_places: DataFrame, target: DataFrame | None, dim_ward_df: DataFrame, categories: DataFrame, dates: DataFrame
) -> DataFrame:
    """One incremental run of the place fact: places fetched since its newest
    ingestion date replace their earlier versions."""
    new = fetched_since(staged_places, target, dates)
    return replace_entities(target, fact_place(new, dim_ward_df, categories, dates), new, "place_id", "id")


def load_fact_land_feature(
    staged_land: DataFrame, target: DataFrame | None, dim_ward_df: DataFrame, classes: DataFrame, dates: DataFrame
) -> DataFrame:
    """One incremental run of the land fact; a reshaped feature loses the
    wards that it no longer meets."""
    new = fetched_since(staged_land, target, dates)
    return replace_entities(target, fact_land_feature(new, dim_ward_df, classes, dates), new, "land_feature_id", "id")


def dim_division_area(staged_divisions: DataFrame, dim_ward_df: DataFrame, wards: G.ZoneSet | None = None) -> DataFrame:
    """Each division with the ward it overlaps most (ties to the smaller
    ward code); divisions meeting no ward drop out."""
    latest = latest_per_key(staged_divisions, ["id"])
    feats = G.with_shape(latest, "geometry_wkt")
    pairs = _ward_overlaps(feats, wards or ward_zone_set(dim_ward_df))
    best = pairs.groupBy("id").agg(
        F.min_by(F.struct("ma_xa", "overlap_km2"), F.struct(-F.col("overlap_km2"), F.col("ma_xa"))).alias("b")
    )
    keys = dim_ward_df.select("ma_xa", "sk_ward").distinct()
    base = feats.select(
        "id", "location_name", "subtype", "region", "latitude", "longitude",
        G.shape_area_km2().alias("__area"),
    )
    out = best.select("id", F.col("b.ma_xa").alias("ma_xa"), F.col("b.overlap_km2").alias("area_overlap_km2"))
    out = out.join(base, "id").join(F.broadcast(keys), "ma_xa")
    return out.select(
        surrogate_key("id").alias("sk_division_area"),
        F.col("id").alias("division_area_id"),
        "location_name", "subtype", "region",
        F.col("latitude").alias("centroid_lat"),
        F.col("longitude").alias("centroid_long"),
        "sk_ward", "ma_xa", "area_overlap_km2",
        F.try_divide(F.col("area_overlap_km2"), F.nullif(F.col("__area"), F.lit(0.0))).alias("area_overlap_ratio"),
    )


# ---------------------------------------------------------------- marts and checks


def top_wards_by_places(fact: DataFrame, dim_ward_df: DataFrame, k: int = 10) -> DataFrame:
    counts = fact.where(F.col("ma_xa").isNotNull()).groupBy("ma_xa").agg(F.count_distinct("place_id").alias("n"))
    wards = dim_ward_df.groupBy("ma_xa").agg(F.min(F.struct("ten_xa", "ten_tinh")).alias("a"))
    j = wards.join(counts, "ma_xa", "left").select(
        "ma_xa", "a.ten_xa", "a.ten_tinh", F.coalesce("n", F.lit(0)).cast("bigint").alias("place_count")
    )
    ranked = top_k(j, [F.desc("place_count"), F.asc("ma_xa")], k)
    return ranked.select("rank", "ma_xa", "ten_xa", "ten_tinh", "place_count")


def top_place_categories(fact: DataFrame, categories: DataFrame, k: int = 20) -> DataFrame:
    counts = fact.join(categories, "sk_place_category").groupBy("primary_category").agg(
        F.count_distinct("place_id").alias("place_count")
    )
    ranked = top_k(counts, [F.desc("place_count"), F.asc("primary_category")], k)
    return ranked.select("rank", "primary_category", "place_count")


def place_ward_centroid_distance(fact: DataFrame, dim_ward_df: DataFrame) -> DataFrame:
    cents = dim_ward_df.groupBy("ma_xa").agg(F.min(F.struct("centroid_lat", "centroid_long")).alias("c"))
    j = fact.where(F.col("ma_xa").isNotNull()).join(F.broadcast(cents), "ma_xa")
    return j.select(
        "place_id", "ma_xa",
        haversine_distance("latitude", "longitude", "c.centroid_lat", "c.centroid_long", unit="km").alias("distance_km"),
        haversine_distance("latitude", "longitude", "c.centroid_lat", "c.centroid_long", unit="mi").alias("distance_mi"),
    )


def place_social_url_parts(staged_places: DataFrame) -> DataFrame:
    s = staged_places.where(F.col("social_link").isNotNull())
    return s.select(
        "id", "social_link",
        url_host("social_link").alias("host"),
        url_path("social_link").alias("path"),
        url_parameter("social_link", "ref").alias("ref"),
    )


def ward_land_area_by_class(fact_land: DataFrame, classes: DataFrame) -> DataFrame:
    j = fact_land.join(classes, "sk_land_class")
    return j.groupBy("ma_xa", "subtype", "class").agg(
        F.count_distinct("land_feature_id").alias("features"),
        F.sum("area_km2_in_ward").alias("area_km2"),
    )


# ---------------------------------------------------------------- jobs over a source folder


def _memo(fn):
    name = "_memo_" + fn.__name__

    def wrapper(self):
        if not hasattr(self, name):
            setattr(self, name, fn(self))
        return getattr(self, name)

    wrapper.__name__ = fn.__name__
    wrapper.__doc__ = fn.__doc__
    return wrapper


class MapLayers:
    """Staged and conformed map layers of one source folder, built lazily;
    each layer is planned once per job and shared by the layers above it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    # Staged layers feed several facts and checks within one job; they are
    # persisted (memory and disk) so each is computed once per job.

    @_memo
    def staged_places(self):
        return places_ingest(
            read_source(self.spark, self.root, "map_places"), read_source(self.spark, self.root, "map_divisions"), self.country()
        ).persist()

    @_memo
    def staged_land(self):
        return land_ingest(
            read_source(self.spark, self.root, "map_land"), read_source(self.spark, self.root, "map_divisions"), self.country()
        ).persist()

    @_memo
    def country(self):
        return country_zones(read_source(self.spark, self.root, "map_divisions"))

    @_memo
    def wards(self):
        return ward_zone_set(self.dim_ward())

    @_memo
    def staged_divisions(self):
        return divisions_ingest(read_source(self.spark, self.root, "map_divisions")).persist()

    @_memo
    def staged_wards(self):
        return W.staged_new_wards(self.spark, self.root)

    @_memo
    def dim_ward(self):
        return W.dim_ward(self.staged_wards()).persist()

    @_memo
    def dates(self):
        return dim_date(self.spark)

    @_memo
    def categories(self):
        return dim_place_category(self.staged_places())

    @_memo
    def classes(self):
        return dim_land_class(self.staged_land())

    @_memo
    def fact_place(self):
        return fact_place(self.staged_places(), self.dim_ward(), self.categories(), self.dates())

    @_memo
    def fact_land(self):
        return fact_land_feature(self.staged_land(), self.dim_ward(), self.classes(), self.dates(), self.wards())

    @_memo
    def division_area(self):
        return dim_division_area(self.staged_divisions(), self.dim_ward(), self.wards())


def places_ingest_job(spark, root):
    return land_and_stage(MapLayers(spark, root).staged_places(), "places")


def land_ingest_job(spark, root):
    return land_and_stage(MapLayers(spark, root).staged_land(), "land")


def divisions_ingest_job(spark, root):
    staged = MapLayers(spark, root).staged_divisions()
    assert_divisions(staged)
    return land_and_stage(staged, "divisions")


def dim_place_category_job(spark, root):
    return MapLayers(spark, root).categories()


def dim_land_class_job(spark, root):
    return MapLayers(spark, root).classes()


def fact_place_job(spark, root):
    return MapLayers(spark, root).fact_place()


def fact_land_feature_job(spark, root):
    return MapLayers(spark, root).fact_land()


def dim_division_area_job(spark, root):
    return MapLayers(spark, root).division_area()


def top_wards_job(spark, root):
    m = MapLayers(spark, root)
    return top_wards_by_places(m.fact_place(), m.dim_ward())


def top_categories_job(spark, root):
    m = MapLayers(spark, root)
    return top_place_categories(m.fact_place(), m.categories())


def centroid_distance_job(spark, root):
    m = MapLayers(spark, root)
    return place_ward_centroid_distance(m.fact_place(), m.dim_ward())


def social_url_parts_job(spark, root):
    return place_social_url_parts(MapLayers(spark, root).staged_places())


def blank_strings_job(spark, root):
    return blank_to_null(MapLayers(spark, root).staged_places())


def ward_land_area_job(spark, root):
    m = MapLayers(spark, root)
    return ward_land_area_by_class(m.fact_land(), m.classes())


def place_cardinality_job(spark, root):
    """Place ids occurring a different number of times in staged places and the fact."""
    m = MapLayers(spark, root)
    return check_cardinality_equality(m.staged_places(), "id", m.fact_place(), "place_id")


def place_fewer_rows_job(spark, root):
    m = MapLayers(spark, root)
    return check_fewer_rows(m.fact_place(), m.staged_places())


def social_link_proportion_job(spark, root):
    return check_not_null_proportion(MapLayers(spark, root).staged_places(), "social_link", 0.4, 1.0)
