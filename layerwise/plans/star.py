"""The geospatial star schema as a whole: cross-fact marts, coverage
profiles, the schema tests of every dimension and fact, and the full
layered build.

Facts are aggregated per ward before they are joined, so counts never
multiply across facts. Schema tests are one aggregation per test, unioned
into one result; the full build writes every layer in dependency order
below a warehouse folder and reads the next layer from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators.calendar import dim_date, dim_month, dim_year
from layerwise.operators.quality import check_contract
from layerwise.plans import mapfeatures as M
from layerwise.plans import taxi
from layerwise.plans import wards as W
from layerwise.plans import weather
from layerwise.plans import zonal as Z
from layerwise.sources import storage
from layerwise.sources.tables import read_source


def ward_scorecard(
    dim_ward_df: DataFrame, fact_weather: DataFrame, fact_place_df: DataFrame, fact_land: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Per ward: mean temperature in [start, end], distinct places, mapped
    land km²; wards without facts stay."""
    sk = dim_ward_df.select("sk_ward", "ma_xa").distinct()
    temp = (
        fact_weather.where(F.col("observation_date").between(F.lit(start), F.lit(end)))
        .join(F.broadcast(sk), "sk_ward")
        .groupBy("ma_xa")
        .agg(F.avg("avg_temp_c").alias("avg_temp_c"))
    )
    places = fact_place_df.where(F.col("ma_xa").isNotNull()).groupBy("ma_xa").agg(
        F.count_distinct("place_id").alias("place_count")
    )
    land = fact_land.groupBy("ma_xa").agg(F.sum("area_km2_in_ward").alias("land_km2"))
    out = dim_ward_df.select("ma_xa", "ten_xa", "ten_tinh").join(temp, "ma_xa", "left").join(places, "ma_xa", "left").join(land, "ma_xa", "left")
    return out.select(
        "ma_xa", "ten_xa", "ten_tinh", "avg_temp_c",
        F.coalesce("place_count", F.lit(0)).cast("bigint").alias("place_count"),
        "land_km2",
    )


def _profile(name: str, df: DataFrame, key: str, date_col, total) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count("sk_ward").alias("rows_with_ward"),
        F.count_if(F.col("sk_ward").isNull()).alias("rows_without_ward"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
        (F.round(total.cast("decimal(38,6)"), 2).cast("double") if total is not None else F.lit(None).cast("double")).alias("total"),
    ).select(F.lit(name).alias("fact"), "*")


def fact_coverage_profile(fact_place_df, fact_land, fact_ndvi_df, fact_era5, dates: DataFrame) -> DataFrame:
    d = dates.select(F.col("sk_date").alias("sk_date_ingested"), F.col("date").alias("__d"))
    p = fact_place_df.join(F.broadcast(d), "sk_date_ingested", "left")
    lf = fact_land.join(F.broadcast(d), "sk_date_ingested", "left")
    parts = [
        _profile("fact_place", p, "sk_place", F.col("__d"), None),
        _profile("fact_land_feature", lf, "sk_land_feature", F.col("__d"), F.sum("area_km2_in_ward")),
        _profile("fact_ndvi", fact_ndvi_df, "sk_ndvi", F.col("image_date"), F.sum("pixel_count")),
        _profile("fact_era5_weather", fact_era5, "sk_era5_weather", F.col("observation_date"), F.sum("precip_mm")),
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def _not_null(model: str, df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("failures")).select(
        F.lit("not_null").alias("test_name"), F.lit(model).alias("model"), F.lit(col).alias("column_name"), "failures"
    )


def _unique(model: str, df: DataFrame, col: str) -> DataFrame:
    dup = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("test_name"), F.lit(model).alias("model"), F.lit(col).alias("column_name"), "failures"
    )


def _relationship(model: str, df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    keys = parent.select(F.col(field).alias("__k")).distinct()
    orphans = df.where(F.col(col).isNotNull()).join(F.broadcast(keys), F.col(col) == F.col("__k"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("relationships").alias("test_name"), F.lit(model).alias("model"), F.lit(col).alias("column_name"), "failures"
    )


def schema_tests(models: dict[str, DataFrame]) -> DataFrame:
    """not_null and unique on every key, relationships from every foreign
    key of the facts and of dim_division_area to its dimension."""
    keys = [
        ("dim_date", "sk_date"), ("dim_month", "sk_month"), ("dim_year", "sk_year"), ("dim_ward", "sk_ward"),
        ("dim_ward", "ma_xa"), ("dim_place_category", "sk_place_category"), ("dim_land_class", "sk_land_class"),
        ("dim_division_area", "sk_division_area"), ("fact_place", "sk_place"), ("fact_land_feature", "sk_land_feature"),
        ("fact_ndvi", "sk_ndvi"), ("fact_era5_weather", "sk_era5_weather"), ("taxi_trip_fact", "trip_id"),
    ]
    rels = [
        ("fact_place", "sk_ward", "dim_ward", "sk_ward"),
        ("fact_place", "sk_place_category", "dim_place_category", "sk_place_category"),
        ("fact_place", "sk_date_ingested", "dim_date", "sk_date"),
        ("fact_land_feature", "sk_ward", "dim_ward", "sk_ward"),
        ("fact_land_feature", "sk_land_class", "dim_land_class", "sk_land_class"),
        ("fact_land_feature", "sk_date_ingested", "dim_date", "sk_date"),
        ("fact_ndvi", "sk_ward", "dim_ward", "sk_ward"),
        ("fact_ndvi", "sk_date", "dim_date", "sk_date"),
        ("fact_era5_weather", "sk_ward", "dim_ward", "sk_ward"),
        ("fact_era5_weather", "sk_date", "dim_date", "sk_date"),
        ("fact_era5_weather", "sk_division_area", "dim_division_area", "sk_division_area"),
        ("dim_division_area", "sk_ward", "dim_ward", "sk_ward"),
    ]
    parts = []
    for model, col in keys:
        parts.append(_not_null(model, models[model], col))
        parts.append(_unique(model, models[model], col))
    for model, col, parent, field in rels:
        parts.append(_relationship(model, models[model], col, models[parent], field))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a source folder


class StarLayers:
    """Every dimension and fact of one source folder, planned once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.m = M.MapLayers(spark, root)
        self.z = Z.ZonalLayers(spark, root, self.m)

    def models(self, cut_lineage: bool = True) -> dict[str, DataFrame]:
        """Every dimension and fact; with ``cut_lineage`` each is written
        once to the session's checkpoint folder, so the many checks run over
        them plan against short plans instead of the whole build."""
        models = self._models()
        if cut_lineage:
            models = {k: v.checkpoint(eager=True) for k, v in models.items()}
        return models

    def _models(self) -> dict[str, DataFrame]:
        return {
            "dim_date": dim_date(self.spark),
            "dim_month": dim_month(self.spark),
            "dim_year": dim_year(self.spark),
            "dim_ward": self.m.dim_ward(),
            "dim_place_category": self.m.categories(),
            "dim_land_class": self.m.classes(),
            "dim_division_area": self.m.division_area(),
            "fact_place": self.m.fact_place(),
            "fact_land_feature": self.m.fact_land(),
            "fact_ndvi": self.z.fact_ndvi(),
            "fact_era5_weather": self.z.fact_era5(),
            "taxi_trip_fact": taxi.source_trip_fact(self.spark, self.root),
        }


def ward_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    s = StarLayers(spark, root)
    return ward_scorecard(s.m.dim_ward(), s.z.fact_era5(), s.m.fact_place(), s.m.fact_land(), dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def coverage_profile_job(spark: SparkSession, root: str) -> DataFrame:
    s = StarLayers(spark, root)
    facts = [f.checkpoint(eager=True) for f in (s.m.fact_place(), s.m.fact_land(), s.z.fact_ndvi(), s.z.fact_era5())]
    return fact_coverage_profile(*facts, dim_date(spark))


def schema_tests_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_tests(StarLayers(spark, root).models())


def output_contract_job(spark: SparkSession, root: str) -> DataFrame:
    """Output contracts of the landed trips and the staged divisions."""
    landed = taxi.landed_trip_rows(read_source(spark, root, "taxi_trips"))
    trips = check_contract(
        landed, "taxi_ingest_landing",
        required=["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"],
        forbidden=["tpep_pickup_datetime", "lpep_pickup_datetime"],
    )
    divisions = check_contract(
        M.divisions_ingest(read_source(spark, root, "map_divisions")), "divisions_ingest",
        required=["id", "geometry_wkt"], constants={"country": M.COUNTRY},
    )
    return trips.unionByName(divisions)


BUILD_ORDER = [
    ("raw", "new_ward"), ("raw", "old_ward"),
    ("stg", "new_ward"), ("stg", "old_ward"), ("stg", "places"), ("stg", "land"), ("stg", "divisions"),
    ("stg", "trips"), ("stg", "daily_weather"), ("stg", "ndvi"), ("stg", "era5_weather"), ("stg", "landcover"),
    ("bdh", "dim_date"), ("bdh", "dim_month"), ("bdh", "dim_year"), ("bdh", "dim_ward"),
    ("bdh", "dim_place_category"), ("bdh", "dim_land_class"), ("bdh", "dim_division_area"),
    ("bdh", "trips"), ("bdh", "fact_place"), ("bdh", "fact_land_feature"), ("bdh", "fact_ndvi"),
    ("bdh", "fact_era5_weather"),
    ("adl", "daily_summary"), ("adl", "zone_stats"), ("adl", "ward_scorecard"),
]


def build_warehouse(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Build every layer from the source folder in dependency order, writing
    each model as a table under ``<warehouse>/<layer>/<model>`` and reading
    the layers above it from what was written (which also cuts lineage),
    then run the schema tests. Over a warehouse built before, trips, daily
    weather, zonal statistics and the facts load only what is new since their
    latest day; the other models are replaced. Returns one row per model with its row count,
    followed by the failing schema tests."""
    written: dict[tuple[str, str], DataFrame] = {}

    def put(layer: str, model: str, df: DataFrame) -> DataFrame:
        path = f"{warehouse}/{layer}/{model}"
        storage.write_table(df, path)
        written[(layer, model)] = storage.read_table(spark, path)
        return written[(layer, model)]

    def add(layer: str, model: str, source: DataFrame, time_col: str, keys: list[str], build) -> DataFrame:
        written[(layer, model)] = storage.load_since(source, f"{warehouse}/{layer}/{model}", time_col, keys, build)
        return written[(layer, model)]

    def current(layer: str, model: str) -> DataFrame | None:
        return storage.read_table(spark, f"{warehouse}/{layer}/{model}")

    raw_w = read_source(spark, root, "ward_features")
    new_raw = put("raw", "new_ward", raw_w.where(F.col("_filename").startswith(W.NEW_WARD_PREFIX)))
    old_raw = put("raw", "old_ward", raw_w.where(F.col("_filename").startswith(W.OLD_WARD_PREFIX)))
    stg_new = put("stg", "new_ward", W.stage_new_wards(new_raw))
    stg_old = put("stg", "old_ward", W.stage_old_wards(old_raw))
    divisions_src = read_source(spark, root, "map_divisions")
    stg_places = put("stg", "places", M.places_ingest(read_source(spark, root, "map_places"), divisions_src))
    stg_land = put("stg", "land", M.land_ingest(read_source(spark, root, "map_land"), divisions_src))
    stg_div = M.divisions_ingest(divisions_src)
    M.assert_divisions(stg_div)
    stg_div = put("stg", "divisions", stg_div)
    raw_trips = taxi.raw_trips(taxi.landed_trip_rows(read_source(spark, root, "taxi_trips")))
    stg_trips = add("stg", "trips", raw_trips, "pickup_datetime", taxi.STAGE_KEYS, taxi.stage_trips)
    days = weather.expand_daily_weather(read_source(spark, root, "weather_responses"), stg_new)
    add("stg", "daily_weather", days, "date", ["date", "ma_xa"], weather.stage_daily_weather)
    ndvi = add("stg", "ndvi", read_source(spark, root, "ndvi_pixels"), "image_date", ["image_date", "ma_xa"],
               lambda pixels: Z.stage_ndvi(Z.ndvi_zonal_stats(pixels, stg_new)))
    zonal_weather = Z.era5_zonal_weather(read_source(spark, root, "era5_pixels"), stg_div, Z.ERA5_START, Z.ERA5_END, Z.AS_OF)
    era5 = add("stg", "era5_weather", zonal_weather, "observation_date", ["observation_date", "location_id"], Z.stage_era5)
    put("stg", "landcover", Z.landcover_histogram(read_source(spark, root, "landcover_pixels"), stg_new))
    dd = put("bdh", "dim_date", dim_date(spark))
    dm = put("bdh", "dim_month", dim_month(spark))
    dy = put("bdh", "dim_year", dim_year(spark))
    dw = put("bdh", "dim_ward", W.dim_ward(stg_new))
    dc = put("bdh", "dim_place_category", M.dim_place_category(stg_places))
    dl = put("bdh", "dim_land_class", M.dim_land_class(stg_land))
    dda = put("bdh", "dim_division_area", M.dim_division_area(stg_div, dw))
    ft = add("bdh", "trips", stg_trips, "pickup_datetime", ["trip_id"], taxi.trip_fact)
    fp = put("bdh", "fact_place", M.load_fact_place(stg_places, current("bdh", "fact_place"), dw, dc, dd))
    fl = put("bdh", "fact_land_feature", M.load_fact_land_feature(stg_land, current("bdh", "fact_land_feature"), dw, dl, dd))
    fn = add("bdh", "fact_ndvi", ndvi, "image_date", ["sk_ndvi"], lambda rows: Z.fact_ndvi(rows, dw, dd))
    fe = add("bdh", "fact_era5_weather", era5, "observation_date", ["sk_era5_weather"], lambda rows: Z.fact_era5_weather(rows, dda, dd))
    put("adl", "daily_summary", taxi.taxi_daily_summary(ft))
    put("adl", "zone_stats", taxi.taxi_zone_stats(ft))
    put("adl", "ward_scorecard", ward_scorecard(dw, fe, fp, fl, dt.date(2024, 1, 1), dt.date(2024, 12, 31)))
    tests = schema_tests({
        "dim_date": dd, "dim_month": dm, "dim_year": dy, "dim_ward": dw, "dim_place_category": dc,
        "dim_land_class": dl, "dim_division_area": dda, "fact_place": fp, "fact_land_feature": fl,
        "fact_ndvi": fn, "fact_era5_weather": fe, "taxi_trip_fact": ft,
    })
    counts = [
        (i + 1, layer, model, written[(layer, model)].count())
        for i, (layer, model) in enumerate(BUILD_ORDER)
    ]
    summary = spark.createDataFrame(counts, "step int, layer string, model string, row_count bigint")
    failing = tests.where(F.col("failures") > 0).select(
        F.lit(None).cast("int").alias("step"), F.lit("test").alias("layer"),
        F.concat_ws(".", "test_name", "model", "column_name").alias("model"), F.col("failures").alias("row_count"),
    )
    return summary.unionByName(failing)


def full_build_job(spark: SparkSession, root: str) -> DataFrame:
    return build_warehouse(spark, root, storage.new_run_dir(spark, "warehouse_full_build"))
