"""Zonal statistics of raster pixels over polygons, and their facts.

A pixel belongs to every zone that strictly contains its centre (planar,
edges and holes excluded). Pixel centres lie on a raster grid, so they are
located with the scanline join: the zones' inside intervals are computed
once per grid row and broadcast, pixels meet them map-side, and the result
is aggregated per (date, zone) with partial aggregation. The pixel table is
shuffled only as per-partition partial aggregates. NDVI percentiles are
exact: NDVI is an integer index, so each group's value histogram is bounded
by its value range, not by the number of pixels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.functions.paired import paired_agreement
from layerwise.functions.scalar import surrogate_key
from layerwise.operators import geometry as G
from layerwise.operators.calendar import dim_date, dim_month
from layerwise.operators.incremental import max_value, pending_range
from layerwise.operators.quality import check_equal_rowcount, check_not_constant, check_range
from layerwise.operators.reshape import latest_per_key, pivot_values
from layerwise.plans import mapfeatures as M
from layerwise.plans import wards as W
from layerwise.plans.weather import expand_daily_weather, stage_daily_weather
from layerwise.sources.tables import read_source

NDVI_SOURCE = "MODIS/061/MOD13A1"
LANDCOVER_SOURCE = "RLCMS"
NDVI_SCALE = 0.0001
LANDCOVER_PIXEL_KM2 = 0.0009
LANDCOVER_CLASSES = list(range(1, 11))
KELVIN = 273.15

NDVI_COLUMNS = [
    "image_date", "ma_xa", "ten_xa", "ma_tinh", "ten_tinh", "ndvi_mean", "ndvi_min", "ndvi_max", "ndvi_p25",
    "ndvi_p75", "pixel_count", "source", "year", "month", "day",
]


def _r(c, d: int):
    return F.round(c.cast("decimal(38,18)"), d).cast("double")


def locate_pixels(pixels: DataFrame, zones: DataFrame, key: str, zone_col: str) -> DataFrame:
    """Pixels with every zone strictly containing their centre. Pixel
    centres sit on a raster grid, so the scanline join applies: its inside
    intervals are computed per grid row, however many images there are."""
    return G.locate_grid_points(pixels, zones, key, "lon", "lat", boundary="exclude", zone_col=zone_col)


def ndvi_zonal_stats(pixels: DataFrame, staged_wards: DataFrame, max_qa: int = 1) -> DataFrame:
    """Per image date and ward: mean, min, max and quartiles (linear
    interpolation at (n - 1) q) of NDVI x 0.0001 over valid pixels, 6 decimals."""
    valid = pixels.where(F.col("SummaryQA") <= max_qa).select("image_date", "lon", "lat", "NDVI")
    located = locate_pixels(valid, W.ward_zones(staged_wards), "ma_xa", "ma_xa")
    agg = located.groupBy("image_date", "ma_xa").agg(
        F.avg("NDVI").alias("m"),
        F.min("NDVI").alias("lo"),
        F.max("NDVI").alias("hi"),
        F.percentile(F.col("NDVI"), F.array(F.lit(0.25), F.lit(0.75))).alias("q"),
        F.count(F.lit(1)).alias("pixel_count"),
    )
    attrs = W.ward_attributes(staged_wards)
    out = agg.join(F.broadcast(attrs), "ma_xa")
    scale = F.lit(NDVI_SCALE)
    return out.select(
        "image_date", "ma_xa", "ten_xa", "ma_tinh", "ten_tinh",
        _r(F.col("m") * scale, 6).alias("ndvi_mean"),
        _r(F.col("lo") * scale, 6).alias("ndvi_min"),
        _r(F.col("hi") * scale, 6).alias("ndvi_max"),
        _r(F.col("q")[0] * scale, 6).alias("ndvi_p25"),
        _r(F.col("q")[1] * scale, 6).alias("ndvi_p75"),
        "pixel_count",
        F.lit(NDVI_SOURCE).alias("source"),
        F.year("image_date").alias("year"),
        F.month("image_date").alias("month"),
        F.dayofmonth("image_date").alias("day"),
    )


def ndvi_zonal_percentiles_approx(pixels: DataFrame, staged_wards: DataFrame, max_qa: int = 1, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles (rank error at most n / accuracy) per image date
    and ward, with an exact pixel count; bounded memory per group."""
    valid = pixels.where(F.col("SummaryQA") <= max_qa).select("image_date", "lon", "lat", "NDVI")
    located = locate_pixels(valid, W.ward_zones(staged_wards), "ma_xa", "ma_xa")
    v = F.col("NDVI") * F.lit(NDVI_SCALE)
    agg = located.groupBy("image_date", "ma_xa").agg(
        F.count(F.lit(1)).alias("pixel_count"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "image_date", "ma_xa", "pixel_count",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def stage_ndvi(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("image_date").isNotNull() & F.col("ma_xa").isNotNull())


def fact_ndvi(staged: DataFrame, dim_ward_df: DataFrame, dates: DataFrame) -> DataFrame:
    keys = dim_ward_df.select("ma_xa", "sk_ward").distinct()
    d = dates.select("sk_date", F.col("date").alias("image_date"))
    j = staged.join(F.broadcast(keys), "ma_xa").join(F.broadcast(d), "image_date")
    return j.select(
        surrogate_key("image_date", "ma_xa").alias("sk_ndvi"),
        "sk_date", "sk_ward", "image_date", "ma_xa", "ndvi_mean", "ndvi_min", "ndvi_max", "ndvi_p25",
        "ndvi_p75", "pixel_count",
    )


def landcover_histogram(pixels: DataFrame, staged_wards: DataFrame) -> DataFrame:
    """Per year, ward and class: pixel count, area and share of the ward's
    classified pixels that year."""
    located = locate_pixels(pixels.select("year", "lon", "lat", "class_code"), W.ward_zones(staged_wards), "ma_xa", "ma_xa")
    counts = located.groupBy("year", "ma_xa", "class_code").agg(F.count(F.lit(1)).alias("pixel_count"))
    totals = counts.groupBy("year", "ma_xa").agg(F.sum("pixel_count").alias("__total"))
    attrs = W.ward_attributes(staged_wards)
    out = counts.join(totals, ["year", "ma_xa"]).join(F.broadcast(attrs), "ma_xa")
    pct = F.round(F.col("pixel_count").cast("decimal(15,0)") * F.lit(100) / F.col("__total").cast("decimal(15,0)"), 4)
    return out.select(
        "year", "ma_xa", "ten_xa", "ma_tinh", "ten_tinh", "class_code", "pixel_count",
        F.round(F.col("pixel_count").cast("decimal(38,6)") * F.lit(LANDCOVER_PIXEL_KM2).cast("decimal(10,4)"), 6).cast("double").alias("area_km2"),
        pct.cast("double").alias("pct_area"),
        F.lit(LANDCOVER_SOURCE).alias("source"),
    )


def landcover_class_pivot(histogram: DataFrame) -> DataFrame:
    wide = pivot_values(
        histogram, ["year", "ma_xa"], "class_code", LANDCOVER_CLASSES,
        agg="sum", then_value=F.col("pixel_count"), else_value=F.lit(0).cast("bigint"), prefix="class_",
    )
    return wide.select("year", "ma_xa", *[F.col(f"class_{v}").cast("bigint").alias(f"class_{v}") for v in LANDCOVER_CLASSES])


def landcover_changes(pixels: DataFrame, staged_wards: DataFrame) -> DataFrame:
    """Per province and year: pixels of each class and their class a year
    later, with area and share of the pixels that had the class.

    A pixel's years are put together first, so each position is located once
    however long its history, and compares its years without a join."""
    history = pixels.groupBy("lon", "lat").agg(F.map_from_entries(F.collect_set(F.struct("year", "class_code"))).alias("classes"))
    steps = F.expr("transform(filter(map_keys(classes), y -> map_contains_key(classes, y + 1)), y -> struct(y AS from_year, classes[y] AS from_class, classes[y + 1] AS to_class))")
    history = history.select("lon", "lat", steps.alias("steps")).where(F.size("steps") > 0)
    provinces = staged_wards.where("ma_tinh is not null").select("ma_tinh", F.inline(F.array(G.parse_geojson("geometry_json"))))
    located = locate_pixels(history, provinces, "ma_tinh", "ma_tinh").select("ma_tinh", F.inline("steps"))
    start = ["ma_tinh", "from_year", "from_class"]
    counts = located.groupBy(*start, "to_class").agg(F.count("*").alias("pixel_count"))
    whole = F.sum("pixel_count").over(Window.partitionBy(*start))  # a row per class at most
    exact = lambda c: c.cast("decimal(15,0)")
    return counts.select(
        *start, "to_class", "pixel_count",
        F.round(F.col("pixel_count") * F.lit(LANDCOVER_PIXEL_KM2).cast("decimal(10,4)"), 6).cast("double").alias("area_km2"),
        F.round(exact(F.col("pixel_count")) * 100 / exact(whole), 4).cast("double").alias("pct_of_class"),
    )


def source_agreement(pixels: DataFrame, staged_wards: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Per province and month: bias, error and correlation of the reanalysis
    temperature of wards against the fetched one, over ward-days with both."""
    located = locate_pixels(pixels.select("observation_date", "lon", "lat", "temperature_2m"), W.ward_zones(staged_wards), "ma_xa", "ma_xa")
    days = located.groupBy("ma_xa", F.col("observation_date").alias("date")).agg((F.avg("temperature_2m") - KELVIN).alias("analysed"))
    fetched = staged_weather.where("ma_tinh is not null").select("ma_xa", "date", "ma_tinh", F.col("temperature_2m_mean").alias("fetched"))
    pairs = fetched.join(days, ["ma_xa", "date"]).where("analysed is not null and fetched is not null")
    return pairs.groupBy("ma_tinh", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("ward_days"), *(c.alias(n) for n, c in paired_agreement("analysed", "fetched").items())
    )


def localities(staged_divisions: DataFrame) -> DataFrame:
    """Newest row per locality id."""
    return latest_per_key(staged_divisions.where(F.col("subtype") == "locality"), ["id"])


def era5_zonal_weather(
    pixels: DataFrame, staged_divisions: DataFrame, start: dt.date, end: dt.date, as_of: dt.date
) -> DataFrame:
    """Daily spatial means per locality over every locality-date in
    [start, end] (dates after as_of removed); no pixel gives NULL measures.
    Wind is the speed of the mean vector, not the mean speed."""
    locs = G.with_shape(localities(staged_divisions), "geometry_wkt")
    last = min(end, as_of)
    px = pixels.where((F.col("observation_date") >= F.lit(start)) & (F.col("observation_date") <= F.lit(last)))
    located = locate_pixels(px, locs.select("id", "gkind", "coords"), "id", "location_id")
    means = located.groupBy("location_id", "observation_date").agg(
        F.avg("temperature_2m").alias("t"),
        F.avg("temperature_2m_max").alias("tmax"),
        F.avg("total_precipitation_sum").alias("p"),
        F.avg("u_component_of_wind_10m").alias("u"),
        F.avg("v_component_of_wind_10m").alias("v"),
        F.avg("volumetric_soil_water_layer_1").alias("soil"),
    )
    grid = locs.select(
        F.col("id").alias("location_id"), "location_name", "subtype",
        F.explode(F.sequence(F.lit(start), F.lit(last))).alias("observation_date"),
    ) if start <= last else locs.select(
        F.col("id").alias("location_id"), "location_name", "subtype", F.lit(None).cast("date").alias("observation_date")
    ).where(F.lit(False))
    j = grid.join(means, ["location_id", "observation_date"], "left")
    return j.select(
        "location_id", "location_name", "subtype", "observation_date",
        F.date_format("observation_date", "yyyyMMdd").alias("image_key"),
        (F.col("t") - F.lit(KELVIN)).alias("avg_temp_c"),
        (F.col("tmax") - F.lit(KELVIN)).alias("max_temp_c"),
        (F.col("p") * F.lit(1000.0)).alias("precip_mm"),
        F.sqrt(F.col("u") * F.col("u") + F.col("v") * F.col("v")).alias("wind_speed_ms"),
        F.col("soil").alias("soil_moisture"),
    )


def stage_era5(zonal: DataFrame) -> DataFrame:
    """One row per (observation_date, location_id); no rain becomes NULL."""
    return zonal.withColumn("precip_mm", F.nullif(F.col("precip_mm"), F.lit(0.0)))


def fact_era5_weather(staged: DataFrame, division_area: DataFrame, dates: DataFrame) -> DataFrame:
    div = division_area.select(F.col("division_area_id").alias("location_id"), "sk_division_area", "sk_ward")
    d = dates.select("sk_date", F.col("date").alias("observation_date"))
    j = staged.join(F.broadcast(div), "location_id").join(F.broadcast(d), "observation_date")
    return j.select(
        surrogate_key("observation_date", "location_id").alias("sk_era5_weather"),
        "sk_date", "sk_division_area", "sk_ward", "observation_date", "location_id",
        "avg_temp_c", "max_temp_c", "precip_mm", "wind_speed_ms", "soil_moisture",
    )


def province_monthly_ndvi(fact: DataFrame, dim_ward_df: DataFrame, months: DataFrame) -> DataFrame:
    wards = dim_ward_df.groupBy("ma_xa").agg(F.min(F.struct("ma_tinh", "ten_tinh")).alias("w"))
    j = fact.join(F.broadcast(wards), "ma_xa").select(
        "w.ma_tinh", "w.ten_tinh", F.year("image_date").alias("year"), F.month("image_date").alias("month"),
        "ndvi_mean", "pixel_count",
    )
    agg = j.groupBy("ma_tinh", "year", "month").agg(
        F.min("ten_tinh").alias("ten_tinh"),
        F.count(F.lit(1)).alias("ward_dates"),
        F.avg("ndvi_mean").alias("mean_ndvi"),
        F.try_divide(F.sum(F.col("ndvi_mean") * F.col("pixel_count")), F.sum("pixel_count").cast("double")).alias("weighted_ndvi"),
        F.sum("pixel_count").cast("bigint").alias("pixel_total"),
    )
    m = months.select("year", "month", "month_name", "quarter_label")
    return agg.join(F.broadcast(m), ["year", "month"], "left").select(
        "ma_tinh", "ten_tinh", "year", "month", "month_name", "quarter_label", "ward_dates", "mean_ndvi",
        "weighted_ndvi", "pixel_total",
    )


# ---------------------------------------------------------------- jobs over a source folder

ERA5_START = dt.date(2024, 1, 1)
ERA5_END = dt.date(2024, 12, 31)
AS_OF = dt.date(2025, 1, 10)


class ZonalLayers:
    """Zonal layers of one source folder, each planned once per job."""

    def __init__(self, spark: SparkSession, root: str, maps: M.MapLayers | None = None):
        self.spark, self.root = spark, root
        self._m = maps or M.MapLayers(spark, root)
        self._cache = {}

    def _get(self, name, fn):
        if name not in self._cache:
            self._cache[name] = fn()
        return self._cache[name]

    def wards(self):
        return self._m.staged_wards()

    def dim_ward(self):
        return self._m.dim_ward()

    def ndvi_stats(self):
        return self._get("ndvi", lambda: ndvi_zonal_stats(read_source(self.spark, self.root, "ndvi_pixels"), self.wards()))

    def fact_ndvi(self):
        return self._get("fndvi", lambda: fact_ndvi(stage_ndvi(self.ndvi_stats()), self.dim_ward(), dim_date(self.spark)))

    def landcover(self):
        return self._get("lc", lambda: landcover_histogram(read_source(self.spark, self.root, "landcover_pixels"), self.wards()))

    def era5(self):
        return self._get("era5", lambda: era5_zonal_weather(
            read_source(self.spark, self.root, "era5_pixels"), self._m.staged_divisions(), ERA5_START, ERA5_END, AS_OF))

    def fact_era5(self):
        return self._get("fera5", lambda: fact_era5_weather(stage_era5(self.era5()), self._m.division_area(), dim_date(self.spark)))


def ndvi_zonal_stats_job(spark, root):
    return M.land_and_stage(ZonalLayers(spark, root).ndvi_stats(), "ndvi")


def ndvi_percentiles_approx_job(spark, root):
    return ndvi_zonal_percentiles_approx(read_source(spark, root, "ndvi_pixels"), W.staged_new_wards(spark, root))


def fact_ndvi_job(spark, root):
    return ZonalLayers(spark, root).fact_ndvi()


def ndvi_range_check_job(spark, root):
    return check_range(ZonalLayers(spark, root).ndvi_stats(), "ndvi_mean", -0.3, 1.01).select("image_date", "ma_xa", "ndvi_mean")


def ndvi_rowcount_job(spark, root):
    z = ZonalLayers(spark, root)
    return check_equal_rowcount(z.ndvi_stats(), z.fact_ndvi(), ["image_date"])


def landcover_histogram_job(spark, root):
    return ZonalLayers(spark, root).landcover()


def landcover_pivot_job(spark, root):
    return landcover_class_pivot(ZonalLayers(spark, root).landcover())


def era5_zonal_weather_job(spark, root):
    return ZonalLayers(spark, root).era5()


def fact_era5_weather_job(spark, root):
    return ZonalLayers(spark, root).fact_era5()


def era5_not_constant_job(spark, root):
    return check_not_constant(ZonalLayers(spark, root).era5(), "avg_temp_c", ["location_id"])


def province_monthly_ndvi_job(spark, root):
    z = ZonalLayers(spark, root)
    return province_monthly_ndvi(z.fact_ndvi(), z.dim_ward(), dim_month(spark))


def pending_load_periods(
    spark: SparkSession, era5: DataFrame | None, ndvi: DataFrame | None, landcover: DataFrame | None, as_of: dt.date
) -> DataFrame:
    """Periods each remote-derived dataset still has to load, from each
    target's watermark (a single collected value) and the run date."""
    start_default = dt.date(2015, 1, 1)
    rows = []
    wm = max_value(era5, "observation_date")
    r = pending_range(wm, start_default, as_of - dt.timedelta(days=5), cap_days=30)
    if r:
        rows.append(("era5", r[0], r[1], (r[1] - r[0]).days + 1))
    wm = max_value(ndvi, "image_date")
    r = pending_range(wm, start_default, as_of)
    if r:
        rows.append(("ndvi", r[0], r[1], (r[1] - r[0]).days + 1))
    wy = max_value(landcover, "year")
    ly = wy if wy is not None else start_default.year
    if ly <= as_of.year:
        rows.append(("landcover", dt.date(ly, 1, 1), dt.date(as_of.year, 1, 1), as_of.year - ly + 1))
    end = as_of - dt.timedelta(days=1)
    rows.append(("weather", end - dt.timedelta(days=364), end, 365))
    return spark.createDataFrame(rows, "dataset string, period_start date, period_end date, periods int")


def pending_load_periods_job(spark, root):
    z = ZonalLayers(spark, root)
    return pending_load_periods(spark, z.era5(), z.ndvi_stats(), z.landcover(), AS_OF)


def landcover_changes_job(spark, root):
    return landcover_changes(read_source(spark, root, "landcover_pixels"), W.staged_new_wards(spark, root))


def source_agreement_job(spark, root):
    staged = W.staged_new_wards(spark, root)
    fetched = stage_daily_weather(expand_daily_weather(read_source(spark, root, "weather_responses"), staged))
    return source_agreement(read_source(spark, root, "era5_pixels"), staged, fetched)
