"""How well wards are served: distances of residents to the nearest places,
and which kinds of places each province's wards have.

Residents are points of a population grid. Places come from the place fact, in
any ward or none, so a ward without a clinic is measured to the next one outside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators import geometry as G
from layerwise.operators.nearest import nearest_distances
from layerwise.operators.reshape import pivot_values
from layerwise.plans import mapfeatures as M
from layerwise.plans import wards as W
from layerwise.sources.tables import read_source

MAIN_GROUPS = ["food", "shopping", "services", "education", "health", "lodging", "transport", "government"]


def grouped_places(fact_place: DataFrame, categories: DataFrame) -> DataFrame:
    """The place fact with the main group of each place's category."""
    return fact_place.join(categories.select("sk_place_category", "category_group"), "sk_place_category")


def ward_service_access(points: DataFrame, staged_wards: DataFrame, fact_place: DataFrame, categories: DataFrame) -> DataFrame:
    """Per ward and category group: residents, their mean distance to the
    group's nearest place weighted by residents, and the largest distance."""
    index = G.build_point_index(W.ward_zones(staged_wards), "ma_xa")
    residents = G.locate_points(points.select("latitude", "longitude", "population_2020"), index, "longitude", "latitude", zone_col="ma_xa")
    near = nearest_distances(residents, grouped_places(fact_place, categories), "category_group")
    people = F.sum("population_2020")
    return near.groupBy("ma_xa", "category_group").agg(
        people.alias("population"),
        F.try_divide(F.sum(F.col("population_2020") * F.col("distance_km")), F.nullif(people, F.lit(0.0))).alias("mean_km"),
        F.max("distance_km").alias("max_km"),
    )


def province_service_coverage(dim_ward: DataFrame, fact_place: DataFrame, categories: DataFrame) -> DataFrame:
    """Per province: its wards, and how many have a place of each main group."""
    served = grouped_places(fact_place, categories).where("ma_xa is not null").select("ma_xa", "category_group").distinct()
    by_ward = pivot_values(served, ["ma_xa"], "category_group", MAIN_GROUPS, agg="max", then_value=F.lit(1), else_value=F.lit(0), prefix="has_")
    wards = dim_ward.groupBy("ma_tinh", "ma_xa").agg(F.min("ten_tinh").alias("ten_tinh")).join(by_ward, "ma_xa", "left")
    counts = [F.coalesce(F.sum(f"has_{g}"), F.lit(0)).cast("bigint").alias(f"wards_{g}") for g in MAIN_GROUPS]
    return wards.groupBy("ma_tinh").agg(F.min("ten_tinh").alias("ten_tinh"), F.count("*").alias("wards"), *counts)


def service_access_job(spark: SparkSession, root: str) -> DataFrame:
    m = M.MapLayers(spark, root)
    return ward_service_access(read_source(spark, root, "population_points"), m.staged_wards(), m.fact_place(), m.categories())


def service_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    m = M.MapLayers(spark, root)
    return province_service_coverage(m.dim_ward(), m.fact_place(), m.categories())
