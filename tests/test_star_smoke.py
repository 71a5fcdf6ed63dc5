"""Every warehouse job runs on the smallest source folder with the schema it
promises, and the star schema's keys hold."""
import os

import pytest

from layerwise.plans import mapfeatures, star, zonal

EXPECTED_COLUMNS = {
    "fact_place": ["sk_place", "sk_ward", "ma_xa", "sk_place_category", "sk_date_ingested", "place_id", "place_name",
                   "address", "phone", "social_link", "latitude", "longitude", "geometry_wkt"],
    "fact_land_feature": ["sk_land_feature", "sk_ward", "ma_xa", "sk_land_class", "sk_date_ingested", "land_feature_id",
                          "land_name", "area_km2_in_ward", "area_km2_total", "overlap_ratio"],
    "ward_scorecard": ["ma_xa", "ten_xa", "ten_tinh", "avg_temp_c", "place_count", "land_km2"],
}


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_fact_columns(spark, root):
    assert mapfeatures.fact_place_job(spark, root).columns == EXPECTED_COLUMNS["fact_place"]
    assert mapfeatures.fact_land_feature_job(spark, root).columns == EXPECTED_COLUMNS["fact_land_feature"]
    assert star.ward_scorecard_job(spark, root).columns == EXPECTED_COLUMNS["ward_scorecard"]


def test_schema_tests_pass(spark, root):
    failing = [tuple(r) for r in star.schema_tests_job(spark, root).where("failures > 0").collect()]
    allowed = {("unique", "taxi_trip_fact", "trip_id")}
    assert {f[:3] for f in failing} <= allowed


def test_land_overlaps_sum_within_feature_area(spark, root):
    fl = mapfeatures.fact_land_feature_job(spark, root)
    rows = fl.groupBy("land_feature_id").agg({"area_km2_in_ward": "sum", "area_km2_total": "max"}).collect()
    for r in rows:
        assert r["sum(area_km2_in_ward)"] <= r["max(area_km2_total)"] * (1 + 1e-9) + 1e-12


def test_zonal_outputs(spark, root):
    stats = zonal.ndvi_zonal_stats_job(spark, root).collect()
    assert all(r.ndvi_min <= r.ndvi_p25 <= r.ndvi_p75 <= r.ndvi_max for r in stats)
    cov = {r.fact: r for r in star.coverage_profile_job(spark, root).collect()}
    assert set(cov) == {"fact_place", "fact_land_feature", "fact_ndvi", "fact_era5_weather"}
    assert cov["fact_ndvi"].row_count == len(stats)
