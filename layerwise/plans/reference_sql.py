"""Reference SQL of the queries whose result plain SQL states, kept as
files beside the plans; tests run them on DuckDB over the same tables and
compare them with the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The reference SQL ``<name>.sql``, with the staged-trip subquery
    expanded where it is used."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    if "{staged}" in text:
        text = text.replace("{staged}", (_HERE / "taxi_staged_trips.sql").read_text(encoding="utf-8"))
    return text


# Query name -> reference SQL file.
QUERY_SQL = {
    "taxi_daily_summary": "taxi_daily_summary",
    "taxi_zone_stats": "taxi_zone_stats",
    "trip_distance_buckets": "trip_distance_buckets",
    "accepted_values_check": "unit_type_check",
}
