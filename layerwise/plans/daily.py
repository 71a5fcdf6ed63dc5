"""The warehouse brought up to date run by run.

Every source has a landing date per row. Arrivals are landed in parts by that date,
in one pass over a source however many dates it brings. A run for a date sees the
parts up to it, and each table takes the landing dates that it has not taken yet. A
ledger in the warehouse records them when the table is written, so a broken run goes
on where it stopped: a step that was not recorded is repeated, and repeating one
changes nothing, since it replaces what it wrote.

* Tables wait until those that they need exist. Dates that arrive before the
  first boundary file stay open until then.
* Zonal tables take the observation dates that the new pixels belong to, and
  compute those again from all landed pixels, so pixels may arrive late.
* Reanalysis weather is published five days late and loads 30 days a run at most.
* If the ward shapes or the country change, the tables built on them take all
  dates again.
* Trips with a pickup before the newest staged one are left out, as by every
  incremental trip load.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators import incremental as inc
from layerwise.operators.calendar import dim_date
from layerwise.plans import mapfeatures as M
from layerwise.plans import taxi, weather
from layerwise.plans import wards as W
from layerwise.plans import zonal as Z
from layerwise.sources import storage
from layerwise.sources.tables import read_source

LANDED = "landed"
#: Pixel tables: their date column, and days until a date is published.
PIXELS = {"ndvi_pixels": ("image_date", 0), "landcover_pixels": ("year", 0), "era5_pixels": ("observation_date", 5)}
ERA5_DAYS_A_RUN = 30
#: A landing date is read by as many tasks as it has files.
ROWS_A_FILE = 200_000


class Ledger:
    """Landing dates that each table has taken: a small file per load, put in
    place only when the table is written. ``basis`` names the state of the tables
    that it was built on; with another basis, all dates are open again."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.path = spark, f"{warehouse}/ledger"
        held = spark.read.schema("table_name string, landed date, basis string").json(self.path).collect() if storage.table_exists(spark, self.path) else []
        self.taken = {tuple(r) for r in held}

    def dates(self, table: str) -> list[dt.date]:
        """Landing dates that a table has taken on any basis."""
        return sorted({d for t, d, _ in self.taken if t == table})

    def open_dates(self, table: str, landed: list[dt.date], basis: str) -> list[dt.date]:
        return [d for d in landed if (table, d, basis) not in self.taken]

    def record(self, table: str, dates: list[dt.date], basis: str) -> None:
        lines = [json.dumps({"table_name": table, "landed": str(d), "basis": basis}) for d in dates]
        storage.write_text_file(self.spark, f"{self.path}/{uuid.uuid4().hex}.json", "\n".join(lines))
        self.taken.update((table, d, basis) for d in dates)


def arrivals(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Source tables of a folder with the date that each row landed. Pixels
    land on the day that they show, land cover at the end of its year."""
    fetched = {"taxi_trips": F.to_date("fetched_at"), "weather_responses": F.to_date("fetched_at")}
    fetched |= {t: F.make_date("year", "month", "day") for t in ("map_places", "map_land", "map_divisions")}
    fetched |= {"ward_features": F.to_date(F.regexp_extract("_filename", r"/(\d{4}-\d{2}-\d{2})/", 1))}
    fetched |= {"ndvi_pixels": F.col("image_date"), "era5_pixels": F.col("observation_date"), "landcover_pixels": F.make_date("year", F.lit(12), F.lit(31))}
    return {t: read_source(spark, root, t).withColumn(LANDED, date) for t, date in fetched.items()}


class DailyWarehouse:
    """The tables below a warehouse folder and the runs that extend them."""

    def __init__(self, sources: dict[str, DataFrame], warehouse: str):
        self.spark, self.sources, self.root = next(iter(sources.values())).sparkSession, sources, warehouse
        self.ledger = Ledger(self.spark, warehouse)
        # one date per day of arrivals
        self.landed = {t: sorted(r[0] for r in s.select(LANDED).distinct().collect() if r[0]) for t, s in sources.items()}
        self.dates = dim_date(self.spark).checkpoint(eager=True)
        self._see_wards()
        self._see_divisions()

    # ------------------------------------------------------------ tables

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def whole(self, table: str) -> DataFrame | None:
        """A table that is replaced as a whole."""
        return storage.read_table(self.spark, self.path(table))

    def put(self, table: str, df: DataFrame) -> None:
        storage.write_table(df, self.path(table))

    def parts(self, table: str) -> DataFrame | None:
        """A table whose parts are replaced one by one."""
        return self.spark.read.parquet(self.path(table)) if storage.table_exists(self.spark, self.path(table)) else None

    def put_parts(self, table: str, df: DataFrame, part: str) -> None:
        """Replace the parts that ``df`` has rows for."""
        self._write_parts(table, df.hint("rebalance", part), part)

    def put_landed(self, table: str, df: DataFrame, dates: list[dt.date]) -> None:
        """Replace the parts of landing dates. Rows of a single date are written
        by the tasks that made them: gathered by date, they would all meet in one."""
        self._write_parts(table, df if len(dates) == 1 else df.hint("rebalance", LANDED), LANDED)

    def _write_parts(self, table: str, df: DataFrame, part: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", ROWS_A_FILE)
        writer.partitionBy(part).parquet(self.path(table))

    def landing(self, source: str, dates: list[dt.date] | dt.date) -> DataFrame:
        """Landed rows of some dates, or of all dates up to one."""
        rows = self.spark.read.schema(self.sources[source].schema).parquet(self.path(f"landing/{source}"))
        return rows.where(F.col(LANDED).isin(dates) if isinstance(dates, list) else F.col(LANDED) <= F.lit(dates))

    def basis(self, df: DataFrame | None, *columns: str) -> str:
        """A short text that changes with the given columns of a table."""
        row = df.agg(F.count("*"), F.bit_xor(F.xxhash64(*columns)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first() if df is not None else ()
        return "/".join(map(str, row))

    def _see_wards(self) -> None:
        """The ward dimension as it is now, None while there are no wards."""
        wards = self.whole("bdh/dim_ward")
        self.wards = wards if wards is not None and not wards.isEmpty() else None
        self.ward_basis = self.basis(self.wards, "ma_xa", "geometry_wkt")

    def _see_divisions(self) -> None:
        """The staged divisions as they are now, and the country's boundary."""
        staged = self.parts("stg/divisions")
        self.divisions = staged.drop(LANDED) if staged is not None else None
        if self.divisions is not None:
            self.country = self.basis(M.country_boundary(self._staged_boundaries()), "geometry_wkt")
            self.local_basis = self.basis(Z.localities(self.divisions), "id", "geometry_wkt")

    def _staged_boundaries(self) -> DataFrame:
        """Landed divisions of the dates that are staged."""
        return self.landing("map_divisions", self.ledger.dates("stg/divisions"))

    # ------------------------------------------------------------ runs

    def take(self, table: str, source: str, day: dt.date, build: Callable[[list[dt.date]], None], basis: str = "", late: int = 0, most: int | None = None) -> bool:
        """Let a table take the landing dates up to ``day`` that it lacks."""
        ready = [d for d in self.landed.get(source, ()) if d <= day - dt.timedelta(late)]
        dates = self.ledger.open_dates(table, ready, basis)[:most]
        if dates:
            build(dates)
            self.ledger.record(table, dates, basis)
        return bool(dates)

    def land(self, day: dt.date) -> bool:
        """Land what arrived up to ``day``, each source in one pass."""
        return any([
            self.take(f"landing/{s}", s, day, lambda dates, s=s: self.put_landed(f"landing/{s}", self.sources[s].where(F.col(LANDED).isin(dates)), dates))
            for s in self.sources
        ])

    def run(self, day: dt.date) -> bool:
        """Load everything that landed up to ``day`` and is not loaded yet;
        returns whether there was anything."""
        return any([self.land(day), self._trips(day), self._wards(day), self._weather(day), self._maps(day), self._pixels(day)])

    def _trips(self, day: dt.date) -> bool:
        def stage(dates: list[dt.date]) -> None:
            for date in dates:  # what is late depends on the order
                rows = taxi.stage_trips(taxi.raw_trips(taxi.landed_trip_rows(self.landing("taxi_trips", [date]))))
                on_time = inc.filter_since_max(rows, self._newest_trips(date), "pickup_datetime")
                self.put_landed("stg/trips", on_time.withColumn(LANDED, F.lit(date)), [date])

        staged = self.take("stg/trips", "taxi_trips", day, stage)
        fact = lambda dates: self.put_landed("bdh/trips", self.facts_of(dates), dates)
        return self.take("bdh/trips", "taxi_trips", day, fact) or staged

    def _newest_trips(self, date: dt.date) -> DataFrame | None:
        """The last part staged before a landing date. It holds the newest pickup
        of all before, since no part takes older pickups than the part before it."""
        parts = [n.removeprefix(f"{LANDED}=") for n in storage.list_dir(self.spark, self.path("stg/trips")) if n.startswith(f"{LANDED}=")]
        last = max((p for p in parts if p < str(date)), default=None)
        return self.parts("stg/trips").where(F.col(LANDED) == F.lit(last).cast("date")) if last else None

    def facts_of(self, dates: list[dt.date]) -> DataFrame:
        """The trip fact of some landing dates."""
        staged = self.parts("stg/trips").where(F.col(LANDED).isin(dates))
        return taxi.trip_fact(staged).withColumn(LANDED, F.make_date("year", "month", "day"))

    def _wards(self, day: dt.date) -> bool:
        def stage(_: list[dt.date]) -> None:
            raw = self.landing("ward_features", day)
            self.put("stg/old_ward", W.stage_old_wards(raw))
            self.put("stg/new_ward", W.stage_new_wards(raw))
            self.put("bdh/dim_ward", W.dim_ward(self.whole("stg/new_ward")))

        did = self.take("stg/new_ward", "ward_features", day, stage)
        if did:
            self._see_wards()
        return did

    def _weather(self, day: dt.date) -> bool:
        if self.wards is None:
            return False
        build = lambda _: self.put("stg/daily_weather", weather.stage_daily_weather(weather.expand_daily_weather(self.landing("weather_responses", day), self.whole("stg/new_ward"))))
        return self.take("stg/daily_weather", "weather_responses", day, build, self.ward_basis)

    def _maps(self, day: dt.date) -> bool:
        def stage_divisions(dates: list[dt.date]) -> None:
            staged = M.divisions_ingest(self.landing("map_divisions", dates))
            self.put_landed("stg/divisions", staged.withColumn(LANDED, F.make_date("year", "month", "day")), dates)

        did = [self.take("stg/divisions", "map_divisions", day, stage_divisions)]
        if any(did):
            self._see_divisions()
        if self.divisions is None:
            return False
        divisions, country = self._staged_boundaries(), self.country
        for kind, ingest, name, dimension in (
            ("places", M.places_ingest, "fact_place", M.dim_place_category), ("land", M.land_ingest, "fact_land_feature", M.dim_land_class),
        ):
            source, staged = f"map_{kind}", f"stg/{kind}"
            stage = lambda dates, s=source, t=staged, f=ingest: self.put_landed(t, f(self.landing(s, dates), divisions).withColumn(LANDED, F.make_date("year", "month", "day")), dates)
            did.append(self.take(staged, source, day, stage, country))
            if self.wards is None or not storage.table_exists(self.spark, self.path(staged)):
                continue

            def fact(dates: list[dt.date], staged=staged, name=name, dimension=dimension, source=source) -> None:
                rows = self.parts(staged).drop(LANDED)
                self.put(f"bdh/{dimension.__name__}", dimension(rows))
                load = M.load_fact_place if name == "fact_place" else M.load_fact_land_feature
                again = dates[0] == self.landed[source][0]  # all dates are open
                self.put(f"bdh/{name}", load(rows, None if again else self.whole(f"bdh/{name}"), self.wards, self.whole(f"bdh/{dimension.__name__}"), self.dates))

            did.append(self.take(f"bdh/{name}", source, day, fact, f"{country} {self.ward_basis}"))
        if self.wards is not None:
            areas = lambda _: self.put("bdh/dim_division_area", M.dim_division_area(self.divisions, self.wards))
            did.append(self.take("bdh/dim_division_area", "map_divisions", day, areas, self.ward_basis))
        return any(did)

    def _zonal(self, table: str, source: str, day: dt.date, stats: Callable[[DataFrame, list], DataFrame], basis: str, most: int | None = None) -> bool:
        date, late = PIXELS[source]

        def build(dates: list[dt.date]) -> None:
            shown = sorted(r[0] for r in self.landing(source, dates).select(date).distinct().collect())
            self.put_parts(table, stats(self.landing(source, day).where(F.col(date).isin(shown)), shown), date)

        return self.take(table, source, day, build, basis, late, most)

    def _pixels(self, day: dt.date) -> bool:
        did = []
        if self.wards is not None:
            staged = self.whole("stg/new_ward")
            did.append(self._zonal("stg/ndvi", "ndvi_pixels", day, lambda pixels, _: Z.ndvi_zonal_stats(pixels, staged), self.ward_basis))
            did.append(self._zonal("stg/landcover", "landcover_pixels", day, lambda pixels, _: Z.landcover_histogram(pixels, staged), self.ward_basis))
            if did[0]:
                self.put("bdh/fact_ndvi", Z.fact_ndvi(Z.stage_ndvi(self.parts("stg/ndvi")), self.wards, self.dates))
        if self.divisions is not None:
            def weather_of(pixels: DataFrame, shown: list[dt.date]) -> DataFrame:
                return Z.stage_era5(Z.era5_zonal_weather(pixels, self.divisions, shown[0], shown[-1], day)).where(F.col("observation_date").isin(shown))

            did.append(self._zonal("stg/era5_weather", "era5_pixels", day, weather_of, self.local_basis, ERA5_DAYS_A_RUN))
        return any(did)

    def build_marts(self) -> None:
        """Replace the marts and the facts that only join staged tables."""
        if (trips := self.parts("bdh/trips")) is not None:
            self.put("adl/daily_summary", taxi.taxi_daily_summary(trips))
            self.put("adl/zone_stats", taxi.taxi_zone_stats(trips))
        areas, era5 = self.whole("bdh/dim_division_area"), self.parts("stg/era5_weather")
        if areas is not None and era5 is not None:
            self.put("bdh/fact_era5_weather", Z.fact_era5_weather(era5, areas, self.dates))

    def summary(self) -> DataFrame:
        """Per table: landing dates taken, the first and last of them, rows."""
        taken: dict[str, set[dt.date]] = {}
        for table, date, _ in self.ledger.taken:
            taken.setdefault(table, set()).add(date)
        rows = []
        for table, dates in sorted(taken.items()):
            df = self.whole(table) if storage.current_version(self.spark, self.path(table)) else self.parts(table)
            rows.append((table, len(dates), min(dates), max(dates), df.count() if df is not None else 0))
        return self.spark.createDataFrame(rows, "table_name string, landing_dates int, first_landed date, last_landed date, row_count long")


def bring_up_to_date(sources: dict[str, DataFrame], warehouse: str, until: dt.date | None = None) -> DataFrame:
    """One run per day on which files landed, up to ``until``, then runs for the
    last day until nothing is open, then the marts. Returns the summary.

    Called again with more arrivals, or after a broken run, it does only what is
    left."""
    w = DailyWarehouse(sources, warehouse)
    days = sorted({d for s, landed in w.landed.items() if s not in PIXELS for d in landed if until is None or d <= until})
    last = until or max((d for landed in w.landed.values() for d in landed), default=None)
    if last:
        w.land(last)
    for day in days:
        w.run(day)
    while last and w.run(last + dt.timedelta(0 if until else max(late for _, late in PIXELS.values()))):
        pass
    w.build_marts()
    return w.summary()


def daily_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return bring_up_to_date(arrivals(spark, root), storage.new_run_dir(spark, "warehouse_daily_runs"))
