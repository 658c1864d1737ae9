"""Listings jobs and reports over the landing manifest and regional feeds."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakesmith.plans import listings as ls
from lakesmith.plans import listings_job as job
from lakesmith.sinks.tables import read_partitioned, write_append, write_overwrite
from lakesmith.sources.inputs import read_input
from lakesmith.workspace import Workspace, materialize


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _run_id() -> str:
    return f"run-{uuid.uuid4().hex}"


class Listings:
    """Lazily built listing layers for reports."""

    def __init__(self, spark: SparkSession, folder: str, run_ts: dt.datetime | None = None):
        self.spark, self.folder, self.run_ts = spark, folder, run_ts or _now()

    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    def manifest(self) -> DataFrame:
        return self.raw("landing_files")

    def rows(self):
        """All three feeds in one schema, without the load time."""
        return ls.bronze_listings(ls.bronze_listings_usa(self.raw("listings_usa")),
                                  ls.bronze_listings_europe(self.raw("listings_europe")),
                                  ls.bronze_listings_apac(self.raw("listings_apac")))

    def bronze(self):
        return ls.stamp_ingestion(self.rows(), self.manifest())

    def silver(self):
        return ls.silver_listings(self.bronze(), self.run_ts)


def route_landing_files(spark, folder):
    return ls.route_landing_files(read_input(spark, folder, "landing_files"))


def _slice_job(spark: SparkSession, folder: str, region: str) -> DataFrame:
    ws = Workspace.for_run(spark, f"bronze_listings_{region.lower()}")
    layers = Listings(spark, folder)
    source = {"USA": "listings_usa", "Europe": "listings_europe", "APAC": "listings_apac"}[region]
    path = ws.table("bronze", "listings")
    job.load_region(region, layers.raw(source), layers.manifest(), path)
    return read_partitioned(spark, path).where(f"SourceRegion = '{region}'").select(*ls.BRONZE_COLUMNS)


def bronze_listings_usa(spark, folder):
    return _slice_job(spark, folder, "USA")


def bronze_listings_europe(spark, folder):
    return _slice_job(spark, folder, "Europe")


def bronze_listings_apac(spark, folder):
    return _slice_job(spark, folder, "APAC")


def bronze_listings(spark, folder):
    """Load every region's slice into one partitioned bronze table."""
    ws = Workspace.for_run(spark, "bronze_listings")
    layers = Listings(spark, folder)
    path = ws.table("bronze", "listings")
    for region, source in (("USA", "listings_usa"), ("Europe", "listings_europe"), ("APAC", "listings_apac")):
        job.load_region(region, layers.raw(source), layers.manifest(), path)
        counts = read_partitioned(spark, path).groupBy("SourceRegion").count().collect()
        job.log.info("bronze rows per region after the %s load: %s", region, {r[0]: r[1] for r in counts})
    return read_partitioned(spark, path).select(*ls.BRONZE_COLUMNS)


def silver_listings(spark, folder):
    ws = Workspace.for_run(spark, "silver_listings")
    layers = Listings(spark, folder)
    return job.write_silver(layers.bronze(), layers.run_ts, ws.table("silver", "listings"))


def listings_landing_to_silver(spark, folder):
    ws = Workspace.for_run(spark, "listings")
    tables = job.ListingTables.in_workspace(ws)
    write_overwrite(read_input(spark, folder, "quarantine_log"), tables.quarantine_log)
    layers = Listings(spark, folder)
    sources = job.ListingSources(layers.manifest(), layers.raw("listings_usa"), layers.raw("listings_europe"),
                                 layers.raw("listings_apac"))
    return job.run(spark, sources, tables, _run_id(), layers.run_ts)


def quarantine_log_append(spark, folder):
    """This run's quarantine rows, appended to a copy of the existing log."""
    ws = Workspace.for_run(spark, "quarantine")
    path = ws.table("audit", "quarantine_log")
    write_overwrite(read_input(spark, folder, "quarantine_log"), path)
    run_id = _run_id()
    rows = ls.quarantine_rows(ls.route_landing_files(read_input(spark, folder, "landing_files")), run_id, _now())
    write_append(rows, path, ls.QUARANTINE_SCHEMA)
    return spark.read.parquet(path).where(f"run_id = '{run_id}'")


def open_quarantine(spark, folder):
    return ls.open_quarantine(read_input(spark, folder, "quarantine_log"))


def listings_run_summary(spark, folder):
    """The run-log row of a listings run, appended to a run log and read back.

    A run that fails logs its error instead.
    """
    started, run_id, run_ts = time.monotonic(), _run_id(), _now()
    seconds = lambda: int(time.monotonic() - started)
    try:
        layers = Listings(spark, folder)
        routes, silver_rows = ls.route_landing_files(layers.manifest()), layers.silver().count()
        row = materialize(ls.run_summary(routes, silver_rows, run_id, job.PIPELINE, run_ts, seconds()))
    except Exception as exc:
        row = ls.failed_run_row(spark, run_id, job.PIPELINE, run_ts, seconds(), str(exc))
    path = Workspace.for_run(spark, "listings_log").table("audit", "pipeline_log")
    write_append(row, path, ls.RUN_LOG_SCHEMA)
    return spark.read.parquet(path).where(f"run_id = '{run_id}'")


def listings_rule_funnel(spark, folder):
    return ls.listings_funnel(Listings(spark, folder).rows())


def listings_by_region(spark, folder):
    return ls.listings_by_region(Listings(spark, folder).silver())


def listing_mix(spark, folder):
    return ls.listing_mix(Listings(spark, folder).silver())


def listing_ranges(spark, folder):
    return ls.listing_ranges(Listings(spark, folder).rows())


def price_by_type(spark, folder):
    return ls.price_by_type(Listings(spark, folder).silver())


def price_by_region(spark, folder):
    return ls.price_by_region(Listings(spark, folder).silver())


def top_city_country(spark, folder):
    return ls.top_city_country(Listings(spark, folder).silver())


def top_countries(spark, folder):
    return ls.top_countries(Listings(spark, folder).silver())


def listing_null_counts(spark, folder):
    return ls.listing_null_counts(Listings(spark, folder).rows())


def listing_completeness_by_region(spark, folder):
    return ls.listing_completeness_by_region(Listings(spark, folder).silver())


def listing_price_per_sqft_by_city(spark, folder):
    return ls.price_per_sqft_by_city(Listings(spark, folder).silver())
