"""The listings landing job: route, quarantine, load slices, build silver, log.

Each region is a slice of the bronze table (a partition of SourceRegion) and
is replaced as a whole, so reruns never duplicate rows.  The quarantine log
and the run log are only ever appended to, with one explicit schema.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.quality import tag_rules
from lakesmith.plans import listings as ls
from lakesmith.sinks.layout import cluster_rewrite
from lakesmith.sinks.tables import read_appended, read_partitioned, replace_slice, write_append, write_overwrite
from lakesmith.workspace import Workspace

log = logging.getLogger(__name__)

PIPELINE = "listings_landing_to_silver"


@dataclass
class ListingSources:
    manifest: DataFrame          # path, modificationTime, length of every landing file
    usa: DataFrame               # rows of the routed CSV files
    europe: DataFrame            # rows of the routed JSON files
    apac: DataFrame              # rows of the routed workbook files
    errors: DataFrame | None = None  # path and error of routed files that could not be read


@dataclass
class ListingTables:
    bronze: str
    silver: str
    quarantine_log: str
    run_log: str

    @classmethod
    def in_workspace(cls, ws: Workspace) -> "ListingTables":
        return cls(ws.table("bronze", "listings"), ws.table("silver", "listings"),
                   ws.table("audit", "quarantine_log"), ws.table("audit", "pipeline_log"))


def _routed(rows: DataFrame, routes: DataFrame, route: str) -> DataFrame:
    """Rows of the files the router sent to ``route``.  Paths are unique, so
    this is a semi-join on the file."""
    files = routes.where(F.col("route") == route).select(F.col("path").alias("source_file"))
    return rows.join(files, "source_file", "left_semi")


def load_region(region: str, rows: DataFrame, manifest: DataFrame, bronze_path: str) -> None:
    conform = {"USA": ls.bronze_listings_usa, "Europe": ls.bronze_listings_europe, "APAC": ls.bronze_listings_apac}
    replace_slice(ls.stamp_ingestion(conform[region](rows), manifest), bronze_path, "SourceRegion", region)


def write_silver(bronze: DataFrame, run_ts: dt.datetime, path: str, cluster_files: int | None = None) -> DataFrame:
    """Build silver listings, clustered by country, status and type, and log
    the rows dropped by each rule, counted on the same pass as the write."""
    rules = ls.listing_rules()
    tagged = tag_rules(ls.standardise_listings(bronze, run_ts), rules)
    by_rule = Observation("listing_rules")
    tagged = tagged.observe(by_rule, F.count(F.lit(1)).alias("input"),
                            *[F.count_if(F.col("_failed_rule") == i).alias(r.name) for i, r in enumerate(rules, 1)])
    passed = tagged.where(F.col("_failed_rule").isNull()).drop("_failed_rule")
    kept = Observation("listing_kept")
    passed = passed.observe(kept, F.count(F.lit(1)).alias("passed"))
    silver = write_overwrite(cluster_rewrite(ls.latest_listings(passed), ["Country", "Status", "PropertyType"],
                                             cluster_files), path)
    counts = dict(by_rule.get)
    written = silver.count()
    counts["duplicate"] = kept.get["passed"] - written
    counts["output"] = written
    log.info("listing rule counts: %s", counts)
    return silver


def run(spark: SparkSession, sources: ListingSources, tables: ListingTables, run_id: str,
        run_ts: dt.datetime, cluster_files: int | None = None) -> DataFrame:
    """Run the job; on failure a Failed row is logged and the error re-raised."""
    started = time.monotonic()
    try:
        routes = ls.route_landing_files(sources.manifest)
        if sources.errors is not None:
            routes = ls.quarantine_unreadable(routes, sources.errors)
        write_append(ls.quarantine_rows(routes, run_id, run_ts), tables.quarantine_log, ls.QUARANTINE_SCHEMA)
        rows = {"USA": sources.usa, "Europe": sources.europe, "APAC": sources.apac}
        for region, route in ls.REGION_ROUTE.items():
            load_region(region, _routed(rows[region], routes, route), sources.manifest, tables.bronze)
        bronze = read_partitioned(spark, tables.bronze)
        log.info("bronze rows per region: %s",
                 {r["SourceRegion"]: r["count"] for r in bronze.groupBy("SourceRegion").count().collect()})
        silver = write_silver(bronze, run_ts, tables.silver, cluster_files)
        summary = ls.run_summary(routes, silver.count(), run_id, PIPELINE, run_ts,
                                 int(time.monotonic() - started))
        write_append(summary, tables.run_log, ls.RUN_LOG_SCHEMA)
        return silver
    except Exception as exc:
        failed = ls.failed_run_row(spark, run_id, PIPELINE, run_ts, int(time.monotonic() - started), str(exc))
        write_append(failed, tables.run_log, ls.RUN_LOG_SCHEMA)
        raise


def read_logs(spark: SparkSession, tables: ListingTables) -> tuple[DataFrame, DataFrame]:
    return read_appended(spark, tables.quarantine_log), read_appended(spark, tables.run_log)
