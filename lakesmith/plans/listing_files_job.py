"""Loading a landing folder of real CSV, JSON and workbook files.

The folder is listed, every file is routed by its extension, and each format's
files are read once into a staging table.  From there the listings job takes
over.  A file that can't be read is quarantined with the reader's error.

Later runs in the same workspace read only files that are new or have changed;
the rows of the others are still staged.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.plans import listings as ls
from lakesmith.plans import listings_job
from lakesmith.sinks.tables import read_table, write_append, write_overwrite
from lakesmith.sources.files import file_location, list_all_files, plain_location, read_csv, read_json, visible_copy
from lakesmith.sources.workbooks import read_workbooks
from lakesmith.workspace import Workspace, materialize

USA_COLUMNS = ["ListingID", "AgentName", "PropertyType", "City", "State", "Country", "Bedrooms", "Bathrooms", "SqFt",
               "ListingPrice", "ListDate", "Status", "Description", "URL", "LastModified"]
EUROPE_SCHEMA = (
    "agent_email string, agent_name string, area_sqm double, asking_price double, city string, country_code string, "
    "description string, last_modified string, listed_on string, listing_id string, listing_url string, "
    "num_bathrooms bigint, num_bedrooms bigint, property_type string, status string"
)
APAC_COLUMNS = ["PropertyRef", "ListingAgent", "Type", "CityName", "Location", "BedCount", "BathCount", "FloorArea_sqft",
                "Price_USD", "DateListed", "ListingStatus", "Description", "LastUpdated", "PricePerSqFt", "ViewType",
                "FurnishedStatus"]


def _usa(spark: SparkSession, files: list[str]) -> DataFrame:
    rows = read_csv(spark, files, USA_COLUMNS, escape='"', multi_line=True)
    return rows.select("*", file_location().alias("_location"), F.lit(None).cast("string").alias("error"))


def _europe(spark: SparkSession, files: list[str]) -> DataFrame:
    """Values are read as text first, so one of the wrong type becomes NULL and
    only a file that is no JSON counts as unreadable."""
    types = dict(c.split(" ") for c in EUROPE_SCHEMA.split(", "))
    rows = read_json(spark, files, ", ".join(f"{c} string" for c in [*types, "_corrupt_record"]))
    numbers = {c: F.col(c).try_cast("double").cast(t) for c, t in types.items() if t != "string"}
    broken = F.when(F.col("_corrupt_record").isNotNull(), F.lit("Unreadable JSON"))
    return rows.withColumns(numbers).select(*types, file_location().alias("_location"), broken.alias("error"))


def _apac(spark: SparkSession, files: list[str]) -> DataFrame:
    rows = read_workbooks(spark, files, "*")
    return rows.select(*[F.col("cells").getItem(c).alias(c) for c in APAC_COLUMNS],
                       plain_location(F.col("source_file")).alias("_location"), "error")


READERS = {"csv": (_usa, ", ".join(f"{c} string" for c in USA_COLUMNS)), "json": (_europe, EUROPE_SCHEMA),
           "xlsx": (_apac, ", ".join(f"{c} string" for c in APAC_COLUMNS))}


#: Which version of a file was staged by which load.
STAGED_FILES = "path string, modificationTime timestamp_ntz, length long, load string, loaded_at timestamp"


def staged_versions(spark: SparkSession, manifest: DataFrame, ws: Workspace) -> DataFrame:
    """``manifest`` with the ``load`` that staged each file as it is now, NULL if none has."""
    version = ["path", "modificationTime", "length"]
    known = read_table(spark, ws.table("staging", "files"), STAGED_FILES)
    if known is None:
        return manifest.withColumn("load", F.lit(None).cast("string"))
    return manifest.join(known.groupBy(*version).agg(F.max_by("load", "loaded_at").alias("load")), version, "left")


def stage_files(spark: SparkSession, manifest: DataFrame, ws: Workspace, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """Per route, the rows of its files with ``source_file`` and ``error``.

    Only files that no earlier load has staged as they are now are read.  They
    are recorded once all their rows are written, so the files of a load that
    broke off are read again and its rows never count.  The new files' names
    come to the driver, as they do whenever Spark plans a scan.
    """
    load = f"load-{uuid.uuid4().hex}"
    new = materialize(staged_versions(spark, manifest, ws).where("load is null").drop("load"))
    routed = new.join(ls.route_landing_files(manifest).select("path", "route"), "path").where("route is not null")
    by_route: dict[str, list[tuple[str, str]]] = {r: [] for r in READERS}
    for f in routed.select("path", "location", "route").collect():
        hidden = f.path.rsplit("/", 1)[-1][0] in "._"
        location = visible_copy(spark, f.location, ws.table("staging", "renamed")) if hidden else f.location
        by_route[f.route].append((f.path, location))
    for route, files in by_route.items():
        if files:
            names = spark.createDataFrame(files, "source_file string, _location string").withColumn(
                "_location", plain_location(F.col("_location")))
            rows = READERS[route][0](spark, [location for _, location in files]).join(names, "_location").drop("_location")
            write_overwrite(rows, f"{ws.table('staging', f'listings_{route}')}/load={load}")
    write_append(new.withColumns({"load": F.lit(load), "loaded_at": F.lit(run_ts)}), ws.table("staging", "files"), STAGED_FILES)

    current = materialize(staged_versions(spark, manifest, ws).select(F.col("path").alias("source_file"), "load"))
    staged = {}
    for route, (_, columns) in READERS.items():
        schema = f"{columns}, source_file string, error string, load string"
        rows = read_table(spark, ws.table("staging", f"listings_{route}"), schema)
        rows = spark.createDataFrame([], schema) if rows is None else rows
        staged[route] = rows.join(current, ["source_file", "load"], "left_semi").drop("load")
    return staged


def load_folder(spark: SparkSession, folder: str, ws: Workspace, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """Load every file under ``folder`` and return one row per file: path, route, disposition, rows_read."""
    manifest = materialize(list_all_files(spark, folder))
    staged = stage_files(spark, manifest, ws, run_ts)
    every = [rows.select("source_file", "error") for rows in staged.values()]
    per_file = materialize(every[0].unionByName(every[1]).unionByName(every[2]).groupBy(F.col("source_file").alias("path")).agg(
        F.max("error").alias("error"), F.count_if(F.col("error").isNull()).alias("rows")))
    errors = per_file.where("error is not null").select("path", "error")
    good = {route: rows.join(errors.select(F.col("path").alias("source_file")), "source_file", "left_anti").drop("error")
            for route, rows in staged.items()}
    sources = listings_job.ListingSources(manifest, good["csv"], good["json"], good["xlsx"], errors)
    listings_job.run(spark, sources, listings_job.ListingTables.in_workspace(ws), run_id, run_ts)
    routes = ls.quarantine_unreadable(ls.route_landing_files(manifest), errors)
    return routes.join(per_file.select("path", "rows"), "path", "left").select(
        "path", "route", "disposition",
        F.when(F.col("disposition") == "processed", F.coalesce("rows", F.lit(0))).otherwise(0).cast("long").alias("rows_read"))
