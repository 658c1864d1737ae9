"""Property listings: three regional feeds conformed into one table.

A landing folder holds USA CSV, Europe JSON and APAC workbook files.  Files
are routed by extension; unsupported ones are quarantined and logged, never
blocking the rest.  Each region is conformed to one schema and loaded as its
own slice of bronze; silver cleans, standardises and keeps one row per
listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.parse import decimal_text_to_double, parse_date
from lakesmith.functions.text import file_extension, map_values, resolve_codes, title_case
from lakesmith.operators.aggregate import exact_median, pct, round_half_up, top_k, value_counts
from lakesmith.operators.conform import convert_unit, union_sources
from lakesmith.operators.dedup import dedup_latest
from lakesmith.operators.quality import Rule, apply_rules, completeness, is_null, not_positive, null_counts, rule_funnel

LISTING_COLUMNS = [
    "ListingID", "AgentName", "PropertyType", "City", "State", "Country", "Bedrooms", "Bathrooms", "AreaSqFt",
    "ListingPrice", "ListDate", "Status", "Description", "ListingURL", "PricePerSqFt", "ViewType",
    "FurnishedStatus",
]

BRONZE_SCHEMA = (
    "ListingID string, AgentName string, PropertyType string, City string, State string, Country string, "
    "Bedrooms int, Bathrooms int, AreaSqFt double, ListingPrice double, ListDate date, Status string, "
    "Description string, ListingURL string, PricePerSqFt double, ViewType string, FurnishedStatus string, "
    "SourceRegion string, SourceFile string, _ingestion_ts timestamp_ntz"
)
BRONZE_TYPES = dict(c.split(" ") for c in BRONZE_SCHEMA.split(", "))
BRONZE_COLUMNS = list(BRONZE_TYPES)

# ISO 3166 alpha-2 codes of the European feed and the country names they stand for.
EUROPE_COUNTRIES = {
    "GB": "United Kingdom", "FR": "France", "DE": "Germany", "ES": "Spain", "NL": "Netherlands",
    "IT": "Italy", "BE": "Belgium", "PT": "Portugal", "CH": "Switzerland", "AT": "Austria",
}

# Square feet per square metre.
SQM_TO_SQFT = "10.764"

# Upper-cased property types and the standard type each stands for.
PROPERTY_TYPES = {
    "APARTMENT": "Apartment", "FLAT": "Apartment", "STUDIO": "Apartment", "CONDO": "Apartment",
    "HOUSE": "House", "SINGLE FAMILY": "House", "BUNGALOW": "House",
    "VILLA": "Villa", "TOWNHOUSE": "Townhouse", "PENTHOUSE": "Penthouse", "MULTI-FAMILY": "Multi-Family",
}

# Extensions with a reader; matching is exact, so 'CSV' or 'Json' is quarantined.
ROUTES = ("csv", "json", "xlsx")

REGION_ROUTE = {"USA": "csv", "Europe": "json", "APAC": "xlsx"}

QUARANTINE_SCHEMA = (
    "quarantine_id string, run_id string, file_name string, file_path string, file_extension string, "
    "quarantine_reason string, quarantine_ts timestamp, file_size_bytes bigint, resolved boolean, "
    "resolved_by string, resolved_ts timestamp, notes string"
)

RUN_LOG_SCHEMA = (
    "run_id string, pipeline_name string, run_timestamp timestamp, status string, files_found bigint, "
    "files_processed bigint, files_quarantined bigint, rows_loaded bigint, duration_seconds bigint, "
    "error_message string, notes string"
)


# --- routing and audit -------------------------------------------------------

def route_landing_files(manifest: DataFrame) -> DataFrame:
    """Classify each landing file by extension into a reader route or quarantine.

    Every manifest row is kept, so a bad file is recorded rather than blocking
    the others; the disposition is a column instead of a file move.
    """
    name = F.substring_index(F.col("path"), "/", -1)
    ext = file_extension(name)
    route = F.when(ext.isin(*ROUTES), ext)
    return manifest.select(
        "path", name.alias("file_name"), ext.alias("file_extension"), route.alias("route"),
        F.when(route.isNotNull(), "processed").otherwise("quarantine").alias("disposition"),
        F.col("length").cast("long").alias("length"),
    )


def quarantine_unreadable(routes: DataFrame, errors: DataFrame) -> DataFrame:
    """Routes with the files named in ``errors`` (path, error) quarantined too."""
    marked = routes.join(errors, "path", "left")
    return marked.withColumn("disposition", F.when(F.col("error").isNotNull(), "quarantine").otherwise(F.col("disposition")))


def quarantine_rows(routes: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """One audit row per quarantined file of this run.

    The reason is the reader's error where there is one.  The ID joins the run ID with a hash of the path: unique within the run
    (paths are unique) and new to the log as long as run IDs are.
    """
    q = routes.where(F.col("disposition") == "quarantine")
    unsupported = F.concat(F.lit("Unsupported file format: ."), F.col("file_extension"))
    return q.select(
        F.concat(F.lit(f"q-{run_id}-"), F.sha2(F.col("path"), 256)).alias("quarantine_id"),
        F.lit(run_id).alias("run_id"),
        "file_name",
        F.concat(F.lit("quarantine/"), F.col("file_name")).alias("file_path"),
        "file_extension",
        (F.coalesce("error", unsupported) if "error" in routes.columns else unsupported).alias("quarantine_reason"),
        F.lit(run_ts).cast("timestamp").alias("quarantine_ts"),
        F.col("length").alias("file_size_bytes"),
        F.lit(False).alias("resolved"),
        F.lit(None).cast("string").alias("resolved_by"),
        F.lit(None).cast("timestamp").alias("resolved_ts"),
        F.lit(None).cast("string").alias("notes"),
    )


def open_quarantine(log: DataFrame) -> DataFrame:
    """Unresolved quarantine events; any row means the alert condition holds."""
    return log.where(~F.coalesce(F.col("resolved"), F.lit(False)))


def run_summary(routes: DataFrame, silver_rows: Column | int, run_id: str, pipeline_name: str,
                run_ts: dt.datetime, duration_seconds: int, notes: str | None = None) -> DataFrame:
    """The run-log row of a successful run."""
    rows = silver_rows if isinstance(silver_rows, Column) else F.lit(silver_rows)
    return routes.agg(
        F.lit(run_id).alias("run_id"),
        F.lit(pipeline_name).alias("pipeline_name"),
        F.lit(run_ts).cast("timestamp").alias("run_timestamp"),
        F.lit("Success").alias("status"),
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("disposition") == "processed").alias("files_processed"),
        F.count_if(F.col("disposition") != "processed").alias("files_quarantined"),
        rows.cast("long").alias("rows_loaded"),
        F.lit(duration_seconds).cast("long").alias("duration_seconds"),
        F.lit(None).cast("string").alias("error_message"),
        F.lit(notes).cast("string").alias("notes"),
    )


def failed_run_row(spark, run_id: str, pipeline_name: str, run_ts: dt.datetime, duration_seconds: int,
                   error: str) -> DataFrame:
    """The run-log row of a failed run: zero counts and the error cut to 500 characters."""
    row = [(run_id, pipeline_name, run_ts, "Failed", 0, 0, 0, 0, duration_seconds, error[:500], None)]
    return spark.createDataFrame(row, RUN_LOG_SCHEMA)


# --- regional conformance ----------------------------------------------------

def _finish(df: DataFrame, region: str) -> DataFrame:
    """The unified columns but for the load time, in order."""
    df = df.withColumn("SourceRegion", F.lit(region))
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in BRONZE_TYPES.items() if n != "_ingestion_ts"])


def stamp_ingestion(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each row's load time is its file's modification time.

    The manifest has one row per file.  Spark broadcasts it if it is small and
    otherwise splits a file that holds many of the rows.
    """
    stamps = manifest.select(F.col("path").alias("SourceFile"), F.col("modificationTime").alias("_ingestion_ts"))
    return rows.join(stamps, "SourceFile", "left").select(
        *[F.col(n).cast(t).alias(n) for n, t in BRONZE_TYPES.items()])


def _int_of(c: Column) -> Column:
    return c.try_cast("int")


def bronze_listings_usa(raw: DataFrame) -> DataFrame:
    status = F.when(F.col("Status").isin("Active", "Sold"), F.col("Status")).otherwise("Other")
    df = raw.select(
        "ListingID", "AgentName", "PropertyType", "City", "State", "Country",
        _int_of(decimal_text_to_double("Bedrooms")).alias("Bedrooms"),
        _int_of(decimal_text_to_double("Bathrooms")).alias("Bathrooms"),
        decimal_text_to_double("SqFt").alias("AreaSqFt"),
        decimal_text_to_double("ListingPrice").alias("ListingPrice"),
        parse_date("ListDate", "MM/dd/yyyy").alias("ListDate"),
        status.alias("Status"),
        "Description",
        F.col("URL").alias("ListingURL"),
        F.lit(None).cast("double").alias("PricePerSqFt"),
        F.lit(None).cast("string").alias("ViewType"),
        F.lit(None).cast("string").alias("FurnishedStatus"),
        F.col("source_file").alias("SourceFile"),
    )
    return _finish(df, "USA")


def bronze_listings_europe(raw: DataFrame) -> DataFrame:
    status = map_values(F.lower(F.trim(F.col("status"))), {"active": "Active", "sold": "Sold"}, "Other")
    area = convert_unit("area_sqm", SQM_TO_SQFT, 1)
    df = raw.select(
        F.col("listing_id").alias("ListingID"),
        F.col("agent_name").alias("AgentName"),
        title_case("property_type").alias("PropertyType"),
        F.col("city").alias("City"),
        F.lit(None).cast("string").alias("State"),
        resolve_codes("country_code", EUROPE_COUNTRIES).alias("Country"),
        F.col("num_bedrooms").try_cast("int").alias("Bedrooms"),
        F.col("num_bathrooms").try_cast("int").alias("Bathrooms"),
        area.alias("AreaSqFt"),
        F.col("asking_price").cast("double").alias("ListingPrice"),
        parse_date("listed_on", "dd-MM-yyyy").alias("ListDate"),
        status.alias("Status"),
        F.col("description").alias("Description"),
        F.col("listing_url").alias("ListingURL"),
        F.lit(None).cast("double").alias("PricePerSqFt"),
        F.lit(None).cast("string").alias("ViewType"),
        F.lit(None).cast("string").alias("FurnishedStatus"),
        F.col("source_file").alias("SourceFile"),
    )
    return _finish(df, "Europe")


def bronze_listings_apac(raw: DataFrame) -> DataFrame:
    def num(c: str) -> Column:
        return decimal_text_to_double(c, drop_spaces=True)

    ptype = F.when(F.col("Type") == "Studio", F.lit("Apartment")).otherwise(title_case("Type"))
    status = (F.when(F.col("ListingStatus") == "Available", "Active")
              .when(F.col("ListingStatus") == "Sold", "Sold").otherwise("Other"))
    df = raw.select(
        F.col("PropertyRef").alias("ListingID"),
        F.col("ListingAgent").alias("AgentName"),
        ptype.alias("PropertyType"),
        F.col("CityName").alias("City"),
        F.lit(None).cast("string").alias("State"),
        F.col("Location").alias("Country"),
        _int_of(num("BedCount")).alias("Bedrooms"),
        _int_of(num("BathCount")).alias("Bathrooms"),
        num("FloorArea_sqft").alias("AreaSqFt"),
        num("Price_USD").alias("ListingPrice"),
        parse_date("DateListed", "yyyy/MM/dd").alias("ListDate"),
        status.alias("Status"),
        "Description",
        F.lit(None).cast("string").alias("ListingURL"),
        num("PricePerSqFt").alias("PricePerSqFt"),
        "ViewType", "FurnishedStatus",
        F.col("source_file").alias("SourceFile"),
    )
    return _finish(df, "APAC")


def bronze_listings(usa: DataFrame, europe: DataFrame, apac: DataFrame) -> DataFrame:
    """Bag union by column name; columns a region lacks are NULL."""
    return union_sources([usa, europe, apac])


# --- silver ------------------------------------------------------------------

def listing_rules() -> list[Rule]:
    return [
        Rule("null_listing_id", is_null("ListingID")),
        Rule("invalid_price", not_positive("ListingPrice")),
        Rule("null_city", is_null("City")),
        Rule("null_list_date", is_null("ListDate")),
        Rule("negative_bedrooms", F.coalesce(F.col("Bedrooms") < 0, F.lit(False))),
        Rule("negative_bathrooms", F.coalesce(F.col("Bathrooms") < 0, F.lit(False))),
        Rule("area_out_of_range", F.coalesce(~F.col("AreaSqFt").between(50, 50000), F.lit(False))),
    ]

SILVER_COLUMNS = LISTING_COLUMNS + ["SourceRegion", "SourceFile", "_silver_timestamp", "_quality_passed"]


def standardise_listings(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return bronze.withColumns({
        "PropertyType": map_values(F.upper(F.col("PropertyType")), PROPERTY_TYPES, "Other"),
        "Country": title_case("Country"),
        "City": title_case("City"),
        "_silver_timestamp": F.lit(run_ts).cast("timestamp"),
        "_quality_passed": F.lit(True),
    })


def latest_listings(clean: DataFrame) -> DataFrame:
    """One row per listing: the latest load, then the greater source file,
    then the greater price, then the remaining columns in order."""
    ordered = clean.select("ListingID", "_ingestion_ts", "SourceFile", "ListingPrice",
                           *[c for c in SILVER_COLUMNS if c not in ("ListingID", "SourceFile", "ListingPrice")])
    latest = dedup_latest(ordered, ["ListingID"], ["_ingestion_ts", "SourceFile", "ListingPrice"])
    return latest.select(*SILVER_COLUMNS)


def silver_listings(bronze: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rules, standard values, then one row per listing."""
    return latest_listings(apply_rules(standardise_listings(bronze, run_ts), listing_rules()))


def listings_funnel(bronze: DataFrame) -> DataFrame:
    return rule_funnel(bronze, listing_rules(), key=["ListingID"])


# --- reports -----------------------------------------------------------------

def _dec(c: str) -> Column:
    v = F.col(c)
    return F.when(~F.isnan(v), v).try_cast("decimal(30,6)")


def listings_by_region(silver: DataFrame) -> DataFrame:
    return silver.groupBy("SourceRegion").agg(F.count(F.lit(1)).alias("listings"))


def listing_mix(silver: DataFrame) -> DataFrame:
    return value_counts(silver, ["Status", "PropertyType", "Country"], "listings")


def listing_ranges(bronze: DataFrame) -> DataFrame:
    price, area = _dec("ListingPrice"), _dec("AreaSqFt")
    return bronze.groupBy("SourceRegion").agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_up(F.min(price), 0).alias("min_price"),
        round_half_up(F.max(price), 0).alias("max_price"),
        round_half_up(F.try_divide(F.sum(price), F.count(price)), 0).alias("avg_price"),
        round_half_up(F.min(area), 0).alias("min_area"),
        round_half_up(F.max(area), 0).alias("max_area"),
        round_half_up(F.try_divide(F.sum(area), F.count(area)), 0).alias("avg_area"),
        F.min("ListDate").alias("first_list_date"),
        F.max("ListDate").alias("last_list_date"),
    )


def price_by_type(silver: DataFrame) -> DataFrame:
    price = _dec("ListingPrice")
    return silver.groupBy("PropertyType").agg(
        F.count(F.lit(1)).alias("listings"),
        round_half_up(F.try_divide(F.sum(price), F.count(price)), 0).alias("avg_price"))


def price_by_region(silver: DataFrame) -> DataFrame:
    price = _dec("ListingPrice")
    return silver.groupBy("SourceRegion").agg(
        F.count(F.lit(1)).alias("listings"),
        round_half_up(F.min(price), 0).alias("min_price"),
        round_half_up(F.max(price), 0).alias("max_price"),
        round_half_up(F.try_divide(F.sum(price), F.count(price)), 0).alias("avg_price"),
    )


def top_city_country(silver: DataFrame) -> DataFrame:
    g = silver.groupBy("City", "Country").agg(F.count(F.lit(1)).alias("listings"))
    order = [F.col("listings").desc(), F.col("City").asc_nulls_first(), F.col("Country").asc_nulls_first()]
    return top_k(g, order, 10).select("rank", "City", "Country", "listings")


def top_countries(silver: DataFrame) -> DataFrame:
    g = silver.groupBy("Country").agg(F.count(F.lit(1)).alias("listings"))
    order = [F.col("listings").desc(), F.col("Country").asc_nulls_first()]
    return top_k(g, order, 10).select("rank", "Country", "listings")


def price_per_sqft_by_city(silver: DataFrame) -> DataFrame:
    """Median asking price per square foot of the listings with a known area."""
    known = silver.where(F.col("AreaSqFt").isNotNull() & ~F.isnan("AreaSqFt"))
    return exact_median(known.withColumn("_price", F.col("ListingPrice") / F.col("AreaSqFt")), ["City", "Country"], "_price",
                        "listings", "median_price_per_sqft")


def listing_null_counts(bronze: DataFrame) -> DataFrame:
    df = null_counts(bronze, LISTING_COLUMNS, by="SourceRegion")
    return df.select("SourceRegion", "column_name", "null_count", F.col("_rows").cast("long").alias("rows"))


def listing_completeness_by_region(silver: DataFrame) -> DataFrame:
    df = completeness(silver, LISTING_COLUMNS, by="SourceRegion")
    return df.select("SourceRegion", "column_name", "filled", F.col("_rows").cast("long").alias("rows"),
                     pct(F.col("filled"), F.col("_rows")).alias("filled_pct"))
