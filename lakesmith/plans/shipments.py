"""Freight shipments: incremental load by modification mark and keyed upsert.

The source table holds one row per state change of a shipment.  A run reads
the rows modified after the stored mark, cleans them, keeps the latest clean
state per shipment, upserts it into the current table and then advances the
mark to the latest clean stamp it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.functions.parse import ntz_as_utc, parse_text_stamp
from lakesmith.functions.text import title_case
from lakesmith.operators.aggregate import round_half_up, sum_money, top_k
from lakesmith.operators.dedup import dedup_latest
from lakesmith.operators.incremental import LOAD_ALL, mark_literal
from lakesmith.operators.quality import Constraints, Rule, apply_rules, is_null, rule_funnel, tag_rules

SHIPMENT_COLUMNS = [
    "ShipmentID", "CustomerName", "OriginPort", "OriginCountry", "OriginRegion", "OriginPortCode",
    "DestinationPort", "DestinationCountry", "DestinationRegion", "DestinationPortCode", "CargoType",
    "CargoDescription", "WeightKG", "DeclaredValueUSD", "ContainerCount", "ContainerType", "CarrierName",
    "VesselName", "Status", "DelayReason", "DepartureDate", "EstimatedArrival", "ActualArrival", "LastModifiedDate",
]

#: The source's columns, typed.
TYPED_SCHEMA = ", ".join(
    f"{c} " + {"WeightKG": "double", "DeclaredValueUSD": "double", "ContainerCount": "int", "DepartureDate": "timestamp_ntz",
               "EstimatedArrival": "timestamp_ntz", "ActualArrival": "timestamp_ntz",
               "LastModifiedDate": "timestamp_ntz"}.get(c, "string") for c in SHIPMENT_COLUMNS
)

#: The current table: these and two audit columns.
SILVER_SCHEMA = TYPED_SCHEMA + ", _load_timestamp timestamp, _watermark_start timestamp_ntz"


def shipment_rules() -> list[Rule]:
    return [
        Rule("null_shipment_id", is_null("ShipmentID")),
        Rule("invalid_weight", F.col("WeightKG").isNull() | (F.col("WeightKG") <= 0)),
        Rule("departure_not_before_arrival",
             F.col("DepartureDate").isNull() | F.col("EstimatedArrival").isNull()
             | (F.col("DepartureDate") >= F.col("EstimatedArrival"))),
    ]

# Declared limits of the source table, in characters.
SHIPMENT_MAX_LENGTH = {
    "ShipmentID": 20, "CustomerName": 100, "OriginPort": 100, "OriginCountry": 60, "OriginRegion": 10,
    "OriginPortCode": 10, "DestinationPort": 100, "DestinationCountry": 60, "DestinationRegion": 10,
    "DestinationPortCode": 10, "CargoType": 50, "CargoDescription": 200, "ContainerType": 10,
    "CarrierName": 100, "VesselName": 100, "Status": 40, "DelayReason": 200,
}

SHIPMENT_NOT_NULL = [
    "ShipmentID", "CustomerName", "OriginPort", "OriginCountry", "OriginRegion", "OriginPortCode",
    "DestinationPort", "DestinationCountry", "DestinationRegion", "DestinationPortCode", "CargoType", "WeightKG",
    "ContainerCount", "ContainerType", "Status", "DepartureDate", "EstimatedArrival", "LastModifiedDate",
]

RUN_LOG_SCHEMA = (
    "pipeline_name string, notebook_name string, run_timestamp timestamp, status string, rows_processed bigint, "
    "duration_seconds bigint, watermark_before timestamp_ntz, watermark_after timestamp_ntz, "
    "error_message string, notes string"
)


def shipment_constraints() -> Constraints:
    return Constraints(key="ShipmentID", not_null={c: is_null(c) for c in SHIPMENT_NOT_NULL},
                       max_length=SHIPMENT_MAX_LENGTH)


def standardise(df: DataFrame) -> DataFrame:
    """Typed and standard values of clean rows."""
    return df.withColumns({
        "WeightKG": F.col("WeightKG").cast("double"),
        "DeclaredValueUSD": F.col("DeclaredValueUSD").cast("double"),
        "ContainerCount": F.col("ContainerCount").cast("int"),
        "Status": title_case("Status"),
        "DelayReason": F.coalesce(F.col("DelayReason"), F.lit("N/A")),
    })


def clean(df: DataFrame) -> DataFrame:
    """Rows passing the rules, typed and standardised."""
    return standardise(apply_rules(df.select(*SHIPMENT_COLUMNS), shipment_rules()))


def latest_per_shipment(df: DataFrame) -> DataFrame:
    """The latest clean state per shipment: greatest stamp, then Status, then
    the remaining columns in order (NULL lowest)."""
    return dedup_latest(df, ["ShipmentID"], ["LastModifiedDate", "Status"])


def funnel(increment: DataFrame) -> DataFrame:
    return rule_funnel(increment, shipment_rules())


def current_rows(batch: DataFrame, mark: dt.datetime, run_ts: dt.datetime) -> DataFrame:
    """Latest clean row per shipment of a batch, with the load audit columns."""
    latest = latest_per_shipment(clean(batch))
    start = F.when(F.col("LastModifiedDate") > mark_literal(mark), mark_literal(mark)).otherwise(mark_literal(LOAD_ALL))
    return latest.withColumns({"_load_timestamp": F.lit(run_ts).cast("timestamp"), "_watermark_start": start})


def increment_log_row(spark, pipeline: str, notebook: str, run_ts: dt.datetime, rows: int, seconds: int,
                      before: dt.datetime, after: dt.datetime | None, status: str = "Success",
                      error: str | None = None) -> DataFrame:
    return spark.createDataFrame(
        [(pipeline, notebook, run_ts, status, rows, seconds, before, after, error, None)], RUN_LOG_SCHEMA)


# --- reports -----------------------------------------------------------------

def by_status(current: DataFrame) -> DataFrame:
    return current.groupBy("Status").agg(F.count(F.lit(1)).alias("shipments"))


def recent(current: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("LastModifiedDate").desc(), F.col("ShipmentID").desc()]
    return top_k(current, order, k).select("rank", "ShipmentID", "CustomerName", "Status", "LastModifiedDate")


def lane_summary(current: DataFrame) -> DataFrame:
    transit = F.timestamp_diff("MICROSECOND", F.col("DepartureDate"), F.col("EstimatedArrival"))
    g = current.groupBy("OriginRegion", "DestinationRegion").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("Status") == "Delayed").alias("delayed"),
        F.try_divide(F.sum(transit.cast("decimal(38,0)")), F.count(transit) * F.lit(86_400_000_000)).alias("_t"),
        sum_money("WeightKG").alias("total_weight_kg"),
    )
    return g.select("OriginRegion", "DestinationRegion", "shipments", "delayed",
                    round_half_up(F.col("_t"), 2).alias("avg_planned_transit_days"), "total_weight_kg")


def watermark_status(marks: DataFrame, stamps: DataFrame) -> DataFrame:
    """Each stored mark beside its source's stamp range and pending rows.

    ``stamps`` holds (TableName, stamp) for every source row.  Sources are
    aggregated per table first; the join is then to the control table, which
    has one row per loaded table.
    """
    # The control table has one row per loaded table, so it is broadcast:
    # joining on its few names by shuffle would send each source to one task.
    joined = stamps.join(F.broadcast(marks.select("TableName", "LastWatermarkDate")), "TableName", "inner")
    stats = joined.groupBy("TableName").agg(
        F.min("stamp").alias("source_min"),
        F.max("stamp").alias("source_max"),
        F.count_if(F.col("stamp") > ntz_as_utc("LastWatermarkDate")).alias("pending_rows"),
    )
    return marks.select("TableName", "LastWatermarkDate").join(stats, "TableName", "left")


def source_stamps(shipments: DataFrame, patients: DataFrame, claims: DataFrame, appointments: DataFrame) -> DataFrame:
    def of(df: DataFrame, name: str, stamp: Column) -> DataFrame:
        return df.select(F.lit(name).alias("TableName"), stamp.alias("stamp"))

    return (of(shipments, "ShipmentLogs", ntz_as_utc("LastModifiedDate"))
            .unionByName(of(patients, "Patients", parse_text_stamp("LastModifiedDate")))
            .unionByName(of(claims, "Claims", parse_text_stamp("LastModifiedDate")))
            .unionByName(of(appointments, "Appointments", parse_text_stamp("LastModifiedDate"))))


# --- history -----------------------------------------------------------------

def history(logs: DataFrame) -> DataFrame:
    """Every clean state, one per (ShipmentID, LastModifiedDate)."""
    return dedup_latest(clean(logs), ["ShipmentID", "LastModifiedDate"], ["Status"])


def daily_versions(logs: DataFrame) -> DataFrame:
    """What each day's load writes: the day's latest clean state per shipment."""
    rows = clean(logs.where(F.col("LastModifiedDate").isNotNull())).withColumn("version_date", F.to_date("LastModifiedDate"))
    return dedup_latest(rows, ["ShipmentID", "version_date"], ["LastModifiedDate", "Status"])


def daily_replay(logs: DataFrame) -> DataFrame:
    """What a daily incremental run would have done on each day, computed as
    set operations rather than one job per day.

    Runs start at the 1900 mark; day D reads rows with mark < stamp <= end of
    D, upserts the latest clean row per shipment and moves the mark to the
    latest clean stamp.  So after day D the mark is the greatest clean stamp
    of any day up to D.  A rejected row is read on its own day and again on
    each later day until the mark reaches its stamp: that is, through the day
    of the first clean stamp at or above it.  Row-level work is grouping and
    one join to the per-day table; running totals are windows over the
    per-day table, which has one row per calendar day of the data and so
    grows with the time span, not with the row count.
    """
    tagged = tag_rules(logs.select(*SHIPMENT_COLUMNS), shipment_rules())
    rows = tagged.select(
        "ShipmentID", F.col("LastModifiedDate").alias("stamp"),
        F.to_date("LastModifiedDate").alias("day"), F.col("_failed_rule").isNull().alias("ok"),
    ).where(F.col("stamp").isNotNull())

    per_day = rows.groupBy("day").agg(F.max(F.when(F.col("ok"), F.col("stamp"))).alias("max_clean"))
    ordered = Window.orderBy("day")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    load_all = mark_literal(LOAD_ALL)
    days = per_day.select(
        "day", "max_clean",
        F.coalesce(F.max("max_clean").over(upto), load_all).alias("mark_after"),
        F.min(F.when(F.col("max_clean").isNotNull(), F.col("day"))).over(after).alias("next_clean_day"),
        F.max("day").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("last_day"),
    ).withColumn("mark_before", F.coalesce(F.lag("mark_after").over(ordered), load_all))

    # Reading intervals: a row is read on every day from `first` to `last`.
    lookup = days.select("day", "max_clean", "next_clean_day", "last_day")
    # One row per calendar day of the data: bounded by the time span, so it is
    # broadcast rather than shuffled on a day that may hold many rows.
    rejected = rows.where(~F.col("ok")).join(F.broadcast(lookup), "day", "inner")
    last = (F.when(F.col("max_clean") >= F.col("stamp"), F.col("day"))
            .otherwise(F.coalesce(F.col("next_clean_day"), F.col("last_day"))))
    intervals = (rejected.select(F.col("day").alias("first"), last.alias("last"))
                 .unionByName(rows.where(F.col("ok")).select(F.col("day").alias("first"), F.col("day").alias("last"))))
    starts = intervals.groupBy(F.col("first").alias("day")).agg(F.count(F.lit(1)).alias("starts"))
    ends = intervals.groupBy(F.col("last").alias("day")).agg(F.count(F.lit(1)).alias("ends"))

    # Upserted rows: one per (shipment, day) with a clean row; inserts on a
    # shipment's first such day.
    pairs = rows.where(F.col("ok")).select("ShipmentID", "day").distinct()
    clean_per_day = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("rows_clean"))
    firsts = pairs.groupBy("ShipmentID").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows_inserted"))

    zero = F.lit(0).cast("long")
    table = (days.join(F.broadcast(starts), "day", "left").join(F.broadcast(ends), "day", "left")
             .join(F.broadcast(clean_per_day), "day", "left").join(F.broadcast(firsts), "day", "left")
             .fillna(0, ["starts", "ends", "rows_clean", "rows_inserted"]))
    extracted = F.sum(F.col("starts") - F.col("ends")).over(upto) + F.col("ends")
    return table.select(
        F.col("day").alias("batch_date"), "mark_before", "mark_after",
        extracted.cast("long").alias("rows_extracted"),
        F.col("rows_clean").cast("long").alias("rows_clean"),
        F.col("rows_inserted").cast("long").alias("rows_inserted"),
        (F.col("rows_clean") - F.col("rows_inserted")).cast("long").alias("rows_updated"),
        F.coalesce(F.sum("rows_inserted").over(upto), zero).cast("long").alias("table_rows"),
    )


def delay_reasons(current: DataFrame) -> DataFrame:
    """Delayed current shipments per delay reason and lane, with the mean
    lateness of those that have arrived (actual minus estimated arrival, in
    days, half up to 2 decimals)."""
    delayed = current.where(F.col("Status") == "Delayed")
    late = F.timestamp_diff("MICROSECOND", F.col("EstimatedArrival"), F.col("ActualArrival"))
    g = delayed.groupBy("DelayReason", "OriginRegion", "DestinationRegion").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(late).alias("arrived"),
        F.try_divide(F.sum(late.cast("decimal(38,0)")), F.count(late) * F.lit(86_400_000_000)).alias("_late"),
    )
    return g.select("DelayReason", "OriginRegion", "DestinationRegion", "shipments", "arrived",
                    round_half_up(F.col("_late"), 2).alias("avg_days_late"))
