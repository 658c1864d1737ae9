"""Shipments jobs and reports over the freight source table and load marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.parse import utc_wall_clock
from lakesmith.operators.incremental import (
    LOAD_ALL,
    MARKS_SCHEMA,
    advance_watermark,
    extract_window,
    get_watermark,
    mark_literal,
)
from lakesmith.operators.quality import constraint_violations
from lakesmith.plans import healthcare as hc
from lakesmith.plans import shipments as sh
from lakesmith.plans import shipments_job as job
from lakesmith.sinks.history import expire_history, load_history, read_as_of
from lakesmith.sinks.keyed_store import KeyedStore
from lakesmith.sinks.layout import cluster_rewrite, table_detail
from lakesmith.sinks.tables import ensure_table, read_table, write_overwrite
from lakesmith.sources.inputs import read_input
from lakesmith.workspace import Workspace

AS_OF = dt.datetime(2024, 6, 30, 23, 59, 59)
EXPIRY_NOW = dt.datetime(2024, 12, 31, 23, 59, 59)
RETENTION_HOURS = 168


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _logs(spark, folder) -> DataFrame:
    return read_input(spark, folder, "shipment_logs")


def _mark(spark, folder) -> dt.datetime:
    return get_watermark(read_input(spark, folder, "load_marks"), "ShipmentLogs")


def current_shipments(spark, folder) -> DataFrame:
    """The current table as the incremental job leaves it, built lazily:
    the latest clean row of every shipment."""
    return sh.current_rows(_logs(spark, folder), _mark(spark, folder), _now())


def _run(spark, folder, ws: Workspace) -> KeyedStore:
    return job.load(spark, _logs(spark, folder), _mark(spark, folder), ws, _now())


def shipments_incremental_upsert(spark, folder, ws: Workspace | None = None):
    """A first load up to the stored mark and the increment above it.

    With a workspace that already holds the table, only the rows modified
    since its last run are read and merged.
    """
    ws = ws or Workspace.for_run(spark, "shipments")
    store = job.shipment_store(spark, ws)
    if store.state().run:
        job.run(spark, _logs(spark, folder), ws, _now())
    else:
        _run(spark, folder, ws)
    return store.table()


def shipments_increment_log(spark, folder):
    ws = Workspace.for_run(spark, "shipments_log")
    _run(spark, folder, ws)
    return job.run_log(spark, ws).orderBy(F.desc("watermark_before"), F.desc("watermark_after")).limit(1)


def shipments_resume_after_failure(spark, folder):
    """Restart drill: a first load, a run that stops before it counts, and its restart."""
    ws = Workspace.for_run(spark, "shipments_drill")
    store = job.shipment_store(spark, ws)
    logs = _logs(spark, folder)
    first = logs.where(F.col("LastModifiedDate") <= mark_literal(_mark(spark, folder)))

    def stop():
        raise RuntimeError("stopped before the new mark was stored")

    rows = []
    for number, (source, before_commit) in enumerate([(first, None), (logs, stop), (logs, None)], 1):
        stamp = _now()
        try:
            job.run(spark, source, ws, stamp, before_commit=before_commit)
            size = store.table().count()
        except RuntimeError:
            size = None
        rows.append((number, stamp, size))
    runs = spark.createDataFrame(rows, "run_number int, run_timestamp timestamp, table_rows long")
    return job.run_log(spark, ws).join(F.broadcast(runs), "run_timestamp").select(
        "run_number", "status", "rows_processed", "watermark_before", "watermark_after", "error_message", "table_rows")


def shipments_day_increment(spark, folder):
    """The changes of the day after the stored mark, merged into the stored table."""
    ws, logs, mark = Workspace.for_run(spark, "shipments_day"), _logs(spark, folder), _mark(spark, folder)
    job.run(spark, logs.where(F.col("LastModifiedDate") <= mark_literal(mark)), ws, _now(), through=mark)
    return job.run_day(spark, logs, ws, _now())


def shipments_extract_increment(spark, folder):
    ws = Workspace.for_run(spark, "shipments_extract")
    return job.stage_increment(_logs(spark, folder), _mark(spark, folder), ws.table("staging", "shipment_increment"))


def shipments_extract_window(spark, folder, low: dt.datetime | None = None, high: dt.datetime | None = None):
    logs = _logs(spark, folder)
    low = low or _mark(spark, folder)
    if high is None:
        high = logs.agg(F.max("LastModifiedDate")).first()[0] or low
    return extract_window(logs, "LastModifiedDate", mark_literal(low), mark_literal(high))


def shipments_pending_rows(spark, folder):
    mark = _mark(spark, folder)
    return _logs(spark, folder).agg(
        F.lit("ShipmentLogs").alias("table_name"), mark_literal(mark).alias("mark"),
        F.count_if(F.col("LastModifiedDate") > mark_literal(mark)).alias("pending_rows"))


def shipments_rule_funnel(spark, folder):
    mark = _mark(spark, folder)
    return sh.funnel(_logs(spark, folder).where(F.col("LastModifiedDate") > mark_literal(mark)))


def shipments_by_status(spark, folder):
    return sh.by_status(current_shipments(spark, folder))


def recent_shipments(spark, folder):
    return sh.recent(current_shipments(spark, folder))


def shipment_lane_summary(spark, folder):
    return sh.lane_summary(current_shipments(spark, folder))


def shipments_constraint_check(spark, folder):
    return constraint_violations(_logs(spark, folder), sh.shipment_constraints())


def shipments_daily_replay(spark, folder):
    return sh.daily_replay(_logs(spark, folder))


def shipments_history_versions(spark, folder):
    """The ten newest days of the stored day-by-day history."""
    ws = Workspace.for_run(spark, "shipments_versions")
    versions = write_overwrite(sh.daily_versions(_logs(spark, folder)), ws.table("history", "shipments_daily"))
    return load_history(versions, "version_date", 10).select("rank", "version_date", "rows_written")


def shipments_as_of(spark, folder, ts: dt.datetime = AS_OF):
    hist = sh.history(_logs(spark, folder))
    return read_as_of(hist, ["ShipmentID"], "LastModifiedDate", mark_literal(ts), ["Status"])


def shipments_expire_history(spark, folder, now: dt.datetime = EXPIRY_NOW, hours: int = RETENTION_HOURS):
    hist = sh.history(_logs(spark, folder))
    cutoff = mark_literal(now - dt.timedelta(hours=hours))
    ws = Workspace.for_run(spark, "shipments_history")
    return write_overwrite(expire_history(hist, ["ShipmentID"], "LastModifiedDate", cutoff),
                           ws.table("history", "shipments"))


def shipments_cluster_rewrite(spark, folder):
    store = _run(spark, folder, Workspace.for_run(spark, "shipments_cluster"))
    return write_overwrite(cluster_rewrite(store.table(), ["Status", "OriginPort"]), store.table_path + "_clustered")


def shipments_table_detail(spark, folder):
    store = _run(spark, folder, Workspace.for_run(spark, "shipments_detail"))
    store.fold()
    return table_detail(store.bucket_files(), "silver_shipments")


def watermark_status(spark, folder):
    stamps = sh.source_stamps(_logs(spark, folder), read_input(spark, folder, "patient_staging"),
                              read_input(spark, folder, "claims_raw"), read_input(spark, folder, "appointments_raw"))
    return sh.watermark_status(read_input(spark, folder, "load_marks"), stamps)


def ensure_watermark_table(spark, folder):
    """Create the control table if missing; seed default marks only when empty."""
    ws = Workspace.for_run(spark, "control")
    path = ws.table("control", "load_marks")
    stored = read_table(spark, f"{folder.rstrip('/')}/load_marks.parquet")
    if stored is not None:
        write_overwrite(stored, path)
    created = _now().astimezone(dt.timezone.utc).replace(tzinfo=None)
    seed = spark.createDataFrame(
        [(name, LOAD_ALL, system, pattern, created, "Seeded at 1900-01-01: load everything")
         for name, system, pattern in (
             ("ShipmentLogs", "Freight operations DB", "Incremental upsert"),
             ("Patients", "Patient registry DB", "Incremental upsert"),
             ("Claims", "Claims clearing files", "Full overwrite"),
             ("Appointments", "Scheduling exports", "Full overwrite"))],
        MARKS_SCHEMA)
    return ensure_table(spark, path, MARKS_SCHEMA, seed)


def advance_load_marks(spark, folder):
    """Marks after one shipments increment and one patients increment, each
    advanced only after its data write."""
    loaded = _run(spark, folder, Workspace.for_run(spark, "marks")).state().mark
    marks = advance_watermark(read_input(spark, folder, "load_marks"), "ShipmentLogs", loaded)
    ws = Workspace.for_run(spark, "marks_patients")
    source = write_overwrite(hc.promote_patients(read_input(spark, folder, "patient_staging")),
                             ws.table("source", "patients"))
    mark = get_watermark(marks, "Patients")
    increment = hc.bronze_patients_increment(source, mark, _now())
    bronze = write_overwrite(increment, ws.table("bronze", "patients"))
    newest = bronze.agg(F.max(utc_wall_clock("LastModifiedDate"))).first()[0]
    return write_overwrite(advance_watermark(marks, "Patients", newest), ws.table("control", "load_marks"))


def shipment_delay_reasons(spark, folder):
    return sh.delay_reasons(current_shipments(spark, folder))
