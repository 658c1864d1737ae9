"""The incremental shipments job.

A run reads the stored mark, stages the rows modified after it, cleans them,
keeps one row per shipment and merges them into the current table.  The new
mark and the merged buckets count together; a stop before that leaves both as
they were, and the next run reads the same increment again.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.dedup import spread_rows
from lakesmith.operators.incremental import extract_since, mark_literal
from lakesmith.plans import shipments as sh
from lakesmith.sinks.keyed_store import KeyedStore
from lakesmith.sinks.tables import write_append, write_overwrite
from lakesmith.sources.files import list_all_files, read_parquet
from lakesmith.workspace import Workspace, materialize

log = logging.getLogger(__name__)

PIPELINE = "shipments_incremental_upsert"
NOTEBOOK = "incremental_upsert"


def shipment_store(spark: SparkSession, ws: Workspace) -> KeyedStore:
    """The current shipments table of a workspace."""
    return KeyedStore(spark, ws, "silver", "shipments", "ShipmentID", sh.SILVER_SCHEMA)


def log_path(ws: Workspace) -> str:
    return ws.table("audit", "pipeline_log")


def run_log(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.read.schema(sh.RUN_LOG_SCHEMA).parquet(log_path(ws))


def stage_increment(logs: DataFrame, mark: dt.datetime, path: str) -> DataFrame:
    """Land the rows modified after the mark as typed Parquet and read them back.

    Nothing is written when there are none.
    """
    increment = extract_since(logs, "LastModifiedDate", mark_literal(mark))
    return increment if increment.isEmpty() else write_overwrite(increment, path)


def run(spark: SparkSession, logs: DataFrame, ws: Workspace, run_ts: dt.datetime, through: dt.datetime | None = None,
        before_commit: Callable[[], None] | None = None) -> int:
    """Load what was modified since the stored mark into the stored table.

    The first run creates the table.  ``through`` is the stamp up to which
    ``logs`` is known to be complete; the mark is raised to it even if the last
    clean row is older.  ``before_commit`` is called after the table's files are
    written and before they count.  Returns the number of shipments written.
    A failed run logs a row with its error, changes nothing else and raises.
    """
    store = shipment_store(spark, ws)
    started = time.monotonic()
    state = store.state()
    mark, merged = state.mark, replace(state, run=state.run + 1)
    seconds = lambda: int(time.monotonic() - started)
    try:
        staged = stage_increment(logs, mark, ws.table("staging", f"shipments_{state.run + 1}"))
        rows, newest = 0, None
        if not staged.isEmpty():
            batch = materialize(sh.current_rows(spread_rows(staged, "ShipmentID"), mark, run_ts))
            rows, newest = batch.agg(F.count("*"), F.max("LastModifiedDate")).first()
        new_mark = max(m for m in (mark, newest, through) if m is not None)
        if rows:
            merged = store.merge(batch)
        if before_commit:
            before_commit()
        if rows or new_mark != mark:
            store.commit(merged, new_mark)
        done = sh.increment_log_row(spark, PIPELINE, NOTEBOOK, run_ts, rows, seconds(), mark, new_mark)
    except Exception as exc:
        failed = sh.increment_log_row(spark, PIPELINE, NOTEBOOK, run_ts, 0, seconds(), mark, None, "Failed", str(exc)[:500])
        write_append(failed, log_path(ws), sh.RUN_LOG_SCHEMA)
        raise
    write_append(done, log_path(ws), sh.RUN_LOG_SCHEMA)
    return rows


def load(spark: SparkSession, logs: DataFrame, mark: dt.datetime, ws: Workspace, run_ts: dt.datetime) -> KeyedStore:
    """A first load of what was modified up to ``mark``, then the increment above it."""
    run(spark, logs.where(F.col("LastModifiedDate") <= mark_literal(mark)), ws, run_ts, through=mark)
    run(spark, logs, ws, run_ts)
    return shipment_store(spark, ws)


def run_day(spark: SparkSession, logs: DataFrame, ws: Workspace, run_ts: dt.datetime) -> DataFrame:
    """Load the 24 hours after the stored mark and return what they changed.

    One row per shipment: ``insert`` or ``update``, and its status before and after.
    """
    store = shipment_store(spark, ws)
    state, before = store.state(), store.table().select("ShipmentID", F.col("Status").alias("status_before"), F.lit(True).alias("_known"))
    written = run(spark, logs.where(F.col("LastModifiedDate") <= mark_literal(state.mark + dt.timedelta(days=1))), ws, run_ts)
    if not written:
        changed = store.table().limit(0)
    else:  # a first load has no changes beside its table
        changed = store.changed_rows((state.run + 1,)) if state.base_rows else store.table()
    return changed.join(before, "ShipmentID", "left").select(
        "ShipmentID", F.when(F.col("_known"), "update").otherwise("insert").alias("change"), "status_before",
        F.col("Status").alias("status_after"), F.col("LastModifiedDate").alias("changed_at"))


def load_staged_files(spark: SparkSession, folder: str, ws: Workspace, run_ts: dt.datetime) -> DataFrame:
    """Load all Parquet files under ``folder``, whatever types each has, into the
    current shipments table, and return it.

    The types found are logged and kept in the workspace as ``staged_types``.
    """
    files = [r.location for r in list_all_files(spark, folder).where("path like '%.parquet'").select("location").collect()]
    rows, types = read_parquet(spark, files, sh.TYPED_SCHEMA)
    found = write_overwrite(types, ws.table("audit", "staged_types"))
    mixed = found.groupBy("column_name").agg(F.collect_list("data_type").alias("types")).where(F.size("types") > 1)
    log.info("columns with several types: %s", {r.column_name: r.types for r in mixed.collect()})
    run(spark, rows, ws, run_ts)
    return shipment_store(spark, ws).table()
