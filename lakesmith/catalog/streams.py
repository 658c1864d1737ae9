"""Streaming jobs over the landed tables, run until the available input is
consumed.  Checkpoints and outputs live in a workspace under the shared
checkpoint folder.  Called again with the same workspace, a job resumes where
it stopped, without loss or duplicates."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.parse import utc_date
from lakesmith.plans import healthcare as hc
from lakesmith.plans import listings as ls
from lakesmith.plans import shipments as sh
from lakesmith.operators.quality import apply_rules
from lakesmith.streaming.upserts import epoch_writer, run_to_completion, upsert_stream
from lakesmith.workspace import Workspace


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of the input table ``name`` from ``folder``.

    The table may be one file or a folder of files, and files or folders whose
    names begin alike count too (``<name>*.parquet``).  By default a batch takes
    all files there are.
    """
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(path)


STREAM_CLAIM_COLUMNS = ["ClaimID", "PatientID", "ServiceDate", "BilledAmount", "ApprovedAmount", "ClaimStatus",
                        "IsDenied", "DenialReason", "ClaimLagDays", "LastModifiedDate"]


def claims_to_silver(spark: SparkSession, stream: DataFrame, ws: Workspace) -> DataFrame:
    run_ts = _now()
    typed = apply_rules(hc.typed_claims(hc.bronze_claims(stream, run_ts), run_ts), hc.claim_rules())
    columns = [c for c in typed.columns if not c.startswith("_")]
    current = upsert_stream(spark, typed, "ClaimID", ["LastModifiedDate"], columns,
                            ws.table("silver", "claims_log"), ws.table("checkpoints", "claims"))
    return current.select(*STREAM_CLAIM_COLUMNS)


def stream_claims_to_silver(spark, folder, ws: Workspace | None = None):
    ws = ws or Workspace.for_run(spark, "stream_claims")
    return claims_to_silver(spark, read_stream(spark, folder, "claims_raw"), ws)


STREAM_SHIPMENT_COLUMNS = ["ShipmentID", "Status", "WeightKG", "DelayReason", "DepartureDate", "EstimatedArrival",
                           "ActualArrival", "LastModifiedDate"]


def shipment_upserts(spark: SparkSession, stream: DataFrame, ws: Workspace) -> DataFrame:
    cleaned = sh.clean(stream)
    current = upsert_stream(spark, cleaned, "ShipmentID", ["LastModifiedDate", "Status"], sh.SHIPMENT_COLUMNS,
                            ws.table("silver", "shipments_log"), ws.table("checkpoints", "shipments"))
    return current.select(*STREAM_SHIPMENT_COLUMNS)


def stream_shipment_upserts(spark, folder, ws: Workspace | None = None):
    ws = ws or Workspace.for_run(spark, "stream_shipments")
    return shipment_upserts(spark, read_stream(spark, folder, "shipment_logs"), ws)


def daily_appointment_counts(spark: SparkSession, stream: DataFrame, ws: Workspace) -> DataFrame:
    """Counts per scheduled day and status of the latest version of each
    appointment; a later version moves its appointment to its new group."""
    run_ts = _now()
    typed = apply_rules(hc.typed_appointments(hc.bronze_appointments(stream, run_ts), run_ts), hc.appointment_rules())
    columns = [c for c in typed.columns if not c.startswith("_")]
    current = upsert_stream(spark, typed, "AppointmentID", ["LastModifiedDate"], columns,
                            ws.table("silver", "appointments_log"), ws.table("checkpoints", "appointments"))
    return (current.groupBy(utc_date("ScheduledDateTime").alias("day"), "AppointmentStatus")
            .agg(F.count(F.lit(1)).alias("appointments")))


def stream_daily_appointment_counts(spark, folder, ws: Workspace | None = None):
    ws = ws or Workspace.for_run(spark, "stream_appointments")
    return daily_appointment_counts(spark, read_stream(spark, folder, "appointments_raw"), ws)


def landing_router(spark: SparkSession, stream: DataFrame, ws: Workspace, stream_id: str) -> DataFrame:
    """Route files as they arrive; each file once, even across restarts.

    Paths already seen are kept in the checkpointed state of
    ``dropDuplicates``, so a replayed or repeated file is not routed again.
    Quarantine rows carry the stream's fixed ID, so a replayed batch writes
    the same rows into its own epoch folder.
    """
    routes = ls.route_landing_files(stream.dropDuplicates(["path"]))
    routes_path, quarantine_path = ws.table("audit", "routes"), ws.table("audit", "quarantine_log")
    write_routes = epoch_writer(routes_path)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_routes(batch, epoch_id)
        q = ls.quarantine_rows(batch, stream_id, _now())
        q.write.mode("overwrite").parquet(f"{quarantine_path}/_epoch={epoch_id}")

    run_to_completion(routes, sink, ws.table("checkpoints", "router"), output_mode="append")
    return spark.read.parquet(routes_path).drop("_epoch")


def stream_landing_router(spark, folder, ws: Workspace | None = None):
    ws = ws or Workspace.for_run(spark, "stream_router")
    return landing_router(spark, read_stream(spark, folder, "landing_files"), ws, f"stream-{uuid.uuid4().hex}")
