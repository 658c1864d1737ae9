"""Pipelines end to end: reruns, replays, streams, models and plans."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakesmith.catalog import healthcare, listings, shipments, streams
from lakesmith.catalog import models as model_jobs
from lakesmith.catalog.healthcare import Layers
from lakesmith.operators.incremental import LOAD_ALL
from lakesmith.plans import listings as ls
from lakesmith.plans import listings_job
from lakesmith.plans import models as m
from lakesmith.plans import shipments as sh
from lakesmith.workspace import Workspace


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _brute_force_replay(rows):
    """Day-by-day loop over plain Python rows, as a nightly job would run."""
    mark, table, out = LOAD_ALL, {}, []
    days = sorted({r["LastModifiedDate"].date() for r in rows})
    for day in days:
        end = dt.datetime.combine(day, dt.time.max)
        batch = [r for r in rows if mark < r["LastModifiedDate"] <= end]
        clean = [r for r in batch if r["ok"]]
        ids = {r["ShipmentID"] for r in clean}
        inserted = len(ids - table.keys())
        for r in clean:
            table[r["ShipmentID"]] = True
        before = mark
        if clean:
            mark = max(mark, max(r["LastModifiedDate"] for r in clean))
        out.append((day, before, mark, len(batch), len(ids), inserted, len(ids) - inserted, len(table)))
    return out


def test_daily_replay_matches_day_by_day_loop(spark, small):
    logs = spark.read.parquet(os.path.join(small, "shipment_logs.parquet"))
    from lakesmith.operators.quality import tag_rules
    tagged = tag_rules(logs, sh.shipment_rules()).select(
        "ShipmentID", "LastModifiedDate", F.col("_failed_rule").isNull().alias("ok")).collect()
    expected = _brute_force_replay([r.asDict() for r in tagged])
    got = [tuple(r) for r in sh.daily_replay(logs).orderBy("batch_date").collect()]
    assert got == expected


def test_replay_final_table_equals_incremental_load(spark, small):
    replay = sh.daily_replay(spark.read.parquet(os.path.join(small, "shipment_logs.parquet")))
    last = replay.orderBy(F.col("batch_date").desc()).first()
    assert last.table_rows == shipments.shipments_incremental_upsert(spark, small).count()


def test_shipment_rerun_changes_nothing(spark, small):
    a = shipments.shipments_incremental_upsert(spark, small).drop("_load_timestamp")
    b = shipments.shipments_incremental_upsert(spark, small).drop("_load_timestamp")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_listings_job_rerun_and_failure_log(spark, small):
    ws = Workspace.for_run(spark, "test_listings")
    tables = listings_job.ListingTables.in_workspace(ws)
    layers = listings.Listings(spark, small)
    sources = listings_job.ListingSources(layers.manifest(), layers.raw("listings_usa"),
                                          layers.raw("listings_europe"), layers.raw("listings_apac"))
    run_ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    first = listings_job.run(spark, sources, tables, "run-a", run_ts).collect()
    bronze_rows = spark.read.parquet(tables.bronze).count()
    second = listings_job.run(spark, sources, tables, "run-b", run_ts).collect()
    assert sorted(first) == sorted(second)
    assert spark.read.parquet(tables.bronze).count() == bronze_rows
    quarantined = ls.route_landing_files(layers.manifest()).where("disposition = 'quarantine'").count()
    assert spark.read.parquet(tables.quarantine_log).count() == 2 * quarantined
    broken = listings_job.ListingSources(layers.manifest(), layers.raw("listings_usa").drop("SqFt"),
                                         layers.raw("listings_europe"), layers.raw("listings_apac"))
    with pytest.raises(Exception):
        listings_job.run(spark, broken, tables, "run-c", run_ts)
    log = spark.read.parquet(tables.run_log)
    assert [r.status for r in log.orderBy("run_id").collect()] == ["Success", "Success", "Failed"]
    assert log.where("status = 'Failed'").first().files_found == 0


def test_fact_rows_equal_silver_and_keys_are_stable(spark, small):
    run = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    a, b = Layers(spark, small, run), Layers(spark, small, run)
    assert a.fact_claims().count() == a.silver_claims().count()
    ka = a.dim_patient().select("PatientID", "PatientKey").collect()
    kb = b.dim_patient().select("PatientID", "PatientKey").collect()
    assert sorted(ka) == sorted(kb)


def test_healthcare_refresh_writes_every_layer(spark, small):
    fact = healthcare.healthcare_medallion_refresh(spark, small)
    assert fact.count() == Layers(spark, small).silver_claims().count()


def _split_into_files(spark, source, name, parts):
    """Copy of one input table split into shuffled files, to stream in batches."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(source)
    order = list(range(table.num_rows))
    random.Random(7).shuffle(order)
    table = table.take(order)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"{name}_{i:02d}.parquet"))
    return folder


def test_stream_claims_equal_silver_whatever_the_order(spark, small):
    folder = _split_into_files(spark, os.path.join(small, "claims_raw.parquet"), "claims_raw", 5)
    ws = Workspace.for_run(spark, "test_stream")
    got = streams.claims_to_silver(spark, streams.read_stream(spark, folder, "claims_raw"), ws)
    want = Layers(spark, small).silver_claims().select(*streams.STREAM_CLAIM_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_restart_neither_loses_nor_repeats(spark, small):
    src = _split_into_files(spark, os.path.join(small, "shipment_logs.parquet"), "shipment_logs", 4)
    live = tempfile.mkdtemp(prefix="stream-live-")
    files = sorted(os.listdir(src))
    ws = Workspace.for_run(spark, "test_restart")
    for f in files[:2]:
        shutil.copy(os.path.join(src, f), live)
    streams.shipment_upserts(spark, streams.read_stream(spark, live, "shipment_logs"), ws)
    for f in files[2:]:
        shutil.copy(os.path.join(src, f), live)
    got = streams.shipment_upserts(spark, streams.read_stream(spark, live, "shipment_logs"), ws)
    want = shipments.shipments_incremental_upsert(spark, small).select(*streams.STREAM_SHIPMENT_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_router_routes_each_file_once(spark, small):
    got = streams.stream_landing_router(spark, small)
    want = listings.route_landing_files(spark, small)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_daily_appointment_counts_equal_batch_grouping(spark, small):
    got = streams.stream_daily_appointment_counts(spark, small)
    silver = Layers(spark, small).silver_appointments()
    want = silver.groupBy(F.to_date("ScheduledDateTime").alias("day"), "AppointmentStatus").agg(
        F.count(F.lit(1)).alias("appointments"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_models_beat_their_bars_on_held_out_rows(spark, small):
    layers = Layers(spark, small)
    denial = model_jobs.claim_denial_model(spark, small)
    assert m.auc(denial, layers.silver_claims(), "ClaimID", "denial_probability", "IsDenied") >= 0.64
    no_show = model_jobs.no_show_model(spark, small)
    assert m.auc(no_show, layers.silver_appointments(), "AppointmentID", "no_show_probability", "IsNoShow") >= 0.58
    bounds = denial.agg(F.min("denial_probability"), F.max("denial_probability")).first()
    assert 0 <= bounds[0] <= bounds[1] <= 1


def test_approximate_aggregates_within_bounds(spark, small):
    claims = Layers(spark, small).silver_claims()
    approx = {r.InsurancePayer: r.approx_patients for r in healthcare.approx_distinct_patients_by_payer(spark, small).collect()}
    exact = {r.InsurancePayer: r.n for r in claims.groupBy("InsurancePayer").agg(F.count_distinct("PatientID").alias("n")).collect()}
    for payer, n in exact.items():
        assert approx[payer] == n if n < 100 else abs(approx[payer] - n) <= 0.05 * n
    q = healthcare.approx_billed_quantiles_by_category(spark, small).collect()
    values = {}
    for r in claims.select("ProcedureCategory", "BilledAmount").collect():
        values.setdefault(r.ProcedureCategory, []).append(r.BilledAmount)
    for r in q:
        vs = sorted(values[r.ProcedureCategory])
        n = len(vs)
        assert r.claims == n and r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)


def test_increment_filter_reaches_the_scan(spark, small):
    plan = shipments.shipments_pending_rows(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LastModifiedDate" in plan


def test_silver_plans_stay_on_the_jvm(spark, small):
    layers = Layers(spark, small)
    for df in (layers.silver_claims(), layers.silver_patients(), layers.silver_appointments()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_router_stream_restart_routes_each_file_once(spark, small):
    src = _split_into_files(spark, os.path.join(small, "landing_files.parquet"), "landing_files", 3)
    live = tempfile.mkdtemp(prefix="router-live-")
    files = sorted(os.listdir(src))
    ws = Workspace.for_run(spark, "test_router")
    shutil.copy(os.path.join(src, files[0]), live)
    streams.landing_router(spark, streams.read_stream(spark, live, "landing_files"), ws, "stream-test")
    for f in files[1:]:
        shutil.copy(os.path.join(src, f), live)
    # The first file arrives again under a new name: its paths must not be routed twice.
    shutil.copy(os.path.join(src, files[0]), os.path.join(live, "landing_files_again.parquet"))
    routed = streams.landing_router(spark, streams.read_stream(spark, live, "landing_files"), ws, "stream-test")
    want = listings.route_landing_files(spark, small)
    assert routed.count() == want.count() and routed.exceptAll(want).count() == 0
    quarantine = spark.read.parquet(ws.table("audit", "quarantine_log"))
    assert quarantine.count() == want.where("disposition = 'quarantine'").count()
    assert quarantine.select("quarantine_id").distinct().count() == quarantine.count()


def test_refresh_rerun_leaves_every_table_equal(spark, small):
    from lakesmith.plans.healthcare_job import refresh

    ws = Workspace.for_run(spark, "test_refresh")
    inputs = healthcare._inputs(spark, small)
    run = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    first = {k: sorted(v.collect()) for k, v in refresh(spark, inputs, ws, run).tables.items()
             if k in ("bronze_patients", "silver_patients", "dim_patient", "dim_provider", "fact_claims")}
    again = refresh(spark, inputs, ws, run)
    for name, rows in first.items():
        assert sorted(again.tables[name].collect()) == rows, name
    marks = {r.TableName: r.LastWatermarkDate for r in again.marks.collect()}
    assert marks["Patients"] > dt.datetime(1900, 1, 1)


def test_written_silver_listings_equal_the_lazy_build(spark, small):
    written = listings.silver_listings(spark, small).drop("_silver_timestamp")
    lazy = listings.Listings(spark, small).silver().drop("_silver_timestamp")
    assert written.exceptAll(lazy).count() == 0 and lazy.exceptAll(written).count() == 0


def test_compacted_change_log_keeps_the_current_view(spark):
    from lakesmith.streaming.upserts import compact, current_view

    log = tempfile.mkdtemp(prefix="changelog-")
    for epoch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3), ("b", 4)]]):
        spark.createDataFrame(rows, "k string, v int").write.parquet(f"{log}/_epoch={epoch}")
    want = sorted(current_view(spark, log, "k").collect())
    out = tempfile.mkdtemp(prefix="compacted-") + "/t"
    assert sorted(compact(spark, log, "k", out).collect()) == want == [("a", 2), ("b", 4), ("c", 3)]
