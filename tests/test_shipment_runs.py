"""Repeated runs of the shipments load on one stored table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakesmith.catalog import shipments
from lakesmith.operators import dedup
from lakesmith.operators.incremental import LOAD_ALL
from lakesmith.plans import shipments_job as job
from lakesmith.plans.shipments import current_rows
from lakesmith.sinks import keyed_store
from lakesmith.sinks.keyed_store import KeyedStore
from lakesmith.workspace import Workspace, materialize

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def logs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/shipment_logs.parquet").where("ShipmentID is not null").cache()


def stored_files(store):
    return {os.path.join(d, f): os.stat(os.path.join(d, f))
            for path in (store.table_path, store.changes_path)
            for d, _, names in os.walk(path.replace("file:", "")) for f in names if f.endswith(".parquet")}


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_small_increment_is_stored_beside_the_table(spark, logs):
    ws = Workspace.for_run(spark, "test_buckets")
    store = job.shipment_store(spark, ws)
    job.run(spark, logs, ws, NOW)
    before, old = stored_files(store), store.state()
    row = store.table().limit(1).select("ShipmentID").first()[0]
    later = logs.where(F.col("ShipmentID") == row).limit(1).withColumns({
        "LastModifiedDate": F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"), "WeightKG": F.lit(7).cast("decimal(12,2)"),
        "DepartureDate": F.lit("2030-01-01").cast("timestamp_ntz"), "EstimatedArrival": F.lit("2030-02-01").cast("timestamp_ntz")})
    assert job.run(spark, logs.unionByName(later), ws, NOW) == 1
    after, state = stored_files(store), store.state()
    stamps = lambda files: {(f, s.st_mtime_ns) for f, s in files.items()}
    assert stamps(before) <= stamps(after) and len(after) == len(before) + 1
    assert (state.run, state.mark) == (old.run + 1, dt.datetime(2030, 1, 1))
    assert state.versions == old.versions and state.changes == (state.run,)
    assert store.table().where(F.col("ShipmentID") == row).first().WeightKG == 7
    assert job.run(spark, logs.unionByName(later), ws, NOW) == 0 and store.state() == state and stamps(stored_files(store)) == stamps(after)


def test_few_changes_of_a_large_table_write_little(spark, monkeypatch):
    monkeypatch.setattr(keyed_store, "BUCKET_ROWS", 100_000)
    store = KeyedStore(spark, Workspace.for_run(spark, "test_large"), "silver", "large", "id", "id long, value string")
    rows = lambda start, end, step, salt: spark.range(start, end, step).select("id", F.sha2(F.concat("id", F.lit(salt)), 256).alias("value"))
    store.commit(store.merge(rows(0, 1_000_000, 1, "a")), NOW.replace(tzinfo=None))
    size = sum(s.st_size for s in stored_files(store).values())
    before = set(stored_files(store))
    for salt in "bc":
        store.commit(store.merge(rows(0, 1_150_000, 10_000, salt)), NOW.replace(tzinfo=None))
    assert sum(s.st_size for f, s in stored_files(store).items() if f not in before) < 0.01 * size
    expected = rows(0, 1_000_000, 1, "a").where("id % 10000 <> 0").union(rows(0, 1_150_000, 10_000, "c"))
    assert same(store.table(), expected) and len(store.state().versions) == 10
    store.fold()
    assert same(store.table(), expected) and store.state().changes == () and store.state().base_rows == 1_000_015
    store.commit(store.merge(rows(2_000_000, 4_000_000, 1, "d")), NOW.replace(tzinfo=None))
    assert len(store.state().versions) == 31 and store.table().count() == 3_000_015


def test_every_bucket_is_written_by_a_task_of_its_own(spark):
    store = KeyedStore(spark, Workspace.for_run(spark, "test_tasks"), "silver", "ids", "id", "id long")
    store.commit(store.merge(spark.range(900_000)), NOW.replace(tzinfo=None))
    tasks = [os.path.basename(f).split("-")[1] for f in stored_files(store)]
    assert len(tasks) == len(set(tasks)) == len(store.state().versions) == 5
    assert max(r["count"] for r in store.bucket_files().groupBy("_bucket").count().collect()) < 250_000


def test_merging_copies_no_key_list_to_every_task(spark, capsys):
    store = KeyedStore(spark, Workspace.for_run(spark, "test_merge"), "silver", "ids", "id", "id long")
    ids = lambda *span: materialize(spark.range(*span))
    store._all_rows(store.state(), ids(1000)).explain()
    assert "Join" not in capsys.readouterr().out
    store.commit(store.merge(ids(1000)), NOW.replace(tzinfo=None))
    merged = store._all_rows(store.state(), ids(900, 1200))
    merged.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(r.id for r in merged.collect()) == list(range(1200))


def test_a_large_increment_is_sorted_in_small_ranges(spark, logs, monkeypatch):
    table = materialize(logs.coalesce(1))
    monkeypatch.setattr(dedup, "TASK_ROWS", 500)
    spread = dedup.spread_rows(table, "ShipmentID")
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == -(-table.count() // 500) and max(sizes) < 1000
    assert same(current_rows(spread, LOAD_ALL, NOW), current_rows(table, LOAD_ALL, NOW))
    one_shipment = dedup.spread_rows(materialize(table.withColumn("ShipmentID", F.lit("S"))), "ShipmentID")
    assert max(r["count"] for r in one_shipment.groupBy(F.spark_partition_id()).count().collect()) < 1000


def test_a_day_returns_what_it_changed(spark, logs):
    ws = Workspace.for_run(spark, "test_day")
    mark = dt.datetime(2024, 6, 30, 23, 59, 59)
    job.run(spark, logs.where(F.col("LastModifiedDate") <= F.lit(mark).cast("timestamp_ntz")), ws, NOW, through=mark)
    before = {r.ShipmentID: r.Status for r in job.shipment_store(spark, ws).table().collect()}
    changed = job.run_day(spark, logs, ws, NOW).collect()
    after = {r.ShipmentID: r.Status for r in job.shipment_store(spark, ws).table().collect()}
    assert changed and all((r.status_before, r.status_after) == (before.get(r.ShipmentID), after[r.ShipmentID]) for r in changed)
    assert {r.ShipmentID for r in changed if r.change == "insert"} == set(after) - set(before)
    assert job.run_day(spark, logs.where("false"), ws, NOW).count() == 0


def test_a_stop_before_the_mark_loses_nothing(spark, logs):
    ws = Workspace.for_run(spark, "test_stop")
    store = job.shipment_store(spark, ws)
    early = logs.where("LastModifiedDate < '2023-06-01'")
    job.run(spark, early, ws, NOW)
    table, state = store.table().collect(), store.state()

    def stop():
        raise RuntimeError("power cut")

    with pytest.raises(RuntimeError):
        job.run(spark, logs, ws, NOW, before_commit=stop)
    assert store.state() == state and sorted(store.table().collect(), key=str) == sorted(table, key=str)
    assert [(r.status, r.error_message) for r in job.run_log(spark, ws).where("status <> 'Success'").collect()] == [("Failed", "power cut")]
    job.run(spark, logs, ws, NOW)
    whole = Workspace.for_run(spark, "test_whole")
    job.run(spark, logs, whole, NOW)
    assert same(store.table().drop("_watermark_start"), job.shipment_store(spark, whole).table().drop("_watermark_start"))


def test_the_drill_logs_three_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    runs = shipments.shipments_resume_after_failure(spark, folder).orderBy("run_number").collect()
    assert [(r.run_number, r.status) for r in runs] == [(1, "Success"), (2, "Failed"), (3, "Success")]
    assert runs[1].table_rows is None and runs[1].watermark_after is None and runs[1].error_message
    assert runs[0].watermark_before == dt.datetime(1900, 1, 1) and runs[2].watermark_before == runs[0].watermark_after
    assert runs[2].table_rows == shipments.current_shipments(spark, folder).count()


def test_the_catalog_continues_in_a_given_workspace(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ws = Workspace.for_run(spark, "test_catalog")
    first = shipments.shipments_incremental_upsert(spark, folder, ws).collect()
    runs = job.shipment_store(spark, ws).state().run
    again = shipments.shipments_incremental_upsert(spark, folder, ws).collect()
    assert sorted(again, key=str) == sorted(first, key=str) and job.shipment_store(spark, ws).state().run == runs
    log = shipments.shipments_increment_log(spark, folder).collect()
    assert len(log) == 1 and log[0].status == "Success" and log[0].rows_processed > 0
    detail = shipments.shipments_table_detail(spark, folder).first()
    assert detail.rows == len(first) and detail.files > 0 and detail.size_bytes > 0


def test_default_marks_are_seeded_where_there_is_no_control_table(spark, data_dir, tmp_path):
    seeded = shipments.ensure_watermark_table(spark, str(tmp_path)).collect()
    assert {r.TableName for r in seeded} == {"ShipmentLogs", "Patients", "Claims", "Appointments"}
    assert {r.LastWatermarkDate for r in seeded} == {dt.datetime(1900, 1, 1)}
    assert shipments.ensure_watermark_table(spark, f"{data_dir}/sf0.01").count() == 4


def test_stored_versions_equal_the_replay(spark, data_dir):
    folder = f"{data_dir}/odd"
    replay = shipments.shipments_daily_replay(spark, folder).where("rows_clean > 0").orderBy(F.desc("batch_date")).limit(10).collect()
    got = shipments.shipments_history_versions(spark, folder).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(i, r.batch_date, r.rows_clean) for i, r in enumerate(replay, 1)]
