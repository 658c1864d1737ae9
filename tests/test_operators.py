"""Operators: quality rules, deduplication, keys, loads, marks and history."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from lakesmith.functions.parse import to_double
from lakesmith.operators.aggregate import exact_median, sum_money
from lakesmith.operators.dedup import dedup_latest
from lakesmith.operators.incremental import advance_watermark, extract_window, get_watermark, mark_literal
from lakesmith.operators.joins import as_of_join
from lakesmith.operators.keys import surrogate_key
from lakesmith.operators.quality import Rule, apply_rules, not_positive, rule_funnel
from lakesmith.plans import healthcare as hc
from lakesmith.plans import listings as ls
from lakesmith.sinks.history import expire_history, read_as_of
from lakesmith.sinks.layout import cluster_rewrite
from lakesmith.sinks.tables import read_partitioned, replace_slice, upsert, write_overwrite

RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_not_positive_rejects_null_nan_zero(spark):
    df = spark.createDataFrame([(0.0,), (None,), (float("nan"),), (0.01,)], "x double")
    kept = apply_rules(df, [Rule("bad", not_positive("x"))]).collect()
    assert [r.x for r in kept] == [0.01]


def test_area_range_allows_null(spark):
    df = spark.createDataFrame([(49.9,), (50.0,), (50000.0,), (None,)], "AreaSqFt double")
    rule = [r for r in ls.listing_rules() if r.name == "area_out_of_range"]
    assert sorted((r.AreaSqFt or 0) for r in apply_rules(df, rule).collect()) == [0, 50.0, 50000.0]


def test_funnel_counts_first_failed_rule(spark):
    df = spark.createDataFrame([(None, None), ("a", None), ("b", 1), ("b", 2), ("c", 3)], "k string, v int")
    rules = [Rule("null_k", F.col("k").isNull()), Rule("null_v", F.col("v").isNull())]
    rows = {r.rule: r for r in rule_funnel(df, rules, key=["k"]).collect()}
    assert rows["null_k"].rows_dropped == 1 and rows["null_v"].rows_dropped == 1
    assert rows["duplicate"].rows_dropped == 1 and rows["duplicate"].rows_remaining == 2
    assert rows["input"].rows_remaining == 5


def test_older_valid_row_beats_newer_invalid(spark):
    bronze = spark.createDataFrame(
        [("C1", "P1", "100.00", "2024-01-01 00:00:00"), ("C1", "P1", "0.00", "2024-02-01 00:00:00")],
        "ClaimID string, PatientID string, BilledAmount string, LastModifiedDate string")
    for c in hc.CLAIM_COLUMNS:
        if c not in bronze.columns:
            bronze = bronze.withColumn(c, F.lit(None).cast("string"))
    silver = hc.silver_claims(bronze, RUN).collect()
    assert len(silver) == 1 and silver[0].BilledAmount == 100.0


def test_dedup_total_order(spark):
    df = spark.createDataFrame([("k", None, "a"), ("k", 2, "a"), ("k", 2, "b")], "k string, t int, x string")
    assert dedup_latest(df, ["k"], ["t"]).collect()[0].x == "b"


def test_surrogate_keys_dense_and_partition_independent(spark):
    ids = [f"ID{i:05d}" for i in range(500)]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "id string")
    a = {r.id: r.k for r in surrogate_key(df.repartition(7), "id", "k", partitions=5).collect()}
    b = {r.id: r.k for r in surrogate_key(df.repartition(2), "id", "k", partitions=3).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501)) and a["ID00000"] == 1
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "37")
    try:
        c = {r.id: r.k for r in surrogate_key(df, "id", "k", partitions=4).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert c == a


def test_slice_replacement_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="slices-") + "/t"
    df = spark.createDataFrame([("USA", 1), ("Europe", 2)], "SourceRegion string, v int")
    for _ in range(2):
        replace_slice(df, path, "SourceRegion", "USA")
        replace_slice(df, path, "SourceRegion", "Europe")
    assert read_partitioned(spark, path).count() == 2
    replace_slice(df.limit(0), path, "SourceRegion", "USA")
    assert [r.SourceRegion for r in read_partitioned(spark, path).collect()] == ["Europe"]


def test_upsert_500_then_115_gives_580(spark):
    day1 = spark.createDataFrame([(f"S{i:03d}", 1) for i in range(500)], "id string, v int")
    day2 = spark.createDataFrame([(f"S{i:03d}", 2) for i in range(465, 580)], "id string, v int")
    once = upsert(day1, day2, ["id"])
    twice = upsert(once, day2, ["id"])
    assert once.count() == 580 and twice.count() == 580
    assert twice.where("v = 2").count() == 115


def test_marks(spark):
    control = spark.createDataFrame([("T", dt.datetime(2024, 1, 1))], "TableName string, LastWatermarkDate timestamp_ntz")
    assert get_watermark(control, "missing") == dt.datetime(1900, 1, 1)
    kept = advance_watermark(control, "T", None).first().LastWatermarkDate
    back = advance_watermark(control, "T", dt.datetime(2023, 1, 1)).first().LastWatermarkDate
    up = advance_watermark(control, "T", dt.datetime(2024, 6, 1)).first().LastWatermarkDate
    assert kept == back == dt.datetime(2024, 1, 1) and up == dt.datetime(2024, 6, 1)


def test_window_bounds(spark):
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)
    df = spark.createDataFrame([(lo,), (dt.datetime(2024, 1, 2),), (hi,)], "t timestamp_ntz")
    got = extract_window(df, "t", mark_literal(lo), mark_literal(hi)).collect()
    assert [r.t for r in got] == [dt.datetime(2024, 1, 2), hi]


def test_expiry_keeps_recent_as_of_reads(spark):
    rows = [(k, dt.datetime(2024, 1, d), f"s{d}") for k in ("a", "b") for d in (1, 5, 9, 20)]
    hist = spark.createDataFrame(rows, "k string, t timestamp_ntz, s string")
    cutoff = dt.datetime(2024, 1, 8)
    kept = expire_history(hist, ["k"], "t", mark_literal(cutoff))
    assert kept.count() < hist.count()
    for day in (8, 9, 15, 25):
        ts = mark_literal(dt.datetime(2024, 1, day))
        full = sorted(read_as_of(hist, ["k"], "t", ts).collect())
        assert sorted(read_as_of(kept, ["k"], "t", ts).collect()) == full


def test_cluster_rewrite_keeps_rows_and_narrows_ranges(spark):
    df = spark.createDataFrame([(f"S{i % 5}", f"P{(i * 7) % 97:02d}", i) for i in range(2000)],
                               "Status string, OriginPort string, v int").repartition(4)
    base = tempfile.mkdtemp(prefix="cluster-")
    before = write_overwrite(df, base + "/before")
    after = write_overwrite(cluster_rewrite(before, ["Status", "OriginPort"], 4), base + "/after")
    assert sorted(after.collect()) == sorted(before.collect())

    def spread(path):
        per_file = (spark.read.parquet(path).groupBy(F.col("_metadata.file_path"))
                    .agg(F.count_distinct("Status").alias("s"), F.count_distinct("OriginPort").alias("p")))
        return per_file.agg(F.sum("s") + F.sum("p")).first()[0]

    assert spread(base + "/after") < spread(base + "/before")
    assert os.path.isdir(base + "/after")


def test_skew_split_join_equals_plain_join(spark):
    from lakesmith.operators.joins import skew_split_join

    # One key holds half of the rows; some keys are NULL or missing on the right.
    rows = [("hot", i) for i in range(500)] + [(f"k{i % 50}", i) for i in range(450)] + [(None, i) for i in range(50)]
    left = spark.createDataFrame(rows, "k string, v int")
    right = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(40)], "k string, key long")
    for how in ("left", "inner"):
        got = skew_split_join(left, right, "k", how, hot_fraction=0.1)
        want = left.join(right, "k", how)
        assert sorted(got.select(*want.columns).collect(), key=str) == sorted(want.collect(), key=str)


def test_ensure_table_seeds_only_an_empty_table(spark):
    from lakesmith.operators.incremental import MARKS_SCHEMA
    from lakesmith.sinks.tables import ensure_table

    path = tempfile.mkdtemp(prefix="control-") + "/marks"
    seed = spark.createDataFrame([("A", dt.datetime(1900, 1, 1), None, None, dt.datetime(2025, 1, 1), None)],
                                 MARKS_SCHEMA)
    first = sorted(ensure_table(spark, path, MARKS_SCHEMA, seed).collect())
    again = sorted(ensure_table(spark, path, MARKS_SCHEMA, seed.withColumn("TableName", F.lit("B"))).collect())
    assert first == again and [r.TableName for r in first] == ["A"]


def test_load_history_lists_newest_versions(spark):
    from lakesmith.sinks.history import load_history

    rows = [(v, i) for v in range(1, 13) for i in range(v)]
    hist = spark.createDataFrame(rows, "_batch_id int, k int")
    top = load_history(hist, "_batch_id", 3).orderBy("rank").collect()
    assert [(r.rank, r._batch_id, r.rows_written) for r in top] == [(1, 12, 12), (2, 11, 11), (3, 10, 10)]


def test_exact_median_of_small_and_hot_groups(spark):
    rng = random.Random(1)
    rows = [("hot", None, rng.choice([rng.random(), 0.5, 1e12])) for _ in range(30_001)] + [("even", "x", v) for v in (4.0, 1.0, 3.0, 2.0)]
    rows += [("one", "x", 5.0), ("none", "x", None), (None, None, 2.0), (None, None, 8.0), ("same", "x", 7.0), ("same", "x", 7.0)]
    got = exact_median(spark.createDataFrame(rows, "a string, b string, v double").repartition(5), ["a", "b"], "v", "n", "m").collect()
    groups = defaultdict(list)
    for a, b, v in rows:
        if v is not None:
            groups[a, b].append(v)
    assert {(r.a, r.b): (r.n, r.m) for r in got} == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def test_as_of_join_takes_the_row_that_held_then(spark):
    left = spark.createDataFrame([(1, "a", 5), (2, "a", 1), (3, "a", 9), (4, None, 9), (5, "a", None), (6, "b", 9), (3, "a", 9)],
                                 "id int, k string, at int")
    right = spark.createDataFrame([("a", 2, "x"), ("a", 5, "y"), ("a", 5, "z"), ("a", 7, None), (None, 1, "n"), ("a", None, "n"), ("c", 1, "c")],
                                  "k string, since int, v string")
    got = sorted(((r.id, r.since, r.v) for r in as_of_join(left, right, "k", "at", "since").collect()), key=str)
    assert got == [(1, 5, "z"), (2, None, None), (3, 7, None), (3, 7, None), (4, None, None), (5, None, None), (6, None, None)]


def test_an_absurd_amount_stops_no_sum(spark):
    amounts = spark.createDataFrame([("10.25",), ("1e30",), ("1e400",), ("0.10",)], "t string").select(to_double("t").alias("v"))
    assert amounts.agg(sum_money("v")).first()[0] == 10.35
