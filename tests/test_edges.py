"""Values and inputs at the edges, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakesmith.catalog import streams
from lakesmith.functions.parse import to_double, to_int_truncated
from lakesmith.operators.aggregate import avg_exact, sum_money
from lakesmith.operators.quality import Rule, constraint_violations, is_null, rule_funnel
from lakesmith.plans import shipments as sh
from lakesmith.plans.healthcare import fact_claims
from lakesmith.sinks.layout import _bucket, cluster_rewrite
from lakesmith.workspace import Workspace, discard_intermediates, materialize


def test_amounts_are_rounded_after_the_sum(spark):
    df = spark.createDataFrame([(0.004,), (0.004,), (0.004,), (None,)], "v double")
    assert df.agg(sum_money("v"), avg_exact("v", 2, as_money=True)).first() == (0.01, 0.0)
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.005,)], "v double")
    assert df.agg(sum_money("v")).first()[0] == 1.01


def test_only_numbers_are_numbers(spark):
    texts = ["12d", "7F", "1e3", " 5.5 ", "-.5", "NaN", "Infinity", "", "N/A", "1,250.00", None, "3.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(to_double("t"), to_int_truncated("t")).collect()]
    assert got == [(None, None), (None, None), (1000.0, 1000), (5.5, 5), (-0.5, 0), *[(None, None)] * 6, (3.0, 3)]


def test_counts_on_an_empty_table_are_zero(spark):
    empty = spark.createDataFrame([], "k string, v int")
    funnel = rule_funnel(empty, [Rule("no_value", is_null("v"))], key=["k"]).collect()
    assert [(r.rule, r.rows_dropped, r.rows_remaining) for r in funnel] == [("input", 0, 0), ("no_value", 0, 0), ("duplicate", 0, 0)]
    logs = spark.createDataFrame([], ", ".join(f"{c} string" for c in sh.SHIPMENT_COLUMNS))
    assert {r.violations for r in constraint_violations(logs, sh.shipment_constraints()).collect()} == {0}


def test_clustering_tells_long_common_prefixes_apart(spark, tmp_path):
    bounds = ["France", "United Kingdom", "United States"]
    df = spark.createDataFrame([(c,) for c in [*bounds, "United Kingdom of", None, "A"]], "c string")
    assert [r[0] for r in df.select(_bucket(F.col("c"), bounds)).collect()] == [0, 1, 2, 2, 0, 0]
    rows = spark.createDataFrame([(("United Kingdom", "United States")[i % 2], i) for i in range(400)], "Country string, v int").repartition(4)
    cluster_rewrite(rows, ["Country"], 2).write.parquet(str(tmp_path / "t"))
    files = spark.read.parquet(str(tmp_path / "t")).groupBy(F.input_file_name()).agg(F.count_distinct("Country").alias("n"))
    assert {r.n for r in files.collect()} == {1}


def test_clustering_a_million_rows_takes_several_tasks(spark):
    files = cluster_rewrite(spark.range(1_000_000), ["id"]).groupBy(F.spark_partition_id()).count().collect()
    assert len(files) == 3 and max(r["count"] for r in files) < 500_000


def test_fact_rows_carry_the_keys_of_their_dimensions(spark):
    day = dt.date(2024, 3, 1)
    claims = spark.createDataFrame(
        [("c1", "p1", "d1", "f1", day, 10.004, 9.0, 1.0, 0.5), ("c2", "p2", None, "f1", None, 5.0, 5.555, 0.0, 0.551)],
        "ClaimID string, PatientID string, ProviderID string, FacilityID string, ServiceDate date, BilledAmount double, "
        "ApprovedAmount double, DeniedAmount double, PatientResponsibility double")
    for c in ("LengthOfStay", "ClaimLagDays", "ClaimStatus", "IsDenied", "DenialReason", "CPTCode", "CPTDescription", "ProcedureCategory",
              "DiagnosisCode", "DiagnosisDescription", "ICD10_Valid", "IsInpatient", "SubmissionDate", "ProcessedDate"):
        claims = claims.withColumn(c, F.lit(None).cast("string"))
    dim = lambda rows, name: spark.createDataFrame(rows, f"{name}ID string, {name}Key long")
    fact = fact_claims(claims, dim([("p1", 11), ("p3", 13)], "Patient"), dim([("d1", 21)], "Provider"), dim([("f1", 31)], "Facility"),
                       spark.createDataFrame([(day, 20240301)], "FullDate date, DateKey int"), dt.datetime(2025, 1, 1))
    got = {r.ClaimID: (r.PatientKey, r.ProviderKey, r.FacilityKey, r.DateKey, r.NetRevenueAmount) for r in fact.collect()}
    assert got == {"c1": (11, 21, 31, 20240301, 8.5), "c2": (None, None, 31, None, 5.0)}


@pytest.mark.parametrize("as_folder", [True, False])
def test_streams_read_tables_stored_either_way_and_resume(spark, data_dir, tmp_path, as_folder):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/shipment_logs.parquet")
    table = tmp_path / "shipment_logs.parquet"
    if as_folder:
        rows.repartition(3).write.parquet(str(table))
    else:
        rows.toPandas().to_parquet(table, coerce_timestamps="us")
    ws = Workspace.for_run(spark, "test_stream_folder")
    first = streams.stream_shipment_upserts(spark, str(tmp_path), ws)
    assert first.count() == sh.latest_per_shipment(sh.clean(rows)).count()
    assert streams.stream_shipment_upserts(spark, str(tmp_path), ws).count() == first.count()


def test_only_own_intermediate_tables_are_discarded(spark, tmp_path):
    kept = Workspace.for_run(spark, "test_kept").table("gold", "t")
    spark.range(3).write.parquet(kept)
    table = materialize(spark.range(5))
    assert table.count() == 5
    discard_intermediates(spark)
    with pytest.raises(Exception):
        spark.read.parquet(*table.inputFiles())
    assert spark.read.parquet(kept).count() == 3
    assert materialize(spark.range(5)).count() == 5
