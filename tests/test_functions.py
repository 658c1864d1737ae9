"""Edge cases of the column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakesmith.functions.calendar import calendar_parts
from lakesmith.functions.parse import decimal_text_to_double, parse_date, parse_text_stamp, to_int_truncated
from lakesmith.functions.text import file_extension, fill_when, map_values, resolve_codes, title_case


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_stamps(spark):
    values = ["2024-03-05 10:00:00\r", "2024-03-05T10:00:00", "2024-03-05 10:00:00.123456",
              "2024-03-05T10:00:00Z", "not a stamp", "2024-02-30 10:00:00", None]
    got = _one(spark, values, parse_text_stamp)
    utc = dt.timezone.utc
    assert [g is not None for g in got] == [True, True, True, True, False, False, False]
    as_utc = [g.replace(tzinfo=None) if g else None for g in got]
    assert as_utc[0] == as_utc[1] == as_utc[3] == dt.datetime(2024, 3, 5, 10, 0)
    assert as_utc[2].microsecond == 123456
    del utc


def test_integer_truncation(spark):
    assert _one(spark, ["3", "3.0", "2.5", "x", " 4 ", None], to_int_truncated) == [3, 3, 2, None, 4, None]


def test_strict_dates(spark):
    got = _one(spark, ["02/30/2024", "3/5/2024", "03/05/2024"], lambda c: parse_date(c, "MM/dd/yyyy"))
    assert got == [None, None, dt.date(2024, 3, 5)]


def test_decimal_text_rejects_non_numbers(spark):
    got = _one(spark, ["$450,000", "POA", "studio", " 12.5 ", "-1", "NaN", ""], decimal_text_to_double)
    assert got == [None, None, None, 12.5, -1.0, None, None]


def test_no_show_spellings(spark):
    got = _one(spark, ["No-Show", "no-show", "NO SHOW", " No-show "], lambda c: title_case(c) == "No-show")
    assert got == [True, True, False, True]


def test_status_recoding(spark):
    usa = _one(spark, ["Under Contract", "active", None, "Active"],
               lambda c: F.when(c.isin("Active", "Sold"), c).otherwise("Other"))
    assert usa == ["Other", "Other", "Other", "Active"]
    europe = _one(spark, [" ACTIVE ", "withdrawn"],
                  lambda c: map_values(F.lower(F.trim(c)), {"active": "Active", "sold": "Sold"}, "Other"))
    assert europe == ["Active", "Other"]


def test_country_codes_pass_through(spark):
    got = _one(spark, ["GB", "gb", "SE"], lambda c: resolve_codes(c, {"GB": "United Kingdom"}))
    assert got == ["United Kingdom", "gb", "SE"]


def test_denial_reason(spark):
    df = spark.createDataFrame([("Denied", None), ("Paid", "late"), ("Denied", "dup")], "s string, r string")
    got = [r[0] for r in df.select(fill_when("r", F.col("s") == "Denied", "Reason not specified", "N/A")).collect()]
    assert got == ["Reason not specified", "N/A", "dup"]


def test_file_extensions(spark):
    got = _one(spark, ["a.b.csv", "notes.txt", "README", "x.tar.gz"], file_extension)
    assert got == ["csv", "txt", "unknown", "gz"]


def test_calendar_parts(spark):
    days = [dt.date(2024, 2, 29), dt.date(2024, 9, 30), dt.date(2024, 10, 1), dt.date(2024, 12, 30)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    parts = calendar_parts(F.col("d"))
    rows = df.select(*[v.alias(k) for k, v in parts.items()]).collect()
    assert rows[0]["IsMonthEnd"] and not rows[0]["IsQuarterEnd"]
    assert rows[1]["IsQuarterEnd"] and (rows[1]["FiscalYear"], rows[1]["FiscalQuarter"]) == (2024, 4)
    assert (rows[2]["FiscalYear"], rows[2]["FiscalQuarter"]) == (2025, 1)
    assert rows[3]["WeekOfYear"] == 1 and rows[3]["Year"] == 2024
    assert rows[0]["DayOfWeek"] == 5 and rows[0]["DayName"] == "Thursday" and rows[0]["QuarterName"] == "Q1 2024"
