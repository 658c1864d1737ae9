"""Calendar expressions for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_parts(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date column, in dimension column order.

    DayOfWeek counts Sunday as 1; WeekOfYear is the ISO week; the fiscal year
    starts on 1 October, so a date's fiscal year and quarter are those of the
    date three months later.
    """
    fiscal = F.add_months(d, 3)
    return {
        "FullDate": d,
        "DateKey": F.date_format(d, "yyyyMMdd").cast("int"),
        "Year": F.year(d),
        "Month": F.month(d),
        "MonthName": F.date_format(d, "MMMM"),
        "MonthShort": F.date_format(d, "MMM"),
        "Quarter": F.quarter(d),
        "QuarterName": F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")),
        "DayOfWeek": F.dayofweek(d),
        "DayName": F.date_format(d, "EEEE"),
        "DayShort": F.date_format(d, "EEE"),
        "WeekOfYear": F.weekofyear(d),
        "IsWeekend": F.dayofweek(d).isin(1, 7),
        "IsMonthEnd": d == F.last_day(d),
        "IsQuarterEnd": (d == F.last_day(d)) & F.month(d).isin(3, 6, 9, 12),
        "FiscalYear": F.year(fiscal),
        "FiscalQuarter": F.quarter(fiscal),
    }


def date_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi", out: str = "FullDate") -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive of a one-row bounds frame.

    The spine grows with the calendar span, not with the data, so generating
    it in one task is cheap.  No row comes out when either bound is NULL.
    """
    ok = bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    return ok.select(F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 DAY"))).alias(out))
