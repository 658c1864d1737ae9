"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE = 1 << 40


def bounded_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer.

    Rows are chosen by a hash of ``keys``, alike in every run.  Each task
    sends only its share; if repeated keys bring more, twice ``rows`` come.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(RANGE)) < int(RANGE * rows / total)).limit(2 * rows)
