"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one task sorts at a time.
TASK_ROWS = 200_000


def spread_rows(df: DataFrame, key: str) -> DataFrame:
    """``df`` in ranges of ``key`` of about ``TASK_ROWS`` rows, however large the files it is read from.

    A key with many rows goes on in the next ranges.  ``df`` is a written table:
    counting it reads only Parquet footers.
    """
    ranges = -(-df.count() // TASK_ROWS)
    return df.repartitionByRange(ranges, F.col(key), F.xxhash64(*df.columns)) if ranges > 1 else df


def latest_first(columns: Sequence[str]) -> list[Column]:
    """Descending order on each column with NULL lowest (sorted last)."""
    return [F.col(c).desc_nulls_last() for c in columns]


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL lowest), then by the
    remaining columns in their order, so the choice is total and repeatable.

    Spark plans ``row_number() == 1`` as a window group limit that also runs
    before the shuffle, so each map task forwards at most one row per key and
    a key with many versions does not flood one reducer.
    """
    rest = [c for c in df.columns if c not in set(keys) | set(order)]
    w = Window.partitionBy(*keys).orderBy(*latest_first(list(order) + rest))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
