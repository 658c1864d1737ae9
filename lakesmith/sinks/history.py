"""Row history: versions, as-of reads and expiry over an append-only table.

A history holds every written state of each key with the time it was
written.  Reading it as of a time keeps the newest state per key at or
before that time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.operators.dedup import dedup_latest


def load_history(history: DataFrame, version_col: str, n: int) -> DataFrame:
    """The n newest versions with the rows written by each, newest first."""
    per_version = history.groupBy(version_col).agg(F.count(F.lit(1)).alias("rows_written"))
    w = Window.orderBy(F.col(version_col).desc())
    top = per_version.orderBy(F.col(version_col).desc()).limit(n)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def read_as_of(history: DataFrame, keys: Sequence[str], time_col: str, ts: Column,
               tiebreak: Sequence[str] = ()) -> DataFrame:
    """The table as it stood at ``ts``: newest state per key at or before it."""
    return dedup_latest(history.where(F.col(time_col) <= ts), keys, [time_col, *tiebreak])


def expire_history(history: DataFrame, keys: Sequence[str], time_col: str, cutoff: Column) -> DataFrame:
    """Drop states superseded at or before ``cutoff``.

    A state stays when the key's next state is absent or later than the
    cutoff: that is every state after the cutoff, plus each key's newest
    state at or before it.  So every as-of read at or after the cutoff is
    unchanged.  The newest-state pick is a window group limit, reduced
    before the shuffle, so a key with many states does not load one task.
    The time column must be unique per key.
    """
    recent = history.where(F.col(time_col) > cutoff)
    newest_before = dedup_latest(history.where(F.col(time_col) <= cutoff), keys, [time_col])
    return recent.unionByName(newest_before)
