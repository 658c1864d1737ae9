"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def skew_split_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                    hot_fraction: float = 0.001) -> DataFrame:
    """Join ``left`` to ``right`` (one row per key) on ``key``, splitting hot keys.

    A key is hot when it holds at least ``hot_fraction`` of the left rows, so
    there are at most ``1 / hot_fraction`` hot keys: that bounded list, and
    the right rows of those keys, are broadcast, and the hot left rows join
    them map-side without a shuffle.  Left rows with a NULL key can match
    nothing and bypass the join.  Only the remaining rows are shuffled on the
    key, so no reducer receives a hot key's rows.  ``how`` is 'left' or
    'inner'.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    total = left.count()
    threshold = max(1, int(total * hot_fraction))
    counts = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") >= threshold).select(key)

    keyed = left.where(F.col(key).isNotNull())
    hot_left = keyed.join(F.broadcast(hot), key, "left_semi")
    cold_left = keyed.join(F.broadcast(hot), key, "left_anti")
    hot_right = right.join(F.broadcast(hot), key, "left_semi")

    joined = cold_left.join(right, key, how).unionByName(hot_left.join(F.broadcast(hot_right), key, how))
    if how == "left":
        extra = [c for c in right.columns if c != key]
        nulls = left.where(F.col(key).isNull()).withColumns(
            {c: F.lit(None).cast(right.schema[c].dataType) for c in extra})
        joined = joined.unionByName(nulls)
    return joined


def as_of_join(left: DataFrame, right: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Give each left row the ``right`` row of its key that held at the time ``at``.

    That is the one with the latest ``since`` not after ``at``; of several with
    one ``since`` the greatest counts.  Left rows without one stay, with NULLs.
    Right rows with a NULL key or ``since`` never match.

    Only the distinct (key, time) pairs of ``left`` are sorted with the right
    rows, so a key with very many rows at a bounded number of times, such as
    days, stays small there.  The result is then joined back on both columns.
    """
    columns = [c for c in right.columns if c != key]
    moments = left.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, F.col(at).alias("_at")).distinct()
    valid = right.where(F.col(key).isNotNull() & F.col(since).isNotNull()).groupBy(key, F.col(since).alias("_at")).agg(
        F.max(F.struct(*columns)).alias("_valid"))
    events = valid.withColumn("_asked", F.lit(False)).unionByName(
        moments.withColumns({"_valid": F.lit(None).cast(valid.schema["_valid"].dataType), "_asked": F.lit(True)}))
    so_far = Window.partitionBy(key).orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (events.withColumn("_valid", F.last("_valid", ignorenulls=True).over(so_far)).where("_asked")
             .select(F.col(key).alias("_key"), "_at", "_valid"))
    return left.join(found, (F.col(key) == F.col("_key")) & (F.col(at) == F.col("_at")), "left").select(
        *[left[c] for c in left.columns], *[F.col("_valid")[c].alias(c) for c in columns])
