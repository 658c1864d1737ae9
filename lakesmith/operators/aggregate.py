"""Aggregation helpers: exact rounding, shares, counts by value, top-k."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Wide enough to sum amounts exactly; rounding comes after the sum.
MONEY = "decimal(28,10)"


def money(c) -> Column:
    """A double amount as an exact decimal, free of binary noise, for exact sums.

    Amounts of 10**18 or more are NULL: one absurd value stops no report.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY)


def round_half_up(c: Column, scale: int) -> Column:
    """Round a decimal half away from zero, then return a double."""
    return F.round(c, scale).cast("double")


def sum_money(c) -> Column:
    """Exact sum of an amount column, rounded to cents, as a double."""
    return round_half_up(F.sum(money(c)), 2)


def avg_exact(c, scale: int, as_money: bool = False) -> Column:
    """Mean computed from an exact decimal sum, rounded half up; NULL if no value."""
    col = F.col(c) if isinstance(c, str) else c
    value = money(col) if as_money else col.cast("decimal(20,0)")
    return round_half_up(F.try_divide(F.sum(value), F.count(col).cast("decimal(20,0)")), scale)


def pct(num: Column, den: Column, scale: int = 1) -> Column:
    """100 x num / den rounded half up; NULL when den is 0 or NULL."""
    n = num.cast("decimal(20,0)") * 100
    d = den.cast("decimal(20,0)")
    return round_half_up(F.try_divide(n, F.when(d != 0, d)), scale)


def value_counts(df: DataFrame, dimensions: Sequence[str], count_name: str) -> DataFrame:
    """Rows per distinct value of each column, stacked as (dimension, value, n).

    NULL is a value of its own.  One grouping over (dimension, value) after an
    explode of the few columns, so the data is read once.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    return (
        df.select(F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def share_of_total(df: DataFrame, count_col: str, out: str = "share_pct", scale: int = 1) -> DataFrame:
    """Each group's count as a percentage of all rows.

    Runs on aggregated rows (one per group), so the unpartitioned total is
    over the group table, never over raw rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, pct(F.col(count_col), total, scale))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows by a total order, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of k rows per partition; the rank is added to the k rows only.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank, F.row_number().over(w).cast("int"))


def unpivot_single_row(df: DataFrame, keep: Sequence[str], columns: Sequence[str],
                       name_col: str, value_col: str) -> DataFrame:
    """Turn one column per measure into one row per measure."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("long").alias(value_col))
                      for c in columns])
    return df.select(*keep, F.inline(pairs))


#: Share of a group's values on each side of its middle that may be sorted.
MEDIAN_MARGIN = 0.001


def exact_median(df: DataFrame, keys: Sequence[str], value: str, count_name: str, out: str) -> DataFrame:
    """The number of values and their exact median per group, however large a group is.

    A mergeable sketch gives bounds close around each middle.  Values below
    them are only counted; the few distinct ones between them are sorted.  NULL
    values don't count; a group without any other has no row.
    """
    known = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    around = F.array(*(F.lit(p) for p in (0.5 - MEDIAN_MARGIN, 0.5 + MEDIAN_MARGIN)))
    # Ten times finer than the margin, so that the middle can't lie outside.
    bounds = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                      F.percentile_approx("_v", around, int(10 / MEDIAN_MARGIN)).alias("_around"))
    same_group = reduce(lambda a, b: a & b, [known[k].eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)])
    bounded = known.join(bounds.withColumnsRenamed({k: f"_key{i}" for i, k in enumerate(keys)}), same_group)
    low, high = F.col("_around")[0], F.col("_around")[1]
    near = bounded.where(F.col("_v") <= high).groupBy(*keys, "_n", F.when(F.col("_v") >= low, F.col("_v")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_same"))
    so_far = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("_last", F.sum("_same").over(so_far))
    middle = lambda place: F.min(F.when(F.col("_last") >= place, F.col("_v")))
    return ranked.groupBy(*keys, F.col("_n").alias(count_name)).agg(
        ((middle(F.floor((F.col("_n") + 1) / 2)) + middle(F.floor(F.col("_n") / 2) + 1)) / 2).alias(out))
