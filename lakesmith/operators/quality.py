"""Data-quality rules with per-rule accounting.

Rules are declared as data: an ordered list of (name, failure predicate).  A
row counts against the first rule it fails, and every count comes from one
pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.operators.aggregate import unpivot_single_row


@dataclass(frozen=True)
class Rule:
    """A quality rule: rows where ``fails`` is true (or NULL) are dropped."""

    name: str
    fails: Column


def is_null(c: str) -> Column:
    return F.col(c).isNull()


def not_positive(c: str) -> Column:
    """NULL, NaN or <= 0."""
    return F.col(c).isNull() | F.isnan(F.col(c)) | (F.col(c) <= 0)


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Index (1-based) of the first rule a row fails; NULL when it passes all.

    A predicate that evaluates to NULL counts as a failure.
    """
    expr = None
    for i, rule in sorted(enumerate(rules, 1), reverse=True):
        nxt = F.lit(None).cast("int") if expr is None else expr
        expr = F.when(F.coalesce(rule.fails, F.lit(True)), F.lit(i)).otherwise(nxt)
    return expr


def tag_rules(df: DataFrame, rules: Sequence[Rule], out: str = "_failed_rule") -> DataFrame:
    return df.withColumn(out, first_failed_rule(rules))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep only rows passing every rule."""
    return tag_rules(df, rules).where(F.col("_failed_rule").isNull()).drop("_failed_rule")


def _total(count: str) -> Column:
    """Sum of per-key counts; 0 on an empty table."""
    return F.coalesce(F.sum(count), F.lit(0)).alias(count)


def rule_funnel(df: DataFrame, rules: Sequence[Rule], key: Sequence[str] | None = None,
                duplicate_rule: str = "duplicate") -> DataFrame:
    """Rows dropped by each rule, in order, with rows remaining after each step.

    Step 0 is the input.  When ``key`` is given a last step counts rows beyond
    one per key among the survivors.  The counts come from one aggregation:
    per key (map-side combined, so a hot key costs one partial row per task),
    then a global sum over the per-key rows.
    """
    tagged = tag_rules(df, rules)
    fails = [F.count_if(F.col("_failed_rule") == i).alias(f"r{i}") for i in range(1, len(rules) + 1)]
    kept = F.count_if(F.col("_failed_rule").isNull())
    if key:
        per_key = tagged.groupBy(*key).agg(*fails, kept.alias("kept"))
        totals = per_key.agg(
            *[_total(f"r{i}") for i in range(1, len(rules) + 1)],
            _total("kept"),
            F.count_if(F.col("kept") > 0).alias("keys"),
        )
    else:
        totals = tagged.agg(*fails, kept.alias("kept"), kept.alias("keys"))
    names = [r.name for r in rules] + ([duplicate_rule] if key else [])
    dropped = [F.col(f"r{i}") for i in range(1, len(rules) + 1)]
    if key:
        dropped.append(F.col("kept") - F.col("keys"))
    total = sum(dropped[1:], dropped[0]) + (F.col("keys") if key else F.col("kept"))
    steps = [F.struct(F.lit(0).alias("step"), F.lit("input").alias("rule"),
                      F.lit(0).cast("long").alias("rows_dropped"), total.alias("rows_remaining"))]
    remaining = total
    for i, (name, d) in enumerate(zip(names, dropped), 1):
        remaining = remaining - d
        steps.append(F.struct(F.lit(i).alias("step"), F.lit(name).alias("rule"),
                              d.cast("long").alias("rows_dropped"), remaining.alias("rows_remaining")))
    out = totals.select(F.inline(F.array(*steps)))
    return out.select(
        F.col("step").cast("int"), "rule", F.col("rows_dropped").cast("long"), F.col("rows_remaining").cast("long")
    )


def null_counts(df: DataFrame, columns: Sequence[str], by: str | None = None) -> DataFrame:
    """NULL count per column (a NaN is not NULL), optionally per group."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns] + [F.count(F.lit(1)).alias("_rows")]
    grouped = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    keep = [by] if by else []
    return unpivot_single_row(grouped, keep + ["_rows"], columns, "column_name", "null_count")


def completeness(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Non-NULL count per column per group."""
    aggs = [F.count(F.col(c)).alias(c) for c in columns] + [F.count(F.lit(1)).alias("_rows")]
    grouped = df.groupBy(by).agg(*aggs)
    return unpivot_single_row(grouped, [by, "_rows"], columns, "column_name", "filled")


@dataclass(frozen=True)
class Constraints:
    """Declared constraints of a source table."""

    key: str
    not_null: dict[str, Column]          # column -> violation predicate
    max_length: dict[str, int]           # column -> limit in characters


def constraint_violations(df: DataFrame, spec: Constraints) -> DataFrame:
    """Violation counts per (constraint, column): NOT NULL, text length and key.

    NOT NULL and length counts come from one aggregation; key duplicates from
    a per-key count (partially aggregated before the shuffle).
    """
    partial = []
    for c, bad in spec.not_null.items():
        partial.append(F.count_if(bad).alias(f"nn_{c}"))
    for c, limit in spec.max_length.items():
        partial.append(F.count_if(F.char_length(F.col(c)) > limit).alias(f"ml_{c}"))
    # One pass: per-key partial counts (combined map-side), then global sums.
    per_key = df.groupBy(spec.key).agg(*partial, F.count(F.lit(1)).alias("_n"))
    names = [f"nn_{c}" for c in spec.not_null] + [f"ml_{c}" for c in spec.max_length]
    both = per_key.agg(
        *[_total(n) for n in names],
        F.coalesce(F.sum(F.when(F.col(spec.key).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("pk"),
    )
    rows = (
        [F.struct(F.lit("not_null").alias("constraint"), F.lit(c).alias("column_name"),
                  F.lit(None).cast("int").alias("limit"), F.col(f"nn_{c}").cast("long").alias("violations"))
         for c in spec.not_null]
        + [F.struct(F.lit("max_length").alias("constraint"), F.lit(c).alias("column_name"),
                    F.lit(limit).cast("int").alias("limit"), F.col(f"ml_{c}").cast("long").alias("violations"))
           for c, limit in spec.max_length.items()]
        + [F.struct(F.lit("primary_key").alias("constraint"), F.lit(spec.key).alias("column_name"),
                    F.lit(None).cast("int").alias("limit"), F.col("pk").cast("long").alias("violations"))]
    )
    return both.select(F.inline(F.array(*rows)))


def key_uniqueness(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """Rows, column count and distinct keys of a table; the key defaults to
    the first column whose name ends with 'Key'."""
    key = key or next(c for c in df.columns if c.endswith("Key"))
    return df.agg(
        F.lit(name).alias("dimension"),
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.lit(key).alias("key_column"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    ).withColumn("is_unique", F.col("distinct_keys") == F.col("rows"))
