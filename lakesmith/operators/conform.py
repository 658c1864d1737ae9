"""Conforming a source to a target schema: rename, drop, cast, pad, union."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Source names to unified names; names not in the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns; missing names are ignored."""
    return df.drop(*columns)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast per column; a bad value becomes NULL and the row stays."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})


def pad_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add typed NULL columns the source lacks."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in schema.items() if c not in df.columns})


def convert_unit(c, factor: str, scale: int) -> Column:
    """Multiply by an exact factor and round half up, e.g. square metres to
    square feet with factor '10.764' and scale 1."""
    col = F.col(c) if isinstance(c, str) else c
    exact = col.try_cast("decimal(30,10)") * F.lit(factor).cast("decimal(20,10)")
    return F.round(exact, scale).cast("double")


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns a source lacks are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
