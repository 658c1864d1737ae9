"""High-water-mark incremental loading.

A mark is the greatest modification stamp already loaded.  Reads compare the
bare stamp column with a literal so the filter reaches the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.sinks.tables import update_where

LOAD_ALL = dt.datetime(1900, 1, 1)

MARKS_SCHEMA = (
    "TableName string, LastWatermarkDate timestamp_ntz, SourceSystem string, "
    "LoadPattern string, CreatedDate timestamp_ntz, Notes string"
)


def get_watermark(control: DataFrame, table: str) -> dt.datetime:
    """One table's stored mark; 1900-01-01 (load everything) when absent.

    The control table holds one row per loaded table, so reading the mark
    moves one value to the driver.
    """
    row = control.where(F.col("TableName") == table).agg(F.max("LastWatermarkDate").alias("m")).first()
    mark = row["m"] if row is not None else None
    return mark if mark is not None else LOAD_ALL


def mark_literal(mark: dt.datetime, ntz: bool = True) -> Column:
    """A mark as a timestamp literal: wall-clock (NTZ) or a UTC instant."""
    text = mark.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if ntz:
        return F.lit(text).cast("timestamp_ntz")
    return F.lit(text + "Z").cast("timestamp")


def extract_since(df: DataFrame, col: str, low: Column) -> DataFrame:
    """Rows with ``col`` strictly above ``low``; NULL stamps are never read."""
    return df.where(F.col(col) > low)


def extract_window(df: DataFrame, col: str, low: Column, high: Column) -> DataFrame:
    """Rows with low < col <= high."""
    return df.where((F.col(col) > low) & (F.col(col) <= high))


def pending_rows(df: DataFrame, col: str, low: Column) -> Column:
    """Count of rows the next run would read, as an aggregate expression."""
    return F.count_if(F.col(col) > low)


def advance_watermark(control: DataFrame, table: str, batch_max: dt.datetime | None) -> DataFrame:
    """Control rows with ``table``'s mark raised to ``batch_max``.

    The new mark is the greater of the old one and the batch maximum; with no
    batch maximum (every row rejected) the old mark stays, so a mark never
    moves back.
    """
    if batch_max is None:
        return control
    raised = F.greatest(F.col("LastWatermarkDate"), mark_literal(batch_max))
    return update_where(control, F.col("TableName") == table, {"LastWatermarkDate": raised})
