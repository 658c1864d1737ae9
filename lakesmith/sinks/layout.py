"""File layout: clustered rewrites and table detail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.workspace import materialize

BUCKET_BITS = 8


#: Rows whose values give the bucket bounds.
SAMPLED_ROWS = 20_000


def _order_key(df: DataFrame, name: str) -> Column:
    """Texts as they are; numbers and times as doubles of the same order."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def _bucket(key: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` lie below ``key``, by binary search; 0 for NULL."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key > F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds)).cast("long")


def cluster_rewrite(df: DataFrame, columns: Sequence[str], n_files: int | None = None,
                    rows_per_file: int = 400_000) -> DataFrame:
    """Reorder rows on a Z-order curve over ``columns`` into ``n_files`` files
    (by default one per ``rows_per_file`` rows).

    Each column is cut into 2**8 buckets at the quantiles of a sample of about
    ``SAMPLED_ROWS`` rows, comparing whole values; the bucket numbers' bits are
    interleaved into one Z-value, and rows are range-partitioned and sorted on
    it.  Rows close on every column land in the same file, so per-file
    min/max ranges narrow and scans can skip files.  Rows are unchanged.
    The input is read twice (sample, then the rewrite), so it is written once first.
    """
    df = materialize(df)
    rows = df.count()  # of a written table, this reads only Parquet footers
    n_files = n_files or max(1, -(-rows // rows_per_file))
    keys = [_order_key(df, c) for c in columns]
    sample = df.sample(min(1.0, SAMPLED_ROWS / max(rows, 1)), seed=42).select(
        *[k.alias(f"_k{i}") for i, k in enumerate(keys)]).collect()
    keyed = df
    for i, key in enumerate(keys):
        values = sorted(r[i] for r in sample if r[i] is not None)
        cuts = sorted({values[len(values) * q >> BUCKET_BITS] for q in range(1, 1 << BUCKET_BITS)} if values else ())
        keyed = keyed.withColumn(f"_b{i}", _bucket(key, cuts))
    z = F.lit(0).cast("long")
    for bit in range(BUCKET_BITS):
        for i in range(len(columns)):
            z = z.bitwiseOR(F.shiftleft(F.col(f"_b{i}").bitwiseAND(1 << bit), bit * (len(columns) - 1) + i))
    # A hash of the row breaks ties, so rows sharing one Z-value can still be
    # spread over several files instead of all landing in one task.
    out = keyed.withColumns({"_z": z, "_h": F.xxhash64(*[F.col(c) for c in df.columns])})
    return (out.repartitionByRange(n_files, "_z", "_h").sortWithinPartitions("_z", *columns)
            .select(*df.columns))


def table_detail(table: DataFrame, name: str) -> DataFrame:
    """File count, bytes and rows of a table read from Parquet files."""
    files = (
        table.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        .groupBy("f").agg(F.first("s").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    return files.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("files"),
        F.sum("s").cast("long").alias("size_bytes"),
        F.sum("n").cast("long").alias("rows"),
    )
