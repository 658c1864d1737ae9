"""Dense surrogate keys without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.workspace import intermediate_path


def surrogate_key(df: DataFrame, natural_key: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..n in ascending ``natural_key`` order (binary string order).

    Rows are range-partitioned on the natural key, sorted inside each
    partition and written once; output files are numbered in partition
    order, so a file's rows all follow the rows of earlier files.  A small
    table with one row per file gives each file its starting offset, and the
    key is that offset plus the row's index inside its file.  No step gathers
    the rows in one task, and the keys do not depend on how the input was
    partitioned.  The natural key must be unique.
    """
    spark = df.sparkSession
    order = F.col(natural_key).asc_nulls_last()
    # Without an explicit count, adaptive execution may merge adjacent range
    # partitions of a small input; merging keeps the order, so keys stay dense.
    ranged_df = df.repartitionByRange(partitions, order) if partitions else df.repartitionByRange(order)
    path = intermediate_path(spark)
    (ranged_df
       .sortWithinPartitions(F.col(natural_key).asc_nulls_last())
       .write.option("maxRecordsPerFile", 0).parquet(path))
    ranged = spark.read.parquet(path)
    # Files are named part-<task>-<uuid>-c<sequence>: task order, then file order.
    name = F.col("_metadata.file_name")
    file_order = (F.regexp_extract(name, r"^part-(\d+)", 1).cast("long") * 1_000_000
                  + F.coalesce(F.regexp_extract(name, r"-c(\d+)", 1).try_cast("long"), F.lit(0)))
    located = ranged.select("*", file_order.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row per written file: bounded by the partition count, not the data.
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = per_file.select("_file", (F.sum("_n").over(upto) - F.col("_n")).alias("_offset"))
    keyed = located.join(F.broadcast(offsets), "_file").withColumn(out, (F.col("_offset") + F.col("_row") + 1).cast("long"))
    return keyed.select(out, *df.columns)
