"""Writing tables: overwrite, append, slice replacement, keyed upsert.

Tables are Parquet folders.  A job never overwrites a folder it is reading:
an upsert writes its result to a new folder chosen by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when there is none yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def write_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace all rows and the schema of the table at ``path``; return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast ``df`` to a DDL schema, adding missing columns as NULL."""
    struct = DataType.fromDDL(schema)
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in struct.fields
    ])


def write_append(df: DataFrame, path: str, schema: str | None = None) -> None:
    """Append rows; with ``schema`` every batch is written with the same types."""
    (conform(df, schema) if schema else df).write.mode("append").parquet(path)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read an appended table, merging schemas so columns added later read as NULL."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def replace_slice(df: DataFrame, path: str, column: str, value: str) -> None:
    """Idempotent reload of one slice of a table partitioned by ``column``.

    Only the slice's partition folder is overwritten, so the other slices stay
    and a rerun leaves no duplicates.  An empty ``df`` leaves the slice empty.
    """
    (df.where(F.col(column) == value).drop(column)
       .write.mode("overwrite").parquet(f"{path}/{column}={value}"))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str], large: bool = False) -> DataFrame:
    """MERGE without a table format: matched keys take the source row, new
    keys are inserted, nothing is deleted.  ``source`` must hold one row per key.

    The anti-join shuffles (or, for a small batch, broadcasts) on the keys.
    A ``large`` batch is always shuffled: Spark judges it by the size of its
    packed files, and millions of keys would be copied to every task.
    """
    if target is None:
        return source
    changed = source.select(*keys)
    kept = target.join(changed.hint("shuffle_hash") if large else changed, list(keys), "left_anti")
    return kept.unionByName(source)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows matching ``predicate``."""
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})


def ensure_table(spark: SparkSession, path: str, schema: str, seed: DataFrame | None = None) -> DataFrame:
    """Create the table if missing; seed it only when it has no rows.

    Running it again changes nothing.
    """
    current = read_table(spark, path)
    if current is not None and not current.isEmpty():
        return current
    rows = seed if seed is not None else spark.createDataFrame([], schema)
    conform(rows, schema).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
