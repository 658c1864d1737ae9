"""Readers for landing files and source databases.

Every reader declares its schema rather than inferring it, so reading never
costs an extra pass and a drifting file cannot change the table's types.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str],
             escape: str | None = None, multi_line: bool = False) -> DataFrame:
    """Header CSV, every column read as text and bound by position to ``columns``.

    Many files are read as one scan, split across tasks; with ``multi_line``,
    records may hold line breaks and each file is read by one task."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    reader = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE")
    if escape is not None:
        reader = reader.option("escape", escape)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_json(spark: SparkSession, path: str | Sequence[str], schema: str) -> DataFrame:
    """JSON files holding one array of flat objects each (one task per file)."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def parquet_types(spark: SparkSession, files: Sequence[str]) -> dict[str, StructType]:
    """The columns and types of each Parquet file, from its footer."""
    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)))


def read_parquet(spark: SparkSession, files: Sequence[str], schema: str) -> tuple[DataFrame, DataFrame]:
    """Parquet files whose column types differ, as one table of the types in ``schema``.

    Files with equal types are read together, each value as the type that its
    file holds, and then cast.  A value that does not fit is NULL, and so is a
    column that a file lacks.  Also returns the types found: ``column_name``,
    ``data_type`` (NULL where it is missing) and ``files``.
    """
    wanted = StructType.fromDDL(schema)
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for file, found in parquet_types(spark, files).items():
        groups.setdefault(found.json(), (found, []))[1].append(file)
    rows = spark.createDataFrame([], schema)
    report = []
    for found, members in groups.values():
        part = spark.read.schema(found).parquet(*members)
        rows = rows.unionByName(part.select(*[
            (F.col(f.name) if f.name in found.names else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in wanted]))
        report += [(f.name, found[f.name].dataType.simpleString() if f.name in found.names else None, len(members)) for f in wanted]
    types = spark.createDataFrame(report, "column_name string, data_type string, files long")
    return rows, types.groupBy("column_name", "data_type").agg(F.sum("files").alias("files"))


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """A relational table read over JDBC.

    With a numeric partition ``column`` and its bounds, the read is split
    into ``partitions`` range queries run in parallel; filters written on the
    returned frame are pushed into those queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if column is not None:
        reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Manifest of a landing folder: path, modificationTime, length.

    The ``binaryFile`` source lists files in parallel; only metadata columns
    are selected, so no file content is read.  Spark skips zero-byte files and
    names starting with '_' or '.', so a manifest from another lister can be
    passed to the router instead when those must be seen too.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(folder).select("path", "modificationTime", "length")


def list_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of every file under ``folder``, those included that Spark's own
    lister skips: path below the folder, modificationTime (UTC), length and
    the ``location`` to read it from.

    Only names, times and sizes come to the driver, as when Spark plans a scan.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = store.makeQualified(root).toString().rstrip("/") + "/"
    found, rows = store.listFiles(root, True), []
    while found.hasNext():
        f = found.next()
        location = f.getPath().toString()
        stamp = dt.datetime.fromtimestamp(f.getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None)
        rows.append((location[len(base):], stamp, f.getLen(), location))
    return spark.createDataFrame(rows, "path string, modificationTime timestamp_ntz, length long, location string")


def file_location() -> Column:
    """Where a row was read from, spelled like ``location`` in a manifest."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return plain_location(path)


def plain_location(path: Column) -> Column:
    """A path with one spelling of the slashes after its scheme."""
    return F.regexp_replace(path, "^([a-z0-9]+):/+", "$1:/")


def visible_copy(spark: SparkSession, location: str, folder: str) -> str:
    """Copy a file whose name Spark's readers skip to a name they read."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = jvm.org.apache.hadoop.fs.Path(location)
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{uuid.uuid4().hex}-{source.getName()}")
    store = target.getFileSystem(conf)
    jvm.org.apache.hadoop.fs.FileUtil.copy(source.getFileSystem(conf), source, store, target, False, conf)
    return store.makeQualified(target).toString()
