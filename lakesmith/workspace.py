"""Where jobs keep the tables they write.

Tables live under the shared folder named by the session setting
``spark.checkpoint.dir``: every executor can read it, so written tables and
checkpoints survive the loss of an executor.  A local session that has no such
setting gets a fresh folder of its own; a cluster session without it is an
error, because a machine-local folder would not be shared.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, taken from the session."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        root = current.rsplit("/", 1)[0] if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="lakesmith-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A root folder holding one table per (layer, name)."""

    root: str

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Workspace":
        """A new, empty workspace for one run of ``job``."""
        return cls(f"{shared_root(spark)}/lakesmith/{job}/{uuid.uuid4().hex}")

    def table(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"


_RUN = uuid.uuid4().hex


def intermediate_path(spark: SparkSession) -> str:
    """A new path for an intermediate table, in this process's own folder."""
    return f"{shared_root(spark)}/lakesmith/intermediate/{_RUN}/{uuid.uuid4().hex}"


def discard_intermediates(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has written.

    Call it at the end of a job, once its results are stored: frames that were
    returned but not written yet still read these tables.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{shared_root(spark)}/lakesmith/intermediate/{_RUN}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` once as a Parquet table in the shared
    folder and reading it back.

    Unlike an eager ``checkpoint()``, which computes the plan once to count
    and again to save, this computes it once; the written files also give the
    optimizer real sizes for later join planning, and they survive the loss
    of any executor.
    """
    spark = df.sparkSession
    path = intermediate_path(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


_shipped: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable in executor Python workers.

    Functions run by ``mapInPandas`` or ``applyInPandas`` are imported by
    module name on the executors, so their package must travel with the job:
    once per session it is zipped and handed to Spark, which sends the archive
    to every executor, including those that join later.
    """
    key = (id(spark.sparkContext), package.__name__)
    if key in _shipped:
        return
    src = os.path.dirname(package.__file__)
    archive = os.path.join(tempfile.mkdtemp(prefix="lakesmith-package-"), f"{package.__name__}.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(src):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(src)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(key)
