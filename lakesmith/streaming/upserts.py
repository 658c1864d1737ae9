"""Keep a current table up to date from a stream of row versions.

The stream is aggregated per key with ``max`` over a struct whose first
fields are the version order, so the state store holds the newest version
of every key and an older version arriving late can never replace it.  In
update mode each micro-batch emits only the keys it changed; the sink writes
them into a folder named by the batch (epoch) id with overwrite, so a batch
replayed after a restart replaces its own output instead of duplicating it.
The current table is the newest epoch's row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def latest_per_key(stream: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Streaming aggregate: per key, the greatest version by ``order`` then the
    remaining ``columns`` in order (NULL lowest)."""
    rest = [c for c in columns if c != key and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_v")
    return stream.groupBy(key).agg(best).select(key, *[F.col(f"_v.{c}").alias(c) for c in list(order) + rest])


def epoch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch sink writing each batch to ``path/_epoch=<id>``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/_epoch={epoch_id}")
    return write


def run_to_completion(query_df: DataFrame, sink, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop (a restartable batch run
    of the stream; the same code runs continuously with another trigger)."""
    q: StreamingQuery = (query_df.writeStream.outputMode(output_mode).foreachBatch(sink)
                         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_view(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The newest epoch's row of every key in a change log."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(key).orderBy(F.col("_epoch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_epoch")


def upsert_stream(spark: SparkSession, stream: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                  table_path: str, checkpoint: str) -> DataFrame:
    """Run the keyed upsert stream and return the current table."""
    run_to_completion(latest_per_key(stream, key, order, columns), epoch_writer(table_path), checkpoint)
    return current_view(spark, table_path, key)


def compact(spark: SparkSession, log_path: str, key: str, out_path: str) -> DataFrame:
    """Write the current view of a change log to ``out_path`` as one epoch.

    Readers can switch to the compacted folder, and the stream can keep
    appending epochs after it; the log itself is left as it is.
    """
    current_view(spark, log_path, key).write.mode("overwrite").parquet(f"{out_path}/_epoch=0")
    return current_view(spark, out_path, key)
