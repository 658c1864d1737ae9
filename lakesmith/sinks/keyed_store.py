"""A stored table that keyed increments are merged into.

The table is cut into buckets by a hash of its key.  A small increment is only
written beside them; reading takes the newest row of each key.  Once the changes
have grown to a tenth of the table they are folded in: the buckets that hold a
changed key are written anew, as a new version beside the old files.

What makes a merge count is one small row written last: the load mark, the
current version of every bucket and the increments not folded in yet.  A stop
before it leaves table and mark as they were.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.dedup import dedup_latest
from lakesmith.operators.incremental import LOAD_ALL
from lakesmith.sinks.tables import read_table, upsert, write_append, write_overwrite
from lakesmith.workspace import Workspace

STATE_SCHEMA = "run int, mark timestamp_ntz, versions array<int>, changes array<int>, base_rows long, changed_rows long"
#: Rows that a bucket is made for: one task sorts and writes it.  A table that outgrows its buckets twofold gets more.
BUCKET_ROWS = 200_000
#: Changed rows, as a share of the table, from which on they are folded in.
FOLD_SHARE = 0.1


@dataclass(frozen=True)
class State:
    """Number of the last complete run and its mark, each bucket's version (0:
    empty), the runs whose changes lie beside the buckets, and the rows of both."""

    run: int = 0
    mark: dt.datetime = LOAD_ALL
    versions: tuple[int, ...] = ()
    changes: tuple[int, ...] = ()
    base_rows: int = 0
    changed_rows: int = 0


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class KeyedStore:
    """The table ``layer``/``name`` of a workspace with one row per ``key`` and a fixed schema."""

    spark: SparkSession
    ws: Workspace
    layer: str
    name: str
    key: str
    schema: str

    @property
    def table_path(self) -> str:
        return self.ws.table(self.layer, self.name)

    @property
    def state_path(self) -> str:
        return self.ws.table("control", f"{self.name}_state")

    @property
    def changes_path(self) -> str:
        return self.ws.table(self.layer, f"{self.name}_changes")

    def state(self) -> State:
        states = read_table(self.spark, self.state_path, STATE_SCHEMA)
        last = states.orderBy(F.desc("run")).first() if states is not None else None
        if not last:
            return State()
        return State(last["run"], last["mark"], tuple(last["versions"]), tuple(last["changes"] or ()),
                     last["base_rows"] or 0, last["changed_rows"] or 0)

    def table(self) -> DataFrame:
        """The current rows."""
        state = self.state()
        base = self.bucket_files(state).drop("_version", "_bucket")
        if not state.changes:
            return base
        return upsert(base, self.changed_rows(state.changes), [self.key], large=state.changed_rows > BUCKET_ROWS)

    def changed_rows(self, runs: tuple[int, ...]) -> DataFrame:
        """The newest row of each key that was merged in one of ``runs``."""
        rows = self.spark.read.schema(f"{self.schema}, _run int").parquet(self.changes_path)
        return dedup_latest(rows.where(F.col("_run").isin(list(runs))), [self.key], ["_run"]).drop("_run")

    def bucket_files(self, state: State | None = None, only: set[int] | None = None) -> DataFrame:
        """Of each bucket, or of some, the files of its current version."""
        versions = (state or self.state()).versions
        schema = f"{self.schema}, _version int, _bucket int"
        chosen = [b for b, v in enumerate(versions) if v and (only is None or b in only)]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        current = F.lit(False)
        for version in sorted({versions[b] for b in chosen}):
            of_version = [b for b in chosen if versions[b] == version]
            current = current | ((F.col("_version") == version) & F.col("_bucket").isin(of_version))
        return self.spark.read.schema(schema).parquet(self.table_path).where(current)

    def merge(self, batch: DataFrame) -> State:
        """Write what ``batch``, with one row per key, changes.

        Returns the state that counts once :meth:`commit` has it.  Files that a
        stopped run left behind are overwritten.
        """
        state = self.state()
        run = state.run + 1
        if not state.base_rows:
            return self._folded(replace(state, run=run, changed_rows=batch.count()), batch)
        write_overwrite(batch, f"{self.changes_path}/_run={run}")
        rows = self.changed_rows((run,)).count()
        merged = replace(state, run=run, changes=(*state.changes, run), changed_rows=state.changed_rows + rows)
        return self._folded(merged, self.changed_rows(merged.changes)) if merged.changed_rows > FOLD_SHARE * state.base_rows else merged

    def fold(self) -> None:
        """Fold all changes into the buckets now."""
        state = self.state()
        if state.changes:
            self.commit(self._folded(replace(state, run=state.run + 1), self.changed_rows(state.changes)), state.mark)

    def _all_rows(self, state: State, changes: DataFrame) -> DataFrame:
        """The rows of all buckets with ``changes`` merged in."""
        base = self.bucket_files(state).drop("_version", "_bucket")
        return upsert(base, changes, [self.key], large=True) if state.base_rows else base.unionByName(changes)

    def _folded(self, state: State, changes: DataFrame) -> State:
        versions = state.versions
        needed = -(-(state.base_rows + state.changed_rows) // BUCKET_ROWS)
        if needed > 2 * len(versions):
            versions = (0,) * needed
            merged = self._all_rows(state, changes).withColumn("_bucket", bucket_of(self.key, needed))
            touched = set(range(needed))
        else:
            batch = changes.withColumn("_bucket", bucket_of(self.key, len(versions)))
            touched = {r[0] for r in batch.select("_bucket").distinct().collect()}
            merged = upsert(self.bucket_files(state, touched).drop("_version"), batch, [self.key], large=True)
        # By number, not by hash: a hash would give some tasks several buckets and others none.
        (merged.repartitionById(len(versions), F.col("_bucket")).write.mode("overwrite").partitionBy("_bucket")
         .parquet(f"{self.table_path}/_version={state.run}"))
        folded = replace(state, versions=tuple(state.run if b in touched else v for b, v in enumerate(versions)),
                         changes=(), changed_rows=0)
        return replace(folded, base_rows=self.bucket_files(folded).count())

    def commit(self, state: State, mark: dt.datetime) -> None:
        """Make merged rows and a new mark count, together."""
        row = (state.run, mark, list(state.versions), list(state.changes), state.base_rows, state.changed_rows)
        write_append(self.spark.createDataFrame([row], STATE_SCHEMA), self.state_path)
