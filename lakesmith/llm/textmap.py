"""Adding columns computed in Python from one text column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lakesmith
from lakesmith.workspace import ship_package


def map_text(df: DataFrame, text: str, compute: Callable[[Sequence[str | None]], Iterable[tuple]],
             fields: str, keep_text: bool = False) -> DataFrame:
    """``df`` with the columns named in ``fields`` (a DDL string), without ``text`` unless it is kept.

    ``compute`` gets the texts of one Arrow batch and yields one tuple per
    text.  The other columns pass through untouched, so NULL keys stay NULL.
    """
    ship_package(df.sparkSession, lakesmith)
    others = [c for c in df.columns if keep_text or c != text]
    schema = StructType([df.schema[c] for c in others] + StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)
    added = [arrow.field(i) for i in range(len(others), len(arrow))]

    def run(batches):
        for batch in batches:
            rows = list(compute(batch.column(0).to_pylist()))
            columns = [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], names=arrow.names)

    return df.select(F.col(text).alias("_text"), *others).mapInArrow(run, schema)
