"""Sharding through fixed virtual slots.

A record's key is hashed into one of a few thousand virtual slots, and that
slot never changes.  A small versioned table says which shard holds each slot.
To rebalance, slots are moved in the table: only their records change place.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Enough slots that moving one shifts little, few enough for a driver-side map.
SLOTS = 4096

MAP_SCHEMA = "version int, virtual_slot int, shard int, rows long, bytes long, first_slot long"


def text_bytes(text: str) -> Column:
    """Stored size of a record: its UTF-8 text (NULL: none) and one separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def virtual_slot(*keys: str, slots: int = SLOTS) -> Column:
    """The fixed slot of a record; NULL keys hash like any other value."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Rows and bytes per occupied virtual slot (at most ``SLOTS`` rows)."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def plan_shards(sizes: list, shards: int, current: dict[int, int] | None = None, slack: float = 0.002) -> dict[int, int]:
    """Slot-to-shard map with near equal bytes per shard.

    Without ``current`` the largest slots are placed first, each on the
    lightest shard.  With it, slots stay where they are unless their shard is
    gone or holds more than its share; then the fewest large slots move.
    ``slack`` is the tolerated excess over an equal share.
    """
    size = {r["virtual_slot"]: r["bytes"] for r in sizes}
    share = sum(size.values()) / shards
    load = [0] * shards
    placed: dict[int, int] = {}
    loose = []
    for slot in sorted(size, key=lambda s: (-size[s], s)):
        home = None if current is None else current.get(slot)
        if home is not None and home < shards and load[home] + size[slot] <= share * (1 + slack):
            placed[slot] = home
            load[home] += size[slot]
        else:
            loose.append(slot)
    heap = [(b, s) for s, b in enumerate(load)]
    heapq.heapify(heap)
    for slot in loose:
        b, s = heapq.heappop(heap)
        placed[slot] = s
        heapq.heappush(heap, (b + size[slot], s))
    return placed


def map_version(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map, one row per occupied slot.

    ``previous`` is the latest version; its assignments are kept as far as the
    balance allows.  ``first_slot`` numbers each shard's rows: the position of
    the slot's first record within its shard.  Only the slot sizes, at most
    one row per virtual slot, come to the driver.
    """
    rows = sizes.collect()
    before = previous.select("version", "virtual_slot", "shard").collect() if previous is not None else []
    version = 1 + max((r["version"] for r in before), default=0)
    placed = plan_shards(rows, shards, {r["virtual_slot"]: r["shard"] for r in before} if before else None)
    filled: dict[int, int] = {}
    out = []
    for r in sorted(rows, key=lambda r: r["virtual_slot"]):
        shard = placed[r["virtual_slot"]]
        first = filled.get(shard, 0)
        filled[shard] = first + r["rows"]
        out.append((version, r["virtual_slot"], shard, r["rows"], r["bytes"], first))
    return sizes.sparkSession.createDataFrame(out, MAP_SCHEMA)


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot`` (the record's gapless position in its shard).

    Records are numbered within their virtual slot, so no task holds more than
    one slot's share; the map, at most one row per virtual slot, is broadcast.
    """
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (records.withColumn("_n", within)
            .join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_slot", "version")), "virtual_slot")
            .withColumn("slot", F.col("first_slot") + F.col("_n") - 1)
            .withColumnRenamed("version", "map_version").drop("_n", "first_slot"))


def shard_documents(docs: DataFrame, shards: int = 8, previous: DataFrame | None = None, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` shards of near equal bytes.

    Returns ``key``, ``size``, ``text_crc32`` (NULL text: that of the empty
    text), ``virtual_slot``, ``shard``, ``slot`` and ``map_version``.  Repeated
    rows are separate records of the same virtual slot, as are all rows
    without a key.  An empty table gives an empty result.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    records = docs.select(key, text_bytes(text).alias("size"),
                          F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
                          virtual_slot(key).alias("virtual_slot"))
    slot_map = map_version(slot_sizes(records), shards, previous)
    return place_records(records, slot_map, [key, "text_crc32", "size"])
