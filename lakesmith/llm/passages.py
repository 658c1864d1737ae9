"""Removing passages that occur earlier in the corpus.

No tree is built: suffixes are grouped so that equal windows of words meet, and
each group is sorted like the leaves of its part of a suffix tree:

1. Every window has an anchor: of the short word sequences in it, the one with
   the smallest hash.  Equal windows have equal anchors, so a window whose
   anchor occurs once in the corpus repeats nothing and joins no tree.
2. Suffixes that share an anchor form one part.  Sorted, they are the leaves of
   a subtree in order, and neighbours that agree on a whole window hang below
   one deep inner node: a repeat, of which only the earliest suffix stays.
3. An anchor that is very frequent would make a part too large.  There the
   prefix is lengthened to the whole window: each part is a single node, whose
   earliest suffix is a plain minimum.

Under such an anchor, runs of suffixes that come again word for word, as in copied
documents, are settled before: all but the earliest are repeats as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lakesmith
from lakesmith.workspace import materialize, ship_package

WINDOW = 20
ANCHOR = 8
#: Suffix runs per anchor above which the prefix is lengthened.
LARGEST_PART = 2000
#: Blocks of 64 bits in the filter of repeated anchors.
FILTER_BLOCKS = 1 << 20
#: Bytes hashed at once.
SLICE = 1 << 18


_FACTOR, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
_PLACE = np.uint64((1 << 18) - 1)
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_POWERS, _UNDO = (np.multiply.accumulate(np.full(SLICE, f, np.uint64)) for f in (_FACTOR, _INVERSE))


def rolling_hash(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` codes, put together from runs of
    1, 2, 4, ... codes."""
    count = len(codes) - size + 1
    out, done, run, width = np.zeros(count, np.uint64), 0, codes, 1
    while done < size:
        if size & width:
            out = out * np.uint64(pow(_FACTOR, width, 1 << 64)) + run[done:done + count]
            done += width
        if done < size:
            run = run[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + run[width:]
            width *= 2
    out ^= out >> np.uint64(31)
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    count, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:count], values[width - reach:width - reach + count])


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    data = np.frombuffer(text, np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_codes(text: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial of its bytes, as the difference
    of two sums over the text with the word's place divided out."""
    codes = np.zeros(len(start), np.uint64)
    data = np.frombuffer(text, np.uint8)
    first = 0
    while first < len(start):
        base = start[first]
        last = int(np.searchsorted(end, base + SLICE, "right"))
        if last == first:  # a word longer than a slice
            codes[first] = xxhash.xxh3_64_intdigest(text[base:end[first]])
            first += 1
            continue
        part = data[base:end[last - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _POWERS[:len(part)], out=sums[1:])
        codes[first:last] = (sums[end[first:last] - base] - sums[start[first:last] - base]) * _UNDO[start[first:last] - base]
        first = last
    codes ^= codes >> np.uint64(32)
    return codes * _MIX


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows with a common anchor: the anchor's hash,
    the first window's start and the number of windows."""

    text: bytes
    edges: tuple[np.ndarray, np.ndarray]
    codes: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, text: str, window: int) -> "Runs | None":
        data = text.encode()
        edges = word_edges(data)
        if len(edges[0]) < window:
            return None
        codes = word_codes(data, *edges)
        # Low bits hold the place, so that a window that comes twice has two anchors.
        grams = rolling_hash(codes, ANCHOR) & ~_PLACE | np.arange(len(codes) - ANCHOR + 1, dtype=np.uint64) & _PLACE
        least = sliding_minimum(grams, window - ANCHOR + 1)
        start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        anchor = (least[start] >> np.uint64(18)) * _MIX
        return cls(data, edges, codes, anchor.view(np.int64), start, np.diff(start, append=len(least)))

    def words(self, first: int, count: int) -> str:
        """``count`` words from the given one, with one space between them."""
        return b" ".join(self.text[self.edges[0][first]:self.edges[1][first + count - 1]].split()).decode()


def _bits(anchor):
    """Four bits of a long chosen by an anchor's hash, in Spark or numpy."""
    if isinstance(anchor, np.ndarray):
        one, parts = np.int64(1), [anchor >> np.int64(s) & np.int64(63) for s in (24, 30, 36, 42)]
        return one << parts[0] | one << parts[1] | one << parts[2] | one << parts[3]
    parts = [F.shiftright(anchor, s).bitwiseAND(F.lit(63)).cast("int") for s in (24, 30, 36, 42)]
    a, b, c, d = (F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in parts)
    return a.bitwiseOR(b).bitwiseOR(c).bitwiseOR(d)


def anchor_filter(anchors: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of ``anchors.anchor``.

    Its size is fixed.  Where it lets too many anchors through, more suffixes
    than needed are looked at, with the same result.
    """
    table = anchors.groupBy(F.col("anchor").bitwiseAND(F.lit(FILTER_BLOCKS - 1)).alias("block")).agg(
        F.bit_or(_bits(F.col("anchor"))).alias("bits")).toArrow()
    blocks = np.zeros(FILTER_BLOCKS, np.int64)
    blocks[table["block"].to_numpy()] = table["bits"].to_numpy()
    return blocks


def in_filter(blocks: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    bits = _bits(anchor)
    return blocks[anchor & np.int64(FILTER_BLOCKS - 1)] & bits == bits


def repeated_in_part(parts: list[tuple[str, object, int, int]], window: int) -> Iterator[tuple[object, int, int]]:
    """Repeats among the suffixes of one part.

    ``parts`` has the words, document, first start and number of suffixes of
    each run.  Yields document, start and end of the words to remove.
    """
    suffixes = set()  # repeated rows bring the same ones again
    for text, doc, first, count in parts:
        edges = [0]
        for word in text.split(" "):
            edges.append(edges[-1] + len(word) + 1)
        suffixes.update((text[edges[i]:edges[i + window] - 1], doc, first + i) for i in range(count))
    leaves = sorted(suffixes)
    repeats = sorted((doc, start) for (text, doc, start), before in zip(leaves[1:], leaves) if text == before[0])
    open_doc, begin, end = None, 0, 0
    for doc, start in repeats:
        if doc == open_doc and start <= end:
            end = start + window
            continue
        if open_doc is not None:
            yield open_doc, begin, end
        open_doc, begin, end = doc, start, start + window
    if open_doc is not None:
        yield open_doc, begin, end


def repeated_spans(docs: DataFrame, key: str, text: str, window: int = WINDOW) -> DataFrame:
    """``key``, ``start`` and ``end``: words covered by windows that occur earlier."""
    spark = docs.sparkSession
    ship_package(spark, lakesmith)
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(key, text)

    def anchors_of(batches):
        for batch in batches:
            runs = [r.anchor for t in batch.column(0).to_pylist() if (r := Runs.of(t, window))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *runs]))], names=["anchor"])

    counted = materialize(texts.select(text).mapInArrow(anchors_of, "anchor long").groupBy("anchor").count().where("count > 1"))
    repeated, frequent = anchor_filter(counted), anchor_filter(counted.where(F.col("count") > LARGEST_PART))

    schema = StructType.fromDDL(f"anchor long, content long, doc {docs.schema[key].dataType.simpleString()}, start int, "
                                "count int, words string, windows array<long>")
    arrow = to_arrow_schema(schema)

    def suffixes_of(batches):
        """Runs of suffixes with a hash of their content; with their words, or
        for frequent anchors with the hash of each suffix's window."""
        for batch in batches:
            rows = []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                runs = Runs.of(body, window)
                hits = np.flatnonzero(in_filter(repeated, runs.anchor)) if runs else ()
                if not len(hits):
                    continue
                anchor, start, count = runs.anchor[hits], runs.start[hits], runs.count[hits]
                windows = rolling_hash(runs.codes, window).view(np.int64)
                content = windows[start] * np.int64(3) + windows[start + count - 1]
                often = in_filter(frequent, anchor)
                for a, c, s, n, hot in zip(*(x.tolist() for x in (anchor, content, start, count, often))):
                    rows.append((a, c, doc, s, n, None if hot else runs.words(s, n + window - 1),
                                 windows[s:s + n].tolist() if hot else None))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)], schema=arrow)

    place = F.struct("doc", "start").alias("place")
    runs = materialize(texts.mapInArrow(suffixes_of, schema)).withColumn("place", place)
    # Under frequent anchors, runs often come again word for word; then only
    # the earliest can hold something new.
    often = runs.where("words is null").drop("words")
    earliest = materialize(often.groupBy("anchor", "content").agg(F.min("place").alias("first")))
    again = often.join(earliest, ["anchor", "content"]).where("place > first").select(
        "doc", "start", (F.col("start") + F.col("count") + window - 1).alias("end"))
    new = often.join(earliest, ["anchor", "content"]).where("place = first")
    out = StructType.fromDDL(f"doc {docs.schema[key].dataType.simpleString()}, start int, end int")
    out_arrow = to_arrow_schema(out)

    def search(batches):
        """Search each part; a part's runs lie one after the other."""
        part, anchor = [], None
        for batch in batches:
            found = []
            for a, doc, start, count, words in zip(*(c.to_pylist() for c in batch.columns)):
                if a != anchor:
                    if len(part) > 1:
                        found += repeated_in_part(part, window)
                    part, anchor = [], a
                part.append((words, doc, start, count))
            yield _spans(found, out_arrow)
        yield _spans(list(repeated_in_part(part, window)), out_arrow)

    in_trees = (runs.where("words is not null").select("anchor", "doc", "start", "count", "words")
                .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, out))
    alone = materialize(new.select("doc", "start", F.posexplode("windows").alias("i", "window"))
                        .select("window", F.struct("doc", (F.col("start") + F.col("i")).alias("start")).alias("place")))
    first = materialize(alone.groupBy("window").agg(F.min("place").alias("first")))
    in_nodes = alone.join(first, "window").where("place > first").select(
        "place.doc", "place.start", (F.col("place.start") + window).alias("end"))
    return again.unionByName(in_trees).unionByName(in_nodes).withColumnRenamed("doc", key)


def _spans(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept_text`` for every row.

    A word goes if it lies in a window of ``window`` words that also starts
    earlier: in a document with a smaller ``key``, or before in the same one.
    Windows are judged on the input, so a passage's first place stays whole.
    ``kept_text`` has the other words with one space between them.

    A NULL or empty text has no words.  Rows with a NULL key are returned
    whole and don't count as earlier places.  Repeated rows of a document count
    as one and get equal results.  Other columns are ignored.
    """
    spans = (repeated_spans(docs, key, text, window).groupBy(key)
             .agg(F.flatten(F.collect_list(F.array("start", "end"))).alias("_spans")))
    joined = docs.select(key, text).join(materialize(spans), key, "left").select(key, F.col(text).alias("_text"), "_spans")
    schema = StructType([docs.schema[key]] + StructType.fromDDL("n_words long, n_removed long, kept_text string").fields)
    arrow = to_arrow_schema(schema)

    def keep(batches):
        for batch in batches:
            rows = [kept_words(t, s) for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], arrow.field(i + 1).type) for i in range(3))], schema=arrow)

    return joined.mapInArrow(keep, schema)


def kept_words(text: str | None, spans: list[int] | None) -> tuple[int, int, str]:
    """Number of words, number removed, and the text that is left."""
    words = (text or "").encode().split()
    if not spans:
        return len(words), 0, b" ".join(words).decode()
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, spans[::2], 1)
    np.add.at(edges, spans[1::2], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()
