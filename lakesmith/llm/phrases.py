"""Mining collocations: phrases whose words come together more often than chance.

Every place in a text starts a suffix of up to ``LONGEST`` words.  The suffixes
are routed by their leading words, so that equal ones meet in one task, and
sorted there by a three-way quicksort that looks at one word at a time.  All
suffixes that are equal in their first words end up in one partition, whose size
is the phrase's count; partitions smaller than the least count are abandoned.

Before anything is routed, suffixes are cut at words too rare to be part of a
frequent phrase.  Every other place is routed once, as a row of three numbers, so
rows and disk use stay in proportion to the corpus, however many phrases are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import lakesmith
from lakesmith.llm.passages import word_codes
from lakesmith.workspace import materialize, ship_package

#: Words of the longest phrase.
LONGEST = 5
#: Suffixes per sorting task aimed at.
TASK_SUFFIXES = 500_000
#: Codes in a stored row, or one text if that is longer.  Spark reads thousands of rows at once.
ROW_CODES = 512
#: Codes that a task looks at together.
CHUNK_CODES = 1 << 18

#: A-Z to lower case, tabs to spaces, and every character that ends a piece to a line feed.
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: A stored suffix: two words in each of the first two numbers, the last word and the weight in the third.
PACKED = ["w01", "w23", "w4_weight"]


def encode(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the piece it is in."""
    data = np.frombuffer(text, np.uint8)
    stop = data == 10
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = stop | (data == 32)
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2], np.cumsum(stop)[edges[::2]] if len(edges) else edges


def mix(codes: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Hashes of ``codes`` that differ from one ``salt`` to another; never zero."""
    codes = (codes ^ salt) * _MIX
    return (codes ^ (codes >> np.uint64(29))) | np.uint64(1)


def rows_of_pieces(codes: np.ndarray) -> list[np.ndarray]:
    """``codes`` cut at ends of pieces into rows of about ``ROW_CODES``."""
    ends = np.flatnonzero(codes == 0)
    after = np.searchsorted(ends, np.arange(ROW_CODES, len(codes), ROW_CODES))
    return np.split(codes, np.unique(ends[after[after < len(ends)]]))


def encoded_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The corpus as word codes, and how often each language has each word.

    A code stands for a word in one language; a zero ends a piece.
    """
    ship_package(docs.sparkSession, lakesmith)

    def run(batches):
        for batch in batches:
            for lang, texts in _by_language(batch):
                joined = "\n".join(texts).encode().translate(_BYTES)
                start, end, piece = encode(joined)
                if not len(start):
                    continue
                salt = np.uint64(int.from_bytes(lang.encode()[:64], "little") * 0x9E3779B97F4A7C15 % (1 << 64))
                codes = mix(word_codes(joined, start, end), salt)
                _, first, counts = np.unique(codes, return_index=True, return_counts=True)
                words = [joined[start[i]:end[i]].decode() for i in first]
                rows = rows_of_pieces(np.insert(codes, np.flatnonzero(np.diff(piece)) + 1, 0))
                # The words are dealt evenly over the rows, whichever texts they are from.
                share = np.linspace(0, len(words), len(rows) + 1).astype(np.int32)
                dealt = [pa.ListArray.from_arrays(share, pa.array(column)) for column in (words, codes[first].view(np.int64), counts)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), pa.array([r.tobytes() for r in rows]), *dealt],
                                                 names=["lang", "codes", "words", "ids", "counts"])

    encoded = materialize(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text") != "")
                          .mapInArrow(run, "lang string, codes binary, words array<string>, ids array<long>, counts array<long>"))
    words = encoded.select("lang", F.inline(F.arrays_zip("words", "ids", "counts"))).groupBy(
        "lang", F.col("words").alias("word"), F.col("ids").alias("id")).agg(F.sum("counts").alias("count"))
    return encoded.select("codes"), materialize(words)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    """The texts of a batch by language, in groups of some megabytes."""
    groups: dict[str, tuple[list[str], int]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        texts, size = groups.get(lang, ([], 0))
        texts.append(text)
        groups[lang] = texts, size + len(text)
        if groups[lang][1] > 1 << 21:
            yield lang, groups.pop(lang)[0]
    for lang, (texts, _) in groups.items():
        yield lang, texts


def frequent_words(words: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """The sorted codes of words that occur ``least`` times, after a zero, and how often they occur in all.

    A word's place in this list is its number in a suffix.  The list has at most
    one word for every ``least`` words of the corpus.
    """
    found = words.where(F.col("count") >= least).groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    codes = np.sort(found["id"].to_numpy().view(np.uint64))
    return np.append(np.uint64(0), codes), int(found["count"].to_numpy().sum())


def _chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The codes of some rows at a time, so that a task's memory does not grow with its input."""
    rows, size = [], 0
    for batch in batches:
        for row in batch.column(0):
            rows.append(row.as_py())
            size += len(rows[-1]) // 8
            if size >= CHUNK_CODES:
                yield np.frombuffer(bytes(8).join(rows), np.uint64)
                rows, size = [], 0
    if rows:
        yield np.frombuffer(bytes(8).join(rows), np.uint64)


def suffixes_of(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """One column per place where two frequent words follow each other: the
    numbers of up to ``LONGEST`` words, with zeros from the first rare word or end of a piece on."""
    place = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
    numbers = np.append(np.where(frequent[place] == codes, place, 0), np.zeros(LONGEST, np.int64))
    starts = np.flatnonzero((numbers[:-1] != 0) & (numbers[1:] != 0))
    out = np.stack([numbers[starts + depth] for depth in range(LONGEST)])
    for depth in range(2, LONGEST):
        out[depth][out[depth - 1] == 0] = 0
    return out


def pack(levels: np.ndarray) -> list[np.ndarray]:
    """Equal suffixes as one, with its weight, in the columns ``PACKED``."""
    first, second, last = levels[0] << 32 | levels[1], levels[2] << 32 | levels[3], levels[4]
    order = np.lexsort((last, second, first))
    first, second, last = first[order], second[order], last[order]
    new = np.flatnonzero(np.append(True, (np.diff(first) != 0) | (np.diff(second) != 0) | (np.diff(last) != 0)))
    return [first[new], second[new], last[new] << 32 | np.diff(new, append=len(order))]


def unpack(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The words of every suffix, by level, and its weight."""
    halves = [half for column in columns for half in (column >> 32, column & 0xFFFFFFFF)]
    return np.stack(halves[:LONGEST]), halves[LONGEST]


def three_way_counts(levels: np.ndarray, weight: np.ndarray, least: int) -> Iterator[tuple[list[int], int]]:
    """Count the common beginnings of suffixes by multikey quicksort.

    ``levels[d]`` has word ``d`` of every suffix.  Yields the words of each
    phrase of two or more words that occurs ``least`` times.
    """
    work = [(np.arange(levels.shape[1]), 0)]
    while work:
        pointers, depth = work.pop()
        keys = levels[depth][pointers]
        pivot = keys[len(keys) // 2]
        for side in (keys < pivot, keys > pivot):
            part = pointers[side]
            if len(part) and weight[part].sum() >= least:
                work.append((part, depth))
        equal = pointers[keys == pivot]
        total = int(weight[equal].sum())
        if pivot == 0 or total < least:
            continue
        if depth:
            yield [int(levels[d][equal[0]]) for d in range(depth + 1)], total
        if depth + 1 < len(levels):
            work.append((equal, depth + 1))


def edge_counts(levels: np.ndarray, weight: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Counts of the beginnings of a task's first and last suffix.

    Their partitions may go on in the neighbouring task, so they count in parts.
    """
    done = set()
    for outermost in (np.min, np.max):
        rest = np.arange(levels.shape[1])
        for level in levels:
            rest = rest[level[rest] == outermost(level[rest])]
        edge = rest[0]
        same = np.ones(levels.shape[1], bool)
        for depth in range(len(levels)):
            same &= levels[depth] == levels[depth][edge]
            words = tuple(int(levels[d][edge]) for d in range(depth + 1))
            if words[-1] == 0:
                break
            if depth and words not in done:
                done.add(words)
                yield list(words), int(weight[same].sum())


def stored_suffixes(encoded: DataFrame, frequent: Broadcast) -> DataFrame:
    """The suffixes of all places where two frequent words follow each other, packed."""

    def emit(batches):
        for codes in _chunks_of(batches):
            levels = suffixes_of(codes, frequent.value)
            if levels.shape[1]:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in pack(levels)], names=PACKED)

    return encoded.mapInArrow(emit, ", ".join(f"{c} long" for c in PACKED))


def count_phrases(encoded: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``ids`` (word codes) and ``count`` of all phrases that occur ``least`` times."""
    spark = encoded.sparkSession
    codes_of, places = frequent_words(words, least)
    frequent = spark.sparkContext.broadcast(codes_of)

    def sort(batches):
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        levels, weight = unpack([table[c].to_numpy() for c in PACKED])
        counts = {tuple(w): n for w, n in three_way_counts(levels, weight, least)}
        counts.update((tuple(w), n) for w, n in edge_counts(levels, weight))
        ids = [frequent.value[list(w)].view(np.int64) for w in counts]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.list_(pa.int64())), pa.array(list(counts.values()), pa.int64())],
                                         names=["ids", "count"])

    tasks = max(places // TASK_SUFFIXES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Ranges of whole suffixes: also a very common pair of words is spread over tasks.
    routed = stored_suffixes(encoded, frequent).repartitionByRange(tasks, *PACKED)
    return (routed.mapInArrow(sort, "ids array<long>, count long").groupBy("ids").agg(F.sum("count").alias("count"))
            .where(F.col("count") >= least))


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``lang``, ``words`` and ``count`` of phrases given by word codes."""
    places = phrases.select("ids", "count", F.posexplode("ids").alias("place", "id"))
    return places.join(words.select("id", "lang", "word"), "id").groupBy("ids", "count").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("w")).select(
        "lang", F.col("w.word").alias("words"), "count")


def cuts_of(words: Column) -> Column:
    """Both parts of a phrase for every place where it can be cut."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.struct(
        k.alias("k"), F.slice(words, 1, k).alias("head"), F.slice(words, k + 1, F.size(words) - k).alias("tail")))


def parts_of(words: Column) -> Column:
    """Every shorter phrase of two or more words inside ``words``."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.slice(words, i, n))))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``LONGEST`` words of each language.

    A phrase never crosses a punctuation mark or line end.  Its score compares
    its count ``a`` with what its two parts (``l`` and ``r`` times) would give by
    chance among ``n`` words: 1000 a n / (l r), for the cut that explains it
    best.  A phrase that only ever occurs inside a longer one is left out.

    NULL and empty texts have no words; a NULL ``lang`` counts as ``und``;
    repeated rows count each time; an empty table has no phrases.
    """
    encoded, words = encoded_texts(docs)
    phrases = materialize(spelled(count_phrases(encoded, words, least), words))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    known = phrases.union(words.where(F.col("count") >= least).select("lang", F.array("word").alias("words"), "count"))

    inside = phrases.where(F.size("words") > 2).select("lang", F.explode(parts_of(F.col("words"))).alias("words"), "count").groupBy(
        "lang", "words").agg(F.max("count").alias("longer"))
    own = phrases.join(inside, ["lang", "words"], "left").where("longer is null or longer < count").drop("longer")

    cuts = own.select("lang", "words", F.col("count").alias("a"), F.inline(cuts_of(F.col("words"))))
    sized = (cuts.join(known.select("lang", F.col("words").alias("head"), F.col("count").alias("l")), ["lang", "head"])
             .join(known.select("lang", F.col("words").alias("tail"), F.col("count").alias("r")), ["lang", "tail"])
             .join(totals, "lang"))
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    score = F.call_function("div", wide("a") * wide("n") * F.lit(1000).cast("decimal(4,0)"), wide("l") * wide("r"))
    scored = sized.select("lang", "words", "a", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut")).groupBy(
        "lang", "words", "a", "n").agg(F.min("cut").alias("cut"))
    listed = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
