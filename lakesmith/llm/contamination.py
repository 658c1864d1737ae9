"""Finding benchmark passages in documents by winnowing.

Of the short word sequences in every window, the one with the smallest hash is
the window's fingerprint.  Equal windows have equal fingerprints, so every
shared passage of a window's length or more is found, while neighbouring
windows mostly share theirs and few rows have to be compared.  A hit is then
extended: the windows under a shared fingerprint are compared word for word.

All of it is built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.bloom import BlockedFilter
from lakesmith.workspace import materialize

#: Digits, lower-case ASCII letters and everything outside ASCII.
WORD = r"[0-9a-z\x80-\x{10FFFF}]++"
#: Words per window: shared passages at least as long are always found.
WINDOW = 10
#: Words per hashed sequence.
GRAM = 5


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: str) -> Column:
    """The words of a text, with A-Z in lower case; none for NULL."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def each_window(count: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of the places 1 to ``count``."""
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), body))


def fingerprints(words: Column, window: int) -> Column:
    """The smallest hash in every window; NULL where there are too few words for one."""
    gram = min(GRAM, window)
    width = window - gram + 1
    grams = each_window(F.size(words) - gram + 1,
                        lambda i: F.xxhash64(F.lit(window), *(F.get(words, i + k) for k in range(-1, gram - 1))))
    if width == 1:
        return F.when(F.size(words) >= window, grams)
    return F.when(F.size(words) >= window, bind(grams, lambda g: each_window(
        F.size(g) - width + 1, lambda i: F.least(*(F.get(g, i + k) for k in range(-1, width - 1))))))


def winnowed(owner: Column, words: Column, window: int) -> Column:
    """Runs of neighbouring windows with one fingerprint: ``owner``, ``print``,
    ``size`` of a window, ``start`` of the first and the ``words`` that the run covers."""

    def runs(least: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(least)),
                          lambda i: (i == 1) | (F.get(least, i - 1) != F.get(least, i - 2)))
        return bind(starts, lambda s: F.transform(s, lambda first, place: F.struct(
            owner.alias("owner"), F.get(least, first - 1).alias("print"), F.lit(window).alias("size"), first.alias("start"),
            F.slice(words, first, F.coalesce(F.get(s, place + 1), F.size(least) + 1) - first + window - 1).alias("words"))))

    return F.when(F.size(words) >= window, bind(fingerprints(words, window), runs))


def joined(arrays: list[Column]) -> Column:
    """One array of the elements of ``arrays``, of which some may be NULL."""
    return F.flatten(F.filter(F.array(*arrays), lambda a: a.isNotNull()))


def windows_of(runs: DataFrame) -> DataFrame:
    """Every window of ``runs`` as text, with its ``owner``, ``start`` and ``size``."""
    places = F.sequence(F.lit(0), F.size("words") - F.col("size"))
    return runs.select("owner", "size", F.explode(F.transform(places, lambda i: F.struct(
        (F.col("start") + i).alias("start"),
        F.array_join(F.slice("words", i + 1, F.col("size")), " ").alias("window")))).alias("w")).select("owner", "size", "w.*")


def benchmark_runs(items: DataFrame, window: int = WINDOW) -> tuple[DataFrame, list[int]]:
    """The winnowed runs of ``items`` and the window sizes in use.

    An item shorter than a window is a window of its own size, so there are at
    most ``window`` sizes.
    """
    worded = materialize(items.select(F.col("item_id").cast("string").alias("item"), words_of("text").alias("_words"))
                         .where(F.size("_words") > 0).withColumn("_size", F.least(F.size("_words"), F.lit(window))))
    sizes = sorted(r[0] for r in worded.select("_size").distinct().collect())
    per_size = F.coalesce(*(F.when(F.col("_size") == s, winnowed(F.col("item"), F.col("_words"), s)) for s in sizes)) if sizes else None
    runs = worded.select(F.inline(per_size)) if sizes else worded.select(
        F.col("item").alias("owner"), F.lit(0).cast("long").alias("print"), F.lit(0).alias("size"), F.lit(0).alias("start"), F.col("_words").alias("words"))
    return runs, sizes


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each text of ``docs.text`` occur in passages of ``items``.

    One row per distinct text with a hit: ``text_id`` (its digest, see
    ``text_id``), ``hits`` (``start`` and ``size`` of every window found, from
    word 1) and ``items`` (``item_id`` as strings, sorted).  NULL and texts
    without words have no hits.  Items without words are never found; items
    without an ``item_id`` are found but not named; repeated ones count once.
    """
    runs, sizes = benchmark_runs(items, window)
    runs = materialize(runs)
    # Windows of one passage mostly occur in the same items: number such sets of items once.
    listed = materialize(windows_of(runs).groupBy("size", "window")
                         .agg(F.array_sort(F.collect_set("owner")).alias("items")).withColumn("set", F.md5(F.to_json("items"))))
    sets = listed.select("set", "items").distinct()

    # Digest and words stay inside one expression: as columns, each run would copy them all.
    sizes = sizes or [window]
    prints = runs.select("print").distinct()
    seen = docs.select(F.inline(F.array(F.struct(text_id("text").alias("text_id"), bind(
        words_of("text"), lambda w: F.array_distinct(joined([fingerprints(w, s) for s in sizes]))).alias("prints")))))
    likely = BlockedFilter.of(prints, "print").probe(seen.select("text_id", F.explode("prints").alias("print")), "print")
    marked = materialize(likely.where("possible").join(prints, "print", "left_semi").select("text_id").distinct())
    found = bind(text_id("text"), lambda owner: bind(words_of("text"), lambda w: joined([winnowed(owner, w, s) for s in sizes])))
    spread = docs.join(marked, text_id("text") == F.col("text_id"), "left_semi").select(F.inline(found))
    hits = windows_of(spread.join(prints, "print", "left_semi")).join(listed.select("size", "window", "set"), ["size", "window"])
    texts = materialize(hits.groupBy(F.col("owner").alias("text_id")).agg(
        F.collect_set(F.struct("start", "size")).alias("hits"), F.array_sort(F.collect_set("set")).alias("sets")))

    # Copies and quotes hit the same sets, so each combination is put together once.
    named = (texts.select("sets").distinct().select("sets", F.explode("sets").alias("set")).join(sets, "set")
             .groupBy("sets").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return texts.join(named, "sets").select("text_id", "hits", "items")


def text_id(text: str) -> Column:
    """A digest that stands for a text; NULL counts as empty."""
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def flag_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without ``text``, with ``n_words``, ``n_hit`` (words inside a
    passage of ``items``), ``hits`` and ``items`` as in ``benchmark_passages``.

    Every row gets its result, also repeated ones and those without a key.
    """
    others = [F.col(c).alias(f"_kept{i}") for i, c in enumerate(docs.columns) if c != "text"]
    names = [F.col(f"_kept{i}").alias(c) for i, c in enumerate(docs.columns) if c != "text"]
    rows = docs.select(*others, text_id("text").alias("text_id"), F.size(words_of("text")).cast("long").alias("n_words"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["size"] - 1))))
    return rows.join(benchmark_passages(docs.select("text"), items, window), "text_id", "left").select(
        *names, "n_words", F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_hit"), "hits",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
