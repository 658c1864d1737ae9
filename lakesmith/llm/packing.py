"""Best-fit packing of tokenized documents into training sequences of several lengths."""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lakesmith
from lakesmith.llm.textmap import map_text
from lakesmith.workspace import materialize, ship_package

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Permitted sequence lengths in tokens.
CAPACITIES = (1024, 2048, 4096, 8192)
#: Pieces packed together; a task holds only their lengths.
PIECES_PER_GROUP = 2048
#: Words whose token counts a task remembers.
CACHED_WORDS = 400_000


class WordCounts(dict):
    """Token counts of words, each with the space before it, computed once."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> int:
        count = len(self.encode(" " + word))
        if len(self) < CACHED_WORDS:
            self[word] = count
        return count


def token_counter(ranks: bytes) -> Callable[[Sequence[str | None]], Iterable[tuple[int]]]:
    """Counts the tokens of texts by a byte-pair vocabulary given as a rank file's content.

    The tokenizer never merges across a single space, so a text's count is the
    sum over its words.  Texts with longer runs of spaces are encoded whole.
    """
    def count(texts):
        counts = word_counts(ranks)
        for text in texts:
            if not text:
                yield (0,)
            elif "   " in text:
                yield (len(counts.encode(text)),)
            else:
                first, *words = text.split(" ")
                yield (len(counts.encode(first)) + sum(map(counts.__getitem__, words)),)

    return count


def token_lister(ranks: bytes) -> Callable[[Sequence[str | None]], Iterable[tuple[int, np.ndarray]]]:
    """Lists the tokens of texts, with their count and a closing end-of-text token."""
    end = end_of_text(ranks)

    def tokens(texts):
        encode = word_counts(ranks).encode
        for text in texts:
            found = encode(text) if text else []
            yield len(found), np.array([*found, end] if found else [], np.int32)

    return tokens


def end_of_text(ranks: bytes) -> int:
    """The end-of-text token: the first number that the vocabulary leaves free."""
    return 1 + max(int(line.split()[1]) for line in ranks.splitlines())


_counters: dict[bytes, WordCounts] = {}


def word_counts(ranks: bytes) -> WordCounts:
    """The vocabulary's word counts and encoder, built once per process."""
    if ranks not in _counters:
        import tiktoken

        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        _counters[ranks] = WordCounts(encoding.encode_ordinary)
    return _counters[ranks]


def read_ranks(path: str | None = None) -> bytes:
    """Content of the rank file at ``path``, by default the 50k byte-pair
    vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def best_fit(lengths: Sequence[int], capacities: Sequence[int], overhead: float = 64) -> tuple[np.ndarray, ...]:
    """Pack pieces into bins of the permitted ``capacities``.

    Pieces come in decreasing length.  Each goes to the fullest open bin that
    holds it.  If none does, a bin opens with the capacity of least cost per
    token that it can still receive, where a bin costs its capacity and a fixed
    ``overhead``.  At the end every bin shrinks to the smallest capacity that
    holds its contents.  Returns bin, capacity and position per piece.
    """
    sizes = sorted(capacities)
    order = np.argsort(-np.asarray(lengths), kind="stable")
    bin_of, position = np.zeros(len(order), np.int64), np.zeros(len(order), np.int32)
    used: list[int] = []
    room: list[tuple[int, int]] = []  # free tokens and bin, sorted
    left = int(sum(lengths))
    for i in order.tolist():
        n = int(lengths[i])
        left -= n
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free = min((c for c in sizes if c >= n), key=lambda c: ((c + overhead) / min(c, n + left), -c))
            b = len(used)
            used.append(0)
        bin_of[i], position[i] = b, used[b]
        used[b] += n
        if free > n:
            insort(room, (free - n, b))
    shrunk = np.asarray(sizes)[np.searchsorted(sizes, used)] if used else np.zeros(0, np.int64)
    return bin_of, shrunk[bin_of], position


def pack_documents(docs: DataFrame, ranks: bytes, capacities: Sequence[int] = CAPACITIES, key: str = "doc_id",
                   text: str = "text", keep_tokens: bool = False) -> DataFrame:
    """Place every document's tokens in training sequences.

    Each document ends with one end-of-text token.  One longer than the
    largest capacity is cut there into pieces.  Returns one row per piece:
    ``key``, ``piece``, ``token_start``, ``n_tokens``, ``sequence_id``, the
    sequence's ``capacity`` and the piece's ``position`` in it.  A document
    without text has one row with ``n_tokens`` 0 and no sequence.  Repeated
    rows are packed each for itself, rows with a NULL key like any other.
    With ``keep_tokens`` each piece also has its ``tokens``, the last one
    closing with :func:`end_of_text`.

    Pieces are packed in groups of about ``PIECES_PER_GROUP``, dealt by a hash
    of the stored row, so no key or source can crowd one group.
    """
    counted = (token_lister(ranks), "_tokens long, _ids array<int>") if keep_tokens else (token_counter(ranks), "_tokens long")
    lengths = materialize(map_text(docs.select(key, text), text, *counted)
                          .withColumn("_row", F.monotonically_increasing_id()))
    largest = max(capacities)
    with_end = F.col("_tokens") + 1
    pieces = (lengths.where("_tokens > 0")
              .select(key, "_row", with_end.alias("_total"),
                      F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("_tokens"), F.lit(largest).cast("long")))
                      .alias("piece", "token_start"))
              .withColumn("n_tokens", F.least(F.lit(largest), F.col("_total") - F.col("token_start"))))
    groups = 1 + pieces.count() // PIECES_PER_GROUP
    schema = (f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, token_start long, n_tokens long, "
              "sequence_id long, capacity int, position int")
    names = [key, "piece", "token_start", "n_tokens", "sequence_id", "capacity", "position"]
    if keep_tokens:
        schema, names = f"{schema}, _row long", [*names, "_row"]

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_row", "piece"], ignore_index=True)
        b, capacity, position = best_fit(group["n_tokens"].to_numpy(), capacities)
        return group.assign(sequence_id=group["_group"] * (1 << 32) + b, capacity=capacity, position=position)[names]

    ship_package(docs.sparkSession, lakesmith)
    packed = (pieces.drop("_total").withColumn("_group", F.pmod(F.xxhash64("_row", "piece"), F.lit(groups)))
              .groupBy("_group").applyInPandas(pack, schema))
    none = F.lit(None)
    empty = lengths.where("_tokens = 0").select(
        key, F.lit(0).alias("piece"), F.lit(0).cast("long").alias("token_start"), F.lit(0).cast("long").alias("n_tokens"),
        none.cast("long").alias("sequence_id"), none.cast("int").alias("capacity"), none.cast("int").alias("position"))
    if keep_tokens:
        # The placed pieces are the small side: texts' tokens stream past them unsorted.
        packed = (packed.hint("shuffle_hash").join(lengths.select("_row", "_ids"), "_row")
                  .withColumn("tokens", F.slice("_ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens").cast("int")))
                  .drop("_row", "_ids"))
        empty = empty.withColumn("tokens", F.array().cast("array<int>"))
    return packed.unionByName(empty)
