"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint is cut into three segments.  Each is decoded to the nearby words
of the binary Golay code, whose balls of radius 3 fill the space of 23 bits.
Two segments that differ in at most two bits always have a codeword in common
among those within distance 4.  If two fingerprints differ in at most four
bits, some pair of segments differs in at most two, so the two share a key made
of that pair's codewords.  Only fingerprints sharing a key are compared.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lakesmith
from lakesmith.llm.textmap import map_text
from lakesmith.operators.components import connected_components
from lakesmith.workspace import materialize, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Hashes whose bits are counted at once.
CHUNK = 1 << 16
#: The Golay code's generator polynomial and the bits of a word.
GENERATOR, BITS = 0b110001110101, 23
#: First bit and width of each fingerprint segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case.

    A bit is set if it is set in over half of the shingles' hashes.  A text of
    fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    ends = ends[-count:]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, count, CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[i:min(i + CHUNK, count)].tolist(), ends[i:i + CHUNK].tolist())], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(_POWERS[2 * votes > count].sum())


_POWERS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def _remainder(word: int) -> int:
    for i in range(BITS - 1, 10, -1):
        if word >> i & 1:
            word ^= GENERATOR << (i - 11)
    return word


def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the upper 12 bits; per syndrome, the errors of at most four
    bits that have it (a padded row) and their number: one, or six."""
    upper = np.array([_remainder(m << 11) for m in range(1 << 12)], np.int64)
    errors = np.zeros((1 << 11, 6), np.int64)
    counts = np.zeros(1 << 11, np.int64)
    for weight in range(5):
        for bits in combinations(range(BITS), weight):
            error = sum(1 << b for b in bits)
            syndrome = _remainder(error)
            errors[syndrome, counts[syndrome]] = error
            counts[syndrome] += 1
    return upper, errors, counts


_tables: list = []


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within distance 4 of each 23-bit word (six
    columns), and how many of the columns count."""
    if not _tables:
        _tables.extend(golay_tables())
    upper, errors, counts = _tables
    syndrome = (words & 0x7FF) ^ upper[words >> 11]
    return (words[:, None] ^ errors[syndrome]) >> 11, counts[syndrome]


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint: its row number and the key, once per pair of
    segments and pair of nearby codewords."""
    parts = [nearby_codewords((prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64))
             for at, width in SEGMENTS]
    rows, keys = [], []
    for pair, ((a, na), (b, nb)) in enumerate(combinations(parts, 2)):
        valid = (np.arange(6)[None, :, None] < na[:, None, None]) & (np.arange(6)[None, None, :] < nb[:, None, None])
        keys.append(((pair << 24) + (a[:, :, None] << 12) + b[:, None, :])[valid])
        rows.append(np.repeat(np.arange(len(prints)), na * nb))
    return np.concatenate(rows), np.concatenate(keys)


def links_of_bucket(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what is linked among distinct fingerprints.

    A search from each fingerprint reaches whatever is not yet reached, so a
    dense bucket yields as many edges as it has members, not all its pairs.
    """
    a, b = [], []
    rest = prints
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop()
            near = np.bitwise_count(rest ^ x) <= max_bits
            if near.any():
                found = rest[near]
                a.append(np.full(len(found), x))
                b.append(found)
                front.extend(found)
                rest = rest[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``prints.fp`` (long) within ``max_bits``, up to 4."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys guarantee {MAX_BITS} differing bits at most")
    ship_package(prints.sparkSession, lakesmith)

    def expand(batches):
        for batch in batches:
            values = batch["fp"].to_numpy()
            rows, keys = fuzzy_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": keys.astype(np.int32), "fp": values[rows]})

    def link(batches):
        held = pd.DataFrame({"key": np.zeros(0, np.int32), "fp": np.zeros(0, np.int64)})
        for batch in batches:
            batch = pd.concat([held, batch], ignore_index=True)
            last = np.searchsorted(batch["key"].to_numpy(), batch["key"].iloc[-1])
            held = batch.iloc[last:]
            yield bucket_links(batch["key"].to_numpy()[:last], batch["fp"].to_numpy()[:last], max_bits)
        yield bucket_links(held["key"].to_numpy(), held["fp"].to_numpy(), max_bits)

    keyed = prints.mapInPandas(expand, "key int, fp long").repartition("key").sortWithinPartitions("key")
    return keyed.mapInPandas(link, "a long, b long").distinct()


def bucket_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within each run of equal ``keys``."""
    prints = prints.view(np.uint64)
    edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1)) if len(keys) else np.zeros(1, np.int64)
    sizes = np.diff(edges)
    pairs = edges[:-1][sizes == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    a, b = [prints[near]], [prints[near + 1]]
    for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
        x, y = links_of_bucket(prints[start:start + size], max_bits)
        a.append(x)
        b.append(y)
    return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``key`` reachable over links.  Equal
    texts share a fingerprint, as do all texts without words (NULL or empty).
    Rows with a NULL key are grouped too but never name a group, unless all
    keys of it are NULL.
    """
    def prints_of(texts):
        for t in texts:
            value = fingerprint(t, shingle_words)
            yield (value - (1 << 64) if value >> 63 else value,)

    marked = materialize(map_text(docs.select(key, text), text, prints_of, "fp long"))
    classes = materialize(marked.groupBy("fp").agg(F.min(key).alias("first")))
    groups = connected_components(fingerprint_links(classes.select("fp"), max_bits))
    placed = classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(placed.join(firsts, "component").select("fp", "component_id"))
    return marked.join(named, "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
