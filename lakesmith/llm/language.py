"""Language identification by rank-order profiles of character n-grams.

A language's profile ranks the n-grams of all its training texts.  A document's
most frequent n-grams are ranked too; its distance to a profile is the sum of
how far each n-gram is out of place, and the nearest profile wins.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import lakesmith
from lakesmith.llm.textmap import map_text
from lakesmith.workspace import ship_package

#: N-grams in a language's profile, and those compared of a document.
PROFILE, COMPARED = 1000, 300
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _lower_letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for what is no letter."""
    if not _letters:
        table = np.zeros(sys.maxunicode + 1, np.uint64)
        for c in range(sys.maxunicode + 1):
            if unicodedata.category(chr(c))[0] == "L":
                low = chr(c).lower()
                table[c] = ord(low) if len(low) == 1 else c
        _letters.append(table)
    return _letters[0]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of a text's words.

    Case doesn't count, and whatever is no letter ends a word.  A code holds
    up to three code points of 21 bits; 0 stands for a word's edge.
    """
    parts = [_counts_of(part) for part in slices(text or "")]
    if len(parts) == 1:
        return parts[0]
    codes, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(at, np.concatenate([p[1] for p in parts])).astype(np.int64)


#: Characters looked at together; longer texts are cut at a space.
SLICE = 1 << 19


def slices(text: str):
    start = 0
    while len(text) - start > SLICE:
        end = text.rfind(" ", start + 1, start + SLICE)
        end = start + SLICE if end < 0 else end
        yield text[start:end]
        start = end
    yield text[start:]


def _counts_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    c = np.concatenate((_EDGE, _lower_letters()[points], _EDGE))
    c = c[np.concatenate(([True], (c[1:] != 0) | (c[:-1] != 0)))]  # one edge between words
    two = (c[:-1] << np.uint64(21)) | c[1:]
    three = (two[:-1] << np.uint64(21)) | c[2:]
    codes = np.concatenate((c[c != 0], two[(c[1:] | c[:-1]) != 0], three[c[1:-1] != 0]))
    return np.unique(codes, return_counts=True)


_EDGE = np.zeros(1, np.uint64)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes in order; equal counts by code."""
    if len(counts) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        codes, counts = codes[counts >= least], counts[counts >= least]
    return codes[np.lexsort((codes, -counts))][:size]


class Profiles:
    """The ranks of all profiled n-grams, one column per language."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int = PROFILE):
        self.languages = sorted({r[0] for r in rows})
        self.codes = np.array(sorted({r[1] for r in rows}), np.uint64)
        self.ranks = np.full((len(self.codes) + 1, len(self.languages)), size, np.int32)
        column = {x: i for i, x in enumerate(self.languages)}
        for language, code, rank in rows:
            self.ranks[np.searchsorted(self.codes, np.uint64(code)), column[language]] = rank
        self.size = size

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and 1 minus that
        distance as a share of the largest possible one."""
        mine = ranked(*ngram_counts(text), COMPARED)
        if not len(mine) or not self.languages:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, mine)
        known = at < len(self.codes)
        known[known] = self.codes[at[known]] == mine[known]
        place = np.arange(len(mine))[:, None]
        away = np.where(known[:, None], np.abs(self.ranks[np.where(known, at, -1)] - place), self.size)
        total = np.minimum(away, self.size).sum(0)
        best = int(total.argmin())
        return self.languages[best], float(1 - total[best] / (self.size * len(mine)))


def learn_profiles(texts: DataFrame, text: str = "text", language: str = "lang", size: int = PROFILE) -> Profiles:
    """Profiles from all ``texts`` whose language is known.

    N-grams are counted within each task and summed over all; only the
    ``size`` first of each language come to the driver.
    """
    ship_package(texts.sparkSession, lakesmith)

    def count(batches):
        for batch in batches:
            for name, group in batch.groupby("language"):
                codes, counts = ngram_counts("\n".join(group["text"]))
                yield pd.DataFrame({"language": name, "code": codes.astype(np.int64), "n": counts})

    counted = (texts.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
               .mapInPandas(count, "language string, code long, n long")
               .groupBy("language", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "code")
    # A bound on the bare row number lets Spark cut each task's list before the shuffle.
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    return Profiles([tuple(r) for r in top.select("language", "code", F.col("place") - 1).collect()], size)


def identify_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred`` and ``score``.

    A NULL text or one without letters is ``und`` with score 0.  Equal
    distances go to the alphabetically first language.  Input columns named
    like a result column are replaced.
    """
    def predict(texts):
        return map(profiles.nearest, texts)

    return map_text(docs.drop(*{"lang_pred", "score"} - {text}), text, predict, "lang_pred string, score double")


def held_out(key: str) -> Column:
    """The quarter of the documents that takes no part in learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))
