"""Document quality: fixed rules, then an isolation forest over rule statistics.

The forest isolates documents by random splits of their statistics; anomalous
ones, such as symbol junk or boilerplate, need few splits.  How few is too few
is learned from labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.llm.sampling import bounded_sample
from lakesmith.llm.textmap import map_text
from lakesmith.workspace import materialize

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Words per window when looking for repetition inside a document.
WINDOW = 8

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """How many positions lie in a window of ``window`` ids (a power of two)
    that occurs more than once."""
    if len(ids) <= window:
        return 0
    rank, width = ids, 1
    while width < window:  # ranks of all spans of twice the width
        pairs = rank[:-width] * (int(rank.max()) + 1) + rank[width:]
        rank = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    often = np.flatnonzero(np.bincount(rank)[rank] > 1)
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, often, 1)
    np.add.at(edges, often + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def _may_repeat(ids: np.ndarray, window: int = WINDOW) -> bool:
    """False if all windows surely differ, by hashes that are cheaper than ranks."""
    if len(ids) <= window:
        return False
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    total = np.zeros(len(ids) - window + 1, np.uint64)
    for j in range(window):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + mixed[j:j + len(total)]
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def rule_statistics(texts):
    """One tuple of ``STATISTICS`` per text; all zero for NULL."""
    for text in texts:
        if not text:
            yield (0,) * 5
            continue
        words = text.encode().split()
        ids: dict[bytes, int] = {}
        numbers = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
        repeats = repeated_words(numbers) if _may_repeat(numbers) else 0
        lines = [x for x in text.split("\n") if x.strip(SPACES)]
        yield (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
               len(lines) - len(set(lines)), repeats)


def features(s: np.ndarray) -> np.ndarray:
    """What the forest splits on: log length, mean word length, and symbols per
    word up to one in five.  Repetition has a fixed rule of its own."""
    words, chars, symbols = s[:, :3].astype(float).T
    n = np.maximum(words, 1)
    return np.stack([np.log1p(words), chars / n, np.minimum(symbols / n, 0.2)], axis=1)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays of shape (trees, nodes); node ``i`` has the children ``2i+1`` and ``2i+2``.

    ``feature`` is -1 in leaves, where ``value`` is the path length, corrected
    for the points left unseparated.
    """

    feature: np.ndarray
    value: np.ndarray
    sample: int

    @classmethod
    def fit(cls, x: np.ndarray, trees: int = 200, sample: int = 32, seed: int = 42) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        sample = min(sample, len(x))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        feature = np.full((trees, 2 ** (depth + 1) - 1), -1, np.int16)
        value = np.zeros(feature.shape)
        for t in range(trees):
            open_nodes = [(0, 0, x[rng.choice(len(x), sample, replace=False)])]
            while open_nodes:
                node, level, rows = open_nodes.pop()
                low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    value[t, node] = level + average_path(len(rows))
                    continue
                f = feature[t, node] = rng.choice(varied)
                cut = value[t, node] = rng.uniform(low[f], high[f])
                open_nodes += [(2 * node + 1, level + 1, rows[rows[:, f] < cut]),
                               (2 * node + 2, level + 1, rows[rows[:, f] >= cut])]
        return cls(feature, value, sample)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score per row: near 1 if isolated after few splits, under 0.5 if ordinary."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(x), np.int64)
            while len(inner := np.flatnonzero(feature[node] >= 0)):
                at = node[inner]
                node[inner] = 2 * at + 1 + (x[rows[inner], feature[at]] >= value[at])
            total += value[node]
        return 2.0 ** (-total / len(self.feature) / max(average_path(self.sample), 1e-9))


def average_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a binary search tree of ``n`` keys."""
    if n < 2:
        return 0.0
    return 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


#: Documents the forest draws its trees' samples from.
FIT_ROWS = 20_000
#: Share of well-rated labelled documents that the threshold may reject.
MAX_GOOD_LOSS = 0.001


def choose_threshold(counts: list[tuple[float, int, int]], max_good_loss: float = MAX_GOOD_LOSS) -> float:
    """The lowest score from which documents are rejected.

    ``counts`` has (score, good documents, bad documents).  Of the thresholds
    that lose at most the given share of good ones, the one that rejects the
    most bad ones wins; without labels nothing is rejected.
    """
    good_total = sum(g for _, g, _ in counts)
    best, threshold, good, bad = 0, float("inf"), 0, 0
    for score, g, b in sorted(counts, reverse=True):
        good, bad = good + g, bad + b
        if good > max_good_loss * good_total:
            break
        if bad > best:
            best, threshold = bad, score
    return threshold


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  keep_text: bool = False) -> DataFrame:
    """``docs`` with rule statistics, ``base_failed``, ``anomaly`` and ``kept``.

    ``base_failed`` holds for fewer than 20 words, or if over 30 % of the words
    lie in repeated windows.  The others are kept unless the forest's anomaly
    score reaches the threshold learned from ``labels`` (``key`` and
    ``quality``, 1 for good and 0 for bad; NULLs are ignored).  NULL and empty
    texts have no words and fail.  Every row is judged for itself, so repeated
    rows get equal verdicts.  An input column named like a result column is
    replaced.

    The forest is fitted on a sample of about ``FIT_ROWS`` documents; statistics,
    scores and the threshold cover all rows.
    """
    added = [f.split()[0] for f in STATISTICS.split(", ")] + ["base_failed", "anomaly", "kept"]
    docs = docs.drop(*(c for c in added if c not in (key, text)))
    stats = materialize(map_text(docs, text, rule_statistics, STATISTICS, keep_text).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    names = added[:5]
    fit = (bounded_sample(stats.where(~F.col("base_failed")).select(key, *names), FIT_ROWS, key, *names)
           .select(*names).toPandas().to_numpy())
    if not len(fit):
        return stats.withColumn("anomaly", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    forest = IsolationForest.fit(features(fit))

    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.score(features(np.stack([c.to_numpy() for c in columns], axis=1))).round(4))

    scored = stats.withColumn("anomaly", anomaly(*names))
    rated = (stats.where(~F.col("base_failed")).select(key, *names)
             .join(labels.where("quality is not null").select(key, "quality"), key)
             .withColumn("anomaly", anomaly(*names)))
    counts = rated.groupBy("anomaly").agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).collect()
    threshold = choose_threshold([tuple(r) for r in counts])
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < F.lit(threshold)))
