"""Near-duplicate embeddings by search in a robust-pruned flat graph.

Vectors are dealt to overlapping shards around centroids.  Each shard links its
vectors in a pruned neighbour graph; a vector's neighbours from all its shards
are united.  Every vector is then searched for, from its shards' medoids to its
surroundings, and from there over everything in range.  Exact copies take part
once.  A brute-force audit measures the recall, and a low one widens the overlap
or, where every shard is searched already, the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lakesmith
from lakesmith.llm.sampling import bounded_sample
from lakesmith.operators.components import connected_components
from lakesmith.workspace import materialize, ship_package

#: Vectors per shard aimed at, and above which a shard is split.
SHARD, LARGEST_SHARD = 1000, 3000
#: Most centroids, and the vectors they are fitted on.
CENTROIDS, FIT_ROWS = 4096, 20_000
#: Neighbours considered and kept per vector, and how much nearer a kept one must be to displace another.
CANDIDATES, DEGREE, ALPHA = 48, 16, 1.2
#: Neighbours of a vector after its shards' lists are united.
UNITED = 48
#: Vectors a search keeps in view at first.
BEAM = 24
#: Queries searched together, and queries of the recall audit.
BATCH, AUDITED = 64, 256
LEAST_RECALL = 0.95


def unit(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centroids(x: np.ndarray, count: int, rounds: int = 8, seed: int = 42) -> np.ndarray:
    """Spherical k-means on a sample."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def pruned_graph(x: np.ndarray, seed: int = 42) -> np.ndarray:
    """Neighbours of each vector, -1 where there are fewer than ``DEGREE``.

    Candidates are the nearest vectors and some random ones, which keep the
    graph connected.  The nearest candidate is kept and removes those that are
    clearly nearer to it than to the vector itself, and so on.
    """
    n = len(x)
    if n < 2:
        return np.full((n, DEGREE), -1, np.int64)
    away = np.sqrt(np.maximum(2 - 2 * (x @ x.T), 0))
    np.fill_diagonal(away, np.inf)
    near = np.argpartition(away, min(CANDIDATES, n - 1) - 1, axis=1)[:, :CANDIDATES]
    candidates = np.hstack([near, np.random.default_rng(seed).integers(0, n, (n, CANDIDATES // 3))])
    own = np.take_along_axis(away, candidates, 1)
    kept = np.full((n, DEGREE), -1, np.int64)
    rows = np.arange(n)
    for k in range(DEGREE):
        best = own.argmin(1)
        chosen = candidates[rows, best]
        left = np.isfinite(own[rows, best])
        kept[left, k] = chosen[left]
        between = away[chosen[:, None], candidates]
        own[(ALPHA * between <= own) | (candidates == chosen[:, None])] = np.inf
    return kept


def search_range(x: np.ndarray, links: np.ndarray, starts: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 least: float, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """All (query, vector) found with cosine of at least ``least``.

    ``own`` is a query's place among the vectors, or -1.  A greedy search
    from ``starts`` keeps the ``beam`` best vectors in view and visits their
    neighbours.  From what it found, and from the query itself, the search then
    spreads through all vectors within twice the range.
    """
    count, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((count, len(x) + 1), bool)
    seen[:, -1] = True  # the neighbour -1
    view = np.full((count, beam), -1, np.int64)
    score = np.full((count, beam), -np.inf)
    first = np.hstack([np.tile(starts, (count, 1)), own[:, None]])[:, :beam]
    view[:, :first.shape[1]] = first
    score[:, :first.shape[1]] = np.where(first >= 0, np.einsum("qd,qkd->qk", queries, x[first]), -np.inf)
    seen[rows[:, None], first] = True
    fresh = np.isfinite(score)
    while fresh.any():
        best = np.where(fresh, score, -np.inf).argmax(1)
        active = fresh[rows, best]
        fresh[rows, best] = False
        around = np.where(active[:, None], links[view[rows, best]], -1)
        around[seen[rows[:, None], around]] = -1
        seen[rows[:, None], around] = True
        value = np.where(around >= 0, np.einsum("qd,qkd->qk", queries, x[around]), -np.inf)
        every, values = np.hstack([view, around]), np.hstack([score, value])
        new = np.hstack([fresh, around >= 0])
        top = np.argpartition(-values, beam - 1, axis=1)[:, :beam]
        view, score, fresh = (np.take_along_axis(a, top, 1) for a in (every, values, new))
        fresh &= np.isfinite(score)

    wide = np.cos(min(2 * np.arccos(np.clip(least, -1, 1)), np.pi))
    q, at = np.nonzero(score >= wide)
    node = view[q, at]
    reached = np.zeros_like(seen)
    reached[q, node] = True
    reached[:, -1] = True
    found = [(q, node)]
    while len(q):
        q = np.repeat(q, links.shape[1])
        node = links[node].ravel()
        new = ~reached[q, node]
        pairs = np.unique(q[new] * np.int64(len(x) + 1) + node[new])
        q, node = pairs // (len(x) + 1), pairs % (len(x) + 1)
        reached[q, node] = True
        near = np.einsum("pd,pd->p", queries[q], x[node]) >= wide
        q, node = q[near], node[near]
        found.append((q, node))
    q, node = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    linked = (np.einsum("pd,pd->p", queries[q], x[node]) >= least) & (node != own[q])
    return q[linked], node[linked]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the nodes linked by ``a`` and ``b`` the smallest label among them."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        labels = labels[labels]
    return labels


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Vectors without NULL, NaN or infinite parts, and not zero."""
    whole = F.col(vector).isNotNull() & ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(whole & F.exists(vector, lambda v: v != 0))


def _matrix(column) -> np.ndarray:
    return unit(np.stack(column.to_list()))


def deal_to_shards(classes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Each vector once per shard that needs it.

    ``home`` are the ``overlap`` nearest centroids.  A centroid with too many
    vectors has several parts, and a shard for each pair of parts: one gives the
    vectors searched, ``i``, the other the queries, ``j``.
    """
    def nearest(batches):
        for batch in batches:
            like = _matrix(batch["vector"]) @ centres.T
            home = np.argpartition(-like, overlap - 1, axis=1)[:, :overlap] if overlap < len(centres) else np.tile(
                np.arange(len(centres)), (len(batch), 1))
            yield batch.assign(home=list(np.sort(home, axis=1).astype(np.int32)))

    homed = materialize(classes.mapInPandas(nearest, "class long, copies long, vector array<double>, home array<int>"))
    sizes = homed.select(F.explode("home").alias("centroid")).groupBy("centroid").count()
    parts = sizes.select("centroid", F.ceil(F.col("count") / LARGEST_SHARD).cast("int").alias("parts"))
    dealt = (homed.withColumn("centroid", F.explode("home")).join(F.broadcast(parts), "centroid")
             .withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    pairs = F.array_distinct(F.concat(F.transform(every, lambda p: F.struct(F.col("part").alias("i"), p.alias("j"))),
                                      F.transform(every, lambda p: F.struct(p.alias("i"), F.col("part").alias("j")))))
    return dealt.withColumn("shard", F.explode(pairs)).select("centroid", "shard.i", "shard.j", "part", "class", "copies",
                                                              "home", "vector")


def link_classes(classes: DataFrame, centres: np.ndarray, overlap: int, least: float, beam: int = BEAM) -> DataFrame:
    """Per distinct vector and shard: ``links``, the vectors linked to it that
    no other shard counts, and ``root``, the smallest class it is connected to there."""
    members = materialize(deal_to_shards(classes, centres, overlap))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        """A shard's links in both directions; ``rank`` puts a vector's own choices
        first, then those that chose it, the nearest before others."""
        names, x = shard["class"].to_numpy(), _matrix(shard["vector"])
        graph = pruned_graph(x)
        a, k = np.nonzero(graph >= 0)
        b = graph[a, k]
        away = 2 - np.einsum("pd,pd->p", x[a], x[b]).clip(-1, 1)
        back = pd.DataFrame({"a": b, "b": a, "rank": away}).sort_values(["a", "rank"])
        back = back[back.groupby("a").cumcount() < UNITED]
        return pd.DataFrame({"class": names[np.concatenate([a, back["a"]])], "near": names[np.concatenate([b, back["b"]])],
                             "rank": np.concatenate([np.zeros(len(a)), back["rank"]])})

    first = F.array_sort(F.collect_set(F.struct("rank", "near")))
    united = (members.where("i = j").groupBy("centroid", "i").applyInPandas(build, "class long, near long, rank double")
              .groupBy("class", "near").agg(F.min("rank").alias("rank"))
              .groupBy("class").agg(F.slice(first, 1, UNITED)["near"].alias("near")))

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("class", ignore_index=True)
        names, copies = shard["class"].to_numpy(), shard["copies"].to_numpy()
        home = np.stack(shard["home"].to_list())
        centroid = shard["centroid"].iloc[0]
        stored = np.flatnonzero(shard["part"] == shard["i"])
        asked = np.flatnonzero(shard["part"] == shard["j"])
        links, labels = np.zeros(len(shard), np.int64), np.arange(len(shard))
        if len(stored) and len(asked):
            x = _matrix(shard["vector"])
            base = x[stored]
            graph = local_graph(names[stored], shard["near"].iloc[stored])
            medoid = np.array([(base @ base.sum(0)).argmax()])
            place = np.full(len(shard), -1, np.int64)
            place[stored] = np.arange(len(stored))
            for some in np.array_split(asked, -(-len(asked) // BATCH)):
                q, v = search_range(base, graph, medoid, x[some], place[some], least, beam)
                a, b = some[q], stored[v]
                labels = merge_labels(labels, a, b)
                common = home[a][:, :, None] == home[b][:, None, :]
                lowest = np.where(common.any(2), home[a], np.iinfo(np.int32).max).min(1)
                np.add.at(links, a, np.where(lowest == centroid, copies[b], 0))
        return pd.DataFrame({"class": names, "links": links, "root": names[labels]})

    return members.join(united, "class", "left").groupBy("centroid", "i", "j").applyInPandas(
        search, "class long, links long, root long")


def local_graph(names: np.ndarray, near) -> np.ndarray:
    """United neighbour lists as places among the sorted ``names``; -1 fills the rows."""
    sizes = [0 if n is None else len(n) for n in near]
    flat = np.concatenate([np.zeros(0, np.int64), *(n for n in near if n is not None)])
    at = np.minimum(np.searchsorted(names, flat), len(names) - 1)
    at[names[at] != flat] = -1
    graph = np.full((len(names) + 1, max([1, *sizes])), -1, np.int64)
    row = np.repeat(np.arange(len(names)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    graph[row, column] = at
    return graph


def measured_recall(classes: DataFrame, found: DataFrame, least: float) -> float:
    """Share of the links of ``AUDITED`` sampled vectors that are in ``found``, by brute force."""
    sample = bounded_sample(classes, AUDITED, "class").toPandas()
    queries = _matrix(sample["vector"])

    def count(batches) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = (queries @ _matrix(batch["vector"]).T >= least) @ batch["copies"].to_numpy()
            yield pd.DataFrame({"class": sample["class"], "n": links})

    true = classes.mapInPandas(count, "class long, n long").groupBy("class").agg(F.sum("n").alias("n"))
    own = classes.select("class", "copies")
    row = (true.join(own, "class").join(found, "class").agg(F.sum(F.col("n") - F.col("copies")), F.sum("links")).first())
    return row[1] / row[0] if row[0] else 1.0


def linked_vectors(classes: DataFrame, least: float) -> DataFrame:
    """``class``, ``links`` to vectors of other classes and ``component`` of distinct vectors of one length."""
    count = classes.count()
    sample = _matrix(bounded_sample(classes, FIT_ROWS, "class").toPandas()["vector"])
    overlap, beam = 3, BEAM
    while True:
        centres = fit_centroids(sample, min(CENTROIDS, -(-overlap * count // SHARD)))
        overlap = min(overlap, len(centres))
        linked = materialize(link_classes(classes, centres, overlap, least, beam))
        found = linked.groupBy("class").agg(F.sum("links").alias("links"))
        everywhere = overlap == len(centres)
        if measured_recall(classes, found, least) >= LEAST_RECALL or (everywhere and beam >= LARGEST_SHARD):
            break
        overlap, beam = (overlap, 4 * beam) if everywhere else (2 * overlap, beam)
    groups = connected_components(linked.select(F.col("class").alias("a"), F.col("root").alias("b")))
    return found.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "links", F.coalesce("component", "class").alias("component"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, key: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two vectors are linked if their cosine is at least ``least``, computed in
    double precision.  ``n_links`` counts the other rows linked to one;
    ``component_id`` is the smallest ``key`` reachable over links.  Rows whose
    vector is NULL, zero or has NULL or non-finite parts are linked with
    nothing, as are rows with a NULL key.  Vectors are compared with those of
    their own length, one length after the other.  Repeated rows are
    copies of each other and linked.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession, lakesmith)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("value"))
    classes = materialize(usable(rows.where("key is not null"), "value").groupBy("value").agg(
        F.min("key").cast("long").alias("class"), F.count("*").alias("copies")))
    distinct = classes.select("class", "copies", F.col("value").cast("array<double>").alias("vector"))
    lengths = sorted(r[0] for r in distinct.select(F.size("vector")).distinct().collect())
    found = classes.select("class", F.lit(0).cast("long").alias("links"), F.col("class").alias("component")).limit(0)
    for length in lengths:
        found = found.unionByName(linked_vectors(distinct.where(F.size("vector") == length), least))
    results = classes.join(found, "class").select("value", (F.col("links") + F.col("copies") - 1).alias("links"), "component")
    results = materialize(results.withColumnRenamed("value", "_value"))
    named = rows.join(results, (F.col("value") == F.col("_value")) & F.col("key").isNotNull(), "left")
    component = F.coalesce(F.col("component"), F.col("key"))
    return named.select(F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"))
