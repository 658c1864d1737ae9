"""Operators on documents, held against plain Python versions on small odd tables."""

from __future__ import annotations


import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakesmith.llm import passages
from lakesmith.llm.language import held_out, identify_languages, learn_profiles
from lakesmith.llm.mixing import count_words, mix_documents, rake, smoothed_shares
from lakesmith.llm.packing import best_fit, end_of_text, pack_documents, read_ranks, token_counter, word_counts
from lakesmith.llm.passages import remove_repeats
from lakesmith.llm.quality import IsolationForest, choose_threshold, judge_quality, repeated_words, rule_statistics
from lakesmith.llm.sharding import map_version, plan_shards, shard_documents, slot_sizes
from lakesmith.llm.simhash import fingerprint, links_of_bucket, simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, kept string, fp string"


def numbered(n: int, start: int = 0) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with NULLs, copies, repeated rows, odd spaces, a very long text and clashing column names."""
    texts = [numbered(60), numbered(60), None, "", "   \n\t ", "one", "Ünï\x0bcode  a b\nc", numbered(30) + " x " + numbered(30),
             "new " + numbered(25, 10), numbered(30_000, 1000), "same " * 200, "a b c d e f g h i j k l m n o p q r s t"]
    rows = [(i, t, "k", "f") for i, t in enumerate(texts)] + [(3, "", "k", "f"), (None, numbered(40), None, None), (0, texts[0], "k", "f")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


# --- sharding ---------------------------------------------------------------

def test_shards_balance_bytes_and_number_their_rows(spark, odd, none):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('é', cast(id % 97 as int))").alias("text"))
    got = shard_documents(docs).toPandas()
    sums = got.groupby("shard")["size"].sum()
    assert len(sums) == 8 and sums.max() - sums.min() <= 200
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    rows = {r["doc_id"]: r for r in shard_documents(odd).collect() if r["doc_id"] is not None}
    assert len(shard_documents(odd).collect()) == 15
    assert rows[2]["size"] == 1 and rows[2]["text_crc32"] == 0
    assert rows[6]["size"] == len("Ünï\x0bcode  a b\nc".encode()) + 1
    assert rows[6]["text_crc32"] == zlib.crc32("Ünï\x0bcode  a b\nc".encode())
    assert shard_documents(none).count() == 0


def test_a_new_version_of_the_map_moves_few_slots(spark):
    sizes = spark.range(500).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(10).cast("long").alias("size"))
    first = map_version(slot_sizes(sizes), 4)
    second = map_version(slot_sizes(sizes), 5, previous=first)
    a, b = ({r["virtual_slot"]: r["shard"] for r in m.collect()} for m in (first, second))
    moved = [s for s in a if a[s] != b[s]]
    assert len(moved) == 100 and {b[s] for s in moved} == {4}
    assert {r["version"] for r in second.collect()} == {2}
    assert plan_shards([], 3) == {}


# --- packing ----------------------------------------------------------------

def test_best_fit_fills_bins_without_overlap():
    lengths = np.random.default_rng(1).integers(1, 900, 700)
    bins, capacity, position = best_fit(lengths, (256, 512, 1024))
    for b in np.unique(bins):
        mine = np.flatnonzero(bins == b)
        order = mine[np.argsort(position[mine])]
        assert position[order].tolist() == [0, *np.cumsum(lengths[order])[:-1]]
        used = lengths[mine].sum()
        assert capacity[mine[0]] == min(c for c in (256, 512, 1024) if c >= used)
    assert lengths.sum() / sum(capacity[np.flatnonzero(bins == b)[0]] for b in np.unique(bins)) > 0.97
    assert [len(x) for x in best_fit([], (8,))] == [0, 0, 0]


def test_token_counts_equal_those_of_whole_texts():
    count = token_counter(read_ranks())
    texts = ["a  b", " lead", "trail ", "x \n y", "it's  ok\n\n  z", "tabs\t\t a", "many     spaces", "", None, "é ñ 12,5 (a)b"]
    counts = [c for c, in count(texts)]
    from lakesmith.llm.packing import _counters
    encode = next(iter(_counters.values())).encode
    assert counts == [len(encode(t)) if t else 0 for t in texts]


def test_packing_places_every_token_once(odd, none):
    got = pack_documents(odd, read_ranks(), capacities=(128, 1024)).toPandas()
    assert len(got[got.doc_id.notna()].doc_id.unique()) == 12
    assert (got[got.doc_id.isin([2, 3])].n_tokens == 0).all() and got[got.doc_id.isin([2, 3])].sequence_id.isna().all()
    long = got[got.doc_id == 9].sort_values("piece")
    assert long.token_start.tolist() == [1024 * i for i in range(len(long))] and (long.n_tokens[:-1] == 1024).all()
    placed = got[got.sequence_id.notna()]
    for _, s in placed.groupby("sequence_id"):
        s = s.sort_values("position")
        assert s.position.tolist() == [0, *s.n_tokens.cumsum()[:-1]] and s.n_tokens.sum() <= s.capacity.iloc[0]
    assert pack_documents(none, read_ranks()).count() == 0


def test_kept_tokens_are_those_of_the_texts(odd, none):
    ranks = read_ranks()
    got = pack_documents(odd, ranks, capacities=(128, 1024), keep_tokens=True).toPandas()
    encode = word_counts(ranks).encode
    assert (got.tokens.map(len) == got.n_tokens).all() and len(got[got.doc_id == 9]) > 1
    for r in odd.where("doc_id > 0 and doc_id <> 3").collect():
        pieces = got[got.doc_id == r["doc_id"]].sort_values("piece").tokens
        assert [t for p in pieces for t in p] == (encode(r["text"]) + [end_of_text(ranks)] if r["text"] else [])
    assert pack_documents(none, ranks, keep_tokens=True).count() == 0


# --- quality ----------------------------------------------------------------

def plain_statistics(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_rule_statistics_equal_plain_counts(odd):
    texts = [r["text"] for r in odd.collect()]
    texts += ["a b c d e f g h " * 3 + "x", "l 1\n\nl 1\nl 1 \n  \n", "#$ | <b>", numbered(9) + " " + numbered(9, 1)]
    assert list(rule_statistics(texts)) == [plain_statistics(t) for t in texts]
    assert repeated_words(np.arange(7)) == 0


def test_the_forest_rejects_what_labels_call_bad(spark, odd, none):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join("".join(rng.choice(list("abcdefgh"), rng.integers(3, 8))) + ("&&&" if i % 12 == 0 else "")
                         for _ in range(60))) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 12 == 0, 0).otherwise(1).alias("quality")).where("doc_id < 600")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs, labels).collect()}
    assert sum(kept[i] != (i % 12 != 0) for i in range(1200)) <= 6
    got = judge_quality(odd, labels, keep_text=True)
    assert got.count() == 15 and got.columns.count("kept") == 1 and "fp" in got.columns
    assert {r["doc_id"] for r in got.where("not base_failed").collect()} >= {0, 1, 9, None}
    assert {r["doc_id"] for r in got.where("base_failed").collect()} == {2, 3, 4, 5, 6, 7, 10}
    assert judge_quality(none, labels).count() == 0
    assert judge_quality(odd, labels.limit(0)).where("kept = base_failed").count() == 0


def test_isolated_points_score_higher():
    x = np.vstack([np.random.default_rng(0).normal(size=(500, 2)), [[9, 9]]])
    score = IsolationForest.fit(x).score(x)
    assert score[-1] == score.max()
    assert choose_threshold([]) == float("inf")
    assert choose_threshold([(0.9, 0, 5), (0.8, 0, 3), (0.7, 50, 9), (0.1, 50, 0)]) == 0.8


# --- fingerprints -----------------------------------------------------------

def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(spark, odd, none):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(list("abcdefghijklmnop"), 3).tolist() + [f"v{rng.integers(900)}" for _ in range(150)]) for _ in range(40)]
    texts = base + [t.replace(t.split()[k], "changed", 1) for k in (5, 50, 100, 140) for t in base]
    rows = [(i, t, None, None) for i, t in enumerate(texts, 100)]
    docs = spark.createDataFrame(rows, DOCS).unionByName(odd)
    prints = {(r["doc_id"], r["text"]): plain_fingerprint(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    component = {k: k[0] for k in prints}
    while True:
        lower = {k: min(component[o] for o in prints if (prints[k] ^ prints[o]).bit_count() <= 4) for k in prints}
        if lower == component:
            break
        component = lower
    got = simhash_groups(docs).collect()
    assert len(got) == len(rows) + 15 and len(set(component.values())) < len(prints) - 20
    for r in got:
        if r["doc_id"] is not None:
            key = next(k for k in prints if k[0] == r["doc_id"])
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[key]:016x}", component[key])
    assert fingerprint("A  b\nc D e") == plain_fingerprint("a b c d e")
    assert simhash_groups(none).count() == 0


def test_a_dense_bucket_gives_few_edges():
    prints = np.unique(np.uint64(1) << np.arange(60, dtype=np.uint64) | np.uint64(1 << 62))
    a, b = links_of_bucket(prints)
    assert len(a) == len(prints) - 1


# --- passages ---------------------------------------------------------------

def plain_removal(rows, window):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            part = tuple(words[i:i + window])
            gone |= set(range(i, i + window)) if part in seen else set()
            seen.add(part)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("largest", [2000, 1])
def test_removed_passages_equal_brute_force(odd, none, monkeypatch, largest):
    monkeypatch.setattr(passages, "LARGEST_PART", largest)
    rows = {(r["doc_id"], r["text"]) for r in odd.collect() if r["doc_id"] is not None}
    wanted = plain_removal(rows, 20)
    got = remove_repeats(odd).collect()
    assert len(got) == 15
    for r in got:
        if r["doc_id"] is None:
            assert (r["n_words"], r["n_removed"]) == (40, 0)
        else:
            assert (r["n_words"], r["n_removed"], r["kept_text"]) == wanted[r["doc_id"]]
    assert wanted[1][1] == 60 and wanted[7][1] == 60 and wanted[10][1] > 100
    assert remove_repeats(none).count() == 0


# --- languages --------------------------------------------------------------

def test_languages_are_told_apart_on_held_out_documents(spark, data_dir, odd, none):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("held_out", held_out("doc_id"))
    profiles = learn_profiles(docs.where("not held_out"))
    judged = identify_languages(docs.where("held_out"), profiles)
    assert judged.where("lang = lang_pred").count() > 0.97 * judged.count()
    assert judged.where("score < 0 or score > 1").count() == 0
    strange = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 4 = !"), (4, "le " * 300_000), (5, "漢字")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(strange, profiles).collect()}
    assert [got[i] for i in (1, 2, 3)] == ["und"] * 3 and got[4] == "fr" and got[5] in profiles.languages
    assert identify_languages(none, profiles).count() == 0
    empty = learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(odd, empty).where("lang_pred <> 'und'").count() == 0


# --- mixing -----------------------------------------------------------------

def shares_of(spark, **shares):
    return spark.createDataFrame(list(shares.items()), "value string, share double")


def raked_by_hand(cells, targets, rounds=200):
    """Plain raking of {categories: words} to one {category: share} per dimension, which name all."""
    scale = dict.fromkeys(cells, 1.0)
    total = sum(cells.values())
    for _ in range(rounds):
        for d, shares in enumerate(targets):
            for value, share in shares.items():
                have = sum(scale[c] * cells[c] for c in cells if c[d] == value) / total
                for c in cells:
                    if c[d] == value:
                        scale[c] *= share / have
    return scale


def test_raking_equals_a_plain_version(spark):
    cells = {("a", "x"): 500, ("a", None): 100, (None, "x"): 50, (None, None): 350}
    sums = spark.createDataFrame([(*c, n) for c, n in cells.items()] + [("empty", "x", 0)], "s string, l string, n long")
    got = rake(sums, {"s": shares_of(spark, a=0.3), "l": shares_of(spark, x=0.5, absent=0.1)}, most=100.0, tolerance=1e-7)
    wanted = raked_by_hand(cells, [{"a": 0.3, None: 0.7}, {"x": 0.5 / 0.9, None: 0.4 / 0.9}])
    for row in got.where("n > 0").collect():
        assert row["scale"] == pytest.approx(wanted[row["s"], row["l"]], rel=1e-4)


def test_no_scale_exceeds_its_bound(spark):
    sums = spark.createDataFrame([("tiny", 1), ("a", 500), ("b", 499)], "s string, n long")
    scale = {r["s"]: r["scale"] for r in rake(sums, {"s": shares_of(spark, tiny=0.2, a=0.4, b=0.4)}, most=3.0).collect()}
    assert scale["tiny"] == 3.0 and scale["a"] == pytest.approx(0.8) and scale["b"] == pytest.approx(0.4 / 0.499)


@pytest.mark.parametrize("size, sources", [("20", 200), ("1 + id % 1000", 1000)])
def test_every_small_source_meets_its_target(spark, size, sources):
    docs = (spark.range(sources * 3).select(F.col("id").alias("doc_id"), F.expr(f"repeat('w ', cast({size} as int))").alias("text"),
                                            F.expr(f"'s' || id % {sources}").alias("source"),
                                            F.expr("if(id % 7 < 2, 'de', 'en')").alias("lang")))
    sums = count_words(docs, ["source", "lang"])
    targets = smoothed_shares(sums, {"source": 0.5, "lang": 0.5})
    got = mix_documents(docs, targets, sums=sums)
    weight = F.sum(F.col("probability") * F.col("n_tokens"))
    total = got.agg(weight).first()[0]
    for column, count in (("source", sources), ("lang", 2)):
        share = {r[0]: r[1] / total for r in got.groupBy(column).agg(weight).collect()}
        wanted = {r["value"]: r["share"] for r in targets[column].collect()}
        assert len(wanted) == count and sum(wanted.values()) == pytest.approx(1)
        assert all(share[v] == pytest.approx(wanted[v], rel=0.02) for v in wanted)


def test_the_sample_has_the_target_shares(spark, odd, none):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                     F.expr("if(id % 10 < 7, 'big', if(id % 10 = 9, null, 's' || id % 10))").alias("source"),
                                     F.expr("if(id % 3 = 0, 'de', 'en')").alias("lang"))
    got = mix_documents(docs, {"source": shares_of(spark, big=0.4), "lang": shares_of(spark, de=0.5)})
    taken = got.where("sampled")
    n = taken.count()
    assert got.count() == 20000 and n > 5000
    assert taken.where("source = 'big'").count() / n == pytest.approx(0.4, abs=0.02)
    assert taken.where("lang = 'de'").count() / n == pytest.approx(0.5, abs=0.02)
    shares = {r["value"]: r["share"] for r in smoothed_shares(count_words(docs, ["source"]), {"source": 0.5})["source"].collect()}
    assert shares["big"] < 0.7 and shares["big"] > shares["s7"] and None not in shares
    assert mix_documents(odd, {"kept": shares_of(spark, k=0.5)}).count() == 15
    assert mix_documents(none, {"kept": shares_of(spark, k=0.5)}).count() == 0
