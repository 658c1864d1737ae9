"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakesmith.llm import phrases
from lakesmith.llm.phrases import collocations


def expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    out = []
    for lang, c in counts.items():
        likely = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + n] for p, a in likely.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if a >= c[p[i:i + n]]}
        listed = []
        for p, a in likely.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(listed)[:top])]
    return sorted(out)


@pytest.mark.parametrize("tasks", ["1", "8"])
def test_equals_a_plain_count(spark, tasks):
    rng = random.Random(5)
    vocabulary = ["The", "the", "of", "Ärger", "x\x00y", "日本", "b", "c", "d"]
    rows = [(rng.choice(["en", "de", None, ""]), "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","])
                                                         for _ in range(rng.randrange(60)))) for _ in range(150)]
    rows += [("en", "of the of the of the " * 2000), ("en", None), ("de", ""), ("de", " .,")] + rows[:5]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        got = collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), least=8, top=50).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, got)) == expected(rows, 8, 50)


def test_no_phrases_in_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_sorting_adds_up_the_weights_of_equal_suffixes():
    suffixes = np.array([[5, 5, 9], [7, 7, 7], [0, 1, 1]], np.int64)
    counted = dict((tuple(words), n) for words, n in phrases.three_way_counts(suffixes, np.array([10**12, 1, 10**12]), 2))
    assert counted == {(5, 7): 10**12 + 1, (9, 7): 10**12, (9, 7, 1): 10**12}


def test_stored_rows_stay_small_however_many_texts_there_are(spark):
    docs = spark.createDataFrame([("en", f"w{i} of the, " * 40) for i in range(2000)], "lang string, text string").coalesce(1)
    encoded, words = phrases.encoded_texts(docs)
    sizes = [r[0] for r in encoded.selectExpr("length(codes) div 8").collect()]
    assert max(sizes) < 2 * phrases.ROW_CODES and sum(sizes) >= 2000 * 40 * 3
    assert words.agg({"count": "sum"}).first()[0] == 2000 * 40 * 3


def test_suffixes_grow_with_the_corpus_not_with_the_frequent_pairs(spark):
    rng = random.Random(7)
    sizes = []
    for texts in (300, 1500):
        # Of 1,600 pairs of words, hardly any occurs 20 times in the small corpus and nearly all do in the large one.
        rows = [("en", " ".join(f"w{rng.randrange(40)}" for _ in range(50))) for _ in range(texts)]
        encoded, words = phrases.encoded_texts(spark.createDataFrame(rows, "lang string, text string"))
        frequent, places = phrases.frequent_words(words, 20)
        assert len(frequent) == 41 and places == texts * 50
        sizes.append(phrases.stored_suffixes(encoded, spark.sparkContext.broadcast(frequent)).count())
    assert sizes[0] > 300 * 45 and sizes[1] <= 5.1 * sizes[0]
