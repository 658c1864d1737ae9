"""Benchmark passages in documents, against a plain search."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lakesmith.llm.contamination import flag_contamination


def lower_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    listed = {}
    for item, text in items:
        words = lower_words(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            listed.setdefault(tuple(words[i:i + n]), set()).add(str(item))
    out = []
    for doc, text in docs:
        words, hit, named = lower_words(text), set(), set()
        for n in {len(w) for w in listed}:
            for i in range(len(words) - n + 1):
                if found := listed.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    named |= found
        out.append((doc, len(words), len(hit), sorted(named)))
    return out


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["Ä", "b2", "c", "DE", "f", "日本", "g"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, some(30)), (2, some(30)), (10, "c b2 f"), (11, "g"), (12, None), (13, " .,"), (14, some(6)), (15, some(10))]
    items += [items[0], (16, items[1][1])]
    docs = [(i, some(rng.randrange(0, 9))) for i in range(30)]
    docs += [(40 + i, some(12) + " x, " + text.upper() + "! y") for i, (_, text) in enumerate(items[:2])]
    docs += [(50, None), (51, ""), (52, "y " * 30_000 + items[0][1]), (40, docs[30][1])]
    df = spark.createDataFrame(docs, "doc_id int, text string").withColumn("hits", F.lit(1).alias("hits"))
    got = flag_contamination(df.drop("hits"), spark.createDataFrame(items, "item_id int, text string"))
    rows = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got.collect())
    assert rows == sorted(expected(docs, items))


def test_clashing_names_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, text, 7)], "text_id int, text string, item_id int")
    items = spark.createDataFrame([("q", text), (None, text)], "item_id string, text string")
    row = flag_contamination(docs, items).collect()[0]
    assert (row["text_id"], row["item_id"], row["n_hit"], row["items"]) == (None, 7, 10, ["q"])
    assert flag_contamination(docs, items.limit(0)).collect()[0]["n_hit"] == 0
    assert flag_contamination(docs.limit(0), items).count() == 0
