"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from lakesmith.llm import conversations as conv
from lakesmith.llm.jobs import conversation_repairs


def all_repairs(turns):
    """Every repair without two inserts in a row, which never pay, as (cost, audit, repaired turns)."""
    seen, rows = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))

    def extend(i, inserted):
        if not inserted:
            for role in ("user", "assistant"):
                for cost, audit, out in extend(i, True):
                    yield cost + 3, "I" + audit, [(role, "")] + out
        if i == len(rows):
            yield 0, "", []
            return
        role, text, fault = rows[i]
        for cost, audit, out in extend(i + 1, False):
            yield cost + 4, "D" + audit, out
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                yield cost + extra, "K" + audit, [(role, text)] + out
                for new in ("user", "assistant"):
                    yield cost + extra + 3, "R" + audit, [(new, text)] + out

    sound = (r for r in extend(0, False) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in r[2])))
    return min(sound), [f for _, _, f in rows]


@pytest.mark.parametrize("stretch", [2, 256])
def test_equals_the_best_of_all_repairs(spark, monkeypatch, stretch):
    monkeypatch.setattr(conv, "STRETCH", stretch)
    # Made-up chat turns with made-up damage.
    rng = random.Random(stretch)
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             rng.choice(["Hi.", "Yes!", "and then", "", None, "No.  ", "Why?"])) for c in range(40) for _ in range(rng.randrange(1, 5))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in range(41)], "conv_id long")
    got = {r["conv_id"]: r for r in conversation_repairs(df, ids).collect()}
    assert len(got) == 41 and got[40]["audit"] == "" and got[40]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    order = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or " ", " " if r[3] is None else r[3])
    for key, group in groupby(sorted(rows, key=order), lambda r: r[0]):
        group = list(group)
        turns = [(r[2] or " ", " " if r[3] is None else r[3]) for r in group]
        (cost, audit, repaired), faults = all_repairs(turns)
        row, initials = got[key], [role[:1] for role, _ in turns]
        numbers = [r[1] for r in group if r[1] is not None]
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()


def test_one_long_conversation_and_an_empty_table(spark):
    # Made-up chat turns.
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3001)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = conversation_repairs(df, df).collect()[0]
    assert (row["cost"], row["audit"]) == (3, "K" * 3001 + "I")
    assert conversation_repairs(df.limit(0), df.limit(0)).count() == 0
