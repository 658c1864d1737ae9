"""Mixing documents to target shares of sources, languages and topics.

Token counts per combination of categories are raked: scaled to one set of
targets after the other until all hold.  The scale of a combination is then
the relative probability with which its documents are sampled.  Targets, counts
and scales are tables, so every source can have its own target, however many
there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Most times its natural share that smoothing gives a category, and that raking
#: gives a combination.  A sample so holds at least ``1 / LARGEST_SCALE`` of the words.
LARGEST_BOOST, LARGEST_SCALE = 2.0, 4.0

#: Patterns of topics, looked for in the whole text; the first that occurs counts.
TOPICS = {
    "legal": r"(?i)\b(licensed under|copyright|all rights reserved|terms of (use|service))\b",
    "correspondence": r"\w@[\w-]+\.\w",
    "tabular": r"\|[^|\n]+\|[^|\n]+\|[^|\n]+\|",
}


def topic_of(text: str, topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in the text, else ``general``."""
    topic = F.lit("general")
    for name, pattern in reversed(topics.items()):
        topic = F.when(F.col(text).rlike(pattern), F.lit(name)).otherwise(topic)
    return topic


def count_words(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """Sums ``n`` of words per combination of ``columns``, computed once."""
    words = F.regexp_count(F.col(text), F.lit(WORD)).cast("long")
    return materialize(docs.groupBy(*columns).agg(F.coalesce(F.sum(words), F.lit(0)).alias("n")))


def smoothed_shares(sums: DataFrame, exponents: dict[str, float], boost: float = LARGEST_BOOST) -> dict[str, DataFrame]:
    """Targets between the natural and equal shares of each column's values.

    A value's share of the words in ``sums`` is raised to the column's exponent
    and scaled anew: 1 keeps it, 0 makes all equal.  No value gets more than
    about ``boost`` times its natural share, so that tiny ones don't shrink the
    sample.  NULLs get no target; what they are due is left over.
    """
    total = sums.agg(F.sum("n")).first()[0] or 1
    targets = {}
    for column, exponent in exponents.items():
        natural = sums.groupBy(F.col(column).alias("value")).agg((F.sum("n") / total).alias("natural")).where("natural > 0")
        raised = natural.withColumn("raised", F.pow("natural", F.lit(exponent)))
        whole = raised.agg(F.sum("raised")).first()[0] or 1.0
        bounded = raised.withColumn("share", F.least(F.col("raised") / whole, boost * F.col("natural")))
        whole = bounded.agg(F.sum("share")).first()[0] or 1.0
        targets[column] = bounded.where("value is not null").select("value", (F.col("share") / whole).alias("share"))
    return targets


def rake(sums: DataFrame, targets: dict[str, DataFrame], most: float = LARGEST_SCALE, rounds: int = 50,
         tolerance: float = 0.001) -> DataFrame:
    """``sums`` (words ``n`` per combination of categories) with the ``scale`` that meets all ``targets``.

    ``targets`` maps a column to a table of ``value``, once each, and ``share``.
    Values that it doesn't name, NULL among them, are pooled and share the
    rest.  Shares of values without words are divided among the others.

    No scale exceeds ``most``: other combinations make up for it where they
    can.  Rounds end when every category is within ``tolerance`` of its
    target, as a part of it, or when they come no nearer because the targets
    contradict each other; those of the last column then hold.
    """
    cells = sums
    for i, (column, shares) in enumerate(targets.items()):
        named = shares.select(F.col("value").alias(f"_pool{i}"), F.col("share").alias(f"_share{i}"))
        cells = cells.join(named, F.col(column) == F.col(f"_pool{i}"), "left")
    cells = materialize(cells.withColumn("_free", F.lit(1.0)))
    scale = F.least("_free", F.lit(most))
    total = cells.agg(F.sum("n")).first()[0] or 1
    wanted = _wanted_shares(cells, list(targets.values()))
    before = float("inf")
    for _ in range(rounds):
        # One plan and one written table a round: the counts are few, starting jobs takes the time.
        raked, off, away = cells, [F.lit(0.0)], F.lit(0.0)
        for i, share in enumerate(wanted):
            have = (raked.groupBy(F.col(f"_pool{i}").alias("_of")).agg((F.sum(F.col("n") * scale) / total).alias("_have"))
                    .where("_have > 0"))
            ratio = F.coalesce(share / F.col("_have"), F.lit(0.0))
            raked = (raked.join(have, F.col(f"_pool{i}").eqNullSafe(F.col("_of")), "left")
                     .withColumns({f"_off{i}": F.abs(ratio - 1), f"_away{i}": F.col("n") * scale * F.abs(ratio - 1) / total,
                                   "_free": F.col("_free") * ratio}).drop("_of", "_have"))
            off.append(F.col(f"_off{i}"))
            away += F.col(f"_away{i}")
        raked = materialize(raked.select(*cells.columns, F.greatest(F.lit(0.0), *off).alias("_off"), away.alias("_away")))
        worst, away = raked.where("n > 0 and _away > 0").agg(F.max("_off"), F.sum("_away")).first()
        cells = raked.drop("_off", "_away")
        if (worst or 0.0) < tolerance or away > 0.99 * before:
            break
        before = away
    return cells.select(*sums.columns, scale.alias("scale"))


def _wanted_shares(cells: DataFrame, targets: list[DataFrame]) -> list[Column]:
    """Per column, the share wanted of a row's category, divided among those that have words."""
    sizes = []
    for i, shares in enumerate(targets):
        present = cells.where("n > 0").groupBy(f"_pool{i}").agg(F.max(f"_share{i}").alias("share"))
        sizes += [shares.agg(F.lit(2 * i).alias("i"), F.sum("share"), F.lit(0)),
                  present.agg(F.lit(2 * i + 1).alias("i"), F.sum("share"), F.count_if(F.col(f"_pool{i}").isNull()))]
    found = sorted(reduce(DataFrame.union, sizes).collect()) if sizes else []
    wanted = []
    for i, (given, kept) in enumerate(zip(found[::2], found[1::2])):
        rest = max(0.0, 1 - (given[1] or 0.0))
        whole = (kept[1] or 0.0) + rest * kept[2] or 1.0
        wanted.append(F.coalesce(f"_share{i}", F.lit(rest)) / whole)
    return wanted


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame], key: str = "doc_id", text: str = "text",
                  seed: int = 42, sums: DataFrame | None = None, most: float = LARGEST_SCALE) -> DataFrame:
    """``docs`` with ``n_tokens`` (words), ``probability`` and ``sampled``.

    ``targets`` and ``most`` are those of :func:`rake`.  Sampling is without
    replacement at the largest size that the targets allow: the scarcest
    combination is taken whole.  The draw depends on a document's key and
    text, so a rerun takes the same ones and repeated rows go together.
    Documents without words weigh nothing and follow their combination, or
    are left out if one of its categories has no words at all.  Input columns
    named like a result column are replaced.

    ``sums`` spares counting the words if :func:`count_words` has already run.
    """
    sums = count_words(docs, list(targets), text) if sums is None else sums
    scales = materialize(rake(sums, targets, most))
    largest = scales.where("n > 0").agg(F.max("scale")).first()[0] or 1.0
    rates = scales.select(*(F.col(c).alias(f"_of{i}") for i, c in enumerate(targets)),
                          F.least(F.col("scale") / largest, F.lit(1.0)).alias("_rate"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_of{i}")) for i, c in enumerate(targets)))
    return (docs.drop("probability", "sampled").withColumn("n_tokens", words).join(rates, same, "left")
            .withColumn("probability", F.coalesce("_rate", F.lit(0.0)))
            .withColumn("sampled", draw < F.col("probability")).drop("_rate", *(f"_of{i}" for i in range(len(targets)))))
