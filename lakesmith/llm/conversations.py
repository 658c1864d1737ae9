"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn, then pairs of a user's and an
assistant's turn.  Repairing one is a deduction: from "the first ``i`` turns are
repaired and the last role was ``q``" each edit of the next turn concludes a
further item, at a weight of its cost and its letter in the audit.  An agenda
holds the items found and always finalises the lightest (Knuth's algorithm), so
the first derivation of the goal is the cheapest, ties by the audit.

Long conversations are cut into stretches that are solved side by side for every
role they may follow.  Further deductions join them, each with the derivations of
two neighbouring spans as antecedents.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import lakesmith
from lakesmith.workspace import materialize, ship_package

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns per stretch.
STRETCH = 256

#: What a conversation may continue with: state and role initial to the next state.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
#: The role that a rewritten or inserted turn gets after each state.
MISSING = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

_WORDLESS = re.compile(r"[\x20\x09-\x0D]*\Z")
_CLOSED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")

Steps = dict[int, list[tuple[int, int, str]]]


def fault_of(text: str, seen: bool) -> str:
    """The first fault of a turn: ``blank``, ``duplicate``, ``truncated`` or none."""
    if _WORDLESS.match(text):
        return "blank"
    if seen:
        return "duplicate"
    return "" if _CLOSED.search(text) else "truncated"


def edits(role: str, fault: str) -> Steps:
    """What can be done with a turn after each state: next state, cost and audit letter."""
    steps: Steps = {}
    for state, missing in MISSING.items():
        steps[state] = [(state, DELETE, "D")]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault else 0
            steps[state].append((FOLLOWS[state, missing[0]], REROLE + extra, "R"))
            if (state, role[:1]) in FOLLOWS:
                steps[state].append((FOLLOWS[state, role[:1]], extra, "K"))
    return steps


INSERTS: Steps = {state: [(FOLLOWS[state, role[0]], INSERT, "I")] for state, role in MISSING.items()}


def lightest(steps: list[Steps], start: int, inserts: Steps) -> dict[int, tuple[int, str]]:
    """The least cost, with its least audit, of reaching each state after all steps.

    ``inserts`` may be applied before each step and at the end.  A deduction only
    adds to cost and audit, and of two ways to one item with equal costs neither
    audit begins the other, so adding keeps their order: what the agenda gives
    first is final.
    """
    agenda = [(0, "", 0, start)]
    final: dict[tuple[int, int], tuple[int, str]] = {}
    while agenda:
        cost, audit, place, state = heapq.heappop(agenda)
        if (place, state) in final:
            continue
        final[place, state] = cost, audit
        for after, price, letters in inserts.get(state, ()):
            heapq.heappush(agenda, (cost + price, audit + letters, place, after))
        if place < len(steps):
            for after, price, letters in steps[place].get(state, ()):
                heapq.heappush(agenda, (cost + price, audit + letters, place + 1, after))
    return {state: final[place, state] for place, state in final if place == len(steps)}


def ways_through(steps: list[Steps], inserts: Steps) -> Steps:
    """The lightest derivation between every two states, as one step."""
    return {start: [(stop, *weight) for stop, weight in lightest(steps, start, inserts).items()] for start in MISSING}


def join_spans(spans: list[Steps]) -> Steps:
    """The lightest derivations over neighbouring spans, joined two by two."""
    while len(spans) > 1:
        spans = [ways_through(spans[i:i + 2], {}) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


def count_illegal(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def rewrite(state: int, audit: str, turns: list[tuple[str, str]]) -> tuple[int, list[tuple[str, str]]]:
    """Apply the edits of ``audit`` after ``state``; also returns the state reached."""
    out, rows = [], iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter != "K":
            role = MISSING[state]
        out.append((role, text))
        state = FOLLOWS[state, role[:1]]
    return state, out


def per_row(audit: str, sizes: list[int]) -> Iterator[str]:
    """``audit`` cut so that each part edits the next ``sizes`` turns; the last has the rest."""
    begin = 0
    for size in sizes[:-1]:
        end = begin
        while size:
            size -= audit[end] != "I"
            end += 1
        yield audit[begin:end]
        begin = end
    yield audit[begin:]


def arrow_of(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def stretches_of(conversations: DataFrame) -> DataFrame:
    """Consecutive turns with their faults and the cheapest repairs between any two states."""
    ship_package(conversations.sparkSession, lakesmith)
    turns = materialize(conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        F.monotonically_increasing_id().alias("row")))
    # Row numbers of first occurrences are spread evenly, whatever the conversations' sizes.
    first = turns.groupBy("conv_id", "role", "text").agg(F.min(F.struct("turn", "row")).alias("first")).select(
        F.col("first.row").alias("row"), F.lit(False).alias("seen"))
    order = ["conv_id", "turn", "role", "text", "row"]
    marked = turns.join(first, "row", "left").select(*order, F.coalesce("seen", F.lit(True)).alias("seen"))
    schema = (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, seq long, turns array<struct<role: string, text: string>>, "
              "initials string, blank long, duplicate long, truncated long, "
              "ways array<struct<start: int, stop: int, cost: long, audit: string>>")

    arrow = arrow_of(schema)

    def solve(seq, part):
        faults = [fault_of(text, seen) for _, _, text, seen in part]
        initials = "".join(role[:1] or " " for _, role, _, _ in part)
        ways = ways_through([edits(r, f) for r, f in zip(initials, faults)], INSERTS)
        return {"conv_id": part[0][0], "seq": seq, "turns": [{"role": r[1], "text": r[2]} for r in part],
                **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
                "initials": initials,
                "ways": [dict(zip(("start", "stop", "cost", "audit"), (s, *w))) for s in ways for w in ways[s]]}

    def run(batches):
        seq = TaskContext.get().partitionId() << 32
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for _, group in groupby(rows, lambda r: r[0]):
            while part := list(islice(group, STRETCH)):
                yield from pa.Table.from_pylist([solve(seq, part)], arrow).to_batches()
                seq += 1

    # Ranges of turns, not of conversations: a very long one is spread over tasks.
    spread = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(spread.select("conv_id", "role", "text", "seen").mapInArrow(run, schema))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the turns (``conv_id``, ``turn``, ``role``, ``text``) of all conversations.

    Returns one row per conversation (``conv_id``, ``gaps`` in the turn numbers,
    faulty turns ``blank``, ``duplicate`` and ``truncated``, ``illegal`` role
    changes, the repair's ``cost`` and ``audit``) and the repaired
    conversations in parts (``conv_id``, ``seq``, ``turns``).

    Turns are ordered by number, NULLs first, then by role and text.  A NULL role
    or text counts as one space.  Repeated rows are duplicates.  Rows with a NULL
    ``conv_id`` form one conversation.
    """
    stretches = stretches_of(conversations)

    def plan(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["seq"])
        spans = [{s: [(w["stop"], w["cost"], w["audit"]) for w in r["ways"] if w["start"] == s] for s in MISSING} for r in rows]
        cost, audit = min((cost, audit) for stop, cost, audit in join_spans(spans)[START] if stop in COMPLETE)
        illegal = count_illegal("".join(r["initials"] for r in rows))
        out, state = [], START
        for row, part in zip(rows, per_row(audit, [len(r["initials"]) for r in rows])):
            out.append({"seq": row["seq"], "state": state, "audit": part, "cost": cost, "illegal": illegal})
            state, _ = rewrite(state, part, [(initial, "") for initial in row["initials"]])
        return pa.Table.from_pylist(out, plan_arrow)

    plan_schema = "seq long, state int, audit string, cost long, illegal long"
    plan_arrow = arrow_of(plan_schema)
    plans = stretches.select("conv_id", "seq", "initials", "ways").groupBy("conv_id").applyInArrow(plan, plan_schema)
    planned = materialize(stretches.drop("ways", "initials").join(plans, "seq"))

    def apply(batches):
        for batch in batches:
            turns = [[{"role": role, "text": text} for role, text in
                      rewrite(r["state"], r["audit"], [(t["role"], t["text"]) for t in r["turns"]])[1]] for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["seq"], pa.array(turns, repaired.field("turns").type)], schema=repaired)

    repaired_schema = StructType([planned.schema[c] for c in ("conv_id", "seq", "turns")])
    repaired = to_arrow_schema(repaired_schema)
    counts = conversations.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    summary = planned.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")), F.first("illegal").alias("illegal"), F.first("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("seq", "audit")))["audit"], "").alias("audit"))
    summary = summary.withColumnRenamed("conv_id", "_conv").join(counts, F.col("_conv").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return summary, planned.select("conv_id", "seq", "state", "audit", "turns").mapInArrow(apply, repaired_schema)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of each repaired conversation, its turns as ``role:text`` lines.

    A task reads the parts in order and holds one at a time.
    """

    def run(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for key, parts in groupby(rows, lambda r: r[0]):
            digest, between = hashlib.sha256(), b""
            for turn in (t for part in parts for t in part[2]):
                digest.update(between + f"{turn['role']}:{turn['text']}".encode())
                between = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array([key], arrow.field(0).type), pa.array([digest.hexdigest()])], schema=arrow)

    schema = StructType([repaired.schema["conv_id"]]).add("repaired_sha256", "string")
    arrow = to_arrow_schema(schema)
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "seq").mapInArrow(run, schema)
