"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Turns can be kept, given another role,
deleted, or inserted with an empty text, and each edit has a cost.

The turns are parsed with a graph-structured stack.  In this grammar the
symbol last put on a stack decides what may follow, so stacks that end alike
share their top, and each top keeps only its cheapest history: least cost, then
the least audit, which names the edits by their initials (``D``, ``I``, ``K``,
``R``).  Insertions wait until the next turn that stays.  Deletions then come
first, which gives the least audit, and no history is the beginning of another,
so the order among tops decides later ties as well.  As only cost differences
and that order matter, the parser meets few different stacks, and remembers
what each does with each kind of turn.

Turns are ordered by ``turn`` (null first), equal ones by a digest of role and
text.  The first fault of a turn counts: ``blank`` without any word,
``duplicate`` if an earlier turn has the same role and text, ``truncated`` if it
doesn't end in one of ``.!?``.  Blank and duplicate turns must go.  A null role
or text is empty.  Rows without a ``conv_id`` form one conversation.

A conversation is one sequence with one audit, so one task reads it, in a stream
and without its texts; it holds a reference per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.store import stored

REROLE, INSERT, DELETE, TRUNCATED = 2, 2, 3, 1
FAULTS = ("", "blank", "duplicate", "truncated")
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: What may follow each top, and what has to be inserted before a turn or the end otherwise.  "" is an empty stack.
INSERTED = {("", "s"): "", ("", "u"): "", ("", "a"): "u", ("s", "u"): "", ("s", "a"): "u",
            ("u", "a"): "", ("u", "u"): "a", ("a", "u"): "", ("a", "a"): "u",
            ("", "end"): "", ("s", "end"): "ua", ("u", "end"): "a", ("a", "end"): ""}

Batches = Iterator[pa.RecordBatch]
#: Tops of the stack in the order of their audits: (symbol, cost above the cheapest).
Tops = tuple[tuple[str, int], ...]


@lru_cache(maxsize=1 << 16)
def shift(tops: Tops, role: str, fault: int) -> tuple[Tops, int, tuple[tuple[int, str], ...]]:
    """Read one turn: the new tops, what the cheapest costs, and for each the top it came from and its letters."""
    best: dict[str, tuple[int, int, str]] = {}

    def reach(symbol: str, cost: int, parent: int, letters: str) -> None:
        best[symbol] = min(best.get(symbol, (cost, parent, letters)), (cost, parent, letters))

    for parent, (top, cost) in enumerate(tops):
        reach(top, cost + DELETE, parent, "D")
        if FAULTS[fault] in ("blank", "duplicate"):
            continue
        stays = cost + (TRUNCATED if FAULTS[fault] == "truncated" else 0)
        for symbol, letter, price in ((role, "K", 0), ("u", "R", REROLE), ("a", "R", REROLE)):
            before = INSERTED.get((top, symbol))
            if before is not None:
                reach(symbol, stays + price + INSERT * len(before), parent, "I" * len(before) + letter)
    least = min(cost for cost, _, _ in best.values())
    order = sorted(best, key=lambda symbol: best[symbol][1:])
    return (tuple((s, best[s][0] - least) for s in order), least, tuple(best[s][1:] for s in order))


def repair(turns: Iterator[tuple[str, int]]) -> tuple[int, str]:
    """Least cost and its least audit for turns given as (initial of the role, fault)."""
    tops, spent, links = (("", 0),), 0, []
    for role, fault in turns:
        tops, cost, back = shift(tops, role, fault)
        spent += cost
        links.append(back)
    ends = [(cost + INSERT * len(INSERTED[top, "end"]), at, "I" * len(INSERTED[top, "end"]))
            for at, (top, cost) in enumerate(tops)]
    cost, at, last = min(ends)
    letters = [last]
    for back in reversed(links):
        at, step = back[at]
        letters.append(step)
    return spent + cost, "".join(reversed(letters))


def edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits of an audit."""
    top = ""
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        top = role[:1] if letter == "K" else "a" if top == "u" else "u"
        yield (role if letter == "K" else ROLES[top]), text


PLAN = ("conv_id long, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string")


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * len(schema), schema)],
                                      schema=schema)


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _planned(batches: Batches) -> Batches:
    """One plan per conversation from its turns in order: conv_id, turn, same, role, fault."""
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in PLAN.split(", ")])
    done = []
    for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
        faults, seen = [0] * len(FAULTS), {"n": 0, "turns": 0, "illegal": 0, "first": None, "last": None}

        def turns():
            before = (None, None, None)
            for _, turn, same, role, fault in rows:
                if (turn, same) == before[:2] and FAULTS[fault] != "blank":
                    fault = FAULTS.index("duplicate")  # copies of one turn lie side by side
                faults[fault] += 1
                seen["illegal"] += seen["n"] > 0 and before[2] + role not in ("su", "ua", "au")
                seen["n"] += 1
                if turn is not None and turn != seen["last"]:
                    seen["turns"] += 1
                    seen["first"] = turn if seen["first"] is None else seen["first"]
                    seen["last"] = turn
                before = (turn, same, role)
                yield role, fault

        cost, audit = repair(turns())
        gaps = seen["last"] - seen["first"] + 1 - seen["turns"] if seen["turns"] else 0
        done.append((conv_id, seen["n"], gaps, *faults[1:], seen["illegal"], cost, audit))
        if len(done) == 1000:
            yield _table(done, schema)
            done = []
    yield _table(done, schema)


def _with_digest(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                        F.md5(F.concat_ws(":", F.length(role), role, text)).alias("same"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, and cost and audit of its cheapest repair.

    ``gaps`` counts the numbers that are missing between its first and last
    turn, ``illegal`` the neighbouring turns whose roles may not follow each other.
    """
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    blank, duplicate, truncated = (FAULTS.index(f) for f in ("blank", "duplicate", "truncated"))
    fault = F.when(last == "", blank).when(last.isin(".", "!", "?"), 0).otherwise(truncated)
    narrow = _with_digest(turns).select(
        "conv_id", "turn", "same", F.left("role", F.lit(1)).alias("role"), fault.alias("fault"))
    first = narrow.groupBy(F.col("conv_id").alias("_conv"), F.col("same").alias("_same")).agg(
        F.min(F.struct("turn")).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    again = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("same") == F.col("_same"))
    later = (F.struct("turn") > F.col("_first")) & (F.col("fault") != blank)
    return (narrow.join(first, again, "left")
            .select("conv_id", "turn", "same", "role", F.when(later, duplicate).otherwise(F.col("fault")).alias("fault"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "same").mapInArrow(_planned, PLAN))


def _edited_conversations(batches: Batches) -> Iterator[tuple[int, Iterator[tuple[str, str]]]]:
    """Each conversation with its turns after the edits; its plan comes first."""
    for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
        audit = next(rows)[-1]
        yield conv_id, edited((row[-2:] for row in rows), audit)


def _written(batches: Batches) -> Batches:
    schema, done = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())]), []
    for conv_id, turns in _edited_conversations(batches):
        for place, (role, text) in enumerate(turns):
            done.append((conv_id, place, role, text))
            if len(done) == 1000:
                yield _table(done, schema)
                done = []
    yield _table(done, schema)


def _hashed(batches: Batches) -> Batches:
    schema, done = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]), []
    for conv_id, turns in _edited_conversations(batches):
        digest = hashlib.sha256()
        for place, (role, text) in enumerate(turns):
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        done.append((conv_id, digest.hexdigest()))
    yield _table(done, schema)


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order in one task, after a row with its audit."""
    rows = _with_digest(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "same", "role", "text")
    audits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("same"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return rows.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "same")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 0, ``role`` and ``text`` of every turn after the repair."""
    return _with_plans(turns, plans).mapInArrow(_written, "conv_id long, place long, role string, text string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """The plan of every conversation, with a digest of its repaired turns as ``role:text`` lines."""
    plans = stored(plan_repairs(turns), "repairs")
    digests = _with_plans(turns, plans).mapInArrow(_hashed, "conv_id long, repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "_conv")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
