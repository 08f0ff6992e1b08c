"""Nearest vectors, periodic runs and conversation repair against brute force, on rows made up for these tests."""

import heapq
import random
from itertools import compress

import numpy as np
import pytest

from tariffscope.llm import periodic, prefix_forest, repair
from tariffscope.llm.rolling import mixed

from .rows import documents, odd_texts, words

VECTORS = "vec_id long, embedding array<double>, query_id string, rank int, score int"


def vector_table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1, 1) for i, v in rows], VECTORS)


def true_neighbours(rows, queries, k):
    """Ids and scores by comparing all pairs; vectors are padded with zeros."""
    usable = {i: v for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids, dims = np.array(sorted(usable)), max(map(len, usable.values()))
    x = np.array([usable[i] + [0.0] * (dims - len(usable[i])) for i in ids])
    out = {}
    for q in set(queries) & set(usable):
        scores = (x * x[np.searchsorted(ids, q)]).sum(axis=1)
        order = [n for n in np.lexsort((ids, -scores)) if ids[n] != q][:k]
        out[q] = [(int(ids[n]), float(scores[n])) for n in order]
    return out


def found_neighbours(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * 10.0 ** rng.integers(-3, 3)).tolist()) for i in range(40)]
    rows += [(100 + i, [3.0, -1.0, 2.0]) for i in range(30)] + [(200, None), (201, []), (202, [0.0] * 6), (203, [1.0, None]),
             (204, [float("nan"), 1.0]), (205, [float("inf")]), (None, [1.0]), (206, [1e-160] * 6), (207, [5.0])]
    queries = [i for i, _ in rows if i is not None and i % 3 == 0]
    table = vector_table(spark, rows)
    got = found_neighbours(prefix_forest.nearest(table, table.where("vec_id % 3 = 0"), k=5, recall=1.0))
    assert got == true_neighbours(rows, queries, 5)
    few = vector_table(spark, rows[:3])
    assert {q: len(f) for q, f in found_neighbours(prefix_forest.nearest(few, few)).items()} == {0: 2, 1: 2, 2: 2}
    assert prefix_forest.nearest(table.limit(0), table).count() == prefix_forest.nearest(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["unrelated", "clustered", "of many lengths"])
def test_recall_over_several_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(prefix_forest, "BLOCK_ROWS", 500)
    rng = np.random.default_rng(9)
    x = rng.normal(size=(6000, 32))
    if kind == "clustered":
        x = rng.normal(size=(60, 32))[rng.integers(0, 60, 6000) // 2] + 0.1 * x
    if kind == "of many lengths":
        x *= rng.lognormal(size=(6000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = vector_table(spark, rows)
    got = found_neighbours(prefix_forest.nearest(table, table.where("vec_id % 20 = 0"), k=10))
    want = true_neighbours(rows, range(0, 6000, 20), 10)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert all(len(got[q]) == 10 for q in want) and hits >= 0.9 * 10 * len(want)


def runs_by_hand(text):
    """Every run of a list of words, by comparing it with itself at every lag."""
    found = []
    for lag in range(1, len(text) // 4 + 1):
        at = 0
        while at + lag < len(text):
            start = at
            while at + lag < len(text) and text[at] == text[at + lag]:
                at += 1
            run = text[start:at + lag]
            if len(run) >= max(6, 4 * lag) and not any(run[p:] == run[:-p] for p in range(1, lag)):
                found.append((start, len(run), lag))
            at += 1
    return sorted(found)


def test_runs_of_random_texts():
    rng = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(rng.randrange(1, 5)):
            text, letters = [], rng.choice([1, 2, 3, 5])
            while len(text) < rng.randrange(90):
                text += [rng.randrange(letters) for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 7)
            texts.append(text)
        values = mixed(np.array([w for text in texts for w in text], np.uint64))
        ends = np.cumsum([0] + [len(text) for text in texts])
        assert periodic.find_runs(values, ends) == [(t, *run) for t, text in enumerate(texts) for run in runs_by_hand(text)]


def test_collapsed_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic, "PIECE", 4000)
    line = words(7, 9)
    texts = odd_texts() + [" ".join(["ha"] * n) for n in (5, 6, 40_000)] + [
        "a  b\ta b a b\n a b c", " x \n" + "\n".join([" ".join(line)] * 5), " ".join(words(8, 500) * 4), "b" * 9000 + " x" * 9]
    rows = [*enumerate(texts), (None, "x " * 8), (3, "y " * 7)]
    docs = documents(spark, [t for _, t in rows], [i for i, _ in rows])
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic.collapse_runs(docs).collect()), key=repr)
    want = []
    for i, text in rows:
        split = (text or "").encode().split()
        runs = runs_by_hand(split) if len(split) < 5000 else [(0, len(split), 1)] if len(set(split)) == 1 else []
        kept = [not any(s + p <= n < s + size for s, size, p in runs) for n in range(len(split))]
        want.append((i, runs, b" ".join(compress(split, kept)).decode()))
    assert got == sorted(want, key=repr)
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in
            periodic.run_digests(documents(spark, ["a " * 7 + "b c " * 4, "a b"])).collect()}
    assert best == {0: (2, 0, 7, 1, 7000), 1: (0, None, None, None, None)}
    assert periodic.run_digests(docs.limit(0)).count() == 0


FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Least (cost, audit) by trying all edits in order of cost and audit."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, top = heapq.heappop(heap)
        if at == len(turns) and top in ("", "a"):
            return cost, audit
        for role in set("ua") & set(FOLLOWS[top]):
            heapq.heappush(heap, (cost + 2, audit + "I", at, role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, top))
            if fault in (0, 3):
                stays = cost + (fault == 3)
                if initial and initial in FOLLOWS[top]:
                    heapq.heappush(heap, (stays, audit + "K", at + 1, initial))
                for role in set("ua") & set(FOLLOWS[top]):
                    heapq.heappush(heap, (stays + 2, audit + "R", at + 1, role))


def test_cheapest_repairs():
    rng = random.Random(3)
    for _ in range(300):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "t", ""]), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(7))]
        assert repair.repair(iter(turns)) == cheapest(turns)
    assert repair.repair(iter([("u", 0), ("a", 0)] * 20_000)) == (0, "KK" * 20_000)


def test_repaired_conversations(spark):
    turns = {
        1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(3, "user", "One?"), (3, "user", "One?"), (5, "user", "Two"), (None, "user", " \t")],
        3: [(0, "assistant", "")],
        None: [(0, "user", "Why?"), (4, None, None), (2, "tool", "Because."), (9, "user", "Why?")],
    }
    rows = [(c, t, r, x, 1, "y") for c, ts in turns.items() for t, r, x in ts]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind int, same string")
    plans = repair.plan_repairs(table)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {1: (3, 0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 1, 1, 1, 1, 3, 9, "DKDR"),
                   3: (1, 0, 1, 0, 0, 0, 3, "D"), None: (4, 6, 1, 1, 0, 3, 8, "KRDD")}
    repaired = {}
    for r in sorted(repair.repaired_turns(table, plans).collect(), key=lambda r: (r.conv_id or 0, r.place)):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {1: [(r, x) for _, r, x in turns[1]], 2: [("user", "One?"), ("assistant", "Two")],
                        None: [("user", "Why?"), ("assistant", "Because.")]}
    assert repair.repair_digests(table).count() == 4 and repair.repair_digests(table.limit(0)).count() == 0
