"""Deliveries that replace each other, against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tariffscope import jobs
from tariffscope.plans import revisions
from tariffscope.plans.monthly import MonthlyBuild
from tariffscope.sources.landing import Landing
from tariffscope.streaming.current import CurrentRefresh

from . import brute_monthly
from .conftest import tables

FOLDERS = ["sf0.001", "odd"]


def deliveries(root):
    """Per (path, direction, month): the versions in order, each with its file and rows."""
    files = {f["file_id"]: f for f in pq.read_table(f"{root}/landing_files.parquet").to_pylist()}
    held = defaultdict(lambda: defaultdict(list))
    for fid, row in brute_monthly.candidates(root):
        year, month, direction = row[:3]
        held[files[fid]["path"], direction, dt.date(year, month, 1)][files[fid]["arrived_at"], fid].append(row)
    return {key: sorted(versions.items()) for key, versions in held.items()}


def plain(df):
    return [tuple(r)[1:] for r in df.select("date", *[c for c in df.columns if c != "date"]).collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_fact(spark, folder):
    root = tables(folder)
    want = {row for versions in deliveries(root).values() for row in versions[-1][1]}
    got = plain(jobs.monthly_fact_current(spark, root))
    assert len(got) == len(set(got)) and set(got) == want
    assert set(got) < set(plain(jobs.monthly_fact(spark, root)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_figure_revisions(spark, folder):
    root = tables(folder)
    want = {}
    for (path, direction, date), versions in deliveries(root).items():
        sums = []
        for (_, fid), rows in versions:
            kusd = defaultdict(Decimal)
            for row in rows:
                kusd[row[3]] += row[9]
            sums.append((fid, kusd))
        for (_, before), (fid, after) in zip(sums, sums[1:]):
            for hs6 in before.keys() | after.keys():
                if before[hs6] != after[hs6]:
                    want[fid, path, direction, date, hs6] = (before[hs6], after[hs6])
    rows = jobs.figure_revisions(spark, root).collect()
    assert {(r.file_id, r.path, r.direction, r.date, r.hs6): (r.before_kusd, r.after_kusd) for r in rows} == want
    assert len(rows) == len(want) > 0
    assert all(r.change_kusd == r.after_kusd - r.before_kusd for r in rows)


# Made-up deliveries: file id, path, day of arrival, and lines of month, code, partner and value.
JANUARY, FEBRUARY = "202401", "202402"
DELIVERIES = [
    (1, "a/x_import.csv", 1, [(JANUARY, 0, "Peru", 5), (JANUARY, 1, "Peru", 2), (FEBRUARY, 0, "Peru", 9)]),
    (2, "a/x_import.csv", 3, [(JANUARY, 0, "Peru", 6), (JANUARY, 0, "Peru", 6)]),
    (3, "a/x_import.csv", 3, [(JANUARY, 0, "Peru", 6), (JANUARY, 0, "Peru", 6)]),
    (4, "b/x_import.csv", 2, [(JANUARY, 0, "Peru", 5)]),
    (5, "a/x_import.csv", 2, [(JANUARY, 0, "Chile", 77), (FEBRUARY, 0, "Chile", 8)]),
]
CURRENT = {(1, 0, "Peru", 6), (1, 0, "Peru", 5), (2, 0, "Chile", 8)}


def landed(spark, catalog, names, ids):
    codes = [r.hs6 for r in catalog.orderBy("ordinal").limit(2).collect()]
    files, lines = [], []
    for fid, path, day, rows in DELIVERIES:
        if fid in ids:
            files.append((fid, path, dt.datetime(2024, 3, day), 1))
        texts = ["年月,貨品號列,國家,美元(千元)"] + [f"{m},{codes[c]},{p},{v}" for m, c, p, v in rows]
        lines += [(fid, i, t.encode("cp950")) for i, t in enumerate(texts)]
    return Landing(spark.createDataFrame(files, "file_id long, path string, arrived_at timestamp_ntz, n_bytes long"),
                   spark.createDataFrame(lines, "file_id long, line_no int, line binary"), None, catalog, names), codes


@pytest.fixture(scope="module")
def catalog(spark):
    return Landing.read(spark, tables("sf0.001")).catalog


def cells(fact, codes):
    rows = [(r.month, codes.index(r.hs6), r.country, int(r.value_kusd)) for r in fact.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_made_up_deliveries(spark, catalog):
    land, codes = landed(spark, catalog, None, {1, 2, 3, 4, 5})
    build = MonthlyBuild(land)
    assert cells(revisions.current_fact(build), codes) == CURRENT
    changes = {(r.file_id, r.date.month, codes.index(r.hs6)): (int(r.before_kusd), int(r.after_kusd))
               for r in revisions.figure_revisions(build).collect()}
    assert changes == {(5, 1, 0): (5, 77), (5, 1, 1): (2, 0), (5, 2, 0): (9, 8), (2, 1, 0): (77, 12)}
    plan = {(r.direction, r.date.month): (r.files, r.early_files, r.status)
            for r in revisions.download_plan(build, dt.date(2024, 3, 10), 2).collect()}
    assert plan == {("I", 1): (2, 0, "final"), ("I", 2): (1, 1, "provisional"),
                    ("E", 1): (0, 0, "missing"), ("E", 2): (0, 0, "missing")}


@pytest.mark.parametrize("order", [[{1}, {5}, {2, 4}, {3}], [{3, 4}, {5}, {2}, {1}, {3}], [{4}, {1, 2, 3, 5}, {4, 5}]])
def test_any_order_of_arrivals_gives_the_same_fact(spark, catalog, tmp_path, order):
    for batch, ids in enumerate(order):
        land, codes = landed(spark, catalog, None, ids)
        CurrentRefresh(spark, land.lines, catalog, str(tmp_path)).process(land.files, batch)
    refresh = CurrentRefresh(spark, land.lines, catalog, str(tmp_path))
    assert cells(refresh.fact(), codes) == CURRENT


def test_a_batch_that_stopped_halfway_leaves_no_trace(spark, catalog, tmp_path, monkeypatch):
    land, codes = landed(spark, catalog, None, {1, 2, 3, 4, 5})
    refresh = CurrentRefresh(spark, land.lines, catalog, str(tmp_path))
    assert refresh.fact().count() == 0
    with monkeypatch.context() as m:
        m.setattr(refresh, "_commit", lambda attempt: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.process(land.files, 0)
    assert refresh.fact().count() == 0
    refresh.process(land.files, 0)
    assert cells(refresh.fact(), codes) == CURRENT


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciled_fact(spark, folder):
    from tariffscope.plans.partners import FOCUS_NAME, OTHER_LABELS
    root = tables(folder)
    names = {other: name for name, others in OTHER_LABELS.items() for other in others}
    rows = set()
    for r in plain(jobs.monthly_fact_current(spark, root)):
        label = (r[7] or "").strip() or None
        name = names.get(label, label)
        rows.add((*r[:7], name, name == FOCUS_NAME, *r[9:]))
    weighed = {r[:-1] for r in rows if r[-1] is not None}
    want = {r for r in rows if r[-1] is not None or r[:-1] not in weighed}
    got = plain(jobs.monthly_fact_reconciled(spark, root))
    assert Counter(got) == Counter(want)
