import datetime as dt
import math
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tariffscope import jobs
from tariffscope.plans import audit
from tariffscope.plans import monthly_reports as M
from tariffscope.plans.monthly import MonthlyBuild
from tariffscope.sources.landing import Landing

from . import brute_monthly
from .conftest import tables

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_report(spark, folder):
    root = tables(folder)
    got = {r.file_id: (r.path, r.encoding, r.header_line, r.records, r.kept, r.bad_period,
                       r.status)
           for r in MonthlyBuild(Landing.read(spark, root)).ingest_report.collect()}
    assert got == brute_monthly.ingest(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejected_lines(spark, folder):
    root = tables(folder)
    got = {(r.file_id, r.row_no): (r.path, r.reason, r.hs6_raw, r.country)
           for r in jobs.rejected_lines(spark, root).collect()}
    assert got == brute_monthly.rejected(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_arrivals(spark, folder):
    root = tables(folder)
    recs, _ = brute_monthly.records_with_periods(root)
    last = {}
    for fid, _, _, _, _, ym in recs:
        if ym:
            last[fid] = max(last.get(fid, ym), ym)
    files = {f["file_id"]: f for f in pq.read_table(f"{root}/landing_files.parquet").to_pylist()}
    want = {}
    for fid, (y, m) in last.items():
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        lag = (files[fid]["arrived_at"].date() - nxt).days
        want[fid] = (dt.date(y, m, 1), lag, lag > 60)
    got = {r.file_id: (r.last_month, r.lag_days, r.late)
           for r in jobs.late_arrivals(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_revised_deliveries(spark, folder):
    root = tables(folder)
    files = pq.read_table(f"{root}/landing_files.parquet").to_pylist()
    lines = pq.read_table(f"{root}/extract_lines.parquet").to_pylist()
    wb = pq.read_table(f"{root}/workbook_rows.parquet").to_pylist()
    content = {}
    for r in lines:
        content.setdefault(r["file_id"], set()).add((r["line_no"], r["line"]))
    cells = {}
    for r in wb:
        cells.setdefault(r["file_id"], set()).add((r["sheet"], r["row_no"], tuple(r["cells"])))
    by_path = {}
    for f in files:
        by_path.setdefault(f["path"], []).append(f)
    want = {}
    for path, fs in by_path.items():
        if len(fs) < 2:
            continue
        if path.endswith(".csv"):
            keys = {frozenset(content.get(f["file_id"], set())) for f in fs}
        elif path.endswith(".xlsx"):
            keys = {frozenset(cells.get(f["file_id"], set())) for f in fs}
        else:
            keys = {f["n_bytes"] for f in fs}
        want[path] = (len(fs), min(f["arrived_at"] for f in fs),
                      max(f["arrived_at"] for f in fs), len(keys) == 1)
    got = {r.path: (r.deliveries, r.first_arrival, r.last_arrival, r.identical)
           for r in jobs.revised_deliveries(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeated_records(spark, folder):
    root = tables(folder)
    cands = brute_monthly.candidates(root)
    copies = Counter(row for _, row in cands)
    files = {}
    for fid, row in cands:
        files.setdefault(row, set()).add(fid)
    want = {row: (n, len(files[row])) for row, n in copies.items() if n > 1}
    got = {}
    for r in jobs.repeated_records(spark, root).collect():
        row = (r.year, r.month, r.direction, r.hs6, r.local_name, r.en_name, r.category,
               r.country, r.is_focus, r.value_kusd, r.net_weight_mt)
        got[row] = (r.copies, r.files)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_country_label_variants(spark, folder):
    root = tables(folder)
    fact = brute_monthly.fact(root)
    groups, counts = {}, Counter()
    for row in fact:
        c = row[7]
        if c is None:
            continue
        norm = unicodedata.normalize("NFKC", c).strip()
        groups.setdefault(norm, set()).add(c)
        counts[norm] += 1
    want = {n: (sorted(v), counts[n]) for n, v in groups.items() if len(v) >= 2}
    got = {r.norm: (list(r.variants), r.rows)
           for r in jobs.country_label_variants(spark, root).collect()}
    assert got == want


def test_approximate_aggregates_within_bounds(spark):
    root = tables("sf0.01")
    fact = jobs.monthly_fact(spark, root)
    exact = {(r.direction, r.hs6, r.year): r.n for r in fact.groupBy("direction", "hs6", "year")
             .agg(F.count_distinct("country").alias("n")).collect()}
    for r in M.approx_partner_counts(fact).collect():
        n = exact[(r.direction, r.hs6, r.year)]
        assert abs(r.partners - n) <= 0.05 * n
        if n == 1:
            assert r.partners == 1
    rows = {}
    for r in fact.where("direction = 'I' and net_weight_mt > 0 and value_kusd > 0").collect():
        rows.setdefault(r.hs6, []).append(float(r.value_kusd) * 1000 / float(r.net_weight_mt))
    for r in M.approx_unit_value_quantiles(fact).collect():
        us = sorted(rows[r.hs6])
        n = len(us)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i + 1 for i, u in enumerate(us) if math.isclose(u, q, rel_tol=1e-12)]
            assert ranks, "quantile is not a data value"
            target = math.ceil(p * n)
            assert min(abs(k - target) for k in ranks) <= tol


def test_arrivals_by_day_counts_every_file(spark):
    root = tables("sf0.001")
    got = audit.arrivals_by_day(Landing.read(spark, root).files)
    n = pq.read_table(f"{root}/landing_files.parquet").num_rows
    assert got.agg({"files": "sum"}).collect()[0][0] == n
