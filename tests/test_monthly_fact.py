from collections import Counter

import pytest

from tariffscope.plans.monthly import MonthlyBuild
from tariffscope.sources.landing import Landing

from . import brute_monthly
from .conftest import tables

FOLDERS = ["sf0.001", "odd"]


def _row(r):
    return (r.year, r.month, r.direction, r.hs6, r.local_name, r.en_name, r.category,
            r.country, r.is_focus, r.value_kusd, r.net_weight_mt)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_matches_plain_build(spark, folder):
    root = tables(folder)
    build = MonthlyBuild(Landing.read(spark, root))
    got = [_row(r) for r in build.fact.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_monthly.fact(root)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_by_route(spark, folder):
    from tariffscope import jobs
    root = tables(folder)
    got = [(*_row(r), r.customs_office, r.transport_mode) for r in jobs.monthly_fact_by_route(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {row for _, row in brute_monthly.candidates(root, route=True)}
    assert {r[:-2] for r in got} == brute_monthly.fact(root) and len({r[-2:] for r in got}) > 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_candidates_per_file_match(spark, folder):
    root = tables(folder)
    build = MonthlyBuild(Landing.read(spark, root))
    got = Counter(r.file_id for r in build.candidates.select("file_id").collect())
    want = Counter(fid for fid, _ in brute_monthly.candidates(root))
    assert got == want


def test_scan_layouts_match(spark):
    root = tables("sf0.001")
    build = MonthlyBuild(Landing.read(spark, root))
    _, layouts = brute_monthly.scan(root)
    got = {r.file_id: (r.path, r.encoding, r.header_line, list(r.present))
           for r in build.layouts.collect()}
    assert got == layouts


def test_fact_dates_are_month_starts(spark):
    build = MonthlyBuild(Landing.read(spark, tables("sf0.001")))
    bad = build.fact.where("day(date) != 1 or year(date) != year or month(date) != month")
    assert bad.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_stored_scan_equals_fresh_scan(spark, folder):
    from tariffscope import jobs
    root = tables(folder)

    def rows(df):
        return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r)
                       for r in df.collect())

    stored = jobs.monthly_line_scan(spark, root)
    fresh = MonthlyBuild(Landing.read(spark, root)).scan
    assert stored.columns == fresh.columns
    assert rows(stored) == rows(fresh)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_as_of_matches_a_fresh_build(spark, folder):
    import datetime as dt

    from tariffscope import jobs
    root = tables(folder)
    moment = dt.datetime(2023, 1, 1)
    fresh = MonthlyBuild(Landing.read(spark, root).arrived_by(moment)).fact
    got = jobs.fact_as_of(spark, root, moment)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in fresh.collect())
    assert got.count() < jobs.monthly_fact(spark, root).count()
