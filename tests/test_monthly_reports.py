import tempfile

import duckdb
import pytest

from tariffscope import jobs
from tariffscope.plans.monthly_sql import MONTHLY_SQL

from .compare import rows
from .conftest import tables

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def fact_db(spark):
    dbs = {}
    for folder in FOLDERS:
        root = tables(folder)
        con = duckdb.connect()
        path = tempfile.mkdtemp(prefix="fact-") + "/fact"
        jobs.monthly_fact(spark, root).write.parquet(path)
        con.execute(f"CREATE VIEW fact AS SELECT * FROM read_parquet('{path}/*.parquet')")
        con.execute(f"CREATE VIEW hs_catalog AS SELECT * FROM read_parquet('{root}/hs_catalog.parquet')")
        dbs[folder] = con
    return dbs


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(MONTHLY_SQL))
def test_report_matches_sql(spark, fact_db, folder, name):
    df = getattr(jobs, name)(spark, tables(folder))
    got = [r.asDict() for r in df.collect()]
    cur = fact_db[folder].execute(MONTHLY_SQL[name])
    cols = [d[0] for d in cur.description]
    want = [dict(zip(cols, r)) for r in cur.fetchall()]
    assert df.columns == cols
    assert rows(got, cols) == rows(want, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_labelled_scorecard_text(spark, folder):
    from decimal import ROUND_HALF_UP, Decimal

    def one_dp(x):
        return Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)

    root = tables(folder)
    card = {r.hs6: r for r in jobs.product_scorecard(spark, root).collect()}
    for r in jobs.labelled_scorecard(spark, root).collect():
        c = card[r.hs6]
        assert r.code_label == f"{c.hs6[:4]}.{c.hs6[-2:]}"
        assert r.category_label == c.category.split("(")[0].strip()
        assert r.imports_text == f"{one_dp(c.imports_musd):,.1f}"
        assert r.exports_text == f"{one_dp(c.exports_musd):,.1f}"
        want = "—" if c.imports_musd == 0 else f"{one_dp(c.share_pct):.1f}%"
        assert r.share_text == want and r.band == c.band
