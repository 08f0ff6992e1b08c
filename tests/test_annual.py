import pytest

from tariffscope import jobs
from tariffscope.plans.annual_sql import ANNUAL_SQL

from .compare import duck, rows, spark_rows
from .conftest import tables

RUNNERS = {
    "annual_file_periods": jobs.annual_file_periods,
    "workbook_grid_scan": jobs.workbook_grid_scan,
    "annual_fact_build": jobs.annual_fact,
    "partner_detail": lambda s, d: jobs._annual(s, d).partner_detail(),
    "partner_annual_summary": jobs.partner_annual_summary,
    "country_year_pivot": jobs.country_year_pivot,
    "country_year_weight_pivot": jobs.country_year_weight_pivot,
    "year_coverage": jobs.year_coverage,
    "rank_by_year": jobs.rank_by_year,
    "ranking_table_value": jobs.ranking_table_value,
    "ranking_table_weight": jobs.ranking_table_weight,
    "annual_focus_share": jobs.annual_focus_share,
    "annual_country_growth": jobs.annual_country_growth,
    "annual_supplier_concentration": jobs.annual_supplier_concentration,
    "featured_with_others": jobs.featured_with_others,
    "featured_trend": jobs.featured_trend,
    "partner_share_trend": jobs.partner_share_trend,
    "annual_fact_merged_partners": jobs.annual_fact_merged_partners,
    "unit_value": jobs.unit_value,
    "untranslated_names": jobs.untranslated_names,
    "annual_year_files": jobs.annual_year_files,
    "arrivals_by_day": jobs.arrivals_by_day_batch,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ANNUAL_SQL))
def test_annual_matches_sql(spark, folder, name):
    root = tables(folder)
    got, cols = spark_rows(RUNNERS[name](spark, root))
    want, wcols = duck(root, ANNUAL_SQL[name])
    assert cols == wcols
    assert rows(got, cols) == rows(want, cols)


def test_mirror_gap_follows_the_comparison(spark):
    root = tables("sf0.001")
    comp = {r.year: r for r in jobs.mirror_comparison(spark, root).collect()}
    for r in jobs.mirror_gap(spark, root).collect():
        c = comp[r.year]
        assert r.importer_kusd == c.importer_kusd and r.exporter_kusd == c.ua_kusd
        assert r.gap_kusd == c.importer_kusd - c.ua_kusd
        assert r.ratio == (float(c.importer_kusd) / float(c.ua_kusd) if c.ua_kusd else None)
