"""Plan checks: reports stay JVM-side and push work to the scan."""

import pytest

from tariffscope import jobs

from .conftest import tables

REPORTS = [
    "product_scorecard", "labelled_scorecard", "category_scorecard", "material_import_kpis",
    "product_flow_kpis", "headline_kpis", "quarter_growth_leader", "top_destination_kpi",
    "rolling_12m_by_product", "yoy_monthly_change", "unit_value_monthly", "ytd_by_product",
    "trade_balance_by_product", "monthly_imports_by_category", "top_products_monthly",
    "focus_share_by_product", "focus_share_trend", "dependency_band_changes",
    "top_partners_per_product", "supplier_concentration", "new_and_lost_partners",
    "top_destinations", "top_destinations_12m", "monthly_by_destination",
    "destination_rank_by_year", "export_destination_share", "dataset_profile",
    "approx_partner_counts", "approx_unit_value_quantiles", "conflicting_figures",
    "country_year_weight_pivot", "year_coverage", "rank_by_year", "featured_with_others",
    "stacked_totals", "featured_trend", "unit_value", "annual_focus_share",
    "annual_country_growth", "annual_supplier_concentration", "workbook_grid_scan",
    "annual_file_periods", "untranslated_names", "annual_year_files",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_no_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables("sf0.001")))
    assert "EvalPython" not in plan


def test_period_extract_prunes_year_partitions(spark):
    plan = _plan(jobs.extract_period(spark, tables("sf0.001")))
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1][:200]


def test_scorecard_reads_only_needed_columns(spark):
    plan = _plan(jobs.product_scorecard(spark, tables("sf0.001")))
    schemas = [p.split(">")[0] for p in plan.split("ReadSchema: struct<")[1:]]
    assert schemas and all("local_name" not in s and "net_weight_mt" not in s for s in schemas)
