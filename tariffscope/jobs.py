"""Runnable jobs: each takes a session and the folder of landed tables.

The monthly and annual facts are built from the landed files and stored
(Parquet, below the session's checkpoint folder) the first time a session
needs them for a folder; reports then read the stored fact, as the
dashboard reads the ETL's output.  Jobs return lazy DataFrames, except that
building a stored fact, writing report files and running a stream are
actions by nature.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import annual as A
from .plans import audit
from .plans import monthly_reports as M
from .plans import partners, prices, revisions
from .plans.annual import AnnualBuild
from .plans.monthly import MonthlyBuild
from .schemas import ANNUAL_FACT, MONTHLY_FACT, SCAN_COLUMNS
from .session import work_path
from .sources.folder import extracts_from_folder, unreadable_workbooks, workbooks_from_folder
from .sources.landing import Landing, read_table
from .sources.store import (fact_sort_order, load_fact, load_fact_or_copy, read_report_csv, write_csv,
                            write_fact, write_report_csv)

_STORED: dict[tuple, str] = {}
_WITH_CSV: set[tuple] = set()

# Default as-of day of the period extract and the snapshot moment of the
# as-of rebuild, when the caller gives none.
DEFAULT_AS_OF_DAY = date(2026, 10, 10)
DEFAULT_SNAPSHOT = datetime(2023, 1, 1, 0, 0, 0)
# First month of the war in Ukraine, which divides the export comparison.
WAR_BEGAN = date(2022, 2, 1)


def prepare(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    The period parser yields large CASE expressions; Catalyst's constraint
    inference multiplies them across aliases and joins, so it is turned off
    (it only adds inferred filters, which these plans do not need).  The same
    expressions can make one generated method of a stage so long that the JVM
    never compiles it (over 8,000 bytes); such a stage then runs without
    whole-stage code, whose smaller methods are compiled.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _key(spark: SparkSession, kind: str, data_dir: str) -> tuple:
    """Identifies a stored fact by its folder and the state of the tables there."""
    stamp = []
    for t in ("landing_files", "extract_lines", "workbook_rows", "hs_catalog", "name_map"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{t}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.getFileStatus(path) if fs.exists(path) else None
        stamp.append(found and (found.getModificationTime(), found.getLen()))
    return (id(spark.sparkContext), kind, data_dir.rstrip("/"), tuple(stamp))


def landing(spark: SparkSession, data_dir: str) -> Landing:
    prepare(spark)
    return Landing.read(spark, data_dir)


def _build_monthly(spark: SparkSession, land: Landing, path: str, csv_copy: bool) -> None:
    """Build the monthly fact of a landing below ``path``.

    The decoded, tagged records and the per-file layouts are written first
    (cutting the lineage of the Python decoding); the fact, its CSV copy
    and the ingest report are then derived from those tables.
    """
    MonthlyBuild(land).layouts.write.parquet(f"{path}/layouts")
    stored_layouts = spark.read.parquet(f"{path}/layouts")
    MonthlyBuild.from_stored(land, stored_layouts).tagged.write.parquet(f"{path}/tagged")
    build = _stored_build(spark, land, path)
    write_fact(build.fact, f"{path}/parquet", f"{path}/csv" if csv_copy else None)
    build.ingest_report.write.parquet(f"{path}/ingest_report")


def _store_monthly(spark: SparkSession, data_dir: str, csv_copy: bool = False) -> str:
    """Build the monthly fact once per session and folder; the CSV copy can follow later."""
    key = _key(spark, "monthly", data_dir)
    path = _STORED.get(key)
    if path is None:
        path = work_path(spark, "monthly_fact", unique=True)
        _build_monthly(spark, landing(spark, data_dir), path, csv_copy)
    elif csv_copy and key not in _WITH_CSV:
        stored = load_fact(spark, f"{path}/parquet", MONTHLY_FACT)
        write_csv(stored.orderBy(*fact_sort_order()), f"{path}/csv")
    if csv_copy:
        _WITH_CSV.add(key)
    _STORED[key] = path
    return path


def _stored_build(spark: SparkSession, land: Landing, path: str) -> MonthlyBuild:
    return MonthlyBuild.from_stored(land, spark.read.parquet(f"{path}/layouts"),
                                    spark.read.parquet(f"{path}/tagged"))


def monthly_build(spark: SparkSession, data_dir: str) -> MonthlyBuild:
    """The monthly build of a folder, reading the stored decoded records."""
    path = _store_monthly(spark, data_dir)
    return _stored_build(spark, landing(spark, data_dir), path)


def monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly fact of a landing (built on first use)."""
    prepare(spark)
    return load_fact(spark, f"{_store_monthly(spark, data_dir)}/parquet", MONTHLY_FACT)


def annual_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored annual fact of a landing (built on first use)."""
    prepare(spark)
    key = _key(spark, "annual", data_dir)
    path = _STORED.get(key)
    if path is None:
        path = work_path(spark, "annual_fact", unique=True)
        _annual(spark, data_dir).fact.write.parquet(path)
        _STORED[key] = path
    return load_fact(spark, path, ANNUAL_FACT)


def _catalog(spark, data_dir):
    return landing(spark, data_dir).catalog


# ------------------------------------------------------------ monthly ETL

def monthly_line_scan(spark, data_dir):
    """The decoded records, read from the build's stored scan."""
    cols = ["file_id", "path", "row_no", *SCAN_COLUMNS, "present"]
    return monthly_build(spark, data_dir).tagged.select(*cols)


def parse_periods(spark, data_dir):
    """Year, month and month-start date of each scanned record, by its file's period layout."""
    p = monthly_build(spark, data_dir).tagged
    return p.select("file_id", "row_no", F.col("p_year").alias("year"),
                    F.col("p_month").alias("month"), "date")


def monthly_fact_build(spark, data_dir):
    """Build and store the fact (year-partitioned Parquet, sorted CSV copy,
    per-file status) and return the stored fact."""
    path = _store_monthly(spark, data_dir, csv_copy=True)
    return load_fact(spark, f"{path}/parquet", MONTHLY_FACT)


def monthly_fact_from_files(spark, data_dir, files=None):
    """Build and store the monthly fact from a folder of raw CSV files, and return the stored fact.

    ``files`` is that folder, by default ``data_dir``, which holds the
    product catalogue.  Every ``.csv`` file at any depth counts.  A bad file
    never stops the run; the ingest report beside the fact tells how each loaded.
    """
    prepare(spark)
    land = extracts_from_folder(spark, files or data_dir, read_table(spark, data_dir, "hs_catalog"))
    path = work_path(spark, "monthly_fact", unique=True)
    _build_monthly(spark, land, path, csv_copy=True)
    return load_fact(spark, f"{path}/parquet", MONTHLY_FACT)


def fact_from_csv_copy(spark, data_dir):
    """The monthly fact loaded from a folder that holds only its CSV copy, as when the stored table is lost."""
    fact = monthly_fact(spark, data_dir)
    path = work_path(spark, "csv_copy", unique=True)
    write_csv(fact.orderBy(*fact_sort_order()), f"{path}/csv")
    return load_fact_or_copy(spark, f"{path}/parquet", f"{path}/csv", MONTHLY_FACT)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Store a table in a new folder and return the stored rows."""
    path = work_path(df.sparkSession, name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _current_fact(spark, data_dir) -> DataFrame:
    """The current fact of a folder, stored on first use."""
    key = _key(spark, "current", data_dir)
    if key not in _STORED:
        path = work_path(spark, "current_fact", unique=True)
        write_fact(revisions.current_fact(monthly_build(spark, data_dir)), path)
        _STORED[key] = path
    return load_fact(spark, _STORED[key], MONTHLY_FACT)


def monthly_fact_current(spark, data_dir):
    """The monthly fact with revised deliveries replacing earlier ones, stored."""
    return _current_fact(spark, data_dir)


def figure_revisions(spark, data_dir):
    """How a product's monthly value changed from one delivery of a file to the next."""
    return revisions.figure_revisions(monthly_build(spark, data_dir))


def download_plan(spark, data_dir, as_of=DEFAULT_AS_OF_DAY):
    """Which of the 24 months before ``as_of`` are missing, provisional or final, per direction."""
    return revisions.download_plan(monthly_build(spark, data_dir), as_of)


def monthly_fact_reconciled(spark, data_dir):
    """The current fact with one name per partner and no doubles from overlapping downloads, stored."""
    return _written(partners.reconciled_fact(_current_fact(spark, data_dir)), "reconciled_fact")


def exports_before_after(spark, data_dir, event=WAR_BEGAN, prefix="8507"):
    """Average monthly battery exports per destination before and after the war in Ukraine began."""
    return partners.exports_before_after(
        partners.reconciled_fact(_current_fact(spark, data_dir)), event, prefix)


def monthly_fact_by_route(spark, data_dir):
    """The monthly fact with customs office and transport mode kept, stored."""
    path = work_path(spark, "fact_by_route", unique=True)
    fact = monthly_build(spark, data_dir).fact_by_route
    write_fact(fact, path)
    return load_fact(spark, path, fact.schema)


def monthly_ingest_report(spark, data_dir):
    """Per landed CSV file: encoding, header line, records, rows kept, bad periods and status."""
    return spark.read.parquet(f"{_store_monthly(spark, data_dir)}/ingest_report")


def rejected_lines(spark, data_dir):
    """The quarantine table, written and read back."""
    rej = monthly_build(spark, data_dir).rejected
    path = work_path(spark, "rejected_lines", unique=True)
    rej.write.parquet(path)
    return spark.read.parquet(path)


def fact_as_of(spark, data_dir, as_of=DEFAULT_SNAPSHOT):
    """The fact from the files landed by ``as_of``.  Decoded records are per
    file, so the stored ones are filtered to those files, not decoded again."""
    build = monthly_build(spark, data_dir)
    then = build.landing.arrived_by(as_of)
    ids = then.monthly_files().select("file_id")
    return MonthlyBuild.from_stored(
        then, build.layouts.join(ids, "file_id", "left_semi"),
        build.tagged.join(ids, "file_id", "left_semi")).fact


def repeated_records(spark, data_dir):
    """Clean fact rows that arrived more than once, with copy and file counts."""
    return audit.repeated_records(monthly_build(spark, data_dir))


def late_arrivals(spark, data_dir):
    """Days from each extract's last data month to its arrival, flagging arrivals over 60 days."""
    b = monthly_build(spark, data_dir)
    return audit.late_arrivals(b.landing.files, b.tagged)


def revised_deliveries(spark, data_dir):
    """Paths landed more than once, and whether all deliveries have the same content."""
    land = landing(spark, data_dir)
    return audit.revised_deliveries(land.files, land.lines, land.workbook_rows)


def arrivals_by_day_batch(spark, data_dir):
    """Files and bytes landed per arrival day and source folder."""
    return audit.arrivals_by_day(landing(spark, data_dir).files)


# ------------------------------------------------------------ monthly reports

def product_scorecard(spark, data_dir):
    """Trailing-twelve-month imports, exports and focus share per tracked product, banded."""
    return M.product_scorecard(monthly_fact(spark, data_dir), _catalog(spark, data_dir))


def labelled_scorecard(spark, data_dir):
    """The product scorecard with display labels and a no-data mark."""
    return M.labelled_scorecard(product_scorecard(spark, data_dir))


def category_scorecard(spark, data_dir):
    """Trailing-twelve-month imports per category and the focus partner's share."""
    return M.category_scorecard(monthly_fact(spark, data_dir))


def material_import_kpis(spark, data_dir):
    """Trailing-twelve-month imports of all codes but lithium-ion packs, and the focus partner's share."""
    return M.material_import_kpis(monthly_fact(spark, data_dir))


def product_flow_kpis(spark, data_dir):
    """Trailing-twelve-month imports and exports of lithium-ion packs, in billions."""
    return M.product_flow_kpis(monthly_fact(spark, data_dir))


def headline_kpis(spark, data_dir):
    """One headline record: growth leader, material imports, pack flows, top destination."""
    return M.headline_kpis(monthly_fact(spark, data_dir))


def material_focus_share(spark, data_dir):
    """The focus partner's share of trailing-twelve-month material imports."""
    return M.material_focus_share(monthly_fact(spark, data_dir))


def labelled_headline_kpis(spark, data_dir):
    """The headline record as display text."""
    return M.labelled_headline_kpis(monthly_fact(spark, data_dir))


def quarter_growth_leader(spark, data_dir):
    """The destination with the largest change between the latest and previous three months."""
    return M.quarter_growth_leader(monthly_fact(spark, data_dir))


def top_destination_kpi(spark, data_dir):
    """The largest finished-goods destination over the trailing twelve months."""
    return M.top_destination_kpi(monthly_fact(spark, data_dir))


def rolling_12m_by_product(spark, data_dir):
    """Trailing-twelve-month value per product and direction for every month."""
    return M.rolling_12m_by_product(monthly_fact(spark, data_dir))


def yoy_monthly_change(spark, data_dir):
    """Month value against the same month a year earlier."""
    return M.yoy_monthly_change(monthly_fact(spark, data_dir))


def unit_value_monthly(spark, data_dir):
    """Monthly dollars per tonne per product and direction."""
    return M.unit_value_monthly(monthly_fact(spark, data_dir))


def category_unit_value_monthly(spark, data_dir):
    """Monthly dollars per tonne per category and direction."""
    return M.category_unit_value_monthly(monthly_fact(spark, data_dir))


def fact_year_summary(spark, data_dir):
    """Per year of the fact: rows, months, import and export value, partners."""
    return M.fact_year_summary(monthly_fact(spark, data_dir))


def ytd_by_product(spark, data_dir):
    """Year-to-date running value per product and direction."""
    return M.ytd_by_product(monthly_fact(spark, data_dir))


def trade_balance_by_product(spark, data_dir):
    """Monthly exports minus imports per product."""
    return M.trade_balance_by_product(monthly_fact(spark, data_dir))


def monthly_imports_by_category(spark, data_dir):
    """Monthly import value in dollars per category."""
    return M.monthly_by_category(monthly_fact(spark, data_dir), M.IMPORT)


def monthly_exports_by_category(spark, data_dir):
    """Monthly export value in dollars per category."""
    return M.monthly_by_category(monthly_fact(spark, data_dir), M.EXPORT)


def top_products_monthly(spark, data_dir):
    """Monthly imports of the eight largest imported products."""
    return M.top_products_monthly(monthly_fact(spark, data_dir))


def focus_share_by_product(spark, data_dir):
    """All-time import total, focus value and share per product."""
    return M.focus_share_by_product(monthly_fact(spark, data_dir))


def focus_share_trend(spark, data_dir):
    """Monthly focus share of imports for the four largest imported products."""
    return M.focus_share_trend(monthly_fact(spark, data_dir))


def category_focus_share_trend(spark, data_dir):
    """Monthly focus share of imports per category."""
    return M.category_focus_share_trend(monthly_fact(spark, data_dir))


def focus_share_by_product_year(spark, data_dir):
    """Focus share of each product's imports per calendar year."""
    return M.focus_share_by_product_year(monthly_fact(spark, data_dir))


def dependency_band_changes(spark, data_dir):
    """Each product's yearly dependency band beside the previous year's."""
    return M.dependency_band_changes(focus_share_by_product_year(spark, data_dir))


def top_partners_per_product(spark, data_dir):
    """Annual imports per product from its five largest partners, the rest as Others."""
    return M.top_partners_per_group(monthly_fact(spark, data_dir), "hs6")


def top_partners_per_category(spark, data_dir):
    """Annual imports per category from its five largest partners, the rest as Others."""
    return M.top_partners_per_group(monthly_fact(spark, data_dir), "category")


def supplier_concentration(spark, data_dir):
    """Partner count, largest partner, its share and the HHI per product and year."""
    return M.supplier_concentration(monthly_fact(spark, data_dir))


def new_and_lost_partners(spark, data_dir):
    """Partners gained and lost per product, direction and year."""
    return M.new_and_lost_partners(monthly_fact(spark, data_dir))


def top_destinations(spark, data_dir):
    """The fifteen largest finished-goods export destinations of all time."""
    return M.top_destinations(monthly_fact(spark, data_dir))


def top_destinations_12m(spark, data_dir):
    """The fifteen largest finished-goods destinations over the trailing twelve months."""
    return M.top_destinations(monthly_fact(spark, data_dir), trailing_months=12)


def monthly_by_destination(spark, data_dir):
    """Monthly finished-goods exports to the six largest destinations, with Others."""
    return M.destination_series(monthly_fact(spark, data_dir), "date")


def annual_by_destination(spark, data_dir):
    """Yearly finished-goods exports to the six largest destinations, with Others."""
    fact = monthly_fact(spark, data_dir).withColumn("year", F.year("date"))
    return M.destination_series(fact, "year")


def top_destination_trend(spark, data_dir):
    """Monthly finished-goods exports to each of the six largest destinations."""
    return M.destination_series(monthly_fact(spark, data_dir), "date", with_others=False)


def destination_rank_by_year(spark, data_dir):
    """Every finished-goods destination ranked within each year."""
    return M.destination_rank_by_year(monthly_fact(spark, data_dir))


def export_destination_share(spark, data_dir):
    """Each destination's share of a year's finished-goods exports."""
    return M.export_destination_share(monthly_fact(spark, data_dir))


def extract_period(spark, data_dir, as_of=DEFAULT_AS_OF_DAY, start=None, end=None,
                   directions=("I", "E")):
    """Fact rows of a month range and directions (default: the 24 months before as_of)."""
    return M.extract_period(monthly_fact(spark, data_dir), as_of, start, end, directions)


def trade_slice(spark, data_dir, direction="E", codes=M.FINISHED_GOODS, mode="include"):
    """Fact rows of one direction whose code is in, or not in, a code set."""
    return M.trade_slice(monthly_fact(spark, data_dir), direction, codes, mode)


def dataset_profile(spark, data_dir):
    """Row count, date range, distinct codes and partners, and report coverage."""
    return M.dataset_profile(monthly_fact(spark, data_dir))


def approx_partner_counts(spark, data_dir):
    """Estimated distinct partners per product, direction and year."""
    return M.approx_partner_counts(monthly_fact(spark, data_dir))


def approx_unit_value_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of import unit values per product."""
    return M.approx_unit_value_quantiles(monthly_fact(spark, data_dir))


def price_outliers(spark, data_dir, factor=3.0):
    """Fact rows whose unit value lies far from the median of their product and month."""
    return prices.price_outliers(monthly_fact(spark, data_dir), factor)


def price_volume_effects(spark, data_dir):
    """Each product's change in value over twelve months, split into prices and volumes."""
    return prices.price_volume_effects(monthly_fact(spark, data_dir))


def partner_display_labels(spark, data_dir):
    """The chart label of each trade partner, with its flag in front."""
    return partners.partner_display_labels(monthly_fact(spark, data_dir))


def partner_names(spark, data_dir):
    """One name per country for every partner label in the monthly fact."""
    return partners.partner_names(monthly_fact(spark, data_dir))


def catalog_coverage(spark, data_dir):
    """Per catalogue product, the months it has data for, and the gaps between them."""
    return audit.catalog_coverage(monthly_fact(spark, data_dir), _catalog(spark, data_dir))


def conflicting_figures(spark, data_dir):
    """Fact cells reported with more than one figure."""
    return M.conflicting_figures(monthly_fact(spark, data_dir))


def country_label_variants(spark, data_dir):
    """Partner labels equal up to width, compatibility forms and spacing."""
    return audit.country_label_variants(monthly_fact(spark, data_dir))


def monthly_dashboard_tables(spark, data_dir):
    """Build every chart table of the monthly page, write each one, and
    return an index of the written tables with their row counts."""
    tables = M.monthly_dashboard_tables(monthly_fact(spark, data_dir), _catalog(spark, data_dir))
    root = work_path(spark, "dashboard", unique=True)
    index = []
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}")
        index.append((name, f"{root}/{name}"))
    idx = spark.createDataFrame(index, "table string, path string")
    counts = None
    for name, path in index:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return idx.join(counts, "table")


# ------------------------------------------------------------ annual

def _annual(spark, data_dir) -> AnnualBuild:
    """The annual build of a folder over its workbook grid, which is stored on first use."""
    land, key = landing(spark, data_dir), _key(spark, "workbook_grid", data_dir)
    grid = AnnualBuild(land).grid
    if key not in _STORED:
        path = work_path(spark, "workbook_grid", unique=True)
        grid.write.parquet(path)
        _STORED[key] = path
    return AnnualBuild(land, stored_grid=spark.read.schema(grid.schema).parquet(_STORED[key]))


def _delivered(report: DataFrame, name: str, *order: str) -> DataFrame:
    """Store a report, write it as a CSV report sorted by ``order``, and return the stored rows."""
    path = work_path(report.sparkSession, name, unique=True)
    report.write.parquet(f"{path}/rows")
    rows = report.sparkSession.read.schema(report.schema).parquet(f"{path}/rows")
    write_report_csv(rows.orderBy(*order), f"{path}/csv")
    return rows


def annual_file_periods(spark, data_dir):
    """Year, months covered and period label of each landed workbook."""
    return AnnualBuild(landing(spark, data_dir)).periods


def workbook_grid_scan(spark, data_dir):
    """Workbook data rows with the partner carried down its block."""
    return _annual(spark, data_dir).grid


def annual_fact_build(spark, data_dir):
    """Build the annual fact, write it as Parquet and as a UTF-8 CSV with a
    byte-order mark, and return the stored rows."""
    fact = annual_fact(spark, data_dir)
    write_report_csv(fact, work_path(spark, "annual_fact_csv", unique=True))
    return fact


def annual_fact_merged_partners(spark, data_dir):
    """The annual fact with misspelt partner names translated too."""
    return A.merged_partners(annual_fact(spark, data_dir), landing(spark, data_dir).name_map)


def annual_fact_from_files(spark, data_dir, files=None):
    """Build the annual fact from a folder of raw XLSX workbooks, write it, and return the stored rows.

    ``files`` is that folder, by default ``data_dir``, which holds the
    dictionary of names.  Workbooks without a year in their name are skipped.
    The list of workbooks that can't be read is written beside the fact.
    """
    land = workbooks_from_folder(spark, files or data_dir, read_table(spark, data_dir, "name_map"))
    path = work_path(spark, "annual_from_files", unique=True)
    write_report_csv(unreadable_workbooks(land), f"{path}/unreadable_workbooks")
    AnnualBuild(land).fact.write.parquet(f"{path}/fact")
    fact = load_fact(spark, f"{path}/fact", ANNUAL_FACT)
    write_report_csv(fact, f"{path}/csv")
    return fact


def partner_detail(spark, data_dir):
    """The partner extract, also written as a sorted CSV report."""
    return _delivered(_annual(spark, data_dir).partner_detail(), "partner_detail", "year", "hs_code")


def partner_annual_summary(spark, data_dir):
    """Per year and period of the partner's rows: totals, code list, value in millions; also written as CSV."""
    summary = A.partner_annual_summary(_annual(spark, data_dir).partner_detail())
    return _delivered(summary, "partner_summary", "year", "period")


def report_csv_export(spark, data_dir):
    """Write the partner summary as a delivered CSV report and read it back."""
    summary = A.partner_annual_summary(_annual(spark, data_dir).partner_detail())
    path = work_path(spark, "report_csv", unique=True)
    write_report_csv(summary.orderBy("year", "period"), path)
    return read_report_csv(spark, path)


def country_year_pivot(spark, data_dir):
    """Zero-filled country by year matrix of import value (long form); the wide form is written as CSV."""
    fact = annual_fact(spark, data_dir)
    long = A.country_year_matrix(fact, "value_kusd", "value_kusd")
    years = sorted(r[0] for r in fact.select("year").distinct().collect())
    write_report_csv(A.wide_matrix(long, years, "value_kusd"),
                     work_path(spark, "country_year_csv", unique=True))
    return long


def country_year_weight_pivot(spark, data_dir):
    """Zero-filled country by year matrix of import weight, long form."""
    return A.country_year_matrix(annual_fact(spark, data_dir), "net_weight_mt", "weight_t")


def year_coverage(spark, data_dir):
    """Partial years of the annual data and the latest full year."""
    return A.year_coverage(annual_fact(spark, data_dir))


def rank_by_year(spark, data_dir):
    """Supplier countries ranked within each year by imported value."""
    return A.rank_by_year(annual_fact(spark, data_dir))


def ranking_table_value(spark, data_dir, focus=A.FOCUS_COUNTRY):
    """Per year, the three largest suppliers by value and the focus rank; also written as CSV."""
    return _delivered(A.ranking_table(annual_fact(spark, data_dir), "value_kusd", focus), "ranking_value", "year")


def ranking_table_weight(spark, data_dir, focus=A.FOCUS_COUNTRY):
    """Per year, the three largest suppliers by weight and the focus rank; also written as CSV."""
    return _delivered(A.ranking_table(annual_fact(spark, data_dir), "net_weight_mt", focus), "ranking_weight", "year")


def featured_with_others(spark, data_dir):
    """The ten countries leading the latest full year over all years, with Others."""
    return A.featured_with_others(annual_fact(spark, data_dir))


def stacked_totals(spark, data_dir):
    """Lower and upper band bounds of the featured series within each year."""
    return A.stacked_totals(featured_with_others(spark, data_dir))


def featured_trend(spark, data_dir):
    """The featured countries over full years, floored at one for log scales."""
    return A.featured_trend(annual_fact(spark, data_dir))


def partner_share_trend(spark, data_dir):
    """Each featured supplier's share of the heading's imports over the full years."""
    return A.partner_share_trend(annual_fact(spark, data_dir))


def unit_value(spark, data_dir):
    """Dollars per tonne by supplier and full year, with an overall ratio."""
    return A.unit_value(annual_fact(spark, data_dir))


def annual_focus_share(spark, data_dir):
    """The focus partner's share of the heading's imports per year."""
    return A.annual_focus_share(annual_fact(spark, data_dir))


def annual_country_growth(spark, data_dir):
    """Year-on-year change of each supplier's imported value."""
    return A.annual_country_growth(annual_fact(spark, data_dir))


def annual_supplier_concentration(spark, data_dir):
    """Partner count, largest supplier, its share and the HHI per year."""
    return A.annual_supplier_concentration(annual_fact(spark, data_dir))


def mirror_comparison(spark, data_dir):
    """Importer-reported imports beside the exporter's own reported exports, per full year."""
    b = _annual(spark, data_dir)
    return A.mirror_comparison(annual_fact(spark, data_dir), b.partner_detail(),
                               monthly_fact(spark, data_dir))


def mirror_gap(spark, data_dir):
    """The gap and ratio between importer- and exporter-reported figures, per full year."""
    return A.mirror_gap(mirror_comparison(spark, data_dir))


def untranslated_names(spark, data_dir):
    """Workbook partner and description names the dictionary does not translate."""
    b = _annual(spark, data_dir)
    return A.untranslated_names(b.heading_rows, A.name_dictionary(b.landing.name_map))


def annual_year_files(spark, data_dir):
    """Per workbook, its useful rows and value, and its year's file and month counts."""
    b = _annual(spark, data_dir)
    return A.annual_year_files(b.grid, b.periods)


def annual_report_tables(spark, data_dir):
    """The whole annual run: fact, pivots, rankings, featured series and
    chart tables written as files; returns an index with row counts."""
    fact = annual_fact(spark, data_dir)
    root = work_path(spark, "annual_report", unique=True)
    featured = A.featured_with_others(fact)
    tables = {
        "annual_fact": fact,
        "country_year_value": A.country_year_matrix(fact, "value_kusd", "value_kusd"),
        "country_year_weight": A.country_year_matrix(fact, "net_weight_mt", "weight_t"),
        "ranking_value": A.ranking_table(fact, "value_kusd"),
        "ranking_weight": A.ranking_table(fact, "net_weight_mt"),
        "featured_with_others": featured,
        "stacked_totals": A.stacked_totals(featured),
        "featured_trend": A.featured_trend(fact),
        "unit_value": A.unit_value(fact),
    }
    rows = []
    for name, df in tables.items():
        write_report_csv(df, f"{root}/{name}")
        rows.append(spark.read.option("header", True).csv(f"{root}/{name}")
                    .agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(name).alias("table"), F.lit(f"{root}/{name}").alias("path"),
                            "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


