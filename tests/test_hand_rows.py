"""Reports, stores and refreshes on small rows made up for these tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tariffscope import jobs
from tariffscope.functions import decoding
from tariffscope.functions.decoding import split_record
from tariffscope.functions.rawfiles import WORKBOOK_ROWS, workbook_batches
from tariffscope.plans import annual as A
from tariffscope.plans import monthly_reports as M
from tariffscope.schemas import ANNUAL_FACT, MONTHLY_FACT, PARTNER_DETAIL
from tariffscope.sources.extracts import spread
from tariffscope.sources.folder import unreadable_workbooks
from tariffscope.sources.landing import Landing
from tariffscope.sources.store import load_fact, load_fact_or_copy, write_fact
from tariffscope.streaming.refresh import AnnualRefresh, arrivals_stream

from .conftest import tables


def monthly(spark, rows):
    """A fact of (month of 2024, direction, code, country, value)."""
    return spark.createDataFrame(
        [(dt.date(2024, m, 1), 2024, m, d, hs6, "name", "name", "cat", country, country == "China", Decimal(value), None)
         for m, d, hs6, country, value in rows], MONTHLY_FACT)


def annual(spark, rows):
    return spark.createDataFrame([(y, 12, c, c, "8507", Decimal(v), Decimal(1)) for y, c, v in rows], ANNUAL_FACT)


def test_records_with_returns_and_long_cells():
    assert split_record("a,b\rc,\r") == ["a", "b\rc", "\r"]
    assert split_record("a,") == ["a", None]
    assert split_record('"x,\r",' + "y" * 200_000) == ["x,\r", "y" * 200_000]


# Lines made up for the tests below; the last two are deliberately damaged.
LINES = ["年月,貨品號列,國家,淨重".encode("cp950"), "202401,8507,日本,5".encode("cp950"), b'202401,8507,"a,b",', b" \r",
         b"x\xa4", b'202401,"8507\xff,x']


def test_traits_of_mixed_files_take_one_row_per_file_and_header():
    ids = [2, 1, 2, 1, 2, 1, 3]
    lines = [LINES[0], LINES[0], LINES[1], LINES[4], LINES[2], LINES[3], None]
    batch = pa.RecordBatch.from_pydict({"file_id": ids, "line_no": [1, 0, 2, 1, 3, 2, 5], "line": lines})
    (found,) = decoding.file_traits([batch])
    assert [tuple(r.values()) for r in found.to_pylist()] == [
        (1, 0, None, None, None), (1, None, 0, LINES[0], 11), (2, 3, None, None, None), (2, None, 1, LINES[0], 11),
        (3, 7, None, None, None)]


@pytest.mark.parametrize("encoding", ["cp950", "utf-8-sig", "lossy"])
def test_lines_decoded_together_equal_single_ones(encoding):
    lines = [*LINES, None, b"", b"1,2,3"]
    batch = pa.RecordBatch.from_pydict({"row_no": range(len(lines)), "line": lines, "form": [f"{encoding} 3 0 9 1"] * len(lines)})
    (found,) = decoding.record_decoder(["row_no"], 4)([batch])
    single = [(i, split_record(decoding.decode_line(raw, encoding, False))) for i, raw in enumerate(lines)]
    assert [tuple(r.values()) for r in found.to_pylist()] == [
        (i, cells[2] if len(cells) > 2 else None, None, None, cells[0]) for i, cells in single if cells]


def test_lines_of_a_batch_are_spread_over_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    table = spark.range(0, 100_000, 1, 2 * cores).select(
        F.floor(F.col("id") / 100).alias("file_id"), (F.col("id") % 100).cast("int").alias("line_no"))
    landed = table.where("file_id < 100")
    assert spread(landed, table) is landed
    used = spread(landed, table, batch=True).select(F.spark_partition_id()).distinct().count()
    assert used > cores


def test_long_generated_methods_are_not_left_uncompiled(spark):
    jobs.prepare(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_headline_figures(spark):
    fact = monthly(spark, [
        (12, "E", "850760", "Japan", 249), (12, "E", "850760", None, 900), (8, "E", "850790", "Peru", 100),
        (12, "I", "850760", "China", 50), (11, "I", "280530", "Chile", 150),
        (10, "I", "280530", "China", 50)])
    k = M.headline_kpis(fact).collect()
    assert [tuple(r) for r in k] == [("Japan", Decimal(249), 200 / 1e6, 25.0, 50 / 1e6, 1149 / 1e6, "Japan", 249 / 1e6)]
    labels = M.labelled_headline_kpis(fact).first()
    assert (labels.top_text, labels.material_focus_text) == ("249K", "25.0")
    material = M.material_import_kpis(fact).first()
    assert (int(material.focus_kusd), int(material.total_kusd)) == (50, 250)
    assert (material.share_pct, material.of_imports_pct) == (25.0, 80.0)


@pytest.mark.parametrize("rows", [[], [(12, "E", "850760", "Japan", 0), (12, "I", "280530", "Chile", 0)]])
def test_headline_without_figures(spark, rows):
    k = M.headline_kpis(monthly(spark, rows)).first().asDict()
    assert {c for c, v in k.items() if v is not None} <= {"growth_country", "growth_kusd"}
    assert rows or k["growth_country"] is None


def test_stored_copies_equal_the_fact(spark, tmp_path):
    labels = [" padded ", 'q"uo,te\\', None, "two\nlines", "\r", "a\r\nb", "NA", "null", "#", "", "'", "\\", '"', "\u3000台灣"]
    fact = monthly(spark, [(1 + i % 12, "I", "850760", c, i) for i, c in enumerate(labels)])
    fact = fact.unionByName(fact.withColumn("net_weight_mt", F.lit(0).cast("decimal(24,6)")))
    write_fact(fact, f"{tmp_path}/fact", f"{tmp_path}/csv")
    want = Counter(tuple(r) for r in fact.collect())
    assert Counter(tuple(r) for r in load_fact(spark, f"{tmp_path}/fact", MONTHLY_FACT).collect()) == want
    copy = load_fact_or_copy(spark, f"{tmp_path}/missing", f"{tmp_path}/csv", MONTHLY_FACT)
    assert Counter(tuple(r) for r in copy.collect()) == want
    assert [f.dataType for f in copy.schema] == [f.dataType for f in MONTHLY_FACT]
    assert [r.date for r in copy.collect()] == sorted(r.date for r in fact.collect())


def test_the_stored_fact_comes_before_its_copy(spark, tmp_path):
    write_fact(monthly(spark, [(1, "I", "850760", "Peru", 1)]), f"{tmp_path}/fact", f"{tmp_path}/csv")
    write_fact(monthly(spark, []), f"{tmp_path}/empty", f"{tmp_path}/empty_csv")
    assert load_fact_or_copy(spark, f"{tmp_path}/empty", f"{tmp_path}/csv", MONTHLY_FACT).count() == 0
    assert load_fact_or_copy(spark, f"{tmp_path}/none", f"{tmp_path}/empty_csv", MONTHLY_FACT).count() == 0
    with pytest.raises(FileNotFoundError, match="neither a stored fact"):
        load_fact_or_copy(spark, f"{tmp_path}/none", f"{tmp_path}/nothing", MONTHLY_FACT)


def test_empty_facts_can_be_stored(spark, tmp_path):
    write_fact(monthly(spark, []), f"{tmp_path}/fact", f"{tmp_path}/csv")
    assert load_fact(spark, f"{tmp_path}/fact", MONTHLY_FACT).count() == 0


def test_partners_without_a_name_take_no_rank(spark):
    fact = annual(spark, [(2024, None, 900), (2024, "Peru", 5), (2024, "Taiwan", 3), (2023, None, 1)])
    tables_ = {r.year: tuple(r)[1:] for r in A.ranking_table(fact).collect()}
    assert tables_[2024] == ("Peru", 5, "Taiwan", 3, None, None, 2, 3)
    assert tables_[2023] == (None,) * 7 + (0,)
    prices = {(r.country, r.year): r.usd_per_t for r in A.unit_value(fact, n=1).collect()}
    assert prices == {("Peru", 2024): 5000, ("Peru", None): 5000}
    shares = {(r.country, r.year): r.share_pct for r in A.partner_share_trend(fact, n=1).collect()}
    assert shares == {("Peru", 2024): 100 * 5 / 908, ("Peru", 2023): 0}


def test_misspelt_partners_are_merged(spark):
    names = spark.createDataFrame(
        [("country", "Китай", "China"), ("country", " Кот-д'Івуар", "Ivory Coast"), ("country", "Kитай ", "Cathay"),
         ("country", "Перу", "Peru"), ("description", "Чилі", "no country")], "kind string, raw string, name string")
    made_up = ["Китай", "Kитaй", "Кoт-д’Івуар", "Пepу", "перу", "Чилі", None]  # some letters are Latin
    fact = annual(spark, [(2024, c, 1) for c in made_up + made_up[:2]])
    merged = A.merged_partners(fact, names)
    assert merged.columns == fact.columns
    assert sorted((r.country_raw or "", r.country) for r in merged.collect()) == sorted(zip(
        [c or "" for c in made_up + made_up[:2]],
        ["Китай", "Cathay", "Ivory Coast", "Peru", "перу", "Чилі", None, "Китай", "Cathay"]))


def test_supplier_reports_read_the_fact_once(spark, tmp_path):
    annual(spark, [(2024, "Peru", 5)]).write.parquet(f"{tmp_path}/fact")
    fact = load_fact(spark, f"{tmp_path}/fact", ANNUAL_FACT)
    for report in (A.featured_with_others, A.featured_trend, A.partner_share_trend, A.unit_value):
        assert report(fact)._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


def test_mirror_comparison(spark):
    fact = annual(spark, [(2023, "Taiwan", 1), (2024, "Peru", 1)]).unionByName(
        annual(spark, [(2025, "Peru", 1)]).withColumn("months", F.lit(3)))
    detail = spark.createDataFrame(
        [(2024, "?", "Taiwan", "8507", "d", Decimal(10), None), (2024, "3 month", "Taiwan", "850760", "d", Decimal(5), Decimal(2)),
         (2025, "?", "Taiwan", "8507", "d", Decimal(9), Decimal(9))], PARTNER_DETAIL)
    exports = monthly(spark, [(1, "E", "850760", "烏克蘭", 7), (2, "E", "850710", "烏克蘭", 1), (2, "E", "850760", "波蘭", 3),
                              (2, "E", "280530", "烏克蘭", 50), (2, "I", "850760", "捷克", 60), (2, "E", "850760", "Ukraine", 70)])
    got = {r.year: {c: int(v) for c, v in r.asDict().items() if v} for r in A.mirror_comparison(fact, detail, exports).collect()}
    assert got == {2023: {"year": 2023},
                   2024: {"year": 2024, "importer_kusd": 15, "importer_t": 2, "ua_kusd": 8, "pl_kusd": 3}}


def test_partners_without_a_name_count(spark):
    fact = annual(spark, [(2023, None, 5), (2024, None, 7), (2024, "Peru", 2)])
    cells = {(r.country, r.year): int(r.value_kusd) for r in A.country_year_matrix(fact).collect()}
    assert cells == {(None, 2023): 5, (None, 2024): 7, ("Peru", 2023): 0, ("Peru", 2024): 2}
    growth = {(r.country, r.year): r.change_kusd for r in A.annual_country_growth(fact).collect()}
    assert growth == {(None, 2023): None, (None, 2024): 2, ("Peru", 2024): None}


def test_stacked_totals(spark):
    featured = A.featured_with_others(annual(spark, [(2024, "A", 5), (2024, "B", 3), (2024, None, 2), (2023, "B", 4)]))
    bands = {(r.year, r.series): (int(r.lower), int(r.upper)) for r in A.stacked_totals(featured).collect()}
    assert bands == {(2024, "A"): (0, 5), (2024, "B"): (5, 8), (2024, "Others"): (8, 10),
                     (2023, "A"): (0, 0), (2023, "B"): (0, 4), (2023, "Others"): (4, 4)}


def test_band_changes(spark):
    shares = spark.createDataFrame([("850760", 2022, 39.94), ("850760", 2023, 69.95), ("850760", 2024, 90.0), ("850790", 2024, 5.0)],
                                   "hs6 string, year int, share_pct double")
    got = {(r.hs6, r.year): (r.band, r.prev_band, r.changed) for r in M.dependency_band_changes(shares).collect()}
    assert got == {("850760", 2022): ("low", None, False), ("850760", 2023): ("high", "low", True),
                   ("850760", 2024): ("high", "high", False), ("850790", 2024): ("low", None, False)}


def test_unreadable_workbooks_are_reported(spark):
    files = spark.createDataFrame([(1, "a.xlsx", b"no workbook")], "file_id long, path string, content binary")
    rows = files.select("file_id", "content").mapInPandas(workbook_batches, WORKBOOK_ROWS)
    found = unreadable_workbooks(Landing(files, None, rows, None, None)).collect()
    assert [(r.file_id, r.path) for r in found] == [(1, "a.xlsx")] and "BadZipFile" in found[0].reason


def test_annual_refresh_with_a_new_checkpoint(spark, tmp_path):
    land = Landing.read(spark, tables("sf0.001"))
    refresh = AnnualRefresh(spark, land.workbook_rows, land.name_map, f"{tmp_path}/store")
    for half in (0, 1):
        land.files.where(f"pmod(file_id, 2) = {half}").write.mode("append").parquet(f"{tmp_path}/manifest")
        refresh.checkpoint = f"{tmp_path}/checkpoint{half}"
        refresh.run(arrivals_stream(spark, f"{tmp_path}/manifest", None))
    want = jobs.annual_fact(spark, tables("sf0.001"))
    assert Counter(map(tuple, refresh.stored_fact().collect())) == Counter(map(tuple, want.collect()))


def test_monthly_fact_from_raw_files(spark, tmp_path):
    land = Landing.read(spark, tables("sf0.001"))
    code = land.catalog.first().hs6
    (tmp_path / "in_import.csv").write_bytes(
        f"年月,貨品號列,國家,美元(千元)\n202401,{code},Pe\rru,5\n202402,{code},China,7\n".encode("cp950"))
    got = jobs.monthly_fact_from_files(spark, tables("sf0.001"), str(tmp_path)).collect()
    assert {(r.month, r.country, int(r.value_kusd)) for r in got} == {(1, "Pe\rru", 5), (2, "China", 7)}
