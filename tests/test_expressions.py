"""Column expressions and operators on small rows built here, odd rows included."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tariffscope.functions.codes import direction_from_cell, direction_from_name, normalize_hs6
from tariffscope.functions.periods import month_start, year_month
from tariffscope.functions.text import parse_decimal, utrim
from tariffscope.operators.fill import fill_down
from tariffscope.operators.measures import band
from tariffscope.operators.ranking import bucket_others, top_keys
from tariffscope.plans import monthly_reports as M
from tariffscope.schemas import MONTHLY_FACT
from tariffscope.sources.store import read_report_csv, write_report_csv
from tariffscope.sources.workbooks import file_periods


def test_codes(spark):
    df = spark.createDataFrame(
        [("8507.60.00.00-5",), (" 8507 60",), ("8507",), ("8507　60",), (None,)], "c string")
    got = [r[0] for r in df.select(normalize_hs6(F.col("c"))).collect()]
    assert got == ["850760", "850760", "8507", "850760", None]


def test_directions(spark):
    df = spark.createDataFrame(
        [("進口總值",), ("出口總值",), ("進出口",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(direction_from_cell(F.col("c"))).collect()] == \
        ["I", "E", "E", "?", "?"]
    names = spark.createDataFrame(
        [("customs_I_202001_202003.csv",), ("tw_export_2020.csv",), ("i_2020.csv",),
         ("customs_202001.csv",), ("e_x.csv",)], "n string")
    assert [r[0] for r in names.select(direction_from_name(F.col("n"))).collect()] == \
        ["I", "E", "I", "?", "E"]


def _periods(spark, rows, present):
    df = spark.createDataFrame(rows, "date_raw string, ym string, year string, month string")
    df = df.withColumn("present", F.array(*[F.lit(p) for p in present]))
    y, m = year_month("present", "date_raw", "ym", "year", "month")
    out = df.select(y.alias("y"), m.alias("m"))
    return [(r.y, r.m, r.d) for r in out.select("y", "m", month_start("y", "m").alias("d")).collect()]


def test_periods_from_dates(spark):
    rows = [(d, None, None, None) for d in
            ["112年7月", "2023年7月", "2023-07", "11207", "2023/7", "2023-13", "1130115", None]]
    got = _periods(spark, rows, ["date_raw"])
    july = dt.date(2023, 7, 1)
    assert got[:3] == [(2023, 7, july)] * 3
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None)
    assert got[5] == (2023, 13, None)
    assert got[6] == (1130, 11, None)
    assert got[7] == (None, None, None)


def test_periods_from_ym_and_columns(spark):
    assert _periods(spark, [(None, "202307", None, None), (None, "2023ab", None, None)],
                    ["ym"]) == [(2023, 7, dt.date(2023, 7, 1)), (None, None, None)]
    got = _periods(spark, [(None, None, " 2023 ", "7"), (None, None, "112", "7"),
                           (None, None, "2023.0", "7")], ["month", "year"])
    assert got == [(2023, 7, dt.date(2023, 7, 1)), (112, 7, None), (None, 7, None)]


def test_measures_and_trim(spark):
    df = spark.createDataFrame([("1,234",), ("-",), ("1,5",), (" 12 ",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_decimal(F.col("v"), ",")).collect()]
    assert got == [Decimal("1234"), None, Decimal("15"), Decimal("12"), None, None]
    ws = spark.createDataFrame([("　 Китай  ",)], "s string")
    assert ws.select(utrim(F.col("s"))).first()[0] == "Китай"
    wb = spark.createDataFrame([("1 234",), ("4,661",)], "v string")
    assert [r[0] for r in wb.select(parse_decimal(F.col("v"), "[, ]")).collect()] == \
        [Decimal("1234"), Decimal("4661")]


def test_band_rounds_first(spark):
    df = spark.createDataFrame([(39.94,), (39.96,), (69.94,), (69.96,)], "s double")
    got = [r[0] for r in df.select(band(F.round("s", 1))).collect()]
    assert got == ["low", "medium", "medium", "high"]


def test_file_periods(spark):
    files = spark.createDataFrame(
        [(1, "landing/ua/03 month_2031_x.xlsx"), (2, "landing/ua/2030.xlsx"),
         (3, "landing/ua/notes.xlsx"), (4, "landing/ua/12 Month_2019_a.xlsx"),
         (5, "landing/tw/2020.csv"), (6, "landing/ua/03%20month_2031_x.xlsx")],
        "file_id long, path string")
    got = {r.file_id: (r.year, r.months, r.label) for r in file_periods(files).collect()}
    assert got == {1: (2031, 3, "03 month"), 2: (2030, 12, "?"), 4: (2019, 12, "12 Month"),
                   6: (2031, 12, "?")}


def test_fill_down_matches_naive_across_chunks(spark):
    rnd = random.Random(7)
    rows = []
    for f in range(3):
        for r in range(200):
            rows.append((f, r, rnd.choice([None, None, None, f"p{f}_{r}"])))
    df = spark.createDataFrame(rows, "f int, r int, v string")
    got = {(x.f, x.r): x.out for x in fill_down(df, ["f"], "r", "v", "out", chunk_rows=7).collect()}
    last = {}
    for f, r, v in sorted(rows):
        if v is not None:
            last[f] = v
        elif r == 0:
            last.pop(f, None)
        assert got[(f, r)] == (v if v is not None else last.get(f))


def test_top_n_plus_others_keeps_the_total(spark):
    rows = [("a", "x", 5), ("a", "y", 5), ("a", "z", 1), ("a", None, 9), ("b", "x", 2)]
    df = spark.createDataFrame(rows, "g string, country string, v long")
    top = top_keys(df, ["g"], "country", "v", 1)
    assert {(r.g, r.country) for r in top.collect()} == {("a", "x"), ("b", "x")}
    labelled = bucket_others(df, top.select("g", "country"), ["g"], "country")
    sums = {(r.g, r.partner): r.s for r in
            labelled.groupBy("g", "partner").agg(F.sum("v").alias("s")).collect()}
    assert sums == {("a", "x"): 5, ("a", "Others"): 15, ("b", "x"): 2}


def test_headline_on_empty_fact(spark):
    empty = spark.createDataFrame([], MONTHLY_FACT)
    rows = M.headline_kpis(empty).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_quarter_growth_is_absolute(spark):
    def row(d, country, v):
        return (d, d.year, d.month, "E", "850760", "n", "e", "c", country, False,
                Decimal(v), None)
    may = dt.date(2024, 5, 1)
    rows = [row(dt.date(2023, 12, 1), "X", 1), row(may, "X", 5),
            row(dt.date(2023, 12, 1), "Y", 100), row(may, "Y", 110)]
    fact = spark.createDataFrame(rows, MONTHLY_FACT)
    got = M.quarter_growth_leader(fact).first()
    assert got.country == "Y" and got.change_kusd == Decimal("10")


def test_report_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(2020, "03 month", Decimal("1.5"), "8507, 850760")],
                               "year int, period string, v decimal(38,6), codes string")
    path = str(tmp_path / "report")
    write_report_csv(df, path)
    first = sorted(p for p in (tmp_path / "report").iterdir() if p.name.endswith(".csv"))[0]
    assert first.read_bytes().startswith("﻿year,".encode("utf-8"))
    back = read_report_csv(spark, path).collect()
    assert [tuple(r) for r in back] == [("2020", "03 month", "1.500000", "8507, 850760")]


def test_product_catalog_flattens_in_order(spark):
    from tariffscope.sources.catalog import product_catalog
    cats = [
        {"category": "Finished (Cells)", "codes": [
            {"hs6": "850760", "local_name": "a", "en_name": "Packs", "tariff_line": "8507.60",
             "note": None},
            {"hs6": "850790", "local_name": "b", "en_name": "Parts", "tariff_line": "8507.90",
             "note": "x"}]},
        {"category": "Anode (Inputs)", "codes": [
            {"hs6": "250410", "local_name": "c", "en_name": "Graphite", "tariff_line": "2504.10",
             "note": None}]},
    ]
    got = [(r.hs6, r.ordinal, r.category) for r in
           product_catalog(spark, cats).orderBy("ordinal").collect()]
    assert got == [("850760", 0, "Finished (Cells)"), ("850790", 1, "Finished (Cells)"),
                   ("250410", 2, "Anode (Inputs)")]


def test_labelled_headline_text(spark):
    def row(d, direction, hs6, country, v, focus=False):
        return (d, d.year, d.month, direction, hs6, "n", "e", "c", country, focus,
                Decimal(v), None)
    may, dec = dt.date(2024, 5, 1), dt.date(2023, 12, 1)
    rows = [row(dec, "E", "850760", "X", "3000"), row(may, "E", "850760", "X", "1750.5"),
            row(may, "I", "283324", "Y", "2500000", True), row(may, "I", "283324", "Z", "500000")]
    got = M.labelled_headline_kpis(spark.createDataFrame(rows, MONTHLY_FACT)).first()
    assert got.growth_country == "X" and got.growth_text == "-1.2M USD"
    assert got.top_text == "4,750K"
    assert got.material_text == "3.00" and got.material_focus_text == "83.3"
    assert got.pack_imports_text == "—" and got.pack_exports_text == "0.00"
    empty = M.labelled_headline_kpis(spark.createDataFrame([], MONTHLY_FACT)).first()
    assert all(v == "—" for v in empty)
