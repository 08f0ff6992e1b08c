"""Exact medians, price outliers, and price and volume effects against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from tariffscope import jobs
from tariffscope.operators.medians import group_medians
from tariffscope.plans import prices
from tariffscope.schemas import MONTHLY_FACT

from .conftest import tables


def made_up_fact(spark, rows):
    """A fact of (month number from 2023-01, direction, code, country, value, weight)."""
    return spark.createDataFrame(
        [(dt.date(2023 + m // 12, m % 12 + 1, 1), 2023 + m // 12, m % 12 + 1, d, hs6, "n", "n", "c", country, False,
          Decimal(v), None if w is None else Decimal(w)) for m, d, hs6, country, v, w in rows], MONTHLY_FACT)


def test_medians_of_large_and_small_groups(spark):
    draw = random.Random(5)
    groups = {"even": [draw.random() for _ in range(30_000)], "odd": [draw.lognormvariate(0, 3) for _ in range(30_001)],
              "ties": [1.0] * 9000 + [2.0] * 9000, "mostly equal": [7.0] * 20_000 + [draw.random() for _ in range(99)],
              "one": [3.5], "two": [1.0, 4.0]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("one", None), ("none", None)],
                                 "g string, v double").repartition(7)
    assert {r.g: r.median for r in group_medians(rows, ["g"], "v").collect()} == {g: median(v) for g, v in groups.items()}


def brute_outliers(rows, factor=3.0):
    groups = defaultdict(list)
    for r in rows:
        if r.value_kusd > 0 and r.net_weight_mt:
            groups[r.direction, r.hs6, r.date].append((float(r.value_kusd) * 1000 / float(r.net_weight_mt), r))
    out = Counter()
    for priced in groups.values():
        middle = median(p for p, _ in priced)
        out.update((r.date, r.direction, r.hs6, r.country, r.value_kusd, r.net_weight_mt, p, middle)
                   for p, r in priced if p / middle > factor or p / middle < 1 / factor)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outliers_of_the_fact(spark, folder):
    got = Counter(tuple(r)[:-1] for r in jobs.price_outliers(spark, tables(folder)).collect())
    assert got == brute_outliers(jobs.monthly_fact(spark, tables(folder)).collect()) and got


def test_outliers_of_made_up_rows(spark):
    rows = [(0, "I", "850760", c, v, w) for c, v, w in [
        ("Peru", 1, 1), ("Chile", 3, 1), (None, 4, 1), ("Japan", 1, 1), ("India", 1, 4), ("Spain", 1, 3),
        ("Italy", 1, None), ("Egypt", 0, 1), ("Kenya", 9, 0)]] + [(1, "I", "850760", "Peru", 999, 1)]
    got = prices.price_outliers(made_up_fact(spark, rows)).collect()
    assert {(r.country, r.ratio) for r in got} == {(None, 4.0), ("India", 0.25)}


def test_price_and_volume_effects(spark):
    rows = [
        (0, "I", "900000", "Peru", 50, 1),  # too old
        (1, "I", "850760", "Peru", 100, 10), (13, "I", "850760", "Peru", 300, 15),
        (1, "I", "280530", "Peru", 100, 10), (13, "I", "280530", None, 60, 5), (24, "I", "280530", "Peru", 60, None),
        (12, "E", "850760", "Peru", 7, 1), (13, "E", "850790", "Peru", 7, 0),
        (1, "E", "111111", "Peru", 0, 5), (13, "E", "111111", "Peru", 5, 5)]
    got = {(r.direction, r.hs6): (int(r.prior_kusd), int(r.recent_kusd), r.volume_kusd, r.price_kusd)
           for r in prices.price_volume_effects(made_up_fact(spark, rows)).collect()}
    assert got == {("I", "850760"): (100, 300, 50.0, 150.0), ("I", "280530"): (100, 120, 0.0, 20.0),
                   ("E", "850760"): (7, 0, None, None), ("E", "850790"): (0, 7, None, None),
                   ("E", "111111"): (0, 5, None, None)}
    assert prices.price_volume_effects(made_up_fact(spark, [])).count() == 0


def test_effects_add_up_to_the_change(spark):
    rows = jobs.price_volume_effects(spark, tables("sf0.01"))
    whole = F.col("recent_kusd").cast("double") - F.col("prior_kusd").cast("double")
    split = rows.where("volume_kusd is not null")
    assert split.count() > 10
    assert split.where(F.abs(F.col("volume_kusd") + F.col("price_kusd") - whole) > 1e-6).count() == 0
