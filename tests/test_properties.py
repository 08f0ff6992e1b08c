"""Properties: totals are preserved and results do not depend on partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from tariffscope import jobs
from tariffscope.plans.monthly import MonthlyBuild
from tariffscope.sources.landing import Landing

from .conftest import tables


def _sums(df, keys, measure):
    return {tuple(r[:-1]): r[-1] for r in
            df.groupBy(*keys).agg(F.sum(measure)).collect()}


def test_partners_with_others_keep_import_totals(spark):
    root = tables("sf0.01")
    fact = jobs.monthly_fact(spark, root).where("direction = 'I'")
    got = _sums(jobs.top_partners_per_product(spark, root), ["hs6", "year"], "value_kusd")
    assert got == _sums(fact, ["hs6", "year"], "value_kusd")


def test_destination_buckets_keep_export_totals(spark):
    root = tables("sf0.01")
    fact = jobs.monthly_fact(spark, root).where(
        "direction = 'E' and hs6 in ('850760', '850790')")
    got = _sums(jobs.monthly_by_destination(spark, root), ["date"], "value_kusd")
    assert got == _sums(fact, ["date"], "value_kusd")


def test_pivot_keeps_annual_totals(spark):
    root = tables("sf0.01")
    fact = jobs.annual_fact(spark, root)
    got = _sums(jobs.country_year_pivot(spark, root), ["year"], "value_kusd")
    assert got == _sums(fact, ["year"], "value_kusd")


def test_fact_does_not_depend_on_partitioning(spark):
    root = tables("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            fact = MonthlyBuild(Landing.read(spark, root)).fact
            results.append(Counter(tuple(r) for r in fact.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_dedupe_is_idempotent(spark):
    fact = jobs.monthly_fact(spark, tables("sf0.001"))
    assert fact.dropDuplicates().count() == fact.count()
