"""Ranking, top-N selection and Others buckets.

All of these run on aggregated rows (one per key and group), so the
windows see bounded partitions even when the underlying fact is skewed:
the aggregate before them is partial on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHERS = "Others"


def dense_order(groups: list[str], measure: str, key: str) -> Window:
    """Measure descending, ties by key ascending, within ``groups``."""
    w = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    return w.orderBy(F.col(measure).desc(), F.col(key).asc())


def rank_within(df: DataFrame, groups: list[str], measure: str, key: str,
                out: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within ``groups``; ties get different ranks."""
    return df.withColumn(out, F.row_number().over(dense_order(groups, measure, key)))


def top_keys(df: DataFrame, groups: list[str], key: str, measure: str, n: int,
             out: str = "rank") -> DataFrame:
    """The first ``n`` non-null keys per group by summed ``measure``.

    Returns ``groups, key, <measure sum>, rank``.
    """
    sums = (df.where(F.col(key).isNotNull())
            .groupBy(*groups, key).agg(F.sum(measure).alias(measure)))
    ranked = rank_within(sums, groups, measure, key, out)
    return ranked.where(F.col(out) <= n)


def top_overall(df: DataFrame, key: str, measure: str, n: int, out: str = "rank") -> DataFrame:
    """The first ``n`` non-null keys overall; the sort is a bounded top-k."""
    sums = (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(measure).alias(measure)))
    best = sums.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(n)
    return best.withColumn(out, F.row_number().over(
        Window.orderBy(F.col(measure).desc(), F.col(key).asc())))


def bucket_others(df: DataFrame, top: DataFrame, on: list[str], key: str,
                  out: str = "partner", others: str = OTHERS) -> DataFrame:
    """Join ``top`` (``on`` + ``key``) and label non-top keys as Others.

    Null keys never match and so land in Others.
    """
    marked = top.select(*on, key, F.lit(True).alias("_top"))
    joined = df.join(marked, [*on, key], "left")
    return joined.withColumn(
        out, F.when(F.col("_top"), F.col(key)).otherwise(F.lit(others))).drop("_top")
