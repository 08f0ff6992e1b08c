"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# ``percentile_approx`` is off by at most 1 / ACCURACY of a group's rows, so
# the middle lies between the values it gives MARGIN below and above one half.
ACCURACY = 10_000
MARGIN = 4 / ACCURACY


def group_medians(rows: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """The exact median of ``value`` (a double) per group of non-null ``keys``; null values don't count.

    For an even number of rows it is the mean of the middle two.  An
    approximate sketch, merged from all tasks, brackets the middle of each
    group first.  Rows below the bracket are only counted, those above are left
    out, and equal values inside share a row, so the final window sorts below a
    thousandth of a large group's distinct values.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    brackets = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY).alias("_b"))
    inside = (rows.join(brackets, keys).where(F.col("_v") <= F.col("_b")[1])
              .groupBy(*keys, "_n", F.when(F.col("_v") >= F.col("_b")[0], F.col("_v")).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()))
    ranked = inside.withColumn("_upto", upto)

    def at(rank):
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_c") < rank), F.col("_v")))

    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(*keys).agg(((at(lower) + at(upper)) / 2).alias(out))
