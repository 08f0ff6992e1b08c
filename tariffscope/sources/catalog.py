"""Product catalogue from a nested definition.

A catalogue is written as categories, each with its codes and their
attributes; the jobs use it flat, one row per code in catalogue order
(``ordinal`` from 0), the layout of the ``hs_catalog`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_NESTED = ("array<struct<category:string, codes:array<struct<hs6:string, local_name:string, "
           "en_name:string, tariff_line:string, note:string>>>>")


def product_catalog(spark: SparkSession, categories: list[dict]) -> DataFrame:
    """Flatten ``[{"category": ..., "codes": [{"hs6": ..., ...}, ...]}, ...]``.

    Codes keep their order within and across categories.
    """
    nested = spark.createDataFrame([(categories,)], f"c {_NESTED}")
    cats = nested.select(F.posexplode("c").alias("ci", "cat"))
    codes = cats.select("ci", "cat.category", F.posexplode("cat.codes").alias("pi", "code"))
    ordered = codes.select(
        "ci", "pi", "code.hs6", "category", "code.local_name", "code.en_name",
        "code.tariff_line", "code.note")
    rank = F.row_number().over(Window.orderBy("ci", "pi")) - 1
    return ordered.select("hs6", rank.cast("int").alias("ordinal"), "category", "local_name",
                          "en_name", "tariff_line", "note")
