"""Audits of the landing and of the monthly build.

* redeliveries: paths landed more than once and whether the copies match
* late arrivals: how long after its last data month each extract landed
* repeated records: whole-row repeats removed from the fact
* label variants: partner labels that differ only in width or spacing
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import utrim
from ..functions.unicode import nfkc
from ..schemas import DISTINCT_BY
from .monthly import MonthlyBuild

LATE_AFTER_DAYS = 60


def _content_fingerprint(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Order-free fingerprint of each file's set of rows: the row count and
    two sums of independent 64-bit hashes (exact decimal sums).  Equal sets
    give equal fingerprints; different sets collide with negligible odds."""
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(*cols).cast("decimal(38,0)") * F.lit(4294967296) + F.crc32(
        F.to_binary(F.to_json(F.struct(*cols)), F.lit("utf-8"))).cast("decimal(38,0)")
    return rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def revised_deliveries(files: DataFrame, lines: DataFrame, workbook_rows: DataFrame) -> DataFrame:
    """Paths delivered more than once and whether all deliveries match."""
    multi = (files.groupBy("path").agg(F.count(F.lit(1)).alias("deliveries"))
             .where(F.col("deliveries") >= 2))
    deliveries = files.join(multi.select("path"), "path", "left_semi")
    ids = deliveries.select("file_id")
    csv_fp = _content_fingerprint(lines.join(ids, "file_id", "left_semi"), ["line_no", "line"])
    wb_fp = _content_fingerprint(workbook_rows.join(ids, "file_id", "left_semi"),
                                 ["sheet", "row_no", "cells"])
    is_csv = F.col("path").endswith(".csv")
    is_wb = F.col("path").endswith(".xlsx")
    fp = (deliveries
          .join(csv_fp.select("file_id", *[F.col(c).alias(f"c_{c}") for c in ("n", "h1", "h2")]),
                "file_id", "left")
          .join(wb_fp.select("file_id", *[F.col(c).alias(f"w_{c}") for c in ("n", "h1", "h2")]),
                "file_id", "left"))
    content = (F.when(is_csv, F.to_json(F.struct(
                   F.coalesce("c_n", F.lit(0)), "c_h1", "c_h2")))
               .when(is_wb, F.to_json(F.struct(
                   F.coalesce("w_n", F.lit(0)), "w_h1", "w_h2")))
               .otherwise(F.col("n_bytes").cast("string")))
    per_path = fp.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        (F.count_distinct(content) == 1).alias("identical"))
    return per_path


def late_arrivals(files: DataFrame, periods: DataFrame, late_after_days: int = LATE_AFTER_DAYS
                  ) -> DataFrame:
    """Days from the month after each extract's last data month to arrival."""
    last = (periods.where(F.col("date").isNotNull())
            .groupBy("file_id").agg(F.max("date").alias("last_month")))
    out = files.select("file_id", "path", "arrived_at").join(last, "file_id", "inner")
    lag = F.datediff(F.to_date("arrived_at"), F.add_months("last_month", 1))
    return out.select("file_id", "path", "arrived_at", "last_month",
                      lag.cast("int").alias("lag_days"),
                      (lag > late_after_days).alias("late"))


def repeated_records(build: MonthlyBuild) -> DataFrame:
    """Distinct candidate fact rows seen more than once, with copy and file
    counts.  Two partial-aggregated passes instead of a distinct count."""
    per_file = build.candidates.groupBy(*DISTINCT_BY, "file_id").agg(
        F.count(F.lit(1)).alias("c"))
    agg = per_file.groupBy(*DISTINCT_BY).agg(
        F.sum("c").alias("copies"), F.count(F.lit(1)).alias("files"))
    return build.completed(agg.where(F.col("copies") > 1))


def country_label_variants(fact: DataFrame) -> DataFrame:
    """Partner labels equal after NFKC and Unicode trimming, grouped.

    The fact is first reduced to one row per distinct label, so the Python
    normaliser sees only the label dictionary.
    """
    labels = (fact.where(F.col("country").isNotNull())
              .groupBy("country").agg(F.count(F.lit(1)).alias("n")))
    normed = labels.withColumn("norm", utrim(nfkc(F.col("country"))))
    groups = normed.groupBy("norm").agg(
        F.array_sort(F.collect_list("country")).alias("variants"),
        F.sum("n").alias("rows"))
    return groups.where(F.size("variants") >= 2)


def arrivals_by_day(files: DataFrame) -> DataFrame:
    """Files and bytes landed per day and source (batch form)."""
    return files.groupBy(*arrival_keys()).agg(*arrival_measures())


def arrival_keys():
    source = (F.when(F.col("path").endswith(".csv"), "monthly")
              .when(F.col("path").endswith(".xlsx"), "annual").otherwise("other"))
    return [F.to_date("arrived_at").alias("day"), source.alias("source")]


def arrival_measures():
    return [F.count(F.lit(1)).alias("files"), F.sum("n_bytes").cast("long").alias("bytes")]


def catalog_coverage(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogue product: months with imports and exports, first and last month, and months without any row between."""
    months = fact.groupBy("hs6", "date").agg(
        F.bool_or(F.col("direction") == "I").alias("imports"), F.bool_or(F.col("direction") == "E").alias("exports"))
    span = F.months_between(F.max("date"), F.min("date")).cast("long") + 1
    seen = months.groupBy("hs6").agg(
        F.count_if("imports").alias("import_months"), F.count_if("exports").alias("export_months"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (span - F.count(F.lit(1))).alias("gap_months"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("import_months", "export_months")]
    return catalog.join(seen, "hs6", "left").select(
        F.col("ordinal").cast("int").alias("ordinal"), "hs6", "en_name", "category", *counts,
        "first_date", "last_date", F.coalesce("gap_months", F.lit(0)).alias("gap_months"))
