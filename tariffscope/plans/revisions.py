"""Revised deliveries: which figures count now, and how they changed.

A file can land again under the same path, with the same content or with
revised figures.  Rows of ``landing_files`` with one path are versions of one
file, ordered by time of arrival, then by file id.  For each month and
direction of a path, only the latest version that has any row there counts.
Months that only an older version covers stay, and files with different paths
never replace each other.

The comparison runs on one row per file, direction and month (or product), so
the large rows are only filtered, never sorted or gathered by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.measures import SUM_TYPE, total
from ..schemas import DISTINCT_BY
from .monthly import MonthlyBuild

# A delivery covers these; a later one of the same path replaces them.
COVERED = ["direction", "date"]
VERSION = ["arrived_at", "file_id"]


def latest_versions(covered: DataFrame) -> DataFrame:
    """``file_id, direction, date`` of the versions that count.

    ``covered`` has ``path, arrived_at, file_id, direction, date`` of every
    month and direction that a file has rows of; repeats are harmless.
    """
    latest = covered.groupBy("path", *COVERED).agg(F.max(F.struct(*VERSION)).alias("latest"))
    return latest.select("latest.file_id", *COVERED)


def current_candidates(build: MonthlyBuild) -> DataFrame:
    """The build's rows that no later delivery replaces, repeats included."""
    files = build.landing.monthly_files().select("file_id", "path", "arrived_at")
    covered = build.candidates.select("file_id", *COVERED).distinct().join(files, "file_id")
    return build.candidates.join(latest_versions(covered), ["file_id", *COVERED], "left_semi")


def current_fact(build: MonthlyBuild) -> DataFrame:
    """The monthly fact with revised figures replacing older ones; each distinct row once."""
    return build.completed(current_candidates(build).select(*DISTINCT_BY).distinct())


def figure_revisions(build: MonthlyBuild) -> DataFrame:
    """Changes of a product's value between one delivery and the one before it.

    Deliveries of a path are compared month by month and direction by
    direction.  A product that only one of the two has counts as 0 in the
    other.  Repeated lines of a file count each time.
    """
    files = build.landing.monthly_files().select("file_id", "path", "arrived_at")
    sums = build.candidates.groupBy("file_id", *COVERED, "hs6").agg(total("value_kusd").alias("kusd"))
    chain = Window.partitionBy("path", *COVERED).orderBy(*VERSION)
    pairs = (sums.select("file_id", *COVERED).distinct().join(files, "file_id")
             .select("*", F.lag("file_id").over(chain).alias("previous"))
             .where(F.col("previous").isNotNull()))
    # Each pair takes the sums of both files; a product is then one group, whichever file has it.
    sides = pairs.select("file_id", *COVERED, F.explode(F.array(
        F.struct(F.col("previous").alias("source"), F.lit(-1).alias("sign")),
        F.struct(F.col("file_id").alias("source"), F.lit(1).alias("sign")))).alias("side"))
    both = sides.select("file_id", *COVERED, "side.source", "side.sign").join(
        sums.withColumnRenamed("file_id", "source"), ["source", *COVERED])
    changes = both.groupBy("file_id", *COVERED, "hs6").agg(
        total("kusd", F.col("sign") < 0).alias("before_kusd"),
        total("kusd", F.col("sign") > 0).alias("after_kusd"))
    return (changes.where(F.col("before_kusd") != F.col("after_kusd")).join(files, "file_id")
            .select("file_id", "path", "arrived_at", *COVERED, "hs6", "before_kusd", "after_kusd",
                    (F.col("after_kusd") - F.col("before_kusd")).cast(SUM_TYPE).alias("change_kusd")))


def download_plan(build: MonthlyBuild, as_of, months: int = 24) -> DataFrame:
    """Status of each direction and month before ``as_of``: missing, provisional or final.

    Customs may revise a month until the end of the next one, so a month with
    a counting file that arrived earlier is provisional.
    """
    files = build.landing.monthly_files().select("file_id", "arrived_at")
    covered = current_candidates(build).select("file_id", *COVERED).distinct().join(files, "file_id")
    settled = F.add_months("date", 2).cast("timestamp_ntz")
    per_month = covered.groupBy(*COVERED).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("arrived_at") < settled).alias("early_files"))
    start = F.trunc(F.lit(as_of).cast("date"), "month")
    plan = build.landing.catalog.sparkSession.range(1).select(
        F.explode(F.array(F.lit("I"), F.lit("E"))).alias("direction"), start.alias("start")).select(
        "direction", F.explode(F.sequence(F.add_months("start", -months), F.add_months("start", -1),
                                          F.expr("interval 1 month"))).alias("date"))
    files_, early = F.coalesce("files", F.lit(0)), F.coalesce("early_files", F.lit(0))
    return plan.join(per_month, COVERED, "left").select(
        *COVERED, files_.alias("files"), early.alias("early_files"),
        F.when(files_ == 0, "missing").when(early > 0, "provisional").otherwise("final").alias("status"))
