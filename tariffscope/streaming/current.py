"""Refresh of the current monthly fact: revised deliveries replace older figures as they land.

Each micro-batch decodes only newly landed extracts.  For every month that
they hold, it merges their rows with the stored ones, keeps the latest
delivery per path and direction, and writes a new version of that month.
Months that a batch doesn't touch keep theirs.

Which delivery is newer depends on its time of arrival and its file id, both
stored with each row, never on the order of processing.  Merging a file twice
gives the same month again, so replays, retries and restarts change nothing.

A batch counts once its single row in ``commits`` is written; readers skip
everything else, so a batch that stops halfway leaves no trace.  Replaced
versions stay in the store and are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.monthly import MonthlyBuild
from ..plans.revisions import COVERED, latest_versions
from ..schemas import DISTINCT_BY, MONTHLY_FACT
from ..session import work_path
from ..sources.landing import Landing
from ..sources.store import path_exists
from .refresh import run_to_end

DELIVERY = "path string, arrived_at timestamp_ntz, file_id long"


class CurrentRefresh:
    """Keeps the stored current fact up to date.  One stream may write to a store at a time."""

    def __init__(self, spark: SparkSession, lines: DataFrame, catalog: DataFrame, store: str):
        self.spark = spark
        self.lines = lines
        self.catalog = catalog
        self.months_path = f"{store}/months"
        self.files_path = f"{store}/files"
        self.commits_path = f"{store}/commits"
        self.checkpoint = f"{store}/_checkpoints/current"

    def _committed(self, path: str, schema: str) -> DataFrame | None:
        """Rows of the committed attempts below ``path``, with their attempt and its number."""
        if not path_exists(self.spark, self.commits_path):
            return None
        commits = self.spark.read.schema("attempt string, number long").parquet(self.commits_path)
        return self.spark.read.schema(f"{schema}, attempt string").parquet(path).join(commits, "attempt")

    def _stored_rows(self) -> DataFrame | None:
        """The newest version of every month, each row with the delivery that brought it."""
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MONTHLY_FACT.fields)
        rows = self._committed(self.months_path, f"{columns}, {DELIVERY}")
        if rows is None:
            return None
        # One row per month and version, at most; the join prunes by year.
        newest = rows.groupBy("year", "date").agg(F.max("number").alias("number"))
        return rows.join(newest, ["year", "date", "number"], "left_semi").drop("attempt", "number")

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        new = arrivals.where(F.col("path").endswith(".csv")).dropDuplicates(["file_id"])
        done = self._committed(self.files_path, "file_id long")
        if done is not None:
            new = new.join(done, "file_id", "left_anti")
        attempt = f"attempt={uuid.uuid4().hex}"
        new.select("file_id", "path", "arrived_at").write.parquet(f"{self.files_path}/{attempt}")
        files = self.spark.read.parquet(f"{self.files_path}/{attempt}")

        build = MonthlyBuild(Landing(files, self.lines, None, self.catalog, None), batch=True)
        landed = work_path(self.spark, "landed_rows", unique=True)
        (build.completed(build.candidates.select("file_id", *DISTINCT_BY).distinct())
         .join(files, "file_id").write.parquet(landed))
        rows = self.spark.read.parquet(landed)
        months = F.broadcast(rows.select("year", "date").distinct())  # one row per calendar month
        stored = self._stored_rows()
        if stored is not None:
            rows = rows.unionByName(stored.join(months, ["year", "date"], "left_semi")).distinct()
        (rows.join(latest_versions(rows), ["file_id", *COVERED], "left_semi")
         .write.partitionBy("year").parquet(f"{self.months_path}/{attempt}"))
        self._commit(attempt.partition("=")[2])

    def _commit(self, attempt: str) -> None:
        number = 0
        if path_exists(self.spark, self.commits_path):
            number = self.spark.read.parquet(self.commits_path).agg(F.max("number")).first()[0] + 1
        row = self.spark.createDataFrame([(attempt, number)], "attempt string, number long")
        row.coalesce(1).write.mode("append").parquet(self.commits_path)

    def fact(self) -> DataFrame:
        """The current fact: rows that several paths hold count once."""
        rows = self._stored_rows()
        if rows is None:
            return self.spark.createDataFrame([], MONTHLY_FACT)
        return rows.select(*MONTHLY_FACT.names).dropDuplicates(DISTINCT_BY)

    def run(self, arrivals: DataFrame) -> None:
        run_to_end(arrivals.writeStream.foreachBatch(self.process), self.checkpoint)
