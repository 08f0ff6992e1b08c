"""Structured Streaming refresh of the monthly and annual facts.

The stream source is the arrival manifest: ``landing_files`` records
appended to a folder as files land (one Parquet file per arrival batch).
Each micro-batch carries the newly arrived records; the file contents
(``extract_lines``, ``workbook_rows``) are static tables joined in.

Exactly-once without Spark state:

* the stream checkpoint records which manifest files were consumed;
* a per-file status log records which files were processed, so a replayed
  arrival record is skipped;
* the monthly fact is appended only with rows not already stored (a
  null-safe anti join on all twelve columns; partition pruning on ``year``
  limits it to the batch's years), so a retried batch adds nothing twice;
* the annual fact is written per batch attempt to a new folder and counted
  only once the attempt is logged, so a retried batch never counts twice;
* published totals are versioned per trigger; nothing is ever deleted.

Old months can arrive at any time, so no watermark is used and nothing is
dropped as late.  Running totals are a second, stateful stream over the
stored fact (complete mode; the state is bounded by months x directions x
categories).
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.annual import AnnualBuild
from ..plans.audit import arrival_keys, arrival_measures
from ..plans.monthly import MonthlyBuild
from ..schemas import ANNUAL_FACT, DISTINCT_BY, LANDING_FILES, MONTHLY_FACT
from ..sources.landing import Landing
from ..sources.store import load_fact, path_exists


def arrivals_stream(spark: SparkSession, manifest_dir: str,
                    files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of arrival records; with ``files_per_trigger`` = 1 each
    manifest file (one arrival batch) is its own micro-batch, in order."""
    reader = spark.readStream.schema(LANDING_FILES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(manifest_dir)


def run_to_end(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


class MonthlyRefresh:
    """Keeps the stored monthly fact and per-file status current."""

    def __init__(self, spark: SparkSession, lines: DataFrame, catalog: DataFrame, store: str):
        self.spark = spark
        self.lines = lines
        self.catalog = catalog
        self.fact_path = f"{store}/fact"
        self.status_path = f"{store}/status"
        self.checkpoint = f"{store}/_checkpoints/monthly"

    def stored_fact(self) -> DataFrame | None:
        if not path_exists(self.spark, self.fact_path):
            return None
        return load_fact(self.spark, self.fact_path, MONTHLY_FACT)

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        new = arrivals.where(F.col("path").endswith(".csv")).dropDuplicates(["file_id"])
        if path_exists(self.spark, self.status_path):
            done = self.spark.read.parquet(self.status_path).select("file_id")
            new = new.join(done, "file_id", "left_anti")
        landing = Landing(new, self.lines, None, self.catalog, None)
        build = MonthlyBuild(landing, batch=True)
        # The batch's layouts and decoded records feed both the fact and the status
        # rows; kept for the batch only (lost blocks are recomputed from lineage).
        build.layouts.persist(StorageLevel.MEMORY_AND_DISK)
        build.tagged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = build.fact
            stored = self.stored_fact()
            if stored is not None:
                months = rows.select("year", "date").distinct()
                prior = stored.join(F.broadcast(months), ["year", "date"], "left_semi").select(*DISTINCT_BY)
                cond = [rows[c].eqNullSafe(prior[c]) for c in DISTINCT_BY]
                rows = rows.join(prior, cond, "left_anti")
            rows.write.mode("append").partitionBy("year").parquet(self.fact_path)
            (build.ingest_report.withColumn("batch_id", F.lit(batch_id))
             .write.mode("append").parquet(self.status_path))
        finally:
            build.tagged.unpersist()
            build.layouts.unpersist()

    def run(self, arrivals: DataFrame) -> None:
        run_to_end(arrivals.writeStream.foreachBatch(self.process), self.checkpoint)


class AnnualRefresh:
    """Keeps the stored annual fact current; each workbook is built once.

    Each batch attempt writes its rows to a new folder, then records the
    attempt and its files in the log; only logged attempts are read.  Files
    in the log are never added again, whatever batch brings them, so retried
    batches and a new checkpoint are safe; nothing is deleted.
    """

    def __init__(self, spark: SparkSession, workbook_rows: DataFrame, name_map: DataFrame,
                 store: str):
        self.spark = spark
        self.workbook_rows = workbook_rows
        self.name_map = name_map
        self.fact_path = f"{store}/annual_fact"
        self.log_path = f"{store}/annual_files"
        self.checkpoint = f"{store}/_checkpoints/annual"

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        new = arrivals.where(F.col("path").endswith(".xlsx")).dropDuplicates(["file_id"])
        if path_exists(self.spark, self.log_path):
            log = self.spark.read.parquet(self.log_path)
            new = new.join(log.select("file_id"), "file_id", "left_anti")
            if new.isEmpty():
                return
        attempt = "a" + uuid.uuid4().hex
        build = AnnualBuild(Landing(new, None, self.workbook_rows, None, self.name_map))
        build.fact.write.parquet(f"{self.fact_path}/batch_id={batch_id}/attempt={attempt}")
        commit = new.select("file_id", F.lit(batch_id).cast("long").alias("batch_id"),
                            F.lit(attempt).alias("attempt"))
        if new.limit(1).count() == 0:
            commit = self.spark.createDataFrame(
                [(None, batch_id, attempt)], "file_id long, batch_id long, attempt string")
        commit.write.mode("append").parquet(self.log_path)

    def stored_fact(self) -> DataFrame:
        df = self.spark.read.parquet(self.fact_path)
        committed = (self.spark.read.parquet(self.log_path)
                     .select("batch_id", "attempt").distinct())
        df = df.join(committed, ["batch_id", "attempt"], "left_semi")
        return df.select(*[F.col(f.name).cast(f.dataType) for f in ANNUAL_FACT.fields])

    def run(self, arrivals: DataFrame) -> None:
        run_to_end(arrivals.writeStream.foreachBatch(self.process), self.checkpoint)


def read_latest(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest published version of a table written per trigger."""
    df = spark.read.parquet(out_path)
    latest = df.select(F.max("version")).scalar()
    return df.where(F.col("version") == latest).drop("version")


def _publish_to(out_path: str):
    """Write each trigger's complete result to its own version folder, named
    by time, so that the latest counts after a retry or with a new checkpoint."""

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.parquet(f"{out_path}/version={time.time_ns()}")

    return publish


def run_category_totals(spark: SparkSession, fact_path: str, out_path: str,
                        checkpoint: str) -> None:
    """Running value per month, direction and category over the stored fact.

    A stateful streaming aggregation over the fact's appended files; each
    trigger rewrites the totals table from the complete result.
    """
    facts = spark.readStream.schema(MONTHLY_FACT).parquet(fact_path)
    totals = facts.groupBy("date", "direction", "category").agg(
        F.sum("value_kusd").cast("decimal(38,6)").alias("value_kusd"))
    run_to_end(totals.writeStream.outputMode("complete").foreachBatch(_publish_to(out_path)),
         checkpoint)


def run_arrivals_by_day(spark: SparkSession, arrivals: DataFrame, out_path: str,
                        checkpoint: str) -> None:
    """Files and bytes per arrival day and source, as a stateful stream."""
    counts = arrivals.groupBy(*arrival_keys()).agg(*arrival_measures())
    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(_publish_to(out_path)),
         checkpoint)

