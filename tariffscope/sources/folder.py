"""Landing tables from a folder of raw landed files.

Monthly extracts (``*.csv``) are read with the ``text`` source, which splits
a large file over many tasks; annual workbooks (``*.xlsx``) with the
``binaryFile`` source, one workbook a task, since a workbook is a compressed
archive whose sheets hold a bounded number of rows.  The results have the
layout of the landed tables, so every job runs unchanged on a real landing
folder.

A file's id is a 64-bit hash of its path and modification time, so a
redelivery under the same path is a new file.  As everywhere in Spark, files
whose name starts with ``_`` or ``.`` are not data.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rawfiles import UNREADABLE, WORKBOOK_ROWS, workbook_batches
from ..session import settings, work_path
from .landing import Landing

# Spark's text source drops this mark from the start of a file.
UTF8_MARK = b"\xef\xbb\xbf"

# Opening a file counts as reading this many bytes when files are dealt to tasks.
# Extracts have a few kilobytes each, so Spark's 4 MB would give a task to every few files.
OPEN_COST = "256k"
LISTING_TASKS_PER_CORE = 8


def _file_id():
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file at any depth of ``folder``, as ``landing_files`` rows; contents are not read.

    Spark plans no task for a file without bytes, so those come from the
    listing, with a hash of their path as id and no time of arrival.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    filled = found.select(
        _file_id().alias("file_id"), "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.col("length").alias("n_bytes"))
    # The listing writes file:///folder where a file's own path has file:/folder.
    names = [(name.replace(":///", ":/", 1),) for name in found.inputFiles()]
    empty = spark.createDataFrame(names, "encoded string").join(
        found.select(F.col("_metadata.file_path").alias("encoded")), "encoded", "left_anti")
    # A plus sign is text in a path, unlike in the query part that url_decode is made for.
    path = F.url_decode(F.replace("encoded", F.lit("+"), F.lit("%2B")))
    return filled.unionByName(empty.select(
        F.xxhash64("encoded").alias("file_id"), path.alias("path"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"), F.lit(0).cast("long").alias("n_bytes")))


def _many_files(spark: SparkSession):
    """Settings under which a folder of very many small files is listed and read in few tasks."""
    tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return settings(spark, {"spark.sql.files.openCostInBytes": OPEN_COST,
                            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)})


def _stored_files(spark: SparkSession, folder: str) -> DataFrame:
    """``landed_files``, stored: every step of a build needs them, and each file would be opened for each."""
    path = work_path(spark, "raw_files", unique=True)
    with _many_files(spark):
        landed_files(spark, folder).hint("rebalance", "file_id").write.parquet(path)
    return spark.read.parquet(path)


def numbered_lines(split_lines: DataFrame) -> DataFrame:
    """``file_id, line_no, line`` of lines that were read split by split.

    ``split_lines`` holds per line its file's id and size, the byte at which
    its split starts (``split``) and a number that grows within the split
    (``at``).  One small row per split then tells how many lines come before
    it.  The text source drops a byte-order mark at a file's start; a file
    with more bytes than its lines and line breaks had one, and gets it back,
    because the mark decides how the file is decoded.
    """
    splits = split_lines.groupBy("file_id", "split").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("file_size").alias("file_size"))
    of_file = Window.partitionBy("file_id")
    earlier = of_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    places = splits.select(
        "file_id", "split", "first",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        (F.col("file_size") - F.sum("bytes").over(of_file) >= len(UTF8_MARK) - 1).alias("marked"))
    line_no = F.col("before") + F.col("at") - F.col("first")
    return split_lines.join(places, ["file_id", "split"]).select(
        "file_id", line_no.cast("int").alias("line_no"),
        F.when(F.col("marked") & (line_no == 0), F.concat(F.lit(UTF8_MARK), "line"))
        .otherwise(F.col("line")).alias("line"))


def extracts_from_folder(spark: SparkSession, folder: str, catalog: DataFrame) -> Landing:
    """The monthly extracts of a raw folder, as landed tables.

    The lines are stored below the session's checkpoint folder first: their
    numbers come from positions within one reading of the files, which a
    second reading with other splits would not repeat.
    """
    path = work_path(spark, "raw_lines", unique=True)
    with _many_files(spark):
        raw = (spark.read.format("text").option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.csv").option("lineSep", "\n").load(folder))
        raw.select(_file_id().alias("file_id"), F.col("_metadata.file_size").alias("file_size"),
                   F.col("_metadata.file_block_start").alias("split"),
                   F.monotonically_increasing_id().alias("at"),
                   F.col("value").cast("binary").alias("line")).write.parquet(path)
    stored = spark.read.parquet(path)
    return Landing(_stored_files(spark, folder), numbered_lines(stored), None, catalog, None, line_scan=stored)


def workbooks_from_folder(spark: SparkSession, folder: str, name_map: DataFrame) -> Landing:
    """The annual workbooks of a raw folder, as landed tables; their rows are stored, so each is read once."""
    path = work_path(spark, "raw_workbooks", unique=True)
    (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
     .option("pathGlobFilter", "*.xlsx").load(folder).select(_file_id().alias("file_id"), "content")
     .mapInPandas(workbook_batches, WORKBOOK_ROWS).write.parquet(path))
    return Landing(_stored_files(spark, folder), None, spark.read.schema(WORKBOOK_ROWS).parquet(path), None, name_map)


def landing_from_folder(spark: SparkSession, folder: str, catalog: DataFrame,
                        name_map: DataFrame) -> Landing:
    """All landing tables of a raw folder, with the given dimensions."""
    books = workbooks_from_folder(spark, folder, name_map)
    return replace(extracts_from_folder(spark, folder, catalog),
                   workbook_rows=books.workbook_rows, name_map=name_map)


def unreadable_workbooks(landing: Landing) -> DataFrame:
    """``file_id``, ``path`` and ``reason`` of the workbooks that can't be read."""
    return (landing.workbook_rows.where(F.col("sheet") == UNREADABLE)
            .select("file_id", F.element_at("cells", 1).alias("reason"))
            .join(landing.files, "file_id").select("file_id", "path", "reason"))
