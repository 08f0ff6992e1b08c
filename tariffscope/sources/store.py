"""Stored facts and report files.

* ``write_fact``: the fact as Parquet partitioned by year (partition pruning
  for period queries), plus an optional sorted CSV copy.

Writers never replace existing data: a target that exists is an error, so
callers write each run to a new folder.
* ``load_fact``: the stored fact with its fixed schema; ``load_fact_or_copy``
  reads the CSV copy where there is no stored fact.
* ``write_report_csv``: a report as UTF-8 CSV with a byte-order mark and a
  header, as report files are delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"


def fact_sort_order(cols=("date", "direction", "hs6", "country")):
    return [F.col(c).asc_nulls_last() for c in cols]


def write_fact(fact: DataFrame, path: str, csv_path: str | None = None,
               partition_by: str = "year") -> None:
    """Write the fact, partitioned by ``partition_by``.

    Rows are range-partitioned and sorted by date, direction, code and
    partner (nulls last): a year holding much of the data is spread over
    many tasks, and each task writes into few year folders.  The globally
    sorted CSV copy is made from the stored rows.
    """
    order = fact_sort_order()
    ordered = fact.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.write.partitionBy(partition_by).parquet(path)
    if csv_path:
        write_csv(load_fact(fact.sparkSession, path, fact.schema).orderBy(*order), csv_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever storage ``path`` names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def load_fact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the stored fact, which may have no rows yet, with its fixed schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def load_fact_or_copy(spark: SparkSession, path: str, csv_path: str, schema: T.StructType) -> DataFrame:
    """Read the stored fact or, where there is none, its CSV copy, value by value the same.

    Fails with ``FileNotFoundError`` where neither exists.
    """
    if path_exists(spark, path):
        return load_fact(spark, path, schema)
    if path_exists(spark, csv_path):
        return read_csv(spark, csv_path, schema)
    raise FileNotFoundError(f"There is neither a stored fact in {path} nor a CSV copy of it in {csv_path}.")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read what ``write_csv`` wrote; without a schema, all columns are text.

    A record may span lines, since texts hold line breaks.  Spark then reads
    each file in one task, so the number of files sets the parallelism, and
    ``write_csv`` writes one per task.  An empty cell is null, a quoted one an
    empty text.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", True).option("lineSep", "\n").option("nullValue", "\u0000")
              .option("encoding", "UTF-8"))
    return (reader.schema(schema) if schema else reader).csv(path)


def write_csv(df: DataFrame, path: str, bom: bool = False) -> None:
    """CSV with a header; with ``bom`` the first header name carries U+FEFF,
    so the first file starts with the byte-order mark."""
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (out.write.option("header", True).option("quote", '"')
     .option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_report_csv(df: DataFrame, path: str) -> None:
    """A report table as UTF-8 CSV with a byte-order mark and a header.

    Written in parallel parts (a sorted input keeps its order across the
    parts), so a growing table never funnels through one task; the first
    part starts with the byte-order mark.  Decimals are written in plain
    notation.
    """
    plain = df.select(*[
        F.col(f.name).cast("string").alias(f.name)
        if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields])
    write_csv(plain, path, bom=True)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a report CSV back as text columns; the mark is dropped from the
    first column's name."""
    df = read_csv(spark, path)
    first = df.columns[0]
    return df.withColumnRenamed(first, first.lstrip(BOM))
