"""Access to the landed tables.

A landing folder holds five Parquet tables:

* ``landing_files``  -- one row per arrived file (id, path, arrival time, size)
* ``extract_lines``  -- the raw bytes of each monthly CSV extract, line by line
* ``workbook_rows``  -- the cells of each annual workbook, row by row
* ``hs_catalog``     -- the tracked product catalogue
* ``name_map``       -- source-language names to English
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def file_name(path_col="path"):
    """The last path segment, as stored (never URL-decoded)."""
    return F.substring_index(F.col(path_col), "/", -1)


@dataclass
class Landing:
    """The landed tables of one folder, read lazily.

    ``line_scan`` is the stored table that ``lines`` derive from, where they
    are not that table themselves.
    """

    files: DataFrame
    lines: DataFrame
    workbook_rows: DataFrame
    catalog: DataFrame
    name_map: DataFrame
    line_scan: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Landing":
        return cls(
            files=read_table(spark, root, "landing_files"),
            lines=read_table(spark, root, "extract_lines"),
            workbook_rows=read_table(spark, root, "workbook_rows"),
            catalog=read_table(spark, root, "hs_catalog"),
            name_map=read_table(spark, root, "name_map"),
        )

    def arrived_by(self, as_of) -> "Landing":
        """The landing as it stood at ``as_of``: later files are left out."""
        files = self.files.where(F.col("arrived_at") <= F.lit(as_of).cast("timestamp_ntz"))
        return replace(self, files=files)

    def monthly_files(self) -> DataFrame:
        """Landed monthly extracts: paths ending in ``.csv``."""
        return self.files.where(F.col("path").endswith(".csv"))

    def workbook_files(self) -> DataFrame:
        """Landed workbooks: paths ending in ``.xlsx``."""
        return self.files.where(F.col("path").endswith(".xlsx"))
