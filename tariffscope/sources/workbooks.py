"""Scan of landed annual workbooks.

A workbook's first sheet holds four title and header rows, then one block
per partner: the partner's name sits in cell 0 of the block's first row
only.  Cells 3, 4, 5 and 7 are the goods code, description, import value
(thousand USD) and import net weight (tonnes).  The year and the months
covered come from the file name, e.g. ``03 month_2026_country_goods_1.xlsx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.fill import fill_down
from .landing import file_name

HEADER_ROWS = 4
# Cell positions in a data row: partner, code, description, value, weight.
COUNTRY_CELL, CODE_CELL, DESCRIPTION_CELL, VALUE_CELL, WEIGHT_CELL = 0, 3, 4, 5, 7

_YEAR = r"([0-9]{4})"
_PERIOD = r"^(?i)([0-9]+)\s*month"


def file_periods(files: DataFrame) -> DataFrame:
    """Year, months covered and period label of each landed workbook.

    Workbooks whose name holds no run of four digits are skipped.  Without a
    leading ``<N> month`` the file covers 12 months, labelled ``?``.
    """
    name = file_name("path")
    wb = files.where(F.col("path").endswith(".xlsx") & name.rlike(_YEAR))
    has_period = name.rlike(_PERIOD)
    return wb.select(
        "file_id", "path",
        F.regexp_extract(name, _YEAR, 1).cast("int").alias("year"),
        F.when(has_period, F.regexp_extract(name, _PERIOD, 1).try_cast("int"))
        .otherwise(F.lit(12)).alias("months"),
        F.when(has_period, F.regexp_extract(name, r"^(?i)([0-9]+\s*month)", 1))
        .otherwise(F.lit("?")).alias("label"),
    )


def grid_scan(workbook_rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Data rows of every dated workbook, with the partner carried down.

    The partner is filled down before any other filter, within the file,
    and keeps its spaces.
    """
    rows = (workbook_rows
            .where((F.col("sheet") == 0) & (F.col("row_no") >= HEADER_ROWS))
            .join(periods.select("file_id"), "file_id", "left_semi"))
    def cell(i):
        return F.try_element_at("cells", F.lit(i + 1))

    grid = rows.select(
        "file_id", F.col("row_no").cast("int").alias("row_no"),
        cell(COUNTRY_CELL).alias("cell0"),
        cell(CODE_CELL).alias("code"),
        cell(DESCRIPTION_CELL).alias("description"),
        cell(VALUE_CELL).alias("value"),
        cell(WEIGHT_CELL).alias("weight"))
    filled = fill_down(grid, ["file_id"], "row_no", "cell0", "country_cell")
    return filled.select("file_id", "row_no", "country_cell", "code", "description",
                         "value", "weight")
