"""Fill-down of a sparse column along an order, safe for skewed groups.

A workbook block names its partner on its first row only; every later row
of the block inherits it.  A plain window ``last(ignorenulls)`` partitioned
by file would put a whole file in one task, and one file may hold a large
share of all rows.  Here rows are cut into chunks of ``chunk_rows``
consecutive order values:

1. a window partitioned by (group, chunk) fills within each chunk;
2. one aggregate row per chunk records the chunk's last non-null value
   (aggregated over the non-null rows only; the chunk list itself is an
   integer hash aggregate), and a window over those chunk rows (one row per
   chunk, so tiny) carries the value into later chunks;
3. the carry is joined back by (group, chunk).

Each task therefore sees at most one chunk of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1 << 16


def fill_down(df: DataFrame, groups: list[str], order: str, value: str, out: str,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out``: ``value`` if not null, else the nearest non-null
    ``value`` earlier in ``order`` within the same ``groups``, else null."""
    d = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_rows)))
    within = (Window.partitionBy(*groups, "_chunk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.last(value, ignorenulls=True).over(within))

    chunks = d.groupBy(*groups, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    tails = (d.where(F.col(value).isNotNull()).groupBy(*groups, "_chunk")
             .agg(F.max_by(value, order).alias("_tail")))
    before = (Window.partitionBy(*groups).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = chunks.join(tails, [*groups, "_chunk"], "left").select(
        *groups, "_chunk", F.last("_tail", ignorenulls=True).over(before).alias("_carry"))

    return (d.join(carry, [*groups, "_chunk"], "left")
            .withColumn(out, F.coalesce("_local", "_carry"))
            .drop("_chunk", "_local", "_carry"))
