"""Comparing all members of a group with each other, in blocks of bounded size.

A large group is dealt into blocks, and every pair of blocks becomes a unit of
work of its own.  So no task holds more than two blocks at once, and each pair
of members meets in exactly one unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Members of one block.
BLOCK = 512
UNIT = ["group", "low", "high"]
#: Parts into which a group is dealt when its rows get a value of the whole group.
PARTS = 256


def with_group_value(rows: DataFrame, group: str, member: str, part: Column, whole: Column, name: str) -> DataFrame:
    """Add a value of each group, such as its size, to its rows as ``name``.

    ``part`` aggregates the rows of one part of a group, and ``whole`` the
    ``_value`` of all its parts.  Rows are shuffled by part, so no task gets
    all rows of a large group.
    """
    keys = [group, "_part"]
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(member), F.lit(PARTS)))
    values = (rows.groupBy(*keys).agg(part.alias("_value"))
              .select(*keys, whole.over(Window.partitionBy(group)).alias(name)))
    return rows.join(values, keys).drop("_part")


def paired_blocks(members: DataFrame, member: str, size: int = BLOCK) -> DataFrame:
    """Deal members out by ``group`` and pair of blocks, ``low`` and ``high``.

    ``members`` has ``group`` and ``n``, the size of its group.  ``side`` is 1
    for members of the higher of two different blocks.
    """
    blocks = F.ceil(F.col("n") / size).cast("int")
    return (members.withColumn("_own", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
            .withColumn("side", (F.col("_own") > F.col("low")).cast("int"))
            .drop("_own", "_other", "n"))


def gathered(members: DataFrame) -> DataFrame:
    """Bring the rows of each unit together, one unit after the other."""
    return members.repartition(*UNIT).sortWithinPartitions(*UNIT)


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each unit that has at least two, from gathered batches."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held else table
        keys = [table.column(c).to_numpy() for c in UNIT]
        cuts = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        bounds = [0, *cuts.tolist()]
        for a, b in zip(bounds, bounds[1:]):
            if b - a > 1:
                yield table.slice(a, b - a)
        held = table.slice(bounds[-1])
    if held and held.num_rows > 1:
        yield held


def meeting(unit: pa.Table) -> np.ndarray:
    """Which pairs of rows are this unit's to compare."""
    side = unit.column("side").to_numpy()
    if unit.column("low")[0].as_py() == unit.column("high")[0].as_py():
        return ~np.eye(len(side), dtype=bool)
    return side[:, None] != side[None, :]


def smallest_linked(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """For each row the smallest id that it reaches over links within the unit."""
    root, most = ids.copy(), np.iinfo(np.int64).max
    while True:
        low = np.minimum(root, np.where(links, root[None, :], most).min(axis=1, initial=most))
        if (low == root).all():
            return root
        root = low
