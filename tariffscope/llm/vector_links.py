"""Near-duplicate embeddings by lattice hashing.

Equal vectors are merged first.  Each table projects the unit vectors twice
onto eight random directions and rounds both to the nearest point of the E8
lattice, the densest one in eight dimensions.  The cells shrink as vectors get
longer, because the projections do.  A vector lives in the cell of its two
points and also visits the neighbouring cells it lies closest to.  Vectors
that meet in a cell are compared by cosine in double precision, and pairs at
or above the threshold join their components.  Links never leave a component,
so they are then counted by comparing all members of each component, which
also finds pairs that met in no cell.

A vector that is null, empty or zero, or that has null or non-finite entries,
links with nothing.  Missing entries at the end of shorter vectors count as
zero.  Vectors without an id, and an empty table, have no links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.blocks import gathered, meeting, paired_blocks, smallest_linked, units, with_group_value
from tariffscope.llm.components import components
from tariffscope.llm.rolling import mixed
from tariffscope.llm.store import stored

#: Tables, neighbouring cells probed in each, and lattice points that make up a cell.
TABLES, PROBES, POINTS = 8, 4, 2
#: Spread of each projected coordinate of random vectors, in lattice units.  At a cosine of 0.95
#: about 1 pair in 2,000 then meets in no table, and unrelated vectors meet once in 1,000 pairs.
SPREAD = 0.5


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest integer point whose coordinates have an even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2 != 0)
    worst = np.abs(off[odd]).argmax(axis=1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_cell(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point: even integer points, or the same shifted by one half."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def neighbour_steps() -> np.ndarray:
    """The 240 shortest lattice vectors."""
    steps = [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            steps.append(tuple(a if k == i else b if k == j else 0 for k in range(8)))
    return np.array(steps, float)


def unit_vectors(column, dims: int) -> np.ndarray:
    """Rows of a list column as vectors of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths())
    x = np.zeros((len(lengths), dims))
    x[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        x /= np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class CellTables:
    """The cells of unit vectors in every table: where each lives, then those it visits."""

    def __init__(self, dims: int, seed: int):
        rng, width = np.random.default_rng(seed), 8 * POINTS
        self.steps = neighbour_steps()
        self.odd = rng.integers(1, 2**62, (POINTS, 8), np.uint64) * np.uint64(2) + np.uint64(1)
        scale = SPREAD * np.sqrt(max(dims, width))
        self.tables = [(np.linalg.qr(rng.normal(size=(max(dims, width), width)))[0][:dims] * scale,
                        rng.random(width)) for _ in range(TABLES)]

    def _hashed(self, points: np.ndarray, which) -> np.ndarray:
        return ((2 * points).astype(np.int64).view(np.uint64) * self.odd[which]).sum(axis=-1)

    def of(self, x: np.ndarray) -> Iterator[np.ndarray]:
        for t, (directions, shift) in enumerate(self.tables):
            y = (x @ directions + shift).reshape(-1, 8)
            home = nearest_cell(y)
            closer = ((y - home) @ self.steps.T).reshape(len(x), -1)
            near = np.argpartition(-closer, PROBES, axis=1)[:, :PROBES]
            lives = self._hashed(home.reshape(-1, POINTS, 8), slice(None)).sum(axis=1)[:, None]
            moved = self._hashed(self.steps[near % len(self.steps)], near // len(self.steps))
            yield mixed(np.concatenate([lives, lives + moved], axis=1) + np.uint64(t))


def _cells(dims: int, seed: int):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = CellTables(dims, seed)
        for batch in batches:
            ids, x = batch.column("vec_id").to_numpy(), unit_vectors(batch.column("embedding"), dims)
            for cell in tables.of(x):
                at_home = np.zeros(cell.shape, bool)
                at_home[:, 0] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.ravel().view(np.int64)), pa.array(np.repeat(ids, PROBES + 1)),
                     pa.array(at_home.ravel())], ["group", "vec_id", "home"])

    return cells


def _compare(threshold: float, dims: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links and smallest linked id of every member of every unit."""
        for unit in units(batches):
            ids, copies = unit.column("vec_id").to_numpy(), unit.column("copies").to_numpy()
            x = unit_vectors(unit.column("embedding"), dims)
            links = (x @ x.T >= threshold) & meeting(unit)
            linked = links.any(axis=1)
            if linked.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(smallest_linked(ids, links)[linked]),
                     pa.array((links @ copies)[linked].astype(np.int64))], ["a", "b", "links"])

    return compare


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, seed: int = 8) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``; ``component_id`` is the smallest id reachable over links.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    distinct = stored(rows.where(usable).groupBy("embedding")
                      .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    dims = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    compared, result = _compare(threshold, dims), "a long, b long, links long"

    cells = stored(distinct.select("vec_id", "embedding")
                   .mapInArrow(_cells(dims, seed), "group long, vec_id long, home boolean"), "cells")
    shared = (cells.groupBy("group").agg(F.count("*").alias("n"), F.max("home").alias("lived_in"))
              .where("n > 1 and lived_in").select("group", "n"))
    met = paired_blocks(cells.select("group", "vec_id").join(shared, "group"), "vec_id").join(distinct, "vec_id")
    found = components(gathered(met).mapInArrow(compared, result).select("a", "b"))

    members = (with_group_value(found, "component", "node", F.count("*"), F.sum("_value"), "n")
               .select(F.col("node").alias("vec_id"), F.col("component").alias("group"), "n"))
    counted = (gathered(paired_blocks(members, "vec_id").join(distinct, "vec_id"))
               .mapInArrow(compared, result).groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")))
    same = (distinct.join(found.join(counted, "node"), F.col("vec_id") == F.col("node"), "left")
            .select(F.col("embedding").alias("_same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                    .alias("links"), F.coalesce("component", "vec_id").alias("component")))
    return (rows.join(same, F.when(usable, F.col("embedding")) == F.col("_same"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
