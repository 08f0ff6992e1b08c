"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Each tree gives every vector a hash string of 46 bits.  A bit tells on which
side of a random plane the vector lies, and near vectors tend to share long
prefixes.  A tree is the sorted array of its strings, cut into blocks of equal
size.  A query descends to the rows that share its whole string, then ascends
in all trees at once, bit by bit, until the rows that share the remaining
prefix are enough.  Those are scored in double precision.

How many are enough depends on the data: on clustered vectors a few rows do,
while in unstructured ones the neighbours share hardly more bits than others.
So a bounded sample of queries is first compared with every row, and the
ascent goes far enough to find the wanted share of their true neighbours.

For an inner product, longer vectors are nearer than their direction tells.
One more coordinate therefore lifts all rows to the length of the longest one,
and queries have 0 there; angles then order rows as inner products do.

Vectors that are null, empty or zero, or have null or non-finite entries, take
no part, nor do rows without an id.  Missing entries at the end of shorter
vectors count as zero.  Of rows with one id, the smallest vector counts.  Of
equal vectors no more than a result can name are indexed, and a query is run
once for all its copies, so large groups of copies cost nothing extra.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.rolling import mixed
from tariffscope.llm.store import stored

TREES, BITS = 4, 46
#: A key is a hash string followed by bits of the id, so that rows with equal strings can lie in several blocks.
ID_BITS = 16
#: Rows of a block, and the most blocks of a tree; a very large table has larger blocks.
BLOCK_ROWS, MOST_BLOCKS = 8192, 2000
#: Marks that a block has among its keys, to estimate how many rows lie in a part of it.
MARKS = 16
#: Rows that the planes are fitted to, and queries that are compared with every row.
FIT_ROWS, TRIAL_QUERIES = 10_000, 100
#: Pairs scored at once.
PAIRS = 1 << 22

Batches = Iterator[pa.RecordBatch]


@dataclass
class Forest:
    """Planes of all trees, and each tree's marks: keys with as many rows between any two that follow."""

    planes: np.ndarray
    middles: np.ndarray
    longest: float
    marks: list[np.ndarray]

    @property
    def blocks(self) -> list[np.ndarray]:
        """The largest key of each block of each tree, but of the last one."""
        return [np.unique(marks[MARKS - 1::MARKS]) for marks in self.marks]

    @property
    def dims(self) -> int:
        return len(self.planes) - 1

    def lifted(self, x: np.ndarray, query: bool) -> np.ndarray:
        length = np.linalg.norm(x, axis=1) / self.longest
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, 1 - length**2))
        scale = self.longest * (length if query else np.ones(len(x)))
        return np.column_stack([x / scale[:, None], rest])

    def strings(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """The hash strings of vectors, one column per tree, as numbers of BITS bits."""
        bits = self.lifted(x, query) @ self.planes > self.middles
        return bits.reshape(len(x), TREES, BITS) @ (1 << np.arange(BITS - 1, -1, -1))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A list column as rows of doubles, padded with zeros."""
    lengths = np.asarray(column.value_lengths())
    x = np.zeros((len(lengths), dims))
    x[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return x


def shared_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the prefix that hash strings have in common."""
    return BITS - np.frexp((a ^ b).astype(float))[1]


def fit_forest(rows: DataFrame, count: int, dims: int, longest: float, seed: int) -> Forest:
    """Random planes through the middle of a bounded sample of the rows."""
    part = max(1, count // FIT_ROWS)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(part)) == 0).limit(FIT_ROWS).toArrow()
    planes = np.random.default_rng(seed).normal(size=(dims + 1, TREES * BITS))
    forest = Forest(planes, np.zeros(TREES * BITS), longest, [])
    if sample.num_rows:
        x = forest.lifted(matrix(sample.column("embedding").combine_chunks(), dims), False)
        forest.middles = np.median(x @ planes, axis=0)
    return forest


def _indexed(forest: Forest):
    def index(batches: Batches) -> Batches:
        """Every row with its key in each tree."""
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            strings = forest.strings(matrix(batch.column("embedding"), forest.dims))
            tail = (mixed(ids.view(np.uint64)) >> np.uint64(64 - ID_BITS)).astype(np.int64)
            keys = (strings << ID_BITS) | tail[:, None]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(keys[:, t]) for t in range(TREES)]],
                [*batch.schema.names, *[f"key{t}" for t in range(TREES)]])

    return index


def _best(scores: np.ndarray, x: np.ndarray, ids: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, row and score of the k best rows of each query, ties to the smaller id.

    Matrix products round equal vectors differently, so all that may belong to
    the best are scored again one by one.
    """
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    slack = 1e-12 * np.abs(scores).max(axis=1, initial=0) + 1e-300
    query, row = np.nonzero(scores >= (least - slack)[:, None])
    exact = np.concatenate([(x[row[i:i + 65536]] * q[query[i:i + 65536]]).sum(axis=1)
                            for i in range(0, len(row), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], row[place < k], exact[place < k]


def _tried(forest: Forest, queries: np.ndarray, k: int):
    def trial(batches: Batches) -> Batches:
        """The task's nearest rows of each trial query, and how many rows share each length of prefix with it."""
        strings, counts = forest.strings(queries, query=True), np.zeros((len(queries), BITS + 1), np.int64)
        for batch in batches:
            step = max(1, PAIRS // (TREES * len(queries)))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                x, ids = matrix(part.column("embedding"), forest.dims), part.column("vec_id").to_numpy()
                keys = np.column_stack([part.column(f"key{t}").to_numpy() for t in range(TREES)]) >> ID_BITS
                shared = shared_bits(strings[:, None], keys[None])
                for i, row in enumerate(shared):
                    counts[i] += np.bincount(row.ravel(), minlength=BITS + 1)
                query, row, score = _best(queries @ x.T, x, ids, queries, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array(ids[row]), pa.array(score),
                     pa.array(shared.max(axis=2)[query, row].astype(np.int64)), pa.array(np.ones(len(query), np.int64))],
                    ["query", "vec_id", "score", "shared", "rows"])
        query, shared = np.nonzero(counts)
        none = pa.nulls(len(query))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), none.cast(pa.int64()), none.cast(pa.float64()), pa.array(shared), pa.array(counts[query, shared])],
            ["query", "vec_id", "score", "shared", "rows"])

    return trial


def rows_needed(indexed: DataFrame, queries: DataFrame, count: int, forest: Forest, k: int, recall: float) -> int:
    """How many rows an ascent must reach, over all trees, to find ``recall`` of the true neighbours.

    Measured on TRIAL_QUERIES queries at most.  A neighbour is found once the
    ascent reaches the longest prefix that it shares with the query in any tree,
    and the ascent stops at the first prefix that enough rows share.
    """
    part = max(1, count // TRIAL_QUERIES)
    chosen = queries.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(part)) == 0).limit(TRIAL_QUERIES).toArrow()
    if not chosen.num_rows:
        chosen = queries.limit(TRIAL_QUERIES).toArrow()
    x = matrix(chosen.column("embedding").combine_chunks(), forest.dims)
    seen = stored(indexed.mapInArrow(
        _tried(forest, x, k), "query long, vec_id long, score double, shared long, rows long"), "trial")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    nearest = (seen.where("vec_id is not null").withColumn("rank", F.row_number().over(best))
               .where(F.col("rank") <= k).select("query", "shared").toPandas())
    sharing = np.zeros((len(x), BITS + 2), np.int64)
    for r in seen.where("vec_id is null").groupBy("query", "shared").agg(F.sum("rows").alias("rows")).collect():
        sharing[r.query, r.shared] = r.rows
    reached = np.cumsum(sharing[:, ::-1], axis=1)[:, ::-1]  # rows that share so many bits or more
    prices = np.sort(reached[nearest["query"], nearest["shared"] + 1])
    return int(prices[min(len(prices) - 1, int(np.ceil(recall * len(prices))))]) + 1


def _row_entries(forest: Forest, with_vectors: bool):
    def entries(batches: Batches) -> Batches:
        """Each row in its block of every tree."""
        for batch in batches:
            for t, ends in enumerate(forest.blocks):
                key = batch.column(f"key{t}")
                block = np.searchsorted(ends, key.to_numpy()) * TREES + t
                vectors = batch.column("embedding") if with_vectors else pa.nulls(len(key), batch.column("embedding").type)
                yield _entries(block, 0, key, key, batch.column("vec_id"), vectors)

    return entries


def _entries(block, role, low, high, ids, vectors) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(block, pa.int64()), pa.array(np.full(len(block), role), pa.int32()), low, high, ids, vectors],
        ["block", "role", "low", "high", "vec_id", "embedding"])


def _query_entries(forest: Forest, ascend: bool):
    def entries(batches: Batches) -> Batches:
        """Each query in every tree: in the block of its string or, if it has ascended, in all that share its prefix."""
        for batch in batches:
            strings = forest.strings(matrix(batch.column("embedding"), forest.dims), query=True)
            free = BITS - batch.column("depth").to_numpy() if ascend else np.zeros(len(strings), np.int64)
            for t, ends in enumerate(forest.blocks):
                low = strings[:, t] >> free << free + ID_BITS
                high = low + (1 << free + ID_BITS) - 1
                first, last = np.searchsorted(ends, low), np.searchsorted(ends, high)
                if not ascend:
                    last = first
                which = np.repeat(np.arange(len(first)), last - first + 1)
                block = first[which] + np.arange(len(which)) - np.searchsorted(which, which)
                for i in range(0, len(which), 10_000):
                    at = which[i:i + 10_000]
                    yield _entries(block[i:i + 10_000] * TREES + t, 1, pa.array(low[at]), pa.array(high[at]),
                                   batch.column("vec_id").take(pa.array(at)), batch.column("embedding").take(pa.array(at)))

    return entries


def _by_block(use, names: list[str]):
    """Hold the rows of one block at a time, in order of their keys, and ``use`` them for its queries as they come."""
    def visit(batches: Batches) -> Batches:
        block, held, rows = None, [], None
        for batch in batches:
            at = np.column_stack([batch.column("block").to_numpy(), batch.column("role").to_numpy()])
            edges = np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1
            for begin, end in zip([0, *edges], [*edges, len(at)]):
                part = batch.slice(begin, end - begin)
                if at[begin, 0] != block:
                    block, held, rows = at[begin, 0], [], None
                if at[begin, 1] == 0:
                    held.append(part)
                elif held or rows:
                    rows = rows or pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    held = []
                    yield from (pa.RecordBatch.from_arrays(found, names) for found in use(block, rows, part))

    return visit


def _counted(forest: Forest, size: int):
    """How many rows share each length of prefix with a query, from none to the whole string.

    In the query's own block they are counted, outside it they are estimated from the marks.
    """
    blocks = forest.blocks

    def count(block, rows, queries):
        keys, string = rows.column("low").to_numpy(), queries.column("low").to_numpy() >> ID_BITS
        marks, ends, nth = forest.marks[block % TREES], blocks[block % TREES], block // TREES
        before = np.searchsorted(marks, ends[nth - 1], "right") if nth else 0
        after = np.searchsorted(marks, ends[nth], "right") if nth < len(ends) else len(marks)
        counts = []
        for free in range(BITS, -1, -1):
            low = string >> free << free + ID_BITS
            high = low + (1 << free + ID_BITS) - 1
            inside = np.searchsorted(keys, high, "right") - np.searchsorted(keys, low)
            outside = (np.maximum(0, before - np.searchsorted(marks, low))
                       + np.maximum(0, np.searchsorted(marks, high, "right") - after))
            counts.append(inside + outside * size // (len(marks) + 1))
        flat = np.column_stack(counts).ravel()
        lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BITS + 1, dtype=np.int32), pa.array(flat))
        yield [queries.column("vec_id"), lists]

    return _by_block(count, ["vec_id", "counts"])


def _scored(forest: Forest, k: int):
    def score(_, rows, queries):
        """The best rows of a block for its queries, those with the same prefix together."""
        keys, ids = rows.column("low").to_numpy(), rows.column("vec_id").to_numpy()
        asked, q = queries.column("vec_id").to_numpy(), matrix(queries.column("embedding"), forest.dims)
        spans = np.column_stack([np.searchsorted(keys, queries.column("low").to_numpy()),
                                 np.searchsorted(keys, queries.column("high").to_numpy(), "right")])
        spans, group = np.unique(spans, axis=0, return_inverse=True)
        for g, (begin, end) in enumerate(spans):
            if begin == end:
                continue
            x, members = matrix(rows.column("embedding").slice(begin, end - begin), forest.dims), np.flatnonzero(group == g)
            step = max(1, PAIRS // len(x))
            for some in (members[i:i + step] for i in range(0, len(members), step)):
                query, row, exact = _best(q[some] @ x.T, x, ids[begin:end], q[some], k)
                yield [pa.array(asked[some][query]), pa.array(ids[begin:end][row]), pa.array(exact)]

    return _by_block(score, ["query_id", "vec_id", "score"])


def _met(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Rows and queries of a block in one task, rows first and in order."""
    return rows.unionByName(queries).repartition("block").sortWithinPartitions("block", "role", "low")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, seed: int = 11) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, ties to the smaller id.  A row with the query's
    own id is no result.  About ``recall`` of the true neighbours are found.
    """
    def usable(table: DataFrame) -> DataFrame:
        number = "double" if table.schema["embedding"].dataType.simpleString() != "array<float>" else "float"
        x = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>"))
        finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return (x.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
                .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = stored(usable(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = stored(usable(queries), "asked")
    distinct = stored(asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "embedding"), "queries")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
    size, dims, longest = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max(length)).first()
    n_queries, query_dims = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not size or not n_queries:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    forest = fit_forest(rows, size, max(dims, query_dims), longest, seed)
    keys = [f"key{t}" for t in range(TREES)]
    schema = f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in keys)
    indexed = stored(rows.mapInArrow(_indexed(forest), schema), "forest")
    enough = rows_needed(indexed, distinct, n_queries, forest, k + 1, recall)

    blocks = min(MOST_BLOCKS, -(-size // BLOCK_ROWS))
    places = [i / (blocks * MARKS) for i in range(1, blocks * MARKS)]
    marks = indexed.agg(*[F.percentile_approx(c, places, 10 * len(places)) for c in keys]).first()
    forest.marks = [np.array(m, np.int64) for m in marks]

    entry = f"block long, role int, low long, high long, vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}"
    query_entry = entry.replace(rows.schema["embedding"].dataType.simpleString(), distinct.schema["embedding"].dataType.simpleString())
    small = indexed.mapInArrow(_row_entries(forest, False), entry)
    counts = (_met(small, distinct.mapInArrow(_query_entries(forest, False), query_entry))
              .mapInArrow(_counted(forest, size), "vec_id long, counts array<long>")
              .select("vec_id", F.posexplode("counts").alias("depth", "n"))
              .groupBy("vec_id", "depth").agg(F.sum("n").alias("n"))
              .groupBy("vec_id").agg(F.max(F.when(F.col("n") >= enough, F.col("depth"))).alias("depth")))
    ascended = distinct.join(counts, "vec_id", "left").select(
        "vec_id", "embedding", F.coalesce("depth", F.lit(0)).cast("long").alias("depth"))
    found = (_met(indexed.mapInArrow(_row_entries(forest, True), entry),
                  ascended.mapInArrow(_query_entries(forest, True), query_entry))
             .mapInArrow(_scored(forest, k + 1), "query_id long, vec_id long, score double"))

    def ranked(pairs: DataFrame, most: int) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)

    best = ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k + 1)
    of_copy = distinct.select(F.col("vec_id").alias("first"), F.col("embedding").alias("same"))
    copies = asked.join(of_copy, F.col("embedding") == F.col("same")).select(F.col("vec_id").alias("asked"), "first")
    own = best.join(copies, F.col("query_id") == F.col("first")).where("vec_id != asked")
    return ranked(own.select(F.col("asked").alias("query_id"), "vec_id", "score"), k).select(
        "query_id", "rank", "vec_id", "score")
