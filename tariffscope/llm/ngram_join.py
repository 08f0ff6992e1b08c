"""Near-duplicate texts: a similarity join on word n-grams by MinHash banding.

Each text becomes the set of its n-grams of words.  Texts with equal sets are
merged first.  A signature of minimum hashes is cut into bands; the number
of bands and of rows per band follow from the recall wanted at the threshold.
A shuffle by band hash brings together the texts that agree in a whole band.
One bit of each minimum hash then tells roughly how similar two such texts are,
so that texts which only share some boilerplate part again.  Texts connected by
the pairs left are candidates, and all candidates of a group are compared by
the Jaccard similarity of their full n-gram sets.

A text of fewer words than ``n`` has one n-gram of all its words.  A text
without words, a null text and a document without an id are similar to
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm import rolling
from tariffscope.llm.blocks import gathered, meeting, paired_blocks, smallest_linked, units, with_group_value
from tariffscope.llm.components import components
from tariffscope.llm.store import stored

#: Minimum hashes of a signature at most.
HASHES = 256
#: Columns of n-grams multiplied at once when sets are compared.
WIDTH = 8192


def choose_bands(threshold: float, recall: float, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows with which pairs at the threshold meet often enough."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - threshold ** rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


def most_differing(threshold: float, hashes: int) -> int:
    """Bits in which the sketches of two sets at the threshold differ at most, but for 1 pair in 10,000 or so."""
    chance = (1 - threshold) / 2
    return int(np.ceil(hashes * chance + 4 * np.sqrt(hashes * chance * (1 - chance))))


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, data, ends in rolling.text_chunks(column):
        values, at = rolling.word_tokens(data, ends)
        grams = rolling.Hasher(values)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            first = np.arange(a, max(b - n + 1, min(a + 1, b)))
            yield np.unique(grams.between(first, np.minimum(first + n, b)))


def _signatures(n: int, bands: int, rows: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(5)
        flip = rng.integers(0, 2**32, bands * rows, np.uint32)
        odd = rng.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        weights = rng.integers(0, 2**62, rows, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            sets, hashes = [], []
            for grams in ngram_sets(batch.column("text"), n):
                lowest = np.full(bands * rows, 2**32 - 1, np.uint32)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                for at in range(0, len(short), 1024):
                    np.minimum(lowest, ((short[at:at + 1024, None] ^ flip) * odd).min(axis=0), out=lowest)
                whole = rolling.Hasher(grams).between(np.zeros(1, int), np.array([len(grams)]))[0]
                sets.append(int((whole ^ rolling.mixed(np.bitwise_xor.reduce(grams, keepdims=True) + np.uint64(n))[0])
                                .view(np.int64)) if len(grams) else None)
                hashes.append(lowest)
            if hashes:
                table = np.array(hashes, np.uint64).reshape(len(hashes) * bands, rows)
                table = rolling.mixed(table)
                bits = np.zeros((len(hashes), HASHES), bool)
                bits[:, :bands * rows] = (table & np.uint64(1)).reshape(len(hashes), -1)
                keys = rolling.mixed((table * weights).sum(axis=1)
                                     + np.tile(np.arange(bands, dtype=np.uint64), len(hashes)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sets, pa.int64()), pa.ListArray.from_arrays(
                        np.arange(len(hashes) + 1, dtype=np.int32) * bands, pa.array(keys.view(np.int64))),
                     pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary())],
                    ["doc_id", "set", "bands", "sketch"])

    return signatures


def _alike(most: int):
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text of a band with the smallest id that it reaches over similar sketches."""
        for unit in units(batches):
            ids = unit.column("doc_id").to_numpy()
            sketch = np.frombuffer(b"".join(unit.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
            differing = sum(np.bitwise_count(part[:, None] ^ part[None, :]).astype(np.int16) for part in sketch.T)
            links = (differing <= most) & meeting(unit)
            linked = links.any(axis=1)
            if linked.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(smallest_linked(ids, links)[linked])], ["a", "b"])

    return alike


def _sets(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g.tobytes() for g in ngram_sets(batch.column("text"), n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("group"), batch.column("n"), batch.column("copies"),
                 pa.array(grams, pa.binary())], ["doc_id", "group", "n", "copies", "grams"])

    return sets


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each pair of sets shares."""
    n = len(sets)
    if n == 2:
        both = np.intersect1d(*sets, assume_unique=True).size
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], float)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    row, gram = row[shared[gram]], number[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), WIDTH):
        a, b = np.searchsorted(gram, [low, low + WIDTH])
        has = np.zeros((n, min(WIDTH, int(shared.sum()) - low)), np.float32)
        has[row[a:b], gram[a:b] - low] = 1
        common += has @ has.T
    return common.astype(float)


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            ids, copies = unit.column("doc_id").to_numpy(), unit.column("copies").to_numpy()
            sets = [np.frombuffer(g, np.uint64) for g in unit.column("grams").to_pylist()]
            size = np.array([len(s) for s in sets], float)
            common = common_grams(sets)
            links = (common / (size[:, None] + size - common) >= threshold) & meeting(unit)
            linked = links.any(axis=1)
            if linked.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(smallest_linked(ids, links)[linked]),
                     pa.array((links @ copies)[linked].astype(np.int64))], ["a", "b", "links"])

    return compare


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``kept`` of every document.

    ``n_links`` counts the other documents whose n-gram sets have a Jaccard
    similarity of at least ``threshold``.  Documents connected by links form a
    class, named after its smallest ``doc_id``, which is the one that stays.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bands, per_band = choose_bands(threshold, recall)
    signed = stored(rows.mapInArrow(_signatures(n, bands, per_band), "doc_id long, set long, bands array<long>, sketch binary"), "signatures")
    distinct = stored(signed.where("set is not null and doc_id is not null").groupBy("set")
                      .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                           F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")), "ngram_sets")
    banded = distinct.select("doc_id", F.explode("bands").alias("group"))
    shared = banded.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    met = (paired_blocks(banded.join(shared, "group"), "doc_id")
           .join(distinct.select("doc_id", "sketch"), "doc_id"))
    groups = components(gathered(met).mapInArrow(_alike(most_differing(threshold, bands * per_band)), "a long, b long"))
    sized = with_group_value(groups, "component", "node", F.count("*"), F.sum("_value"), "n")
    members = (sized.join(distinct, F.col("node") == F.col("doc_id"))
               .select(F.col("node").alias("_id"), F.col("component").alias("group"), "n", "copies"))
    compared = stored(gathered(paired_blocks(
        rows.join(members, F.col("doc_id") == F.col("_id")).drop("_id")
        .mapInArrow(_sets(n), "doc_id long, group long, n long, copies long, grams binary"), "doc_id"))
        .mapInArrow(_compare(threshold), "a long, b long, links long"), "links")
    linked = (compared.groupBy("a").agg(F.sum("links").alias("links"))
              .join(components(compared.select("a", "b")), F.col("a") == F.col("node")))
    same = (distinct.join(linked, F.col("doc_id") == F.col("a"), "left")
            .select(F.col("set").alias("_set"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                    F.coalesce("component", "doc_id").alias("component")))
    return (signed.join(same, F.when(F.col("doc_id").isNotNull(), F.col("set")) == F.col("_set"), "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of each class, with its own columns; rows without a ``doc_id`` stay."""
    dropped = (similar_documents(docs, **options).groupBy("doc_id").agg(F.max("kept").alias("kept"))
               .where("doc_id is not null and not kept"))
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
