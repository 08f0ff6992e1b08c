"""Exact deduplication that treats very frequent texts apart from the rest.

Texts are equal when they are identical after lower-casing A to Z, so a text
is represented by the SHA-256 digest of its lower-cased UTF-8 bytes.  A
shuffle by digest would send every copy of a very common text to one task.
Misra-Gries summaries, one per task, find the digests that may be that
common; their exact group sizes are then counted with map-side partial sums,
and the few winners are broadcast, so their copies are resolved where they
are read.  All other digests hold a bounded share of the rows and are
shuffled normally.

Of equal texts the row with the largest ``doc_id`` stays.  A null text counts
as empty.  A null ``doc_id`` loses to any other.  Rows that repeat a
``doc_id`` with an equal text share its fate.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.store import stored

#: Counters of one Misra-Gries summary; also the most digests that are ever broadcast.
COUNTERS = 1000


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        digests = [hashlib.sha256((t or b"").lower()).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of each row."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _digests, "doc_id long, digest binary")


def _reduce(counts: Counter, counters: int) -> Counter:
    """Shrink a summary to ``counters`` entries by subtracting the next largest count from all."""
    if len(counts) <= counters:
        return counts
    cut = counts.most_common(counters + 1)[-1][1]
    return Counter({k: n - cut for k, n in counts.items() if n > cut})


def _summaries(counters: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column("digest").to_pylist())
            counts = _reduce(counts, counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
            ["digest", "seen"])

    return summarise


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Exact ``keep_id`` and ``group_size`` of the most frequent digests.

    A summary undercounts a digest by at most rows / (counters + 1), and so do
    the added summaries.  Digests whose added count exceeds that are fewer
    than ``counters`` + 1, and every digest held by twice that many rows is
    among them.
    """
    least = digests.count() / (counters + 1)
    candidates = (digests.select("digest").mapInArrow(_summaries(counters), "digest binary, seen long")
                  .groupBy("digest").agg(F.sum("seen").alias("seen"))
                  .where(F.col("seen") > F.lit(least)).select("digest"))
    return (digests.join(F.broadcast(candidates), "digest")
            .groupBy("digest")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1"))


def copy_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``."""
    digests = stored(text_digests(docs), "digests")
    winners = stored(frequent_digests(digests, counters), "frequent_digests")
    frequent = digests.join(F.broadcast(winners), "digest")
    same_text = Window.partitionBy("digest")
    others = (digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
              .withColumn("keep_id", F.max("doc_id").over(same_text))
              .withColumn("group_size", F.count("*").over(same_text)))
    return frequent.unionByName(others).select(
        "doc_id", "digest", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The documents that stay, with their own columns; one ``doc_id`` goes if no row of it is kept."""
    dropped = (copy_groups(docs, counters).groupBy("doc_id").agg(F.max("kept").alias("kept"))
               .where(~F.col("kept")))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]), "left_anti")
