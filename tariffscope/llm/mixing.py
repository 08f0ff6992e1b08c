"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a target in words.  All its documents start with the same
expected number of copies, target / size of the source.  The whole part is
taken as it is.  The fractions are rounded in pairs: words move from one
document of a pair to the other, in a random direction, until one of them is
taken or left.  The sum of words never changes, so a group of documents ends
with one fractional document at most.  Groups hold a bounded number of
documents, and their residuals meet in further rounds, like the inner nodes
of a tree, until one group per source is left.  There the last document is
rounded, and single documents are switched while that brings the source
closer to its target.

Documents without words are never taken.  A null text has no words, and a
null source is a source of its own, ordered last.  Repeated rows are separate
documents.  An empty table gives an empty mix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.store import n_words, stored

#: Documents of one group, and residuals that meet in one group of a later round.
GROUP, FAN_IN = 4096, 64


def source_targets(sizes: DataFrame, weights=(5, 2, 1), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` in words, per source.

    Sources take the weights in turn, ordered by code point with null last,
    and share ``total`` times all words.  A target stops at ``most`` times the
    size of its source; the excess is shared again by weight.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    table = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("weight", F.element_at(table, ((F.row_number().over(turn) - 1) % len(weights) + 1)
                                           .cast("int"))), "sources")
    share, full = 0.0, F.col("source_size") * most
    while True:
        over = F.col("weight") * share >= full
        words, held, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(over, full)), F.sum(F.when(~over, F.col("weight")))).first()
        if not words or not open_weight:
            break
        grown = (total * words - (held or 0.0)) / open_weight
        if grown <= share * (1 + 1e-12):
            break
        share = grown
    return sources.withColumn("target", F.least(F.col("weight") * share, full)).drop("weight")


def round_in_pairs(size: np.ndarray, part: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round fractions ``part`` to 0 or 1, keeping sum(size * part); one may stay fractional."""
    part = part.copy()
    held = -1
    for k in range(len(part)):
        if not 0 < part[k] < 1:
            continue
        if held < 0:
            held = k
            continue
        a, b = size[held], size[k]
        up = min((1 - part[held]) * a, part[k] * b)    # words that can move from k to held
        down = min(part[held] * a, (1 - part[k]) * b)  # words that can move from held to k
        moved = up if rng.random() * (up + down) < down else -down
        part[held] += moved / a
        part[k] -= moved / b
        for x in (held, k):
            if min(part[x], 1 - part[x]) < 1e-9:
                part[x] = round(part[x])
        held = held if 0 < part[held] < 1 else k if 0 < part[k] < 1 else -1
    return part


def settle(size: np.ndarray, part: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round every fraction, then switch documents while the sum of words comes closer to its start."""
    want = float((size * part).sum())
    part = round_in_pairs(size, part, rng)
    part = np.where((part > 0) & (part < 1), rng.random(len(part)) < part, part)
    short = want - float((size * part).sum())
    while len(size):
        after = np.abs(short - np.where(part > 0, -size, size))
        k = int(after.argmin())
        if after[k] >= abs(short):
            return part
        short -= -size[k] if part[k] > 0 else size[k]
        part[k] = 1 - part[k]
    return part


def _round_group(seed: int):
    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng([seed, int(rows["key"].iloc[0]) & (2**63 - 1)])
        way = settle if rows["n_groups"].iloc[0] == 1 else round_in_pairs
        return rows.assign(part=way(rows["size"].to_numpy(float), rows["part"].to_numpy(), rng))

    return rounded


def mix_sources(docs: DataFrame, weights=(5, 2, 1), total: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of every document."""
    sizes = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                               n_words(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, total, most), "targets")
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    t = targets.withColumnRenamed("source", "_source")
    rows = (sizes.join(t, sizes["source"].eqNullSafe(t["_source"])).drop("_source")
            .withColumn("whole", F.floor(expected).cast("int"))
            .withColumn("part", F.when(F.col("size") > 0, expected - F.col("whole")).otherwise(0.0))
            .withColumn("n_groups", F.ceil(F.col("n_docs") / GROUP).cast("long"))
            .withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), F.col("n_groups"))))
    done = []
    for _ in range(1 + max(0, math.ceil(math.log(max(1, largest / GROUP), FAN_IN)))):
        keyed = rows.withColumn("key", F.xxhash64("source", "group", "n_groups"))
        rows = stored(keyed.where("part > 0").groupBy("source", "group", "n_groups")
                      .applyInPandas(_round_group(seed), keyed.schema), "rounded")
        done += [keyed.where("part = 0"), rows.where("part = 0 or part = 1")] if not done else [
            rows.where("part = 0 or part = 1")]
        rows = (rows.where("part > 0 and part < 1").drop("key")
                .withColumn("group", F.floor(F.col("group") / FAN_IN))
                .withColumn("n_groups", F.ceil(F.col("n_groups") / FAN_IN).cast("long")))
    mixed = done[0]
    for more in done[1:]:
        mixed = mixed.unionByName(more)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("part").cast("int")).otherwise(0)
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each as often as it has copies, with its own columns.

    Rows that repeat a ``doc_id`` are all taken as often as the one with the most copies.
    """
    copies = (mix_sources(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").alias("_copies")))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    return (rows.join(copies, F.col("id").eqNullSafe(F.col("_id")))
            .select(F.inline(F.array_repeat("row", F.col("_copies")))))
