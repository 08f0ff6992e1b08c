"""Packing tokenised documents into fixed-length training sequences.

A document becomes its token ids and an end id.  Documents longer than a
sequence are cut into full pieces, with the shorter piece first.  Only the
histogram of piece lengths matters for the packing, and it has at most one
entry per length.  A linear program over configurations (multisets of
lengths that fit a sequence) covers that histogram: multiplicative weights
price the lengths, and a knapsack dynamic program finds the configuration
worth most at those prices.  Its amounts are rounded down, the program is
solved again for what is left while that helps, and the last pieces are
placed best-fit.  Configurations are then handed out by rank: the k-th piece
of a length takes the k-th slot of that length.

A null text is empty and gives one piece with the end id alone.  Repeated
rows are packed each.  An empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.store import stored

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PIECES = "doc_id long, piece int, start long, length int, ids binary, shard int, nth long"


@lru_cache(maxsize=2)
def encoder(ranks_file: str):
    """Byte-level BPE from a file of base64 tokens and their ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _cut(ranks_file: str, capacity: int, end_id: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file).encode_ordinary
        shard, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*encode(text or ""), end_id], "<u4")
                    start, length = 0, len(ids) % capacity or capacity
                    for piece in range(-(-len(ids) // capacity)):
                        rows.append((doc_id, piece, start, length, ids[start:start + length].tobytes(),
                                     shard, seen[length]))
                        seen[length] += 1
                        start, length = start + length, capacity
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids", "shard", "nth"])

    return pieces


def cut_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048,
                  end_id: int = 0) -> DataFrame:
    """The pieces of all documents; ``ids`` holds little-endian unsigned 32-bit token ids.

    ``nth`` numbers the pieces of one length within a ``shard`` of the stored table.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(_cut(ranks, capacity, end_id), PIECES), "pieces")


def best_configuration(price: np.ndarray) -> tuple[float, Counter]:
    """The multiset of lengths worth most that fits len(price) - 1 tokens; price[0] is unused."""
    worth, last = np.zeros(len(price)), np.zeros(len(price), int)
    for room in range(1, len(price)):
        options = price[1:room + 1] + worth[room - 1::-1]
        last[room] = options.argmax() + 1
        worth[room] = options[last[room] - 1]
    lengths, room = Counter(), len(price) - 1
    while room > 0 and worth[room] > 0:
        if price[last[room]] > 0:
            lengths[int(last[room])] += 1
        room -= last[room]
    return float(worth[-1]), lengths


def fractional_cover(left: np.ndarray, rounds: int, rate: float = 0.5) -> list[tuple[Counter, float]]:
    """Configurations and amounts that use at most ``left`` pieces of each length.

    Each round takes the configuration worth most and lowers the price of the
    lengths it covers, relative to how many pieces they have.
    """
    size = np.arange(len(left))
    some = left > 0
    price, covered, found = np.where(some, size / (len(left) - 1), 0.0), np.zeros(len(left)), []
    for _ in range(rounds):
        _, lengths = best_configuration(price)
        if not lengths:
            break
        k, n = np.array(list(lengths)), np.array(list(lengths.values()))
        amount = float((left[k] / n).min())
        covered[k] += amount * n / left[k]
        price[k] *= np.exp(-rate * amount * n / left[k])
        found.append((lengths, amount))
    most = max(1.0, float(covered.max(initial=0)))
    return [(lengths, amount / most) for lengths, amount in found]


def plan_sequences(histogram: np.ndarray, rounds: int = 60, solves: int = 6) -> list[tuple[Counter, int]]:
    """Configurations and how many sequences follow each; together they hold every piece."""
    left, plan = histogram.astype(np.int64).copy(), []
    capacity = len(left) - 1

    def take(lengths: Counter, times: int) -> None:
        plan.append((lengths, times))
        for length, n in lengths.items():
            left[length] -= n * times

    if left[capacity]:
        take(Counter({capacity: 1}), int(left[capacity]))
    for _ in range(solves):
        before = left.sum()
        if before < 4 * capacity:
            break
        for lengths, amount in fractional_cover(left, rounds):
            times = min([int(amount + 1e-9), *(int(left[k] // n) for k, n in lengths.items())])
            if times > 0:
                take(lengths, times)
        if left.sum() > 0.9 * before:
            break
    while left.any():  # best fit, largest first
        lengths, room = Counter(), capacity
        while True:
            fits = np.flatnonzero(left[:room + 1])
            length = next((int(k) for k in fits[::-1] if left[k] > lengths[int(k)]), 0)
            if not length:
                break
            lengths[length] += 1
            room -= length
        take(lengths, min(int(left[k] // n) for k, n in lengths.items()))
    return plan


def _slots(plan: list[tuple[Counter, int]], capacity: int) -> dict[str, np.ndarray]:
    """Runs of slots by length: the first rank of each run, its first sequence and its offset."""
    runs, used, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length, n in sorted(lengths.items(), reverse=True):
            for _ in range(n):
                runs.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
        sequence += times
    runs.sort()
    return dict(zip(("length", "rank", "sequence", "offset"), np.array(runs or [(0,) * 4], np.int64).T))


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, of which it needs ``length``, ``shard`` and ``nth``."""
    counts = stored(pieces.groupBy("shard", "length").agg(F.count("*").alias("n")), "piece_counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        histogram[length] = n
    runs = _slots(plan_sequences(histogram), capacity)
    starts = {int(k): int(v) for k, v in zip(*np.unique(runs["length"], return_index=True))}
    ends = {k: v + int((runs["length"] == k).sum()) for k, v in starts.items()}

    @F.pandas_udf("sequence_id long, offset int")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        k, r = length.to_numpy(), rank.to_numpy()
        at = np.zeros(len(k), np.int64)
        for value in np.unique(k):
            rows, lo = k == value, starts[int(value)]
            at[rows] = lo + np.searchsorted(runs["rank"][lo:ends[int(value)]], r[rows], "right") - 1
        return pd.DataFrame({"sequence_id": runs["sequence"][at] + r - runs["rank"][at],
                             "offset": runs["offset"][at].astype("int32")})

    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return (pieces.join(before, ["shard", "length"])
            .withColumn("_slot", slot(F.col("length"), F.col("nth") + F.col("_before")))
            .select(*pieces.drop("shard", "nth").columns, "_slot.sequence_id", "_slot.offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """The pieces of all documents with their token ids and their places in sequences."""
    return place_pieces(cut_documents(docs, tokenizer_dir, capacity, end_id), capacity)
