"""Rolling hashes that find strings of tokens occurring more than once.

Tokens are bytes or hashed words.  A string of ``window`` tokens is anchored
at its smallest gram (the hash of ``gram`` consecutive tokens, leftmost on
ties).  The choice depends on the string alone, so all its occurrences have
the same anchor.  Consecutive starts that share an anchor form a run, and runs
cut every document into phrases, much as rolling-hash triggers would, with
a length that is never more than ``window - gram + 1``.

Two equal strings lie in runs with the same anchor gram (``key``).  Two runs
with the same key that also equal each other over their whole extent
(``whole``) hold the same strings.  So only runs whose key occurs with
different extents need a closer look, and these lie at the ends of copied
passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States of a run: undecided, undecided on behalf of others, needs a closer look, copied.
OPEN, WITNESS, CHECK, COPY = range(4)
#: Bytes hashed at once, and runs compared within a task at once.
CHUNK, FLUSH = 1 << 17, 1 << 21
BASE = 0x9E3779B97F4A7C15 | 1
RUNS = "key long, whole long, doc_id long, first int, last int, state int"

_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """BASE ** k and its inverse, modulo 2 ** 64, for k below n at least."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, 2 * CHUNK)
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[k:k + 1] = [np.cumprod(factors)]
    return _POWERS


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


class Hasher:
    """Hashes of any range of a sequence of 64-bit values, from their weighted prefix sums."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self.sums[1:])

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[first]) * self.inverse[first])

    def grams(self, n: int) -> np.ndarray:
        """Hashes of all ranges of n values."""
        return mixed((self.sums[n:] - self.sums[:-n]) * self.inverse[:len(self.sums) - n])


def text_chunks(column: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a text column, some whole texts at a time.

    Yields the row of the first text, the bytes, and where each text begins
    and the last one ends.  A null text is empty.
    """
    texts = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, data[ends[row]:ends[end]], ends[row:end + 1] - ends[row]
        row = end


def single_texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Like ``text_chunks``, but exactly one text at a time, empty ones included."""
    for row, data, ends in text_chunks(column):
        for k, (begin, end) in enumerate(zip(ends[:-1], ends[1:])):
            yield row + k, data[begin:end], np.array([0, end - begin])


def byte_tokens(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One token per byte: its value, and where each text begins and the last one ends."""
    return _BYTE_VALUES[data], ends


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and where each text's words begin and the last ones end."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    inside = np.concatenate([[False], ~space, [False]])
    edge = inside[1:] != inside[:-1]
    cut = ends[1:-1]
    joined = cut[inside[cut] & inside[cut + 1]]  # one text ends in a word, the next begins with one
    bounds = np.sort(np.concatenate([np.flatnonzero(edge), np.repeat(np.unique(joined), 2)]))
    first, end = bounds[::2], bounds[1::2]
    return first, end, np.searchsorted(first, ends, "left")


def word_tokens(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One token per word: its hash, and where each text's words begin and the last ones end."""
    first, end, at = word_spans(data, ends)
    return Hasher(_BYTE_VALUES[data]).between(first, end), at


def _sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    span = 1
    while 2 * span <= n:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (n - span)], x[n - span:]) if n > span else x


def find_runs(values: np.ndarray, ends: np.ndarray, window: int, gram: int) -> list[np.ndarray]:
    """Runs of string starts that share an anchor: text, first, last, key, whole."""
    if len(values) < window:
        return [np.zeros(0, np.int64)] * 5
    hasher = Hasher(values)
    grams = hasher.grams(gram)
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_min(order, window - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    whole_string = text[:len(anchor)] == text[window - 1:]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole_string[:-1]]) & whole_string
    first = np.flatnonzero(new)
    ended = np.concatenate([(anchor[1:] != anchor[:-1]) | ~whole_string[1:], [True]]) & whole_string
    last = np.flatnonzero(ended)
    at = anchor[first]
    whole = hasher.between(first, last + window) ^ mixed((at - first).astype(np.uint64))
    row = text[first]
    return [row, first - ends[row], last - ends[row], grams[at].view(np.int64), whole.view(np.int64)]


def compared(doc: np.ndarray, first: np.ndarray, last: np.ndarray, key: np.ndarray, whole: np.ndarray,
              within: bool) -> pa.RecordBatch:
    """Decide what the runs of one task show about each other.

    Of each key at most one row per extent stays undecided, so a passage that
    fills a third of a table still sends few rows to any one task.
    """
    order = np.lexsort((first, doc, whole, key))
    doc, first, last, key, whole = (x[order] for x in (doc, first, last, key, whole))
    n = len(key)
    new_key = np.concatenate([[True], key[1:] != key[:-1]])[:n]
    new_run = new_key | np.concatenate([[True], whole[1:] != whole[:-1]])[:n]
    head = np.maximum.accumulate(np.where(new_run, np.arange(n), 0))
    later = doc > doc[head]
    if within:
        later |= (doc == doc[head]) & (first > first[head])
    group = np.cumsum(new_key) - 1
    varied = (np.bincount(group, new_run) > 1)[group] if n else later
    state = np.where(later, COPY, np.where(varied, CHECK, OPEN))
    witness = np.flatnonzero(new_key & varied)
    decided = state >= CHECK
    spread = np.where(decided, mixed(np.arange(n, dtype=np.uint64) ^ doc.astype(np.uint64)).view(np.int64), key)
    columns = [np.concatenate([x, x[witness]]) for x in (whole, doc, first, last)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([spread, key[witness]]), pa.int64()),
         *[pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
         pa.array(np.concatenate([state, np.full(len(witness), WITNESS)]), pa.int32())],
        ["key", "whole", "doc_id", "first", "last", "state"])


def _parser(tokens: Callable, window: int, gram: int, within: bool):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def flushed() -> Iterator[pa.RecordBatch]:
            if held:
                batch = compared(*[np.concatenate(x) for x in zip(*held)], within)
                for at in range(0, batch.num_rows, 1 << 17):
                    yield batch.slice(at, 1 << 17)
            held.clear()

        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, ends in text_chunks(batch.column("text")):
                text, *rest = find_runs(*tokens(data, ends), window, gram)
                held.append([ids[row + text], *rest])
                n += len(text)
            if n >= FLUSH:
                yield from flushed()
                n = 0
        yield from flushed()

    return parse


def repeated_runs(docs: DataFrame, tokens: Callable, window: int, gram: int, within: bool) -> DataFrame:
    """Runs of starts whose strings may also start earlier: ``doc_id``, ``first``, ``last``, ``copied``.

    Where ``copied``, every string of the run starts earlier too: in a smaller
    ``doc_id`` or, if ``within``, before it in the same document.  Of the other
    runs returned, some strings may.  Documents without an id are left out.
    """
    runs = (docs.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_parser(tokens, window, gram, within), RUNS))
    return decide(runs, within)


def decide(runs: DataFrame, within: bool) -> DataFrame:
    """Settle the undecided runs of all tasks against each other."""
    same_run, same_key = Window.partitionBy("key", "whole"), Window.partitionBy("key")
    place = F.struct("doc_id", "first") if within else F.col("doc_id")
    undecided = F.col("state") == OPEN
    return (runs.withColumn("later", place > F.min(place).over(same_run))
            .withColumn("varied", (F.min("whole").over(same_key) < F.max("whole").over(same_key))
                        | (F.max("state").over(same_key) == WITNESS))
            .withColumn("copied", (F.col("state") == COPY) | (undecided & F.col("later")))
            .where(F.col("copied") | (F.col("state") == CHECK) | (undecided & F.col("varied")))
            .select("doc_id", "first", "last", "copied"))


def covered(first: np.ndarray, last: np.ndarray, window: int, n: int) -> np.ndarray:
    """Which of n tokens lie in a string that starts in one of the inclusive ranges."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.minimum(first, n), 1)
    np.add.at(edges, np.minimum(last + window, n), -1)
    return np.cumsum(edges)[:n] > 0


def with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """``doc_id`` and ``text`` of documents, with the ``first`` and ``last`` starts of their ranges."""
    listed = (ranges.groupBy(F.col("doc_id").alias("_id"))
              .agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .join(listed, F.col("doc_id") == F.col("_id"), how).drop("_id"))


def range_lists(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``first`` and ``last`` of each row as arrays; empty where null."""
    none = np.zeros(0, np.int64)
    for first, last in zip(batch.column("first"), batch.column("last")):
        yield (none, none) if first.values is None else (
            first.values.to_numpy().astype(np.int64), last.values.to_numpy().astype(np.int64))
