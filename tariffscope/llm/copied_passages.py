"""Removing passages of words that an earlier document already has.

Documents are cut into blocks at positions that their content chooses, and
equal blocks are found by their hashes: a block that a smaller document also
holds is copied as a whole.  A copied passage may begin or end inside a block,
so blocks that the corpus has in several versions are checked word by word:
each string of ``window`` words that starts there is looked up on its own.

A word is removed when some string of ``window`` words that covers it also
starts in a document with a smaller ``doc_id``.  Words are taken as they are.
A null text has no words.  Documents shorter than ``window`` words, and those
without an id, stay whole.  Rows that repeat a ``doc_id`` do not count as
earlier than each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm import rolling
from tariffscope.llm.store import stored

#: Consecutive words whose hash picks the start of a block.
SEED_WORDS = 8


def _boundary_strings(window: int):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids, ranges = batch.column("doc_id").to_numpy(), list(rolling.range_lists(batch))
            for row, data, ends in rolling.single_texts(batch.column("text")):
                values, _ = rolling.word_tokens(data, ends)
                first, last = ranges[row]
                starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
                starts = np.unique(starts[starts + window <= len(values)])
                one = rolling.Hasher(values).between(starts, starts + window)
                other = rolling.Hasher(rolling.mixed(values)).between(starts, starts + window)
                held.append([np.full(len(starts), ids[row]), starts, starts,
                             one.view(np.int64), other.view(np.int64)])
                n += len(starts)
            if n >= rolling.FLUSH:
                yield rolling.compared(*map(np.concatenate, zip(*held)), within=False)
                held, n = [], 0
        if held:
            yield rolling.compared(*map(np.concatenate, zip(*held)), within=False)

    return look_up


def copied_strings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Ranges of word positions, ``first`` to ``last``, at which copied strings start."""
    blocks = stored(rolling.repeated_runs(docs, rolling.word_tokens, window, SEED_WORDS, within=False),
                    "blocks")
    boundaries = (rolling.with_ranges(docs, blocks.where("not copied"), "inner")
                  .mapInArrow(_boundary_strings(window), rolling.RUNS))
    return (blocks.where("copied")
            .unionByName(rolling.decide(boundaries, within=False).where("copied")).drop("copied"))


def _without(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, rows = list(rolling.range_lists(batch)), []
            for row, data, ends in rolling.single_texts(batch.column("text")):
                begin, end, _ = rolling.word_spans(data, ends)
                gone = rolling.covered(*ranges[row], window, len(begin))
                text = data.tobytes()
                kept = b" ".join([text[a:b] for a, b in zip(begin[~gone].tolist(), end[~gone].tolist())])
                rows.append((kept, len(begin), int(gone.sum())))
            texts, words, removed = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    return cut


def drop_copied_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, the ``text`` of the words that stay, ``n_words`` and ``n_removed``."""
    return rolling.with_ranges(docs, copied_strings(docs, window), "left").mapInArrow(
        _without(window), "doc_id long, text string, n_words long, n_removed long")
