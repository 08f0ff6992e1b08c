"""Removing byte strings that occur earlier in the corpus, by prefix-free parsing.

Rolling-hash triggers cut all texts into phrases, the same way wherever a
string occurs.  The parse is then deduplicated as a dictionary: of equal
phrases with equal continuations only the first occurrence counts, and every
string that starts in a later one is a repeat.  Most of a corpus is settled
by that.  What remains are phrases that the dictionary holds in several
versions, at the ends of repeated passages.  Their suffixes, each with its
continuation in the parse, are sorted together, equal ones in corpus order,
and a suffix that shares ``window`` bytes with its predecessor is a repeat.

Only equality over ``window`` bytes matters, so suffixes are sorted by trigger,
distance from the trigger and hash instead of byte by byte.  A trigger with
very many phrases, as at the ends of a passage that many texts share, is not
sorted in one place: its strings are spread over all tasks by their hashes.

A byte is removed when a string of ``window`` bytes that covers it also starts
earlier: in a smaller ``doc_id``, or before it in the same document.  Strings
may overlap but never cross documents.  A null text is empty.  Documents
shorter than ``window`` bytes, and those without an id, stay whole.  Rows that
repeat a ``doc_id`` do not count as earlier than each other at equal starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm import rolling
from tariffscope.llm.store import stored
from tariffscope.operators.joins import bounded_broadcast

#: Bytes whose hash is a trigger.
TRIGGER_BYTES = 32
#: Bytes of phrases whose suffixes are sorted at once.
SORTED = 1 << 25
#: Phrases of one trigger that are sorted in one place at most.
CROWD = 2048
PHRASES = "trigger long, doc_id long, first int, at int, phrase binary"


def _phrases(window: int):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The dictionary's open phrases with the bytes that follow them, by trigger."""
        for batch in batches:
            ids, ranges, rows = batch.column("doc_id").to_numpy(), list(rolling.range_lists(batch)), []
            for row, data, ends in rolling.single_texts(batch.column("text")):
                first, last = ranges[row]
                fits = last + window <= len(data)
                first, last = first[fits], last[fits]
                values, text = rolling._BYTE_VALUES[data], data.tobytes()
                low, high = int(first.min(initial=0)), int(last.max(initial=0)) + window
                grams = rolling.Hasher(values[low:high]).grams(TRIGGER_BYTES) if len(first) else None
                for a, b in zip(first.tolist(), last.tolist()):
                    # all strings from a to b hold the trigger, which lies between b and a + window
                    inside = grams[b - low:a - low + window - TRIGGER_BYTES + 1] >> np.uint64(32)
                    at = b + int(inside.argmin())
                    rows.append((int(grams[at - low].view(np.int64)), ids[row], a, at, text[a:b + window]))
            for at in range(0, len(rows), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows[at:at + (1 << 16)]), (
                        pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    ["trigger", "doc_id", "first", "at", "phrase"])

    return look_up


def _repeats(window: int):
    def repeats(phrases: list[pa.RecordBatch], seen: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
        """Starts whose string came before, and the strings of the last trigger."""
        rows = pa.Table.from_batches(phrases).combine_chunks()
        trigger, doc, first, at = (rows.column(c).to_numpy() for c in ("trigger", "doc_id", "first", "at"))
        place, hashes, start, where = [], [], [], 0
        column = rows.column("phrase").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        for row, data, ends in rolling.text_chunks(column):
            count = np.diff(ends) - window + 1
            phrase = np.repeat(np.arange(row, row + len(count)), count)
            offset = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
            begin = ends[:-1][phrase - row] + offset
            text = rolling.Hasher(rolling._BYTE_VALUES[data]).between(begin, begin + window)
            distance = (at[phrase] - first[phrase] - offset).astype(np.uint64)
            place.append(phrase)
            start.append(first[phrase] + offset)
            hashes.append(text ^ rolling.mixed(trigger[phrase].view(np.uint64) + distance))
        place, start, hashes = map(np.concatenate, (place, start, hashes))
        order = np.lexsort((start, doc[place], hashes))
        place, start, hashes = place[order], start[order], hashes[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        again = (doc[place] != doc[place[head]]) | (start != start[head]) | np.isin(hashes, seen)
        strings = np.unique(hashes[trigger[place] == trigger[-1]])
        ids, start = doc[place[again]], start[again]
        order = np.lexsort((start, ids))
        ids, start = ids[order], start[order]
        begins = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (start[1:] > start[:-1] + 1)])
                                [:len(ids)])
        ends = np.concatenate([begins[1:], [len(ids)]])[:len(begins)] - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[begins], pa.int64()), pa.array(start[begins], pa.int32()),
             pa.array(start[ends], pa.int32())], ["doc_id", "first", "last"]), strings

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Phrases come ordered by trigger and place; strings of a trigger that goes on are remembered."""
        held, size, seen, trigger = [], 0, np.zeros(0, np.uint64), None
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= SORTED:
                out, strings = repeats(held, seen)
                now = batch.column("trigger")[-1].as_py()
                seen = np.union1d(seen, strings) if now == trigger else strings
                held, size, trigger = [], 0, now
                yield out
        if held and sum(b.num_rows for b in held):
            yield repeats(held, seen)[0]

    return sort_suffixes


def _strings(window: int):
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every string of the phrases by its hash, repeats within the task settled."""
        held, n = [], 0
        for batch in batches:
            doc, first = batch.column("doc_id").to_numpy(), batch.column("first").to_numpy().astype(np.int64)
            for row, data, ends in rolling.text_chunks(batch.column("phrase")):
                count = np.diff(ends) - window + 1
                phrase = np.repeat(np.arange(len(count)), count)
                offset = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
                begin, start = ends[:-1][phrase] + offset, first[row + phrase] + offset
                values = rolling._BYTE_VALUES[data]
                one = rolling.Hasher(values).between(begin, begin + window)
                other = rolling.Hasher(rolling.mixed(values)).between(begin, begin + window)
                held.append([doc[row + phrase], start, start, one.view(np.int64), other.view(np.int64)])
                n += len(start)
                if n >= rolling.FLUSH:
                    yield rolling.compared(*map(np.concatenate, zip(*held)), within=True)
                    held, n = [], 0
        if held:
            yield rolling.compared(*map(np.concatenate, zip(*held)), within=True)

    return strings


def repeated_strings(docs: DataFrame, window: int = 100, crowd: int = CROWD) -> DataFrame:
    """Ranges of byte positions, ``first`` to ``last``, at which repeated strings start.

    Triggers with more than ``crowd`` open phrases are settled string by string.
    """
    parse = stored(rolling.repeated_runs(docs, rolling.byte_tokens, window, TRIGGER_BYTES, within=True),
                   "phrases")
    phrases = stored(rolling.with_ranges(docs, parse.where("not copied"), "inner")
                     .mapInArrow(_phrases(window), PHRASES), "open_phrases")
    crowded = bounded_broadcast(stored(
        phrases.groupBy("trigger").count().where(F.col("count") > crowd).select("trigger"), "crowded_triggers"))
    suffixes = (phrases.join(crowded, "trigger", "left_anti")
                .repartition("trigger").sortWithinPartitions("trigger", "doc_id", "first")
                .mapInArrow(_repeats(window), "doc_id long, first int, last int"))
    spread = rolling.decide(phrases.join(crowded, "trigger", "left_semi")
                            .mapInArrow(_strings(window), rolling.RUNS), within=True)
    return (parse.where("copied").unionByName(spread.where("copied")).drop("copied")
            .unionByName(suffixes))


def _without(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, rows = list(rolling.range_lists(batch)), []
            for row, data, _ in rolling.single_texts(batch.column("text")):
                gone = rolling.covered(*ranges[row], window, len(data))
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            columns = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 *[pa.array(x, t) for x, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def drop_repeated_bytes(docs: DataFrame, window: int = 100, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs)."""
    return rolling.with_ranges(docs, repeated_strings(docs, window, crowd), "left").mapInArrow(
        _without(window), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
