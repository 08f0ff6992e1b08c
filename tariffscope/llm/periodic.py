"""Finding stretches of words that repeat with a period, and keeping one period of each.

A run is a stretch with smallest period p that is at least four periods and
``SHORTEST`` words long, and that no neighbouring word extends.  On the
diagonal of lag p, where each word is compared with the one p later, such a run
is a match of at least three periods.

Periods are searched in classes that double.  The shortest match of a class
bounds the length of its seeds: every run holds two occurrences of some gram of
that many words, one period apart, and as a gram is no shorter than the period,
nothing equal lies between them.  So next occurrences are the only pairs that
count, however often a gram occurs.  Each is extended along its diagonal, and a
table of the furthest word covered per lag skips seeds inside earlier matches.

A null text has no words.  Documents without an id are processed too, and rows
that repeat an id are independent.  Memory holds a few numbers per word of the
longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm import rolling

PERIODS, SHORTEST = 4, 6
#: Bytes of a long text whose words are split at once.
PIECE = 1 << 20

_SPACE = b" \t\n\r\x0b\x0c"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in parts that end at white space, or at its end."""
    begin = 0
    while begin < len(text):
        end = begin + PIECE
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        yield text[begin:end]
        begin = end


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and where each text's words begin and the last ones end."""
    if len(data) <= PIECE:
        return rolling.word_tokens(data, ends)
    parts = [np.frombuffer(p, np.uint8) for p in _pieces(data.tobytes())]  # a large chunk is a single text
    values = np.concatenate([rolling.word_tokens(p, np.array([0, len(p)]))[0] for p in parts])
    return values, np.array([0, len(values)])


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches have in common from their beginning on."""
    done, step = 0, 64
    while done < len(b):
        differ = np.flatnonzero(a[done:done + step][:len(b) - done] != b[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return len(b)


def _seeds(hasher: rolling.Hasher, text: np.ndarray, gram: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose gram occurs next ``low`` to ``high - 1`` words later in the same text, and that lag."""
    grams = hasher.grams(gram)
    order = np.argsort(grams, kind="stable")
    place, following = order[:-1], order[1:]
    lag = following - place
    hit = (lag >= low) & (lag < high)
    place, lag, following = place[hit], lag[hit], following[hit]
    hit = (grams[place] == grams[following]) & (text[place] == text[following + gram - 1])
    order = np.argsort(place[hit])
    return place[hit][order], lag[hit][order]


def find_runs(values: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int, int]]:
    """All runs of some texts as (text, start, length, period), ordered by these."""
    runs, low = [], 1
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    while len(values):
        long_enough = np.diff(ends) >= max(SHORTEST, PERIODS * low)
        if not long_enough.any():
            break
        if not long_enough.all():  # texts that are too short for this class take no part
            inside = np.repeat(long_enough, np.diff(ends))
            values, text = values[inside], text[inside]
            ends = np.concatenate([[0], np.cumsum(np.where(long_enough, np.diff(ends), 0))])
        gram = max(SHORTEST, PERIODS * low) - low
        furthest: dict[int, int] = {}
        for place, lag in zip(*(x.tolist() for x in _seeds(rolling.Hasher(values), text, gram, low, 2 * low))):
            if place < furthest.get(lag, 0):
                continue
            t = int(text[place])
            begin, end = int(ends[t]), int(ends[t + 1])
            ahead = _equal_words(values[place:end], values[place + lag:end])
            behind = _equal_words(values[begin:place][::-1], values[begin:place + lag][::-1][:place - begin])
            furthest[lag] = place + ahead
            length = behind + ahead + lag
            if length >= max(SHORTEST, PERIODS * lag):
                runs.append((t, place - behind - begin, length, lag))
        low *= 2
    return sorted(runs)


def _kept_text(text: bytes, n_words: int, runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs, and those of each run's first period, joined by spaces."""
    if not runs:
        return b" ".join(b" ".join(p.split()) for p in _pieces(text)).strip()
    edges = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept, parts, at = np.cumsum(edges)[:-1] == 0, [], 0
    for piece in _pieces(text):
        words = piece.split()
        parts += [b" ".join(compress(words, kept[at:at + len(words)]))]
        at += len(words)
    return b" ".join(filter(None, parts))


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, ends in rolling.text_chunks(batch.column("text")):
            values, at = word_hashes(data, ends)
            found: list[list] = [[] for _ in at[1:]]
            for text, *run in find_runs(values, at):
                found[text].append(tuple(run))
            raw = data.tobytes()
            kept = [_kept_text(raw[a:b], n, runs) for a, b, n, runs in zip(ends[:-1], ends[1:], np.diff(at), found)]
            listed = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, len(kept)), pa.array(listed, _RUNS),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` (start, length, period; in words, ordered), and its ``text`` without their repeats.

    The text has the words in order, joined by one space, less those that come
    after the first period of a run.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _collapsed, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the text left."""
    most = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    best = F.when(F.size("runs") > 0, most)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select("*", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
