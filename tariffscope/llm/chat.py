"""Formatting conversations as training text, and reading them back.

A conversation is rendered by a compiled template, with its turns in order of
``turn`` (null first; equal turns by role and text).  Control strings inside
roles and texts are escaped, so the output can be read back exactly.  A null
role or text is empty, and rows without a ``conv_id`` form one conversation.
Conversations are streamed through the tasks, so a task holds one at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.templates import compile_template, unescape

TEMPLATE = (
    "{% for turn in turns %}<|turn|>{{ turn.role | escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|end|>{% endfor %}")

_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _render(template: str):
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write, done = compile_template(template), []
        turns = (row for batch in batches for row in batch.to_pylist())
        for conv_id, rows in groupby(turns, key=lambda row: row["conv_id"]):
            text, marks = write(turns=[{"role": r["role"] or "", "text": r["text"] or ""} for r in rows])
            done.append((conv_id, text, [{"start": a, "end": b} for a, b in marks]))
            if len(done) == 500:
                yield _conversations(done)
                done = []
        yield _conversations(done)

    return render


def _conversations(rows: list[tuple]) -> pa.RecordBatch:
    ids, texts, spans = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()),
                                       pa.array(spans, _SPANS)], ["conv_id", "text", "learned"])


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``text`` and ``learned``, the ranges of code points under the loss mask."""
    compile_template(template)
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.col("role").cast("string"), F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_render(template), "conv_id long, text string, learned array<struct<start:long,end:long>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a conversation in the standard template."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = read_turns(row["text"])
            learned = "".join(unescape(row["text"][s["start"]:s["end"]]) for s in row["learned"])
            rows.append((row["conv_id"], len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                         len(learned), sha(learned), len(row["text"])))
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((),) * 6, types)],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader gets back from the formatted conversations, as counts and digests."""
    return format_conversations(turns).mapInArrow(
        _read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")
