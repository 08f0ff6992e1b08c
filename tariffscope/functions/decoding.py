"""Byte decoding and CSV tokenising of landed extract lines.

Monthly extracts arrive as cp950 (Big5 with Microsoft extensions), as UTF-8
with a byte-order mark, or as plain UTF-8.  The encoding of a file is the
first of ``cp950, big5hkscs, utf-8-sig, utf-8`` that decodes the whole file
strictly, else cp950 with replacement characters.  A newline byte is never
part of a multi-byte character in these encodings, so a file decodes
strictly exactly when each of its lines does: the choice is made per line
and combined per file with a bitwise AND, without gathering a file's lines.

The functions here run on executors over Arrow batches.  Neighbouring lines of
one file or encoding are decoded together, joined by newlines, which gives the
same text as decoding each.  The module is pickled by value so executors need
not have the package installed.
"""

from __future__ import annotations

import csv
import sys
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Candidate encodings in the order they are tried, then the lossy fallback.
ENCODINGS = ["cp950", "big5hkscs", "utf-8-sig", "utf-8"]
LOSSY = "lossy"

# Header keywords: a header line has at least 3 commas and one of these.
HEADER_KEYWORDS = ["貨品號列", "稅則號別", "進出口別", "年份", "年月"]

# Bits of the strict-decode mask: cp950, big5hkscs, utf-8 (utf-8-sig decodes
# exactly what utf-8 decodes).
_STRICT = [("cp950", 1), ("big5hkscs", 2), ("utf-8", 4)]
# Bits of the header-candidate mask: one per way a file can be decoded.
_HEADER_BITS = {"cp950": 1, "big5hkscs": 2, "utf-8-sig": 4, "utf-8": 4, LOSSY: 8}

# Each header keyword's bytes in each candidate encoding.
_KEYWORD_BYTES = sorted({k.encode(name) for k in HEADER_KEYWORDS for name, _ in _STRICT})

# Traits of a file's lines: the encodings that decode a group of them strictly,
# or a line that can be the header, with the decodings under which it is one.
TRAITS_TYPE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("strict_mask", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.BinaryType()),
    T.StructField("header_mask", T.IntegerType()),
])


# Stands for a carriage return while a line is split; no decoded text holds it.
_RETURN = "\udc0d"


def _is_header(text: str) -> bool:
    return text.count(",") >= 3 and any(k in text for k in HEADER_KEYWORDS)


def _strict_mask(raw: bytes) -> int:
    mask = 0
    for name, bit in _STRICT:
        try:
            raw.decode(name)
        except UnicodeDecodeError:
            continue
        mask |= bit
    return mask


def _header_mask(raw: bytes) -> int:
    """Under which decodings a line is a header candidate."""
    mask = _HEADER_BITS[LOSSY] if _is_header(raw.decode("cp950", errors="replace")) else 0
    for name, _ in _STRICT:
        try:
            text = raw.decode(name)
        except UnicodeDecodeError:
            continue
        if _is_header(text):
            mask |= _HEADER_BITS[name]
    return mask


def _values(column: pa.Array) -> list:
    """A column as a list; by way of numpy, far faster than one value at a time."""
    if column.null_count and pa.types.is_integer(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def file_traits(batches):
    """``TRAITS_TYPE`` rows of batches with ``file_id, line_no, line``.

    Per file and batch, one row tells which encodings decode all its lines
    strictly.  Line 0 and each header candidate follow as rows of their own; a
    decoded keyword comes from its exact bytes, so only lines with those are tried.
    """
    for batch in batches:
        numbered = sorted(zip(*(_values(batch.column(c)) for c in ("file_id", "line_no", "line"))),
                          key=itemgetter(0))
        found = []
        for file_id, group in groupby(numbered, key=itemgetter(0)):
            group = list(group)
            joined = b"\n".join([raw for _, _, raw in group if raw is not None])
            found.append((file_id, _strict_mask(joined), None, None, None))
            tried = {i for i, (_, no, _) in enumerate(group) if no == 0}
            for keyword in _KEYWORD_BYTES:
                if keyword in joined:
                    tried.update([i for i, (_, _, raw) in enumerate(group) if raw is not None and keyword in raw])
            for i in sorted(tried):
                _, no, raw = group[i]
                header = _header_mask(raw) if raw is not None else 0
                if header or no == 0:
                    found.append((file_id, None, no, raw, header))
        columns = list(zip(*found)) or [()] * len(TRAITS_TYPE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32()))],
            names=TRAITS_TYPE.names)


def decode_line(raw: bytes | None, encoding: str, first: bool) -> str | None:
    """Decode one line as its file's encoding; ``first`` marks line 0."""
    if raw is None:
        return None
    if encoding == LOSSY:
        return raw.decode("cp950", errors="replace")
    if encoding == "utf-8-sig" and not first:
        return raw.decode("utf-8", errors="replace")
    return raw.decode(encoding, errors="replace")


def split_record(text: str | None) -> list | None:
    """One CSV record with double-quote quoting; empty cells become null.

    A blank line (white space only) gives null: it is not a record.  Cells
    have any length, and a carriage return is part of a cell's text, at the
    end of a line too.
    """
    if text is None or not text or text.isspace():
        return None
    if '"' not in text and "\n" not in text:
        return [c or None for c in text.split(",")]
    csv.field_size_limit(sys.maxsize)
    row = next(csv.reader([text.replace("\r", _RETURN)]), [])
    return [c.replace(_RETURN, "\r") if c != "" else None for c in row]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _decode_record(lines: pd.Series, encodings: pd.Series, line_nos: pd.Series) -> pd.Series:
    """Decode lines with their file's encoding and split them into cells."""
    return pd.Series([
        split_record(decode_line(raw, enc, no == 0))
        for raw, enc, no in zip(lines, encodings, line_nos)
    ])


def _decode_lines(lines: list, encoding: str) -> list:
    """What ``decode_line`` gives for each of some lines after a file's first."""
    if None not in lines:
        codec = {LOSSY: "cp950", "utf-8-sig": "utf-8"}.get(encoding, encoding)
        try:
            texts = b"\n".join(lines).decode(codec).split("\n")
        except UnicodeDecodeError:
            texts = []
        if len(texts) == len(lines):
            return texts
    return [decode_line(raw, encoding, False) for raw in lines]


def record_decoder(kept: list[str], n_cells: int):
    """A function over batches of lines after the header, for ``mapInArrow``.

    A batch has the columns ``kept``, then ``line`` and ``form``, the encoding of
    its file and the position of each wanted cell (0: none), with a space between.
    One text column costs far less on the way here than one column per cell.
    The result has ``kept`` and the wanted cells of every line that is a record.
    """

    def decode(batches):
        for batch in batches:
            texts, positions, counts = [], [], []
            lines = zip(_values(batch.column("form")), _values(batch.column("line")))
            for form, run in groupby(lines, key=itemgetter(0)):
                encoding, *places = form.split(" ")
                decoded = _decode_lines([raw for _, raw in run], encoding)
                texts += decoded
                positions.append([int(p) for p in places])
                counts.append(len(decoded))
            records = pa.array([split_record(t) for t in texts], pa.list_(pa.string()))
            places = np.repeat(np.array(positions, "int64").reshape(-1, n_cells), counts, axis=0)
            if records.null_count:
                valid = records.is_valid()
                batch, records = batch.filter(valid), records.drop_null()
                places = places[valid.to_numpy(zero_copy_only=False)]
            lengths = records.value_lengths().to_numpy(zero_copy_only=False).astype("int64")
            starts = np.cumsum(lengths) - lengths
            values = records.flatten()
            cells = [values.take(pa.array(starts + p - 1, mask=(p == 0) | (p > lengths))) for p in places.T]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + cells, names=[*kept, *map(str, range(n_cells))])

    return decode


# Marked non-deterministic only so that the optimizer evaluates it once:
# a deterministic UDF may be copied into pushed-down filters and run twice.
decode_record = _decode_record.asNondeterministic()

cloudpickle.register_pickle_by_value(sys.modules[__name__])
