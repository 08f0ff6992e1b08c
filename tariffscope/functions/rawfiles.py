"""Executor-side reader of XLSX workbooks: their rows as landing rows.

Read with ``zipfile`` and ``xml.etree.ElementTree``.  Cell positions come
from the cell references, since empty cells and rows are omitted in the XML.
Rows are read and passed on piece by piece, so memory holds the compressed
file and its shared texts, not its sheets.

Pickled by value so executors need not have the package installed.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"([A-Z]+)([0-9]+)")

# What zipfile and ElementTree raise on damaged, encrypted or foreign files.
_UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, TypeError,
               AttributeError, EOFError, RuntimeError, NotImplementedError)

# Sheet number of the row that stands for a workbook that can't be read.
UNREADABLE = -1
WORKBOOK_ROWS = "file_id long, sheet int, row_no int, cells array<string>"
BATCH_ROWS = 5000


def _column(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    """The text of a string item: plain or in formatted runs, without reading aids."""
    parts = node.findall(f"{_MAIN}t") + node.findall(f"{_MAIN}r/{_MAIN}t")
    return "".join(t.text or "" for t in parts)


def _elements(file, tag: str):
    """The ``tag`` elements of an XML file one after the other, each dropped once it was used."""
    events = ET.iterparse(file, events=("start", "end"))
    _, root = next(events)
    parent = root
    for event, node in events:
        if event == "start" and node.tag == f"{_MAIN}sheetData":
            parent = node
        elif event == "end" and node.tag == _MAIN + tag:
            yield node
            parent.clear()


def _value(cell, shared: list[str]) -> str | None:
    """A cell's stored text; an empty text is a value, a cell without one is null."""
    kind = cell.get("t")
    if kind == "inlineStr":
        item = cell.find(f"{_MAIN}is")
        return None if item is None else _text(item)
    v = cell.find(f"{_MAIN}v")
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text if v.text is not None or kind != "str" else ""


def read_workbook(data: bytes):
    """Yield ``(sheet, row_no, cells)`` for every row element of every sheet.

    Rows and cells without a reference follow the one before them.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as f:
                shared = [_text(item) for item in _elements(f, "si")]
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for sheet, entry in enumerate(book.find(f"{_MAIN}sheets")):
            target = targets[entry.get(_REL)].lstrip("/")
            row_no = -1
            with z.open(target if target.startswith("xl/") else "xl/" + target) as f:
                for row in _elements(f, "row"):
                    row_no = int(row.get("r", row_no + 2)) - 1
                    cells: list[str | None] = []
                    for c in row.findall(f"{_MAIN}c"):
                        ref = _REF.match(c.get("r", ""))
                        at = _column(ref.group(1)) if ref else len(cells)
                        cells += [None] * (at + 1 - len(cells))
                        cells[at] = _value(c, shared)
                    while cells and cells[-1] is None:
                        cells.pop()
                    yield sheet, row_no, cells


def _problem(data: bytes) -> str | None:
    """Why a workbook can't be read to its end, or None."""
    try:
        for _ in read_workbook(data):
            pass
    except _UNREADABLE as error:
        return f"{type(error).__name__}: {error}"
    return None


def workbook_batches(batches):
    """``mapInPandas`` body: workbook files to workbook rows.

    A file that can't be read to its end gives no rows but one of sheet -1
    with the reason.  To know that before its first row is passed on, each
    workbook is read twice.
    """
    names = ["file_id", "sheet", "row_no", "cells"]
    for pdf in batches:
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            problem = _problem(content)
            if problem:
                yield pd.DataFrame([(fid, UNREADABLE, 0, [problem])], columns=names)
                continue
            rows = read_workbook(content)
            while part := list(islice(rows, BATCH_ROWS)):
                yield pd.DataFrame([(fid, *r) for r in part], columns=names)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
