"""Round trips: landed tables written out as raw files and read back."""

import io
import os
import zipfile
from collections import Counter
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tariffscope.functions.rawfiles import UNREADABLE, read_workbook, workbook_batches
from tariffscope.plans.annual import AnnualBuild
from tariffscope.plans.monthly import MonthlyBuild
from tariffscope.session import settings
from tariffscope.sources.folder import extracts_from_folder, landing_from_folder
from tariffscope.sources.landing import Landing

from .conftest import tables


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _write_xlsx(path, rows):
    """A minimal workbook: inline strings, one sheet per sheet number."""
    sheets = sorted({s for s, _, _ in rows})
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   "<sheets>" + "".join(
                       f'<sheet name="S{s}" sheetId="{s + 1}" r:id="rId{s + 1}"/>' for s in sheets)
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{s + 1}" Target="worksheets/sheet{s + 1}.xml"/>'
                             for s in sheets) + "</Relationships>")
        for s in sheets:
            body = []
            for _, r, cells in sorted((x for x in rows if x[0] == s), key=lambda x: x[1]):
                cs = "".join(
                    f'<c r="{_col(i)}{r + 1}" t="inlineStr"><is><t xml:space="preserve">'
                    f"{escape(v)}</t></is></c>" for i, v in enumerate(cells) if v is not None)
                body.append(f'<row r="{r + 1}">{cs}</row>')
            z.writestr(f"xl/worksheets/sheet{s + 1}.xml",
                       '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       "<sheetData>" + "".join(body) + "</sheetData></worksheet>")


def _materialise(root, out):
    files = pq.read_table(f"{root}/landing_files.parquet").to_pylist()
    lines, books = {}, {}
    for r in pq.read_table(f"{root}/extract_lines.parquet").to_pylist():
        lines.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    for r in pq.read_table(f"{root}/workbook_rows.parquet").to_pylist():
        books.setdefault(r["file_id"], []).append((r["sheet"], r["row_no"], r["cells"]))
    seen = set()
    for f in files:
        if f["path"] in seen:
            continue
        seen.add(f["path"])
        target = os.path.join(out, f["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        if f["path"].endswith(".csv"):
            data = b"".join(b + b"\n" for _, b in sorted(lines.get(f["file_id"], [])))
            with open(target, "wb") as fh:
                fh.write(data)
        elif f["path"].endswith(".xlsx") and f["file_id"] in books:
            _write_xlsx(target, books[f["file_id"]])


def test_folder_round_trip(spark, tmp_path):
    root = tables("sf0.001")
    _materialise(root, str(tmp_path))
    given = Landing.read(spark, root)
    firsts = given.files.groupBy("path").agg({"file_id": "min"}).withColumnRenamed(
        "min(file_id)", "file_id")
    given = Landing(given.files.join(firsts.select("file_id"), "file_id", "left_semi"),
                    given.lines, given.workbook_rows, given.catalog, given.name_map)
    landed = landing_from_folder(spark, str(tmp_path), given.catalog, given.name_map)

    want = Counter(tuple(r) for r in MonthlyBuild(given).fact.collect())
    got = Counter(tuple(r) for r in MonthlyBuild(landed).fact.collect())
    assert got == want

    want = Counter(tuple(r) for r in AnnualBuild(given).fact.collect())
    got = Counter(tuple(r) for r in AnnualBuild(landed).fact.collect())
    assert got == want


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_files_are_read_by_several_tasks(spark, tmp_path, small_splits):
    # Made-up files: marks, returns, blank and long lines, undecodable bytes, and names that look encoded.
    contents = {
        "a b/%20c/進口+1%41.csv": b"\xef\xbb\xbfx\r\n\n" + b"".join(b"%d,\xa4\xa4\n" % i for i in range(3000)),
        "a b/x.csv": b"y" * 9000 + b"\n\xff\xfe\n\nlast",
        "x.csv": b"\xef\xbb\xbf1\n" + b"\xef\xbb\xbf2",
        "empty.csv": b"",
        "notes.txt": b"no extract",
    }
    for name, data in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    land = extracts_from_folder(spark, str(tmp_path), None)
    names = {r.file_id: r.path.split(f"{tmp_path}/")[1] for r in land.files.collect()}
    assert sorted(names.values()) == sorted(contents)
    got = {}
    for r in land.lines.collect():
        got.setdefault(names[r.file_id], {})[r.line_no] = bytes(r.line)
    want = {n: dict(enumerate(d.removesuffix(b"\n").split(b"\n"))) for n, d in contents.items() if n.endswith(".csv") and d}
    assert got == want
    assert land.line_scan.groupBy("file_id").agg({"split": "max"}).where("`max(split)` > 0").count() == 2


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"{i}.csv").write_bytes(b"a,b\n1,2")
    names = ["spark.sql.files.openCostInBytes", "spark.sql.sources.parallelPartitionDiscovery.parallelism"]
    before = [spark.conf.get(n) for n in names]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        land = extracts_from_folder(spark, str(tmp_path), None)
    assert len(land.line_scan.inputFiles()) < 20
    assert land.lines.count() == 80 and land.files.count() == 40
    assert not [f for f in land.files.inputFiles() if f.endswith(".csv")]
    assert [spark.conf.get(n) for n in names] == before


def test_workbooks_of_other_programs(spark):
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def book(sheet):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{office}"><sheets><sheet name="A" r:id="r1"/></sheets></workbook>')
            z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="/xl/worksheets/a.xml"/></Relationships>')
            z.writestr("xl/sharedStrings.xml", f"<sst {main}><si><t>one</t></si><si><r><t>t</t></r><r><t>wo</t></r><rPh><t>aid</t></rPh></si></sst>")
            z.writestr("xl/worksheets/a.xml", f"<worksheet {main}><sheetData>{sheet}</sheetData></worksheet>")
        return data.getvalue()

    rows = ('<row r="3"><c r="B3" t="s"><v>1</v></c><c r="C3" t="inlineStr"><is><t></t></is></c><c r="D3"/></row>'
            '<row><c t="s"><v>0</v></c><c><v>1.5</v></c></row>')
    assert list(read_workbook(book(rows))) == [(0, 2, [None, "two", ""]), (0, 3, ["one", "1.5"])]
    # The last row is damaged, so none counts.
    files = pd.DataFrame({"file_id": [1, 2], "content": [book(rows + '<row r="x"/>'), book(rows * 1)]})
    found = pd.concat(workbook_batches([files]))
    assert list(zip(found.file_id, found.sheet)) == [(1, UNREADABLE), (2, 0), (2, 0)]
