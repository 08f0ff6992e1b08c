"""A plain-Python build of the monthly fact, written straight from the
rules, for checking the Spark build on small tables.

It decodes each file whole (lines joined by newlines), which the Spark
build never does, so agreement also checks the per-line decoding scheme.
"""

from __future__ import annotations

import csv
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

ENCODINGS = ["cp950", "big5hkscs", "utf-8-sig", "utf-8"]
KEYWORDS = ["貨品號列", "稅則號別", "進出口別", "年份", "年月"]
ALIASES = {
    "進出口別": "direction_raw", "日期": "date_raw", "年月": "ym", "年份": "year",
    "月份": "month", "貨品號列": "hs6", "稅則號別": "hs6", "商品代號": "hs6",
    "HS CODE": "hs6", "國家": "country", "國別": "country", "貿易夥伴": "country",
    "出口至": "country", "進口自": "country", "美元(千元)": "value_kusd",
    "進口值(千美元)": "value_kusd", "出口值(千美元)": "value_kusd",
    "美元（千元）": "value_kusd", "進口值（千美元）": "value_kusd",
    "出口值（千美元）": "value_kusd", "進出口值（千美元）": "value_kusd",
    "淨重": "net_weight_mt", "淨重(公噸)": "net_weight_mt", "淨重（公噸）": "net_weight_mt",
}
ROUTE = ["關別", "運輸方式"]
FOCUS = {"中國大陸", "中国大陆", "China", "CHN"}


def _read(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def decode(data: bytes):
    for enc in ENCODINGS:
        try:
            return enc, data.decode(enc)
        except UnicodeDecodeError:
            pass
    return "lossy", data.decode("cp950", errors="replace")


def scan(root):
    files = [f for f in _read(root, "landing_files") if f["path"].endswith(".csv")]
    lines: dict[int, list] = {}
    for r in _read(root, "extract_lines"):
        lines.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    out, layouts = [], {}
    for f in files:
        raw = b"\n".join(b for _, b in sorted(lines.get(f["file_id"], [])))
        enc, text = decode(raw)
        rows = text.split("\n")
        hdr = next((i for i, t in enumerate(rows)
                    if t.count(",") >= 3 and any(k in t for k in KEYWORDS)), 0)
        names = [c.strip() for c in next(csv.reader([rows[hdr]]), [])] if rows else []
        pos = {}
        for i, n in enumerate(names):
            c = ALIASES.get(n)
            if c and c not in pos:
                pos[c] = i
        present = sorted(pos)
        layouts[f["file_id"]] = (f["path"], enc, hdr, present)
        for no in range(hdr + 1, len(rows)):
            if not rows[no].strip():
                continue
            cells = next(csv.reader([rows[no]]), [])
            rec = {c: (cells[i] if i < len(cells) and cells[i] != "" else None)
                   for c, i in pos.items()}
            rec["route"] = tuple((cells[names.index(h)] or None) if h in names[:len(cells)] else None for h in ROUTE)
            out.append((f["file_id"], f["path"], no, rec, present))
    return out, layouts


def _int(s):
    try:
        return int(s.strip())
    except (ValueError, AttributeError):
        return None


def period(rec, present):
    if "date_raw" in present:
        d = rec.get("date_raw") or ""
        m = re.search(r"([0-9]+)年([0-9]+)月", d)
        if m:
            y, mo = int(m.group(1)), int(m.group(2))
            return (y + 1911 if y < 1000 else y), mo
        digits = re.sub(r"[^0-9]", "", d)
        if len(digits) >= 6:
            return int(digits[:4]), int(digits[4:6])
        return None, None
    if "ym" in present:
        ym = rec.get("ym") or ""
        y, mo = _int(ym[:4]), _int(ym[4:6])
        return (y, mo) if y is not None and mo is not None else (None, None)
    if "year" in present and "month" in present:
        return _int(rec.get("year")), _int(rec.get("month"))
    return None, None


def _dec(s):
    if s is None:
        return None
    try:
        v = Decimal(s.replace(",", "").strip())
    except InvalidOperation:
        return None
    if not v.is_finite():
        return None
    return v.quantize(Decimal("0.000001"))


def _direction(rec, present, path):
    if "direction_raw" in present:
        c = rec.get("direction_raw") or ""
        return "I" if "進口" in c else "E" if "出口" in c else "?"
    u = path.rsplit("/", 1)[-1].upper()
    if "_I_" in u or "IMPORT" in u or "進口" in u or u.startswith("I_"):
        return "I"
    if "_E_" in u or "EXPORT" in u or "出口" in u or u.startswith("E_"):
        return "E"
    return "?"


def candidates(root, route=False):
    cat = {c["hs6"]: c for c in _read(root, "hs_catalog")}
    recs, _ = scan(root)
    out = []
    for fid, path, no, rec, present in recs:
        if "hs6" not in present:
            continue
        y, mo = period(rec, present)
        if y is None or mo is None or not (1 <= mo <= 12) or not (1678 <= y <= 2261):
            continue
        code = re.sub(r"[.\-\s]", "", rec.get("hs6") or "")[:6]
        if code not in cat:
            continue
        c = cat[code]
        country = rec.get("country") if "country" in present else "Unknown"
        value = _dec(rec.get("value_kusd")) if "value_kusd" in present else None
        weight = None
        if "net_weight_mt" in present:
            weight = _dec(rec.get("net_weight_mt"))
            weight = weight if weight is not None else Decimal("0.000000")
        out.append((fid, (y, mo, _direction(rec, present, path), code, c["local_name"],
                          c["en_name"], c["category"], country, country in FOCUS,
                          value if value is not None else Decimal("0.000000"), weight)
                    + (rec["route"] if route else ())))
    return out


def fact(root):
    return {row for _, row in candidates(root)}


def _tracked(root):
    return {c["hs6"] for c in _read(root, "hs_catalog")}


def records_with_periods(root):
    """Scanned records with their parsed date (or None)."""
    recs, layouts = scan(root)
    out = []
    for fid, path, no, rec, present in recs:
        y, mo = period(rec, present)
        ok = y is not None and mo is not None and 1 <= mo <= 12 and 1678 <= y <= 2261
        out.append((fid, path, no, rec, present, (y, mo) if ok else None))
    return out, layouts


def _is_error(present):
    return "hs6" not in present or not (
        "date_raw" in present or "ym" in present or ("year" in present and "month" in present))


def ingest(root):
    recs, layouts = records_with_periods(root)
    kept = {}
    for fid, _ in candidates(root):
        kept[fid] = kept.get(fid, 0) + 1
    out = {}
    for fid, (path, enc, hdr, present) in layouts.items():
        mine = [r for r in recs if r[0] == fid]
        k = 0 if _is_error(present) else kept.get(fid, 0)
        status = ("error" if _is_error(present)
                  else "warning" if k == 0 or "value_kusd" not in present else "ok")
        out[fid] = (path, enc, hdr, len(mine), k, sum(1 for r in mine if r[5] is None), status)
    return out


def rejected(root):
    recs, layouts = records_with_periods(root)
    tracked = _tracked(root)
    out = {}
    for fid, path, no, rec, present, ym in recs:
        code = re.sub(r"[.\-\s]", "", rec.get("hs6") or "")[:6] if rec.get("hs6") else None
        if _is_error(present):
            reason = "file_error"
        elif ym is None:
            reason = "bad_period"
        elif code not in tracked:
            reason = "untracked_code"
        else:
            continue
        out[(fid, no)] = (path, reason, rec.get("hs6"), rec.get("country"))
    return out
