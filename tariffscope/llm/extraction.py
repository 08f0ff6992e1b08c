"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page is read as a tree of its block
elements, in which siblings of the same kind share one slot.  The most common
tree of a host is its reference, and simple tree matching aligns all other
trees of the host with it.  Slots that hold the same text on every page, under
several different articles, belong to the template; slots that vary hold
content or changing surroundings.  Menus, headers, footers, adverts, forms,
comments and the like are told by their elements and names.  Where a page has
an article element or a similar one, only that counts, and all of it, since
articles of a host may share headings or be copies.

Character references are decoded, white space inside a block becomes one
space, and blocks are joined by line breaks in page order.  A page that is
null, empty or without text has an empty text.  Pages without a usable
address are treated as one host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tariffscope.llm.store import stored

#: Different articles beside which a text must be the same before it counts as template.
SAME_ON = 5

#: Elements whose content is no text for readers.
_SILENT = "script|style|noscript|template|svg|iframe|object|textarea|select|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})(?=[\s/>])[^>]*(?:/>|>.*?(?:</\1\s*>|\Z))|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that stay inside a line of text.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
              "small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of the group begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_HOLDS = set("ul ol dl table section article main div body form aside nav header footer blockquote".split())

_MAIN = re.compile(r"^(?:article|main)\b(?!-)|[.](?:main|article|article-?body|entry-?content|post-?content|post-?body)(?=[.]|$)")
#: Elements and names of surroundings.
_ASIDE_TAG = re.compile(r"^(?:nav|footer|aside|form|button|menu|dialog|head)(?=[.]|$)")
_ASIDE_NAMES = (
    r"(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|menu|nav|navbar|navigation|breadcrumbs?|sidebar|aside"
    r"|footer|cookies?|consent|notice|alert|popup|modal|comments?|replies|reply|disqus|share|social|related|recommended"
    r"|newsletter|subscribe|signup|login|search|toolbar|widget|complementary|contentinfo)")
_ASIDE = re.compile(rf"[.](?:\w+-)*{_ASIDE_NAMES}(?:-\w+)*(?=[.]|$)")
#: On an article and what holds it, longer names such as has-sidebar or comments-open only describe the page.
_ASIDE_ITSELF = re.compile(
    rf"[.](?:div-)?{_ASIDE_NAMES}(?:-(?:area|bar|body|box|block|container|content|form|item|list|section|thread|wrapper))?(?=[.]|$)")
_HEADER = re.compile(r"^header(?=[.]|$)|[.](?:(?:site|page|top)-?header|header|masthead)(?=[.]|$)")


@lru_cache(maxsize=10_000)
def plain_names(names: str) -> list[str]:
    """Names of an element without digits, their parts joined by single hyphens."""
    plain = (re.sub(r"[^a-z-]", "", name.replace("_", "-")) for name in names.lower().split())
    return [name for name in (re.sub("-+", "-", name).strip("-") for name in plain) if name]


def read_page(source: str) -> tuple[str, list[tuple[int, str]]]:
    """The slots of a page, as lines of depth and kind, and its blocks of text with their slots."""
    kinds, depth, children = ["page"], [0], [{}]
    stack, blocks, text = [("", 0)], [], []

    def flush() -> None:
        if text:
            block = " ".join("".join(text).split())
            if block:
                blocks.append((stack[-1][1], block))
            text.clear()

    at = 0
    for found in _MARKUP.finditer(source):
        if found.start() > at:
            text.append(html.unescape(source[at:found.start()]))
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if found[2]:
            opened = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), None)
            if opened:
                del stack[opened:]
            continue
        if stack[-1][0] == "p":
            stack.pop()
        elif tag in _ENDS:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in _ENDS[tag]:
                    del stack[k:]
                    break
                if stack[k][0] in _HOLDS:
                    break
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[4])) if "=" in found[4] else ""
        kind = ".".join([tag, *plain_names(names)])
        above = stack[-1][1]
        slot = children[above].get(kind)
        if slot is None:
            slot = children[above][kind] = len(kinds)
            kinds.append(kind)
            depth.append(depth[above] + 1)
            children.append({})
        if tag not in _EMPTY:
            stack.append((tag, slot))
    if at < len(source):
        text.append(html.unescape(source[at:]))
    flush()
    order, pending = [], [0]
    while pending:
        slot = pending.pop()
        order.append(slot)
        pending.extend(reversed(children[slot].values()))
    place = {slot: k for k, slot in enumerate(order)}
    return "\n".join(f"{depth[s]} {kinds[s]}" for s in order), [(place[s], t) for s, t in blocks]


def _children(slots: str) -> tuple[list[str], list[dict[str, int]]]:
    """The kind of each slot and its children by kind, in order, from lines of depth and kind."""
    kinds, children, path = [], [], []
    for number, line in enumerate(slots.split("\n")):
        depth, kind = line.split(" ", 1)
        del path[int(depth):]
        if path:
            children[path[-1]][kind] = number
        path.append(number)
        kinds.append(kind)
        children.append({})
    return kinds, children


def heaviest_ascent(places: list[int], weights: list[int]) -> list[int]:
    """Indexes of the heaviest selection of ``places`` that ascends; all are different and below some bound."""
    best, before = [(0, -1)] * (max(places, default=0) + 2), []  # of each range of places: weight and last index
    for i, (place, weight) in enumerate(zip(places, weights)):
        found, at = (0, -1), place
        while at > 0:
            found, at = max(found, best[at]), at & (at - 1)
        before.append(found[1])
        at = place + 1
        while at < len(best):
            best[at], at = max(best[at], (found[0] + weight, i)), at + (at & -at)
    at, chosen = len(best) - 1, (0, -1)
    while at > 0:
        chosen, at = max(chosen, best[at]), at & (at - 1)
    i, path = chosen[1], []
    while i >= 0:
        path.append(i)
        i = before[i]
    return path[::-1]


def match_trees(a: str, b: str) -> list[tuple[int, int]]:
    """Simple tree matching: the most slots of two pages that pair up in order, under paired parents.

    Siblings have different kinds, so a slot has one possible partner at most,
    and the siblings to pair are a heaviest ascending selection.
    """
    (kinds, of_a), (other, of_b) = _children(a), _children(b)
    pairs = [(0, 0)] if kinds[0] == other[0] else []
    for x, y in pairs:  # grows while it is read: parents come before their children
        pairs += [(child, of_b[y][kind]) for kind, child in of_a[x].items() if kind in of_b[y]]
    size, chosen = {}, {}
    for x, y in reversed(pairs):
        shared = [child for kind, child in of_a[x].items() if kind in of_b[y]]
        rank = {child: n for n, child in enumerate(of_b[y].values())}
        partner = [of_b[y][kinds[child]] for child in shared]
        picked = heaviest_ascent([rank[p] for p in partner], [size[child] for child in shared])
        chosen[x] = [(shared[i], partner[i]) for i in picked]
        size[x] = 1 + sum(size[shared[i]] for i in picked)
    matched = pairs[:1]
    for x, _ in matched:
        matched += chosen[x]
    return matched


@lru_cache(maxsize=10_000)
def aligned(slots: str, reference: str) -> list[int]:
    """For each slot of a page its slot in the reference, or -1."""
    place = [-1] * (slots.count("\n") + 1)
    for own, other in match_trees(slots, reference):
        place[own] = other
    return place


def content_slots(slots: str, template: list[bool]) -> list[bool]:
    """Which slots of a page hold its main text, given those that belong to the template."""
    lines = [line.split(" ", 1) for line in slots.split("\n")]
    holds, path = [False] * len(lines), []
    for number, (depth, kind) in enumerate(lines):
        del path[int(depth):]
        path.append(number)
        if _MAIN.search(kind):
            for above in reversed(path):
                if holds[above]:
                    break
                holds[above] = True
    main, aside, path = [], [], []
    for number, (depth, kind) in enumerate(lines):
        del path[int(depth):]
        inside, out = path[-1] if path else (False, False)
        inside = inside or bool(_MAIN.search(kind))
        if not kind.startswith(("html", "body")):
            names = _ASIDE_ITSELF if holds[number] else _ASIDE
            out = (out or bool(_ASIDE_TAG.search(kind)) or bool(names.search(kind))
                   or (not inside and bool(_HEADER.search(kind))))
        path.append((inside, out))
        main.append(inside)
        aside.append(out)
    some = any(m and not a for m, a in zip(main, aside))
    return [not a and (m if some else not t) for m, a, t in zip(main, aside, template)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, slots, blocks = batch.slice(at, 500), [], []
            for source in part.column("html").to_pylist():
                tree, texts = read_page(source or "")
                slots.append(tree)
                blocks.append([{"slot": s, "text": t} for s, t in texts])
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), part.column("host"), pa.array(slots, pa.string()),
                 pa.array(blocks, pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string())])))],
                ["page_id", "url", "host", "slots", "blocks"])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _aligned(slots: pd.Series, reference: pd.Series) -> pd.Series:
    return pd.Series([aligned(a, b) for a, b in zip(slots, reference)])


@F.pandas_udf(T.ArrayType(T.BooleanType()))
def _content(slots: pd.Series, place: pd.Series, template: pd.Series) -> pd.Series:
    fixed = [set(() if t is None else t) for t in template]
    return pd.Series([content_slots(s, [p in f for p in places]) for s, places, f in zip(slots, place, fixed)])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every page."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    read = stored(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                               F.coalesce(host, F.lit("")).alias("host"), F.col("html").cast("string"))
                  .mapInArrow(_read, "page_id long, url string, host string, slots string, "
                                     "blocks array<struct<slot:int,text:string>>"), "read_pages")
    trees = read.groupBy("host", "slots").agg(F.count("*").alias("n"))
    reference = trees.groupBy("host").agg(F.max_by("slots", F.struct("n", "slots")).alias("reference"))
    places = stored(trees.join(reference, "host").select(
        "host", "slots", _aligned("slots", "reference").alias("place"))
        .withColumn("article", _content("slots", "place", F.lit(None).cast("array<int>"))), "places")

    texts = read.select("host", "slots", F.transform(
        F.array_distinct(F.col("blocks.slot")), lambda s: F.struct(s.alias("slot"), F.xxhash64(F.transform(
            F.filter("blocks", lambda b: b["slot"] == s), lambda b: b["text"])).alias("hash"))).alias("held"))
    article = F.xxhash64(F.transform(
        F.filter("held", lambda h: F.element_at("article", h["slot"] + 1)), lambda h: h["hash"]))
    kept = (texts.join(places, ["host", "slots"])
            .select("host", "place", article.alias("article"), F.explode("held").alias("h"))
            .select("host", "article", F.element_at("place", F.col("h.slot") + 1).alias("slot"),
                    F.col("h.hash").alias("hash"))
            .where("slot >= 0").groupBy("host", "slot", "article")
            .agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
            .groupBy("host", "slot")
            .agg(F.count("*").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")))
    fixed = (kept.groupBy("host").agg(
        F.collect_list(F.when((F.col("n") >= SAME_ON) & (F.col("low") == F.col("high")), F.col("slot")))
        .alias("template"), F.max(F.col("low") != F.col("high")).alias("varies")).where("varies").drop("varies"))
    # Stored, so that its size is known: the wide texts then meet a small table where they are read.
    content = stored(places.join(fixed, "host", "left").select(
        "host", "slots", _content("slots", "place", "template").alias("content")), "content_slots")
    chosen = F.filter("blocks", lambda b: F.element_at("content", b["slot"] + 1))
    return (read.join(content, ["host", "slots"])
            .select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["text"]), "\n").alias("text")))
