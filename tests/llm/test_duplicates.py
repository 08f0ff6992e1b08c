"""Duplicate removal against brute-force versions on small tables."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tariffscope.llm import copied_passages, exact_dedup, ngram_join, repeated_bytes, vector_links
from tariffscope.llm.blocks import paired_blocks
from tariffscope.llm.components import components

from .rows import documents, odd_texts, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("counters", [1, 1000])
def test_exact_copies(spark, counters):
    texts = odd_texts() + ["Same", "sAME", "same"] * 20 + ["É", "é"]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").translate(LOWER)].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).digest()) for t, g in groups.items() for i in g}
    got = exact_dedup.copy_groups(documents(spark, texts), counters).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in got} == want
    assert len(got) == len(texts)


def test_dropping_copies_keeps_rows_and_columns(spark):
    docs = documents(spark, ["a", "b", "A", None], ids=[5, 5, 6, None])
    for left in (exact_dedup.drop_exact_copies(docs), ngram_join.drop_near_copies(docs)):
        assert left.columns == docs.columns
        assert {"b", None} <= {r.text for r in left.collect()}
    assert exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def _starts_earlier(tokens: dict, window: int, within: bool) -> dict:
    """Positions covered by a string of ``window`` tokens that starts earlier too."""
    seen, covered = {}, {}
    for doc in sorted(tokens):
        gone = set()
        for at in range(len(tokens[doc]) - window + 1):
            string = tuple(tokens[doc][at:at + window])
            first = seen.setdefault(string, (doc, at))
            if first[0] < doc or within and first != (doc, at):
                gone.update(range(at, at + window))
        covered[doc] = gone
    return covered


def test_copied_passages(spark):
    import re

    texts = odd_texts()
    tokens = {i: re.findall("[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(texts)}
    gone = _starts_earlier(tokens, 50, within=False)
    got = {r.doc_id: r for r in copied_passages.drop_copied_passages(documents(spark, texts)).collect()}
    assert sum(map(len, gone.values())) > 100
    for i, own in tokens.items():
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone[i]))
        assert got[i].text == " ".join(w for k, w in enumerate(own) if k not in gone[i])


@pytest.mark.parametrize("crowd", [0, 3, repeated_bytes.CROWD])
def test_repeated_bytes(spark, crowd):
    texts = odd_texts()
    tokens = {i: (t or "").encode() for i, t in enumerate(texts)}
    gone = _starts_earlier(tokens, 100, within=True)
    got = {r.doc_id: r for r in repeated_bytes.drop_repeated_bytes(documents(spark, texts), crowd=crowd).collect()}
    for i, own in tokens.items():
        assert (got[i].n_bytes, got[i].n_removed) == (len(own), len(gone[i]))
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(own) if k not in gone[i])
        assert got[i].n_spans == sum(k - 1 not in gone[i] for k in gone[i])


def test_passages_of_an_empty_table(spark):
    none = documents(spark, [])
    assert copied_passages.drop_copied_passages(none).count() == 0
    assert repeated_bytes.drop_repeated_bytes(none).count() == 0


def test_passages_of_neighbouring_empty_texts(spark):
    texts = [None, None, "", "", "a", None, "b", "", "two words", None, None]
    docs = documents(spark, texts).coalesce(1)
    words_left = {r.doc_id: r.text for r in copied_passages.drop_copied_passages(docs).collect()}
    bytes_left = {r.doc_id: bytes(r.kept) for r in repeated_bytes.drop_repeated_bytes(docs).collect()}
    assert words_left == {i: t or "" for i, t in enumerate(texts)}
    assert bytes_left == {i: (t or "").encode() for i, t in enumerate(texts)}


def _classes(n: int, links: np.ndarray) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        root = [min([root[i], *(root[j] for j in np.flatnonzero(links[i]))]) for i in range(n)]
    return root


def test_similar_documents(spark):
    texts = odd_texts()
    base = words(9, 200)
    for k in range(25):  # near copies that differ in some words
        near = list(base)
        for at in range(0, k):
            near[at * 7] = f"x{k}"
        texts.append(" ".join(near))

    def grams(text):
        w = [x for x in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for t in texts]
    links = np.array([[i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)]
                      for i, a in enumerate(sets)])
    got = {r.doc_id: r for r in ngram_join.similar_documents(documents(spark, texts)).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links.sum(axis=1).tolist()
    assert [got[i].class_id for i in range(len(texts))] == _classes(len(texts), links)


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 24))
    x = np.concatenate([c + rng.normal(size=(15, 24)) * 0.2 for c in centres])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(2000 + i, [1e200] * 24) for i in range(3)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, n string")
    got = {r.vec_id: r for r in vector_links.similar_vectors(table).collect()}
    assert [got[i].n_links for i in range(len(x))] == links.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(x))] == _classes(len(x), links)
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert [(got[i].n_links, got[i].component_id) for i in (2000, 2001, 2002)] == [(2, 2000)] * 3
    assert vector_links.similar_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("dims", [3, 64, 768, 1536])
def test_close_vectors_meet_in_cells_and_others_rarely(dims):
    rng = np.random.default_rng(dims)
    x, noise = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 2000, dims)))
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    near = 0.95 * x + np.sqrt(1 - 0.95**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    tables, met, compared = vector_links.CellTables(dims, 8), np.zeros(len(x), bool), 0
    for one, other in zip(tables.of(x), tables.of(near)):
        met |= (one[:, :1] == other).any(axis=1) | (one == other[:, :1]).any(axis=1)
        _, members = np.unique(one, return_counts=True)
        compared += (members * (members - 1.0)).sum()
    assert met.mean() >= 0.99
    assert dims < 64 or compared < 0.01 * len(x) ** 2


def test_shared_boilerplate_makes_no_group(spark, monkeypatch):
    texts = [" ".join(words(0, 120) + words(k + 1, 90)) for k in range(1500)]
    texts += [" ".join(words(0, 120) + words(k + 1, 90)[:-3]) for k in range(40)]
    sizes = []
    whole = ngram_join.with_group_value
    monkeypatch.setattr(ngram_join, "with_group_value", lambda *a: sizes.append(whole(*a)) or sizes[-1])
    found = {r.doc_id: r for r in ngram_join.similar_documents(documents(spark, texts)).collect()}
    assert [found[1500 + k].class_id for k in range(40)] == list(range(40))
    assert sum(r.n_links for r in found.values()) == 80
    assert sizes[0].agg({"n": "max"}).first()[0] <= 4


def test_each_pair_of_a_large_group_meets_once(spark):
    members = spark.createDataFrame([(1, 100, i) for i in range(100)], "group long, n long, id long")
    units = defaultdict(list)
    for r in paired_blocks(members, "id", 30).collect():
        units[r.low, r.high].append((r.id, r.side))
    met = [tuple(sorted((a, b))) for (low, high), rows in units.items() for k, (a, s) in enumerate(rows)
           for b, t in rows[k + 1:] if low == high or s != t]
    assert len(met) == len(set(met)) == 100 * 99 // 2


def test_components_of_a_hub_and_a_chain(spark):
    edges = [(0, k) for k in range(1, 400)] + [(k, k + 1) for k in range(1000, 1040)] + [(7, 7), (2001, 2000)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {k: 0 for k in range(400)} | {k: 1000 for k in range(1000, 1041)} | {2000: 2000, 2001: 2000}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
