"""Packed sequences give the tokens back, and mixes meet their targets."""

import os
from collections import defaultdict

import numpy as np
import pytest

from tariffscope.llm import mixing, packing

from .rows import documents, odd_texts, words


def test_packed_sequences_hold_every_token(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = odd_texts() + [" ".join(words(k, 30 + 11 * k % 700)) for k in range(300)]
    texts += ["it's  two\r\n\r\n  spaces ", " wide\u0085 x1 22,3!?", "tab\t\tend\t", "🙂🙂 é"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    pieces, found, places = packing.pack_documents(documents(spark, texts), folder).collect(), defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(found[p.doc_id])
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        places[p.sequence_id].append((p.offset, p.length))
        assert p.piece == 0 or p.length == 2048
    assert found == want
    for held in places.values():
        ends = 0
        for offset, length in sorted(held):
            assert offset == ends
            ends += length
        assert ends <= 2048
    assert len(places) <= 1 + 1.02 * sum(map(len, want.values())) / 2048


def test_no_pieces_of_no_documents(spark):
    assert packing.pack_documents(documents(spark, []), os.environ["TOKENIZER_DIR"]).count() == 0


def test_plans_cover_any_histogram():
    rng = np.random.default_rng(0)
    for _ in range(5):
        histogram = rng.integers(0, 30, 65) * (rng.random(65) < 0.5)
        histogram[0] = 0
        held = np.zeros(65, int)
        for lengths, times in packing.plan_sequences(histogram):
            assert times > 0 and sum(k * n for k, n in lengths.items()) <= 64
            for k, n in lengths.items():
                held[k] += n * times
        assert (held == histogram).all()


@pytest.fixture(scope="module")
def corpus(spark):
    texts, sources = [], []
    for source, n in (("a", 1500), ("b", 400), ("c", 60), (None, 30)):
        texts += [" ".join(words(k, 5 + k * 7 % 90)) for k in range(n)]
        sources += [source] * n
    return documents(spark, [*texts, None, ""], sources=[*sources, "a", "empty"])


def test_mix_meets_its_targets(spark, corpus, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 100)  # several rounds of the tree
    rows = mixing.mix_sources(corpus).collect()
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 2 and (r.size or not r.copies)
        taken[r.source] += r.copies * r.size
        size[r.source] += r.size
        target[r.source] = r.target
    assert len(rows) == corpus.count()
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for source, want in target.items():
        assert want <= 2 * size[source] + 1e-6
        assert abs(taken[source] - want) <= 10
    again = {(r.doc_id, r.copies) for r in mixing.mix_sources(corpus).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}


def test_taking_a_mix_repeats_documents(spark, corpus):
    mix = mixing.take_mix(corpus)
    assert mix.columns == corpus.columns
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(corpus).where("copies > 0").collect()}
    assert {r["doc_id"]: r["count"] for r in mix.groupBy("doc_id").count().collect()} == copies
    assert mixing.take_mix(corpus.limit(0)).count() == 0
