"""Small made-up tables for the text operators, with odd rows in them."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, source string, kept int, n int, _id string, quality double"


def words(seed: int, n: int, vocabulary: int = 500) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, ids=None, sources=None):
    """Documents with some columns whose names the operators use themselves."""
    ids = ids if ids is not None else range(len(texts))
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, s, 7, 8, "x", 0.5) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, DOCS)


def odd_texts() -> list:
    """Null, empty, blank, repeated, non-ASCII and very long texts, and passages that texts share."""
    shared, other = words(1, 80), words(2, 70)
    return [None, "", " \t\n", "one", " ".join(shared), " ".join(words(3, 30) + shared + words(4, 20)),
            " ".join(shared), " ".join(shared[:40] + other), " ".join(other + shared[20:]),
            "näïve 漢字 " * 60, "a" * 500, " ".join(words(5, 9000)), " ".join(words(6, 10) * 30),
            " ".join(other), " ".join(shared).upper()]
