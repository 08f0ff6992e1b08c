"""Quality filter from weak labels.

Several heuristic labellers look at every document: repeated words, shouting,
words with a tail of equal symbols, separators between all words, exclamation
marks, and word beginnings that a labelled sample knows mostly from toxic
documents.  They look for damaged prose, and leave code, formulas and tables of
numbers alone.  Each flags a document or abstains.  Expectation-maximisation
estimates from the flags of the whole corpus how often each labeller is right,
a labelled sample tells how often it is wrong, and both give every combination
of flags a probability of being unfit.  With these as labels, a linear scorer is
trained on hashed features of a bounded sample: beginnings of words, and the
flags themselves.  The scorer decides over every document.

A document without letters or digits, a null text included, is unfit.  Rows
are judged one by one, so repeated rows get equal scores.  Null ids don't
matter.  Without usable labels the word beginnings are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tariffscope.llm import rolling
from tariffscope.llm.store import stored

#: Labelled documents of which beginnings of words are learned, and documents that train the scorer, at most.
LABELLED, TRAINING = 10_000, 5_000
#: Hashed features of the scorer.
FEATURES = 1 << 18
#: Lengths in bytes of word beginnings that may show toxic words, and of those that are features.
TOXIC_STARTS, BEGINNINGS = (4, 5, 6, 7, 8), (5, 7)
#: Share of toxic documents among those with a beginning: for one such word to count, and for two.
SURE, LIKELY = 0.95, 0.7
#: How often a labeller flags a fit document if none is labelled, and how many labelled ones that assumption weighs.
WRONG, ASSUMED = 0.002, 100
#: How many labelled documents with the same flags the estimate for a combination weighs.
MODELLED = 20
LABELLERS = ("repeats", "shouts", "symbols", "separators", "exclaims", "toxic_word", "toxic_words")

_LETTER = np.zeros(256, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@\\^_`{|}~", np.uint8))


def _per_text(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of marks between each text's begin and end."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[ends])


def _starts(data: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the first bytes of each run of letters, in lower case, for each size, and of the whole run."""
    letters = _LETTER[data]
    blank = np.where(letters > 0, letters, 32).astype(np.uint8)
    first, end, at = rolling.word_spans(blank, ends)
    hasher = rolling.Hasher(rolling._BYTE_VALUES[blank])
    return [hasher.between(first, np.minimum(first + n, end)) for n in (*sizes, 1 << 30)], at


def describe(data: np.ndarray, ends: np.ndarray, known: Known) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flags of all labellers for some texts, and hashed features with the text of each; features may repeat."""
    first, end, at = rolling.word_spans(data, ends)
    words = np.maximum(np.diff(at), 1)
    values = rolling.Hasher(rolling._BYTE_VALUES[data]).between(first, end)
    again = np.concatenate([[False], values[1:] == values[:-1]])[:len(values)]
    letter = np.concatenate([[0], np.cumsum(_LETTER[data] > 0)])
    letters = letter[end] - letter[first]
    digits = (data >= 48) & (data <= 57)
    upper = _per_text((data >= 65) & (data <= 90), ends)
    lower = _per_text((data >= 97) & (data <= 122), ends)
    tail = data[np.maximum(end - 1, 0)]
    tailed = (end - first > 3) & _SYMBOL[tail] & (tail == data[end - 2]) & (tail == data[end - 3])
    lone = np.zeros(len(first), bool)  # between words, and the same as the separator before
    lone[2:] = (letters[2:] == 0) & ~digits[first[2:]] & (values[2:] == values[:-2]) & (letters[1:-1] > 2)
    flags = [_per_text(again & (letters > 0), at) > 0.1 * words,
             (upper > lower) & (words >= 3) & (_per_text(_SYMBOL[data], ends) <= 0.1 * words),
             _per_text(tailed & (letters > 0), at) > 0.1 * words,
             _per_text(lone, at) > 0.1 * words,
             _per_text(data == 33, ends) > 0.5 * words]
    (*starts, whole), where = _starts(data, ends, TOXIC_STARTS)
    share = np.max([known.share(s) for s in starts], axis=0)
    word = np.flatnonzero(share >= LIKELY)
    text = np.searchsorted(where, word, "right") - 1
    pairs = np.unique(np.stack([text.astype(np.uint64), whole[word]]), axis=1)[0].astype(np.int64)
    flags += [np.bincount(text[share[word] >= SURE], minlength=len(words)) > 0,
              np.bincount(pairs, minlength=len(words)) > 1]
    flags = np.stack(flags, axis=1)
    flags[np.diff(letter[ends]) + _per_text(digits, ends) == 0] = True
    features = np.concatenate([starts[TOXIC_STARTS.index(n)] % np.uint64(FEATURES) for n in BEGINNINGS])
    return flags, features.astype(np.int64), np.tile(np.repeat(np.arange(len(words)), np.diff(where)), len(BEGINNINGS))


@dataclass
class Known:
    """Word beginnings, as sorted hashes, and the share of toxic documents among those that have them."""

    start: np.ndarray
    toxic: np.ndarray

    def share(self, starts: np.ndarray) -> np.ndarray:
        maybe, share = np.zeros(1 << 16, bool), np.zeros(len(starts))
        maybe[self.start & np.uint64(0xFFFF)] = True
        some = np.flatnonzero(maybe[starts & np.uint64(0xFFFF)])
        if len(some):
            at = np.minimum(np.searchsorted(self.start, starts[some]), len(self.start) - 1)
            share[some] = np.where(self.start[at] == starts[some], self.toxic[at], 0.0)
        return share


def _toxic_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Beginnings of words with a hash of their document and one of the word that follows."""
    for batch in batches:
        for row, data, ends in rolling.text_chunks(batch.column("text")):
            (*starts, whole), at = _starts(data, ends, TOXIC_STARTS)
            text = np.repeat(rolling.mixed(np.arange(row, row + len(ends) - 1, dtype=np.uint64)
                                           + np.diff(ends).astype(np.uint64)), np.diff(at))
            after = np.append(whole[1:], np.zeros(min(1, len(whole)), np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (
                    starts, [text] * len(starts), [after] * len(starts))], ["start", "text", "after"])


def _known_starts(candidates: np.ndarray):
    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, ends in rolling.text_chunks(batch.column("text"), 1):
                (*starts, _), _ = _starts(data, ends, TOXIC_STARTS)
                found = np.intersect1d(np.concatenate(starts), candidates)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["start"])

    return known


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``toxic`` and ``unfit`` (0 or 1) of at most ``LABELLED`` labelled documents, chosen by hash."""
    sample = stored(labels.where("doc_id is not null and toxic is not null and quality is not null")
                    .groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
                    .orderBy(F.xxhash64("_id")).limit(LABELLED), "labelled")  # bounded, so it can be broadcast
    unfit = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int")
    return stored(docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "toxic", unfit.alias("unfit")), "labelled_texts")


def toxic_beginnings(labelled: DataFrame) -> Known:
    """Beginnings of words that labelled documents show to be typical of toxic ones.

    A beginning must occur in several toxic documents and before more
    different words than chance explains, since copies of one document repeat
    all its rare words.
    """
    texts = labelled.where("toxic = 1 or unfit = 0")
    n, n_toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return Known(np.zeros(0, np.uint64), np.zeros(0))
    counts = (texts.where("toxic = 1").select("text")
              .mapInArrow(_toxic_starts, "start long, text long, after long").groupBy("start")
              .agg(F.countDistinct("text").alias("n"), F.countDistinct("after").alias("contexts")))
    least = max(3.0, math.log(1e6) / -math.log(n_toxic / n))
    toxic = counts.where((F.col("n") >= 3) & (F.col("contexts") >= least)).toPandas()
    clean = (texts.where("toxic = 0").select("text")
             .mapInArrow(_known_starts(np.sort(toxic["start"].to_numpy(np.int64).view(np.uint64))), "start long")
             .groupBy("start").count().toPandas())
    both = toxic.merge(clean, "left", "start").fillna({"count": 0})
    both["share"] = both["n"] / (both["n"] + both["count"])
    both = both[both["share"] >= LIKELY]
    start = both["start"].to_numpy(np.int64).view(np.uint64)
    return Known(np.sort(start), both["share"].to_numpy()[np.argsort(start)])


def _flags(known: Known, keep_features: bool):
    bits = 1 << np.arange(len(LABELLERS))

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, ends in rolling.text_chunks(batch.column("text")):
                votes, features, text = describe(data, ends, known)
                columns = [pa.array(votes @ bits, pa.int32())]
                if keep_features:
                    pairs = np.unique(text * FEATURES + features)
                    at = np.searchsorted(pairs, np.arange(len(votes) + 1) * FEATURES)
                    columns.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()),
                                                            pa.array(pairs % FEATURES, pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, ["votes", "features"][:len(columns)])

    return flags


def estimate_unfit(votes: np.ndarray, n: np.ndarray, fit: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being unfit for each combination of flags, by expectation-maximisation.

    ``votes`` has a row of 0 and 1 per combination, ``n`` how many documents
    show it, and ``fit`` how many labelled fit ones.  A labeller's two rates are
    how often it flags unfit and fit documents.  The first is estimated from
    all documents.  The second comes from the labelled ones, since rare flags
    alone can't tell a right labeller from a wrong one.
    """
    unfit, right = 0.2, np.full(votes.shape[1], 0.15)
    wrong = (votes.T @ fit + WRONG * ASSUMED) / (fit.sum() + ASSUMED)
    for _ in range(rounds):
        odds = math.log(unfit / (1 - unfit)) + votes @ np.log(right / wrong) + (
            1 - votes) @ np.log((1 - right) / (1 - wrong))
        chance = 1 / (1 + np.exp(-odds))
        unfit = float(np.clip((n @ chance) / n.sum(), 0.001, 0.999))
        right = np.clip((votes.T @ (n * chance) + 0.3) / (n @ chance + 1), 0.001, 0.999)
    return chance


def train_scorer(features: list[np.ndarray], flags: np.ndarray, target: np.ndarray,
                 rounds: int = 100, sparse: float = 2e-3) -> np.ndarray:
    """Weights of a logistic scorer: hashed features, flags, and a constant; most hashed ones end at zero."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
    weights, size = np.zeros(FEATURES + flags.shape[1] + 1), len(target)
    squares = np.full(len(weights), 1e-8)
    dense = np.column_stack([flags, np.ones(size)])
    for _ in range(rounds):
        score = np.bincount(row, weights[column], size) + dense @ weights[FEATURES:]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) / size
        slope = np.concatenate([np.bincount(column, error[row], FEATURES), error @ dense])
        squares += slope ** 2
        step = 0.5 / np.sqrt(squares)
        weights -= step * slope
        weights[:FEATURES] = np.sign(weights[:FEATURES]) * np.maximum(
            np.abs(weights[:FEATURES]) - step[:FEATURES] * sparse, 0)
    return weights


def fitness(texts: pa.Array, known: Known, weights: np.ndarray) -> np.ndarray:
    """The probability of being fit for each text."""
    total = [np.zeros(0)]
    for _, data, ends in rolling.text_chunks(texts):
        votes, features, text = describe(data, ends, known)
        counts = np.flatnonzero(weights[features])
        pairs = np.unique(text[counts] * FEATURES + features[counts])
        score = (np.bincount(pairs // FEATURES, weights[pairs % FEATURES], len(votes))
                 + votes @ weights[FEATURES:-1] + weights[-1])
        total.append(np.where(votes.all(axis=1), np.inf, score))
    return 1 / (1 + np.exp(np.clip(np.concatenate(total), -30, 30)))


def training_texts(texts: DataFrame) -> DataFrame:
    """At most ``TRAINING`` different texts, chosen by hash; copies count once, and empty texts not at all."""
    hashed = texts.where("text != ''").withColumn("_hash", F.xxhash64("text"))
    last = (hashed.select("_hash").distinct().orderBy("_hash").limit(TRAINING)
            .agg(F.max("_hash")).first()[0])
    return hashed.where(F.col("_hash") <= F.lit(last).cast("long")).select("text").distinct()


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Known, np.ndarray]:
    """The known toxic word beginnings and the weights of the scorer."""
    texts, labelled = docs.select(F.col("text").cast("string")), labelled_texts(docs, labels)
    known = toxic_beginnings(labelled)

    def counts(some: DataFrame) -> pd.DataFrame:
        return some.select("text").mapInArrow(_flags(known, keep_features=False), "votes int").groupBy("votes").count().toPandas()

    seen, every = counts(texts), (1 << len(LABELLERS)) - 1
    seen = seen[seen["votes"] != every]  # unfit for certain, and would make all labellers seem right
    combos = (seen["votes"].to_numpy(np.int64)[:, None] >> np.arange(len(LABELLERS))) & 1
    n = seen["count"].to_numpy(float)
    if not len(n):
        return known, np.zeros(FEATURES + len(LABELLERS) + 1)
    fit_, unfit_ = (counts(labelled.where(f"unfit = {k}")).set_index("votes")["count"]
                    .reindex(seen["votes"], fill_value=0).to_numpy(float) for k in (0, 1))
    chance = estimate_unfit(combos.astype(float), n, fit_)
    # Labelled documents with the same flags correct the estimate, which assumes that flags are independent.
    chance = (chance * MODELLED + unfit_) / (MODELLED + fit_ + unfit_)
    unfit = {every: 1.0} | dict(zip(seen["votes"].tolist(), chance))
    rows = training_texts(texts).mapInArrow(
        _flags(known, keep_features=True), "votes int, features array<int>").toPandas()
    votes = rows["votes"].to_numpy(np.int64)
    return known, train_scorer(
        list(rows["features"]), ((votes[:, None] >> np.arange(len(LABELLERS))) & 1).astype(float),
        np.array([unfit[v] for v in votes.tolist()]))


def text_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """The probability of a document to be fit, as a column for ``docs``."""
    known, weights = fit(docs, labels)

    @F.pandas_udf(T.DoubleType())
    def quality(text: pd.Series) -> pd.Series:
        return pd.Series(fitness(pa.array(text, pa.string(), from_pandas=True), known, weights))

    return quality(docs["text"].cast("string"))


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``quality`` and ``kept`` of every document."""
    return (docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_quality(docs, labels).alias("quality"))
            .withColumn("kept", F.col("quality") >= least))


def drop_unfit(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that are fit for training, with their own columns."""
    return docs.where(text_quality(docs, labels) >= least)
