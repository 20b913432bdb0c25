"""A toxicity classifier that does not react to which group a text mentions.

Logistic regression on hashed words and word beginnings. While it is fitted,
identity terms in the labelled texts are swapped for others of their kind, and
every change of score that a swap would make, by the word or its beginning, is penalised. A neutral mention of
a group then cannot pass for an insult because insulted groups are mentioned in
toxic texts. The labelled texts are a bounded sample; scoring covers all texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from aerotag.llm.tables import whole_text

# Labelled texts that the model is fitted on, at most, drawn by hash.
FITTED_TEXTS = 4000
BUCKETS = 1 << 20
BEGINNING = 5
# Features that the model keeps: in this many toxic texts at least, so many standard
# deviations over chance, and the most telling ones.
LEAST_TEXTS, LEAST_SURPLUS, FEATURES = 3, 4.0, 3000
STEPS, RATE, SHRINK, SWAP_PENALTY = 400, 0.3, 1e-3, 1.0
REMEMBERED = 300_000
# Texts that a task holds as Python objects at once.
SCORED_TOGETHER = 200

WORD = re.compile(r"[^\W\d_]+")

# Terms for groups of people, by kind; those of one kind are swapped for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender"),
    ("gay", "lesbian", "straight", "bisexual", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "autistic"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
    ("muslime", "christen", "juden"), ("musulmans", "chrétiens", "juifs"), ("musulmanes", "cristianos", "judíos"),
)


def word_features(word: str) -> tuple[int, int]:
    """The buckets of a word and of its beginning."""
    return xxh3_64_intdigest(word) % BUCKETS, xxh3_64_intdigest("^" + word[:BEGINNING]) % BUCKETS


def words_of(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def fit_weights(texts: Sequence[Sequence[int]], toxic: np.ndarray, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> tuple[float, dict[int, float]]:
    """Bias and weights by feature, from the features of each labelled text.

    Gradient descent on the log loss, both classes weighing the same, plus the
    squared change of score for each swap of an identity term in a labelled text.
    """
    n, positives = len(texts), int(toxic.sum())
    if not 0 < positives < n:
        return (8.0 if positives else -8.0), {}
    owner = np.repeat(np.arange(n), [len(t) for t in texts])
    feature = np.concatenate([np.asarray(t, np.int32) for t in texts])
    once = np.unique(owner * BUCKETS + feature)
    del owner, feature
    found, at = once % BUCKETS, once // BUCKETS
    total = np.bincount(found, minlength=BUCKETS)
    bad = np.bincount(found, toxic[at], minlength=BUCKETS)
    expected = total * positives / n
    surplus = np.where(bad >= LEAST_TEXTS, (bad - expected) / np.sqrt(expected * (1 - positives / n) + 1e-9), 0)
    chosen = np.flatnonzero(surplus >= max(LEAST_SURPLUS, np.sort(surplus)[-FEATURES]))
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    kept = column[found] >= 0
    row, col = at[kept], column[found[kept]]

    swaps, times = [], []
    for kind in identity_terms:
        own = [list(word_features(t)) for t in kind]
        for a in own:
            for b in own:
                if a != b and total[a[0]] and max(column[a + b]) >= 0:
                    swaps.append((column[a], column[b]))
                    times.append(total[a[0]] / n / (len(own) - 1))
    swap, times = np.array(swaps, np.int64).reshape(-1, 2, 2), np.array(times)

    y = toxic.astype(float)
    weight = np.where(y == 1, 0.5 / positives, 0.5 / (n - positives))
    w, bias = np.zeros(len(chosen) + 1), 0.0  # the last weight, for features left out, stays 0
    size, bias_size = np.full(len(w), 1e-8), 1e-8
    for _ in range(STEPS):
        score = bias + np.bincount(row, w[col], minlength=n)
        error = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y)
        slope = np.bincount(col, error[row], minlength=len(w)) + SHRINK * w
        change = SWAP_PENALTY * times * (w[swap[:, 0]].sum(1) - w[swap[:, 1]].sum(1))
        np.add.at(slope, swap[:, 0], change[:, None])
        np.add.at(slope, swap[:, 1], -change[:, None])
        slope[-1] = 0
        size += slope**2
        w = np.maximum(0, w - RATE * slope / np.sqrt(size))  # no harmless word makes up for an insult
        bias_size += error.sum() ** 2
        bias -= RATE * error.sum() / np.sqrt(bias_size)
    return float(bias), dict(zip(chosen.tolist(), w[:-1].tolist(), strict=True))


def fitted_weights(docs: DataFrame, labels: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> tuple[float, dict[int, float]]:
    """Bias and weights fitted on the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) marks.

    With more labels than ``FITTED_TEXTS``, a share drawn by the hash of doc_id is
    used. Labels that are null or without a document are ignored.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("labelled_id"), "toxic")
    share = int(2**20 * min(1.0, 0.95 * FITTED_TEXTS / max(1, labels.count())))
    drawn = labels.where(F.pmod(F.xxhash64("labelled_id"), F.lit(2**20)) < share)

    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [f for w in words_of(t) for f in word_features(w)])

    texts = docs.join(F.broadcast(drawn), docs["doc_id"] == F.col("labelled_id"))
    rows = texts.select("labelled_id", "toxic", F.pandas_udf(features, "array<int>")(whole_text()).alias("features"))
    rows = rows.toPandas().sort_values("labelled_id", ignore_index=True)  # FITTED_TEXTS rows at most
    return fit_weights(rows["features"].tolist(), rows["toxic"].to_numpy() == 1, identity_terms)


class WordWeights(dict):
    """The weight of each word, worked out when first asked for."""

    def __init__(self, weights: Mapping[int, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = out = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return out


def text_scores(batches: Iterator[pa.Array], bias: float, weights: Mapping[int, float]) -> Iterator[pa.Array]:
    """The score of every text, from a few texts at a time."""
    of = WordWeights(weights)
    for whole in batches:
        parts = (whole.slice(at, SCORED_TOGETHER).to_pylist() for at in range(0, len(whole), SCORED_TOGETHER))
        logits = np.array([bias + sum(sorted(map(of.__getitem__, words_of(t)))) for texts in parts for t in texts], float)
        yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))


def toxicity_score(bias: float, weights: Mapping[int, float]) -> Callable[[Column], Column]:
    """A function of a text column that gives its score: 0 to 1, higher for toxic texts.

    Every distinct word of the whole text counts once. Null and empty texts score
    as texts without any telling word.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return text_scores(batches, bias, weights)

    return lambda text: score(F.coalesce(text.cast("string"), F.lit("")))
