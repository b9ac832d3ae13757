"""A text-quality classifier: naive Bayes weights inside a linear support vector machine.

Texts are described by which n-grams they contain, not how often: single words
and pairs of words, n-grams of character classes (so that unknown words of any
language look alike) and of the yes-no sequence "this word repeats the one
before". Each n-gram is scaled by its naive Bayes log-count ratio between good
and poor texts, and a linear model with hinge loss is fitted on the scaled
indicators by dual coordinate descent. A logistic curve over held-back margins
turns them into scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = 4
REPEATS = 4
SHAPES = 1 << 16  # numbers for n-grams of character classes and repeats; those of words follow
FEATURES = SHAPES + (1 << 18)
WORD_WEIGHT = 0.5  # of all words of a text, beside 1 for all its shapes
ACCEPTED = 0.7


def _classes() -> np.ndarray:
    """A class for each byte: space, lower, upper, digit, beyond ASCII, line end, or the sign itself."""
    table = np.arange(256, dtype=np.uint32)
    table[[9, 11, 12, 13, 32]] = 1
    table[97:123] = 2
    table[65:91] = 3
    table[48:58] = 4
    table[128:] = 2
    return table


CLASSES = _classes()
# Words are compared in lower case and without the ASCII signs around them.
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the n-grams that the whole text contains, hashed to ``FEATURES`` values."""
    data = (text or "").encode("utf-8", "replace")
    kinds = CLASSES[np.frombuffer(data, np.uint8)]
    # A run of one class counts once, so words of any length look alike.
    kinds = kinds[np.flatnonzero(np.diff(kinds, prepend=0))] if len(kinds) else kinds
    present = np.zeros(SHAPES, bool)
    code = np.zeros(len(kinds), np.uint32)
    for n in range(min(GRAMS, len(kinds))):
        code = code[:len(kinds) - n] * np.uint32(257) + kinds[n:] + np.uint32(1)
        present[(code * np.uint32(2654435761)) >> np.uint32(16)] = True
    words = data.split()
    repeats = bytes(map(eq, words, words[1:]))
    for n in range(1, REPEATS + 1):
        present[n] |= b"\x01" * n in repeats
    return np.concatenate([np.flatnonzero(present), SHAPES + _word_grams(data.translate(LETTERS).split())])


def _word_grams(words: list[bytes]) -> np.ndarray:
    """Sorted hashes of the words and of every two neighbours."""
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = single[:-1] * np.uint32(31) + single[1:]
    return np.unique((np.concatenate([single, pairs]) * np.uint32(2654435761)) >> np.uint32(14)).astype(np.int64)


def _scale(found: np.ndarray) -> np.ndarray:
    """The value of each n-gram's indicator: long and short texts, shapes and words, keep their weight."""
    shapes = int(np.searchsorted(found, SHAPES))
    words = len(found) - shapes
    return np.repeat([1 / np.sqrt(max(shapes, 1)), WORD_WEIGHT / np.sqrt(max(words, 1))], [shapes, words])


@dataclass(frozen=True)
class QualityModel:
    """Weight of every n-gram, the bias, and the curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found] @ _scale(found) + self.bias)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.shift, -500, 500))))


def _hinge(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: np.ndarray, epochs: int,
           seed: int) -> np.ndarray:
    """Linear weights minimising squared norm and hinge loss, one dual variable at a time."""
    w, alpha = np.zeros(FEATURES + 1), np.zeros(len(rows))
    norms = [float(v @ v) for v in values]
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            gradient = y[i] * (w[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * y[i] * values[i]
                alpha[i] = new
    return w


def fit(texts: list[str | None], good: np.ndarray, *, cost: float = 1.0, epochs: int = 20, seed: int = 1) -> QualityModel:
    """Fits the model; with labels of one kind only, every text gets that kind's share as its score."""
    good = np.asarray(good, bool)
    if len(good) == 0 or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    found = [features(t) for t in texts]
    count = lambda chosen: 1 + np.bincount(np.concatenate([f for f, c in zip(found, chosen) if c]), minlength=FEATURES)
    p, q = count(good), count(~good)
    ratio = np.concatenate([np.log(p[kind] / p[kind].sum()) - np.log(q[kind] / q[kind].sum())
                            for kind in (slice(SHAPES), slice(SHAPES, None))])
    rows = [np.append(f, FEATURES) for f in found]
    values = [np.append(ratio[f] * _scale(f), 1.0) for f in found]
    y = np.where(good, 1.0, -1.0)
    # Both kinds weigh the same, however rare one is.
    each = cost * np.where(good, len(y) / (2 * good.sum()), len(y) / (2 * (~good).sum()))
    fold = np.arange(len(y)) % 5 == 4
    part = [i for i in range(len(y)) if not fold[i]]
    held = [i for i in range(len(y)) if fold[i]]
    trial = _hinge([rows[i] for i in part], [values[i] for i in part], y[part], each[part], epochs, seed)
    slope, shift = _curve(np.array([trial[rows[i]] @ values[i] for i in held]), good[held])
    w = _hinge(rows, values, y, each, epochs, seed)
    return QualityModel(w[:-1] * ratio, float(w[-1]), slope, shift)


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-back margins, by Newton steps."""
    n, k = len(good), good.sum()
    if k in (0, n):
        return 2.0, 0.0
    target = np.where(good, (k + 1) / (k + 2), 1 / (n - k + 2))
    x, theta = np.column_stack([margins, np.ones(n)]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (theta - [1, 0]))
        theta = theta - step
        if np.abs(step).max() < 1e-8:
            break
    return float(max(theta[0], 1e-3)), float(theta[1])


def fit_on_labels(labelled: DataFrame, *, text_col: str = "text", label_col: str = "quality",
                  most_rows: int = 5_000, seed_col: str = "doc_id") -> QualityModel:
    """Fits on at most ``most_rows`` labelled rows, the first in the order of a hash of their id.

    Rows without a label take no part.
    """
    rows = (
        labelled.where(F.col(label_col).isNotNull())
        .orderBy(F.xxhash64(seed_col), seed_col).limit(most_rows)
        .select(text_col, (F.col(label_col) == 1).alias("good")).collect()
    )
    return fit([r[0] for r in rows], np.array([r["good"] for r in rows], bool))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of every text from 0 to 1; null and empty texts are scored as texts without n-grams."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def keep_good_texts(docs: DataFrame, model: QualityModel, *, text_col: str = "text", accepted: float = ACCEPTED) -> DataFrame:
    """``docs`` whose text scores at least ``accepted``; columns and repeated rows stay as they are."""
    return docs.where(quality_score(F.col(text_col), model) >= accepted)
