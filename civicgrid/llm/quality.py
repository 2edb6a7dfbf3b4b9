"""Text quality by a generalised additive model with pairwise interactions.

Each document is described by a few numbers taken from its whole text.  Every
number is cut into bins, and boosting visits the numbers in turn, fitting a
tree of a few leaves to what is still unexplained and adding it to that
number's lookup table; the strongest pairs then get tables of their own.  A
score is the sum of the looked-up values, turned into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from civicgrid.llm.chunks import drawn
from civicgrid.session import materialize

FEATURES = ["log_words", "word_length", "distinct_words", "top_word", "same_neighbours", "upper", "digits", "signs",
            "sentence_marks", "exclamations", "bars", "accents", "line_words", "distinct_lines", "long_words", "no_vowel"]
_UPPER, _DIGIT = np.arange(65, 91), np.arange(48, 58)
_SIGNS = np.array([i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,!?|'\"-"])


def describe(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text; zeros for an empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, counts = len(words), np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines, times = raw.split(b"\n"), Counter(words)
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    size = len(raw)
    return [float(np.log1p(n)), size / n, len(times) / n, max(times.values()) / n, sum(map(eq, words, words[1:])) / n,
            counts[_UPPER].sum() / letters, counts[_DIGIT].sum() / size, counts[_SIGNS].sum() / size,
            (counts[46] + counts[44]) / n, (counts[33] + counts[63]) / n, counts[124] / n, counts[128:].sum() / size,
            float(np.log1p(n / len(lines))), len(set(lines)) / len(lines), sum(len(w) > 20 for w in times) / len(times),
            1 - counts[[97, 101, 105, 111, 117, 65, 69, 73, 79, 85]].sum() / letters]


def with_features(docs: DataFrame) -> DataFrame:
    """``(doc_id, features)`` of every row of ``docs``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "features": [describe(t) for t in batch["text"]]})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, features array<double>")


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``pairs`` maps two features to a table over both."""

    cuts: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(self.cuts)])

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.cuts:
            return np.full(len(x), 1 / (1 + np.exp(-self.base)))
        at = self.bins(x)
        total = self.base + sum(t[at[i]] for i, t in enumerate(self.single))
        total = total + sum(t[at[i], at[j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _leaf(slope, weight):
    return slope / (weight + 5.0)


def _gain(slope, weight):
    return slope ** 2 / (weight + 5.0)


def _tree(slope: np.ndarray, weight: np.ndarray, splits: int = 3) -> np.ndarray:
    """Best piecewise constant fit of a few leaves to binned sums, split greedily."""
    leaves, out = [(0, len(slope))], np.zeros(len(slope))
    for _ in range(splits):
        best = (1e-9, None, None)
        for k, (i, j) in enumerate(leaves):
            if j - i > 1:
                s, w = np.cumsum(slope[i:j]), np.cumsum(weight[i:j])
                gain = _gain(s[:-1], w[:-1]) + _gain(s[-1] - s[:-1], w[-1] - w[:-1]) - _gain(s[-1], w[-1])
                at = int(gain.argmax())
                best = max(best, (float(gain[at]), k, i + at + 1), key=lambda b: b[0])
        if best[1] is None:
            break
        i, j = leaves.pop(best[1])
        leaves += [(i, best[2]), (best[2], j)]
    for i, j in leaves:
        out[i:j] = _leaf(slope[i:j].sum(), weight[i:j].sum())
    return out


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a two-way table into four quadrants, each with one value."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def four(c):
        a, down, right, whole = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return a, down - a, right - a, whole - down - right + a
    parts = list(zip(four(s), four(w)))
    gain = sum(_gain(x, y) for x, y in parts)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty_like(slope)
    for (x, y), place in zip(parts, (np.s_[:i + 1, :j + 1], np.s_[:i + 1, j + 1:], np.s_[i + 1:, :j + 1], np.s_[i + 1:, j + 1:])):
        out[place] = _leaf(x[i, j], y[i, j])
    return float(gain[i, j] - _gain(s[-1, -1], w[-1, -1])), out


def train(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3, bins: int = 32, pairs: int = 8) -> AdditiveModel:
    """Boost single features in turn, then the pairs that explain most of the rest."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    model.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    at, width = model.bins(x), [len(c) + 1 for c in model.cuts]
    model.single = [np.zeros(w) for w in width]
    total = np.full(len(y), model.base)

    def sums(index, size):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(index, y - p, size), np.bincount(index, p * (1 - p), size)

    for _ in range(rounds):
        for i, w in enumerate(width):
            step = rate * _tree(*sums(at[i], w))
            model.single[i] += step
            total += step[at[i]]
    both = [(i, j) for i, j in combinations(range(len(width)), 2) if width[i] > 1 and width[j] > 1]

    def fit(i, j):
        return _quadrants(*(v.reshape(width[i], width[j]) for v in sums(at[i] * width[j] + at[j], width[i] * width[j])))
    chosen = sorted(both, key=lambda ij: -fit(*ij)[0])[:pairs]
    model.pairs = {ij: np.zeros((width[ij[0]], width[ij[1]])) for ij in chosen}
    for _ in range(rounds // 2):
        for i, j in chosen:
            step = rate * fit(i, j)[1]
            model.pairs[i, j] += step
            total += step[at[i], at[j]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 40_000) -> DataFrame:
    """``(doc_id, score, predicted)``: how likely each whole text is of quality 1.

    The model learns from about ``sample`` rows of ``labels(doc_id,
    quality)``, chosen by a hash of their id; null ids and labels other than 0
    and 1 are left out.  Without both labels every score is the share of 1.
    Empty and null texts are scored like any other, by their zero features.
    """
    features = materialize(with_features(docs), "features")
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.where(drawn(sample, known.count(), "doc_id"))
    rows = features.join(chosen, "doc_id").select("doc_id", "features", "quality").toPandas().sort_values("doc_id")
    x = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    model = train(x, rows["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(values.to_list())) if len(values) else [], dtype=float)
    return features.select("doc_id", score("features").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
