"""A text-quality score from an additive model with pairwise terms.

Boosting visits the features in turn and adds a shallow tree on one of them
each time.  Trees on the same feature add up to one lookup table over its bins,
so the finished model is a set of tables: scoring looks up a value for each
feature and for each chosen pair of features, and adds them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_LABELS = 20_000
THRESHOLD = 0.3
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE, SHRINK = 150, 60, 0.1, 5.0

FEATURES = ("log_bytes", "word_bytes", "upper", "digits", "stops", "marks", "symbols", "bars", "wide", "distinct_words",
            "distinct_lines", "lines", "longest_word", "marked_words")
_CLASSES = {name: np.frombuffer(chars, np.uint8) for name, chars in {
    "upper": bytes(range(65, 91)), "digits": bytes(range(48, 58)), "stops": b".,;:", "marks": b"!?\"'()",
    "symbols": b"#$%&*+/<=>@\\^_`~{}[]", "bars": b"|", "wide": bytes(range(128, 256)), "lines": b"\n"}.items()}


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` over a whole text; shares are of its bytes, words or lines."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = {name: counts[codes].sum() / max(len(data), 1) for name, codes in _CLASSES.items()}
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    distinct = set(words)
    share |= {
        "log_bytes": np.log1p(len(data)), "word_bytes": sum(map(len, words)) / n, "distinct_words": len(distinct) / n,
        "distinct_lines": len(set(lines)) / len(lines), "longest_word": max(map(len, distinct), default=0),
        "marked_words": sum(w[-1] in b"!#$%&*|" for w in distinct) / max(len(distinct), 1)}
    return [float(share[name]) for name in FEATURES]


@dataclass
class QualityModel:
    """Lookup tables over bins; ``cuts`` and ``pair_cuts`` hold the inner borders of each feature's bins."""

    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    pair_cuts: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        for j, cuts in enumerate(self.cuts):
            total += self.tables[j][np.searchsorted(cuts, features[:, j], "right")]
        coarse = [np.searchsorted(cuts, features[:, j], "right") for j, cuts in enumerate(self.pair_cuts)]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[i] * PAIR_BINS + coarse[j]]
        return 1 / (1 + np.exp(-total))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins)) if len(values) else np.empty(0)


def _tree(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """A tree of up to four leaves over the ordered bins of one feature, as a value for each bin."""
    g, h = np.bincount(bins, slope, size), np.bincount(bins, weight, size)
    value, ranges = np.zeros(size), [(0, size)]
    for _ in range(2):
        parts = []
        for low, high in ranges:
            left_g, left_h = np.cumsum(g[low:high])[:-1], np.cumsum(h[low:high])[:-1]
            right_g, right_h = g[low:high].sum() - left_g, h[low:high].sum() - left_h
            gain = left_g**2 / (left_h + SHRINK) + right_g**2 / (right_h + SHRINK)
            cut = low + 1 + int(gain.argmax()) if len(gain) else high
            parts += [(a, b) for a, b in ((low, cut), (cut, high)) if a < b]
        ranges = parts
    for low, high in ranges:
        value[low:high] = g[low:high].sum() / (h[low:high].sum() + SHRINK)
    return value


def fit_quality(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the model on rows of ``FEATURES`` and labels 0 or 1.

    Without rows, or with one kind of label only, the score is the smoothed
    share of label 1.
    """
    n, width = len(labels), len(FEATURES)
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    cuts = [_cuts(features[:, j], BINS) for j in range(width)]
    pair_cuts = [_cuts(features[:, j], PAIR_BINS) for j in range(width)]
    tables = np.zeros((width, BINS))
    model = QualityModel(base, cuts, tables, pair_cuts, [], np.zeros((0, PAIR_BINS**2)))
    if n == 0 or labels.min() == labels.max():
        return model
    bins = [np.searchsorted(c, features[:, j], "right") for j, c in enumerate(cuts)]
    total = np.full(n, base)
    for _ in range(ROUNDS):
        for j in range(width):
            p = 1 / (1 + np.exp(-total))
            step = RATE * _tree(bins[j], labels - p, p * (1 - p), BINS)
            tables[j] += step
            total += step[bins[j]]
    # The pairs whose joint bins explain most of what single features leave over.
    coarse = [np.searchsorted(c, features[:, j], "right") for j, c in enumerate(pair_cuts)]
    joint = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(width), 2)}

    def cells(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return (np.bincount(joint[pair], labels - p, PAIR_BINS**2),
                np.bincount(joint[pair], p * (1 - p), PAIR_BINS**2) + SHRINK)

    gains = {pair: float((g**2 / h).sum()) for pair in joint for g, h in [cells(pair)]}
    model.pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS**2))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(model.pairs):
            g, h = cells(pair)
            step = RATE * g / h
            model.pair_tables[k] += step
            total += step[joint[pair]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", sample_labels: int = SAMPLE_LABELS) -> QualityModel:
    """Fit on the documents of up to ``sample_labels`` labels, picked by a hash of the id.

    Rows with a null id or label are left out.
    """
    sample = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
        .filter("id is not null and label is not null").orderBy(F.xxhash64("id"), "id", "label").limit(sample_labels)
    )

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    rows = (
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        .join(F.broadcast(sample), "id")  # sample_labels rows at most
        .select("id", "label", features("text").alias("features")).toPandas().sort_values("id", kind="stable")
    )
    table = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit_quality(table, rows["label"].to_numpy(float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is of good quality; null texts count as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_features(t) for t in texts], float).reshape(len(texts), len(FEATURES))
        return pd.Series(model.score(rows))

    return score(text)
