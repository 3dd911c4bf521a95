"""Document quality classifier: boosted trees over statistics of the whole text.

The trees are fitted with histograms on a bounded sample of labelled documents, then flattened
into arrays, so that scoring a batch is a few numpy look-ups per tree level. Only the text
enters a score.

Null texts count as empty; every statistic of an empty text is 0, and such rows get a score
like any other. Without labelled rows of both classes every score is the share of label 1
(0.5 when there are no labels at all). Repeated rows and extra columns have no influence.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "words", "word_length", "distinct_words", "distinct_pairs", "top_word", "lines",
    "repeated_lines", "letters", "capitals", "digits", "spaces", "stops", "symbols", "other",
)

_STOPS, _SYMBOLS = b".,;:?'\"-()", b"#*$%&|<>!=_~^\\/@[]{}+`"


def _byte_classes() -> np.ndarray:
    """Class of each byte: 0 letter, 1 capital, 2 digit, 3 space, 4 stop, 5 symbol, 6 other."""
    classes = np.full(256, 6)
    classes[128:] = 0  # parts of non-ASCII letters
    classes[ord("a") : ord("z") + 1] = 0
    classes[ord("A") : ord("Z") + 1] = 1
    classes[ord("0") : ord("9") + 1] = 2
    classes[list(b" \t\n\v\f\r")] = 3
    classes[list(_STOPS)] = 4
    classes[list(_SYMBOLS)] = 5
    return classes


_CLASSES = _byte_classes()


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one whole text."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.bincount(_CLASSES[raw], minlength=7) / len(raw)
    lines = [line for line in text.split("\n") if line.strip()]
    counts = Counter(words)
    return [
        np.log1p(len(words)),
        len(text) / len(words),
        len(counts) / len(words),
        len(set(zip(words, words[1:], strict=False))) / len(words),
        max(counts.values()) / len(words),
        len(lines) / len(words),
        1 - len(set(lines)) / len(lines),
        *shares,
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in arrays: node n has the children 2n + 1 and 2n + 2."""

    prior: float  # log odds before any tree
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); values above it go right
    leaf: np.ndarray  # (trees, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        odds = np.full(len(x), self.prior)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            odds += leaf[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64,
    least: float = 1.0,
) -> BoostedTrees:
    """Gradient boosting of the logistic loss; splits are sought over at most ``bins`` cuts.

    ``least`` is both the smallest sum of second derivatives in a child and the ridge penalty.
    """
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    prior, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if not len(y) or y.min() == y.max():
        return BoostedTrees(prior, feature, threshold, leaf)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], 1)
    odds = np.full(len(y), prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gain, best = np.full(width, 1e-9), np.full((width, 2), -1)
            for j, c in enumerate(cuts):
                cell = (node - first) * bins + binned[:, j]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(cell, curve, width * bins).reshape(width, bins).cumsum(1)
                whole_g, whole_h = g[:, -1:], h[:, -1:]
                better = (
                    g**2 / (h + least)
                    + (whole_g - g) ** 2 / (whole_h - h + least)
                    - whole_g**2 / (whole_h + least)
                )
                better[(h < least) | (whole_h - h < least)] = 0
                better[:, len(c) :] = 0
                at = better.argmax(1)
                found = better[np.arange(width), at]
                best[found > gain] = np.stack([np.full(width, j), at], 1)[found > gain]
                gain = np.maximum(gain, found)
            for n, (j, at) in enumerate(best):
                if j >= 0:
                    feature[t, first + n], threshold[t, first + n] = j, cuts[j][at]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g = np.bincount(node - inner, slope, inner + 1)
        h = np.bincount(node - inner, curve, inner + 1)
        leaf[t] = rate * g / (h + least)
        odds += leaf[t, node - inner]
    return BoostedTrees(prior, feature, threshold, leaf)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_labels: int = 20_000, **options: float
) -> BoostedTrees:
    """Fit on ``labels`` (doc_id, quality 0 or 1) of ``documents`` (doc_id, text).

    At most ``max_labels`` labels are used, chosen by a hash of doc_id; only their statistics
    reach the driver, 14 numbers a row.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1))
        .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(max_labels)
    )

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
        .select("doc_id", "label", statistics("text").alias("x"))
        .toPandas()
        .sort_values(["doc_id", "label"])
    )
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit_trees(x, rows["label"].to_numpy(float), **options)


def quality_score(text: Column | str, model: BoostedTrees) -> Column:
    """Column with the probability of quality label 1 for a column of whole texts."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([text_statistics(t) for t in texts.to_pylist()], float)
        return pa.array(model.score(x.reshape(-1, len(STATISTICS))))

    return score(text)
