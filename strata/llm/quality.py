"""Quality classifier: regularised quadratic discriminant analysis over statistics of a text.

Each text becomes a vector of transformed statistics (lengths, shares of letter case, symbols and
digits, repetition). Spark sums the labelled vectors and their products per class; from these come
class means and covariances, shrunk towards their diagonal, whose Cholesky factors are kept. A
text's score is the probability of class 1 from the difference of the two log densities.

Null and empty texts are scored like any other vector. Rows are scored one by one, so repeated
rows and ids are kept. Labels other than 0 and 1 and labels without a document are ignored; a
document labelled both ways counts once for each. If a class has no labelled row, every score is
the smoothed share of class 1 among the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import text_bytes, word_hashes

STATISTICS = (
    "log_bytes", "log_word_length", "upper", "symbols", "digits", "bars", "stops", "log_line", "distinct", "new_pairs", "repeats", "marked",
)
# Texts measured at once: an Arrow batch may hold many more than the working memory allows.
SLICE = 256
_MEMBERS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "symbols": b"#$%&*!@^~<>{}[]\\=+_", "digits": b"0123456789", "bars": b"|\t;:/",
    "stops": b".,?", "lines": b"\n", "letters": bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)),
}
_TABLES = {k: np.isin(np.arange(256), list(v)) for k, v in _MEMBERS.items()}


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags in each row."""
    total = np.add.reduceat(np.append(flags, False).astype(np.uint8), offsets[:-1], dtype=np.int64)
    return np.where(np.diff(offsets) > 0, total, 0)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text."""
    parts = [_statistics_at_once(column.slice(at, SLICE)) for at in range(0, len(column), SLICE)]
    return np.concatenate([np.zeros((0, len(STATISTICS))), *parts])


def _statistics_at_once(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column, lower=False)
    size = np.diff(offsets)
    count = {k: _per_row(table[data], offsets) for k, table in _TABLES.items()}
    hashes, at = word_hashes(column)
    words = np.diff(at)
    pairs = hashes[1:] * np.uint64(0x9E3779B97F4A7C15) + hashes[:-1]
    distinct, new_pairs = np.ones(len(size)), np.ones(len(size))
    for i in np.flatnonzero(words > 1):
        a, b = at[i], at[i + 1]
        distinct[i] = len(np.unique(hashes[a:b])) / words[i]
        new_pairs[i] = len(np.unique(pairs[a : b - 1])) / (words[i] - 1)
    same = np.append(hashes[1:] == hashes[:-1], False) if len(hashes) else np.zeros(0, bool)
    repeats = _per_row(same, at)
    share = lambda k, of: np.sqrt(count[k] / np.maximum(of, 1))
    return np.column_stack([
        np.log1p(size), np.log1p(size / np.maximum(words, 1)), share("upper", count["letters"]), share("symbols", size),
        share("digits", size), share("bars", size), share("stops", words), np.log1p(size / (count["lines"] + 1)),
        distinct, new_pairs, np.sqrt(repeats / np.maximum(words, 1)), np.minimum(count["symbols"] / np.maximum(words, 1), 3.0),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): log prior, mean and inverse Cholesky factor of its covariance."""

    prior: float
    classes: tuple[tuple[float, np.ndarray, np.ndarray], ...] = ()

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.classes:
            return np.full(len(x), self.prior)
        density = [log_prior - 0.5 * np.square((x - mean) @ whiten.T).sum(1) + np.log(np.diag(whiten)).sum() for log_prior, mean, whiten in self.classes]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def _statistics(text: pa.Array) -> pa.Array:
    return pa.array(list(text_statistics(text)), pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = 0.1, floor: float = 1e-4) -> QualityModel:
    """Fit on all documents (doc_id, text) that have a label (doc_id, quality).

    ``shrinkage`` is the weight of each covariance's diagonal; ``floor`` is added to the variances.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label")).distinct()
    x = docs.select("doc_id", F.arrow_udf(_statistics, "array<double>")("text").alias("x")).join(known, "doc_id")
    d = len(STATISTICS)
    at = [(i, j) for i in range(d) for j in range(i, d)]
    sums = {r["label"]: r for r in x.groupBy("label").agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(d)]).alias("first"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in at]).alias("second"),
    ).collect()}
    n = [sums[c]["n"] if c in sums else 0 for c in (0, 1)]
    prior = (n[1] + 1) / (sum(n) + 2)
    if not all(n):
        return QualityModel(prior)
    classes = []
    for c in (0, 1):
        mean, second = np.array(sums[c]["first"]) / n[c], np.zeros((d, d))
        for (i, j), v in zip(at, sums[c]["second"]):
            second[i, j] = second[j, i] = v / n[c]
        covariance = second - np.outer(mean, mean)
        variance = np.diag(np.maximum(np.diag(covariance), 0))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * variance + floor * np.eye(d))
        classes.append((float(np.log(n[c] / sum(n))), mean, np.linalg.inv(factor)))
    return QualityModel(prior, tuple(classes))


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """The probability that a text is of class 1, as a column."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(column)))

    return F.arrow_udf(score, "double")(text)
