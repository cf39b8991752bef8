"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Byte classes: other ASCII punctuation, lower case, upper case, digit, white space, line end, non-ASCII, table and markup signs.
_CLASSES = np.zeros(256, np.uint8)
for _cls, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", bytes(range(128, 256)), b"|<>{}[]#%$&*=~^_\\"), 1):
    _CLASSES[list(_bytes)] = _cls
STATISTICS = (
    "log_words", "log_word_length", "upper", "digits", "punctuation", "signs", "line_ends", "distinct_words",
    "repeated_words", "repeated_lines", "upper_words",
)
#: Bytes whose classes are counted at a time, which bounds the memory a very long text needs.
SLICE = 1 << 22


def text_statistics(text: bytes | None) -> list[float]:
    """The values of ``STATISTICS`` for a UTF-8 text: logarithms of sizes and square roots of shares, all 0 for no text."""
    data = text or b""
    words, lines = data.split(), data.split(b"\n")
    if not words:
        return [0.0] * len(STATISTICS)
    n = sum(np.bincount(_CLASSES[np.frombuffer(data[i : i + SLICE], np.uint8)], minlength=8) for i in range(0, len(data), SLICE))
    letters = max(1, n[1] + n[2] + n[6])
    shares = (
        n[2] / letters,
        n[3] / len(data),
        n[0] / len(words) / 2,
        n[7] / len(words) / 2,
        n[5] / len(words),
        len(set(words)) / len(words) ** 0.9,
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(w.isupper() for w in words) / len(words),
    )
    return [float(np.log(len(words))), float(np.log(letters / len(words))), *(min(2.0, float(x)) ** 0.5 for x in shares)]


def statistics(text: Column) -> Column:
    """Array of a text column's document statistics."""

    @arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return of(text.cast("binary"))


@dataclass
class QualityModel:
    """Class priors, means, and inverted Cholesky factors of shrunken class covariances."""

    log_priors: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray
    log_determinants: np.ndarray

    @staticmethod
    def fit(labelled: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-3) -> QualityModel:
        """Learns from columns ``statistics`` and ``label`` (0 or 1); other labels and nulls are left out.

        The executors sum up the statistics and their products, so the driver
        reads two rows whatever their number.  Each class covariance moves by
        ``shrinkage`` towards the pooled one, and ``ridge`` is added to the
        diagonal.  Without rows of a class, it takes the pooled values.
        """
        k = len(STATISTICS)
        x = [F.col("statistics")[i] for i in range(k)]
        sums = [F.sum(c) for c in x] + [F.sum(x[i] * x[j]) for i in range(k) for j in range(i, k)]
        rows = {r[0]: r[1:] for r in labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(F.count(F.lit(1)), *sums).collect()}
        n, first, second = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
        for label, (count, *values) in rows.items():
            n[label], first[label] = count, values[:k]
            upper = np.zeros((k, k))
            upper[np.triu_indices(k)] = values[k:]
            second[label] = upper + np.triu(upper, 1).T
        whole = max(1.0, n.sum())
        centre = first.sum(0) / whole
        means = np.where(n[:, None] > 0, first / np.maximum(n, 1)[:, None], centre)
        scatter = second - n[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(0) / whole
        own = np.where(n[:, None, None] > k, scatter / np.maximum(n, 1)[:, None, None], pooled)
        factors = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled + ridge * np.eye(k))
        log_priors = np.log((n + 0.5) / (n.sum() + 1))
        return QualityModel(log_priors, means, np.linalg.inv(factors), 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability-like scores from 0 to 1; at least 0.5 where class 1 is the likelier one.

        The difference of the log densities is divided by the number of
        statistics, which keeps far-off documents apart instead of rounding
        them all to 0 or 1.
        """
        away = [((x - m) @ factor.T) ** 2 for m, factor in zip(self.means, self.inverse_factors)]
        log_density = self.log_priors - (np.stack([a.sum(1) for a in away], axis=1) + self.log_determinants) / 2
        return 1 / (1 + np.exp(-np.clip((log_density[:, 1] - log_density[:, 0]) / len(STATISTICS), -500, 500)))


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Score of a column of document statistics; null and empty texts are scored like any other."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @arrow_udf("double")
    def of(rows: pa.Array) -> pa.Array:
        x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(STATISTICS))
        return pa.array(shared.value.scores(x), pa.float64())

    return of(statistics)
