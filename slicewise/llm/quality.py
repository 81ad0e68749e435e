"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics: how long it is, how varied its words
are, and which characters it uses.  Both classes get a mean and a covariance, shrunk towards its
diagonal so that it stays invertible on few or uniform examples.  A text's score is the probability
of the good class: the difference of the two Gaussian log densities, each from a Mahalanobis
distance that reuses the class's Cholesky factor, plus the prior log odds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Weight of the covariance's diagonal against the full covariance.
SHRINKAGE = 0.1

#: Added to every variance, in squared units of the statistics.
VARIANCE_FLOOR = 1e-3

#: A text counts as good from this score on.
THRESHOLD = 0.7

STATISTICS = ("words", "distinct", "word_length", "capitals", "digits", "marks", "symbols", "repeated_pairs")

_CLASSES = np.full(256, 4)  # per UTF-8 byte: 0 lower case and other letters, 1 capitals, 2 digits, 3 marks, 4 symbols, 5 space
_CLASSES[0x80:] = _CLASSES[ord("a") : ord("z") + 1] = 0
_CLASSES[ord("A") : ord("Z") + 1] = 1
_CLASSES[ord("0") : ord("9") + 1] = 2
_CLASSES[list(b".,;:'\"()?-")] = 3
_CLASSES[list(b" \t\r\n")] = 5


def text_statistics(text: str) -> list[float]:
    """The statistics of one text; an empty text has them too."""
    words = text.split()
    count = len(words)
    used = np.bincount(_CLASSES, np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256), 6)
    letters = used[0] + used[1]

    def share(part: float, whole: float, usual: float, weight: float) -> float:
        """Log ratio; short texts lean towards what is usual in prose, as if so much more text followed."""
        return math.log((part + usual * weight) / (whole + weight))

    return [
        math.log1p(count),
        share(len(set(words)), count, 0.9, 30),
        math.log1p((letters + 50) / (count + 10)),
        share(used[1], letters, 0.03, 100),
        share(used[2], letters, 0.01, 100),
        share(used[3], count, 0.15, 20),
        share(used[4], count, 0.02, 20),
        share(len(set(zip(words, words[1:]))), count, 0.95, 60),
    ]


def statistics(text: Column) -> Column:
    """The statistics of a text as ``array<double>``; a NULL text counts as empty."""

    @arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array((text_statistics(text.as_py() or "") for text in texts), pa.list_(pa.float64()))

    return measured(text)


@dataclass(frozen=True)
class Gaussian:
    """One class: its mean, the inverse of its covariance's Cholesky factor, and its log weight."""

    mean: np.ndarray
    whiten: np.ndarray
    log_weight: float

    @classmethod
    def fit(cls, count: float, total: np.ndarray, squares: np.ndarray) -> Gaussian:
        mean = total / count
        covariance = squares / count - np.outer(mean, mean)
        diagonal = np.diag(np.diag(covariance).clip(0) + VARIANCE_FLOOR)
        factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * diagonal + np.eye(len(mean)) * VARIANCE_FLOOR)
        return cls(mean, np.linalg.inv(factor), math.log(count) - np.log(np.diag(factor)).sum())

    def log_density(self, values: Column) -> Column:
        """Log density times class size, up to a constant that all classes share."""
        centred = [values[i] - float(m) for i, m in enumerate(self.mean)]
        rows = (reduce(add, (float(w) * c for w, c in zip(row[: i + 1], centred))) for i, row in enumerate(self.whiten))
        return F.lit(self.log_weight) - reduce(add, (row * row for row in rows)) / 2


@dataclass(frozen=True)
class QualityModel:
    """Both classes; one without examples is None."""

    good: Gaussian | None
    bad: Gaussian | None

    def score(self, values: Column) -> Column:
        """Probability of the good class, between 0 and 1, from a text's statistics.

        Without bad examples nothing speaks against a text, and every score is 1; with bad ones only it is 0.
        """
        if self.bad is None or self.good is None:
            return F.lit(1.0 if self.bad is None else 0.0)
        odds = self.good.log_density(values) - self.bad.log_density(values)
        return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), odds))))


def fit(examples: DataFrame, values: str = "statistics", label: str = "label", allow_missing: bool = False) -> QualityModel:
    """Fit both classes on all examples labelled 1 or 0; other labels are left out.

    One aggregation gathers counts, sums and sums of products; the driver gets two rows.  Raises
    ``ValueError`` where a class has no example, unless ``allow_missing``.
    """
    size = range(len(STATISTICS))
    sums = [F.sum(F.col(values)[i]) for i in size]
    products = [F.sum(F.col(values)[i] * F.col(values)[j]) for i in size for j in size if j <= i]
    moments = examples.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label")).agg(
        F.count("*").alias("count"), F.array(*sums).alias("sums"), F.array(*products).alias("products")
    )
    classes = {}
    for row in moments.collect():
        squares = np.zeros((len(size), len(size)))
        squares[np.tril_indices(len(size))] = row.products
        squares += np.tril(squares, -1).T
        classes[row.label] = Gaussian.fit(row["count"], np.array(row.sums), squares)
    if classes.keys() != {0, 1} and not allow_missing:
        raise ValueError("quality needs examples of both labels")
    return QualityModel(classes.get(1), classes.get(0))
