"""Quality classifier: regularised quadratic discriminant analysis.

Each text is described by a few statistics on a log scale.  Both classes get a
mean and a covariance shrunk towards a multiple of the identity; the score
compares the two Gaussian log densities, whose Mahalanobis terms use Cholesky
factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.llm.batches import in_parts
from seatlens.llm.sampling import hash_sample

# Labelled texts that the model is fitted on, at most about.
TRAINING_TEXTS = 20_000
SHRINKAGE = 0.05

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_SYMBOLS = b"#*$%&|<>{}[]~^=_\\/+@"
_EXCLAIM = b"!"
_STOPS = b".,;:?"


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of the whole text; a null text is an empty one."""
    raw = (text or "").encode("utf-8", "replace")
    words, size = raw.split(), len(raw)
    n = len(words)

    def share(count: int, of: int) -> float:
        return float(np.log((count + 0.02 * of**0.5 + 0.01) / (of + 1)))

    lines = [line for line in raw.split(b"\n") if line]
    return [
        float(np.log1p(n)),
        *(share(size - len(raw.translate(None, c)), size) for c in (_UPPER, _DIGITS, _SYMBOLS, _EXCLAIM, _STOPS)),
        share(n - len(set(words)), n),
        share(sum(map(eq, words, words[1:])), n),
        share(len(lines) - len(set(lines)), len(lines)),
        float(np.log((size + 1) / (n + 1))),
    ]


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian of one class; `weight` is its share of the labelled texts."""

    weight: float
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fitted(cls, rows: np.ndarray, total: int, shrinkage: float) -> ClassDensity:
        size = rows.shape[1]
        mean = rows.mean(0) if len(rows) else np.zeros(size)
        spread = np.cov(rows.T, bias=True) if len(rows) > 1 else np.eye(size)
        scale = max(float(np.trace(spread)) / size, 1e-6)
        return cls((len(rows) + 1) / (total + 2), mean, (1 - shrinkage) * spread + shrinkage * scale * np.eye(size))

    @cached_property
    def factor(self) -> np.ndarray:
        return np.linalg.inv(np.linalg.cholesky(self.covariance))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        distance = (((rows - self.mean) @ self.factor.T) ** 2).sum(1)
        return np.log(self.weight) + np.log(np.diag(self.factor)).sum() - distance / 2


@dataclass(frozen=True)
class QualityModel:
    low: ClassDensity
    high: ClassDensity

    @classmethod
    def fitted(cls, rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
        return cls(*(ClassDensity.fitted(rows[labels == k], len(rows), shrinkage) for k in (0, 1)))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the high class; never NaN."""
        difference = np.clip(self.high.log_density(rows) - self.low.log_density(rows), -500, 500)
        return 1 / (1 + np.exp(-difference))


def held_out(doc_id: Column) -> Column:
    """Documents kept from every fit, to measure it: a third, by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on about `texts` labelled documents outside the held-out third.

    labels (doc_id, quality) with other values than 0 and 1 are left out.
    Without any label the two classes are equal and all scores 0.5."""
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    known = known.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = hash_sample(known, "doc_id", texts).limit(2 * texts)
    size = len(statistics(None))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([statistics(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["quality", "row"])

    found = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(F.broadcast(sample), "doc_id")
        .select("quality", "text")
        .mapInArrow(measure, "quality int, row array<double>")
        .collect()
    )
    rows = np.array([r["row"] for r in found], float).reshape(-1, size)
    return QualityModel.fitted(rows, np.array([r["quality"] for r in found], int))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each text from 0 to 1: the chance that it is of high quality."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            rows = [statistics(t.as_py()) for part in in_parts(column) for t in part]
            yield pa.array(model.scores(np.array(rows, float).reshape(-1, len(model.low.mean))), pa.float64())

    return F.arrow_udf(score, "double")(text)
