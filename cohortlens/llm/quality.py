"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class of labelled documents is described by the mean and covariance of a
few statistics of the text.  Covariances are shrunk towards a sphere, which
keeps them invertible for small or uniform classes.  A document's score is the
chance of the good class by the difference of the two log densities, each from
the Mahalanobis distance by the cached Cholesky factor.

Statistics come from the text alone.  Those of null and empty texts are those
of a text without words.  Means and covariances are taken over all labelled rows
by Spark, so the model costs the same for any number of them.  Documents with
contradicting labels teach nothing.  Without two labelled documents of each class
all documents get the same score, the smoothed share of good labels.
"""

from __future__ import annotations

import dataclasses
import operator
import zlib
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = ("length", "word_length", "capitals", "symbols", "digits", "stops", "lines", "short_words",
              "distinct", "repeats", "compressed")

_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_STOPS = b".,;:?"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _STOPS)


# Every text is measured together with this much ordinary prose, so that the
# chance make-up of a few words does not look like junk.
_PROSE_WORDS, _PROSE_BYTES = 20, 130


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``."""
    raw = (text or "").encode()
    words = raw.split()
    size, n = len(raw) + _PROSE_BYTES, len(words) + _PROSE_WORDS

    def share(chars: bytes, in_prose: float) -> float:
        return float(np.sqrt((len(raw) - len(raw.translate(None, chars)) + in_prose) / size))

    return [
        float(np.log(n)),
        float(np.log(size / n)),
        share(_UPPER, 2),
        share(_SYMBOLS, 0),
        share(_DIGITS, 0),
        share(_STOPS, 3),
        share(b"\n", 0.5),
        (sum(len(w) < 4 for w in words) + 6) / n,
        float(np.log(len(set(words)) + _PROSE_WORDS) / np.log(n)),
        float(np.sqrt(sum(map(operator.eq, words, words[1:])) / n)),
        float(np.log((len(zlib.compress(raw, 1)) + _PROSE_BYTES / 2) / size)),
    ]


def statistics(text: Column) -> Column:
    """The statistics of a text column, as an array of doubles."""
    return F.pandas_udf(lambda texts: pd.Series([text_statistics(t) for t in texts]), "array<double>")(text)


@dataclasses.dataclass
class QualityModel:
    """Means, inverted Cholesky factors and log constants of the classes 0 and 1."""
    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row of statistics belongs to class 1."""
        density = [c - 0.5 * (((rows - m) @ w.T) ** 2).sum(1)
                   for m, w, c in zip(self.means, self.whiten, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_quality(measured: DataFrame, labels: DataFrame, shrinkage: float = 0.02) -> QualityModel:
    """Fit on ``measured`` (doc_id, statistics) joined with ``labels`` (doc_id, quality 0 or 1)."""
    known = (labels.filter("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").alias("id"))
             .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .filter("quality = other"))
    size = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(size)]
    pairs = list(combinations_with_replacement(range(size), 2))
    found = {r["quality"]: r for r in measured.join(known, F.col("doc_id") == F.col("id")).groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)],
        *[F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()}
    if set(found) != {0, 1} or min(r["n"] for r in found.values()) < 2:
        n = np.array([found[c]["n"] if c in found else 0 for c in (0, 1)]) + 1.0
        return QualityModel(np.zeros((2, size)), np.zeros((2, size, size)), np.log(n / n.sum()))
    n = np.array([found[c]["n"] for c in (0, 1)], float)
    means = np.array([[found[c][f"m{i}"] for i in range(size)] for c in (0, 1)])
    covariances = np.zeros((2, size, size))
    for c in (0, 1):
        for i, j in pairs:
            covariances[c, i, j] = covariances[c, j, i] = found[c][f"c{i}_{j}"]
    # The statistics' own scales, so that shrinkage treats them alike.
    scale = np.sqrt((covariances[:, range(size), range(size)] * n[:, None]).sum(0) / n.sum()) + 1e-6
    whiten, constants = [], []
    for c in (0, 1):
        scaled = covariances[c] / np.outer(scale, scale)
        round_ = np.eye(size) * max(np.trace(scaled) / size, 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * scaled + shrinkage * round_)
        whiten.append(np.linalg.inv(factor) / scale)
        constants.append(np.log(n[c] / n.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whiten), np.array(constants))


def quality_score(model: QualityModel, measured: Column) -> Column:
    """The model's score of a column of statistics."""
    return F.pandas_udf(lambda rows: pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64"), "double")(measured)


def drop_low_quality(docs: DataFrame, labels: DataFrame, min_score: float, shrinkage: float = 0.1) -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score`` under a model fitted to ``labels``."""
    model = fit_quality(docs.select("doc_id", statistics(F.col("text")).alias("statistics")), labels, shrinkage)
    return docs.filter(quality_score(model, statistics(F.col("text"))) >= min_score)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
