"""Document quality by regularised quadratic discriminant analysis.

Counts of a text (see ``statistics``) are turned into ratios and logarithms.
Each class (good and bad) is a normal distribution over these features.  Its
covariance is shrunk towards the pooled one and towards a multiple of the
identity, so that it can be inverted for a rare class too.  The score is the
probability of the good class, from the difference of the two log densities:
Mahalanobis distances with Cholesky factors that are computed once.

All labelled rows are used: Spark sums the features and their products, and
only these sums (a few hundred numbers) reach the driver.

A null or empty text has features like any other and gets a score.  Without
examples of one class the score is 1 or 0 for all; without any it is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _share(part: str, whole: str) -> Column:
    """Square root of a share, which spreads out values near zero."""
    return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))


def features() -> dict[str, Column]:
    """Features of a document as columns over its counts."""
    return {
        "length": F.log1p("n_words"),
        "word_size": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "line_size": F.log1p(F.col("n_words") / F.greatest("n_lines", F.lit(1))),
        "variety": F.log1p("n_words") - F.log1p("n_distinct"),
        "symbols": _share("n_symbols", "n_words"),
        "capitals": _share("n_upper", "n_letters"),
        "digits": _share("n_digits", "n_chars"),
        "exclaims": _share("n_marks", "n_words"),
        "stops": _share("n_stops", "n_words"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
        "repeated_words": _share("n_repeat_words", "n_words"),
        "echoes": _share("n_echo_words", "n_words"),
    }


@dataclass(frozen=True)
class Gaussian:
    """A class: its mean, the inverse Cholesky factor of its covariance, and log prior minus half the log determinant."""

    mean: np.ndarray
    whiten: np.ndarray
    offset: float

    def log_density(self, x: list[Column]) -> Column:
        total = F.lit(self.offset)
        for k in range(len(self.mean)):
            z = sum((F.lit(float(self.whiten[k, j])) * (x[j] - F.lit(float(self.mean[j]))) for j in range(k + 1)), F.lit(0.0))
            total = total - F.lit(0.5) * z * z
        return total


def fit(examples: DataFrame, label: str = "label", to_pooled: float = 0.2, to_identity: float = 0.02) -> dict[int, Gaussian]:
    """Fit one normal distribution to the rows of each label (0 and 1).

    ``examples`` has the columns of ``features()``.  ``to_pooled`` and
    ``to_identity`` say how far covariances are shrunk.
    """
    names = list(features())
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    rows = (
        examples.groupBy(label)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(c) for c in names]).alias("first"),
            F.array(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).alias("second"),
        )
        .collect()
    )
    total, dim = sum(r["n"] for r in rows), len(names)
    stats, pooled = {}, np.zeros((dim, dim))
    for r in rows:
        mean, cov = np.array(r["first"]) / r["n"], np.zeros((dim, dim))
        for (i, j), value in zip(pairs, r["second"]):
            cov[i, j] = cov[j, i] = value / r["n"] - mean[i] * mean[j]
        stats[r[label]] = (r["n"], mean, cov)
        pooled += r["n"] / total * cov
    out = {}
    for value, (n, mean, cov) in stats.items():
        cov = (1 - to_pooled) * cov + to_pooled * pooled
        level = max(np.trace(cov) / dim, 1e-6)
        cov = (1 - to_identity) * cov + to_identity * level * np.eye(dim)
        factor = np.linalg.cholesky(cov)
        offset = np.log(n / total) - np.log(np.diag(factor)).sum()
        out[value] = Gaussian(mean, np.linalg.inv(factor), float(offset))
    return out


def probability(model: dict[int, Gaussian]) -> Column:
    """Probability of label 1 from the feature columns."""
    if len(model) < 2:
        return F.lit(float(next(iter(model), 0.5)))
    x = [F.col(c) for c in features()]
    gap = model[0].log_density(x) - model[1].log_density(x)
    return 1 / (1 + F.exp(F.least(F.greatest(gap, F.lit(-700.0)), F.lit(700.0))))
