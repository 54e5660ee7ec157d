"""Multiple regression within subjects from mergeable cross-products."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COEFFICIENTS = "measure string, coef double, std_error double, std_coef double, r2 double, n_pitches long, n_athletes long"
# Smallest eigenvalue of the measures' correlations below which they count as dependent.
DEPENDENT = 1e-10


def within_regression(df: DataFrame, subject: str, y: str, measures: Sequence[str]) -> DataFrame:
    """Least squares of ``y`` on all ``measures``, each centred on its subject's mean.

    One row per measure: coefficient, its standard error, the coefficient in
    standard deviations, and the common R squared and counts.  Rows lacking any
    value are left out.  The statistics are null without a degree of freedom, with
    a ``y`` that is constant within subjects, and for dependent measures.

    Covariances within each subject merge across partitions without cancellation,
    so neither a subject with very many rows nor one whose values lie far from the
    others' needs special care.  Only their sums over all subjects, one row, reach
    the Spark driver.
    """
    columns = [y, *measures]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    rows = df.select(subject, *columns).dropna()
    products = [F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]
    each = rows.groupBy(subject).agg(F.count("*").alias("n"), *products)
    total = each.agg(F.sum("n").alias("n"), F.count("*").alias("subjects"), *[F.sum(F.col(f"c{i}_{j}") * F.col("n")).alias(f"c{i}_{j}") for i, j in pairs]).first()
    n, subjects = total["n"] or 0, total["subjects"]
    cross = np.zeros((len(columns), len(columns)))
    for i, j in pairs:
        cross[i, j] = cross[j, i] = total[f"c{i}_{j}"] or 0.0
    found = _solve(cross, n - subjects - len(measures))
    rows = [(m, *(found[i] if found else (None,) * 4), n, subjects) for i, m in enumerate(measures)]
    return df.sparkSession.createDataFrame(rows, COEFFICIENTS)


def _solve(cross: np.ndarray, df: int) -> list[tuple[float, float, float, float]] | None:
    """Coefficient, standard error, standardised coefficient and R squared of each
    measure, from the sums of products with ``y`` first."""
    spread = np.sqrt(np.diag(cross))
    if df < 1 or not (spread > 0).all():
        return None
    # In correlations, so that the measures' units don't matter.
    scaled = cross / np.outer(spread, spread)
    among, with_y = scaled[1:, 1:], scaled[1:, 0]
    if np.linalg.eigvalsh(among)[0] < DEPENDENT:
        return None
    weights = np.linalg.solve(among, with_y)
    r2 = float(min(1.0, weights @ with_y))
    error = np.sqrt((1 - r2) / df * np.diag(np.linalg.inv(among)))
    unit = spread[0] / spread[1:]
    return [(float(w * u), float(e * u), float(w), r2) for w, e, u in zip(weights, error, unit)]
