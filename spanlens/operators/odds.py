"""Logistic regression without a penalty, with confidence limits, from distributed sums."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The fit ends when no coefficient moves by this much; one that still moves after so many steps has no end.
TOLERANCE, STEPS = 1e-9, 60


def _moments(rows: DataFrame, terms: Sequence[str], hit: str, at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and negated second derivatives at some coefficients, in one aggregate."""
    x = [F.col(t) for t in terms]
    odds: Column = reduce(add, [F.lit(float(b)) * c for b, c in zip(at, x)])
    share = 1 / (1 + F.exp(-odds))
    # log(1 + e^z) without overflow
    likelihood = F.when(F.col(hit), odds).otherwise(0) - F.greatest(odds, F.lit(0.0)) - F.log1p(F.exp(-F.abs(odds)))
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = rows.agg(
        F.sum(likelihood),
        *[F.sum((F.col(hit).cast("double") - share) * c) for c in x],
        *[F.sum(share * (1 - share) * x[i] * x[j]) for i, j in pairs],
    ).first()
    curve = np.zeros((len(x), len(x)))
    for (i, j), value in zip(pairs, sums[1 + len(x) :]):
        curve[i, j] = curve[j, i] = value
    return sums[0], np.array(sums[1 : 1 + len(x)]), curve


def fit_odds(rows: DataFrame, terms: Sequence[str], hit: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients of greatest likelihood and their standard errors; None without a unique finite maximum.

    Newton's method; each step is one aggregate over all rows, and only its sums reach the driver.
    """
    if rows.isEmpty():
        return None
    at, step, best = np.zeros(len(terms)), np.zeros(len(terms)), -np.inf
    for _ in range(STEPS):
        likelihood, slope, curve = _moments(rows, terms, hit, at)
        if likelihood < best - 1e-9 * abs(best):
            step = step / 2
            at = at - step
            continue
        if not np.isfinite(curve).all() or np.linalg.cond(curve) > 1e13:
            return None
        if len(step) and np.abs(step).max() < TOLERANCE and np.isfinite(best):
            return at, np.sqrt(np.diag(np.linalg.inv(curve)))
        best, step = likelihood, np.linalg.solve(curve, slope)
        at = at + step
    return None
