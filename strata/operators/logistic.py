"""Ridge-penalised logistic regression by Newton's method on aggregated sums.

Each step is one aggregation over the rows: the loss, the gradient and the
curvature at the current coefficients, a few numbers whatever the row count.
Only these sums reach the driver process, which solves the small system.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _linear(xs: Sequence[str], coef: np.ndarray) -> Column:
    score = F.lit(float(coef[0]))
    for x, b in zip(xs, coef[1:]):
        score = score + F.lit(float(b)) * F.col(x)
    return score


def logistic_probability(xs: Sequence[str], coef: np.ndarray) -> Column:
    """Fitted probability of class 1; ``coef`` holds the intercept first."""
    return 1.0 / (1.0 + F.exp(-_linear(xs, coef)))


def logistic_fit(df: DataFrame, y: str, xs: Sequence[str], penalty: float = 1.0, tol: float = 1e-10,
                 max_steps: int = 100) -> np.ndarray | None:
    """Coefficients (intercept first) that minimise the summed log loss plus
    ``penalty / 2`` times the squared slopes.

    ``y`` is 0 or 1 and no column may hold nulls.  The intercept is not
    penalised.  Returns None when there are no rows or all have the same class,
    where no finite intercept exists.  ``df`` is read once a step, so pass a
    stored table.
    """
    xs = list(xs)
    q = len(xs) + 1
    pairs = [(i, j) for i in range(q) for j in range(i, q)]
    z = [F.lit(1.0), *[F.col(x) for x in xs]]
    n, positives = df.agg(F.count(F.lit(1)), F.sum(F.col(y).cast("long"))).first()
    if not n or positives in (0, n):
        return None
    ridge = np.array([0.0] + [penalty] * len(xs))

    def sums(coef: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        rows = df.withColumn("_s", _linear(xs, coef)).withColumn("_p", 1.0 / (1.0 + F.exp(-F.col("_s"))))
        loss = F.greatest("_s", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_s"))) - F.col(y) * F.col("_s")
        error, weight = F.col("_p") - F.col(y), F.col("_p") * (1.0 - F.col("_p"))
        got = rows.agg(F.sum(loss), *[F.sum(error * v) for v in z],
                       *[F.sum(weight * z[i] * z[j]) for i, j in pairs]).first()
        curvature = np.zeros((q, q))
        for (i, j), v in zip(pairs, got[1 + q:]):
            curvature[i, j] = curvature[j, i] = v
        return (got[0] + float(ridge @ coef ** 2) / 2, np.array(got[1:1 + q]) + ridge * coef,
                curvature + np.diag(ridge))

    coef = np.zeros(q)
    coef[0] = np.log(positives / (n - positives))
    loss, gradient, curvature = sums(coef)
    for _ in range(max_steps):
        step = np.linalg.solve(curvature, gradient)
        # Half the squared Newton decrement is the loss that is still to be gained.
        if gradient @ step / 2 <= tol * tol * max(1.0, loss):
            return coef
        size = 1.0
        while True:
            tried = coef - size * step
            found = sums(tried)
            if found[0] <= loss - 1e-4 * size * (gradient @ step) or size < 1e-8:
                break
            size /= 2
        if size < 1e-8:  # rounding hides any further gain
            return coef
        coef, (loss, gradient, curvature) = tried, found
    raise ArithmeticError(f"no convergence in {max_steps} steps")
