"""Multiple imputation: spread between imputations, donors, and columns without values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.imputation import fit_and_draw, mice_pmm, pool_estimates
from strata.operators.regression import ols_fit


def _sums(x, y):
    return x.T @ x, x.T @ y, float(y @ y), len(y)


def test_drawn_coefficients_spread_like_their_covariance():
    rng = np.random.default_rng(2)
    x = np.column_stack([np.ones(80), rng.normal(5, 2, 80), rng.normal(0, 40, 80)])
    y = x @ [1, 2, 3] + rng.normal(0, 4, 80)
    fitted = np.linalg.lstsq(x, y, rcond=None)[0]
    draws = [fit_and_draw(*_sums(x, y), np.random.default_rng(i)) for i in range(4000)]
    assert draws[0][0] == pytest.approx(fitted)
    sigma2 = ((y - x @ fitted) ** 2).sum() / 77
    want = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    assert np.std([d for _, d in draws], axis=0) == pytest.approx(want, rel=0.06)
    twice = np.column_stack([x, x[:, 1]])  # a repeated column leaves the prediction as it is
    assert twice @ fit_and_draw(*_sums(twice, y), np.random.default_rng(0))[0] == pytest.approx(x @ fitted)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 150])
def test_pooled_errors_count_what_missing_values_leave_open(spark, rows_per_bucket):
    """With only the response missing, imputation adds no knowledge: pooled errors equal those of complete rows."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=600)
    y = 1 + 2 * x + rng.normal(size=600)
    gone = rng.random(600) < 0.7
    df = spark.createDataFrame([(i, float(a), None if g else float(b), None) for i, (a, b, g) in enumerate(zip(x, y, gone))],
                               "id long, x double, y double, nothing double")
    m = 40
    done = mice_pmm(df, ["x", "y", "nothing"], ["id"], m=m, sweeps=1, rows_per_bucket=rows_per_bucket).persist()
    assert done.count() == 600 * m and done.where("y is null or nothing is not null").count() == 0
    observed = {float(b) for b, g in zip(y, gone) if not g}
    assert {r["y"] for r in done.select("y").distinct().collect()} <= observed
    assert done.join(df.where("y is not null").select("id", F.col("y").alias("was")), "id").where("y != was").count() == 0
    pooled = {r["term"]: r for r in pool_estimates(ols_fit(done, "y", ["x"], keys=["imp"]).coefficients(), m).collect()}
    complete = {r["term"]: r for r in ols_fit(df, "y", ["x"]).coefficients().collect()}
    for term in ("intercept", "x"):
        assert pooled[term]["estimate"] == pytest.approx(complete[term]["estimate"], abs=2 * complete[term]["std_error"])
        # Without drawn coefficients the ratio would be about 0.7.
        assert 0.82 < pooled[term]["std_error"] / complete[term]["std_error"] < 1.25
