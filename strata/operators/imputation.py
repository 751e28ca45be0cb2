"""Multiple imputation by chained equations with predictive mean matching, and pooling.

All ``m`` imputations run side by side as stacked copies of the rows tagged
``imp``, so every step is one grouped Spark job whatever ``m`` is.  In each
sweep every column with missing values is regressed on the other columns over
the rows where it is observed (cross-products aggregated per imputation, the
small normal equations solved per imputation).  Observed rows are predicted with
the fitted coefficients and missing ones with coefficients drawn around them, so
that the imputations differ by what the data leave open.  Each missing value
takes the observed value of one of the rows with the closest predictions.
Estimates from the completed data sets are pooled with Rubin's rules:
total variance ``W + (1 + 1/m) B``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.cleaning import with_global_stats
from strata.session import ensure_checkpoint_dir

# The stacked table is written to the checkpoint folder after this many columns, which keeps its lineage short.
CHECKPOINT_EVERY = 10


def fit_and_draw(xx: np.ndarray, xy: np.ndarray, yy: float, n: int,
                 rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares coefficients and one draw from their posterior under a flat prior.

    Directions that the rows do not determine stay at zero in both.
    """
    scale = np.sqrt(np.where(np.diag(xx) > 0, np.diag(xx), 1.0))
    values, vectors = np.linalg.eigh(xx / np.outer(scale, scale))
    kept = values > 1e-10 * values.max(initial=0.0)
    values, vectors = values[kept], vectors[:, kept]
    fitted = vectors @ ((vectors.T @ (xy / scale)) / values) / scale
    left = max(yy - fitted @ xy, 0.0)
    sigma = np.sqrt(left / rng.chisquare(max(n - len(values), 1)))
    noise = vectors @ (rng.standard_normal(len(values)) / np.sqrt(values)) / scale
    return fitted, fitted + sigma * noise


def _predictions(df: DataFrame, target: str, others: list[str], m: int, seeds: list[int]) -> Column:
    """Predicted ``target``: fitted coefficients for observed rows, drawn ones for missing rows."""
    values = [F.lit(1.0), *[F.col(c) for c in others]]
    q = len(values)
    pairs = [(i, j) for i in range(q) for j in range(i, q)]
    y = F.col(target)
    sums = df.where(~F.col(f"_miss_{target}")).groupBy("imp").agg(
        F.count(F.lit(1)), F.sum(y * y), F.array(*[F.sum(v * y) for v in values]),
        F.array(*[F.sum(values[i] * values[j]) for i, j in pairs])).collect()
    table = np.zeros((2 * m, q))
    for imp, n, yy, xy, upper in sums:
        xx = np.zeros((q, q))
        for (i, j), v in zip(pairs, upper):
            xx[i, j] = xx[j, i] = v
        table[2 * imp], table[2 * imp + 1] = fit_and_draw(xx, np.array(xy), yy, n, np.random.default_rng([*seeds, imp]))
    line = F.col("imp") * 2 + F.col(f"_miss_{target}").cast("int")
    total = F.lit(0.0)
    for k, v in enumerate(values):
        total = total + F.array(*[F.lit(float(b)) for b in table[:, k]])[line] * v
    return total


def _closest_donor(target: str, id_cols: list[str], donors: int, seeds: list[int]) -> Column:
    """The observed value of one of the ``donors`` rows whose predictions are closest to the row's own."""
    order = ", ".join(f"`{c}`" for c in ["_pred", *id_cols])
    donor = f"if(`_miss_{target}`, null, struct(_pred as p, `{target}` as v))"
    around = F.array(*[
        F.expr(f"{side}({donor}, {k}) ignore nulls over (partition by imp, _bucket order by {order})")
        for side in ("lag", "lead") for k in range(1, donors + 1)])
    present = F.filter(around, lambda d: d.isNotNull())
    by_distance = F.sort_array(F.transform(present, lambda d: F.struct(F.abs(d["p"] - F.col("_pred")), d["v"].alias("v"))))
    closest = F.slice(by_distance, 1, donors)
    pick = F.pmod(F.xxhash64(*[F.lit(s) for s in seeds], F.col("imp"), *id_cols), F.greatest(F.size(closest), F.lit(1)))
    return F.try_element_at(closest, (pick + 1).cast("int"))["v"]


def mice_pmm(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str], m: int = 5, sweeps: int = 5,
             donors: int = 5, seed: int = 1, rows_per_bucket: int = 200_000) -> DataFrame:
    """``m`` completed copies of ``df`` (column ``imp``) with ``cols`` imputed by PMM.

    ``id_cols`` identify a row.  A column without any observed value stays null.
    Rows are ordered by prediction inside buckets of about ``rows_per_bucket``
    rows, so that no task sorts more; a row at the edge of a bucket finds its
    donors on the bucket's side of the edge.
    """
    cols, id_cols = list(cols), list(id_cols)
    ensure_checkpoint_dir(df.sparkSession)
    base = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in cols])
    base = base.withColumns({f"_miss_{c}": F.col(c).isNull() for c in cols}).persist(StorageLevel.MEMORY_AND_DISK)
    means = base.agg(F.count(F.lit(1)).alias("_rows"), *[F.avg(c).alias(f"_mean_{c}") for c in cols],
                     *[F.count(c).alias(f"_n_{c}") for c in cols])
    found = means.first()
    n = found["_rows"]
    usable = [c for c in cols if found[f"_n_{c}"]]
    filled = with_global_stats(base, means.select(*[f"_mean_{c}" for c in cols]))
    filled = filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in cols}).drop(
        *[f"_mean_{c}" for c in cols])
    # One stacked copy per imputation: an explode of the imputation ids, no join.
    current = filled.withColumn("imp", F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).persist(
        StorageLevel.MEMORY_AND_DISK)
    older, buckets = [base], -(-n // rows_per_bucket)
    steps = [(sweep, i, c) for sweep in range(sweeps) for i, c in enumerate(cols) if 0 < found[f"_n_{c}"] < n]
    for step, (sweep, i, c) in enumerate(steps, 1):
        seeds = [seed, sweep, i]
        # The sums behind the predictions are the job that computes and stores the current table.
        scored = current.withColumn("_pred", _predictions(current, c, [o for o in usable if o != c], m, seeds))
        while older:
            older.pop().unpersist()
        edges = [] if buckets < 2 else scored.agg(F.percentile_approx(
            "_pred", [k / buckets for k in range(1, buckets)], 10 * buckets)).first()[0]
        bucket = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e < F.col("_pred"))) if edges else F.lit(0)
        donor = _closest_donor(c, id_cols, donors, seeds)
        chosen = scored.withColumn("_bucket", bucket).withColumn("_donor", donor)
        imputed = chosen.withColumn(c, F.when(F.col(f"_miss_{c}"), F.coalesce("_donor", c)).otherwise(F.col(c))).drop(
            "_pred", "_bucket", "_donor")
        older.append(current)
        current = imputed.checkpoint() if step % CHECKPOINT_EVERY == 0 else imputed.persist(StorageLevel.MEMORY_AND_DISK)
    return current.drop(*[f"_miss_{c}" for c in cols])


def pool_estimates(coef: DataFrame, m: int) -> DataFrame:
    """Rubin's rules over per-imputation ``term``, ``estimate`` and ``std_error``."""
    agg = coef.groupBy("term").agg(
        F.avg("estimate").alias("estimate"),
        F.avg(F.col("std_error") * F.col("std_error")).alias("within_var"),
        F.coalesce(F.var_samp("estimate"), F.lit(0.0)).alias("between_var"),
        F.max("n_obs").alias("n_obs"),
    )
    total = F.col("within_var") + (1 + 1.0 / m) * F.col("between_var")
    return agg.select("term", "estimate", F.sqrt(total).alias("std_error"), "within_var", "between_var",
                      F.lit(m).alias("n_imputations"), "n_obs")
