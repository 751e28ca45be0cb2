"""Ordinary least squares with classical, HC3 and cluster-robust errors.

All row-level work is Spark aggregation: one pass for the means, one for the
centred cross-products, one residual pass for the error sums.  Only the
p x p matrices per group are solved, inside ``applyInPandas`` on the one-row
aggregates, so a per-group fit (one model per venue, say) scales with the
number of groups as well as with the rows.

Centring keeps the cross-product matrix well conditioned: with
``z = x - mean(x)`` the design ``[1, z]`` has a block-diagonal ``Z'Z`` and the
intercept of the original design follows from ``b0 = mean(y) - mean(x) b``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.distributions import chi2_sf, f_sf, t_two_sided_p
from strata.session import materialize

_ONE_GROUP = "_strata_one_group"


def _upper_pairs(p: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(p) for j in range(i, p)]


def _sym_from_upper(values: Sequence[float], p: int) -> np.ndarray:
    m = np.zeros((p, p))
    for (i, j), v in zip(_upper_pairs(p), values):
        m[i, j] = m[j, i] = v
    return m


def _solve_centred(n: int, mean: np.ndarray, y_mean: float, czz: np.ndarray, czy: np.ndarray,
                   tol: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients (intercept first) and inverse of the centred cross-products.

    None when the rows do not exceed the coefficients or the design is rank-deficient.
    """
    p = len(mean)
    if n <= p + 1:
        return None
    if p == 0:
        return np.array([y_mean]), czz
    scale = np.sqrt(np.clip(np.diag(czz), 0, None))
    if np.any(scale <= 0) or not np.all(np.isfinite(czz)):
        return None
    if np.linalg.eigvalsh(czz / np.outer(scale, scale)).min() <= tol:
        return None
    inverse = np.linalg.inv(czz)
    slopes = inverse @ czy
    return np.concatenate([[y_mean - mean @ slopes], slopes]), inverse


class OlsFit:
    """A least-squares fit of ``y`` on ``xs`` plus an intercept, per group of ``keys``."""

    def __init__(self, df: DataFrame, y: str, xs: Sequence[str], keys: Sequence[str] = (),
                 carry: Sequence[str] = (), rank_tol: float = 1e-10):
        self.y = y
        self.xs = list(xs)
        self.keys = list(keys)
        self.gcols = self.keys or [_ONE_GROUP]
        self.p = len(self.xs)
        self.rank_tol = rank_tol
        xcols = [f"_x{j}" for j in range(self.p)]
        self._xcols = xcols
        group_exprs = [F.col(k) for k in self.keys] if self.keys else [F.lit(0).alias(_ONE_GROUP)]
        carry = [c for c in carry if c not in self.keys]
        self.carry = carry
        selected = df.select(
            *group_exprs,
            *[F.col(c) for c in carry],
            F.col(y).cast("double").alias("_y"),
            *[F.col(x).cast("double").alias(xc) for x, xc in zip(self.xs, xcols)],
        )
        complete = F.lit(True)
        for c in ["_y", *xcols]:
            complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
        for k in self.keys:
            complete = complete & F.col(k).isNotNull()
        # The fit passes over the rows several times (means, cross-products,
        # residual sums); keeping them avoids recomputing the upstream plan.
        self.rows = materialize(selected.where(complete))
        model = self._solve()
        self.model = materialize(model) if self.keys else model

    def _per_group(self, table: DataFrame, fn, schema: T.StructType) -> DataFrame:
        """Run ``fn`` on each group's one-row aggregate.

        Per-group fits run in ``applyInPandas`` so groups spread over tasks; a
        single fit's aggregate is one row of p x p numbers and is solved in
        the driver process directly.
        """
        if self.keys:
            return table.groupBy(*self.gcols).applyInPandas(fn, schema)
        spark = table.sparkSession
        return spark.createDataFrame(fn(table.toPandas()), schema)

    def _attach(self, table: DataFrame) -> DataFrame:
        """The rows beside their group's line of ``table``.

        Without keys there is one line of a few numbers; it enters the plan as
        literals, because a join would send every row to the task of one key.
        """
        if self.keys:
            return self.rows.join(table, self.gcols)
        line = table.drop(*self.gcols)
        found = line.head(1)
        rows = self.rows if found else self.rows.where(F.lit(False))
        return rows.withColumns({
            f.name: F.lit(found[0][f.name] if found else None).cast(f.dataType) for f in line.schema.fields})

    # -- fitting -----------------------------------------------------------
    def _solve(self) -> DataFrame:
        p, xcols, g = self.p, self._xcols, self.gcols
        means = self.rows.groupBy(*g).agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("_y").alias("_my"),
            *[F.avg(c).alias(f"_m{j}") for j, c in enumerate(xcols)],
        )
        centred = self._attach(means).select(
            *g,
            "_n",
            "_my",
            *[F.col(f"_m{j}") for j in range(p)],
            (F.col("_y") - F.col("_my")).alias("_yc"),
            *[(F.col(c) - F.col(f"_m{j}")).alias(f"_z{j}") for j, c in enumerate(xcols)],
        )
        pairs = _upper_pairs(p)
        cp = centred.groupBy(*g).agg(
            F.first("_n").alias("_n"),
            F.first("_my").alias("_my"),
            F.array(*[F.first(f"_m{j}") for j in range(p)] or [F.lit(None).cast("double")]).alias("_mean"),
            F.array(*[F.sum(F.col(f"_z{i}") * F.col(f"_z{j}")) for i, j in pairs]
                    or [F.lit(None).cast("double")]).alias("_czz"),
            F.array(*[F.sum(F.col(f"_z{j}") * F.col("_yc")) for j in range(p)]
                    or [F.lit(None).cast("double")]).alias("_czy"),
            F.sum(F.col("_yc") * F.col("_yc")).alias("_tss"),
        )
        key_fields = [self.rows.schema[c] for c in g]
        schema = T.StructType(key_fields + [
            T.StructField("_n", T.LongType()),
            T.StructField("_ok", T.BooleanType()),
            T.StructField("_my", T.DoubleType()),
            T.StructField("_tss", T.DoubleType()),
            T.StructField("_mean", T.ArrayType(T.DoubleType())),
            T.StructField("_beta", T.ArrayType(T.DoubleType())),
            T.StructField("_cinv", T.ArrayType(T.DoubleType())),
        ])
        tol = self.rank_tol

        def solve(pdf: pd.DataFrame) -> pd.DataFrame:
            out = []
            for _, r in pdf.iterrows():
                n = int(r["_n"])
                mean = np.array(r["_mean"][:p], dtype=float)
                found = _solve_centred(n, mean, float(r["_my"]), _sym_from_upper(r["_czz"], p),
                                       np.array(r["_czy"][:p], dtype=float), tol)
                beta, cinv = found or (np.full(p + 1, np.nan), np.full((p, p), np.nan))
                row = {k: r[k] for k in g}
                row.update(_n=n, _ok=found is not None, _my=float(r["_my"]), _tss=float(r["_tss"]),
                           _mean=mean.tolist(), _beta=beta.tolist(), _cinv=cinv.reshape(-1).tolist())
                out.append(row)
            return pd.DataFrame(out, columns=[f.name for f in schema.fields])

        return self._per_group(cp, solve, schema)

    # -- residual pass -----------------------------------------------------
    def _fitted_rows(self) -> DataFrame:
        """Rows joined to their group's model with centred terms, fitted value, residual and leverage."""
        p, g = self.p, self.gcols
        ok = self.model.where("_ok")
        r = self._attach(ok)
        fitted = F.col("_beta")[0]
        for j in range(p):
            fitted = fitted + F.col("_beta")[j + 1] * F.col(f"_x{j}")
        r = r.select(
            *r.columns,
            *[(F.col(f"_x{j}") - F.col("_mean")[j]).alias(f"_z{j}") for j in range(p)],
            fitted.alias("_fit"),
        )
        if p:
            # Leverage h = 1/n + z' C^-1 z, as array expressions so the plan
            # stays small however many terms the model has.
            z = F.array(*[F.col(f"_z{j}") for j in range(p)])
            idx = F.sequence(F.lit(0), F.lit(p - 1))
            quad = F.aggregate(
                idx, F.lit(0.0),
                lambda acc, i: acc + z[i] * F.aggregate(
                    idx, F.lit(0.0), lambda a2, j: a2 + F.col("_cinv")[i * p + j] * z[j]),
            )
            lev = 1.0 / F.col("_n") + quad
        else:
            lev = 1.0 / F.col("_n")
        return r.withColumn("_e", F.col("_y") - F.col("_fit")).withColumn("_h", lev)

    def residuals(self) -> DataFrame:
        """The rows used in the fit with ``fitted`` and ``residual``, keys and carried columns kept."""
        r = self._fitted_rows()
        return r.select(*self.keys, *self.carry,
                        F.col("_y").alias(self.y),
                        *[F.col(f"_x{j}").alias(x) for j, x in enumerate(self.xs)],
                        F.col("_fit").alias("fitted"), F.col("_e").alias("residual"))

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with the fitted equation's value; null where a term is, and for every row without a fit.

        For fits without keys, whose coefficients enter the plan as literals.
        """
        if self.keys:
            raise ValueError("predictions need a fit without keys")
        found = self.model.where("_ok").head(1)
        if not found:
            return df.withColumn(name, F.lit(None).cast("double"))
        value = F.lit(found[0]["_beta"][0])
        for x, b in zip(self.xs, found[0]["_beta"][1:]):
            value = value + F.lit(b) * F.nullif(F.col(x).cast("double"), F.lit(float("nan")))
        return df.withColumn(name, value)

    # -- coefficient table ---------------------------------------------------
    def coefficients(self, hc3: bool = False, cluster: str | None = None) -> DataFrame:
        """One row per group and term: estimate, classical, HC3 and clustered errors, t and p."""
        p, g = self.p, self.gcols
        q = p + 1
        pairs = _upper_pairs(q)
        r = self._fitted_rows()
        z = [F.lit(1.0)] + [F.col(f"_z{j}") for j in range(p)]
        r = r.withColumn("_w", (F.col("_e") * F.col("_e")) / ((1 - F.col("_h")) * (1 - F.col("_h"))))
        w = F.col("_w")
        aggs = [F.sum(F.col("_e") * F.col("_e")).alias("_ssr")]
        if hc3:
            aggs.append(F.array(*[F.sum(w * z[i] * z[j]) for i, j in pairs]).alias("_hc3"))
        stats = r.groupBy(*g).agg(*aggs)
        if cluster is not None:
            if cluster not in self.carry and cluster not in self.keys:
                raise ValueError("the cluster column must be carried into the fit")
            per = r.groupBy(*g, cluster).agg(*[F.sum(F.col("_e") * z[j]).alias(f"_s{j}") for j in range(q)])
            cl = per.groupBy(*g).agg(
                F.count(F.lit(1)).alias("_g"),
                F.array(*[F.sum(F.col(f"_s{i}") * F.col(f"_s{j}")) for i, j in pairs]).alias("_cl"),
            )
            stats = stats.join(cl, g)
        table = self.model.where("_ok").join(stats, g)
        key_fields = [self.rows.schema[c] for c in self.keys]
        terms = ["intercept", *self.xs]
        schema = T.StructType(key_fields + [
            T.StructField("term", T.StringType()),
            T.StructField("estimate", T.DoubleType()),
            T.StructField("std_error", T.DoubleType()),
            T.StructField("t_value", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
            T.StructField("hc3_std_error", T.DoubleType()),
            T.StructField("cluster_std_error", T.DoubleType()),
            T.StructField("n_obs", T.LongType()),
            T.StructField("n_clusters", T.LongType()),
        ])
        keys = self.keys
        use_cluster = cluster is not None

        def finish(pdf: pd.DataFrame) -> pd.DataFrame:
            out = []
            for _, r_ in pdf.iterrows():
                n = int(r_["_n"])
                mean = np.array(r_["_mean"][:p], dtype=float)
                ci = np.array(r_["_cinv"][: p * p], dtype=float).reshape(p, p) if p else np.zeros((0, 0))
                a = np.zeros((q, q))
                a[0, 0] = 1.0 / n
                a[1:, 1:] = ci
                tmat = np.eye(q)
                tmat[0, 1:] = -mean
                dof = n - q
                ssr = float(r_["_ssr"])
                sigma2 = ssr / dof if dof > 0 else float("nan")
                v_cl = tmat @ (sigma2 * a) @ tmat.T
                v_hc3 = v_clu = None
                if hc3:
                    meat = _sym_from_upper(r_["_hc3"], q)
                    v_hc3 = tmat @ a @ meat @ a @ tmat.T
                n_groups = None
                if use_cluster:
                    n_groups = int(r_["_g"])
                    meat = _sym_from_upper(r_["_cl"], q)
                    scale = (n_groups / (n_groups - 1)) * ((n - 1) / (n - q)) if n_groups > 1 and dof > 0 else float("nan")
                    v_clu = scale * (tmat @ a @ meat @ a @ tmat.T)
                beta = r_["_beta"]
                for j, term in enumerate(terms):
                    se = math.sqrt(v_cl[j, j]) if v_cl[j, j] >= 0 else float("nan")
                    t = beta[j] / se if se and se > 0 else float("nan")
                    row = {k: r_[k] for k in keys}
                    row.update(
                        term=term, estimate=float(beta[j]), std_error=se, t_value=t,
                        p_value=t_two_sided_p(t, dof) if dof > 0 else float("nan"),
                        hc3_std_error=math.sqrt(v_hc3[j, j]) if v_hc3 is not None and v_hc3[j, j] >= 0 else None,
                        cluster_std_error=math.sqrt(v_clu[j, j]) if v_clu is not None and v_clu[j, j] >= 0 else None,
                        n_obs=n, n_clusters=n_groups,
                    )
                    out.append(row)
            return pd.DataFrame(out, columns=[f.name for f in schema.fields])

        return self._per_group(table, finish, schema)

    # -- fit summary ----------------------------------------------------------
    def summary(self, order_by: Sequence[str] | None = None) -> DataFrame:
        """Per group: R squared, F test, likelihood, information criteria, residual moments, Durbin-Watson."""
        g, q = self.gcols, self.p + 1
        r = self._fitted_rows()
        aggs = [
            F.sum(F.col("_e") * F.col("_e")).alias("_ssr"),
            F.avg("_e").alias("_em"),
        ]
        stats = r.groupBy(*g).agg(*aggs)
        cent = r.join(stats.select(*g, "_em"), g).withColumn("_d", F.col("_e") - F.col("_em"))
        moments = cent.groupBy(*g).agg(
            F.avg(F.pow("_d", 2)).alias("_m2"),
            F.avg(F.pow("_d", 3)).alias("_m3"),
            F.avg(F.pow("_d", 4)).alias("_m4"),
        )
        stats = stats.join(moments, g)
        if order_by:
            w = Window.partitionBy(*g).orderBy(*order_by)
            dw = r.withColumn("_de", F.col("_e") - F.lag("_e").over(w)).groupBy(*g).agg(
                F.sum(F.col("_de") * F.col("_de")).alias("_dsq"))
            stats = stats.join(dw, g)
        else:
            stats = stats.withColumn("_dsq", F.lit(None).cast("double"))
        t = self.model.where("_ok").join(stats, g)
        n = F.col("_n").cast("double")
        ssr = F.col("_ssr")
        r2 = 1 - ssr / F.col("_tss")
        ll = -n / 2 * (F.lit(math.log(2 * math.pi)) + F.log(ssr / n) + 1)
        skew = F.col("_m3") / F.pow("_m2", 1.5)
        kurt = F.col("_m4") / F.pow("_m2", 2)
        out = t.select(
            *self.keys,
            F.col("_n").alias("n_obs"),
            r2.alias("r_squared"),
            (1 - (1 - r2) * (n - 1) / (n - q)).alias("adj_r_squared"),
            (((F.col("_tss") - ssr) / (q - 1)) / (ssr / (n - q))).alias("f_stat"),
            F.lit(q - 1).alias("_df1"),
            (n - q).alias("_df2"),
            ll.alias("log_likelihood"),
            (-2 * ll + 2 * q).alias("aic"),
            (-2 * ll + q * F.log(n)).alias("bic"),
            skew.alias("skew"),
            kurt.alias("kurtosis"),
            (n / 6 * (skew * skew + (kurt - 3) * (kurt - 3) / 4)).alias("jarque_bera"),
            (F.col("_dsq") / ssr).alias("durbin_watson"),
        )
        return out.withColumn("f_p_value", _f_sf_udf(F.col("f_stat"), F.col("_df1"), F.col("_df2"))).select(
            *self.keys, "n_obs", "r_squared", "adj_r_squared", "f_stat", "f_p_value", "log_likelihood",
            "aic", "bic", "skew", "kurtosis", "jarque_bera", "durbin_watson")


@F.pandas_udf(T.DoubleType())
def _f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_sf(a, b, c) if pd.notna(a) else None for a, b, c in zip(f, d1, d2)], dtype="float64")


def ols_fit(df: DataFrame, y: str, xs: Sequence[str], keys: Sequence[str] = (),
            carry: Sequence[str] = ()) -> OlsFit:
    """Fit ``y ~ 1 + xs`` per group of ``keys`` over rows where response and terms are present."""
    return OlsFit(df, y, xs, keys, carry)


def assumption_checks(fit: OlsFit) -> DataFrame:
    """Checks of a fit without keys: one row per test and term, none without a fit.

    ``collinearity`` gives each term's variance inflation factor, which the
    diagonals of the centred cross-products and of their inverse multiply to.
    ``equal_variance`` is the Breusch-Pagan test in its studentised form, from
    a second fit of the squared residuals on the same terms.  ``normal_errors``
    is the Jarque-Bera test.  A statistic that would divide by zero is null.
    """
    spark = fit.rows.sparkSession
    schema = "test string, term string, statistic double, p_value double"
    found = fit.model.where("_ok").head(1)
    if not found:
        return spark.createDataFrame([], schema)
    n, p = found[0]["_n"], fit.p
    inverse = np.array(found[0]["_cinv"]).reshape(p, p)
    residuals = fit.residuals().withColumn("_e2", F.col("residual") * F.col("residual"))
    squares = ols_fit(residuals, "_e2", fit.xs)
    spread = fit.rows.agg(*[F.var_pop(f"_x{j}") for j in range(p)]).first()
    rows = [("collinearity", x, float(n * spread[j] * inverse[j, j]), None) for j, x in enumerate(fit.xs)]
    second = squares.model.where("_ok").head(1)
    total = second[0]["_tss"] if second else 0.0
    left = squares.residuals().agg(F.sum(F.col("residual") * F.col("residual"))).first()[0] if total > 0 else None
    variance = n * (1 - left / total) if total > 0 else None
    mean = residuals.agg(F.avg("residual")).first()[0]
    d = F.col("residual") - F.lit(mean)
    m2, m3, m4 = residuals.agg(F.avg(d * d), F.avg(d * d * d), F.avg(d * d * d * d)).first()
    normal = n / 6 * (m3 ** 2 / m2 ** 3 + (m4 / m2 ** 2 - 3) ** 2 / 4) if m2 > 0 else None
    for test, value, dof in (("equal_variance", variance, p), ("normal_errors", normal, 2)):
        rows.append((test, "all", value, None if value is None else chi2_sf(value, dof)))
    return spark.createDataFrame(rows, schema)


def expanding_ols(df: DataFrame, y: str, xs: Sequence[str], key: str, period: Column, order: str,
                  rank_tol: float = 1e-10) -> DataFrame:
    """Predict each complete row of a period with the fit on the key's rows of all earlier periods.

    Adds ``n_train`` (the number of earlier rows) and ``predicted``, which is null when
    they do not exceed the coefficients or their design is rank-deficient.  Rows are
    reduced to one line of cross-products per key and period, and running sums of
    those lines give every fit, so the work does not grow with the number of fits.
    Values are measured from the key's first row by ``order``, which keeps the sums
    well conditioned without using anything later than the fit.
    """
    p = len(xs)
    cols = [*xs, y]
    values = F.array(*[F.col(c).cast("double") for c in cols])
    rows = materialize(df.withColumns({"_v": values, "_period": period}).where(
        F.col(key).isNotNull() & F.forall("_v", lambda v: v.isNotNull() & ~F.isnan(v))))
    origin = rows.groupBy(key).agg(F.min(F.struct(order, "_v"))["_v"].alias("_o"))
    shifted = rows.join(origin, key).select(
        key, "_period", "_o", F.zip_with("_v", "_o", lambda a, b: a - b).alias("_d"))
    pairs = _upper_pairs(p + 1)
    d = F.col("_d")
    sums = {"_n": F.lit(1.0)} | {f"_s{i}": d[i] for i in range(p + 1)} | {
        f"_c{i}_{j}": d[i] * d[j] for i, j in pairs}
    lines = shifted.groupBy(key, "_period").agg(
        F.first("_o").alias("_o"), *[F.sum(e).alias(name) for name, e in sums.items()])
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    running = lines.select(key, "_period", "_o", F.array(
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0.0)) for name in sums]).alias("_sums"))
    schema = T.StructType([running.schema[key], running.schema["_period"], T.StructField("n_train", T.LongType()),
                           T.StructField("_beta", T.ArrayType(T.DoubleType()))])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fits = []
            for origin_values, total in zip(pdf["_o"], pdf["_sums"]):
                n = int(total[0])
                mean = total[1:p + 2] / max(n, 1)
                centred = _sym_from_upper(total[p + 2:], p + 1) - n * np.outer(mean, mean)
                # Rounding leaves a trace of spread in a term that never varied.
                constant = np.diag(centred) <= 1e-12 * np.array(
                    [total[p + 2 + k] for k, (i, j) in enumerate(pairs) if i == j])
                mean = mean + origin_values
                found = None if constant[:p].any() else _solve_centred(
                    n, mean[:p], mean[p], centred[:p, :p], centred[:p, p], rank_tol)
                fits.append((n, found[0].tolist() if found else None))
            yield pdf[[key, "_period"]].assign(
                n_train=[n for n, _ in fits], _beta=[b for _, b in fits])

    models = running.mapInPandas(solve, schema)
    predicted = F.col("_beta")[0]
    for j in range(p):
        predicted = predicted + F.col("_beta")[j + 1] * F.col("_v")[j]
    return rows.join(models, [key, "_period"]).withColumn("predicted", predicted).drop("_v", "_period", "_beta")
