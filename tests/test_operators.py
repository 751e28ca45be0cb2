"""Operator edge cases on small frames built here, checked against hand-worked values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.functions.dates import holiday_table, parse_date, to_local_time
from strata.operators.cleaning import impute_group_mean, quantile_bin_and_clip
from strata.operators.quantiles import exact_quantiles
from strata.operators.regression import ols_fit
from strata.operators.sampling import holdout_split
from strata.operators.summaries import kernel_density
from strata.operators.timeseries import daily_window_means, interpolate_linear, named_span, trailing_day_mean


def _day(n: int) -> dt.date:
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def test_trailing_gap_mean(spark):
    rows = [("z", _day(d), float(v)) for d, v in [(0, 1), (1, 2), (180, 4), (181, 8), (190, 16)]]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    out = trailing_day_mean(df, ["k"], "d", "v", 189, 10, "m", "n").orderBy("d").collect()
    assert [r["m"] for r in out] == [None, None, 1.5, 1.5, 3.0]
    assert out[4]["n"] == 2


def test_rolling_left_closed_min_periods(spark):
    df = spark.createDataFrame([("a", _day(d), float(d)) for d in range(9)], "k string, d date, v double")
    out = daily_window_means(df, ["k"], "d", "v", [("m", 7, 1, 4)]).orderBy("d").collect()
    assert [r["m"] for r in out] == [None, None, None, None, 1.5, 2.0, 2.5, 3.0, 4.0]


def test_interpolate_limit_both_sides(spark):
    vals = [1.0] + [None] * 12 + [14.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(vals)], "k string, p int, v double")
    out = [r["v"] for r in interpolate_linear(df, ["k"], "p", ["v"], 5).orderBy("p").collect()]
    expected = [1, 2, 3, 4, 5, 6, None, None, 9, 10, 11, 12, 13, 14]
    assert out == [None if e is None else pytest.approx(float(e)) for e in expected]


def test_interpolate_ends(spark):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate([None, 2.0, None, 4.0, None])],
                               "k string, p int, v double")
    out = [r["v"] for r in interpolate_linear(df, ["k"], "p", ["v"], 5).orderBy("p").collect()]
    assert out == [2.0, 2.0, 3.0, 4.0, 4.0]


def test_quantile_bin_and_winsorize(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 2, 3, 4]], "x double")
    out = quantile_bin_and_clip(df, "x", 2, "b", None, None).orderBy("x").collect()
    assert [r["b"] for r in out] == [0, 0, 0, 0, 1, 1]
    df = spark.createDataFrame([(float(x),) for x in range(1, 101)], "x double")
    out = quantile_bin_and_clip(df, "x", None, None, (0.02, 0.98), "w").agg(F.min("w"), F.max("w")).first()
    assert out[0] == pytest.approx(2.98) and out[1] == pytest.approx(98.02)


def test_impute_group_mean_keeps_missing_groups(spark):
    rows = [("a", 1.0), ("a", None), ("b", None), (None, 5.0), (None, None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = impute_group_mean(df, "v", ["g"]).collect()
    got = sorted(((r["g"] or "~"), r["v"] if r["v"] is not None else -1) for r in out)
    assert got == sorted([("a", 1.0), ("a", 1.0), ("b", -1), ("~", 5.0), ("~", -1)])


def test_exact_quantiles_both_paths_agree(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=5000).round(2)
    df = spark.createDataFrame([(("hot" if i % 3 else "cold"), float(v)) for i, v in enumerate(values)],
                               "g string, v double")
    probs = [0.0, 0.02, 0.25, 0.5, 0.9, 1.0]
    small = {r["g"]: r for r in exact_quantiles(df, "v", probs, keys=["g"]).collect()}
    large = {r["g"]: r for r in exact_quantiles(df, "v", probs, keys=["g"], exact_limit=0, accuracy=200).collect()}
    for g in ("hot", "cold"):
        sel = np.sort(np.array([float(v) for i, v in enumerate(values) if (("hot" if i % 3 else "cold") == g)]))
        for i, p in enumerate(probs):
            want = float(np.quantile(sel, p))
            assert small[g][f"q{i}"] == pytest.approx(want)
            assert large[g][f"q{i}"] == pytest.approx(want)


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 200
    x1, x2 = rng.normal(size=n), rng.normal(size=n) * 10 + 1000
    g = rng.integers(0, 8, size=n)
    y = 1.5 + 2 * x1 - 0.3 * x2 + rng.normal(size=n)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(d)) for a, b, c, d in zip(y, x1, x2, g)],
                               "y double, x1 double, x2 double, g int")
    fit = ols_fit(df, "y", ["x1", "x2"], carry=["g"])
    coef = {r["term"]: r for r in fit.coefficients(hc3=True, cluster="g").collect()}
    X = np.column_stack([np.ones(n), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    xtx_inv = np.linalg.inv(X.T @ X)
    se = np.sqrt(np.diag(xtx_inv) * (e @ e) / (n - 3))
    h = np.einsum("ij,jk,ik->i", X, xtx_inv, X)
    hc3 = np.sqrt(np.diag(xtx_inv @ (X.T * (e ** 2 / (1 - h) ** 2)) @ X @ xtx_inv))
    meat = sum(np.outer(X[g == k].T @ e[g == k], X[g == k].T @ e[g == k]) for k in range(8))
    clu = np.sqrt(np.diag((8 / 7) * ((n - 1) / (n - 3)) * xtx_inv @ meat @ xtx_inv))
    for j, term in enumerate(["intercept", "x1", "x2"]):
        assert coef[term]["estimate"] == pytest.approx(beta[j], rel=1e-8)
        assert coef[term]["std_error"] == pytest.approx(se[j], rel=1e-6)
        assert coef[term]["hc3_std_error"] == pytest.approx(hc3[j], rel=1e-6)
        assert coef[term]["cluster_std_error"] == pytest.approx(clu[j], rel=1e-6)
    summ = fit.summary().first()
    ss_tot = ((y - y.mean()) ** 2).sum()
    assert summ["r_squared"] == pytest.approx(1 - (e @ e) / ss_tot, rel=1e-9)


def test_ols_rank_deficient_gives_no_rows(spark):
    df = spark.createDataFrame([(float(i), float(i), 2.0 * i) for i in range(10)], "y double, a double, b double")
    assert ols_fit(df, "y", ["a", "b"]).coefficients().count() == 0


def test_kernel_density_matches_brute_force(spark):
    values = np.array([1.0, 2.0, 2.0, 3.5, 7.0, 7.25])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    out = kernel_density(df, "v", 20).orderBy("grid_index").collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 20)
    want = [np.exp(-0.5 * ((x - values) / h) ** 2).sum() / math.sqrt(2 * math.pi) / (len(values) * h) for x in grid]
    assert [r["density"] for r in out] == pytest.approx(want)


def test_holidays_across_new_year(spark):
    df = spark.createDataFrame([(_d,) for _d in [dt.date(2021, 12, 20) + dt.timedelta(days=i) for i in range(17)]],
                               "d date")
    hol = holiday_table(df, "d")
    got = sorted(r["d"] for r in df.join(hol, df["d"] == hol["holiday_date"]).collect())
    assert got == [dt.date(2021, 12, 24), dt.date(2021, 12, 31)]


def test_strict_date_parsing(spark):
    df = spark.createDataFrame([("20200131",), ("2020013",), ("20201332",), (None,)], "s string")
    out = [r[0] for r in df.select(parse_date("s", "yyyyMMdd")).collect()]
    assert out == [dt.date(2020, 1, 31), None, None, None]


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 7, 1, 19, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(to_local_time(F.col("t"), "America/Los_Angeles")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == dt.datetime(2018, 7, 1, 12, 30)


def test_holdout_split_exact_size_and_stable(spark):
    rows = [(f"u{i % 37}", f"p{i}") for i in range(1003)] + [("u1", "p1")]  # one repeated row
    df = spark.createDataFrame(rows, "u string, p string")
    a = holdout_split(df, ["u", "p"], 0.1, 1, "test", "train")
    b = holdout_split(df.repartition(7).orderBy(F.rand(5)), ["u", "p"], 0.1, 1, "test", "train",
                      exact_limit=0, accuracy=50)
    assert a.where("split = 'test'").count() == math.ceil(0.1 * 1004)
    def key(r):
        return (r["u"], r["p"], r["split"])

    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))


def test_mice_keeps_observed_cells_and_fills_missing(spark):
    from strata.operators.imputation import mice_pmm, pool_estimates

    rng = np.random.default_rng(5)
    rows = []
    for i in range(60):
        a = float(rng.normal())
        b = 2 * a + float(rng.normal()) * 0.1
        rows.append((i, None if i % 7 == 0 else a, None if i % 11 == 0 else b))
    df = spark.createDataFrame(rows, "id long, a double, b double")
    out = mice_pmm(df, ["a", "b"], ["id"], m=2, sweeps=1)
    got = out.collect()
    assert len(got) == 120 and all(r["a"] is not None and r["b"] is not None for r in got)
    observed_a = {r[0]: r[1] for r in rows if r[1] is not None}
    for r in got:
        if r["id"] in observed_a:
            assert r["a"] == observed_a[r["id"]]
        else:
            assert r["a"] in set(observed_a.values())
    coef = spark.createDataFrame([("x", 1.0, 0.5, 10), ("x", 3.0, 0.5, 10)],
                                 "term string, estimate double, std_error double, n_obs long")
    pooled = pool_estimates(coef, 2).first()
    assert pooled["estimate"] == pytest.approx(2.0)
    assert pooled["std_error"] == pytest.approx(math.sqrt(0.25 + 1.5 * 2.0))


def test_ols_per_group_and_summary(spark):
    rng = np.random.default_rng(9)
    rows = []
    for g, slope in [(1, 2.0), (2, -1.0)]:
        for t in range(40):
            x = float(rng.normal())
            rows.append((g, t, x, 3.0 + slope * x + float(rng.normal()) * 0.5))
    df = spark.createDataFrame(rows, "g long, t int, x double, y double")
    fit = ols_fit(df, "y", ["x"], keys=["g"], carry=["t"])
    coef = {(r["g"], r["term"]): r for r in fit.coefficients().collect()}
    summ = {r["g"]: r for r in fit.summary(order_by=["t"]).collect()}
    for g in (1, 2):
        sub = sorted([r for r in rows if r[0] == g], key=lambda r: r[1])
        X = np.column_stack([np.ones(len(sub)), [r[2] for r in sub]])
        y = np.array([r[3] for r in sub])
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        e = y - X @ beta
        assert coef[(g, "x")]["estimate"] == pytest.approx(beta[1], rel=1e-9)
        assert coef[(g, "x")]["p_value"] < 1e-6
        assert summ[g]["durbin_watson"] == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e ** 2), rel=1e-9)
        assert 0 <= summ[g]["f_p_value"] < 1e-6


def test_t_and_f_tail_probabilities():
    from strata.functions.distributions import f_sf, t_two_sided_p

    assert t_two_sided_p(2.0, 10) == pytest.approx(0.073388, abs=1e-6)
    assert t_two_sided_p(1.959964, 1e7) == pytest.approx(0.05, abs=1e-5)
    assert f_sf(3.0, 2, 20) == pytest.approx(1.3 ** -10, rel=1e-9)  # closed form for two numerator degrees


def test_partial_dates_name_whole_spans():
    at = dt.datetime
    assert named_span("2016") == (at(2016, 1, 1), at(2017, 1, 1))
    assert named_span("2016-12") == (at(2016, 12, 1), at(2017, 1, 1))
    assert named_span("2016-02-29") == (at(2016, 2, 29), at(2016, 3, 1))
    assert named_span("2017-03-17 16") == (at(2017, 3, 17, 16), at(2017, 3, 17, 17))
    assert named_span("2017-03-17 23:59:59") == (at(2017, 3, 17, 23, 59, 59), at(2017, 3, 18))
