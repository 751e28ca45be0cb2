"""Jobs over years of venue days, recommendations of unseen products and extraction figures,
against plain Python, NumPy or hand-worked cases."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.operators.regression import expanding_ols
from strata.plans import attendance, filings, weather


def test_dates_move_into_the_fiscal_year(spark):
    file = "site_1/FY 2015 _ 2016.xlsx"
    # Made-up written dates: right, mistyped, impossible and unreadable ones.
    cases = [
        (file, "2015-09-16 00:00:00", dt.date(2015, 9, 16), False), (file, "6/30/2016", dt.date(2016, 6, 30), False),
        (file, "9/16/205", dt.date(2015, 9, 16), True), (file, "2012-11-13 00:00:00", dt.date(2015, 11, 13), True),
        (file, "2/29/206", dt.date(2016, 2, 29), True), (file, "7/1/2016", dt.date(2015, 7, 1), True),
        (file, "11/31/2015", None, False), (file, "13/1/2015", None, False), (file, "soon", None, False),
        (file, None, None, False), ("plain.xlsx", "9/16/2015", None, False),
        ("FY 2014 _ 2015.xlsx", "2/29/2016", None, False),
    ]
    df = spark.createDataFrame([(i, f, d) for i, (f, d, _, _) in enumerate(cases)], "i int, file string, date string")
    got = attendance.correct_visit_dates(df).orderBy("i").collect()
    assert [(r["visit_date"], bool(r["corrected"])) for r in got] == [(v, c) for _, _, v, c in cases]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_fault_windows_cover_whole_hours(spark, sf001, zone):
    table = spark.read.parquet(f"{sf001}/weather_history_obs.parquet").withColumn("t", F.unix_micros("observation_time_utc"))
    columns = ["station_id", "t", "temperature_c", "humidity", "rain_mm_per_hour", "wind_speed_kph"]
    days = defaultdict(list)
    for r in table.select(*columns).collect():
        if r["t"] is not None:
            local = dt.datetime.fromtimestamp(r["t"] // 1_000_000, ZoneInfo(weather.LOCAL_ZONE))
            days[r["station_id"], local.date()].append((local.hour, tuple(r)))
    want = Counter()
    for readings in days.values():
        faults = [h for h, r in readings if r[2] is not None and r[2] < weather.MIN_TEMPERATURE_C]
        want.update(r for h, r in readings if faults and min(faults) <= h <= max(faults))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = weather.weather_fault_windows(spark, sf001).withColumn("t", F.unix_micros("observation_time_utc"))
        assert Counter(tuple(r) for r in got.select(*columns).collect()) == want and want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_transform_figures(spark, sf001):
    days = attendance.joined_days(spark, sf001, attendance.HISTORY).select("site_id", *attendance.COMPARED_MEASURES).toPandas()
    got = {(r["site_id"], r["measure"], r["transform"]): r for r in
           attendance.attendance_transform_comparison(spark, sf001).collect()}
    assert len(got) == days["site_id"].nunique() * 21
    for (site, measure, transform), r in got.items():
        part = days[days["site_id"] == site]
        value, y = part[measure].to_numpy(dtype=float), part["attendance"].to_numpy(dtype=float)
        with np.errstate(all="ignore"):
            x = {"none": value, "sqrt": np.sqrt(value), "log": np.where(value > 0, np.log(value), np.nan)}[transform]
            log_y = np.where(y > 0, np.log(y), np.nan)
        both = ~np.isnan(x) & ~np.isnan(log_y)
        present = x[~np.isnan(x)]
        m2, m3, m4 = (((present - present.mean()) ** k).mean() for k in (2, 3, 4))
        want = [len(present), present.mean(), present.std(ddof=1), m3 / m2 ** 1.5, m4 / m2 ** 2,
                np.corrcoef(x[both], log_y[both])[0, 1]]
        assert np.allclose([r[c] for c in ("n_values", "mean", "std_dev", "skewness", "kurtosis",
                                           "log_attendance_correlation")], want, rtol=1e-6)


def test_regression_over_full_history_and_its_backtest(spark, sf001):
    rows = attendance.regression_rows(spark, sf001, attendance.HISTORY).select(
        "site_id", "file", "sheet", "sheet_row", "visit_date", "attendance", *attendance.OLS_TERMS).toPandas()
    rows = rows.dropna(subset=["attendance", *attendance.OLS_TERMS])
    design = np.column_stack([np.ones(len(rows)), rows[attendance.OLS_TERMS].to_numpy(dtype=float)])
    y, site = rows["attendance"].to_numpy(dtype=float), rows["site_id"].to_numpy()
    estimates = defaultdict(dict)
    for r in attendance.attendance_ols_full_history(spark, sf001).collect():
        estimates[r["site_id"]][r["term"]] = r["estimate"]
    assert estimates
    for s, found in estimates.items():
        want = np.linalg.lstsq(design[site == s], y[site == s], rcond=None)[0]
        assert np.allclose([found[t] for t in ["intercept", *attendance.OLS_TERMS]], want, rtol=1e-5, atol=1e-6)

    got = {(r["file"], r["sheet"], r["sheet_row"]): r for r in attendance.attendance_forecast_backtest(spark, sf001).collect()}
    assert len(got) == len(rows)
    dates = rows["visit_date"].to_numpy(dtype="datetime64[D]")
    fits = {}
    for i, key in enumerate(zip(rows["file"], rows["sheet"], rows["sheet_row"])):
        month = dates[i].astype("datetime64[M]")
        if (site[i], month) not in fits:
            earlier = (site == site[i]) & (dates < month.astype("datetime64[D]"))
            x = design[earlier]
            spread = x.std(axis=0)
            scaled = (x - x.mean(axis=0))[:, 1:] / np.where(spread > 0, spread, 1)[1:] if len(x) else x
            full = len(x) > design.shape[1] and np.linalg.matrix_rank(scaled) == design.shape[1] - 1
            fits[site[i], month] = earlier.sum(), np.linalg.lstsq(x, y[earlier], rcond=None)[0] if full else None
        n, beta = fits[site[i], month]
        assert got[key]["n_train"] == n
        if beta is None:
            assert got[key]["predicted"] is None and got[key]["error"] is None
        else:
            assert math.isclose(got[key]["predicted"], design[i] @ beta, rel_tol=1e-5, abs_tol=1e-3)
            assert math.isclose(got[key]["error"], y[i] - design[i] @ beta, rel_tol=1e-5, abs_tol=1e-2)
    assert any(beta is not None for _, beta in fits.values())


def test_constant_term_gives_no_prediction(spark):
    rows = [("a", dt.date(2020, 1 + i // 10, 1 + i % 10), float(i), 0.1, 2.0 * i) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, d date, x double, c double, y double")
    month = F.trunc("d", "month")
    assert {r["predicted"] for r in expanding_ols(df, "y", ["x", "c"], "k", month, "d").collect()} == {None}
    fitted = expanding_ols(df, "y", ["x"], "k", month, "d").where("predicted IS NOT NULL").collect()
    assert len(fitted) == 20 and all(abs(r["predicted"] - r["y"]) < 1e-9 for r in fitted)


def test_extraction_approaches(spark):
    body = "We sold more than before. " * 3
    contents = ("<table><tr><td><a href='#x1'>Item 7. Management's Discussion</a></td></tr>"
                "<TR><td>no entry</td><tr><td><a href=\"#x2\">Item 8. Statements</a></td></table>")
    text = f"Item 7. Management's Discussion and more words than any contents line has{' word' * 45}. {body}"
    # Made-up report pages, one per way of finding the discussion.
    pages = [
        ("linked", f'{contents}<a name="x1"></a><p>{body}</p><a name=x2></a>Item 8', 1, body.strip()),
        ("dangling", f'{contents}<a name="x1"></a><p>{body}</p>', 1, ""),
        ("named", f"<p>{text} Item 8. Financial Statements</p>", 2, None),
        ("any", f"<p>{text} Item 9. Other</p>", 3, None),
        ("none", "<p>Nothing here</p>", None, None),
        ("unlinked", f"<table><tr><td>Management's Discussion<tr><td>Item 8</table><p>{text} Item 9. Other</p>", 3, None),
    ]
    df = spark.createDataFrame([(u, h) for u, h, _, _ in pages], "document_url string, html string")
    got = {r["document_url"]: r for r in filings.extraction_approaches(df).collect()}
    for url, _, approach, section in pages:
        assert got[url]["approach"] == approach, url
        if section is not None:
            assert got[url]["section"] == section, url


def test_extraction_report_adds_up(spark, sf001):
    rows = filings.filing_extraction_report(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["n_processed"] == sum(r[f"n_approach_{a}"] for a in (1, 2, 3)) + r["n_no_section"]
        assert r["n_saved"] <= r["n_processed"] - r["n_no_section"]


def test_language_gap(spark):
    firms = spark.createDataFrame([(1, "a"), (1, "b"), (0, "c"), (0, "c"), (0, "d"), (0, None)], "bankrupt int, document_url string")
    scores = spark.createDataFrame(
        [("a", "negative", 4.0), ("b", "negative", 8.0), ("c", "negative", 1.0), ("d", "negative", 4.0), ("a", "modal", None)],
        "url string, category string, score double")
    got = {r["category"]: tuple(r)[1:] for r in filings.language_gap(firms, scores).collect()}
    assert len(got) == 8
    assert got["modal"] == (0, 0, None, None, None, None)
    assert got["negative"] == pytest.approx((2, 3, 6.0, 2.0, 4.0, 4.0 / math.sqrt(8.0 / 2 + 3.0 / 3)))
