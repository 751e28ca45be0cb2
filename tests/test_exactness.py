"""Round trips, merges and small cases where a job must follow its input to the letter."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from strata.functions.text import first_table_link
from strata.operators.regression import ols_fit
from strata.plans import attendance, filings, weather
from strata.session import new_output_dir
from strata.sources.tables import current_version, merge_latest, read_csv_exact, write_csv_exact


def test_csv_keeps_null_empty_and_quoted_text_apart(spark, tmp_path):
    values = [None, "", '""', '"', " a ", "x,y", 'say "hi"', "two\nlines", "\\", "null"]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, text string")
    write_csv_exact(rows, str(tmp_path / "out"))
    assert dict(read_csv_exact(spark, str(tmp_path / "out"), rows.schema).collect()) == dict(enumerate(values))


def test_merged_tables_of_two_folders_do_not_mix(spark, sf0001, sf001):
    attendance.attendance_daily_upsert(spark, sf001).count()
    alone = attendance.attendance_daily_upsert(spark, sf0001)
    days = attendance.clean_attendance(spark, sf0001).select("site_id", "visit_date").distinct()
    assert alone.count() == days.count()


def test_a_merge_without_commit_is_not_read(spark):
    path = new_output_dir(spark, "merge_test")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, value string")
    merge_latest(spark, path, rows, ["id"], [F.col("value")])
    rows.limit(1).write.parquet(f"{path}/data/stopped")
    table, version = current_version(spark, path)
    assert version == 1 and table.count() == 2
    later = merge_latest(spark, path, spark.createDataFrame([(2, "c")], rows.schema), ["id"], [F.col("value")], True)
    assert sorted(map(tuple, later.collect())) == [(1, "a"), (2, "c")]


def test_seasonal_profile_ignores_the_session_time_zone(spark, sf001):
    expected = sorted(map(tuple, weather.humidity_seasonal_profile(spark, sf001).collect()))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = sorted(map(tuple, weather.humidity_seasonal_profile(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[:3] + r[4:] for r in found] == [r[:3] + r[4:] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected])


def test_index_records_outside_a_quarter_are_quarantined(spark):
    record = "Firm".ljust(60) + "10-K".ljust(12) + "123".ljust(12) + "2001-02-03".ljust(12) + "https://example.org/1-index.htm"
    lines = [(f, n, line) for f in ("2001/QTR1/a.idx", "loose.idx") for n, line in ((1, "-" * 120), (2, record))]
    good, bad = filings.parse_index_lines(spark.createDataFrame(lines, "index_file string, line_no int, line string"))
    assert [r["index_file"] for r in good.collect()] == ["2001/QTR1/a.idx"] and [r["index_file"] for r in bad.collect()] == ["loose.idx"]


def test_first_link_counts_even_without_address(spark):
    cells = "<table><tr><th>h</th></tr><tr><td>1</td><td>2</td><td>{}<a href='/b'>b</a></td></tr></table>"
    rows = spark.createDataFrame([(1, cells.format("")), (2, cells.format("<a name='x'>a</a>"))], "id int, html string")
    assert dict(rows.select("id", first_table_link(F.col("html"), 2, 3)).collect()) == {1: "/b", 2: None}


def test_single_regression_joins_nothing(spark):
    rows = spark.range(50).select(F.col("id").cast("double").alias("x"), (F.col("id") * 2 + F.col("id") % 3).alias("y"))
    found = ols_fit(rows, "y", ["x"]).residuals()
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert abs(found.agg(F.sum("residual")).first()[0]) < 1e-6
