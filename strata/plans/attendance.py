"""Venue attendance jobs: workbook cells to clean daily rows, calendar flags, the joined
attendance-and-weather day table, trailing, week-ago, year-ago and same-day-type means,
event categories, exports, the venue-day merge and the per-venue attendance regression.

Jobs read ``attendance_cells`` (and ``weather_obs`` where weather is joined) from ``data_dir``;
those that need more than a year of days per venue read ``attendance_history_cells`` and
``weather_history_obs``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import holiday_table, parse_date, parse_date_any
from strata.operators.regression import expanding_ols, ols_fit
from strata.operators.timeseries import daily_window_means
from strata.plans import weather
from strata.session import materialize, new_output_dir, read_table, write_table
from strata.sources.tables import merge_latest, read_csv_exact, write_csv_exact

# Header text marking an extra pre-paid column.
PREPAY_HEADERS = ["PrePay", "Pre-Pay"]
# Sheet rows holding days (0-based, inclusive).
FIRST_DAY_ROW = 2
LAST_DAY_ROW = 34
# The sixteen fields of a day row, in order.
COUNT_FIELDS = [
    "full_paid", "members", "child", "senior", "military", "college", "comp", "group_sales",
    "education_groups", "education_public", "special_member", "special_paid",
]
FIELDS = ["date", "day", *COUNT_FIELDS, "stored_total", "happenings"]
# Visit dates are written in one of these formats.
DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy"]
# A workbook's file name holds its fiscal year, which runs from July to June.
FISCAL_YEARS = r"FY ([0-9]{4}) _ ([0-9]{4})"
FISCAL_YEAR_FIRST_MONTH = 7
# Readable written dates; years may have lost digits.
WRITTEN_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
WRITTEN_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})\z"
CLEAN_COLUMNS = [
    "site_id", "file", "sheet", "sheet_row", "visit_date", "day_name", "total_visitors", "total_mismatch",
    "attendance", "education_attendance", "special_event_attendance", "happenings",
]
ROW_KEYS = ["site_id", "file", "sheet", "sheet_row", "visit_date"]
# Attendance measures and the daily weather statistics joined to them.
ATTENDANCE_MEASURES = ["attendance", "education_attendance", "special_event_attendance"]
WEATHER_STATS = ["morning_mean", "open_mean", "open_max", "prior_evening_mean"]
WEATHER_MEASURES = [f"{m}_{s}" for m in weather.MEASURES for s in WEATHER_STATS]
ALL_MEASURES = ATTENDANCE_MEASURES + WEATHER_MEASURES
# Measures whose transformations are compared before modelling.
COMPARED_MEASURES = ATTENDANCE_MEASURES + [f"{m}_open_mean" for m in weather.MEASURES]
# Workbook and weather tables of the recent months, and of venues with years of days.
RECENT = ("attendance_cells", "weather_obs")
HISTORY = ("attendance_history_cells", "weather_history_obs")
# Trailing windows: (name, first day back, last day back, values required).
TRAILING_WINDOWS = [("weekly_mean", 7, 1, 4), ("monthly_mean", 28, 1, 15)]
# Year-ago anchors: the weekly mean 360 days back and the monthly mean 350 days back.
WEEKLY_YEAR_AGO_DAYS = 360
MONTHLY_YEAR_AGO_DAYS = 350
WEEK_AGO_DAYS = 7
# Same-day-type windows: previous rest days and previous business days.
REST_DAY_WINDOW = 2
BUSINESS_DAY_WINDOW = 5
# Event notes: first characters kept and the count that makes a note common.
NOTE_LENGTH = 10
COMMON_NOTE_MIN_ROWS = 10
SPECIAL_EVENT = "SpecialEvent"
NO_EVENT = "NoEvent"
# Summer break months and the end-of-year school holiday.
SUMMER_MONTHS = [7, 8]
WINTER_BREAK_FROM_DAY = 23
# Terms of the per-venue attendance regression, response attendance.
OLS_TERMS = [
    "education_attendance", "special_event_attendance", "weekend", "schools_out", "summer_break", "weekday",
    "weekly_humidity_open_mean", "weekly_temperature_c_open_mean", "weekly_temperature_c_open_max",
    "weekly_attendance", "weekly_education_attendance", "weekly_special_event_attendance",
    "monthly_humidity_open_max", "monthly_temperature_c_open_max", "monthly_special_event_attendance",
    "weekly_year_ago_wind_speed_kph_morning_mean",
]


# -- workbook cells ------------------------------------------------------------

def classify_sheets(cells: DataFrame) -> DataFrame:
    """Visible sheets whose B1 reads 'Day', with their layout: early, late or plain."""
    def cell(r: int, c: int) -> F.Column:
        return F.max(F.when((F.col("row") == r) & (F.col("col") == c), F.col("value")))

    sheets = cells.groupBy("file", "sheet").agg(
        F.max("site_id").alias("site_id"),
        F.max(F.col("visible").cast("int")).alias("_visible"),
        cell(0, 1).alias("_b1"), cell(0, 4).alias("_e1"), cell(1, 9).alias("_j2"),
    )
    layout = (F.when(F.col("_e1").isin(*PREPAY_HEADERS), "early")
              .when(F.col("_j2").isin(*PREPAY_HEADERS), "late").otherwise("plain"))
    return sheets.where((F.col("_visible") == 1) & (F.col("_b1") == "Day")).select(
        "site_id", "file", "sheet", layout.alias("layout"))


def field_position(layout: F.Column, col: F.Column) -> F.Column:
    """0-based field position of a sheet column under a layout, null for the skipped column."""
    skipped = F.when(layout == "early", 4).when(layout == "late", 9)
    return (F.when(layout == "plain", F.when(col <= 15, col))
            .when(col < skipped, col)
            .when((col > skipped) & (col <= 16), col - 1))


def _parse_count(value: F.Column) -> F.Column:
    """A whole-number count written as text ('12' or '12.0'); null when it does not parse."""
    d = value.try_cast("double")
    return F.when(d.isNotNull() & (d == F.floor(d)), d.cast("bigint"))


def workbook_day_rows(cells: DataFrame) -> DataFrame:
    """Wide day rows of the used sheets: one text column per field, plus the sheet row."""
    sheets = classify_sheets(cells)
    data = cells.where((F.col("row") >= FIRST_DAY_ROW) & (F.col("row") <= LAST_DAY_ROW)).select(
        "file", "sheet", "row", "col", "value")
    j = data.join(sheets, ["file", "sheet"]).withColumn("_p", field_position(F.col("layout"), F.col("col")))
    wide = j.where(F.col("_p").isNotNull()).groupBy("site_id", "file", "sheet", "row").agg(
        *[F.max(F.when(F.col("_p") == i, F.col("value"))).alias(f) for i, f in enumerate(FIELDS)])
    return wide.withColumnRenamed("row", "sheet_row").where(F.col("day").isNotNull() & F.col("full_paid").isNotNull())


def ingest_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean day rows and the quarantined rows whose date or counts do not parse."""
    rows = workbook_day_rows(cells)
    parsed = rows.withColumn("visit_date", parse_date_any(F.col("date"), DATE_FORMATS))
    for f in [*COUNT_FIELDS, "stored_total"]:
        parsed = parsed.withColumn(f"_n_{f}", _parse_count(F.col(f)))
    bad_count = F.lit(False)
    for f in COUNT_FIELDS:
        bad_count = bad_count | (F.col(f).isNotNull() & F.col(f"_n_{f}").isNull())
    bad = F.col("visit_date").isNull() | bad_count
    quarantine = parsed.where(bad).select(
        "site_id", "file", "sheet", "sheet_row", F.col("date").alias("raw_date"),
        F.when(F.col("visit_date").isNull(), "date").otherwise("count").alias("reason"))
    good = parsed.where(~bad)
    counts = {f: F.coalesce(F.col(f"_n_{f}"), F.lit(0)) for f in COUNT_FIELDS}
    total = sum(counts.values(), F.lit(0))
    stored = F.col("_n_stored_total")
    last_four = counts["education_groups"] + counts["education_public"] + counts["special_member"] + counts["special_paid"]
    clean = good.select(
        "site_id", "file", "sheet", F.col("sheet_row").cast("int"), "visit_date",
        F.col("day").alias("day_name"),
        total.cast("bigint").alias("total_visitors"),
        (stored.isNull() | (stored != total)).alias("total_mismatch"),
        (total - last_four).cast("bigint").alias("attendance"),
        (counts["education_groups"] + counts["education_public"]).cast("bigint").alias("education_attendance"),
        (counts["special_member"] + counts["special_paid"]).cast("bigint").alias("special_event_attendance"),
        "happenings",
    )
    return clean, quarantine


def clean_attendance(spark: SparkSession, data_dir: str, table: str = "attendance_cells") -> DataFrame:
    return ingest_cells(read_table(spark, data_dir, table))[0]


def correct_visit_dates(day_rows: DataFrame) -> DataFrame:
    """Add ``visit_date`` and ``corrected``: written dates moved into their workbook's fiscal year.

    A date already inside the fiscal year stays.  Any other readable date keeps
    its month and day and takes the year that puts it inside.  Without a readable
    date, a fiscal year or such a day, ``visit_date`` is null.
    """
    def part(stamp_group: int, us_group: int) -> F.Column:
        return F.when(F.col("date").rlike(WRITTEN_TIMESTAMP),
                      F.regexp_extract("date", WRITTEN_TIMESTAMP, stamp_group).cast("int")).when(
            F.col("date").rlike(WRITTEN_US_DATE), F.regexp_extract("date", WRITTEN_US_DATE, us_group).cast("int"))

    def fiscal(group: int) -> F.Column:
        return F.when(F.col("file").rlike(FISCAL_YEARS), F.regexp_extract("file", FISCAL_YEARS, group).cast("int"))

    year, month, day = part(1, 3), part(2, 1), part(3, 2)
    fitting = F.when(month >= FISCAL_YEAR_FIRST_MONTH, fiscal(1)).otherwise(fiscal(2))
    visit = parse_date(F.format_string("%04d-%02d-%02d", fitting, month, day), "yyyy-MM-dd")
    return day_rows.withColumn("visit_date", visit).withColumn(
        "corrected", F.col("visit_date").isNotNull() & (year != fitting))


def attendance_date_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day row's written date beside its date corrected from the workbook's fiscal year."""
    rows = correct_visit_dates(workbook_day_rows(read_table(spark, data_dir, "attendance_history_cells")))
    return rows.select("site_id", "file", "sheet", F.col("sheet_row").cast("int").alias("sheet_row"),
                       F.col("date").alias("written_date"), "visit_date",
                       F.coalesce("corrected", F.lit(False)).alias("corrected"))


def attendance_workbook_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean daily attendance rows from the workbook cells; writes them and the quarantined rows."""
    out = output_dir or new_output_dir(spark, "attendance_workbook_ingest")
    clean, quarantine = ingest_cells(read_table(spark, data_dir, "attendance_cells"))
    write_table(quarantine, f"{out}/quarantine")
    return write_table(clean, f"{out}/attendance")


def workbook_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of each used sheet from its two header rows, merged top headers filled rightwards."""
    cells = read_table(spark, data_dir, "attendance_cells")
    sheets = classify_sheets(cells)
    head = cells.where(F.col("row") <= 1).join(sheets, ["file", "sheet"]).withColumn(
        "_p", field_position(F.col("layout"), F.col("col")))
    per_pos = head.where(F.col("_p").isNotNull()).groupBy("file", "sheet", "layout", "_p").agg(
        F.max(F.when(F.col("row") == 0, F.col("value"))).alias("_top"),
        F.max(F.when(F.col("row") == 1, F.col("value"))).alias("_sub"))
    positions = sheets.select("file", "sheet", "layout", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("_p"))
    full = positions.join(per_pos, ["file", "sheet", "layout", "_p"], "left")
    nonempty_top = F.when(F.col("_top") != "", F.col("_top"))
    w = Window.partitionBy("file", "sheet").orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
    top = F.last(nonempty_top, ignorenulls=True).over(w)
    sub = F.coalesce(F.col("_sub"), F.lit(""))
    name = F.regexp_replace(F.concat(F.coalesce(top, F.lit("")), F.lit(" "), sub), r"(?U)^\s+|\s+$", "")
    return full.select("file", "sheet", (F.col("_p") + 1).cast("int").alias("position"), "layout",
                       name.alias("name"))


# -- calendar ---------------------------------------------------------------------

def calendar_flags(dates: DataFrame, date_col: str = "visit_date") -> DataFrame:
    """Weekday (Monday 0), weekend, observed federal holiday, summer break and schools-out per date."""
    d = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    hol = F.broadcast(holiday_table(d, date_col))
    j = d.join(hol, d[date_col] == hol["holiday_date"], "left")
    weekday = F.weekday(date_col)
    weekend = (weekday >= 5).cast("int")
    holiday = F.col("holiday_date").isNotNull().cast("int")
    summer = F.month(date_col).isin(*SUMMER_MONTHS).cast("int")
    winter = ((F.month(date_col) == 12) & (F.dayofmonth(date_col) >= WINTER_BREAK_FROM_DAY)).cast("int")
    out = j.select(date_col, weekday.cast("int").alias("weekday"), weekend.alias("weekend"),
                   holiday.alias("holiday"), summer.alias("summer_break"), winter.alias("_winter"))
    out = out.withColumn("schools_out", F.greatest("weekend", "holiday", "summer_break", "_winter"))
    return out.drop("_winter")


def daily_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar flags for every distinct visit date."""
    return calendar_flags(clean_attendance(spark, data_dir))


# -- joined days and their measures ----------------------------------------------

def joined_days(spark: SparkSession, data_dir: str, tables: tuple[str, str] = RECENT) -> DataFrame:
    """Clean attendance rows joined to daily weather on site and date, one wide row per attendance row."""
    att = clean_attendance(spark, data_dir, tables[0])
    daily = weather.daily_weather(weather.cleaned(spark, data_dir, tables[1]))
    wide = daily.groupBy("site_id", "local_date").agg(
        *[F.max(F.when(F.col("measure") == m, F.col(s))).alias(f"{m}_{s}")
          for m in weather.MEASURES for s in WEATHER_STATS])
    return att.join(wide, (att["site_id"] == wide["site_id"]) & (att["visit_date"] == wide["local_date"])).drop(
        wide["site_id"]).drop("local_date")


def measures_long(days: DataFrame, measures: list[str] = ALL_MEASURES) -> DataFrame:
    """Joined rows unpivoted to one row per measure."""
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return days.select(*ROW_KEYS, F.inline(F.array(*pairs)))


def _rolling(long: DataFrame) -> DataFrame:
    return daily_window_means(long, ["site_id", "measure"], "visit_date", "value", TRAILING_WINDOWS)


def _long_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(measures_long(joined_days(spark, data_dir)))


def attendance_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-day and 28-day means of every measure per venue, the day itself excluded."""
    long = _long_days(spark, data_dir)
    roll = _rolling(long)
    return long.join(roll, ["site_id", "measure", "visit_date"], "left").select(
        "site_id", "file", "sheet", "sheet_row", "visit_date", "measure", "weekly_mean", "monthly_mean")


def _daily_values(long: DataFrame) -> DataFrame:
    return long.groupBy("site_id", "measure", "visit_date").agg(F.avg("value").alias("_day_mean"))


def attendance_week_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure of the same venue exactly seven calendar days earlier."""
    long = _long_days(spark, data_dir)
    prior = _daily_values(long).select(
        "site_id", "measure", F.date_add("visit_date", WEEK_AGO_DAYS).alias("visit_date"),
        F.col("_day_mean").alias("week_ago_value"))
    return long.join(prior, ["site_id", "measure", "visit_date"], "left").select(
        "site_id", "file", "sheet", "sheet_row", "visit_date", "measure", "week_ago_value")


def _year_ago(long: DataFrame) -> DataFrame:
    roll = _rolling(long)
    weekly = roll.select("site_id", "measure", F.date_add("visit_date", WEEKLY_YEAR_AGO_DAYS).alias("visit_date"),
                         F.col("weekly_mean").alias("weekly_year_ago"))
    monthly = roll.select("site_id", "measure", F.date_add("visit_date", MONTHLY_YEAR_AGO_DAYS).alias("visit_date"),
                          F.col("monthly_mean").alias("monthly_year_ago"))
    keys = ["site_id", "measure", "visit_date"]
    return (long.join(weekly, keys, "left").join(monthly, keys, "left")
            .select("site_id", "file", "sheet", "sheet_row", "visit_date", "measure",
                    "weekly_year_ago", "monthly_year_ago"))


def attendance_year_ago_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean from 360 days earlier and monthly mean from 350 days earlier, per venue day."""
    return _year_ago(_long_days(spark, data_dir))


def attendance_day_type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over the previous two rest days or five business days of the venue, matching the day's type."""
    long = _long_days(spark, data_dir)
    flags = calendar_flags(long.select("visit_date"))
    j = long.join(flags, "visit_date").withColumn(
        "rest_day", F.greatest("weekend", "holiday").cast("int"))
    order = ["visit_date", "file", "sheet", "sheet_row"]

    def prior_mean(n: int) -> F.Column:
        w = Window.partitionBy("site_id", "measure", "rest_day").orderBy(*order).rowsBetween(-n, -1)
        return F.when((F.count(F.lit(1)).over(w) == n) & (F.count("value").over(w) == n), F.avg("value").over(w))

    out = j.withColumn("prior_type_mean", F.when(F.col("rest_day") == 1, prior_mean(REST_DAY_WINDOW))
                       .otherwise(prior_mean(BUSINESS_DAY_WINDOW)))
    return out.select("site_id", "file", "sheet", "sheet_row", "visit_date", "measure", "rest_day", "prior_type_mean")


def event_categories(days: DataFrame) -> DataFrame:
    """Normalised event note per joined row, common notes kept, rare ones lumped."""
    note = F.substring(F.upper(F.regexp_replace(F.col("happenings"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")), 1, NOTE_LENGTH)
    d = days.withColumn("_note", note)
    common = d.where(F.col("_note").isNotNull()).groupBy("_note").count().where(
        F.col("count") >= COMMON_NOTE_MIN_ROWS).select("_note", F.lit(True).alias("_common"))
    j = d.join(common, "_note", "left")
    cat = (F.when(F.col("happenings").isNull(), F.lit(NO_EVENT))
           .when(F.col("_common"), F.col("_note")).otherwise(F.lit(SPECIAL_EVENT)))
    return j.withColumn("event_category", cat).withColumn(
        "any_event", F.when(F.col("event_category") == NO_EVENT, 0).otherwise(1))


def happenings_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event category of every joined venue day: a common note, SpecialEvent or NoEvent."""
    out = event_categories(joined_days(spark, data_dir))
    return out.select("site_id", "file", "sheet", "sheet_row", "visit_date", "event_category", "any_event")


# -- wide feature table and regression ---------------------------------------------

def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per joined venue day: measures, calendar flags, event category, trailing,
    week-ago and year-ago means (columns named ``<statistic>_<measure>``)."""
    days = materialize(event_categories(joined_days(spark, data_dir)))
    long = measures_long(days)
    roll = _rolling(long)
    keys = ["site_id", "measure", "visit_date"]
    prior = _daily_values(long).select(
        "site_id", "measure", F.date_add("visit_date", WEEK_AGO_DAYS).alias("visit_date"),
        F.col("_day_mean").alias("week_ago"))
    yago = _year_ago(long).select(*ROW_KEYS, "measure", "weekly_year_ago", "monthly_year_ago")
    stats = (long.join(roll, keys, "left").join(prior, keys, "left")
             .join(yago, [*ROW_KEYS, "measure"], "left"))
    names = ["weekly_mean", "monthly_mean", "week_ago", "weekly_year_ago", "monthly_year_ago"]
    prefix = {"weekly_mean": "weekly", "monthly_mean": "monthly", "week_ago": "week_ago",
              "weekly_year_ago": "weekly_year_ago", "monthly_year_ago": "monthly_year_ago"}
    wide = stats.groupBy(*ROW_KEYS).agg(
        *[F.max(F.when(F.col("measure") == m, F.col(s))).alias(f"{prefix[s]}_{m}")
          for s in names for m in ALL_MEASURES])
    flags = calendar_flags(days)
    return days.drop("_note", "_common").join(flags, "visit_date").join(wide, ROW_KEYS)


def attendance_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole venue job: workbooks and weather to one wide daily feature table."""
    return feature_table(spark, data_dir)


def regression_rows(spark: SparkSession, data_dir: str, tables: tuple[str, str]) -> DataFrame:
    """Joined days with the regression's terms; only the means that a term names are computed."""
    days = materialize(joined_days(spark, data_dir, tables))
    lagged = {t: t.removeprefix("weekly_year_ago_").removeprefix("weekly_").removeprefix("monthly_")
              for t in OLS_TERMS if t.startswith(("weekly_", "monthly_"))}
    roll = _rolling(measures_long(days, sorted(set(lagged.values()))))

    def means(year_ago: bool) -> DataFrame:
        terms = {t: m for t, m in lagged.items() if t.startswith("weekly_year_ago_") == year_ago}
        date = F.date_add("visit_date", WEEKLY_YEAR_AGO_DAYS if year_ago else 0).alias("visit_date")
        return roll.where(F.col("measure").isin(*terms.values())).groupBy("site_id", date).agg(*[
            F.max(F.when(F.col("measure") == m, F.col("monthly_mean" if t.startswith("monthly_") else "weekly_mean")))
            .alias(t) for t, m in terms.items()])

    keys = ["site_id", "visit_date"]
    return days.join(calendar_flags(days), "visit_date").join(means(False), keys, "left").join(
        means(True), keys, "left")


def _attendance_fit(spark: SparkSession, data_dir: str, tables: tuple[str, str] = RECENT):
    return ols_fit(regression_rows(spark, data_dir, tables), "attendance", OLS_TERMS, keys=["site_id"],
                   carry=["visit_date", "file", "sheet", "sheet_row"])


def attendance_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue OLS of daily attendance with classical errors, t and p values."""
    coef = _attendance_fit(spark, data_dir).coefficients()
    return coef.select("site_id", "term", "estimate", "std_error", "t_value", "p_value", "n_obs")


def attendance_ols_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily attendance regression of venues with years of days, so the year-ago term has values."""
    coef = _attendance_fit(spark, data_dir, HISTORY).coefficients()
    return coef.select("site_id", "term", "estimate", "std_error", "t_value", "p_value", "n_obs")


def attendance_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each venue day predicted by the regression fitted on the venue's earlier months only."""
    rows = regression_rows(spark, data_dir, HISTORY)
    out = expanding_ols(rows, "attendance", OLS_TERMS, "site_id", F.trunc("visit_date", "month"), "visit_date")
    return out.select("site_id", "file", "sheet", "sheet_row", "visit_date", "attendance", "n_train", "predicted",
                      (F.col("attendance") - F.col("predicted")).alias("error"))


def attendance_transform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each measure, plain, as square root and as logarithm, and its correlation with log attendance."""
    v = F.col("value")
    forms = F.array(
        F.struct(F.lit("none").alias("transform"), v.alias("x")),
        F.struct(F.lit("sqrt").alias("transform"), F.when(v >= 0, F.sqrt(v)).alias("x")),
        F.struct(F.lit("log").alias("transform"), F.when(v > 0, F.log(v)).alias("x")))
    response = F.when(F.col("attendance") > 0, F.log(F.col("attendance").cast("double"))).alias("_y")
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in COMPARED_MEASURES]
    long = joined_days(spark, data_dir, HISTORY).select("site_id", response, F.inline(F.array(*pairs)))
    long = long.select("site_id", "measure", "_y", F.inline(forms))
    x, y = F.col("x"), F.col("_y")
    both_x, both_y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    varies = F.min(x) < F.max(x)
    both_vary = (F.min(both_x) < F.max(both_x)) & (F.min(both_y) < F.max(both_y))
    return long.groupBy("site_id", "measure", "transform").agg(
        F.count(x).alias("n_values"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std_dev"),
        F.when(varies, F.skewness(x)).alias("skewness"),
        F.when(varies, F.kurtosis(x) + 3).alias("kurtosis"),  # Spark's kurtosis is the excess over a normal's 3
        F.when(both_vary, F.corr(both_x, both_y)).alias("log_attendance_correlation"))


def attendance_ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue goodness of fit, information criteria and residual diagnostics."""
    return _attendance_fit(spark, data_dir).summary(order_by=["visit_date", "file", "sheet", "sheet_row"])


# -- exports and merges -----------------------------------------------------------------

def attendance_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write clean attendance as headed CSV files and return the rows read back from them."""
    out = output_dir or new_output_dir(spark, "attendance_csv_export")
    clean = clean_attendance(spark, data_dir)
    write_csv_exact(clean, out)
    return read_csv_exact(spark, out, clean.schema)


def attendance_daily_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge clean workbook days into the venue-day table; later workbooks replace earlier rows.

    ``table_dir`` names the table to merge into; without it, a new table is made.

    The merge is idempotent: merging the same workbooks again yields the same
    table, and each merge writes a new version, so a stopped run leaves the
    previous version intact.
    """
    target = table_dir or new_output_dir(spark, "attendance_daily")
    clean = clean_attendance(spark, data_dir).select(
        "site_id", "visit_date", "file", "sheet", "sheet_row", "total_visitors", "attendance",
        "education_attendance", "special_event_attendance", "happenings")
    return merge_latest(spark, target, clean, ["site_id", "visit_date"],
                        [F.col("file").desc(), F.col("sheet").desc(), F.col("sheet_row").desc()])


# -- local trend -----------------------------------------------------------------------

def _lowess_group(pdf: pd.DataFrame, frac: float, iterations: int) -> pd.DataFrame:
    x = pdf["x"].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    n = len(x)
    order = np.argsort(x, kind="mergesort")
    x, y = x[order], y[order]
    k = max(2, min(n, int(np.ceil(frac * n))))
    robust = np.ones(n)
    fitted = np.zeros(n)
    for it in range(iterations + 1):
        for i in range(n):
            d = np.abs(x - x[i])
            radius = np.partition(d, k - 1)[k - 1]
            if radius <= 0:
                radius = d.max() or 1.0
            w = np.clip(1 - (d / radius) ** 3, 0, None) ** 3 * robust
            sw = w.sum()
            if sw <= 0:
                fitted[i] = y[i]
                continue
            mx = (w * x).sum() / sw
            my = (w * y).sum() / sw
            var = (w * (x - mx) ** 2).sum()
            slope = (w * (x - mx) * (y - my)).sum() / var if var > 0 else 0.0
            fitted[i] = my + slope * (x[i] - mx)
        if it == iterations:
            break
        resid = y - fitted
        s = np.median(np.abs(resid))
        if s <= 0:
            break
        u = resid / (6 * s)
        robust = np.where(np.abs(u) < 1, (1 - u ** 2) ** 2, 0.0)
    return pd.DataFrame({"site_id": pdf["site_id"].iloc[0], "x": x, "y": y, "trend": fitted})


def attendance_temperature_lowess(spark: SparkSession, data_dir: str, frac: float = 2 / 3,
                                  iterations: int = 3) -> DataFrame:
    """Robust local linear trend of daily attendance against opening-hours temperature, per venue.

    Each venue's daily series is one group of at most one row per joined
    sheet day, so the fit runs per venue in ``applyInPandas``; venues spread
    over tasks.
    """
    days = joined_days(spark, data_dir).select(
        "site_id", F.col("temperature_c_open_mean").alias("x"), F.col("attendance").cast("double").alias("y")
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    schema = T.StructType([
        T.StructField("site_id", T.LongType()), T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()), T.StructField("trend", T.DoubleType()),
    ])
    out = days.groupBy("site_id").applyInPandas(lambda p: _lowess_group(p, frac, iterations), schema)
    return out.select("site_id", F.col("x").alias("temperature_c_open_mean"), F.col("y").alias("attendance"),
                      F.col("trend").alias("attendance_trend"))
