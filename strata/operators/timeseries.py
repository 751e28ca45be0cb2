"""Window and time-series operators over keyed series.

Calendar windows are range frames over day numbers (``unix_date``), so a
window "d-189 .. d-10" means dates, not rows.  Raw rows are first reduced to
one row per key and day (sum and count), so a window partition holds at most
one row per calendar day of a series, however many raw rows a hot key has.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; the key columns come from the left side."""
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def day_number(date_col: str | Column) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(c.cast("date"))


def daily_window_means(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                       windows: Sequence[tuple[str, int, int, int]]) -> DataFrame:
    """Per key and date present in ``df``: the mean of values dated d-first .. d-last for each window.

    ``windows`` holds ``(name, first_day, last_day, min_count)``; the mean is
    null unless at least ``min_count`` present values fall in the window.
    Raw rows are reduced to one (sum, count) row per key and day before the
    range frames run, and all windows share one sort of that daily table.
    """
    keys = list(keys)
    daily = df.groupBy(*keys, date_col).agg(
        F.sum(F.col(value_col).cast("double")).alias("_ds"), F.count(value_col).alias("_dc"))
    order = day_number(date_col)
    cols = []
    for name, first, last, min_count in windows:
        w = Window.partitionBy(*keys).orderBy(order).rangeBetween(-first, -last)
        total = F.sum("_ds").over(w)
        count = F.coalesce(F.sum("_dc").over(w), F.lit(0))
        cols.append(F.when(count >= F.lit(max(min_count, 1)), total / count).alias(name))
    return daily.select(*keys, date_col, *cols)


def trailing_day_mean(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                      first_day: int, last_day: int, mean_name: str, count_name: str,
                      min_count: int = 1) -> DataFrame:
    """Mean of the present values of the same key dated d-first_day .. d-last_day, for every row.

    ``count_name`` counts the present values in the window; the mean is null
    when fewer than ``min_count`` are present.
    """
    keys = list(keys)
    daily = df.groupBy(*keys, date_col).agg(
        F.sum(F.col(value_col).cast("double")).alias("_ds"), F.count(value_col).alias("_dc"))
    w = Window.partitionBy(*keys).orderBy(day_number(date_col)).rangeBetween(-first_day, -last_day)
    windowed = daily.select(
        *keys, date_col,
        F.sum("_ds").over(w).alias("_ws"),
        F.coalesce(F.sum("_dc").over(w), F.lit(0)).alias(count_name),
    )
    out = null_safe_join(df, windowed, [*keys, date_col], "left")
    return out.withColumn(
        mean_name, F.when(F.col(count_name) >= F.lit(max(min_count, 1)), F.col("_ws") / F.col(count_name))
    ).drop("_ws")


def interpolate_linear(df: DataFrame, keys: Sequence[str], position: str, cols: Sequence[str],
                       limit: int) -> DataFrame:
    """Fill nulls by linear interpolation over ``position`` within each key.

    Inside a run of nulls a position is filled when it is at most ``limit``
    steps from the present value before it or from the one after it.  Before
    the first or after the last present value, positions within ``limit``
    steps copy that value.  Positions are consecutive integers along a spine.
    """
    keys = list(keys)
    back = Window.partitionBy(*keys).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*keys).orderBy(position).rowsBetween(0, Window.unboundedFollowing)
    out = df
    pos = F.col(position)
    for c in cols:
        prev_v = F.last(F.col(c), ignorenulls=True).over(back)
        prev_p = F.last(F.when(F.col(c).isNotNull(), pos), ignorenulls=True).over(back)
        next_v = F.first(F.col(c), ignorenulls=True).over(ahead)
        next_p = F.first(F.when(F.col(c).isNotNull(), pos), ignorenulls=True).over(ahead)
        out = out.withColumns({"_pv": prev_v, "_pp": prev_p, "_nv": next_v, "_np": next_p})
        near_prev = (pos - F.col("_pp")) <= limit
        near_next = (F.col("_np") - pos) <= limit
        both = F.col("_pp").isNotNull() & F.col("_np").isNotNull()
        interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (pos - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
        filled = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(both & (F.col("_np") == F.col("_pp")), F.col("_pv"))
            .when(both & (near_prev | near_next), interp)
            .when(F.col("_pp").isNull() & F.col("_np").isNotNull() & near_next, F.col("_nv"))
            .when(F.col("_np").isNull() & F.col("_pp").isNotNull() & near_prev, F.col("_pv"))
        )
        out = out.withColumn(c, filled).drop("_pv", "_pp", "_nv", "_np")
    return out


def gaps_between(df: DataFrame, keys: Sequence[str], ts: str, min_seconds: float) -> DataFrame:
    """Pairs of consecutive distinct instants of a key more than ``min_seconds`` apart."""
    keys = list(keys)
    pts = df.select(*keys, ts).where(F.col(ts).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(ts)
    nxt = pts.withColumn("_next", F.lead(ts).over(w))
    secs = (F.unix_micros(F.col("_next")) - F.unix_micros(F.col(ts))) / 1e6
    return nxt.where(F.col("_next").isNotNull() & (secs > min_seconds)).select(
        *keys, F.col(ts).alias("gap_start"), F.col("_next").alias("gap_end"), secs.alias("gap_seconds"))


def named_span(text: str) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the year, month, day, hour, minute or second that ``text`` names, and of the one after it.

    ``2017-03-17 16`` names the hour from 16:00 up to, but not including, 17:00.
    """
    parts = [int(part) for part in re.split(r"[-: T]", text.strip())]
    if not 1 <= len(parts) <= 6:
        raise ValueError(f"not a date or a leading part of one: {text!r}")
    start = dt.datetime(*(parts + [1, 1][len(parts) - 1 :] if len(parts) < 3 else parts))
    if len(parts) < 3:
        months = 12 * start.year + start.month - 1 + (12 if len(parts) == 1 else 1)
        return start, dt.datetime(months // 12, months % 12 + 1, 1)
    return start, start + dt.timedelta(**{["days", "hours", "minutes", "seconds"][len(parts) - 3]: 1})


def time_slices(df: DataFrame, time_col: str, slices: Sequence[tuple[str, str]], number_col: str = "slice_no") -> DataFrame:
    """Rows of ``df`` once for every slice that holds their clock time, with the slice's number, from 1.

    Slices are pairs of dates that may leave out their last parts; both ends
    belong to a slice whole (see :func:`named_span`).  ``time_col`` is a timestamp
    without zone; rows without a time are in no slice.  All slices are found in
    one pass over the rows.
    """
    clock = lambda instant: F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")
    inside = [
        F.when((F.col(time_col) >= clock(named_span(first)[0])) & (F.col(time_col) < clock(named_span(last)[1])), number)
        for number, (first, last) in enumerate(slices, 1)]
    return df.withColumn(number_col, F.explode(F.array_compact(F.array(*inside))))
