"""Date and time expressions: strict parsing, calendar parts, local time and holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regular expressions that a value must match in full before it is parsed
# with the Java pattern of the same format; they make parsing strict.
_FORMAT_SHAPES = {
    "yyyyMMdd": r"^[0-9]{8}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def parse_date(col: Column | str, fmt: str) -> Column:
    """Parse text as a date in exactly ``fmt``; anything else gives null, never an error."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("string")
    parsed = F.to_date(F.try_to_timestamp(c, F.lit(fmt)))
    shape = _FORMAT_SHAPES.get(fmt)
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def parse_date_any(col: Column | str, formats: list[str]) -> Column:
    """First successful strict parse among ``formats``."""
    return F.coalesce(*[parse_date(col, f) for f in formats])


def weekday_monday0(date: Column) -> Column:
    """Day of week with Monday = 0 through Sunday = 6."""
    return F.weekday(date)


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant as a zone-less timestamp, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def to_local_time(instant: Column, zone: str) -> Column:
    """Clock time of an instant in ``zone`` as a zone-less timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def truncate_instant_to_hour(instant: Column) -> Column:
    """Start of the absolute hour holding an instant, independent of time zones and daylight saving."""
    micros = F.unix_micros(instant)
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    """The n-th given weekday of a month (n counted from 1)."""
    first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), weekday)
    return F.date_add(first, 7 * (n - 1))


def _last_weekday(year: Column, month: int, last_day: int, weekday: str) -> Column:
    return F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(last_day)), 7), weekday)


def _observed(day: Column) -> Column:
    """A fixed-date holiday on Saturday is observed on Friday, on Sunday on Monday."""
    dow = F.dayofweek(day)
    return F.when(dow == 7, F.date_sub(day, 1)).when(dow == 1, F.date_add(day, 1)).otherwise(day)


# First year Juneteenth National Independence Day is a federal holiday.
JUNETEENTH_FROM = 2021


def federal_holidays(year: Column) -> Column:
    """Observed dates of the eleven US federal holidays of a year, as an array of dates.

    New Year's Day observed on a Friday falls in the previous year, so callers
    should include the year after their last date.
    """
    def fixed(month: int, day: int) -> Column:
        return _observed(F.make_date(year, F.lit(month), F.lit(day)))

    days = [
        fixed(1, 1),
        _nth_weekday(year, 1, "Mon", 3),
        _nth_weekday(year, 2, "Mon", 3),
        _last_weekday(year, 5, 31, "Mon"),
        F.when(year >= JUNETEENTH_FROM, fixed(6, 19)),
        fixed(7, 4),
        _nth_weekday(year, 9, "Mon", 1),
        _nth_weekday(year, 10, "Mon", 2),
        fixed(11, 11),
        _nth_weekday(year, 11, "Thu", 4),
        fixed(12, 25),
    ]
    return F.filter(F.array(*days), lambda d: d.isNotNull())


def holiday_table(dates: DataFrame, date_col: str) -> DataFrame:
    """Observed federal holiday dates for every year the dates touch, plus the year after.

    One row per holiday date; eleven rows per year, so its size is bounded by
    the calendar span of the data, not by the number of rows.
    """
    years = dates.select(F.year(date_col).alias("_y")).where(F.col("_y").isNotNull()).distinct()
    years = years.select(F.explode(F.array(F.col("_y"), F.col("_y") + 1)).alias("_y")).distinct()
    return years.select(F.explode(federal_holidays(F.col("_y"))).alias("holiday_date")).distinct()
