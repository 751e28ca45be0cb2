"""Weather station jobs: cleaning, local time, hourly and daily resampling, gaps,
coverage, outage backfill and distribution summaries.

Jobs read ``weather_obs`` or ``weather_history_obs`` from ``data_dir``.  Hours are absolute (UTC
instants truncated to the hour); days are local dates in the venues' zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import to_local_time, truncate_instant_to_hour
from strata.operators.summaries import box_stats, long_values
from strata.operators.timeseries import gaps_between, interpolate_linear, time_slices
from strata.session import new_output_dir, read_table, write_table

# Zone of the venues' clocks.
LOCAL_ZONE = "America/Los_Angeles"
# Measures of a reading.
MEASURES = ["humidity", "temperature_c", "rain_mm_per_hour", "wind_speed_kph"]
# Plausibility rules: temperatures below this are sensor faults.
MIN_TEMPERATURE_C = -10.0
# Humidity flagged questionable is blanked when below this or exactly 100.
MIN_FLAGGED_HUMIDITY = 10.0
QUESTIONABLE_FLAG = "Q"
CLEAN_COLUMNS = ["station_id", "site_id", "observation_time_utc", "local_time", "local_date", *MEASURES]
# Clock-time bands (inclusive, in seconds since local midnight) of the daily features.
MORNING = (8 * 3600, 11 * 3600)
OPENING_HOURS = (9 * 3600, 17 * 3600)
EVENING = (18 * 3600, 23 * 3600)
# Longest run of missing days the daily interpolation bridges from each side.
INTERPOLATION_LIMIT = 5
# Gap between readings that counts as a break, and the outage that gets backfilled.
GAP_SECONDS = 360
OUTAGE_SECONDS = 3600
BACKFILL_DAYS = 10
# Stretches of interest, named by dates whose last parts may be missing; both ends belong to them.
SLICES = [
    ("2017-03-15 12:00", "2017-03-15 19:20"), ("2017-03-15 19:09", "2017-03-16 02:09:59"), ("2017-03-17 07", "2017-03-17 16"),
    ("2017-05-01 11:19", "2017-05-01 13:26"), ("2015-10-10 15:20:00", "2015-10-18 13:20:00"), ("2014-04-09 05:46", "2014-04-10 11:15"),
]
# Days with fewer present values per measure than this are thin.
MIN_DAILY_VALUES = 100

_MICROS_PER_DAY = 86_400_000_000


def mask_readings(df: DataFrame) -> DataFrame:
    """Blank implausible temperatures and questionable low or saturated humidity."""
    hum_bad = (F.col("humidity_qc") == QUESTIONABLE_FLAG) & (
        (F.col("humidity") < MIN_FLAGGED_HUMIDITY) | (F.col("humidity") == 100))
    return df.withColumns({
        "temperature_c": F.when(~(F.col("temperature_c") < MIN_TEMPERATURE_C) | F.col("temperature_c").isNull(),
                                F.col("temperature_c")),
        "humidity": F.when(hum_bad, F.lit(None)).otherwise(F.col("humidity")),
    })


def clean_readings(raw: DataFrame) -> DataFrame:
    """One row per reading with masked values and the local clock time and date."""
    df = mask_readings(raw.where(F.col("observation_time_utc").isNotNull()))
    local = to_local_time(F.col("observation_time_utc"), LOCAL_ZONE)
    return df.withColumn("local_time", local).withColumn("local_date", F.to_date("local_time")).select(*CLEAN_COLUMNS)


def cleaned(spark: SparkSession, data_dir: str, table: str = "weather_obs") -> DataFrame:
    return clean_readings(read_table(spark, data_dir, table))


def weather_readings_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean readings with Pacific local time, written as a table."""
    return write_table(cleaned(spark, data_dir), output_dir or new_output_dir(spark, "weather_readings_clean"))


def weather_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean, max and count per station and measure, empty hours included."""
    df = cleaned(spark, data_dir).withColumn("hour_start", truncate_instant_to_hour(F.col("observation_time_utc")))
    long = long_values(df, MEASURES, keys=["station_id", "hour_start"], name_col="measure")
    agg = long.groupBy("station_id", "hour_start", "measure").agg(
        F.avg("value").alias("mean_value"), F.max("value").alias("max_value"), F.count("value").alias("n_values"))
    bounds = df.groupBy("station_id").agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    spine = bounds.select(
        "station_id",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    ).select("station_id", "hour_start", F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"))
    out = spine.join(agg, ["station_id", "hour_start", "measure"], "left")
    return out.select("station_id", "hour_start", "measure", "mean_value", "max_value",
                      F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"))


def humidity_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of hourly mean humidity by site, month and local hour of day."""
    # Date and hour are read off the local time itself, so the session's time zone plays no part.
    local_hour = [F.to_date("local_time").alias("_day"), F.hour("local_time").alias("hour")]
    hourly = cleaned(spark, data_dir).groupBy("site_id", *local_hour).agg(F.avg("humidity").alias("_hm"))
    return hourly.where(F.col("_hm").isNotNull()).groupBy("site_id", F.month("_day").alias("month"), "hour").agg(
        F.avg("_hm").alias("mean_humidity"), F.count(F.lit(1)).alias("n_hours")
    ).select("site_id", F.col("month").cast("int"), F.col("hour").cast("int"), "mean_humidity", "n_hours")


def weather_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals of more than six minutes between consecutive readings of a station."""
    df = read_table(spark, data_dir, "weather_obs")
    return gaps_between(df, ["station_id"], "observation_time_utc", GAP_SECONDS)


def weather_fault_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings around each station day's temperature faults, to see whether other measures failed too.

    A day's window covers whole local clock hours, from the hour of its first
    fault to the hour of its last.  Days with faults are few, so only their
    hour bounds are joined back to the readings.
    """
    local = to_local_time(F.col("observation_time_utc"), LOCAL_ZONE)
    readings = read_table(spark, data_dir, "weather_history_obs").withColumn("local_time", local)
    day, hour = F.to_date("local_time"), F.hour("local_time")
    is_fault = F.coalesce(F.col("temperature_c") < MIN_TEMPERATURE_C, F.lit(False))
    bounds = readings.where(is_fault).groupBy(F.col("station_id").alias("_station"), day.alias("_day")).agg(
        F.min(hour).alias("_first"), F.max(hour).alias("_last"))
    inside = F.col("station_id").eqNullSafe(F.col("_station")) & (day == F.col("_day")) & hour.between(
        F.col("_first"), F.col("_last"))
    return readings.join(bounds, inside).select(
        "station_id", "observation_time_utc", "local_time", is_fault.alias("is_fault"),
        "temperature_c", "humidity", "rain_mm_per_hour", "wind_speed_kph")


def weather_time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station readings, as received, in the stretches of local time listed in ``SLICES``."""
    local = to_local_time(F.col("observation_time_utc"), LOCAL_ZONE)
    readings = read_table(spark, data_dir, "weather_history_obs").withColumn("local_time", local)
    return time_slices(readings, "local_time", SLICES).select(
        "slice_no", "station_id", "observation_time_utc", "local_time", "temperature_c", "humidity", "rain_mm_per_hour",
        "wind_speed_kph")


def _site_day_spine(df: DataFrame) -> DataFrame:
    bounds = df.groupBy("site_id").agg(F.min("local_date").alias("_lo"), F.max("local_date").alias("_hi"))
    return bounds.select("site_id", F.explode(F.sequence("_lo", "_hi")).alias("local_date"))


def weather_coverage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local days whose present values per measure average under 100, empty days included."""
    df = cleaned(spark, data_dir)
    counts = df.groupBy("site_id", "local_date").agg(*[F.count(m).alias(f"_c_{m}") for m in MEASURES])
    out = _site_day_spine(df).join(counts, ["site_id", "local_date"], "left")
    mean_present = sum((F.coalesce(F.col(f"_c_{m}"), F.lit(0)) for m in MEASURES), F.lit(0)) / len(MEASURES)
    return out.select("site_id", "local_date", mean_present.cast("double").alias("mean_present")).where(
        F.col("mean_present") < MIN_DAILY_VALUES)


def weather_outage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings plus copies from ten days earlier filling every outage longer than an hour.

    Outages are matched to candidate readings with an equi-join on (station,
    UTC day) over the days each shifted outage covers, then filtered on the
    exact bounds: a range join without comparing every reading to every outage.
    """
    base = cleaned(spark, data_dir).drop("local_time", "local_date")
    outages = gaps_between(base, ["station_id"], "observation_time_utc", OUTAGE_SECONDS)
    shift = BACKFILL_DAYS * _MICROS_PER_DAY
    lo = F.unix_micros("gap_start") - shift
    hi = F.unix_micros("gap_end") - shift
    days = outages.select(
        F.col("station_id").alias("_st"), lo.alias("_lo"), hi.alias("_hi"),
        F.explode(F.sequence(F.floor(lo / _MICROS_PER_DAY), F.floor(hi / _MICROS_PER_DAY))).alias("_day"),
    )
    t = F.unix_micros("observation_time_utc")
    cand = base.withColumn("_day", F.floor(t / _MICROS_PER_DAY))
    copies = cand.join(days, (cand["station_id"] == days["_st"]) & (cand["_day"] == days["_day"])).where(
        (t > F.col("_lo")) & (t < F.col("_hi")))
    copies = copies.select(
        "station_id", "site_id",
        F.timestamp_micros(t + shift).alias("observation_time_utc"),
        *MEASURES, F.lit(True).alias("backfilled"))
    return base.withColumn("backfilled", F.lit(False)).unionByName(copies)


def weather_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per site and measure."""
    long = long_values(cleaned(spark, data_dir), MEASURES, keys=["site_id"], name_col="measure")
    return box_stats(long, ["site_id", "measure"])


def _in_band(band: tuple[int, int]) -> F.Column:
    return (F.col("_secs") >= band[0]) & (F.col("_secs") <= band[1])


def _seconds_of_day() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("local_date").cast("timestamp_ntz"), F.col("local_time")) / 1e6


def daily_weather(df: DataFrame) -> DataFrame:
    """Per site, local date and measure: morning mean, opening-hours mean and max, previous evening mean.

    Computed on the full date spine of each site and interpolated over short
    runs of missing days.
    """
    secs = _seconds_of_day()
    long = long_values(df.withColumn("_secs", secs), MEASURES, keys=["site_id", "local_date", "_secs"],
                       name_col="measure")
    v = F.col("value")
    agg = long.groupBy("site_id", "local_date", "measure").agg(
        F.avg(F.when(_in_band(MORNING), v)).alias("morning_mean"),
        F.avg(F.when(_in_band(OPENING_HOURS), v)).alias("open_mean"),
        F.max(F.when(_in_band(OPENING_HOURS), v)).alias("open_max"),
        F.avg(F.when(_in_band(EVENING), v)).alias("_evening"),
    )
    evening = agg.select("site_id", F.date_add("local_date", 1).alias("local_date"), "measure",
                         F.col("_evening").alias("prior_evening_mean"))
    spine = _site_day_spine(df).select(
        "site_id", "local_date", F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("measure"))
    out = (spine.join(agg.drop("_evening"), ["site_id", "local_date", "measure"], "left")
           .join(evening, ["site_id", "local_date", "measure"], "left")
           .withColumn("_pos", F.unix_date("local_date")))
    stats = ["morning_mean", "open_mean", "open_max", "prior_evening_mean"]
    out = interpolate_linear(out, ["site_id", "measure"], "_pos", stats, INTERPOLATION_LIMIT)
    return out.select("site_id", "local_date", "measure", *stats)


def weather_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather statistics per venue with short gaps interpolated."""
    return daily_weather(cleaned(spark, data_dir))
