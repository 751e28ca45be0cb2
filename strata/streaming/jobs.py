"""Streaming jobs over the review and weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import truncate_instant_to_hour
from strata.plans.weather import mask_readings
from strata.session import new_output_dir
from strata.streaming.keyed import latest_results, run_keyed_stream, stream_table

REVIEW_COLUMNS = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("n_reviews", T.LongType()),
    T.StructField("mean_score", T.DoubleType()), T.StructField("n_users", T.LongType()),
    T.StructField("last_review_time", T.LongType()),
])


def product_scores(reviews: DataFrame) -> DataFrame:
    """Per product: distinct reviews, mean score, distinct reviewers and latest review time."""
    return reviews.groupBy("product_id").agg(
        F.countDistinct("review_id").alias("n_reviews"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
        F.countDistinct("user_id").alias("n_users"),
        F.max("review_time").alias("last_review_time"),
    )


def review_stream_product_scores(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-product review counts, mean score and reviewers; redelivered reviews count once.

    Run it again with the same ``state_dir`` to resume after a stop.
    """
    state = state_dir or new_output_dir(spark, "review_stream_product_scores")
    stream = stream_table(spark, data_dir, "reviews", max_files_per_trigger)
    run_keyed_stream(stream, ["review_id"], ["product_id"], product_scores, state)
    out = latest_results(spark, state, ["product_id"])
    if out is None:
        return spark.createDataFrame([], REVIEW_COLUMNS)
    return out.select(*REVIEW_COLUMNS.fieldNames())


WEATHER_COLUMNS = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("hour_start", T.TimestampType()),
    T.StructField("n_readings", T.LongType()), T.StructField("mean_temperature_c", T.DoubleType()),
    T.StructField("mean_humidity", T.DoubleType()), T.StructField("max_wind_speed_kph", T.DoubleType()),
])


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Per station and absolute hour: distinct readings, masked means and the strongest wind."""
    masked = mask_readings(readings)
    return masked.groupBy("station_id", "hour_start").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("temperature_c").alias("mean_temperature_c"),
        F.avg("humidity").alias("mean_humidity"),
        F.max("wind_speed_kph").alias("max_wind_speed_kph"),
    )


def weather_stream_hourly(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming hourly weather per station; re-sent rows count once and late rows update their hour.

    Run it again with the same ``state_dir`` to resume after a stop.
    """
    state = state_dir or new_output_dir(spark, "weather_stream_hourly")
    stream = stream_table(spark, data_dir, "weather_obs", max_files_per_trigger)
    stream = stream.where(F.col("observation_time_utc").isNotNull()).withColumn(
        "hour_start", truncate_instant_to_hour(F.col("observation_time_utc")))
    run_keyed_stream(stream, stream.columns, ["station_id", "hour_start"], hourly_weather, state)
    out = latest_results(spark, state, ["station_id", "hour_start"])
    if out is None:
        return spark.createDataFrame([], WEATHER_COLUMNS)
    return out.select(*WEATHER_COLUMNS.fieldNames())
