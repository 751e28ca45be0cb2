"""Streaming jobs: results equal the batch computation, also after a stop and a restart with
late and redelivered rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from strata.streaming import jobs
from tests.oracle import assert_same_rows, sql_text


def test_review_scores_survive_restart(spark, sf001):
    reviews = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    tmp = tempfile.mkdtemp(prefix="stream-src-")
    src = os.path.join(tmp, "reviews.parquet")
    state = os.path.join(tmp, "state")
    first = reviews.where(F.col("review_id") % 2 == 0)
    first.write.parquet(src)
    out1 = jobs.review_stream_product_scores(spark, tmp, state_dir=state)
    assert out1.count() > 0
    # Later arrivals: the other half plus a redelivered copy of reviews already counted.
    reviews.where(F.col("review_id") % 2 == 1).write.mode("append").parquet(src)
    first.limit(50).write.mode("append").parquet(src)
    out2 = jobs.review_stream_product_scores(spark, tmp, state_dir=state)
    assert_same_rows(out2, sf001, sql_text("strata.streaming", "reviews_scores"))


def test_weather_hourly_matches_batch(spark, odd):
    out = jobs.weather_stream_hourly(spark, odd)
    assert_same_rows(out, odd, sql_text("strata.streaming", "weather_hourly"))
