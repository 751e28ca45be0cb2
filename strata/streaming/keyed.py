"""Structured Streaming jobs whose per-key results stay exact under redelivery, late rows and restarts.

A stream is read from a table's Parquet files, repeated records are dropped by
Spark's streaming deduplication (its state lives in the query's checkpoint),
and each micro-batch is handled in ``foreachBatch``:

1. the batch's new records are appended to a ``records`` table under the
   batch id, so a re-executed batch rewrites only its own folder;
2. every key the batch touches is recomputed from all records of that key and
   written to a ``results`` table under the batch id.

Reading the results keeps the row of the latest batch per key.  The query
checkpoint records which source files were consumed, so a restart resumes
where the last committed batch ended and never counts a record twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"


def stream_table(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of one table."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    # A table stored as one file is matched by a one-name pattern so the stream
    # lists files; a table stored as a folder of part files is read as such.
    pattern = path[:-1] + "[t]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run_keyed_stream(stream: DataFrame, dedupe_cols: Sequence[str], keys: Sequence[str],
                     recompute: Callable[[DataFrame], DataFrame], state_dir: str) -> None:
    """Run ``stream`` to the end of its available input, maintaining per-key results under ``state_dir``."""
    spark = stream.sparkSession
    records_dir, results_dir = f"{state_dir}/records", f"{state_dir}/results"
    keys = list(keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        batch.write.mode("overwrite").parquet(f"{records_dir}/{BATCH_COL}={batch_id}")
        touched = batch.select(*keys).distinct()
        everything = spark.read.parquet(records_dir).drop(BATCH_COL)
        affected = everything.join(touched, keys, "left_semi")
        recompute(affected).write.mode("overwrite").parquet(f"{results_dir}/{BATCH_COL}={batch_id}")
        batch.unpersist()

    query = (stream.dropDuplicates(list(dedupe_cols)).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_results(spark: SparkSession, state_dir: str, keys: Sequence[str]) -> DataFrame:
    """Current result per key: the row written by the latest batch that touched it."""
    try:
        res = spark.read.parquet(f"{state_dir}/results")
    except AnalysisException:
        return None
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return res.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", BATCH_COL)
