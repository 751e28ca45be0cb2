"""Table sources and sinks: exact CSV round trips and versioned key-merged tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# CSV options under which text survives a write and read unchanged: white space
# kept, quotes doubled, and records allowed to span lines.
CSV_EXACT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Null is written as nothing and an empty string as two quotes.  The reader turns
# an unquoted empty field into its null marker, which no text may equal.
CSV_WRITE_OPTIONS = CSV_EXACT_OPTIONS | {"nullValue": "", "emptyValue": '""'}
CSV_READ_OPTIONS = CSV_EXACT_OPTIONS | {"nullValue": "\x01null\x01", "emptyValue": ""}


def write_csv_exact(df: DataFrame, path: str) -> None:
    """Write headed CSV files that read back to the same rows with :func:`read_csv_exact`."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files written by :func:`write_csv_exact` with an explicit schema."""
    return spark.read.options(**CSV_READ_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV with white space preserved; types inferred only when no schema is given."""
    reader = spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def stack_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Stack headed CSV files whose columns differ in number and order, aligned by column name.

    Every file starts with a header made of names in ``schema``; a column that a
    file lacks is null for its rows.  Files are read once without their headers'
    meaning: the header record of each file, the only one made of column names
    alone, is joined back to the file's rows.  Times carry their offset from UTC.
    """
    width = len(schema)
    names = F.array(*[F.lit(f.name) for f in schema])
    raw = spark.read.options(**CSV_READ_OPTIONS | {"header": "false"}).option("recursiveFileLookup", "true").schema(
        T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])).csv(folder)
    records = raw.select(F.col("_metadata.file_path").alias("_file"), F.array(*raw.columns).alias("_values"))
    is_header = F.col("_values")[0].isNotNull() & F.forall(
        "_values", lambda v: v.isNull() | F.array_contains(names, v))
    headers = records.where(is_header).groupBy("_file").agg(F.first("_values").alias("_header"))
    rows = records.where(~is_header).join(headers, "_file", "left").withColumn(
        "_header", F.coalesce("_header", F.raise_error(F.concat(F.lit("no known header in "), F.col("_file")))))
    return rows.select(*[
        F.try_element_at("_values", F.nullif(F.array_position("_header", f.name), F.lit(0)).cast("int"))
        .cast(f.dataType).alias(f.name) for f in schema])


def current_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The latest committed version of a versioned table and its number (0 when there is none).

    ``<path>/commits`` names the folder of every finished version; folders of
    merges that stopped before their commit are never read.
    """
    try:
        latest = spark.read.schema("version long, folder string").parquet(f"{path}/commits").orderBy(F.desc("version")).first()
    except AnalysisException:
        latest = None
    return (None, 0) if latest is None else (spark.read.parquet(latest["folder"]), latest["version"])


def merge_latest(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[Column], prefer_updates: bool = False) -> DataFrame:
    """Merge ``updates`` into the table at ``path``, keeping the first row per key under ``order``.

    The result is written to a folder of its own and then committed by one small
    record, so a stopped merge never damages or changes the current table, and
    re-running a merge on the same inputs gives the same rows.  Returns the new
    version.
    """
    current, version = current_version(spark, path)
    fresh = updates.withColumn("_src", F.lit(0))
    combined = fresh if current is None else current.select(updates.columns).withColumn(
        "_src", F.lit(1)).unionByName(fresh)
    order = ([F.col("_src").asc()] if prefer_updates else []) + list(order)
    w = Window.partitionBy(*keys).orderBy(*order)
    merged = combined.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_src")
    folder = f"{path}/data/{uuid.uuid4().hex}"
    merged.write.parquet(folder)
    commit = spark.createDataFrame([(version + 1, folder)], "version long, folder string")
    commit.coalesce(1).write.mode("append").parquet(f"{path}/commits")
    back = spark.read.parquet(folder)
    return back.select([back[f.name].cast(f.dataType).alias(f.name) for f in updates.schema.fields])
