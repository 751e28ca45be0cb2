"""Column cleaning: missing values, imputation, scaling, binning and deduplication.

Whole-column statistics are computed once as a one-row aggregate and joined
back on a constant key with a broadcast hint: the broadcast side is a single
row whatever the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quantiles import exact_quantiles

_KEY = "_strata_const_key"


def is_missing(df: DataFrame, col: str) -> Column:
    """Null, or NaN for floating-point columns."""
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN and infinities in floating-point columns by null."""
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({
        c: F.when(F.isnan(c) | (F.abs(F.col(c)) == float("inf")), None).otherwise(F.col(c)) for c in cols
    })


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``n_null`` (null or NaN) and ``n_rows``."""
    cols = list(cols or df.columns)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null")) for i, c in enumerate(cols)]
    return agg.select(F.inline(F.array(*pairs)), F.col("_rows").alias("n_rows"))


def row_null_count(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """Number of missing values in each row over ``cols``."""
    cols = list(cols or df.columns)
    total = F.lit(0)
    for c in cols:
        total = total + is_missing(df, c).cast("int")
    return total


def with_global_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach a one-row statistics frame to every row of ``df``."""
    return df.withColumn(_KEY, F.lit(0)).join(
        F.broadcast(stats.withColumn(_KEY, F.lit(0))), _KEY
    ).drop(_KEY)


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing values become the column mean over the present values."""
    stats = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    out = with_global_stats(df, stats)
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in cols}).drop(
        *[f"_mean_{c}" for c in cols])


def impute_group_mean(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Missing values become the mean of their group; missing keys and all-missing groups stay missing.

    The group means are an aggregate (partial aggregation before the shuffle)
    joined back, rather than a window that would hold a whole hot group in one
    task.
    """
    keys = list(keys)
    means = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(F.avg(col).alias("_group_mean"))
    out = df.join(means, keys, "left")
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_group_mean"))).drop("_group_mean").select(df.columns)


def safe_divide(num: Column, den: Column) -> Column:
    """Quotient, null when either side is null or the denominator is zero."""
    return F.when(den != 0, num / den)


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under an explicit total order."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def zscore(df: DataFrame, col: str, out: str) -> DataFrame:
    """``(x - mean) / sample standard deviation`` over the whole column."""
    stats = df.agg(F.avg(col).alias("_zm"), F.stddev_samp(col).alias("_zs"))
    j = with_global_stats(df, stats)
    return j.withColumn(out, safe_divide(F.col(col) - F.col("_zm"), F.col("_zs"))).drop("_zm", "_zs")


def minmax_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """``(x - min) / (max - min)``, null when max equals min."""
    stats = df.agg(F.min(col).alias("_mn"), F.max(col).alias("_mx"))
    j = with_global_stats(df, stats)
    return j.withColumn(out, safe_divide(F.col(col) - F.col("_mn"), F.col("_mx") - F.col("_mn"))).drop("_mn", "_mx")


def quantile_bin_and_clip(df: DataFrame, col: str, bins: int | None, bin_out: str | None,
                          clip: tuple[float, float] | None, clip_out: str | None) -> DataFrame:
    """Quantile bin (count of inner edges strictly below x) and one-pass percentile clipping.

    Both use exact linearly interpolated quantiles of ``col`` over all rows,
    computed together in one distributed quantile job.
    """
    probs: list[float] = []
    names: list[str] = []
    if bins:
        for i in range(1, bins):
            probs.append(i / bins)
            names.append(f"_edge{i}")
    if clip:
        probs += [clip[0], clip[1]]
        names += ["_clip_lo", "_clip_hi"]
    q = exact_quantiles(df, col, probs, names=names).drop("n_values")
    j = with_global_stats(df, q)
    x = F.col(col)
    if bins:
        below = F.lit(0)
        for i in range(1, bins):
            below = below + (F.col(f"_edge{i}") < x).cast("int")
        j = j.withColumn(bin_out, F.when(x.isNotNull(), below))
    if clip:
        j = j.withColumn(
            clip_out,
            F.when(x < F.col("_clip_lo"), F.col("_clip_lo")).when(x > F.col("_clip_hi"), F.col("_clip_hi")).otherwise(x),
        )
    return j.drop(*names)
