"""Distribution summaries: describe tables, histograms, kernel densities and box plots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.cleaning import with_global_stats
from strata.operators.quantiles import exact_quantiles
from strata.session import materialize


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot numeric ``cols`` to (keys, name, value) rows, values cast to double."""
    pairs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in cols]
    return df.select(*keys, F.inline(F.array(*pairs)))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column, one row per column."""
    cols = list(cols)
    long = long_values(df, cols).where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], keys=["column_name"],
                            names=["q1", "median", "q3"]).drop("n_values")
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(moments, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
        "mean", "std", "min", "q1", "median", "q3", "max",
    )


def kernel_density(values: DataFrame, col: str, grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``s n^(-1/5)`` on an even grid from min to max.

    Values are first reduced to (value, count) so repeats cost nothing, and
    each value only visits grid points within 39 bandwidths, beyond which the
    normal density underflows to exactly zero in double precision; the sum is
    therefore the same as over every grid point.
    """
    v = values.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    stats = v.agg(
        F.count("_v").alias("_n"),
        F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    ).where("_max > _min")
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).withColumn(
        "_step", (F.col("_max") - F.col("_min")) / (grid_points - 1))
    counted = v.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    reach = 39.0
    j = with_global_stats(counted, stats)
    lo = F.greatest(F.lit(0), F.ceil((F.col("_v") - reach * F.col("_h") - F.col("_min")) / F.col("_step")))
    hi = F.least(F.lit(grid_points - 1), F.floor((F.col("_v") + reach * F.col("_h") - F.col("_min")) / F.col("_step")))
    contrib = j.where(lo <= hi).select(
        "_v", "_c", "_n", "_h", "_min", "_step",
        F.explode(F.sequence(lo.cast("int"), hi.cast("int"))).alias("grid_index"),
    )
    x = F.col("_min") + F.col("grid_index") * F.col("_step")
    u = (x - F.col("_v")) / F.col("_h")
    phi = F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    dens = contrib.groupBy("grid_index").agg(
        F.sum(F.col("_c") * phi).alias("_k"),
    )
    grid = stats.select(F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("grid_index"),
                        "_n", "_h", "_min", "_max", "_step")
    out = grid.join(dens, "grid_index", "left")
    xval = F.when(F.col("grid_index") == grid_points - 1, F.col("_max")).otherwise(
        F.col("_min") + F.col("grid_index") * F.col("_step"))
    return out.select(
        F.col("grid_index").cast("int").alias("grid_index"),
        xval.alias("x"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("_n") * F.col("_h"))).alias("density"),
    )


def histogram_normal_fit(values: DataFrame, col: str, max_bins: int = 50) -> DataFrame:
    """Freedman-Diaconis density histogram with the fitted normal density at each bin midpoint."""
    v = materialize(
        values.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    q = exact_quantiles(v, "_v", [0.25, 0.75], names=["_q1", "_q3"]).drop("n_values")
    stats = v.agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.avg("_v").alias("_mean"),
        F.stddev_pop("_v").alias("_sd"),
    ).where("_n > 0")
    stats = with_global_stats(stats, q)
    n = F.col("_n").cast("double")
    h = 2 * (F.col("_q3") - F.col("_q1")) * F.pow(n, -1.0 / 3)
    span = F.col("_max") - F.col("_min")
    nb = F.when(span == 0, F.lit(1)).when(
        h > 0, F.least(F.lit(max_bins), F.ceil(span / h))
    ).otherwise(F.least(F.lit(max_bins), F.floor(F.sqrt(n))))
    stats = stats.withColumn("_nb", F.greatest(F.lit(1), nb).cast("int")).withColumn(
        "_w", span / F.col("_nb"))
    j = with_global_stats(v, stats.select("_min", "_max", "_nb", "_w"))
    b = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.col("_nb") - 1, F.floor((F.col("_v") - F.col("_min")) / F.col("_w")).cast("int")))
    counts = j.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_values"))
    bins = stats.select(F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bin"),
                        "_n", "_min", "_max", "_nb", "_w", "_mean", "_sd")
    out = bins.join(counts, "bin", "left")
    low = F.col("_min") + F.col("bin") * F.col("_w")
    high = F.when(F.col("bin") == F.col("_nb") - 1, F.col("_max")).otherwise(F.col("_min") + (F.col("bin") + 1) * F.col("_w"))
    mid = (low + high) / 2
    z = (mid - F.col("_mean")) / F.col("_sd")
    normal = F.when((F.col("_w") > 0) & (F.col("_sd") > 0),
                    F.exp(-0.5 * z * z) / (F.col("_sd") * math.sqrt(2 * math.pi)))
    nv = F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        low.alias("bin_low"),
        high.alias("bin_high"),
        nv.alias("n_values"),
        F.when(F.col("_w") > 0, nv / (F.col("_n") * F.col("_w"))).alias("density"),
        normal.alias("normal_density"),
    )


def box_stats(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts per group."""
    keys = list(keys)
    v = long.where(F.col(value).isNotNull() & ~F.isnan(value))
    q = exact_quantiles(v, value, [0.25, 0.5, 0.75], keys=keys, names=["q1", "median", "q3"])
    j = v.join(q.select(*keys, "q1", "q3"), keys)
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    x = F.col(value)
    w = j.groupBy(*keys).agg(
        F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
        F.max(F.when(x <= hi_fence, x)).alias("whisker_high"),
        F.count_if((x < lo_fence) | (x > hi_fence)).alias("n_outliers"),
    )
    return q.join(w, keys).select(*keys, "n_values", "q1", "median", "q3", "whisker_low", "whisker_high",
                                  F.col("n_outliers").cast("bigint"))
