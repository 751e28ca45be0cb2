"""Seeded, exact-size holdout splits that do not depend on partitioning or row order.

Every row gets a 64-bit hash of the seed and its identifying columns; the
``k`` rows with the smallest (hash, identifiers) are the holdout.  Finding the
cut needs the k-th smallest hash.  Up to ``exact_limit`` rows a single sorted
window finds it; beyond that an approximate quantile brackets the cut, a
counting pass checks the bracket, and only the rows inside it are sorted, so
no task ever holds more than a small slice of the table.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize


def seeded_hash(seed: int, cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def _lexi_le(cols: Sequence[str], bound: Sequence[str]) -> Column:
    """(cols) <= (bound) in lexicographic order, bound given as column names."""
    result = None
    for i in range(len(cols) - 1, -1, -1):
        c, b = F.col(cols[i]), F.col(bound[i])
        step = (c < b) | ((c == b) & result) if result is not None else (c <= b)
        result = step
    return result


def flag_first_k(df: DataFrame, id_cols: Sequence[str], k: int, seed: int, flag: str,
                 exact_limit: int = 2_000_000, accuracy: int = 100_000) -> DataFrame:
    """Add boolean ``flag``: true on the ``k`` rows first in (seeded hash, id columns) order."""
    id_cols = list(id_cols)
    h = seeded_hash(seed, id_cols)
    # Copy number among rows with the same identifiers, so exact repeats are
    # still distinct positions in the order.
    copy = F.row_number().over(Window.partitionBy(*id_cols).orderBy(*id_cols))
    rows = materialize(df.withColumn("_h", h).withColumn("_copy", copy))
    order = ["_h", *id_cols, "_copy"]
    n = rows.count()
    if k <= 0:
        return rows.withColumn(flag, F.lit(False)).drop("_h", "_copy")
    if k >= n:
        return rows.withColumn(flag, F.lit(True)).drop("_h", "_copy")
    if n <= exact_limit:
        cut = rows.select(*order).orderBy(*order).offset(k - 1).limit(1)
    else:
        p = k / n
        margin = 3.0 / accuracy
        lo_p, hi_p = max(0.0, p - margin), min(1.0, p + margin)
        b = rows.agg(F.percentile_approx("_h", [lo_p, hi_p], accuracy).alias("_b")).first()["_b"]
        lo, hi = int(b[0]), int(b[1])
        below, upto = rows.agg(F.count_if(F.col("_h") < lo), F.count_if(F.col("_h") <= hi)).first()
        if not (below < k <= upto):
            lo, hi, below = -(2 ** 63), 2 ** 63 - 1, 0
        inside = rows.where((F.col("_h") >= lo) & (F.col("_h") <= hi)).select(*order)
        cut = inside.orderBy(*order).offset(k - below - 1).limit(1)
    bound = cut.select(*[F.col(c).alias(f"_cut_{c}") for c in order])
    j = rows.withColumn("_one", F.lit(1)).join(F.broadcast(bound.withColumn("_one", F.lit(1))), "_one")
    out = j.withColumn(flag, _lexi_le(order, [f"_cut_{c}" for c in order]))
    return out.drop("_one", "_h", "_copy", *[f"_cut_{c}" for c in order])


def holdout_split(df: DataFrame, id_cols: Sequence[str], fraction: float, seed: int,
                  test_label: str, train_label: str, **kwargs) -> DataFrame:
    """Label exactly ``ceil(fraction * N)`` rows ``test_label`` and the rest ``train_label``."""
    n = df.count()
    share = Fraction(str(fraction))
    k = math.ceil(share * n)
    flagged = flag_first_k(df, id_cols, k, seed, "_test", **kwargs)
    return flagged.withColumn("split", F.when(F.col("_test"), F.lit(test_label)).otherwise(F.lit(train_label))).drop(
        "_test")


def stratified_folds(df: DataFrame, label: str, id_cols: Sequence[str], folds: int, seed: int,
                     rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``fold`` (0..folds-1): within each label, rows in seeded hash order are dealt round-robin.

    Each label's class sizes differ by at most one row between folds.  The rank
    of a row within its label is found without a global sort: rows go to hash
    range buckets, bucket sizes are counted, and each row's rank is its
    bucket's offset plus its position inside the bucket, which is the only
    part that is sorted.
    """
    id_cols = list(id_cols)
    copy = F.row_number().over(Window.partitionBy(*id_cols).orderBy(*id_cols))
    rows = materialize(df.withColumn("_h", seeded_hash(seed, id_cols)).withColumn("_copy", copy))
    n = rows.count()
    n_buckets = max(1, math.ceil(n / rows_per_bucket))
    # Hashes are uniform over the signed 64-bit range; buckets are equal slices of it.
    width = (2 ** 64) // n_buckets
    bucket = F.least(F.lit(n_buckets - 1), F.floor((F.col("_h").cast("double") + float(2 ** 63)) / float(width)))
    rows = rows.withColumn("_bucket", bucket.cast("int"))
    sizes = rows.groupBy(label, "_bucket").count()
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("count").over(
        Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.row_number().over(Window.partitionBy(label, "_bucket").orderBy("_h", *id_cols, "_copy"))
    ranked = rows.withColumn("_local", local).join(F.broadcast(offsets.select(label, "_bucket", "_offset")),
                                                   [label, "_bucket"])
    rank = F.col("_offset") + F.col("_local") - 1
    return ranked.withColumn("fold", F.pmod(rank, F.lit(folds)).cast("int")).drop(
        "_h", "_copy", "_bucket", "_local", "_offset")
