"""Exact quantiles that stay distributed.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a hot group holding a third of a
very large table.  A first job counts the values of the largest group.  When
it is below ``exact_limit`` the built-in exact aggregate is used directly.
Otherwise the values are checkpointed, an approximate sketch brackets each
requested order statistic, a counting pass checks the bracket and finds how
many values lie below it, and only the few values inside the bracket are
sorted to read the exact order statistics.  Either way quantiles interpolate
linearly at position ``p (n - 1)`` of the ascending values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize

_ONE_GROUP = "_strata_one_group"


def _group_cols(keys: Sequence[str]) -> list[str]:
    return list(keys) if keys else [_ONE_GROUP]


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = 100_000,
    exact_limit: int = 2_000_000,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    Returns one row per group that has at least one present value, with the
    group keys, ``n_values`` and one column per probability (``names``).
    Nulls and NaN are skipped.
    """
    probs = [float(p) for p in probs]
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    keys = list(keys)
    gcols = _group_cols(keys)
    vcol = F.col(value) if isinstance(value, str) else value
    vals = df.select(
        *([F.col(k) for k in keys] if keys else [F.lit(0).alias(_ONE_GROUP)]),
        vcol.cast("double").alias("_v"),
    ).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    vals = materialize(vals)

    largest = vals.groupBy(*gcols).count().agg(F.max("count")).first()[0] or 0
    if largest <= exact_limit:
        small = vals.groupBy(*gcols).agg(
            F.count("_v").alias("n_values"), F.percentile("_v", probs).alias("_qs"))
        out = small.select(*gcols, "n_values", *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
        return out.drop(_ONE_GROUP) if not keys else out

    margin = 3.0 / accuracy
    los = [max(0.0, p - margin) for p in probs]
    his = [min(1.0, p + margin) for p in probs]
    sketch = vals.groupBy(*gcols).agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", los, accuracy).alias("_lo"),
        F.percentile_approx("_v", his, accuracy).alias("_hi"),
    )

    # Counting pass: values strictly below each lower bound and at or below
    # each upper bound.  One row per group, one pair of counts per quantile.
    joined = vals.join(sketch, gcols)
    counts = joined.groupBy(*gcols).agg(
        *[F.count_if(F.col("_v") < F.col("_lo")[i]).alias(f"_below{i}") for i in range(len(probs))],
        *[F.count_if(F.col("_v") <= F.col("_hi")[i]).alias(f"_upto{i}") for i in range(len(probs))],
    )
    bounds = sketch.join(counts, gcols)
    lo_exprs, hi_exprs, below_exprs, pos_exprs = [], [], [], []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        ok = (F.floor(pos) >= F.col(f"_below{i}")) & (F.ceil(pos) < F.col(f"_upto{i}"))
        lo_exprs.append(F.when(ok, F.col("_lo")[i]).otherwise(F.col("_min")))
        hi_exprs.append(F.when(ok, F.col("_hi")[i]).otherwise(F.col("_max")))
        below_exprs.append(F.when(ok, F.col(f"_below{i}")).otherwise(F.lit(0)))
        pos_exprs.append(pos)
    bounds = bounds.select(
        *gcols,
        "_n",
        F.array(*lo_exprs).alias("_blo"),
        F.array(*hi_exprs).alias("_bhi"),
        F.array(*below_exprs).alias("_bbelow"),
        F.array(*pos_exprs).alias("_bpos"),
    )

    # Selection pass: only values inside some bracket are kept and sorted.
    idx = F.sequence(F.lit(0), F.lit(len(probs) - 1))
    inside = vals.join(bounds, gcols).select(
        *gcols,
        "_v",
        "_bbelow",
        "_bpos",
        F.explode(
            F.filter(idx, lambda i: (F.col("_v") >= F.col("_blo")[i]) & (F.col("_v") <= F.col("_bhi")[i]))
        ).alias("_i"),
    )
    w = Window.partitionBy(*gcols, "_i").orderBy("_v")
    ranked = inside.select(
        *gcols,
        "_i",
        "_v",
        (F.row_number().over(w) - 1 + F.col("_bbelow")[F.col("_i")]).alias("_rank"),
        F.col("_bpos")[F.col("_i")].alias("_pos"),
    ).where((F.col("_rank") == F.floor("_pos")) | (F.col("_rank") == F.ceil("_pos")))
    picked = ranked.groupBy(*gcols, "_i").agg(
        F.max(F.when(F.col("_rank") == F.floor("_pos"), F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_rank") == F.ceil("_pos"), F.col("_v"))).alias("_b"),
        F.first("_pos").alias("_pos"),
    )
    picked = picked.select(
        *gcols,
        "_i",
        (F.col("_a") + (F.col("_pos") - F.floor("_pos")) * (F.col("_b") - F.col("_a"))).alias("_q"),
    )
    wide = picked.groupBy(*gcols).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )
    out = sketch.select(*gcols, F.col("_n").alias("n_values")).join(wide, gcols)
    return out.drop(_ONE_GROUP) if not keys else out
