"""Association rules with one consequent from frequent item sets, with exact counts."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = ("antecedent array<string>, consequent string, n_antecedent bigint, n_both bigint, support double, "
               "confidence double, lift double")


def association_rules(pairs: DataFrame, basket: str, item: str, min_count: int, min_share: float,
                      min_confidence: float) -> DataFrame:
    """Rules "baskets holding the antecedent also hold the consequent".

    ``pairs`` has one row per basket and item it holds.  An item set of any size
    is frequent when at least ``min_count`` baskets and at least the share
    ``min_share`` of all baskets hold it.  Each frequent set gives one rule per
    member as consequent; rules below ``min_confidence`` are left out.

    Items that are not frequent themselves can be in no frequent set, so they
    leave before the baskets are put together; parallel FP-growth then deals
    conditional transactions by item instead of counting candidate sets.
    """
    spark = pairs.sparkSession
    held = pairs.select(F.col(basket).alias("_b"), F.col(item).alias("_i")).distinct()
    n = held.select("_b").distinct().count()
    # The comparison is on whole numbers, apart from rounding of the share itself.
    least = max(min_count, 1, -int(-(n * min_share - 1e-9) // 1))
    frequent = held.groupBy("_i").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= least).select("_i")
    baskets = held.join(frequent, "_i").groupBy("_b").agg(F.collect_list("_i").alias("items")).where(
        F.size("items") > 1).select("items").persist()
    m = baskets.count()
    if m < least:
        baskets.unpersist()
        return spark.createDataFrame([], RULE_SCHEMA)
    # Half a basket below the limit keeps rounding from raising it.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / m, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_both")).where(
        F.size("items") > 1)
    # Baskets of one item were left out above, so single items are counted over all baskets.
    singles = held.groupBy("_i").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= least)
    counts = sets.select(F.col("items").alias("antecedent"), F.col("n_both").alias("n_antecedent")).unionByName(
        singles.select(F.array("_i").alias("antecedent"), F.col("_c").alias("n_antecedent")))
    rules = sets.select("items", "n_both", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "n_both")
    confidence = F.col("n_both") / F.col("n_antecedent")
    return rules.join(counts, "antecedent").where(confidence >= min_confidence).join(
        singles.withColumnRenamed("_i", "consequent"), "consequent").select(
        "antecedent", "consequent", "n_antecedent", "n_both", (F.col("n_both") / F.lit(n)).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("_c") / F.lit(n))).alias("lift"))
