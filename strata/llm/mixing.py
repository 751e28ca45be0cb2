"""Mix sources to target weights with a low-discrepancy block schedule.

Every source's documents are shuffled into one stream and cut into blocks of
equal word count.  The schedule's slots take the points of the golden-ratio
sequence; a point falls into one source's share of the cumulative weights, and
the slot's rank among that source's slots names the block it reads.  Every
stretch of the schedule is then close to the target mix, and no block repeats
before its source has been read through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import broadcast_if_small, checkpointed, stored
from strata.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
GOLDEN = 0.6180339887498949
CHUNK_SLOTS = 1 << 16  # slots ranked in one window
STREAM_PARTS = 4096  # stretches of a source's stream that are ordered apart
SHARE_CELLS = 4096  # cells of the unit interval, to find a point's source by equality


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of every source: all words together, shared by weight, at most three times a source's size.

    ``sizes`` has ``source`` and ``source_size``.  Weights repeat 1, 2, 3 over the
    sources in code-point order, null last.  What a full source cannot take is
    reshared among the rest until none is above its limit.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(order) - 1) % len(WEIGHTS) + 1)
    sources = checkpointed(sizes.withColumn("weight", weight))
    most = MAX_REPEATS * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight
    while True:
        full = most <= level * F.col("weight")
        taken, free = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        after = (total - (taken or 0)) / free if free else level
        if after <= level:
            break
        level = after
    return sources.withColumn("target", F.least(most.cast("double"), F.lit(level) * F.col("weight")))


def _golden_point(slot: Column) -> Column:
    """Fractional part of slot times the golden ratio, split so that large slots keep their precision."""
    high, low = F.floor(slot / CHUNK_SLOTS), slot % CHUNK_SLOTS
    point = (high * ((CHUNK_SLOTS * GOLDEN) % 1.0)) % 1.0 + (low * GOLDEN) % 1.0
    return point % 1.0


def block_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """One row per slot: ``slot``, ``source``, ``pass`` (times the source was read before) and ``block``."""
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = spark.range(round(total / block_words)).withColumnRenamed("id", "slot")
    upto = F.sum("target").over(Window.orderBy(F.col("source").isNull(), "source")) / F.lit(total or 1.0)
    shares = targets.withColumn("share_end", upto).withColumn(
        "share_start", F.coalesce(F.lag("share_end").over(Window.orderBy(F.col("source").isNull(), "source")), F.lit(0.0)))
    last = F.max(F.when(F.col("target") > 0, F.col("share_end"))).over(Window.partitionBy())
    shares = shares.where("target > 0").withColumn(
        "share_end", F.when(F.col("share_end") == last, F.lit(2.0)).otherwise(F.col("share_end")))
    cell = F.sequence(
        F.floor(F.col("share_start") * SHARE_CELLS), F.floor(F.least("share_end", F.lit(1.0)) * SHARE_CELLS))
    shares = checkpointed(shares.withColumn("cell", F.explode(cell)))
    point = slots.withColumn("point", _golden_point(F.col("slot"))).withColumn("cell", F.floor(F.col("point") * SHARE_CELLS))
    dealt = point.join(broadcast_if_small(shares), "cell").where("point >= share_start and point < share_end")
    dealt = dealt.select("slot", "source", "source_size", F.floor(F.col("slot") / CHUNK_SLOTS).alias("chunk"))
    counts = dealt.groupBy("source", "chunk").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("chunk")) - F.col("n")
    offsets = checkpointed(counts.select(F.col("source").alias("of"), F.col("chunk").alias("at"), earlier.alias("before")))
    rank = F.row_number().over(Window.partitionBy("source", "chunk").orderBy("slot")) - 1
    ranked = dealt.withColumn("rank", rank).join(
        broadcast_if_small(offsets), F.col("source").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("at")))
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    blocks = F.ceil(F.col("source_size") / block_words)
    ranked = ranked.select("slot", "source", F.floor(F.col("rank") / blocks).alias("pass"), (F.col("rank") % blocks).alias("block"))
    return ranked.where(F.col("pass") < MAX_REPEATS)


def _streams(documents: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Size of every document and its first word's place in its source's shuffled stream."""
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_col, text_col, source_col).alias("row_key"))
    rows = stored(rows.withColumn("part", F.shiftrightunsigned(F.xxhash64("row_key"), 52)))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    parts = checkpointed(parts.select(F.col("source").alias("of"), F.col("part").alias("at"), before.alias("before")))
    inside = Window.partitionBy("source", "part").orderBy("row_key").rowsBetween(Window.unboundedPreceding, 0)
    copy = F.row_number().over(Window.partitionBy("source", "part", "row_key").orderBy("row_key"))
    placed = rows.withColumns({"inside": F.sum("size").over(inside) - F.col("size"), "copy": copy})
    placed = placed.join(
        broadcast_if_small(parts), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    return placed.select("id", "source", "size", "row_key", "copy", (F.col("before") + F.col("inside")).alias("start"))


def mix_plan(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Returns one row per input row: ``id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``taken``, and ``row_key`` with ``copy``, which
    tell equal rows apart.  Null and empty texts have no words and are taken 0
    times; rows without a source form one source; an empty table stays empty.
    """
    streams = stored(_streams(documents, id_col, text_col, source_col))
    targets = checkpointed(source_targets(streams.groupBy("source").agg(F.sum("size").alias("source_size"))))
    takes = block_schedule(targets, block_words).groupBy("source", "block").agg(F.count("*").alias("takes"))
    takes = takes.select(F.col("source").alias("of"), F.col("block").alias("taken_block"), "takes")
    touched = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))
    pieces = streams.where("size > 0").withColumn("block", F.explode(touched))
    words = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest(
        F.col("start"), F.col("block") * block_words)
    joined = pieces.withColumn("words", words).join(
        takes, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("taken_block")))
    taken = joined.groupBy("row_key", "copy").agg(F.sum(F.col("words") * F.col("takes")).cast("long").alias("taken"))
    shares = targets.select(F.col("source").alias("of"), "source_size", "target")
    plan = streams.join(taken, ["row_key", "copy"], "left").join(
        broadcast_if_small(shares), F.col("source").eqNullSafe(F.col("of")))
    return plan.select(
        "id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "row_key", "copy")


def mixed_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mix itself: every document as often as its blocks are taken, with the columns of ``documents``.

    A document whose last pass is partial gives one more row with the words of
    that pass, joined by single spaces; other rows keep their text.
    """
    plan = mix_plan(documents, id_col, text_col, source_col).where("taken > 0").select("row_key", "copy", "size", "taken")
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col, source_col).alias("row_key"))
    keyed = keyed.withColumn("copy", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key")))
    passes = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))
    rows = keyed.join(plan, ["row_key", "copy"]).withColumn("pass", F.explode(passes))
    left = F.col("taken") - (F.col("pass") - 1) * F.col("size")
    text = F.col("row")[text_col]
    part = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), 1, left.cast("int")), " ")
    text = F.when(left < F.col("size"), part).otherwise(text)
    return rows.select(*((text if c == text_col else F.col("row")[c]).alias(c) for c in documents.columns))


def weighted_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix takes from every document, beside its source's size and target."""
    plan = mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken")
