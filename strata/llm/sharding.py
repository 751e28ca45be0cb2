"""Byte-limited shards by extendible hashing.

Rows are addressed by the leading bits of their key's hash.  A shard starts as
everything and splits on one more bit only while it is over the limit, so shards
differ in depth and a lookup needs nothing but the key's hash and the directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import broadcast_if_small, checkpointed
from strata.session import read_table

SHARD_BYTES = 8 * 1024 * 1024
STEP_BITS = 16  # bits settled by one pass over the keys
HASH_BITS = 64


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's text columns, and eight for every other column."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    size = F.lit(8 * (len(df.columns) - len(texts))).cast("long")
    for name in texts:
        size = size + F.coalesce(F.octet_length(df[name]), F.lit(0))
    return size


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("shard_hash", HASH_BITS - bits)


def _settle(cells: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """Give every cell of ``bits`` bits its shard's depth and bytes; the depth is null where even the cell is too large.

    ``cells`` holds prefixes of ``bits`` bits and their bytes, all below buckets
    of ``known`` bits that are over the limit.
    """
    first = known + 1 if known else 0
    depths = cells.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(bits))))
    depths = depths.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    sums = depths.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
    fitting = depths.join(sums, ["depth", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("depth", "shard_bytes")).alias("shard"))
    return cells.join(fitting, "cell", "left").select("cell", "shard.depth", "shard.shard_bytes")


def assign_shards(df: DataFrame, key_col: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Add ``row_bytes``, ``shard``, ``shard_page`` and ``shard_bytes`` to every row of ``df``.

    ``shard`` is the bit string that the hashes of all its keys begin with (empty
    when everything fits one shard).  Rows of one key cannot be told apart by
    bits: when they exceed the limit together, they fill numbered pages
    (``shard_page``, otherwise 0).  Every page holds at most ``limit`` bytes as
    counted by :func:`row_bytes`, except that a single larger row has a page to
    itself.  Null keys count as one key; an empty table stays empty; existing
    columns of the added names are replaced.  Only counts of prefixes are
    shuffled, except for rows on numbered pages.
    """
    added = ["row_bytes", "shard", "shard_page", "shard_bytes"]
    kept = df.drop(*(c for c in added if c != key_col))
    rows = kept.select(F.struct("*").alias("row"), F.xxhash64(key_col).alias("shard_hash"), row_bytes(kept).alias("row_bytes"))
    keys, large, known = rows.select("shard_hash", "row_bytes"), None, 0
    depth, size = F.lit(None).cast("int"), F.lit(None).cast("long")
    placed = rows
    while known < HASH_BITS:
        bits = known + STEP_BITS
        if large is not None:
            keys = keys.join(broadcast_if_small(large), _prefix(known) == F.col("large_cell"), "left_semi")
        cells = checkpointed(keys.groupBy(_prefix(bits).alias("cell")).agg(F.sum("row_bytes").alias("bytes")))
        settled = checkpointed(_settle(cells, known, bits, limit))
        names = {"cell": f"cell_{bits}", "depth": f"depth_{bits}", "shard_bytes": f"bytes_{bits}"}
        placed = placed.join(
            broadcast_if_small(settled.withColumnsRenamed(names)), _prefix(bits) == F.col(f"cell_{bits}"), "left")
        depth, size = F.coalesce(depth, f"depth_{bits}"), F.coalesce(size, f"bytes_{bits}")
        large = settled.where("depth is null").select(F.col("cell").alias("large_cell"))
        known = bits
        if large.isEmpty():
            break
    bits = F.lpad(F.bin("shard_hash"), HASH_BITS, "0")
    placed = placed.withColumns({"shard_depth": depth, "shard_bytes": size})
    placed = placed.withColumn("shard", F.substring(bits, F.lit(1), F.coalesce("shard_depth", F.lit(HASH_BITS))))
    whole = placed.withColumn("shard_page", F.lit(0).cast("long"))
    if large.isEmpty():
        return whole.select("row.*", *added)
    # Pages are numbered within each input partition, so one frequent key never meets in one task.
    paged = placed.where("shard_depth is null").withColumn("part", F.spark_partition_id().cast("long"))
    same = Window.partitionBy("shard", "part", "row_bytes")
    fit = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("row_bytes", F.lit(1))))
    paged = paged.withColumn("page", F.floor((F.row_number().over(same.orderBy("shard")) - 1) / fit))
    paged = paged.withColumn("shard_page", F.xxhash64("part", "row_bytes", "page"))
    paged = paged.withColumn(
        "shard_bytes", F.sum("row_bytes").over(Window.partitionBy("shard", "part", "row_bytes", "page")))
    return whole.where("shard_depth is not null").select("row.*", *added).unionByName(paged.select("row.*", *added))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as one folder per shard and page."""
    dealt = sharded.repartition("shard", "shard_page")
    dealt.write.partitionBy("shard", "shard_page").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, with the bytes that the document and its shard hold."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), "doc_id")
    return sharded.select("doc_id", "row_bytes", "shard", "shard_page", "shard_bytes")
