"""From raw documents to training shards: identify, deduplicate, decontaminate, mix and shard.

Every stage is a function of (spark, documents, data folder) that returns the
documents it keeps, with the same columns; the last one adds each document's
shard.  :func:`run` stores every stage's result, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import drop_contaminated
from strata.llm.language_id import UNKNOWN, held_out, predict_languages, train_language_model
from strata.llm.mixing import mixed_documents
from strata.llm.set_join import drop_near_duplicates
from strata.llm.sharding import assign_shards
from strata.llm.storage import stored
from strata.session import read_table

MIN_LANGUAGE_SCORE = 0.4  # four in ten bytes' worth of evidence for one language


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that read like none of the known languages."""
    found = predict_languages(docs, train_language_model(docs.where(~held_out())))
    kept = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return found.where(kept).select(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word windows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a shard within the byte limit."""
    return assign_shards(docs, "doc_id")


STAGES = [
    ("language identification", identify_language),
    ("n-gram Jaccard join", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded training documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
