"""Exact histogram of encoded document lengths, and what every context limit keeps of the corpus."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTHS_A_PART = 1024


@functools.lru_cache(maxsize=1)
def _encoding(ranks_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_counts(documents: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` of every row, under a rank file of byte pairs; a null or empty text has none."""
    with open(ranks_path, "rb") as file:
        ranks_file = file.read()  # under 1 MB, sent along with the tasks

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks_file)
        for batch in batches:
            yield pd.DataFrame({"n_tokens": [len(encoding.encode_to_numpy(t, disallowed_special=())) if t else 0 for t in batch["text"]]})

    return documents.select(F.col(text_col).alias("text")).mapInPandas(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, read as a context limit.

    ``documents`` and ``tokens`` have this very length; ``documents_longer`` and
    ``tokens_longer`` exceed it; ``tokens_kept`` is what is left when every
    document is cut at the limit; ``share_within`` is the share of documents that
    fit, so the q-quantile is the least length whose share reaches q.  Suffix sums
    run over stretches of lengths first and inside each stretch after, so no task
    holds the histogram.  An empty table gives no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    counts = counts.withColumns({
        "tokens": F.col("n_tokens") * F.col("documents"), "part": F.floor(F.col("n_tokens") / LENGTHS_A_PART)})
    counts = stored(counts)
    parts = counts.groupBy("part").agg(F.sum("documents").alias("n"), F.sum("tokens").alias("t"))
    down = Window.orderBy(F.desc("part"))
    everything = Window.partitionBy()
    parts = parts.select(
        "part", (F.sum("n").over(down) - F.col("n")).alias("n_above"), (F.sum("t").over(down) - F.col("t")).alias("t_above"),
        F.sum("n").over(everything).alias("total"))
    inside = Window.partitionBy("part").orderBy(F.desc("n_tokens"))
    found = counts.join(parts, "part").withColumns({
        "documents_longer": F.sum("documents").over(inside) - F.col("documents") + F.col("n_above"),
        "tokens_longer": F.sum("tokens").over(inside) - F.col("tokens") + F.col("t_above")})
    every_token = counts.agg(F.sum("tokens")).first()[0] or 0
    kept = F.lit(every_token) - F.col("tokens_longer") + F.col("documents_longer") * F.col("n_tokens")
    return found.select(
        "n_tokens", "documents", "tokens", "documents_longer", "tokens_longer", kept.alias("tokens_kept"),
        (1 - F.col("documents_longer") / F.col("total")).alias("share_within"))


def context_limit_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length histogram of ``documents``; the rank file lies in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return length_histogram(token_counts(read_table(spark, data_dir, "documents"), os.path.join(folder, RANKS_FILE)))
