"""Shared-folder helpers for the document operators: stored intermediates and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

# Rows of a few numbers each; 500,000 of them take about 20 MB on every executor.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    With ``split_by``, later filters on that column read only the files they need.

    The lineage ends there, so a lost executor costs a reread and not the work
    above it.  Parquet keeps wide intermediates smaller than a row checkpoint.
    """
    folder = ensure_checkpoint_dir(df.sparkSession)
    path = f"{folder.rstrip('/')}/strata-{uuid.uuid4().hex}"
    (df.write.partitionBy(split_by) if split_by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of a small table in the session's checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting when it has at most ``limit`` rows; otherwise Spark shuffles the join.

    ``df`` should be a stored table, since it is counted first.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
