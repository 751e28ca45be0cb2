"""Session-level helpers: table loading and the shared folders jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Setting that names a shared folder for tables this library writes.  When it
# is not set, the session's checkpoint folder and then its warehouse folder
# are used, both of which a cluster points at shared storage.
WORK_DIR_CONF = "spark.strata.work.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def work_dir(spark: SparkSession) -> str:
    """Root folder on shared storage for tables written by the jobs."""
    root = (
        _conf(spark, WORK_DIR_CONF)
        or _conf(spark, "spark.checkpoint.dir")
        or _conf(spark, "spark.sql.warehouse.dir")
    )
    if root is None:
        raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, never reused."""
    return os.path.join(work_dir(spark), "strata_runs", job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder the session already names."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    target = configured or os.path.join(work_dir(spark), "strata_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    Reading the written files back cuts the lineage, so later stages restart
    from the stored table rather than recomputing the whole plan when an
    executor is lost.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select([back[f.name].cast(f.dataType).alias(f.name) for f in df.schema.fields])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it (memory, spilling to disk) for the reads that follow.

    Used where a plan reads the same intermediate table several times, so the
    upstream work runs once; lost blocks are recomputed from lineage.  Long
    iterative jobs cut their lineage with :class:`StepStore`, which checkpoints.
    """
    from pyspark import StorageLevel

    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    return stored


class StepStore:
    """Keeps the current table of an iterative job, persisted between steps.

    Each step's table is persisted (memory, spilling to disk) and the previous
    one released; every ``checkpoint_every`` steps the table is checkpointed to
    the session's reliable checkpoint folder instead, so lineage stays short and
    a lost executor costs at most that many steps of recomputation.
    """

    def __init__(self, checkpoint_every: int = 10):
        self.every = checkpoint_every
        self.steps = 0
        self.current: DataFrame | None = None

    def put(self, df: DataFrame) -> DataFrame:
        from pyspark import StorageLevel

        self.steps += 1
        previous = self.current
        if self.steps % self.every == 0:
            ensure_checkpoint_dir(df.sparkSession)
            stored = df.checkpoint()
        else:
            stored = df.persist(StorageLevel.MEMORY_AND_DISK)
            stored.count()
        if previous is not None and previous.is_cached:
            previous.unpersist()
        self.current = stored
        return stored

    def release(self) -> None:
        if self.current is not None and self.current.is_cached:
            self.current.unpersist()
