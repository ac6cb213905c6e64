"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.folders import StagingDirectory, HadoopDirectory

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def task_slots(spark: SparkSession) -> int:
    """Estimate task concurrency. Clusters may scale up, so they use the shuffle partition count."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder shared by the whole cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory for one job run."""
    return f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{label}-{uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate their lineage with a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read them back. Fail if ``path`` already exists.

    Unlike a checkpoint, the table gives the planner accurate size statistics and supports column
    pruning. Without a ``path``, it is kept in the shared directory until the application exits.
    """
    spark = rows.sparkSession
    if path is None:
        scratch_dir = StagingDirectory(
            HadoopDirectory(spark, get_shared_dir(spark)) / "scratch"
        )
        materialized = materialize_to_parquet(rows, scratch_dir.path)
        scratch_dir.discard_on_exit()
        return materialized
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and immediately clean up their shuffle files."""
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        if conf.get(_SHUFFLE_CLEANUP) == "false":
            conf.set(_SHUFFLE_CLEANUP, "true")
            stack.callback(conf.set, _SHUFFLE_CLEANUP, "false")
        return materialize_to_parquet(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
