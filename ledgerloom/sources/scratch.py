"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.storage import Storage

# A thread-local Spark property, inherited by ``run_concurrently`` threads.
_RUN_FOLDER_KEY = "ledgerloom.scratch"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def unique_scratch_name(prefix: str) -> str:
    """Return a unique name for a scratch namespace."""
    return f"{prefix}_{uuid.uuid4().hex}"


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return f"{spark.sparkContext.getLocalProperty(_RUN_FOLDER_KEY) or checkpoint_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory that holds every ``unique_scratch_path`` of a run, and delete it on success.

    DataFrames materialised inside the block cannot be read after it exits.
    """
    checkpoint_dir = _get_checkpoint_dir(spark)
    previous_dir = spark.sparkContext.getLocalProperty(_RUN_FOLDER_KEY)
    with Storage(spark, checkpoint_dir).temporary(checkpoint_dir) as scratch_dir:
        spark.sparkContext.setLocalProperty(_RUN_FOLDER_KEY, scratch_dir)
        try:
            yield scratch_dir
        finally:
            spark.sparkContext.setLocalProperty(_RUN_FOLDER_KEY, previous_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. Use in loops, or when consumers need most columns."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use when many consumers benefit from column pruning.

    The result is bound to ``target_session``, which defaults to the session of ``rows``.
    """
    path = unique_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return (target_session or rows.sparkSession).read.schema(rows.schema).parquet(path)
