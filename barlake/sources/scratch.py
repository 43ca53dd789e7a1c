"""Intermediate results stored under ``spark.checkpoint.dir`` so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Tens of megabytes for rows with a key and a few numeric columns.
MAX_BROADCAST_ROWS = 500_000


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barlake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/barlake-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared scratch directory, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching the SQL ``condition`` in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(observation, F.expr(f"count_if({condition}) AS n"))
    )
    return checkpointed_df, observation.get["n"]


def can_broadcast(count: int) -> bool:
    return count <= MAX_BROADCAST_ROWS


def with_join_hint(rows: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame of ``count`` rows if it is small, else a sort-merge join."""
    if count == 0:
        return rows.limit(0)
    return F.broadcast(rows) if can_broadcast(count) else rows.hint("merge")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and choose its join strategy from its row count."""
    return with_join_hint(*materialize_with_count(rows))
