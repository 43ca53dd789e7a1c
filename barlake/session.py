"""Helpers for configuring a SparkSession and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Prevent long-running streams from filling the shared directory with micro-batch checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "barlake", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Master, memory and storage credentials are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SPARK_CONF | (extra_conf or {}))
        .getOrCreate()
    )


def set_default_conf(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a config value for the rest of the session, unless already set. Safe to call from multiple threads."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def temporary_default_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless already set. Not thread-safe."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    All actions run to completion before the first failure, in argument order, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
