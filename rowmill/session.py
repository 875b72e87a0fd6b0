"""SparkSession creation and configuration helpers."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_LIMIT = "spark.rowmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_CLEANUP_ENABLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.RLock()
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()


def session_builder(app_name: str = "rowmill") -> SparkSession.Builder:
    """Return a builder with the jobs' default settings. Master, memory and sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site costs about a dozen JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a lookup table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    Intended for settings that Spark reads once, when it resolves an expression or starts a stream:
    DataFrames and streams created inside the block retain them after it exits.
    """
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def dropping_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless explicitly configured. Does not block other threads."""
    with _settings_lock:
        owns_setting = (
            spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_ENABLED, None) is None
        )
        if owns_setting:
            _shuffle_cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_ENABLED, "true")
    try:
        yield
    finally:
        if owns_setting:
            with _settings_lock:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_ENABLED)


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 4
) -> list:
    """Apply ``func`` to each item in a thread pool, so that the cluster does not idle between Spark jobs.

    The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
