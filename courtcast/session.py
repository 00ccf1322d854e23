"""SparkSession setup, concurrent actions, and context managers for settings and caching."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class _SettingRefCounts(Counter):
    """Counts the active :func:`preferring` blocks per session and setting. Pickles as empty."""

    def __init__(self):
        super().__init__()
        self.lock = Lock()

    def __reduce__(self):
        return _SettingRefCounts, ()


_setting_ref_counts = _SettingRefCounts()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("courtcast")
        .config(map=merged_settings)
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Each action inherits the caller's job group, scheduler pool and scratch scope. The first
    failure is raised after all actions have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Blocks may overlap."""
    with _setting_ref_counts.lock:
        managed_names = [
            n
            for n in settings
            if _setting_ref_counts[spark, n] or spark.conf.get(n, None) is None
        ]
        for name in managed_names:
            spark.conf.set(name, settings[name])
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _setting_ref_counts.lock:
            for name in managed_names:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
