"""Helpers for creating and sharing a Spark session. These settings are optional; the library runs in any session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip whole files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use the JVM's built-in case mappings; ICU's take seconds to load on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Iterative jobs and streams run the same plans many times; the default cache holds only 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. `master` defaults to the value passed to spark-submit."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("hearthline").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Apply `func` to each item in a thread pool so that small Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item: each wrapper copies the caller's job group and tags, and threads must not share a copy.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
