"""Spark session setup and concurrent execution of independent Spark jobs.

These settings are for performance only. The jobs run in any session, regardless of its time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that take effect only at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load runs more distinct stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the warehouse's jobs, with ``settings`` taking precedence."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_tuning_defaults(spark)
    return spark


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Apply the runtime tuning defaults to an existing session for the duration of the block."""
    applied_keys = _apply_tuning_defaults(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    An error is raised only after all tasks have finished, so nothing is still writing when the caller cleans up.
    """
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def _apply_tuning_defaults(spark: SparkSession) -> list[str]:
    """Apply defaults for settings not already configured by the cluster or caller, and return their keys."""
    defaults = {
        # One customer or product can account for a large share of sales, so split skewed join partitions even
        # at the cost of an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        # Spark would otherwise start a task for every file of a batch just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.conf.get(
            "spark.sql.shuffle.partitions"
        ),
        # No stream here waits on its watermark to emit output, so state eviction can wait for the next data batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
        # Tables are 25% smaller than with Snappy, and faster to read.
        "spark.sql.parquet.compression.codec": "zstd",
        # JVM case mapping is faster, and avoids seconds of ICU table initialization in every process.
        "spark.sql.icu.caseMappings.enabled": False,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
