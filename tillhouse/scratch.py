"""Intermediate results. They lie under ``spark.checkpoint.dir``, which all executors share and which outlives them."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import NO_SUCCESS_FILE, StagingArea

_temp_staging: ContextVar[StagingArea | None] = ContextVar(
    "temporary scratch folders", default=None
)


class CountedFrame(NamedTuple):
    """A DataFrame and its row count. An upper bound is sufficient when the count only guides execution strategy."""

    frame: DataFrame
    rows: int

    def select(self, *columns: Column | str) -> CountedFrame:
        """Select the given columns, preserving the row count."""
        return CountedFrame(self.frame.select(*columns), self.rows)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return the path of an unused scratch directory."""
    return (_temp_staging.get() or _get_scratch_staging(spark)).new_folder(label)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories allocated within the block on exit."""
    staging = _get_scratch_staging(spark)
    token = _temp_staging.set(staging)
    try:
        yield
    finally:
        _temp_staging.reset(token)
        staging.discard()


def materialize(frame: DataFrame) -> CountedFrame:
    """Write a DataFrame to a scratch directory and read it back.

    This truncates its lineage in a way that survives executor loss. It also gives Spark accurate size statistics,
    so a later join broadcasts the data only if it is small, and can otherwise split skewed partitions.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "rows")
    observation = Observation()
    frame.observe(observation, F.count("*").alias("rows")).write.options(
        **NO_SUCCESS_FILE
    ).parquet(path)
    return CountedFrame(
        spark.read.schema(frame.schema).parquet(path), observation.get["rows"]
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _get_scratch_staging(spark: SparkSession) -> StagingArea:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StagingArea(spark, f"{checkpoint_dir}/tillhouse")
