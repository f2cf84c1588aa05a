"""What the operators share on the Spark side: their input, their intermediate results, and tasks over groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import find_run_boundaries
from tillhouse.scratch import new_scratch_path, temporary_scratch
from tillhouse.session import tuned

_JOB_SETTINGS = {
    # Every step ends in a written table, after which its shuffle files are dead weight on the executors' disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` of a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(rows: DataFrame, key: str, content: str) -> DataFrame:
    """Leave out rows without a ``key``; of rows that share one, keep that with the greatest ``content``.

    Only the key column is read to find out whether any repeats, so a sound table is not shuffled.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return rows
    packed = rows.select(key, F.struct("*").alias("row"))
    order = Window.partitionBy(key).orderBy(
        F.col("row")[content].desc(), F.to_json("row")
    )
    return (
        packed.withColumn("rank", F.row_number().over(order))
        .filter("rank = 1")
        .select("row.*")
    )


def stored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run an operator of several steps at once, keep its result in shared storage and free all else it wrote."""

    @wraps(operator)
    def run(frame: DataFrame, *arguments, **options) -> DataFrame:
        spark = frame.sparkSession
        path = new_scratch_path(spark, operator.__name__.lstrip("_"))
        with _job_settings(spark), temporary_scratch(spark):
            result = operator(frame, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``function(batch, bounds)`` on batches of whole groups; group i is ``batch[bounds[i]:bounds[i + 1]]``.

    Unlike ``applyInArrow`` this costs nothing per group, which matters when most have two or three rows. The keys
    are non-null integers, and the caller bounds the size of a group.
    """

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = None
        for batch in filter(len, batches):
            batch = (
                batch if unfinished is None else pa.concat_batches([unfinished, batch])
            )
            bounds = find_run_boundaries(*(batch[key].to_numpy() for key in keys))[:-1]
            if len(bounds) > 1:
                yield function(batch.slice(0, bounds[-1]), bounds)
            unfinished = batch.slice(bounds[-1])
        if unfinished is not None:
            yield function(unfinished, np.array([0, len(unfinished)]))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(whole_groups, schema)
    )


@contextmanager
def _job_settings(spark: SparkSession) -> Iterator[None]:
    unset = [key for key in _JOB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, _JOB_SETTINGS[key])
    try:
        with tuned(spark):
            yield
    finally:
        for key in unset:
            spark.conf.unset(key)
