"""Replay historical data through a streaming job, to backfill its tables or to test it.

The data is written to a temporary input directory in batches. After each batch the job resumes from its checkpoint,
processes the available data and stops, just as it would in a scheduled run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.scratch import new_scratch_path
from tillhouse.sources.archive import restore_files
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

NUM_BATCHES = 3
_BOUNDARY_SAMPLE_SIZE = 1000


def replay_rows(
    warehouse: Warehouse,
    df: DataFrame,
    order_col: str,
    job_factory: Callable[[DataFrame], StreamJob],
    waves: int = NUM_BATCHES,
) -> None:
    """Stream all of ``df``, in batches ascending by ``order_col``, through the job built by ``job_factory``."""
    input_path = new_scratch_path(warehouse.spark, "inbox")
    for batch_df in split_into_batches(df, order_col, waves):
        batch_df.write.mode("append").parquet(input_path)
        job_factory(
            warehouse.spark.readStream.schema(df.schema).parquet(input_path)
        ).drain(warehouse)


def replay_files(
    warehouse: Warehouse,
    lines_df: DataFrame,
    job_factory: Callable[[SparkSession, LandingFolder], StreamJob],
    waves: int = NUM_BATCHES,
) -> None:
    """Restore archived lines to a landing folder as whole CSV files, in name order, running the job after each batch."""
    landing_path = new_scratch_path(warehouse.spark, "landing")
    for batch_df in split_into_batches(lines_df, "source_file", waves):
        job_factory(warehouse.spark, restore_files(batch_df, landing_path)).drain(
            warehouse
        )


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into up to ``num_batches`` consecutive ranges of a non-null column, keeping equal values together.

    Sampling only determines the range boundaries; every row belongs to exactly one batch.
    """
    sort_key = F.col(order_col)
    data_type = df.schema[order_col].dataType
    sample_df = (
        df.select(sort_key)
        .sample(_BOUNDARY_SAMPLE_SIZE / max(df.count(), _BOUNDARY_SAMPLE_SIZE), seed=0)
        .limit(2 * _BOUNDARY_SAMPLE_SIZE)
    )
    # Collect as strings so the driver's local time zone does not affect the values.
    sample_values = [
        row[0]
        for row in sample_df.orderBy(sort_key).select(sort_key.cast("string")).collect()
    ]
    boundaries = (
        dict.fromkeys(
            sample_values[len(sample_values) * i // num_batches]
            for i in range(1, num_batches)
        )
        if sample_values
        else {}
    )
    batches = []
    for boundary in boundaries:
        batches.append(df.filter(sort_key < F.lit(boundary).cast(data_type)))
        df = df.filter(sort_key >= F.lit(boundary).cast(data_type))
    return [*batches, df]
