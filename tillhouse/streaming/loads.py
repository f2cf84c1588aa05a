"""Streaming Bronze, Silver and Gold loads, run separately or end to end. They share their steps with the batch jobs."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import DEFAULT_RULES, SilverRules
from tillhouse.plans import bronze, gold, marts, silver
from tillhouse.plans.runs import Counts
from tillhouse.scratch import CountedFrame, cached
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.job import StreamJob


def bronze_ingest(spark: SparkSession, folder: LandingFolder) -> StreamJob:
    """Build a job that appends each new CSV file under ``folder`` to Bronze once, with one load id per batch."""
    return StreamJob(
        "bronze",
        folder.read(spark.readStream),
        partial(bronze.load_text, folder=folder),
    )


def silver_merge(
    bronze_rows: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> StreamJob:
    """Build a job that inserts new sales from a Bronze stream into Silver. Rows must arrive in load time order.

    Deduplication uses a table rather than streaming state, so duplicates are detected however late they arrive.
    """

    def step(tx: Transaction, batch_df: DataFrame) -> Counts:
        with cached(batch_df):
            return silver.merge_streamed(
                tx, CountedFrame(batch_df, batch_df.count()), rules
            )

    return StreamJob("silver", bronze_rows, step)


def gold_load(silver_rows: DataFrame) -> StreamJob:
    """Build a job that atomically loads dimensions and facts from a Silver stream ordered by processing time."""

    def step(tx: Transaction, batch_df: DataFrame) -> Counts:
        with cached(batch_df):
            return gold.merge_lines(
                tx, CountedFrame(batch_df, batch_df.count()), first_load_wins=True
            )

    return StreamJob("gold", silver_rows, step)


def medallion(
    spark: SparkSession, folder: LandingFolder, rules: SilverRules = DEFAULT_RULES
) -> StreamJob:
    """Build a ``bronze_ingest`` job that also merges each batch into Silver and then Gold."""
    downstream_steps = {
        "silver": partial(silver.merge_files, rules=rules),
        "gold": gold.merge,
    }
    return replace(bronze_ingest(spark, folder), then=downstream_steps)


def build_dashboard_job(
    spark: SparkSession, folder: LandingFolder, rules: SilverRules = DEFAULT_RULES
) -> StreamJob:
    """Build a ``medallion`` job that also refreshes the dashboard after each batch."""
    job = medallion(spark, folder, rules)
    return replace(job, then={**job.then, "dashboard": marts.refresh_dashboard})
