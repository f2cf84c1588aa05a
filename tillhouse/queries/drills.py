"""Recovery drills that run the real jobs in a sandbox warehouse with injected failures or concurrent writes."""

from __future__ import annotations

import threading
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import money_sum
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import gold, medallion, silver
from tillhouse.plans.runs import Counts, Run
from tillhouse.queries.common import flag_rows_after_revision, create_sandbox_run
from tillhouse.reports.integrity import count_table_rows
from tillhouse.schema import BRONZE, DATE_PAIR, SALES_STAR, SILVER
from tillhouse.session import run_in_parallel
from tillhouse.sources.star import StarTables
from tillhouse.sources.warehouse import Transaction


class InjectedFailure(RuntimeError):
    """Raised by a drill to simulate a job failure."""


def medallion_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Bronze to Gold, failing once after Silver and once before the fact load, and restarting each time.

    Returns the final facts aggregated by order month; ``facts`` equals ``row_ids`` if no sale was loaded twice.
    """
    run = create_sandbox_run(spark, data_dir, BRONZE)
    for step in ("dimensions", "gold"):
        with suppress(InjectedFailure):
            medallion.process_pending_loads(
                replace(run, on_step=partial(_inject_failure_at, step))
            )
    medallion.process_pending_loads(run)
    facts_df = StarTables.read(run.warehouse.snapshot()).joined(DATE_PAIR)
    return facts_df.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count("*").alias("facts"),
        F.count_distinct("row_id").alias("row_ids"),
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    )


def gold_publish_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a Gold merge between the dimension and fact loads, then retry it and rerun it.

    Returns the committed row counts of the five tables after each ``phase``.
    """
    run = create_sandbox_run(spark, data_dir, SILVER, *SALES_STAR.tables)
    snapshots = {"before": run.warehouse.snapshot()}
    for phase, step_fn in {
        "after_failure": _fail_before_facts,
        "after_retry": gold.merge,
        "after_rerun": gold.merge,
    }.items():
        with suppress(InjectedFailure):
            run.step("gold", step_fn)
        snapshots[phase] = run.warehouse.snapshot()
    return union_by_name(
        count_table_rows(snapshot, SALES_STAR.tables).select(
            F.lit(phase).alias("phase"), "*"
        )
        for phase, snapshot in snapshots.items()
    )


def silver_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent Silver loads that both finish merging before either commits.

    Returns the number of stored ``copies`` of each row id, which must be 1, and an ``is_new`` flag.
    """
    run = create_sandbox_run(spark, data_dir, BRONZE, SILVER)
    done_events = (threading.Event(), threading.Event())

    def merge_and_wait(
        tx: Transaction, done: threading.Event, peer_done: threading.Event
    ) -> Counts:
        try:
            return silver.merge(tx)
        finally:
            done.set()
            peer_done.wait()

    def run_load(done: threading.Event, peer_done: threading.Event) -> None:
        try:
            Run(run.warehouse).step("silver", merge_and_wait, done, peer_done)
        finally:
            done.set()

    run_in_parallel(
        spark,
        partial(run_load, *done_events),
        partial(run_load, *reversed(done_events)),
    )
    silver_df = flag_rows_after_revision(run, SILVER, "is_new")
    return silver_df.groupBy("row_id").agg(
        F.count("*").alias("copies"), F.bool_and("is_new").alias("is_new")
    )


def _inject_failure_at(planned: str, step: str) -> None:
    if step == planned:
        raise InjectedFailure(f"stopped at step {step}")


def _fail_before_facts(tx: Transaction) -> Counts:
    gold.merge_dimensions(tx)
    raise InjectedFailure("stopped between the dimensions and the facts")
