"""Streaming queries. Each replays a full stored table in batches, stopping and restarting the job after each batch."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.common import read, read_star, create_sandbox_run
from tillhouse.schema import BRONZE, DATE_PAIR, FEED_COLUMNS, LANDING_LINES, SILVER
from tillhouse.sources.star import StarTables
from tillhouse.streaming import loads, repeats, totals
from tillhouse.streaming.replay import replay_files, replay_rows


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files through Bronze, Silver and Gold, and return the final facts with their dates."""
    warehouse = create_sandbox_run(spark, data_dir).warehouse
    replay_files(warehouse, read(spark, data_dir, LANDING_LINES), loads.medallion)
    facts = StarTables.read(warehouse.snapshot()).joined(DATE_PAIR)
    return facts.select("row_id", "order_date", "ship_date", "sales", "profit")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each landing file exactly once into an empty Bronze table and return the table."""
    warehouse = create_sandbox_run(spark, data_dir).warehouse
    replay_files(warehouse, read(spark, data_dir, LANDING_LINES), loads.bronze_ingest)
    return warehouse.read(BRONZE)


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into an empty Silver table, keeping the first record received per sale, and return the table."""
    warehouse = create_sandbox_run(spark, data_dir).warehouse
    replay_rows(
        warehouse, read(spark, data_dir, BRONZE), "_ingested_at", loads.silver_merge
    )
    return warehouse.read(SILVER).select(*FEED_COLUMNS)


def stream_gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver into an empty star schema and return the facts joined to their dimensions."""
    warehouse = create_sandbox_run(spark, data_dir).warehouse
    replay_rows(
        warehouse, read(spark, data_dir, SILVER), "_processed_at", loads.gold_load
    )
    return StarTables.read(warehouse.snapshot()).flattened()


def stream_keyed_dedup(
    spark: SparkSession, data_dir: str, horizon_hours: float = 24
) -> DataFrame:
    """Deduplicate the Bronze stream by row id within ``horizon_hours`` and return the retained rows."""
    warehouse = create_sandbox_run(spark, data_dir).warehouse
    job = partial(repeats.suppress_repeats, horizon=timedelta(hours=horizon_hours))
    bronze_df = read(spark, data_dir, BRONZE).select(
        "row_id", "_ingested_at", "_load_id"
    )
    replay_rows(warehouse, bronze_df, "_ingested_at", job)
    return warehouse.read(repeats.PASSED_ROWS)


def stream_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the fact stream by month, region and category, and return the final measures."""
    warehouse = create_sandbox_run(spark, data_dir).warehouse
    star = read_star(spark, data_dir)
    replay_rows(
        warehouse,
        star.facts,
        "fact_sk",
        partial(totals.dashboard_totals, members=star.members),
    )
    return warehouse.read(totals.DASHBOARD_TOTALS)


def stream_load_monitor(
    spark: SparkSession, data_dir: str, late_after_days: int = 7
) -> DataFrame:
    """Stream Bronze into hourly counts of rows, invalid ids, invalid dates, missing customers and late orders."""
    warehouse = create_sandbox_run(spark, data_dir).warehouse
    job = partial(totals.load_monitor, late_after_days=late_after_days)
    bronze_df = read(spark, data_dir, BRONZE).select(
        "row_id", "order_date", "customer_id", "_ingested_at"
    )
    replay_rows(warehouse, bronze_df, "_ingested_at", job)
    return warehouse.read(totals.HOURLY_INDICATORS)
