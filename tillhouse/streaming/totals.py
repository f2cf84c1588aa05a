"""Incremental streaming aggregations: dashboard totals and hourly Bronze data quality metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.convert import to_date, to_integer
from tillhouse.functions.dates import hour_start, month_start
from tillhouse.functions.measures import (
    measure_columns,
    roll_up_totals,
    aggregate_totals,
)
from tillhouse.functions.text import is_blank
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.runs import Counts
from tillhouse.schema import DATE_PAIR, LOCATION, PRODUCT, TOTAL_TYPE, Dimension, Table
from tillhouse.sources.star import StarTables
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.job import StreamJob

_GRAIN = {"order_month": "date", "region": "string", "category": "string"}
DASHBOARD_TOTALS = Table(
    "gold",
    "dashboard_totals",
    {
        **_GRAIN,
        "total_sales": TOTAL_TYPE,
        "total_profit": TOTAL_TYPE,
        "total_orders": "bigint",
        "margin": "double",
        "avg_ticket": "double",
    },
)
HOURLY_INDICATORS = Table(
    "ops",
    "hourly_indicators",
    {
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(
            ("row_count", "bad_ids", "bad_dates", "no_customer", "late_rows"), "bigint"
        ),
    },
)


def dashboard_totals(
    facts: DataFrame, members: Mapping[Dimension, DataFrame]
) -> StreamJob:
    """Build a job that incrementally updates ``DASHBOARD_TOTALS`` from facts arriving in any order.

    Each micro-batch is added to the stored totals. A fact may belong to any month, so a watermark could not safely
    evict state. Joining per micro-batch also gives the product lookup the same skew handling as any other join.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> Counts:
        enriched_df = StarTables(batch_df, members).joined(DATE_PAIR, LOCATION, PRODUCT)
        batch_totals_df = (
            enriched_df.withColumn("order_month", month_start("order_date"))
            .groupBy(*_GRAIN)
            .agg(*aggregate_totals())
        )
        updated_df = (
            union_by_name([batch_totals_df, tx.read(DASHBOARD_TOTALS)])
            .groupBy(*_GRAIN)
            .agg(*roll_up_totals())
        )
        return {
            "stored": tx.replace(
                DASHBOARD_TOTALS, updated_df.select(*_GRAIN, *measure_columns())
            ).rows
        }

    projected_df = facts.select(
        "date_sk", "location_sk", "product_sk", "sales", "profit"
    )
    return StreamJob(DASHBOARD_TOTALS.name, projected_df, process_batch)


def load_monitor(bronze_rows: DataFrame, late_after_days: int = 7) -> StreamJob:
    """Build a job that updates ``HOURLY_INDICATORS``, including the current hour, from Bronze rows in any order.

    A row is late if its order date is more than ``late_after_days`` before its ingestion date. Each micro-batch is
    added to the stored counts (one row per hour), so a backfill can update any past hour.
    """
    ingested_at = F.col("_ingested_at")
    checks_df = bronze_rows.select(
        hour_start(ingested_at).alias("hour_start"),
        to_integer("row_id").isNull().alias("bad_id"),
        F.datediff(ingested_at.cast("date"), to_date("order_date")).alias("order_age"),
        is_blank("customer_id").alias("anonymous"),
    )

    def process_batch(tx: Transaction, batch_df: DataFrame) -> Counts:
        batch_counts_df = batch_df.groupBy("hour_start").agg(
            F.count("*").alias("row_count"),
            F.count_if("bad_id").alias("bad_ids"),
            F.count_if(F.isnull("order_age")).alias("bad_dates"),
            F.count_if("anonymous").alias("no_customer"),
            F.count_if(F.col("order_age") > late_after_days).alias("late_rows"),
        )
        sum_exprs = (F.sum(name).alias(name) for name in batch_counts_df.columns[1:])
        updated_df = (
            union_by_name([batch_counts_df, tx.read(HOURLY_INDICATORS)])
            .groupBy("hour_start")
            .agg(*sum_exprs)
        )
        return {"stored": tx.replace(HOURLY_INDICATORS, updated_df).rows}

    return StreamJob(HOURLY_INDICATORS.name, checks_df, process_batch)
