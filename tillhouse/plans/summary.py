"""Maintain the monthly sales summary incrementally, without rereading processed Silver rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tillhouse.functions.dates import EPOCH, MICROSECOND, month_start
from tillhouse.functions.measures import money_sum
from tillhouse.plans.runs import Counts
from tillhouse.plans.updates import consume_new_rows, upsert
from tillhouse.schema import SILVER, TOTAL_TYPE, Table
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Transaction

_GRAIN = {"order_month": "date", "region": "string"}
_MEASURE_COLUMNS = {
    "line_count": "bigint",
    "total_sales": TOTAL_TYPE,
    "total_profit": TOTAL_TYPE,
}
MONTHLY_SUMMARY = Table(
    "gold", "monthly_summary", _GRAIN | _MEASURE_COLUMNS, partition_by=("order_month",)
)


def update(tx: Transaction, processed_before: datetime = datetime.max) -> Counts:
    """Aggregate Silver rows processed since the last update, rewriting only the affected ``order_month`` partitions.

    Rows beyond the ``processed_before`` cutoff are deferred to the next update.
    """
    monthly_df = (
        consume_new_rows(
            tx, SILVER, MONTHLY_SUMMARY, below=(processed_before - EPOCH) // MICROSECOND
        )
        .filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"), "region")
        .agg(
            F.count("*").alias("line_count"),
            money_sum("sales").alias("total_sales"),
            money_sum("profit").alias("total_profit"),
        )
    )
    if tx.count(MONTHLY_SUMMARY):
        increment_df = materialize(monthly_df).frame
        affected_df = tx.read(MONTHLY_SUMMARY).join(
            increment_df, "order_month", "left_semi"
        )
        monthly_df = (
            affected_df.unionByName(increment_df)
            .groupBy(*_GRAIN)
            .agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
        )
    return {"rewritten": upsert(tx, MONTHLY_SUMMARY, monthly_df, ["order_month"]).rows}
