"""Dashboard measures: three additive totals and two ratios derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import TOTAL_TYPE

TOTAL_COLUMNS = ("total_sales", "total_profit", "total_orders")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no rows."""
    return F.sum(amount).cast(TOTAL_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Widen an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def count_or_zero(count: Column | str) -> Column:
    """Cast a count to bigint, replacing null with 0."""
    return F.coalesce(count, F.lit(0)).cast("bigint")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient, or null if the divisor is 0 or null."""
    operands = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (dividend, divisor)
    )
    return F.try_divide(*(operand.cast("double") for operand in operands))


def aggregate_totals() -> list[Column]:
    """Aggregate fact rows into ``TOTAL_COLUMNS``. As on the dashboard, ``total_orders`` counts line items."""
    return [
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
        F.count("*").alias("total_orders"),
    ]


def roll_up_totals() -> list[Column]:
    """Roll up pre-aggregated ``TOTAL_COLUMNS`` to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def profit_margin() -> Column:
    """Return total profit as a fraction of total sales."""
    return safe_divide("total_profit", "total_sales").alias("margin")


def measure_columns() -> list[Column | str]:
    """Return ``TOTAL_COLUMNS`` followed by the profit margin and average ticket size."""
    return [
        *TOTAL_COLUMNS,
        profit_margin(),
        safe_divide("total_sales", "total_orders").alias("avg_ticket"),
    ]
