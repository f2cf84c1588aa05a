"""Fulfilment reports: order-to-ship lead times and order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import order_date_attributes
from tillhouse.functions.measures import count_or_zero, money_or_zero, safe_divide
from tillhouse.operators.calendars import fill_date_gaps
from tillhouse.reports.dashboard import aggregate_by_member
from tillhouse.schema import DATE_PAIR, LOCATION
from tillhouse.sources.star import StarTables


def compute_delivery_times(star: StarTables) -> DataFrame:
    """Summarize order-to-ship days by ship mode and region, counting open lines and negative durations separately.

    Percentiles are exact and are computed from a histogram with one row per duration in days.
    """
    group_columns = ["ship_mode", "region"]
    days = F.col("delivery_days")
    line_count = F.col("lines")
    shipped_count = F.when(days >= 0, line_count)
    histogram_df = (
        star.joined(DATE_PAIR, LOCATION)
        .filter(F.col("order_date").isNotNull())
        .withColumns(order_date_attributes())
        .groupBy(*group_columns, days)
        .agg(F.count("*").alias("lines"))
        .withColumn(
            "reached",
            F.sum(shipped_count).over(Window.partitionBy(*group_columns).orderBy(days)),
        )
        .withColumn(
            "shipped", F.sum(shipped_count).over(Window.partitionBy(*group_columns))
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("shipped") * percent, days))

    return histogram_df.groupBy(*group_columns).agg(
        count_or_zero(F.sum(F.when(days.isNull(), line_count))).alias("open_lines"),
        count_or_zero(F.sum(F.when(days < 0, line_count))).alias("negative_lines"),
        count_or_zero(F.sum(shipped_count)).alias("shipped_lines"),
        safe_divide(F.sum(shipped_count * days), F.sum(shipped_count)).alias(
            "avg_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max(F.when(days >= 0, days)).alias("max_days"),
    )


def compute_daily_backlog(star: StarTables) -> DataFrame:
    """Return the count and sales value of unshipped order lines at the end of each day.

    Each line is added on its order date and subtracted on its ship date, so the backlog is a running sum of daily
    deltas and needs no range join. Lines with a ship date before their order date are excluded.
    """
    line_count = F.col("total_orders")
    sales = F.col("total_sales")
    zero = F.lit(0).cast("bigint")

    def build_delta(
        date_column: str, ordered: Column, shipped: Column, amount: Column
    ) -> Column:
        return F.struct(
            F.col(date_column).alias("day"),
            ordered.alias("entered"),
            shipped.alias("left"),
            amount.alias("amount"),
        )

    daily_deltas_df = (
        aggregate_by_member(star, DATE_PAIR, "inner")
        .filter("ship_date IS NULL OR ship_date >= order_date")
        .select(
            F.inline(
                F.array(
                    build_delta("order_date", line_count, zero, sales),
                    build_delta("ship_date", zero, line_count, -sales),
                )
            )
        )
        .groupBy(F.col("day").alias("calendar_date"))
        .agg(*(F.sum(name).alias(name) for name in ("entered", "left", "amount")))
    )
    # Unpartitioned windows are safe here because they process only one row per calendar day.
    cumulative_window = Window.orderBy("calendar_date")
    last_order_date = F.max(F.when(F.col("entered") > 0, F.col("calendar_date"))).over(
        Window.partitionBy()
    )
    bounded_deltas_df = daily_deltas_df.withColumn(
        "last_order", last_order_date
    ).filter("calendar_date <= last_order")
    return fill_date_gaps(bounded_deltas_df, "calendar_date").select(
        "calendar_date",
        count_or_zero("entered").alias("ordered_lines"),
        count_or_zero("left").alias("shipped_lines"),
        count_or_zero(
            F.sum(F.col("entered") - F.col("left")).over(cumulative_window)
        ).alias("open_lines"),
        money_or_zero(F.sum("amount").over(cumulative_window)).alias("open_sales"),
    )
