"""Sales reports that supplement the dashboard: growth, margins, discounts, weekdays and order sizes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import iso_weekday, month_start, order_date_attributes
from tillhouse.functions.measures import (
    profit_margin,
    money_or_zero,
    money_sum,
    safe_divide,
    roll_up_totals,
    aggregate_totals,
)
from tillhouse.operators.calendars import fill_date_gaps
from tillhouse.operators.joins import join_skewed
from tillhouse.reports.dashboard import aggregate_by_labels
from tillhouse.schema import AMOUNT_TYPE, DATE_PAIR, LOCATION, PRODUCT, UNKNOWN
from tillhouse.scratch import materialize
from tillhouse.sources.star import StarTables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error of about 0.15% and uses about 50 kB per group.
QUANTILE_SKETCH_SIZE = 2000


def compute_sales_growth(star: StarTables) -> DataFrame:
    """Compute monthly sales with month-over-month growth, year-over-year growth and year-to-date totals."""
    monthly_totals = aggregate_by_labels(
        star, DATE_PAIR, month_start("order_date").alias("order_month")
    )
    # These windows process only one row per calendar month.
    month_window = Window.orderBy("order_month")
    series = fill_date_gaps(monthly_totals, "order_month", "MONTH")
    compared = series.select(
        "order_month", money_or_zero("total_sales").alias("total_sales")
    ).withColumns(
        {
            "ytd_sales": F.sum("total_sales").over(
                month_window.partitionBy(F.year("order_month"))
            ),
            "prior_month_sales": F.lag("total_sales", 1).over(month_window),
            "prior_year_sales": F.lag("total_sales", 12).over(month_window),
        }
    )
    baselines = {
        "month_growth": F.col("prior_month_sales"),
        "year_growth": F.col("prior_year_sales"),
    }
    return compared.withColumns(
        {
            name: safe_divide(F.col("total_sales") - prior, prior)
            for name, prior in baselines.items()
        }
    )


def detect_sales_alerts(
    star: StarTables, drop_threshold: Decimal = Decimal("0.3")
) -> DataFrame:
    """Find months with a loss or a year-over-year sales drop above ``drop_threshold``, per region and category.

    A category that stopped selling in a region has no facts there, so prior-year rows are shifted and outer joined.
    """
    group_keys = ["order_month", "region", "category"]
    month = F.col("order_month")
    enriched = star.joined(DATE_PAIR, LOCATION, PRODUCT, how="inner").withColumns(
        order_date_attributes()
    )
    totals = materialize(
        enriched.groupBy(*group_keys).agg(*aggregate_totals()).drop("total_orders")
    ).frame
    shifted = totals.withColumn("order_month", F.add_months(month, 12)).filter(
        month <= totals.agg(F.max(month)).scalar()
    )
    prior_year = shifted.select(
        *group_keys, F.col("total_sales").alias("prior_year_sales")
    )
    current_sales = F.col("total_sales")
    prior_sales = F.col("prior_year_sales")
    return (
        totals.join(prior_year, group_keys, "full")
        .withColumns(
            {
                name: money_or_zero(name)
                for name in ("total_sales", "total_profit", "prior_year_sales")
            }
        )
        .withColumn("lost_money", F.col("total_profit") < 0)
        .withColumn(
            "sales_dropped",
            (prior_sales > 0)
            & (prior_sales - current_sales > prior_sales * drop_threshold),
        )
        .filter("lost_money OR sales_dropped")
    )


def compute_product_margins(star: StarTables) -> DataFrame:
    """Compute profit and margin for each product with sales, alongside its sub-category's margin."""
    group_keys = ["category", "sub_category"]
    products = materialize(
        star.facts.groupBy("product_sk")
        .agg(*aggregate_totals(), F.count_if(F.col("profit") < 0).alias("loss_lines"))
        .join(star.members[PRODUCT].drop("product_name"), "product_sk")
    ).frame
    group_margins = products.groupBy(*group_keys).agg(
        safe_divide(F.sum("total_profit"), F.sum("total_sales")).alias("group_margin")
    )
    return join_skewed(products, group_margins, group_keys).select(
        "product_id",
        *group_keys,
        "total_sales",
        "total_profit",
        profit_margin(),
        "group_margin",
        "loss_lines",
        (F.col("total_profit") < 0).alias("loses_money"),
    )


def averages_by_discount(star: StarTables) -> DataFrame:
    """Compute sale line averages and the margin for each category and discount level."""
    return (
        star.joined(PRODUCT)
        .groupBy("category", "discount")
        .agg(
            F.count("*").alias("line_count"),
            *(
                safe_divide(F.sum(name), F.count("*")).alias(f"avg_{name}")
                for name in ("sales", "quantity", "profit")
            ),
            safe_divide(F.sum("profit"), F.sum("sales")).alias("margin"),
        )
    )


def aggregate_by_weekday(star: StarTables) -> DataFrame:
    """Aggregate sales by weekday, with totals and a daily average over the days that had sales."""
    return (
        aggregate_by_labels(star, DATE_PAIR, "order_date")
        .filter(F.col("order_date").isNotNull())
        .groupBy(iso_weekday("order_date").alias("weekday"))
        .agg(*roll_up_totals(), F.count("*").alias("trading_days"))
        .withColumn("avg_daily_sales", safe_divide("total_sales", "trading_days"))
    )


def compute_average_order_value(silver: DataFrame) -> DataFrame:
    """Compute monthly distinct order counts and average order value, alongside the dashboard's per-line average."""
    orders = (
        silver.filter(F.col("order_date").isNotNull() & (F.col("order_id") != UNKNOWN))
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("*").alias("lines"),
            money_sum("sales").alias("sales"),
        )
    )
    return orders.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count("*").alias("order_count"),
        F.sum("lines").alias("line_count"),
        F.sum("sales").alias("total_sales"),
        safe_divide(F.sum("sales"), F.count("*")).alias("ticket_per_order"),
        safe_divide(F.sum("sales"), F.sum("lines")).alias("ticket_per_line"),
        F.max("sales").alias("largest_order"),
    )


def estimate_line_amount_quantiles(star: StarTables) -> DataFrame:
    """Estimate line amount quantiles for each region and category.

    The sketch stores integer cents rather than doubles, so each estimate exactly matches an observed amount.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col("sales") * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    estimates = (
        (F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)) * Decimal("0.01"))
        .cast(AMOUNT_TYPE)
        .alias(name)
        for name, rank in QUANTILES.items()
    )
    return (
        star.joined(LOCATION, PRODUCT)
        .groupBy("region", "category")
        .agg(F.count("*").alias("line_count"), sketch.alias("sketch"))
        .select("region", "category", "line_count", *estimates)
    )
