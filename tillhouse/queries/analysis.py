"""Analytical queries for growth, margins, discounts, fulfilment and forecasting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import discounts, forecast
from tillhouse.queries.common import read, read_star
from tillhouse.reports import fulfilment, sales
from tillhouse.schema import SILVER


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year sales growth, with year-to-date totals."""
    return sales.compute_sales_growth(read_star(spark, data_dir))


def sales_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard alerts for categories with a monthly loss or a 30% year-over-year drop in sales."""
    return sales.detect_sales_alerts(read_star(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day of week, in total and per trading day."""
    return sales.aggregate_by_weekday(read_star(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's margin with its sub-category's and flag unprofitable products."""
    return sales.compute_product_margins(read_star(spark, data_dir))


def averages_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average sales amount, quantity and profit by category and discount level."""
    return sales.averages_by_discount(read_star(spark, data_dir))


def order_level_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly average order value alongside the dashboard's average per sale line."""
    return sales.compute_average_order_value(read(spark, data_dir, SILVER))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts by region and category to show skew the mean hides."""
    return sales.estimate_line_amount_quantiles(read_star(spark, data_dir))


def delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-ship days by ship mode and region, counting open orders and invalid dates separately."""
    return fulfilment.compute_delivery_times(read_star(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of unshipped order lines at the end of each day."""
    return fulfilment.compute_daily_backlog(read_star(spark, data_dir))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's forecast against actual sales, holding out the latest twelve months."""
    return forecast.backtest(read_star(spark, data_dir))


def monthly_sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales by category for the twelve months after the latest order, to extend the dashboard's line chart."""
    return forecast.outlook(read_star(spark, data_dir))


def discount_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount for each sub-category and estimate the break-even discount."""
    return discounts.fit_margin_regressions(read_star(spark, data_dir))
