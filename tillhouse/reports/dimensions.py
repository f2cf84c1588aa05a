"""The calendar table, plus reports on attribute conflicts, drift and history that insert-only dimensions omit."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import iso_weekday, month_start
from tillhouse.functions.measures import money_sum
from tillhouse.operators.calendars import fill_date_gaps
from tillhouse.operators.frames import union_by_name
from tillhouse.schema import CUSTOMER, PRODUCT, UNKNOWN, Dimension


def calendar(silver: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last order date, with the dashboard's filter attributes."""
    date_column = "calendar_date"
    order_dates_df = silver.select(
        F.col("order_date").alias(date_column), F.lit(True).alias("trades")
    ).distinct()
    return fill_date_gaps(order_dates_df, date_column).select(
        date_column,
        F.year(date_column).alias("year"),
        F.quarter(date_column).alias("quarter"),
        F.month(date_column).alias("month"),
        month_start(date_column).alias("month_start"),
        iso_weekday(date_column).alias("weekday"),
        F.col("trades").isNotNull().alias("has_orders"),
    )


def find_attribute_conflicts(
    silver: DataFrame, dimensions: Iterable[Dimension] = (CUSTOMER, PRODUCT)
) -> DataFrame:
    """Return attributes with conflicting values for a member, with the value a load selects and the most common one."""
    attribute_values_df = union_by_name(
        silver.select(
            F.lit(dimension.name).alias("dimension"),
            _member_id(dimension),
            *dimension.attributes,
        ).unpivot(
            ["dimension", "member_id"], list(dimension.attributes), "attribute", "value"
        )
        for dimension in dimensions
    )
    group_columns = ["dimension", "member_id", "attribute"]
    chosen_variant = F.max(F.struct("value", "count"))
    return (
        attribute_values_df.groupBy(*group_columns, "value")
        .count()
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("variants"),
            chosen_variant["value"].alias("chosen_value"),
            F.max(F.struct("count", "value"))["value"].alias("common_value"),
            (F.sum("count") - chosen_variant["count"]).alias("overruled_rows"),
        )
        .filter(F.col("variants") > 1)
    )


def detect_attribute_drift(
    silver: DataFrame, members: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return stored attributes that differ from the member's latest sale. A latest value of UNKNOWN is ignored."""
    return union_by_name(
        _detect_dimension_drift(silver, dimension, dimension_df)
        for dimension, dimension_df in members.items()
    )


def customer_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer name and segment, with the sales for each version.

    Order lines are first aggregated to one row per customer and day, so even a hot key such as the walk-in
    customer has at most one row per calendar day in its window partition.
    """
    last_line = F.max(
        F.struct("row_id", F.struct(*CUSTOMER.attributes).alias("described"))
    )
    daily_df = (
        silver.filter(
            F.col("order_date").isNotNull() & (F.col("customer_id") != UNKNOWN)
        )
        .groupBy("customer_id", "order_date")
        .agg(
            last_line["described"].alias("described"),
            F.count("*").alias("lines"),
            money_sum("sales").alias("sales"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version")
    )
    return (
        daily_df.withColumn(
            "changed",
            ~F.equal_null("described", F.lag("described").over(customer_window)),
        )
        .withColumn("version", F.count_if("changed").over(customer_window).cast("int"))
        .groupBy(
            "customer_id",
            "version",
            *(f"described.{name}" for name in CUSTOMER.attributes),
        )
        .agg(
            F.min("order_date").alias("valid_from"),
            F.sum("lines").alias("line_count"),
            F.sum("sales").alias("total_sales"),
        )
        .withColumn("valid_to", valid_to)
        .select(
            "customer_id",
            "version",
            *CUSTOMER.attributes,
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            "line_count",
            "total_sales",
        )
    )


def _member_id(dimension: Dimension) -> Column:
    (natural_key,) = dimension.natural_key
    return F.col(natural_key).alias("member_id")


def _detect_dimension_drift(
    silver: DataFrame, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    (natural_key,) = dimension.natural_key
    latest_sales_df = (
        silver.filter(F.col(natural_key) != UNKNOWN)
        .groupBy(natural_key)
        .agg(
            F.max(F.struct("order_date", "row_id", *dimension.attributes)).alias("sale")
        )
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("attribute"),
            F.col(name).alias("stored_value"),
            F.col(f"sale.{name}").alias("latest_value"),
        )
        for name in dimension.attributes
    )
    return (
        dimension_df.join(latest_sales_df, natural_key)
        .select(
            F.lit(dimension.name).alias("dimension"),
            _member_id(dimension),
            F.inline(F.array(*comparisons)),
            F.col("sale.row_id").alias("latest_row_id"),
        )
        .filter(
            (F.col("stored_value") != F.col("latest_value"))
            & (F.col("latest_value") != UNKNOWN)
        )
    )
