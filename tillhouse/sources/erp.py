"""Relational order system source: denormalizes its tables into the feed's string columns."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_feed_date
from tillhouse.schema import FEED_COLUMNS


@dataclass(frozen=True)
class OrderSystem:
    """The order system's tables, from any Spark source."""

    lineitem: DataFrame
    orders: DataFrame
    customer: DataFrame
    nation: DataFrame
    region: DataFrame
    part: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> OrderSystem:
        """Read an extract that contains one ``<table>.parquet`` per table."""
        return cls(
            *(
                spark.read.parquet(f"{folder}/{table.name}.parquet")
                for table in fields(cls)
            )
        )


def flatten(tables: OrderSystem, first_row_id: int = 1) -> DataFrame:
    """Denormalize the tables into one feed row per line item. Missing or unmatched values are null.

    Line items have no primary key, so row ids are generated starting at ``first_row_id``; they are unique but not
    consecutive. They are also non-deterministic, so write the result once and read it back.
    """
    nations_df = tables.nation.join(
        tables.region, F.col("n_regionkey") == F.col("r_regionkey"), "left"
    )
    customers_df = tables.customer.join(
        nations_df, F.col("c_nationkey") == F.col("n_nationkey"), "left"
    )
    orders_df = tables.orders.join(
        customers_df, F.col("o_custkey") == F.col("c_custkey"), "left"
    )
    line_items_df = tables.lineitem.join(
        orders_df, F.col("l_orderkey") == F.col("o_orderkey"), "left"
    ).join(tables.part, F.col("l_partkey") == F.col("p_partkey"), "left")
    column_exprs = {
        "row_id": F.monotonically_increasing_id() + first_row_id,
        "order_id": F.col("l_orderkey"),
        "order_date": format_feed_date("o_orderdate"),
        "ship_date": format_feed_date("l_shipdate"),
        "customer_id": F.col("o_custkey"),
        "customer_name": F.col("c_name"),
        "segment": F.col("c_mktsegment"),
        "country": F.col("n_name"),
        "region": F.col("r_name"),
        "product_id": F.col("l_partkey"),
        "category": F.col("p_type"),
        "sub_category": F.col("p_brand"),
        "product_name": F.col("p_name"),
        "sales": _format_decimal(F.col("l_extendedprice"), 2),
        "quantity": _format_decimal(F.col("l_quantity"), 0),
        "discount": _format_decimal(F.col("l_discount"), 2),
    }
    return line_items_df.select(
        *(
            column_exprs.get(name, F.lit(None)).cast("string").alias(name)
            for name in FEED_COLUMNS
        )
    )


def _format_decimal(value: Column, scale: int) -> Column:
    # format_string is slower, so it is only a fallback for finite values that overflow the decimal type.
    fallback = F.when(
        F.abs(value) < float("inf"),
        F.format_string(f"%.{scale}f", value.cast("double")),
    )
    return F.coalesce(value.try_cast(f"decimal(38,{scale})").cast("string"), fallback)
