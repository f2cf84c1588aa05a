"""Copies of Silver and Bronze sorted by lookup key, used in place of secondary indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.constraints import require_counts_reconcile
from tillhouse.operators.dedup import ID, with_ids
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.screening import build_range_filter
from tillhouse.plans.runs import Counts
from tillhouse.plans.updates import sort_for_write, consume_new_rows
from tillhouse.schema import BRONZE, SILVER, Table
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Snapshot, Transaction

SILVER_BY_CUSTOMER = Table(
    "silver", "silver_by_customer", SILVER.columns, sort_by=("customer_id",)
)
BRONZE_BY_ID = Table(
    "bronze", "bronze_by_id", {**BRONZE.columns, ID: "bigint"}, sort_by=(ID,)
)


def refresh(tx: Transaction) -> Counts:
    """Append the rows added to Silver and Bronze since the last refresh to their lookup tables."""

    def append_to_lookup(
        lookup_table: Table, source_table: Table, df: DataFrame
    ) -> int:
        inserted = tx.append(lookup_table, sort_for_write(df, lookup_table)).rows
        require_counts_reconcile(
            f"rows of {source_table.name}",
            tx.count(source_table),
            copied=tx.count(lookup_table),
        )
        return inserted

    silver_count, bronze_count = run_in_parallel(
        tx.spark,
        lambda: append_to_lookup(
            SILVER_BY_CUSTOMER, SILVER, consume_new_rows(tx, SILVER, SILVER_BY_CUSTOMER)
        ),
        lambda: append_to_lookup(
            BRONZE_BY_ID, BRONZE, with_ids(consume_new_rows(tx, BRONZE, BRONZE_BY_ID))
        ),
    )
    return {SILVER_BY_CUSTOMER.name: silver_count, BRONZE_BY_ID.name: bronze_count}


def get_customer_audit_trail(
    snapshot: Snapshot, customer_ids: Sequence[str]
) -> DataFrame:
    """Return the customers' Silver sales left-joined to their Bronze deliveries on row id."""
    filtered_df = snapshot.read(SILVER_BY_CUSTOMER).filter(
        F.col("customer_id").isin(list(customer_ids))
    )
    sales_df = materialize(
        filtered_df.select(
            "customer_id", "row_id", "order_id", "product_id", "order_date", "sales"
        )
    ).frame
    raw_columns = (
        F.col(name).alias(f"raw_{name}")
        for name in ("row_id", "customer_id", "order_date", "sales")
    )
    bronze_df = (
        snapshot.read(BRONZE_BY_ID)
        .select(
            F.col(ID).alias("row_id"),
            *raw_columns,
            "_ingested_at",
            "_source_file",
            "_load_id",
        )
        .filter(build_range_filter(sales_df, "row_id"))
    )
    # Spark can split a skewed join key in an inner join, but not on the right side of a left outer join.
    unmatched_df = sales_df.join(
        bronze_df.select("row_id").distinct(), "row_id", "left_anti"
    )
    return union_by_name([sales_df.join(bronze_df, "row_id"), unmatched_df]).select(
        *sales_df.columns, *bronze_df.columns[1:]
    )
