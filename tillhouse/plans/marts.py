"""Steps that write data marts for the BI tool. Each run overwrites the entire table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from tillhouse.functions.measures import roll_up_totals
from tillhouse.plans.runs import Counts
from tillhouse.plans.updates import overwrite_table, consume_new_rows
from tillhouse.reports import dashboard, dimensions
from tillhouse.schema import FACTS, SILVER, TOTAL_TYPE, Table
from tillhouse.sources.star import StarTables
from tillhouse.sources.warehouse import Transaction

KEY_TOTALS = Table(
    "gold",
    "key_totals",
    {
        "dimension": "string",
        "key": "bigint",
        "total_sales": TOTAL_TYPE,
        "total_profit": TOTAL_TYPE,
        "total_orders": "bigint",
    },
)

# Dimension attributes are never null, so a null label in a visual identifies orphaned facts for that dimension.
_DIMENSION_BY_VISUAL = {
    "segment": "customer",
    "category": "product",
    "state": "location",
    "month": "date",
}


def refresh_dashboard(tx: Transaction) -> Counts:
    """Overwrite the ``dashboard`` table and count the orphaned facts for each dimension.

    Only facts added since the last refresh are read. They are aggregated into ``KEY_TOTALS``, which feeds the dashboard.
    """
    star = replace(StarTables.read(tx), facts=consume_new_rows(tx, FACTS, KEY_TOTALS))
    totals_df = dashboard.aggregate_by_dimension_key(star)
    if tx.count(KEY_TOTALS):
        totals_df = (
            totals_df.unionByName(tx.read(KEY_TOTALS))
            .groupBy("dimension", "key")
            .agg(*roll_up_totals())
        )
    written = overwrite_table(
        tx,
        "gold",
        "dashboard",
        dashboard.build_all_visuals(star, tx.replace(KEY_TOTALS, totals_df).frame),
    )
    null_label_counts = dict(
        written.frame.filter(F.col("label").isNull())
        .select("visual", "total_orders")
        .collect()
    )
    orphan_counts = {
        f"{name}_orphans": null_label_counts.get(visual, 0)
        for visual, name in _DIMENSION_BY_VISUAL.items()
    }
    return {
        "facts": null_label_counts.get("kpi", 0),
        "stored": written.rows,
    } | orphan_counts


def refresh_slicer_cube(tx: Transaction) -> Counts:
    """Overwrite the ``slicer_cube`` table."""
    return {
        "stored": overwrite_table(
            tx, "gold", "slicer_cube", dashboard.slicer_cube(StarTables.read(tx))
        ).rows
    }


def export_star(tx: Transaction) -> Counts:
    """Overwrite ``star_export`` with the denormalized star schema, partitioned by order year and month."""
    partition_columns = ("order_year", "order_month")
    wide_df = dashboard.build_wide_table(StarTables.read(tx)).hint(
        "rebalance", *partition_columns
    )
    return {
        "stored": overwrite_table(
            tx, "gold", "star_export", wide_df, partition_columns
        ).rows
    }


def refresh_calendar(tx: Transaction) -> Counts:
    """Overwrite the ``calendar`` table."""
    return {
        "stored": overwrite_table(
            tx, "gold", "calendar", dimensions.calendar(tx.read(SILVER))
        ).rows
    }


def refresh_customer_history(tx: Transaction) -> Counts:
    """Overwrite the ``customer_history`` table."""
    return {
        "stored": overwrite_table(
            tx, "gold", "customer_history", dimensions.customer_history(tx.read(SILVER))
        ).rows
    }
