"""End-to-end pipelines from the landing files to the star schema and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import gold, medallion, silver, withdrawals
from tillhouse.queries.common import (
    STARTING_REVISION,
    restore_landing_folder,
    create_sandbox_run,
)
from tillhouse.reports import dashboard, versions
from tillhouse.schema import BRONZE, CUSTOMER, DATE_PAIR, LAYER_TABLES, PRODUCT
from tillhouse.sources.star import StarTables


def medallion_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new landing lines, rebuild Silver and build Gold. Returns each fact's ids, dates and amounts."""
    run = create_sandbox_run(spark, data_dir, BRONZE)
    medallion.full_refresh(run, restore_landing_folder(spark, data_dir))
    facts_df = StarTables.read(run.warehouse.snapshot()).joined(
        DATE_PAIR, CUSTOMER, PRODUCT
    )
    return facts_df.select(
        "row_id",
        "customer_id",
        "product_id",
        "order_date",
        "ship_date",
        "sales",
        "profit",
    )


def medallion_hourly_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing lines to Bronze and merge new rows into Silver and Gold. Returns the inserted facts."""
    run = create_sandbox_run(spark, data_dir, *LAYER_TABLES)
    medallion.hourly_increment(run, restore_landing_folder(spark, data_dir))
    facts_df = StarTables.read(
        run.warehouse.snapshot(), facts_after=STARTING_REVISION
    ).joined(DATE_PAIR)
    return facts_df.select("row_id", "order_date", "ship_date", "sales", "profit")


def landing_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into an empty warehouse and refresh the dashboard. Returns the totals of each visual."""
    run = create_sandbox_run(spark, data_dir)
    medallion.load_and_refresh_dashboard(run, restore_landing_folder(spark, data_dir))
    return dashboard.roll_up_visuals(run.warehouse.read("dashboard"))


def medallion_load_withdrawal(
    spark: SparkSession, data_dir: str, load_id: str | None = None
) -> DataFrame:
    """Build Silver and Gold, then withdraw a load (the largest by default). Returns each fact before and after."""
    run = create_sandbox_run(spark, data_dir, BRONZE)
    run.step("silver", silver.rebuild)
    run.step("gold", gold.merge)
    before_df = StarTables.read(run.warehouse.snapshot()).joined(DATE_PAIR)
    if load_id is None:
        largest_load = (
            run.warehouse.read(BRONZE)
            .groupBy("_load_id")
            .count()
            .orderBy(F.desc("count"), "_load_id")
            .first()
        )
        load_id = largest_load["_load_id"] if largest_load else None
    if load_id is not None:
        run.step("withdrawal", withdrawals.withdraw_load, load_id)
    after_df = StarTables.read(run.warehouse.snapshot()).joined(DATE_PAIR)
    return versions.compute_full_diff(
        before_df, after_df, "row_id", ["order_date", "sales"]
    )
