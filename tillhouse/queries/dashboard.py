"""Queries for the full sales dashboard and its individual visuals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import compaction, marts
from tillhouse.queries.common import read, read_star, create_sandbox_run
from tillhouse.reports import dashboard
from tillhouse.schema import FACTS, SALES_STAR
from tillhouse.sources.star import StarTables

_SELECTIONS = {
    "all": {},
    "quarter": {"year": 2023, "quarter": 4},
    "regions": {"region": ["SOUTH", "EAST"]},
    "mixed": {
        "year": [2022, 2024],
        "quarter": [1, 3],
        "region": ["NORTH", "WEST"],
        "category": ["WORKSHOP", "DEVICES"],
    },
}


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the data for all visuals: KPI cards, months, categories, segments, states and top products."""
    run = create_sandbox_run(spark, data_dir, *SALES_STAR.tables)
    run.step("dashboard", marts.refresh_dashboard)
    return run.warehouse.read("dashboard")


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs: total sales, total profit, sale line count, margin and average ticket."""
    return dashboard.kpi_cards(read(spark, data_dir, FACTS))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by order month for the line chart."""
    return dashboard.aggregate_by_month(read_star(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by category for the bar chart, with a sub-category drill-down."""
    return dashboard.aggregate_by_category(read_star(spark, data_dir))


def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by customer segment for the bar chart, with each segment's share of total sales."""
    return dashboard.aggregate_by_segment(read_star(spark, data_dir))


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by state for the map."""
    return dashboard.aggregate_by_state(read_star(spark, data_dir))


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year and region, with each region's share of the annual total."""
    return dashboard.aggregate_by_region(read_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products with their profit and margin."""
    return dashboard.top_products(read_star(spark, data_dir))


def top_products_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for every combination of year, region and category."""
    return dashboard.top_products_per_slice(read_star(spark, data_dir))


def sliced_dashboard(
    spark: SparkSession,
    data_dir: str,
    year: int | list[int] | None = 2023,
    quarter: int | list[int] | None = 4,
    region: str | list[str] | None = "NORTH",
    category: str | list[str] | None = "WORKSHOP",
) -> DataFrame:
    """Compute the KPI cards and charts for one slicer selection. A slicer set to ``None`` applies no filter."""
    return dashboard.build_filtered_visuals(
        read_star(spark, data_dir), dashboard.Slicers(year, quarter, region, category)
    )


def gold_serving_layout(
    spark: SparkSession, data_dir: str, selections: Mapping[str, Mapping] = _SELECTIONS
) -> DataFrame:
    """Compact the fact table by order month, then query it for the monthly measures of each slicer selection."""
    run = create_sandbox_run(spark, data_dir, *SALES_STAR.tables)
    run.step("compaction", compaction.compact_facts)
    slicers = {
        name: dashboard.Slicers(**filters) for name, filters in selections.items()
    }
    return dashboard.aggregate_by_month_per_selection(
        StarTables.read(run.warehouse.snapshot()), slicers
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the measures for every slicer combination so the dashboard can avoid scanning the fact table."""
    run = create_sandbox_run(spark, data_dir, *SALES_STAR.tables)
    run.step("slicer cube", marts.refresh_slicer_cube)
    return run.warehouse.read("slicer_cube")


def star_view_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalized table for BI tools, partitioned by order year and month."""
    run = create_sandbox_run(spark, data_dir, *SALES_STAR.tables)
    run.step("export", marts.export_star)
    return run.warehouse.read("star_export")
