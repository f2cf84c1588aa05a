"""Load the Gold star schema, its dimensions and other tables derived from Silver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.plans import gold, marts, summary
from tillhouse.queries.common import (
    STARTING_REVISION,
    flag_rows_after_revision,
    read,
    read_tables,
    create_sandbox_run,
)
from tillhouse.reports import dimensions, versions
from tillhouse.schema import (
    CUSTOMER,
    DAILY_STAR,
    DATE_PAIR,
    FACT_VALUE_COLUMNS,
    LOCATION,
    PRODUCT,
    SALES_STAR,
    SILVER,
    Dimension,
    StarSchema,
)
from tillhouse.scratch import CountedFrame
from tillhouse.sources.star import StarTables


def gold_initial_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from Silver in an empty Gold layer. Returns the facts joined to their dimensions."""
    run = create_sandbox_run(spark, data_dir, SILVER)
    run.step("gold", gold.merge)
    return StarTables.read(run.warehouse.snapshot()).flattened()


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly merge of new dimension members and sales from Silver. Returns new facts with their dimensions."""
    run = create_sandbox_run(spark, data_dir, SILVER, *SALES_STAR.tables)
    run.step("gold", gold.merge)
    return StarTables.read(
        run.warehouse.snapshot(), facts_after=STARTING_REVISION
    ).flattened()


def gold_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing facts to match Silver. Returns the before and after values of the updated facts."""
    run = create_sandbox_run(spark, data_dir, SILVER, *SALES_STAR.tables)
    before_df = StarTables.read(run.warehouse.snapshot()).flattened()
    run.step("gold", gold.apply_corrections)
    after_df = StarTables.read(
        run.warehouse.snapshot(), facts_after=STARTING_REVISION
    ).flattened()
    surrogate_keys = [dimension.surrogate_key for dimension in SALES_STAR.dimensions]
    natural_keys = [
        name for dimension in SALES_STAR.dimensions for name in dimension.natural_key
    ]
    output_columns = [*natural_keys, *FACT_VALUE_COLUMNS]
    compare_columns = [*surrogate_keys, *FACT_VALUE_COLUMNS]
    diff_df = versions.compare_versions(
        before_df, after_df, "fact_sk", output_columns, judged_by=compare_columns
    )
    return diff_df.filter("action = 'updated'").drop("action")


def gold_daily_star_load(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Load the star schema with a daily date dimension twice: from Silver as of ``first_run_at``, then current Silver.

    Returns each fact with its dimensions and the ``run`` (1 or 2) that inserted it.
    """
    run = create_sandbox_run(spark, data_dir)
    silver_df = read(spark, data_dir, SILVER)
    first_batch_df = silver_df.filter(
        F.col("_processed_at") < timestamp_ntz_literal(first_run_at)
    )
    run.step(
        "gold",
        gold.merge_lines,
        CountedFrame(first_batch_df, first_batch_df.count()),
        DAILY_STAR,
    )
    first_run_max_key = run.warehouse.snapshot().highest(DAILY_STAR.facts)
    run.step(
        "gold", gold.merge_lines, CountedFrame(silver_df, silver_df.count()), DAILY_STAR
    )
    facts_df = StarTables.read(run.warehouse.snapshot(), DAILY_STAR).flattened()
    run_number = (
        F.when(F.col("fact_sk") <= first_run_max_key, 1).otherwise(2).alias("run")
    )
    return facts_df.select("row_id", run_number, *facts_df.drop("row_id").columns)


def dim_customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new customers from Silver. Returns the full dimension with an ``is_new`` flag."""
    return _merge_dimension(spark, data_dir, CUSTOMER)


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from Silver, one row per id. Returns the full dimension with an ``is_new`` flag."""
    return _merge_dimension(spark, data_dir, PRODUCT)


def dim_location_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new locations from Silver on a four-column key. Returns the full dimension with an ``is_new`` flag."""
    return _merge_dimension(spark, data_dir, LOCATION)


def dim_date_pair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new order and ship date pairs from Silver. Returns the full dimension with an ``is_new`` flag."""
    return _merge_dimension(spark, data_dir, DATE_PAIR)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous calendar over the order date range so that days without sales appear on the dashboard."""
    run = create_sandbox_run(spark, data_dir, SILVER)
    run.step("calendar", marts.refresh_calendar)
    return run.warehouse.read("calendar")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of customer names and segments, which the insert-only dimension does not track."""
    run = create_sandbox_run(spark, data_dir, SILVER)
    run.step("customer history", marts.refresh_customer_history)
    return run.warehouse.read("customer_history")


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting customer and product attributes in Silver, and the value a dimension load would select."""
    return dimensions.find_attribute_conflicts(read(spark, data_dir, SILVER))


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product dimension attributes that differ from those on the member's latest sale."""
    silver_df, customers_df, products_df = read_tables(
        spark, data_dir, SILVER, CUSTOMER.table, PRODUCT.table
    )
    return dimensions.detect_attribute_drift(
        silver_df, {CUSTOMER: customers_df, PRODUCT: products_df}
    )


def monthly_summary_incremental(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 11, 1)
) -> DataFrame:
    """Build the monthly summary from Silver as of ``first_run_at``, then update it incrementally.

    Returns the stored summary with a ``rewritten`` flag on the months that the update overwrote.
    """
    run = create_sandbox_run(spark, data_dir, SILVER)
    run.step("summary", summary.update, processed_before=first_run_at)
    initial_revision = run.warehouse.snapshot().revision(summary.MONTHLY_SUMMARY)
    run.step("summary", summary.update)
    return flag_rows_after_revision(
        run, summary.MONTHLY_SUMMARY, "rewritten", initial_revision
    )


def _merge_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    run = create_sandbox_run(spark, data_dir, SILVER, dimension.table)
    run.step(
        "dimensions", gold.merge_dimensions, StarSchema(dimension.name, (dimension,))
    )
    dimension_df = flag_rows_after_revision(run, dimension.table, "is_new")
    return dimension_df.select(
        *dimension.natural_key, dimension.surrogate_key, *dimension.attributes, "is_new"
    )
