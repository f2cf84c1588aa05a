"""Queries that build, incrementally load, repair and version the Silver table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.cleaning import SilverRules
from tillhouse.plans import gate, history, repairs, silver
from tillhouse.queries.common import (
    append_rows,
    flag_rows_after_revision,
    read,
    create_sandbox_run,
)
from tillhouse.reports import versions
from tillhouse.schema import BRONZE, FEED_COLUMNS, SILVER


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from all of Bronze and return the stored table, with one cleaned, typed row per sale."""
    run = create_sandbox_run(spark, data_dir, BRONZE)
    run.step("silver", silver.rebuild)
    return run.warehouse.read(SILVER).select(*FEED_COLUMNS)


def silver_strict_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver with strict cleaning rules.

    Drops rows with an invalid date or missing customer, normalizes sale keys and strips accents from place names.
    """
    run = create_sandbox_run(spark, data_dir, BRONZE)
    run.step(
        "silver",
        silver.rebuild,
        SilverRules(business_rules=True, clean_keys=True, fold_places=True),
    )
    return run.warehouse.read(SILVER).select(*FEED_COLUMNS)


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly insert-only merge from Bronze and return all of Silver, with inserts flagged ``is_new``."""
    run = create_sandbox_run(spark, data_dir, BRONZE, SILVER)
    run.step("silver", silver.merge)
    return flag_rows_after_revision(run, SILVER, "is_new").select(
        *FEED_COLUMNS, "is_new"
    )


def silver_gated_load(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 12, 31)
) -> DataFrame:
    """Load Silver, validating business rules and length limits, and return the outcome for each Bronze row.

    The load runs in two batches: rows ingested before ``first_run_at``, then the remaining rows.
    """
    run = create_sandbox_run(spark, data_dir)
    bronze_df = read(spark, data_dir, BRONZE)
    is_first_batch = F.col("_ingested_at") < timestamp_ntz_literal(first_run_at)
    for batch_filter in (is_first_batch, ~is_first_batch):
        append_rows(run, BRONZE, bronze_df.filter(batch_filter))
        run.step("silver", gate.load, SilverRules(length_limits=True))
    return gate.get_validation_outcomes(run.warehouse.snapshot())


def silver_partial_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse Silver's dates from Bronze and return the updated rows with their old and new dates."""
    run = create_sandbox_run(spark, data_dir, BRONZE, SILVER)
    before_df = run.warehouse.read(SILVER)
    run.step("date repair", repairs.reread_dates)
    diff_df = versions.compare_versions(
        before_df, run.warehouse.read(SILVER), "row_id", repairs.DATE_COLUMNS
    )
    return diff_df.filter("action = 'updated'").drop("action")


def silver_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record per row id and return each Silver row's correctable columns and ``action``."""
    run = create_sandbox_run(spark, data_dir, BRONZE, SILVER)
    before_df = run.warehouse.read(SILVER)
    run.step("silver", repairs.apply_latest_deliveries)
    columns = repairs.CORRECTABLE_COLUMNS
    diff_df = versions.compare_versions(
        before_df, run.warehouse.read(SILVER), "row_id", columns
    )
    return diff_df.select(
        "row_id", *(F.col(f"new_{name}").alias(name) for name in columns), "action"
    )


def silver_versioned_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Silver version for each year end, then report the restatements caused by late-arriving rows."""
    run = create_sandbox_run(spark, data_dir)
    published_versions = history.publish_by_year(run, read(spark, data_dir, SILVER))
    return versions.compute_restatements(run.warehouse, published_versions)
