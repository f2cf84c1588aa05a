"""Data quality queries for business rules, constraints and cross-layer reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import routing
from tillhouse.plans import audits, lookups
from tillhouse.queries.common import read_tables, read_star, create_sandbox_run
from tillhouse.reports import integrity, lineage, quality
from tillhouse.schema import BRONZE, FACTS, LAYER_TABLES, SALES_STAR, SILVER, UNKNOWN
from tillhouse.sources.warehouse import open_tables


def silver_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every Bronze row to approval, quarantine or rejection. Returns each row's route and flags."""
    run = create_sandbox_run(spark, data_dir, BRONZE)
    run.step("routing", audits.route_bronze)
    flag_columns = [*routing.faults(), *routing.get_warning_checks()]
    return run.warehouse.read("routed_rows").select(
        "row_id", "_load_id", "route", *flag_columns
    )


def silver_run_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the received, rejected, duplicate and transformed row counts for each load."""
    run = create_sandbox_run(spark, data_dir, BRONZE)
    run.step("indicators", audits.record_load_indicators)
    return run.warehouse.read("load_indicators").select(
        "_load_id", "received", "rejected", "duplicated", "transformed"
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined sales corrected by a later record. Returns the status of each quarantined sale."""
    run = create_sandbox_run(spark, data_dir, BRONZE)
    run.step("quarantine", audits.follow_up_quarantine)
    return run.warehouse.read("quarantine_status")


def silver_constraint_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate Bronze against Silver's key and length constraints. Returns a summary of violations by rule."""
    run = create_sandbox_run(spark, data_dir, BRONZE, SILVER)
    run.step("constraint check", audits.check_silver_constraints, strict)
    return integrity.summarize_constraint_violations(
        run.warehouse.read("constraint_violations")
    )


def gold_orphan_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check each fact's customer, product, location and date references. Returns an orphan summary by dimension."""
    run = create_sandbox_run(spark, data_dir, *SALES_STAR.tables)
    run.step("orphan check", audits.check_orphans, strict)
    return run.warehouse.read("orphan_summary")


def gold_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the star schema's primary, unique and foreign keys, which Parquet does not enforce."""
    return integrity.check_star_keys(read_star(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in Bronze, Silver and each Gold table as a post-load sanity check."""
    return integrity.count_table_rows(open_tables(spark, data_dir), LAYER_TABLES)


def discarded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the sales excluded from Gold because of a missing order date. Returns their count and value."""
    run = create_sandbox_run(spark, data_dir, SILVER)
    run.step("discards", audits.keep_discarded_sales)
    return quality.discarded_sales(run.warehouse.read(SILVER))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row ids by the layers they appear in, and check that Silver and Gold amounts match."""
    return lineage.reconcile_layers(
        *read_tables(spark, data_dir, BRONZE, SILVER, FACTS)
    )


def bronze_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact on Bronze, Silver and Gold of withdrawing each load."""
    return lineage.compute_load_impact(
        *read_tables(spark, data_dir, BRONZE, SILVER, FACTS)
    )


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each Silver sale upstream to its source load and file, and downstream to its fact row."""
    run = create_sandbox_run(spark, data_dir, BRONZE, SILVER, FACTS)
    run.step("lineage", audits.trace_lineage)
    return run.warehouse.read("row_lineage")


def customer_evidence_lookup(
    spark: SparkSession,
    data_dir: str,
    customer_ids: Sequence[str] = (UNKNOWN, "WI-00000001"),
) -> DataFrame:
    """Return the given customers' Silver sales with all their Bronze records, from tables sorted for this lookup."""
    run = create_sandbox_run(spark, data_dir, BRONZE, SILVER)
    run.step("lookup tables", lookups.refresh)
    return lookups.get_customer_audit_trail(run.warehouse.snapshot(), customer_ids)
