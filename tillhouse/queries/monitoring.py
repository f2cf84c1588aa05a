"""Pipeline monitoring queries for run status, execution order, latency and load volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import anomalies
from tillhouse.plans import audits
from tillhouse.queries.common import read, read_tables, read_log, create_sandbox_run
from tillhouse.reports import lineage, monitoring
from tillhouse.schema import BRONZE, SILVER


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record run status, duration and row counts by day, feed and step."""
    run = create_sandbox_run(spark, data_dir)
    run.step("health", audits.record_health, read_log(spark, data_dir))
    return run.warehouse.read("run_health")


def load_turnaround(
    spark: SparkSession, data_dir: str, deadline_minutes: int = 60
) -> DataFrame:
    """Measure data freshness by day and feed: the delay from a load's scheduled time until its facts reach Gold."""
    return monitoring.compute_turnaround(read_log(spark, data_dir), deadline_minutes)


def missed_hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each feed's hourly loads."""
    return monitoring.find_ingestion_gaps(read_log(spark, data_dir))


def load_volume_drift(
    spark: SparkSession, data_dir: str, factor: float = 2
) -> DataFrame:
    """Alert on each load that is ``factor`` times larger or smaller than the previous one. Returns all loads."""
    run = create_sandbox_run(spark, data_dir)
    run.step(
        "volume alerts", audits.raise_volume_alerts, read_log(spark, data_dir), factor
    )
    return run.warehouse.read("volume_drift")


def load_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-feed baselines for volume, duration and reject rate, and score every load against them."""
    log_df = read_log(spark, data_dir)
    return anomalies.score_loads(log_df, anomalies.fit_feed_profiles(log_df))


def repeated_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring errors, grouping messages that differ only in their numeric values."""
    return monitoring.repeated_errors(read_log(spark, data_dir))


def run_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started before their upstream step succeeded or while an earlier load was still running."""
    return monitoring.find_run_order_violations(read_log(spark, data_dir))


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Bronze loads not fully processed into Silver or Gold, and the step each should resume from."""
    return monitoring.pending_loads(
        read(spark, data_dir, BRONZE), read_log(spark, data_dir)
    )


def load_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's Bronze row count with the accepted count in the run log."""
    return monitoring.reconcile_row_counts(
        read(spark, data_dir, BRONZE), read_log(spark, data_dir)
    )


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from Bronze ingestion to Silver processing, by hour."""
    return lineage.compute_hourly_latency(*read_tables(spark, data_dir, BRONZE, SILVER))
