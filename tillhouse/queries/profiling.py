"""Bronze profiling queries for completeness, data quality and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.common import read, read_tables
from tillhouse.reports import duplicates, loads, profiling
from tillhouse.schema import BRONZE, SILVER


def bronze_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze's row count, order date range and null counts in required columns, to compare with the source."""
    return profiling.load_validation(read(spark, data_dir, BRONZE))


def bronze_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five Bronze rows in string and numeric row id order, to compare with the source."""
    return profiling.head_and_tail(read(spark, data_dir, BRONZE))


def bronze_row_lookup(
    spark: SparkSession, data_dir: str, row_ids: Sequence[str] = ("1", "2", "3")
) -> DataFrame:
    """Return every raw Bronze record for the given row ids."""
    return profiling.deliveries_of(read(spark, data_dir, BRONZE), row_ids)


def latest_rows_per_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest five Bronze rows and ten Silver rows, to confirm that the last load ran."""
    return profiling.latest_rows(*read_tables(spark, data_dir, BRONZE, SILVER))


def conversion_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze values in each typed column that Silver would silently coerce to null or zero."""
    return profiling.conversion_failures(read(spark, data_dir, BRONZE))


def silver_placeholder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and sales with a placeholder value (UNKNOWN, null or 0) in each cleaned Silver column."""
    return profiling.placeholders(read(spark, data_dir, SILVER))


def order_date_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order dates of the first twenty Bronze rows by id, to check the source date format manually."""
    return profiling.first_order_dates(read(spark, data_dir, BRONZE))


def raw_date_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order dates as month-first and day-first to show which sales the wrong format drops or misdates."""
    return profiling.date_readings(read(spark, data_dir, BRONZE))


def fold_place_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize states and cities to unaccented upper case and count the spelling variants of each."""
    return profiling.place_spellings(read(spark, data_dir, BRONZE))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each feed column in a single scan."""
    return profiling.column_cardinalities(read(spark, data_dir, BRONZE))


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion time, row count and new row count of each Bronze load."""
    return loads.audit_loads(read(spark, data_dir, BRONZE))


def bronze_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads whose content exactly duplicates an earlier load, regardless of file names."""
    return loads.find_duplicate_loads(read(spark, data_dir, BRONZE))


def bronze_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between successive versions of each row id."""
    return loads.build_change_feed(read(spark, data_dir, BRONZE))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (order, product, customer) keys in Bronze, most frequent first."""
    return duplicates.find_duplicate_sales(read(spark, data_dir, BRONZE))


def dedup_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile deduplication counts: the Bronze total must equal retained rows plus rows dropped for each reason."""
    return duplicates.reconcile_dedup_counts(read(spark, data_dir, BRONZE))


def dedup_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's first row id in lexicographic order, and whether numeric order would keep a different one."""
    return duplicates.compare_dedup_orderings(read(spark, data_dir, BRONZE))


def dedup_clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales on cleaned ids to catch duplicates hidden by extra whitespace."""
    return duplicates.deduplicate_on_clean_keys(read(spark, data_dir, BRONZE))


def duplicate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster row ids linked by shared sale keys. A large cluster suggests a re-export with shifted ids."""
    return duplicates.build_identity_clusters(read(spark, data_dir, BRONZE))
