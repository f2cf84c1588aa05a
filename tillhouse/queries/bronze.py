"""Bronze ingestion from each source, and compaction to keep reads efficient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import audits, bronze, compaction
from tillhouse.queries.common import (
    STARTING_REVISION,
    append_rows,
    read,
    read_tables,
    restore_landing_folder,
    create_sandbox_run,
)
from tillhouse.reports import loads
from tillhouse.schema import (
    API_LINES,
    BRONZE,
    EVIDENCE,
    FEED_COLUMNS,
    LANDING_FILES,
    LANDING_LINES,
)
from tillhouse.scratch import CountedFrame
from tillhouse.sources.api import SALE_EVENT_PATHS
from tillhouse.sources.erp import OrderSystem

_FILES_PER_PARTITION = 8


def bronze_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly load, appending every parseable line of the landing files. Returns the appended rows."""
    return _load_landing_files(spark, data_dir, only_new=False)


def bronze_load_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the lines whose row id is not already in Bronze. Returns the appended rows."""
    return _load_landing_files(spark, data_dir, only_new=True)


def landing_file_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for missing landing files, invalid headers and malformed lines before loading."""
    run = create_sandbox_run(spark, data_dir)
    run.step(
        "file check",
        audits.check_landing_files,
        *read_tables(spark, data_dir, LANDING_LINES, LANDING_FILES),
    )
    return run.warehouse.read("file_integrity")


def bronze_extended_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw line verbatim for auditing, with its sender, source system and timestamp."""
    run = create_sandbox_run(spark, data_dir)
    run.step(
        "evidence",
        bronze.preserve_lines,
        *read_tables(spark, data_dir, LANDING_LINES, LANDING_FILES),
    )
    return run.warehouse.read(EVIDENCE)


def erp_extract_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten an ERP extract into the string-typed feed schema and append it to Bronze. Returns the feed columns."""
    run = create_sandbox_run(spark, data_dir)
    run.step(
        "bronze", bronze.load_order_system, OrderSystem.from_parquet(spark, data_dir)
    )
    return run.warehouse.read(BRONZE).select(*FEED_COLUMNS)


def api_events_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sale events from saved CRM and web shop API responses to Bronze, and store all other lines separately."""
    run = create_sandbox_run(spark, data_dir)
    lines_df = read(spark, data_dir, API_LINES).withColumnsRenamed(
        {"line_id": "line_no", "body": "line"}
    )
    run.step(
        "bronze",
        bronze.load_document_lines,
        CountedFrame(lines_df, lines_df.count()),
        SALE_EVENT_PATHS,
    )
    return run.warehouse.read(BRONZE)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze into a few files per ingestion date. Returns daily volumes read from the compacted files."""
    run = create_sandbox_run(spark, data_dir)
    # Seed the sandbox with many files, regardless of data size, to simulate fragmentation from hourly loads.
    num_files = _FILES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bronze_df = read(spark, data_dir, BRONZE)
    append_rows(
        run, BRONZE, bronze_df, rows_per_file=max(bronze_df.count() // num_files, 1)
    )
    run.step("compaction", compaction.compact_bronze)
    return loads.compute_daily_volumes(
        compaction.read_bronze_by_day(run.warehouse.snapshot())
    )


def _load_landing_files(
    spark: SparkSession, data_dir: str, only_new: bool
) -> DataFrame:
    run = create_sandbox_run(spark, data_dir, BRONZE)
    run.step(
        "bronze", bronze.load_files, restore_landing_folder(spark, data_dir), only_new
    )
    return run.warehouse.snapshot().read(BRONZE, after=STARTING_REVISION)
