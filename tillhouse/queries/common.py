"""Shared query helpers for reading input tables and setting up a sandbox warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.runs import Run, read_run_log
from tillhouse.schema import LANDING_LINES, RUN_LOG, Table
from tillhouse.scratch import new_scratch_path
from tillhouse.sources.archive import restore_files
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.star import StarTables
from tillhouse.sources.warehouse import Warehouse, open_tables

# The revision of a sandbox warehouse that contains only its seed tables.
STARTING_REVISION = 1


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a single table."""
    return open_tables(spark, data_dir).read(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same snapshot."""
    source = open_tables(spark, data_dir)
    return [source.read(table) for table in tables]


def read_star(spark: SparkSession, data_dir: str) -> StarTables:
    """Read the sales fact table and its four dimensions."""
    return StarTables.read(open_tables(spark, data_dir))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse run log, or the ``run_log`` table if ``data_dir`` is a plain folder."""
    warehouse = Warehouse(spark, data_dir)
    return (
        read_run_log(warehouse) if warehouse.version else read(spark, data_dir, RUN_LOG)
    )


def create_sandbox_run(spark: SparkSession, data_dir: str, *tables: Table) -> Run:
    """Create a run on a new sandbox warehouse seeded with the given tables, without copying their data."""
    source = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "trial"))
    with warehouse.transaction() as tx:
        for table in tables:
            tx.borrow(table, source)
    return Run(warehouse)


def append_rows(
    run: Run, table: Table, df: DataFrame, rows_per_file: int | None = None
) -> None:
    """Append ``df`` unchanged to a sandbox table in a separate commit."""
    with run.warehouse.transaction() as tx:
        tx.append(table, df, rows_per_file)


def restore_landing_folder(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Restore the original CSV files from the archived ``landing_lines`` and return their folder."""
    return restore_files(
        read(spark, data_dir, LANDING_LINES), new_scratch_path(spark, "landing")
    )


def flag_rows_after_revision(
    run: Run, table: Table, flag_column: str, revision: int = STARTING_REVISION
) -> DataFrame:
    """Read a table and add a ``flag_column`` that is true for rows written after ``revision``."""
    snapshot = run.warehouse.snapshot()
    existing_df = snapshot.read(table, until=revision)
    new_df = snapshot.read(table, after=revision)
    return existing_df.withColumn(flag_column, F.lit(False)).union(
        new_df.withColumn(flag_column, F.lit(True))
    )
