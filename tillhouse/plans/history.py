"""Import existing tables into a warehouse, either as they are or with backfilled version history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.constraints import require
from tillhouse.plans.runs import Counts, Run
from tillhouse.schema import LAYER_TABLES, SILVER
from tillhouse.sources.warehouse import Snapshot, Transaction


def adopt(tx: Transaction, source: Snapshot) -> Counts:
    """Register the source's Bronze, Silver and Gold tables without copying them. Return the row count per table."""
    tables = [table for table in LAYER_TABLES if table.name in source.tables]
    for table in tables:
        require(not tx.segments(table), f"the warehouse already holds {table.name}")
        tx.borrow(table, source)
    return {table.name: tx.count(table) for table in tables}


def publish_by_year(run: Run, lines: DataFrame) -> dict[int, int]:
    """Commit Silver rows one ``_processed_at`` year at a time. Return the warehouse version after each year."""
    years = sorted(
        row[0] for row in lines.select(F.year("_processed_at")).distinct().collect()
    )
    versions = {}
    for year in years:
        run.step(f"silver {year}", _append_year, lines, year)
        versions[year] = run.warehouse.version
    return versions


def _append_year(tx: Transaction, lines: DataFrame, year: int) -> Counts:
    # Unlike year(...) = year, a range predicate can be pushed down to skip files from other years.
    start, end = (
        timestamp_ntz_literal(bound.replace(year=year))
        for bound in (datetime.min, datetime.max)
    )
    return {
        "inserted": tx.append(
            SILVER, lines.filter(F.col("_processed_at").between(start, end))
        ).rows
    }
