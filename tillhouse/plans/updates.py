"""Overwrite, upsert and incremental processing helpers for warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.screening import narrow_to_batch
from tillhouse.schema import Table
from tillhouse.scratch import CountedFrame
from tillhouse.sources.warehouse import (
    FOLDER_COLUMN,
    Transaction,
    counter_literal,
    in_folders,
)


def overwrite_table(
    tx: Transaction,
    layer: str,
    name: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
) -> CountedFrame:
    """Overwrite the named derived table with ``df``."""
    return tx.replace(
        Table(layer, name, dict(df.dtypes), partition_by=partition_by), df
    )


def sort_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Sort by the table's partition and ``sort_by`` columns, then by a row hash to spread skewed keys across tasks."""
    return df.orderBy(*table.partition_by, *table.sort_by, F.xxhash64(*table.columns))


def consume_new_rows(
    tx: Transaction, source: Table, target: Table, below: float = float("inf")
) -> DataFrame:
    """Return the ``source`` rows not yet aggregated into ``target`` and advance the high-water mark.

    Progress is tracked on the source's counter column; rows at or above ``below`` are deferred to a later call. If
    source rows have since been updated or deleted, the aggregates are stale, so ``target`` is cleared for a rebuild.
    """
    watermark_key, edition_key = (
        f"{target.name} covers {source.name} {suffix}"
        for suffix in ("up to", "edition")
    )
    watermark = min(tx.highest(source), below - 1)
    if tx.count(target) and tx.mark(edition_key) == tx.edition(source):
        df = tx.read_above(source, tx.mark(watermark_key))
        watermark = max(watermark, tx.mark(watermark_key))
    else:
        df = tx.read(source)
        tx.clear(target)
    tx.set_mark(watermark_key, watermark)
    tx.set_mark(edition_key, tx.edition(source))
    return (
        df.filter(F.col(source.counter) <= counter_literal(source, watermark))
        if watermark < tx.highest(source)
        else df
    )


def upsert(
    tx: Transaction, table: Table, updates_df: DataFrame, keys: Sequence[str]
) -> CountedFrame:
    """Upsert ``updates_df``, replacing all existing rows with matching non-null keys. Returns the written rows.

    Only folders that contain replaced rows are rewritten, each in full. A folder holds a recent load, a partition or a
    compacted key range. With the partition columns as keys, this acts as a dynamic partition overwrite.
    """
    existing = CountedFrame(
        tx.scan(table, tx.segments(table), with_folder=True), tx.count(table)
    )
    written = tx.append(table, updates_df)
    if (
        existing.rows
        and written.rows
        and (folders := _find_affected_folders(existing, written, keys))
    ):
        affected_df = existing.frame.filter(in_folders(folders))
        tx.append(table, affected_df.join(written.frame, list(keys), "left_anti"))
        tx.retire_folders(
            table, dict(affected_df.groupBy(FOLDER_COLUMN).count().collect())
        )
    return written


def _find_affected_folders(
    existing: CountedFrame, updates: CountedFrame, keys: Sequence[str]
) -> list[str]:
    """Collect the folders with matching keys: at most one per month or key range per segment, regardless of file count."""
    matched_df = narrow_to_batch(
        existing.select(*keys, FOLDER_COLUMN), updates, keys
    ).join(updates.frame, list(keys), "left_semi")
    return [
        row[FOLDER_COLUMN]
        for row in matched_df.select(FOLDER_COLUMN).distinct().collect()
    ]
