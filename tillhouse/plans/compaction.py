"""Steps that compact segments from hourly loads and backfills into a few large, sorted files without changing data.

The file layout takes the place of database indexes. Bronze is partitioned by ingestion date, facts by order month,
and other tables by key range, so selective reads skip most files and upserts rewrite only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.digests import content_digest
from tillhouse.operators.constraints import require
from tillhouse.plans.runs import Counts
from tillhouse.plans.silver import BRONZE_BOOKMARK
from tillhouse.plans.updates import sort_for_write
from tillhouse.schema import BRONZE, SALES_STAR, STARS, StarSchema, Table
from tillhouse.session import run_in_parallel
from tillhouse.sources.manifest import Segment
from tillhouse.sources.warehouse import Snapshot, Transaction

# Maximum number of key-range partitions per compaction, which also caps how many an upsert has to list.
NUM_KEY_RANGES = 256

_BRONZE_BY_DAY = replace(
    BRONZE,
    columns={**BRONZE.columns, "ingest_date": "date"},
    partition_by=("ingest_date",),
)
_STAR_BY_FACT_TABLE = {star.facts.name: star for star in STARS}


def compact_all(tx: Transaction) -> Counts:
    """Compact every table and return the number of rows rewritten per table."""
    return {name: compact(tx, table)["rows_read"] for name, table in tx.tables.items()}


def compact(tx: Transaction, table: Table) -> Counts:
    """Merge a table's uncompacted segments, regardless of size, sorting by its ``sort_by`` columns."""
    if table.name == BRONZE.name:
        return compact_bronze(tx)
    if table.name in _STAR_BY_FACT_TABLE:
        return compact_facts(tx, _STAR_BY_FACT_TABLE[table.name])
    uncompacted = [segment for segment in tx.segments(table) if not segment.compacted]
    if table.partition_by or len(uncompacted) < (1 if table.sort_by else 2):
        return {"rows_read": 0}
    rows = tx.scan(table, uncompacted)
    new_segment = (
        _write_key_ranges(tx, table, rows)
        if table.sort_by
        else tx.write(table, rows.hint("rebalance"))
    )
    return {"rows_read": _replace_segments(tx, table, uncompacted, new_segment)}


def compact_facts(tx: Transaction, star: StarSchema = SALES_STAR) -> Counts:
    """Rewrite uncompacted fact segments, partitioned by order month. Later loads keep this partitioning."""
    uncompacted = [
        segment for segment in tx.segments(star.facts) if not segment.compacted
    ]
    if not uncompacted:
        return {"rows_read": 0}
    date_key = star.calendar.surrogate_key
    months_df = tx.read(star.calendar.table).select(
        date_key, month_start("order_date").alias("order_month")
    )
    facts_df = sort_for_write(
        tx.scan(star.facts, uncompacted).join(months_df, date_key, "left"),
        star.facts_by_month,
    )
    rewritten_count = _replace_segments(
        tx, star.facts, uncompacted, tx.write(star.facts_by_month, facts_df)
    )
    tx.set_segments(star.facts_by_month, tx.segments(star.facts))
    return {"rows_read": rewritten_count}


def compact_bronze(tx: Transaction) -> Counts:
    """Rewrite uncompacted Bronze loads, partitioned by ingestion date."""
    # Compact the loads Silver has consumed separately from the rest, so that its bookmark stays valid.
    bookmark = tx.mark(BRONZE_BOOKMARK)
    rewritten_count = 0
    for segments in (
        tx.segments(BRONZE, until=bookmark),
        tx.segments(BRONZE, after=bookmark),
    ):
        if uncompacted := [segment for segment in segments if not segment.partitioned]:
            rewritten_count += _replace_segments(
                tx,
                BRONZE,
                uncompacted,
                tx.write(_BRONZE_BY_DAY, _by_day(tx.scan(BRONZE, uncompacted))),
            )
    return {"rows_read": rewritten_count}


def read_bronze_by_day(snapshot: Snapshot) -> DataFrame:
    """Read Bronze with an ``ingest_date`` column, which enables partition pruning on compacted loads."""
    uncompacted = [
        segment for segment in snapshot.segments(BRONZE) if not segment.partitioned
    ]
    compacted = [
        segment for segment in snapshot.segments(BRONZE) if segment.partitioned
    ]
    return _with_ingest_date(snapshot.scan(BRONZE, uncompacted)).union(
        snapshot.scan(_BRONZE_BY_DAY, compacted)
    )


def _with_ingest_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ingest_date", F.col("_ingested_at").cast("date"))


def _by_day(rows: DataFrame) -> DataFrame:
    # Rebalance so that a small date partition produces one file and a very large one is split across tasks.
    return (
        _with_ingest_date(rows)
        .hint("rebalance", "ingest_date")
        .sortWithinPartitions("ingest_date", "_ingested_at")
    )


def _write_key_ranges(tx: Transaction, table: Table, rows: DataFrame) -> Segment:
    """Write rows partitioned by key range. Each sort task covers one range, and adjacent tasks share a directory."""
    num_partitions = int(tx.spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_table = replace(
        table,
        columns={**table.columns, "key_range": "bigint"},
        partition_by=("key_range",),
    )
    key_range = F.floor(F.spark_partition_id() * (NUM_KEY_RANGES / num_partitions))
    sorted_df = sort_for_write(rows, table).withColumn("key_range", key_range)
    return tx.write(
        partitioned_table, sorted_df.sortWithinPartitions("key_range", *table.sort_by)
    )


def _replace_segments(
    tx: Transaction, table: Table, old_segments: Sequence[Segment], new_segment: Segment
) -> int:
    """Replace ``old_segments`` with ``new_segment`` after verifying that row counts and content digests match."""
    # Compaction adds no new rows, so reuse the latest replaced revision to preserve revision order.
    merged = replace(
        new_segment,
        revision=max(segment.revision for segment in old_segments),
        compacted=True,
    )
    new_segments = [merged] if merged.rows else []
    digest_dfs = (
        tx.scan(table, segments).agg(F.count("*"), content_digest(table.columns))
        for segments in (old_segments, new_segments)
    )
    before, after = run_in_parallel(tx.spark, *(df.first for df in digest_dfs))
    require(
        before == after,
        f"{table.name}: the compacted rows differ from the original ones",
    )
    old_paths = {segment.path for segment in old_segments}
    tx.set_segments(
        table,
        [
            *(
                segment
                for segment in tx.segments(table)
                if segment.path not in old_paths
            ),
            *new_segments,
        ],
    )
    return merged.rows
