"""Deduplicate row ids redelivered within a time horizon, using bounded state."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import MICROSECOND, epoch_micros
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.screening import narrow_to_batch
from tillhouse.plans.runs import Counts
from tillhouse.schema import Table
from tillhouse.scratch import CountedFrame
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Transaction, counter_literal
from tillhouse.streaming.job import StreamJob

PASSED_ROWS = Table(
    "silver",
    "passed_rows",
    {"row_id": "string", "passed_at": "timestamp_ntz", "_load_id": "string"},
)
RECENT_IDS = Table(
    "silver",
    "recent_ids",
    {"row_id": "string", "last_seen": "timestamp_ntz"},
    counter="last_seen",
)


def suppress_repeats(
    bronze_rows: DataFrame, horizon: timedelta = timedelta(hours=24)
) -> StreamJob:
    """Build a job that appends each row to ``PASSED_ROWS`` unless its raw id was seen at most ``horizon`` earlier.

    Rows must arrive in load time order. State is kept in the ``RECENT_IDS`` table because no built-in operator fits:
    ``dropDuplicatesWithinWatermark`` does not reset the horizon on each duplicate, and a session window would delay
    a row until its session closed instead of emitting it immediately.
    """
    keyed_df = bronze_rows.filter(F.isnotnull("row_id")).select(
        "row_id", "_ingested_at", "_load_id"
    )
    return StreamJob(
        PASSED_ROWS.name, keyed_df, partial(_deduplicate_batch, horizon=horizon)
    )


def deduplicate_within_horizon(
    df: DataFrame, recent_ids_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Return the rows whose id was not seen within the preceding ``horizon`` in ``df`` or ``recent_ids_df``.

    Rows are grouped into time buckets one horizon long. Only an id's first row in a bucket can be emitted, so hot
    keys are pre-aggregated to one row per bucket before the window function runs.
    """
    ingested_micros = epoch_micros(F.col("_ingested_at"))
    bucket_start = ingested_micros - F.pmod(
        ingested_micros, F.lit(horizon // MICROSECOND + 1)
    )
    buckets_df = df.groupBy("row_id", bucket_start).agg(
        F.min(F.struct("_ingested_at", "_load_id")).alias("first"),
        F.max("_ingested_at").alias("last_seen"),
    )
    prev_last_seen = F.lag("last_seen").over(
        Window.partitionBy("row_id").orderBy("first._ingested_at", "last_seen")
    )
    return (
        union_by_name(
            [buckets_df.select("row_id", "first", "last_seen"), recent_ids_df]
        )
        .withColumn("quiet_for", F.col("first._ingested_at") - prev_last_seen)
        .filter(
            F.isnotnull("first")
            & (F.isnull("quiet_for") | (F.col("quiet_for") > F.lit(horizon)))
        )
        .select(
            "row_id", F.col("first._ingested_at").alias("passed_at"), "first._load_id"
        )
    )


def _deduplicate_batch(tx: Transaction, batch: DataFrame, horizon: timedelta) -> Counts:
    """Append the deduplicated rows and recent ids, then evict state segments whose ids have all expired."""
    row_count, max_ingested_micros = batch.agg(
        F.count("*"), epoch_micros(F.max("_ingested_at"))
    ).first()
    if not row_count:
        return {"rows_read": 0}
    cutoff = max_ingested_micros - horizon // MICROSECOND
    recent_ids_df = narrow_to_batch(
        tx.counted(RECENT_IDS), CountedFrame(batch, row_count), ["row_id"]
    )
    latest_ids_df = (
        batch.filter(F.col("_ingested_at") >= counter_literal(RECENT_IDS, cutoff))
        .groupBy("row_id")
        .agg(F.max("_ingested_at").alias("last_seen"))
    )
    deduplicated, _ = run_in_parallel(
        tx.spark,
        lambda: tx.append(
            PASSED_ROWS, deduplicate_within_horizon(batch, recent_ids_df, horizon)
        ),
        lambda: tx.append(RECENT_IDS, latest_ids_df),
    )
    tx.set_segments(
        RECENT_IDS,
        [segment for segment in tx.segments(RECENT_IDS) if segment.highest >= cutoff],
        new_edition=True,
    )
    return {
        "rows_read": row_count,
        "passed": deduplicated.rows,
        "remembered": tx.count(RECENT_IDS),
    }
