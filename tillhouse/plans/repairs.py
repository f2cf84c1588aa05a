"""Steps that correct existing Silver rows from Bronze. ``gold.apply_corrections`` propagates the changes to the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.convert import to_feed_type
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    SilverRules,
    build_silver_columns,
)
from tillhouse.operators.constraints import require_counts_reconcile
from tillhouse.operators.dedup import ID, deduplicate_by_key, with_valid_ids
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.screening import narrow_to_batch
from tillhouse.plans.runs import Counts
from tillhouse.plans.silver import read_active_bronze_rows
from tillhouse.plans.updates import upsert
from tillhouse.schema import BRONZE, FEED_COLUMNS, SILVER
from tillhouse.scratch import CountedFrame
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Transaction

DATE_COLUMNS = ("order_date", "ship_date")
# Columns that a source can update by resending a row id.
CORRECTABLE_COLUMNS = ("ship_date", "sales", "profit")

_BRONZE_UPSERT_BOOKMARK = "silver has upserted bronze"


def reread_dates(tx: Transaction, rules: SilverRules = DEFAULT_RULES) -> Counts:
    """Reparse each Silver row's dates from its source Bronze record after a fix to the date parsing rule.

    Dates that still fail to parse and rows whose source record has been archived are left unchanged.
    """
    # Ties are broken in column order, so columns after the dates cannot affect which dates are selected.
    tiebreak_columns = FEED_COLUMNS[: FEED_COLUMNS.index("ship_date") + 1]
    earliest_df = deduplicate_by_key(
        with_valid_ids(read_active_bronze_rows(tx).frame),
        [ID],
        ["_ingested_at", *tiebreak_columns],
    )
    silver_before = tx.counted(SILVER)
    matched_df = _join_source_values(
        silver_before.frame, earliest_df, DATE_COLUMNS, rules
    ).filter("_ingested_at <= _processed_at")
    updated = upsert(
        tx, SILVER, _get_corrected_rows(matched_df, DATE_COLUMNS), ["row_id"]
    ).rows
    require_counts_reconcile(
        "Silver rows", silver_before.rows, after_repair=tx.count(SILVER)
    )
    null_count_tasks = (
        df.filter(F.col("order_date").isNull()).count
        for df in (silver_before.frame, tx.read(SILVER))
    )
    null_dates_before, null_dates_after = run_in_parallel(tx.spark, *null_count_tasks)
    return {
        "updated": updated,
        "null_order_dates_before": null_dates_before,
        "null_order_dates_after": null_dates_after,
    }


def apply_latest_deliveries(
    tx: Transaction, rules: SilverRules = DEFAULT_RULES
) -> Counts:
    """Upsert the latest Bronze record for each row id to pick up shipped orders and corrected amounts.

    Only Bronze loads since the last upsert are read. An existing row is updated only from a newer record, and
    only with values that parse successfully.
    """
    batch = read_active_bronze_rows(tx, after=tx.mark(_BRONZE_UPSERT_BOOKMARK))
    processed_at = tx.next_time(SILVER)
    bronze_df = with_valid_ids(batch.frame)
    latest_first = [F.desc("_ingested_at"), *FEED_COLUMNS]
    batch_ids = CountedFrame(bronze_df.select(F.col(ID).alias("row_id")), batch.rows)
    existing_df = narrow_to_batch(tx.counted(SILVER), batch_ids, ["row_id"])
    existing_ids_df = existing_df.select(F.col("row_id").alias(ID))

    matched_df = deduplicate_by_key(
        join_skewed(bronze_df, existing_ids_df, [ID], "left_semi"), [ID], latest_first
    )
    newer_df = _join_source_values(
        existing_df, matched_df, CORRECTABLE_COLUMNS, rules
    ).filter("_ingested_at > _processed_at")
    corrected_df = _get_corrected_rows(newer_df, CORRECTABLE_COLUMNS).withColumn(
        "_processed_at", timestamp_ntz_literal(processed_at)
    )
    updated = upsert(tx, SILVER, corrected_df, ["row_id"]).rows

    unmatched_df = deduplicate_by_key(
        bronze_df, [ID], latest_first, taken=existing_ids_df
    )
    inserted = tx.append(
        SILVER, unmatched_df.select(*build_silver_columns(processed_at, rules))
    ).rows
    tx.set_mark(_BRONZE_UPSERT_BOOKMARK, tx.revision(BRONZE))
    return {
        "rows_read": batch.rows,
        "inserted": inserted,
        "updated": updated,
        SILVER.name: tx.count(SILVER),
    }


def _join_source_values(
    silver_df: DataFrame,
    bronze_df: DataFrame,
    columns: tuple[str, ...],
    rules: SilverRules,
) -> DataFrame:
    """Join Silver to deduplicated Bronze rows, adding ``_ingested_at`` and a ``_delivered`` struct of typed ``columns``."""
    source_values = F.struct(
        *(to_feed_type(name, rules.day_first).alias(name) for name in columns)
    )
    typed_df = bronze_df.select(
        F.col(ID).alias("row_id"), "_ingested_at", source_values.alias("_delivered")
    )
    return silver_df.join(typed_df, "row_id")


def _get_corrected_rows(matched_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Apply non-null source values to ``columns`` and return only the rows that change."""
    corrected_values = {
        name: F.coalesce(f"_delivered.{name}", name).alias(name) for name in columns
    }
    return matched_df.filter(
        F.struct(*corrected_values.values()) != F.struct(*columns)
    ).withColumns(corrected_values)
