"""Steps that load Silver from Bronze: quarantine, deduplicate, clean and cast."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import (
    DEFAULT_RULES,
    SilverRules,
    get_accepted_rows,
    get_quarantined_rows,
    build_silver_columns,
)
from tillhouse.operators.constraints import (
    KeyConstraint,
    enforce_keys,
    require_counts_reconcile,
)
from tillhouse.operators.dedup import (
    ID,
    ExistingKeys,
    aggregate_batch_sale_keys,
    compute_dedup_counts,
    aggregate_sale_keys,
    first_arrival_per_sale,
    lowest_id_per_sale,
)
from tillhouse.operators.screening import narrow_to_batch
from tillhouse.plans.runs import Counts
from tillhouse.schema import BRONZE, QUARANTINE, SALE_KEY, SILVER, Table
from tillhouse.scratch import CountedFrame, cached, materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Snapshot, Transaction

# Bookmark keys for the last Bronze revision processed into Silver, and for Silver's revision at its last rebuild.
BRONZE_BOOKMARK = "silver has consumed bronze"
SILVER_REBUILD_MARKER = "silver was rebuilt"

# Distinct raw keys of all accepted sales, so later loads can deduplicate without rescanning Bronze.
KNOWN_SALES = Table(
    "silver", "known_sales", dict.fromkeys(SALE_KEY, "string"), sort_by=SALE_KEY
)
WITHDRAWN_LOADS = Table(
    "ops",
    "withdrawn_loads",
    {"_load_id": "string", "withdrawn_at": "timestamp_ntz", "withdrawn_by": "string"},
)

# Selects the rows to insert from a batch's accepted rows, given the `ExistingKeys` and the batch's `new_sales`.
DedupStrategy = Callable[..., DataFrame]


def rebuild(tx: Transaction, rules: SilverRules = DEFAULT_RULES) -> Counts:
    """Rebuild Silver and the quarantine table from all active Bronze rows, and reconcile the row counts."""
    bronze = read_active_bronze_rows(tx)
    accepted_df = get_accepted_rows(bronze.frame, rules)
    with cached(_get_sorted_sale_keys(accepted_df, rules)) as sale_keys_df:
        deduped_df = lowest_id_per_sale(
            accepted_df, text_order=rules.text_order, new_sales=sale_keys_df
        )
        silver_df = deduped_df.select(
            *build_silver_columns(tx.next_time(SILVER), rules)
        )
        written, quarantined, _, dedup_counts = run_in_parallel(
            tx.spark,
            lambda: tx.replace(SILVER, silver_df),
            lambda: tx.replace(
                QUARANTINE, get_quarantined_rows(bronze.frame, rules)
            ).rows,
            lambda: tx.replace(KNOWN_SALES, sale_keys_df),
            compute_dedup_counts(sale_keys_df).first,
        )
    duplicate_count = dedup_counts.surplus_rows + dedup_counts.id_clash_rows
    require_counts_reconcile(
        "Bronze rows",
        bronze.rows,
        silver=written.rows,
        duplicated=duplicate_count,
        quarantined=quarantined,
    )
    null_date_count, _ = run_in_parallel(
        tx.spark,
        written.frame.filter(F.col("order_date").isNull()).count,
        lambda: enforce_keys(KeyConstraint("Silver row id", written.frame, ["row_id"])),
    )
    tx.set_mark(BRONZE_BOOKMARK, tx.revision(BRONZE))
    tx.set_mark(SILVER_REBUILD_MARKER, tx.revision(SILVER))
    return _build_load_counts(tx, bronze.rows, quarantined, written.rows) | {
        "null_order_dates": null_date_count
    }


def merge(tx: Transaction, rules: SilverRules = DEFAULT_RULES) -> Counts:
    """Insert new sales from unprocessed Bronze loads into Silver. Existing rows are never modified.

    A sale is skipped if it appeared in an earlier load or if any of its row ids is already in Silver. Checking only
    each row's own id would allow duplicates dropped in one run to be inserted by the next.
    """
    return consume_bronze(
        tx, partial(lowest_id_per_sale, text_order=rules.text_order), rules
    )


def merge_files(tx: Transaction, rules: SilverRules = DEFAULT_RULES) -> Counts:
    """Like ``merge``, but keep each sale from the first file by name, regardless of how files are grouped into loads."""
    return consume_bronze(
        tx, partial(first_arrival_per_sale, arrival="_source_file"), rules
    )


def merge_streamed(
    tx: Transaction, batch: CountedFrame, rules: SilverRules = DEFAULT_RULES
) -> Counts:
    """Insert new sales from Bronze rows stored outside this warehouse, keeping the earliest ingested row per sale."""
    return _insert_batch(
        tx, batch, partial(first_arrival_per_sale, arrival="_ingested_at"), rules
    )


def consume_bronze(
    tx: Transaction, deduplicate: DedupStrategy, rules: SilverRules
) -> Counts:
    """Insert the rows that ``deduplicate`` selects from unprocessed Bronze loads, and advance the bookmark."""
    counts = _insert_batch(
        tx,
        read_active_bronze_rows(tx, after=tx.mark(BRONZE_BOOKMARK)),
        deduplicate,
        rules,
    )
    tx.set_mark(BRONZE_BOOKMARK, tx.revision(BRONZE))
    return counts


def read_active_bronze_rows(snapshot: Snapshot, after: int = 0) -> CountedFrame:
    """Return the Bronze rows written after the given revision, excluding withdrawn loads."""
    bronze = snapshot.counted(BRONZE, after)
    if not bronze.rows or not snapshot.count(WITHDRAWN_LOADS):
        return bronze
    active_df = bronze.frame.join(
        snapshot.read(WITHDRAWN_LOADS), "_load_id", "left_anti"
    ).select(*BRONZE.columns)
    return CountedFrame(active_df, active_df.count())


def _get_sorted_sale_keys(accepted_df: DataFrame, rules: SilverRules) -> DataFrame:
    return aggregate_sale_keys(accepted_df, rules.text_order).sortWithinPartitions(
        *SALE_KEY
    )


def _insert_batch(
    tx: Transaction, batch: CountedFrame, deduplicate: DedupStrategy, rules: SilverRules
) -> Counts:
    tx.create(SILVER)
    if not batch.rows:
        return _build_load_counts(tx, 0, 0, 0)
    if tx.mark(BRONZE_BOOKMARK) and not tx.revision(KNOWN_SALES):
        # One-time backfill for warehouses that predate the KNOWN_SALES table.
        processed_df = get_accepted_rows(
            tx.read(BRONZE, until=tx.mark(BRONZE_BOOKMARK)), rules
        )
        tx.replace(KNOWN_SALES, _get_sorted_sale_keys(processed_df, rules))
    inserted, quarantined = run_in_parallel(
        tx.spark,
        lambda: _insert_accepted(
            tx,
            CountedFrame(get_accepted_rows(batch.frame, rules), batch.rows),
            deduplicate,
            rules,
        ),
        lambda: tx.append(QUARANTINE, get_quarantined_rows(batch.frame, rules)).rows,
    )
    return _build_load_counts(tx, batch.rows, quarantined, inserted)


def _insert_accepted(
    tx: Transaction, batch: CountedFrame, deduplicate: DedupStrategy, rules: SilverRules
) -> int:
    existing_sales_df, existing_ids_df = run_in_parallel(
        tx.spark,
        lambda: narrow_to_batch(tx.counted(KNOWN_SALES), batch, SALE_KEY),
        lambda: narrow_to_batch(
            tx.counted(SILVER).select(F.col("row_id").alias(ID)), batch, [ID]
        ),
    )
    batch_keys_df = materialize(
        aggregate_batch_sale_keys(batch.frame, existing_sales_df).sortWithinPartitions(
            *SALE_KEY
        )
    ).frame
    existing_keys = ExistingKeys(
        batch_keys_df.filter("known").select(*SALE_KEY), existing_ids_df
    )
    new_sales = batch_keys_df.filter("NOT known")
    silver_df = deduplicate(batch.frame, existing_keys, new_sales=new_sales).select(
        *build_silver_columns(tx.next_time(SILVER), rules)
    )
    inserted, _ = run_in_parallel(
        tx.spark,
        lambda: tx.append(SILVER, silver_df),
        lambda: tx.append(KNOWN_SALES, new_sales.sortWithinPartitions(*SALE_KEY)),
    )
    enforce_keys(
        KeyConstraint(
            "Silver row id", inserted.frame, ["row_id"], existing_ids_df.toDF("row_id")
        )
    )
    return inserted.rows


def _build_load_counts(
    tx: Transaction, rows_read: int, quarantined: int, inserted: int
) -> Counts:
    return {
        "rows_read": rows_read,
        "rows_rejected": quarantined,
        "duplicated": rows_read - quarantined - inserted,
        "inserted": inserted,
        SILVER.name: tx.count(SILVER),
    }
