"""Load Silver through a data quality gate that quarantines invalid rows until a later delivery corrects them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import DEFAULT_RULES, SilverRules
from tillhouse.operators.constraints import require_counts_reconcile
from tillhouse.operators.dedup import ID, ExistingKeys, first_arrival_per_sale, with_ids
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_skewed
from tillhouse.plans import silver
from tillhouse.plans.runs import Counts
from tillhouse.schema import QUARANTINE, Table
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Snapshot, Transaction

_DELIVERY_COLUMNS = {
    "row_id": "string",
    "_ingested_at": "timestamp_ntz",
    "_load_id": "string",
}
# One row per delivery that passed validation, recording whether it was loaded or dropped as a duplicate.
PASSED_DELIVERIES = Table(
    "silver", "passed_deliveries", {**_DELIVERY_COLUMNS, "loaded": "boolean"}
)
# Rows released from quarantine, with their original values.
RELEASED_DELIVERIES = Table("silver", "released_deliveries", QUARANTINE.columns)

_REASONS_BY_PRIORITY = ["no_customer", "bad_row_id", "bad_date", "too_long"]


def load(tx: Transaction, rules: SilverRules = DEFAULT_RULES) -> Counts:
    """Validate new Bronze loads against the business rules and load the earliest valid record of each sale.

    A quarantined row is released only after a later delivery with the same id has been loaded.
    """

    def deduplicate_and_audit(
        accepted_df: DataFrame, existing_keys: ExistingKeys, new_sales: DataFrame
    ) -> DataFrame:
        deduped_df = materialize(
            first_arrival_per_sale(
                accepted_df, existing_keys, "_ingested_at", new_sales
            )
        ).frame
        loaded_df = deduped_df.select(*_DELIVERY_COLUMNS)
        duplicates_df = accepted_df.select(*_DELIVERY_COLUMNS).exceptAll(loaded_df)
        tx.append(
            PASSED_DELIVERIES,
            loaded_df.withColumn("loaded", F.lit(True)).union(
                duplicates_df.withColumn("loaded", F.lit(False))
            ),
        )
        return deduped_df

    previous_revision = tx.revision(PASSED_DELIVERIES)
    quarantined_before = tx.count(QUARANTINE)
    counts = silver.consume_bronze(tx, deduplicate_and_audit, rules.strict())
    passed = tx.counted(PASSED_DELIVERIES, after=previous_revision)
    quarantined = tx.count(QUARANTINE) - quarantined_before
    require_counts_reconcile(
        "received rows", counts["rows_read"], passed=passed.rows, held=quarantined
    )
    require_counts_reconcile(
        "loaded rows", passed.frame.filter("loaded").count(), silver=counts["inserted"]
    )
    return counts | {
        "released": (
            _release_quarantined_rows(tx, passed.frame.filter("loaded"))
            if counts["inserted"]
            else 0
        )
    }


def get_validation_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return ``row_id, _load_id, reason, outcome`` for every row checked, using its highest-priority failure reason."""
    reason = F.get(F.array_intersect(F.lit(_REASONS_BY_PRIORITY), "reasons"), 0)
    quarantine_outcome = F.when(reason == "no_customer", "rejected").otherwise(
        "quarantine"
    )
    outcome_dfs = [
        snapshot.read(PASSED_DELIVERIES).withColumn(
            "outcome", F.when(F.col("loaded"), "loaded").otherwise("duplicate")
        ),
        snapshot.read(RELEASED_DELIVERIES).withColumns(
            {"reason": reason, "outcome": F.lit("released")}
        ),
        snapshot.read(QUARANTINE).withColumns(
            {"reason": reason, "outcome": quarantine_outcome}
        ),
    ]
    return union_by_name(outcome_dfs).select("row_id", "_load_id", "reason", "outcome")


def _release_quarantined_rows(tx: Transaction, loaded_df: DataFrame) -> int:
    quarantined = tx.counted(QUARANTINE)
    corrections_df = with_ids(loaded_df).select(
        ID, F.col("_ingested_at").alias("_corrected_at")
    )
    joined_df = join_skewed(with_ids(quarantined.frame), corrections_df, [ID], "left")
    is_corrected = F.coalesce(
        F.col("_corrected_at") > F.col("_ingested_at"), F.lit(False)
    )
    released = tx.append(RELEASED_DELIVERIES, joined_df.filter(is_corrected)).rows
    if released:
        remaining = tx.replace(QUARANTINE, joined_df.filter(~is_corrected)).rows
        require_counts_reconcile(
            "quarantined rows", quarantined.rows, released=released, waiting=remaining
        )
    return released
