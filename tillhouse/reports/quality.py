"""Data quality reports on the business rules: per-load metrics, quarantine status and discarded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_or_zero, safe_divide
from tillhouse.operators.cleaning import SilverRules, get_accepted_rows
from tillhouse.operators.dedup import (
    ID,
    deduplicate_by_key,
    lowest_id_per_sale,
    with_ids,
    with_valid_ids,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.routing import matches_any, get_matched_check_names
from tillhouse.schema import BRONZE, FEED_COLUMNS
from tillhouse.scratch import materialize

STRICT_RULES = SilverRules(business_rules=True)


def load_indicators(bronze: DataFrame, rules: SilverRules = STRICT_RULES) -> DataFrame:
    """Count the rows per load that a Silver rebuild under ``rules`` rejects, drops as duplicates and transforms."""
    received = bronze.select("_load_id", matches_any(rules.faults()).alias("faulty"))
    accepted = _with_tie_break(get_accepted_rows(bronze, rules), bronze)
    deduplicated = lowest_id_per_sale(
        accepted, text_order=rules.text_order, ties=["_tie_break"]
    )
    return (
        union_by_name(
            [received, deduplicated.select("_load_id", F.lit(True).alias("kept"))]
        )
        .groupBy("_load_id")
        .agg(
            F.count("faulty").alias("received"),
            F.count_if("faulty").alias("rejected"),
            (F.count_if(~F.col("faulty")) - F.count("kept")).alias("duplicated"),
            F.count("kept").alias("transformed"),
        )
    )


def get_quarantine_status(
    bronze: DataFrame, rules: SilverRules = STRICT_RULES
) -> DataFrame:
    """Return each row id whose earliest deliveries were all invalid, with the delivery that released it, if any."""
    first_valid = F.min(F.when(~F.col("bad"), F.struct("_ingested_at", "_load_id")))
    return (
        with_valid_ids(bronze)
        .select(
            F.col(ID).alias("row_id"),
            "_ingested_at",
            "_load_id",
            matches_any(rules.faults()).alias("bad"),
        )
        .groupBy("row_id")
        .agg(
            F.min("_ingested_at").alias("quarantined_at"),
            F.count_if("bad").alias("bad_deliveries"),
            F.when(first_valid.isNull(), "waiting")
            .otherwise("released")
            .alias("status"),
            first_valid["_ingested_at"].alias("released_at"),
            first_valid["_load_id"].alias("released_by"),
        )
        .filter(~F.equal_null("released_at", "quarantined_at"))
    )


def get_releasing_rows(
    bronze: DataFrame, status: DataFrame, rules: SilverRules = STRICT_RULES
) -> DataFrame:
    """Return the Bronze row that released each id in ``status``, the output of ``get_quarantine_status``."""
    join_keys = [ID, "_ingested_at", "_load_id"]
    releases = (
        status.filter("status = 'released'")
        .select("row_id", "released_at", "released_by")
        .toDF(*join_keys)
    )
    valid_rows = (
        with_valid_ids(bronze)
        .join(releases, join_keys, "left_semi")
        .filter(~matches_any(rules.faults()))
    )
    return deduplicate_by_key(valid_rows, [ID], [*FEED_COLUMNS, "_source_file"]).select(
        *BRONZE.columns
    )


def get_unreleased_rows(
    bronze: DataFrame,
    quarantined: DataFrame,
    status: DataFrame,
    rules: SilverRules = STRICT_RULES,
) -> DataFrame:
    """Return ``quarantined`` rows not released by a later delivery, plus any other Bronze rows for unreleased ids."""
    releases = status.select(F.col("row_id").alias(ID), "released_at")
    unreleased = join_skewed(with_ids(quarantined), releases, [ID], "left")
    unreleased = unreleased.filter(
        "released_at IS NULL OR released_at <= _ingested_at"
    ).select(*quarantined.columns)
    pending_rows = with_valid_ids(bronze).join(
        releases.filter("released_at IS NULL"), ID, "left_semi"
    )
    additional_rows = pending_rows.select(*BRONZE.columns).exceptAll(
        quarantined.select(*BRONZE.columns)
    )
    return unreleased.unionByName(
        additional_rows.withColumn("reasons", get_matched_check_names(rules.faults()))
    )


def discarded_sales(silver: DataFrame) -> DataFrame:
    """Return a one-row summary of the Silver rows, sales and profit excluded from Gold by a null order date."""
    missing_order_date = F.isnull("order_date")
    return silver.agg(
        F.count("*").alias("silver_rows"),
        F.count_if(missing_order_date).alias("discarded_rows"),
        money_or_zero(F.sum(F.when(missing_order_date, F.col("sales")))).alias(
            "discarded_sales"
        ),
        money_or_zero(F.sum(F.when(missing_order_date, F.col("profit")))).alias(
            "discarded_profit"
        ),
        safe_divide(F.count_if(missing_order_date), F.count("*")).alias(
            "discarded_share"
        ),
    )


def _with_tie_break(df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add the row content as ``_tie_break`` where multiple loads ingested the same id at the same timestamp.

    The column is null for all other rows, which keeps their content out of the shuffles.
    """
    join_keys = [ID, "_ingested_at"]
    load_counts = (
        with_valid_ids(bronze)
        .groupBy(*join_keys)
        .agg(F.count_distinct("_load_id").alias("_loads"))
    )
    tied_keys = materialize(load_counts.filter(F.col("_loads") > 1)).frame
    content = F.when(F.isnotnull("_loads"), F.struct(*BRONZE.columns))
    return df.join(tied_keys, join_keys, "left").withColumn("_tie_break", content)
