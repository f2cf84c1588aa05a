"""Deduplication of raw rows, first by sale key and then by row id.

Ties are broken by column values, never by Spark's read order, so results are deterministic across reruns.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.convert import to_integer
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.id_sets import split_by_ids
from tillhouse.operators.ranking import get_top_n_per_group
from tillhouse.schema import FEED_COLUMNS, SALE_KEY

# Column holding the numeric row id, alongside the raw `row_id` string.
ID = "_id"


class ExistingKeys(NamedTuple):
    """Keys from previous loads: the raw sale keys (``sales``) and the stored row ids (``ids``)."""

    sales: DataFrame
    ids: DataFrame


def with_ids(bronze_df: DataFrame) -> DataFrame:
    """Add the numeric id column, which is null when the raw row id is not a valid bigint."""
    return bronze_df.withColumn(ID, to_integer("row_id"))


def with_valid_ids(bronze_df: DataFrame) -> DataFrame:
    """Add the numeric id column and drop rows whose row id is not a valid bigint."""
    return with_ids(bronze_df).filter(F.col(ID).isNotNull())


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    taken: DataFrame | None = None,
) -> DataFrame:
    """Return the first row per key, excluding keys present in ``taken``. Key comparisons are null-safe."""
    if taken is None:
        return get_top_n_per_group(rows, keys, order_by, 1).drop("position")
    # Union the excluded keys as sentinel rows that rank first in their group, avoiding an anti join and its shuffle.
    candidates_df = union_by_name(
        [rows, taken.select(*keys, F.lit(True).alias("_taken"))]
    )
    deduplicated_df = deduplicate_by_key(
        candidates_df, keys, [F.asc_nulls_last("_taken"), *order_by]
    )
    return deduplicated_df.filter(F.col("_taken").isNull()).drop("_taken")


def lowest_id_per_sale(
    rows: DataFrame,
    known: ExistingKeys | None = None,
    text_order: bool = False,
    ties: Sequence[str] = FEED_COLUMNS,
    new_sales: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the lowest id per sale, then deduplicate by id.

    A sale is excluded if its key or any of its ids is in ``known``. With ``text_order``, a sale's ids are compared
    as strings. Ties on id are broken by earliest load, then by the ``ties`` columns in ascending order.

    If ``new_sales`` is given (the ``aggregate_sale_keys`` output for sales not in ``known``), only rows with a
    conflicting sale key or id are shuffled.
    """
    if new_sales is not None:
        unique_df, conflicting_df = _split_unique_rows(rows, new_sales, known)
        return unique_df.unionByName(
            lowest_id_per_sale(conflicting_df, known, text_order, ties)
        )
    excluded_df = (
        known.sales.union(rows.join(known.ids, ID, "left_semi").select(*SALE_KEY))
        if known
        else None
    )
    order_by = ["_ingested_at", *ties]
    per_sale_df = deduplicate_by_key(
        rows, SALE_KEY, ["row_id" if text_order else ID, *order_by], excluded_df
    )
    return deduplicate_by_key(per_sale_df, [ID], order_by)


def first_arrival_per_sale(
    rows: DataFrame,
    known: ExistingKeys,
    arrival: str,
    new_sales: DataFrame | None = None,
) -> DataFrame:
    """Keep the earliest row by ``arrival`` per new sale, then the earliest of those per new id.

    A later row never replaces an earlier one, so the result is independent of micro-batch boundaries.
    See ``lowest_id_per_sale`` for ``new_sales``.
    """
    if new_sales is not None:
        unique_df, conflicting_df = _split_unique_rows(rows, new_sales, known)
        return unique_df.unionByName(
            first_arrival_per_sale(conflicting_df, known, arrival)
        )
    order_by = [arrival, ID, *FEED_COLUMNS, "_source_file", "_load_id"]
    return deduplicate_by_key(
        deduplicate_by_key(rows, SALE_KEY, order_by, known.sales),
        [ID],
        order_by,
        known.ids,
    )


def aggregate_sale_keys(rows: DataFrame, text_order: bool = False) -> DataFrame:
    """Return each sale key with its row count (``copies``) and the id ``lowest_id_per_sale`` picks (``chosen_id``)."""
    chosen_id = to_integer(F.min("row_id")) if text_order else F.min(ID)
    return rows.groupBy(*SALE_KEY).agg(
        F.count("*").alias("copies"), chosen_id.alias("chosen_id")
    )


def aggregate_batch_sale_keys(
    rows: DataFrame, existing_sales_df: DataFrame
) -> DataFrame:
    """Aggregate rows with valid ids like ``aggregate_sale_keys`` and flag ``known`` sales, shuffling the keys once."""
    keys_df = union_by_name(
        [rows.select(*SALE_KEY, ID), existing_sales_df.select(*SALE_KEY)]
    )
    agg_exprs = (
        F.count(ID).alias("copies"),
        F.min(ID).alias("chosen_id"),
        F.bool_or(F.isnull(ID)).alias("known"),
    )
    return keys_df.groupBy(*SALE_KEY).agg(*agg_exprs).filter("copies > 0")


def compute_dedup_counts(sale_keys_df: DataFrame) -> DataFrame:
    """Return one row of expected ``lowest_id_per_sale`` counts, using only the ``aggregate_sale_keys`` output."""
    return sale_keys_df.agg(
        F.count_if(F.col("copies") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("surplus_rows"),
        (F.count("*") - F.count_distinct("chosen_id")).alias("id_clash_rows"),
        F.count_distinct("chosen_id").alias("kept_rows"),
    )


def _split_unique_rows(
    rows: DataFrame, new_sales: DataFrame, known: ExistingKeys | None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose sale key and id are unique across this and previous loads, and the rest.

    Unique rows are kept by every deduplication rule and affect no other row, so the rest can be deduplicated separately.
    """
    single_copy_ids_df = new_sales.filter("copies = 1").select(
        F.col("chosen_id").alias(ID), F.lit(True).alias("alone")
    )
    all_ids_df = union_by_name(
        [
            single_copy_ids_df,
            rows.select(ID),
            *([known.ids.select(ID)] if known else []),
        ]
    )
    id_counts_df = all_ids_df.groupBy(ID).agg(
        F.bool_or("alone").alias("alone"), F.count_if(F.isnull("alone")).alias("uses")
    )
    return split_by_ids(rows, id_counts_df.filter("alone AND uses = 1"), ID)
