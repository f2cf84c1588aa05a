"""Reports on duplicates in Bronze and the effect of different deduplication strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.convert import to_integer
from tillhouse.functions.text import clean_text, is_blank
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import (
    ID,
    compute_dedup_counts,
    aggregate_sale_keys,
    with_ids,
    with_valid_ids,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_skewed
from tillhouse.schema import SALE_KEY
from tillhouse.scratch import materialize


def find_duplicate_sales(bronze: DataFrame) -> DataFrame:
    """Return the raw sale keys that occur more than once, most frequent first."""
    return (
        bronze.groupBy(*SALE_KEY)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        # Most duplicate sales occur twice, so sorting by the count alone would put them all in one partition.
        .orderBy(F.desc("occurrences"), *SALE_KEY)
    )


def reconcile_dedup_counts(bronze: DataFrame) -> DataFrame:
    """Return one row reconciling the Bronze row count with the kept, duplicate, id-collision and invalid-id counts."""
    invalid_id_count = F.count_if(F.isnull(ID)).alias("invalid_id_rows")
    input_counts_df = with_ids(bronze).agg(
        F.count("*").alias("bronze_rows"), invalid_id_count
    )
    counts_df = union_by_name(
        [
            input_counts_df,
            compute_dedup_counts(aggregate_sale_keys(with_valid_ids(bronze))),
        ]
    )
    is_balanced = F.expr(
        "bronze_rows = kept_rows + surplus_rows + id_clash_rows + invalid_id_rows"
    )
    return counts_df.agg(
        *(F.max(name).alias(name) for name in counts_df.columns)
    ).withColumn("balanced", is_balanced)


def compare_dedup_orderings(bronze: DataFrame) -> DataFrame:
    """Return the row id kept per sale under lexicographic ordering, and whether numeric ordering keeps another."""
    # Wrap the id in a struct so that min treats null as the lowest value instead of skipping it.
    lexicographic_min_id = F.min(F.struct("row_id"))["row_id"]
    orderings_differ = F.isnotnull("numeric_row_id") & ~F.equal_null(
        to_integer("kept_row_id"), "numeric_row_id"
    )
    return (
        with_ids(bronze)
        .groupBy(*SALE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            lexicographic_min_id.alias("kept_row_id"),
            F.min(ID).alias("numeric_row_id"),
        )
        .withColumn("differs", orderings_differ)
    )


def deduplicate_on_clean_keys(bronze: DataFrame) -> DataFrame:
    """Return the row id kept per normalized sale key, and the number of raw key variants merged into that key."""
    return (
        with_valid_ids(bronze)
        .groupBy(*SALE_KEY)
        .agg(F.min(ID).alias(ID), F.count("*").alias("rows"))
        .groupBy(*(clean_text(name).alias(name) for name in SALE_KEY))
        .agg(
            F.min(ID).alias("kept_row_id"),
            F.sum("rows").alias("row_count"),
            F.count("*").alias("raw_spellings"),
        )
    )


def build_identity_clusters(bronze: DataFrame) -> DataFrame:
    """Cluster row ids linked directly or transitively by shared sale keys, and return each with its cluster size.

    Each id is linked only to the lowest id of its sale, so the edge count stays linear in the number of ids.
    """
    sales_df = with_valid_ids(bronze).select(ID, *SALE_KEY)
    for name in SALE_KEY:
        sales_df = sales_df.filter(~is_blank(name))
    id_bounds_df = sales_df.groupBy(*SALE_KEY).agg(
        F.min(ID).alias("lowest"), F.max(ID).alias("highest")
    )
    multi_id_sales_df = materialize(id_bounds_df.filter("lowest < highest")).frame
    components_df = connected_components(
        sales_df.join(multi_id_sales_df, list(SALE_KEY)).select(ID, "lowest")
    )
    cluster_members_df = materialize(components_df.toDF(ID, "cluster_id")).frame
    cluster_sizes_df = (
        sales_df.join(cluster_members_df, ID)
        .groupBy("cluster_id")
        .agg(
            F.count_distinct(ID).alias("cluster_ids"),
            F.count_distinct(*SALE_KEY).alias("cluster_sales"),
        )
    )
    return join_skewed(
        cluster_members_df, cluster_sizes_df, ["cluster_id"]
    ).withColumnRenamed(ID, "row_id")
