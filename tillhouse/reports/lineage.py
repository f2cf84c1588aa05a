"""Row-level lineage across Bronze, Silver and Gold. Bronze is aggregated to one row per id before any join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import hour_start, seconds_between
from tillhouse.functions.measures import count_or_zero, money_or_zero
from tillhouse.operators.dedup import ID, with_ids, with_valid_ids
from tillhouse.operators.frames import union_by_name


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, facts: DataFrame
) -> DataFrame:
    """Count row ids by the combination of layers they appear in, along with Silver-to-Gold amount mismatches.

    Bronze rows without a valid id are reported in the row where every layer flag is false.
    """
    has_id = F.isnotnull(ID)
    has_amount_mismatch = F.expr(
        "silver_sales != gold_sales OR silver_profit != gold_profit"
    )
    return (
        _aggregate_layers_by_id(bronze, silver, facts)
        .groupBy(
            *(
                (has_id & (F.col(f"{layer}_rows") > 0)).alias(f"in_{layer}")
                for layer in ("bronze", "silver", "gold")
            )
        )
        .agg(
            F.count(ID).alias("row_ids"),
            F.sum("bronze_rows").alias("bronze_rows"),
            money_or_zero(F.sum("silver_sales")).alias("silver_sales"),
            money_or_zero(F.sum("gold_sales")).alias("gold_sales"),
            F.count_if(has_amount_mismatch).alias("amount_mismatches"),
        )
    )


def compute_load_impact(
    bronze: DataFrame, silver: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the per-layer impact of rolling back each load, based on the row ids exclusive to that load."""
    exclusive_ids_df = _aggregate_layers_by_id(
        bronze,
        silver,
        facts,
        F.min("_load_id").alias("_load_id"),
        F.max("_load_id").alias("last_load"),
    )
    exclusive_ids_df = (
        exclusive_ids_df.filter("_load_id = last_load")
        .filter(F.isnotnull(ID))
        .drop("bronze_rows")
    )
    load_counts_df = bronze.groupBy("_load_id").agg(F.count("*").alias("bronze_rows"))
    return (
        union_by_name([load_counts_df, exclusive_ids_df])
        .groupBy("_load_id")
        .agg(
            F.sum("bronze_rows").alias("bronze_rows"),
            F.count(ID).alias("own_ids"),
            count_or_zero(F.sum("silver_rows")).alias("silver_rows"),
            money_or_zero(F.sum("silver_sales")).alias("silver_sales"),
            count_or_zero(F.sum("gold_rows")).alias("gold_rows"),
            money_or_zero(F.sum("gold_sales")).alias("gold_sales"),
        )
    )


def row_lineage(bronze: DataFrame, silver: DataFrame, facts: DataFrame) -> DataFrame:
    """Trace each Silver row to its source Bronze record and its ``destination``: gold, discarded or pending."""
    ingestions_df = (
        with_valid_ids(bronze)
        .groupBy(F.col(ID).alias("row_id"))
        .agg(
            F.count("*").alias("count"),
            F.min(F.struct("_ingested_at", "_load_id", "_source_file")).alias("first"),
        )
    )
    origin = F.when(
        F.col("first._ingested_at") <= F.col("_processed_at"), F.col("first")
    )
    destination = (
        F.when(F.isnotnull("fact_sk"), "gold")
        .when(F.isnull("order_date"), "discarded")
        .otherwise("pending")
    )
    return (
        silver.join(ingestions_df, "row_id", "left")
        .join(
            facts.groupBy("row_id").agg(F.min("fact_sk").alias("fact_sk")),
            "row_id",
            "left",
        )
        .select(
            "row_id",
            count_or_zero("count").alias("deliveries"),
            origin["_load_id"].alias("origin_load_id"),
            origin["_source_file"].alias("origin_file"),
            origin["_ingested_at"].alias("origin_ingested_at"),
            "fact_sk",
            destination.alias("destination"),
        )
    )


def compute_hourly_latency(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Summarize latency in seconds from first Bronze ingestion to Silver processing, per processing hour."""
    first_ingestion_df = (
        with_valid_ids(bronze)
        .groupBy(F.col(ID).alias("row_id"))
        .agg(F.min("_ingested_at").alias("arrived_at"))
    )
    latency_seconds = seconds_between(F.col("arrived_at"), F.col("_processed_at")).cast(
        "double"
    )
    return (
        silver.join(first_ingestion_df, "row_id")
        .filter("arrived_at <= _processed_at")
        .groupBy(hour_start(F.col("_processed_at")).alias("processed_hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(latency_seconds).alias("min_seconds"),
            F.avg(latency_seconds).alias("avg_seconds"),
            F.max(latency_seconds).alias("max_seconds"),
        )
    )


def _aggregate_layers_by_id(
    bronze: DataFrame, silver: DataFrame, facts: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Return each id's row count per layer and its Silver and Gold amounts. Invalid Bronze ids are grouped as null."""
    typed_layers = {"silver": silver, "gold": facts}
    amount_dfs = (
        df.select("row_id", "sales", "profit").toDF(
            ID, f"{layer}_sales", f"{layer}_profit"
        )
        for layer, df in typed_layers.items()
    )
    amount_columns = [
        f"{layer}_{amount}" for layer in typed_layers for amount in ("sales", "profit")
    ]
    return (
        union_by_name([with_ids(bronze).select(ID, "_load_id"), *amount_dfs])
        .groupBy(ID)
        .agg(
            F.count("_load_id").alias("bronze_rows"),
            *(
                F.count(f"{layer}_sales").alias(f"{layer}_rows")
                for layer in typed_layers
            ),
            *(F.sum(name).alias(name) for name in amount_columns),
            *extra_aggregates,
        )
    )
