"""Integrity reports: Bronze rows that violate Silver constraints, and key violations in the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import count_or_zero, money_or_zero
from tillhouse.operators.constraints import KeyConstraint, find_key_violations
from tillhouse.operators.dedup import ID, with_ids, with_valid_ids
from tillhouse.operators.frames import union_by_name, with_placeholders
from tillhouse.operators.routing import matches_any, get_matched_check_names
from tillhouse.schema import LENGTH_LIMITS, Table
from tillhouse.scratch import materialize
from tillhouse.sources.star import StarTables
from tillhouse.sources.warehouse import Snapshot


def count_table_rows(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Return ``table_name, row_count``, counted from the data files rather than the commit metadata."""
    row_marker = F.lit(1).alias("row")
    markers_df = union_by_name(
        snapshot.read(table).select(F.lit(table.name).alias("table_name"), row_marker)
        for table in tables
    )
    all_tables_df = with_placeholders(
        markers_df, "table_name", (table.name for table in tables)
    )
    return all_tables_df.groupBy("table_name").agg(F.count("row").alias("row_count"))


def constraint_violations(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each Bronze row once per Silver ``rule`` it violates. All rows sharing a duplicate id are included."""
    ids_df = union_by_name(
        [
            with_valid_ids(bronze).select(ID),
            silver.select(F.col("row_id").alias(ID), F.lit(1).alias("stored")),
        ]
    )
    conflicting_ids_df = (
        ids_df.groupBy(ID)
        .agg(
            F.count_if(F.isnull("stored")).alias("_deliveries"),
            (F.count("stored") > 0).alias("_in_silver"),
        )
        .filter("_deliveries > 1 OR (_deliveries = 1 AND _in_silver)")
    )
    checks = _get_silver_constraint_checks()
    return (
        with_ids(bronze)
        .join(materialize(conflicting_ids_df).frame, ID, "left")
        .filter(matches_any(checks))
        .select(
            F.explode(get_matched_check_names(checks)).alias("rule"), *bronze.columns
        )
    )


def summarize_constraint_violations(violations_df: DataFrame) -> DataFrame:
    """Count ``constraint_violations`` rows per rule. One row per duplicate id is exempt from the uniqueness rule."""
    duplicate_id = F.when(F.col("rule") == "row_id_unique", F.col(ID))
    return (
        with_placeholders(
            with_ids(violations_df).select("rule", ID, "_load_id"),
            "rule",
            _get_silver_constraint_checks(),
        )
        .groupBy("rule")
        .agg((F.count("_load_id") - F.count_distinct(duplicate_id)).alias("violations"))
        .withColumn("passed", F.col("violations") == 0)
    )


def find_unmatched_keys(star: StarTables) -> DataFrame:
    """Return ``dimension, key, facts, sales`` for each surrogate key that has no dimension row or no facts."""
    dimension_key_dfs = (
        df.select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.surrogate_key).alias("key"),
            F.lit(1).alias("member"),
        )
        for dimension, df in star.members.items()
    )
    return (
        union_by_name(
            [star.references().select("dimension", "key", "sales"), *dimension_key_dfs]
        )
        .groupBy("dimension", "key")
        .agg(
            F.count_if(F.isnull("member")).alias("facts"),
            F.sum("sales").alias("sales"),
            F.count("member").alias("members"),
        )
        .filter("facts = 0 OR members = 0")
        .drop("members")
    )


def summarize_orphans(star: StarTables, unmatched_df: DataFrame) -> DataFrame:
    """Summarize orphan facts and unreferenced members per dimension from the output of ``find_unmatched_keys``."""
    fact_count = F.col("facts")
    return (
        with_placeholders(
            unmatched_df, "dimension", (dimension.name for dimension in star.members)
        )
        .groupBy("dimension")
        .agg(
            count_or_zero(F.sum(fact_count)).alias("orphan_facts"),
            F.count_if(fact_count > 0).alias("orphan_keys"),
            money_or_zero(F.sum("sales")).alias("orphan_sales"),
            F.count_if(fact_count == 0).alias("unused_members"),
        )
        .withColumn("passed", F.col("orphan_facts") == 0)
    )


def orphan_facts(star: StarTables, unmatched_df: DataFrame) -> DataFrame:
    """Return each fact once per ``dimension`` with no matching row, using the output of ``find_unmatched_keys``."""
    orphan_keys_df = unmatched_df.filter(F.col("facts") > 0)
    return star.references().join(orphan_keys_df, ["dimension", "key"], "left_semi")


def check_star_keys(star: StarTables) -> DataFrame:
    """Count duplicate rows and orphan foreign key values for each natural and surrogate key in the star schema."""
    constraints = [
        KeyConstraint("fact_sk", star.facts, ["fact_sk"]),
        KeyConstraint("row_id", star.facts, ["row_id"]),
    ]
    for dimension, dimension_df in star.members.items():
        constraints.append(
            KeyConstraint(
                dimension.surrogate_key,
                dimension_df,
                [dimension.surrogate_key],
                referrers=star.facts,
            )
        )
        constraints.append(
            KeyConstraint(
                ", ".join(dimension.natural_key), dimension_df, dimension.natural_key
            )
        )
    return (
        with_placeholders(
            find_key_violations(constraints),
            "key",
            (constraint.name for constraint in constraints),
        )
        .groupBy(F.col("key").alias("key_columns"))
        .agg(
            *(
                count_or_zero(F.sum(name)).alias(name)
                for name in ("repeated_rows", "orphan_keys")
            )
        )
        .withColumn("passed", F.col("repeated_rows") + F.col("orphan_keys") == 0)
    )


def _get_silver_constraint_checks() -> dict[str, Column]:
    return {
        "row_id_not_null": F.isnull(ID),
        "row_id_unique": F.col("_deliveries") > 1,
        "row_id_new": F.col("_in_silver"),
        **{
            f"length_{name}": F.length(F.trim(name)) > limit
            for name, limit in LENGTH_LIMITS.items()
        },
    }
