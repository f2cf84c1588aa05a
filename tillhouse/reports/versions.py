"""Diffs between versions of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_or_zero, money_sum
from tillhouse.operators.frames import union_by_name
from tillhouse.schema import SILVER
from tillhouse.sources.warehouse import Warehouse


def compare_versions(
    before: DataFrame,
    after: DataFrame,
    key: str,
    columns: Sequence[str],
    judged_by: Sequence[str] = (),
) -> DataFrame:
    """Return each row of ``after`` with the ``old_`` and ``new_`` values of ``columns`` and an ``action``.

    The action is inserted, updated or unchanged, based on ``judged_by`` if given and ``columns`` otherwise.
    ``key`` must be unique.
    """
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    old = _select_diff_side(before, "old", key, columns, judged_by)
    new = _select_diff_side(after, "new", key, columns, judged_by)
    return new.join(old, key, "left").select(
        key, *_old_and_new_column_names(columns), action.alias("action")
    )


def compute_full_diff(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Like ``compare_versions``, but include rows only in ``before``. The action is removed, added, changed or kept."""
    action = F.when(F.isnull("new"), "removed").when(F.isnull("old"), "added")
    action = action.when(F.col("old") != F.col("new"), "changed").otherwise("kept")
    joined = _select_diff_side(before, "old", key, columns).join(
        _select_diff_side(after, "new", key, columns), key, "full"
    )
    return joined.select(
        key, action.alias("action"), *_old_and_new_column_names(columns)
    )


def compute_restatements(
    warehouse: Warehouse, versions_by_year: Mapping[int, int]
) -> DataFrame:
    """Compute row counts and sales by order year for each yearly Silver snapshot, with deltas from the previous one."""
    # Version 0 is the empty warehouse: it adds no rows but supplies the schema when no other version is given.
    lines = union_by_name(
        warehouse.snapshot(version)
        .read(SILVER)
        .select(F.lit(year).alias("version_year"), "order_date", "sales")
        for year, version in {0: 0, **versions_by_year}.items()
    )
    version_window = Window.partitionBy("order_year").orderBy("version_year")
    return (
        lines.groupBy("version_year", F.year("order_date").alias("order_year"))
        .agg(F.count("*").alias("row_count"), money_sum("sales").alias("total_sales"))
        .withColumn(
            "added_rows",
            F.col("row_count") - F.lag("row_count", default=0).over(version_window),
        )
        .withColumn(
            "added_sales",
            F.col("total_sales")
            - money_or_zero(F.lag("total_sales").over(version_window)),
        )
    )


def _select_diff_side(
    df: DataFrame,
    side: str,
    key: str,
    columns: Sequence[str],
    judged_by: Sequence[str] = (),
) -> DataFrame:
    values = (F.col(name).alias(f"{side}_{name}") for name in columns)
    return df.select(key, F.struct(*(judged_by or columns)).alias(side), *values)


def _old_and_new_column_names(columns: Sequence[str]) -> list[str]:
    return [f"{side}_{name}" for name in columns for side in ("old", "new")]
