"""Helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by a group-by replaces a multi-way outer join with a single shuffle, and partially aggregates
    hot keys before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_placeholders(df: DataFrame, column: str, labels: Iterable[str]) -> DataFrame:
    """Add one row per label, null in all other columns, so that grouping by ``column`` includes every label."""
    label_col = F.explode(F.array(*map(F.lit, labels))).alias(column)
    return union_by_name(
        [df, df.sparkSession.range(1, numPartitions=1).select(label_col)]
    )
