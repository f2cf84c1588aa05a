"""Joins on same-named keys that may be null, duplicated or skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Left or inner join on same-named keys, using null-safe equality for the keys in ``null_safe``."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.equal_null(key, alias) if key in null_safe else F.col(key) == F.col(alias)
        for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def join_skewed(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join on potentially skewed keys, for use before or after an aggregation on the same keys.

    A regular join would share its shuffle with the aggregation, and Spark does not split the skewed partitions of
    a shared shuffle. Null-safe join keys force a separate shuffle for the join.
    """
    return join_on(left_df, right_df, keys, how, null_safe=keys)


def absent_from(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are not in ``existing_df``. Both sides may have duplicate keys; null keys never match."""
    return join_skewed(
        df, existing_df.select(*keys).dropna().distinct(), keys, "left_anti"
    )
