"""Dimension member extraction and surrogate key lookups for sale lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import EPOCH, timestamp_ntz_literal
from tillhouse.operators.joins import join_on, join_skewed
from tillhouse.schema import Dimension


def find_new_members(
    lines_df: DataFrame,
    existing_df: DataFrame,
    dimension: Dimension,
    first_load_wins: bool = False,
) -> DataFrame:
    """Return one row per natural key in ``lines_df`` that is not in ``existing_df``.

    Conflicting attribute values are resolved by taking the maximum. With ``first_load_wins``, only the lines with
    the key's earliest ``_processed_at`` are considered, as if each Silver load had been merged separately.
    """
    required_keys = [
        name for name in dimension.natural_key if name not in dimension.optional
    ]
    valid_df = lines_df.dropna(subset=required_keys)
    if dimension.attributes:
        agg_exprs = (
            _resolve_attribute(name, first_load_wins).alias(name)
            for name in dimension.attributes
        )
        # max() on strings needs a sort aggregate, so first use a hash aggregate to reduce to the few distinct rows.
        load_columns = ["_processed_at"] if first_load_wins else []
        distinct_df = valid_df.groupBy(
            *dimension.natural_key, *dimension.attributes, *load_columns
        ).count()
        # Filter on the count so that the optimizer does not remove the pre-aggregation as redundant.
        members = (
            distinct_df.filter("count > 0")
            .groupBy(*dimension.natural_key)
            .agg(*agg_exprs)
        )
    else:
        members = valid_df.select(*dimension.natural_key).distinct()
    existing_keys_df = existing_df.select(*dimension.natural_key)
    return join_on(
        members,
        existing_keys_df,
        dimension.natural_key,
        "left_anti",
        dimension.optional,
    )


def with_surrogate_keys(
    lines_df: DataFrame, members: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Look up each line's surrogate keys without dropping or duplicating lines.

    Unmatched lines get a null key. If an externally loaded dimension has duplicate natural keys, the oldest member
    (lowest surrogate key) is used.
    """
    # Replace the widest natural keys first, so that rows are narrow if a later lookup has to shuffle them.
    for dimension in sorted(
        members, key=lambda dim: len(dim.natural_key), reverse=True
    ):
        min_surrogate_key = F.min(dimension.surrogate_key).alias(
            dimension.surrogate_key
        )
        lookup_df = (
            members[dimension].groupBy(*dimension.natural_key).agg(min_surrogate_key)
        )
        lines_df = join_skewed(lines_df, lookup_df, dimension.natural_key, "left")
    return lines_df


def _resolve_attribute(name: str, first_load_wins: bool) -> Column:
    if not first_load_wins:
        return F.max(name)
    negated_load_time = timestamp_ntz_literal(EPOCH) - F.col("_processed_at")
    return F.max(F.struct(negated_load_time, name))[name]
