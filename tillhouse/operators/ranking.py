"""Global and per-group top-N selection that avoids shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``position``. The limit is applied before the ranking window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``position``. Null keys are grouped together.

    For limits up to 1000, Spark applies the limit in each task before the shuffle, which mitigates skewed groups.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
