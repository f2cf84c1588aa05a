"""Running aggregates over groups of any size.

A regular window processes an entire group in one task. Here the rows are range-partitioned into roughly equal
parts instead: one window runs within each partition, and a second, over per-partition aggregates, carries forward
the result of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import materialize


class RunningAggregate(NamedTuple):
    """An ``aggregate`` of ``value`` and a function to ``combine`` two partial results, either of which may be null."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column | str) -> RunningAggregate:
    """Define a running sum over a group's preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_preceding(value: Column | str) -> RunningAggregate:
    """Define a running maximum over a group's preceding rows, which is null for the first row.

    For a struct that starts with the ordering columns, this returns the previous row's struct, like ``lag``.
    """
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over the group's preceding rows as sorted by ``order_by``.

    Keys must not be null. Tied rows cannot be split across partitions, so ``order_by`` should produce few ties.
    """
    # Materialize because range boundaries are sampled, so recomputing could produce different partitions.
    df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_stretch", F.spark_partition_id()
        )
    ).frame
    partition_keys = [*keys, "_stretch"]
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        df.groupBy(*partition_keys)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .withColumns(
            {
                name: spec.aggregate(name).over(preceding_partitions)
                for name, spec in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    combined_exprs = {
        name: spec.combine(F.col(name), spec.aggregate(spec.value).over(preceding_rows))
        for name, spec in aggregates.items()
    }
    return (
        df.join(carry_forward_df, partition_keys, "left")
        .withColumns(combined_exprs)
        .drop("_stretch")
    )
