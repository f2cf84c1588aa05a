"""Read the fact and dimension tables of a star schema.

The joins use no broadcast hints, because dimensions grow with the data. Spark automatically broadcasts a dimension
whose files are small, and otherwise uses a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import (
    FACT_VALUE_COLUMNS,
    SALES_STAR,
    Dimension,
    StarSchema,
    Table,
)
from tillhouse.sources.warehouse import Snapshot

FACT_MONTH = "_fact_month"


def resolve_fact_table(snapshot: Snapshot, star: StarSchema) -> Table:
    """Return the fact table definition: partitioned by month, unless it was imported and is not yet compacted."""
    return (
        star.facts_by_month
        if all(segment.partitioned for segment in snapshot.segments(star.facts))
        else star.facts
    )


@dataclass(frozen=True)
class StarTables:
    """The fact and dimension DataFrames of a star schema.

    Facts partitioned by month include the ``FACT_MONTH`` column; filter on it for partition pruning.
    """

    facts: DataFrame
    members: Mapping[Dimension, DataFrame]

    @classmethod
    def read(
        cls, snapshot: Snapshot, star: StarSchema = SALES_STAR, facts_after: int = 0
    ) -> StarTables:
        """Read the star schema from a snapshot, optionally limited to facts added after revision ``facts_after``."""
        dimension_dfs = {
            dimension: snapshot.read(dimension.table) for dimension in star.dimensions
        }
        facts_df = snapshot.read(resolve_fact_table(snapshot, star), after=facts_after)
        return cls(facts_df.withColumnRenamed("order_month", FACT_MONTH), dimension_dfs)

    @property
    def member_columns(self) -> list[str]:
        """The natural key and attribute columns of all dimensions."""
        return [
            name
            for dimension in self.members
            for name in (*dimension.natural_key, *dimension.attributes)
        ]

    def joined(self, *dimensions: Dimension, how: str = "left") -> DataFrame:
        """Join the facts to the given dimensions. An ``inner`` join drops orphaned facts."""
        joined_df = self.facts
        for dimension in dimensions:
            joined_df = joined_df.join(
                self.members[dimension], dimension.surrogate_key, how
            )
        return joined_df

    def references(self) -> DataFrame:
        """Return one row per fact and ``dimension``, with the foreign key to that dimension in ``key``."""
        foreign_keys = (
            F.struct(
                F.lit(dimension.name).alias("dimension"),
                F.col(dimension.surrogate_key).alias("key"),
            )
            for dimension in self.members
        )
        return self.facts.select(F.inline(F.array(*foreign_keys)), "*")

    def flattened(self) -> DataFrame:
        """Return denormalized facts with their keys, all dimension columns and the fact value columns."""
        surrogate_keys = [dimension.surrogate_key for dimension in self.members]
        return self.joined(*self.members).select(
            "row_id",
            "fact_sk",
            *surrogate_keys,
            *self.member_columns,
            *FACT_VALUE_COLUMNS,
        )
