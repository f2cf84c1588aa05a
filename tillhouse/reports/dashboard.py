"""Queries for the one-page sales dashboard: KPI cards, charts, product table and slicers.

Unless noted otherwise, orphan facts (those with no matching dimension row) are included with null labels.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start, order_date_attributes
from tillhouse.functions.measures import (
    TOTAL_COLUMNS,
    profit_margin,
    measure_columns,
    safe_divide,
    roll_up_totals,
    aggregate_totals,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.ranking import get_top_n_per_group, get_top_n
from tillhouse.schema import (
    CUSTOMER,
    DATE_PAIR,
    FACT_VALUE_COLUMNS,
    LOCATION,
    PRODUCT,
    Dimension,
)
from tillhouse.sources.star import FACT_MONTH, StarTables

TOP_PRODUCTS_LIMIT = 10


@dataclass(frozen=True)
class Slicers:
    """Dashboard filters. Each takes a value or a collection; ``None`` or an empty collection disables the filter."""

    year: int | Collection[int] | None = None
    quarter: int | Collection[int] | None = None
    region: str | Collection[str] | None = None
    category: str | Collection[str] | None = None

    def conditions(self) -> dict[Dimension, Column]:
        """Return the predicate for each filtered dimension. Facts orphaned in that dimension never satisfy it."""
        filters_by_dimension = {
            DATE_PAIR: self._date_tests("order_date"),
            LOCATION: _build_isin_filters(F.col("region"), self.region),
            PRODUCT: _build_isin_filters(F.col("category"), self.category),
        }
        return {
            dimension: reduce(and_, filters)
            for dimension, filters in filters_by_dimension.items()
            if filters
        }

    def prune(self, star: StarTables) -> StarTables:
        """Prune fact partitions using the date filters, if the fact table is partitioned by month."""
        partition_filters = (
            self._date_tests(FACT_MONTH) if FACT_MONTH in star.facts.columns else []
        )
        return replace(
            star, facts=reduce(DataFrame.where, partition_filters, star.facts)
        )

    def apply(self, star: StarTables) -> StarTables:
        """Return the star schema with all filters applied to its facts, for use in any report."""
        facts = self.prune(star).facts
        for dimension, condition in self.conditions().items():
            facts = join_skewed(
                facts,
                star.members[dimension].filter(condition),
                [dimension.surrogate_key],
                "left_semi",
            )
        return replace(star, facts=facts)

    def _date_tests(self, date_column: str) -> list[Column]:
        return _build_isin_filters(
            F.year(date_column), self.year
        ) + _build_isin_filters(F.quarter(date_column), self.quarter)


def aggregate_by_member(
    star: StarTables, dimension: Dimension, how: str = "left"
) -> DataFrame:
    """Return totals per dimension member with facts. Aggregating before the join avoids skew from hot keys."""
    join_key = dimension.surrogate_key
    return (
        star.facts.groupBy(join_key)
        .agg(*aggregate_totals())
        .join(star.members[dimension], join_key, how)
    )


def aggregate_by_labels(
    star: StarTables, dimension: Dimension, *labels: Column | str
) -> DataFrame:
    """Return totals grouped by the given label columns of one dimension."""
    return aggregate_by_member(star, dimension).groupBy(*labels).agg(*roll_up_totals())


def kpi_cards(facts: DataFrame) -> DataFrame:
    """Return a single row with the five measures computed over all facts."""
    return facts.agg(*aggregate_totals()).select(*measure_columns())


def aggregate_by_month(star: StarTables) -> DataFrame:
    """Return the measures for each order month."""
    return aggregate_by_labels(
        star, DATE_PAIR, month_start("order_date").alias("order_month")
    ).select("order_month", *measure_columns())


def aggregate_by_month_per_selection(
    star: StarTables, selections: Mapping[str, Slicers]
) -> DataFrame:
    """Run ``aggregate_by_month`` for each named slicer selection and union the results."""
    monthly_dfs = {
        name: aggregate_by_month(slicers.apply(star))
        for name, slicers in selections.items()
    }
    return union_by_name(
        df.select(F.lit(name).alias("selection"), "*")
        for name, df in monthly_dfs.items()
    )


def aggregate_by_category(star: StarTables) -> DataFrame:
    """Return the measures per category and per sub-category, with ``level`` identifying the grain."""
    level = (
        F.when(F.grouping("sub_category") == 1, "category")
        .otherwise("sub_category")
        .alias("level")
    )
    return (
        aggregate_by_member(star, PRODUCT)
        .groupingSets(
            [["category"], ["category", "sub_category"]], "category", "sub_category"
        )
        .agg(level, *roll_up_totals())
        .select("level", "category", "sub_category", *measure_columns())
    )


def aggregate_by_segment(star: StarTables) -> DataFrame:
    """Return the measures for each customer segment, with its share of total sales."""
    segments_df = aggregate_by_labels(star, CUSTOMER, "segment")
    # Aggregate every total so the subquery shares the segment plan and Spark scans the facts only once.
    grand_totals = segments_df.agg(F.struct(*roll_up_totals())).scalar()
    return segments_df.select(
        "segment",
        *measure_columns(),
        safe_divide("total_sales", grand_totals["total_sales"]).alias("sales_share"),
    )


def aggregate_by_state(star: StarTables) -> DataFrame:
    """Return the measures for each country and state."""
    return aggregate_by_labels(star, LOCATION, "country", "state").select(
        "country", "state", *measure_columns()
    )


def aggregate_by_region(star: StarTables) -> DataFrame:
    """Return the measures for each order year and region, with the region's share of that year's sales."""
    sales_share = safe_divide(
        "total_sales", F.sum("total_sales").over(Window.partitionBy("order_year"))
    ).alias("sales_share")
    return (
        star.joined(DATE_PAIR, LOCATION)
        .groupBy(F.year("order_date").alias("order_year"), "region")
        .agg(*aggregate_totals())
        .select("order_year", "region", *measure_columns(), sales_share)
    )


def top_products(star: StarTables, limit: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Return the top products by sales with profit and margin, excluding orphan facts. Ties go to the lower id."""
    return _rank_products_by_sales(star, limit).select(*_product_table_columns())


def top_products_per_slice(
    star: StarTables, limit: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Return the ``top_products`` ranking for each combination of order year, region and category."""
    slicer_columns = ["order_year", "region", "category"]
    product_sales_df = (
        star.joined(DATE_PAIR, LOCATION, how="inner")
        .groupBy(F.year("order_date").alias("order_year"), "region", "product_sk")
        .agg(*aggregate_totals())
        .join(star.members[PRODUCT], "product_sk")
    )
    return get_top_n_per_group(
        product_sales_df, slicer_columns, _sales_sort_order(), limit
    ).select(*slicer_columns, *_product_table_columns())


def aggregate_by_dimension_key(star: StarTables) -> DataFrame:
    """Return totals for each ``dimension`` and ``key`` referenced by the facts, in a single scan."""
    return star.references().groupBy("dimension", "key").agg(*aggregate_totals())


def build_all_visuals(star: StarTables, key_totals_df: DataFrame) -> DataFrame:
    """Return every dashboard visual as ``visual, label, sub_label`` and the measures.

    ``key_totals_df`` is the stored output of ``aggregate_by_dimension_key`` for ``star``.
    """

    def get_dimension_totals(dimension: Dimension) -> DataFrame:
        dimension_df = star.members[dimension].withColumnRenamed(
            dimension.surrogate_key, "key"
        )
        return key_totals_df.filter(F.col("dimension") == dimension.name).join(
            dimension_df, "key", "left"
        )

    chart_dfs = [
        # Any single dimension gives the grand total, since its keys cover each fact exactly once.
        _format_visual(
            "kpi", key_totals_df.filter(F.col("dimension") == LOCATION.name)
        ),
        _format_visual(
            "month",
            get_dimension_totals(DATE_PAIR).withColumn(
                "month", month_label("order_date")
            ),
            "month",
        ),
        _format_visual(
            "category", get_dimension_totals(PRODUCT), "category", "sub_category"
        ),
        _format_visual("segment", get_dimension_totals(CUSTOMER), "segment"),
        _format_visual("state", get_dimension_totals(LOCATION), "country", "state"),
    ]
    top_products_df = get_top_n(
        get_dimension_totals(PRODUCT).filter(F.isnotnull("product_id")),
        _sales_sort_order(),
        TOP_PRODUCTS_LIMIT,
    )
    label_columns = ["visual", "label", "sub_label"]
    return (
        union_by_name(chart_dfs)
        .groupBy(*label_columns)
        .agg(*roll_up_totals())
        .unionByName(
            _format_visual("top_product", top_products_df, "product_id", "product_name")
        )
        .select(*label_columns, *measure_columns())
    )


def roll_up_visuals(visuals_df: DataFrame) -> DataFrame:
    """Roll up ``build_all_visuals`` totals to one label: categories across sub-categories, states across countries."""
    label = (
        F.when(F.col("visual") == "state", F.col("sub_label"))
        .otherwise(F.col("label"))
        .alias("label")
    )
    return visuals_df.groupBy("visual", label).agg(*roll_up_totals())


def build_filtered_visuals(star: StarTables, slicers: Slicers) -> DataFrame:
    """Return the filtered visuals, drilled down to sub-category, as ``visual, label`` and the measures."""
    # Spark pushes each predicate down to its dimension, so only matching facts reach the customer join.
    joined_df = slicers.prune(star).joined(DATE_PAIR, LOCATION, PRODUCT, CUSTOMER)
    facts = reduce(DataFrame.where, slicers.conditions().values(), joined_df)
    labels = {
        "kpi": F.lit(None).cast("string"),
        "month": month_label("order_date"),
        "sub_category": F.col("sub_category"),
        "segment": F.col("segment"),
        "state": F.col("state"),
        "top_product": F.col("product_id"),
    }
    unpivoted_df = facts.withColumns(labels).unpivot(
        ["sales", "profit"], list(labels), "visual", "label"
    )
    is_chart = F.col("visual") != "top_product"
    totals_df = (
        unpivoted_df.filter(is_chart | F.isnotnull("label"))
        .groupBy("visual", "label")
        .agg(*aggregate_totals())
    )
    # Put each chart row in its own group so the top-N limit only affects products.
    ranking_keys = ["visual", F.when(is_chart, F.col("label"))]
    ranked_df = get_top_n_per_group(
        totals_df, ranking_keys, [F.desc("total_sales"), "label"], TOP_PRODUCTS_LIMIT
    )
    return ranked_df.select("visual", "label", *measure_columns())


def slicer_cube(star: StarTables) -> DataFrame:
    """Return the measures for every slicer combination. The ``by_`` flags distinguish unset slicers from nulls."""
    slicer_columns = {
        "by_year": "order_year",
        "by_quarter": "order_quarter",
        "by_region": "region",
        "by_category": "category",
    }
    combinations = product(
        [[], ["order_year"], ["order_year", "order_quarter"]],
        [[], ["region"]],
        [[], ["category"]],
    )
    # Pre-aggregate to the finest grain so only aggregated rows are expanded into the twelve grouping sets.
    preaggregated_df = (
        star.joined(DATE_PAIR, LOCATION, PRODUCT)
        .withColumns(order_date_attributes())
        .groupBy(*slicer_columns.values())
        .agg(*aggregate_totals())
    )
    return (
        preaggregated_df.groupingSets(
            [[*time, *region, *category] for time, region, category in combinations],
            *slicer_columns.values(),
        )
        .agg(
            *(
                (F.grouping(name) == 0).alias(flag)
                for flag, name in slicer_columns.items()
            ),
            *roll_up_totals(),
        )
        .select(*slicer_columns, *slicer_columns.values(), *measure_columns())
    )


def build_wide_table(star: StarTables) -> DataFrame:
    """Return one denormalized row per fact, with dimension columns and date attributes. ``order_month`` is 1 to 12."""
    date_attributes = order_date_attributes() | {"order_month": F.month("order_date")}
    return (
        star.flattened()
        .withColumns(date_attributes)
        .select("row_id", *star.member_columns, *date_attributes, *FACT_VALUE_COLUMNS)
    )


def _build_isin_filters(
    column: Column, selection: int | str | Collection | None
) -> list[Column]:
    values = [selection] if isinstance(selection, (int, str)) else list(selection or ())
    return [column.isin(values)] if values else []


def _sales_sort_order() -> list[Column]:
    return [F.desc("total_sales"), F.asc("product_id")]


def _rank_products_by_sales(star: StarTables, limit: int) -> DataFrame:
    return get_top_n(
        aggregate_by_member(star, PRODUCT, "inner"), _sales_sort_order(), limit
    )


def _product_table_columns() -> list[Column | str]:
    return [
        "position",
        "product_id",
        "product_name",
        "total_sales",
        "total_profit",
        profit_margin(),
    ]


def _format_visual(name: str, df: DataFrame, *labels: str) -> DataFrame:
    label_columns = (
        F.col(label).alias(alias)
        for label, alias in zip(labels, ("label", "sub_label"))
    )
    return df.select(F.lit(name).alias("visual"), *label_columns, *TOTAL_COLUMNS)
