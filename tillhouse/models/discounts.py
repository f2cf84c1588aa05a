"""Least-squares regression of margin on discount for each sub-category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.schema import PRODUCT
from tillhouse.sources.star import StarTables

# Coefficients closer to zero than this are floating-point noise.
ZERO_TOLERANCE = 1e-6


def fit_margin_regressions(star: StarTables) -> DataFrame:
    """Regress line-item margin on discount and return each sub-category's intercept, slope and break-even discount.

    Margin is only defined for facts with positive sales. A sub-category sold at one discount gets null coefficients.
    """
    margin = safe_divide("profit", "sales")
    discount = F.col("discount")
    discount_varies = F.min(discount) < F.max(discount)
    intercept = F.col("intercept")
    slope = F.col("slope")
    return (
        star.joined(PRODUCT, how="inner")
        .filter(F.col("sales") > 0)
        .select(
            "category", "sub_category", margin.alias("margin"), discount.cast("double")
        )
        .groupBy("category", "sub_category")
        .agg(
            F.count("*").alias("line_count"),
            F.when(
                discount_varies,
                _zero_if_negligible(F.regr_intercept("margin", discount)),
            ).alias("intercept"),
            F.when(
                discount_varies, _zero_if_negligible(F.regr_slope("margin", discount))
            ).alias("slope"),
        )
        .withColumn(
            "break_even_discount",
            F.when(
                (intercept > ZERO_TOLERANCE) & (slope < -ZERO_TOLERANCE),
                -intercept / slope,
            ),
        )
    )


def _zero_if_negligible(coefficient: Column) -> Column:
    return F.when(F.abs(coefficient) < ZERO_TOLERANCE, 0.0).otherwise(coefficient)
