"""Twelve-month sales forecast per category, using a multiplicative model: level * annual growth * seasonal index.

Growth and seasonality are first fitted to the pooled sales of all categories. Each category's estimates are then shrunk
towards that global fit according to its number of sale lines, which keeps small categories stable.

Months are weighted by sales activity, so an isolated old sale, a closure or a late start is not mistaken for growth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import money_or_zero
from tillhouse.schema import DATE_PAIR, PRODUCT
from tillhouse.scratch import materialize
from tillhouse.sources.star import StarTables

MONTHS_PER_YEAR = 12
# Sale line counts at which an observed deviation gets 50% weight. The global prior shrinks pooled sales towards a
# flat series, and the category prior shrinks each category towards the global fit.
GLOBAL_PRIOR_STRENGTH = 30
CATEGORY_PRIOR_STRENGTH = 5000
# A month with this fraction of the typical line count gets a weight of 0.5.
LOW_ACTIVITY_RATIO = 0.05

# A function that sums a column over a group or a window.
_SumFn = Callable[[Column], Column]


def backtest(star: StarTables) -> DataFrame:
    """Forecast the latest twelve months as a holdout, alongside actual sales and a prior-year baseline."""
    baseline = F.lag("sales", MONTHS_PER_YEAR).over(
        Window.partitionBy("category").orderBy("order_month")
    )
    return (
        _fit_forecast(star, months_ahead=0)
        .withColumns(
            {
                "actual_sales": money_or_zero("sales"),
                "baseline_sales": money_or_zero(baseline),
            }
        )
        .filter("NOT known")
        .select(
            "category",
            "order_month",
            "actual_sales",
            "baseline_sales",
            "forecast_sales",
        )
    )


def outlook(star: StarTables) -> DataFrame:
    """Forecast the twelve months after the latest order month, using the full history."""
    return (
        _fit_forecast(star, months_ahead=MONTHS_PER_YEAR)
        .filter("NOT known")
        .select("category", "order_month", "forecast_sales")
    )


def _fit_forecast(star: StarTables, months_ahead: int) -> DataFrame:
    """Fit ``expected`` to the observed sales in ``seen``. Each window partition has at most one row per month."""
    series = materialize(
        _with_month_weights(_build_monthly_series(star, months_ahead))
    ).frame
    category_window = Window.partitionBy("category")
    month_window = Window.partitionBy("category", "month")
    level = _actual_to_expected_ratio(_sum_over(category_window))

    global_growth = F.lit(
        series.agg(_growth_factor(F.sum, F.lit(1.0), GLOBAL_PRIOR_STRENGTH)).first()[0]
    )
    growth = global_growth * _growth_factor(
        _sum_over(category_window), global_growth, CATEGORY_PRIOR_STRENGTH
    )
    series = _apply_factors(
        series.withColumn("expected", F.pow(growth, -F.col("age") / MONTHS_PER_YEAR)),
        level,
    )

    seasonality = series.groupBy("month").agg(
        _seasonal_factor(F.sum, GLOBAL_PRIOR_STRENGTH).alias("common_season")
    )
    factors = (
        F.col("common_season"),
        level,
        _seasonal_factor(_sum_over(month_window), CATEGORY_PRIOR_STRENGTH),
        F.zeroifnull(level),
    )
    return _apply_factors(series.join(seasonality, "month"), *factors).withColumn(
        "forecast_sales", F.round("expected", 2)
    )


def _build_monthly_series(star: StarTables, months_ahead: int) -> DataFrame:
    """Gap-fill each category's months. The training columns ``seen`` and ``lines`` are null for the last twelve."""
    monthly_sales = materialize(
        star.joined(DATE_PAIR, PRODUCT, how="inner")
        .groupBy("category", month_start("order_date").alias("order_month"))
        .agg(F.sum("sales").alias("sales"), F.count("*").alias("lines"))
    ).frame
    month_spine = (
        monthly_sales.groupBy("category")
        .agg(F.min("order_month").alias("first_month"))
        .withColumn(
            "last_month",
            F.add_months(
                monthly_sales.agg(F.max("order_month")).scalar(), months_ahead
            ),
        )
        .filter(F.months_between("last_month", "first_month") >= MONTHS_PER_YEAR)
        .withColumn(
            "order_month",
            F.explode(
                F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))
            ),
        )
        .withColumns(
            {
                "age": F.months_between("last_month", "order_month"),
                "month": F.month("order_month"),
            }
        )
        .withColumn("known", F.col("age") >= MONTHS_PER_YEAR)
    )
    return month_spine.join(
        monthly_sales, ["category", "order_month"], "left"
    ).withColumns(
        {
            "seen": F.when(
                F.col("known"), F.greatest(F.col("sales").cast("double"), F.lit(0.0))
            ),
            "lines": F.when(F.col("known"), F.zeroifnull("lines").cast("double")),
        }
    )


def _with_month_weights(series: DataFrame) -> DataFrame:
    """Add each month's ``weight`` (null if excluded from the fit) and ``before``, the same month's prior-year values.

    A category's history starts after its last full year without sales. From then on, a month is down-weighted if its
    activity is far below typical, for the category or overall. Empty months are normal for small categories.
    """
    category_window = Window.partitionBy("category")
    ordered_window = category_window.orderBy("order_month")
    activity = series.groupBy("order_month").agg(F.sum("lines").alias("lines"))
    activity = activity.select(
        "order_month",
        _activity_weight(F.col("lines"), Window.partitionBy()).alias("trade"),
    )
    is_dormant = F.col("known") & (
        F.sum("lines").over(ordered_window.rowsBetween(1 - MONTHS_PER_YEAR, 0)) == 0
    )
    series = series.join(activity, "order_month").withColumn("silent", is_dormant)
    is_active = ~F.bool_or("silent").over(category_window.orderBy("age")) & (
        F.col("trade") > 0
    )
    series = series.withColumn(
        "weight",
        F.when(
            is_active,
            F.col("trade") * _activity_weight(F.col("lines") + 1, category_window),
        ),
    )
    return series.withColumn(
        "before",
        F.lag(F.struct("weight", "seen", "lines"), MONTHS_PER_YEAR).over(
            ordered_window
        ),
    )


def _activity_weight(line_count: Column, window: WindowSpec) -> Column:
    # Use the line-weighted mean monthly count, which unlike the simple mean is unaffected by empty months.
    typical_count = F.try_divide(
        F.sum(F.col("lines") ** 2).over(window), F.sum("lines").over(window)
    )
    return F.try_divide(
        line_count**2, line_count**2 + (LOW_ACTIVITY_RATIO * typical_count) ** 2
    )


def _growth_factor(sum_fn: _SumFn, base_growth: Column, prior_strength: int) -> Column:
    """Estimate annual growth relative to ``base_growth`` from year-over-year month pairs where both have a weight.

    Shrinkage applies to the change divided by the sum of both years, which always lies between -1 and 1.
    """
    pair_weight = F.col("weight") * F.col("before.weight")
    current = sum_fn(pair_weight * F.col("seen"))
    previous = sum_fn(pair_weight * F.col("before.seen")) * base_growth
    line_count = sum_fn(pair_weight * F.sqrt(F.col("lines") * F.col("before.lines")))
    change = F.zeroifnull(
        F.try_divide(current - previous, current + previous)
        * _credibility_weight(line_count, prior_strength)
    )
    return (1 + change) / (1 - change)


def _seasonal_factor(sum_fn: _SumFn, prior_strength: int) -> Column:
    return 1 + _credibility_weight(
        sum_fn(F.col("weight") * F.col("lines")), prior_strength
    ) * (_actual_to_expected_ratio(sum_fn) - 1)


def _actual_to_expected_ratio(sum_fn: _SumFn) -> Column:
    return F.try_divide(
        sum_fn(F.col("weight") * F.col("seen")),
        sum_fn(F.col("weight") * F.col("expected")),
    )


def _credibility_weight(line_count: Column, prior_strength: int) -> Column:
    return line_count / (line_count + prior_strength)


def _sum_over(window: WindowSpec) -> _SumFn:
    return lambda value: F.sum(value).over(window)


def _apply_factors(series: DataFrame, *factors: Column) -> DataFrame:
    for factor in factors:
        series = series.withColumn(
            "expected", F.col("expected") * F.coalesce(factor, F.lit(1.0))
        )
    return series
