"""Tests for sketches against exact results, and for models against holdout or synthetic data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import HOUR, NOON, frame, values
from tillhouse import StarTables, open_tables
from tillhouse.models import anomalies, forecast
from tillhouse.reports import sales
from tillhouse.schema import DATE_PAIR, LOCATION, PRODUCT, RUN_LOG

SEASONAL_FACTORS = [0.6, 0.5, 1.0, 0.9, 0.9, 0.9, 0.8, 0.9, 1.5, 1.0, 1.6, 1.7]


def build_monthly_star(
    spark, amount_fn, num_months: int, lines_per_month: int
) -> StarTables:
    """Build a single-category star schema from January 2021, with each line worth ``amount_fn(month_index)``."""
    rows = [
        (n, date(2021 + n // 12, n % 12 + 1, 15), Decimal(f"{amount_fn(n):.2f}"))
        for n in range(num_months)
    ]
    dates_df = spark.createDataFrame(
        rows, "date_sk bigint, order_date date, sales decimal(18,2)"
    )
    facts_df = dates_df.select(
        "date_sk",
        "sales",
        F.explode(F.array_repeat(F.lit(1), lines_per_month)).alias("product_sk"),
    )
    products_df = spark.createDataFrame(
        [(1, "WORKSHOP")], "product_sk int, category string"
    )
    return StarTables(
        facts_df, {DATE_PAIR: dates_df.drop("sales"), PRODUCT: products_df}
    )


@pytest.mark.parametrize("data_set", ["large", "awkward"])
def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, test_data, data_dirs, data_set
):
    star = StarTables.read(
        open_tables(spark, data_dirs.get(data_set, str(test_data / "sf0.1")))
    )
    amounts = defaultdict(list)
    for region, category, amount in values(
        star.joined(LOCATION, PRODUCT), "region", "category", "sales"
    ):
        amounts[region, category].append(amount)
    estimates = sales.estimate_line_amount_quantiles(star).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        group = amounts[row.region, row.category]
        assert row.line_count == len(group) and row.p50 <= row.p90 <= row.p99
        for name, quantile in sales.QUANTILES.items():
            lower_rank = bisect_left(group, row[name])
            upper_rank = bisect_right(group, row[name])
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.01) * len(group) + 1
                and upper_rank >= (quantile - 0.01) * len(group) - 1
            )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline_on_holdout_year(
    spark, test_data, scale
):
    rows = forecast.backtest(
        StarTables.read(open_tables(spark, str(test_data / scale)))
    ).collect()
    error = sum(abs(row.forecast_sales - float(row.actual_sales)) for row in rows)
    assert error <= 0.9 * float(
        sum(abs(row.baseline_sales - row.actual_sales) for row in rows)
    )
    assert len(rows) == 12 * len({row.category for row in rows})


def test_outlook_extrapolates_trend_and_seasonality(spark):
    def compute_amount(month: int) -> float:
        return 100 * 1.2 ** (month / 12) * SEASONAL_FACTORS[month % 12]

    forecasts = values(
        forecast.outlook(build_monthly_star(spark, compute_amount, 36, 1000)),
        "order_month",
        "forecast_sales",
    )
    assert [month for month, _ in forecasts] == [
        date(2024, month, 1) for month in range(1, 13)
    ]
    assert [predicted for _, predicted in forecasts] == pytest.approx(
        [1000 * compute_amount(month) for month in range(36, 48)], rel=0.02
    )


@pytest.mark.parametrize(
    ("stray_day", "missing"),
    [
        (date(2020, 6, 1), "false"),
        (date(2019, 6, 1), "false"),
        (date(1900, 1, 1), "false"),
        (None, "date_sk BETWEEN 14 AND 19"),
        (None, "product_sk = 2 AND date_sk < 17"),
    ],
    ids=[
        "stray sale last year",
        "stray sale in 2019",
        "stray sale in 1900",
        "closed for months",
        "late category",
    ],
)
def test_forecast_is_robust_to_outlier_dates_and_missing_months(
    spark, stray_day, missing
):
    def compute_amount(month: int) -> float:
        return 100 * 1.2 ** (month / 12) * SEASONAL_FACTORS[month % 12]

    star = build_monthly_star(spark, compute_amount, 48, 1000)
    facts_df = star.facts.union(star.facts.withColumn("product_sk", F.lit(2))).filter(
        f"NOT ({missing})"
    )
    dates_df = star.members[DATE_PAIR]
    if stray_day:
        dates_df = dates_df.union(
            spark.createDataFrame([(-1, stray_day)], dates_df.schema)
        )
        facts_df = facts_df.union(
            spark.createDataFrame([(-1, Decimal(10), 1)], facts_df.schema)
        )
    products_df = spark.createDataFrame(
        [(1, "WORKSHOP"), (2, "DEVICES")], star.members[PRODUCT].schema
    )
    for model, start_month in ((forecast.backtest, 36), (forecast.outlook, 48)):
        forecast_df = model(
            StarTables(facts_df, {DATE_PAIR: dates_df, PRODUCT: products_df})
        ).orderBy("category", "order_month")
        expected = [
            1000 * compute_amount(month)
            for month in range(start_month, start_month + 12)
        ] * 2
        assert [row.forecast_sales for row in forecast_df.collect()] == pytest.approx(
            expected, rel=0.03
        )


def test_holdout_year_does_not_leak_into_forecast(spark):
    def run_backtest(holdout_amount: int) -> list[float]:
        star = build_monthly_star(
            spark, lambda month: 100 + month if month < 24 else holdout_amount, 36, 10
        )
        return values(forecast.backtest(star), "forecast_sales")

    assert run_backtest(1) == run_backtest(9000)


@pytest.mark.parametrize(
    ("months", "amount", "expected"),
    [(12, 5, []), (13, 5, [5.0] * 12), (30, -5, [0.0] * 12)],
)
def test_forecast_handles_short_history_and_negative_sales(
    spark, months, amount, expected
):
    star = build_monthly_star(spark, lambda month: amount, months, 1)
    assert values(forecast.backtest(star), "forecast_sales") == expected


def test_detects_injected_load_anomalies(spark):
    # Synthetic loads for two feeds of very different size, each with 5x the volume by day as by night.
    rng, rows = Random(4), []
    for feed, base_volume in {"kiosk": 100, "flagship": 10_000}.items():
        for hour in range(24 * 20):
            scheduled_at = NOON + hour * HOUR
            volume = round(
                base_volume
                * (5 if 8 <= scheduled_at.hour < 20 else 1)
                * rng.lognormvariate(0, 0.15)
            )
            counts = {
                "rows_read": volume,
                "rows_rejected": sum(rng.random() < 0.01 for _ in range(volume)),
            }
            duration = HOUR / 60 * rng.lognormvariate(0, 0.2)
            timestamps = {
                "scheduled_at": scheduled_at,
                "started_at": scheduled_at,
                "ended_at": scheduled_at + duration,
            }
            rows.append(
                {"run_id": len(rows), "feed": feed, "step": "bronze", "status": "ok"}
                | counts
                | timestamps
            )
    injected = {
        0: {"rows_read": 100},
        14: {"rows_read": 500},
        30: {"rows_read": 0, "rows_rejected": 0},
        500: {"ended_at": rows[500]["started_at"] + HOUR / 6},
        600: {"rows_rejected": rows[600]["rows_read"] // 10},
    }
    for run_id, overrides in injected.items():
        rows[run_id] |= overrides
    rows[40] |= {"ended_at": None, "rows_rejected": None}
    rows.append(rows[0] | {"run_id": -1, "feed": "opened today"})
    log_df = frame(spark, RUN_LOG, rows + rows[:50])
    scored_df = anomalies.score_loads(log_df, anomalies.fit_feed_profiles(log_df))
    flagged = set(values(scored_df.filter("is_anomaly"), "run_id"))
    assert scored_df.count() == len(rows)
    assert (
        set(injected) <= flagged
        and len(flagged) <= len(injected) + 3
        and not flagged & {40, -1}
    )


def test_scores_feed_with_short_history_but_not_unknown_feed(spark):
    defaults = {
        "feed": "new",
        "step": "bronze",
        "status": "ok",
        "rows_read": 100,
        "rows_rejected": 0,
    }
    rows = [
        defaults | {"run_id": hour, "scheduled_at": NOON + hour * HOUR}
        for hour in range(10)
    ]
    rows[8] |= {"rows_read": 1_000_000, "rows_rejected": 1_000_000}
    rows[9] |= {"feed": "unknown"}
    profiles = anomalies.fit_feed_profiles(frame(spark, RUN_LOG, rows[:9]))
    scored_df = anomalies.score_loads(frame(spark, RUN_LOG, rows), profiles)
    assert [flag for _, flag in values(scored_df, "run_id", "is_anomaly")] == [
        False
    ] * 8 + [True, None]
