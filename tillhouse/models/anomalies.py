"""Anomaly detection for Bronze loads, using a baseline profile per feed.

Baselines use medians and quartiles so that past outliers do not mask new ones. When history is sparse, hourly estimates
shrink towards the feed's, and feed estimates towards the pooled estimate for all feeds, so every load can be scored.
Scores are in standard deviations; volume and duration are compared on a log scale.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.joins import join_skewed
from tillhouse.reports.monitoring import get_attempts, duration_seconds
from tillhouse.scratch import materialize

ALERT_THRESHOLD = 3.5
# Weight of the pooled prior, as an equivalent number of loads from a single feed.
PRIOR_LOADS = 10
# Standard deviation assumed before any load has been observed.
PRIOR_SPREAD = 0.25
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def fit_feed_profiles(run_log: DataFrame) -> DataFrame:
    """Fit one profile per feed: baseline hourly volume, duration and reject rate, and volume and duration variances."""
    loads = materialize(_get_successful_loads(run_log)).frame
    medians = materialize(_compute_feed_medians(loads)).frame
    # The median of n loads has pi / 2n of their variance: residual variance is that much lower in sample, higher out.
    bias_correction = F.sqrt(1 + math.pi / F.col("loads_per_hour"))
    residuals = join_skewed(loads, medians, ["feed"]).select(
        "feed",
        ((F.log1p("rows_read") - _expected_volume()) * bias_correction).alias("volume"),
        (F.log1p("seconds") - F.col("duration")).alias("duration"),
        safe_divide("rows_rejected", "rows_read").alias("rejects"),
    )

    def build_estimates(
        volume_prior: float, duration_prior: float, reject_rate_prior: float
    ) -> list[Column]:
        return [
            _shrink_to_prior(
                _robust_variance("volume"), F.count("volume"), volume_prior
            ).alias("volume_variance"),
            _shrink_to_prior(
                _robust_variance("duration"), F.count("duration"), duration_prior
            ).alias("duration_variance"),
            _shrink_to_prior(
                F.avg("rejects"), F.count("rejects"), reject_rate_prior
            ).alias("usual_reject_rate"),
        ]

    pooled_priors = residuals.agg(
        *build_estimates(PRIOR_SPREAD**2, PRIOR_SPREAD**2, 0.0)
    ).first()
    return medians.join(
        residuals.groupBy("feed").agg(*build_estimates(*pooled_priors)), "feed"
    )


def score_loads(
    run_log: DataFrame, profiles: DataFrame, alert_threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Score each successful Bronze attempt against its feed's profile.

    A load is an anomaly if it is unusually large or small, unusually slow, or rejects unusually many rows. For feeds
    without a profile, the scores and ``is_anomaly`` are null.
    """
    # Rejects are rare events; the Anscombe transform gives a Poisson count roughly unit variance whatever its mean.
    observed, expected = (
        2 * F.sqrt(count + 3 / 8)
        for count in (
            F.col("rows_rejected"),
            F.col("rows_read") * F.col("usual_reject_rate"),
        )
    )
    scored = join_skewed(
        _get_successful_loads(run_log), profiles, ["feed"], "left"
    ).select(
        "run_id",
        "feed",
        "load_id",
        "scheduled_at",
        "rows_read",
        F.expm1(_expected_volume()).alias("usual_rows"),
        ((F.log1p("rows_read") - _expected_volume()) / F.sqrt("volume_variance")).alias(
            "volume_score"
        ),
        "seconds",
        F.expm1("duration").alias("usual_seconds"),
        ((F.log1p("seconds") - F.col("duration")) / F.sqrt("duration_variance")).alias(
            "duration_score"
        ),
        safe_divide("rows_rejected", "rows_read").alias("reject_rate"),
        "usual_reject_rate",
        (observed - expected).alias("reject_score"),
    )
    max_score = F.greatest(F.abs("volume_score"), "duration_score", "reject_score")
    return scored.withColumn("is_anomaly", max_score > alert_threshold)


def _get_successful_loads(run_log: DataFrame) -> DataFrame:
    successful = run_log.filter(
        "step = 'bronze' AND status = 'ok' AND rows_read IS NOT NULL"
    )
    seconds = duration_seconds().alias("seconds")
    return get_attempts(
        successful,
        "feed",
        "load_id",
        "scheduled_at",
        "rows_read",
        "rows_rejected",
        seconds,
    )


def _compute_feed_medians(loads: DataFrame) -> DataFrame:
    """Return each feed's median log ``volume`` and ``duration``, and an ``hourly_volume`` map of up to 24 entries."""
    median_volume, median_duration = (
        F.percentile_approx(F.log1p(name), 0.5) for name in ("rows_read", "seconds")
    )
    by_feed = loads.groupBy("feed").agg(
        median_volume.alias("volume"), median_duration.alias("duration")
    )
    hour = F.hour("scheduled_at").alias("hour")
    by_hour = loads.groupBy("feed", hour).agg(
        median_volume.alias("own"), F.count("*").alias("n")
    )
    # Shrink towards the feed median by 1/n, since a single load cannot establish an hourly baseline.
    entry = F.struct(
        "hour", F.col("own") + (F.col("volume") - F.col("own")) / F.col("n")
    )
    hourly_volume = F.map_from_entries(F.collect_list(entry)).alias("hourly_volume")
    return (
        by_hour.join(by_feed, "feed")
        .groupBy(*by_feed.columns)
        .agg(hourly_volume, F.avg("n").alias("loads_per_hour"))
    )


def _expected_volume() -> Column:
    return F.coalesce(
        F.try_element_at("hourly_volume", F.hour("scheduled_at")), "volume"
    )


def _robust_variance(column: str) -> Column:
    quartiles = F.percentile_approx(column, [0.25, 0.75])
    return ((quartiles[1] - quartiles[0]) / _IQR_PER_STDDEV) ** 2


def _shrink_to_prior(estimate: Column, load_count: Column, prior: float) -> Column:
    return (load_count * F.zeroifnull(estimate) + PRIOR_LOADS * prior) / (
        load_count + PRIOR_LOADS
    )
