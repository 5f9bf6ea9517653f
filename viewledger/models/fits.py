"""Descriptive regressions for video view decay and the features associated with daily channel views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    lit,
    log,
    log1p,
    regr_intercept,
    regr_slope,
    weekday,
)

from viewledger.functions.cells import finite_or_null
from viewledger.operators.regression import fit_fixed_effects
from viewledger.operators.rows import filter_valid_dates, create_literal_df
from viewledger.plans.episodes import VIDEO_KEY, release_days, views_by_age

MIN_POINTS = 3


def launch_decay_fit(content: DataFrame) -> DataFrame:
    """Fit a power law per video, estimating release-day views and the fraction retained when its age doubles."""
    log_views = log("views")
    log_age = log1p("age_days")
    return (
        views_by_age(content)
        .filter(col("views") > 0)
        .groupBy(*VIDEO_KEY)
        .agg(
            count("*").alias("points"),
            exp(regr_intercept(log_views, log_age)).alias("launch_views"),
            F.pow(2.0, regr_slope(log_views, log_age)).alias("kept_per_doubling"),
        )
        .filter(col("points") >= MIN_POINTS)
    )


def fit_view_factors(dates: DataFrame, content: DataFrame) -> DataFrame:
    """Estimate the multiplicative effect of a one-unit increase in each feature on a channel's daily views.

    Uses channel fixed effects, so only within-channel variation counts. All factors are null if features are collinear.
    """
    features = {
        "impressions_ctr": col("impressions_ctr"),
        "average_percentage_viewed": col("average_percentage_viewed"),
        "weekend": weekday("date") >= 5,
        "release_day": col("released").isNotNull(),
    }
    has_finite_metrics = (
        finite_or_null(col("impressions_ctr")).isNotNull()
        & finite_or_null(col("average_percentage_viewed")).isNotNull()
    )
    # Give each side of the join its own shuffle so that adaptive query execution can split a skewed day.
    releases = release_days(content).hint("rebalance")
    daily_metrics = filter_valid_dates(
        dates.filter((col("views") > 0) & has_finite_metrics)
    ).join(releases, ["channel_id", "date"], "left")
    coefficients, num_observations = fit_fixed_effects(
        daily_metrics, "channel_id", list(features.values()), log("views")
    )
    coefficient_rows = zip(features, coefficients or [None] * len(features))
    return create_literal_df(
        dates.sparkSession, coefficient_rows, "feature string, coefficient double"
    ).select(
        "feature",
        exp("coefficient").alias("factor"),
        lit(num_observations).cast("bigint").alias("observations"),
    )
