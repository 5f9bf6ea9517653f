"""Predict a new episode's views in weeks two to four from its first week.

The baseline multiplies first-week views by one global factor. The model adjusts this for the decay
rate during the first week, since an episode that retains its audience early tends to keep doing so.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    datediff,
    expm1,
    get,
    greatest,
    lit,
    log1p,
    try_divide,
    unix_date,
)

from viewledger.functions.measures import conditional_sum
from viewledger.models.holdout import get_latest_day
from viewledger.operators.days import LATEST_VIEWS_EXPR, explode_to_days
from viewledger.operators.regression import fit_ridge
from viewledger.plans.episodes import FIRST_WEEK_DAYS, VIDEO_KEY, video_weeks
from viewledger.sources.storage import materialize

OBSERVED_DAYS = 28
# Videos published at least this many days before the last reported day are used for training.
TRAINING_AGE_DAYS = 56


def episode_outlook(content: DataFrame) -> DataFrame:
    """Return actual, baseline and predicted views in weeks two to four for recent videos with four full weeks."""
    videos = materialize(_build_launch_features(content))
    is_training = (
        datediff(get_latest_day(videos, "last_day"), "published") >= TRAINING_AGE_DAYS
    )
    complete_videos = videos.filter(col("days") == OBSERVED_DAYS)
    training = complete_videos.filter(is_training)
    holdout = complete_videos.filter(~is_training)

    factor = training.agg(
        coalesce(try_divide(F.sum("actual"), F.sum("first_week")), lit(1.0))
    ).first()[0]
    baseline = col("first_week") * factor
    features = [lit(1.0), log1p("first_week"), col("slope")]
    correction = fit_ridge(
        training, features, log1p("actual") - log1p(baseline), penalty=0.1
    )
    predicted = greatest(baseline + (baseline + 1) * expm1(correction), lit(0.0))
    return holdout.select(
        *VIDEO_KEY,
        "first_week",
        "actual",
        baseline.alias("baseline"),
        predicted.alias("predicted"),
    )


def _build_launch_features(content: DataFrame) -> DataFrame:
    """Return one feature row per video. ``slope`` comes from regressing log views on log age over the first week."""
    log_ages = np.log1p(np.arange(FIRST_WEEK_DAYS))
    centered = log_ages - log_ages.mean()
    slope_weights = lit((centered / (centered @ centered)).tolist())
    age = col("day") - unix_date("published")
    return (
        explode_to_days(
            video_weeks(content.filter(col("views") >= 0), LATEST_VIEWS_EXPR), "latest"
        )
        .withColumn("views", col("latest.views"))
        .groupBy(*VIDEO_KEY, "published")
        .agg(
            date_from_unix_date(F.max("day")).alias("last_day"),
            count_if(age.between(0, OBSERVED_DAYS - 1)).alias("days"),
            conditional_sum(age.between(0, FIRST_WEEK_DAYS - 1), "views").alias(
                "first_week"
            ),
            conditional_sum(
                age.between(FIRST_WEEK_DAYS, OBSERVED_DAYS - 1), "views"
            ).alias("actual"),
            F.sum(get(slope_weights, age) * log1p("views")).alias("slope"),
        )
    )
