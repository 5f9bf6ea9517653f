"""Predict daily subscriber gains.

The baseline is daily views times the channel's historical conversion rate. The model scales it by the
day's deviation from the channel's mean percentage viewed, click-through rate and views, with coefficients
fitted across the whole network. The prediction is the median of the count distribution rather than its mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

from viewledger.functions.cells import finite_or_null, number
from viewledger.models.holdout import get_latest_day
from viewledger.operators.regression import fit_ridge
from viewledger.operators.rows import (
    with_pushdown_barrier,
    filter_valid_dates,
    greatest_per_key,
    filter_not_null,
)
from viewledger.sources.storage import materialize

TEST_DAYS = 28

# Daily gains are overdispersed relative to Poisson: for mean m, the variance is modeled as m + DISPERSION * m^2.
DISPERSION = 0.1

_SIGNALS = ("average_percentage_viewed", "impressions_ctr", "views")


def subscriber_gain_model(dates: DataFrame) -> DataFrame:
    """Return actual, baseline and predicted gains for each of the last 28 days, training on earlier days."""
    gains = with_pushdown_barrier(
        dates.filter(col("views") > 0), "gain", number(col("subscribers_gained"))
    )
    valid_gains = filter_valid_dates(filter_not_null(gains, "gain")).select(
        "channel_id", "date", "exported_at", "gain", *_SIGNALS
    )
    daily_gains = materialize(
        greatest_per_key(
            valid_gains, ["channel_id", "date"], ["exported_at", "views", "gain"]
        )
    )
    daily_gains = _with_history_features(
        daily_gains.withColumn(
            "training", datediff(get_latest_day(daily_gains), "date") >= TEST_DAYS
        )
    )

    baseline = col("baseline")
    effect = fit_ridge(
        daily_gains.filter(col("training") & (baseline > 0)),
        [col(f"unusual_{signal}") for signal in _SIGNALS],
        target=col("gain") / baseline - 1,
        weight=baseline / (1 + DISPERSION * baseline),
    )
    mean = baseline * greatest(1 + effect, lit(0.1))
    return daily_gains.filter(~col("training") & baseline.isNotNull()).select(
        "channel_id",
        "date",
        col("gain").alias("actual"),
        baseline,
        _approx_median_count(mean).alias("predicted"),
    )


def _with_history_features(daily_gains: DataFrame) -> DataFrame:
    """Add ``baseline`` and each signal's relative deviation from the channel's training mean, clipped to [-1, 1]."""

    def aggregate_training(agg_func, value: Column) -> Column:
        return agg_func(when(col("training"), value)).over(
            Window.partitionBy("channel_id")
        )

    def build_deviation_expr(signal: str) -> Column:
        value = finite_or_null(col(signal))
        deviation = coalesce(
            try_divide(value, aggregate_training(avg, value)) - 1, lit(0.0)
        )
        return greatest(least(deviation, lit(1.0)), lit(-1.0))

    conversion_rate = aggregate_training(F.sum, col("gain")) / aggregate_training(
        F.sum, col("views")
    )
    features = {f"unusual_{name}": build_deviation_expr(name) for name in _SIGNALS}
    return daily_gains.withColumns(
        {"baseline": col("views") * conversion_rate, **features}
    )


def _approx_median_count(mean: Column) -> Column:
    """Approximate the median of a negative binomial count. A small channel gains no subscribers on most days."""
    return signum(mean) * rint(F.abs(mean) * (1 - DISPERSION / 3) - 1 / 6) + 0.0
