"""Entry points for the estimates and models. Each runs on a folder of tables as ``model(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewledger.models import (
    day_effects,
    families,
    fits,
    forecast,
    outlook,
    segments,
    sketches,
    subscribers,
)
from viewledger.sources.tables import Tables


def approx_watched_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct videos watched, per month and overall."""
    return sketches.approx_watched_videos(Tables(spark, folder).daily("content"))


def approx_daily_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of daily channel views per month."""
    return sketches.approx_daily_view_quantiles(Tables(spark, folder).daily("dates"))


def approx_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the network's ten most viewed titles."""
    return sketches.approx_top_titles(Tables(spark, folder).daily("content"))


def video_title_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's family of renamed and re-uploaded versions, with the family's total views."""
    return families.video_title_families(Tables(spark, folder).daily("content"))


def expected_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's daily views with the views expected from channel and day fixed effects."""
    return day_effects.expected_daily_views(Tables(spark, folder).daily("dates"))


def traffic_mix_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster channels into four segments with similar traffic sources."""
    return segments.traffic_mix_segments(Tables(spark, folder).daily("traffic"))


def launch_decay_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each video's release-day views and decay rate."""
    return fits.launch_decay_fit(Tables(spark, folder).daily("content"))


def view_drivers_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress log daily views on click-through rate, percentage viewed, weekends and release days."""
    tables = Tables(spark, folder)
    return fits.fit_view_factors(tables.daily("dates"), tables.daily("content"))


def daily_views_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each channel's forecast against the last week's actual views, training on earlier weeks."""
    return forecast.backtest(Tables(spark, folder).daily("dates"))


def next_week_views(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each channel's views for the seven days after the last reported day."""
    return forecast.forecast_next_week(Tables(spark, folder).daily("dates"))


def subscriber_gain_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and actual subscriber gains for each recent day."""
    return subscribers.subscriber_gain_model(Tables(spark, folder).daily("dates"))


def episode_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent episode's views in weeks two to four from its first week, alongside the actual views."""
    return outlook.episode_outlook(Tables(spark, folder).daily("content"))
