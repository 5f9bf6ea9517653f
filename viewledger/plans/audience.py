"""Audience reports: subscribed view share, subscriber growth and engagement per channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from viewledger.functions.cells import clock_seconds, finite_or_null
from viewledger.functions.measures import month_start, safe_ratio, total, weighted_mean
from viewledger.operators.rows import filter_valid_dates
from viewledger.plans.charts import audience_totals


def monthly_subscribed_share(subscriptions_df: DataFrame) -> DataFrame:
    """Compute the monthly and cumulative share of each channel's views that come from subscribers."""
    return audience_totals(
        filter_valid_dates(subscriptions_df), month_start("date").alias("month")
    ).withColumns(
        {
            "share": safe_ratio("subscribed_views", "total_views"),
            "share_to_date": safe_ratio(
                _cumulative_sum("subscribed_views", "month"),
                _cumulative_sum("total_views", "month"),
            ),
        }
    )


def subscriber_growth_curve(dates_df: DataFrame) -> DataFrame:
    """Compute each channel's daily and cumulative subscriber gain, and the gain per 1,000 views to date."""
    return (
        filter_valid_dates(dates_df)
        .groupBy("channel_id", "date")
        .agg(F.sum("subs_gained").alias("subs_gained"), total("views").alias("views"))
        .withColumns(
            {
                "subs_to_date": _cumulative_sum("subs_gained", "date"),
                "views_to_date": _cumulative_sum("views", "date"),
            }
        )
        .withColumn(
            "subs_per_1000_views",
            safe_ratio(1000 * col("subs_to_date"), "views_to_date"),
        )
        .drop("views")
    )


def monthly_engagement(dates_df: DataFrame) -> DataFrame:
    """Compute watch time, saves and the mean duration, percentage viewed and click-through rate per channel and month.

    Duration and percentage viewed are per-view metrics, so days are weighted by views. Impressions are
    not exported, so the click-through rate is an unweighted mean.
    """
    return (
        filter_valid_dates(dates_df)
        .withColumn("view_seconds", clock_seconds(col("average_view_duration")))
        .groupBy("channel_id", month_start("date").alias("month"))
        .agg(
            total("views").alias("views"),
            total(finite_or_null(col("watch_time_hours"))).alias("watch_hours"),
            total("playlist_saves").alias("playlist_saves"),
            weighted_mean("view_seconds", "views").alias("avg_view_seconds"),
            weighted_mean(
                finite_or_null(col("average_percentage_viewed")), "views"
            ).alias("avg_percentage_viewed"),
            avg(finite_or_null(col("impressions_ctr"))).alias("mean_ctr"),
        )
    )


def _cumulative_sum(value_col: str, period_col: str) -> Column:
    running_window = (
        Window.partitionBy("channel_id")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(running_window)
