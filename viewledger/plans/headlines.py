"""Chart headlines and subtitles, generated from each chart's data series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, format_string, lit, min_by

from viewledger.functions.labels import (
    day_label,
    percent_label,
    concat_text,
    short_title,
    format_thousands,
)
from viewledger.functions.measures import peak_with_date
from viewledger.operators.rows import union_by_name
from viewledger.plans.charts import MOVING_AVERAGE_DAYS

INSIGHTS = ("episode", "traffic", "country", "peak", "audience")


def peak_days(daily_views: DataFrame) -> DataFrame:
    """Return each channel's peak day, breaking ties by earliest date. Expects one row per channel and day."""
    peak_views = col("best.value")
    peak_date = col("best.date")
    return (
        daily_views.groupBy("channel_id")
        .agg(peak_with_date("views").alias("best"))
        .select(
            "channel_id",
            peak_date.alias("peak_date"),
            peak_views.alias("peak_views"),
            concat_text(
                "Daily views peaked at ",
                format_thousands(peak_views),
                " on ",
                day_label(peak_date),
            ).alias("headline"),
        )
    )


def leader_headlines(
    top_videos: DataFrame,
    traffic: DataFrame,
    countries: DataFrame,
    channels: DataFrame | None = None,
) -> DataFrame:
    """Build headlines and subtitles for the three bar charts. ``channels`` supplies the channel display names."""
    is_top_ranked = col("rank") == 1
    share_label = percent_label(col("share"))
    top_source = traffic.filter(is_top_ranked)
    channel_label = lit("all")
    if channels is not None:
        top_source = top_source.join(channels, "channel_id", "left")
        channel_label = coalesce("channel_name", channel_label)
    top_country = countries.groupBy("channel_id").agg(
        *(
            min_by(name, "rank").alias(name)
            for name in ("label", "share", "countries_reported")
        ),
        count("*").alias("shown"),
    )
    return union_by_name(
        [
            _select_insight(
                top_videos.filter(is_top_ranked),
                "episode",
                concat_text(short_title(col("title")), " leads playlist-sourced views"),
                "Top episodes by views that came from playlists",
            ),
            _select_insight(
                top_source,
                "traffic",
                concat_text(
                    col("traffic_source"),
                    " traffic drives ",
                    share_label,
                    " of ",
                    channel_label,
                    " views",
                ),
                "Views by traffic source",
            ),
            _select_insight(
                top_country,
                "country",
                concat_text(
                    col("label"),
                    " accounts for ",
                    share_label,
                    " of attributable views",
                ),
                format_string(
                    "Views by viewer country  ·  top %d of %d reported",
                    "shown",
                    "countries_reported",
                ),
            ),
        ]
    )


def chart_headlines(
    series: Mapping[str, DataFrame], channels: DataFrame | None = None
) -> DataFrame:
    """Build headlines and subtitles for all five charts from the result of ``charts.all_series``."""
    subscribed = series["audience_split"].filter(col("segment") == "Subscribed")
    return union_by_name(
        [
            leader_headlines(
                series["top_videos"],
                series["traffic_sources"],
                series["top_countries"],
                channels,
            ),
            _select_insight(
                peak_days(series["daily_views"]),
                "peak",
                col("headline"),
                f"Total daily views with {MOVING_AVERAGE_DAYS}-day moving average",
            ),
            _select_insight(
                subscribed, "audience", col("headline"), "View share by audience type"
            ),
        ]
    )


def _select_insight(
    df: DataFrame, name: str, headline: Column, subtitle: Column | str
) -> DataFrame:
    return df.select(
        "channel_id",
        lit(name).alias("insight"),
        headline.alias("headline"),
        lit(subtitle).alias("subtitle"),
    )
