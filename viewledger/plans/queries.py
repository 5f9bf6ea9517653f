"""Report entry points. Each is called as ``report(spark, folder)`` and reads its tables from ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewledger.operators.csv_files import parse_files, one_row_per_file
from viewledger.operators.days import daily_totals
from viewledger.operators.rows import filter_valid_dates
from viewledger.plans import (
    advice,
    audience,
    benchmarks,
    charts,
    episodes,
    files,
    geography,
    headlines,
    quality,
    questions,
    resolution,
    summaries,
    titles,
    traffic,
    trends,
)
from viewledger.sources.tables import Tables


def top_video_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's top ten content rows by views."""
    return questions.top_video_rows(Tables(spark, folder).daily("content"))


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's top ten titles by playlist views."""
    return questions.top_titles(Tables(spark, folder).daily("content"))


def traffic_source_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's views per traffic source."""
    return questions.traffic_source_totals(Tables(spark, folder).daily("traffic"))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's top ten countries by views."""
    return questions.top_countries(Tables(spark, folder).daily("geography"))


def audience_type_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's views per subscription status."""
    return questions.audience_type_views(Tables(spark, folder).daily("subscriptions"))


def daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's daily views, ordered by date."""
    return questions.sum_per_day(Tables(spark, folder).daily("dates"), "views").orderBy(
        "date"
    )


def daily_subscribers_gained(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's daily subscriber gains, ordered by date."""
    return questions.sum_per_day(
        Tables(spark, folder).daily("dates"), "subs_gained"
    ).orderBy("date")


def top_videos_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series for each channel's top episodes chart."""
    return charts.top_videos_series(Tables(spark, folder).daily("content"))


def traffic_share_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series for each channel's traffic sources chart."""
    return charts.traffic_share_series(Tables(spark, folder).daily("traffic"))


def country_share_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series for each channel's top countries chart."""
    tables = Tables(spark, folder)
    return charts.country_share_series(
        tables.daily("geography"), tables.read("country_names")
    )


def daily_views_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's daily views with a peak flag and a moving average over seven reported days."""
    return charts.daily_views_series(Tables(spark, folder).daily("dates"))


def audience_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's subscriber and non-subscriber views, with labels and a headline."""
    return charts.audience_split(Tables(spark, folder).daily("subscriptions"))


def peak_day_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's peak day and its headline."""
    return headlines.peak_days(daily_totals(Tables(spark, folder).daily("dates")))


def leader_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return headlines for each channel's top episode, traffic source and country."""
    series = (
        top_videos_series(spark, folder),
        traffic_share_series(spark, folder),
        country_share_series(spark, folder),
    )
    return headlines.leader_headlines(
        *series, Tables(spark, folder).read("channels")
    ).drop("subtitle")


def chart_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headlines and subtitles for each channel's five charts."""
    tables = Tables(spark, folder)
    series = charts.all_series(tables.all_daily(), tables.read("country_names"))
    return headlines.chart_headlines(series, tables.read("channels"))


def calendar_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's daily views with a moving average over seven calendar days."""
    return trends.calendar_moving_average(Tables(spark, folder).daily("dates"))


def weekly_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's weekly and monthly views and their growth."""
    return trends.weekly_monthly_trends(Tables(spark, folder).daily("dates"))


def weekday_view_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's typical views by day of week."""
    return trends.weekday_view_profile(Tables(spark, folder).daily("dates"))


def release_day_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's views on release days and non-release days."""
    tables = Tables(spark, folder)
    return trends.release_day_lift(tables.daily("dates"), tables.daily("content"))


def view_spikes_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in each channel's daily views and attribute them to a traffic source."""
    tables = Tables(spark, folder)
    return trends.detect_view_spikes_by_source(
        tables.daily("dates"), tables.daily("traffic")
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find each channel's date ranges with no reported view count."""
    return trends.find_reporting_gaps(Tables(spark, folder).daily("dates"))


def monthly_subscribed_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly and cumulative subscriber share of each channel's views."""
    return audience.monthly_subscribed_share(
        Tables(spark, folder).daily("subscriptions")
    )


def subscriber_growth_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's cumulative subscriber gains, in total and per thousand views."""
    return audience.subscriber_growth_curve(Tables(spark, folder).daily("dates"))


def monthly_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's monthly view duration and percentage viewed."""
    return audience.monthly_engagement(Tables(spark, folder).daily("dates"))


def traffic_leader_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's top two traffic sources."""
    return traffic.traffic_leader_margin(Tables(spark, folder).daily("traffic"))


def monthly_traffic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's traffic source shares month over month."""
    return traffic.monthly_traffic_mix(Tables(spark, folder).daily("traffic"))


def attributable_view_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of each channel's monthly views attributed to a known country."""
    tables = Tables(spark, folder)
    return geography.attributable_view_coverage(
        tables.daily("dates"), tables.daily("geography")
    )


def network_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's views and channel counts by month and country, with subtotals."""
    tables = Tables(spark, folder)
    return geography.network_country_rollup(
        tables.daily("geography"), tables.read("country_names")
    )


def episode_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's latest title, publish date and duration."""
    return episodes.episode_catalog(Tables(spark, folder).daily("content"))


def launch_decay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's playlist views per video by days since release."""
    return episodes.launch_decay_curve(Tables(spark, folder).daily("content"))


def episode_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's total views, first-week views, peak date and rank within its channel."""
    return episodes.episode_scorecard(Tables(spark, folder).daily("content"))


def views_by_video_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's playlist views by video duration, in ten-minute bands."""
    return episodes.views_by_video_length(Tables(spark, folder).daily("content"))


def title_topic_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's playlist views per topic word in episode titles."""
    return titles.title_topic_views(Tables(spark, folder).daily("content"))


def video_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's title history with the validity period of each title."""
    return titles.video_title_history(Tables(spark, folder).daily("content"))


def channel_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's percentile rank for views, subscribed share and external traffic share."""
    tables = Tables(spark, folder)
    return benchmarks.channel_benchmarks(
        tables.daily("dates"), tables.daily("subscriptions"), tables.daily("traffic")
    )


def campaign_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's recommendations for growing views, engagement and subscribers, ranked by priority."""
    tables = Tables(spark, folder)
    return advice.campaign_recommendations(
        tables.all_daily(), tables.names().get("country_names")
    )


def export_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each channel's export lag and count of late-arriving rows."""
    tables = Tables(spark, folder)
    return quality.export_freshness(tables.read("channels"), tables.all_daily())


def export_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel and date whose views differ across the dates, traffic and subscriptions exports."""
    tables = Tables(spark, folder)
    return quality.export_reconciliation(
        tables.daily("dates"), tables.daily("traffic"), tables.daily("subscriptions")
    )


def restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize by month how much later exports restated each channel's daily views."""
    return quality.restatement_report(Tables(spark, folder).daily("dates"))


def resolve_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report which source column each logical column resolves to in each processed file, and why."""
    tables = Tables(spark, folder)
    candidates = tables.rules().resolve
    processed_files = one_row_per_file(parse_files(tables.read("processed_files")))
    return resolution.resolution_report(
        resolution.resolved(processed_files, candidates), candidates
    )


def export_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export snapshots whose header differs from the previous snapshot's."""
    return files.export_schema_drift(Tables(spark, folder).read("export_files"))
