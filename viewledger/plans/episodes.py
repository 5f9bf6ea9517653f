"""Episode performance reports. Videos are keyed by ``channel_id`` and ``video_id``; views are playlist views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    expr,
    lit,
    struct,
    unix_date,
    when,
)

from viewledger.functions.cells import named_day
from viewledger.functions.labels import short_title
from viewledger.functions.measures import peak_with_date, safe_ratio, total
from viewledger.operators.days import SUM_VIEWS_EXPR, explode_to_days, group_into_weeks
from viewledger.operators.ranking import (
    frequency_distribution,
    distribution_median,
    descending_order,
    with_running_totals,
)
from viewledger.operators.rows import (
    with_pushdown_barrier,
    filter_valid_dates,
    filter_not_null,
)

VIDEO_KEY = ("channel_id", "video_id")
FIRST_WEEK_DAYS = 7
BAND_MINUTES = 10


def release_days(content: DataFrame) -> DataFrame:
    """Return one row per channel and publish ``date``, with ``released`` set to true."""
    publish_times = content.select("channel_id", "video_publish_time").distinct()
    publish_dates = publish_times.select(
        "channel_id", named_day(col("video_publish_time")).alias("date")
    )
    return (
        filter_valid_dates(publish_dates).distinct().withColumn("released", lit(True))
    )


def views_by_age(content: DataFrame) -> DataFrame:
    """Sum each video's ``views`` by ``age_days``, the days from a row's publish date to its report date."""
    with_age = with_pushdown_barrier(
        filter_not_null(content, "video_id", "views"),
        "age_days",
        datediff("date", "published"),
    )
    weeks = group_into_weeks(
        with_age.filter(col("age_days") >= 0),
        VIDEO_KEY,
        col("age_days"),
        SUM_VIEWS_EXPR,
    )
    return explode_to_days(weeks, "views").withColumnRenamed("day", "age_days")


def video_weeks(content: DataFrame, agg_expr: str) -> DataFrame:
    """Bucket rows with ``group_into_weeks`` and add each video's earliest ``published`` date.

    Rows without a video ID, a valid date or a view count are excluded.
    """
    valid_rows = filter_valid_dates(filter_not_null(content, "video_id", "views"))
    weeks = group_into_weeks(
        valid_rows,
        VIDEO_KEY,
        unix_date("date"),
        agg_expr,
        F.min("published").alias("published"),
    )
    return weeks.withColumn(
        "published", F.min("published").over(Window.partitionBy(*VIDEO_KEY))
    )


def episode_catalog(content: DataFrame) -> DataFrame:
    """Return one row per video with its latest non-null title, publish date and duration across exports."""
    versions = (
        filter_not_null(content, "video_id")
        .groupBy(*VIDEO_KEY, "title", "video_publish_time", "duration")
        .agg(F.max("exported_at").alias("exported_at"))
        .withColumn("published", named_day(col("video_publish_time")))
    )
    latest_non_null = (
        F.max(when(col(name).isNotNull(), struct("exported_at", name)))[name].alias(
            name
        )
        for name in ("title", "published", "duration")
    )
    return (
        versions.groupBy(*VIDEO_KEY)
        .agg(*latest_non_null)
        .select(
            *VIDEO_KEY,
            "title",
            short_title(col("title")).alias("short_title"),
            "published",
            "duration",
        )
    )


def launch_decay_curve(content: DataFrame) -> DataFrame:
    """Compute each channel's views per video by age in days, both absolute and relative to release day."""
    views_per_video = col("views_per_video")
    launch_baseline = F.max(when(col("age_days") == 0, views_per_video)).over(
        Window.partitionBy("channel_id")
    )
    return (
        views_by_age(content)
        .groupBy("channel_id", "age_days")
        .agg(count("*").alias("videos"), F.sum("views").alias("views"))
        .withColumn("views_per_video", col("views") / col("videos"))
        .withColumn("relative_to_launch", safe_ratio(views_per_video, launch_baseline))
    )


def episode_scorecard(content: DataFrame) -> DataFrame:
    """Return each video's total views, first-week views and peak date, with its rank and share in the channel."""
    week_start_age = col("week") - unix_date("published")
    peak_views = array_max("days")
    first_week = F.filter(
        "days",
        lambda _, index: (week_start_age + index).between(0, FIRST_WEEK_DAYS - 1),
    )
    peak_date = date_from_unix_date(
        col("week") + array_position("days", peak_views).cast("int") - 1
    )
    videos = (
        video_weeks(content, SUM_VIEWS_EXPR)
        .withColumns({"best": peak_views, "date": peak_date})
        .groupBy(*VIDEO_KEY, "published")
        .agg(
            F.sum(_array_sum(col("days"))).alias("views"),
            when(col("published").isNotNull(), F.sum(_array_sum(first_week))).alias(
                "first_week_views"
            ),
            peak_with_date("best")["date"].alias("peak_date"),
        )
    )
    ranked_videos = with_running_totals(
        videos,
        ["channel_id"],
        descending_order("views", "video_id"),
        {"videos": lit(1), "views": col("views")},
    )
    return ranked_videos.select(
        *VIDEO_KEY,
        "views",
        "published",
        "first_week_views",
        "peak_date",
        col("running_videos").cast("int").alias("rank"),
        safe_ratio("views", "total_views").alias("share"),
        safe_ratio("running_views", "total_views").alias("cumulative_share"),
    )


def views_by_video_length(
    content: DataFrame, band_minutes: int = BAND_MINUTES
) -> DataFrame:
    """Compute the video count, total views and exact median views per channel and duration band."""
    band_key = ["channel_id", "band_minutes"]
    videos = (
        filter_not_null(content, "video_id")
        .groupBy(*VIDEO_KEY)
        .agg(F.max("duration").alias("seconds"), total("views").alias("views"))
        .filter(col("seconds") >= 0)
        .withColumn(
            "band_minutes", expr(f"seconds div {band_minutes * 60}") * band_minutes
        )
    )
    return (
        frequency_distribution(videos, band_key, "views")
        .groupBy(*band_key)
        .agg(
            F.sum("frequency").alias("videos"),
            F.sum(col("views") * col("frequency")).alias("views"),
            distribution_median("views").alias("median_views"),
        )
    )


def _array_sum(views: Column) -> Column:
    return aggregate(
        views, lit(0).cast("bigint"), lambda acc, x: acc + coalesce(x, lit(0))
    )
