"""Ranked recommendations for each channel, based on its strengths and weaknesses.

Each topic is one metric per channel. Metrics have different units, so they are compared by percent
rank: a topic's ``priority`` is the share of other channels in which it is less pronounced.
Strengths are always reported; a weakness is reported only if it is worse than the network median.
Low view counts produce noisy metrics, so for ranking a metric is shrunk towards that median, more so with fewer views.
Taking a maximum adds selection bias, so the best episode's lead is normalized by the lead expected for the episode count.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_format,
    datediff,
    format_number,
    greatest,
    lit,
    log,
    percentile_approx,
    printf,
    trim,
    upper,
    when,
)

from viewledger.countries import with_country_label
from viewledger.functions.cells import finite_or_null, number
from viewledger.functions.labels import short_title
from viewledger.functions.measures import (
    latest_value,
    top_label,
    safe_ratio,
    conditional_sum,
    weighted_mean,
)
from viewledger.operators.days import latest_daily_views
from viewledger.operators.ranking import descending_order, with_rank, with_percentile
from viewledger.operators.rows import (
    with_pushdown_barrier,
    filter_valid_dates,
    filter_not_null,
    create_literal_df,
    union_by_name,
)
from viewledger.plans.charts import audience_totals
from viewledger.plans.episodes import FIRST_WEEK_DAYS, VIDEO_KEY
from viewledger.plans.questions import UNKNOWN
from viewledger.sources.storage import materialize


class Topic(NamedTuple):
    """A recommendation topic and its message templates.

    In ``finding`` and ``advice``, %1$s is the subject, %2$s the channel's value and %3$s the network median.
    """

    topic: str
    goal: str
    is_strength: bool
    finding: str
    advice: str


TOPICS = (
    Topic(
        "episode",
        "views",
        True,
        "'%1$s' has %2$s times the first-week playlist views of the average episode (network median %3$s)",
        "Make a follow-up to '%1$s' and open playlists with it",
    ),
    Topic(
        "traffic",
        "views",
        True,
        "%1$s brings %2$s%% of views (network median for the first source %3$s%%)",
        "Promote new episodes through %1$s first, and build up a second source",
    ),
    Topic(
        "country",
        "views",
        True,
        "%1$s accounts for %2$s%% of attributable views (network median for the first country %3$s%%)",
        "Choose release hours, captions and guests for viewers in %1$s",
    ),
    Topic(
        "weekday",
        "views",
        True,
        "%1$s brings %2$s times the views of the average weekday (network median %3$s)",
        "Release episodes in time for %1$s",
    ),
    Topic(
        "click_through",
        "engagement",
        False,
        "%2$s%% of impressions lead to a click (network median %3$s%%)",
        "Test other thumbnails and titles",
    ),
    Topic(
        "retention",
        "engagement",
        False,
        "Viewers watch %2$s%% of a video (network median %3$s%%)",
        "Shorten introductions and add chapters",
    ),
    Topic(
        "audience",
        "subscribers",
        False,
        "Subscribers bring %2$s%% of views (network median %3$s%%)",
        "Give viewers a reason to return: a fixed schedule and a preview of the next episode",
    ),
    Topic(
        "conversion",
        "subscribers",
        False,
        "A thousand views bring %2$s subscribers (network median %3$s)",
        "Ask viewers to subscribe early in each episode and on its end card",
    ),
)

# Minimum number of reported days for a weekday's mean to be meaningful.
MIN_DAYS_PER_WEEKDAY = 2
# A metric based on this many views is shrunk halfway towards the network median.
PRIOR_VIEWS = 1000

_EULER_GAMMA = 0.5772156649015329


def campaign_recommendations(
    daily_dfs: Mapping[str, DataFrame], country_names_df: DataFrame | None
) -> DataFrame:
    """Return each channel's recommendations ranked by priority, with the supporting findings and metrics."""
    audience_df = audience_totals(daily_dfs["subscriptions"]).withColumn(
        "evidence", col("total_views")
    )
    metrics_df = union_by_name(
        [
            _best_episode(daily_dfs["content"]),
            *_top_share_metrics(daily_dfs, country_names_df),
            _best_weekday_metric(daily_dfs["dates"]),
            _engagement_metrics(daily_dfs["dates"]),
            _select_metric(
                audience_df,
                "audience",
                100 * safe_ratio("subscribed_views", "total_views"),
            ),
        ]
    )
    schema = (
        "topic string, goal string, is_strength boolean, finding string, advice string"
    )
    topics_df = broadcast(create_literal_df(metrics_df.sparkSession, TOPICS, schema))
    sign = when(
        col("topic").isin([topic.topic for topic in TOPICS if topic.is_strength]), 1
    ).otherwise(-1)
    metrics_df = materialize(
        filter_not_null(metrics_df, "value").withColumn(
            "views", greatest("evidence", lit(0))
        )
    )
    metrics_df = metrics_df.withColumn("score", coalesce("score", "value"))
    medians_df = metrics_df.groupBy("topic").agg(
        percentile_approx("value", 0.5).alias("network_median"),
        percentile_approx("score", 0.5).alias("median_score"),
    )
    credibility_weight = col("views") / (col("views") + PRIOR_VIEWS)
    weighted_deviation = (
        sign * credibility_weight * (col("score") - col("median_score"))
    )
    recommendations_df = (
        with_percentile(
            metrics_df.join(broadcast(medians_df), "topic").withColumn(
                "degree", weighted_deviation
            ),
            "topic",
            "degree",
        )
        .join(topics_df, "topic")
        .filter(col("is_strength") | (col("degree") > 0))
        .withColumnRenamed("percentile", "priority")
    )
    format_args = (
        col("subject"),
        format_number("value", 1),
        format_number("network_median", 1),
    )
    return with_rank(
        recommendations_df, ["channel_id"], descending_order("priority", "topic")
    ).select(
        "channel_id",
        "rank",
        "goal",
        "topic",
        "priority",
        "value",
        "network_median",
        "views",
        printf("finding", *format_args).alias("finding"),
        printf("advice", *format_args).alias("advice"),
    )


def _best_episode(content_df: DataFrame) -> DataFrame:
    """Compute each channel's ratio of maximum to mean first-week views, with a ``score`` adjusted for episode count."""
    age_days = datediff("date", "published")
    episodes_df = (
        with_pushdown_barrier(
            filter_not_null(content_df, "video_id", "title", "views"), "age", age_days
        )
        .filter(col("age").between(0, FIRST_WEEK_DAYS - 1) & (col("title") != ""))
        .groupBy(*VIDEO_KEY)
        .agg(
            F.sum("views").alias("views"),
            F.max("age").alias("age"),
            latest_value("title"),
        )
        .toDF(*VIDEO_KEY, "views", "age", "title")
        .filter((col("age") == FIRST_WEEK_DAYS - 1) & (col("views") >= 0))
    )
    best_episode_df = (
        episodes_df.groupBy("channel_id")
        .agg(
            top_label("title").alias("title"),
            safe_ratio(F.max("views"), avg("views")).alias("index"),
            count("*").alias("episodes"),
            _evidence_views(),
        )
        .filter(col("index") > 1)
    )
    score = col("index") / _expected_max_to_mean_ratio(col("episodes"))
    return _select_metric(
        best_episode_df, "episode", col("index"), short_title(col("title")), score
    )


def _expected_max_to_mean_ratio(sample_size: Column) -> Column:
    """Return the expected ratio of the maximum to the mean of ``sample_size`` exponential draws.

    This is the harmonic number, which the series approximates to within 0.0005 for two or more draws.
    """
    return (
        log(sample_size)
        + _EULER_GAMMA
        + 1 / (2 * sample_size)
        - 1 / (12 * F.pow(sample_size, 2))
    )


def _top_share_metrics(
    daily_dfs: Mapping[str, DataFrame], country_names_df: DataFrame | None
) -> list[DataFrame]:
    """Compute the percentage of views from each channel's top traffic source and top country."""

    def compute_top_share(df: DataFrame, label_col: str) -> DataFrame:
        return (
            df.filter(~col(label_col).isin("", UNKNOWN, UNKNOWN.upper()))
            .groupBy("channel_id", label_col)
            .agg(F.sum("views").alias("views"))
            .filter(col("views") > 0)
            .groupBy("channel_id")
            .agg(
                top_label(label_col).alias(label_col),
                (100 * F.max("views") / F.sum("views")).alias("percent"),
                _evidence_views(),
            )
        )

    top_country_df = compute_top_share(
        daily_dfs["geography"].withColumn("country", upper(trim("country"))), "country"
    )
    return [
        _select_metric(
            compute_top_share(daily_dfs["traffic"], "traffic_source"),
            "traffic",
            col("percent"),
            col("traffic_source"),
        ),
        _select_metric(
            with_country_label(top_country_df, country_names_df),
            "country",
            col("percent"),
            col("label"),
        ),
    ]


def _best_weekday_metric(dates_df: DataFrame) -> DataFrame:
    best_weekday_df = (
        latest_daily_views(filter_not_null(dates_df, "views"))
        .groupBy("channel_id", date_format("date", "EEEE").alias("weekday"))
        .agg(
            avg("views").alias("views"),
            F.sum("views").alias("total"),
            count("*").alias("days"),
        )
        .filter(col("days") >= MIN_DAYS_PER_WEEKDAY)
        .groupBy("channel_id")
        .agg(
            top_label("weekday").alias("weekday"),
            safe_ratio(F.max("views"), avg("views")).alias("index"),
            count("*").alias("weekdays"),
            F.sum("total").alias("evidence"),
        )
        .filter(col("weekdays") == 7)
    )
    return _select_metric(best_weekday_df, "weekday", col("index"), col("weekday"))


def _engagement_metrics(dates_df: DataFrame) -> DataFrame:
    """Compute click-through, retention and conversion in one pass. Conversion is null without subscriber counts."""
    subscribers_gained = number(col("subscribers_gained"))
    metrics = {
        "click_through": avg(finite_or_null(col("impressions_ctr"))),
        "retention": weighted_mean(
            finite_or_null(col("average_percentage_viewed")), "views"
        ),
        "conversion": 1000
        * safe_ratio(
            F.sum(subscribers_gained),
            conditional_sum(subscribers_gained.isNotNull(), "views"),
        ),
    }
    agg_exprs = (expr.alias(name) for name, expr in metrics.items())
    channel_metrics_df = (
        filter_valid_dates(dates_df)
        .groupBy("channel_id")
        .agg(*agg_exprs, _evidence_views())
    )
    return channel_metrics_df.unpivot(
        ["channel_id", "evidence"], list(metrics), "topic", "value"
    )


def _evidence_views() -> Column:
    return F.sum("views").alias("evidence")


def _select_metric(
    df: DataFrame,
    topic: str,
    value: Column,
    subject: Column | str = "",
    score: Column | None = None,
) -> DataFrame:
    """Project to the common metric schema. ``value`` is displayed, and also used for ranking unless ``score`` is given."""
    metric_cols = (
        lit(topic).alias("topic"),
        value.alias("value"),
        lit(subject).alias("subject"),
    )
    return df.select(
        "channel_id",
        *metric_cols,
        col("evidence").cast("bigint"),
        lit(score).alias("score"),
    )
