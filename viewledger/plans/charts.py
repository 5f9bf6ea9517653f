"""Data series for each channel's five charts, including labels and highlight flags.

Rows with a null label are filtered out because charts show no bar for them.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    lower,
    min_by,
    struct,
    try_divide,
    when,
)

from viewledger.countries import with_country_label
from viewledger.functions.labels import (
    percent_label,
    concat_text,
    value_label,
    capitalize_acronyms,
    format_thousands,
)
from viewledger.functions.measures import (
    chart_share,
    is_subscribed,
    peak_with_date,
    total,
    conditional_sum,
)
from viewledger.operators.days import daily_totals
from viewledger.operators.ranking import descending_order, with_rank
from viewledger.operators.rows import filter_not_null
from viewledger.plans.questions import TOP_N, audience_type_views

MOVING_AVERAGE_DAYS = 7


def ranked_bars(df: DataFrame, label_col: str, limit: int | None = None) -> DataFrame:
    """Rank each channel's labels by total ``views``, descending. Labels with only null views total 0."""
    bars = (
        filter_not_null(df, label_col)
        .groupBy("channel_id", label_col)
        .agg(total("views").alias("views"))
    )
    return with_rank(bars, ["channel_id"], descending_order("views", label_col), limit)


def top_videos_series(content: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return each channel's top titles by playlist views, excluding titles with only null views."""
    return ranked_bars(filter_not_null(content, "views"), "title", limit).select(
        "channel_id",
        "rank",
        "title",
        capitalize_acronyms(col("title")).alias("label"),
        "views",
        value_label(col("views")).alias("value_label"),
        _is_top_label("title"),
    )


def traffic_share_series(traffic: DataFrame) -> DataFrame:
    """Return each channel's traffic sources with their views and share of the channel total."""
    return ranked_bars(traffic, "traffic_source").select(
        "channel_id",
        "rank",
        "traffic_source",
        "views",
        chart_share("views", _over_channel_window(F.sum("views"))).alias("share"),
        value_label(col("views")).alias("value_label"),
        _is_top_label("traffic_source"),
    )


def country_share_series(
    geography: DataFrame,
    country_names: DataFrame | None,
    limit: int = TOP_N,
    share_of: Literal["shown", "all"] = "shown",
) -> DataFrame:
    """Return each channel's top countries with their display names and share of views.

    ``share_of`` selects the denominator: the countries shown, or all of the channel's countries.
    """
    is_shown = col("rank") <= limit
    denominator = F.sum(
        {"shown": when(is_shown, col("views")), "all": col("views")}[share_of]
    )
    bars = ranked_bars(geography, "country").withColumns(
        {
            "share": chart_share("views", _over_channel_window(denominator)),
            "countries_reported": _over_channel_window(count("*")),
        }
    )
    return with_country_label(bars.filter(is_shown), country_names).select(
        "channel_id",
        "rank",
        "country",
        "label",
        "views",
        "share",
        "countries_reported",
        _is_top_label("label"),
    )


def daily_views_series(
    dates: DataFrame, window_size: int = MOVING_AVERAGE_DAYS
) -> DataFrame:
    """Return each channel's daily views with a peak flag and a moving average over ``window_size`` reported days."""
    date_window = Window.partitionBy("channel_id").orderBy("date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_views = daily_totals(dates).withColumns(
        {
            "rolling_7": avg("views").over(date_window.rowsBetween(1 - window_size, 0)),
            "is_peak": col("date")
            == peak_with_date("views").over(unbounded_window)["date"],
        }
    )
    return daily_views.select(
        "channel_id",
        "date",
        "views",
        "rolling_7",
        value_label(col("rolling_7")).alias("rolling_label"),
        "is_peak",
    )


def audience_totals(subscriptions: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate ``total_views`` and ``subscribed_views`` by channel and any additional ``group_keys``."""
    return (
        filter_not_null(subscriptions, "audience_type", "views")
        .groupBy("channel_id", *group_keys)
        .agg(
            F.sum("views").alias("total_views"),
            conditional_sum(is_subscribed(col("audience_type")), "views").alias(
                "subscribed_views"
            ),
        )
    )


def audience_split(subscriptions: DataFrame) -> DataFrame:
    """Return a subscriber row and a non-subscriber row for each channel that has views."""
    subscribed_views = col("subscribed_views")
    total_views = col("total_views")
    share = try_divide(subscribed_views, total_views)
    segments = array(
        *(
            struct(
                lit(name).alias("segment"),
                views.alias("views"),
                segment_share.alias("share"),
            )
            for name, views, segment_share in (
                ("Subscribed", subscribed_views, share),
                ("Not subscribed", total_views - subscribed_views, 1 - share),
            )
        )
    )
    headline = concat_text(
        "Subscribers contribute ",
        percent_label(share),
        " of views — non-subs drive ",
        percent_label(1 - share),
    )
    label = concat_text(
        col("segment"),
        "  ·  ",
        percent_label(col("share")),
        "   (",
        format_thousands(col("views")),
        " views)",
    )
    return (
        audience_totals(subscriptions)
        .filter(total_views > 0)
        .select("channel_id", inline(segments), headline.alias("headline"))
        .select(
            "channel_id", "segment", "views", "share", label.alias("label"), "headline"
        )
    )


def all_series(
    datasets: Mapping[str, DataFrame], country_names: DataFrame | None
) -> dict[str, DataFrame]:
    """Build all five chart series from the datasets, keyed by chart name."""
    return {
        "top_videos": top_videos_series(datasets["content"]),
        "traffic_sources": traffic_share_series(datasets["traffic"]),
        "top_countries": country_share_series(datasets["geography"], country_names),
        "daily_views": daily_views_series(datasets["dates"]),
        "audience_split": audience_split(datasets["subscriptions"]),
    }


def subscriber_breakdown(subscriptions: DataFrame) -> DataFrame:
    """Sum views by channel and raw subscription status. A status with only null views sums to null."""
    totals = audience_type_views(
        filter_not_null(subscriptions, "audience_type"), ["channel_id"]
    )
    return totals.withColumnRenamed("audience_type", "subscription_status")


def _over_channel_window(agg_expr: Column) -> Column:
    return agg_expr.over(Window.partitionBy("channel_id"))


def _is_top_label(label_col: str) -> Column:
    """Flag a bar for highlighting if its label matches the top-ranked label, ignoring case."""
    return (
        lower(label_col) == lower(_over_channel_window(min_by(label_col, "rank")))
    ).alias("is_leader")
