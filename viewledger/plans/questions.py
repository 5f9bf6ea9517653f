"""Core campaign aggregations: views by content, traffic source, country, audience type and date.

These follow SQL null semantics: null labels form their own group, and a group with only null views sums to null.
They accept warehouse tables or daily rows, and aggregate across the network or by ``group_keys`` if given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewledger.operators.ranking import descending_order, with_rank
from viewledger.operators.rows import filter_valid_dates, union_by_name

TOP_N = 10
UNKNOWN = "Unknown"


def rank_label_totals(
    df: DataFrame,
    label_col: str,
    measure: str = "views",
    group_keys: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Sum a measure per label and rank the totals in descending order."""
    totals = df.groupBy(*group_keys, label_col).agg(F.sum(measure).alias(measure))
    return with_rank(
        totals, group_keys, descending_order(measure, label_col), limit
    ).select(*group_keys, "rank", label_col, measure)


def top_video_rows(content: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top rows by views. Rows are not aggregated, so a video may appear for multiple days."""
    video_rows = content.select("video_id", "title", "views").fillna("")
    return with_rank(
        video_rows, (), descending_order("views", "video_id", "title"), limit
    ).select("rank", *video_rows.columns)


def top_titles(
    content: DataFrame, group_keys: Sequence[str] = (), limit: int = TOP_N
) -> DataFrame:
    """Return the top titles by playlist views."""
    return rank_label_totals(
        content, "title", "views", group_keys, limit
    ).withColumnRenamed("views", "playlist_views")


def traffic_source_totals(
    traffic: DataFrame, group_keys: Sequence[str] = (), merge_unknown: bool = False
) -> DataFrame:
    """Sum views per traffic source.

    Null sources are labeled 'Unknown'; ``merge_unknown`` merges them with any existing 'Unknown' group.
    """
    return _totals_with_unknown(
        traffic, "traffic_source", group_keys, None, merge_unknown
    )


def top_countries(
    geography: DataFrame,
    group_keys: Sequence[str] = (),
    limit: int = TOP_N,
    merge_unknown: bool = False,
) -> DataFrame:
    """Return the top countries by views, handling nulls as in ``traffic_source_totals``."""
    return _totals_with_unknown(geography, "country", group_keys, limit, merge_unknown)


def audience_type_views(
    subscriptions: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum views per subscription status."""
    return rank_label_totals(subscriptions, "audience_type", "views", group_keys)


def sum_per_day(
    dates: DataFrame, measure: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum a measure (``views`` or ``subs_gained``) per day."""
    return (
        filter_valid_dates(dates)
        .groupBy(*group_keys, "date")
        .agg(F.sum(measure).alias(measure))
    )


def channel_answers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the five campaign aggregations per channel and union the results as ranked labels with their views."""
    group_keys = ["channel_id"]
    daily_views = with_rank(
        sum_per_day(tables["dates"], "views", group_keys), group_keys, [col("date")]
    )
    results = {
        "traffic": traffic_source_totals(tables["traffic"], group_keys),
        "titles": top_titles(tables["content"], group_keys),
        "countries": top_countries(tables["geography"], group_keys),
        "audience": audience_type_views(tables["subscriptions"], group_keys),
        "daily": daily_views.select(
            *group_keys, "rank", col("date").cast("string"), "views"
        ),
    }
    return union_by_name(
        df.toDF(*group_keys, "rank", "label", "total_views").select(
            *group_keys, lit(question).alias("question"), "rank", "label", "total_views"
        )
        for question, df in results.items()
    )


def _totals_with_unknown(
    df: DataFrame,
    label_col: str,
    group_keys: Sequence[str],
    limit: int | None,
    merge_unknown: bool,
) -> DataFrame:
    input_df = df.fillna({label_col: UNKNOWN}) if merge_unknown else df
    totals = rank_label_totals(input_df, label_col, "views", group_keys, limit)
    return totals.withColumnRenamed("views", "total_views").fillna({label_col: UNKNOWN})
