"""Combine the five datasets into a dashboard table with one row per channel and day."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, struct, unix_date, when

from viewledger.datasets import DATASETS
from viewledger.functions.measures import (
    is_subscribed,
    safe_ratio,
    total,
    conditional_sum,
)
from viewledger.operators.days import latest_daily_views
from viewledger.operators.joins import broadcast_if_small
from viewledger.operators.rows import (
    filter_valid_dates,
    greatest_per_key,
    filter_not_null,
    union_by_name,
)
from viewledger.session import get_parallelism
from viewledger.sources.storage import materialize
from viewledger.sources.stored import MAX_TASK_ROWS

_WEEK_KEY = ["channel_id", "week_no"]


def count_rows_per_week(daily_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row ``count`` across all datasets per channel and ``week_no``, which is null for undated rows."""
    channel_dates_df = union_by_name(
        df.select("channel_id", "date") for df in daily_dfs.values()
    )
    return materialize(_with_week_number(channel_dates_df).groupBy(*_WEEK_KEY).count())


def channel_days(
    daily_dfs: Mapping[str, DataFrame], week_counts_df: DataFrame | None = None
) -> DataFrame:
    """Return views, subscriber gain, top video, source and country, and subscribed view share per channel and day.

    Each value comes from its latest export. Values that a dataset does not report for a day are null.

    All steps reuse one shuffle by channel and week. Skewed channels, which have a week too large for one task,
    are first aggregated by label, which takes a second shuffle. ``week_counts_df`` is an optional precomputed
    result of ``count_rows_per_week``.
    """
    # Keep the columns that are constant within an export adjacent, for better shuffle compression.
    labelled_df = union_by_name(
        filter_not_null(df, label_col).selectExpr(
            "channel_id",
            "exported_at",
            f"'{name}' AS dataset",
            f"{label_col} AS label",
            "date",
            "views",
        )
        for name, df in daily_dfs.items()
        if (label_col := DATASETS[name].label)
    )
    week_counts_df = filter_not_null(
        count_rows_per_week(daily_dfs) if week_counts_df is None else week_counts_df,
        "week_no",
    )
    is_oversized = col("count") > MAX_TASK_ROWS
    row_count, oversized_week_count = week_counts_df.agg(
        total("count"), count_if(is_oversized)
    ).first()
    num_partitions = max(
        get_parallelism(week_counts_df.sparkSession),
        math.ceil(row_count / MAX_TASK_ROWS),
    )
    if not oversized_week_count:
        return _combine_datasets(labelled_df, daily_dfs["dates"], num_partitions)

    skewed_channels_df = broadcast_if_small(
        week_counts_df.filter(is_oversized).select("channel_id")
    )

    def filter_by_skew(join_type: str) -> list[DataFrame]:
        return [
            df.join(skewed_channels_df, "channel_id", join_type)
            for df in (labelled_df, daily_dfs["dates"])
        ]

    return union_by_name(
        [
            _combine_datasets(*filter_by_skew("left_anti"), num_partitions),
            _combine_datasets(*filter_by_skew("left_semi")),
        ]
    )


def _with_week_number(df: DataFrame) -> DataFrame:
    """Add ``week_no``, aligned with the seven-day buckets used by ``latest_daily_views``."""
    return df.select(floor(unix_date("date") / 7).alias("week_no"), "*")


def _combine_datasets(
    labelled_df: DataFrame, dates_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate the datasets to one row per channel and day.

    If ``num_partitions`` is given, repartition by channel and week first. Every grouping includes
    those keys, so no further shuffle is needed.
    """
    labelled_df, dates_df = (
        _with_week_number(filter_valid_dates(df)) for df in (labelled_df, dates_df)
    )
    if num_partitions:
        labelled_df, dates_df = (
            df.repartition(num_partitions, *_WEEK_KEY) for df in (labelled_df, dates_df)
        )
    day_key = [*_WEEK_KEY, "date"]
    order_cols = ["exported_at", "views", "subs_gained"]
    totals_df = greatest_per_key(
        dates_df.select(*day_key, *order_cols), day_key, order_cols
    )
    label_views_df = latest_daily_views(labelled_df, [*_WEEK_KEY, "dataset", "label"])

    def get_dataset_views(dataset: str) -> Column:
        return when(col("dataset") == dataset, col("views"))

    def get_top_label(dataset: str) -> Column:
        return F.min(
            when(get_dataset_views(dataset) > 0, struct(-col("views"), "label"))
        )["label"]

    subscribed_views = conditional_sum(
        is_subscribed(col("label")), get_dataset_views("subscriptions")
    )
    return (
        union_by_name([label_views_df, totals_df.withColumn("dataset", lit("dates"))])
        .groupBy(*day_key)
        .agg(
            F.max(get_dataset_views("dates")).alias("views"),
            F.max("subs_gained").alias("subs_gained"),
            F.sum(get_dataset_views("content")).alias("playlist_views"),
            get_top_label("content").alias("top_video_id"),
            get_top_label("traffic").alias("top_source"),
            get_top_label("geography").alias("top_country"),
            safe_ratio(
                subscribed_views, F.sum(get_dataset_views("subscriptions"))
            ).alias("subscribed_share"),
        )
        .drop("week_no")
    )
