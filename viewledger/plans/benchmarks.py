"""Benchmark each channel against all channels in the network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewledger.functions.measures import is_subscribed, safe_ratio, conditional_sum
from viewledger.operators.ranking import with_percentile
from viewledger.operators.rows import filter_valid_dates, filter_not_null, union_by_name

EXTERNAL_SOURCE = "External"


def channel_benchmarks(
    dates_df: DataFrame, subscriptions_df: DataFrame, traffic_df: DataFrame
) -> DataFrame:
    """Return views, subscribed share and external share per channel, each with its percentile and network median."""
    is_subscriber = is_subscribed(col("audience_type"))
    is_external = col("traffic_source") == EXTERNAL_SOURCE
    metrics_df = union_by_name(
        [
            _aggregate_metric("views", dates_df, F.sum("views").cast("double")),
            _aggregate_metric(
                "subscribed_share",
                filter_not_null(subscriptions_df, "audience_type"),
                _view_share(is_subscriber),
            ),
            _aggregate_metric(
                "external_share",
                filter_not_null(traffic_df, "traffic_source"),
                _view_share(is_external),
            ),
        ]
    )
    return with_percentile(
        filter_not_null(metrics_df, "value"), "metric", "value"
    ).select(
        "metric",
        "channel_id",
        "value",
        "percentile",
        col("median").alias("network_median"),
    )


def _aggregate_metric(metric_name: str, df: DataFrame, agg_expr: Column) -> DataFrame:
    return (
        filter_valid_dates(filter_not_null(df, "views"))
        .groupBy(lit(metric_name).alias("metric"), "channel_id")
        .agg(agg_expr.alias("value"))
    )


def _view_share(condition: Column) -> Column:
    return safe_ratio(conditional_sum(condition, "views"), F.sum("views"))
