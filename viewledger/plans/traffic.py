"""Traffic source rankings and monthly traffic mix for each channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
)

from viewledger.functions.measures import (
    chart_share,
    top_label,
    month_start,
    safe_ratio,
    total,
    conditional_sum,
)
from viewledger.operators.rows import filter_valid_dates, filter_not_null
from viewledger.plans.charts import ranked_bars


def traffic_leaders(source_totals_df: DataFrame) -> DataFrame:
    """Return each channel's top traffic source and its share, given one row of ``views`` per channel and source."""
    return (
        source_totals_df.groupBy("channel_id")
        .agg(
            top_label("traffic_source").alias("leader"),
            F.max("views").alias("leader_views"),
            count("*").alias("sources"),
            F.sum("views").alias("total_views"),
        )
        .withColumn("share", chart_share("leader_views", "total_views"))
    )


def traffic_leader_margin(traffic_df: DataFrame) -> DataFrame:
    """Compare each channel's top traffic source with the runner-up."""
    rank_window = Window.partitionBy("channel_id").orderBy("rank")
    leader_views = col("views")
    runner_up_views = col("runner_up_views")
    return (
        ranked_bars(traffic_df, "traffic_source", limit=2)
        .withColumn("runner_up", lead("traffic_source").over(rank_window))
        .withColumn("runner_up_views", lead("views").over(rank_window))
        .filter(col("rank") == 1)
        .select(
            "channel_id",
            col("traffic_source").alias("leader"),
            leader_views.alias("leader_views"),
            "runner_up",
            "runner_up_views",
            safe_ratio(leader_views, runner_up_views).alias("ratio"),
            (
                (leader_views > 0)
                & (leader_views > 2 * coalesce(runner_up_views, lit(0)))
            ).alias("more_than_double"),
        )
    )


def monthly_source_views(traffic_df: DataFrame) -> DataFrame:
    """Aggregate views by channel, month and source, with the timestamp of the latest contributing export."""
    return (
        filter_valid_dates(filter_not_null(traffic_df, "traffic_source"))
        .groupBy("channel_id", month_start("date").alias("month"), "traffic_source")
        .agg(total("views").alias("views"), F.max("exported_at").alias("exported_at"))
    )


def monthly_traffic_mix(traffic_df: DataFrame) -> DataFrame:
    """Return each source's share of a channel's monthly views, alongside its share in the previous month.

    Each monthly total is exploded into its own month and the next. This keeps a row with 0 views
    for a source that drops out, and scans the table once instead of requiring a self-join.
    """
    is_current_month = col("months_ago") == 0
    channel_month_window = Window.partitionBy("channel_id", "month")
    month_over_month_df = (
        monthly_source_views(traffic_df)
        .withColumn("months_ago", explode(lit([0, 1])))
        .groupBy(
            "channel_id",
            add_months("month", "months_ago").alias("month"),
            "traffic_source",
        )
        .agg(
            conditional_sum(is_current_month, "views").alias("views"),
            conditional_sum(~is_current_month, "views").alias("previous_views"),
            bool_or(is_current_month).alias("reported"),
        )
    )
    return (
        month_over_month_df.withColumns(
            {
                "share": safe_ratio("views", F.sum("views").over(channel_month_window)),
                "previous_share": safe_ratio(
                    "previous_views", F.sum("previous_views").over(channel_month_window)
                ),
                "reported": bool_or("reported").over(channel_month_window),
            }
        )
        .filter("reported")
        .drop("previous_views", "reported")
    )
