"""Daily view trends per channel: period growth, weekday profiles, release-day lift and spikes.

All window functions here run on data pre-aggregated to channel-day grain or coarser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    median,
    row_number,
    size,
    struct,
    unix_date,
    weekday,
    when,
)

from viewledger.functions.measures import (
    month_start,
    safe_ratio,
    conditional_sum,
    week_start,
)
from viewledger.operators.days import daily_totals
from viewledger.operators.rows import (
    filter_valid_dates,
    explode_literals,
    filter_not_null,
)
from viewledger.plans.charts import MOVING_AVERAGE_DAYS
from viewledger.plans.episodes import release_days

BASELINE_DAYS = 7
SPIKE_FACTOR = 2


def calendar_moving_average(
    dates_df: DataFrame, window_days: int = MOVING_AVERAGE_DAYS
) -> DataFrame:
    """Average views over the reported days in the last ``window_days`` calendar days; gaps do not extend the window."""
    rolling_window = (
        Window.partitionBy("channel_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_totals(dates_df).withColumns(
        {
            "days_in_window": count("*").over(rolling_window).cast("int"),
            "rolling_7": avg("views").over(rolling_window),
        }
    )


def weekly_monthly_trends(dates_df: DataFrame) -> DataFrame:
    """Aggregate weekly and monthly views per channel, with growth over the previous calendar period."""
    is_weekly = col("grain") == "week"
    period_start = col("period_start")
    periods_df = (
        explode_literals(daily_totals(dates_df), "grain", ["week", "month"])
        .withColumn(
            "period_start",
            when(is_weekly, week_start("date")).otherwise(month_start("date")),
        )
        .groupBy("channel_id", "grain", "period_start")
        .agg(F.sum("views").alias("views"), count("*").cast("int").alias("days"))
    )
    period_window = Window.partitionBy("channel_id", "grain").orderBy("period_start")
    previous_period_start = when(is_weekly, date_sub(period_start, 7)).otherwise(
        add_months(period_start, -1)
    )
    return periods_df.withColumn(
        "previous_views",
        when(
            lag(period_start).over(period_window) == previous_period_start,
            lag("views").over(period_window),
        ),
    ).withColumn(
        "growth", safe_ratio(col("views") - col("previous_views"), "previous_views")
    )


def weekday_view_profile(dates_df: DataFrame) -> DataFrame:
    """Return mean and median views per channel and weekday (1 is Monday), and the mean relative to its daily average."""
    channel_window = Window.partitionBy("channel_id")
    weekdays_df = (
        daily_totals(dates_df)
        .groupBy("channel_id", (weekday("date") + 1).alias("weekday"))
        .agg(
            count("*").alias("days"),
            F.sum("views").alias("views"),
            median("views").alias("median_views"),
        )
    )
    weekday_mean = col("views") / col("days")
    channel_mean = F.sum("views").over(channel_window) / F.sum("days").over(
        channel_window
    )
    return weekdays_df.select(
        "channel_id",
        "weekday",
        "days",
        weekday_mean.alias("mean_views"),
        "median_views",
        safe_ratio(weekday_mean, channel_mean).alias("weekday_index"),
    )


def release_day_lift(dates_df: DataFrame, content_df: DataFrame) -> DataFrame:
    """Compare each channel's mean views on video release days with its mean on other days."""
    is_release_day = col("released").isNotNull()
    return (
        daily_totals(dates_df)
        .join(release_days(content_df), ["channel_id", "date"], "left")
        .groupBy("channel_id")
        .agg(
            count_if(is_release_day).alias("release_days"),
            count_if(~is_release_day).alias("other_days"),
            avg(when(is_release_day, col("views"))).alias("release_mean"),
            avg(when(~is_release_day, col("views"))).alias("other_mean"),
        )
        .withColumn("lift", safe_ratio("release_mean", "other_mean"))
    )


def detect_view_spikes_by_source(
    dates_df: DataFrame, traffic_df: DataFrame
) -> DataFrame:
    """Find days with over twice the mean views of the previous seven reported days, and the source that grew most.

    Each spike is joined only to the traffic for that day and its seven baseline days. Comparisons
    multiply by the number of baseline days instead of dividing, to stay in integer arithmetic.
    """
    spike_cols = ["channel_id", "spike_date", "spike_views", "baseline_views"]
    baseline_window = (
        Window.partitionBy("channel_id").orderBy("date").rowsBetween(-BASELINE_DAYS, -1)
    )
    spike_days_df = (
        daily_totals(dates_df)
        .withColumns(
            {
                "baseline_views": F.sum("views").over(baseline_window),
                "earlier": collect_list("date").over(baseline_window),
            }
        )
        .filter((size("earlier") == BASELINE_DAYS) & (col("baseline_views") > 0))
        .filter(col("views") * BASELINE_DAYS > col("baseline_views") * SPIKE_FACTOR)
        .withColumnsRenamed({"date": "spike_date", "views": "spike_views"})
        .select(
            *spike_cols,
            explode(array_append("earlier", col("spike_date"))).alias("date"),
        )
    )
    daily_source_views_df = daily_totals(
        filter_not_null(traffic_df, "traffic_source"), ["channel_id", "traffic_source"]
    )
    is_spike_day = col("date") == col("spike_date")
    spike_sources_df = (
        spike_days_df.join(daily_source_views_df, ["channel_id", "date"], "left")
        .groupBy(*spike_cols, "traffic_source")
        .agg(
            F.sum(when(is_spike_day, col("views"))).alias("views"),
            conditional_sum(~is_spike_day, "views").alias("usual"),
        )
    )
    negated_increase = col("usual") - col("views") * BASELINE_DAYS
    candidate = when(
        col("views").isNotNull(), struct(negated_increase, "traffic_source", "views")
    )
    return (
        spike_sources_df.groupBy(*spike_cols)
        .agg(F.min(candidate).alias("top"))
        .select(
            "channel_id",
            col("spike_date").alias("date"),
            col("spike_views").alias("views"),
            (col("baseline_views") / BASELINE_DAYS).alias("baseline"),
            col("top.traffic_source").alias("top_source"),
            col("top.views").alias("source_views"),
        )
    )


def find_reporting_gaps(dates_df: DataFrame) -> DataFrame:
    """Find gaps between days that have a view count; ``blank_days`` counts gap days delivered with only null views."""
    date_window = Window.partitionBy("channel_id").orderBy("date")
    reported_days_df = (
        filter_valid_dates(dates_df)
        .groupBy("channel_id", "date")
        .agg(count("views").alias("counts"))
        .withColumn("delivered", row_number().over(date_window))
        .filter(col("counts") > 0)
    )
    previous_date = lag("date").over(date_window)
    return reported_days_df.select(
        "channel_id",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", previous_date) - 1).alias("days"),
        (col("delivered") - lag("delivered").over(date_window) - 1).alias("blank_days"),
    ).filter(col("days") > 0)
