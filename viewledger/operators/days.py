"""Aggregate daily rows to one per key and day.

The result has at most one row per key and calendar day, so a window partitioned by key stays small
regardless of how many input rows that key had.

A key rarely has two rows for the same day, so map-side aggregation by day would not reduce the data.
Exports cover a week at a time, so packing seven daily aggregates into one row shuffles far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    posexplode,
    unix_date,
)

from viewledger.operators.rows import filter_valid_dates, filter_not_null

# Aggregates for ``group_into_weeks``: total daily views, and a struct with the latest export's maximum ``views``.
SUM_VIEWS_EXPR = "sum(views)"
LATEST_VIEWS_EXPR = "max(struct(exported_at, views))"


def group_into_weeks(
    df: DataFrame,
    group_cols: Sequence[str],
    day_index: Column,
    daily_agg: str,
    *weekly_aggs: Column,
) -> DataFrame:
    """Return one row per key and ``week``, with the seven daily SQL aggregates in a ``days`` array.

    ``day_index`` is an integer day offset, and ``week`` is the offset of the week's first day.
    """
    daily_values = array(
        *(
            expr(f"{daily_agg} FILTER (WHERE _weekday = {weekday})")
            for weekday in range(7)
        )
    )
    weekday_df = df.withColumn("_weekday", pmod(day_index, lit(7)))
    return weekday_df.groupBy(
        *group_cols, (day_index - col("_weekday")).alias("week")
    ).agg(daily_values.alias("days"), *weekly_aggs)


def explode_to_days(weekly_df: DataFrame, output_col: str) -> DataFrame:
    """Explode weeks into one row per ``day``, with the aggregate in ``output_col``, dropping null aggregates."""
    daily_df = weekly_df.select(
        "*", posexplode("days").alias("day", output_col)
    ).filter(f"{output_col} IS NOT NULL")
    return daily_df.withColumn("day", expr("week + day")).drop("week", "days")


def daily_totals(
    df: DataFrame, group_cols: Sequence[str] = ("channel_id",)
) -> DataFrame:
    """Sum ``views`` per key and ``date``, ignoring rows with a null date or view count."""
    daily_df = explode_to_days(
        group_into_weeks(
            filter_valid_dates(filter_not_null(df, "views")),
            group_cols,
            unix_date("date"),
            SUM_VIEWS_EXPR,
        ),
        "views",
    )
    return daily_df.select(
        *group_cols, date_from_unix_date("day").alias("date"), "views"
    )


def latest_daily_views(
    df: DataFrame, group_cols: Sequence[str] = ("channel_id",)
) -> DataFrame:
    """Return the latest export's ``views`` per key and ``date``. Ties go to the largest value, with nulls lowest."""
    daily_df = explode_to_days(
        group_into_weeks(
            filter_valid_dates(df), group_cols, unix_date("date"), LATEST_VIEWS_EXPR
        ),
        "latest",
    )
    return daily_df.select(
        *group_cols, date_from_unix_date("day").alias("date"), "latest.views"
    )
