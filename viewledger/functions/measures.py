"""Aggregations, ratios and date helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    lower,
    struct,
    trunc,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)

# Exports are weekly, so a row is late if it arrives more than this many days after its report date.
ON_TIME_DAYS = 7

_SECONDS_PER_DAY = 86_400


def total(values: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def conditional_sum(condition: Column, values: Column | str) -> Column:
    """Sum the values of rows that match a condition, returning 0 if there are none."""
    return total(when(condition, _column(values)))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(_column(denominator) > 0, try_divide(numerator, denominator))


def weighted_mean(values: Column | str, weights: Column | str) -> Column:
    """Compute a group's weighted mean over rows with a non-null value and a positive weight."""
    weight = when(
        _column(values).isNotNull() & (_column(weights) > 0),
        _column(weights).cast("double"),
    )
    return F.sum(_column(values) * weight) / F.sum(weight)


def chart_share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, treating a zero denominator as 1 because every chart bar needs a value."""
    return coalesce(
        try_divide(numerator, denominator), _column(numerator).cast("double")
    )


def mentions_subscription(status: Column) -> Column:
    """Whether an audience label contains 'sub' in any case, which 'Not subscribed' does too."""
    return lower(status).contains("sub")


def is_subscribed(status: Column) -> Column:
    """Check whether an audience label contains 'sub' but not 'not' (case-insensitive)."""
    return mentions_subscription(status) & ~lower(status).contains("not")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def export_delay_days(report_date: Column | str, exported_at: Column | str) -> Column:
    """Return the number of days from the report date to the UTC export date."""
    return datediff(to_utc_date(exported_at), report_date)


def latest_value(value_col: str) -> Column:
    """Return a group's value from the latest export. Ties resolve to the largest value, with nulls sorting lowest."""
    return F.max(struct("exported_at", value_col))[value_col]


def peak_with_date(value_col: str, date_col: str = "date") -> Column:
    """Return a struct with a group's maximum ``value`` and the earliest ``date`` on which it occurs."""
    sort_key = struct(
        F.col(value_col).alias("value"),
        (-unix_date(date_col)).alias("earliness"),
        F.col(date_col).alias("date"),
    )
    return F.max(sort_key)


def top_label(
    label_col: str, value_col: str = "views", over: WindowSpec | None = None
) -> Column:
    """Return the label with the largest value in a group or window. Ties resolve to the smallest label."""
    top_row = F.min(struct(-F.col(value_col), label_col))
    return (top_row if over is None else top_row.over(over))[label_col]


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
