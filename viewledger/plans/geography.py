"""Geography reports: views by country and country attribution coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    get,
    grouping_id,
    lit,
    upper,
    when,
)

from viewledger.countries import with_country_label
from viewledger.functions.measures import month_start, safe_ratio, total
from viewledger.operators.rows import filter_valid_dates, filter_not_null
from viewledger.plans.questions import UNKNOWN

# Indexed by Spark's grouping ID for a cube over month and country.
_ROLLUP_LEVELS = ["month_country", "month", "country", "all"]


def attributable_view_coverage(dates: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute the share of each channel's monthly views that the geography export attributes to a country."""
    month = month_start("date").alias("month")
    totals = (
        filter_valid_dates(dates)
        .groupBy("channel_id", month)
        .agg(total("views").alias("total_views"))
    )
    attributed = (
        _aggregate_by_country_month(geography.filter(~col("country").isin("", UNKNOWN)))
        .groupBy("channel_id", "month")
        .agg(
            F.sum("views").alias("attributed_views"),
            count_if("reached").alias("countries"),
        )
    )
    return (
        totals.join(attributed, ["channel_id", "month"], "left")
        .fillna({"attributed_views": 0, "countries": 0})
        .withColumn("coverage", safe_ratio("attributed_views", "total_views"))
    )


def network_country_rollup(geography: DataFrame, country_names: DataFrame) -> DataFrame:
    """Sum views and count channels with views by month and country, including subtotals and the grand total.

    The cube expands each input row into four, so it runs on monthly totals rather than on daily rows.
    """
    cube = (
        _aggregate_by_country_month(filter_not_null(geography, "country"))
        .cube("month", "country")
        .agg(
            get(lit(_ROLLUP_LEVELS), grouping_id().cast("int")).alias("level"),
            F.sum("views").alias("views"),
            count_distinct(when(col("reached"), col("channel_id"))).alias("channels"),
        )
    )
    return with_country_label(cube, country_names).select(
        "level", "month", "country", "label", "views", "channels"
    )


def _aggregate_by_country_month(geography: DataFrame) -> DataFrame:
    return (
        filter_valid_dates(geography)
        .groupBy(
            "channel_id",
            month_start("date").alias("month"),
            upper("country").alias("country"),
        )
        .agg(total("views").alias("views"), bool_or(col("views") > 0).alias("reached"))
    )
