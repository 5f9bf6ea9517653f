"""Approximate aggregations with known error, for networks where exact results would shuffle too much data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    xxhash64,
)

from viewledger.functions.measures import month_start, total
from viewledger.operators.heavy_hitters import heavy_hitters
from viewledger.operators.ranking import descending_order, with_rank
from viewledger.operators.rows import filter_valid_dates, filter_not_null
from viewledger.plans.questions import TOP_N

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (50, 90, 99)
RANK_ERROR = 0.0005
TITLE_COUNTERS = 100_000


def approx_watched_videos(content: DataFrame) -> DataFrame:
    """Return the approximate distinct count of watched videos and their exact views, per month and overall ('all').

    Each row is added only to its month's sketch; 'all' is the union of the monthly sketches.
    """
    monthly_sketches = (
        filter_valid_dates(
            filter_not_null(content, "video_id").filter(col("views") > 0)
        )
        .groupBy(month_start("date").alias("month"))
        .agg(
            hll_sketch_agg(xxhash64("video_id"), SKETCH_BITS).alias("videos"),
            F.sum("views").alias("views"),
        )
    )
    overall = monthly_sketches.agg(lit("all"), hll_union_agg("videos"), total("views"))
    periods = monthly_sketches.selectExpr(
        "left(string(month), 7) AS period", "videos", "views"
    ).union(overall)
    # Union each sketch with itself, because an unmerged sketch's estimate depends on row order.
    return periods.withColumn(
        "videos", hll_sketch_estimate(hll_union("videos", "videos"))
    )


def approx_daily_view_quantiles(dates: DataFrame) -> DataFrame:
    """Estimate percentiles of each month's reported view counts, with a relative rank error within ``RANK_ERROR``."""
    quantiles = percentile_approx(
        "views", [percentile / 100 for percentile in PERCENTILES], round(1 / RANK_ERROR)
    )
    return (
        filter_valid_dates(filter_not_null(dates, "views"))
        .groupBy(month_start("date").alias("month"))
        .agg(count("*").alias("observations"), quantiles.alias("quantiles"))
        .select(
            "month", "observations", posexplode("quantiles").alias("index", "views")
        )
        .select(
            "month",
            get(lit(list(PERCENTILES)), "index").alias("percentile"),
            "observations",
            "views",
        )
    )


def approx_top_titles(
    content: DataFrame, limit: int = TOP_N, counters: int = TITLE_COUNTERS
) -> DataFrame:
    """Return the most viewed titles. Estimates undercount by at most total views / ``counters`` and never overcount."""
    watched = filter_not_null(content, "title").filter(col("views") > 0)
    top_titles = with_rank(
        heavy_hitters(watched, "title", "views", counters),
        (),
        descending_order("views", "title"),
        limit,
    )
    return top_titles.select("title", "rank", col("views").alias("estimated_views"))
