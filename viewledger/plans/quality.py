"""Data quality checks on the daily tables: invalid rows, freshness, restatements and reconciliation.

``daily_tables`` maps dataset names to their daily DataFrames, as returned by ``Tables.all_daily``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from viewledger.datasets import DATASETS
from viewledger.functions.measures import (
    ON_TIME_DAYS,
    export_delay_days,
    latest_value,
    month_start,
    total,
    conditional_sum,
)
from viewledger.operators.days import latest_daily_views
from viewledger.operators.joins import make_key_filter
from viewledger.operators.rows import (
    filter_valid_dates,
    explode_literals,
    filter_not_null,
    union_by_name,
)
from viewledger.sources.storage import materialize
from viewledger.sources.tables import drop_derived_columns

_TABLE_CHANNEL_KEY = ("table_name", "channel_id")
_QUALITY_FLAGS = ("undated", "null_labels", "null_views", "negative_views")


def compute_quality_counts(daily_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Precompute ``quality_counts`` so that ``daily_row_quality`` and ``undated_rows`` need not rescan the tables.

    The first pass shuffles only row hashes to find the few candidate duplicates. The second counts rows and
    quality flags per table and channel, with a separate group for each ``repeated_row`` and each ``undated_row``.
    """
    flagged_tables = [
        _with_quality_flags(dataset, df) for dataset, df in daily_tables.items()
    ]
    duplicate_hashes = materialize(
        union_by_name(flagged_tables)
        .groupBy("row_hash")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    flag_candidates = make_key_filter(duplicate_hashes, mark="repeated")
    return materialize(
        union_by_name(
            _aggregate_quality_counts(flag_candidates(df)) for df in flagged_tables
        )
    )


def daily_row_quality(
    daily_tables: Mapping[str, DataFrame], quality_counts: DataFrame | None = None
) -> DataFrame:
    """Count null dates, null labels, null views, negative views and exact duplicates per table and channel."""
    quality_counts = (
        compute_quality_counts(daily_tables)
        if quality_counts is None
        else quality_counts
    )
    count_exprs = (total(name).alias(name) for name in ("row_count", *_QUALITY_FLAGS))
    return quality_counts.groupBy(*_TABLE_CHANNEL_KEY).agg(
        *count_exprs, _count_duplicates().alias("repeats")
    )


def undated_rows(
    daily_tables: Mapping[str, DataFrame], quality_counts: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose ``report_date`` is not a valid date, with their table name."""
    if quality_counts is not None:
        copies = explode(array_repeat(lit(True), col("undated").cast("int")))
        return quality_counts.withColumn("copy", copies).select(
            "table_name", "undated_row.*"
        )
    return union_by_name(
        drop_derived_columns(df.filter(col("date").isNull())).select(
            _table_name(dataset), "*"
        )
        for dataset, df in daily_tables.items()
    )


def export_freshness(
    channels: DataFrame, daily_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report the lag behind the network's latest date and late-arrival metrics per listed channel and table."""
    delay = export_delay_days("date", "exported_at")
    freshness_stats = materialize(
        union_by_name(
            filter_valid_dates(df).select(
                "channel_id", _table_name(dataset), "date", "exported_at"
            )
            for dataset, df in daily_tables.items()
        )
        .groupBy("channel_id", "table_name")
        .agg(
            F.max("date").alias("last_day"),
            F.max("exported_at").alias("last_exported_at"),
            F.max(delay).alias("max_delay"),
            count_if(delay > ON_TIME_DAYS).alias("late_rows"),
        )
    )
    latest_day_per_table = freshness_stats.groupBy("table_name").agg(
        F.max("last_day").alias("network_day")
    )
    return (
        explode_literals(
            channels.select("channel_id"),
            "table_name",
            (DATASETS[dataset].daily_table for dataset in daily_tables),
        )
        .join(freshness_stats, ["channel_id", "table_name"], "left")
        .join(broadcast(latest_day_per_table), "table_name", "left")
        .select(
            "channel_id",
            "table_name",
            "last_day",
            "last_exported_at",
            datediff("network_day", "last_day").alias("days_behind"),
            "max_delay",
            coalesce("late_rows", lit(0)).alias("late_rows"),
        )
    )


def export_reconciliation(
    dates: DataFrame, traffic: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return each channel and date where one of the three exports is missing or their latest view totals differ."""
    exports = {
        "daily_views": dates.withColumn("label", lit("")),
        "traffic_views": traffic.withColumnRenamed("traffic_source", "label"),
        "audience_views": subscriptions.withColumnRenamed("audience_type", "label"),
    }
    combined_exports = union_by_name(
        df.select(
            "channel_id",
            "date",
            lit(name).alias("export"),
            "label",
            "exported_at",
            "views",
        )
        for name, df in exports.items()
    )
    latest_totals = (
        latest_daily_views(combined_exports, ["channel_id", "export", "label"])
        .groupBy("channel_id", "date")
        .agg(
            *(
                F.sum(when(col("export") == name, zeroifnull("views"))).alias(name)
                for name in exports
            )
        )
    )
    has_missing_export = exists(array(*exports), lambda views: views.isNull())
    problem = when(has_missing_export, "missing").when(
        least(*exports) != greatest(*exports), "mismatch"
    )
    return filter_not_null(latest_totals.withColumn("problem", problem), "problem")


def restatement_report(dates: DataFrame) -> DataFrame:
    """Compare the first reported daily views with the final values, per channel and month."""
    first_views = F.max(struct(-unix_micros("exported_at"), "views"))["views"]
    abs_change = F.abs(col("final") - col("first"))
    return (
        filter_valid_dates(filter_not_null(dates, "views"))
        .groupBy("channel_id", "date")
        .agg(first_views.alias("first"), latest_value("views").alias("final"))
        .groupBy("channel_id", month_start("date").alias("month"))
        .agg(
            count("*").cast("int").alias("days"),
            count_if(abs_change > 0).cast("int").alias("restated_days"),
            F.sum("first").alias("first_views"),
            F.sum("final").alias("final_views"),
            F.max(abs_change).alias("largest_change"),
        )
    )


def _with_quality_flags(dataset: str, df: DataFrame) -> DataFrame:
    """Select the source columns and add the table name, a row hash and one flag per quality check."""
    label_col = DATASETS[dataset].label
    source_cols = drop_derived_columns(df).columns
    return df.select(
        _table_name(dataset),
        *source_cols,
        xxhash64(*source_cols).alias("row_hash"),
        isnull("date").alias("undated"),
        (isnull(label_col) if label_col else lit(False)).alias("null_labels"),
        isnull("views").alias("null_views"),
        (col("views") < 0).alias("negative_views"),
    )


def _aggregate_quality_counts(df: DataFrame) -> DataFrame:
    """Aggregate one table's quality counts before the union, to avoid widening each row with other tables' columns."""
    source_df = df.drop("table_name", "row_hash", "repeated", *_QUALITY_FLAGS)
    is_undated = col("undated")
    # Grouping normalizes -0.0 to 0.0, so cast doubles in undated rows to strings to preserve the source values.
    lossless_cols = (
        col(name).cast("string" if dtype == "double" else dtype)
        for name, dtype in source_df.dtypes
    )
    return (
        df.groupBy(
            *_TABLE_CHANNEL_KEY,
            when(col("repeated"), struct(*source_df.columns)).alias("repeated_row"),
            when(is_undated, struct(*lossless_cols)).alias("undated_row"),
            # Undated groups are exploded back into rows later, so limit each group to one input partition.
            when(is_undated, spark_partition_id()).alias("task"),
        )
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in _QUALITY_FLAGS),
        )
        .withColumn(
            "undated_row", col("undated_row").cast(source_df.schema.toNullable())
        )
    )


def _count_duplicates() -> Column:
    """Count duplicates from the quality counts, excluding each row's first occurrence.

    Only undated rows can span multiple groups, so only they need a distinct count.
    """
    candidate_row = col("repeated_row")
    is_undated = col("undated") > 0
    distinct_count = count(when(~is_undated, candidate_row)) + count_distinct(
        when(is_undated, candidate_row)
    )
    return conditional_sum(candidate_row.isNotNull(), "row_count") - distinct_count


def _table_name(dataset: str) -> Column:
    return lit(DATASETS[dataset].daily_table).alias("table_name")
