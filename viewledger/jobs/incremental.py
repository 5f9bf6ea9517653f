"""Jobs that incrementally update a stored table from a new batch instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from viewledger.functions.measures import month_start, total
from viewledger.operators.joins import make_key_filter
from viewledger.operators.rows import filter_valid_dates, filter_not_null
from viewledger.sources.storage import join_path, materialize, write_table
from viewledger.sources.stored import (
    StoredTable,
    partition_by_month,
    keep_latest_by_key,
)

RECENT_DAYS = 28

_MICROS_PER_DAY = 86_400_000_000
_CONTENT_KEY = ("channel_id", "video_id", "date")
_TRAFFIC_SUMMARY_KEY = ("channel_id", "month", "traffic_source")


def split_backlog_and_recent(
    df: DataFrame, days: int = RECENT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split daily rows into two batches: the backlog, and rows exported within ``days`` of the latest export."""
    export_micros = unix_micros("exported_at")
    cutoff = timestamp_micros(
        lit((df.agg(F.max(export_micros)).first()[0] or 0) - days * _MICROS_PER_DAY)
    )
    return df.filter(col("exported_at") <= cutoff), df.filter(
        col("exported_at") > cutoff
    )


def current_content_table(spark: SparkSession, base_path: str) -> StoredTable:
    """Return the table that stores the latest row per video and date."""
    return StoredTable(
        spark,
        join_path(base_path, "current_content"),
        "channel_id bigint, video_id string, date date, title string, views bigint, "
        "exported_at timestamp, first_exported_at timestamp",
        partition_by_month("date"),
        _merge_versions,
        families=("channel_id", "video_id"),
    )


def upsert_content_batch(content: DataFrame, base_path: str, delivery: int) -> None:
    """Upsert content rows into ``current_content``, keeping the latest export for each key.

    The upsert is idempotent, and batches may arrive out of order. Rows with a null video ID or date are written to
    ``<base_path>/unkeyed_content/delivery=<delivery>``.
    """
    null_key_rows = content.filter(col("video_id").isNull() | col("date").isNull())
    write_table(
        null_key_rows.hint("rebalance"),
        base_path,
        f"unkeyed_content/delivery={delivery:d}",
    )
    valid_rows = filter_valid_dates(filter_not_null(content, "video_id")).withColumn(
        "first_exported_at", col("exported_at")
    )
    current_content_table(content.sparkSession, base_path).merge(valid_rows)


def traffic_summary(spark: SparkSession, base_path: str) -> StoredTable:
    """Return the table of views per channel, month and source. The highest ``row_count`` marks the latest version."""
    return StoredTable(
        spark,
        join_path(base_path, "traffic_summary"),
        "channel_id bigint, month date, traffic_source string, views bigint, row_count bigint",
        partition_by_month("month"),
        keep_latest_by_key(_TRAFFIC_SUMMARY_KEY, ["row_count"]),
    )


def refresh_traffic_summary(
    traffic: DataFrame, base_path: str, delivery: DataFrame | None = None
) -> DataFrame:
    """Recompute the channel-months affected by a batch (all by default) and return the summary with its changes.

    ``traffic`` must contain all daily rows to date, including those in ``delivery``. The batch only identifies
    which keys to recompute, so batches may overlap, arrive out of order or be replayed.
    """
    table = traffic_summary(traffic.sparkSession, base_path)
    previous_summary = table.read().select(
        *_TRAFFIC_SUMMARY_KEY, col("views").alias("previous_views")
    )
    daily_rows = _with_month(traffic)
    if delivery is not None:
        affected_keys = materialize(
            _with_month(delivery).select("channel_id", "month").distinct()
        )
        first_month = affected_keys.agg(F.min("month").cast("string")).first()[0]
        daily_rows = make_key_filter(affected_keys)(
            daily_rows.filter(col("report_date") >= first_month)
        )
    totals = daily_rows.groupBy(*_TRAFFIC_SUMMARY_KEY).agg(
        total("views").alias("views"), count("*").alias("row_count")
    )
    return previous_summary.join(
        table.append(totals), list(_TRAFFIC_SUMMARY_KEY), "full"
    ).select(
        *_TRAFFIC_SUMMARY_KEY,
        coalesce("views", "previous_views").alias("views"),
        "previous_views",
        col("row_count").isNotNull().alias("refreshed"),
    )


def _with_month(traffic: DataFrame) -> DataFrame:
    return filter_valid_dates(filter_not_null(traffic, "traffic_source")).withColumn(
        "month", month_start("date")
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(*_CONTENT_KEY)
        .agg(
            F.max(struct("exported_at", "views", "title")).alias("current"),
            F.min("first_exported_at").alias("first_exported_at"),
        )
        .select(*_CONTENT_KEY, "current.*", "first_exported_at")
    )
