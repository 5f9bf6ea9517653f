"""Streaming jobs for the traffic dataset: top source per channel, and reconciliation against daily totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from viewledger.functions.measures import total, conditional_sum
from viewledger.operators.joins import make_key_filter, salted_join
from viewledger.operators.nearby import with_nearby_max
from viewledger.operators.rows import filter_valid_dates, filter_not_null, union_by_name
from viewledger.plans.traffic import traffic_leaders
from viewledger.sources.storage import scratch_folder, write_table
from viewledger.sources.stored import (
    StoredTable,
    partition_by_channel,
    partition_by_month,
    keep_latest_by_key,
)
from viewledger.sources.tables import Tables
from viewledger.streaming.job import Options, StreamJob

# Rows whose export times are at most this far apart come from the same export run.
EXPORT_RUN_TOLERANCE = timedelta(hours=1)

_DAY_KEY = ("channel_id", "date")
_EXPORT_KEY = (*_DAY_KEY, "exported_at")
_SOURCE_KEY = ("channel_id", "traffic_source")
_CHECK_COUNT_COLUMNS = (
    "matched_rows",
    "unmatched_rows",
    "excess_rows",
    "unmatched_views",
)


class TrafficLeaders(StreamJob):
    """Maintains ``leaders``. Totals are stored for all sources because a correction can demote the top source."""

    output_mode = "update"

    @property
    def totals(self) -> StoredTable:
        """Running totals, with one row per channel and traffic source."""
        schema = (
            "channel_id bigint, traffic_source string, row_count bigint, views bigint"
        )
        return self._table(
            "source_totals",
            schema,
            partition_by_channel(self.buckets),
            keep_latest_by_key(_SOURCE_KEY, ["row_count"]),
        )

    @property
    def leaders(self) -> StoredTable:
        """The top traffic source for each channel."""
        leader_fields = "leader string, leader_views bigint, sources bigint, total_views bigint, share double"
        schema = f"channel_id bigint, {leader_fields}, batch bigint"
        return self._table(
            "leaders",
            schema,
            partition_by_channel(self.buckets),
            keep_latest_by_key(["channel_id"], ["batch"]),
        )

    def stored(self) -> list[StoredTable]:
        return [self.totals, self.leaders]

    def source(self, reader: Tables, options: Options) -> DataFrame:
        return (
            filter_not_null(reader.daily_stream("traffic", options), "traffic_source")
            .groupBy(*_SOURCE_KEY)
            .agg(count("*").alias("row_count"), total("views").alias("views"))
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        source_totals_df = self.totals.look_up(
            self.totals.append(rows).select("channel_id")
        )
        self.leaders.append(
            traffic_leaders(source_totals_df).withColumn(
                "batch", lit(batch_id).cast("bigint")
            )
        )

    def current(self) -> DataFrame:
        return self.leaders.read().drop("batch")


class TrafficDailyCheck(StreamJob):
    """Maintains ``checks``: whether each traffic row has a daily total from the same export run and does not exceed it.

    A stream-stream outer join requires a watermark and would miss late matches. Instead, both streams
    are appended to a log table, and each batch rechecks the (channel, date) keys it touches.
    """

    @property
    def arrivals(self) -> StoredTable:
        """Occurrences of each distinct row per batch. Storing counts prevents duplicates from causing data skew."""
        record_fields = "dataset string, channel_id bigint, date date, exported_at timestamp, views bigint"
        schema = f"{record_fields}, count bigint, batch bigint"
        return self._table(
            "arrivals", schema, partition_by_month("date"), lambda df: df.distinct()
        )

    @property
    def checks(self) -> StoredTable:
        """Reconciliation results, with one row per channel and day."""
        count_fields = ", ".join(f"{name} bigint" for name in _CHECK_COUNT_COLUMNS)
        schema = f"channel_id bigint, date date, {count_fields}, batch bigint"
        return self._table(
            "checks",
            schema,
            partition_by_month("date"),
            keep_latest_by_key(_DAY_KEY, ["batch"]),
        )

    def stored(self) -> list[StoredTable]:
        return [self.arrivals, self.checks]

    def source(self, reader: Tables, options: Options) -> DataFrame:
        return union_by_name(
            filter_valid_dates(
                filter_not_null(reader.daily_stream(dataset, options), "views")
            ).select(
                lit(dataset).alias("dataset"),
                "channel_id",
                "date",
                "exported_at",
                "views",
            )
            for dataset in ("traffic", "dates")
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id).cast("bigint")
        history_df = self.arrivals.look_up(rows.select(*_DAY_KEY)).filter(
            col("batch") < batch_id
        )
        batch_counts_df = self.arrivals.append(
            rows.groupBy(*rows.columns).count().withColumn("batch", batch_id_col)
        )
        # An export's rows are scattered in the log table. The raw batch keeps them together, allowing map-side aggregation.
        raw_df = union_by_name([history_df, rows.withColumn("count", lit(1))])
        logged_df = union_by_name([history_df, batch_counts_df])
        exports_df = _join_exports_to_daily_totals(
            _select_dataset(raw_df, "traffic"), _select_dataset(logged_df, "dates")
        )
        with scratch_folder(self.spark) as scratch_dir:
            checks_df = _compute_daily_checks(
                write_table(exports_df, scratch_dir, "exports"),
                _select_dataset(logged_df, "traffic"),
                scratch_dir,
            )
            self.checks.append(checks_df.withColumn("batch", batch_id_col))

    def current(self) -> DataFrame:
        return (
            self.checks.read()
            .groupBy("channel_id")
            .agg(*(F.sum(name).alias(name) for name in _CHECK_COUNT_COLUMNS))
        )


def _select_dataset(arrivals_df: DataFrame, dataset: str) -> DataFrame:
    return (
        filter_not_null(arrivals_df, *_EXPORT_KEY)
        .filter(col("dataset") == dataset)
        .select(*_EXPORT_KEY, "views", "count")
    )


def _join_exports_to_daily_totals(
    traffic_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Aggregate traffic by channel, day and export time, adding the same run's largest daily total as ``nearby_max``."""
    daily_totals_df = dates_df.groupBy(*_EXPORT_KEY).agg(F.max("views").alias("views"))
    exports_df = traffic_df.groupBy(*_EXPORT_KEY).agg(
        F.sum("count").alias("row_count"),
        F.max("views").alias("most_views"),
        # Sum as decimal to avoid overflow; only the total for unmatched rows has to fit in 64 bits.
        F.sum(col("views").cast("decimal(19,0)") * col("count")).alias("all_views"),
    )
    return with_nearby_max(
        exports_df,
        daily_totals_df,
        _DAY_KEY,
        "exported_at",
        "views",
        EXPORT_RUN_TOLERANCE,
    )


def _compute_daily_checks(
    exports_df: DataFrame, traffic_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Compute reconciliation counts per channel and day.

    Either all of an export's rows match or none do, so individual rows are checked only when the export's maximum
    exceeds the daily total. Such an export can be very large, so a salted join attaches the total to avoid skew.
    """
    daily_total = col("nearby_max")
    exceeding_exports_df = exports_df.filter(col("most_views") > daily_total).select(
        *_EXPORT_KEY, daily_total
    )
    candidates_df = write_table(
        make_key_filter(exceeding_exports_df.select(*_EXPORT_KEY))(traffic_df),
        scratch_dir,
        "suspects",
    )
    excess_df = salted_join(
        candidates_df, exceeding_exports_df, _EXPORT_KEY, spread="views"
    ).filter(col("views") > daily_total)
    is_unmatched = daily_total.isNull()
    return (
        union_by_name(
            [exports_df, excess_df.select(*_DAY_KEY, col("count").alias("excess_rows"))]
        )
        .groupBy(*_DAY_KEY)
        .agg(
            conditional_sum(~is_unmatched, "row_count").alias("matched_rows"),
            conditional_sum(is_unmatched, "row_count").alias("unmatched_rows"),
            total("excess_rows").alias("excess_rows"),
            conditional_sum(is_unmatched, col("all_views").cast("bigint")).alias(
                "unmatched_views"
            ),
        )
    )
