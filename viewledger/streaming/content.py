"""Compute content KPIs from a stream that may contain duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from viewledger.functions.measures import total, to_utc_date
from viewledger.operators.rows import filter_not_null, union_by_name
from viewledger.sources.storage import cached
from viewledger.sources.stored import (
    PartitionSpec,
    StoredTable,
    partition_by_channel,
    year_month,
    keep_latest_by_key,
)
from viewledger.sources.tables import Tables, drop_derived_columns
from viewledger.streaming.job import Options, StreamJob

_PUBLISHED_SUM_COLUMNS = ("rows_kept", "total_videos", "total_views", "total_likes")
_SUM_COLUMNS = (*_PUBLISHED_SUM_COLUMNS, "duration_sum", "duration_rows")


class ContentKpis(StreamJob):
    """Incrementally updates ``kpis`` from rows and videos not seen in earlier batches.

    Duplicates share a channel and export time. Each batch looks up ``seen_rows`` only for its own exports,
    so duplicates are detected however late they arrive, without shuffling the rest of the history.
    """

    @property
    def kpis(self) -> StoredTable:
        """KPIs with one row per channel; ``batch`` is the last batch applied to that row."""
        sum_fields = ", ".join(f"{name} bigint" for name in _SUM_COLUMNS)
        schema = f"channel_id bigint, {sum_fields}, avg_view_duration_sec double, batch bigint"
        return self._table(
            "kpis",
            schema,
            partition_by_channel(self.buckets),
            keep_latest_by_key(["channel_id"], ["batch"]),
        )

    @property
    def seen_rows(self) -> StoredTable:
        """Every distinct row, with the ``batch`` in which it first appeared."""
        schema = (
            "channel_id bigint, report_date string, video_id string, title string, video_publish_time string, "
            "duration bigint, views bigint, likes bigint, source_folder string, exported_at timestamp, batch bigint"
        )
        layout = PartitionSpec("exported_at", year_month(to_utc_date("exported_at")))
        return self._table(
            "seen_rows",
            schema,
            layout,
            _deduplicate_by_earliest_batch,
            families=("channel_id", "video_id", "title"),
        )

    @property
    def seen_videos(self) -> StoredTable:
        """Every distinct video, with the ``batch`` in which it first appeared."""
        schema = "channel_id bigint, video_id string, batch bigint"
        return self._table(
            "seen_videos",
            schema,
            partition_by_channel(self.buckets),
            _deduplicate_by_earliest_batch,
        )

    def stored(self) -> list[StoredTable]:
        return [self.kpis, self.seen_rows, self.seen_videos]

    def source(self, reader: Tables, options: Options) -> DataFrame:
        return drop_derived_columns(reader.daily_stream("content", options))

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        new_rows_df = _insert_new_rows(
            self.seen_rows, rows, ["channel_id", "exported_at"], batch_id
        )
        videos_df = filter_not_null(new_rows_df, "video_id").select(
            "channel_id", "video_id"
        )
        new_videos_df = _insert_new_rows(
            self.seen_videos, videos_df, videos_df.columns, batch_id
        )
        increments_df = union_by_name(
            [
                new_rows_df.select(
                    "channel_id",
                    lit(1).alias("rows_kept"),
                    col("views").alias("total_views"),
                    col("likes").alias("total_likes"),
                    col("duration").alias("duration_sum"),
                    col("duration").isNotNull().cast("int").alias("duration_rows"),
                ),
                new_videos_df.select("channel_id", lit(1).alias("total_videos")),
            ]
        )
        with cached(
            _aggregate_channel_kpis(
                increments_df.withColumn("batch", lit(batch_id).cast("bigint"))
            )
        ) as batch_kpis_df:
            self.kpis.append(
                _apply_increments_idempotently(
                    self.kpis.look_up(batch_kpis_df.select("channel_id")), batch_kpis_df
                )
            )

    def current(self) -> DataFrame:
        return self.kpis.read().select(
            "channel_id", *_PUBLISHED_SUM_COLUMNS, "avg_view_duration_sec"
        )


def _deduplicate_by_earliest_batch(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.drop("batch").columns).agg(F.min("batch").alias("batch"))


def _insert_new_rows(
    table: StoredTable, rows: DataFrame, lookup_keys: list[str], batch_id: int
) -> DataFrame:
    """Insert and return the distinct rows not seen in earlier batches, using null-safe equality."""
    seen_df = table.look_up(rows.select(*lookup_keys)).filter(col("batch") < batch_id)
    combined_df = rows.withColumn("batch", lit(batch_id).cast("bigint")).unionByName(
        seen_df
    )
    return table.append(table.reduced(combined_df).filter(col("batch") == batch_id))


def _apply_increments_idempotently(
    existing_df: DataFrame, increments_df: DataFrame
) -> DataFrame:
    return _aggregate_channel_kpis(
        existing_df.unionByName(
            increments_df.join(existing_df, ["channel_id", "batch"], "left_anti")
        )
    )


def _aggregate_channel_kpis(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("channel_id")
        .agg(
            *(total(name).alias(name) for name in _SUM_COLUMNS),
            F.max("batch").alias("batch"),
        )
        .withColumn(
            "avg_view_duration_sec", try_divide("duration_sum", "duration_rows")
        )
    )
