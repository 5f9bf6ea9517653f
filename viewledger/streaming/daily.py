"""Streaming jobs for the dates dataset, where the latest export for a day supersedes earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
)

from viewledger.functions.measures import peak_with_date, week_start
from viewledger.jobs.notices import log
from viewledger.operators.joins import make_key_filter
from viewledger.operators.rows import filter_valid_dates, filter_not_null
from viewledger.plans.charts import MOVING_AVERAGE_DAYS
from viewledger.sources.storage import write_table
from viewledger.sources.stored import (
    StoredTable,
    partition_by_month,
    keep_latest_by_key,
)
from viewledger.sources.tables import Tables, drop_derived_columns
from viewledger.streaming.job import Options, StreamJob

_DAY_KEY = ("channel_id", "date")


class CurrentDates(StreamJob):
    """Upserts daily metrics into ``dates``. Rows without a valid date are written to ``rejected/batch=<number>``."""

    @property
    def dates(self) -> StoredTable:
        """The latest metrics, with one row per channel and day."""
        schema = "channel_id bigint, date date, views bigint, subs_gained double, exported_at timestamp"
        return self._table(
            "dates",
            schema,
            partition_by_month("date"),
            keep_latest_by_key(_DAY_KEY, ["exported_at", "views", "subs_gained"]),
        )

    def stored(self) -> list[StoredTable]:
        return [self.dates]

    def source(self, reader: Tables, options: Options) -> DataFrame:
        return reader.daily_stream("dates", options)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        rejected_df = drop_derived_columns(rows.filter(col("date").isNull()))
        if rejected_count := write_table(
            rejected_df, self.location, f"rejected/batch={batch_id}"
        ).count():
            log.warning(
                "dates, batch %d: rejected %d rows without a date",
                batch_id,
                rejected_count,
            )
        self.dates.merge(filter_not_null(rows, "date"))

    def current(self) -> DataFrame:
        return self.dates.read()


class MovingAverage(StreamJob):
    """Maintains ``windows``, the mean and peak views over a trailing window of seven calendar days.

    A restatement can lower a value, which a running sum or maximum could not retract. Daily views are therefore
    stored, and a channel's windows are recomputed if they end in a week the batch touches or in the following week.
    """

    @property
    def figures(self) -> StoredTable:
        """The latest view count for each channel and day."""
        schema = "channel_id bigint, week date, date date, views bigint, exported_at timestamp"
        return self._table(
            "figures",
            schema,
            partition_by_month("week"),
            keep_latest_by_key(_DAY_KEY, ["exported_at", "views"]),
        )

    @property
    def windows(self) -> StoredTable:
        """Window aggregates, with one row per channel and non-empty window."""
        schema = "channel_id bigint, window_end date, days int, mean_views double, peak_views bigint, peak_date date"
        reducer = keep_latest_by_key(["channel_id", "window_end"], ["batch"])
        return self._table(
            "windows",
            f"{schema}, batch bigint",
            partition_by_month("window_end"),
            reducer,
        )

    def stored(self) -> list[StoredTable]:
        return [self.figures, self.windows]

    def source(self, reader: Tables, options: Options) -> DataFrame:
        return filter_valid_dates(
            filter_not_null(reader.daily_stream("dates", options), "views")
        ).withColumn("week", week_start("date"))

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        updated_weeks_df = (
            self.figures.merge(rows)
            .select("channel_id", week_start("date").alias("week"))
            .distinct()
        )
        window_ends = sequence("date", date_add("date", MOVING_AVERAGE_DAYS - 1))
        windows_df = (
            self.figures.look_up(_expand_week_offsets(updated_weeks_df, -1, 0, 1))
            .withColumn("window_end", explode(window_ends))
            .withColumn("week", week_start("window_end"))
            .transform(make_key_filter(_expand_week_offsets(updated_weeks_df, 0, 1)))
            .groupBy("channel_id", "window_end")
            .agg(
                count("*").cast("int").alias("days"),
                avg("views").alias("mean_views"),
                peak_with_date("views").alias("peak"),
            )
            .withColumns(
                {"peak_views": col("peak.value"), "peak_date": col("peak.date")}
            )
        )
        self.windows.append(
            windows_df.withColumn("batch", lit(batch_id).cast("bigint"))
        )

    def current(self) -> DataFrame:
        return self.windows.read().drop("batch")


def _expand_week_offsets(weeks_df: DataFrame, *offsets: int) -> DataFrame:
    """Explode each row into one row per offset, shifting ``week`` by that many weeks."""
    return weeks_df.withColumn(
        "week", explode(array(*(date_add("week", 7 * offset) for offset in offsets)))
    )
