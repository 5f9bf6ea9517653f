"""Network-wide weekly views per country, updated as late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, year

from viewledger.functions.measures import (
    ON_TIME_DAYS,
    export_delay_days,
    total,
    conditional_sum,
    week_start,
)
from viewledger.operators.rows import filter_valid_dates, filter_not_null
from viewledger.sources.stored import PartitionSpec, StoredTable, keep_latest_by_key
from viewledger.sources.tables import Tables
from viewledger.streaming.job import Options, StreamJob

_WEEK_COUNTRY_KEY = ("week_start", "country")


class WeeklyCountryViews(StreamJob):
    """Maintains ``weeks``. The state store holds one entry per week and country, regardless of network size."""

    output_mode = "update"

    @property
    def weeks(self) -> StoredTable:
        """One row per week and country; ``late_views`` sums views exported more than a week after their report date."""
        schema = "week_start date, country string, row_count bigint, views bigint, late_views bigint"
        return self._table(
            "weeks",
            schema,
            PartitionSpec("week_start", year("week_start")),
            keep_latest_by_key(_WEEK_COUNTRY_KEY, ["row_count"]),
        )

    def stored(self) -> list[StoredTable]:
        return [self.weeks]

    def source(self, reader: Tables, options: Options) -> DataFrame:
        is_late = export_delay_days("date", "exported_at") > ON_TIME_DAYS
        return (
            filter_valid_dates(
                filter_not_null(reader.daily_stream("geography", options), "country")
            )
            .groupBy(week_start("date").alias("week_start"), "country")
            .agg(
                count("*").alias("row_count"),
                total("views").alias("views"),
                conditional_sum(is_late, "views").alias("late_views"),
            )
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.weeks.append(rows)

    def current(self) -> DataFrame:
        return self.weeks.read()
