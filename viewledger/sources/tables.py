"""Readers for the directory of Parquet tables that holds a network's lookups, files and daily rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from viewledger.datasets import DATASETS
from viewledger.functions import cells
from viewledger.rules import ColumnRules
from viewledger.sources.storage import join_path, escape_glob, exists, read_table

_DAILY_SCHEMA_TEMPLATE = "channel_id bigint, report_date string, {}, source_folder string, exported_at timestamp"

SCHEMAS = {
    "channels": "channel_id bigint, handle string, channel_name string",
    "country_names": "code string, country_name string",
    "column_rules": "priority bigint, stage string, dataset string, target string, header string",
    "export_files": "channel_id bigint, folder string, file_name string, modified_at timestamp, body string",
    "processed_files": "channel_id bigint, dataset string, body string",
    "content_daily": _DAILY_SCHEMA_TEMPLATE.format(
        "video_id string, video_title string, video_publish_time string, duration bigint, "
        "views_from_playlist bigint, likes bigint"
    ),
    "traffic_daily": _DAILY_SCHEMA_TEMPLATE.format(
        "traffic_source string, views bigint"
    ),
    "geography_daily": _DAILY_SCHEMA_TEMPLATE.format("geography string, views bigint"),
    "subscription_daily": _DAILY_SCHEMA_TEMPLATE.format(
        "subscription_status string, views bigint"
    ),
    "channel_daily": _DAILY_SCHEMA_TEMPLATE.format(
        "views bigint, watch_time_hours double, average_view_duration string, average_percentage_viewed double, "
        "impressions_ctr double, unique_viewers bigint, playlist_saves bigint, subscribers_gained string"
    ),
}

_WAREHOUSE_COLUMN_MAPPING = {
    "video_title": "title",
    "views_from_playlist": "views",
    "geography": "country",
    "subscription_status": "audience_type",
}


def standardize_rows(dataset: str, raw_df: DataFrame) -> DataFrame:
    """Apply the warehouse column names to daily rows and add typed columns parsed from strings.

    No rows are dropped: ``date`` and ``published`` are null for invalid dates, and ``subs_gained``
    is 0 for non-numeric values. Spark prunes any columns that a report does not use.
    """
    derived_columns: dict[str, Column] = {"date": cells.exact_day(col("report_date"))}
    if dataset == "content":
        derived_columns["published"] = cells.named_day(col("video_publish_time"))
        derived_columns["avg_view_duration"] = col("duration").cast("double")
    if dataset == "dates":
        derived_columns["subs_gained"] = coalesce(
            cells.number(col("subscribers_gained")), lit(0.0)
        )
    return raw_df.withColumns(derived_columns).withColumnsRenamed(
        _WAREHOUSE_COLUMN_MAPPING
    )


def drop_derived_columns(df: DataFrame) -> DataFrame:
    """Drop the columns added by ``standardize_rows``."""
    return df.drop("date", "published", "avg_view_duration", "subs_gained")


def read_lookup(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a standalone lookup table from Parquet, or from a ``.csv`` whose header matches the declared schema."""
    if not location.endswith(".csv"):
        return read_table(spark, location, SCHEMAS[name])
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.csv(escape_glob(location), SCHEMAS[name], **options)


class Tables:
    """Reads ``<folder>/<name>.parquet``, either a single file or a directory, with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def location(self, name: str) -> str:
        """Return the path of a table."""
        return join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return read_table(self.spark, self.location(name), SCHEMAS[name])

    def stream(self, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read a table as a file stream. ``options`` are passed to Spark's file source."""
        # The file source rejects a path to a single file, but accepts a glob that matches a file or a directory.
        pattern = join_path(escape_glob(self.folder), f"{{{name}.parquet}}")
        # The default maxFileAge would skip files modified more than a week before the newest file.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        return reader.options(**(options or {})).parquet(pattern)

    def daily(self, dataset: str) -> DataFrame:
        """Read a dataset's daily rows, standardized for reports; see ``standardize_rows``."""
        return standardize_rows(dataset, self.read(DATASETS[dataset].daily_table))

    def daily_stream(
        self, dataset: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read the same rows as ``daily``, as a stream."""
        return standardize_rows(
            dataset, self.stream(DATASETS[dataset].daily_table, options)
        )

    def all_daily(self) -> dict[str, DataFrame]:
        """Read the daily rows of all five datasets, keyed by dataset name."""
        return {dataset: self.daily(dataset) for dataset in DATASETS}

    def names(self) -> dict[str, DataFrame]:
        """Read the channel and country name lookup tables, skipping any that do not exist."""
        lookup_names = ("channels", "country_names")
        return {
            name: self.read(name)
            for name in lookup_names
            if exists(self.spark, self.location(name))
        }

    def rules(self) -> ColumnRules:
        """Load the network's column mapping rules."""
        return ColumnRules.from_table(self.read("column_rules"))
