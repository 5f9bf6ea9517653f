"""Rebuild the country history from all geography snapshots, each of which covers only a few weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    lit,
    lower,
    map_values,
    struct,
    unix_micros,
    when,
)

from viewledger.jobs.notices import log_file_status_warnings
from viewledger.operators.csv_files import is_broken, is_csv, parse_files
from viewledger.operators.rows import greatest_per_key, filter_not_null
from viewledger.operators.typed_records import typed_files, with_positions
from viewledger.sources.folders import read_raw
from viewledger.sources.storage import write_table

# Folder prefix and column headers used by the platform's geography export.
_FOLDER_PREFIX = "geography_"
_HEADERS = {
    "geography": {"date": ["Date"], "country": ["Geography"], "views": ["Views"]}
}

_KEY_COLUMNS = ("channel_id", "date", "country")
_SNAPSHOT_COLUMNS = ("folder", "file_name", "modified_at")


def merge_geography_snapshots(
    spark: SparkSession, raw_path: str, output_path: str
) -> DataFrame:
    """Write and return ``<output_path>/geography_history``, deduplicated by channel, date and country.

    A snapshot's last day is provisional, so each key keeps the last record from the latest file that contains it.
    Files that are unreadable or missing a column are listed in ``<output_path>/skipped_snapshots``.
    """
    snapshots = read_raw(spark, raw_path).filter(
        is_csv() & lower("folder").startswith(_FOLDER_PREFIX)
    )
    files = with_positions(
        parse_files(snapshots).withColumn("dataset", lit("geography")), _HEADERS
    )
    has_missing_column = exists(
        map_values("positions"), lambda position: position.isNull()
    )
    files = files.withColumns(
        {
            "status": when(is_broken(), "broken")
            .when(has_missing_column, "lacks_column")
            .otherwise("used"),
            "records": when(~has_missing_column, col("records")),
        }
    )
    with typed_files(
        files,
        about_file=["status"],
        keep=_SNAPSHOT_COLUMNS,
        targets=list(_HEADERS["geography"]),
    ) as typed:
        skipped_files = typed.files.filter(col("status") != "used").select(
            "channel_id", *_SNAPSHOT_COLUMNS, "status"
        )
        log_file_status_warnings(
            "history",
            write_table(skipped_files, output_path, "skipped_snapshots"),
            "status",
            "used",
        )
        return write_table(
            _get_latest_records(typed.records["geography"]),
            output_path,
            "geography_history",
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    valid_rows = filter_not_null(records, "date", "country").select(
        *_KEY_COLUMNS, *_SNAPSHOT_COLUMNS, "record_no", "views"
    )
    latest_record = F.min(
        struct(-unix_micros("modified_at"), "folder", "file_name", "views")
    )
    return (
        greatest_per_key(valid_rows, [*_KEY_COLUMNS, *_SNAPSHOT_COLUMNS], ["record_no"])
        .groupBy(*_KEY_COLUMNS)
        .agg(latest_record.alias("newest"), count("*").alias("snapshots"))
        .select(
            *_KEY_COLUMNS,
            "newest.views",
            "newest.folder",
            "newest.file_name",
            "snapshots",
        )
    )
