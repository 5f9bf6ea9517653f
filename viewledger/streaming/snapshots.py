"""Track the latest snapshot in each export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_micros, when

from viewledger.jobs.notices import log_file_status_warnings
from viewledger.operators.csv_files import inspect_files, is_broken, is_csv
from viewledger.sources.stored import (
    StoredTable,
    partition_by_channel,
    keep_latest_by_key,
)
from viewledger.sources.tables import Tables
from viewledger.streaming.job import Options, StreamJob

_FOLDER_KEY = ("channel_id", "folder")


class CurrentSnapshots(StreamJob):
    """Maintains ``snapshots``. State holds a file's name, modification time and row count, never its contents.

    The status is 'error' if the latest file is malformed. The stored ``broken_files`` count also includes older files.
    """

    output_mode = "update"

    @property
    def snapshots(self) -> StoredTable:
        """The latest snapshot's metadata, with one row per export folder."""
        return self._table(
            "snapshots",
            "channel_id bigint, folder string, files_seen bigint, file_name string, modified_at timestamp, "
            "status string, row_count bigint, broken_files bigint",
            partition_by_channel(self.buckets),
            keep_latest_by_key(_FOLDER_KEY, ["files_seen"]),
        )

    def stored(self) -> list[StoredTable]:
        return [self.snapshots]

    def source(self, reader: Tables, options: Options) -> DataFrame:
        newest_first_key = struct(
            -unix_micros("modified_at"),
            "file_name",
            "modified_at",
            col("record_count").alias("row_count"),
        )
        return (
            inspect_files(reader.stream("export_files", options).filter(is_csv()))
            .groupBy(*_FOLDER_KEY)
            .agg(
                count("*").alias("files_seen"),
                count_if(is_broken()).alias("broken_files"),
                F.min(newest_first_key).alias("newest"),
            )
            .withColumns(
                {
                    name: col("newest")[name]
                    for name in ("file_name", "modified_at", "row_count")
                }
            )
            .drop("newest")
            .withColumn(
                "status", when(col("row_count").isNull(), "error").otherwise("ok")
            )
        )

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.snapshots.append(rows)
        log_file_status_warnings(f"snapshots, batch {batch_id}", rows, "status", "ok")

    def current(self) -> DataFrame:
        return self.snapshots.read().drop("broken_files")
