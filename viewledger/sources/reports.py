"""Read and write reports, each stored as a directory of CSV files with headers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewledger.operators.joins import replace_by_key
from viewledger.sources.storage import (
    join_path,
    escape_glob,
    exists,
    flag_is_set,
    set_flag,
)

# For spreadsheet compatibility, escape quotes by doubling, treat backslashes as literals and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Sort order within each channel. Columns missing from a report are skipped.
_SORT_COLUMNS = ("dataset", "table_name", "question", "rank", "position", "date")


class Reports:
    """Read and write reports at ``<location>/<name>``. Strings round-trip unchanged, and '' is distinct from null.

    If ``only`` (a DataFrame of channel IDs) is given, only rows for those channels are read and replaced.
    """

    def __init__(
        self, spark: SparkSession, location: str, only: DataFrame | None = None
    ):
        self.spark = spark
        self.location = location
        self.only = only

    def is_complete(self) -> bool:
        """Return whether the latest job to write the full set of reports has completed."""
        return flag_is_set(self.spark, join_path(self.location, "_COMPLETE"))

    def mark_complete(self, value: bool) -> None:
        """Set the completion flag read by ``is_complete``."""
        set_flag(self.spark, join_path(self.location, "_COMPLETE"), value)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and return it as read back from storage. Each channel's rows are contiguous and sorted."""
        if self.only is not None:
            df = replace_by_key(
                Reports(self.spark, self.location).read(name, df.schema), self.only, df
            )
        if "channel_id" in df.columns:
            sort_cols = [column for column in _SORT_COLUMNS if column in df.columns]
            df = df.repartition("channel_id").sortWithinPartitions(
                "channel_id", *sort_cols
            )
        df.write.csv(join_path(self.location, name), mode="overwrite", **_CSV_OPTIONS)
        return self.read(name, df.schema)

    def has(self, name: str) -> bool:
        """Return whether the report exists."""
        return exists(self.spark, join_path(self.location, name))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a report. Its header must match the schema."""
        # Unquoted empty fields are always null. Quoted ones remain empty strings only if nullValue is something else.
        null_sentinel = uuid.uuid4().hex
        report_df = self.spark.read.csv(
            escape_glob(join_path(self.location, name)),
            schema,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=null_sentinel,
            **_CSV_OPTIONS,
        )
        return (
            report_df
            if self.only is None
            else report_df.join(self.only, "channel_id", "left_semi")
        )
