"""File-level CSV reports: availability, inferred column types and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    sort_array,
    struct,
    transform,
    when,
)

from viewledger.datasets import DATASETS
from viewledger.operators.csv_files import (
    FILE_KEY,
    column_has,
    inspect_files,
    is_broken,
    is_csv,
)
from viewledger.operators.ranking import with_previous
from viewledger.operators.rows import with_pushdown_barrier, explode_literals


def file_state() -> Column:
    """Classify a parsed or inspected file as 'broken', 'empty' or 'ready'."""
    return (
        when(is_broken(), "broken")
        .when(col("record_count") == 0, "empty")
        .otherwise("ready")
    )


def expand_to_all_datasets(channels: DataFrame, df: DataFrame) -> DataFrame:
    """Build one row per channel and dataset, then left join ``df`` on that key."""
    return explode_literals(channels.select("channel_id"), "dataset", DATASETS).join(
        df, list(FILE_KEY), "left"
    )


def dataset_availability(channels: DataFrame, files: DataFrame) -> DataFrame:
    """Return the processed file's ``state`` per channel and dataset, with column and record counts if readable."""
    file_stats = inspect_files(files).select(
        *FILE_KEY,
        file_state().alias("state"),
        array_size("header").alias("column_count"),
        "record_count",
    )
    return expand_to_all_datasets(channels, file_stats).fillna({"state": "missing"})


def with_column_types(chunks: DataFrame) -> DataFrame:
    """Add ``columns`` (``position``, ``column_name``, ``dtype``) to the first chunk of each readable file.

    The dtypes match those pandas would infer, so integer columns with missing values are 'float64'.
    """

    def describe_column(name: Column, index: Column) -> Column:
        position = index + 1
        dtype = (
            when(col("record_count") == 0, "object")
            .when(~column_has("non_integer", position), "int64")
            .when(~column_has("text", position), "float64")
            .otherwise("object")
        )
        return struct(
            position.alias("position"), name.alias("column_name"), dtype.alias("dtype")
        )

    return with_pushdown_barrier(
        chunks, "columns", when(col("piece") == 0, transform("header", describe_column))
    )


def export_schema_drift(exports: DataFrame) -> DataFrame:
    """Return readable snapshots whose header differs from the previous one, with the columns added and removed."""
    folder_key = ["channel_id", "folder"]
    snapshots = with_previous(
        inspect_files(exports.where(is_csv())).where(~is_broken()).drop("record_count"),
        folder_key,
        [col("modified_at").asc(), col("file_name").desc()],
        struct("file_name", "header"),
    )
    current_header = col("header")
    previous_header = col("previous.header")
    return snapshots.where(current_header != previous_header).select(
        *folder_key,
        "file_name",
        col("previous.file_name").alias("previous_file"),
        sort_array(array_except(current_header, previous_header)).alias("added"),
        sort_array(array_except(previous_header, current_header)).alias("removed"),
    )
