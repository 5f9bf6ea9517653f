"""Find each dataset's latest raw export using only names and modification times, and report missing exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    format_string,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)

from viewledger.datasets import DATASETS
from viewledger.operators.csv_files import FILE_KEY, is_csv
from viewledger.operators.joins import broadcast_if_small
from viewledger.operators.rows import filter_not_null

_FOLDER_KEY = ["channel_id", "folder"]


def latest_exports(channels: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the matching ``folder`` and latest CSV ``file_name`` for each channel and ``dataset``.

    Datasets without a matching folder are omitted. ``file_name`` is null if the folder contains no CSV.
    """
    latest_csv = F.min(
        when(is_csv(), struct(-unix_micros("modified_at"), "file_name"))
    )["file_name"]
    folder_matches = when(col("exact"), col("folder") == col("expected")).otherwise(
        lower("folder").startswith(lower("expected"))
    )
    return (
        exports.groupBy(*_FOLDER_KEY)
        .agg(latest_csv.alias("file_name"))
        .join(channels.select("channel_id", "handle"), "channel_id")
        .select(*_FOLDER_KEY, "file_name", inline(_candidate_folders()))
        .select("*", posexplode("tried").alias("preference", "expected"))
        .filter(folder_matches)
        .groupBy(*FILE_KEY)
        .agg(F.min(struct("preference", "folder", "file_name")).alias("best"))
        .select(*FILE_KEY, "best.folder", "best.file_name")
    )


def select_latest_files(exports: DataFrame, latest: DataFrame) -> DataFrame:
    """Select the files listed in the materialized result of ``latest_exports`` and add their ``dataset``."""
    return exports.join(
        broadcast_if_small(filter_not_null(latest, "file_name")),
        [*_FOLDER_KEY, "file_name"],
    )


def find_missing_exports(
    channels: DataFrame, exports: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return one row per channel and dataset that has no export.

    Each row holds the missing ``target`` ('folder' or 'file') and the names ``tried`` and ``available``.
    """

    def with_available_names(
        missing: DataFrame, join_keys: list[str], name_col: str
    ) -> DataFrame:
        names = exports.select(*join_keys, name_col).join(
            missing, join_keys, "left_semi"
        )
        available = names.groupBy(*join_keys).agg(
            sort_array(collect_set(name_col)).alias("available")
        )
        available_or_empty = coalesce("available", array()).alias("available")
        return missing.join(available, join_keys, "left").select(
            *FILE_KEY, "target", "tried", available_or_empty
        )

    expected_folders = channels.select(
        "channel_id", inline(_candidate_folders()), lit("folder").alias("target")
    )
    missing_folders = expected_folders.join(latest, list(FILE_KEY), "left_anti")
    missing_files = latest.filter(isnull("file_name")).withColumns(
        {"target": lit("file"), "tried": array("folder")}
    )
    return with_available_names(missing_folders, ["channel_id"], "folder").union(
        with_available_names(missing_files, _FOLDER_KEY, "file_name")
    )


def warning_text() -> Column:
    """Format a warning for a missing ``target``, listing the names ``tried`` and ``available``."""
    target_type = when(col("target") == "folder", "export folder").when(
        col("target") == "file", ".csv file"
    )
    target_label = target_type.otherwise(concat(lit("column for "), "target"))
    name_lists = to_json("tried"), to_json("available")
    return format_string(
        "channel %d, %s: found no %s; tried %s, available %s",
        *FILE_KEY,
        target_label,
        *name_lists,
    )


def _candidate_folders() -> Column:
    """Build each dataset's candidate folder names from ``handle``, in order of preference."""
    return array(
        *(
            struct(
                lit(name).alias("dataset"),
                array(
                    *(
                        concat(lit(prefix), "handle")
                        for prefix in dataset.folder_prefixes
                    )
                ).alias("tried"),
                lit(dataset.exact_folder).alias("exact"),
            )
            for name, dataset in DATASETS.items()
        )
    )
