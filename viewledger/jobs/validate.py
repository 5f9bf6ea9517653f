"""Validate data before downstream jobs depend on it, and quarantine invalid records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    format_string,
    lit,
    lower,
    transform,
    when,
)

from viewledger.datasets import DATASETS
from viewledger.functions.csv_text import cell_at, record_to_map
from viewledger.functions.headers import find_exact_match
from viewledger.jobs.notices import log_file_status_warnings
from viewledger.operators.csv_files import (
    FILE_KEY,
    inspect_files,
    is_broken,
    parse_files,
    records,
)
from viewledger.operators.rows import with_pushdown_barrier, filter_not_null
from viewledger.operators.typed_records import cast_cell, with_date_format
from viewledger.plans import quality
from viewledger.plans.exports import latest_exports, find_missing_exports, warning_text
from viewledger.plans.files import (
    dataset_availability,
    file_state,
    expand_to_all_datasets,
)
from viewledger.plans.resolution import find_missing_columns
from viewledger.rules import DEFAULT_RULES, ColumnRules
from viewledger.session import run_concurrently
from viewledger.sources.folders import read_processed, read_raw
from viewledger.sources.storage import join_path, materialize, write_table

# Lowercase candidate names for the date column of a dates file, in order of preference.
DATE_HEADERS = ["date", "day", "report_date", "dt", "timestamp"]


def register_datasets(channels: DataFrame, processed: str) -> DataFrame:
    """Register readable datasets as ``processed_<dataset>`` temp views and return the state of each channel's datasets.

    Each view has ``channel_id``, ``record_no`` and ``cells``, a map from column name to string value. For example:
    ``SELECT cells['Views'] FROM processed_traffic``.
    """
    files = read_processed(channels.sparkSession, processed)
    cells_by_name = record_to_map(col("header"), col("cells"))

    def register_view(dataset: str) -> None:
        chunks = parse_files(files.filter(col("dataset") == dataset)).join(
            channels, "channel_id", "left_semi"
        )
        records_df = (
            records(chunks, "channel_id", "header")
            .withColumn("cells", cells_by_name)
            .drop("header")
        )
        records_df.createOrReplaceTempView(f"processed_{dataset}")

    run_concurrently(
        channels.sparkSession, (partial(register_view, dataset) for dataset in DATASETS)
    )
    return dataset_availability(channels, files)


def check_inputs(
    channels: DataFrame,
    raw: str,
    processed: str,
    logs: str,
    rules: ColumnRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each missing export folder, file and column, with the names ``tried`` and ``available``.

    Writes a line to ``<logs>/warnings`` for each of these, and for each missing or malformed processed file.
    """
    spark = channels.sparkSession
    exports = read_raw(spark, raw)
    existing_files = inspect_files(read_processed(spark, processed)).withColumn(
        "state", file_state()
    )
    files = materialize(
        expand_to_all_datasets(channels, existing_files).fillna({"state": "missing"})
    )
    missing_exports = find_missing_exports(
        channels, exports, materialize(latest_exports(channels, exports))
    )
    missing_inputs = write_table(
        missing_exports.unionByName(find_missing_columns(files, rules.resolve)),
        logs,
        "unfound",
    )

    file_warning = format_string(
        "channel %d, %s: the processed file is %s", *FILE_KEY, "state"
    )
    warning_lines = missing_inputs.select(warning_text().alias("line")).union(
        files.filter(is_broken()).select(file_warning)
    )
    warning_lines.orderBy("line").write.mode("overwrite").text(
        join_path(logs, "warnings")
    )
    log_file_status_warnings("check", files, "state", "ready")
    return missing_inputs


def clean_dates(spark: SparkSession, processed: str, output: str) -> DataFrame:
    """Validate the records in each dates file, rejecting 'Total' rows, repeated headers and invalid dates.

    Returns one row per record, with ``form`` set to 'iso', 'named' or 'rejected'. The full records are written to
    ``<output>/date_records``, partitioned into ``outcome=kept`` (valid date) and ``outcome=rejected``.
    """
    date_pos = col("date_at")
    parsed_date = col("date")
    chunks = parse_files(
        read_processed(spark, processed).filter(col("dataset") == "dates")
    )
    lower_names = transform("header", lambda name: lower(name))
    chunks = filter_not_null(
        with_pushdown_barrier(
            chunks, "date_at", find_exact_match(lower_names, lit(DATE_HEADERS))
        ),
        "date_at",
    )
    records_df = (
        records(
            with_date_format(chunks, date_pos),
            "channel_id",
            "piece",
            "header",
            "date_at",
            "has_iso_days",
        )
        .withColumn("raw_date", cell_at(col("cells"), date_pos))
        .withColumn("date", cast_cell(col("raw_date"), "date"))
        .select(
            "channel_id",
            "piece",
            "record_no",
            "raw_date",
            when(parsed_date.isNull(), "rejected")
            .when(col("has_iso_days"), "iso")
            .otherwise("named")
            .alias("form"),
            parsed_date,
            record_to_map(col("header"), col("cells")).alias("cells"),
            when(parsed_date.isNull(), "rejected").otherwise("kept").alias("outcome"),
        )
    )
    written_df = write_table(records_df, output, "date_records", "outcome")
    rejected_in_file = F.sum(count_if(col("outcome") == "rejected")).over(
        Window.partitionBy("channel_id")
    )
    rejected_counts = written_df.groupBy("channel_id", "piece").agg(
        rejected_in_file.alias("rejected_in_file")
    )
    return written_df.join(rejected_counts, ["channel_id", "piece"], "left").drop(
        "piece", "cells", "outcome"
    )


def check_daily_rows(
    daily_tables: Mapping[str, DataFrame], quarantine: str
) -> DataFrame:
    """Return the fault counts of the daily tables, and copy the undated rows to ``<quarantine>/undated_rows``."""
    quality_counts = quality.compute_quality_counts(daily_tables)
    write_table(
        quality.undated_rows(daily_tables, quality_counts), quarantine, "undated_rows"
    )
    return quality.daily_row_quality(daily_tables, quality_counts)
