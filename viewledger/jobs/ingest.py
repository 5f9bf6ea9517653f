"""Ingest the latest export of each channel's five datasets from the raw folder into the processed folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    get,
    isnull,
    transform,
    when,
)

from viewledger.jobs.notices import log_file_status_warnings
from viewledger.jobs.standardize import standardize_chunks, write_standardize_log
from viewledger.operators.csv_files import (
    FILE_KEY,
    to_csv_text,
    parse_files,
    one_row_per_file,
)
from viewledger.operators.rows import filter_not_null
from viewledger.plans.exports import (
    select_latest_files,
    latest_exports,
    find_missing_exports,
    warning_text,
)
from viewledger.plans.files import expand_to_all_datasets
from viewledger.rules import HeaderMappings
from viewledger.session import run_concurrently
from viewledger.sources.folders import read_raw, write_processed
from viewledger.sources.storage import (
    cached,
    join_path,
    materialize,
    read_table,
    write_table,
)

SOURCE_COLUMN = "source"

_INGEST_LOG_PATH = "_logs/ingest"


def ingest(
    channels: DataFrame,
    raw: str,
    processed: str,
    synonyms: HeaderMappings | None = None,
) -> DataFrame:
    """Run the ingestion and return one row per channel and dataset with its ``status``: 'ok', 'missing' or 'error'.

    Only 'ok' datasets are written; the others keep their existing processed file. An unreadable export
    does not fall back to an older one, which would present stale data as current. The result is also
    saved to ``<processed>/_logs/ingest``, and failed export lookups are listed in ``_logs/missing_exports``.
    If ``synonyms`` is given, the files are standardized in the same pass.
    """
    exports = read_raw(channels.sparkSession, raw)
    selected_exports = materialize(latest_exports(channels, exports))
    files = select_latest_files(exports, selected_exports)
    if synonyms is None:
        chunks = parse_files(files, tagged).select(
            *FILE_KEY, "record_count", *to_csv_text()
        )
    else:
        chunks = standardize_chunks(files, synonyms, tagged)

    def write_warnings() -> None:
        warnings = find_missing_exports(channels, exports, selected_exports).select(
            *FILE_KEY, warning_text().alias("warning")
        )
        write_table(warnings, processed, "_logs/missing_exports")

    def write_ingest_log() -> DataFrame:
        row_counts = one_row_per_file(chunks).select(
            *FILE_KEY, col("record_count").alias("row_count")
        )
        datasets = expand_to_all_datasets(channels, selected_exports).join(
            row_counts, list(FILE_KEY), "left"
        )
        status = (
            when(isnull("file_name"), "missing")
            .when(isnull("row_count"), "error")
            .otherwise("ok")
        )
        ingest_log = datasets.select(
            *FILE_KEY, status.alias("status"), "folder", "file_name", "row_count"
        )
        ingest_log = write_table(ingest_log, processed, _INGEST_LOG_PATH)
        log_file_status_warnings("ingest", ingest_log, "status", "ok")
        return ingest_log

    with cached(chunks):
        valid_chunks = filter_not_null(chunks, "record_count")
        write_processed(valid_chunks, processed)
        extra_log_tasks = (
            []
            if synonyms is None
            else [partial(write_standardize_log, valid_chunks, processed)]
        )
        return run_concurrently(
            channels.sparkSession, [write_ingest_log, write_warnings, *extra_log_tasks]
        )[0]


def read_last_ingested(spark: SparkSession, processed: str) -> DataFrame:
    """Return the channel and dataset of each file written by the last ``ingest`` run."""
    ingest_log = read_table(
        spark,
        join_path(processed, _INGEST_LOG_PATH),
        "channel_id bigint, dataset string, status string",
    )
    return ingest_log.filter(col("status") == "ok").select(*FILE_KEY)


def tagged(pieces: DataFrame) -> DataFrame:
    """Set each record's source column to its folder name, adding the column if it is missing."""

    def set_source(record: Column) -> Column:
        return transform(
            "header",
            lambda name, index: when(name == SOURCE_COLUMN, col("folder")).otherwise(
                get(record, index)
            ),
        )

    header = col("header")
    header = when(array_contains(header, SOURCE_COLUMN), header).otherwise(
        array_append(header, SOURCE_COLUMN)
    )
    return pieces.withColumn("header", header).withColumn(
        "records", transform("records", set_source)
    )
