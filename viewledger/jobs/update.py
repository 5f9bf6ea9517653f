"""Incrementally update a processed folder from new exports, reprocessing only the affected channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    coalesce,
    col,
    collect_set,
    flatten,
    isnotnull,
    lower,
    size,
    struct,
    transform,
    when,
)

from viewledger.functions.cells import iso_day, named_day
from viewledger.functions.csv_text import cell_at, position_of
from viewledger.jobs.ingest import tagged
from viewledger.jobs.notices import log
from viewledger.jobs.refresh import Run, publish
from viewledger.jobs.standardize import standardize_chunks
from viewledger.jobs.validate import DATE_HEADERS
from viewledger.operators.csv_files import FILE_KEY, open_processed
from viewledger.operators.joins import make_key_filter
from viewledger.operators.rows import with_pushdown_barrier, filter_not_null
from viewledger.plans.exports import select_latest_files, latest_exports
from viewledger.plans.files import expand_to_all_datasets
from viewledger.rules import DEFAULT_RULES, ColumnRules
from viewledger.sources.folders import (
    is_packed,
    read_processed,
    read_raw,
    write_processed,
)
from viewledger.sources.reports import Reports
from viewledger.sources.storage import cached, materialize, write_table


def update_channels(
    channels: DataFrame,
    raw: str,
    processed: str,
    warehouse: str,
    reports: str,
    rules: ColumnRules = DEFAULT_RULES,
    country_names: DataFrame | None = None,
) -> DataFrame:
    """Apply new exports and return the ``action`` taken and the days gained and lost per channel and dataset.

    The action is 'added' or 'replaced' for a readable export. Otherwise it is 'kept' if a processed file exists and
    'absent' if not. Warehouse and report rows for other channels are preserved without recomputation. The first run,
    or a run after an interruption, processes all channels. The result is also saved to ``<processed>/_logs/update``.
    """
    spark = channels.sparkSession
    exports = read_raw(spark, raw)
    files = select_latest_files(exports, materialize(latest_exports(channels, exports)))
    new_chunks = standardize_chunks(
        files,
        rules.standardize,
        lambda chunks: tagged(_with_distinct_dates(chunks)),
        keep=["days"],
    )
    with cached(filter_not_null(new_chunks, "record_count")) as new_chunks:
        old_chunks = _with_distinct_dates(
            filter_not_null(open_processed(spark, processed), "record_count")
        )
        summary = write_table(
            _summarize_changes(channels, old_chunks, new_chunks),
            processed,
            "_logs/update",
        )
        write_processed(new_chunks, processed)
    if num_files_with_lost_days := summary.filter("days_lost > 0").count():
        log.warning(
            "update: %d files lack days that they had before", num_files_with_lost_days
        )

    files = read_processed(spark, processed)
    updated_channels = None
    if Reports(spark, reports).is_complete():
        updated_channels = (
            summary.filter(col("action").isin("added", "replaced"))
            .select("channel_id")
            .distinct()
        )
        if updated_channels.isEmpty():
            log.info(
                "update: no channel has a readable export, so the warehouse and the reports stay as they are"
            )
            return summary
        files = make_key_filter(updated_channels)(files)
    lookups = {"channels": channels, "country_names": country_names}
    publish(
        Run(spark, reports),
        files,
        warehouse,
        reports,
        rules,
        is_packed(processed),
        updated_channels,
        **lookups,
    )
    return summary


def _with_distinct_dates(chunks: DataFrame) -> DataFrame:
    """Add ``days``: the distinct ISO (``iso``) and month-name (``named``) dates in each chunk's leftmost date column."""
    date_pos = position_of(
        transform("header", lambda name: lower(name).isin(DATE_HEADERS)), True
    )
    date_strings = array_distinct(
        transform("records", lambda record: cell_at(record, col("_date_at")))
    )
    chunks = with_pushdown_barrier(
        with_pushdown_barrier(chunks, "_date_at", date_pos), "_texts", date_strings
    )
    iso_dates, month_name_dates = (
        array_compact(transform("_texts", parser)) for parser in (iso_day, named_day)
    )
    return chunks.withColumn(
        "days", struct(iso_dates.alias("iso"), month_name_dates.alias("named"))
    ).drop("_date_at", "_texts")


def _summarize_changes(
    channels: DataFrame, old_chunks: DataFrame, new_chunks: DataFrame
) -> DataFrame:
    def collect_file_dates(chunks: DataFrame, output_col: str) -> DataFrame:
        iso_dates, month_name_dates = (
            array_distinct(flatten(collect_set(f"days.{fmt}")))
            for fmt in ("iso", "named")
        )
        return chunks.groupBy(*FILE_KEY).agg(
            when(size(iso_dates) > 0, iso_dates)
            .otherwise(month_name_dates)
            .alias(output_col)
        )

    def count_set_difference(dates: Column, other_dates: Column) -> Column:
        return size(array_except(dates, other_dates)).cast("bigint")

    has_old = isnotnull("old")
    has_new = isnotnull("new")
    previous_dates = coalesce("old", array())
    current_dates = coalesce("new", "old", array())
    joined = expand_to_all_datasets(
        channels, collect_file_dates(old_chunks, "old")
    ).join(collect_file_dates(new_chunks, "new"), list(FILE_KEY), "left")
    return joined.select(
        *FILE_KEY,
        when(has_old & has_new, "replaced")
        .when(has_new, "added")
        .when(has_old, "kept")
        .otherwise("absent")
        .alias("action"),
        count_set_difference(current_dates, previous_dates).alias("days_gained"),
        count_set_difference(previous_dates, current_dates).alias("days_lost"),
        array_max(current_dates).alias("last_day"),
    )
