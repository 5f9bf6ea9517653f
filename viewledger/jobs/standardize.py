"""Standardize column names in the processed files and clean the dates files."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    lit,
    size,
    transform,
    try_element_at,
    when,
)

from viewledger.functions.cells import number
from viewledger.functions.csv_text import cell_at, position_of
from viewledger.functions.headers import lookup_dataset_settings
from viewledger.jobs.notices import log_file_status_warnings
from viewledger.operators.csv_files import (
    FILE_KEY,
    Rewrite,
    to_csv_text,
    is_broken,
    parse_files,
)
from viewledger.operators.rows import with_pushdown_barrier
from viewledger.operators.typed_records import cast_cell, with_date_format
from viewledger.rules import DEFAULT_RULES, ColumnRules, HeaderMappings
from viewledger.sources.folders import is_packed, read_processed, write_processed
from viewledger.sources.storage import cached, materialize, write_table


def standardize(
    spark: SparkSession,
    processed: str,
    target: str | None = None,
    rules: ColumnRules = DEFAULT_RULES,
) -> DataFrame:
    """Rewrite the processed files, in place or to ``target``, and return one summary row per file.

    ``status`` is 'error' for a malformed file, which is not written, and 'no_date' for a dates file
    with no date column to validate. The job is idempotent. All files are read before any is
    overwritten. The summary is also saved to ``_logs/standardize`` alongside the output files.
    """
    chunks = standardize_chunks(read_processed(spark, processed), rules.standardize)
    # A packed table retains its earlier rows, but in a directory tree a retried task must not read an overwritten file.
    overwrites_input = target in (None, processed) and not is_packed(processed)
    with (
        nullcontext(materialize(chunks)) if overwrites_input else cached(chunks)
    ) as chunks:
        readable_chunks = chunks.filter(col("status") != "error")
        write_processed(
            readable_chunks if target else readable_chunks.filter("changed"),
            target or processed,
        )
        return write_standardize_log(chunks, target or processed)


def write_standardize_log(pieces: DataFrame, processed: str) -> DataFrame:
    """Write and return a per-file summary of the output of ``standardize_chunks``."""
    summary = pieces.groupBy(*FILE_KEY, "status", "header").agg(
        *(
            F.sum(metric).alias(metric)
            for metric in ("rows_kept", "rows_dropped", "subs_gained")
        )
    )
    summary = write_table(summary, processed, "_logs/standardize")
    log_file_status_warnings("standardize", summary, "status", "ok")
    return summary


def standardize_chunks(
    files: DataFrame,
    synonyms: HeaderMappings,
    preprocess: Rewrite = lambda pieces: pieces,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``preprocess``, standardize each chunk, and return its CSV text, file status, header and record metrics."""
    is_dates = col("dataset") == "dates"
    record_count = array_size("records")
    chunks = parse_files(
        files, lambda pieces: _rename_synonyms(preprocess(pieces), synonyms)
    ).withColumns(
        {
            "rows_read": record_count,
            "date_at": when(is_dates, position_of(col("header"), "date")),
            "gain_at": when(is_dates, position_of(col("header"), "subs_gained")),
        }
    )
    date_pos = col("date_at")
    gain_pos = col("gain_at")
    cleaned = array_compact(
        transform(
            "records", lambda record: _clean_date_record(record, date_pos, gain_pos)
        )
    )
    records = when(is_dates, cleaned).otherwise(col("records"))
    chunks = with_pushdown_barrier(
        with_date_format(chunks, date_pos), "records", records
    )
    subs_gained = aggregate(
        "records",
        lit(0.0),
        lambda acc, record: acc + cell_at(record, gain_pos).cast("double"),
    )
    return chunks.select(
        *FILE_KEY,
        *keep,
        "record_count",
        when(is_broken(), "error")
        .when(is_dates & date_pos.isNull(), "no_date")
        .otherwise("ok")
        .alias("status"),
        array_join("header", "|").alias("header"),
        record_count.alias("rows_kept"),
        (col("rows_read") - record_count).alias("rows_dropped"),
        when(gain_pos.isNotNull(), subs_gained).alias("subs_gained"),
        (is_dates | col("renamed")).alias("changed"),
        *to_csv_text(),
    )


def _rename_synonyms(pieces: DataFrame, synonyms: HeaderMappings) -> DataFrame:
    """Map synonyms to canonical column names, merging duplicate columns by each record's first non-empty value."""
    rename_maps = {
        dataset: {
            synonym: target for target, names in by_target.items() for synonym in names
        }
        for dataset, by_target in synonyms.items()
    }
    names = transform(
        "header",
        lambda name: coalesce(
            try_element_at(lookup_dataset_settings(rename_maps, "string"), name), name
        ),
    )
    header = array_distinct("_names")
    pieces = with_pushdown_barrier(pieces, "_names", names)
    pieces = pieces.withColumns({"header": header, "renamed": header != col("header")})

    def merge_duplicate_columns(record: Column) -> Column:
        def get_first_non_empty(name: Column) -> Column:
            return get(
                F.filter(
                    record,
                    lambda text, index: (get("_names", index) == name) & (text != ""),
                ),
                0,
            )

        return transform("header", get_first_non_empty)

    records = when(
        size("header") < size("_names"), transform("records", merge_duplicate_columns)
    ).otherwise(col("records"))
    return with_pushdown_barrier(pieces, "records", records).drop("_names")


def _clean_date_record(record: Column, date_pos: Column, gain_pos: Column) -> Column:
    """Format the date as yyyy-MM-dd and default an unparseable ``subs_gained`` to 0. Return null for an invalid date."""
    parsed_date = cast_cell(cell_at(record, date_pos), "date")

    def clean_cell(_: Column, index: Column) -> Column:
        is_invalid_gain = (index + 1).eqNullSafe(gain_pos) & number(
            cell_at(record, gain_pos)
        ).isNull()
        return (
            when(index + 1 == date_pos, parsed_date.cast("string"))
            .when(is_invalid_gain, "0")
            .otherwise(get(record, index))
        )

    return when(
        date_pos.isNull() | parsed_date.isNotNull(), transform("header", clean_cell)
    )
