"""Load the warehouse from processed files or daily tables, and audit cells that fail type casting."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, isnull, posexplode_outer, when

from viewledger.datasets import COLUMN_TYPES, CONVERTED_COLUMNS
from viewledger.functions import cells
from viewledger.functions.csv_text import cell_at
from viewledger.functions.measures import conditional_sum
from viewledger.jobs.notices import log, log_file_status_warnings
from viewledger.operators.csv_files import FILE_KEY, is_broken
from viewledger.operators.joins import replace_by_key
from viewledger.operators.rows import filter_valid_dates
from viewledger.operators.typed_records import (
    column_position,
    typed_files,
    cast_cell,
    with_date_format,
    with_positions,
)
from viewledger.plans.channel_days import channel_days, count_rows_per_week
from viewledger.plans.files import file_state
from viewledger.rules import DEFAULT_RULES, ColumnRules, HeaderMappings
from viewledger.session import run_concurrently
from viewledger.sources.storage import materialize, write_table
from viewledger.sources.warehouse import Warehouse

_OUTCOMES = ("valid", "empty", "fractional", "invalid")


class FractionalCountError(ValueError):
    """Raised in strict mode when a count column, such as views, has a fractional value."""


def build_warehouse(
    chunks: DataFrame, warehouse: str, rules: ColumnRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the five tables with records from parsed processed files, and return each file's ``state``.

    Cells that cannot be cast to their column's type become null; ``audit_cells`` lists them. Unreadable files
    are skipped. The result is also saved to ``<warehouse>/_logs/load``.
    """
    resolved_chunks = with_positions(chunks, rules.warehouse).withColumn(
        "state", file_state()
    )
    with typed_files(resolved_chunks, about_file=["state"]) as typed:
        return load_records(typed.files, typed.records, warehouse)


def load_records(
    files: DataFrame,
    records: Mapping[str, DataFrame],
    warehouse: str,
    only: DataFrame | None = None,
) -> DataFrame:
    """Like ``build_warehouse``, but for typed records and their files. ``only`` limits the channels replaced."""
    target = Warehouse(files.sparkSession, warehouse)
    if only is not None:
        existing_tables = target.tables().items()
        records = {
            name: replace_by_key(table, only, records[name].select(*table.columns))
            for name, table in existing_tables
        }
    target.replace(records)
    load_log = write_table(files.select(*FILE_KEY, "state"), warehouse, "_logs/load")
    log_file_status_warnings("load", load_log, "state", "ready")
    return load_log


def publish_channel_days(
    spark: SparkSession, daily_tables: Mapping[str, DataFrame], warehouse: str
) -> DataFrame:
    """Overwrite and return the ``channel_days`` table, and log how many rows were dropped for a null date."""
    weekly_counts = count_rows_per_week(daily_tables)
    publish_task = partial(
        Warehouse(spark, warehouse).publish,
        "channel_days",
        channel_days(daily_tables, weekly_counts),
    )
    null_date_count_df = weekly_counts.agg(conditional_sum(isnull("week_no"), "count"))
    table, (dropped_count,) = run_concurrently(
        spark, [publish_task, null_date_count_df.first]
    )
    log.log(
        logging.WARNING if dropped_count else logging.INFO,
        "publish: dropped %d rows without a date",
        dropped_count,
    )
    return table


def reload_warehouse(
    spark: SparkSession, daily_tables: Mapping[str, DataFrame], warehouse: str
) -> DataFrame:
    """Overwrite the five tables with daily rows, excluding the dates dataset's 'Total' rows; return an overview."""
    target = Warehouse(spark, warehouse)
    target.replace({**daily_tables, "dates": filter_valid_dates(daily_tables["dates"])})
    return target.overview()


def audit_cells(
    chunks: DataFrame,
    quarantine_path: str,
    rules: ColumnRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Count valid, empty and rejected (loaded as null) cells per parsed file and typed column.

    Rejected cells are written to ``<quarantine_path>/rejected_cells``. If ``strict`` is set, a fractional
    count raises ``FractionalCountError`` after that write.
    """
    group_keys = [*FILE_KEY, "target", "column_name"]
    outcome = col("outcome")
    is_rejected = outcome.isin("fractional", "invalid")
    # Compute both outputs in one pass: each rejected cell forms its own group, while other cells are only counted.
    cell_counts = materialize(
        _validate_cells(chunks, rules.warehouse)
        .groupBy(
            *group_keys,
            "outcome",
            *(
                when(is_rejected, col(name)).alias(name)
                for name in ("record_no", "text")
            ),
        )
        .count()
    )
    rejected_cells = write_table(
        cell_counts.filter(is_rejected).drop("count"), quarantine_path, "rejected_cells"
    )
    if strict and (cell := rejected_cells.filter(outcome == "fractional").first()):
        raise FractionalCountError(
            f"channel {cell.channel_id}, {cell.dataset}, record {cell.record_no}: {cell.column_name} is {cell.text!r}"
        )
    count_exprs = (
        conditional_sum(outcome == name, "count").alias(f"{name}_cells")
        for name in _OUTCOMES
    )
    return cell_counts.groupBy(*group_keys).agg(*count_exprs)


def _validate_cells(chunks: DataFrame, header_mappings: HeaderMappings) -> DataFrame:
    """Return one row per record and typed target column. Files with no records yield rows with a null ``outcome``."""
    typed_mappings = {
        dataset: {
            target: headers
            for target, headers in targets.items()
            if target in CONVERTED_COLUMNS
        }
        for dataset, targets in header_mappings.items()
    }
    metadata_cols = (*FILE_KEY, "header", "positions", "has_iso_days", "records_before")
    return (
        with_date_format(
            with_positions(chunks.filter(~is_broken()), typed_mappings),
            column_position("date"),
        )
        .select(*metadata_cols, posexplode_outer("records").alias("index", "cells"))
        .select("*", explode("positions").alias("target", "position"))
        .withColumns(
            {
                "column_name": get("header", col("position") - 1),
                "record_no": col("records_before") + col("index") + 1,
                "text": cell_at(col("cells"), col("position")),
            }
        )
        .withColumn(
            "outcome", when(col("record_no").isNotNull(), _classify_cell(col("text")))
        )
    )


def _classify_cell(text: Column) -> Column:
    def has_target_type(dtype: str) -> Column:
        return col("target").isin(
            [
                target
                for target, target_type in COLUMN_TYPES.items()
                if target_type == dtype
            ]
        )

    outcome = when(text.isNull(), "empty")
    for dtype in ("bigint", "double", "date"):
        outcome = outcome.when(
            has_target_type(dtype) & cast_cell(text, dtype).isNotNull(), "valid"
        )
    is_fractional = (
        has_target_type("bigint")
        & cells.number(text).isNotNull()
        & cells.has_fraction(text)
    )
    return outcome.when(is_fractional, "fractional").otherwise("invalid")
