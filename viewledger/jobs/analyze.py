"""Analyze processed files to produce each channel's KPI row, chart series, headlines and audience summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from viewledger.jobs.notices import log, log_file_status_warnings
from viewledger.operators.csv_files import FILE_KEY
from viewledger.operators.typed_records import TypedFiles, column_position, typed_files
from viewledger.plans import charts, headlines
from viewledger.plans.files import file_state, expand_to_all_datasets
from viewledger.plans.kpis import KPI_TYPES, kpi_rows
from viewledger.plans.resolution import resolution_report, resolved
from viewledger.rules import DEFAULT_RULES, ColumnRules, HeaderMappings
from viewledger.session import run_concurrently
from viewledger.sources.reports import Reports

# Default header candidates for the daily chart's views column; the rules can override them.
DAILY_VIEWS_HEADERS = ["views", "view_count"]

# Target columns for which a missing column must be distinguished from an empty one.
_TRACKED_COLUMNS = ("video_id", "date", "views")


def analyze(
    chunks: DataFrame,
    reports: str,
    rules: ColumnRules = DEFAULT_RULES,
    country_names: DataFrame | None = None,
    channels: DataFrame | None = None,
) -> DataFrame:
    """Write reports from parsed processed files and return one KPI row per channel that has files.

    Columns are matched leniently. A channel with a missing dataset or column gets default KPIs and no
    rows in the affected series; see ``datasets``, ``resolved_columns`` and ``dropped_rows`` for the cause.
    """
    with cast_files_leniently(chunks, rules) as typed:
        return write_analysis(typed, reports, rules, country_names, channels)


def cast_files_leniently(
    chunks: DataFrame,
    rules: ColumnRules,
    metadata_cols: Sequence[str] = (),
    second: HeaderMappings | None = None,
) -> AbstractContextManager[TypedFiles]:
    """Resolve columns leniently and cast them with ``typed_files`` for analysis, adding each file's ``state``."""
    presence_flags = {
        f"has_{target}": column_position(target).isNotNull()
        for target in _TRACKED_COLUMNS
    }
    resolved_chunks = resolved(chunks, _get_header_candidates(rules)).withColumns(
        {"state": file_state(), **presence_flags}
    )
    return typed_files(
        resolved_chunks,
        ["state", "header", "positions", *metadata_cols],
        list(presence_flags),
        second=second,
    )


def write_analysis(
    typed: TypedFiles,
    reports: str,
    rules: ColumnRules,
    country_names: DataFrame | None = None,
    channels: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Like ``analyze``, but for the output of ``cast_files_leniently``. ``only`` limits the channels updated."""
    store = Reports(typed.files.sparkSession, reports, only)
    chart_records = {
        dataset: records.filter("has_views")
        for dataset, records in typed.records.items()
    }

    def write_metrics() -> DataFrame:
        breakdown = charts.subscriber_breakdown(chart_records["subscriptions"])
        return _write_reports(
            store, {"kpis": _compute_kpis(typed), "subscriber_breakdown": breakdown}
        )["kpis"]

    def write_charts() -> None:
        series = _write_reports(store, charts.all_series(chart_records, country_names))
        store.write("headlines", headlines.chart_headlines(series, channels))

    def write_input_reports() -> None:
        _log_input_reports(
            _write_reports(
                store, _build_input_reports(typed, _get_header_candidates(rules))
            )
        )

    return run_concurrently(
        store.spark, [write_metrics, write_charts, write_input_reports]
    )[0]


def _get_header_candidates(rules: ColumnRules) -> HeaderMappings:
    return {
        **rules.resolve,
        "dates": {"views": DAILY_VIEWS_HEADERS, **rules.resolve.get("dates", {})},
    }


def _compute_kpis(typed: TypedFiles) -> DataFrame:
    """Compute KPIs per channel. If the ID or date column is missing, each record counts as one video or day."""
    video_key = when(col("has_video_id"), col("video_id")).otherwise(
        col("record_no").cast("string")
    )
    return kpi_rows(
        typed.records["content"].withColumn("video_id", video_key),
        typed.records["dates"].filter(col("date").isNotNull() | ~col("has_date")),
        typed.records["subscriptions"],
        keys=typed.files,
    ).select("channel_id", *KPI_TYPES)


def _build_input_reports(
    typed: TypedFiles, candidates: HeaderMappings
) -> dict[str, DataFrame]:
    states = expand_to_all_datasets(
        typed.files.select("channel_id").distinct(),
        typed.files.select(*FILE_KEY, "state"),
    )
    null_date_rows = typed.records["dates"].filter(
        col("date").isNull() & col("has_date")
    )
    return {
        "datasets": states.fillna({"state": "missing"}),
        "resolved_columns": resolution_report(typed.files, candidates, explain=True),
        "dropped_rows": null_date_rows.groupBy("channel_id").agg(
            count("*").alias("dropped_rows")
        ),
    }


def _write_reports(
    store: Reports, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    write_tasks = (partial(store.write, name, df) for name, df in reports.items())
    return dict(zip(reports, run_concurrently(store.spark, write_tasks)))


def _log_input_reports(input_reports: Mapping[str, DataFrame]) -> None:
    log_file_status_warnings("analyze", input_reports["datasets"], "state", "ready")
    if warning_count := input_reports["resolved_columns"].filter("warning").count():
        log.warning("analyze: %d columns were guessed or not found", warning_count)
    if (
        dropped_count := input_reports["dropped_rows"]
        .agg(F.sum("dropped_rows"))
        .first()[0]
    ):
        log.warning("analyze: dropped %d rows without a date", dropped_count)
