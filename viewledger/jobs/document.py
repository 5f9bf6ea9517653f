"""Generate the data dictionary, the KPI summary lines and each channel's executive summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, inline_outer, lit

from viewledger.jobs.notices import log, log_file_status_warnings
from viewledger.operators.csv_files import FILE_KEY, one_row_per_file
from viewledger.operators.joins import replace_by_key
from viewledger.operators.rows import filter_valid_dates, create_literal_df
from viewledger.plans.files import with_column_types
from viewledger.plans.kpis import KPI_TYPES, kpi_lines, kpi_rows
from viewledger.plans.summaries import KPIS_UNAVAILABLE, executive_summaries
from viewledger.session import run_concurrently
from viewledger.sources.folders import write_files
from viewledger.sources.reports import Reports
from viewledger.sources.storage import join_path, materialize, read_table, write_table

_HEADLINES_SCHEMA = (
    "channel_id bigint, insight string, headline string, subtitle string"
)
_KPI_LINES_SCHEMA = "kpi string, position int, value double, line string"


def write_data_dictionary(chunks: DataFrame, reports: str) -> DataFrame:
    """Write and return the column names and types of parsed processed files, with a blank ``description`` to fill in.

    Unreadable files are listed in the ``broken_files`` report.
    """
    return write_dictionary(
        materialize(
            with_column_types(one_row_per_file(chunks)).select(*FILE_KEY, "columns")
        ),
        reports,
    )


def write_dictionary(
    files: DataFrame, reports: str, only: DataFrame | None = None
) -> DataFrame:
    """Like ``write_data_dictionary``, for materialized ``with_column_types`` output. ``only`` limits the channels."""
    store = Reports(files.sparkSession, reports, only)
    columns = files.select(*FILE_KEY, inline_outer("columns"))
    is_readable = col("position").isNotNull()
    broken_files = store.write(
        "broken_files",
        columns.filter(~is_readable).select(*FILE_KEY, lit("broken").alias("state")),
    )
    log_file_status_warnings("document", broken_files, "state", "ready")
    dictionary = (
        columns.filter(is_readable)
        .withColumnRenamed("dataset", "table_name")
        .withColumn("description", lit(""))
    )
    return store.write("data_dictionary", dictionary)


def write_summaries(
    spark: SparkSession,
    reports: str,
    packed: bool = False,
    only: DataFrame | None = None,
) -> bool:
    """Write ``kpi_lines`` and ``summaries/<channel_id>.md`` from the saved analysis; return False if it is missing.

    If ``packed`` is set, write the summaries as rows of ``summaries.parquet`` instead. If ``only`` (a DataFrame
    of channel IDs) is given, the summaries of all other channels are left unchanged.
    """
    store = Reports(spark, reports, only)
    if not (store.has("kpis") and store.has("headlines")):
        log.warning("document: %s", KPIS_UNAVAILABLE)
        return False
    kpis = _read_saved_kpis(store, "kpis", ["channel_id bigint"])
    summaries = executive_summaries(kpis, store.read("headlines", _HEADLINES_SCHEMA))
    if packed:
        if only is not None:
            existing_summaries = read_table(
                spark, join_path(reports, "summaries.parquet"), summaries.schema
            )
            summaries = replace_by_key(existing_summaries, only, summaries)
        write_task = partial(write_table, summaries, reports, "summaries.parquet")
    else:
        write_task = partial(
            write_files,
            summaries,
            reports,
            format_string("summaries/%d.md", "channel_id"),
        )
    run_concurrently(
        spark,
        [
            write_task,
            partial(store.write, "kpi_lines", kpi_lines(kpis, ["channel_id"])),
        ],
    )
    return True


def write_network_kpis(
    daily_tables: Mapping[str, DataFrame], reports: str
) -> DataFrame:
    """Write and return a single row of network-wide KPIs."""
    kpis = kpi_rows(
        daily_tables["content"],
        filter_valid_dates(daily_tables["dates"]),
        daily_tables["subscriptions"],
        by=(),
    )
    return Reports(kpis.sparkSession, reports).write(
        "network_kpis", kpis.select(*KPI_TYPES)
    )


def network_kpi_lines(spark: SparkSession, reports: str) -> DataFrame:
    """Return summary lines for the saved network KPIs, or a single placeholder line if none are saved."""
    store = Reports(spark, reports)
    if not store.has("network_kpis"):
        return create_literal_df(
            spark, [(None, 1, None, KPIS_UNAVAILABLE)], _KPI_LINES_SCHEMA
        )
    return kpi_lines(_read_saved_kpis(store, "network_kpis"))


def _read_saved_kpis(
    store: Reports, name: str, key_fields: Sequence[str] = ()
) -> DataFrame:
    return store.read(
        name,
        ", ".join(
            [*key_fields, *(f"{kpi} {dtype}" for kpi, dtype in KPI_TYPES.items())]
        ),
    )
