"""Batch job entry points, each run on a folder of tables as ``job(spark, folder)``.

Every call writes to a new folder under ``spark.checkpoint.dir`` and returns the job's result.
Processed files are packed into a table, matching the input folder's format. To set the output path
or write a directory tree of files, call the job from its own module or from the command line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewledger.jobs import (
    analyze,
    document,
    history,
    incremental,
    ingest,
    load,
    refresh,
    standardize,
    validate,
)
from viewledger.jobs.scripts import CAMPAIGN_SCRIPT, run_script
from viewledger.jobs.update import update_channels
from viewledger.operators.csv_files import copy_processed, open_processed
from viewledger.operators.rows import union_by_name
from viewledger.plans.charts import subscriber_breakdown
from viewledger.sources.reports import Reports
from viewledger.sources.storage import join_path, new_run_path
from viewledger.sources.tables import Tables
from viewledger.sources.warehouse import Warehouse


def ingest_latest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each channel's latest exports into a processed folder, and return each dataset's status."""
    tables = Tables(spark, folder)
    return ingest.ingest(
        tables.read("channels"),
        tables.location("export_files"),
        _new_processed_path(spark),
    )


def standardize_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed files with standardized column names and dates, and return the changes per file."""
    tables = Tables(spark, folder)
    return standardize.standardize(
        spark,
        tables.location("processed_files"),
        _new_processed_path(spark),
        tables.rules(),
    )


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the processed files into the five warehouse tables, and return all their rows."""
    tables = Tables(spark, folder)
    warehouse_path = new_run_path(spark, "warehouse")
    load.build_warehouse(_read_processed_files(tables), warehouse_path, tables.rules())
    return Warehouse(spark, warehouse_path).all_rows()


def reload_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily rows into the five warehouse tables, and return the size of each table."""
    return load.reload_warehouse(
        spark, Tables(spark, folder).all_daily(), new_run_path(spark, "warehouse")
    )


def coercion_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid, empty and rejected cells of each typed column, and quarantine the rejected ones."""
    tables = Tables(spark, folder)
    return load.audit_cells(
        _read_processed_files(tables), new_run_path(spark, "quarantine"), tables.rules()
    )


def analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write each channel's KPIs, chart series and headlines from its processed files, and return the KPIs."""
    tables = Tables(spark, folder)
    return analyze.analyze(
        _read_processed_files(tables),
        new_run_path(spark, "reports"),
        tables.rules(),
        **tables.names(),
    )


def data_dictionary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the name and type of every column in the processed files."""
    return document.write_data_dictionary(
        _read_processed_files(Tables(spark, folder)), new_run_path(spark, "reports")
    )


def kpi_summary_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Save the network-wide KPI row, and return the summary lines generated from the saved file."""
    tables = Tables(spark, folder)
    reports_path = new_run_path(spark, "reports")
    document.write_network_kpis(
        {name: tables.daily(name) for name in ("content", "dates", "subscriptions")},
        reports_path,
    )
    return document.network_kpi_lines(spark, reports_path)


def subscriber_breakdown_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each channel's views per subscription status as CSV, then read back and return the result."""
    breakdown = subscriber_breakdown(Tables(spark, folder).daily("subscriptions"))
    return Reports(spark, new_run_path(spark, "reports")).write(
        "subscriber_breakdown", breakdown
    )


def notebook_questions_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse and the reports, and run the five campaign queries for every channel."""
    tables = Tables(spark, folder)
    warehouse_path = new_run_path(spark, "warehouse")
    reports_path = new_run_path(spark, "reports")
    processed_path = tables.location("processed_files")
    return refresh.run_campaign_review(
        spark,
        processed_path,
        warehouse_path,
        reports_path,
        tables.rules(),
        **tables.names(),
    )


def sql_script_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, run the SQL script with the five campaign queries, and return the saved results."""
    tables = Tables(spark, folder)
    warehouse_path = new_run_path(spark, "warehouse")
    load.build_warehouse(_read_processed_files(tables), warehouse_path, tables.rules())
    script = CAMPAIGN_SCRIPT.read_text(encoding="utf-8")
    results = run_script(
        Warehouse(spark, warehouse_path), script, new_run_path(spark, "answers")
    )
    return union_by_name(
        df.select(lit(index).alias("statement"), "*")
        for index, df in enumerate(results, start=1)
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from raw exports to reports, and return a load summary per channel and dataset."""
    tables = Tables(spark, folder)
    output_path = new_run_path(spark, "refresh")
    channels = tables.read("channels")
    raw_path = tables.location("export_files")
    countries = tables.names().get("country_names")
    return refresh.full_refresh(
        channels,
        raw_path,
        output_path,
        tables.rules(),
        country_names=countries,
        packed=True,
    )


def apply_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest exports to a copy of the processed files, and return the dates added and removed per dataset."""
    tables = Tables(spark, folder)
    processed_path = _new_processed_path(spark)
    copy_processed(spark, tables.location("processed_files"), processed_path)
    output_paths = (
        processed_path,
        new_run_path(spark, "warehouse"),
        new_run_path(spark, "reports"),
    )
    channels = tables.read("channels")
    raw_path = tables.location("export_files")
    countries = tables.read("country_names")
    return update_channels(channels, raw_path, *output_paths, tables.rules(), countries)


def publish_channel_days(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the dashboard table with each channel's latest metrics and top performers per day."""
    return load.publish_channel_days(
        spark, Tables(spark, folder).all_daily(), new_run_path(spark, "warehouse")
    )


def input_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return missing export folders, files and columns, with the candidates tried and the names available."""
    tables = Tables(spark, folder)
    logs_path = new_run_path(spark, "logs")
    raw_path = tables.location("export_files")
    processed_path = tables.location("processed_files")
    return validate.check_inputs(
        tables.read("channels"), raw_path, processed_path, logs_path, tables.rules()
    )


def dataset_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each channel's datasets are ready, empty, broken or missing, and register the readable ones."""
    tables = Tables(spark, folder)
    return validate.register_datasets(
        tables.read("channels"), tables.location("processed_files")
    )


def clean_export_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the date of every record in the dates files, and write the records with their parsed dates."""
    processed_path = Tables(spark, folder).location("processed_files")
    return validate.clean_dates(spark, processed_path, new_run_path(spark, "dates"))


def daily_row_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid rows per daily table and channel, and quarantine those without a date."""
    return validate.check_daily_rows(
        Tables(spark, folder).all_daily(), new_run_path(spark, "quarantine")
    )


def merge_export_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each channel's views per date and country, merged from all its snapshots."""
    raw_path = Tables(spark, folder).location("export_files")
    return history.merge_geography_snapshots(
        spark, raw_path, new_run_path(spark, "history")
    )


def upsert_restated_content(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the content backlog, then the last four weeks' exports, keeping the latest row per video and date."""
    output_path = new_run_path(spark, "content")
    for batch_id, batch in enumerate(
        incremental.split_backlog_and_recent(Tables(spark, folder).daily("content"))
    ):
        incremental.upsert_content_batch(batch, output_path, batch_id)
    return incremental.current_content_table(spark, output_path).read()


def incremental_traffic_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the traffic backlog by month, then refresh the summary with the last four weeks' exports."""
    output_path = new_run_path(spark, "traffic")
    traffic = Tables(spark, folder).daily("traffic")
    backlog, recent_batch = incremental.split_backlog_and_recent(traffic)
    incremental.refresh_traffic_summary(backlog, output_path)
    return incremental.refresh_traffic_summary(
        traffic, output_path, delivery=recent_batch
    )


def _read_processed_files(tables: Tables) -> DataFrame:
    return open_processed(tables.spark, tables.location("processed_files"))


def _new_processed_path(spark: SparkSession) -> str:
    return join_path(new_run_path(spark, "processed"), "processed_files.parquet")
