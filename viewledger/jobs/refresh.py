"""Orchestrate jobs to rebuild the warehouse and reports from processed files, or end to end from raw exports."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from viewledger.jobs.analyze import cast_files_leniently, write_analysis
from viewledger.jobs.document import write_dictionary, write_summaries
from viewledger.jobs.ingest import ingest, read_last_ingested
from viewledger.jobs.load import load_records
from viewledger.jobs.notices import log
from viewledger.operators.csv_files import FILE_KEY, parse_files
from viewledger.operators.joins import make_key_filter
from viewledger.plans.files import expand_to_all_datasets, with_column_types
from viewledger.plans.questions import channel_answers
from viewledger.rules import DEFAULT_RULES, ColumnRules
from viewledger.session import run_concurrently
from viewledger.sources.folders import is_packed, read_processed
from viewledger.sources.reports import Reports
from viewledger.sources.storage import join_path, flag_is_set, set_flag
from viewledger.sources.warehouse import Warehouse


class Run:
    """Runs pipeline steps. Given a ``run_id``, writes completion markers so a restart with that ID skips finished steps.

    Every step is idempotent and overwrites its own output, so the markers save time but are not required
    for correctness.
    """

    def __init__(self, spark: SparkSession, folder: str, run_id: str | None = None):
        if run_id is not None and not re.fullmatch(r"\w[\w.-]*", run_id):
            raise ValueError(
                f"a run id consists of letters, digits, '.', '_' and '-', unlike {run_id!r}"
            )
        self.spark = spark
        self.marks = run_id and join_path(folder, "_runs", run_id)

    def step(self, job: Callable, *args, **kwargs) -> None:
        """Run a job unless it has already completed in this run."""
        marker_path = self.marks and join_path(self.marks, job.__name__)
        if marker_path and flag_is_set(self.spark, marker_path):
            log.info("refresh: %s is already done", job.__name__)
            return
        job(*args, **kwargs)
        if marker_path:
            set_flag(self.spark, marker_path)


def run_campaign_review(
    spark: SparkSession,
    processed: str,
    warehouse: str,
    reports: str,
    rules: ColumnRules = DEFAULT_RULES,
    country_names: DataFrame | None = None,
    channels: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the warehouse and all reports, then answer the five campaign questions for every channel.

    For ad hoc queries, use ``Warehouse(spark, warehouse).sql``.
    """
    files = read_processed(spark, processed)
    lookups = {"country_names": country_names, "channels": channels}
    publish(
        Run(spark, reports),
        files,
        warehouse,
        reports,
        rules,
        is_packed(processed),
        **lookups,
    )
    warehouse_store = Warehouse(spark, warehouse)
    log.info(
        "review: the warehouse has the tables %s",
        ", ".join(warehouse_store.table_names()),
    )
    return channel_answers(warehouse_store.tables())


def full_refresh(
    channels: DataFrame,
    raw: str,
    output: str,
    rules: ColumnRules = DEFAULT_RULES,
    skip_standardize: bool = False,
    run_id: str | None = None,
    country_names: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Build ``processed``, ``warehouse`` and ``reports`` under ``output`` from the raw exports.

    Returns a warehouse load summary for each channel and dataset. If an export is missing or malformed, the
    processed file from an earlier run is retained but excluded from the load and reports. If interrupted, rerun
    the job; with the same ``run_id`` it resumes from the first incomplete step. With ``packed``, the processed
    files are stored as rows of a single table, ``processed.parquet``.
    """
    spark = channels.sparkSession
    processed = join_path(output, "processed.parquet" if packed else "processed")
    warehouse = join_path(output, "warehouse")
    reports = join_path(output, "reports")
    run = Run(spark, output, run_id)
    run.step(
        ingest,
        channels,
        raw,
        processed,
        None if skip_standardize else rules.standardize,
    )
    last_ingested = read_last_ingested(spark, processed)
    files = make_key_filter(last_ingested)(read_processed(spark, processed))
    publish(
        run,
        files,
        warehouse,
        reports,
        rules,
        packed,
        channels=channels,
        country_names=country_names,
    )

    metrics = (
        Warehouse(spark, warehouse)
        .all_rows()
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("row_count"), F.sum("views").alias("total_views"))
    )
    summary = expand_to_all_datasets(
        channels, last_ingested.withColumn("loaded", lit(True))
    ).join(metrics, list(FILE_KEY), "left")
    return summary.fillna({"loaded": False, "row_count": 0})


def publish(
    run: Run,
    files: DataFrame,
    warehouse: str,
    reports: str,
    rules: ColumnRules,
    packed: bool,
    only: DataFrame | None = None,
    **lookups: DataFrame | None,
) -> None:
    """Write the warehouse, data dictionary and analysis in one pass, for all channels or those in ``only``."""
    report_store = Reports(run.spark, reports)
    with cast_files_leniently(
        with_column_types(parse_files(files)),
        rules,
        ["columns"],
        second=rules.warehouse,
    ) as typed:

        def analyze_and_summarize() -> None:
            run.step(write_analysis, typed, reports, rules, only=only, **lookups)
            run.step(write_summaries, run.spark, reports, packed, only)

        load_warehouse = partial(
            run.step, load_records, typed.files, typed.second, warehouse, only
        )
        build_dictionary = partial(
            run.step, write_dictionary, typed.files, reports, only
        )
        report_store.mark_complete(False)
        run_concurrently(
            run.spark, [analyze_and_summarize, load_warehouse, build_dictionary]
        )
        report_store.mark_complete(True)
