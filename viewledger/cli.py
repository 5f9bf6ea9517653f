"""Analytics for a network of video channels. Locations must be paths or URIs accessible to all executors."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewledger.catalog import QUERIES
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
from viewledger.jobs.scripts import run_script
from viewledger.jobs.update import update_channels
from viewledger.operators.csv_files import open_processed
from viewledger.operators.rows import create_literal_df
from viewledger.rules import DEFAULT_RULES, ColumnRules
from viewledger.session import build_session
from viewledger.sources.folders import is_packed
from viewledger.sources.tables import Tables, read_lookup
from viewledger.sources.warehouse import Warehouse
from viewledger.streaming.content import ContentKpis
from viewledger.streaming.daily import CurrentDates, MovingAverage
from viewledger.streaming.geography import WeeklyCountryViews
from viewledger.streaming.job import BATCHES_PER_COMPACTION, CHANNEL_BUCKETS
from viewledger.streaming.snapshots import CurrentSnapshots
from viewledger.streaming.traffic import TrafficDailyCheck, TrafficLeaders

Command = Callable[[SparkSession, Namespace], DataFrame]

_STREAMS = {
    "snapshots": CurrentSnapshots,
    "dates": CurrentDates,
    "moving-average": MovingAverage,
    "content-kpis": ContentKpis,
    "traffic-leaders": TrafficLeaders,
    "traffic-check": TrafficDailyCheck,
    "weekly-countries": WeeklyCountryViews,
}

_ARGUMENTS = {
    "--tables": {"help": "the folder with the daily tables and lookups"},
    "--raw": {"help": "the raw exports: a tree of files, or a packed .parquet table"},
    "--processed": {
        "help": "the processed files: a tree of files, or a packed .parquet table"
    },
    "--target": {"help": "where to write instead of in place"},
    "--warehouse": {"help": "the folder of the five warehouse tables"},
    "--reports": {"help": "the folder for the reports"},
    "--quarantine": {"help": "the folder for what is set aside"},
    "--output": {"help": "the folder for the job's tables"},
    "--channels": {
        "help": "a Parquet or .csv table of channel_id, handle, channel_name"
    },
    "--rules": {
        "help": "a Parquet or .csv table of priority, stage, dataset, target, header"
    },
    "--country-names": {"help": "a Parquet or .csv table of code, country_name"},
    "--strict": {"action": "store_true", "help": "fail on a fractional count"},
    "--skip-standardize": {
        "action": "store_true",
        "help": "leave the ingested files as they are",
    },
    "--packed": {
        "action": "store_true",
        "help": "keep processed files and summaries in tables instead of trees",
    },
    "--run-id": {
        "help": "a name under which a stopped run goes on from its first unfinished step"
    },
    "--delivery": {
        "type": int,
        "help": "the number under which this delivery's unusable rows are kept",
    },
    "--delivered": {
        "help": "a folder whose traffic_daily.parquet holds just the rows that were added last"
    },
    "--logs": {"help": "the folder for the warnings"},
    "--buckets": {
        "type": int,
        "default": CHANNEL_BUCKETS,
        "help": "the partitions of a table by channel, for good",
    },
    "--compact-every": {
        "type": int,
        "default": BATCHES_PER_COMPACTION,
        "help": "batches between two compactions",
    },
    "--every": {
        "help": "keep running and look for new files at this interval, such as '10 minutes'"
    },
    "--batch-bytes": {"help": "at most how many bytes of files make one batch"},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "script": {"help": "a local file of SQL statements"},
    "stream": {"choices": _STREAMS},
    "statement": {
        "help": "Spark SQL over content, traffic, geography, subscriptions and dates"
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save its result or show the first rows."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewledger").setLevel(logging.INFO)
    result_df = options.run(build_session(), options)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="viewledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for argument in (*required, *optional):
            required_kwargs = (
                {"required": argument in required} if argument.startswith("--") else {}
            )
            subparser.add_argument(argument, **required_kwargs, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--save", help="a new folder for the whole result as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many rows to print if none are saved",
        )
    return parser


def _register_command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, required, optional
        return handler

    return register


@_register_command("ingest", "--channels", "--raw", "--processed")
def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest each channel's latest exports into the processed folder."""
    return ingest.ingest(
        _load_lookups(spark, options)["channels"], options.raw, options.processed
    )


@_register_command("standardize", "--processed", optional=["--target", "--rules"])
def _standardize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Standardize column names and normalize dates in the processed files."""
    return standardize.standardize(
        spark, options.processed, options.target, _load_rules(spark, options)
    )


@_register_command("load", "--processed", "--warehouse", optional=["--rules"])
def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the warehouse tables with records from the processed files."""
    return load.build_warehouse(
        open_processed(spark, options.processed),
        options.warehouse,
        _load_rules(spark, options),
    )


@_register_command(
    "analyze",
    "--processed",
    "--reports",
    optional=["--rules", "--channels", "--country-names"],
)
def _analyze(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write each channel's KPI row, chart series, headlines and subscriber breakdown."""
    chunks = open_processed(spark, options.processed)
    return analyze.analyze(
        chunks,
        options.reports,
        _load_rules(spark, options),
        **_load_lookups(spark, options),
    )


@_register_command("document", "--processed", "--reports")
def _document(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the data dictionary, and each channel's executive summary from the saved analysis."""
    document.write_summaries(
        spark, options.reports, packed=is_packed(options.processed)
    )
    return document.write_data_dictionary(
        open_processed(spark, options.processed), options.reports
    )


@_register_command(
    "refresh",
    "--channels",
    "--raw",
    "--output",
    optional=[
        "--rules",
        "--country-names",
        "--skip-standardize",
        "--packed",
        "--run-id",
    ],
)
def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest, standardize, load, analyze and document in one run."""
    return refresh.full_refresh(
        raw=options.raw,
        output=options.output,
        rules=_load_rules(spark, options),
        skip_standardize=options.skip_standardize,
        run_id=options.run_id,
        packed=options.packed,
        **_load_lookups(spark, options),
    )


@_register_command(
    "update",
    "--channels",
    "--raw",
    "--processed",
    "--warehouse",
    "--reports",
    optional=["--rules", "--country-names"],
)
def _update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert new exports into the processed files, and rebuild warehouse rows and reports for affected channels."""
    locations = {
        name: vars(options)[name]
        for name in ("raw", "processed", "warehouse", "reports")
    }
    return update_channels(
        **locations, rules=_load_rules(spark, options), **_load_lookups(spark, options)
    )


@_register_command(
    "review",
    "--processed",
    "--warehouse",
    "--reports",
    optional=["--rules", "--channels", "--country-names"],
)
def _review(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load, analyze and document, then run the five campaign review queries for every channel."""
    locations = options.processed, options.warehouse, options.reports
    return refresh.run_campaign_review(
        spark, *locations, _load_rules(spark, options), **_load_lookups(spark, options)
    )


@_register_command("sql", "statement", "--warehouse")
def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run an ad hoc SQL query against the warehouse."""
    return Warehouse(spark, options.warehouse).sql(options.statement)


@_register_command("script", "script", "--warehouse", "--output")
def _script(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL script against the warehouse, save each statement's result, and report row counts."""
    script = Path(options.script).read_text(encoding="utf-8-sig")
    results = run_script(Warehouse(spark, options.warehouse), script, options.output)
    return create_literal_df(
        spark,
        enumerate((df.count() for df in results), 1),
        "statement int, row_count bigint",
    )


@_register_command(
    "check-inputs", "--channels", "--raw", "--processed", "--logs", optional=["--rules"]
)
def _check_inputs(spark: SparkSession, options: Namespace) -> DataFrame:
    """Log missing export folders, files and columns, with the expected and available names."""
    channels_df = _load_lookups(spark, options)["channels"]
    return validate.check_inputs(
        channels_df,
        options.raw,
        options.processed,
        options.logs,
        _load_rules(spark, options),
    )


@_register_command("publish-days", "--tables", "--warehouse")
def _publish_days(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the channel_days dashboard table in the warehouse."""
    return load.publish_channel_days(
        spark, Tables(spark, options.tables).all_daily(), options.warehouse
    )


@_register_command(
    "audit-cells", "--processed", "--quarantine", optional=["--rules", "--strict"]
)
def _audit_cells(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count and quarantine values that the load coerces to null."""
    chunks = open_processed(spark, options.processed)
    return load.audit_cells(
        chunks, options.quarantine, _load_rules(spark, options), options.strict
    )


@_register_command("clean-dates", "--processed", "--output")
def _clean_dates(spark: SparkSession, options: Namespace) -> DataFrame:
    """Parse the date column of the dates files, and write records with and without a valid date separately."""
    return validate.clean_dates(spark, options.processed, options.output)


@_register_command("merge-snapshots", "--raw", "--output")
def _merge_snapshots(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the country history from all geography exports."""
    return history.merge_geography_snapshots(spark, options.raw, options.output)


@_register_command("reload", "--tables", "--warehouse")
def _reload(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the warehouse tables with rows from the daily tables."""
    return load.reload_warehouse(
        spark, Tables(spark, options.tables).all_daily(), options.warehouse
    )


@_register_command("check-rows", "--tables", "--quarantine")
def _check_rows(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count invalid rows in the daily tables and quarantine those without a valid date."""
    return validate.check_daily_rows(
        Tables(spark, options.tables).all_daily(), options.quarantine
    )


@_register_command("network-kpis", "--reports", optional=["--tables"])
def _network_kpis(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the saved network KPIs, recomputing them first if --tables is given."""
    if options.tables:
        document.write_network_kpis(
            Tables(spark, options.tables).all_daily(), options.reports
        )
    return document.network_kpi_lines(spark, options.reports)


@_register_command("merge-content", "--tables", "--output", "--delivery")
def _merge_content(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert a batch of content rows, keeping the latest row per video and date."""
    incremental.upsert_content_batch(
        Tables(spark, options.tables).daily("content"), options.output, options.delivery
    )
    return incremental.current_content_table(spark, options.output).read()


@_register_command("refresh-traffic", "--tables", "--output", optional=["--delivered"])
def _refresh_traffic(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh the monthly traffic summary, either in full or for the channel-months affected by a batch."""
    batch_df = (
        Tables(spark, options.delivered).daily("traffic") if options.delivered else None
    )
    return incremental.refresh_traffic_summary(
        Tables(spark, options.tables).daily("traffic"), options.output, batch_df
    )


@_register_command("compact", "--output")
def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact the merge-content and refresh-traffic tables, and list obsolete folders that can be deleted."""
    tables = incremental.current_content_table(
        spark, options.output
    ), incremental.traffic_summary(spark, options.output)
    return create_literal_df(
        spark,
        ([folder] for table in tables for folder in table.compact()),
        "unused_folder string",
    )


@_register_command(
    "stream",
    "stream",
    "--tables",
    "--output",
    optional=["--every", "--batch-bytes", "--buckets", "--compact-every"],
)
def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Start or resume a streaming job."""
    job = _STREAMS[options.stream](
        spark, options.output, options.buckets, options.compact_every
    )
    read_options = (
        {"maxBytesPerTrigger": options.batch_bytes} if options.batch_bytes else {}
    )
    job.start(
        Tables(spark, options.tables), read_options, options.every
    ).awaitTermination()
    return job.current()


@_register_command("query", "query", "--tables")
def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run any report, model or job by name."""
    return QUERIES[options.query](spark, options.tables)


def _load_rules(spark: SparkSession, options: Namespace) -> ColumnRules:
    return (
        ColumnRules.from_table(read_lookup(spark, options.rules, "column_rules"))
        if options.rules
        else DEFAULT_RULES
    )


def _load_lookups(spark: SparkSession, options: Namespace) -> dict[str, DataFrame]:
    locations = {
        name: vars(options).get(name) for name in ("channels", "country_names")
    }
    return {
        name: read_lookup(spark, location, name)
        for name, location in locations.items()
        if location
    }
