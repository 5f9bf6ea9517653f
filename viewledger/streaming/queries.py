"""Entry points, called as ``job(spark, folder)``, that run a streaming job over all files in a directory of tables.

Each call starts from scratch in a new directory under ``spark.checkpoint.dir`` and returns the final result.
To resume a job or run it continuously, instantiate its class with your own location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewledger.sources.storage import new_run_path
from viewledger.sources.tables import Tables
from viewledger.streaming.content import ContentKpis
from viewledger.streaming.daily import CurrentDates, MovingAverage
from viewledger.streaming.geography import WeeklyCountryViews
from viewledger.streaming.job import StreamJob
from viewledger.streaming.snapshots import CurrentSnapshots
from viewledger.streaming.traffic import TrafficDailyCheck, TrafficLeaders


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot in each export folder, with its status and row count."""
    return _run_from_scratch(CurrentSnapshots, spark, folder)


def stream_daily_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest views and subscribers gained for each channel and day."""
    return _run_from_scratch(CurrentDates, spark, folder)


def stream_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's mean and peak views over seven-day sliding windows."""
    return _run_from_scratch(MovingAverage, spark, folder)


def stream_content_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's content KPIs, computed from deduplicated rows."""
    return _run_from_scratch(ContentKpis, spark, folder)


def stream_traffic_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's top traffic source and its share of views."""
    return _run_from_scratch(TrafficLeaders, spark, folder)


def stream_traffic_daily_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count each channel's traffic rows that have, lack or exceed a daily total from the same export run."""
    return _run_from_scratch(TrafficDailyCheck, spark, folder)


def stream_weekly_country_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's total and late-arriving views per week and country."""
    return _run_from_scratch(WeeklyCountryViews, spark, folder)


def _run_from_scratch(
    job: type[StreamJob], spark: SparkSession, folder: str
) -> DataFrame:
    return job(spark, new_run_path(spark, job.__name__)).catch_up(Tables(spark, folder))
