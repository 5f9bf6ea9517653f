"""Collect task metrics from Spark's event log for all jobs run in a ``with`` block."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the rows ``scanned`` from Parquet, ``shuffled`` and ``written`` within the block.

    The yielded counter is populated on exit. ``folder`` stores the event log and must not already exist.
    """
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    totals = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    events = [
        json.loads(line) for line in (folder / "events").read_bytes().splitlines()
    ]
    scan_metric_ids = {
        metric_id
        for event in events
        if "sparkPlanInfo" in event
        for metric_id in _iter_scan_metrics(event["sparkPlanInfo"])
    }
    for task in (event for event in events if "Task Metrics" in event):
        updates = task["Task Info"]["Accumulables"]
        totals["scanned"] += sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in scan_metric_ids
        )
        totals["shuffled"] += task["Task Metrics"]["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        totals["written"] += task["Task Metrics"]["Output Metrics"]["Records Written"]


def max_shuffle_read_rows(folder: Path) -> int:
    """Return the maximum shuffle records read by any task in the event log that ``rows_moved`` wrote to ``folder``."""
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


def _iter_scan_metrics(node: dict) -> Iterator[int]:
    if node["nodeName"].startswith("Scan parquet"):
        yield from (
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
    for child in node["children"]:
        yield from _iter_scan_metrics(child)
