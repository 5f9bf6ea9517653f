"""SparkSession setup with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming aggregation state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value passed to spark-submit is used.

    In local mode, shuffle partitions default to one per core unless explicitly configured.
    """
    builder = SparkSession.builder.appName("viewledger").config(
        map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count to use for rows that are expensive to process relative to their size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. If an action fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
