"""Utilities for Hadoop file system paths and intermediate results in the shared checkpoint directory."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def join_path(location: str, *segments: str) -> str:
    """Join path segments onto a base location."""
    return "/".join([str(location).rstrip("/"), *segments])


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the file size in bytes for a URI from ``DataFrame.inputFiles``."""
    filesystem, path = _resolve_hadoop_path(spark, unquote(uri))
    return filesystem.getFileStatus(path).getLen()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    filesystem, path = _resolve_hadoop_path(
        spark, join_path(escape_glob(folder), pattern)
    )
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)


def set_flag(spark: SparkSession, location: str, value: bool = True) -> None:
    """Store a boolean as a one-byte (true) or empty (false) marker file, so a crash cannot leave a partial value."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(filesystem.create(path)) as stream:
        stream.writeBytes("1" if value else "")


def flag_is_set(spark: SparkSession, location: str) -> bool:
    """Return the flag's value, or False if it was never set."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    marker_exists = filesystem.isDirectory(path.getParent()) and filesystem.exists(path)
    return marker_exists and filesystem.getFileStatus(path).getLen() > 0


def read_table(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet file or directory. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(location))


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the Parquet table ``<folder>/<name>`` and return it as read back from storage."""
    location = join_path(folder, name)
    rows.write.option("partitionOverwriteMode", "static").parquet(
        location, "overwrite", list(partition_by)
    )
    stored_df = read_table(rows.sparkSession, location, rows.schema)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    A session that leaves the setting out gets a new folder on its default file system, which goes when the session's
    process ends. A cluster whose default is the local file system is refused.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        hadoop_tmp_dir = (
            spark._jsparkSession.sessionState().newHadoopConf().get("hadoop.tmp.dir")
        )
        checkpoint_dir = qualify_path(
            spark, join_path(hadoop_tmp_dir, f"viewledger-{uuid.uuid4().hex}")
        )
        if checkpoint_dir.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", sc.master
        ):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        filesystem, path = _resolve_hadoop_path(spark, checkpoint_dir)
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"{job_name}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the checkpoint directory and delete it on exit."""
    scratch_dir = new_run_path(spark, "scratch")
    filesystem, path = _resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        filesystem.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def successive_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes each iteration's state to one of two alternating scratch tables.

    Checkpointing would propagate the plan's size estimate, which every join multiplies. After a dozen
    iterations the estimate has millions of digits and query planning stalls.
    """
    table_names = itertools.cycle(["even", "odd"])
    with scratch_folder(spark) as scratch_dir:
        yield lambda rows: write_table(rows, scratch_dir, next(table_names))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
