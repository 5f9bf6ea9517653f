"""Read and write the channels' raw and processed CSV files as DataFrames with one row per file.

A location is either a directory tree, whose files are described by ``path`` and ``size``,

    <raw>/<channel_id>/<export folder>/<file>
    <processed>/<channel_id>/<dataset>.csv

or, if it ends in ``.parquet``, a packed table that stores each file's contents in ``body``.
Packed tables suit channel networks with too many files to list efficiently.

Directory trees are listed, read and written on the executors using PyArrow file systems. Spark's built-in
file source is unsuitable: it skips empty files, which must be reported as broken exports, it cannot read
only the files selected by a join, and its writer cannot atomically replace a single named file.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    element_at,
    format_string,
    lit,
    split,
    substring_index,
    timestamp_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.datasets import DATASETS
from viewledger.operators.rows import create_literal_df
from viewledger.session import get_parallelism
from viewledger.sources.storage import (
    join_path,
    exists,
    flag_is_set,
    materialize,
    qualify_path,
    read_table,
    set_flag,
)
from viewledger.sources.stored import PartitionSpec, StoredTable
from viewledger.sources.tables import SCHEMAS

_LISTING_SCHEMA = "path string, is_file boolean, size bigint, modified_micros bigint"

# Tasks emit a batch at these thresholds so that memory use does not grow with input size.
_BATCH_BYTES = 1 << 20
_BATCH_ENTRIES = 10_000

# Packed tables written by these jobs store a large file as one row per chunk (``piece``), each with the file's header.
_PACKED_SCHEMA = (
    "channel_id bigint, dataset string, version int, piece int, body string"
)
_PACKED_TABLE_MARKER = "_VERSIONED"

_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}


def read_raw(spark: SparkSession, location: str) -> DataFrame:
    """Return all raw files, keyed by ``channel_id``, ``folder`` and ``file_name``, with ``modified_at``."""
    if is_packed(location):
        return read_table(spark, location, SCHEMAS["export_files"])
    return _list_channel_files(spark, location, depth=2).select(
        "channel_id",
        _path_part(-2).alias("folder"),
        _path_part(-1).alias("file_name"),
        timestamp_micros("modified_micros").alias("modified_at"),
        "path",
        "size",
    )


def read_processed(spark: SparkSession, location: str) -> DataFrame:
    """Return all processed files, keyed by ``channel_id`` and ``dataset``."""
    if is_packed(location):
        if flag_is_set(spark, join_path(location, _PACKED_TABLE_MARKER)):
            return _open_packed_table(spark, location).read().drop("version")
        return read_table(spark, location, SCHEMAS["processed_files"])
    return (
        _list_channel_files(spark, location, depth=1)
        .where(_path_part(-1).isin([f"{dataset}.csv" for dataset in DATASETS]))
        .select(
            "channel_id",
            substring_index(_path_part(-1), ".", 1).alias("dataset"),
            "path",
            "size",
        )
    )


def parse_file_contents(
    files_df: DataFrame, parser: Callable[[BinaryIO], Iterable[tuple]], schema: str
) -> DataFrame:
    """Parse each file with ``parser``, replacing its body or path with the resulting rows of the given schema."""
    content_col = "body" if "body" in files_df.columns else "path"
    metadata_schema = files_df.drop(content_col, "size").schema
    parsed_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(parsed_schema).types
    column_names = metadata_schema.names + parsed_schema.names

    def build_output_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        indices, *columns = zip(*rows)
        file_metadata = batch.drop_columns(content_col).take(indices)
        return pa.record_batch(
            [*file_metadata.columns, *map(pa.array, columns, arrow_types)], column_names
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for index, value in enumerate(batch[content_col]):
                with (
                    io.BytesIO(value.as_buffer())
                    if content_col == "body"
                    else _open_input_file(value.as_py())
                ) as stream:
                    for row in parser(stream):
                        rows.append((index, *row))
                        buffered_bytes += stream.tell()
                        if buffered_bytes >= _BATCH_BYTES:
                            yield build_output_batch(batch, rows)
                            rows, buffered_bytes = [], 0
            if rows:
                yield build_output_batch(batch, rows)

    return files_df.drop("size").mapInArrow(
        parse_partition, StructType(metadata_schema.fields + parsed_schema.fields)
    )


def write_processed(chunks_df: DataFrame, location: str) -> None:
    """Write files from chunks in the ``csv_files.to_csv_text`` format, leaving all other files unchanged."""
    if is_packed(location):
        packed_cols = {
            "piece": when(col("is_long"), col("piece")),
            "body": concat("head", "lines"),
        }
        append_packed(chunks_df.withColumns(packed_cols), location)
    else:
        texts_df = chunks_df.withColumn(
            "body", concat_ws("", when(col("piece") == 0, col("head")), "lines")
        )
        write_files(
            texts_df,
            location,
            format_string("%d/%s.csv", "channel_id", "dataset"),
            col("piece"),
        )


def append_packed(files_df: DataFrame, location: str) -> None:
    """Append new file versions that supersede earlier ones, without a shuffle.

    Each file is either a single ``body`` or several chunks numbered by ``piece``.
    """
    spark = files_df.sparkSession
    marker_path = join_path(location, _PACKED_TABLE_MARKER)
    if not exists(spark, location):
        set_flag(spark, marker_path)
    if not flag_is_set(spark, marker_path):
        raise ValueError(
            f"{location} was not written by these jobs and cannot be changed; give a new location"
        )
    table = _open_packed_table(spark, location)
    table.append(files_df.withColumn("version", lit(table.next_write())))


def write_files(
    texts: DataFrame, location: str, name: Column, piece: Column | int = 0
) -> int:
    """Write each row's ``body`` to ``<location>/<name>``, ordering chunks by ``piece``, and return the file count.

    Each file is written to a temporary path in the target directory and then renamed. Readers never
    see a partial file, and task retries are idempotent.
    """
    path = concat(lit(qualify_path(texts.sparkSession, location) + "/"), name)
    file_counts_df = (
        texts.select(path.alias("path"), lit(piece).alias("piece"), "body")
        .repartition("path")
        .sortWithinPartitions("path", "piece")
        .mapInArrow(_write_files, "files bigint")
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def is_packed(location: str) -> bool:
    """Return whether the location is a packed Parquet table rather than a directory tree."""
    return location.rstrip("/").endswith(".parquet")


def _open_packed_table(spark: SparkSession, location: str) -> StoredTable:
    def filter_latest_versions(chunks_df: DataFrame) -> DataFrame:
        latest_versions_df = chunks_df.groupBy("channel_id", "dataset").agg(
            F.max("version").alias("version")
        )
        return chunks_df.join(
            latest_versions_df, latest_versions_df.columns, "left_semi"
        )

    return StoredTable(
        spark,
        location,
        _PACKED_SCHEMA,
        PartitionSpec("channel_id", lit(0)),
        filter_latest_versions,
    )


def _path_part(position: int) -> Column:
    return element_at(split("path", "/"), position)


def _list_channel_files(spark: SparkSession, location: str, depth: int) -> DataFrame:
    """List the files ``depth`` levels below the channel directories, distributing each level across all tasks.

    The listing is checkpointed so that retried tasks see the same snapshot even if new files arrive.
    """
    if not exists(spark, location):
        raise FileNotFoundError(f"there is no folder {location}")

    def list_entries(folders_df: DataFrame) -> DataFrame:
        return (
            folders_df.select("path")
            .mapInArrow(_list_folders, _LISTING_SCHEMA)
            .repartition(get_parallelism(spark), "path")
        )

    is_channel_id = _path_part(-1) == _path_part(-1).try_cast("bigint").cast("string")
    entries_df = list_entries(
        create_literal_df(spark, [[qualify_path(spark, location)]], "path string")
    ).where(is_channel_id)
    for _ in range(depth):
        entries_df = list_entries(entries_df.where(~col("is_file")))
    return materialize(
        entries_df.where("is_file").withColumn(
            "channel_id", _path_part(-depth - 1).cast("bigint")
        )
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def list_entries(folder: str) -> Iterator[dict]:
        filesystem, path = resolve_arrow_path(folder)
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            yield {
                "path": f"{folder}/{entry.base_name}",
                "is_file": entry.is_file,
                "size": entry.size or 0,
                "modified_micros": (entry.mtime_ns or 0) // 1000,
            }

    rows = (
        row
        for batch in batches
        for folder in batch["path"].to_pylist()
        for row in list_entries(folder)
    )
    while batch_rows := list(islice(rows, _BATCH_ENTRIES)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["path"].to_pylist(), batch["body"])
    )
    file_count = 0
    for location, file_chunks in groupby(chunks, key=lambda piece: piece[0]):
        filesystem, path = resolve_arrow_path(location)
        folder = path.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for _, body in file_chunks:
                stream.write(body.as_buffer())
        filesystem.move(temp_path, path)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _open_input_file(location: str) -> BinaryIO:
    filesystem, path = resolve_arrow_path(location)
    return io.BufferedReader(filesystem.open_input_file(path))


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop path, which is not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(/.*)", location, re.DOTALL
    ).groups("")
    uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[uri] = fs.FileSystem.from_uri(uri)
    filesystem, root = _FILESYSTEM_CACHE[uri]
    return filesystem, root.rstrip("/") + path
