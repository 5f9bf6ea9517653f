"""Parse a DataFrame with one row per CSV file into headers and records.

A *parsed* file is a single row, which requires no shuffle. Only large files are split into several *pieces*,
so that their records are processed in parallel. Each piece also carries file-level metadata:

    piece           the zero-based piece index
    records         the piece's records, each an array of cells
    records_before  the number of records in the file's earlier pieces
    header          the file's column names
    record_count    the file's total number of records
    <kind>_columns  for a large file, the positions of columns containing that kind of cell; see ``column_has``

``header``, ``records`` and ``record_count`` are null if any part of the file is malformed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    every,
    exists,
    first,
    flatten,
    lit,
    octet_length,
    posexplode,
    sequence,
    when,
)

from viewledger.functions import cells
from viewledger.functions.csv_text import (
    cell_at,
    split_csv_file,
    format_csv_records,
    split_file,
)
from viewledger.operators.rows import union_by_name
from viewledger.session import get_parallelism
from viewledger.sources.folders import (
    append_packed,
    parse_file_contents,
    read_processed,
)
from viewledger.sources.storage import get_file_size

FILE_KEY = ("channel_id", "dataset")

PIECE_BYTES_SETTING = "spark.viewledger.pieceBytes"
PIECE_BYTES = 8 << 20

# Compressed export sizes: the minimum that justifies a task, and the size above which Spark splits the input itself.
_MIN_TASK_BYTES, _SPLIT_BYTES = 100 << 10, 1 << 30

Rewrite = Callable[[DataFrame], DataFrame]

_PARSED_SCHEMA = "header array<string>, records array<array<string>>"
_INSPECTED_SCHEMA = "header array<string>, record_count bigint"
_CELL_KINDS = {
    "iso_day": lambda text: cells.iso_day(text).isNotNull(),
    "non_integer": lambda text: cells.integer(text).isNull(),
    "text": lambda text: text.isNotNull() & cells.number(text).isNull(),
}


def open_processed(spark: SparkSession, location: str) -> DataFrame:
    """Read and parse the files in a processed folder into the format that downstream jobs expect."""
    return parse_files(read_processed(spark, location))


def copy_processed(spark: SparkSession, source: str, destination: str) -> None:
    """Copy processed files, including malformed ones, into a packed table that jobs can write to."""
    small_files, large_files = _split_by_size(read_processed(spark, source))
    whole_files = (
        parse_file_contents(
            small_files, lambda stream: [(stream.read(),)], "body binary"
        )
        if "path" in small_files.columns
        else small_files
    )
    text_dfs = [
        files.withColumn("body", col("body").cast("string"))
        for files in (whole_files, _split_and_repartition(large_files))
    ]
    append_packed(union_by_name(text_dfs), destination)


def parse_files(
    files: DataFrame, rewrite: Rewrite = lambda pieces: pieces
) -> DataFrame:
    """Parse files with a ``body`` or ``path`` column into pieces. The other columns must uniquely identify each file.

    ``rewrite`` may transform ``header`` and ``records`` before file-level statistics are computed.
    """
    small_files, large_files = _split_by_size(files)
    small_files = rewrite(
        parse_file_contents(
            _repartition_if_needed(small_files), _parse_stream, _PARSED_SCHEMA
        )
    ).withColumns(
        {
            "piece": lit(0),
            "records_before": lit(0).cast("bigint"),
            "record_count": array_size("records").cast("bigint"),
            **{f"{kind}_columns": lit(None).cast("array<int>") for kind in _CELL_KINDS},
        }
    )
    size_metadata_cols = {"piece", "size"} & set(files.columns)
    return (
        small_files
        if size_metadata_cols and large_files.isEmpty()
        else small_files.unionByName(_parse_pieces(large_files, rewrite))
    )


def inspect_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` and ``record_count``, but not its records.

    Large files are counted in parallel, except in a streaming query, whose one aggregation is reserved for the caller.
    """
    if files.isStreaming:
        return parse_file_contents(files, _inspect_stream, _INSPECTED_SCHEMA)
    small_files, large_files = _split_by_size(files)
    is_valid = every(~is_broken())
    large_file_stats = (
        parse_file_contents(
            _split_and_repartition(large_files), _inspect_stream, _INSPECTED_SCHEMA
        )
        .groupBy(*_file_key(files))
        .agg(when(is_valid, first("header")), when(is_valid, F.sum("record_count")))
    )
    return parse_file_contents(small_files, _inspect_stream, _INSPECTED_SCHEMA).union(
        large_file_stats
    )


def one_row_per_file(pieces: DataFrame) -> DataFrame:
    """Return the first piece of each parsed file."""
    return pieces.filter(col("piece") == 0)


def records(pieces: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode pieces into one row per record: ``keep_cols``, ``record_no`` (one-based per file) and ``cells``."""
    pieces = pieces.select(*keep_cols, "records_before", "records")
    col_names = pieces.columns[:-2]
    exploded = pieces.select(
        *col_names, "records_before", posexplode("records").alias("index", "cells")
    )
    return exploded.select(
        *col_names,
        (col("records_before") + col("index") + 1).alias("record_no"),
        "cells",
    )


def is_csv() -> Column:
    """Return whether a raw file is a CSV export, based on its extension."""
    return col("file_name").endswith(".csv")


def is_broken() -> Column:
    """Return whether a parsed or inspected file could not be read."""
    return col("header").isNull()


def column_has(kind: str, position: Column) -> Column:
    """Return whether a file's column has an 'iso_day', 'non_integer' (including empty) or 'text' (non-numeric) cell."""
    precomputed_match = array_contains(f"{kind}_columns", position)
    return position.isNotNull() & coalesce(
        precomputed_match, _piece_has(kind, position)
    )


def is_numeric(position: Column) -> Column:
    """Return whether a file has records and the given column contains only numbers or empty cells."""
    return (col("record_count") > 0) & ~column_has("text", position)


def to_csv_text() -> list[Column]:
    """Return columns for the ``piece`` index, the file's ``is_long`` flag, and ``head`` and ``lines`` as CSV text."""
    csv_cols = format_csv_records(array("header")).alias("head"), format_csv_records(
        col("records")
    ).alias("lines")
    return [col("piece"), col("text_columns").isNotNull().alias("is_long"), *csv_cols]


def _get_piece_bytes(files: DataFrame) -> int:
    return int(files.sparkSession.conf.get(PIECE_BYTES_SETTING, str(PIECE_BYTES)))


def _split_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (small files, large files), using ``piece`` or ``size`` when available to avoid reading file bodies."""
    if "piece" in files.columns:
        return files.filter("piece IS NULL").drop("piece"), files.filter(
            "piece IS NOT NULL"
        )
    is_large = (
        col("size") if "size" in files.columns else octet_length("body")
    ) > _get_piece_bytes(files)
    return files.filter(~is_large), files.filter(is_large)


def _repartition_if_needed(files: DataFrame) -> DataFrame:
    """Repartition tables too small for Spark to split. Exports compress so well that these can still use every core."""
    spark = files.sparkSession
    input_files = files.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    input_bytes = (
        sum(get_file_size(spark, path) for path in input_files)
        if len(input_files) < num_cores
        else 0
    )
    num_partitions = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    return (
        files.repartition(num_partitions, *_file_key(files))
        if len(input_files) < num_partitions and input_bytes < _SPLIT_BYTES
        else files
    )


def _split_and_repartition(files: DataFrame) -> DataFrame:
    """Split each large file into pieces in the task that reads it, then shuffle the pieces across tasks."""
    piece_bytes = _get_piece_bytes(files)
    if "piece" not in files.columns:
        files = parse_file_contents(
            files,
            lambda stream: enumerate(split_csv_file(stream, piece_bytes)),
            "piece int, body binary",
        )
    return files.repartition(
        get_parallelism(files.sparkSession), *_file_key(files), "piece"
    )


def _parse_pieces(files: DataFrame, rewrite: Rewrite) -> DataFrame:
    """Parse the pieces of large files in two passes: first for file-level statistics, then for the records."""
    file_key = _file_key(files)
    pieces = _split_and_repartition(files)
    file_stats = _with_file_stats(
        rewrite(parse_file_contents(pieces, _parse_stream, _PARSED_SCHEMA)), file_key
    )
    pieces_with_stats = pieces.join(
        file_stats.hint("shuffle_hash"), [*file_key, "piece"], "left"
    )
    is_valid = col("record_count").isNotNull()
    return rewrite(
        parse_file_contents(
            pieces_with_stats.withColumn("body", when(is_valid, col("body"))),
            _parse_stream,
            _PARSED_SCHEMA,
        )
    )


def _with_file_stats(pieces: DataFrame, file_key: list[str]) -> DataFrame:
    """Return file-level statistics for each piece. The windows process only per-piece summaries, not the records."""
    piece_stats = pieces.select(
        *file_key, "piece", *_piece_stats_columns(pieces.sparkSession)
    )
    file_window = Window.partitionBy(*file_key)
    return piece_stats.select(
        *file_key,
        "piece",
        (F.sum("count").over(file_window.orderBy("piece")) - col("count")).alias(
            "records_before"
        ),
        when(
            every(col("count").isNotNull()).over(file_window),
            F.sum("count").over(file_window),
        ).alias("record_count"),
        *(
            flatten(collect_set(kind).over(file_window)).alias(f"{kind}_columns")
            for kind in _CELL_KINDS
        ),
    )


@lru_cache(maxsize=1)
def _piece_stats_columns(spark: SparkSession) -> tuple[Column, ...]:
    """Return a piece's record ``count`` and column positions per cell kind. Slow to build, so cached per session."""
    positions = sequence(lit(1), array_size("header"))
    kind_cols = (
        F.filter(positions, partial(_piece_has, kind)).alias(kind)
        for kind in _CELL_KINDS
    )
    return array_size("records").alias("count"), *kind_cols


def _piece_has(kind: str, position: Column) -> Column:
    return exists(
        "records", lambda record: _CELL_KINDS[kind](cell_at(record, position))
    )


def _file_key(files: DataFrame) -> list[str]:
    return [
        name for name in files.columns if name not in ("body", "path", "size", "piece")
    ]


def _parse_stream(stream: BinaryIO) -> Iterator[tuple]:
    yield split_file(stream.read())


def _inspect_stream(stream: BinaryIO) -> Iterator[tuple]:
    record_count = 0
    for header, piece_records in map(split_file, split_csv_file(stream, PIECE_BYTES)):
        if header is None:
            break
        record_count += len(piece_records)
    yield header, header and record_count
