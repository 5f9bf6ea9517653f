"""Append-only Parquet tables with merge-on-read, so the cost of an upsert does not depend on table size.

Each write creates a ``write=<number>`` directory, which becomes visible once Spark writes its success marker.
Reads deduplicate by key, but only in partitions that more than one write has touched.
``compact`` rewrites those partitions so that they no longer need deduplication on read.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, pmod, xxhash64, year
from pyspark.sql.types import StructType

from viewledger.operators.joins import make_key_filter
from viewledger.operators.rows import greatest_per_key
from viewledger.session import get_parallelism
from viewledger.sources.storage import (
    join_path,
    escape_glob,
    get_file_size,
    glob_paths,
    set_flag,
)

PARTITION_COLUMN = "part"

# Maximum wide rows that one task deduplicates and sorts in memory. Smaller inputs are spread across cores, down to the minimum.
MAX_TASK_ROWS = 400_000
_MIN_TASK_ROWS = 25_000
_PARQUET_ROW_BYTES = 8

Reducer = Callable[[DataFrame], DataFrame]


class PartitionSpec(NamedTuple):
    """A partitioning scheme: ``partition`` derives a low-cardinality number from the non-null key ``column``.

    Set ``scattered`` when every task has rows for every partition, to rebalance them before writing.
    Otherwise a write touches few partitions, and the shuffle is skipped.
    """

    column: str
    partition: Column
    scattered: bool = False


def year_month(date_col: Column | str) -> Column:
    """Return a date's year and month as an integer, such as 202403."""
    return year(date_col) * 100 + month(date_col)


def partition_by_month(date_col: str) -> PartitionSpec:
    """Return a spec that partitions a table by the month of ``date_col``."""
    return PartitionSpec(date_col, year_month(date_col))


def partition_by_channel(num_buckets: int) -> PartitionSpec:
    """Return a spec that hash-partitions a table by channel. A table's bucket count must never change."""
    return PartitionSpec(
        "channel_id",
        pmod(xxhash64("channel_id"), lit(num_buckets)).cast("int"),
        scattered=True,
    )


def keep_latest_by_key(keys: Sequence[str], version_cols: Sequence[str]) -> Reducer:
    """Return a reducer that keeps the row with the greatest ``version_cols`` for each key."""
    return lambda rows: greatest_per_key(rows, keys, version_cols)


class StoredTable:
    """A table with one current row per key. Concurrent writers are not supported.

    ``reducer`` deduplicates rows to one per key. Its result must not depend on row order, duplicates, or whether some
    rows were already reduced. Changes can then arrive in any order and be replayed after a restart.

    For tables of wide rows with mostly unique keys, set ``families`` to the key columns shared by small groups of
    similar rows. Deduplication then runs only after repartitioning by these columns. Map-side aggregation would spill
    every row and remove few, and a group's repeated strings compress well as long as its rows stay adjacent.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        layout: PartitionSpec,
        reducer: Reducer,
        families: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self.layout = layout
        self.current = reducer
        self.families = families

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._current(self._folders().values(), lambda rows: rows)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on all of its columns, which must include ``layout.column``.

        The scan is pruned to the key range in each partition, and other non-matching rows are dropped before any shuffle.
        """
        if not (paths_by_partition := self._folders()):
            return self._scan([])
        column = col(self.layout.column)
        key_filter = make_key_filter(keys_df)
        ranges_df = (
            keys_df.groupBy(self.layout.partition)
            .agg(F.min(column), F.max(column))
            .toDF(PARTITION_COLUMN, "low", "high")
        )
        scan_ranges = [
            row
            for row in ranges_df.toArrow().to_pylist()
            if row[PARTITION_COLUMN] in paths_by_partition
        ]
        in_range = reduce(
            or_,
            (column.between(row["low"], row["high"]) for row in scan_ranges),
            lit(False),
        )
        return self._current(
            [paths_by_partition[row[PARTITION_COLUMN]] for row in scan_ranges],
            lambda rows: key_filter(rows.filter(in_range)),
        )

    def merge(self, updates_df: DataFrame) -> DataFrame:
        """Deduplicate the updates by key, upsert them, and return the rows written."""
        return self.append(
            self.reduced(updates_df.select(*self.schema.names), _estimate_row_count)
        )

    def reduced(
        self,
        rows: DataFrame,
        count_rows: Callable[[DataFrame], int] = lambda rows: rows.count(),
    ) -> DataFrame:
        """Deduplicate to one row per key. If ``families`` is set, ``count_rows`` is used to size the shuffle."""
        if self.families:
            row_count = count_rows(rows)
            parallelism = min(
                self.spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
            )
            rows = rows.repartition(
                max(math.ceil(row_count / MAX_TASK_ROWS), parallelism, 1),
                *self.families,
            )
        return self.current(rows)

    def append(self, rows: DataFrame) -> DataFrame:
        """Write and return rows that are already deduplicated. Use ``merge`` if they are not."""
        write_path = join_path(self.location, f"write={self.next_write()}")
        rows = rows.select(
            *self.schema.names, self.layout.partition.alias(PARTITION_COLUMN)
        )
        writer = (
            rows.hint("rebalance", PARTITION_COLUMN) if self.layout.scattered else rows
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            write_path, partitionBy=PARTITION_COLUMN
        )
        return self._scan([write_path])

    def compact(self) -> list[str]:
        """Compact partitions that span multiple writes, and return all obsolete directories.

        The table's owner is responsible for deleting them once all readers that started earlier have finished.
        """
        if uncompacted_partitions := [
            paths for paths in self._folders().values() if len(paths) > 1
        ]:
            write_id = self.next_write()
            self.append(self._current(uncompacted_partitions, lambda rows: rows))
            set_flag(
                self.spark, join_path(self.location, f"write={write_id}", "_COMPACTED")
            )
        active_paths = {path for paths in self._folders().values() for path in paths}
        return sorted(
            set(glob_paths(self.spark, self.location, f"write=*/{PARTITION_COLUMN}=*"))
            - active_paths
        )

    def next_write(self) -> int:
        """Return a write ID greater than that of every earlier write, committed or not."""
        return max(self._writes("write=*"), default=-1) + 1

    def _writes(self, pattern: str) -> set[int]:
        return {
            _parse_partition_value("write", path)
            for path in glob_paths(self.spark, self.location, pattern)
        }

    def _folders(self) -> dict[int, list[str]]:
        """Map each partition to its committed directories, starting from its latest compaction."""
        compacted_ids = self._writes("write=*/_COMPACTED")
        committed_ids = self._writes("write=*/_SUCCESS")
        paths = glob_paths(self.spark, self.location, f"write=*/{PARTITION_COLUMN}=*")
        paths_by_partition = defaultdict(list)
        for write_id, partition, path in sorted(
            (
                _parse_partition_value("write", path),
                _parse_partition_value(PARTITION_COLUMN, path),
                path,
            )
            for path in paths
        ):
            if write_id in committed_ids:
                paths_by_partition[partition] = (
                    [path]
                    if write_id in compacted_ids
                    else [*paths_by_partition[partition], path]
                )
        return paths_by_partition

    def _current(
        self,
        partitions: Collection[list[str]],
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        df = row_filter(
            self._scan([paths[0] for paths in partitions if len(paths) == 1])
        )
        if uncompacted_paths := [
            path for paths in partitions if len(paths) > 1 for path in paths
        ]:
            df = df.unionByName(self.reduced(row_filter(self._scan(uncompacted_paths))))
        return df

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*map(escape_glob, paths))
            if paths
            else reader.parquet().limit(0)
        )


def _estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count from input file sizes without running a job. With no files, assume every task is full."""
    spark = rows.sparkSession
    input_files = rows.inputFiles()
    if not input_files:
        return get_parallelism(spark) * MAX_TASK_ROWS
    return sum(get_file_size(spark, path) for path in input_files) // _PARQUET_ROW_BYTES


def _parse_partition_value(name: str, path: str) -> int:
    return int(re.findall(rf"/{name}=(\d+)", path)[-1])
