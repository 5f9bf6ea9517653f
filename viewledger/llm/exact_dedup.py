"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

    <folder>/entries/<generation>/bucket=<bucket>   each distinct text and the ids of its documents
    <folder>/directory/<generation>                 each bucket and the generation that last wrote it

A bucket holds the texts whose hash keys start with its bit prefix. The bucket id is that prefix with a leading 1,
so bucket 1 covers all keys and bucket ``b`` splits into ``2b`` and ``2b + 1``.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_sort,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

from viewledger.llm.corpus import WHITESPACE_CHARS, text_or_empty
from viewledger.llm.skew import HotKeys
from viewledger.operators.rows import create_literal_df
from viewledger.session import get_parallelism
from viewledger.sources.storage import (
    join_path,
    escape_glob,
    exists,
    materialize,
    new_run_path,
    read_table,
)

# The directory has at most 2 ** MAX_DEPTH slots, which bounds the size of every collect and broadcast.
MAX_DEPTH = 20
MIN_BUCKET_BYTES = 1 << 16
MAX_BUCKET_BYTES = 1 << 27

_ROW_BYTES = 64
_PAGES_PER_BUCKET = 4
_ENTRIES_SCHEMA = "key long, page int, link int, text string, text_sha256 string, bytes long, doc_ids array<long>"
_BUCKETS_SCHEMA = "bucket int, generation int"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Build a new index on shared storage and return each document's duplicate group; see ``TextIndex.members``."""
    index = TextIndex(docs.sparkSession, new_run_path(docs.sparkSession, "text-index"))
    index.add(docs)
    return index.members()


def normalize_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(
        text, rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))", " "
    )


class TextIndex:
    """An incremental index of distinct document texts. Concurrent writers are not supported.

    A bucket is split when it exceeds ``bucket_bytes``, which defaults to the index size per task, capped at 128 MB.
    ``key`` hashes a text to 64 bits. The hash only determines placement; texts are compared byte for byte.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int | None = None,
        key: Callable[[Column], Column] = xxhash64,
    ):
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self._key = key

    def add(self, docs: DataFrame) -> None:
        """Add every row's ``doc_id`` and ``text``, writing only the buckets that gain rows or are split.

        The directory is written last, so a failed call leaves the index unchanged and is safe to retry.
        """
        generation = self._generations()
        old_buckets = self.buckets()
        new_rows = docs.select(
            "doc_id", normalize_whitespace(text_or_empty()).alias("text")
        ).select(
            self._key(col("text")).alias("key"),
            "text",
            (octet_length("text").cast("long") + _ROW_BYTES).alias("bytes"),
            array(col("doc_id").cast("long")).alias("doc_ids"),
        )
        key_sizes = materialize(
            new_rows.select("key", "bytes", lit(True).alias("is_new"))
            .union(self._entries(old_buckets).select("key", "bytes", lit(False)))
            .groupBy("key")
            .agg(F.sum("bytes").alias("bytes"), F.max("is_new").alias("is_new"))
        )
        total_bytes = key_sizes.agg(F.sum("bytes")).first()[0] or 0
        capacity = self._bucket_bytes or min(
            max(total_bytes // get_parallelism(self._spark), MIN_BUCKET_BYTES),
            MAX_BUCKET_BYTES,
        )
        directory, dirty_buckets = _split_overfull_buckets(
            _build_directory(old_buckets), key_sizes, total_bytes, capacity
        )
        if not dirty_buckets:
            return

        new_buckets = {
            bucket: generation if bucket in dirty_buckets else old_buckets.get(bucket)
            for bucket in directory
        }
        stale_buckets = {
            bucket: gen
            for bucket, gen in old_buckets.items()
            if new_buckets.get(bucket) != gen
        }
        rows = new_rows.unionByName(
            self._entries(stale_buckets).select(*new_rows.columns)
        )
        # Splitting a bucket cannot separate duplicates of one text, so hot keys are spread over overflow pages.
        paged_rows = HotKeys(
            key_sizes, "key", "bytes", capacity / _PAGES_PER_BUCKET
        ).deal(rows, "doc_ids", "page")
        min_partitions = min(
            math.ceil(total_bytes / capacity), get_parallelism(self._spark)
        )
        entries = _build_collision_chains(
            _partition_by_bucket(
                paged_rows, dirty_buckets, _local_depth(len(directory)), min_partitions
            )
        )
        writer = entries.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._path("entries", generation), "overwrite", "bucket", "zstd")
        writer = create_literal_df(
            self._spark, new_buckets.items(), _BUCKETS_SCHEMA
        ).write.option(_SUCCESS_MARKER_CONF, True)
        writer.parquet(self._path("directory", generation), "overwrite")

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every indexed row.

        Texts are duplicates if their full normalised contents are identical; null is treated as empty. The row with
        the smallest id in each group is kept. Duplicate rows are all counted, but only one is kept. A null id is kept
        only if its group has no non-null id. Extra columns are ignored, and empty input gives an empty result.
        """
        entries = self._entries(self.buckets()).withColumns(
            {
                "keep_id": array_min("doc_ids"),
                "group_size": F.size("doc_ids").cast("long"),
                "leads": lit(True),
            }
        )
        join_keys = ["key", "page", "link"]
        overflow = entries.filter("page > 0")
        text_window = Window.partitionBy("key", "text")
        overflow_stats = overflow.select(
            *join_keys,
            F.min("keep_id").over(text_window).alias("keep_id"),
            F.sum("group_size").over(text_window).alias("group_size"),
            (
                row_number().over(
                    text_window.orderBy(asc_nulls_last("keep_id"), "page")
                )
                == 1
            ).alias("leads"),
        )
        overflow_groups = overflow.select(*join_keys, "text_sha256", "doc_ids").join(
            overflow_stats, join_keys
        )
        return (
            overflow_groups.unionByName(
                entries.filter("page = 0").select(*overflow_groups.columns)
            )
            .select("*", posexplode(array_sort("doc_ids")).alias("place", "doc_id"))
            .select(
                "doc_id",
                "keep_id",
                "group_size",
                expr("leads AND place = 0").alias("kept"),
                "text_sha256",
            )
        )

    def buckets(self) -> dict[int, int | None]:
        """Map each bucket to the generation that holds its files, or to None if it is empty."""
        if not (num_generations := self._generations()):
            return {1: None}
        return dict(
            read_table(
                self._spark,
                self._path("directory", num_generations - 1),
                _BUCKETS_SCHEMA,
            ).collect()
        )

    def _generations(self) -> int:
        committed = (
            exists(self._spark, join_path(self._path("directory", n), "_SUCCESS"))
            for n in itertools.count()
        )
        return sum(itertools.takewhile(bool, committed))

    def _path(self, subdir: str, generation: int) -> str:
        return join_path(self._folder, subdir, str(generation))

    def _entries(self, buckets: dict[int, int | None]) -> DataFrame:
        non_empty = (
            (bucket, generation)
            for bucket, generation in buckets.items()
            if generation is not None
        )
        paths = [
            join_path(self._path("entries", generation), f"bucket={bucket}")
            for bucket, generation in non_empty
        ]
        return self._spark.read.schema(_ENTRIES_SCHEMA).parquet(
            *map(escape_glob, paths)
        )


def _partition_by_bucket(
    df: DataFrame, buckets: set[int], depth: int, min_partitions: int
) -> DataFrame:
    """Assign each bucket's slot range to one partition, and its overflow pages to the following partitions."""
    ranges = [
        (bucket, partition_id, *_slot_range(bucket, depth))
        for partition_id, bucket in enumerate(sorted(buckets))
    ]
    assignments = create_literal_df(
        df.sparkSession, ranges, "bucket int, owner int, start long, stop long"
    )
    slot_lookup = assignments.select(
        "bucket", "owner", explode(sequence("start", col("stop") - 1)).alias("slot")
    )
    return (
        df.withColumn("slot", _directory_slot(depth))
        .join(broadcast(slot_lookup), "slot")
        .withColumn("owner", col("owner") + col("page"))
        .repartitionById(max(len(buckets), min_partitions), "owner")
    )


def _build_collision_chains(partitioned_df: DataFrame) -> DataFrame:
    """Merge rows with identical text within each partition, and number texts with colliding keys in ``link``."""
    chain_keys = ["owner", "bucket", "key", "page"]
    return (
        partitioned_df.groupBy(*chain_keys, "text")
        .agg(flatten(collect_list("doc_ids")).alias("doc_ids"))
        .withColumns(
            {
                "link": row_number().over(
                    Window.partitionBy(*chain_keys).orderBy("text")
                ),
                "text_sha256": sha2("text", 256),
                "bytes": octet_length("text")
                + F.size("doc_ids").cast("long") * _ROW_BYTES,
            }
        )
        .drop("owner")
    )


def _local_depth(bucket: int) -> int:
    return bucket.bit_length() - 1


def _directory_slot(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth) if depth else lit(0).cast("long")


def _slot_range(bucket: int, depth: int) -> tuple[int, int]:
    """Return the half-open range of slots that point to ``bucket`` in a directory of the given depth."""
    width = 1 << (depth - _local_depth(bucket))
    start = bucket * width - (1 << depth)
    return start, start + width


def _build_directory(buckets: Collection[int]) -> list[int]:
    """Build the directory that maps each key prefix to its bucket."""
    depth = _local_depth(max(buckets))
    ranges = sorted((_slot_range(bucket, depth), bucket) for bucket in buckets)
    return [bucket for slots, bucket in ranges for _ in range(*slots)]


def _split_overfull_buckets(
    directory: list[int], key_sizes: DataFrame, total_bytes: int, capacity: int
) -> tuple[list[int], set[int]]:
    """Split overfull buckets, up to ``MAX_DEPTH``, and return the updated directory and the buckets to write."""
    old_buckets = set(directory)
    stats_depth = -1
    slot_stats = []
    capped_bytes = least("bytes", lit(capacity // _PAGES_PER_BUCKET))
    while True:
        depth = _local_depth(len(directory))
        if depth > stats_depth:
            # Aggregate at a greater depth so the result can be reused across several directory doublings.
            stats_depth = min(
                max(depth, (total_bytes // capacity).bit_length()) + 2, MAX_DEPTH
            )
            slot_stats = (
                key_sizes.groupBy(_directory_slot(stats_depth))
                .agg(F.sum(capped_bytes), F.max("is_new"))
                .collect()
            )
        bucket_sizes, dirty_buckets = Counter(), set()
        for slot, size, is_new in slot_stats:
            bucket = directory[slot >> (stats_depth - depth)]
            bucket_sizes[bucket] += size
            if is_new or bucket not in old_buckets:
                dirty_buckets.add(bucket)
        overfull = {
            bucket
            for bucket in dirty_buckets
            if bucket_sizes[bucket] > capacity and _local_depth(bucket) < MAX_DEPTH
        }
        if not overfull:
            return directory, dirty_buckets
        if _local_depth(max(overfull)) == depth:
            directory, depth = [
                bucket for bucket in directory for _ in range(2)
            ], depth + 1
        directory = [
            (
                (len(directory) + slot) >> (depth - _local_depth(bucket) - 1)
                if bucket in overfull
                else bucket
            )
            for slot, bucket in enumerate(directory)
        ]
