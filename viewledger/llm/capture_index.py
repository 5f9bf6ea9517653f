"""A two-level index mapping URLs to record locations in WARC files.

Captures are sorted by a reversed-host key, so a site's pages are contiguous, and range-partitioned into segments:

    <segment>.cdx.gz   blocks of "key {json}" lines, one gzip member per block
    <segment>.idx      the sparse index: first key, offset and length of each block
    segments           a Parquet manifest of the segments and their key ranges, written last

A lookup finds its blocks by binary search and reads only their byte ranges.
"""

from __future__ import annotations

import bisect
import gzip
import itertools
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substring,
    to_json,
    when,
)

from viewledger.llm.spans import let
from viewledger.session import get_parallelism
from viewledger.sources.folders import resolve_arrow_path
from viewledger.sources.storage import join_path, materialize, read_table

# Together these limits bound the size of the segment manifest, which is broadcast during lookups.
MAX_SEGMENTS = 20_000
MAX_KEY_LENGTH = 400

_SEGMENTS_SCHEMA = "first string, last string, name string"
_MAX_KEY_SENTINEL = "\U0010ffff"
_URL_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*+://)?(?:[^/?#@]*+@)?([^/?#]*+)/?([^#]*+)"
)


def url_key(url: Column) -> Column:
    """Build a URL's index key by reversing the host and dropping the scheme, user info, default port and fragment.

    For example, ``https://Blog.Example.com/a?b#c`` becomes ``com,example,blog)/a?b``. A null URL is treated as empty.
    Keys longer than ``MAX_KEY_LENGTH`` are truncated and suffixed with a hash of the full key.
    """
    url = coalesce(url, lit(""))
    authority = regexp_replace(
        lower(regexp_extract(url, _URL_PATTERN, 1)), ":(80|443)$", ""
    )
    labels = reverse(split(regexp_replace(authority, ":[0-9]++$", ""), r"\."))
    port = regexp_extract(authority, ":[0-9]++$", 0)
    path = regexp_extract(url, _URL_PATTERN, 2)
    full_key = regexp_replace(
        concat(array_join(labels, ","), port, lit(")/"), path), r"[\x00-\x20]", "%20"
    )
    return let(
        full_key,
        lambda key: when(length(key) <= MAX_KEY_LENGTH, key).otherwise(
            concat(substring(key, 1, MAX_KEY_LENGTH - 32), md5(key))
        ),
    )


def exact_key_range(url: Column) -> list[Column]:
    """Return ``low`` and ``high`` bounds that match only the URL's key."""
    return [url_key(url).alias("low"), url_key(url).alias("high")]


def prefix_key_range(prefix: Column) -> list[Column]:
    """Return ``low`` and ``high`` bounds for a key prefix, e.g. ``com,example,`` for all subdomains of example.com."""
    return [prefix.alias("low"), concat(prefix, lit(_MAX_KEY_SENTINEL)).alias("high")]


def write_index(captures: DataFrame, folder: str, lines_per_block: int = 1000) -> None:
    """Index (``key``, ``capture`` struct) rows in a new, fully qualified folder. A key may span multiple segments."""

    def write_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        blocks = iter(lambda: list(itertools.islice(lines, lines_per_block)), [])
        if not (first_block := next(blocks, None)):
            return
        name, sparse_index = uuid.uuid4().hex, []
        filesystem, path = resolve_arrow_path(folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{name}.cdx.gz", compression=None
        ) as stream:
            for block in itertools.chain([first_block], blocks):
                gzip_member = gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                )
                sparse_index.append(
                    (_extract_key(block[0]), stream.tell(), stream.write(gzip_member))
                )
        with filesystem.open_output_stream(f"{path}/{name}.idx") as stream:
            stream.write(json.dumps(sparse_index).encode())
        yield pa.record_batch(
            {
                "first": [sparse_index[0][0]],
                "last": [_extract_key(block[-1])],
                "name": [name],
            }
        )

    lines_df = materialize(
        captures.select(concat_ws(" ", "key", to_json("capture")).alias("line"))
    )
    partitioned_df = lines_df.repartitionByRange(
        min(get_parallelism(lines_df.sparkSession), MAX_SEGMENTS), "line"
    )
    partitioned_df.sortWithinPartitions("line").mapInArrow(
        write_segment, _SEGMENTS_SCHEMA
    ).write.parquet(join_path(folder, "segments"))


def look_up(ranges: DataFrame, folder: str) -> DataFrame:
    """Return every ``key`` and JSON ``capture`` in each distinct range from ``low`` to ``high``, inclusive."""
    spark = ranges.sparkSession
    segments = read_table(
        spark, join_path(folder, "segments"), _SEGMENTS_SCHEMA
    ).collect()
    segments = spark.sparkContext.broadcast(sorted(map(tuple, segments)))

    def find_segments(lows: pa.Array, highs: pa.Array) -> pa.Array:
        def get_segment_ids(low: str, high: str) -> list[int]:
            start = bisect.bisect_left(
                segments.value, low, key=lambda segment: segment[1]
            )
            return list(
                range(
                    start,
                    bisect.bisect_right(
                        segments.value, high, key=lambda segment: segment[0]
                    ),
                )
            )

        return pa.array(
            list(map(get_segment_ids, lows.to_pylist(), highs.to_pylist())),
            pa.list_(pa.int32()),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for segment_id, segment_queries in itertools.groupby(
            queries, key=lambda row: row[0]
        ):
            lines = _search_segment(
                join_path(folder, segments.value[segment_id][2]),
                (row[1:] for row in segment_queries),
            )
            while matches := list(itertools.islice(lines, 10_000)):
                yield pa.record_batch({"line": matches})

    find_segments_udf = arrow_udf(find_segments, "array<int>")
    return (
        ranges.select("low", "high")
        .distinct()
        .select(
            explode(find_segments_udf("low", "high")).alias("segment"), "low", "high"
        )
        .repartitionById(max(len(segments.value), 1), "segment")
        .sortWithinPartitions("segment", "low")
        .mapInArrow(search_partition, "line string")
        .select(
            split("line", " ", 2)[0].alias("key"),
            split("line", " ", 2)[1].alias("capture"),
        )
    )


def _search_segment(
    segment_path: str, ranges: Iterator[tuple[str, str]]
) -> Iterator[str]:
    """Yield the lines in each key range. Ranges are sorted, so consecutive ones can reuse the last block read."""
    filesystem, path = resolve_arrow_path(segment_path)
    with filesystem.open_input_file(f"{path}.idx") as file:
        first_keys, offsets, lengths = zip(*json.loads(file.read()))
    cached_block_id, lines = None, []
    with filesystem.open_input_file(f"{path}.cdx.gz") as file:
        for low, high in ranges:
            for block_id in range(
                max(bisect.bisect_left(first_keys, low) - 1, 0),
                bisect.bisect_right(first_keys, high),
            ):
                if block_id != cached_block_id:
                    gzip_member = file.read_at(lengths[block_id], offsets[block_id])
                    cached_block_id, lines = (
                        block_id,
                        gzip.decompress(gzip_member).decode().split("\n")[:-1],
                    )
                start = bisect.bisect_left(lines, low, key=_extract_key)
                yield from lines[
                    start : bisect.bisect_right(lines, high, start, key=_extract_key)
                ]


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]
