"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Range boundaries are found by refining an exact histogram of the sort keys, so full rows are shuffled only once.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    substr,
    unhex,
    when,
    xxhash64,
)

from viewledger.llm.corpus import (
    nest_input_columns,
    unnest_input_columns,
    text_or_empty,
)
from viewledger.llm.spans import let
from viewledger.session import get_parallelism
from viewledger.sources.storage import materialize

# Each shard is sorted as several ranges, one per task. Capping the range count bounds the collected histogram.
RANGE_BYTES = 1 << 28
MAX_RANGES = 1 << 16

_PROBES_PER_SPLITTER = 8
_RANGE_TOLERANCE = 0.2


class _HistogramBucket(NamedTuple):
    """Key range, total size and row count of the rows between two adjacent probe keys."""

    lowest: bytes
    highest: bytes
    size: int
    rows: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column] | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row. Slots are consecutive from 0 within each shard.

    A row's size is its text length in UTF-8 bytes plus 1, so null and empty texts have size 1. Rows are sorted by
    ``order_by`` (integer columns, nulls first), then ``doc_id``. The default is a hash of the text, which randomises
    the order and keeps identical texts adjacent. Each boundary is within ``tolerance`` times the shard size of its
    target offset, or at the nearer end of the text spanning that offset. Very long texts can leave a shard empty.

    Duplicate rows each get a slot, with a unique id as tie-breaker if there are too many to meet the tolerance. Other
    columns are preserved unless their names clash with an output column. Empty input returns an empty DataFrame.
    """
    order_by = [*(order_by or [xxhash64(text_or_empty())]), col("doc_id")]
    rows = nest_input_columns(
        docs,
        key=concat(*map(_to_sortable_bytes, order_by)),
        size=octet_length(text_or_empty()).cast("long") + 1,
    )
    splitters, row_offsets, needs_tie_breaker = _find_splitters(
        rows, num_shards, tolerance
    )
    if needs_tie_breaker:
        rows = materialize(
            rows.withColumn(
                "key", concat("key", _to_sortable_bytes(monotonically_increasing_id()))
            )
        )
        splitters, row_offsets, _ = _find_splitters(rows, num_shards, tolerance)

    ranges_per_shard = len(row_offsets) // num_shards
    first_slots = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    first_slot = from_json(lit(str(first_slots)), "array<long>")[col("range")]
    partitioned = rows.withColumn("range", _search_sorted(splitters)).repartitionById(
        len(row_offsets), "range"
    )
    ranked = partitioned.withColumn(
        "place", row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    )
    shard = (col("range") / ranges_per_shard).cast("int")
    return unnest_input_columns(
        ranked, size=col("size"), shard=shard, slot=first_slot + col("place")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write shards to ``<output_dir>/shard=<n>``, in slot order when read by file name. The directory must be new."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _to_sortable_bytes(number: Column) -> Column:
    """Encode an integer as eight bytes that preserve its sort order."""
    unsigned = coalesce(number.cast("long").bitwiseXOR(lit(-(1 << 63))), lit(0))
    return unhex(lpad(F.hex(unsigned), 16, "0"))


def _search_sorted(bounds: Sequence[bytes]) -> Column:
    """Count the sorted bounds less than or equal to ``key``, using binary search."""
    if not bounds:
        return length("key") * 0
    width = len(bounds[0])
    packed = lit(b"".join(bounds))

    def advance(index: Column, step: Column) -> Column:
        bound = substr(packed, (index + step - 1) * width + 1, lit(width))
        return when(
            (index + step <= len(bounds)) & (bound <= col("key")), index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        advance,
    )


def _find_splitters(
    rows: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[bytes], list[int], bool]:
    """Return the start keys of ranges after the first, each range's row offset, and whether keys need a tie-breaker."""
    keys = materialize(rows.select("key", "size"))
    buckets = _build_histogram(keys, [])
    total_bytes = sum(bucket.size for bucket in buckets)
    ranges_per_shard = math.ceil(
        min(
            max(get_parallelism(rows.sparkSession), total_bytes / RANGE_BYTES),
            MAX_RANGES,
        )
        / num_shards
    )
    num_ranges = ranges_per_shard * num_shards

    while True:
        byte_offsets = [0, *itertools.accumulate(bucket.size for bucket in buckets)]
        splits, oversized = [], []
        for splitter in range(1, num_ranges):
            target = total_bytes * splitter / num_ranges
            max_error = total_bytes * (
                _RANGE_TOLERANCE / num_ranges
                if splitter % ranges_per_shard
                else tolerance / num_shards
            )
            bucket_idx = max(bisect.bisect_left(byte_offsets, target) - 1, 0)
            splits.append(
                min(
                    bucket_idx,
                    min(bucket_idx + 1, len(buckets)),
                    key=lambda i: abs(byte_offsets[i] - target),
                )
            )
            if abs(byte_offsets[splits[-1]] - target) > max_error:
                oversized.append(buckets[bucket_idx])
        if not (
            splittable := [
                bucket for bucket in oversized if bucket.lowest < bucket.highest
            ]
        ):
            break
        buckets = sorted(
            {*buckets}.difference(splittable).union(_refine_histogram(keys, splittable))
        )

    row_offsets = [0, *itertools.accumulate(bucket.rows for bucket in buckets)]
    splitters = [buckets[i].lowest for i in splits if i < len(buckets)]
    return (
        splitters,
        [0, *(row_offsets[i] for i in splits)],
        any(bucket.rows > 1 for bucket in oversized),
    )


def _refine_histogram(
    keys: DataFrame, buckets: Sequence[_HistogramBucket]
) -> list[_HistogramBucket]:
    """Split sorted buckets at evenly spaced probes and recount. A bucket listed twice gets twice as many probes."""
    occurrences = Counter(buckets)
    width = len(buckets[0].lowest)
    probes = []
    for bucket, count in occurrences.items():
        low, high, num_parts = (
            int.from_bytes(bucket.lowest),
            int.from_bytes(bucket.highest),
            _PROBES_PER_SPLITTER * count,
        )
        inner_probes = {
            high - (high - low) * part // num_parts for part in range(1, num_parts)
        }
        probes += [probe.to_bytes(width) for probe in sorted({low, *inner_probes})]
    bucket_number = _search_sorted([bucket.lowest for bucket in occurrences])
    upper_bounds = lit(b"".join(bucket.highest for bucket in occurrences))
    in_bucket = let(
        bucket_number,
        lambda n: (n > 0)
        & (col("key") <= substr(upper_bounds, (n - 1) * width + 1, lit(width))),
    )
    return _build_histogram(keys.filter(in_bucket), probes)


def _build_histogram(
    keys: DataFrame, probes: Sequence[bytes]
) -> list[_HistogramBucket]:
    counts = keys.groupBy(_search_sorted(probes).alias("cell")).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(
        _HistogramBucket(bytes(low), bytes(high), size, num_rows)
        for _, low, high, size, num_rows in counts.collect()
    )
