"""Deduplicated, numbered vectors partitioned into bounded-size blocks, plus array helpers for per-block tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from viewledger.sources.storage import materialize

# Blocks shrink for high-dimensional vectors. They also shrink for small inputs to use every core, down to these minima.
_MAX_BLOCK_VALUES = 1 << 21
_MIN_BLOCK_SHARE, _MIN_BLOCK_ROWS = 1 / 32, 64

# Sorting is several times faster when the arrays fit in the CPU cache.
_SORT_BATCH_SIZE = 1 << 14


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize ``id``, ``vector`` and its 128-bit ``digest`` from the ``vec_id`` and ``embedding`` columns.

    Rows are dropped if the id is null, or the vector is null, all zeros, or contains a null or non-finite value.
    If an id has multiple vectors, the first in sort order is kept.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    return materialize(
        embeddings.filter(is_valid & col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn(
            "digest",
            struct(
                xxhash64("vector").alias("high"),
                xxhash64(lit(1), "vector").alias("low"),
            ),
        )
    )


class VectorBlocks:
    """Distinct vectors, hash-partitioned into ``count`` blocks of up to roughly ``size`` rows.

    ``rows`` has the columns ``digest``, ``vector``, ``copies`` and ``number``, which is ``position * count + block``.
    All numbers are below ``end``. Hashing keeps the blocks balanced, so the numbering has few gaps.
    """

    def __init__(self, vectors: DataFrame, size: int):
        distinct_vectors = materialize(
            vectors.groupBy("digest").agg(
                first("vector").alias("vector"), count("*").alias("copies")
            )
        )
        max_abs = array_max(transform("vector", lambda x: F.abs(x)))
        stats = distinct_vectors.agg(
            count("*"), coalesce(F.max(F.size("vector")), lit(1)), F.max(max_abs)
        )
        self.total, self.dimensions, self.largest = stats.first()
        size = min(size, math.ceil(_MAX_BLOCK_VALUES / self.dimensions))
        min_block_size = max(size * _MIN_BLOCK_SHARE, _MIN_BLOCK_ROWS)
        parallelism = min(
            vectors.sparkSession.sparkContext.defaultParallelism,
            int(self.total / min_block_size),
        )
        self.count = max(math.ceil(self.total / size), parallelism, 1)
        block = pmod("digest.high", lit(self.count))
        position = (
            row_number().over(Window.partitionBy(block).orderBy("digest")).cast("long")
            - 1
        )
        self.rows = materialize(
            distinct_vectors.withColumn("number", position * self.count + block)
        )
        self.end = self.rows.agg(F.max("number") + 1).first()[0]

    def sent_home(self, df: DataFrame) -> DataFrame:
        """Derive each row's ``block`` from its ``number`` and repartition to one partition per block."""
        return df.withColumn("block", self.block_of(col("number"))).repartitionById(
            self.count, "block"
        )

    def block_of(self, number: Column) -> Column:
        """Return the block id for a vector number."""
        return (number % self.count).cast("int")


def flat(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Flatten equal-length list columns, returning the parent row indices followed by each column's values."""
    parent_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table[columns[0]]).to_numpy()
    )
    return [
        parent_indices,
        *(
            pc.list_flatten(table[column]).to_numpy(zero_copy_only=False)
            for column in columns
        ),
    ]


def build_list_columns(
    parent_indices: np.ndarray, num_rows: int, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Build list columns from flat arrays. ``parent_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(num_rows + 1)).astype(np.int32)
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def group_by_block(
    numbers: np.ndarray, num_blocks: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty block's id with the ascending indices of its entries in ``numbers``."""
    blocks = (numbers % num_blocks).astype(np.min_scalar_type(num_blocks))
    order = np.argsort(blocks, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        if len(indices):
            yield int(blocks[indices[0]]), indices


def to_matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding shorter lists."""
    parent_indices, values = flat(table, column)
    matrix = np.zeros((len(table), width), values.dtype)
    matrix[
        np.arange(width) < np.bincount(parent_indices, minlength=len(table))[:, None]
    ] = values
    return matrix


def downcast(array: np.ndarray) -> np.ndarray:
    """Downcast a 64-bit array to a narrower dtype if the conversion is lossless."""
    if array.dtype == np.int64:
        return array.astype(np.min_scalar_type(array.max(initial=0)))
    if array.dtype == np.float64:
        with np.errstate(over="ignore"):
            as_float32 = array.astype(np.float32)
        return as_float32 if np.array_equal(as_float32, array) else array
    return array


def top_k_indices(
    group_ids: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` distinct candidates, ordered by group and descending score.

    If a candidate is duplicated within a group, only its first occurrence is considered.
    """
    if not len(group_ids):
        return np.empty(0, np.int64)
    num_batches = math.ceil(len(group_ids) / _SORT_BATCH_SIZE)
    batches = (
        batch
        for _, batch in group_by_block(
            group_ids * num_batches // (group_ids.max() + 1), num_batches
        )
    )
    return np.concatenate(
        [
            batch[_top_k_batch(group_ids[batch], candidates[batch], scores[batch], k)]
            for batch in batches
        ]
    )


def _top_k_batch(
    group_ids: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    group_ids = group_ids - group_ids.min()
    pair_keys = group_ids * (candidates.max() + 1) + candidates
    order = np.argsort(pair_keys)
    unique_indices = np.minimum.reduceat(
        order, np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    )
    by_score = unique_indices[np.argsort(-scores[unique_indices])]
    order = by_score[
        np.sort(group_ids[by_score] << 32 | np.arange(len(unique_indices))) & 0xFFFFFFFF
    ]
    return order[positions_in_group(group_ids[order]) < k]


def positions_in_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group. ``group_ids`` must be sorted in ascending order."""
    counts = np.bincount(group_ids)
    return np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids]
