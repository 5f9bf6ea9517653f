"""Block-level joins that batch all data sent from one block to another into one row, a *message* of NumPy arrays.

A graph has dozens of edges per node and a search traverses thousands per query. With one row per edge, converting,
sorting and shuffling would take far longer than scoring.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from viewledger.llm.vector_blocks import VectorBlocks, downcast
from viewledger.operators.rows import union_by_name

_MESSAGE_SCHEMA = "block int, sender int, pending long, arrays binary"

Arrays = Sequence[np.ndarray]


class BlockMessage(NamedTuple):
    """Arrays sent to a block; 64-bit integers must be non-negative. ``pending`` counts a loop's remaining work."""

    block: int
    arrays: Arrays
    pending: int = 0


def packed(
    blocks: VectorBlocks, df: DataFrame, build_payload: Callable[[pa.Table], Arrays]
) -> DataFrame:
    """Build one message per block by applying ``build_payload`` to its rows, sorted by ``number``."""

    def pack_block(block_table: pa.Table) -> pa.Table:
        block = block_table["block"][0].as_py()
        return pa.Table.from_batches(
            [
                _serialize_message(
                    BlockMessage(block, build_payload(block_table.sort_by("number"))),
                    block,
                )
            ]
        )

    return (
        blocks.sent_home(df).groupBy("block").applyInArrow(pack_block, _MESSAGE_SCHEMA)
    )


def messages_to_rows(
    messages_df: DataFrame,
    to_batches: Callable[[int, Arrays], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Convert messages to rows by applying ``to_batches`` to each message's block and payload."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, payload in _deserialize_messages(batches, "block"):
            yield from to_batches(block, payload)

    return messages_df.mapInArrow(unpack, schema)


def map_messages(
    messages_df: DataFrame, func: Callable[[int, Arrays], Iterable[BlockMessage]]
) -> DataFrame:
    """Flat-map ``func`` over the messages without a shuffle."""
    return messages_to_rows(
        messages_df,
        lambda block, payload: (
            _serialize_message(message, block) for message in func(block, payload)
        ),
        _MESSAGE_SCHEMA,
    )


def cogroup_messages(
    num_partitions: int, func: Callable[..., Iterable[BlockMessage]], *sides: DataFrame
) -> DataFrame:
    """Cogroup messages by block and call ``func`` with the block and one list of payloads per side, sorted by sender.

    Blocks with no message on the first side are skipped. Each partition processes its blocks one at a time.
    """

    def cogroup_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, records in itertools.groupby(
            _deserialize_messages(batches, "block", "side"), lambda record: record[0]
        ):
            payloads_by_side = [[] for _ in range(num_sides)]
            for _, side, payload in records:
                payloads_by_side[side].append(payload)
            if payloads_by_side[0]:
                yield from (
                    _serialize_message(message, block)
                    for message in func(block, *payloads_by_side)
                )

    num_sides = len(sides)
    return _partition_by_block(num_partitions, sides).mapInArrow(
        cogroup_partition, _MESSAGE_SCHEMA
    )


def serve_requests(
    num_partitions: int,
    state_df: DataFrame,
    requests_df: DataFrame,
    handler: Callable[[Arrays, Arrays], Arrays],
) -> DataFrame:
    """Call ``handler`` for each request with its block's single ``state_df`` message, and reply to the sender.

    A task keeps its block's state in memory and streams the requests, so the number of requests is unbounded.
    """

    def serve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_state = {}
        for block, side, sender, payload in _deserialize_messages(
            batches, "block", "side", "sender"
        ):
            if side == 0:
                block_state = {block: payload}
            elif block in block_state:
                yield _serialize_message(
                    BlockMessage(sender, handler(block_state[block], payload)), block
                )

    return _partition_by_block(num_partitions, [state_df, requests_df]).mapInArrow(
        serve_partition, _MESSAGE_SCHEMA
    )


def pending(messages_df: DataFrame) -> int:
    """Return the total ``pending`` count across materialized messages."""
    return messages_df.agg(F.sum("pending")).first()[0] or 0


def concat_payloads(payloads: Iterable[Arrays]) -> list[np.ndarray]:
    """Concatenate the corresponding arrays of several payloads."""
    return [np.concatenate(arrays) for arrays in zip(*payloads)]


def _partition_by_block(num_partitions: int, sides: Sequence[DataFrame]) -> DataFrame:
    unioned_df = union_by_name(
        messages_df.withColumn("side", lit(side))
        for side, messages_df in enumerate(sides)
    )
    return unioned_df.repartitionById(num_partitions, "block").sortWithinPartitions(
        "block", "side", "sender"
    )


def _serialize_message(message: BlockMessage, sender: int) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([message.block], pa.int32()),
            "sender": pa.array([sender], pa.int32()),
            "pending": pa.array([message.pending], pa.int64()),
            "arrays": pa.array(
                [
                    pickle.dumps(
                        [(downcast(array), array.dtype) for array in message.arrays]
                    )
                ]
            ),
        }
    )


def _deserialize_messages(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    for batch in batches:
        for *values, serialized in zip(
            *(batch[column].to_pylist() for column in columns), batch["arrays"]
        ):
            yield *values, [
                array.astype(dtype, copy=False)
                for array, dtype in pickle.loads(serialized.as_buffer())
            ]
