"""Build an inner-product k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Starting from an approximate initial graph, each iteration

1. joins the nodes with their incoming edges to get both forward and reverse neighbours;
2. self-joins these edges on their shared node, the *pivot*, and scores the pairs in its neighbourhood (the local join);
3. joins the nodes with their candidate pairs and keeps the top-scoring neighbours.

The joins run per block, so a vector is shuffled once per block that needs it rather than once per pair.

With purely random initialization, the number of iterations grows with the graph. The initial graph therefore prefers
edges within *cells*, overlapping groups of vectors that point in a similar direction.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from viewledger.llm.parcels import (
    Arrays,
    BlockMessage,
    cogroup_messages,
    concat_payloads,
    packed,
    pending,
    map_messages,
    messages_to_rows,
)
from viewledger.llm.vector_blocks import (
    VectorBlocks,
    top_k_indices,
    group_by_block,
    to_matrix,
    build_list_columns,
    positions_in_group,
)
from viewledger.sources.storage import materialize, successive_tables

_PROPOSALS_PER_NEIGHBOURHOOD = 4
_NEIGHBOURHOODS_PER_BATCH = 64

_CELLS_PER_NODE = 8
_MAX_CELLS = 4096
_MAX_CELL_VALUES = 1 << 20
_CELL_CHUNK_SIZE = 2048
_NODE_BATCH_SIZE = 256


def build_knn_graph(
    blocks: VectorBlocks, degree: int, tolerance: float = 0.05, max_iterations: int = 20
) -> DataFrame:
    """Return each node's ``number`` and ``neighbours``: up to ``degree`` forward and ``degree`` reverse neighbours.

    Stops early once the fraction of edges replaced in an iteration is at most ``tolerance``.
    """
    num_blocks = blocks.count

    def merge_edges(
        block: int, node_payloads: list[Arrays], incoming: list[Arrays]
    ) -> Iterator[BlockMessage]:
        row, neighbour, _ = _merge_bidirectional_edges(
            node_payloads[0], incoming, degree, only_mutual=False
        )
        yield BlockMessage(
            block,
            [np.arange(len(node_payloads[0][0])) * num_blocks + block, row, neighbour],
        )

    def to_adjacency_lists(_: int, edges: Arrays) -> Iterator[pa.RecordBatch]:
        node_ids, row, neighbour = edges
        yield pa.record_batch(
            {
                "number": node_ids,
                **build_list_columns(row, len(node_ids), neighbours=neighbour),
            }
        )

    with successive_tables(blocks.rows.sparkSession) as checkpoint:
        nodes_df = checkpoint(
            _build_initial_graph(blocks, checkpoint(_assign_cells(blocks)), degree)
        )
        for iteration in range(max_iterations):
            candidates_df = _run_local_join(
                num_blocks,
                _build_neighbourhoods(num_blocks, nodes_df, degree),
                degree,
                iteration,
            )
            nodes_df = checkpoint(
                _update_neighbours(num_blocks, nodes_df, candidates_df, degree)
            )
            if pending(nodes_df) <= tolerance * degree * blocks.total:
                break
        edges_df = cogroup_messages(
            num_blocks, merge_edges, nodes_df, _reverse_edges(num_blocks, nodes_df)
        )
        return materialize(
            messages_to_rows(
                edges_df, to_adjacency_lists, "number long, neighbours array<long>"
            )
        )


def _assign_cells(blocks: VectorBlocks) -> DataFrame:
    """Return each block's bfloat16 vectors and their cell assignments. Sampled vectors define the cell directions."""
    dimensions = blocks.dimensions
    scale = blocks.largest
    num_cells = min(
        math.ceil(4 * math.sqrt(blocks.total)),
        _MAX_CELLS,
        math.ceil(_MAX_CELL_VALUES / dimensions),
    )
    sample = to_matrix(
        blocks.rows.orderBy("number").limit(num_cells).select("vector").toArrow(),
        "vector",
        dimensions,
    )
    sample /= np.abs(sample).max(axis=1, keepdims=True)
    directions = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(
        np.float32
    )

    def quantize_and_assign(block_table: pa.Table) -> Arrays:
        scaled = (to_matrix(block_table, "vector", dimensions) / scale).astype(
            np.float32
        )
        quantized = (scaled.view(np.int32) >> 16).astype(np.int16)
        return [quantized, _top_k_dot_products(scaled, directions, _CELLS_PER_NODE)[0]]

    return packed(blocks, blocks.rows.select("number", "vector"), quantize_and_assign)


def _build_initial_graph(
    blocks: VectorBlocks, assignments_df: DataFrame, degree: int
) -> DataFrame:
    """Initialize each node's neighbours with the top candidates from its cells, padded with random nodes."""
    num_blocks = blocks.count
    id_upper_bound = blocks.end

    def initialize_block(
        block: int, node_payloads: list[Arrays], candidates: list[Arrays]
    ) -> Iterator[BlockMessage]:
        quantized = node_payloads[0][0]
        row = np.repeat(np.arange(len(quantized)), degree)
        sentinel_scores = np.full(len(row), -np.inf, np.float32)
        random_edges = [
            row,
            np.random.default_rng(block).integers(id_upper_bound, size=len(row)),
            sentinel_scores,
        ]
        row, neighbour, score = concat_payloads([*candidates, random_edges])
        candidates.clear()
        top_idx = top_k_indices(row, neighbour, score, degree)
        yield _nodes(
            block,
            quantized,
            [
                row[top_idx],
                neighbour[top_idx],
                score[top_idx],
                np.ones(len(top_idx), bool),
            ],
            degree,
        )

    return cogroup_messages(
        num_blocks,
        initialize_block,
        assignments_df,
        _find_cell_candidates(num_blocks, assignments_df, degree),
    )


def _find_cell_candidates(
    num_blocks: int, assignments_df: DataFrame, degree: int
) -> DataFrame:
    """Find each node's top candidates in each of its cells. Large cells are split into chunks across tasks."""

    def count_cell_members(_: int, payload: Arrays) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(np.unique(payload[1], return_counts=True)), names=["cell", "size"]
        )

    cell_sizes = (
        messages_to_rows(assignments_df, count_cell_members, "cell long, size long")
        .groupBy("cell")
        .sum("size")
        .toArrow()
    )
    chunk_counts = np.ceil(
        np.bincount(cell_sizes[0].to_numpy(), cell_sizes[1].to_numpy())
        / _CELL_CHUNK_SIZE
    ).astype(np.int64)
    chunk_offsets = np.cumsum(chunk_counts) - chunk_counts

    def route_to_chunks(block: int, payload: Arrays) -> Iterator[BlockMessage]:
        quantized, cells = payload
        chunk = (
            chunk_offsets[cells]
            + np.random.default_rng(block).integers(chunk_counts[cells])
        ).ravel()
        for target, assignment_idx in group_by_block(chunk, num_blocks):
            row = assignment_idx // cells.shape[1]
            yield BlockMessage(
                target,
                [
                    row * num_blocks + block,
                    quantized[row],
                    chunk[assignment_idx] // num_blocks,
                ],
            )

    def score_chunks(_: int, member_payloads: list[Arrays]) -> Iterator[BlockMessage]:
        node_ids, quantized, chunk = concat_payloads(member_payloads)
        member_payloads.clear()

        def find_top_pairs(member_idx: np.ndarray) -> Arrays:
            vectors = _bfloat16_to_float32(quantized[member_idx])
            top_idx, scores = _top_k_dot_products(vectors, vectors, degree // 2 + 1)
            not_self = top_idx != np.arange(len(member_idx))[:, None]
            return [
                node_ids[member_idx][np.nonzero(not_self)[0]],
                node_ids[member_idx][top_idx[not_self]],
                scores[not_self],
            ]

        return _emit_candidates(
            num_blocks,
            *concat_payloads(
                find_top_pairs(member_idx)
                for _, member_idx in group_by_block(chunk, chunk.max() + 1)
            ),
        )

    return cogroup_messages(
        num_blocks, score_chunks, map_messages(assignments_df, route_to_chunks)
    )


def _top_k_dot_products(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the indices and dot products of the top ``k`` candidates for each vector, unsorted."""
    kth = max(len(candidates) - k, 0)

    def select_batch_top_k(start: int) -> Arrays:
        products = vectors[start : start + _NODE_BATCH_SIZE] @ candidates.T
        indices = np.argpartition(products, kth, axis=1)[:, kth:].copy()
        return [indices, np.take_along_axis(products, indices, axis=1)]

    return concat_payloads(
        map(select_batch_top_k, range(0, len(vectors), _NODE_BATCH_SIZE))
    )


def _bfloat16_to_float32(quantized: np.ndarray) -> np.ndarray:
    return np.left_shift(quantized, 16, dtype=np.int32).view(np.float32)


def _nodes(
    block: int, quantized: np.ndarray, edges: Arrays, degree: int
) -> BlockMessage:
    """Build a block's state message: quantized vectors, then each edge's row, neighbour, score, new and mutual flags.

    An edge is *new* until it has taken part in a local join, and *mutual* if its reverse edge is sent to the
    destination node. Each block sends at most ``degree`` reverse edges per node to limit skew on hub nodes.
    """
    row, neighbour, score, is_new = edges
    is_mutual = np.zeros(len(row), bool)
    is_mutual[
        top_k_indices(np.unique(neighbour, return_inverse=True)[1], row, score, degree)
    ] = True
    return BlockMessage(block, [quantized, *edges, is_mutual], np.count_nonzero(is_new))


def _reverse_edges(num_blocks: int, nodes_df: DataFrame) -> DataFrame:
    def emit_reverse_edges(block: int, payload: Arrays) -> Iterator[BlockMessage]:
        _, *edges, is_mutual = payload
        row, neighbour, score, is_new = (column[is_mutual] for column in edges)
        for target, edge_idx in group_by_block(neighbour, num_blocks):
            yield BlockMessage(
                target,
                [
                    neighbour[edge_idx] // num_blocks,
                    row[edge_idx] * num_blocks + block,
                    score[edge_idx],
                    is_new[edge_idx],
                ],
            )

    return map_messages(nodes_df, emit_reverse_edges)


def _merge_bidirectional_edges(
    node_payload: Arrays, incoming: list[Arrays], degree: int, only_mutual: bool
) -> list[np.ndarray]:
    """Return the row, neighbour and new flag of each node's outgoing edges and its top ``degree`` incoming edges."""
    quantized, *outgoing, is_mutual = node_payload
    edges = [[column[is_mutual] for column in outgoing] if only_mutual else outgoing]
    if incoming_edges := concat_payloads(incoming):
        top_idx = top_k_indices(*incoming_edges[:3], degree)
        # Random edges can point to the few unused node ids, so filter those out.
        top_idx = top_idx[incoming_edges[0][top_idx] < len(quantized)]
        edges.append([column[top_idx] for column in incoming_edges])
    row, neighbour, score, is_new = concat_payloads(edges)
    unique_idx = top_k_indices(row, neighbour, score, 2 * degree)
    return [row[unique_idx], neighbour[unique_idx], is_new[unique_idx]]


def _build_neighbourhoods(
    num_blocks: int, nodes_df: DataFrame, degree: int
) -> DataFrame:
    """Route each node to its neighbours' neighbourhoods, along with the score threshold a candidate must exceed."""

    def route_to_pivots(
        block: int, node_payloads: list[Arrays], incoming: list[Arrays]
    ) -> Iterator[BlockMessage]:
        row, pivot, is_new = _merge_bidirectional_edges(
            node_payloads[0], incoming, degree, only_mutual=True
        )
        quantized, scored_row, _, score, *_ = node_payloads[0]
        is_kth = positions_in_group(scored_row) == degree - 1
        thresholds = np.full(len(quantized), -np.inf, np.float32)
        thresholds[scored_row[is_kth]] = score[is_kth]
        for target, edge_idx in group_by_block(pivot, num_blocks):
            member_idx, edge_counts = np.unique(row[edge_idx], return_counts=True)
            member_attrs = [
                member_idx * num_blocks + block,
                quantized[member_idx],
                thresholds[member_idx],
                edge_counts,
            ]
            yield BlockMessage(
                target, [*member_attrs, pivot[edge_idx] // num_blocks, is_new[edge_idx]]
            )

    return cogroup_messages(
        num_blocks, route_to_pivots, nodes_df, _reverse_edges(num_blocks, nodes_df)
    )


def _run_local_join(
    num_blocks: int, members_df: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Find each node's top candidates in a block's neighbourhoods. Large neighbourhoods are resampled each iteration."""
    max_members = 2 * degree

    def score_neighbourhoods(
        _: int, member_payloads: list[Arrays]
    ) -> Iterator[BlockMessage]:
        node_ids, quantized, thresholds, edge_counts, pivot, is_new = concat_payloads(
            member_payloads
        )
        member_payloads.clear()
        row = np.repeat(np.arange(len(node_ids)), edge_counts)
        sampled_idx = top_k_indices(
            pivot, row, np.random.default_rng(seed).random(len(row)), max_members
        )
        coords = pivot[sampled_idx], positions_in_group(pivot[sampled_idx])
        neighbourhoods = np.full((coords[0][-1] + 1, max_members), -1)
        new_mask = np.zeros((coords[0][-1] + 1, max_members), bool)
        neighbourhoods[coords], new_mask[coords] = row[sampled_idx], is_new[sampled_idx]

        batches = (
            slice(start, start + _NEIGHBOURHOODS_PER_BATCH)
            for start in range(0, len(neighbourhoods), _NEIGHBOURHOODS_PER_BATCH)
        )
        node, candidate, score = concat_payloads(
            _select_candidate_pairs(
                neighbourhoods[batch], new_mask[batch], quantized, thresholds
            )
            for batch in batches
        )
        top_idx = top_k_indices(node, candidate, score, degree)
        return _emit_candidates(
            num_blocks,
            node_ids[node[top_idx]],
            node_ids[candidate[top_idx]],
            score[top_idx],
        )

    return cogroup_messages(num_blocks, score_neighbourhoods, members_df)


def _select_candidate_pairs(
    neighbourhoods: np.ndarray,
    is_new: np.ndarray,
    quantized: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each neighbourhood member's top candidates above its threshold, skipping pairs already compared there."""
    vectors = _bfloat16_to_float32(quantized.take(neighbourhoods, axis=0))
    scores = vectors @ vectors.transpose(0, 2, 1).copy()
    is_eligible = (
        (is_new[:, :, None] | is_new[:, None, :])
        & (neighbourhoods >= 0)[:, None, :]
        & ~np.eye(neighbourhoods.shape[1], dtype=bool)
    )
    scores[~is_eligible] = -np.inf
    cutoff = np.sort(scores, axis=2)[
        :, :, -min(_PROPOSALS_PER_NEIGHBOURHOOD, neighbourhoods.shape[1])
    ]
    cutoff = np.where(
        neighbourhoods >= 0,
        np.maximum(cutoff, np.nextafter(thresholds[neighbourhoods], np.inf)),
        np.inf,
    )
    pivot, i, j = np.nonzero(scores >= cutoff[:, :, None])
    return neighbourhoods[pivot, i], neighbourhoods[pivot, j], scores[pivot, i, j]


def _emit_candidates(
    num_blocks: int, node: np.ndarray, candidate: np.ndarray, score: np.ndarray
) -> Iterator[BlockMessage]:
    for target, pair_idx in group_by_block(node, num_blocks):
        yield BlockMessage(
            target, [node[pair_idx] // num_blocks, candidate[pair_idx], score[pair_idx]]
        )


def _update_neighbours(
    num_blocks: int, nodes_df: DataFrame, candidates_df: DataFrame, degree: int
) -> DataFrame:
    def merge_candidates(
        block: int, node_payloads: list[Arrays], candidates: list[Arrays]
    ) -> Iterator[BlockMessage]:
        quantized, *current_edges = node_payloads[0][:4]
        row, neighbour, score = concat_payloads([current_edges, *candidates])
        scored_idx = np.flatnonzero(score > -np.inf)
        top_idx = scored_idx[
            top_k_indices(
                row[scored_idx], neighbour[scored_idx], score[scored_idx], degree
            )
        ]
        yield _nodes(
            block,
            quantized,
            [
                row[top_idx],
                neighbour[top_idx],
                score[top_idx],
                top_idx >= len(current_edges[0]),
            ],
            degree,
        )

    return cogroup_messages(num_blocks, merge_candidates, nodes_df, candidates_df)
