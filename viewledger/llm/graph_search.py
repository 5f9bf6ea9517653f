"""Approximate nearest neighbours by inner product, using batched beam search over a k-NN graph.

Each query's graph walk keeps a *beam* of the best nodes seen so far. Each hop joins the best open (unexpanded) nodes
with the graph and scores their neighbours in the blocks that store them. A walk ends when no open nodes remain.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
)

from viewledger.llm.nn_descent import build_knn_graph
from viewledger.llm.parcels import (
    Arrays,
    BlockMessage,
    serve_requests,
    cogroup_messages,
    concat_payloads,
    packed,
    pending,
    map_messages,
    messages_to_rows,
)
from viewledger.llm.skew import HotKeys
from viewledger.llm.vector_blocks import (
    VectorBlocks,
    top_k_indices,
    group_by_block,
    flat,
    to_matrix,
    downcast,
    build_list_columns,
    positions_in_group,
    select_valid_vectors,
)
from viewledger.sources.storage import materialize, successive_tables

_LOG = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATES_SCHEMA = (
    "number long, vector array<double>, nodes array<long>, scores array<double>"
)

_WALKS_PER_BLOCK = 512
_MIN_FRONTIER, _MAX_FRONTIER = 64, 256
_STRAGGLER_FRACTION = 1 / 6
_MIN_WIDENING, _MAX_WIDENING = 2, 8
_RECALL_SAMPLE_SIZE = 200


class VectorIndex:
    """A k-NN graph index over the valid ``vec_id`` and ``embedding`` rows; see ``select_valid_vectors``.

    Rows with identical vectors share a node, so duplicates do not grow the graph. Duplicate rows count once, shorter
    vectors are zero-padded, and extra columns are ignored.
    """

    def __init__(
        self, embeddings: DataFrame, degree: int = 32, block_size: int = 32768
    ):
        self._vectors = select_valid_vectors(embeddings)
        self._nodes = VectorBlocks(self._vectors, block_size)
        if self._nodes.total:
            dimensions = self._nodes.dimensions
            rows = self._nodes.rows.select("number", "vector")
            self._graph = materialize(
                packed(
                    self._nodes,
                    build_knn_graph(self._nodes, degree),
                    _build_adjacency_lists,
                )
            )
            packed_vectors = packed(
                self._nodes,
                rows,
                lambda table: [downcast(to_matrix(table, "vector", dimensions))],
            )
            self._held = materialize(packed_vectors)

    def search(
        self, queries: DataFrame, k: int, beam: int = 160, min_recall: float = 0.93
    ) -> DataFrame:
        """Find each valid query's approximate ``k`` nearest neighbours, excluding the row with the query's own id.

        Returns ``query_id``, ``rank`` (nearest first), ``vec_id`` and the exact inner product as ``score``. Ties go to
        the smaller id. Recall is measured against brute force on up to 200 queries, and the beam is widened until
        recall reaches ``min_recall``. The result is empty if there are no queries or the index is empty.
        """
        valid_queries = select_valid_vectors(queries)
        query_blocks = VectorBlocks(valid_queries, _WALKS_PER_BLOCK)
        num_candidates = min(k + 1, self._nodes.total)
        if not query_blocks.total or not num_candidates:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)

        beam = max(beam, num_candidates)
        with successive_tables(queries.sparkSession) as checkpoint:
            walks = checkpoint(self._start(query_blocks))
            while True:
                walks = checkpoint(
                    self._hop(
                        query_blocks,
                        walks,
                        beam,
                        _frontier_size(beam) * query_blocks.total,
                        enter=True,
                    )
                )
                # The last few open nodes take many hops and barely affect recall, so check recall before expanding them.
                while (
                    num_pending := pending(walks)
                ) > _STRAGGLER_FRACTION * _frontier_size(beam) * query_blocks.total:
                    walks = checkpoint(
                        self._hop(query_blocks, walks, beam, num_pending)
                    )
                recall = self._recall(
                    query_blocks,
                    _select_top_candidates(query_blocks.count, walks, num_candidates),
                    num_candidates,
                )
                _LOG.info("a beam of %d has a recall of %.3f", beam, recall)
                if recall >= min_recall or beam >= self._nodes.end:
                    break
                beam = min(
                    math.ceil(beam * _beam_growth_factor(recall, min_recall)),
                    self._nodes.end,
                )
            while num_pending:
                walks = checkpoint(
                    self._hop(
                        query_blocks, walks, beam, num_pending, keep=num_candidates
                    )
                )
                num_pending = pending(walks)
            return self._ranked(
                valid_queries,
                query_blocks,
                materialize(
                    _select_top_candidates(
                        query_blocks.count, walks, num_candidates
                    ).drop("vector")
                ),
                k,
            )

    def _start(self, query_blocks: VectorBlocks) -> DataFrame:
        """Initialise the walks with empty beams. A query whose vector is indexed starts from its own node.

        Each query block has one state message with its vectors and its beams' row, node, score and open flag arrays.
        Its frontiers are separate messages addressed to the graph blocks, and only those are marked as pending.
        """
        dimensions = max(self._nodes.dimensions, query_blocks.dimensions)
        num_node_blocks = self._nodes.count

        def init_walks(block_id: int, payload: Arrays) -> Iterator[BlockMessage]:
            vectors, row, node = payload
            yield BlockMessage(
                block_id,
                [
                    vectors,
                    *(
                        np.empty(0, dtype)
                        for dtype in (np.int64, np.int64, np.float64, bool)
                    ),
                ],
            )
            yield from _route_visits(num_node_blocks, row, node)

        start_nodes = self._nodes.rows.select(
            "digest", array("number").alias("frontier")
        )
        rows = query_blocks.rows.join(start_nodes, "digest", "left")
        rows = rows.select(
            "number", "vector", coalesce("frontier", array()).alias("frontier")
        )
        return map_messages(
            packed(
                query_blocks,
                rows,
                lambda table: [
                    to_matrix(table, "vector", dimensions),
                    *flat(table, "frontier"),
                ],
            ),
            init_walks,
        )

    def _hop(
        self,
        query_blocks: VectorBlocks,
        walks: DataFrame,
        beam: int,
        visits: int,
        enter: bool = False,
        keep: int = 0,
    ) -> DataFrame:
        """Expand the frontiers by one hop, scaling the task count with the number of ``visits``.

        If ``enter`` is set, also score ``beam`` evenly spaced entry points and reopen every node in the beam.
        If ``keep`` is set, prune each finished walk to its top ``keep`` nodes, including ties.
        """
        num_node_blocks = self._nodes.count
        id_bound = self._nodes.end
        num_query_blocks = query_blocks.count
        entry_offsets = np.unique(np.arange(beam if enter else 0) * id_bound // beam)

        def get_num_tasks(max_tasks: int) -> int:
            estimated_tasks = math.ceil(
                max_tasks * visits / (_MAX_FRONTIER * query_blocks.total)
            )
            return min(
                max(
                    estimated_tasks, walks.sparkSession.sparkContext.defaultParallelism
                ),
                max_tasks,
            )

        def request_scores(
            block_id: int, state: list[Arrays], neighbours: list[Arrays]
        ) -> Iterator[BlockMessage]:
            vectors, beam_row, beam_node, score, _ = state[0]
            rows = np.arange(len(vectors))[:, None]
            pairs = [
                (
                    rows * id_bound
                    + (rows * num_query_blocks + block_id + entry_offsets) % id_bound
                ).ravel()
            ]
            while neighbours:
                row, sizes, node = neighbours.pop()
                pairs.append(np.repeat(row * id_bound, sizes) + node)
            pairs = np.concatenate(pairs)
            pairs = _unique_unseen_values(pairs, beam_row * id_bound + beam_node)

            thresholds = _score_thresholds(len(vectors), beam_row, score, beam)
            for target_block, indices in group_by_block(
                pairs % id_bound, num_node_blocks
            ):
                row, node = np.divmod(pairs[indices], id_bound)
                sizes = np.bincount(row)
                active_rows = np.flatnonzero(sizes)
                query_payload = [
                    active_rows,
                    vectors[active_rows],
                    thresholds[active_rows],
                    sizes[active_rows],
                ]
                yield BlockMessage(
                    target_block,
                    [*query_payload, node // num_node_blocks, np.array([target_block])],
                )

        def score_nodes(node_payload: Arrays, request: Arrays) -> Arrays:
            *scoring_args, block_id = request
            row, position, score = _score_candidates(node_payload[0], *scoring_args)
            return [row, position * num_node_blocks + block_id, score]

        def update_beams(
            block_id: int, state: list[Arrays], responses: list[Arrays]
        ) -> Iterator[BlockMessage]:
            vectors, *beam_columns, was_open = state[0]
            columns = concat_payloads([beam_columns, *responses])
            responses.clear()
            is_open = np.ones(len(columns[0]), bool)
            is_open[: len(was_open)] = was_open | enter
            top_indices = top_k_indices(*columns, beam)
            row, node, score, is_open = (
                column[top_indices] for column in (*columns, is_open)
            )
            frontier = np.flatnonzero(is_open)[
                positions_in_group(row[is_open]) < _frontier_size(beam)
            ]
            is_open[frontier] = False
            keep_mask = np.isin(row, row[frontier]) | (
                score >= _score_thresholds(len(vectors), row, score, keep or beam)[row]
            )
            yield BlockMessage(
                block_id,
                [
                    vectors,
                    *(column[keep_mask] for column in (row, node, score, is_open)),
                ],
            )
            yield from _route_visits(num_node_blocks, row[frontier], node[frontier])

        beams = walks.filter("pending = 0")
        frontiers = walks.filter("pending > 0")
        requests = cogroup_messages(
            get_num_tasks(num_query_blocks),
            request_scores,
            beams,
            serve_requests(
                get_num_tasks(num_node_blocks),
                self._graph,
                frontiers,
                _lookup_neighbours,
            ),
        )
        return cogroup_messages(
            get_num_tasks(num_query_blocks),
            update_beams,
            beams,
            serve_requests(
                get_num_tasks(num_node_blocks), self._held, requests, score_nodes
            ),
        )

    def _recall(
        self, query_blocks: VectorBlocks, candidates: DataFrame, num_candidates: int
    ) -> float:
        """Estimate recall against brute force on the lowest-numbered queries, which form a hash-based sample."""
        dimensions = max(self._nodes.dimensions, query_blocks.dimensions)
        sample = candidates.select(
            "number", "vector", F.slice("scores", 1, num_candidates).alias("scores")
        )
        sample = sample.orderBy("number").limit(_RECALL_SAMPLE_SIZE).toArrow()
        queries = to_matrix(sample, "vector", dimensions)

        def compute_exact_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                top = np.sort(
                    queries @ to_matrix(batch, "vector", dimensions).T, axis=1
                )[:, -num_candidates:]
                yield pa.record_batch(
                    {
                        "query": np.repeat(np.arange(len(top)), top.shape[1]),
                        "score": top.ravel(),
                    }
                )

        rank = row_number().over(Window.partitionBy("query").orderBy(desc("score")))
        exact_scores = self._nodes.rows.select("vector").mapInArrow(
            compute_exact_scores, "query long, score double"
        )
        thresholds = (
            exact_scores.withColumn("rank", rank)
            .filter(col("rank") == num_candidates)
            .toArrow()
            .sort_by("query")["score"]
        )
        row, score = flat(sample, "scores")
        threshold = thresholds.to_numpy()[row]
        return np.count_nonzero(
            (score >= threshold) | np.isclose(score, threshold, 1e-12, 0)
        ) / (num_candidates * len(sample))

    def _ranked(
        self,
        queries: DataFrame,
        query_blocks: VectorBlocks,
        candidates: DataFrame,
        k: int,
    ) -> DataFrame:
        """Map nodes back to vector ids and rank them. Only a node's ``k + 1`` smallest ids can appear in a result."""
        id_rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
        vector_ids = (
            self._vectors.select("digest", "id", id_rank.alias("place"))
            .filter(col("place") <= k + 1)
            .join(self._nodes.rows, "digest")
            .select(col("number").alias("nodes"), "id")
        )
        threshold = try_element_at("scores", least(size("scores"), lit(k + 1))).alias(
            "bar"
        )
        hits = candidates.select(
            "number", threshold, inline(arrays_zip("nodes", "scores"))
        ).filter("scores >= bar")
        nearest = (
            HotKeys(materialize(hits.groupBy("nodes").count()), "nodes", "count")
            .join(hits, vector_ids, "number")
            .groupBy("number")
            .agg(
                F.slice(
                    sort_array(
                        collect_list(struct((-col("scores")).alias("distance"), "id"))
                    ),
                    1,
                    k + 1,
                )
            )
            .toDF("number", "nearest")
            .join(query_blocks.rows.select("number", "digest"), "number")
        )
        non_self_hits = F.slice(
            F.filter("nearest", lambda hit: hit["id"] != col("query_id")), 1, k
        )
        return (
            HotKeys(query_blocks.rows, "digest", "copies")
            .join(
                queries.select(col("id").alias("query_id"), "digest"),
                nearest,
                "query_id",
            )
            .select("query_id", posexplode(non_self_hits).alias("place", "hit"))
            .selectExpr(
                "query_id",
                "place + 1 AS rank",
                "hit.id AS vec_id",
                "-hit.distance AS score",
            )
        )


def _build_adjacency_lists(own: pa.Table) -> Arrays:
    """Return the offsets and flattened adjacency lists. Each list holds the node itself, then its neighbours."""
    row, neighbour = flat(own, "neighbours")
    offsets = np.searchsorted(row, np.arange(len(own) + 1))
    return [
        offsets + np.arange(len(offsets)),
        np.insert(neighbour, offsets[:-1], own["number"].to_numpy()),
    ]


def _frontier_size(beam: int) -> int:
    """Return the maximum number of nodes a walk expands per hop."""
    return min(max(beam // 3, _MIN_FRONTIER), _MAX_FRONTIER)


def _score_thresholds(
    num_walks: int, row: np.ndarray, score: np.ndarray, rank: int
) -> np.ndarray:
    """Return each walk's score at the 1-based ``rank``, or negative infinity if it has too few nodes."""
    at_rank = positions_in_group(row) == rank - 1
    thresholds = np.full(num_walks, -np.inf)
    thresholds[row[at_rank]] = score[at_rank]
    return thresholds


def _route_visits(
    num_blocks: int, row: np.ndarray, node: np.ndarray
) -> Iterator[BlockMessage]:
    for target_block, indices in group_by_block(node, num_blocks):
        yield BlockMessage(
            target_block, [row[indices], node[indices] // num_blocks], len(indices)
        )


def _lookup_neighbours(adjacency: Arrays, visits: Arrays) -> Arrays:
    """Return each visit's query row and adjacency list length, followed by the concatenated lists."""
    (offsets, neighbours), (row, position) = adjacency, visits
    sizes = offsets[position + 1] - offsets[position]
    return [
        row,
        sizes,
        neighbours[
            np.repeat(offsets[position + 1] - np.cumsum(sizes), sizes)
            + np.arange(sizes.sum())
        ],
    ]


def _unique_unseen_values(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Return the distinct values that are not in ``seen``. Sorts ``values`` in place."""
    values.sort()
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    seen = np.sort(seen[seen <= values.max(initial=-1)])
    positions = np.searchsorted(values, seen)
    is_new[positions[values[positions] == seen]] = False
    return values[is_new]


def _score_candidates(
    vectors: np.ndarray,
    rows: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
) -> Arrays:
    """Return the query row, position and score of each candidate that exists and meets its query's threshold."""
    requests = zip(
        queries[:, : vectors.shape[1]], np.split(positions, np.cumsum(sizes)[:-1])
    )
    score = np.concatenate(
        [
            np.vecdot(query, vectors.take(indices, axis=0, mode="clip"))
            for query, indices in requests
        ]
    )
    keep_mask = (score >= np.repeat(thresholds, sizes)) & (positions < len(vectors))
    return [np.repeat(rows, sizes)[keep_mask], positions[keep_mask], score[keep_mask]]


def _select_top_candidates(
    num_blocks: int, walks: DataFrame, num_candidates: int
) -> DataFrame:
    """Return one row per walk with its top ``num_candidates`` nodes, including ties."""

    def to_batches(block_id: int, state: Arrays) -> Iterator[pa.RecordBatch]:
        vectors, row, node, score, _ = state
        rows = np.arange(len(vectors))
        keep_mask = (
            score >= _score_thresholds(len(rows), row, score, num_candidates)[row]
        )
        vector_columns = build_list_columns(
            np.repeat(rows, vectors.shape[1]), len(rows), vector=vectors.ravel()
        )
        candidate_columns = build_list_columns(
            row[keep_mask], len(rows), nodes=node[keep_mask], scores=score[keep_mask]
        )
        yield pa.record_batch(
            {
                "number": rows * num_blocks + block_id,
                **vector_columns,
                **candidate_columns,
            }
        )

    return messages_to_rows(walks.filter("pending = 0"), to_batches, _CANDIDATES_SCHEMA)


def _beam_growth_factor(recall: float, min_recall: float) -> float:
    """Return the beam width multiplier. Each retry repeats the search, so a larger recall gap gets a larger step.

    The heuristic assumes that ``log(1 - recall)`` is proportional to ``beam ** 0.6``.
    """
    if recall <= 0 or min_recall >= 1:
        return _MAX_WIDENING
    return min(
        max(
            (math.log1p(-min_recall) / math.log1p(-recall)) ** (1 / 0.6), _MIN_WIDENING
        ),
        _MAX_WIDENING,
    )
