"""Test k-NN graph construction and search against brute-force inner product search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.events import rows_moved
from viewledger.llm import queries
from viewledger.llm.graph_search import VectorIndex
from viewledger.llm.nn_descent import build_knn_graph
from viewledger.llm.vector_blocks import VectorBlocks, select_valid_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(
    vectors: dict[int, list], query_vectors: dict[int, list], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in query_vectors.items():
        candidates = (
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        rows += [
            (query_id, rank, n, -float(score))
            for rank, (score, n) in enumerate(sorted(candidates)[:k], 1)
        ]
    return rows


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [
        (score, scores[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in scores
    ]
    assert len(actual) == len(expected) and all(
        a == pytest.approx(b, rel=1e-12) for a, b in hits
    )
    return len(hits) / len(expected)


def random_vectors(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    return (
        np.random.default_rng(seed).normal(size=(count, dimensions)).astype(np.float32)
    )


def test_recall_on_sample(spark, folders):
    embeddings = pq.read_table(f"{folders['sf0.1']}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    expected = brute_force_knn(
        vectors, {n: vector for n, vector in vectors.items() if n % 20 == 0}, 20
    )
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, folders["sf0.1"]).collect(), expected
        )
        >= 0.95
    )


def test_nn_descent_finds_true_neighbours_across_blocks(spark):
    vectors = random_vectors(1500, 8)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    blocks = VectorBlocks(
        select_valid_vectors(
            table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        ),
        300,
    )
    nodes = build_knn_graph(blocks, 12).join(blocks.rows, "number").toPandas()
    scores = np.stack(nodes["vector"]) @ np.stack(nodes["vector"]).T
    true_neighbours = nodes["number"].to_numpy()[np.argsort(-scores)[:, 1:11]]
    assert blocks.count == 5 and len(nodes) == 1500
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(true_neighbours, nodes["neighbours"])
            ]
        )
        >= 0.95
    )


def test_shuffle_volume_scales_with_vectors_not_edges(spark, tmp_path):
    vectors = dict(enumerate(random_vectors(1500, 8).tolist()))
    query_vectors = {n: vectors[n] for n in range(0, 1500, 20)}
    with rows_moved(spark, tmp_path / "events") as row_counts:
        index = VectorIndex(
            table(spark, vectors.items(), EMBEDDINGS_SCHEMA), block_size=400
        )
        result = index.search(
            table(spark, query_vectors.items(), EMBEDDINGS_SCHEMA), k=10
        ).collect()
    assert compute_recall(result, brute_force_knn(vectors, query_vectors, 10)) >= 0.99
    assert row_counts["shuffled"] <= 20 * len(vectors)


def test_narrow_beam_widens_for_unindexed_queries_and_varying_norms(spark):
    scales = np.random.default_rng(1).lognormal(0, 0.5, (1200, 1)).astype(np.float32)
    vectors = dict(enumerate((random_vectors(1200, 24) * scales).tolist()))
    query_vectors = dict(enumerate(random_vectors(50, 24, seed=2).tolist(), 5000))
    index = VectorIndex(table(spark, vectors.items(), EMBEDDINGS_SCHEMA), degree=10)
    result = index.search(
        table(spark, query_vectors.items(), EMBEDDINGS_SCHEMA),
        k=10,
        beam=11,
        min_recall=0.97,
    )
    assert (
        compute_recall(result.collect(), brute_force_knn(vectors, query_vectors, 10))
        >= 0.96
    )


def test_small_graph_search_is_exact_with_edge_cases_duplicates_and_ties(spark):
    valid_vectors = {n: [1.0, 1.0] for n in range(100, 400)} | {
        1: [2.0, 0.0],
        2: [0.0, 2.0],
        3: [-1.0],
        4: [1.0, 0.5, 9.0],
    }
    invalid_rows = [
        (5, None),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [math.inf, 1.0]),
        (10, []),
    ]
    df = table(
        spark,
        [
            *valid_vectors.items(),
            *invalid_rows,
            (None, [5.0, 5.0]),
            (1, valid_vectors[1]),
            (2, [7.0, 7.0]),
        ],
        EMBEDDINGS_SCHEMA,
    )
    df = with_conflicting_columns(df)
    assert_rows_equal(
        VectorIndex(df).search(df, k=5),
        brute_force_knn(valid_vectors, valid_vectors, 5),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_vectors_than_k(spark, count):
    vectors = dict(enumerate(random_vectors(count, 4).tolist()))
    df = table(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    assert_rows_equal(
        VectorIndex(df).search(df, k=20), brute_force_knn(vectors, vectors, 20)
    )
