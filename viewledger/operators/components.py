"""Connected components of many separate graphs, one per key."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from viewledger.operators.joins import salted_join
from viewledger.sources.storage import materialize, successive_tables

MAX_EDGES_PER_TASK = 500_000

_BATCH_ROWS = 10_000


def connected_components(
    edges: DataFrame, key: str, max_edges: int = MAX_EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """For edges from ``a`` to ``b``: one row per key and ``node``, with ``component``, one of its component's nodes.

    A graph of at most ``max_edges`` edges is finished in one task. Larger ones are shrunk with joins
    until they are that small: every node merges into whichever of itself and its neighbours has the
    smallest hash. Each such step removes a constant share of the nodes on average, even from a long
    chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select(key, "a", "b"))
    large_keys = (
        edges.groupBy(key)
        .agg(count("*").alias("edges"))
        .where(col("edges") > max_edges)
    )
    if large_keys.isEmpty():
        return _compute_local_components(edges, key)

    sized = materialize(
        salted_join(edges, large_keys, [key], spread=struct("a", "b"), how="left")
    )
    small, large = (
        sized.where(test).drop("edges")
        for test in ("edges IS NULL", "edges IS NOT NULL")
    )
    merges = materialize(_choose_merge_targets(large, key, seed))
    with successive_tables(edges.sparkSession) as store:
        of_targets = connected_components(
            store(_contract_edges(large, merges, key)), key, max_edges, seed + 1
        )
    of_nodes = salted_join(
        merges,
        of_targets.toDF(key, "target", "component"),
        [key, "target"],
        "node",
        "left",
    ).select(key, "node", coalesce("component", "target").alias("component"))
    return materialize(of_nodes.unionByName(_compute_local_components(small, key)))


def _contract_edges(edges: DataFrame, merges: DataFrame, key: str) -> DataFrame:
    """The edges that are left when both ends are replaced by their targets."""
    for end in ("a", "b"):
        edges = salted_join(
            edges,
            merges.toDF(key, end, f"target_{end}"),
            [key, end],
            spread=struct("a", "b"),
        )
    ends = least("target_a", "target_b").alias("a"), greatest(
        "target_a", "target_b"
    ).alias("b")
    return edges.select(key, *ends).where("a != b").distinct()


def _choose_merge_targets(edges: DataFrame, key: str, seed: int) -> DataFrame:
    ends = (
        struct(xxhash64(lit(seed), end).alias("hash"), col(end).alias("node"))
        for end in ("a", "b")
    )
    return (
        edges.select(
            key, least(*ends).alias("lower_end"), explode(array("a", "b")).alias("node")
        )
        .groupBy(key, "node")
        .agg(F.min("lower_end")["node"].alias("target"))
    )


def _compute_local_components(edges: DataFrame, key: str) -> DataFrame:
    """Most graphs have only a few edges, so one Python call streams through all of a task's, holding one at a time."""
    columns = edges.toDF(key, "node", "component").schema
    schema = to_arrow_schema(columns)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        graphs = itertools.groupby(rows, key=lambda row: row[0])
        nodes = (
            (value, *pair)
            for value, graph in graphs
            for pair in _union_find(row[1:] for row in graph)
        )
        while some := list(itertools.islice(nodes, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*some)), schema=schema)

    return edges.repartition(key).sortWithinPartitions(key).mapInArrow(finish, columns)


def _union_find(edges: Iterable[tuple]) -> list[tuple]:
    """Each node with the root of its component."""
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    # The smaller root wins, so a task that is run again names its components alike in any order of the edges.
    for ends in edges:
        low, high = sorted(map(root, ends))
        parent[high] = low
    return [(node, root(node)) for node in parent]
