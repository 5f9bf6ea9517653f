"""Connected components for a large graph in which a single component may contain most of the nodes.

Nodes are hash-partitioned. In each iteration, a task receives the edges incident to its partition, computes local
components, and emits a forest with the same connectivity but shorter paths. Each node links to its component's
minimum node in the same partition, and only that node links to the component's overall minimum, so a giant component
stays distributed across partitions (Park, Park, Myaeng and Kang, "Partition aware connected component computation in
distributed systems", 2016).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, pmod

from viewledger.sources.storage import materialize, successive_tables

_EDGES_PER_PART = 500_000
_FOREST_SCHEMA = "a long, b long, component long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between numeric IDs ``a`` and ``b``, return each ``node`` with its minimum reachable ID as ``component``."""
    spark = edges.sparkSession
    with successive_tables(spark) as checkpoint:
        edges = checkpoint(edges.select("a", "b"))
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(edges.count() / _EDGES_PER_PART),
        )
        partition_cols = {
            f"{endpoint}_part": pmod(F.hash(endpoint), lit(num_partitions))
            for endpoint in ("a", "b")
        }
        label_sums = []
        # Component labels never increase, so an unchanged sum means convergence: every edge's endpoints share a label.
        while len(label_sums) < 2 or label_sums[-1] != label_sums[-2]:
            routed_edges = edges.select("a", "b").withColumns(partition_cols)
            routed_edges = routed_edges.withColumn(
                "part", explode(array_distinct(array(*partition_cols)))
            )
            edges = checkpoint(
                routed_edges.repartitionById(num_partitions, "part")
                .groupBy("part")
                .applyInArrow(_compress_paths, _FOREST_SCHEMA)
            )
            label_sums.append(
                edges.agg(F.sum(col("component").cast("decimal(38)"))).first()[0]
            )
        return materialize(
            edges.filter("component IS NOT NULL").select(
                col("a").alias("node"), "component"
            )
        )


def find_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of the edges and, for each, the index of the minimum node in its component."""
    nodes, endpoint_indices = np.unique(np.stack([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    while (
        (endpoint_roots := root[endpoint_indices.reshape(2, -1)])[0]
        != endpoint_roots[1]
    ).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return nodes, root


def _compress_paths(edges: pa.Table) -> pa.Table:
    """Return an edge from each node to its parent, with the current ``component`` for nodes this partition owns."""
    a = edges["a"].to_numpy()
    b = edges["b"].to_numpy()
    nodes, root = find_roots(a, b)
    partition_ids = np.empty(len(nodes), np.int64)
    for endpoints, partition_col in ((a, "a_part"), (b, "b_part")):
        partition_ids[np.searchsorted(nodes, endpoints)] = edges[
            partition_col
        ].to_numpy()
    _, local_root, group = np.unique(
        root << 32 | partition_ids, return_index=True, return_inverse=True
    )
    parent = np.where(
        local_root[group] == np.arange(len(nodes)), root, local_root[group]
    )
    is_remote = partition_ids != edges["part"][0].as_py()
    return pa.table(
        {
            "a": nodes,
            "b": nodes[parent],
            "component": pa.array(nodes[root], mask=is_remote),
        }
    )
