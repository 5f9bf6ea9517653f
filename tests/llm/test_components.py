"""Test connected components on graphs with known components."""

import random

import pytest

from tests.llm.support import table
from tests.support.compare import assert_rows_equal
from viewledger.llm import components


@pytest.mark.parametrize("shuffled", [False, True])
def test_finds_long_chain_large_star_and_small_components(spark, monkeypatch, shuffled):
    monkeypatch.setattr(components, "_EDGES_PER_PART", 600)
    node_ids = list(range(-2000, 2300))
    if shuffled:
        random.Random(1).shuffle(node_ids)
    chain = node_ids[:1000]
    star = node_ids[1000:4000]
    rest = node_ids[4000:]
    groups = [chain, star, *zip(rest[::2], rest[1::2]), [2**63 - 1]]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        *((g[0], g[-1]) for g in groups[2:]),
    ]
    result = components.connected_components(
        table(spark, edges + edges[:50], "a long, b long")
    )
    assert_rows_equal(
        result,
        [
            (node, min_id)
            for group in groups
            for min_id in [min(group)]
            for node in group
        ],
    )


def test_no_edges(spark):
    assert (
        components.connected_components(table(spark, [], "a long, b long")).collect()
        == []
    )
