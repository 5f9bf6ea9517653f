"""Tests for SimHash connected components against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    table,
    create_text_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewledger.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def group_connected_nodes(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def reference_groups(fingerprints: set[int], max_distance: int) -> dict[int, frozenset]:
    return group_connected_nodes(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_groups({value for _, value in fingerprints}, 4)

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    ]


def make_near_duplicates() -> list[tuple]:
    words = generate_text(1, 400).split()
    return [
        (100 + i, " ".join([*words[:i], "CHANGED", *words[i + 1 :]]))
        for i in range(0, 400, 5)
    ]


def test_sample_matches_brute_force(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    assert_rows_equal(
        queries.simhash_components(spark, sample),
        reference_components(list(zip(docs["doc_id"], docs["text"]))),
    )


def test_edge_cases_and_near_duplicates_match_brute_force(spark, folder_of):
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicates(),
        (20, "One TWO"),
        (21, "one\x0btwo"),
        (22, "É"),
        (23, "é"),
    ]
    input_dir = folder_of(
        documents=with_conflicting_columns(create_text_df(spark, rows))
    )
    assert_rows_equal(
        queries.simhash_components(spark, input_dir), reference_components(rows)
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_edges_connect_only_fingerprints_within_hamming_distance(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for cluster_size in [2] * 150 + [30] * 5 + [400]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            )
    signed_df = table(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.build_similarity_edges(signed_df, distance).collect()
    ]
    assert group_connected_nodes(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [*make_edge_case_rows(), *make_near_duplicates()]
    deduped_df = simhash.drop_near_duplicates(
        with_conflicting_columns(create_text_df(spark, rows))
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    components = reference_groups({reference_fingerprint(text) for _, text in rows}, 4)
    rows_by_id_desc = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        {
            components[reference_fingerprint(row[1])]: row for row in rows_by_id_desc
        }.values(),
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicates(create_text_df(spark, [])).collect() == []
