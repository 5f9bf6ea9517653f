"""Test sequence packing against a brute-force best-fit reference and by reconstructing texts from their chunks."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer, models

from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from viewledger.llm import packing, queries

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_best_fit(chunks: list[tuple], capacity: int, max_per_source: int):
    bins = []
    for length, source, cluster in chunks:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if (used := sum(chunk[0] for chunk in bin_chunks)) + length <= capacity
            and (
                source is None
                or [chunk[1] for chunk in bin_chunks].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [chunk[2] for chunk in bin_chunks])
        ]
        used, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((length, source, cluster))
        yield bin_id, -used


def assert_valid_packing(packed, capacity: int, max_per_source: int = 4):
    for _, chunks in packed.sort_values("offset").groupby("bin_id"):
        assert (
            chunks["offset"] == chunks["tokens"].cumsum() - chunks["tokens"]
        ).all() and chunks["tokens"].sum() <= capacity
        assert (
            chunks["text_hash"].is_unique
            and (chunks["source"].value_counts() <= max_per_source).all()
        )


@pytest.mark.parametrize("seed", range(6))
def test_assigns_each_chunk_to_tightest_compatible_bin(seed):
    rng = random.Random(seed)
    max_per_source = 1 + seed % 3
    chunks = [
        (
            rng.randint(1, 100),
            rng.choice([*"aaabcd", None]),
            rng.choice([*range(40), 0, 0, 0, None]),
        )
        for _ in range(300)
    ]
    assert list(packing.pack_best_fit(*zip(*chunks), 100, max_per_source)) == list(
        reference_best_fit(chunks, 100, max_per_source)
    )


def test_packs_all_sample_tokens_with_high_utilisation(spark, sample):
    packed = queries.packed_sequences(spark, sample).toPandas()
    assert_valid_packing(packed, 2048)
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    assert packed.groupby("doc_id")["tokens"].sum().to_dict() == {
        d["doc_id"]: len(d["text"].split()) for d in docs
    }
    assert packed["tokens"].sum() / (2048 * packed["bin_id"].nunique()) > 0.98


def test_near_duplicates_and_whitespace_variants_never_share_a_sequence(
    spark, folder_of
):
    # The text and its variants are synthetic.
    text = generate_text(1, 600)
    variants = [
        text,
        text.replace(" ", " \t"),
        text.upper(),
        *(f"{text} {generate_text(seed, 3)}" for seed in range(2, 7)),
    ]
    sf_dir = folder_of(
        documents=table(
            spark,
            [(doc_id, variant, None) for doc_id, variant in enumerate(variants)],
            SOURCE_DOCUMENTS_SCHEMA,
        )
    )
    components = queries.simhash_components(spark, sf_dir).toPandas()
    assert (
        components["component_id"].nunique() == 1 < components["fingerprint"].nunique()
    )
    packed = queries.packed_sequences(spark, sf_dir).toPandas()
    assert len(packed) == packed["bin_id"].nunique() == len(variants)


def test_clusters_by_text_when_ids_are_null_or_duplicated(spark, folder_of):
    rows = [(None, generate_text(1, 10) + " " * num_spaces) for num_spaces in (0, 0, 1)]
    rows += [(1, generate_text(seed, 20)) for seed in range(2, 7)]
    sf_dir = folder_of(
        documents=table(spark, [(*row, None) for row in rows], SOURCE_DOCUMENTS_SCHEMA)
    )
    packed = queries.packed_sequences(spark, sf_dir)
    assert_rows_equal(
        packed.groupBy("bin_id").agg(F.sum("tokens")), [(0, 110), (1, 10), (2, 10)]
    )


def test_multi_group_packing_with_skew_is_valid_and_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(n % 3 and n, n % 3 and n % 90 or 7), f"s{n % 2 and n % 11}")
        for n in range(900)
    ]
    docs = table(spark, rows + [rows[0]] * 100, SOURCE_DOCUMENTS_SCHEMA)
    packed = packing.pack(docs, 64, max_per_source=2, group_pieces=200).toArrow()
    assert_valid_packing(packed.to_pandas(), 64, max_per_source=2)
    assert_rows_equal(
        packing.pack(docs.repartition(7), 64, max_per_source=2, group_pieces=200),
        collect_sorted_rows(packed),
    )


def test_custom_clusters_and_token_counts(spark):
    docs = table(
        spark,
        [(doc_id, str(doc_id), None) for doc_id in range(6)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    packed = packing.pack(
        docs, 100, cluster=when(col("doc_id") < 3, "near"), tokens=lit(10)
    )
    assert_rows_equal(
        packed.groupBy("bin_id").agg(F.sum("tokens")), [(0, 40), (1, 10), (2, 10)]
    )


def test_token_counts_from_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    docs = table(
        spark,
        [(1, "abba", None), (2, None, None), (3, "ab" * 6, None)],
        SOURCE_DOCUMENTS_SCHEMA,
    )
    packed = packing.pack(
        docs, 4, tokens=packing.count_tokens(str(tmp_path / "tokenizer.json"))
    )
    assert_rows_equal(
        packed.select("doc_id", "piece", "tokens"),
        [(1, 0, 3), (2, 0, 0), (3, 0, 4), (3, 1, 2)],
    )


def test_edge_case_chunks_reconstruct_original_texts(spark, monkeypatch):
    monkeypatch.setattr(packing, "_COPIES_PER_TASK", 2)
    rows = (
        make_edge_case_rows()
        + [(20, " " * 3000), (21, "a " * 500 + "b")]
        + [(22, f"\n{generate_text(1, 1200)} ")] * 5
    )
    docs = with_conflicting_columns(
        table(spark, [(*row, None) for row in rows], SOURCE_DOCUMENTS_SCHEMA)
    )
    packed = (
        packing.with_chunk_text(packing.pack(docs, 500), docs, 500)
        .toPandas()
        .sort_values("piece")
    )
    assert_valid_packing(packed, 500)
    assert (
        packed["tokens"] == [len(text.encode().split()) for text in packed["text"]]
    ).all()
    assert (packed["bin_id"].isna() == (packed["tokens"] == 0)).all()
    reconstructed = packed.groupby(["doc_id", "text_hash", "copy"], dropna=False)[
        "text"
    ].sum()
    assert Counter(reconstructed) == Counter(text or "" for _, text in rows)


def test_empty_table(spark):
    assert packing.pack(table(spark, [], SOURCE_DOCUMENTS_SCHEMA)).collect() == []
