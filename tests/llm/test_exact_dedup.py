"""Test hash-index deduplication against reference SQL that groups by text."""

import pyarrow.dataset as ds
from pyspark.sql.functions import length, xxhash64

from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    run_duckdb_query,
    create_text_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewledger.llm import queries
from viewledger.llm.exact_dedup import TextIndex, exact_duplicates

WHITESPACE_VARIANTS = [
    (20, "a b"),
    (21, "a \t\r\nb"),
    (22, "a\x0bb"),
    (23, " a b"),
    (24, "\na  b"),
    (25, "A b"),
    (26, "a b"),
]


def get_expected_rows(docs):
    return run_duckdb_query("exact_dedup", documents=docs.toArrow())


def read_index_entries(index_dir, generation=0):
    return (
        ds.dataset(index_dir / "entries" / str(generation), partitioning="hive")
        .to_table()
        .to_pandas()
    )


def test_sample_matches_duckdb(spark, sample):
    assert_rows_equal(
        queries.exact_dedup(spark, sample),
        run_duckdb_query("exact_dedup", documents=f"{sample}/documents.parquet"),
    )


def test_edge_cases_match_duckdb(spark):
    docs = create_text_df(spark, make_edge_case_rows() + WHITESPACE_VARIANTS)
    assert_rows_equal(
        exact_duplicates(with_conflicting_columns(docs)), get_expected_rows(docs)
    )


def test_resolves_hash_collisions_by_chaining(spark, tmp_path):
    docs = create_text_df(
        spark,
        [(doc_id, generate_text(doc_id % 50, 5)) for doc_id in range(200)]
        + WHITESPACE_VARIANTS,
    )
    index = TextIndex(
        spark,
        str(tmp_path),
        bucket_bytes=8000,
        key=lambda text: xxhash64(length(text) % 16),
    )
    index.add(docs)
    assert_rows_equal(index.members(), get_expected_rows(docs))
    assert (
        read_index_entries(tmp_path)
        .groupby(read_index_entries(tmp_path)["page"] > 0)["link"]
        .max()
        > 1
    ).tolist() == [True, True]


def test_splits_oversized_buckets_and_uses_overflow_pages_for_hot_key(spark, tmp_path):
    docs = create_text_df(
        spark,
        [(n, generate_text(n * (n % 3), 10)) for n in range(900)]
        + [(0, generate_text(0, 10))] * 50,
    )
    index = TextIndex(spark, str(tmp_path), bucket_bytes=10_000)
    index.add(docs)
    assert_rows_equal(index.members(), get_expected_rows(docs))
    entries = read_index_entries(tmp_path)
    assert (
        entries[entries["page"] == 0].groupby("bucket")["bytes"].sum().max() <= 10_000
    )
    assert entries["doc_ids"].map(len).max() < 50
    for key, bucket in zip(entries["key"], entries["bucket"]):
        assert f"1{key % 2**64:064b}".startswith(f"{bucket:b}")


def test_incremental_add_rewrites_only_affected_buckets(spark, tmp_path):
    batches = [
        [(n, generate_text(n, 10)) for n in range(300)],
        [(-1, generate_text(7, 10))],
        [(n, generate_text(n, 10)) for n in range(900)],
    ]
    bucket_counts = []
    for batch in batches:
        index = TextIndex(spark, str(tmp_path), bucket_bytes=10_000)
        index.add(create_text_df(spark, batch))
        bucket_counts.append(len(index.buckets()))
    assert_rows_equal(
        index.members(), get_expected_rows(create_text_df(spark, sum(batches, [])))
    )
    assert bucket_counts[0] >= 4 and bucket_counts[2] > 2 * bucket_counts[0]
    assert read_index_entries(tmp_path, 1)["bytes"].sum() <= 10_200


def test_ignores_uncommitted_generation(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path))
    index.add(create_text_df(spark, WHITESPACE_VARIANTS[:3]))
    index.add(create_text_df(spark, WHITESPACE_VARIANTS[3:]))
    (tmp_path / "directory" / "1" / "_SUCCESS").unlink()
    assert_rows_equal(
        index.members(),
        get_expected_rows(create_text_df(spark, WHITESPACE_VARIANTS[:3])),
    )
    index.add(create_text_df(spark, WHITESPACE_VARIANTS[3:]))
    assert_rows_equal(
        index.members(), get_expected_rows(create_text_df(spark, WHITESPACE_VARIANTS))
    )


def test_empty_table(spark):
    assert exact_duplicates(create_text_df(spark, [])).collect() == []
