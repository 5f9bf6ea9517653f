"""Tests that validate each corpus pipeline stage against its input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from viewledger.sources.storage import write_table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def run_stages_separately(spark, input_dir: str, output_dir) -> list:
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = [docs.toPandas()]
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, input_dir), str(output_dir), name)
        results.append(docs.toPandas())
    return results


def test_each_stage_transforms_sample_data(spark, sample, tmp_path):
    raw, filtered, trimmed, deduped, mixed, packed = run_stages_separately(
        spark, sample, tmp_path
    )
    assert all(
        list(docs.dtypes.items()) == list(raw.dtypes.items())
        for docs in (filtered, trimmed, deduped, mixed)
    )
    assert len(filtered.merge(raw)) == len(filtered) >= 0.99 * len(raw)
    assert (
        trimmed["n_chars"].sum() < filtered["n_chars"].sum()
        and (trimmed["n_chars"] == trimmed["text"].str.len()).all()
    )
    assert (
        0.9 * len(trimmed) < len(deduped.merge(trimmed)) == len(deduped) < len(trimmed)
        and deduped["text"].is_unique
    )
    assert (
        len(mixed.merge(deduped))
        == len(mixed)
        > mixed["doc_id"].nunique()
        < len(deduped)
    )
    reassembled = packed.sort_values("piece").groupby(["doc_id", "copy"])["text"].sum()
    assert Counter(reassembled) == Counter(mixed["text"])
    assert (
        not packed.duplicated(["bin_id", "doc_id"]).any()
        and packed.groupby("bin_id")["tokens"].sum().max() <= 2048
    )


def test_handles_edge_case_rows(spark, folder_of, tmp_path):
    german_rows = [
        (20 + i, generate_text(i, lang="de"), "de", "wiki", None) for i in range(5)
    ]
    rows = [
        (doc_id, text, None if doc_id == 9 else "en", None, None)
        for doc_id, text in make_edge_case_rows()
    ] + german_rows
    labels = table(
        spark,
        [(4, 1, 0), (4, 1, 0), (None, 1, 0), (8, 1, 0), (20, None, None), (21, 0, 0)],
        LABELS_SCHEMA,
    )
    input_dir = folder_of(
        documents=with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)),
        labels=labels,
    )
    raw, filtered, trimmed, deduped, mixed, packed = run_stages_separately(
        spark, input_dir, tmp_path
    )
    for docs in (filtered, trimmed, deduped, mixed):
        assert list(docs.columns) == list(raw.columns) and (
            docs.iloc[:, 5:] == "mine"
        ).all(axis=None)
    assert not filtered["doc_id"].isin([1, 2, 3]).any()
    assert (
        Counter(trimmed["text"])[generate_text(4)] == 3
        and deduped["text"].is_unique
        and generate_text(6) in set(deduped["text"])
    )
    assert (
        packed["tokens"].sum()
        == sum(len(text.encode().split()) for text in mixed["text"])
        > 0
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None)]], ids=["no rows", "only nulls"]
)
def test_empty_or_null_input_returns_no_rows(spark, folder_of, rows):
    input_dir = folder_of(
        documents=table(spark, rows, DOCUMENTS_SCHEMA),
        labels=table(spark, [], LABELS_SCHEMA),
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
