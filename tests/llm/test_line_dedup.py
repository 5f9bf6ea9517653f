"""Test line deduplication against a single-pass reference that scans documents in ID order and tracks seen windows."""

import random

import pytest

from tests.llm.support import (
    make_edge_case_rows,
    run_duckdb_query,
    create_text_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewledger.llm import queries
from viewledger.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(rows: list[tuple], width: int):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window in zip(*(non_blank_indices[start:] for start in range(width))):
            if (contents := tuple(lines[i].strip() for i in window)) in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(contents)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


def test_sample_matches_duckdb(spark, sample):
    assert_rows_equal(
        queries.line_dedup(spark, sample),
        run_duckdb_query("line_dedup", documents=f"{sample}/documents.parquet"),
    )


@pytest.mark.parametrize("width", [1, 3])
def test_random_lines_with_frequent_passage_match_reference(spark, width):
    rng = random.Random(width)
    lines = ["", " ", "a", " a\r", *"bcdefghijk"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)) + [*"xyz"] * (n % 3)))
        for n in range(600)
    ]
    result = remove_repeated_lines(create_text_df(spark, rows), width)
    assert_rows_equal(
        result.select("doc_id", "text", "n_removed"), reference_line_dedup(rows, width)
    )


def test_overlapping_windows_merge_into_ranges(spark):
    docs = create_text_df(
        spark, [(1, "a\nb\nc\nd"), (2, "new\na\nb\n\nc\nd\nown\nb\nc\nd\na\nb")]
    )
    second_doc = remove_repeated_lines(docs).filter("doc_id = 2").first()
    assert (second_doc.text, second_doc.n_lines, second_doc.removed) == (
        "new\nown\na\nb",
        12,
        [(1, 6), (7, 10)],
    )


def test_edge_cases(spark):
    unchanged_rows = [*make_edge_case_rows(), (20, "a\nb\nc"), (20, "a\nb\nc")]
    result = remove_repeated_lines(
        with_conflicting_columns(
            create_text_df(spark, unchanged_rows + [(None, "a\nb\nc\nd")] * 300)
        )
    )
    assert_rows_equal(
        result.select("doc_id", "text", "document"),
        [(*row, "mine") for row in unchanged_rows + [(None, "d")] * 300],
    )


def test_empty_table(spark):
    assert remove_repeated_lines(create_text_df(spark, [])).collect() == []
