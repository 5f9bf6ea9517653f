"""Test language identification accuracy on held-out data, and its scores against a pure-Python reference."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    SYLLABLES,
    make_edge_case_rows,
    generate_text,
    table,
    create_text_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from viewledger.llm import language, queries

TRAINING_EXAMPLES = [
    (generate_text(seed, 30, lang), lang)
    for lang_idx, lang in enumerate(SYLLABLES)
    for seed in range(12 - lang_idx)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        table(
            spark,
            [*TRAINING_EXAMPLES, ("unlabelled", None), (None, "en")],
            "text string, lang string",
        )
    )


def extract_ngrams(word: str, order: int) -> list[str]:
    return (
        [f" {word} "[start : start + order] for start in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_scores(word: str) -> np.ndarray:
    for order in (0, 5, 4, 3, 2, 1):
        counters = [Counter() for _ in SYLLABLES]
        for text, lang in TRAINING_EXAMPLES:
            counters[list(SYLLABLES).index(lang)].update(
                f for token in text.split() for f in extract_ngrams(token, order)
            )
        unseen_prob = (
            min(min(counter.values()) / counter.total() for counter in counters) / 10
        )
        if known_features := [
            feature
            for feature in extract_ngrams(word, order)
            if any(feature in counter for counter in counters)
        ]:
            return np.mean(
                [
                    [
                        math.log(counter[f] / counter.total() or unseen_prob)
                        for counter in counters
                    ]
                    for f in known_features
                ],
                axis=0,
            )


def test_scores_match_reference_backoff(spark, model):
    corpus = [
        "th",
        "Keit, ung-th!",
        "pfpfpfpfpfpfpf",
        "qüq",
        "qqq th ст",
        "INGLY 42 новка новка",
        generate_text(99, 9, "de"),
    ]
    expected = []
    for text in corpus:
        means = np.mean(
            [reference_scores(word) for word in re.findall(r"[^\W\d_]+", text.lower())],
            axis=0,
        )
        expected.append(
            (
                text,
                list(SYLLABLES)[means.argmax()],
                float(1 / np.exp(means - means.max()).sum()),
            )
        )
    assert_rows_equal(
        language.identify(create_text_df(spark, enumerate(corpus)), model).drop(
            "doc_id"
        ),
        expected,
    )


def test_held_out_accuracy_without_label_leakage(spark, sample, folder_of):
    predictions = queries.document_languages(spark, sample).toArrow()
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    held_out = [row for row in predictions.to_pylist() if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        n for n in true_labels if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.97
    )

    corrupted_lang = when(
        col("doc_id").isin([row["doc_id"] for row in held_out]), "xx"
    ).otherwise(col("lang"))
    mislabelled_dir = folder_of(
        documents=spark.read.parquet(f"{sample}/documents.parquet").withColumn(
            "lang", corrupted_lang
        )
    )
    assert_rows_equal(
        queries.document_languages(spark, mislabelled_dir),
        collect_sorted_rows(predictions),
    )


def test_training_with_example_and_feature_limits(spark):
    examples = [
        (generate_text(seed, 30, lang), lang)
        for lang in SYLLABLES
        for seed in range(200)
    ]
    small_model = language.train(
        table(spark, examples, "text string, lang string"),
        max_examples=20,
        max_features=360,
    )
    assert sum(len(table.feature) for table in small_model.tables.values()) <= 360
    predictions = language.identify(
        table(spark, examples, "text string, lang string"), small_model
    )
    assert predictions.filter("lang_pred != lang").isEmpty()


def test_edge_cases(spark, model):
    rows = [*make_edge_case_rows(), (20, "12 + 34 = ́ 😀"), (21, "漢字")]
    docs = with_conflicting_columns(create_text_df(spark, rows))
    predictions = language.identify(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letter else ["und"])
            and (0 < row.score <= 1) == has_letter
        )
    assert [row.score for row in predictions if row.doc_id == 21] == pytest.approx(
        [1 / 3], abs=0.02
    )

    filtered_df = language.filter_by_language_score(docs, model, min_score=0.5)
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [(row.doc_id, row.text) for row in predictions if row.score >= 0.5],
    )


def test_keeps_text_mixing_two_known_languages(spark, model):
    docs = create_text_df(
        spark,
        [
            (
                num_words,
                f"{generate_text(1, num_words)} {generate_text(2, 100 - num_words, 'de')}",
            )
            for num_words in range(30, 70)
        ],
    )
    assert language.filter_by_language_score(docs, model).count() == 40


def test_empty_tables(spark, model):
    assert language.identify(create_text_df(spark, []), model).collect() == []
    empty_model = language.train(table(spark, [], "text string, lang string"))
    assert_rows_equal(
        language.identify(create_text_df(spark, [(1, "words")]), empty_model),
        [(1, "words", "und", 0.0)],
    )
