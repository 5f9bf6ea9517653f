"""Test the domain classifier's held-out accuracy and the token totals produced by the sampling rates."""

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    table,
    create_text_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewledger.llm import domains, mixing, queries

BILINGUAL_ROWS = [
    (100 + i, generate_text(i, 40, "de" if i % 4 == 0 else "en")) for i in range(200)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        (doc_id, "de" if doc_id % 4 == 0 else "en")
        for doc_id, _ in BILINGUAL_ROWS[:100]
    ]
    labels += [(None, "en"), (1, None), (2, "other"), (4, "en"), (4, "en")]
    labels = table(spark, labels, "doc_id long, domain string")
    return domains.train(
        create_text_df(spark, BILINGUAL_ROWS + make_edge_case_rows()),
        labels,
        ["en", "de"],
    )


def fit_rates_and_totals(spark, tokens, posteriors, weights, budget=1.0):
    df = table(
        spark,
        zip(tokens.tolist(), posteriors.tolist()),
        "tokens long, posteriors array<double>",
    )
    rates_pdf = df.withColumn(
        "rate", mixing.fit_rates(df, weights, budget).of(col("posteriors"))
    ).toPandas()
    return rates_pdf["rate"], (
        rates_pdf["rate"] * rates_pdf["tokens"]
    ).to_numpy() @ np.stack(rates_pdf["posteriors"])


def test_classifier_held_out_accuracy(spark, folders):
    docs, labels = (
        spark.read.parquet(f"{folders['sf0.1']}/{name}.parquet")
        for name in ("documents", "labels")
    )
    classifier = queries.train_quality_classifier(docs, labels.where("doc_id % 4 > 0"))
    predictions = docs.join(labels.where("doc_id % 4 = 0"), "doc_id").withColumn(
        "member", classifier.memberships()
    )
    predictions = predictions.select("quality", "toxic", "member.posteriors").toPandas()
    true_labels = np.where(predictions["toxic"] == 1, 2, 1 - predictions["quality"])
    error_rate = np.mean(
        np.stack(predictions["posteriors"]).argmax(axis=1) != true_labels
    )
    assert error_rate < 0.05


def test_sample_meets_target_weights(spark, sample):
    plan = queries.domain_mix(spark, sample).toPandas().sort_values("doc_id")
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id")
    assert plan["tokens"].tolist() == [
        len(text.encode().split()) for text in docs["text"].to_pylist()
    ]
    assert plan["rate"].min() >= 0 and (abs(plan["copies"] - plan["rate"]) < 1).all()
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        share = plan["tokens"] * plan[f"p_{domain}"] / plan["tokens"].sum()
        assert (share * plan["rate"]).sum() == pytest.approx(weight, abs=1e-4)
        assert (share * plan["copies"]).sum() == pytest.approx(weight, abs=0.06)


def test_overlapping_domains_meet_targets_with_some_zero_rates(spark):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 1000, 500)
    posteriors = rng.dirichlet([1, 0.5, 0.2, 0.2], 500)
    rates, totals = fit_rates_and_totals(
        spark, tokens, posteriors, [1, 2, 4, 3], budget=0.5
    )
    assert rates.min() == 0
    assert totals / tokens.sum() == pytest.approx([0.05, 0.1, 0.2, 0.15], abs=1e-4)


def test_infeasible_targets_warn_and_return_closest_mix(spark, caplog):
    with caplog.at_level(logging.WARNING):
        rates, totals = fit_rates_and_totals(
            spark,
            np.array([10, 10]),
            np.array([[0.8, 0.2, 0], [0.3, 0.7, 0]]),
            [9, 0, 1],
        )
    assert "short of its targets" in caplog.text
    assert rates.min() == 0 and totals / totals.sum() == pytest.approx([0.8, 0.2, 0])


def test_mix_resamples_edge_case_rows_according_to_plan(spark, classifier):
    docs = with_conflicting_columns(
        create_text_df(spark, BILINGUAL_ROWS + make_edge_case_rows())
    )
    targets = {"en": 9, "de": 1}
    plan = mixing.build_mixing_plan(docs, classifier, targets).collect()
    assert len(plan) == docs.count() and {
        row.rate for row in plan if row.doc_id in (1, 2, 3)
    } == {0}
    assert min(row.rate for row in plan if row.doc_id in range(200, 300, 4)) > 2

    mixed_df = mixing.mix(docs.repartition(5), classifier, targets)
    assert mixed_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_rows_equal(
        mixed_df.select("doc_id", "tokens"),
        [(row.doc_id, "mine") for row in plan for _ in range(row.copies)],
    )


@pytest.mark.parametrize("targets", [{"fr": 1}, {"en": -1, "de": 2}, {"en": 0}])
def test_rejects_invalid_targets(spark, classifier, targets):
    with pytest.raises(ValueError, match="targets"):
        mixing.build_mixing_plan(create_text_df(spark, []), classifier, targets)


def test_empty_tables(spark):
    empty_classifier = domains.train(
        create_text_df(spark, []),
        table(spark, [], "doc_id long, domain string"),
        ["a", "b"],
    )
    assert (
        mixing.mix(create_text_df(spark, []), empty_classifier, {"a": 1}).collect()
        == []
    )
    plan = mixing.build_mixing_plan(
        create_text_df(spark, [(1, "two words")]), empty_classifier, {"a": 3, "b": 1}
    )
    assert_rows_equal(plan.drop("posteriors"), [(1, 2, 1.0, 1)])
