"""A small softmax classifier that predicts the probability of a text belonging to each domain."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    log,
    xxhash64,
)

from viewledger.llm.corpus import text_or_empty
from viewledger.llm.tokens import Tokens, slice_by_bytes, tokenize
from viewledger.sources.storage import materialize

_BYTE_VALUES = 256
_STEM_LENGTH = 5
_STEPS = 150
_STEP_SIZE = 0.2
_MOMENTUM = 0.9
_PENALTY = 2e-3
_MIN_FEATURE_SCALE = 0.02


@dataclass(frozen=True)
class DomainClassifier:
    """A linear model with per-domain ``weights`` and ``biases`` over counts of discriminative ``terms`` and text statistics."""

    domains: list[str]
    terms: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def memberships(self) -> Column:
        """Return a struct with the number of ``tokens`` in the full ``text`` and its ``posteriors``, one per domain."""

        def predict(texts: pa.Array) -> pa.StructArray:
            token_counts, features = _extract_features(texts, self.terms)
            posteriors = _softmax(features @ self.weights + self.biases)
            return pa.StructArray.from_arrays(
                [pa.array(token_counts), _to_list_array(posteriors)],
                ["tokens", "posteriors"],
            )

        def predict_in_chunks(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [predict(texts[chunk]) for chunk in slice_by_bytes(texts)]
            )

        return arrow_udf(predict_in_chunks, "tokens long, posteriors array<double>")(
            text_or_empty()
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 6000,
    max_terms: int = 256,
) -> DomainClassifier:
    """Train a classifier on the documents that ``labels`` (doc_id, domain) assigns to one of ``domains``.

    At most ``max_examples`` labels are sampled by ID hash, and only their features are collected to the driver.
    If an ID has multiple labels or texts, the first in sort order is used. With no training examples, the model
    predicts a uniform distribution over the domains.
    """
    sampled_labels = (
        labels.filter(col("domain").isin(*domains) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg((array_position(lit(list(domains)), F.min("domain")) - 1).alias("domain"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "domain")
        .agg(F.min("text").alias("text"))
    )
    terms = _select_discriminative_terms(examples, len(domains), max_terms)

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_list_array(_extract_features(texts[chunk], terms)[1])
                for chunk in slice_by_bytes(texts)
            ]
        )

    training_data = examples.select(
        "doc_id",
        "domain",
        arrow_udf(featurize, "array<float>")("text").alias("features"),
    )
    training_data = training_data.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(training_data["features"])
        .to_numpy()
        .reshape(len(training_data), len(terms) + _BYTE_VALUES + 2)
    )
    return DomainClassifier(
        list(domains),
        terms,
        *_fit_softmax_regression(
            features, np.eye(len(domains))[training_data["domain"].to_numpy()]
        ),
    )


def _select_discriminative_terms(
    examples: DataFrame, num_domains: int, max_terms: int
) -> list[str]:
    """Return the stems whose per-domain document frequencies deviate most from the overall distribution, by G statistic."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            tokens = _stem_tokens(tokenize(batch["text"]))
            row_indices, token_ids = _distinct_tokens_per_text(tokens)
            counts = np.bincount(
                token_ids * num_domains + batch["domain"].to_numpy()[row_indices]
            )
            flat_indices = np.flatnonzero(counts)
            terms = tokens.distinct.take(flat_indices // num_domains)
            yield pa.record_batch(
                {
                    "term": terms,
                    "domain": flat_indices % num_domains,
                    "n": counts[flat_indices],
                }
            )

    domain_counts = dict(examples.groupBy("domain").count().collect())
    prior = lit(
        [
            domain_counts.get(domain, 0) / max(sum(domain_counts.values()), 1)
            for domain in range(num_domains)
        ]
    )[col("domain")]
    statistic = F.sum(col("n") * log(col("n") / prior)) - F.sum("n") * log(F.sum("n"))
    ranked_terms = (
        examples.mapInArrow(
            count_document_frequencies, "term string, domain long, n long"
        )
        .repartition("term")
        .groupBy("term", "domain")
        .agg(F.sum("n").alias("n"))
        .groupBy("term")
        .agg(F.round(statistic, 6).alias("statistic"))
        .orderBy(desc("statistic"), "term")
    )
    return [row.term for row in ranked_terms.take(max_terms)]


def _stem_tokens(tokens: Tokens) -> Tokens:
    """Stem tokens by truncation, a language-independent way to group rare forms of a word."""
    encoded = pc.utf8_slice_codeunits(
        tokens.distinct, 0, _STEM_LENGTH
    ).dictionary_encode()
    return Tokens(
        tokens.row, encoded.indices.to_numpy()[tokens.index], encoded.dictionary
    )


def _distinct_tokens_per_text(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(tokens.row.astype(np.int64) << 32 | tokens.index)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extract_features(
    texts: pa.Array, terms: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's token count and features: term counts, byte frequencies, length and type-token ratio."""
    tokens, num_texts = tokenize(texts), len(texts)
    token_counts = np.bincount(tokens.row, minlength=num_texts)
    type_token_ratio = np.bincount(
        _distinct_tokens_per_text(tokens)[0], minlength=num_texts
    ) / np.maximum(token_counts, 1)

    stems = _stem_tokens(tokens)
    term_ids = (
        pc.index_in(stems.distinct, pa.array(terms, stems.distinct.type))
        .fill_null(-1)
        .to_numpy()[stems.index]
    )
    flat_indices = tokens.row[term_ids >= 0] * len(terms) + term_ids[term_ids >= 0]
    term_counts = np.bincount(flat_indices, minlength=num_texts * len(terms)).reshape(
        num_texts, len(terms)
    )

    byte_counts = np.zeros((num_texts, _BYTE_VALUES))
    for row, text in enumerate(texts):
        byte_counts[row] = np.bincount(
            np.frombuffer(text.as_buffer(), np.uint8), minlength=_BYTE_VALUES
        )
    byte_frequencies = byte_counts / np.maximum(
        byte_counts.sum(axis=1, keepdims=True), 1
    )
    columns = [
        np.log1p(term_counts),
        np.sqrt(byte_frequencies),
        np.log1p(token_counts),
        type_token_ratio,
    ]
    return token_counts, np.column_stack(columns).astype(np.float32)


def _fit_softmax_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2-regularized softmax regression on standardized features; return weights and biases on the original scale."""
    weights = np.zeros((features.shape[1] + 1, targets.shape[1]))
    if not len(features):
        return weights[:-1], weights[-1]
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_FEATURE_SCALE)
    design_matrix = np.column_stack(
        [(features - mean) / scale, np.ones(len(features), np.float32)]
    )
    velocity = np.zeros_like(weights)
    for _ in range(_STEPS):
        errors = _softmax(design_matrix @ weights.astype(np.float32)) - targets
        gradient = (
            design_matrix.T @ errors.astype(np.float32) / len(features)
            + _PENALTY * weights
        )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights += velocity
    unscaled_weights = weights[:-1] / scale[:, None]
    return unscaled_weights, weights[-1] - mean @ unscaled_weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
