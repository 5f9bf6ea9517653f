"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is scored
at the highest n-gram order with at least one match. A text is assigned the language with the highest mean word score
(Jauhiainen et al., "HeLI, a word-based backoff method for language identification", 2016).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    lit,
    log,
    struct,
)

from viewledger.llm.corpus import (
    nest_input_columns,
    unnest_input_columns,
    deterministic_uniform,
)
from viewledger.llm.tokens import slice_by_bytes, sum_by_row, tokenize
from viewledger.sources.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_WHOLE_WORD_ORDER = 0
# Budget per scoring batch: bytes of text multiplied by the number of languages.
_SCORING_BATCH_BYTES = 1 << 24
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# A feature unseen in a language is assumed to be this many times rarer than the model's rarest feature.
_UNSEEN_FEATURE_RATIO = 10


@dataclass(frozen=True)
class _FeatureTable:
    """Features of one order, sorted by hash, with their per-language log frequency gain over an unseen feature."""

    feature: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def gains(
        self, features: np.ndarray, rows: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of gains per language and row, and the number of matched features per row."""
        starts = np.searchsorted(self.feature, features)
        match_counts = np.searchsorted(self.feature, features, "right") - starts
        entry_indices = np.arange(match_counts.sum()) + np.repeat(
            starts - (np.cumsum(match_counts) - match_counts), match_counts
        )
        flat_indices = self.language[entry_indices] * shape[1] + np.repeat(
            rows, match_counts
        )
        sums = np.bincount(
            flat_indices, self.gain[entry_indices], math.prod(shape)
        ).reshape(shape)
        return sums, np.bincount(rows[match_counts > 0], minlength=shape[1])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: ``languages`` by descending frequency, and ``tables`` keyed by n-gram length in backoff order."""

    languages: list[str]
    tables: dict[int, _FeatureTable]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        tokens = tokenize(texts)
        token_index, word_index, words = _extract_words(tokens.distinct)
        word_scores = np.vstack([self._word_scores(words), np.ones(len(words))])
        token_scores = sum_by_row(
            token_index, word_index, word_scores, len(tokens.distinct)
        )
        *sums, counts = sum_by_row(tokens.row, tokens.index, token_scores, len(texts))

        best_language = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if sums:
            means = np.array(sums)[:, counts > 0] / counts[counts > 0]
            best_language[counts > 0] = means.argmax(axis=0)
            score[counts > 0] = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_language)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(words)))
        unmatched = np.arange(len(words))
        for order, table in self.tables.items():
            sums, match_counts = table.gains(
                *_hash_features(words.take(unmatched), order),
                (len(self.languages), len(unmatched)),
            )
            scores[:, unmatched] = sums / np.maximum(match_counts, 1)
            unmatched = unmatched[match_counts == 0]
        return scores


def train(
    examples: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 1_000_000,
    longest_ngram: int = 5,
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a non-null ``lang``.

    A language with more than ``max_examples`` rows is downsampled to approximately that many, using a hash of these
    columns and ``doc_id`` if present. Extra columns are ignored. The model is broadcast and holds at most
    ``max_features`` of the most frequent words and n-grams, with an equal quota per language and feature order.
    With no examples, the model has no languages.
    """
    id_columns = ["doc_id"] if "doc_id" in examples.columns else []
    examples = examples.select(*id_columns, "text", "lang").filter(
        col("lang").isNotNull()
    )
    language_counts = (
        examples.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not language_counts:
        return LanguageModel([], {})

    languages = [name for name, _ in language_counts]
    language_index = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_rate = lit([max_examples / num_rows for _, num_rows in language_counts])[
        language_index
    ]
    sample = examples.filter(deterministic_uniform(struct("*")) < sample_rate).select(
        language_index.alias("language"), "text"
    )
    orders = [_WHOLE_WORD_ORDER, *range(longest_ngram, 0, -1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in orders:
                features, rows = _hash_features(batch["word"], order)
                counts = pa.table(batch.drop_columns("word").take(rows)).append_column(
                    "feature", pa.array(features)
                )
                sums = counts.group_by(
                    ["language", "feature"], use_threads=False
                ).aggregate([("count", "sum")])
                yield from sums.append_column(
                    "order", pa.array(np.full(len(sums), order))
                ).to_batches()

    counts = (
        sample.mapInArrow(_count_words, "language long, word string, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            count_features, "language long, feature long, count_sum long, order long"
        )
        .groupBy("language", "order", "feature")
        .agg(F.sum("count_sum").alias("count"))
    )
    top_features = _select_top_features(
        materialize(counts), max_features // (len(languages) * len(orders))
    ).toArrow()
    tables = {
        order: top_features.filter(pc.field("order") == order).sort_by("feature")
        for order in orders
    }
    return LanguageModel(
        languages, {order: _table(rows) for order, rows in tables.items() if len(rows)}
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's per-word likelihood normalised across languages.

    Predictions use the full ``text`` and nothing else, so duplicate rows get the same result. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the most frequent
    language. Other columns pass through unless they share an output column's name. Empty input gives an empty result.
    """
    predictions = nest_input_columns(docs, guess=_predict_language(docs, model))
    return unnest_input_columns(
        predictions, lang_pred=col("guess.lang_pred"), score=col("guess.score")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.35
) -> DataFrame:
    """Return the unmodified rows whose ``identify`` score is at least ``min_score``, which must be positive.

    A text split evenly between two known languages scores just under 0.5, so it passes the default threshold.
    """
    return docs.filter(_predict_language(docs, model)["score"] >= min_score)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, {n: vars(t) for n, t in model.tables.items()})
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages, tables = broadcast_model.value
        local_model = LanguageModel(
            languages,
            {order: _FeatureTable(**arrays) for order, arrays in tables.items()},
        )
        chunks = slice_by_bytes(texts, _SCORING_BATCH_BYTES // max(len(languages), 4))
        return pa.concat_arrays([local_model.predict(texts[chunk]) for chunk in chunks])

    return arrow_udf(predict_batch, "lang_pred string, score double")("text")


def _extract_words(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split tokens into lowercase runs of letters; return their token indices, vocabulary indices and the vocabulary."""
    split = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(split.flatten(), r"\pL")
    encoded = split.flatten().filter(has_letter).dictionary_encode()
    return (
        pc.list_parent_indices(split).filter(has_letter).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the space-padded words or their character n-grams, and return the hashes with their word indices."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "  ")[
        0
    ].as_py()
    code_points = np.frombuffer(f" {joined} ".encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    word_index = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    if order == _WHOLE_WORD_ORDER:
        powers = np.cumprod(np.full(lengths.max(), _HASH_BASE))
        terms = code_points * powers[np.arange(len(code_points)) - starts[word_index]]
        return np.add.reduceat(terms, starts).view(np.int64), np.arange(len(words))
    ngram_starts = np.flatnonzero(
        np.arange(len(code_points)) + order <= (starts + lengths)[word_index]
    )
    hashes = np.zeros(len(ngram_starts), np.uint64)
    for offset in range(order):
        hashes = (hashes + code_points[ngram_starts + offset]) * _HASH_BASE
    return hashes.view(np.int64), word_index[ngram_starts]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in slice_by_bytes(texts):
                tokens = tokenize(texts[chunk])
                token_index, word_index, words = _extract_words(tokens.distinct)
                counts = np.bincount(
                    word_index, np.bincount(tokens.index)[token_index]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "language": np.full(len(words), language),
                        "word": words,
                        "count": counts,
                    }
                )


def _select_top_features(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent features per language and order, with their log ``frequency``.

    The cutoff is computed over the distinct counts, of which there are fewer than ``sqrt(2 * sum(counts))``.
    """
    group_window = Window.partitionBy("language", "order")
    cutoffs = (
        counts.groupBy("language", "order", "count")
        .agg(count("*").alias("features"))
        .withColumn("total", F.sum(col("count") * col("features")).over(group_window))
        .withColumn(
            "so_far", F.sum("features").over(group_window.orderBy(desc("count")))
        )
        .filter(col("so_far") <= limit)
        .groupBy("language", "order", "total")
        .agg(F.min("count").alias("lowest"))
    )
    top_features = counts.join(broadcast(cutoffs), ["language", "order"]).filter(
        "count >= lowest"
    )
    return top_features.select(
        "language",
        "order",
        "feature",
        log(col("count") / col("total")).alias("frequency"),
    )


def _table(rows: pa.Table) -> _FeatureTable:
    log_frequency = rows["frequency"].to_numpy()
    gain = log_frequency - log_frequency.min() + math.log(_UNSEEN_FEATURE_RATIO)
    return _FeatureTable(rows["feature"].to_numpy(), rows["language"].to_numpy(), gain)
