"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from viewledger.llm import language, mixing, packing, simhash
from viewledger.llm.corpus import nest_input_columns, read, unnest_input_columns
from viewledger.llm.line_dedup import remove_repeated_lines
from viewledger.llm.queries import (
    DOMAIN_WEIGHTS,
    MAX_BIT_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    train_quality_classifier,
)
from viewledger.sources.storage import new_run_path, write_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in ``lang``. Null and empty texts are dropped."""
    return language.filter_by_language_score(
        docs, language.train(docs.select("doc_id", "text", "lang"))
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus, update ``n_chars``, and drop documents that become blank as a result."""
    nested_df = nest_input_columns(docs, doc_id=col("doc_id"), text=col("text"))
    deduped_df = remove_repeated_lines(
        nested_df.withColumn("row", col("row").withField("text", lit("")))
    )
    filtered_df = deduped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unnest_input_columns(filtered_df, text=col("text"), n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each domain in the ``labels`` table reaches its target token share."""
    return mixing.mix(
        docs,
        train_quality_classifier(docs, read(spark, sf_dir, "labels")),
        DOMAIN_WEIGHTS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each text chunk with its sequence and offset. Copies of a document never share a sequence."""
    return packing.with_chunk_text(
        packing.pack(docs, SEQUENCE_TOKENS), docs, SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_passages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_domains),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each writes a Parquet table to a new shared directory for the next to read."""
    run_dir = new_run_path(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_dir, name)
    return docs
