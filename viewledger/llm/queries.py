"""Queries that run each operator on a directory of corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from viewledger.llm import domains, language, mixing, packing, pii, sharding, simhash
from viewledger.llm.corpus import read, text_or_empty
from viewledger.llm.exact_dedup import exact_duplicates
from viewledger.llm.graph_search import VectorIndex
from viewledger.llm.line_dedup import remove_repeated_lines
from viewledger.llm.warc import WebArchive
from viewledger.sources.storage import new_run_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SEQUENCE_TOKENS = 2048
SHARDS = 8
# A small share of low-quality and toxic text teaches the model to distinguish it from clean text.
DOMAIN_WEIGHTS = {"clean": 0.93, "low_quality": 0.05, "toxic": 0.02}


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII and the terms that would reveal it, as counts and ``kind:start:end`` spans."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.sanitise(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, pii.PATTERNS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != pii.TERM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(pii.TERM_KIND),
        when(size("spans") > 0, col("text")).alias("sanitised_text"),
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = simhash.find_near_duplicates(
        read(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document chunk a training sequence and offset. Near duplicates never share a sequence."""
    docs = read(spark, sf_dir, "documents")
    return packing.pack(
        docs,
        SEQUENCE_TOKENS,
        cluster=simhash.clusters(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a new web archive, read them back through the index and return each record's metadata."""
    pages = read(spark, sf_dir, "pages")
    archive = WebArchive(spark, new_run_path(spark, "web-archive"))
    archive.write(pages)
    return archive.read(pages).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def domain_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain probabilities, plus the sampling rate and copy count to meet the domain weights."""
    docs = read(spark, sf_dir, "documents")
    plan = mixing.build_mixing_plan(
        docs,
        train_quality_classifier(docs, read(spark, sf_dir, "labels")),
        DOMAIN_WEIGHTS,
    )
    posteriors = (
        col("posteriors")[domain].alias(f"p_{domain}") for domain in DOMAIN_WEIGHTS
    )
    return plan.select("doc_id", "tokens", *posteriors, "rate", "copies")


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document to keep from it."""
    return exact_duplicates(read(spark, sf_dir, "documents"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal byte size."""
    return sharding.assign_shards(
        read(spark, sf_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    docs = read(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.train(docs.filter("NOT held_out"))
    return language.identify(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search a graph index for the top 20 neighbours, by inner product, of every twentieth vector by id."""
    embeddings = read(spark, sf_dir, "embeddings")
    return VectorIndex(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of three or more lines that already appear earlier in the corpus."""
    return remove_repeated_lines(
        read(spark, sf_dir, "documents").select("doc_id", "text")
    ).drop("removed")


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> domains.DomainClassifier:
    """Train a classifier for the domains in ``DOMAIN_WEIGHTS``, skipping labels that do not determine a domain."""
    quality_domain = when(col("quality") == 1, "clean").when(
        col("quality") == 0, "low_quality"
    )
    domain = when(col("toxic") == 1, "toxic").when(col("toxic") == 0, quality_domain)
    return domains.train(
        docs, labels.select("doc_id", domain.alias("domain")), list(DOMAIN_WEIGHTS)
    )
