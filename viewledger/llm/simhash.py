"""Near-duplicate detection using SimHash and a meet-in-the-middle search for candidate pairs.

Two fingerprints are within Hamming distance ``2r`` if and only if some *variant* is within distance ``r`` of both.
Each fingerprint therefore emits every variant in its Hamming ball, and equal variants hash to the same bucket.

The bucket is the XOR fold of the variant's bits. This hash is linear: the bucket of ``fingerprint ^ mask`` is
``fold(fingerprint) ^ fold(mask)``. All of a fingerprint's variants for one bucket can thus be shuffled as a single
row and expanded afterwards. Every bit contributes to the fold, so even a large cluster of similar fingerprints is
distributed across buckets.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    explode,
    lit,
    shiftrightunsigned,
    to_json,
)

from viewledger.llm.components import connected_components, find_roots
from viewledger.llm.corpus import (
    nest_input_columns,
    document_key,
    deduplicate_by_key,
    unnest_input_columns,
    text_or_empty,
)
from viewledger.llm.skew import HotKeys
from viewledger.session import get_parallelism
from viewledger.sources.storage import materialize

SEED = 42

_VARIANTS_PER_BUCKET = 1 << 20
_MIN_BUCKET_BITS, _MAX_BUCKET_BITS = 10, 32
_SHINGLE_BATCH_SIZE = 1 << 16


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest id in
    the connected component. Texts are not truncated. Null and empty texts have fingerprint zero, which is matched
    like any other. Duplicate rows are preserved. ``component_id`` is null only if all ids in the component are null.
    Extra columns are ignored, and empty input returns an empty DataFrame.
    """
    fingerprints, components = _cluster_fingerprints(docs, shingle_words, max_distance)
    labelled = HotKeys(components, "fingerprint", "copies").join(
        fingerprints, components, "document"
    )
    return labelled.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id, with all columns."""
    _, components = _cluster_fingerprints(docs, shingle_words, max_distance)
    representatives = components.filter("first = leader").select(
        F.col("leader").alias("document")
    )
    deduplicated = deduplicate_by_key(
        nest_input_columns(docs, document=document_key()),
        "document",
        to_json(F.col("row").dropFields("text")),
    )
    return unnest_input_columns(deduplicated.join(representatives, "document", "semi"))


def clusters(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each distinct ``document`` key with its ``find_near_duplicates`` component as ``cluster``.

    A cluster is identified by its smallest document key, which keeps clusters distinct even with null or duplicate ids.
    """
    fingerprints, components = _cluster_fingerprints(docs, shingle_words, max_distance)
    labelled = HotKeys(components, "fingerprint", "copies").join(
        fingerprints.distinct(), components, "document"
    )
    return labelled.select("document", F.col("leader").alias("cluster"))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a non-null text: the bits set in over half the XXH64 hashes of its word shingles.

    Only ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words is treated as one shingle.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
            size=len(texts),
        )

    return arrow_udf(simhash_batch, "long")(text.cast("binary"))


def build_similarity_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` spanning the near-duplicate components of distinct, materialized fingerprints.

    Each bucket verifies its distinct candidate pairs and emits a spanning forest to avoid quadratic output.
    """
    masks = _hamming_ball_masks(math.ceil(max_distance / 2))
    required_bits = (
        fingerprints.count() * len(masks) // _VARIANTS_PER_BUCKET
    ).bit_length()
    bucket_bits = min(max(required_bits, _MIN_BUCKET_BITS), _MAX_BUCKET_BITS)
    masks = masks[np.argsort(_xor_fold(masks, bucket_bits))]
    folded_masks, offsets, counts = np.unique(
        _xor_fold(masks, bucket_bits), return_index=True, return_counts=True
    )

    def find_bucket_edges(bucket_rows: pa.Table) -> pa.Table:
        hashes = bucket_rows["fingerprint"].to_numpy().view(np.uint64)
        fold_idx = np.searchsorted(
            folded_masks,
            _xor_fold(hashes, bucket_bits)
            ^ np.uint64(bucket_rows["bucket"][0].as_py()),
        )
        num_variants = counts[fold_idx]
        sources = np.repeat(hashes, num_variants)
        flip_masks = masks[
            np.arange(len(sources))
            + np.repeat(
                offsets[fold_idx] - (np.cumsum(num_variants) - num_variants),
                num_variants,
            )
        ]
        a, b = _find_colliding_pairs(sources, sources ^ flip_masks)
        is_match = np.bitwise_count(a ^ b) <= max_distance
        nodes, root = find_roots(a[is_match].view(np.int64), b[is_match].view(np.int64))
        return pa.table({"a": nodes[root], "b": nodes}).filter(nodes[root] != nodes)

    shifted = (
        shiftrightunsigned("fingerprint", shift) for shift in range(0, 64, bucket_bits)
    )
    base_bucket = functools.reduce(Column.bitwiseXOR, shifted).bitwiseAND(
        (1 << bucket_bits) - 1
    )
    return (
        fingerprints.select(
            "fingerprint", explode(lit(folded_masks.tolist())).alias("move")
        )
        .select("fingerprint", base_bucket.bitwiseXOR(F.col("move")).alias("bucket"))
        .repartition(get_parallelism(fingerprints.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, "a long, b long")
        .distinct()
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``first`` document, ``copies`` and component ``leader``."""
    fingerprints = materialize(
        docs.select(
            document_key().alias("document"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), count("*").alias("copies")
        )
    )
    component_ids = connected_components(
        build_similarity_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct_fingerprints.join(component_ids, "fingerprint"))
    representatives = materialize(
        members.groupBy("component").agg(
            F.min("first").alias("leader"), count("*").alias("size")
        )
    )
    labelled = (
        HotKeys(representatives, "component", "size")
        .join(members, representatives, "fingerprint")
        .select("fingerprint", "leader")
    )
    components = distinct_fingerprints.join(labelled, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )
    return fingerprints, materialize(components)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, start, None)
        for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            itertools.repeat(SEED),
        ),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    single_bits = [1 << bit for bit in range(64)]
    return np.array(
        [
            sum(bits)
            for n in range(radius + 1)
            for bits in itertools.combinations(single_bits, n)
        ],
        np.uint64,
    )


def _xor_fold(values: np.ndarray, bits: int) -> np.ndarray:
    shifted = (values >> np.uint64(shift) for shift in range(0, 64, bits))
    return functools.reduce(np.bitwise_xor, shifted) & np.uint64((1 << bits) - 1)


def _find_colliding_pairs(sources: np.ndarray, variants: np.ndarray) -> np.ndarray:
    """Return distinct pairs linking each source fingerprint of a shared variant to the source nearest that variant.

    No connectivity is lost: if two sources' distances to the variant sum to at most the distance threshold, both
    are also within that threshold of the nearest source.
    """
    sorted_variants = np.sort(variants)
    is_shared = pc.is_in(
        variants,
        pa.array(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]),
    ).to_numpy(zero_copy_only=False)
    sources = sources[is_shared]
    variants = variants[is_shared]
    order = np.lexsort((sources, np.bitwise_count(sources ^ variants), variants))
    sources = sources[order]
    variants = variants[order]
    nearest = sources[np.searchsorted(variants, variants)]
    pairs = pa.table({"a": nearest, "b": sources}).filter(nearest != sources)
    return np.array(
        [
            col.to_numpy()
            for col in pairs.group_by(["a", "b"], use_threads=False)
            .aggregate([])
            .columns
        ]
    )
