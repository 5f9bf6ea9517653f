"""Best-fit bin packing of documents into training sequences, with per-bin limits on duplicates and sources."""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewledger.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    document_key,
    deduplicate_by_key,
    text_or_empty,
)
from viewledger.llm.skew import HotKeys
from viewledger.session import get_parallelism
from viewledger.sources.storage import materialize

_COPIES_PER_TASK = 100_000


@dataclass
class _Bin:
    """Bitmaps of the ``sources`` that have reached their limit in a bin, and of the ``clusters`` it contains."""

    sources: int = 0
    clusters: int = 0


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 4,
    cluster: Column | DataFrame | None = None,
    tokens: Column | None = None,
    group_pieces: int = 4096,
) -> DataFrame:
    """Pack all rows into bins of ``capacity`` tokens without dropping any tokens.

    A bin holds at most one chunk per duplicate ``cluster`` (by default, a group of identical texts) and at most
    ``max_per_source`` chunks per ``source``. ``tokens`` is a row's length and defaults to its word count. Only
    documents longer than a bin are split, into full chunks and a remainder. Chunks are hash-partitioned into groups
    of about ``group_pieces``, which spreads out every source and cluster. Within a group, each chunk goes to the
    fullest eligible bin. Chunks of larger clusters go first, since each needs its own bin, then longer chunks.

    ``cluster`` is a column of ``docs``, or a DataFrame with one row per ``document`` key and its ``cluster``, as
    returned by ``simhash.clusters``. The join does not shuffle any text; unmatched documents have no cluster.

    Returns one row per chunk: ``doc_id``, ``text_hash``, ``source``, ``copy``, ``piece``, ``tokens``, ``bin_id`` and
    its ``offset`` in the bin. Null and empty texts produce one zero-token chunk with no bin. A null source or cluster
    never conflicts. Duplicate rows are numbered in ``copy`` and all packed. Ties are broken by id, nulls last.
    Extra columns are ignored. Empty input produces empty output.
    """
    length = coalesce(
        regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens, lit(0)
    ).cast("long")
    keyed_df = _with_cluster_hash(
        docs, text_or_empty() if cluster is None else cluster, length
    )
    documents = materialize(
        keyed_df.groupBy("document", "source", "cluster", "length")
        .agg(F.count("*").alias("copies"))
        .withColumn("pieces", greatest(ceil(col("length") / capacity), lit(1)))
    )
    num_groups = math.ceil(
        (documents.agg(F.sum(col("pieces") * col("copies"))).first()[0] or 1)
        / group_pieces
    )
    chunks_df = (
        _explode_copies(documents)
        .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
        .select(
            "document.doc_id",
            "document.text_hash",
            "source",
            "copy",
            "piece",
            least(col("length") - col("piece") * capacity, lit(capacity)).alias(
                "tokens"
            ),
            "cluster",
            pmod(xxhash64("document", "copy", "piece"), lit(num_groups))
            .cast("int")
            .alias("group"),
        )
    )

    def pack_group(group: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending")
            for name in ("doc_id", "text_hash", "source", "cluster", "copy", "piece")
        ]
        clusters = group["cluster"].to_pylist()
        cluster_sizes = Counter(value for value in clusters if value is not None)
        group = group.append_column(
            "rivals", pa.array([cluster_sizes.get(value, 1) for value in clusters])
        )
        group = group.sort_by(
            [("rivals", "descending"), ("tokens", "descending"), *tie_breakers]
        ).drop_columns("rivals")
        columns = (group[name].to_pylist() for name in ("tokens", "source", "cluster"))
        bin_indices, offsets = zip(*pack_best_fit(*columns, capacity, max_per_source))
        group_id = group["group"][0].as_py()
        bin_ids = [
            None if bin_idx is None else bin_idx * num_groups + group_id
            for bin_idx in bin_indices
        ]
        placements = group.drop_columns(["cluster", "group"]).append_column(
            "bin_id", pa.array(bin_ids, pa.int64())
        )
        return placements.append_column("offset", pa.array(offsets, pa.int64()))

    passthrough_schema = chunks_df.drop("cluster", "group").schema.toDDL()
    partitioned_df = chunks_df.repartitionById(
        min(num_groups, get_parallelism(docs.sparkSession)), "group"
    )
    return partitioned_df.groupBy("group").applyInArrow(
        pack_group, f"{passthrough_schema}, bin_id long, offset long"
    )


def count_tokens(tokenizer_file: str) -> Column:
    """Count the tokens in ``text`` using a tokenizer saved in the JSON format of the ``tokenizers`` package."""
    from tokenizers import Tokenizer

    tokenizer_broadcast = SparkSession.active().sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        for texts in batches:
            encoded = (
                tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            yield pa.array(list(map(len, encoded)), pa.int64())

    return arrow_udf(count_batch_tokens, "long")(text_or_empty())


def with_chunk_text(
    placements_df: DataFrame, docs: DataFrame, capacity: int = 2048
) -> DataFrame:
    """Add each chunk's ``text`` to placements packed by word count. The chunks concatenate to the original text."""
    placements_df = materialize(
        placements_df.withColumn("part", struct("doc_id", "text_hash", "piece"))
    )
    chunk_texts = regexp_extract_all(
        "text",
        lit(
            rf"[{WHITESPACE_CHARS}]*+(?:{WORD_PATTERN}+[{WHITESPACE_CHARS}]*+){{1,{capacity}}}+|[{WHITESPACE_CHARS}]++"
        ),
        0,
    )
    chunks_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            when(octet_length("text") > 2 * capacity, chunk_texts)
            .otherwise(array("text"))
            .alias("texts"),
        )
        .select("doc_id", "text_hash", posexplode("texts").alias("piece", "text"))
        .select(
            struct(
                "doc_id", "text_hash", col("piece").cast("long").alias("piece")
            ).alias("part"),
            "text",
        )
    )
    key_counts_df = materialize(
        placements_df.groupBy("part").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    return (
        HotKeys(key_counts_df, "part", "uses")
        .join(placements_df, deduplicate_by_key(chunks_df, "part", lit(0)), "copy")
        .drop("part")
    )


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    capacity: int,
    max_per_source: int,
) -> Iterator[tuple[int, int] | tuple[None, None]]:
    """Yield the bin index and offset of each chunk, in input order.

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough space and scans
    forward until it finds one with no source or cluster conflict.
    """
    source_bits = _assign_conflict_bits(sources)
    cluster_bits = _assign_conflict_bits(clusters)
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    source_counts = Counter()
    for length, source, cluster in zip(lengths, sources, clusters):
        if length <= 0:
            yield None, None
            continue
        source_bit = source_bits.get(source, 0)
        cluster_bit = cluster_bits.get(cluster, 0)
        for position in range(
            bisect.bisect_left(open_bins, (length, 0)), len(open_bins)
        ):
            candidate = bins[open_bins[position][1]]
            if not (candidate.sources & source_bit or candidate.clusters & cluster_bit):
                remaining, bin_idx = open_bins.pop(position)
                break
        else:
            remaining, bin_idx = capacity, len(bins)
            bins.append(_Bin())

        source_counts[bin_idx, source] += 1
        bins[bin_idx].clusters |= cluster_bit
        if source_counts[bin_idx, source] == max_per_source:
            bins[bin_idx].sources |= source_bit
        if remaining > length:
            bisect.insort(open_bins, (remaining - length, bin_idx))
        yield bin_idx, capacity - remaining


def _assign_conflict_bits(values: Sequence) -> dict:
    """Assign a unique bit to each repeated non-null value. Only these can conflict, so bitmaps stay small and exact."""
    repeated = (
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    )
    return {value: 1 << bit for bit, value in enumerate(repeated)}


def _with_cluster_hash(
    docs: DataFrame, cluster: Column | DataFrame, length: Column
) -> DataFrame:
    """Return each row's ``document`` key, ``source``, ``length`` and hashed ``cluster``."""

    def hash_cluster(cluster_id: Column) -> Column:
        return when(cluster_id.isNotNull(), xxhash64(cluster_id)).alias("cluster")

    columns = document_key().alias("document"), "source", length.alias("length")
    if isinstance(cluster, DataFrame):
        return docs.select(*columns).join(
            cluster.select("document", hash_cluster(col("cluster"))), "document", "left"
        )
    return docs.select(*columns, hash_cluster(cluster))


def _explode_copies(documents: DataFrame) -> DataFrame:
    """Explode to one row per ``copy``. A document's copies are numbered in ranges that are distributed across tasks."""
    last_copy = col("copies") - 1
    ranges_df = documents.withColumn(
        "run", explode(sequence(lit(0), last_copy, lit(_COPIES_PER_TASK)))
    )
    copy_indices = sequence("run", least(col("run") + _COPIES_PER_TASK - 1, last_copy))
    return ranges_df.repartition(
        get_parallelism(ranges_df.sparkSession), "document", "run"
    ).withColumn("copy", explode(copy_indices))
