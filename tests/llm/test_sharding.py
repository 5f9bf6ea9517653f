"""Tests that shards are balanced by byte size, sorted by key and numbered contiguously."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewledger.llm import queries
from viewledger.llm.sharding import assign_shards, write_shards


def assert_balanced(sharded, num_shards: int, tolerance: float = 0.001):
    for _, slots in sharded.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    target_bytes = sharded["size"].sum() / num_shards
    for shard in range(1, num_shards + 1):
        cumulative_bytes = sharded["size"][sharded["shard"] < shard].sum()
        assert abs(cumulative_bytes - shard * target_bytes) <= max(
            tolerance * target_bytes, sharded["size"].max() / 2
        )


def test_sample_shards_are_complete_and_balanced(spark, sample):
    sharded = queries.balanced_shards(spark, sample).toArrow()
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], len(doc["text"].encode()) + 1, zlib.crc32(doc["text"].encode()))
        for doc in docs
    ]
    assert_rows_equal(sharded.select(["doc_id", "size", "text_crc32"]), expected)
    assert_balanced(sharded.to_pandas(), 8)


@pytest.mark.parametrize("shards, tasks", [(1, 3), (5, 3), (3, 40)])
def test_rows_are_sorted_by_skewed_key_then_id(spark, set_conf, shards, tasks):
    set_conf("spark.sql.shuffle.partitions", tasks)
    rows = [(i**3 - 10**6, "x" * (i % 3 and i % 50)) for i in range(3000)]
    sharded = assign_shards(
        create_text_df(spark, rows), shards, [length("text")]
    ).toPandas()
    assert_balanced(sharded, shards)
    ordered_ids = sharded.sort_values(["shard", "slot"])["doc_id"].tolist()
    assert ordered_ids == [
        doc_id for doc_id, _ in sorted(rows, key=lambda row: (len(row[1]), row[0]))
    ]


def test_duplicate_rows_are_split_across_shards(spark):
    rows = [(i, generate_text(i, 3)) for i in range(1000)] + [
        (None, "the same row again")
    ] * 2000
    sharded = assign_shards(create_text_df(spark, rows), 8).toArrow()
    assert_rows_equal(sharded.select(["doc_id", "text"]), rows)
    assert_balanced(sharded.to_pandas(), 8)


def test_handles_edge_case_rows(spark):
    sharded = assign_shards(
        with_conflicting_columns(create_text_df(spark, make_edge_case_rows())), 8
    ).toArrow()
    assert_rows_equal(
        sharded.select(["doc_id", "text", "key"]),
        [(*row, "mine") for row in make_edge_case_rows()],
    )
    assert_balanced(sharded.to_pandas(), 8)


def test_shard_files_are_written_in_slot_order(spark, set_conf, tmp_path):
    set_conf("spark.sql.shuffle.partitions", 6)
    write_shards(
        assign_shards(
            create_text_df(spark, [(n, generate_text(n, 5)) for n in range(300)]), 2
        ),
        str(tmp_path / "shards"),
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) == 3 and slots == list(range(len(slots)))


def test_empty_table(spark):
    assert assign_shards(create_text_df(spark, []), 8).collect() == []
