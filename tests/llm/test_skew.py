"""Tests that salting spreads hot keys across tasks without changing join results."""

import pytest
from pyspark.sql.functions import col, when

from tests.support.compare import assert_rows_equal, collect_sorted_rows
from viewledger.llm import skew
from viewledger.llm.skew import HotKeys


@pytest.fixture
def rows(spark):
    return spark.range(3000, numPartitions=3).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, rows, how):
    lookup_df = spark.range(0, 100, 2).selectExpr("id AS key", "id * 10 AS value")
    joined_df = HotKeys(rows.groupBy("key").count(), "key", "count").join(
        rows, lookup_df, "id", how
    )
    assert_rows_equal(joined_df, collect_sorted_rows(rows.join(lookup_df, "key", how)))


def test_only_hot_keys_are_salted_into_balanced_buckets(rows):
    salted_df = HotKeys(rows.groupBy("key").count(), "key", "count").deal(
        rows, "id", "piece"
    )
    bucket_sizes = dict(salted_df.groupBy("piece").count().collect())
    assert bucket_sizes.pop(0) == 2000
    assert len(bucket_sizes) == 10 and max(bucket_sizes.values()) < 150


def test_bucket_size_scales_with_total_to_limit_broadcast_keys(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 6)
    salted_df = HotKeys(rows.groupBy("key").count(), "key", "count", piece=0.5).deal(
        rows, "id", "piece"
    )
    assert_rows_equal(
        salted_df.filter("piece > 0").select("key", "piece").distinct(),
        [(0, 1), (0, 2)],
    )
