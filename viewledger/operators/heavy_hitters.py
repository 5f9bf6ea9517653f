"""Find approximate heavy hitters without shuffling a total for every key."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def heavy_hitters(
    df: DataFrame, key_col: str, weight_col: str, counters: int
) -> DataFrame:
    """Estimate the sum of the positive ``weight_col`` per key. Omitted keys have an estimate of 0.

    Estimates never overcount, and undercount by at most the total weight divided by ``counters + 1``.
    Each task keeps a weighted Misra-Gries summary of size ``counters``, and summaries are merged by addition
    (Agarwal et al., "Mergeable summaries", 2012).
    """
    weights_df = df.select(
        col(key_col).alias("key"), col(weight_col).cast("bigint").alias("weight")
    )
    summaries_df = weights_df.mapInArrow(
        partial(_summarize, counters=counters), weights_df.schema
    )
    return summaries_df.groupBy("key").agg(F.sum("weight")).toDF(key_col, weight_col)


def _summarize(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        buffer.append(pa.table(batch.columns, names=batch.column_names))
        if sum(map(len, buffer)) > 4 * counters:
            buffer = [_merge_and_prune(buffer, counters)]
    if buffer:
        yield from _merge_and_prune(buffer, counters).to_batches()


def _merge_and_prune(tables: list[pa.Table], counters: int) -> pa.Table:
    """Sum by key, keep the ``counters`` largest sums, and subtract the largest dropped sum from each."""
    sums = (
        pa.concat_tables(tables)
        .group_by("key", use_threads=False)
        .aggregate([("weight", "sum")])
    )
    keys = sums["key"]
    weights = sums["weight_sum"].to_numpy()
    if len(weights) > counters:
        indices = np.argpartition(-weights, counters)
        keys = keys.take(indices[:counters])
        weights = weights[indices[:counters]] - weights[indices[counters]]
    return pa.table({"key": keys, "weight": weights})
