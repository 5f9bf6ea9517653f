"""Join helpers for skewed keys and size-based broadcasting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from viewledger.session import get_parallelism
from viewledger.sources.storage import materialize

# Salts are hash-partitioned, so with only one salt per task, some tasks would get several and others none.
_SALTS_PER_TASK = 8

MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """A cheap side of a join, marked to be broadcast if its text is at most ``MAX_BROADCAST_BYTES`` and else shuffled.

    Left to itself, Spark would start shuffling the other side before it has learned the size of this one.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


def make_key_filter(
    keys_df: DataFrame, mark: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows matching ``keys_df`` on all its columns, using null-safe equality.

    If ``mark`` is given, keep all rows and flag the matches in a boolean column of that name.
    """
    lookup_df = broadcast_if_small(
        keys_df.distinct().toDF(*(f"_{index}" for index in range(len(keys_df.columns))))
    )
    join_conditions = [
        col(key_col).eqNullSafe(col(lookup_col))
        for key_col, lookup_col in zip(keys_df.columns, lookup_df.columns)
    ]
    if mark:
        flags_df = lookup_df.withColumn(mark, lit(True))
        return (
            lambda df: df.join(flags_df, join_conditions, "left")
            .drop(*lookup_df.columns)
            .fillna({mark: False})
        )
    return lambda df: df.join(lookup_df, join_conditions, "left_semi")


def replace_by_key(
    existing_df: DataFrame, keys_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Replace the rows matching ``keys_df`` with ``updates_df``.

    The unmatched rows are materialized, so the result can safely overwrite the existing table.
    """
    return materialize(
        existing_df.join(broadcast_if_small(keys_df), keys_df.columns, "left_anti")
    ).unionByName(updates_df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting with a hash of ``spread`` to distribute each key across all tasks.

    Adaptive execution cannot split a skewed join whose other side is an aggregate by the same key, as
    when a group's total is joined back to its members. A lookup row is replicated only for the salts
    present for its key, so small groups are cheap. ``df`` is read twice and should be materialized.
    """
    num_salts = _SALTS_PER_TASK * get_parallelism(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")
