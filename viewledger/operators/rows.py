"""Common DataFrame helpers used by most plans."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, from_json, inline, lit, struct
from pyspark.sql.types import StructType


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier, so that filters reuse its value.

    Catalyst pushes a filter below a projection by inlining the expression, which parses every string
    twice. It does not push past a generator, and a one-element generator is nearly free.
    """
    return df.withColumn(output_col, explode(array(expr)))


def filter_valid_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Keep rows with a non-null parsed date, which excludes 'Total' lines and repeated headers."""
    return with_pushdown_barrier(df, date_col, col(date_col)).filter(
        col(date_col).isNotNull()
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def greatest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols`` (nulls lowest). Uses map-side aggregation."""
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    return (
        df.groupBy(*key_cols)
        .agg(F.max(struct(*order_cols, *other_cols)).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def explode_literals(
    df: DataFrame, output_col: str, values: Iterable[str]
) -> DataFrame:
    """Repeat each row for each of a few literal ``values``, with the value in ``output_col``."""
    return df.withColumn(output_col, explode(lit(list(values))))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers as a literal in the plan, so no Python worker is needed."""
    column_names = StructType.fromDDL(schema).names
    records_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records_json), f"array<struct<{schema}>>"))
    )
