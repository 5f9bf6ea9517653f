"""Corpus table access and document helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from viewledger.sources.storage import join_path, escape_glob

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = rf"[^{WHITESPACE_CHARS}]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(escape_glob(join_path(folder, f"{table}.parquet")))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a composite key of ID and text hash that identifies documents even if ``doc_id`` is null or duplicated.

    Keys are never null, are equal for duplicate rows, and sort by ID with nulls last.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def nest_input_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add the given working columns."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the given result columns, replacing any input columns of the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row per key. Spark prunes the other rows within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
