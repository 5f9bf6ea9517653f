"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import collect_sorted_rows
from viewledger.llm.duckdb_sql import statement

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "key",
    "size",
    "spans",
    "score",
    "tokens",
    "removed",
    "_piece",
    "_place",
    "a.b",
)

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ea", "st", "ly", "ou"],
    "de": ["sch", "ung", "ei", "keit", "ü", "pf", "tz", "ge"],
    "ru": ["ст", "но", "ов", "ка", "пр", "ий", "ро", "ен"],
}


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def create_text_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with only the ``doc_id`` and ``text`` columns."""
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows covering nulls, empty and long texts, duplicate rows and a duplicate ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(4)),
        (4, generate_text(4)),
        (4, generate_text(5)),
        (None, generate_text(4)),
        (None, None),
        (None, generate_text(6)),
        (-7, "Größe 😀 déjà\x00vu x"),
        (8, "\n".join(generate_text(line, 20) for line in range(3000))),
        (9, "x" * 100_000),
    ]


def run_duckdb_query(query_name: str, **tables: pa.Table | str) -> list[tuple]:
    """Run the named query in DuckDB on Arrow tables or Parquet paths and return the sorted rows."""
    connection = duckdb.connect()
    for name, source in tables.items():
        connection.register(
            name, pq.read_table(source) if isinstance(source, str) else source
        )
    return collect_sorted_rows(connection.sql(statement(query_name)).to_arrow_table())
