"""Test that columns Spark cannot hash or sort, which are common in crawl metadata, do not affect operator results."""

import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, table
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from viewledger.llm import language, line_dedup, pii, sharding, simhash

OPERATORS = {
    "language": lambda docs: language.identify(
        docs, language.train(docs, max_examples=4)
    ),
    "line_dedup": lambda docs: line_dedup.remove_repeated_lines(docs).drop("removed"),
    "personal_data": lambda docs: pii.sanitise(docs).drop("spans"),
    "sharding": lambda docs: sharding.assign_shards(docs, 2),
    "simhash": simhash.drop_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_map_column_passes_through(spark, name):
    # The email address is synthetic.
    footer = "\nwrite\nto\nnobody@example.org"
    rows = [
        (n, generate_text(n % 10, lang=lang) + footer, lang, "web", None)
        for n, lang in enumerate(["en", "de"] * 8)
    ]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    result = OPERATORS[name](
        docs.withColumn("headers", create_map(lit("id"), "doc_id"))
    ).toArrow()
    assert result["headers"].to_pylist() == [
        [("id", doc_id)] for doc_id in result["doc_id"].to_pylist()
    ]
    assert_rows_equal(
        OPERATORS[name](docs), collect_sorted_rows(result.drop_columns("headers"))
    )
