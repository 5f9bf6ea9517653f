"""Run an analyst's SQL script against the warehouse and save each statement's result."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame

from viewledger.sources.storage import write_table
from viewledger.sources.warehouse import Warehouse

CAMPAIGN_SCRIPT = Path(__file__).with_name("campaign_questions.sql")

# Spark equivalents of embedded database types, where integers are 64-bit and reals are doubles.
_SPARK_TYPE_MAPPING = {
    "INTEGER": "BIGINT",
    "INT": "BIGINT",
    "REAL": "DOUBLE",
    "TEXT": "STRING",
}

_QUOTED_PATTERN = r"""(?:'[^']*')+|(?:"[^"]*")+|(?:`[^`]*`)+"""
_COMMENT_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN})|--[^\n]*|/\*.*?(?:\*/|\Z)", re.DOTALL
)
_STATEMENT_PATTERN = re.compile(rf"(?:{_QUOTED_PATTERN}|[^;])+")
_CAST_TYPE_PATTERN = re.compile(
    rf"{_QUOTED_PATTERN}|((?:\bAS\s+(?=\w+\s*\))|::\s*))({'|'.join(_SPARK_TYPE_MAPPING)})\b",
    re.IGNORECASE,
)
_COLUMN_TYPE_PATTERN = re.compile(
    rf"([(,]\s*(?:\w+|{_QUOTED_PATTERN})\s+)({'|'.join(_SPARK_TYPE_MAPPING)})\b",
    re.IGNORECASE,
)
_CREATE_TABLE_PATTERN = re.compile(
    r"CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?[\w.`]+\s*\(", re.IGNORECASE
)


def run_script(warehouse: Warehouse, script: str, output: str) -> list[DataFrame]:
    """Run the statements in order, overwriting ``<output>/<n>`` with the n-th result if it has any columns."""
    results = []
    for statement_number, statement in enumerate(parse_statements(script), start=1):
        df = warehouse.sql(statement)
        results.append(
            write_table(_rename_duplicate_columns(df), output, str(statement_number))
            if df.columns
            else df
        )
    return results


def parse_statements(script: str) -> list[str]:
    """Split a script into statements and translate them to Spark SQL.

    As in standard SQL, double quotes delimit identifiers and backslashes are literal. Semicolons inside comments
    or quotes do not terminate a statement.
    """
    without_comments = _COMMENT_PATTERN.sub(lambda match: match[1] or " ", script)
    return [
        _to_spark_sql(text.strip())
        for text in _STATEMENT_PATTERN.findall(without_comments)
        if text.strip()
    ]


def _to_spark_sql(statement: str) -> str:
    def translate_match(match: re.Match) -> str:
        return (
            match[1] + _SPARK_TYPE_MAPPING[match[2].upper()]
            if match[2]
            else _convert_quotes(match[0])
        )

    statement = _CAST_TYPE_PATTERN.sub(translate_match, statement)
    return (
        _COLUMN_TYPE_PATTERN.sub(translate_match, statement)
        if _CREATE_TABLE_PATTERN.match(statement)
        else statement
    )


def _convert_quotes(quoted: str) -> str:
    quote_char = quoted[0]
    content = quoted[1:-1].replace(quoted[0] * 2, quoted[0])
    return (
        "'" + re.sub(r"(['\\])", r"\\\1", content) + "'"
        if quote_char == "'"
        else "`" + content.replace("`", "``") + "`"
    )


def _rename_duplicate_columns(df: DataFrame) -> DataFrame:
    """Suffix repeated column names with their position, since Parquet rejects duplicate names."""
    names = [name.lower() for name in df.columns]
    return df.toDF(
        *(
            f"{name}_{i + 1}" if names.index(names[i]) < i else name
            for i, name in enumerate(df.columns)
        )
    )
