"""Independent DuckDB implementations of the queries expressible in SQL, stored as ``sql/<query>.sql``."""

from pathlib import Path


def statement(query_name: str) -> str:
    """Return the SQL text of the given query. The SQL references its input tables by name."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
