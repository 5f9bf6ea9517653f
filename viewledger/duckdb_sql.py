"""The same queries stated independently in DuckDB's SQL, with which the tests compare them.

Each lies beside the query's code as ``<package>/sql/<query>.sql``, and reads the tables by their names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_PACKAGES = ("jobs", "models", "plans", "streaming")


def load_sql_statements() -> dict[str, str]:
    """The SQL by query name."""
    return {
        path.stem: with_typed_row_ctes(path.read_text(encoding="utf-8"))
        for package in _PACKAGES
        for path in sorted((_ROOT / package / "sql").glob("*.sql"))
    }


def with_typed_row_ctes(select: str) -> str:
    """A statement in which ``select`` may use the tables that ``sources/sql/typed_rows.sql`` defines."""
    typed_rows = (_ROOT / "sources" / "sql" / "typed_rows.sql").read_text(
        encoding="utf-8"
    )
    return f"{typed_rows}SELECT * FROM (\n{select})"
