"""Fixtures for corpus dataset directories."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def sample(folders) -> str:
    return folders["sf0.01"]


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes DataFrames as Parquet tables to a temporary directory and returns its path."""

    def write_tables(**tables: DataFrame) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
        return str(tmp_path / "tables")

    return write_tables
