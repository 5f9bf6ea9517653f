"""Shared fixtures for the Spark session and dataset directories."""

from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support import made_up
from viewledger.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: its overhead outweighs the speedup on small test data.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as cleanup:

        def override_conf(key: str, value) -> None:
            if (previous_value := spark.conf.get(key, None)) is None:
                cleanup.callback(spark.conf.unset, key)
            else:
                cleanup.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, str(value))

        yield override_conf


class DatasetFolders(dict):
    """Map generated network names to directories. Other keys resolve to samples and require ``TEST_DATA_DIR``."""

    def __missing__(self, size: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                pytrace=False,
            )
        return str(Path(os.environ["TEST_DATA_DIR"], size))


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> DatasetFolders:
    """Return the network dataset directories: samples by scale factor, a small edge-case dataset and an empty one."""
    return DatasetFolders(
        awkward=made_up.write_tables(
            tmp_path_factory.mktemp("awkward"),
            made_up.generate_edge_case_network(seed=1),
        ),
        empty=made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    )
