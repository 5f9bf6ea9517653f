"""Validate every query against an independent reference: DuckDB SQL, pure Python, or model acceptance checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import model_checks, plain_files
from tests.support.compare import (
    assert_rows_equal,
    connect_duckdb,
    read_file_job_tables,
    collect_sorted_rows,
)
from viewledger.catalog import QUERIES
from viewledger.duckdb_sql import with_typed_row_ctes, load_sql_statements
from viewledger.operators.csv_files import PIECE_BYTES_SETTING
from viewledger.operators.ranking import MAX_GROUP_ROWS_SETTING

# Each case pairs a network's test data with the Spark session settings used to query it.
CASES = {
    "sample": ("sf0.001", {}),
    "larger sample": ("sf0.01", {}),
    "awkward": ("awkward", {}),
    "empty": ("empty", {}),
    "files cut into pieces": (
        "awkward",
        {PIECE_BYTES_SETTING: "60", MAX_GROUP_ROWS_SETTING: "1"},
    ),
    "other settings": (
        "awkward",
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            MAX_GROUP_ROWS_SETTING: "1",
        },
    ),
}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Yield query futures for all selected tests, keyed by (name, case).

    Queries run concurrently because Spark's planning and scheduling overhead dominates on small inputs.
    """

    def run_query(name, case):
        (network, settings), session = CASES[case], spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[network]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (params["name"], params["case"]): pool.submit(run_query, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, name, case):
    return runs[name, case].result()


@pytest.fixture
def folder(folders, case):
    return folders[CASES[case][0]]


@pytest.mark.parametrize("case", ["sample", "awkward", "empty", "other settings"])
@pytest.mark.parametrize("name", load_sql_statements())
def test_query_matches_duckdb_reference(name, result, folder):
    expected = connect_duckdb(folder).sql(load_sql_statements()[name]).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_rows_equal(result, collect_sorted_rows(expected))


@pytest.mark.parametrize(
    "case", ["sample", "awkward", "empty", "files cut into pieces"]
)
@pytest.mark.parametrize("name", plain_files.REFERENCE_IMPLEMENTATIONS)
def test_file_job_matches_python_reference(name, result, folder):
    assert_rows_equal(
        result,
        plain_files.REFERENCE_IMPLEMENTATIONS[name](read_file_job_tables(folder)),
    )


@pytest.mark.parametrize("case", ["larger sample", "awkward", "empty"])
@pytest.mark.parametrize("name", model_checks.CHECKS)
def test_model_passes_acceptance_checks(name, result, folder):
    connection = connect_duckdb(folder)
    model_checks.CHECKS[name](
        result.to_pandas(),
        lambda query: connection.sql(with_typed_row_ctes(query)).df(),
    )
