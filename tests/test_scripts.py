"""Verify that analysts' SQLite scripts run unchanged on the warehouse."""

import sqlite3

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.made_up import write_file_tree
from viewledger.cli import main
from viewledger.jobs.scripts import run_script, parse_statements
from viewledger.sources.warehouse import Warehouse

SQL_STATEMENTS = [
    """SELECT COALESCE(traffic_source, 'None; really') AS traffic_source, MAX(CAST(views AS INTEGER)) AS most
       FROM traffic GROUP BY traffic_source ORDER BY most DESC LIMIT 3""",
    r"""select "views", cast(views as /* ; */ real), 'it''s AS REAL) \n --', views from traffic order by 1""",
    """SELECT count(*) AS real FROM traffic WHERE cast(views AS text) <> '' """,
]
TRAFFIC = [
    (1, "Search", 2**40 + 1),
    (1, None, 7),
    (2, "None; really", 5),
    (2, "Ads", None),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.replace(
        {
            "traffic": spark.createDataFrame(
                TRAFFIC, "channel_id long, traffic_source string, views long"
            )
        }
    )
    return warehouse


def test_script_results_match_sqlite_values_and_order(warehouse, tmp_path):
    connection = sqlite3.connect(":memory:")
    connection.execute("CREATE TABLE traffic (channel_id, traffic_source, views)")
    connection.executemany("INSERT INTO traffic VALUES (?, ?, ?)", TRAFFIC)
    script = "-- it's; a comment\n" + ";\n;".join(SQL_STATEMENTS) + "; /* the end"
    results = run_script(warehouse, script, str(tmp_path))
    assert [df.collect() for df in results] == [
        connection.execute(statement).fetchall() for statement in SQL_STATEMENTS
    ]


def test_ddl_column_types_are_widened():
    expected = "create table t (`real` BIGINT, text DOUBLE)"
    assert parse_statements('create table t ("real" integer, text REAL)') == [expected]


def test_script_command_writes_each_result(spark, warehouse, tmp_path):
    scripts_dir = write_file_tree(
        tmp_path / "scripts",
        {"mine.sql": f"CREATE OR REPLACE TEMP VIEW v AS {SQL_STATEMENTS[2]}; TABLE v"},
    )
    main(
        [
            "script",
            f"{scripts_dir}/mine.sql",
            "--warehouse",
            warehouse.location,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out" / "2")), [(3,)])
