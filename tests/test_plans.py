"""Tests for the physical plan properties that queries need to run at scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.support.events import rows_moved
from viewledger.catalog import QUERIES
from viewledger.datasets import DATASETS
from viewledger.plans import queries

REPORT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]


@pytest.fixture
def plan_of(spark, folders, set_conf, capsys):
    """Return a function that gets a query's plan, with auto-broadcast disabled to simulate large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain_query(name: str) -> str:
        QUERIES[name](spark, folders["awkward"]).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("top_video_rows", 0),
        ("top_titles", 1),
        ("audience_split", 1),
        ("monthly_engagement", 1),
        ("top_videos_series", 2),
        ("traffic_share_series", 2),
        ("daily_views_moving_average", 2),
        ("export_reconciliation", 2),
    ],
)
def test_reports_have_expected_shuffle_count(plan_of, name, shuffles):
    assert count("Exchange", plan_of(name)) == shuffles


# A packed table does not store file sizes, so it is scanned twice: once for small files and once for large files.
@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("top_video_rows", {"content_daily": 1}),
        ("top_titles", {"content_daily": 1}),
        ("audience_split", {"subscription_daily": 1}),
        ("monthly_engagement", {"channel_daily": 1}),
        ("top_videos_series", {"content_daily": 1}),
        ("traffic_share_series", {"traffic_daily": 1}),
        ("daily_views_moving_average", {"channel_daily": 1}),
        (
            "export_reconciliation",
            {"channel_daily": 1, "traffic_daily": 1, "subscription_daily": 1},
        ),
        ("episode_scorecard", {"content_daily": 1}),
        ("next_week_views", {"channel_daily": 1}),
        ("resolve_columns", {"processed_files": 2, "column_rules": 1}),
        ("data_dictionary_report", {"processed_files": 2}),
        (
            "daily_row_quality",
            {dataset.daily_table: 2 for dataset in DATASETS.values()},
        ),
    ],
)
def test_queries_have_expected_table_scan_count_across_all_jobs(
    spark, folders, tmp_path, name, passes
):
    data_dir = folders["sf0.001"]
    with rows_moved(spark, tmp_path / "events") as row_counts:
        QUERIES[name](spark, data_dir).toArrow()
    assert row_counts["scanned"] == sum(
        scans * pq.read_metadata(f"{data_dir}/{table}.parquet").num_rows
        for table, scans in passes.items()
    )


def test_dataset_view_pushes_down_dataset_filter(spark, folders, capsys):
    QUERIES["dataset_availability"](spark, folders["awkward"])
    spark.table("processed_traffic").explain("formatted")
    pushed_filters = re.findall(
        r"(PushedFilters: .*)\nReadSchema: .*body", capsys.readouterr().out
    )
    assert pushed_filters and all(
        "EqualTo(dataset,traffic)" in filters for filters in pushed_filters
    )


def test_top_videos_uses_predicate_pushdown_column_pruning_and_pre_shuffle_limit(
    plan_of,
):
    plan = plan_of("top_videos_series")
    assert (
        "ReadSchema: struct<channel_id:bigint,video_title:string,views_from_playlist:bigint>"
        in plan
    )
    assert "IsNotNull(views_from_playlist)" in plan and "IsNotNull(video_title)" in plan
    assert "row_number(), 10, Partial" in plan
