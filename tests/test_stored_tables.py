"""Tests for jobs that persist tables: full reloads, out-of-order upserts, and recovery from interrupted writes."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.support.compare import (
    assert_rows_equal,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.support.events import max_shuffle_read_rows, rows_moved
from tests.support.made_up import NOON, append_rows, write_tables
from viewledger.jobs import incremental, load, validate
from viewledger.plans.channel_days import channel_days
from viewledger.sources.reports import Reports
from viewledger.sources.stored import PartitionSpec, StoredTable, keep_latest_by_key
from viewledger.sources.tables import Tables
from viewledger.sources.warehouse import Warehouse

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def append_traffic_rows(folder, week, rows) -> None:
    columns = ("channel_id", "report_date", "traffic_source", "views", "exported_at")
    exported_at = NOON + timedelta(weeks=week)
    rows = [
        (channel_id, str(day), source, views, exported_at)
        for channel_id, day, source, views in rows
    ]
    append_rows(folder, "traffic_daily", [dict(zip(columns, row)) for row in rows])


def test_reload_overwrites_previous_load(spark, folders, tmp_path):
    warehouse_path = str(tmp_path / "it's here")
    for network in ("sf0.001", "awkward", "awkward", "empty"):
        overview_df = load.reload_warehouse(
            spark, Tables(spark, folders[network]).all_daily(), warehouse_path
        )
        assert_rows_equal(
            overview_df, run_duckdb_query("reload_warehouse_tables", folders[network])
        )


def test_content_upsert_is_idempotent_and_order_independent(spark, folders, tmp_path):
    content_df = Tables(spark, folders["awkward"]).daily("content")
    for batch_id in (2, 0, 1, 0):
        batch_df = content_df.filter(
            pmod(F.hash("exported_at", "views"), lit(3)) == batch_id
        )
        incremental.upsert_content_batch(batch_df, str(tmp_path), batch_id)

    merged_df = incremental.current_content_table(spark, str(tmp_path)).read()
    assert_rows_equal(
        merged_df, run_duckdb_query("upsert_restated_content", folders["awkward"])
    )
    null_key_df = spark.read.parquet(str(tmp_path / "unkeyed_content"))
    assert (
        null_key_df.count()
        == content_df.filter("video_id IS NULL OR date IS NULL").count()
        > 0
    )


def test_content_upsert_and_read_limit_rows_per_task(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr("viewledger.sources.stored.MAX_TASK_ROWS", 5_000, raising=False)
    batches = incremental.split_backlog_and_recent(
        Tables(spark, folders["sf0.01"]).daily("content")
    )
    with rows_moved(spark, tmp_path / "events"):
        for batch_id, batch_df in enumerate(batches):
            incremental.upsert_content_batch(batch_df, str(tmp_path), batch_id)
        merged_table = (
            incremental.current_content_table(spark, str(tmp_path)).read().toArrow()
        )
    assert max_shuffle_read_rows(tmp_path / "events") <= 12_000
    assert_rows_equal(
        merged_table, run_duckdb_query("upsert_restated_content", folders["sf0.01"])
    )


def test_traffic_refresh_writes_only_affected_channel_months_regardless_of_export_time(
    spark, tmp_path
):
    def append_and_refresh(batch_name, week, rows):
        if rows:
            append_traffic_rows(tmp_path, week, rows)
            append_traffic_rows(tmp_path / batch_name, week, rows)
        traffic_df, batch_df = (
            Tables(spark, folder).daily("traffic")
            for folder in (tmp_path, tmp_path / batch_name)
        )
        return incremental.refresh_traffic_summary(
            traffic_df, str(tmp_path / "out"), batch_df
        )

    backlog = [
        (1, JANUARY, "Search", 1),
        (1, FEBRUARY, "Search", 2),
        (1, FEBRUARY, "Ads", 3),
        (2, FEBRUARY, "Ads", 4),
    ]
    append_and_refresh("backlog", 1, backlog)
    expected = [
        (1, JANUARY, "Search", 1, 1, False),
        (1, FEBRUARY, "Search", 12, 2, True),
        (1, FEBRUARY, "Ads", 3, 3, True),
        (1, FEBRUARY, "Feed", 0, None, True),
        (2, FEBRUARY, "Ads", 4, 4, False),
    ]
    with rows_moved(spark, tmp_path / "events") as metrics:
        assert_rows_equal(
            append_and_refresh(
                "same time",
                1,
                [(1, FEBRUARY, "Search", 10), (1, FEBRUARY, "Feed", None)],
            ),
            expected,
        )
    assert metrics["written"] == 3
    assert_rows_equal(
        append_and_refresh("same time", 1, []),
        [(*row[:4], row[3], row[5]) for row in expected],
    )

    backfilled_df = append_and_refresh("older", 0, [(2, FEBRUARY, "Ads", 700)]).drop(
        "previous_views", "refreshed"
    )
    assert_rows_equal(
        backfilled_df, [*(row[:4] for row in expected[:4]), (2, FEBRUARY, "Ads", 704)]
    )


def test_single_row_upsert_cost_is_independent_of_table_size(spark, folders, tmp_path):
    incremental.upsert_content_batch(
        Tables(spark, folders["sf0.001"]).daily("content"), str(tmp_path), 0
    )
    original = incremental.current_content_table(spark, str(tmp_path)).read().first()
    row_key = {
        "channel_id": original.channel_id,
        "video_id": original.video_id,
        "report_date": str(original.date),
    }
    append_rows(
        tmp_path,
        "content_daily",
        [{**row_key, "video_title": "New", "exported_at": NOON + timedelta(999)}],
    )
    with rows_moved(spark, tmp_path / "events") as metrics:
        incremental.upsert_content_batch(
            Tables(spark, tmp_path).daily("content"), str(tmp_path), 1
        )
    assert metrics == {"scanned": 2, "shuffled": 1, "written": 1}
    (updated,) = (
        incremental.current_content_table(spark, str(tmp_path))
        .read()
        .filter("title = 'New'")
        .collect()
    )
    assert (updated[:3], updated.first_exported_at) == (
        original[:3],
        original.first_exported_at,
    )


def test_uncommitted_writes_are_ignored_and_compaction_preserves_rows(spark, tmp_path):
    schema = "key int, version int"
    folder = tmp_path / "table [1]"
    table = StoredTable(
        spark,
        str(folder),
        schema,
        PartitionSpec("key", col("key") % 2),
        keep_latest_by_key(["key"], ["version"]),
    )
    for rows in ([(1, 1), (2, 1), (3, 1)], [(1, 2), (3, 0)], [(1, 9), (2, 9)]):
        table.merge(spark.createDataFrame(rows, schema))
    (folder / "write=2" / "_SUCCESS").unlink()
    assert_rows_equal(table.read(), [(1, 2), (2, 1), (3, 1)])
    assert_rows_equal(
        table.look_up(spark.createDataFrame([(1,), (5,)], "key int")), [(1, 2)]
    )

    obsolete_paths = [path.removeprefix(f"file:{folder}/") for path in table.compact()]
    assert obsolete_paths == [
        "write=0/part=1",
        "write=1/part=1",
        "write=2/part=0",
        "write=2/part=1",
    ]
    with rows_moved(spark, tmp_path / "events") as metrics:
        assert_rows_equal(table.read(), [(1, 2), (2, 1), (3, 1)])
    assert metrics == {"scanned": 3, "shuffled": 0, "written": 0}


def test_channel_days_is_overwritten_on_publish_and_reregistered_after_drop(
    spark, folders, tmp_path, caplog
):
    for network in ("sf0.001", "awkward"):
        load.publish_channel_days(
            spark, Tables(spark, folders[network]).all_daily(), str(tmp_path)
        )
    null_date_count = sum(
        row[3] for row in run_duckdb_query("daily_row_quality", folders["awkward"])
    )
    assert f"publish: dropped {null_date_count} rows without a date" in caplog.messages
    Warehouse(spark, str(tmp_path)).sql("DROP TABLE channel_days")
    result_df = Warehouse(spark, str(tmp_path)).sql("SELECT * FROM channel_days")
    assert_rows_equal(
        result_df, run_duckdb_query("publish_channel_days", folders["awkward"])
    )


def test_channel_days_shuffles_once_and_limits_rows_per_task(
    spark, folders, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        "viewledger.plans.channel_days.MAX_TASK_ROWS", 10_000, raising=False
    )
    channel_days_df = channel_days(Tables(spark, folders["sf0.01"]).all_daily())
    channel_days_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    with rows_moved(spark, tmp_path / "events") as metrics:
        assert_rows_equal(
            channel_days_df, run_duckdb_query("publish_channel_days", folders["sf0.01"])
        )
    assert (
        metrics["shuffled"] <= metrics["scanned"]
        and max_shuffle_read_rows(tmp_path / "events") <= 20_000
    )


def test_skewed_channel_day_is_split_across_tasks(
    spark, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(
        "viewledger.plans.channel_days.MAX_TASK_ROWS", 500, raising=False
    )
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    network = {
        "content_daily": [
            {"video_id": f"v{i}", "views_from_playlist": i} for i in range(1200)
        ],
        "traffic_daily": [
            {"channel_id": channel, "traffic_source": "Ads", "views": 1}
            for channel in [2] * 1200 + [3]
        ],
    }
    folder = write_tables(tmp_path / "tables", network)
    with rows_moved(spark, tmp_path / "events"):
        assert_rows_equal(
            channel_days(Tables(spark, folder).all_daily()),
            run_duckdb_query("publish_channel_days", folder),
        )
    assert max_shuffle_read_rows(tmp_path / "events") <= 500


@pytest.mark.parametrize("task_rows", [6, 1000])
def test_channel_days_handles_null_keys_duplicates_and_epoch_boundary(
    spark, tmp_path, monkeypatch, caplog, task_rows
):
    monkeypatch.setattr(
        "viewledger.plans.channel_days.MAX_TASK_ROWS", task_rows, raising=False
    )
    edge_cases = [
        {},
        {},
        {"views": None, "exported_at": NOON + timedelta(1)},
        {"traffic_source": None},
        {"channel_id": None},
    ]
    edge_cases += [
        {"channel_id": 2, "report_date": day}
        for day in (None, "Total", "1969-12-31", "1970-01-01")
    ]
    rows = [{"traffic_source": "Ads", "views": 5, **row} for row in edge_cases]
    folder = write_tables(
        tmp_path / "tables", {"traffic_daily": rows, "channel_daily": rows}
    )
    published_df = load.publish_channel_days(
        spark, Tables(spark, folder).all_daily(), str(tmp_path / "warehouse")
    )
    assert_rows_equal(published_df, run_duckdb_query("publish_channel_days", folder))
    assert "publish: dropped 4 rows without a date" in caplog.messages


def test_null_date_rows_are_quarantined_with_source_table_name(
    spark, folders, tmp_path
):
    counts_df = validate.check_daily_rows(
        Tables(spark, folders["awkward"]).all_daily(), str(tmp_path)
    )
    quarantined_df = (
        spark.read.parquet(str(tmp_path / "undated_rows"))
        .groupBy("table_name", "channel_id")
        .count()
    )
    assert_rows_equal(
        quarantined_df,
        collect_sorted_rows(
            counts_df.filter("undated > 0").select(
                "table_name", "channel_id", "undated"
            )
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_duplicate_invalid_rows_are_all_counted_and_quarantined_unchanged(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "viewledger.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    hours = [0.0, -0.0, float("nan"), float("-inf"), 0.1 + 0.2, 5e-324, None]
    totals = [{"report_date": "Total", "watch_time_hours": value} for value in hours]
    # Hashing ignores nulls, so the first two rows collide even though they are not duplicates.
    content = [
        {"duration": 7},
        {"likes": 7},
        *[{"channel_id": None, "video_id": "", "views_from_playlist": -1}] * 3,
    ]
    null_row = dict.fromkeys(
        ["channel_id", "report_date", "source_folder", "exported_at"]
    )
    folder = write_tables(
        tmp_path,
        {
            "channel_daily": totals * 2,
            "content_daily": content,
            "traffic_daily": [null_row],
        },
    )
    append_rows(tmp_path, "channel_daily", totals)
    append_rows(tmp_path, "traffic_daily", [null_row])

    expected = [
        ("channel_daily", 1, 21, 21, 0, 21, 0, 15),
        ("content_daily", 1, 2, 0, 2, 2, 0, 0),
        ("content_daily", None, 3, 0, 0, 0, 3, 2),
        ("traffic_daily", None, 2, 2, 2, 2, 0, 1),
    ]
    assert_rows_equal(
        validate.check_daily_rows(Tables(spark, folder).all_daily(), folder), expected
    )
    quarantined_df = spark.read.parquet(f"{folder}/undated_rows").select(
        "table_name", "report_date", "watch_time_hours"
    )
    expected_quarantined = [
        ("channel_daily", "Total", value) for value in hours
    ] * 3 + [("traffic_daily", None, None)] * 2
    assert sorted(map(repr, collect_sorted_rows(quarantined_df))) == sorted(
        map(repr, expected_quarantined)
    )


def test_report_overwrite_round_trips_values_in_sorted_order(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "after ",
        'a,"b"',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "null",
        "#é😀",
        '""',
        "x" * 50_000,
    ]
    rows = [(1, rank, text) for rank, text in enumerate(texts)]
    report_store = Reports(spark, str(tmp_path / "reports [1]"))
    schema = "channel_id bigint, rank int, text string"
    report_store.write("texts", spark.createDataFrame([(2, 1, "earlier")], schema))
    result_df = report_store.write("texts", spark.createDataFrame(rows[::-1], schema))
    assert result_df.collect() == rows
    assert (
        result_df.count() == len(rows)
        and [row.text for row in result_df.select("text").collect()] == texts
    )
