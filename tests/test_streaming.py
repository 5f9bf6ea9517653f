"""Tests that streaming jobs produce the same result regardless of batch boundaries and restarts."""

from __future__ import annotations

import os
from datetime import date, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import plain_files
from tests.support.compare import (
    assert_rows_equal,
    read_file_job_tables,
    run_duckdb_query,
)
from tests.support.events import max_shuffle_read_rows, rows_moved
from tests.support.made_up import (
    NOON,
    generate_edge_case_network,
    append_rows,
    write_tables,
)
from viewledger.sources.tables import Tables
from viewledger.streaming.content import ContentKpis
from viewledger.streaming.daily import CurrentDates, MovingAverage
from viewledger.streaming.geography import WeeklyCountryViews
from viewledger.streaming.snapshots import CurrentSnapshots
from viewledger.streaming.traffic import TrafficDailyCheck, TrafficLeaders

JOBS = {
    "stream_export_ingest": (CurrentSnapshots, ["export_files"]),
    "stream_daily_upsert": (CurrentDates, ["channel_daily"]),
    "stream_moving_average": (MovingAverage, ["channel_daily"]),
    "stream_content_kpis": (ContentKpis, ["content_daily"]),
    "stream_traffic_leaders": (TrafficLeaders, ["traffic_daily"]),
    "stream_traffic_daily_check": (
        TrafficDailyCheck,
        ["traffic_daily", "channel_daily"],
    ),
    "stream_weekly_country_views": (WeeklyCountryViews, ["geography_daily"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_failure_between_batch_write_and_commit(
    spark, tmp_path, name
):
    job_class, sources = JOBS[name]
    network = generate_edge_case_network(seed=2)
    location = str(tmp_path / "job")
    reader = Tables(spark, write_tables(tmp_path / "tables", {}))

    def append_batch(batch_index):
        for table in sources:
            append_rows(
                tmp_path / "tables",
                table,
                Random(0).sample(network[table], len(network[table]))[batch_index::3],
            )

    class FailingJob(job_class):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

    append_batch(0)
    job_class(spark, location).catch_up(reader)
    append_batch(1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        FailingJob(spark, location).catch_up(reader)
    append_batch(2)
    result_df = job_class(spark, location, compact_every=2).catch_up(reader)

    reference_impl = plain_files.REFERENCE_IMPLEMENTATIONS.get(name)
    assert_rows_equal(
        result_df,
        (
            reference_impl(read_file_job_tables(reader.folder))
            if reference_impl
            else run_duckdb_query(name, reader.folder)
        ),
    )


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_has_bounded_shuffle_and_writes_regardless_of_state_size(
    spark, folders, tmp_path, name
):
    job_class, sources = JOBS[name]
    reader = Tables(spark, write_tables(tmp_path / "tables", {}))
    network = {
        table: pq.read_table(f"{folders['sf0.01']}/{table}.parquet").to_pylist()
        for table in sources
    }
    for table, rows in network.items():
        append_rows(tmp_path / "tables", table, rows[:-1])
    job_class(spark, str(tmp_path / "job")).catch_up(reader)
    append_rows(tmp_path / "tables", sources[0], network[sources[0]][-1:])
    with rows_moved(spark, tmp_path / "events") as metrics:
        job_class(spark, str(tmp_path / "job")).catch_up(reader)
    assert metrics["written"] <= 15 and metrics["shuffled"] <= 500


def test_content_kpis_scales_task_count_with_batch_size_and_shuffles_once(
    spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "viewledger.sources.stored.MAX_TASK_ROWS", 10_000, raising=False
    )
    rows = pq.read_table(f"{folders['sf0.01']}/content_daily.parquet").to_pylist()
    for batch_index, batch in enumerate([rows[::2], rows]):
        append_rows(tmp_path, "content_daily", batch)
        with rows_moved(spark, tmp_path / f"events{batch_index}") as metrics:
            result_df = ContentKpis(spark, str(tmp_path / "job")).catch_up(
                Tables(spark, tmp_path)
            )
        assert max_shuffle_read_rows(tmp_path / f"events{batch_index}") <= 15_000
    assert metrics["shuffled"] <= 2 * len(rows)
    assert_rows_equal(
        result_df, run_duckdb_query("stream_content_kpis", folders["sf0.01"])
    )


def test_traffic_check_runs_per_export_without_reshuffling_rows(
    spark, folders, tmp_path
):
    folder, (job_class, sources) = folders["sf0.01"], JOBS["stream_traffic_daily_check"]
    with rows_moved(spark, tmp_path / "events") as metrics:
        result_df = job_class(spark, str(tmp_path / "job")).catch_up(
            Tables(spark, folder)
        )
    assert metrics["shuffled"] <= 2.5 * sum(
        pq.read_metadata(f"{folder}/{table}.parquet").num_rows for table in sources
    )
    assert_rows_equal(result_df, run_duckdb_query("stream_traffic_daily_check", folder))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_edge_case_traffic_rows_are_revalidated_when_totals_arrive(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "viewledger.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    job = TrafficDailyCheck(spark, str(tmp_path / "job"))
    reader = Tables(spark, tmp_path)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    max_views_row = {"channel_id": 2, "views": 2**63 - 1}
    incomplete_rows = [
        {"views": 3, column: None}
        for column in ("channel_id", "report_date", "exported_at", "views")
    ]
    append_rows(
        tmp_path,
        "traffic_daily",
        [
            *({"views": views} for views in (9, 9, 7, 5, -1)),
            max_views_row,
            max_views_row,
            *incomplete_rows,
        ],
    )
    append_rows(
        tmp_path,
        "channel_daily",
        [
            max_views_row,
            {"views": 99, "exported_at": NOON + hour + microsecond},
            *incomplete_rows,
        ],
    )
    assert_rows_equal(job.catch_up(reader), [(1, 0, 5, 0, 29), (2, 2, 0, 0, 0)])

    append_rows(
        tmp_path,
        "traffic_daily",
        [{"views": 9}, {"views": 4, "exported_at": NOON - 3 * hour}],
    )
    append_rows(
        tmp_path,
        "channel_daily",
        [{"views": 2}, {"views": 5, "exported_at": NOON - hour}],
    )
    assert_rows_equal(job.catch_up(reader), [(1, 6, 1, 4, 4), (2, 2, 0, 0, 0)])


def test_negative_correction_changes_top_traffic_source(spark, tmp_path):
    job = TrafficLeaders(spark, str(tmp_path / "job"))
    reader = Tables(spark, tmp_path)
    append_rows(
        tmp_path,
        "traffic_daily",
        [{"traffic_source": "Ads", "views": 5}, {"traffic_source": "Feed", "views": 3}],
    )
    assert_rows_equal(job.catch_up(reader), [(1, "Ads", 5, 2, 8, 0.625)])
    append_rows(tmp_path, "traffic_daily", [{"traffic_source": "Ads", "views": -4}])
    assert_rows_equal(job.catch_up(reader), [(1, "Feed", 3, 2, 4, 0.75)])


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = TrafficLeaders(spark, str(tmp_path / "job"))
    reader = Tables(spark, tmp_path)
    append_rows(tmp_path, "traffic_daily", [{"traffic_source": "Ads", "views": 5}])
    job.catch_up(reader)
    append_rows(tmp_path, "traffic_daily", [{"traffic_source": "Ads", "views": 2}])
    os.utime(tmp_path / "traffic_daily.parquet" / "001.parquet", (0, NOON.timestamp()))
    assert_rows_equal(job.catch_up(reader), [(1, "Ads", 7, 1, 7, 1.0)])


def test_restated_day_updates_moving_average_across_year_boundary(spark, tmp_path):
    append_rows(
        tmp_path, "channel_daily", [{"report_date": "2023-12-31", "views": 100}]
    )
    append_rows(
        tmp_path,
        "channel_daily",
        [{"report_date": "2023-12-31", "views": 4, "exported_at": NOON + timedelta(1)}],
    )
    windows_df = MovingAverage(spark, str(tmp_path / "job")).catch_up(
        Tables(spark, tmp_path), {"maxFilesPerTrigger": "1"}
    )
    restated_date = date(2023, 12, 31)
    assert_rows_equal(
        windows_df,
        [
            (1, restated_date + timedelta(offset), 1, 4.0, 4, restated_date)
            for offset in range(7)
        ],
    )


def test_invalid_date_rows_are_quarantined_and_counted(spark, tmp_path, caplog):
    append_rows(
        tmp_path,
        "channel_daily",
        [{"report_date": "Total"}, {"report_date": "2024-03-04"}],
    )
    assert (
        CurrentDates(spark, str(tmp_path / "job"))
        .catch_up(Tables(spark, tmp_path))
        .count()
        == 1
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "job" / "rejected")).select(
            "batch", "report_date"
        ),
        [(0, "Total")],
    )
    assert "dates, batch 0: rejected 1 rows without a date" in caplog.messages
