"""Tests for the files, tables and reports produced by the file jobs. All exports, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
from datetime import date

import pytest

from tests.support import plain_files
from tests.support.compare import (
    assert_rows_equal,
    read_file_job_tables,
    collect_sorted_rows,
)
from tests.support.made_up import read_file_tree, write_file_tree
from viewledger.datasets import DATASETS
from viewledger.jobs import (
    analyze,
    document,
    history,
    ingest,
    load,
    refresh,
    standardize,
    validate,
)
from viewledger.jobs.update import update_channels
from viewledger.operators.csv_files import PIECE_BYTES_SETTING, open_processed
from viewledger.plans.summaries import KPIS_UNAVAILABLE
from viewledger.sources.folders import read_processed
from viewledger.sources.tables import SCHEMAS
from viewledger.sources.warehouse import Warehouse

RAW_EXPORTS = {
    "1/Content_Tides/z old.csv": "Content,Views from playlist\nstale,1\n",
    "1/Content_Tides/a new.csv": "Content,Video title,Duration,Views from playlist\nv1,Show: Ai,60,1200\nv2,B,30,5\n",
    "1/Content_Tides/notes.txt": "not an export",
    "1/TRAFFIC SOURCES_tides (1)/t.csv": "traffic_source_type,view_count\nExternal,3\nSearch,1\n",
    "1/Geography_Tides/sound.csv": "Date,Geography,Views\n2024-03-04,NA,4\n",
    "1/Geography_Tides/cut off.csv": 'Date,Geography,Views\n2024-03-05,"N',
    "1/Subscription_Tides/s.csv": "Subscription status,Views\nSubscribed,232\nNot subscribed,774\n",
    "1/Date_Tides/d.csv": "day,Views,subs\nTotal,90,3\n2024/03/05,80,n/a\n2024-03-04,10,2\n",
    "2/Date_Kites/readme.txt": "no export yet",
}
EXPECTED_LOAD_SUMMARY = [
    (1, "content", True, 2, 1205),
    (1, "traffic", True, 2, 4),
    (1, "geography", False, 0, None),
    (1, "subscriptions", True, 2, 1006),
    (1, "dates", True, 2, 90),
    *((2, dataset, False, 0, None) for dataset in DATASETS),
]


@pytest.fixture
def channels(spark):
    return spark.createDataFrame(
        [(1, "Tides", "Tide Hour"), (2, "Kites", None)], SCHEMAS["channels"]
    )


def read_report(reports_dir, name) -> list[dict]:
    part_files = sorted((reports_dir / name).glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines(True))
    ]


def test_ingest_tags_latest_export_and_keeps_existing_file_on_failure(
    spark, channels, tmp_path, caplog
):
    existing_files = {
        "1/content.csv": "replaced\n",
        "1/geography.csv": "kept\n",
        "2/dates.csv": "kept\n",
    }
    processed_dir = write_file_tree(tmp_path / "processed", existing_files)
    status_rows = collect_sorted_rows(
        ingest.ingest(
            channels, write_file_tree(tmp_path / "raw", RAW_EXPORTS), processed_dir
        )
    )

    files = read_file_tree(processed_dir)
    assert files["1/content.csv"] == (
        "Content,Video title,Duration,Views from playlist,source\n"
        "v1,Show: Ai,60,1200,Content_Tides\nv2,B,30,5,Content_Tides\n"
    )
    assert files["1/geography.csv"] == files["2/dates.csv"] == "kept\n"
    assert len(files) == 6
    assert (
        1,
        "geography",
        "error",
        "Geography_Tides",
        "cut off.csv",
        None,
    ) in status_rows
    assert (2, "dates", "missing", "Date_Kites", None, None) in status_rows
    assert "ingest: 1 files have status 'error'" in caplog.messages
    warnings = {
        row.warning
        for row in spark.read.parquet(
            f"{processed_dir}/_logs/missing_exports"
        ).collect()
    }
    assert (
        'channel 2, content: found no export folder; tried ["Content_Kites"], available ["Date_Kites"]'
        in warnings
    )
    assert (
        'channel 2, dates: found no .csv file; tried ["Date_Kites"], available ["readme.txt"]'
        in warnings
    )


def test_ingest_keeps_existing_file_in_packed_table_on_failure(
    spark, channels, tmp_path
):
    processed_path = str(tmp_path / "processed.parquet")
    initial_exports = {
        "1/Content_Tides/a.csv": "Content\nreplaced\n",
        "1/Geography_Tides/a.csv": "Geography\nkept\n",
    }
    for name, exports in (("earlier", initial_exports), ("now", RAW_EXPORTS)):
        ingest.ingest(
            channels, write_file_tree(tmp_path / name, exports), processed_path
        )
    files = read_processed(spark, processed_path).select("dataset", "body").collect()
    assert len(files) == 5 and "replaced" not in dict(files)["content"]
    assert dict(files)["geography"] == "Geography,source\nkept,Geography_Tides\n"


@pytest.mark.parametrize("piece_bytes", [60, 100_000])
def test_standardize_writes_cleaned_files_and_is_idempotent(
    spark, folders, set_conf, tmp_path, piece_bytes
):
    set_conf(PIECE_BYTES_SETTING, piece_bytes)
    standardize.standardize(
        spark, f"{folders['awkward']}/processed_files.parquet", str(tmp_path)
    )
    output_files = read_file_tree(tmp_path)
    tables = read_file_job_tables(folders["awkward"])
    assert {
        name: plain_files.parse_csv(body) for name, body in output_files.items()
    } == {
        f"{channel_id}/{dataset}.csv": plain_files.standardize_csv(
            tables, dataset, original
        )
        for channel_id, dataset, original in plain_files.iter_readable_files(tables)
    }
    assert (
        standardize.standardize(spark, str(tmp_path))
        .filter("rows_dropped > 0")
        .isEmpty()
    )
    assert read_file_tree(tmp_path) == output_files


def test_load_resolves_columns_by_name_and_overwrites_all_tables(spark, tmp_path):
    first_batch = {
        "9/traffic.csv": "Traffic source,Views\nGone,1\n",
        "9/geography.csv": "Geography,Views\nUS,1\n",
    }
    second_batch = {
        "1/traffic.csv": "traffic_source,Traffic source,Views\nfolder label,External,12.0\n",
        "2/traffic.csv": "Views,Traffic source\n2.5,NA\n",
        "3/traffic.csv": "Views\n1,2\n",
    }
    for name, files in (("first", first_batch), ("second", second_batch)):
        states_df = load.build_warehouse(
            open_processed(spark, write_file_tree(tmp_path / name, files)),
            str(tmp_path / "w"),
        )

    warehouse = Warehouse(spark, str(tmp_path / "w"))
    assert warehouse.table_names() == [
        "content",
        "dates",
        "geography",
        "subscriptions",
        "traffic",
    ]
    assert_rows_equal(
        warehouse.sql("SELECT * FROM traffic"), [(1, "External", 12), (2, "NA", None)]
    )
    geography_df = warehouse.tables()["geography"]
    assert geography_df.isEmpty()
    assert geography_df.dtypes == [
        ("channel_id", "bigint"),
        ("country", "string"),
        ("views", "bigint"),
    ]
    assert_rows_equal(
        states_df,
        [(1, "traffic", "ready"), (2, "traffic", "ready"), (3, "traffic", "broken")],
    )


def test_rejected_cells_are_quarantined_even_when_strict_mode_fails(spark, tmp_path):
    chunks_df = open_processed(
        spark,
        write_file_tree(
            tmp_path / "p", {"1/traffic.csv": 'Views\n7\n2.5\n"1,234"\n""\n'}
        ),
    )
    with pytest.raises(load.FractionalCountError, match="record 2: Views is '2.5'"):
        load.audit_cells(chunks_df, str(tmp_path), strict=True)
    column_key = (1, "traffic", "views", "Views")
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_cells"))
    assert_rows_equal(
        rejected_df,
        [(*column_key, "fractional", 2, "2.5"), (*column_key, "invalid", 3, "1,234")],
    )


def test_analyze_skips_unusable_data_and_reports_reasons(spark, tmp_path):
    files = {
        "1/traffic.csv": "Traffic source,Clicks\nExternal,3\n",
        "1/geography.csv": "Market,VIEWS\nus,3\nZZ,1\n",
        "1/dates.csv": "Date,Views\nTotal,9\n2024-03-04,9\n",
    }
    kpis_df = analyze.analyze(
        open_processed(spark, write_file_tree(tmp_path / "p", files)), str(tmp_path)
    )

    assert_rows_equal(kpis_df, [(1, 0, 0, 0, None, 0.0, None)])
    assert (
        read_report(tmp_path, "traffic_sources")
        == read_report(tmp_path, "top_videos")
        == []
    )
    assert [row["label"] for row in read_report(tmp_path, "top_countries")] == [
        "us",
        "ZZ",
    ]
    assert read_report(tmp_path, "dropped_rows") == [
        {"channel_id": "1", "dropped_rows": "1"}
    ]
    missing_datasets = [
        row["dataset"]
        for row in read_report(tmp_path, "datasets")
        if row["state"] == "missing"
    ]
    assert missing_datasets == ["content", "subscriptions"]
    resolved_columns = read_report(tmp_path, "resolved_columns")
    warnings = {
        row["target"]: row["method"]
        for row in resolved_columns
        if row["warning"] == "true"
    }
    assert warnings == {
        "views": "missing",
        "country": "fallback",
        "subs_gained": "missing",
    }
    diagnostics = {(row["tried"], row["available"]) for row in resolved_columns}
    assert ('["views","view_count"]', '["Traffic source","Clicks"]') in diagnostics


@pytest.mark.parametrize("packed", [False, True])
def test_refresh_builds_all_reports_from_raw_exports(spark, channels, tmp_path, packed):
    assert_rows_equal(
        refresh.full_refresh(
            channels,
            write_file_tree(tmp_path / "raw", RAW_EXPORTS),
            str(tmp_path),
            packed=packed,
        ),
        EXPECTED_LOAD_SUMMARY,
    )

    reports_dir = tmp_path / "reports"
    assert list(read_report(reports_dir, "kpis")[0].values()) == [
        "1",
        "2",
        "1205",
        "0",
        "45.0",
        "2.0",
        "0.23061630218687873",
    ]
    breakdown = [
        (row["subscription_status"], row["views"])
        for row in read_report(reports_dir, "subscriber_breakdown")
    ]
    assert breakdown == [("Not subscribed", "774"), ("Subscribed", "232")]
    assert [row["rolling_7"] for row in read_report(reports_dir, "daily_views")] == [
        "10.0",
        "45.0",
    ]
    assert [row["value_label"] for row in read_report(reports_dir, "top_videos")] == [
        "1,200",
        "5",
    ]
    assert {row["headline"] for row in read_report(reports_dir, "headlines")} == {
        "AI leads playlist-sourced views",
        "External traffic drives 75% of Tide Hour views",
        "Daily views peaked at 80 on Mar 05, 2024",
        "Subscribers contribute 23% of views — non-subs drive 77%",
    }
    assert len(read_report(reports_dir, "data_dictionary")) == 14
    assert read_report(reports_dir, "kpi_lines")[1]["line"] == "total_views: 1205"
    if packed:
        summary = (
            spark.read.parquet(str(reports_dir / "summaries.parquet")).first().body
        )
    else:
        summary = (reports_dir / "summaries" / "1.md").read_text(encoding="utf-8")
    assert (
        "- subscribed_view_share: 0.2306\n" in summary
        and "**Daily views peaked at 80 on Mar 05, 2024**" in summary
    )


@pytest.mark.parametrize("packed", [False, True])
def test_second_refresh_does_not_report_stale_files_as_loaded(
    spark, channels, tmp_path, packed
):
    refresh.full_refresh(
        channels,
        write_file_tree(tmp_path / "first", RAW_EXPORTS),
        str(tmp_path),
        packed=packed,
    )
    incomplete_exports = {
        name: body for name, body in RAW_EXPORTS.items() if "TRAFFIC" not in name
    } | {"1/Date_Tides/d.csv": 'day\n"cut'}
    summary_df = refresh.full_refresh(
        channels,
        write_file_tree(tmp_path / "second", incomplete_exports),
        str(tmp_path),
        packed=packed,
    )

    assert_rows_equal(
        summary_df,
        [
            (*row[:2], False, 0, None) if row[1] in ("traffic", "dates") else row
            for row in EXPECTED_LOAD_SUMMARY
        ],
    )
    processed_df = open_processed(
        spark, str(tmp_path / ("processed.parquet" if packed else "processed"))
    )
    assert_rows_equal(
        processed_df.select("dataset", "record_count"),
        [(row[1], row[3]) for row in EXPECTED_LOAD_SUMMARY if row[2]],
    )


def test_update_rebuilds_only_affected_channel_from_new_and_existing_files(
    spark, channels, tmp_path
):
    traffic_template = "Date,Traffic source,Views\n2024-03-0{},{},{}\n"
    files = {
        "1/traffic.csv": traffic_template.format(1, "Old", 1),
        "2/traffic.csv": traffic_template.format(1, "Feed", 2),
    }
    processed_dir = write_file_tree(
        tmp_path / "processed", {**files, "1/geography.csv": "Geography,Views\nNA,4\n"}
    )
    locations = processed_dir, str(tmp_path / "warehouse"), str(tmp_path / "reports")
    refresh.run_campaign_review(spark, *locations)
    (tmp_path / "processed" / "2" / "traffic.csv").write_text(
        traffic_template.format(1, "Never loaded", 9), encoding="utf-8"
    )
    raw_dir = write_file_tree(
        tmp_path / "raw",
        {"1/Traffic Source_Tides/a.csv": traffic_template.format(2, "Ads", 3)},
    )
    summary_df = update_channels(channels, raw_dir, *locations)

    assert (1, "traffic", "replaced", 1, 1, date(2024, 3, 2)) in collect_sorted_rows(
        summary_df
    )
    tables = Warehouse(spark, locations[1]).tables()
    assert_rows_equal(
        tables["traffic"].union(tables["geography"]),
        [(1, "Ads", 3), (2, "Feed", 2), (1, "NA", 4)],
    )
    assert sorted(
        row["headline"] for row in read_report(tmp_path / "reports", "headlines")
    ) == [
        "Ads traffic drives 100% of Tide Hour views",
        "Feed traffic drives 100% of all views",
        "NA accounts for 100% of attributable views",
    ]


def test_update_without_readable_exports_does_not_rewrite_outputs(
    spark, channels, tmp_path
):
    def get_output_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in (tmp_path / "out").rglob("*")}

    processed_dir = write_file_tree(
        tmp_path / "processed", {"1/traffic.csv": "Traffic source,Views\nAds,3\n"}
    )
    locations = (
        processed_dir,
        str(tmp_path / "out" / "warehouse"),
        str(tmp_path / "out" / "reports"),
    )
    refresh.run_campaign_review(spark, *locations)
    # Simulate a truncated export.
    mtimes_before = get_output_mtimes()
    raw_dir = write_file_tree(
        tmp_path / "raw", {"1/Traffic Source_Tides/a.csv": 'Views\n"cut'}
    )

    assert {
        row.action for row in update_channels(channels, raw_dir, *locations).collect()
    } == {"kept", "absent"}
    assert get_output_mtimes() == mtimes_before


def test_review_uses_display_names_and_resolves_warehouse_and_report_columns_separately(
    spark, channels, tmp_path
):
    files = {
        "1/traffic.csv": "Traffic source,Views\nAds,3\n",
        "1/geography.csv": "Geography,VIEWS,views\nna,1,20\n",
    }
    country_names_df = spark.createDataFrame(
        [("NA", "Namibia")], SCHEMAS["country_names"]
    )
    locations = (
        write_file_tree(tmp_path / "processed", files),
        str(tmp_path / "warehouse"),
        str(tmp_path),
    )
    review_df = refresh.run_campaign_review(
        spark, *locations, country_names=country_names_df, channels=channels
    )
    assert_rows_equal(
        review_df, [(1, "traffic", 1, "Ads", 3), (1, "countries", 1, "na", 20)]
    )
    assert [row["views"] for row in read_report(tmp_path, "top_countries")] == ["1"]
    assert {row["headline"] for row in read_report(tmp_path, "headlines")} == {
        "Ads traffic drives 100% of Tide Hour views",
        "Namibia accounts for 100% of attributable views",
    }


def test_check_inputs_logs_one_warning_per_issue(spark, channels, tmp_path):
    processed_dir = write_file_tree(
        tmp_path / "p",
        {"1/traffic.csv": 'Source,"Cli\ncks"\n', "1/dates.csv": 'date\n"cut'},
    )
    missing_exports_df = validate.check_inputs(
        channels,
        write_file_tree(tmp_path / "raw", RAW_EXPORTS),
        processed_dir,
        str(tmp_path),
    )
    warnings = [
        row.value for row in spark.read.text(str(tmp_path / "warnings")).collect()
    ]
    assert len(warnings) == missing_exports_df.count() + 9 == 15
    assert {
        'channel 1, traffic: found no column for views; tried ["views","view_count"], available ["Cli\\ncks","Source"]',
        "channel 1, dates: the processed file is broken",
        "channel 2, dates: the processed file is missing",
    } < set(warnings)


def test_refresh_can_skip_standardization(spark, channels, tmp_path):
    summary_df = refresh.full_refresh(
        channels,
        write_file_tree(tmp_path / "raw", RAW_EXPORTS),
        str(tmp_path),
        skip_standardize=True,
    )
    assert {(1, "dates", True, 3, 180), (1, "traffic", True, 2, None)} <= set(
        collect_sorted_rows(summary_df)
    )


def test_refresh_resumes_after_interruption(
    spark, channels, tmp_path, monkeypatch, caplog
):
    raw_dir = write_file_tree(tmp_path / "raw", RAW_EXPORTS)
    original_replace = Warehouse.replace

    def fail_after_first_table(warehouse, datasets):
        original_replace(warehouse, {"content": datasets["content"]})
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace", fail_after_first_table)
        refresh.full_refresh(channels, raw_dir, str(tmp_path), run_id="week-10")
    caplog.set_level("INFO", "viewledger")
    assert_rows_equal(
        refresh.full_refresh(channels, raw_dir, str(tmp_path), run_id="week-10"),
        EXPECTED_LOAD_SUMMARY,
    )
    assert "refresh: ingest is already done" in caplog.messages
    assert "refresh: load_records is already done" not in caplog.messages


def test_summaries_report_missing_kpis(spark, tmp_path):
    assert [
        row.line for row in document.network_kpi_lines(spark, str(tmp_path)).collect()
    ] == [KPIS_UNAVAILABLE]
    assert not document.write_summaries(spark, str(tmp_path))


def test_readable_datasets_are_registered_as_views(spark, channels, tmp_path):
    files = {
        "1/traffic.csv": "Views,Views\n3,4\n",
        "2/traffic.csv": 'Views\n"5',
        "3/traffic.csv": "Views\n6\n",
    }
    validate.register_datasets(channels, write_file_tree(tmp_path, files))
    assert_rows_equal(
        spark.sql(
            "SELECT channel_id, record_no, cells['Views'] FROM processed_traffic"
        ),
        [(1, 1, "3")],
    )


def test_clean_dates_writes_valid_records_with_other_cells(spark, tmp_path):
    processed_dir = write_file_tree(
        tmp_path / "p", {"1/dates.csv": 'DAY,Views\nTotal,9\n"Mar 4, 2024",9\n'}
    )
    validate.clean_dates(spark, processed_dir, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "date_records" / "outcome=kept"))
    assert_rows_equal(
        valid_df.select("record_no", "date", "cells.Views"),
        [(2, date(2024, 3, 4), "9")],
    )


def test_history_reports_skipped_snapshots(spark, tmp_path):
    raw_dir = write_file_tree(
        tmp_path / "raw",
        {
            **RAW_EXPORTS,
            "1/Geography_Tides/narrow.csv": "Date,Geography\n2024-03-04,NA\n",
        },
    )
    merged_df = history.merge_geography_snapshots(spark, raw_dir, str(tmp_path))
    assert_rows_equal(
        merged_df, [(1, date(2024, 3, 4), "NA", 4, "Geography_Tides", "sound.csv", 1)]
    )
    skipped_df = spark.read.parquet(str(tmp_path / "skipped_snapshots")).select(
        "file_name", "status"
    )
    assert_rows_equal(
        skipped_df, [("cut off.csv", "broken"), ("narrow.csv", "lacks_column")]
    )
