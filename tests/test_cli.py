"""Tests for the CLI and the checkpoint and scratch directories that hold intermediate results."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_rows_equal, run_duckdb_query
from tests.support.made_up import write_file_tree
from viewledger.cli import main
from viewledger.sources import storage


def test_pipeline_steps_run_individually_with_csv_lookup_tables(
    spark, tmp_path, capsys
):
    files = {
        "channels.csv": "channel_id,handle,channel_name\n1,Tides,Tide Hour\n",
        "rules.csv": "priority,stage,dataset,target,header\n1,standardize,geography,views,Plays\n",
        "countries.csv": "code,country_name\nNA,Namibia\n",
        "raw/1/Geography_Tides/export.csv": "Geography,Plays\nNA,93\nIN,7\n",
    }
    root = write_file_tree(tmp_path, files)
    for command in (
        "ingest --channels {0}/channels.csv --raw {0}/raw --processed {0}/processed",
        "standardize --processed {0}/processed --rules {0}/rules.csv",
        "load --processed {0}/processed --warehouse {0}/warehouse",
        "analyze --processed {0}/processed --reports {0}/reports --country-names {0}/countries.csv",
        "document --processed {0}/processed --reports {0}/reports",
    ):
        main([arg.format(root) for arg in command.split()])
    assert "Namibia accounts for 93%" in (
        tmp_path / "reports" / "summaries" / "1.md"
    ).read_text(encoding="utf-8")

    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT sum(views) AS sum FROM geography",
            "--warehouse",
            f"{root}/warehouse",
        ]
    )
    assert "|100|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "query"),
    [
        ("query top_countries", "top_countries"),
        ("reload --warehouse {}", "reload_warehouse_tables"),
        ("check-rows --quarantine {}", "daily_row_quality"),
        ("network-kpis --reports {}", "kpi_summary_lines"),
        ("merge-content --output {} --delivery 1", "upsert_restated_content"),
        (
            "stream weekly-countries --output {} --batch-bytes 1000000",
            "stream_weekly_country_views",
        ),
    ],
)
def test_daily_table_commands_save_expected_results(
    spark, folders, tmp_path, command, query
):
    args = [arg.format(tmp_path / "job") for arg in command.split()]
    main([*args, "--tables", folders["awkward"], "--save", str(tmp_path / "result")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        run_duckdb_query(query, folders["awkward"]),
    )


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            "refresh --channels {0}/channels.parquet --raw {0}/export_files.parquet --output {1}",
            "reports/kpis",
        ),
        (
            "review --processed {0}/processed_files.parquet --warehouse {1}/warehouse --reports {1}",
            "kpi_lines",
        ),
        (
            "audit-cells --processed {0}/processed_files.parquet --quarantine {1}",
            "rejected_cells",
        ),
        (
            "clean-dates --processed {0}/processed_files.parquet --output {1}",
            "date_records",
        ),
        (
            "merge-snapshots --raw {0}/export_files.parquet --output {1}",
            "geography_history",
        ),
        ("refresh-traffic --tables {0} --output {1}", "traffic_summary"),
    ],
)
def test_commands_write_to_specified_output_path(
    spark, folders, tmp_path, command, written
):
    main([arg.format(folders["awkward"], tmp_path) for arg in command.split()])
    assert any((tmp_path / written).rglob("part-*"))


def test_scratch_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with storage.scratch_folder(spark) as scratch_dir:
        assert Path(scratch_dir).parent == checkpoint_dir and Path(scratch_dir).is_dir()
    assert checkpoint_dir.is_dir() and not Path(scratch_dir).exists()


def test_unset_checkpoint_dir_falls_back_in_local_mode_and_raises_on_cluster(
    spark, set_conf, tmp_path
):
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            conf={},
            sparkContext=context,
            _jvm=spark._jvm,
            _jsparkSession=spark._jsparkSession,
        )

    set_conf("hadoop.tmp.dir", tmp_path)
    assert storage.get_checkpoint_dir(make_stub_session("local[2]")).startswith(
        f"file:{tmp_path}/viewledger-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_stub_session("yarn"))
