"""Tests for parsing, chunking and writing CSV files. All malformed inputs are synthetic."""

from __future__ import annotations

import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import get, lit, spark_partition_id

from tests.support import plain_files
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.made_up import NOON, append_rows, read_file_tree, write_file_tree
from viewledger.functions.csv_text import split_csv_file, split_file
from viewledger.operators import csv_files
from viewledger.sources.folders import read_processed, read_raw, write_processed

CSV_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            "a",
            "é",
            " ",
            "\\",
            ",",
            '"',
            '""',
            '",',
            '\n"',
            "\n",
            "\r\n",
            "\r",
            "\N{BYTE ORDER MARK}",
        ]
    )
).map("".join)


@settings(max_examples=1000, database=None, deadline=None)
@given(CSV_TEXT_STRATEGY)
def test_parsing_matches_reference_implementation(text):
    header, records = split_file(text.encode())
    padded = header and [
        [cell or None for cell in record] + [None] * (len(header) - len(record))
        for record in records
    ]
    assert (header, padded) == (plain_files.parse_csv(text) or (None, None))


@settings(max_examples=1000, database=None, deadline=None)
@given(CSV_TEXT_STRATEGY, st.integers(0, 12))
def test_chunks_preserve_records_and_are_malformed_only_if_file_is(text, chunk_bytes):
    header, records = split_file(text.encode())
    chunks = [
        split_file(chunk)
        for chunk in split_csv_file(io.BytesIO(text.encode()), chunk_bytes)
    ]
    if header is None:
        assert (None, None) in chunks
    else:
        assert all(chunk_header == header for chunk_header, _ in chunks)
        assert [
            record for _, chunk_records in chunks for record in chunk_records
        ] == records


@pytest.mark.parametrize(
    "content",
    [b"", b"\n\n", b'a\n"open', b'a\nx"y"', b'a\n"x"y', b"a\n1,2", b"a\n\xe9"],
)
def test_rejects_malformed_files(content):
    assert split_file(content) == (None, None)


def test_bare_carriage_return_is_not_a_line_terminator():
    assert split_file(b"a,b\r\nx\ry,1\r\r\n") == (["a", "b"], [["x\ry", "1\r"]])


def test_parses_very_long_cells():
    assert split_file(b"a\n" + b"x" * 500_000) == (["a"], [["x" * 500_000]])


def test_large_file_is_split_across_partitions_and_validated_at_file_level(
    spark, set_conf, tmp_path
):
    set_conf(csv_files.PIECE_BYTES_SETTING, 500)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    body = "number,day,count\n" + "".join(
        f'{record_no},"Mar 4,\n2024",1\n' for record_no in range(1, 500)
    )
    files = {
        "1/dates.csv": body + "500,2024-03-04,n/a\n",
        "2/dates.csv": body + "one,cell,too,many\n",
    }
    chunks_df = csv_files.open_processed(spark, write_file_tree(tmp_path, files))

    records_df = csv_files.records(chunks_df, "channel_id")
    assert_rows_equal(
        records_df.select("channel_id", "record_no", get("cells", 0)),
        ((1, n, str(n)) for n in range(1, 501)),
    )
    assert records_df.select(spark_partition_id()).distinct().count() > 1
    number_pos, day_pos, count_pos = map(lit, (1, 2, 3))
    checks = (
        csv_files.is_numeric(number_pos),
        csv_files.column_has("iso_day", day_pos),
        csv_files.is_numeric(count_pos),
    )
    assert_rows_equal(
        chunks_df.filter("channel_id = 1").select("record_count", *checks).distinct(),
        [(500, True, True, False)],
    )
    assert_rows_equal(
        chunks_df.filter("channel_id = 2").select(csv_files.is_broken()).distinct(),
        [(True,)],
    )


@pytest.mark.parametrize("piece_bytes", [5, 1000])
def test_read_write_round_trip_preserves_files(spark, set_conf, tmp_path, piece_bytes):
    set_conf(csv_files.PIECE_BYTES_SETTING, piece_bytes)
    files = {
        "1/content.csv": 'a,"b,c",a\n" ""x"" ",back\\,NA\n"two\r\nlines",,😀\n short \n',
        "1/dates.csv": 'only\n""\nx\n',
        "2/traffic.csv": "header,only\n",
    }
    source = write_file_tree(tmp_path / "in", files)
    for location in ("tree", "packed.parquet", "unpacked"):
        chunks_df = csv_files.open_processed(spark, source)
        write_processed(
            chunks_df.select(*csv_files.FILE_KEY, *csv_files.to_csv_text()),
            source := str(tmp_path / location),
        )
    assert (
        read_file_tree(tmp_path / "tree")
        == read_file_tree(tmp_path / "unpacked")
        == files
    )
    assert (
        read_processed(spark, str(tmp_path / "packed.parquet")).count() > len(files)
    ) == (piece_bytes == 5)


def test_rejects_write_to_externally_created_parquet_table(spark, tmp_path):
    append_rows(tmp_path, "processed_files", [{"dataset": "dates", "body": "date\n"}])
    location = str(tmp_path / "processed_files.parquet")
    chunks_df = csv_files.open_processed(spark, location)
    with pytest.raises(ValueError, match="give a new location"):
        write_processed(
            chunks_df.select(*csv_files.FILE_KEY, *csv_files.to_csv_text()), location
        )


def test_lists_empty_files_and_special_character_names_in_channel_folders_only(
    spark, tmp_path
):
    files = [
        "7/Date_é [1]/100% a+b.csv",
        "7/Date_é [1]/_hidden.csv",
        "7/loose.csv",
        "notes/x/y.csv",
        "07/x/y.csv",
    ]
    raw_df = read_raw(
        spark, write_file_tree(tmp_path / "raw {2024} 50%", dict.fromkeys(files, ""))
    )
    first, second = collect_sorted_rows(
        raw_df.select("channel_id", "folder", "file_name", "modified_at")
    )
    assert first == (7, "Date_é [1]", "100% a+b.csv", NOON.replace(tzinfo=None))
    assert second[2] == "_hidden.csv"


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_processed(spark, str(tmp_path / "mistyped"))
