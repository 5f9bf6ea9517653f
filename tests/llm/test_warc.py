"""Tests for WARC round trips, and for index lookups against a full key scan."""

import gzip
import json
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    generate_text,
    run_duckdb_query,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from viewledger.llm import capture_index, queries, warc_records
from viewledger.llm.warc import WebArchive

PAGES_SCHEMA = "page_id long, url string, html string"
SAMPLE_PAGES = [
    (
        n,
        f"https://{'abc'[n % 3]}.example.org/{n % 3 and n}",
        generate_text(n % 5 and n, 200),
    )
    for n in range(600)
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    archive = WebArchive(spark, str(archive_dir))
    archive.write(
        table(spark, SAMPLE_PAGES, PAGES_SCHEMA), file_bytes=50_000, block_lines=16
    )
    return archive, archive_dir


def test_sample_matches_duckdb(spark, sample):
    assert_rows_equal(
        queries.archived_pages(spark, sample),
        run_duckdb_query("archived_pages", pages=f"{sample}/pages.parquet"),
    )


def test_edge_case_rows_match_duckdb(spark, folder_of):
    shared_html = "é" * 500
    small_html = "é" * 499 + "x"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "no url\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (None, None, "x"),
    ]
    rows += [
        (4, "http://a/", shared_html),
        (None, "http://a/", shared_html),
        (6, "http://😀/ü", shared_html),
        (6, "http://b", shared_html),
    ]
    rows += [
        (7, "http://a/ ", small_html),
        (8, "http://a/" + "x" * 5000, small_html),
        (9, "http://a/", generate_text(9, 900_000)),
    ]
    pages_df = table(spark, rows + rows[:5], PAGES_SCHEMA)
    actual_df = queries.archived_pages(
        spark, folder_of(pages=with_conflicting_columns(pages_df))
    )
    assert_rows_equal(
        actual_df, run_duckdb_query("archived_pages", pages=pages_df.toArrow())
    )


def test_warc_files_contain_only_complete_records(archived):
    files = list((archived[1] / "warc").iterdir())
    records = []
    for file in files:
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            records.append(
                dict(re.findall(r"(?m)^([\w-]+): ([^\r]*)", header.decode()))
            )
            length = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (
        len(files) > 5
        and len(records_by_id) == len(SAMPLE_PAGES) + len(files)
        and len(revisits) == 119
    )
    assert {
        records_by_id[revisit["WARC-Refers-To"]]["Page-ID"] for revisit in revisits
    } == {"595"}


def test_url_and_prefix_lookups_return_all_captures(spark, archived):
    urls = [
        ("HTTP://A.example.org:80/0#top",),
        ("https://a.example.org/0",),
        (SAMPLE_PAGES[1][1],),
        ("http://unknown/",),
    ]
    actual_df = (
        archived[0]
        .read(table(spark, urls, "url string"))
        .select("page_id", "url", col("payload").cast("string"))
    )
    assert_rows_equal(
        actual_df, [page for page in SAMPLE_PAGES if page[0] % 3 == 0 or page[0] == 1]
    )
    actual_df = archived[0].read_prefixes(
        table(spark, [("org,example,c)/1",)], "prefix string")
    )
    assert_rows_equal(
        actual_df.select("url"),
        [(url,) for _, url, _ in SAMPLE_PAGES if "c.example.org/1" in url],
    )


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(table(spark, SAMPLE_PAGES, PAGES_SCHEMA), block_lines=16)
    # Deliberately zero out all but one block in each index segment.
    for index_path in (tmp_path / "index").glob("*.idx"):
        cdx_path, (_, offset, length) = (
            index_path.with_suffix(".cdx.gz"),
            json.loads(index_path.read_text())[3],
        )
        content = cdx_path.read_bytes()
        line = (
            gzip.decompress(content[offset : offset + length]).decode().splitlines()[8]
        )
        if line.startswith("org,example,c)"):
            page_id = json.loads(line.split(" ", 1)[1])["page_id"]
        cdx_path.write_bytes(
            (bytes(offset) + content[offset : offset + length]).ljust(
                len(content), b"\0"
            )
        )
    assert_rows_equal(
        archive.read(table(spark, [SAMPLE_PAGES[page_id]], PAGES_SCHEMA)).select(
            "page_id"
        ),
        [(page_id,)],
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user:x@Blog.Example.com:443/A?b=c d#e": "com,example,blog)/A?b=c%20d",
        "example.com:8080?q": "com,example:8080)/?q",
        None: ")/",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", capture_index.url_key(col("url"))).collect())
        == expected_keys
    )


def test_rejects_truncated_record():
    record = gzip.decompress(
        warc_records.build_page_record(
            1, "http://a/", b"payload", "2024-01-01T00:00:00Z", None
        )
    )
    with pytest.raises(ValueError, match="whole"):
        warc_records.parse_record(gzip.compress(record[:-6]))


def test_empty_table(spark, folder_of):
    assert (
        queries.archived_pages(
            spark, folder_of(pages=table(spark, [], PAGES_SCHEMA))
        ).collect()
        == []
    )
