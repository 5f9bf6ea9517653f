"""A web archive of WARC files with payload deduplication and an index for record lookup by URL.

Tasks read and write through Arrow filesystems. Each task attempt writes to unique file names, and only files from
successful attempts are indexed, so a lost executor leaves at worst an orphaned file.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    from_json,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewledger.llm import capture_index, warc_records
from viewledger.llm.skew import HotKeys
from viewledger.session import get_parallelism
from viewledger.sources.folders import resolve_arrow_path
from viewledger.sources.storage import join_path, materialize, qualify_path

_LOCATION_SCHEMA = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = f"page_id long, record {_LOCATION_SCHEMA}, payload {_LOCATION_SCHEMA}"
_WRITE_RESULT_SCHEMA = f"page_id long, key string, content binary, is_revisit boolean, record {_LOCATION_SCHEMA}"
_READ_RESULT_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_BATCH_BYTES = 1 << 22
_RANGE_BYTES = 1 << 18


class WebArchive:
    """An archive stored as ``<folder>/warc/*.warc.gz``, with its index in ``<folder>/index``."""

    def __init__(self, spark: SparkSession, folder: str):
        folder = qualify_path(spark, folder)
        self._files = join_path(folder, "warc")
        self._index = join_path(folder, "index")

    def write(
        self,
        pages: DataFrame,
        min_dedup_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        block_lines: int = 1000,
        captured_at: datetime | None = None,
    ) -> None:
        """Write a new archive with one untruncated UTF-8 record per row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the largest id becomes a
        response record and the others become revisit records. Rows tied for that id are all responses, and null ids
        sort first. Null html becomes an empty payload, and a null URL becomes ``about:blank``. Extra columns are
        ignored. Empty input produces an empty archive.
        """
        payload = coalesce("html", lit("")).cast("binary")
        rows = pages.select(
            col("page_id").cast("long"), "url", payload.alias("payload")
        )
        rows = rows.withColumn("content", unhex(sha2("payload", 256)))
        duplicates = materialize(
            rows.select(
                "content",
                F.length("payload").alias("bytes"),
                struct("page_id", "url").alias("page"),
            )
            .groupBy("content", "bytes")
            .agg(F.max("page").alias("original"), count("*").alias("pages"))
            .where("pages > 1")
        )
        hot_keys = HotKeys(duplicates, "content", "pages")
        originals = duplicates.where(col("bytes") >= min_dedup_bytes).select(
            "content", "original"
        )
        is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
        records = hot_keys.join(rows, originals, "page_id", "left").withColumns(
            {
                "original": when(is_revisit, col("original")),
                "key": capture_index.url_key(col("url")),
            }
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        written = materialize(_write_records(records, self._files, date, file_bytes))

        responses = written.where("NOT is_revisit")
        payload_locations = responses.groupBy("content").agg(
            F.min("record").alias("payload")
        )
        revisits = hot_keys.join(
            written.where("is_revisit"), payload_locations, "record"
        )
        captures = revisits.unionByName(responses, allowMissingColumns=True)
        captures = captures.select(
            "key", struct("page_id", "record", "payload").alias("capture")
        )
        capture_index.write_index(captures, self._index, block_lines)

    def read(self, urls: DataFrame) -> DataFrame:
        """Read the records whose URL key matches that of any input ``url``, returning each record once.

        Returns ``page_id``, ``url`` (percent-encoded), ``record_type`` and the full ``payload``. For a revisit, the
        payload is read from the original response, and ``refers_to`` is that response's page id.
        """
        return self._fetch(urls.select(*capture_index.exact_key_range(col("url"))))

    def read_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """Like ``read``, but return the records whose key starts with any input ``prefix``."""
        return self._fetch(
            prefixes.select(*capture_index.prefix_key_range(col("prefix")))
        )

    def _fetch(self, key_ranges: DataFrame) -> DataFrame:
        captures = capture_index.look_up(key_ranges, self._index).select(
            from_json("capture", _CAPTURE_SCHEMA).alias("capture")
        )
        # Index entries are far smaller than their records, so Spark must not choose the partition count by size.
        offset_bucket = floor(col("record.offset") / _RANGE_BYTES)
        partitioned = captures.select("capture.*").repartition(
            get_parallelism(key_ranges.sparkSession), "record.file", offset_bucket
        )
        return _read_records(partitioned.sortWithinPartitions("record"), self._files)


def _write_records(
    records: DataFrame, folder: str, date: str, file_bytes: int
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_WRITE_RESULT_SCHEMA))

    def write_files(pages: Iterator[dict]) -> Iterator[dict]:
        filesystem, path = resolve_arrow_path(folder)
        for first_page in pages:
            name = f"{uuid.uuid4().hex}.warc.gz"
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{name}", compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                offset = stream.write(warc_records.build_info_record(name, date))
                for page in itertools.chain([first_page], pages):
                    payload, original = page.pop("payload"), page["original"]
                    member = warc_records.build_page_record(
                        page["page_id"], page["url"], payload, date, original
                    )
                    length = stream.write(member)
                    yield page | {
                        "is_revisit": bool(original),
                        "record": (name, offset, length),
                    }
                    if (offset := offset + length) >= file_bytes:
                        break

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = write_files(page for batch in batches for page in batch.to_pylist())
        while rows := list(itertools.islice(captures, 10_000)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return records.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)


def _read_records(captures: DataFrame, folder: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_READ_RESULT_SCHEMA))

    def iter_records(capture_rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, path = resolve_arrow_path(folder)
        cached_location = response = None
        for name, file_captures in itertools.groupby(
            capture_rows, key=lambda capture: capture["record"]["file"]
        ):
            with filesystem.open_input_file(f"{path}/{name}") as file:
                for capture in file_captures:
                    record, payload_location = (
                        _read_record_at(file, capture["record"]),
                        capture["payload"],
                    )
                    if payload_location and payload_location != cached_location:
                        with filesystem.open_input_file(
                            f"{path}/{payload_location['file']}"
                        ) as payload_file:
                            cached_location, response = (
                                payload_location,
                                _read_record_at(payload_file, payload_location),
                            )
                    yield {
                        "page_id": _get_page_id(record),
                        "url": record.fields["WARC-Target-URI"],
                        "record_type": record.fields["WARC-Type"],
                        "refers_to": (
                            _get_page_id(response) if payload_location else None
                        ),
                        "payload": (response if payload_location else record).payload,
                    }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in iter_records(
            capture for batch in batches for capture in batch.to_pylist()
        ):
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes + len(row["payload"]) + len(row["url"])
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return captures.mapInArrow(read_partition, _READ_RESULT_SCHEMA)


def _read_record_at(file: pa.NativeFile, location: dict) -> warc_records.Record:
    return warc_records.parse_record(
        file.read_at(location["length"], location["offset"])
    )


def _get_page_id(record: warc_records.Record) -> int | None:
    return int(record.fields["Page-ID"]) if "Page-ID" in record.fields else None
