"""CSV parsing and serialization.

Spark's CSV reader takes one schema per scan, binds it by position and silently repairs malformed
quoting. Export headers vary between files, and a malformed file must be rejected in full, so tasks
parse them with Python's ``csv`` module. Type conversion is left to Spark.
"""

from __future__ import annotations

import csv
import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    nullif,
    nullifzero,
    replace,
    transform,
    try_element_at,
    when,
)

# Quotes must either enclose an entire field or be escaped by doubling inside a quoted field.
_VALID_QUOTING_PATTERN = re.compile(
    r'[^"]*+(?:(?<![^,\n])(?:"[^"]*+")++(?![^,\r\n])[^"]*+)*+'
)

# The csv module treats a bare carriage return as a line ending, so mask it with a surrogate that cannot occur in UTF-8.
_LONE_RETURN = re.compile(r"\r(?!\n)")
_STAND_IN = "\ud800"


def split_file(content: bytes) -> tuple[list[str], list[list[str]]] | tuple[None, None]:
    """Parse a CSV file into its header and records, skipping empty lines. Return ``(None, None)`` if malformed.

    A file is malformed if it has invalid UTF-8, no header, an unclosed or misplaced quote, or a record
    with more fields than the header.
    """
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    try:
        text, bare_cr_count = _LONE_RETURN.subn(
            _STAND_IN, content.removeprefix(BOM_UTF8).decode()
        )
        rows = filter(None, csv.reader(io.StringIO(text)))
        if bare_cr_count:
            rows = ([cell.replace(_STAND_IN, "\r") for cell in row] for row in rows)
        header, *records = rows
    except (ValueError, csv.Error):
        return None, None
    is_valid = _VALID_QUOTING_PATTERN.fullmatch(text) and max(
        map(len, records), default=0
    ) <= len(header)
    return (header, records) if is_valid else (None, None)


def split_csv_file(stream: BinaryIO, chunk_size: int) -> Iterator[bytes]:
    """Split a CSV file into one or more chunks of about ``chunk_size`` bytes, repeating the header in each.

    On an unclosed quote, yield an empty chunk in place of the remainder so the file is still detected as malformed.
    """
    stream.seek(len(BOM_UTF8) if stream.read(len(BOM_UTF8)) == BOM_UTF8 else 0)
    try:
        header = _read_to_record_boundary(stream, 0)
        while header in (b"\n", b"\r\n"):
            header = _read_to_record_boundary(stream, 0)
        yield BOM_UTF8 + header + _read_to_record_boundary(stream, chunk_size)
        while records := _read_to_record_boundary(stream, chunk_size):
            yield BOM_UTF8 + header + records
    except EOFError:
        yield b""


def cell_at(record: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the position is null or the field is empty or missing."""
    return nullif(try_element_at(record, position), lit(""))


def position_of(values: Column, value: Column | str | bool) -> Column:
    """Return the 1-based position of a value's first occurrence in an array, or null if not found."""
    return nullifzero(array_position(values, value)).cast("int")


def record_to_map(header: Column, record: Column) -> Column:
    """Convert a record to a map from column name to value. Duplicate column names use the first occurrence."""
    names = array_distinct(header)
    return map_from_arrays(
        names, transform(names, lambda name: cell_at(record, position_of(header, name)))
    )


def format_csv_records(records: Column) -> Column:
    """Serialize an array of records as CSV. A lone empty field is quoted so it is not read as an empty line."""
    lines = transform(
        records, lambda record: array_join(transform(record, _quote_if_needed), ",", "")
    )
    return concat_ws(
        "\n",
        transform(lines, lambda line: when(line == "", '""').otherwise(line)),
        lit(""),
    )


def _quote_if_needed(text: Column) -> Column:
    needs_quoting = text.startswith(BOM_UTF8.decode())
    for special_char in ',"\r\n':
        needs_quoting |= text.contains(special_char)
    return when(
        needs_quoting, concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    ).otherwise(text)


def _read_to_record_boundary(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes, then continue to the next record boundary."""
    chunk = stream.read(size)
    quote_count, extra_bytes = chunk.count(b'"'), 0
    for line in stream:
        quote_count = quote_count + line.count(b'"')
        extra_bytes = extra_bytes + len(line)
        if quote_count % 2 == 0:
            break
    if quote_count % 2:
        raise EOFError("the file ends inside quotes")
    stream.seek(-extra_bytes, io.SEEK_CUR)
    return chunk + stream.read(extra_bytes)
