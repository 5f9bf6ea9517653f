"""Passage deduplication using sliding windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from viewledger.llm.corpus import nest_input_columns, document_key, unnest_input_columns
from viewledger.llm.skew import HotKeys
from viewledger.llm.spans import let
from viewledger.sources.storage import materialize

_TRIM_CHARS = " \t\r\x0b\x0c"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove the lines covered by duplicate windows from ``text``, preserving all rows.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace. Every occurrence after
    the first, ordered by ``doc_id`` and then position, is a duplicate, even within the same document. The covered
    lines are merged into ``removed``, an array of zero-based, half-open (start, end) line ranges.
    ``n_lines`` is the original line count and ``n_removed`` is the number of lines removed.

    Null texts, empty texts and texts shorter than a window are unchanged; long texts are not truncated. Null ids sort
    last, and texts sharing an id are ordered by hash. Duplicate rows count as one document and get the same result.
    Other columns pass through unless they share an output column's name. Empty input gives an empty result.
    """
    hashed_docs = materialize(
        docs.select(
            document_key().alias("document"),
            _hash_line_windows(window_lines).alias("windows"),
        )
    )
    windows = hashed_docs.select("document", inline("windows"))
    position = struct("document", "start")
    duplicate_windows = materialize(
        windows.groupBy("window")
        .agg(F.min(position).alias("first"), count("*").alias("times"))
        .filter("times > 1")
    )
    removal_ranges = (
        HotKeys(duplicate_windows, "window", "times")
        .join(windows, duplicate_windows, position)
        .filter(position != col("first"))
        .groupBy("document")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("covered"))
        .select("document", _merge_ranges(col("covered")).alias("removed"))
    )
    duplicate_docs = materialize(
        hashed_docs.groupBy("document")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined_df = HotKeys(duplicate_docs, "document", "copies").join(
        nest_input_columns(docs, document=document_key()),
        removal_ranges,
        lit(0),
        "left",
    )

    lines = split("row.text", "\n")
    removed = coalesce("removed", array())
    return unnest_input_columns(
        joined_df,
        text=when(size(removed) == 0, col("row.text")).otherwise(
            let(lines, lambda x: _remove_line_ranges(x, removed))
        ),
        n_lines=when(col("row.text") != "", size(lines)).otherwise(0),
        n_removed=aggregate(
            removed, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ),
        removed=removed,
    )


def _hash_line_windows(window_lines: int) -> Column:
    """Return a 128-bit hash and a line range for each sliding window in ``text``."""

    def to_numbered_line(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"), btrim(line, lit(_TRIM_CHARS)).alias("content")
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(offset: Column) -> Column:
            contents = [lines[offset + i]["content"] for i in range(window_lines)]
            digest = struct(
                xxhash64(*contents).alias("high"),
                xxhash64(lit(1), *contents).alias("low"),
            )
            first_line = lines[offset]["number"]
            last_line = lines[offset + window_lines - 1]["number"]
            return struct(
                digest.alias("window"),
                first_line.alias("start"),
                (last_line + 1).alias("end"),
            )

        max_offset = size(lines) - window_lines
        return when(
            max_offset >= 0, transform(sequence(lit(0), max_offset), hash_window)
        )

    return let(
        F.filter(
            transform(split("text", "\n"), to_numbered_line),
            lambda line: line["content"] != "",
        ),
        build_windows,
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""
    first_ranges = F.filter(
        ranges, lambda x, i: (i == 0) | (get(ranges, i - 1)["end"] < x["start"])
    )
    last_ranges = F.filter(
        ranges,
        lambda x, i: (i == size(ranges) - 1) | (x["end"] < get(ranges, i + 1)["start"]),
    )
    return zip_with(
        first_ranges,
        last_ranges,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_line_ranges(lines: Column, ranges: Column) -> Column:
    starts = array_prepend(ranges["end"], 0)
    ends = array_append(ranges["start"], size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")
