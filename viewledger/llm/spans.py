"""Column expressions that find and replace text spans in time nearly linear in the text length.

A span is a struct whose ``start`` (inclusive) and ``end`` (exclusive) are 0-based code point offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    coalesce,
    concat,
    element_at,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often the lambdas in ``body`` use it."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers with a stride-doubling scan."""

    def get_strides(size: Column) -> Column:
        return transform(
            sequence(lit(0), floor(log2(size + 1))),
            lambda power: F.pow(2, power).cast("int"),
        )

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values, lambda array: aggregate(get_strides(F.size(array)), array, scan_step)
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with their ``value``. Matches must never be empty."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: F.length(gap) + F.length(value))
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span, width)``. Spans must be sorted by start.

    ``width`` is the number of code points not covered by an earlier span. Spans with no such code points are skipped.
    """

    def rebuild_text(chunks: Column, max_ends: Column) -> Column:
        # The cost of a substring grows with its offset, so extract it from only the chunks that contain it.
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            covering_chunks = F.slice(
                chunks,
                (start / _CHUNK_SIZE).cast("int") + 1,
                (length / _CHUNK_SIZE).cast("int") + 2,
            )
            return substr(
                array_join(covering_chunks, ""), start % _CHUNK_SIZE + 1, length
            )

        def build_segment(span: Column, i: Column) -> Column:
            width = span["end"] - greatest(span["start"], max_ends[i])
            return when(
                width > 0,
                concat(
                    slice_text(max_ends[i], span["start"]), replacement(span, width)
                ),
            )

        suffix = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0),
        lambda chunks: let(
            prefix_scan(array_prepend(spans["end"], 0), greatest),
            lambda max_ends: rebuild_text(chunks, max_ends),
        ),
    )
