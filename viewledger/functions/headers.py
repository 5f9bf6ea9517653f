"""Find columns in a file header (an array of names). Positions are 1-based, or null if there is no match."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    from_json,
    get,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    transform,
    try_element_at,
)

# Shorter names, such as 'id' or '#', would produce too many false substring matches.
MIN_PARTIAL_MATCH_LENGTH = 3

_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]+"


def lookup_dataset_settings(settings: Mapping[str, Mapping], value_type: str) -> Column:
    """Return the settings map for each row's ``dataset``, or null. ``settings`` is a literal in the query plan."""
    settings_by_dataset = from_json(
        lit(json.dumps(settings)), f"map<string, map<string, {value_type}>>"
    )
    return try_element_at(settings_by_dataset, col("dataset"))


def normalize_column_name(name: str) -> str:
    """Lowercase a name and keep only ASCII letters and digits, so that 'Video  ID' matches 'video_id'."""
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "", name.lower())


def normalize_header(header: Column) -> Column:
    """Normalize every name in a header using the same rules as ``normalize_column_name``."""
    return transform(
        header, lambda name: regexp_replace(lower(name), _NON_ALPHANUMERIC_PATTERN, "")
    )


def find_exact_match(header: Column, candidates: Column) -> Column:
    """Return the leftmost position of the first candidate name that appears in the header."""
    return _first_match_position(
        transform(candidates, lambda candidate: array_position(header, candidate))
    )


def find_partial_match(header: Column, candidates: Column) -> Column:
    """Like ``find_exact_match``, but match when either name is a substring of the other."""

    def is_partial_match(name: Column, candidate: Column) -> Column:
        meets_min_length = (
            least(length(name), length(candidate)) >= MIN_PARTIAL_MATCH_LENGTH
        )
        return (name.contains(candidate) | candidate.contains(name)) & meets_min_length

    def find_position(candidate: Column) -> Column:
        return array_position(
            transform(header, lambda name: is_partial_match(name, candidate)), True
        )

    return _first_match_position(transform(candidates, find_position))


def _first_match_position(positions: Column) -> Column:
    return get(array_remove(positions, 0), 0).cast("int")
