"""Parse numbers, dates and durations from strings. Invalid input returns null instead of raising.

Spark's built-in casts are too permissive for exports ('4d' casts to a double, '2024-3' to a date), so
each parser validates the format first. None of them depends on the session time zone,
parser policy or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    find_in_set,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    when,
)

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_WHOLE_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.0+)? *\z"
_STRICT_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DASHED_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_SLASHED_OR_COMPACT_DATE_PATTERN = r"\A(?!0000)([0-9]{4})(/?)([0-9]{2})\2([0-9]{2})\z"
_MONTH_NAME_DATE_PATTERN = r"\A[A-Za-z]{3} [0-9]{1,2}, (?!0000)[0-9]{4}\z"
_DURATION_PATTERN = r"\A[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]\z"
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), value)


def number(text: Column) -> Column:
    """Parse a finite double, allowing an optional sign, fraction, exponent and surrounding spaces."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def integer(text: Column) -> Column:
    """Parse an integer literal as a bigint. Accepts '12' but not '12.0'."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def has_fraction(text: Column) -> Column:
    """Return whether a numeric string has a non-zero fractional part.

    Inspects the digits to avoid floating-point rounding: the last non-zero digit must be to the right
    of the decimal point after applying the exponent.
    """
    digits = regexp_replace(text, r"[eE].*|[^0-9]", "")
    last_nonzero_position = length(regexp_replace(digits, r"(?<!0)0++\z", ""))
    integer_length = length(regexp_extract(text, r"[0-9]+", 0))
    exponent = get(split(text, "[eE]"), 1).try_cast("double")
    return (last_nonzero_position > 0) & (
        last_nonzero_position - integer_length > coalesce(exponent, lit(0.0))
    )


def whole_number(text: Column) -> Column:
    """Parse an integer-valued number as a bigint. Accepts '12.0' and '1e3' but not '2.5'."""
    scientific_value = when(text.try_cast("double") == 0, lit(0)).otherwise(
        text.try_cast("decimal(20,0)").try_cast("bigint")
    )
    return when(
        text.rlike(_WHOLE_NUMBER_PATTERN),
        substring_index(text, ".", 1).try_cast("bigint"),
    ).when(text.rlike(_NUMBER_PATTERN) & ~has_fraction(text), scientific_value)


def exact_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return when(text.rlike(_STRICT_DATE_PATTERN), text.try_cast("date"))


def iso_day(text: Column) -> Column:
    """Parse a date formatted as yyyy-MM-dd (ignoring a trailing time), yyyy/MM/dd or yyyyMMdd."""
    normalized = when(text.rlike(_DASHED_DATE_PATTERN), text).when(
        text.rlike(_SLASHED_OR_COMPACT_DATE_PATTERN),
        regexp_replace(text, _SLASHED_OR_COMPACT_DATE_PATTERN, "$1-$3-$4"),
    )
    return normalized.try_cast("date")


def named_day(text: Column) -> Column:
    """Parse a date with a case-insensitive English month abbreviation, such as 'Mar 4, 2024'."""
    month = find_in_set(lower(substring(text, 1, 3)), lit(_MONTHS)).cast("string")
    day = substring_index(substring(text, 5, 2), ",", 1)
    normalized = concat_ws("-", substring(text, -4, 4), month, day)
    return when(text.rlike(_MONTH_NAME_DATE_PATTERN), normalized.try_cast("date"))


def parse_date_cell(text: Column, column_has_iso: Column) -> Column:
    """Parse a value from a file's date column. Month names are accepted only if the column has no ISO dates."""
    return when(column_has_iso, iso_day(text)).otherwise(named_day(text))


def clock_seconds(text: Column) -> Column:
    """Convert an H:MM:SS duration to seconds."""
    hours, minutes, seconds = (
        part.cast("int")
        for part in (
            substring_index(text, ":", 1),
            substring(text, -5, 2),
            substring(text, -2, 2),
        )
    )
    return when(text.rlike(_DURATION_PATTERN), hours * 3600 + minutes * 60 + seconds)
