"""Text formatting for chart labels and headlines. Numbers are rounded half-even based on their exact value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    dayofmonth,
    floor,
    format_number,
    format_string,
    instr,
    lit,
    monthname,
    regexp_replace,
    rint,
    substr,
    when,
    year,
)

# The characters with Unicode's White_Space property.
_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Capture the preceding character: Java's lookbehind sees only half of a surrogate pair (letters above U+FFFF).
_AI_WORD_PATTERN = r"(\A|[^\p{L}\p{N}_])Ai(?![\p{L}\p{N}_])"


def format_thousands(count: Column) -> Column:
    """Format a number with thousands separators and no decimals."""
    return format_number(count, 0)


def value_label(value: Column) -> Column:
    """Format a bar label: '1,234' for values >= 1000, otherwise '12' for integers and '12.5' for non-integers."""
    return (
        when(value >= 1000, format_thousands(value))
        .when(value == floor(value), floor(value).cast("string"))
        .otherwise(format_number(value, 1))
    )


def percent_label(share: Column) -> Column:
    """Format a share as an integer percentage, such as '23%'."""
    return concat(rint(share * 100).cast("decimal(38,0)").cast("string"), lit("%"))


def day_label(day: Column) -> Column:
    """Format a date as a label, such as 'Mar 04, 2024'."""
    return concat(
        monthname(day), format_string(" %02d, %04d", dayofmonth(day), year(day))
    )


def capitalize_acronyms(title: Column) -> Column:
    """Replace the word 'Ai' with 'AI' in a title."""
    return regexp_replace(title, _AI_WORD_PATTERN, "$1AI")


def extract_subject(title: Column) -> Column:
    """Return the text after the first colon, as in 'Show | Episode 3: Subject', or the full title if it has none."""
    return substr(title, instr(title, ":") + 1)


def short_title(title: Column) -> Column:
    """Shorten a title for headlines to its trimmed subject, with acronyms capitalized."""
    subject = btrim(extract_subject(title), lit(_WHITE_SPACE))
    return capitalize_acronyms(when(title.contains(":"), subject).otherwise(title))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and columns in order."""
    return concat(*(lit(part) for part in parts))
