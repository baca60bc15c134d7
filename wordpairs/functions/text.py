"""Column expressions for the raw text formats: tab-separated count lines and word lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions are kept out of the per-record path: the split on a single
# character below takes Java's non-regex fast path, and digits are checked with translate.
_DIGITS = "0123456789"

# Leading and trailing characters at or below U+0020 (spaces, tabs, CR, LF and the other
# control characters), the set that Java's String.trim removes.
_CONTROL_EDGES = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col, _CONTROL_EDGES, "")


def _signed_digits(text: Column) -> Column:
    """True when the text holds only ASCII digits apart from one leading sign character.

    Removing the digits must leave nothing or a lone sign; a sign anywhere but first, or
    a text without digits, is then rejected by the cast itself.
    """
    return F.translate(text, _DIGITS, "").isin("", "+", "-")


def strict_int(text: Column) -> Column:
    """The text as an int when it is a signed ASCII integer within 32 bits, else NULL."""
    return F.when(_signed_digits(text), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """The text as a bigint when it is a signed ASCII integer within 64 bits, else NULL."""
    return F.when(_signed_digits(text), text.try_cast("bigint"))


def tab_fields(line: Column) -> Column:
    """The first three tab-separated fields and the rest of the line, as up to 4 parts."""
    return F.split(line, "\t", 4)


def has_three_fields(parts: Column) -> Column:
    """True when the line has 3 or more fields once trailing empty fields are removed.

    That holds when the third field is not empty, or when some later field is not.
    """
    third = F.get(parts, 2)
    rest = F.get(parts, 3)
    later = F.coalesce(F.rtrim(rest, F.lit("\t")) != "", F.lit(False))
    return (F.size(parts) >= 3) & ((third != "") | later)


def space_words(ngram: Column) -> Column:
    """Split an n-gram at single spaces after removing trailing spaces (at most 3 parts)."""
    return F.split(F.rtrim(ngram, F.lit(" ")), " ", 3)


def decade_of(year: Column) -> Column:
    """Year minus its remainder by 10, the remainder taking the sign of the year."""
    return (year - year % 10).cast("int")


def double_text(number: Column) -> Column:
    """A text form that reads back as the very same double; ``NaN`` for NULL.

    Magnitudes below 0.001 and from 10,000,000 are written with an exponent.
    """
    return F.coalesce(number.cast("string"), F.lit("NaN"))
