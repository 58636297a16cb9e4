"""Cleaning and matching of free text."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    upper,
    when,
)

ColumnOrName = Column | str

# All code points with the Unicode White_Space property. Spark's built-in trim only removes the ASCII space.
_ASCII_WHITESPACE_CODES = (*range(0x09, 0x0E), 0x20)
_UNICODE_WHITESPACE_CODES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "".join(
    map(chr, _ASCII_WHITESPACE_CODES + _UNICODE_WHITESPACE_CODES)
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def trimmed_key(text: ColumnOrName) -> Column:
    """Trim like :func:`trimmed`, but three times as fast for short values that are rarely padded."""
    return when(
        _starts_with_visible_ascii(text)
        & _starts_with_visible_ascii(substring(text, -1, 1)),
        as_column(text),
    ).otherwise(trimmed(text))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Never null."""
    return coalesce(
        _starts_with_visible_ascii(text) | (trimmed(text) != ""), lit(False)
    )


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the pattern matches the entire text. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def contains_keyword(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords, comparing in uppercase. Never null.

    Uppercasing accented text is the most expensive step in reading a ledger, so common casings are tried first.
    """
    if not keywords:
        raise ValueError("at least one keyword is needed")
    text = as_column(text)
    upper_keywords = [keyword.upper() for keyword in keywords]
    fast_path_matches = (
        text.contains(variant)
        for word in upper_keywords
        for variant in (word.capitalize(), word, word.lower())
    )
    uppercase_match = upper(text).rlike("|".join(map(re.escape, upper_keywords)))
    return coalesce(reduce(or_, fast_path_matches) | uppercase_match, lit(False))


def whole_number(text: ColumnOrName) -> Column:
    """Parse trimmed text (an optional sign and ASCII digits) as an int. Return null if malformed or on overflow."""
    trimmed_text = trimmed(text)
    return when(
        is_full_match(trimmed_text, "[+-]?[0-9]+"), trimmed_text.try_cast("int")
    )


def wildcard_to_regex(term: ColumnOrName) -> Column:
    """Convert a LIKE-style search term to a regular expression that matches it anywhere in a string.

    ``%`` matches any sequence of characters and ``_`` matches one; everything else is literal. Each segment
    between ``%`` wildcards is an atomic group, which prevents catastrophic backtracking.
    """
    escaped = regexp_replace(term, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = regexp_replace(translate(escaped, "_", "."), "%+", ")(?>.*?")
    return concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))


def _starts_with_visible_ascii(text: ColumnOrName) -> Column:
    """Return true only if the text starts with a visible ASCII character."""
    return as_column(text).between("!", "~")
