"""Calendar quarters, stored as a year column ``ano`` and a quarter column ``trimestre`` (``1T`` to ``4T``)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    quarter,
    regexp_substr,
    substring,
    unix_seconds,
    when,
)

from quarterbook.functions.text import ColumnOrName, as_column, is_full_match

PERIOD_COLUMNS = ("ano", "trimestre")
QUARTERS = ("1T", "2T", "3T", "4T")

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_SECONDS_PER_DAY = 86_400


def quarter_index() -> Column:
    """Return the row's period as the number of quarters since year 0, so consecutive quarters differ by 1."""
    return expr("ano * 4 + ascii(trimestre) - ascii('1')")


def format_quarter_index(index: ColumnOrName) -> Column:
    """Format a :func:`quarter_index` as a label like ``3T2025``."""
    index = as_column(index)
    return format_string("%dT%d", index % 4 + 1, floor(index / 4))


def period_file_label() -> Column:
    """Format the row's period as it appears in file names, e.g. ``3T2025``."""
    return expr("concat(trimestre, CAST(ano AS STRING))")


def period_sort_key() -> Column:
    """Return a chronological sort key for the row's period, e.g. ``20253T``."""
    return expr("concat(CAST(ano AS STRING), trimestre)")


def parse_period_from_name(name: ColumnOrName) -> dict[str, Column]:
    """Parse ``ano`` and ``trimestre`` from a prefix like ``3T2025``, with no range check. Both are null on no match."""
    label = regexp_substr(name, lit(r"\A[0-9]T[0-9]{4}"))
    return {
        "ano": substring(label, 3, 4).cast("int"),
        "trimestre": substring(label, 1, 2),
    }


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, optionally followed by a valid time. Return null for any other text."""
    return when(
        is_full_match(text, _ISO_DATE_PATTERN), as_column(text).try_cast("date")
    )


def quarter_from_date(date: ColumnOrName) -> Column:
    """Return the date's quarter as ``Q1`` to ``Q4``. Null dates default to ``Q1``."""
    return concat(lit("Q"), coalesce(quarter(date), lit(1)).cast("string"))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
