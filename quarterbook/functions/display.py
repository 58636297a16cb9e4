"""Display formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    length,
    lit,
    substring,
    translate,
    when,
)

from quarterbook.functions.money import TOTAL_TYPE, cast_to_total
from quarterbook.functions.text import ColumnOrName, as_column, null_if_empty

CURRENCY_PREFIX = "R$ "
# Portuguese abbreviations for billions, millions and thousands.
MAGNITUDE_SUFFIXES = ((1_000_000_000, " bi"), (1_000_000, " mi"), (1_000, " mil"))


def full_amount(amount: ColumnOrName) -> Column:
    """Format an amount as currency, e.g. ``R$ 1.234,56`` or ``-R$ 0,50``. Null is formatted as zero."""
    rounded = cast_to_total(amount)
    formatted = translate(format_number(F.abs(rounded), 2), ",.", ".,")
    return concat(
        when(rounded < 0, f"-{CURRENCY_PREFIX}").otherwise(CURRENCY_PREFIX), formatted
    )


def short_amount(amount: ColumnOrName) -> Column:
    """Abbreviate an amount with the largest applicable suffix, e.g. ``R$ 3.40 bi``. Null is formatted as ``R$ 0``."""
    amount = as_column(amount)
    scaled = [
        when(
            amount >= magnitude,
            concat((amount / magnitude).cast(TOTAL_TYPE).cast("string"), lit(suffix)),
        )
        for magnitude, suffix in MAGNITUDE_SUFFIXES
    ]
    return concat(
        lit(CURRENCY_PREFIX),
        coalesce(*scaled, amount.cast(TOTAL_TYPE).cast("string"), lit("0")),
    )


def truncate_text(text: ColumnOrName, width: int) -> Column:
    """Truncate text to ``width`` characters, appending ``...`` if it was longer. Null becomes an empty string."""
    truncated = concat(substring(text, 1, width), lit("..."))
    return when(length(text) > width, truncated).otherwise(coalesce(text, lit("")))


def or_placeholder(text: ColumnOrName, placeholder: str = "-") -> Column:
    """Replace null or empty text with the placeholder."""
    return coalesce(null_if_empty(text), lit(placeholder))
