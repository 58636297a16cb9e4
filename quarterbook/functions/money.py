"""Monetary amounts as exact decimals. All rounding is HALF_UP (ties away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    regexp_substr,
    translate,
    try_divide,
    when,
)

from quarterbook.functions.text import ColumnOrName, as_column, is_full_match, trimmed

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(20,2)"

_MANTISSA_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT_PATTERN = "[eE][+-]?[0-9]+"
_COMMA_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++|[0-9]{1,3}(?:\.[0-9]{3})++),[0-9]+"


def dot_amount(text: ColumnOrName) -> Column:
    """Parse text like ``1234.56`` or ``-1.2E3`` to two decimal places. Return null if malformed or on overflow."""
    trimmed_text = trimmed(text)
    # Short-circuit exponents that guarantee overflow or underflow, since casting would expand them in memory.
    exponent = regexp_substr(trimmed_text, lit("(?<=[eE]).+")).try_cast("double")
    max_exponent = length(text) + 15
    return (
        when(
            is_full_match(text, f"[+-]?{_MANTISSA_PATTERN}"),
            as_column(text).try_cast(AMOUNT_TYPE),
        )
        .when(
            ~is_full_match(
                trimmed_text, f"[+-]?{_MANTISSA_PATTERN}(?:{_EXPONENT_PATTERN})?"
            ),
            None,
        )
        .when(
            trimmed_text.rlike(r"\A[+-]?[0.]+[eE]") | (exponent < -max_exponent),
            lit(0).cast(AMOUNT_TYPE),
        )
        .when(exponent > max_exponent, None)
        .otherwise(trimmed_text.try_cast(AMOUNT_TYPE))
    )


def comma_amount(text: ColumnOrName) -> Column:
    """Parse text like ``1234,56`` or ``1.234,56`` to two decimal places. Return null if malformed or on overflow."""
    trimmed_text = trimmed(text)
    return when(
        is_full_match(trimmed_text, _COMMA_DECIMAL_PATTERN),
        translate(trimmed_text, ",.", ".").try_cast(AMOUNT_TYPE),
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount in dot-decimal or comma-decimal notation. The two formats are mutually exclusive."""
    return coalesce(dot_amount(text), comma_amount(text))


def is_positive_number(text: ColumnOrName) -> Column:
    """Check whether the text is a positive dot-decimal number of any magnitude, including infinity. Never null."""
    pattern = rf"\+?(?:(?=[0.]*+[1-9]){_MANTISSA_PATTERN}(?:{_EXPONENT_PATTERN})?|(?i:inf|infinity))"
    return coalesce(is_full_match(trimmed(text), pattern), lit(False))


def cast_to_total(amount: ColumnOrName) -> Column:
    """Cast the amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return cast_to_total(F.sum(amount))


def mean_amount(
    total_amount: ColumnOrName, count: ColumnOrName, data_type: str = AMOUNT_TYPE
) -> Column:
    """Divide a total by a count, rounding once to two decimal places. Return null if the count is 0."""
    return F.round(try_divide(total_amount, count), 2).cast(data_type)


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Compute the percentage change between two amounts to two decimal places. Return null if ``before`` is 0."""
    before = as_column(before)
    after = as_column(after)
    return F.round(try_divide((after - before) * 100, before), 2).cast(TOTAL_TYPE)


def percent_share(amount: ColumnOrName, total_amount: ColumnOrName) -> Column:
    """Compute an amount's percentage of a total to two decimal places. Return 0 unless the total is positive."""
    share = try_divide(as_column(amount) * 100, greatest(total_amount, lit(0)))
    return coalesce(F.round(share, 2).cast("double"), lit(0.0))
