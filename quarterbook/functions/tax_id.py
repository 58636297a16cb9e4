"""Validation and formatting of the CNPJ, a company tax ID of 12 digits plus 2 check digits, always kept as a string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    length,
    lit,
    regexp_replace,
    translate,
    when,
)

from quarterbook.functions.text import ColumnOrName, is_full_match

# Official weights for the two check digits, applied to digits 1-12 and 1-13 respectively.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

VALID = "valid"


def digits_only(text: ColumnOrName) -> Column:
    """Strip everything except ASCII digits, without padding. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), "[^0-9]+", "")


def without_punctuation(text: ColumnOrName) -> Column:
    """Strip dots, slashes and hyphens from a user-entered tax ID. Other non-digits are kept, so lookups won't match."""
    return translate(text, "./-", "")


def is_well_formed(text: ColumnOrName) -> Column:
    """Check whether the text is exactly 14 ASCII digits."""
    return is_full_match(text, "[0-9]{14}")


def verdict(digits: str) -> Column:
    """Return the first failed validation check for the digits-only column named ``digits``, or ``valid``.

    The checks are ``length``, ``repeated`` (all digits equal), ``first_digit`` and ``second_digit``.
    """
    return (
        when(length(digits) != 14, "length")
        .when(is_full_match(digits, r"(.)\1*+"), "repeated")
        .when(~_is_check_digit_valid(digits, FIRST_CHECK_WEIGHTS), "first_digit")
        .when(~_is_check_digit_valid(digits, SECOND_CHECK_WEIGHTS), "second_digit")
        .when(isnotnull(digits), VALID)
    )


def is_valid(digits: str) -> Column:
    """Check whether the digits-only column named ``digits`` passes every check in :func:`verdict`."""
    return verdict(digits) == VALID


def punctuated(text: ColumnOrName) -> Column:
    """Format 14 digits as ``NN.NNN.NNN/NNNN-NN``. Other values are returned unchanged."""
    return regexp_replace(
        text,
        r"\A([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]{2})\z",
        "$1.$2.$3/$4-$5",
    )


def _is_check_digit_valid(digits: str, weights: tuple[int, ...]) -> Column:
    """Validate the mod-11 check digit that follows the weighted digits. A computed value of 10 maps to 0."""
    *base_digits, check_digit = (
        f"(ascii(substr(`{digits}`, {index + 1}, 1)) - 48)"
        for index in range(len(weights) + 1)
    )
    weighted_sum = " + ".join(
        f"{weight} * {digit}"
        for weight, digit in zip(weights, base_digits, strict=True)
    )
    return expr(f"pmod(-({weighted_sum}), 11) % 10 = {check_digit}")
