"""Replace PII with keyed, format-preserving pseudonyms, using only column expressions.

Each format maps its valid values one-to-one onto tuples of mixed-radix digits. A Feistel network permutes these
tuples, and the format encodes the result in the original layout with recomputed check digits. As a result,
pseudonyms are themselves valid, equal values get the same pseudonym across documents regardless of punctuation,
distinct values never collide, and the mapping is reversible with the key.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    forall,
    format_string,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from quarterbook.llm.expressions import interleave, let, total
from quarterbook.llm.tables import expand_struct_fields

FEISTEL_ROUNDS = 10

_ALPHANUMERIC_PATTERN = "[A-Za-z0-9]"
# A match must not start or end inside a word, or inside a longer number such as 3.14 or 1-2-3.
_BEFORE = r"(?<![A-Za-z0-9])(?<![0-9][.-])"
_AFTER = r"(?![A-Za-z0-9]|[.-][0-9])"
_MONTHS = "January February March April May June July August September October November December".split()
# The 73,049 days from 1900 to 2099 map one-to-one onto digit pairs with these radices (17 * 4297).
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class PiiFormat:
    """The regex, decoder and encoder for one textual format of a PII type.

    ``read`` decodes a match of ``pattern`` into an array of ``(digit, radix)``. The match is valid if the array is
    not null and every digit is in range for its radix. ``write`` builds the replacement from the match and new digits.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def feistel_permute(
    digit_structs: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply a Feistel permutation to an array of ``(digit, radix)``; each ``tweak`` selects an independent permutation.

    The two halves are the digits at even and odd positions. Each round adds a keyed SHA-256 hash of one half to
    every digit of the other, modulo that digit's radix.
    """
    key_hash = lit(hashlib.sha256(key.encode()).hexdigest())
    rounds = (
        sequence(lit(FEISTEL_ROUNDS - 1), lit(0))
        if inverse
        else sequence(lit(0), lit(FEISTEL_ROUNDS - 1))
    )

    def apply_round(digits: Column, round_no: Column) -> Column:
        other_half = F.filter(digits, lambda _, i: i % 2 != round_no % 2)
        seed = concat_ws(
            "|",
            key_hash,
            tweak,
            digit_structs["radix"].cast("string"),
            round_no,
            other_half.cast("string"),
        )

        def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
            shift = conv(sha2(concat_ws("|", seed, i), 256).substr(1, 15), 16, 10).cast(
                "bigint"
            )
            shifted = pmod(
                digit - shift if inverse else digit + shift, digit_structs[i]["radix"]
            ).cast("int")
            return when(i % 2 == round_no % 2, shifted).otherwise(digit)

        return let(
            seed,
            lambda seed: transform(
                digits, lambda digit, i: shift_digit(seed, digit, i)
            ),
        )

    return aggregate(rounds, digit_structs["digit"], apply_round)


def _digit_struct(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("int").alias("digit"), lit(radix).cast("int").alias("radix")
    )


def _extract_alphanumerics(text: Column) -> Column:
    return regexp_extract_all(text, lit(_ALPHANUMERIC_PATTERN), 0)


def _extract_numbers(text: Column, pattern: str = "[0-9]+") -> Column:
    return regexp_extract_all(text, lit(pattern), 0).cast("array<int>")


def _strip_separators(text: Column) -> Column:
    return array_join(_extract_alphanumerics(text), "")


def _apply_layout(layout: Column, unformatted: Column) -> Column:
    """Replace the alphanumeric characters of ``layout`` with those of ``unformatted``, preserving the separators."""
    return interleave(
        split(layout, _ALPHANUMERIC_PATTERN), _extract_alphanumerics(unformatted)
    )


def _decode_alphanumerics(text: Column) -> Column:
    """Decode digits with radix 10 and letters with radix 26, so that permutation preserves each character's class."""
    values = transform(
        _extract_alphanumerics(text), lambda char: conv(char, 36, 10).cast("int")
    )
    return transform(
        values,
        lambda value: when(value < 10, _digit_struct(value, 10)).otherwise(
            _digit_struct(value - 10, 26)
        ),
    )


def _encode_alphanumerics(
    text: Column, digits: Column, alphabet: str = string.ascii_lowercase
) -> Column:
    def encode_char(original: Column, digit: Column) -> Column:
        return when(original <= "9", digit.cast("string")).otherwise(
            substring(lit(alphabet), digit + 1, 1)
        )

    return interleave(
        split(text, _ALPHANUMERIC_PATTERN),
        zip_with(_extract_alphanumerics(text), digits, encode_char),
    )


def _alphanumeric_format(kind: str, prefix: str, body: str, suffix: str) -> PiiFormat:
    """Build a format that replaces every alphanumeric character in ``body`` and preserves ``prefix`` and ``suffix``."""

    def extract_group(value: Column, group: int) -> Column:
        return regexp_extract(value, f"^({prefix})({body})({suffix})$", group)

    return PiiFormat(
        kind,
        f"{prefix}{body}{suffix}{_AFTER}",
        lambda value: _decode_alphanumerics(extract_group(value, 2)),
        lambda value, digits: concat(
            extract_group(value, 1),
            _encode_alphanumerics(extract_group(value, 2), digits),
            extract_group(value, 3),
        ),
    )


def _payment_card_format() -> PiiFormat:
    """Build the format for Luhn-valid card numbers. The first digit identifies the network and is preserved."""

    def append_check_digit(body: Column) -> Column:
        def apply_luhn_weight(digit: Column, i: Column) -> Column:
            return (
                when(i % 2 == 1, digit)
                .when(digit < 5, digit * 2)
                .otherwise(digit * 2 - 9)
            )

        check_digit = pmod(
            -total(
                transform(reverse(_extract_numbers(body, "[0-9]")), apply_luhn_weight)
            ),
            10,
        )
        return concat(body, check_digit.cast("string"))

    def read(value: Column) -> Column:
        body = regexp_replace(_strip_separators(value), ".$", "")
        return when(
            append_check_digit(body) == _strip_separators(value),
            _decode_alphanumerics(substr(body, lit(2))),
        )

    def write(value: Column, digits: Column) -> Column:
        body = concat_ws("", value.substr(1, 1), digits.cast("array<string>"))
        return _apply_layout(value, append_check_digit(body))

    patterns = (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}")
    return PiiFormat("card", f"(?:{'|'.join(patterns)}){_AFTER}", read, write)


def _iban_format() -> PiiFormat:
    """Build the format for IBANs that pass the mod-97 check. The country code is preserved."""

    def build_iban(value: Column, account: Column) -> Column:
        country = value.substr(1, 2)
        numbers = transform(
            _extract_alphanumerics(concat(account, country, lit("00"))),
            lambda char: conv(char, 36, 10),
        )
        digits = _extract_numbers(array_join(numbers, ""), "[0-9]")
        remainder = aggregate(
            digits, lit(0), lambda acc, digit: (acc * 10 + digit) % 97
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    def extract_account(value: Column) -> Column:
        return substr(_strip_separators(value), lit(5))

    def read(value: Column) -> Column:
        return when(
            build_iban(value, extract_account(value)) == _strip_separators(value),
            _decode_alphanumerics(extract_account(value)),
        )

    def write(value: Column, digits: Column) -> Column:
        return _apply_layout(
            value,
            build_iban(
                value,
                _encode_alphanumerics(
                    extract_account(value), digits, string.ascii_uppercase
                ),
            ),
        )

    group_pattern = r" (?=[A-Z]{0,3}\d)[A-Z0-9]"
    account_pattern = rf"(?:[A-Z0-9]{{11,30}}| [A-Z0-9]{{4}}(?:{group_pattern}{{4}}){{1,6}}(?:{group_pattern}{{1,3}})?)"
    return PiiFormat("iban", rf"[A-Z]{{2}}\d\d{account_pattern}{_AFTER}", read, write)


def _ssn_format() -> PiiFormat:
    """Build the format for US Social Security numbers: area 001 to 899 except 666, with a non-zero group and serial."""

    def read(value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        area_index = area - 1 - (area > 666).cast("int")
        return when(
            area != 666,
            array(
                _digit_struct(area_index, 898),
                _digit_struct(group - 1, 99),
                _digit_struct(serial - 1, 9999),
            ),
        )

    def write(_: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    return PiiFormat("ssn", rf"\d{{3}}-\d\d-\d{{4}}{_AFTER}", read, write)


def _north_american_phone_format() -> PiiFormat:
    """Build the format for ten-digit numbers with optional country code 1. With no check digit, detection relies on layout."""

    def read(value: Column) -> Column:
        return _decode_alphanumerics(_strip_separators(value).substr(-10, 10))

    def write(value: Column, digits: Column) -> Column:
        country = regexp_replace(_strip_separators(value), ".{10}$", "")
        return _apply_layout(
            value, concat_ws("", country, digits.cast("array<string>"))
        )

    pattern = rf"(?:(?:\+?1[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}|\+1 ?\d{{10}}){_AFTER}"
    return PiiFormat("phone", pattern, read, write)


def _ipv4_format() -> PiiFormat:
    """Build the format for IPv4 addresses. Each octet keeps its width: 0 to 9, 10 to 99, or 100 to 255."""

    def select_by_width(octet: Column, *choices: int) -> Column:
        return element_at(lit(list(choices)), length(octet))

    def read(value: Column) -> Column:
        return transform(
            split(value, r"\."),
            lambda octet: _digit_struct(
                octet.cast("int") - select_by_width(octet, 0, 10, 100),
                select_by_width(octet, 10, 90, 156),
            ),
        )

    def write(value: Column, digits: Column) -> Column:
        octets = zip_with(
            split(value, r"\."),
            digits,
            lambda octet, digit: digit + select_by_width(octet, 0, 10, 100),
        )
        return array_join(octets.cast("array<string>"), ".")

    return PiiFormat(
        "ip", r"\d{1,3}(?:\.\d{1,3}){3}(?![A-Za-z0-9]|\.[0-9])", read, write
    )


def _date_format(pattern: str, datetime_pattern: str) -> PiiFormat:
    """Build the format for calendar dates from 1900 to 2099, written in the given Spark datetime pattern."""
    field_order = list(
        dict.fromkeys(letter for letter in datetime_pattern if letter in "yMd")
    )

    def read(value: Column) -> Column:
        year, month, day = (
            regexp_extract_all(value, lit(r"\w+"), 0)[field_order.index(field)]
            for field in "yMd"
        )
        month = coalesce(month.try_cast("bigint"), array_position(lit(_MONTHS), month))
        day_offset = datediff(
            concat_ws("-", year, month, day).try_cast("date"),
            lit(str(_FIRST_DAY)).cast("date"),
        )
        high_radix, low_radix = _DAY_RADICES
        return array(
            _digit_struct(floor(day_offset / low_radix), high_radix),
            _digit_struct(pmod(day_offset, low_radix), low_radix),
        )

    def write(_: Column, digits: Column) -> Column:
        new_date = date_add(
            lit(str(_FIRST_DAY)).cast("date"), digits[0] * _DAY_RADICES[1] + digits[1]
        )
        return date_format(new_date, datetime_pattern)

    return PiiFormat("date", rf"{pattern}(?:(?=T\d)|{_AFTER})", read, write)


# Order matters: a match uses the first format in which it is valid, so 03/04/2020 is parsed as March 4.
PII_FORMATS = (
    _alphanumeric_format(
        "email",
        "",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}",
        "[A-Za-z]{2,24}",
    ),
    _iban_format(),
    _payment_card_format(),
    _ssn_format(),
    _north_american_phone_format(),
    _alphanumeric_format("phone", r"\+[2-9][ .-]?\d", r"(?:[ .-]?\d){6,13}", ""),
    _ipv4_format(),
    _date_format(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    _date_format(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    _date_format(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    _date_format(r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    _date_format(rf"(?:{'|'.join(_MONTHS)}) \d\d?, \d{{4}}", "MMMM d, yyyy"),
    _date_format(rf"\d\d? (?:{'|'.join(_MONTHS)}) \d{{4}}", "d MMMM yyyy"),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize each valid PII value in ``text`` and list the replacements in ``pseudonyms`` as ``(kind, value)``.

    Matches that fail validation, such as 30 February or a card with a bad check digit, are left unchanged, as is all
    other text. ``inverse`` restores the original values, except for email capitalization and dates that could only be
    parsed day-first. A hash of the key appears in the query plan, so treat event logs as being as sensitive as the key.

    Null and empty texts are unchanged and have no pseudonyms. Rows are processed independently: none is added, dropped
    or shuffled, regardless of its id. An existing ``pseudonyms`` column is replaced; other columns are preserved.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    combined_pattern = (
        f"{_BEFORE}(?:{'|'.join(dict.fromkeys(fmt.pattern for fmt in formats))})"
    )

    def build_result(matches: Column, replacements: Column) -> Column:
        values = zip_with(
            replacements,
            matches,
            lambda pseudonym, match: coalesce(pseudonym["value"], match),
        )
        text = when(
            size(matches) > 0, interleave(split("text", combined_pattern), values)
        ).otherwise(col("text"))
        return struct(
            text.alias("text"), array_compact(replacements).alias("pseudonyms")
        )

    def replace_matches(matches: Column) -> Column:
        replacements = transform(
            matches, lambda match: _pseudonymize_match(match, key, formats, inverse)
        )
        return let(
            replacements, lambda replacements: build_result(matches, replacements)
        )

    return expand_struct_fields(
        docs,
        let(
            regexp_extract_all(coalesce("text", lit("")), lit(combined_pattern), 0),
            replace_matches,
        ),
    )


def _pseudonymize_match(
    match: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return the ``kind`` and replacement ``value`` for a match, or null if it is not valid in any format."""

    def try_decode(format_index: int, fmt: PiiFormat) -> Column:
        def validate(digit_structs: Column) -> Column:
            is_valid = forall(
                digit_structs, lambda x: x["digit"].between(0, x["radix"] - 1)
            )
            return when(
                is_valid,
                struct(
                    lit(format_index).alias("format"), digit_structs.alias("places")
                ),
            )

        return when(
            match.rlike(rf"\A(?:{fmt.pattern})\z"), let(fmt.read(match), validate)
        )

    def build_replacement(decoded: Column) -> Column:
        def encode(digits: Column) -> Column:
            branches = (
                when(decoded["format"] == i, fmt.write(match, digits))
                for i, fmt in enumerate(formats)
            )
            return coalesce(*branches)

        kind = lit([fmt.kind for fmt in formats])[decoded["format"]]
        value = let(feistel_permute(decoded["places"], key, kind, inverse), encode)
        return when(
            decoded.isNotNull(), struct(kind.alias("kind"), value.alias("value"))
        )

    return let(
        coalesce(*(try_decode(i, fmt) for i, fmt in enumerate(formats))),
        build_replacement,
    )
