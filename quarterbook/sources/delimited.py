"""Parse delimited text whose encoding, separator and columns vary between files.

Spark's CSV source applies one dialect and one column order to every file in a scan, and silently
misreads files that differ. Here each text is a row with its dialect in columns, so one plan handles mixed dialects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    expr,
    get,
    instr,
    is_valid_utf8,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    startswith,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from quarterbook.frames import with_columns_no_pushdown
from quarterbook.functions.text import ColumnOrName, as_column, is_full_match
from quarterbook.sources import grammar

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# If no record can be parsed, the fallback consumes the remaining text and yields an empty record.
_RECORD_OR_REST = (
    rf"\G{grammar.BLANK_LINES}(?:({grammar.RECORD}){grammar.RECORD_END}|(?s:.++))"
)
_QUOTED_AND_TAIL = rf'(?s)"({grammar.QUOTED_CONTENT})"(.*)'


def is_utf8(content: ColumnOrName) -> Column:
    """Return whether the entire content is valid UTF-8."""
    return is_valid_utf8(as_column(content).cast("string"))


def has_byte_order_mark(content: ColumnOrName) -> Column:
    """Return whether the content starts with the UTF-8 byte order mark (BOM)."""
    return startswith(content, lit(_BYTE_ORDER_MARK))


def decode_text(content: ColumnOrName) -> Column:
    """Decode the content as UTF-8 and strip any BOM, falling back to ISO-8859-1 if any byte is invalid."""
    without_bom = when(has_byte_order_mark(content), substr(content, lit(4))).otherwise(
        as_column(content)
    )
    return when(is_utf8(content), without_bom.cast("string")).otherwise(
        decode(content, grammar.FALLBACK_ENCODING)
    )


def detect_separator(text: ColumnOrName) -> Column:
    """Return the highest-priority separator found outside quotes in the first record, or null if there is none."""
    outside_quotes = regexp_replace(
        regexp_extract(text, grammar.FIRST_RECORD, 1), grammar.QUOTED_FIELD, ""
    )
    skip_to_preferred = "|".join(
        f"[^{separator}]*+" for separator in grammar.SEPARATORS
    )
    return get(
        regexp_extract_all(outside_quotes, lit(rf"\A(?:{skip_to_preferred})(.)"), 1), 0
    )


def with_dialect(files_df: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``has_bom``, and infer ``separator`` and ``n_columns`` from the first non-empty line."""
    first_line = regexp_extract(
        decode_text("file_bytes"), rf"\A{grammar.BLANK_LINES}([^\n]*+)", 1
    )
    with_separator_df = files_df.withColumn("_line", first_line).withColumn(
        "separator", detect_separator("_line")
    )
    return with_separator_df.withColumns(
        {
            "encoding": when(is_utf8("file_bytes"), "UTF-8").otherwise(
                grammar.FALLBACK_ENCODING
            ),
            "has_bom": has_byte_order_mark("file_bytes"),
            "n_columns": array_size(_split_raw_fields("_line")),
        }
    ).drop("_line")


def split_records(chunks_df: DataFrame) -> DataFrame:
    """Parse each chunk's ``text``, replacing it with ``header``, ``records`` and ``problem`` columns.

    Chunks come from ``decoders`` and must have a ``separator`` column. Records are left as raw text for
    :func:`explode_records`. ``problem`` is null, ``no_header``, ``no_separator``, ``unclosed_quote`` or
    ``long_record``. When it is set, ``header`` and ``records`` are null, because one malformed record
    may mean the dialect is wrong for the whole file.
    """
    unbounded_pattern = _pattern_for_separator(
        _RECORD_OR_REST.replace(grammar.MAX_REPEATS_PLACEHOLDER, "")
    )
    raw_header_df = with_columns_no_pushdown(
        chunks_df,
        header=call_function("regexp_extract", col("text"), unbounded_pattern),
    )
    with_header_df = raw_header_df.withColumn(
        "header", transform(_split_raw_fields("header"), unquoted)
    )
    max_separators = expr("string(array_size(header) - 1)")
    bounded_pattern = replace(
        _pattern_for_separator(_RECORD_OR_REST),
        lit(grammar.MAX_REPEATS_PLACEHOLDER),
        max_separators,
    )
    parsed_df = with_header_df.withColumn(
        "records", regexp_extract_all("text", bounded_pattern, 1)
    )

    parse_error = (
        when(_is_fully_parsed(col("records")), None)
        .when(isnull("text") | is_full_match("text", grammar.BLANK_LINES), "no_header")
        .when(isnull("separator"), "no_separator")
        .when(
            _is_fully_parsed(regexp_extract_all("text", unbounded_pattern, 1)),
            "long_record",
        )
        .otherwise("unclosed_quote")
    )
    return with_columns_no_pushdown(
        parsed_df.withColumn("problem", coalesce("file_problem", parse_error)).drop(
            "text", "file_problem"
        ),
        problem=col("problem"),
        records_before=zeroifnull("records_before"),
        header=expr("IF(problem IS NULL, header, NULL)"),
        records=expr("IF(problem IS NULL, slice(records, 2, size(records)), NULL)"),
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per record, with ``row_no`` and raw ``fields`` to pass to :func:`unquoted`.

    ``row_no`` is one-based and continues across all chunks of a file. A file with no records keeps one row
    with a null ``row_no``, so that its error can be reported.
    """
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (row_no, fields)"
    )
    numbered_df = with_columns_no_pushdown(
        exploded_df,
        row_no=expr("records_before + row_no + 1"),
        fields=_split_raw_fields("fields"),
    )
    return numbered_df.filter("row_no IS NOT NULL OR records_before = 0").drop(
        "records_before"
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a raw field without trimming it. Empty fields, quoted or not, become null."""
    inner_text = substr(field, lit(2), length(field) - 2)
    unescaped = replace(regexp_extract(field, _QUOTED_AND_TAIL, 1), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(~field.startswith('"'), field)
        .when(~inner_text.contains('"'), inner_text)
        .otherwise(concat(unescaped, regexp_extract(field, _QUOTED_AND_TAIL, 2)))
    )


def field_value_at(index_col: str) -> Column:
    """Return the unquoted field at the zero-based index stored in ``index_col``, or null if there is none."""
    return unquoted(get("fields", index_col))


def padded_field_values() -> Column:
    """Return the record's unquoted fields, padded with nulls to the length of the header."""
    padding = expr("array_repeat(CAST(NULL AS STRING), size(header) - size(fields))")
    return concat(transform("fields", unquoted), padding)


def _split_raw_fields(record_col: str) -> Column:
    """Split ``record_col`` into fields on the row's ``separator``, preserving quotes."""
    quote_aware_split = regexp_extract_all(
        concat("separator", record_col), _pattern_for_separator(grammar.NEXT_FIELD), 1
    )
    simple_split = split(record_col, concat(lit("\\"), "separator"))
    return when(col(record_col).contains('"'), quote_aware_split).otherwise(
        simple_split
    )


def _pattern_for_separator(pattern: str) -> Column:
    """Substitute the row's ``separator`` into the pattern, or return null if the row has no separator."""
    variants = [
        pattern.replace(grammar.SEPARATOR_PLACEHOLDER, separator)
        for separator in grammar.SEPARATORS
    ]
    return get(
        lit(variants), instr(lit("".join(grammar.SEPARATORS)), col("separator")) - 1
    )


def _is_fully_parsed(records: Column) -> Column:
    return try_element_at(records, lit(-1)) != ""
