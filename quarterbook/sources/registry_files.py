"""Parse the published company registry: semicolon-separated UTF-8 files with columns in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, transform

from quarterbook.frames import spread
from quarterbook.functions.text import trimmed
from quarterbook.sources import decoders, delimited
from quarterbook.sources.archives import expand_files

# Accepted header names for each column, in order of preference. Matching is case-sensitive.
HEADER_ALIASES = {
    "registro_ans": ("Registro_ANS", "REGISTRO_OPERADORA"),
    "cnpj": ("CNPJ",),
    "razao_social": ("Razao_Social",),
    "modalidade": ("Modalidade",),
    "uf": ("UF",),
}


def parse_registry_records(files_df: DataFrame) -> DataFrame:
    """Return one row per record, with ``url``, ``row_no`` and the five registry columns as raw strings.

    A file that yields no records keeps one row, with its ``problem`` and a null ``row_no``.
    """
    value_cols = (
        delimited.field_value_at(column).alias(column) for column in HEADER_ALIASES
    )
    return delimited.explode_records(_parse_registry_files(files_df)).select(
        "url", "row_no", *value_cols, "problem"
    )


def _parse_registry_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``records`` and the header index of each registry column, or set its ``problem``."""
    utf8_checked_df = files_df.select(
        "url", "file_bytes", delimited.is_utf8("file_bytes").alias("is_utf8")
    )
    with_separator_df = utf8_checked_df.withColumn("separator", lit(";"))
    chunks_df = expand_files(
        with_separator_df,
        decoders.text_pieces,
        decoders.PIECE_COLUMNS,
        ("file_bytes", "separator"),
    )
    parsed_df = delimited.split_records(spread(chunks_df)).withColumn(
        "header", transform("header", trimmed)
    )
    indexed_df = parsed_df.withColumns(
        {
            column: _find_header_position(aliases)
            for column, aliases in HEADER_ALIASES.items()
        }
    )
    parse_error = expr("""
        CASE WHEN NOT is_utf8 THEN 'not_utf8'
             WHEN problem IS NOT NULL THEN problem
             WHEN registro_ans IS NULL THEN 'no_registration_column'
             WHEN cnpj IS NULL THEN 'no_cnpj_column'
             WHEN size(records) = 0 THEN 'no_records' END""")
    return indexed_df.withColumn("problem", parse_error).withColumn(
        "records", expr("IF(problem IS NULL, records, NULL)")
    )


def _find_header_position(aliases: tuple[str, ...]) -> Column:
    """Return the zero-based index in ``header`` of the first alias that matches, or null if none does."""
    return coalesce(
        *(
            expr(f"int(nullif(array_position(header, '{alias}'), 0)) - 1")
            for alias in aliases
        )
    )
