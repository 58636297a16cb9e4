"""Classify and parse filings of unknown format from rows with ``file_path`` and ``file_bytes`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, length, substring_index, when

from quarterbook.frames import spread
from quarterbook.functions.periods import parse_period_from_name
from quarterbook.sources import decoders, delimited
from quarterbook.sources.archives import expand_files
from quarterbook.sources.decoders import DELIMITED, WORKBOOK

LEGACY_WORKBOOK = "xls"
DATA_FORMATS = (*DELIMITED, WORKBOOK, LEGACY_WORKBOOK)

NOT_A_DATA_FILE = "not_a_data_file"


def classify_files(files_df: DataFrame) -> DataFrame:
    """Add ``file_name``, ``file_format`` (null for non-data files), ``ano`` and ``trimestre``.

    Only the base name is used, because folders are often named after a different period than their files.
    """
    file_name = substring_index("file_path", "/", -1)
    format_matches = (
        when(file_name.rlike(rf"(?i)\.{extension}\z"), extension)
        for extension in DATA_FORMATS
    )
    return files_df.withColumns(
        {
            "file_name": file_name,
            "file_format": coalesce(*format_matches),
            **parse_period_from_name(file_name),
        }
    )


def filter_by_format(
    files_df: DataFrame, formats: Sequence[str] = DATA_FORMATS
) -> DataFrame:
    """Classify the files and keep those in one of the given formats."""
    return classify_files(files_df).filter(col("file_format").isin(*formats))


def parse_filings(files_df: DataFrame) -> DataFrame:
    """Classify each file and split it into records, as described in :func:`delimited.split_records`.

    A large file yields one row per chunk, with its record offset in ``records_before``. ``problem`` can
    also be ``not_a_data_file``, ``legacy_workbook`` or ``broken_workbook``.

    Only workbooks and large text files are decoded in Python, and only their chunks are rebalanced, so that
    no single task has to parse a very large file.
    """
    is_text = col("file_format").isin(*DELIMITED)
    is_large_text = is_text & (length("file_bytes") > decoders.LONG_TEXT)
    needs_python = (is_large_text | (col("file_format") == WORKBOOK)).eqNullSafe(True)
    text = when(is_text, delimited.decode_text("file_bytes")).alias("text")
    native_files_df = (
        classify_files(files_df).filter(~needs_python).select(*files_df.columns, text)
    )
    python_files_df = (
        classify_files(files_df).filter(needs_python).select(*files_df.columns)
    )
    chunks_df = expand_files(
        python_files_df,
        decoders.file_pieces,
        decoders.PIECE_COLUMNS,
        ("file_path", "file_bytes"),
    )
    return _split_filing_records(
        spread(native_files_df.drop("file_bytes")).unionByName(
            chunks_df.hint("rebalance"), allowMissingColumns=True
        )
    )


def parse_archived_filings(archives_df: DataFrame) -> DataFrame:
    """Parse archive members like :func:`parse_filings`, adding ``member_no`` and ``archive_problem`` columns."""
    chunks_df = expand_files(
        archives_df,
        decoders.member_pieces,
        decoders.MEMBER_COLUMNS | decoders.PIECE_COLUMNS,
    )
    return _split_filing_records(
        spread(chunks_df).withColumnRenamed("member_path", "file_path")
    )


def explode_text_records(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per record, with ``row_no`` and ``fields`` padded to the header. Recordless files keep one row."""
    return delimited.explode_records(parsed_df).withColumn(
        "fields", delimited.padded_field_values()
    )


def _split_filing_records(chunks_df: DataFrame) -> DataFrame:
    separator = when(col("file_format") == WORKBOOK, ",").otherwise(
        delimited.detect_separator("text")
    )
    parsed_df = delimited.split_records(
        classify_files(chunks_df).withColumn("separator", separator)
    )
    parse_error = expr(f"""
        CASE WHEN file_format IS NULL THEN '{NOT_A_DATA_FILE}'
             WHEN file_format = '{LEGACY_WORKBOOK}' THEN 'legacy_workbook'
             ELSE problem END""")
    return parsed_df.withColumn("problem", parse_error)
