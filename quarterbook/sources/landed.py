"""Read downloaded files from landing folders into the input table schemas. IDs are hashes of the file paths."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

from quarterbook.sources.delimited import decode_text

LISTING_FILE_NAME = "index.html"

_YEAR_FOLDER_PATTERN = "/20[0-9]{2}"


class MirrorInputs(NamedTuple):
    """The three input DataFrames of the ETL job."""

    pages: DataFrame
    archives: DataFrame
    registry_files: DataFrame


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in a folder into the ``filing_files`` schema."""
    files_df = _read_binary_files(spark, folder, recursiveFileLookup=True)
    return files_df.selectExpr(
        "xxhash64(path) AS file_id", "path AS file_path", "content AS file_bytes"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ZIP files as ``filing_archives``. ``root_url`` is the parent folder minus any trailing year."""
    return _read_binary_files(
        spark, folder, recursiveFileLookup=True, pathGlobFilter="*.zip"
    ).select(
        xxhash64("path").alias("archive_id"),
        regexp_replace("path", rf"({_YEAR_FOLDER_PATTERN})?/[^/]*\z", "").alias(
            "root_url"
        ),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("fetched_at"),
        col("content").alias("file_bytes"),
    )


def read_mirror(
    spark: SparkSession, filings_folder: str, registry_folder: str
) -> MirrorInputs:
    """Read a site mirrored by ``wget --recursive``, where each folder's listing is in its ``index.html``.

    ``filings_folder`` contains the year folders. Both folders may be glob patterns that match multiple sites.
    """
    html = decode_text("content").alias("html")
    parent_folder = regexp_replace("path", r"/[^/]*\z", "")
    is_year_folder = parent_folder.rlike(rf"{_YEAR_FOLDER_PATTERN}\z")
    filing_pages_df = _read_binary_files(
        spark,
        filings_folder,
        recursiveFileLookup=True,
        pathGlobFilter=LISTING_FILE_NAME,
    ).select(
        concat(parent_folder, when(is_year_folder, "/").otherwise("")).alias("url"),
        when(is_year_folder, "year").otherwise("root").alias("kind"),
        html,
    )
    registry_pages_df = _read_binary_files(
        spark, registry_folder, pathGlobFilter=LISTING_FILE_NAME
    )
    pages_df = filing_pages_df.union(
        registry_pages_df.select(concat(parent_folder, lit("/")), lit("registry"), html)
    )
    registry_files_df = _read_binary_files(spark, registry_folder).selectExpr(
        "path AS url", "content AS file_bytes"
    )
    return MirrorInputs(
        pages_df, read_archives(spark, filings_folder), registry_files_df
    )


def _read_binary_files(
    spark: SparkSession, path: str, **options: str | bool
) -> DataFrame:
    return spark.read.format("binaryFile").load(path, **options)
