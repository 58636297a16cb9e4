"""Queries that discover archives and registry files on the saved listing pages."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import discovery
from quarterbook.sources.inputs import read_input


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from the listing pages, in document order."""
    return discovery.extract_page_links(read_input(spark, data_dir, "listing_pages"))


def archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarterly archives in each site's three most recent year directories."""
    return discovery.build_archive_catalog(read_input(spark, data_dir, "listing_pages"))


def latest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's three most recent archives, which are the ones the ETL reads."""
    return discovery.get_latest_archives(archive_catalog(spark, data_dir))


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogued periods whose archive has not been downloaded yet."""
    return discovery.find_pending_archives(
        archive_catalog(spark, data_dir), read_input(spark, data_dir, "filing_archives")
    )


def first_csv_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of each site's current registry file."""
    return discovery.extract_registry_links(
        read_input(spark, data_dir, "listing_pages")
    )
