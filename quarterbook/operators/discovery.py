"""Discover the files available on source sites from their saved listing pages ``(url, kind, html)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    desc,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    transform,
)

from quarterbook.functions.links import anchor_links
from quarterbook.functions.periods import (
    PERIOD_COLUMNS,
    period_file_label,
    parse_period_from_name,
)
from quarterbook.operators.keys import filter_by_keys
from quarterbook.operators.ranking import top_k_per_group

RECENT_YEARS = 3
RECENT_ARCHIVES = 3
ARCHIVE_KEY = ("root_url", "file_name")

# Naming patterns for the sites' year folders and quarterly archives.
_YEAR_LINK_PATTERN = r"\A/*+(20[0-9]{2})/*+\z"
_ARCHIVE_LINK_PATTERN = r"\A[0-9]T20[0-9]{2}\.zip"


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return one row per link with the page ``url``, ``link_no`` in document order, and ``href``."""
    links = pages.select("url", posexplode(anchor_links("html")))
    return links.selectExpr("url", "pos + 1 AS link_no", "col AS href")


def find_year_folders(pages: DataFrame, num_years: int = RECENT_YEARS) -> DataFrame:
    """Return the ``root_url`` and folder ``url`` for each site's latest ``num_years`` year folders."""
    linked_years = transform(
        anchor_links("html"), lambda href: regexp_extract(href, _YEAR_LINK_PATTERN, 1)
    )
    latest_years = F.slice(
        sort_array(array_distinct(array_remove(linked_years, "")), asc=False),
        1,
        num_years,
    )
    return (
        pages.filter("kind = 'root'")
        .select("url", explode(latest_years).alias("year"))
        .selectExpr("url AS root_url", "concat(url, '/', year, '/') AS url")
    )


def build_archive_catalog(pages: DataFrame, num_years: int = RECENT_YEARS) -> DataFrame:
    """List the ``root_url``, period and ``url`` of the archives linked from each site's latest year folders.

    The period is parsed from the link because archives are sometimes published in the wrong year folder.
    """
    year_pages = pages.filter(col("url").like("%/20__/")).join(
        find_year_folders(pages, num_years), "url"
    )
    return (
        year_pages.withColumn("href", explode(anchor_links("html")))
        .filter(col("href").rlike(_ARCHIVE_LINK_PATTERN))
        .withColumns({**parse_period_from_name("href"), "url": concat("url", "href")})
        .select("root_url", *PERIOD_COLUMNS, "url")
    )


def get_latest_archives(catalog: DataFrame, limit: int = RECENT_ARCHIVES) -> DataFrame:
    """Return each site's latest catalog rows, ranked in ``pos``. A period linked twice counts twice toward ``limit``."""
    latest_archives = top_k_per_group(
        catalog, limit, ["root_url"], [desc("ano"), desc("trimestre"), "url"]
    )
    return latest_archives.select("root_url", "pos", *PERIOD_COLUMNS, "url")


def get_catalog_periods(catalog: DataFrame) -> DataFrame:
    """Return one row per site and period, with the archive's local ``file_name`` and its first ``url`` in sort order."""
    periods = catalog.groupBy("root_url", *PERIOD_COLUMNS).agg(
        F.min("url").alias("url")
    )
    return periods.select(
        "root_url",
        *PERIOD_COLUMNS,
        concat(period_file_label(), lit(".zip")).alias("file_name"),
        "url"
    )


def find_pending_archives(
    catalog: DataFrame, downloaded_archives: DataFrame
) -> DataFrame:
    """Return the catalog periods that have no downloaded archive with the same site and file name."""
    periods = get_catalog_periods(catalog)
    return periods.join(downloaded_archives, list(ARCHIVE_KEY), "left_anti").select(
        *periods.columns
    )


def select_downloaded_archives(
    archives: DataFrame, requested_periods: DataFrame
) -> DataFrame:
    """Select the archives that match ``requested_periods``, given as rows of :func:`get_catalog_periods`.

    The file names (usually three, at most 1,000) are collected into a filter so the scan can skip older archives.
    """
    file_names = [
        name for (name,) in requested_periods.select("file_name").distinct().collect()
    ]
    return filter_by_keys(
        archives.filter(col("file_name").isin(file_names)),
        requested_periods,
        ARCHIVE_KEY,
    )


def extract_registry_links(pages: DataFrame) -> DataFrame:
    """Return the URL of the first CSV link on each registry page as ``csv_url``, or null if there is none."""
    first_csv_link = get(
        F.filter(anchor_links("html"), lambda href: href.rlike(r"(?i)\.csv")), 0
    )
    return pages.filter("kind = 'registry'").select(
        "url", concat("url", first_csv_link).alias("csv_url")
    )
