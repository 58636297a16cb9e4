"""Download the ETL inputs from the source sites into a store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, xxhash64

from quarterbook.errors import MissingInputError
from quarterbook.frames import union_all
from quarterbook.jobs.skipped import count_skipped, report_skipped
from quarterbook.operators import discovery
from quarterbook.scratch import materialize
from quarterbook.sources.delimited import decode_text
from quarterbook.sources.landed import MirrorInputs
from quarterbook.sources.store import WHOLE_FILE_OPTIONS, Store, Table
from quarterbook.sources.web import Downloader

PAGES = Table("listing_pages", dict.fromkeys(("url", "kind", "html"), "string"))
ARCHIVES = Table(
    "filing_archives",
    {
        "archive_id": "bigint",
        "root_url": "string",
        "file_name": "string",
        "fetched_at": "timestamp",
        "file_bytes": "binary",
    },
    write_options=WHOLE_FILE_OPTIONS,
)
REGISTRY_FILES = Table(
    "registry_files",
    {"url": "string", "file_bytes": "binary"},
    write_options=WHOLE_FILE_OPTIONS,
)

DEFAULT_DOWNLOADER = Downloader()


def build_seed_pages(
    spark: SparkSession, filing_urls: Sequence[str], registry_urls: Sequence[str]
) -> DataFrame:
    """Return the ``url`` and ``kind`` of the seed pages, which list either year folders or registry files."""
    roots = {(url.rstrip("/"), "root") for url in filing_urls}
    registries = {(url.rstrip("/") + "/", "registry") for url in registry_urls}
    return spark.createDataFrame(sorted(roots | registries), "url string, kind string")


def fetch_sites(
    seed_pages: DataFrame,
    store: Store,
    quarters: int = discovery.RECENT_ARCHIVES,
    downloader: Downloader = DEFAULT_DOWNLOADER,
) -> None:
    """Crawl from :func:`build_seed_pages` and publish each site's listings, latest archives and registry file.

    Listings and registry files are overwritten; archives already in the store are not downloaded again.
    A failed download is reported without affecting the others, and is retried on the next run. If no site lists an
    archive (e.g. the network is down), ``MissingInputError`` is raised and the previous listings stay current.
    """

    def download(urls: DataFrame) -> DataFrame:
        return materialize(downloader.download(urls), "downloads", **WHOLE_FILE_OPTIONS)

    def with_html(responses: DataFrame) -> DataFrame:
        return responses.withColumn("html", decode_text("file_bytes"))

    seed_responses = download(seed_pages.select("url", "kind"))
    year_responses = download(
        discovery.find_year_folders(with_html(seed_responses)).selectExpr(
            "url", "'year' AS kind"
        )
    )
    pages = with_html(seed_responses.union(year_responses))
    latest_archives = discovery.get_latest_archives(
        discovery.build_archive_catalog(pages), quarters
    )
    if latest_archives.isEmpty():
        raise MissingInputError(
            f"no site lists a quarterly archive; skipped: {count_skipped(pages) or 'nothing'}"
        )
    registries = download(
        discovery.extract_registry_links(pages).selectExpr("csv_url AS url").dropna()
    )

    with store.publish() as draft:
        archives = download(
            discovery.find_pending_archives(latest_archives, draft.read(ARCHIVES))
        )
        new_archives = archives.filter("problem IS NULL").withColumns(
            {
                "archive_id": xxhash64(*discovery.ARCHIVE_KEY),
                "fetched_at": current_timestamp(),
            }
        )
        if n_new_archives := new_archives.count():
            draft.append(ARCHIVES, new_archives)
        fallback_registries = draft.read(REGISTRY_FILES).join(
            registries.filter("problem IS NOT NULL"), "url", "left_semi"
        )
        current_registries = REGISTRY_FILES.conform(
            registries.filter("problem IS NULL")
        ).unionByName(fallback_registries)
        draft.replace_all({PAGES: pages, REGISTRY_FILES: current_registries})
        statuses = (
            responses.selectExpr("url AS source", "problem")
            for responses in (pages, registries, archives)
        )
        report_skipped(draft, union_all(*statuses))
        draft.report(new_archives=n_new_archives)


def read_fetched_inputs(store: Store) -> MirrorInputs:
    """Read the ETL inputs published by the latest :func:`fetch_sites` run."""
    release = store.current()
    if not release.has(PAGES):
        raise MissingInputError(f"nothing was fetched into {store.root.path}")
    return MirrorInputs(*map(release.read, (PAGES, ARCHIVES, REGISTRY_FILES)))
