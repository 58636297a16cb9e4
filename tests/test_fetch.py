"""Tests for the fetch job, using a fake site served from a local directory. No test accesses the network."""

import subprocess
import sys
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle

from quarterbook import cli
from quarterbook.jobs import fetch
from quarterbook.jobs.skipped import SKIPPED_SOURCES
from quarterbook.sources import exports
from quarterbook.sources.web import Downloader
from tests.builders import make_archive, cnpj, make_df, make_listing_html
from tests.compare import collect_sorted_rows

SITE_URL = "https://site.example/"


def make_filing_archive(period: str) -> bytes:
    return make_archive(
        {f"{period}.csv": "REG_ANS;DESCRICAO;VL_SALDO_FINAL\n001;Eventos;10\n"}
    )


@pytest.fixture
def site(tmp_path):
    """Create the fake site's directory. One of the three latest archives, 1T2025, is listed but missing."""
    files = {
        "filings/index.html": make_listing_html("2024/", "2025/").encode(),
        "filings/2024/index.html": make_listing_html(
            "3T2024.zip", "4T2024.zip"
        ).encode(),
        "filings/2025/index.html": make_listing_html(
            "1T2025.zip", "2T2025.zip"
        ).encode(),
        **{
            f"filings/{period[2:]}/{period}.zip": make_filing_archive(period)
            for period in ("3T2024", "4T2024", "2T2025")
        },
        "registry/index.html": make_listing_html("notes.pdf", "now.csv").encode(),
        "registry/now.csv": f"Registro_ANS;CNPJ;Razao_Social;UF\n001;{cnpj(1)};ALFA;SP\n".encode(),
    }
    for name, content in files.items():
        (tmp_path / "site" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "site" / name).write_bytes(content)
    return tmp_path / "site"


@pytest.fixture
def fetch_site(spark, site, store):
    def read_local_file(url: str) -> bytes:
        path = site / url.removeprefix(SITE_URL)
        if not path.exists():
            raise HTTPError(url, 404, "not found", None, None)
        return (path / "index.html" if path.is_dir() else path).read_bytes()

    seed_pages_df = fetch.build_seed_pages(
        spark, [f"{SITE_URL}filings/", f"{SITE_URL}filings"], [f"{SITE_URL}registry"]
    )
    return lambda: fetch.fetch_sites(
        seed_pages_df, store, downloader=Downloader(connections=2, read=read_local_file)
    )


def test_second_fetch_downloads_only_missing_archives(site, store, fetch_site):
    fetch_site()
    initial_rows = collect_sorted_rows(store.read(fetch.ARCHIVES))
    assert collect_sorted_rows(store.read(fetch.ARCHIVES), "file_name") == [
        ("2T2025.zip",),
        ("4T2024.zip",),
    ]
    assert collect_sorted_rows(store.read(SKIPPED_SOURCES)) == [
        (f"{SITE_URL}filings/2025/1T2025.zip", "http_404")
    ]

    for period in ("1T2025", "2T2025"):
        (site / f"filings/2025/{period}.zip").write_bytes(make_filing_archive("1T2025"))
    fetch_site()
    assert (
        collect_sorted_rows(
            store.read(fetch.ARCHIVES).filter("file_name != '1T2025.zip'")
        )
        == initial_rows
    )
    assert store.current().counts == {"skipped": 0, "new_archives": 1}


def test_failed_registry_download_keeps_last_good_copy(site, store, fetch_site):
    fetch_site()
    initial_rows = collect_sorted_rows(store.read(fetch.REGISTRY_FILES))
    (site / "registry/now.csv").unlink()
    fetch_site()
    assert collect_sorted_rows(store.read(fetch.REGISTRY_FILES)) == initial_rows != []
    assert (f"{SITE_URL}registry/now.csv", "http_404") in collect_sorted_rows(
        store.read(SKIPPED_SOURCES)
    )


def test_etl_runs_on_fetched_files(store, fetch_site, capsys):
    assert cli.main(["etl", "--store", store.root.path]) == 1
    assert "nothing was fetched" in capsys.readouterr().err
    fetch_site()
    assert cli.main(["etl", "--store", store.root.path]) == 0
    assert collect_sorted_rows(
        store.read(exports.AGGREGATED), "razao_social", "total_despesas"
    ) == [("ALFA", 20)]


def test_fetch_fails_and_keeps_previous_listings_when_all_sites_are_unreachable(
    store, fetch_site, tmp_path, capsys
):
    fetch_site()
    unreachable_url = (tmp_path / "gone").as_uri()
    assert (
        cli.main(
            [
                "fetch",
                "--store",
                store.root.path,
                "--filings",
                unreachable_url,
                "--registry",
                unreachable_url,
            ]
        )
        == 1
    )
    assert "{'unreachable': 2}" in capsys.readouterr().err
    assert store.current().number == 1


def test_pickled_downloader_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).read('data:,x'), 'quarterbook' in sys.modules)"
    pickled = cloudpickle.dumps(Downloader())
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path
    )
    assert stdout.decode().split() == ["b'x'", "False"]


def test_retries_only_transient_errors(spark, tmp_path):
    def flaky_read(url: str) -> bytes:
        attempt_marker = Path(tmp_path, url)
        if attempt_marker.exists() and url != "down":
            return b"content"
        attempt_marker.touch()
        raise (
            HTTPError(url, int(url), "", None, None)
            if url.isdigit()
            else TimeoutError()
        )

    urls_df = make_df(spark, "url string", zip(["403", "429", "503", "down", "slow"]))
    assert collect_sorted_rows(
        Downloader(connections=1, pause_seconds=0, read=flaky_read).download(urls_df)
    ) == [
        ("403", None, "http_403"),
        ("429", b"content", None),
        ("503", b"content", None),
        ("down", None, "unreachable"),
        ("slow", b"content", None),
    ]


def test_downloads_percent_encoded_and_unencoded_urls(spark, tmp_path):
    path = tmp_path / "relatório 1.csv"
    path.write_bytes(b"content")
    urls_df = make_df(spark, "url string", zip([path.as_uri(), f"file://{path}"]))
    assert (
        collect_sorted_rows(Downloader().download(urls_df), "file_bytes")
        == [(b"content",)] * 2
    )
