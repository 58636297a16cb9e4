"""Run the quarterly expense jobs and query the warehouse."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from quarterbook import plans
from quarterbook.errors import MissingInputError, QuarterbookError
from quarterbook.jobs import etl, fetch, ingest, sql_scripts, warehouse
from quarterbook.operators import discovery, paging
from quarterbook.operators.ledger import LineRules
from quarterbook.operators.registry import CODE_POINTS, MISSING_TOKENS, PORTUGUESE
from quarterbook.session import build_session
from quarterbook.sources import exports, landed
from quarterbook.sources.store import Store
from quarterbook.sources.web import Downloader

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    try:
        arguments.command(
            SparkSession.getActiveSession() or build_session(arguments.master),
            arguments,
        )
    except (QuarterbookError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_fetch(spark: SparkSession, arguments: Arguments) -> None:
    """Download the registry and any of the latest archives that are not yet in the store."""
    seed_pages = fetch.build_seed_pages(spark, arguments.filings, arguments.registry)
    fetch.fetch_sites(
        seed_pages,
        Store(spark, arguments.store),
        arguments.quarters,
        Downloader(arguments.connections),
    )


def _run_etl(spark: SparkSession, arguments: Arguments) -> None:
    """Build the CSV exports from the latest archives in the store or in a mirror directory."""
    store = Store(spark, arguments.store)
    mirror_paths = (arguments.filings, arguments.registry)
    if any(mirror_paths) and not all(mirror_paths):
        raise MissingInputError("a mirror needs both --filings and --registry")
    inputs = (
        landed.read_mirror(spark, *mirror_paths)
        if all(mirror_paths)
        else fetch.read_fetched_inputs(store)
    )
    rules = LineRules(decimal_comma=arguments.decimal_comma)
    missing_tokens = MISSING_TOKENS if arguments.placeholders else ()
    etl.run_etl(
        *inputs,
        store,
        arguments.quarters,
        rules,
        missing_tokens,
        arguments.byte_order_mark,
    )


def _run_ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest claim lines from new archives in a directory into the stored ledger."""
    ingest.ingest_archives(
        landed.read_archives(spark, arguments.archives), Store(spark, arguments.store)
    )


def _run_load(spark: SparkSession, arguments: Arguments) -> None:
    """Load the store's exports, or other CSV files with the same schema, into the warehouse."""
    store = Store(spark, arguments.store)
    registry_paths = arguments.registry_csv or store.current().locations(
        exports.REGISTRY
    )
    consolidated_paths = arguments.consolidated_csv or store.current().locations(
        exports.CONSOLIDATED
    )
    warehouse.load_exports(registry_paths, consolidated_paths, store, arguments.strict)


def _show_status(spark: SparkSession, arguments: Arguments) -> None:
    """Show the store's table locations, last job metrics and superseded directories that can be expired."""
    store = Store(spark, arguments.store)
    release = store.current()
    print(f"release\t{release.number}")
    for name, count in release.counts.items():
        print(f"count\t{name}\t{count}")
    for table, folders in release.folders.items():
        for folder in folders:
            print(f"table\t{table}\t{store.root.path}/{folder}")
    for folder in store.superseded():
        print(f"superseded\t{folder}")


def _search_companies(spark: SparkSession, arguments: Arguments) -> None:
    """Print one page of the registry, filtered by name, tax ID or state."""
    companies, _ = _read_warehouse_tables(spark, arguments)
    paging_args = (
        arguments.page,
        arguments.size,
        PORTUGUESE if arguments.dictionary_order else CODE_POINTS,
    )
    _print_json(
        paging.get_registry_page(companies, arguments.term, arguments.uf, *paging_args)
    )


def _show_company(spark: SparkSession, arguments: Arguments) -> None:
    """Print one company's details."""
    _print_json(
        paging.get_company_detail(
            *_read_warehouse_tables(spark, arguments), arguments.cnpj
        )
    )


def _show_expense_history(spark: SparkSession, arguments: Arguments) -> None:
    """Print one page of a company's expenses, newest first."""
    tables = _read_warehouse_tables(spark, arguments)
    _print_json(
        paging.get_expense_history(
            *tables, arguments.cnpj, arguments.page, arguments.size
        )
    )


def _show_dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Print the overall totals, the top companies and each state's share."""
    _read_warehouse_tables(spark, arguments)
    _print_json(warehouse.get_or_build_dashboard(Store(spark, arguments.store)))


def _run_sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a SQL script on companies, expenses and aggregates. Show each result or save it to a numbered directory."""
    aggregates = warehouse.get_or_compute_aggregates(
        Store(spark, arguments.store).current()
    )
    sql_scripts.register_views(*_read_warehouse_tables(spark, arguments), aggregates)
    for index, result_df in enumerate(
        sql_scripts.run_script(spark, arguments.script.read_text("utf-8-sig")), 1
    ):
        _write_or_show(result_df, arguments.save and f"{arguments.save}/{index}")


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query over a directory of Parquet tables."""
    query = plans.get_named_queries()[arguments.name]
    if arguments.store and "out_dir" not in inspect.signature(query).parameters:
        raise QuarterbookError(
            f"{arguments.name} publishes nothing; keep its result with --save"
        )
    options = {"out_dir": arguments.store} if arguments.store else {}
    _write_or_show(query(spark, arguments.data, **options), arguments.save)


def _read_warehouse_tables(
    spark: SparkSession, arguments: Arguments
) -> tuple[DataFrame, DataFrame]:
    release = Store(spark, arguments.store).current()
    if not release.has(warehouse.COMPANIES):
        raise MissingInputError(f"{arguments.store} holds no warehouse; load one first")
    return release.read(warehouse.COMPANIES), release.read(warehouse.EXPENSES)


def _print_json(df: DataFrame) -> None:
    json_row = df.select(to_json(struct("*"), {"ignoreNullFields": "false"})).first()
    if json_row is None:
        raise MissingInputError("no such company")
    print(json_row[0])


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterbook", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], needs_store: bool = True
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        command_parser.add_argument(
            "--store", required=needs_store, help="folder of the published tables"
        )
        return command_parser

    fetch_parser = add_command("fetch", _run_fetch)
    etl_parser = add_command("etl", _run_etl)
    for subparser in (fetch_parser, etl_parser):
        subparser.add_argument(
            "--quarters",
            type=int,
            default=discovery.RECENT_ARCHIVES,
            help="newest archives per site",
        )
    fetch_parser.add_argument(
        "--filings", required=True, nargs="+", help="pages that list the year folders"
    )
    fetch_parser.add_argument(
        "--registry",
        required=True,
        nargs="+",
        help="pages that list the registry files",
    )
    fetch_parser.add_argument(
        "--connections",
        type=int,
        default=Downloader.connections,
        help="downloads at a time",
    )
    etl_parser.add_argument(
        "--filings", help="mirror of the folder that holds the year folders"
    )
    etl_parser.add_argument("--registry", help="mirror of the registry folder")
    etl_parser.add_argument(
        "--decimal-comma", action="store_true", help="also accept amounts like 1.234,56"
    )
    etl_parser.add_argument(
        "--placeholders",
        action="store_true",
        help="read registry values like N/A as missing",
    )
    etl_parser.add_argument(
        "--byte-order-mark",
        action="store_true",
        help="mark exports as UTF-8 for spreadsheets",
    )

    add_command("ingest", _run_ingest).add_argument(
        "archives", help="folder of ZIP files"
    )

    load_parser = add_command("load", _run_load)
    load_parser.add_argument(
        "--registry-csv",
        help="file or folder to load instead of the store's registry export",
    )
    load_parser.add_argument(
        "--consolidated-csv",
        help="file or folder to load instead of its consolidated export",
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad row instead of quarantining it",
    )

    add_command("status", _show_status)
    add_command("dashboard", _show_dashboard)

    search_parser = add_command("search", _search_companies)
    company_parser = add_command("company", _show_company)
    history_parser = add_command("history", _show_expense_history)
    search_parser.add_argument("term", nargs="?", help="part of a name or tax ID")
    search_parser.add_argument("--uf", help="state")
    search_parser.add_argument(
        "--dictionary-order",
        action="store_true",
        help="sort names regardless of case and accents",
    )
    for subparser in (company_parser, history_parser):
        subparser.add_argument("cnpj", help="tax ID, with or without punctuation")
    for subparser in (search_parser, history_parser):
        subparser.add_argument("--page", type=int, default=1)
        subparser.add_argument("--size", type=int, default=paging.DEFAULT_PAGE_SIZE)

    sql_parser = add_command("sql", _run_sql)
    query_parser = add_command("query", _run_query, needs_store=False)
    sql_parser.add_argument("script", type=Path)
    query_parser.add_argument(
        "name",
        choices=plans.get_named_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--save",
            help="new folder for the whole result as Parquet, instead of showing its top",
        )
    return parser
