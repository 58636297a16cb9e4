"""Queries behind the query service: paginated registry search, company details and expense histories.

Each query has a single-request form and a bulk form that takes a table of requests. Bulk responses
include an HTTP ``status``.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from quarterbook.errors import InvalidPageError
from quarterbook.frames import is_broadcastable
from quarterbook.functions.tax_id import without_punctuation
from quarterbook.operators.companies import COMPANY_COLUMNS, build_company_details
from quarterbook.operators.keys import lookup_join
from quarterbook.operators.ranking import (
    collect_sorted_list,
    with_group_position,
    with_position,
)
from quarterbook.operators.registry import CODE_POINTS, name_sort_keys
from quarterbook.operators.search import match_terms, search_registry, normalize_term
from quarterbook.scratch import broadcast_if_small, materialize

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
NAME_ORDER = ("razao_social", "cnpj")
HISTORY_COLUMNS = ("id", "cnpj", "razao_social", "trimestre", "ano", "valor_despesas")

OK = HTTPStatus.OK.value
NOT_FOUND = HTTPStatus.NOT_FOUND.value
INVALID = HTTPStatus.UNPROCESSABLE_ENTITY.value

# OFFSET holds all skipped rows in a single task, so pages beyond this offset use a distributed sort.
_MAX_OFFSET = 100_000
_REQUEST_KEY = ["request_id"]
_FILTER_KEY = ["term", "state"]
_PAGE_KEY = [*_FILTER_KEY, "skipped", "page_size"]


def get_registry_page(
    companies: DataFrame,
    term: str | None = None,
    uf: str | None = None,
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    collation: str = CODE_POINTS,
) -> DataFrame:
    """Return a search page sorted by collated name: ``page_no``, ``page_size``, ``total``, ``pages`` and ``data``."""
    offset = _page_offset(page_no, page_size)
    sort_keys = name_sort_keys(collation)
    matches = search_registry(companies, term, uf)
    if offset <= _MAX_OFFSET:
        page = matches.orderBy(*sort_keys).offset(offset).limit(page_size)
    else:
        page = with_position(matches, sort_keys).filter(
            col("pos").between(offset + 1, offset + page_size)
        )
    data = page.agg(collect_sorted_list(struct(*COMPANY_COLUMNS), sort_keys)).scalar()
    total_df = matches.agg(count("*").alias("total"))
    return total_df.withColumns(
        {"page_no": lit(page_no), "page_size": lit(page_size)}
    ).select(*_page_envelope_columns(data))


def get_company_detail(
    companies: DataFrame, expenses: DataFrame, cnpj: str
) -> DataFrame:
    """Return a company's details by tax ID (punctuation is ignored), or no rows if it is not found."""
    return build_company_details(
        _filter_by_company(companies, cnpj), _filter_by_company(expenses, cnpj)
    )


def get_expense_history(
    companies: DataFrame,
    expenses: DataFrame,
    cnpj: str,
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of a company's expenses, newest first, or no rows if the company is not registered."""
    offset = _page_offset(page_no, page_size)
    pagination_columns = {
        "page_no": lit(page_no),
        "page_size": lit(page_size),
        "skipped": lit(offset),
    }
    history = _build_expense_histories(
        _filter_by_company(companies, cnpj), _filter_by_company(expenses, cnpj)
    )
    return history.withColumns(pagination_columns).select(
        *_page_envelope_columns(_history_page())
    )


def answer_list_requests(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the :func:`get_registry_page` result for every request on the ``list`` route.

    Identical requests are deduplicated and served from a single search that selects only the sort keys. Matches
    for each distinct filter are counted, then ranked in one distributed sort up to its deepest requested page.
    Full company rows are fetched only for the requested pages.
    """
    list_requests = _prepare_page_requests(requests, "list").withColumns(
        {
            "term": normalize_term(col("search_term")),
            "state": expr("upper(coalesce(uf, ''))"),
        }
    )
    pages = materialize(
        list_requests.filter("is_valid").select(*_PAGE_KEY).distinct(), "pages"
    )

    # A company matches requests with no state filter and requests for its own two-letter state code.
    terms = (
        pages.filter("length(state) IN (0, 2)")
        .groupBy("term")
        .agg(collect_set("state").alias("states"))
    )
    term_matches = match_terms(companies.select(*NAME_ORDER, "uf"), terms)
    state_expr = "explode(array_intersect(array('', uf), states)) AS state"
    matches = materialize(
        term_matches.selectExpr("term", state_expr, *NAME_ORDER), "matches"
    )
    ranked_matches = with_group_position(
        (
            matches
            if is_broadcastable(matches)
            else _prune_to_requested_pages(matches, pages)
        ),
        _FILTER_KEY,
        NAME_ORDER,
    )

    requests_with_counts = lookup_join(
        list_requests,
        matches.groupBy(*_FILTER_KEY).count(),
        _FILTER_KEY,
        salt_by=_REQUEST_KEY,
    )
    responses = lookup_join(
        requests_with_counts,
        _build_page_data(pages, ranked_matches, companies),
        _PAGE_KEY,
        salt_by=_REQUEST_KEY,
    )
    responses = responses.withColumn(
        "total", expr("IF(is_valid, coalesce(count, 0), NULL)")
    )
    status = when(col("is_valid"), OK).otherwise(INVALID)
    return responses.select(
        "request_id",
        status.alias("status"),
        *_page_envelope_columns(expr("coalesce(data, array())")),
    )


def answer_detail_requests(
    requests: DataFrame, companies: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return the :func:`get_company_detail` result for every request on the ``detail`` route."""
    detail_requests = requests.filter("route = 'detail'").select(
        "request_id", without_punctuation("cnpj").alias("cnpj")
    )
    details = build_company_details(
        *_filter_to_requested_companies(detail_requests, companies, expenses)
    )
    status = when(isnull("num_trimestres"), NOT_FOUND).otherwise(OK)
    detail_columns = (name for name in details.columns if name != "cnpj")
    responses = lookup_join(detail_requests, details, ["cnpj"], salt_by=_REQUEST_KEY)
    return responses.select(
        "request_id", "cnpj", status.alias("status"), *detail_columns
    )


def answer_history_requests(
    requests: DataFrame, companies: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return the :func:`get_expense_history` result for every request on the ``history`` route."""
    history_requests = _prepare_page_requests(requests, "history").withColumn(
        "cnpj", without_punctuation("cnpj")
    )
    status = (
        when(~col("is_valid"), INVALID).when(isnull("total"), NOT_FOUND).otherwise(OK)
    )
    histories = _build_expense_histories(
        *_filter_to_requested_companies(history_requests, companies, expenses)
    )
    return (
        lookup_join(history_requests, histories, ["cnpj"], salt_by=_REQUEST_KEY)
        .withColumn("total", expr("IF(is_valid, total, NULL)"))
        .select(
            "request_id",
            status.alias("status"),
            *_page_envelope_columns(_history_page()),
        )
    )


def answer_stats_requests(requests: DataFrame, dashboard: DataFrame) -> DataFrame:
    """Return the single ``dashboard`` row for every request on the ``stats`` route."""
    stats_requests = requests.filter("route = 'stats'").withColumn(
        "document", dashboard.select(struct("*")).scalar()
    )
    return stats_requests.select("request_id", lit(OK).alias("status"), "document.*")


def _page_offset(page_no: int, page_size: int) -> int:
    if page_no < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise InvalidPageError(f"pages count from 1 and hold 1 to {MAX_PAGE_SIZE} rows")
    return (page_no - 1) * page_size


def _prepare_page_requests(requests: DataFrame, route: str) -> DataFrame:
    """Select a route's requests, fill in pagination defaults, and add the offset (``skipped``) and ``is_valid``."""
    return (
        requests.filter(col("route") == route)
        .fillna({"page_no": 1, "page_size": DEFAULT_PAGE_SIZE})
        .selectExpr(
            "*",
            "(page_no - 1L) * page_size AS skipped",
            f"page_no >= 1 AND page_size BETWEEN 1 AND {MAX_PAGE_SIZE} AS is_valid",
        )
    )


def _prune_to_requested_pages(matches: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep only the matches that may be needed to build the requested pages.

    Broad terms match much of the registry, but deep pagination is rare. Matches are therefore first counted
    by two-byte name prefix, which preserves the name sort order and has at most 65,536 values.
    The cumulative counts identify the prefix at which each filter's deepest page ends.
    """
    matches_with_prefix = matches.withColumn(
        "initials", expr("substr(binary(razao_social), 1, 2)")
    )
    filter_window = Window.partitionBy(*_FILTER_KEY)
    prefix_counts = matches_with_prefix.groupBy(*_FILTER_KEY, "initials").count()
    preceding_count = F.sum("count").over(filter_window.orderBy("initials")) - col(
        "count"
    )
    buckets = prefix_counts.withColumns(
        {"before": preceding_count, "total": F.sum("count").over(filter_window)}
    )
    buckets = materialize(buckets, "sections")

    max_depth = expr("max(IF(skipped < total, skipped + page_size, 0)) AS depth")
    filter_depths = (
        lookup_join(
            pages, buckets.filter("before = 0"), _FILTER_KEY, "inner", salt_by=_PAGE_KEY
        )
        .groupBy(*_FILTER_KEY)
        .agg(max_depth)
    )
    required_buckets = buckets.join(filter_depths, _FILTER_KEY).filter("before < depth")
    prefix_cutoffs = required_buckets.groupBy(*_FILTER_KEY).agg(
        F.max("initials").alias("last")
    )
    matches_with_cutoff = lookup_join(
        matches_with_prefix,
        broadcast_if_small(prefix_cutoffs, "limits"),
        _FILTER_KEY,
        "inner",
        salt_by=["cnpj"],
    )
    return materialize(
        matches_with_cutoff.filter("initials <= last").select(*matches.columns),
        "reachable",
    )


def _build_page_data(
    pages: DataFrame, ranked_matches: DataFrame, companies: DataFrame
) -> DataFrame:
    """Build the ``data`` array for each non-empty page.

    The range join between pages and rows is binned into blocks of ``MAX_PAGE_SIZE``, so a page spans at most two.
    """
    page_blocks = f"array(skipped div {MAX_PAGE_SIZE}, (skipped + page_size - 1) div {MAX_PAGE_SIZE})"
    page_rows = (
        ranked_matches.withColumn("block", expr(f"(pos - 1) div {MAX_PAGE_SIZE}"))
        .join(
            pages.selectExpr("*", f"explode(array_distinct({page_blocks})) AS block"),
            [*_FILTER_KEY, "block"],
        )
        .filter("pos BETWEEN skipped + 1 AND skipped + page_size")
        .select(*_PAGE_KEY, "pos", "cnpj")
    )
    page_companies = companies.join(
        (
            page_rows
            if is_broadcastable(companies)
            else broadcast_if_small(page_rows, "page-rows")
        ),
        "cnpj",
    )
    return page_companies.groupBy(*_PAGE_KEY).agg(
        collect_sorted_list(struct(*COMPANY_COLUMNS), ["pos"]).alias("data")
    )


def _page_envelope_columns(data: Column) -> list[Column]:
    """Return the page response columns. An empty result has one page; a null ``total`` nulls ``pages`` and ``data``."""
    return [
        col("page_no"),
        col("page_size"),
        col("total"),
        expr(
            "CASE WHEN total > 0 THEN (total + page_size - 1) div page_size WHEN total = 0 THEN 1 END AS pages"
        ),
        when(isnotnull("total"), data).alias("data"),
    ]


def _filter_by_company(df: DataFrame, cnpj: str) -> DataFrame:
    return df.filter(col("cnpj") == without_punctuation(lit(cnpj)))


def _filter_to_requested_companies(
    requests: DataFrame, *tables: DataFrame
) -> list[DataFrame]:
    return [
        df.join(requests.select("cnpj").distinct(), "cnpj", "left_semi")
        for df in tables
    ]


def _build_expense_histories(companies: DataFrame, expenses: DataFrame) -> DataFrame:
    details = build_company_details(companies, expenses, *HISTORY_COLUMNS)
    return details.selectExpr("cnpj", "num_trimestres AS total", "despesas")


def _history_page() -> Column:
    return expr("slice(despesas, int(least(skipped, total)) + 1, page_size)")
