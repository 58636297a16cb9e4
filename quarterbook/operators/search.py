"""Case-insensitive, accent-sensitive substring search on registry names and tax IDs. ``%`` and ``_`` are wildcards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_like,
    split,
    struct,
    transform,
    translate,
    when,
)

from quarterbook.frames import spread
from quarterbook.functions.text import wildcard_to_regex
from quarterbook.operators.keys import deduplicate_by_key, lookup_join
from quarterbook.scratch import broadcast_if_small, materialize

_MAX_NGRAM_LENGTH = 8
# Generating a company's n-grams for one additional length costs about as much as testing this many terms.
_MIN_TERMS_PER_LENGTH = 24


def search_registry(
    companies: DataFrame, term: str | None = None, uf: str | None = None
) -> DataFrame:
    """Filter companies by search term and state. A filter that is empty or ``None`` is ignored."""
    if uf:
        companies = companies.filter(col("uf") == uf.upper())
    if term:
        lower_term = lower(lit(term))
        companies = companies.filter(
            _is_match(
                lower("razao_social"),
                _longest_literal(lower_term),
                _term_to_regex(lower_term),
            )
        )
    return companies


def normalize_term(term: Column) -> Column:
    """Lowercase the term, treating null as empty, and strip the redundant ``%`` from wildcard-only terms."""
    lower_term = lower(coalesce(term, lit("")))
    return when(_has_literal_text(lower_term), lower_term).otherwise(
        translate(lower_term, "%", "")
    )


def match_terms(companies: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each company to the rows of ``terms`` that it matches.

    The ``term`` values must be distinct and normalized with :func:`normalize_term`.
    """
    has_literal = _has_literal_text(col("term"))
    return _match_by_ngrams(companies, terms.filter(has_literal)).union(
        _match_by_length(companies, terms.filter(~has_literal))
    )


def build_term_report(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """Count requests (``n_requests``) and matches (``n_companies``) per lowercased ``term`` on the ``list`` route."""
    searches = requests.filter("route = 'list' AND search_term != ''").groupBy(
        lower("search_term").alias("typed")
    )
    request_counts = searches.agg(count("*").alias("n_requests"))
    terms = materialize(
        request_counts.withColumn("term", normalize_term(col("typed"))), "terms"
    )
    match_counts = (
        match_terms(companies, terms.select("term").distinct()).groupBy("term").count()
    )
    return lookup_join(terms, match_counts, ["term"]).selectExpr(
        "typed AS term", "n_requests", "coalesce(count, 0) AS n_companies"
    )


def _has_literal_text(term: Column) -> Column:
    return term.rlike("[^%_]")


def _match_by_length(companies: DataFrame, terms: DataFrame) -> DataFrame:
    """Match wildcard-only terms to any text that is long enough. With at most one term per length, no join is needed."""
    max_length = greatest(F.length(lower("razao_social")), F.length("cnpj"))
    term_array = terms.agg(collect_list(struct("*"))).scalar()
    return companies.select(inline(term_array), *companies.columns).filter(
        regexp_count("term", lit("_")) <= max_length
    )


def _match_by_ngrams(companies: DataFrame, terms: DataFrame) -> DataFrame:
    """Match terms that contain literal text, using an n-gram join to avoid a cross join with all companies.

    A match must contain every literal n-gram of the term, so one of them is used as the join key against the
    companies' n-grams, and only the resulting candidates are verified. Each term uses the n-gram that is
    rarest among the terms, which keeps the number of candidates per company low as the number of terms grows.
    """
    parsed_terms = terms.withColumns(
        {
            "stretch": _longest_literal(col("term")),
            "pattern": _term_to_regex(col("term")),
        }
    )
    literals = parsed_terms.withColumn("text", col("stretch").cast("binary"))
    ngram_lengths = lit(_choose_ngram_lengths(literals))
    max_usable_length = array_max(
        F.filter(ngram_lengths, lambda length: length <= F.length("text"))
    )
    term_ngrams = _explode_ngrams(literals.withColumn("n", max_usable_length)).select(
        *parsed_terms.columns, "piece"
    )
    ngrams_with_counts = lookup_join(
        term_ngrams, term_ngrams.groupBy("piece").count(), ["piece"], salt_by=["term"]
    )
    rarest_ngrams = deduplicate_by_key(
        ngrams_with_counts, ["term"], struct("count", "piece")
    ).drop("count")

    company_texts = (
        spread(companies)
        .withColumn("lower_name", lower("razao_social"))
        .withColumn("text", concat_ws("%", "lower_name", "cnpj").cast("binary"))
        .withColumn("n", explode(ngram_lengths))
    )
    term_lookup = broadcast_if_small(rarest_ngrams, "term-pieces")
    candidates = lookup_join(
        _explode_ngrams(company_texts),
        term_lookup,
        ["piece"],
        "inner",
        salt_by=["cnpj"],
    )
    first_occurrences = candidates.filter(
        "NOT contains(substr(text, 1, place + n - 2), piece)"
    )
    matches = first_occurrences.filter(
        _is_match(col("lower_name"), col("stretch"), col("pattern"))
    )
    return matches.select(*terms.columns, *companies.columns)


def _is_match(lower_name: Column, literal: Column, pattern: Column) -> Column:
    """Check whether the name or tax ID matches a term.

    Spark recompiles the regex for every row, so it is evaluated only on texts that contain ``literal``.
    """

    def matches_text(text: Column) -> Column:
        return text.contains(literal) & (isnull(pattern) | regexp_like(text, pattern))

    return matches_text(lower_name) | matches_text(col("cnpj"))


def _longest_literal(term: Column) -> Column:
    """Return the term's longest substring without wildcards."""
    literals_with_length = transform(
        split(term, "[%_]"), lambda text: struct(octet_length(text), text.alias("text"))
    )
    return array_max(literals_with_length)["text"]


def _term_to_regex(term: Column) -> Column:
    """Convert the term to a regex, or return null if a substring check for its :func:`_longest_literal` is enough."""
    return when(term.rlike("_|[^%]%++[^%]"), wildcard_to_regex(term))


def _choose_ngram_lengths(literals: DataFrame) -> list[int]:
    """Choose the n-gram lengths in bytes: the shortest needed, plus each length that enough terms can use.

    Terms whose own length is not chosen fall back to the next shorter one.
    """
    term_counts_by_length = dict(
        literals.groupBy(least(F.length("text"), lit(_MAX_NGRAM_LENGTH)))
        .count()
        .collect()
    )
    min_length = min(term_counts_by_length, default=_MAX_NGRAM_LENGTH)
    lengths, unassigned_count = [min_length], 0
    for length in range(_MAX_NGRAM_LENGTH, min_length, -1):
        unassigned_count += term_counts_by_length.get(length, 0)
        if unassigned_count >= _MIN_TERMS_PER_LENGTH:
            lengths.append(length)
            unassigned_count = 0
    return lengths


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode the binary ``text`` into one row per ``n``-byte n-gram (``piece``), with its 1-based position (``place``)."""
    positions = df.filter("n <= length(text)").withColumn(
        "place", expr("explode(sequence(1, length(text) - n + 1))")
    )
    return positions.withColumn("piece", expr("substr(text, place, n)"))
