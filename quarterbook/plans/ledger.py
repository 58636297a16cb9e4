"""Plans for profiling and cleaning raw ledger lines."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import consolidation, ledger, ledger_quality
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_input, read_inputs


def line_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line as kept by consolidation or with the cleaning step that drops it."""
    classified_lines = ledger.classify_lines(
        read_input(spark, data_dir, "ledger_lines")
    )
    return classified_lines.select("line_id", *ledger.FILER_PERIOD, "fate")


LINE_FATES_SQL = f"""
    SELECT line_id, nullif(nullif(reg_ans, ''), 'nan') AS reg_ans, ano, trimestre, fate FROM ({sql.CLASSIFIED_LINES})"""


def clean_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines used in consolidation, with trimmed keys and parsed amounts, for tracing totals to source."""
    claims = ledger.filter_claim_lines(read_input(spark, data_dir, "ledger_lines"))
    return claims.select("line_id", *ledger.FILER_PERIOD, "amount")


CLEAN_CLAIM_LINES_SQL = f"SELECT line_id, reg_ans, ano, trimestre, amount FROM ({sql.CLASSIFIED_LINES}) WHERE fate = 'kept'"


def quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim totals per filer and quarter, before the registry join."""
    return ledger.compute_quarterly_totals(clean_claim_lines(spark, data_dir))


QUARTERLY_TOTALS_SQL = sql.FILER_SUMS


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of counts for the lines and quarterly sums that consolidation keeps or drops."""
    lines, registry = read_inputs(spark, data_dir, "ledger_lines", "registry_raw")
    return consolidation.compute_funnel_counts(
        consolidation.with_filer_identity(
            ledger.aggregate_lines(ledger.classify_lines(lines)), registry
        )
    )


CLEANING_FUNNEL_SQL = f"""
    SELECT * FROM (SELECT {sql.LINE_COUNTERS} FROM ({sql.CLASSIFIED_LINES})) POSITIONAL JOIN (
        SELECT count(*) AS sums_formed, count(*) FILTER (cnpj IS NULL) AS sums_unmatched,
               count(*) FILTER (cnpj = '') AS sums_empty_cnpj,
               count(*) FILTER (cnpj != '' AND NOT is_valid) AS sums_invalid_cnpj,
               count(*) FILTER (is_valid) AS sums_kept
        FROM ({sql.IDENTIFIED_SUMS}))"""


def unmatched_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly totals that are dropped because their filer has no match in the registry."""
    return consolidation.find_unmatched_sums(
        quarterly_totals(spark, data_dir), read_input(spark, data_dir, "registry_raw")
    )


UNMATCHED_REGISTRATIONS_SQL = f"""
    SELECT reg_ans, ano, trimestre, n_lines, valor_despesas FROM ({sql.IDENTIFIED_SUMS}) WHERE cnpj IS NULL"""


def decimal_comma_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claim totals that include decimal-comma amounts with the totals from default parsing."""
    return ledger.compute_totals_by_notation(
        read_input(spark, data_dir, "ledger_lines")
    )


DECIMAL_COMMA_RECOVERY_SQL = rf"""
    SELECT reg_ans, ano, trimestre, count(amount) AS n_dot, {sql.total("amount")} AS dot_total,
           count(comma) AS n_comma, {sql.total("comma")} AS comma_total,
           {sql.total("coalesce(amount, comma)")} AS valor_despesas
    FROM (SELECT *, {sql.trim("vl_saldo_final")} AS written,
                 IF(regexp_full_match(written, '[+-]?(\d+|\d{{1,3}}(\.\d\d\d)+),\d+'),
                    TRY_CAST(replace(replace(written, '.', ''), ',', '.') AS DECIMAL(15,2)), NULL) AS comma
          FROM ({sql.CLASSIFIED_LINES}) WHERE fate NOT IN ('other', 'blank_key'))
    WHERE amount > 0 OR comma > 0 GROUP BY ALL"""


def validate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line has a positive amount, a key and a description."""
    return ledger_quality.compute_field_flags(
        read_input(spark, data_dir, "ledger_lines")
    )


VALIDATE_FIELDS_SQL = f"""
    SELECT line_id,
           coalesce({sql.is_number("written")} AND regexp_matches(written, '^[^-eE]*[1-9]')
                    OR lower(written) IN ('inf', '+inf', 'infinity', '+infinity'), false) AS amount_positive,
           coalesce({sql.trim("reg_ans")}, '') != '' AS key_present,
           coalesce({sql.trim("descricao")}, '') != '' AS description_present
    FROM (SELECT *, {sql.trim("vl_saldo_final")} AS written FROM ledger_lines)"""


def quarter_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's quarter from its date string and flag whether it matches the file's period."""
    return ledger_quality.derive_date_quarters(
        read_input(spark, data_dir, "ledger_lines")
    )


QUARTER_FROM_DATE_SQL = r"""
    SELECT line_id, dated IS NOT NULL AS parsed, 'Q' || coalesce(quarter(dated), 1) AS date_quarter,
           IF(ano IS NULL OR trimestre IS NULL, NULL, year(dated) = ano AND quarter(dated) || 'T' = trimestre)
           AS matches_period
    FROM (SELECT *, IF(regexp_full_match(data_ref, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                       AND data_ref >= '0001', TRY_CAST(data_ref[1:10] AS DATE), NULL) AS dated
          FROM ledger_lines)"""


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lines, since consolidation does not deduplicate them."""
    duplicates = ledger_quality.find_duplicate_lines(
        read_input(spark, data_dir, "ledger_lines")
    )
    return duplicates.select(
        "first_line_id", *ledger.FILER_PERIOD, "vl_saldo_final", "n_rows", "n_line_ids"
    )


REPEATED_LINES_REPORT_SQL = """
    SELECT min(line_id) AS first_line_id, reg_ans, ano, trimestre, vl_saldo_final, count(*) AS n_rows,
           count(DISTINCT line_id) AS n_line_ids
    FROM ledger_lines
    GROUP BY ano, trimestre, data_ref, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final
    HAVING count(*) > 1"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the claim amounts in each quarter."""
    return ledger_quality.estimate_amount_quantiles(clean_claim_lines(spark, data_dir))


def approx_distinct_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct filers per quarter, per year and overall."""
    return ledger_quality.estimate_distinct_filers(
        read_input(spark, data_dir, "ledger_lines")
    )


def approx_heavy_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter filers (about 1% or more of ledger lines) and estimate their line counts."""
    return ledger_quality.find_heavy_hitter_filers(
        read_input(spark, data_dir, "ledger_lines")
    )
