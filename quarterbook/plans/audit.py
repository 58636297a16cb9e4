"""Audit queries that detect double-counted and dropped amounts in the consolidated expenses."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import accounts, consolidation
from quarterbook.plans import ledger
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_input

_CLAIMS_SQL = f"""
    SELECT *, coalesce({sql.trim("cd_conta_contabil")}, '') AS account FROM ({sql.CLASSIFIED_LINES}) WHERE fate = 'kept'"""
_BALANCE_CLAIMS_SQL = f"WITH ledger_lines AS (FROM balance_lines) {_CLAIMS_SQL}"


def account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim totals per quarter and account, exposing reserves that the keyword filter matches along with expenses."""
    return accounts.compute_account_totals(read_input(spark, data_dir, "ledger_lines"))


ACCOUNT_TOTALS_SQL = f"""
    SELECT ano, trimestre, account, count(*) AS n_lines, {sql.total("amount")} AS valor_despesas
    FROM ({_CLAIMS_SQL}) GROUP BY ALL"""


def leaf_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each quarterly total is double-counted by summing parent accounts with their children."""
    return accounts.compute_leaf_totals(read_input(spark, data_dir, "balance_lines"))


LEAF_ACCOUNT_TOTALS_SQL = f"""
    WITH claims AS ({_BALANCE_CLAIMS_SQL})
    SELECT reg_ans, ano, trimestre, {sql.total("amount")} AS valor_despesas,
           {sql.total("IF(is_parent, amount, 0)")} AS parent_total,
           {sql.total("IF(is_parent, 0, amount)")} AS leaf_total
    FROM (SELECT *, account != '' AND EXISTS (
              FROM claims part
              WHERE part.reg_ans = own.reg_ans AND part.ano IS NOT DISTINCT FROM own.ano
                AND part.trimestre IS NOT DISTINCT FROM own.trimestre
                AND part.account != own.account AND starts_with(part.account, own.account)) AS is_parent
          FROM claims own)
    GROUP BY ALL"""


def single_quarter_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filer's single-quarter expenses as its year-to-date closing balances minus its opening balances."""
    return accounts.compute_quarter_movements(
        read_input(spark, data_dir, "balance_lines")
    )


SINGLE_QUARTER_AMOUNTS_SQL = f"""
    SELECT reg_ans, ano, trimestre, count(*) AS n_lines, count(*) - count(opening) AS n_without_opening,
           {sql.total("amount")} AS closing_total, {sql.total("opening")} AS opening_total,
           {sql.total("amount - opening")} AS quarter_amount,
           {sql.total("IF(opening IS NULL, amount, 0)")} AS unknown_total
    FROM (SELECT *, {sql.parse_amount_any_notation("vl_saldo_inicial")} AS opening FROM ({_BALANCE_CLAIMS_SQL})) GROUP BY ALL"""


def reconcile_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balances that do not reconcile.

    A parent account must equal the sum of its children, and an opening balance must equal the previous
    quarter's closing balance.
    """
    return accounts.find_balance_discrepancies(
        read_input(spark, data_dir, "balance_lines")
    )


RECONCILE_BALANCES_SQL = f"""
    WITH lines AS (
        SELECT {sql.trim("reg_ans")} AS reg_ans, ano, trimestre, {sql.trim("cd_conta_contabil")} AS code,
               {sql.parse_amount_any_notation("vl_saldo_inicial")} AS opening, {sql.parse_amount_any_notation("vl_saldo_final")} AS closing
        FROM balance_lines WHERE ano IS NOT NULL AND trimestre IN ('1T', '2T', '3T', '4T')),
    balances AS MATERIALIZED (
        SELECT reg_ans, ano, trimestre, code, IF(count(opening) = count(*), sum(opening), NULL) AS opening,
               IF(count(closing) = count(*), sum(closing), NULL) AS closing
        FROM lines WHERE reg_ans NOT IN ('', 'nan') AND code != '' GROUP BY 1, 2, 3, 4),
    children AS (
        SELECT reg_ans, ano, trimestre, above.code, above.closing AS filed, own.closing
        FROM balances own JOIN balances above USING (reg_ans, ano, trimestre)
        WHERE own.code != above.code AND starts_with(own.code, above.code)
        QUALIFY above.code = max(above.code) OVER (PARTITION BY reg_ans, ano, trimestre, own.code)),
    checks AS (
        SELECT reg_ans, ano, trimestre, code, 'parts' AS check_name, filed,
               IF(count(closing) = count(*), sum(closing), NULL) AS expected
        FROM children GROUP BY 1, 2, 3, 4, 6
        UNION ALL
        SELECT reg_ans, ano, own.trimestre, code, 'carry', own.opening, earlier.closing
        FROM balances own JOIN balances earlier USING (reg_ans, ano, code)
        WHERE ascii(own.trimestre) = ascii(earlier.trimestre) + 1)
    SELECT reg_ans, ano, trimestre, code AS cd_conta_contabil, check_name, filed::DECIMAL(20,2) AS filed,
           expected::DECIMAL(20,2) AS expected, (filed - expected)::DECIMAL(20,2) AS difference
    FROM checks WHERE filed IS NULL OR filed IS DISTINCT FROM expected"""


def invalid_tax_id_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly totals dropped because the filer's tax ID in the registry is invalid, with the reason."""
    registry = read_input(spark, data_dir, "registry_raw")
    return consolidation.find_invalid_sums(
        ledger.quarterly_totals(spark, data_dir), registry
    )


INVALID_TAX_ID_TOTALS_SQL = f"""
    SELECT * EXCLUDE (is_valid), {sql.tax_id_status("cnpj")} AS verdict
    FROM ({sql.IDENTIFIED_SUMS}) WHERE cnpj IS NOT NULL AND NOT is_valid"""


def recoverable_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List for review the totals that are unmatched because a spreadsheet coerced the registration to a number."""
    registry = read_input(spark, data_dir, "registry_raw")
    return consolidation.find_recoverable_sums(
        ledger.quarterly_totals(spark, data_dir), registry
    )


RECOVERABLE_REGISTRATIONS_SQL = rf"""
    SELECT lost.*, min(registro_ans) AS registro_ans
    FROM ({ledger.UNMATCHED_REGISTRATIONS_SQL}) lost
    JOIN (SELECT DISTINCT {sql.trim("registro_ans")} AS registro_ans FROM registry_raw)
      ON ltrim(split_part(reg_ans, '.', 1), '0') = ltrim(split_part(registro_ans, '.', 1), '0')
    WHERE regexp_full_match(reg_ans, '\d+(\.0+)?') AND regexp_full_match(registro_ans, '\d+(\.0+)?')
    GROUP BY ALL HAVING count(*) = 1"""
