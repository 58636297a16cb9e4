"""Plans for pre-load data quality checks on the registry and the staged exports."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import etl
from quarterbook.operators import constraints, names
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_input, read_inputs
from quarterbook.sources.store import Store


def validate_tax_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the validation status of every registry tax ID, and write valid and invalid rows separately."""
    validated = etl.split_by_tax_id(
        read_input(spark, data_dir, "registry_raw"), Store(spark, out_dir)
    )
    return validated.select("src_order", "cnpj", "verdict", "is_valid")


VALIDATE_TAX_IDS_SQL = f"""
    SELECT *, {sql.tax_id_status("cnpj")} AS verdict, verdict = 'valid' AS is_valid
    FROM (SELECT src_order, {sql.extract_digits("cnpj")} AS cnpj FROM registry_raw)"""


def check_expense_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged expenses that violate a row-level constraint, with the failing columns."""
    return _select_violations(
        constraints.check_expenses(read_input(spark, data_dir, "staged_expenses"))
    )


CHECK_EXPENSE_CONSTRAINTS_SQL = f"SELECT src_order, violations FROM ({sql.CHECKED_EXPENSES}) WHERE len(violations) > 0"


def check_company_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged companies that violate a row-level constraint, with the failing columns."""
    return _select_violations(
        constraints.check_companies(read_input(spark, data_dir, "staged_companies"))
    )


CHECK_COMPANY_CONSTRAINTS_SQL = f"SELECT src_order, violations FROM ({sql.CHECKED_COMPANIES}) WHERE len(violations) > 0"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each of the two staged tables."""
    return constraints.find_staged_duplicate_keys(
        *read_inputs(spark, data_dir, "staged_companies", "staged_expenses")
    )


CHECK_UNIQUE_SQL = f"""
    SELECT tabela, cnpj, ano, trimestre, count(*) AS n_rows, min(src_order) AS first_order, max(src_order) AS last_order
    FROM (SELECT 'expenses' AS tabela, cnpj, {sql.trim("ano")} AS ano, trimestre, src_order FROM staged_expenses
          WHERE ano IS NOT NULL AND trimestre IS NOT NULL
          UNION ALL SELECT 'companies', cnpj, NULL, NULL, src_order FROM staged_companies)
    WHERE cnpj IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged expenses with no matching company, and flag those whose company is in the staged registry."""
    tables = read_inputs(
        spark, data_dir, "staged_expenses", "companies", "staged_companies"
    )
    return constraints.find_orphan_expenses(*tables)


CHECK_FOREIGN_KEY_SQL = """
    SELECT src_order, cnpj, EXISTS (FROM staged_companies s WHERE s.cnpj = e.cnpj) AS in_staged_registry
    FROM staged_expenses e WHERE cnpj IS NOT NULL AND cnpj NOT IN (SELECT cnpj FROM companies)"""


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax IDs that have more than one company name in the staged expenses."""
    return names.find_name_conflicts(read_input(spark, data_dir, "staged_expenses"))


NAME_CONFLICTS_SQL = """
    SELECT cnpj, count(DISTINCT razao_social) AS n_names, list_sort(list_distinct(list(razao_social))) AS names,
           count(*) AS n_rows
    FROM staged_expenses WHERE cnpj IS NOT NULL GROUP BY cnpj HAVING n_names > 1"""


def _select_violations(checked_rows: DataFrame) -> DataFrame:
    return checked_rows.filter("size(violations) > 0").select("src_order", "violations")
