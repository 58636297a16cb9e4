"""Plans for company entity resolution across renames, tax ID changes and typos."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import changes, names, registry
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.inputs import read_input, read_inputs


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each expense the first name recorded for its tax ID, so reports do not split a renamed company."""
    return names.canonicalize_names(read_input(spark, data_dir, "expenses"))


CANONICAL_NAMES_SQL = """
    SELECT id, cnpj, first_name AS razao_social, razao_social AS original_name, first_name != razao_social AS renamed
    FROM expenses
    JOIN (SELECT cnpj, arg_min(razao_social, id) AS first_name FROM expenses GROUP BY cnpj) USING (cnpj)"""


def suggest_orphan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each staged expense with an unknown tax ID to the closest company name, for manual review."""
    return names.suggest_companies(
        *read_inputs(spark, data_dir, "staged_expenses", "companies")
    )


def resolve_rekey_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former tax ID to its current value through successive changes, and flag cyclic chains."""
    return changes.final_tax_ids(read_input(spark, data_dir, "company_changes"))


RESOLVE_REKEY_CHAINS_SQL = r"""
    WITH RECURSIVE successors AS (
        SELECT cnpj, arg_max(new_cnpj, change_id) AS new_cnpj FROM company_changes
        WHERE op = 'rekey' AND regexp_full_match(cnpj, '\d{14}') AND regexp_full_match(new_cnpj, '\d{14}')
        GROUP BY cnpj),
    walked_back AS (
        SELECT cnpj, new_cnpj AS final_cnpj, 1::BIGINT AS hops FROM successors
        WHERE new_cnpj NOT IN (SELECT cnpj FROM successors)
        UNION ALL
        SELECT s.cnpj, final_cnpj, hops + 1 FROM successors s JOIN walked_back w ON s.new_cnpj = w.cnpj)
    SELECT cnpj, final_cnpj, hops, hops IS NULL AS endless FROM successors LEFT JOIN walked_back USING (cnpj)"""


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group registrations linked by shared tax IDs into connected components, one per company."""
    return registry.identity_groups(read_input(spark, data_dir, "registry_raw"))


COMPANY_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE ties AS (
        SELECT DISTINCT member, IF({sql.tax_id_status("cnpj")} = 'valid', cnpj, NULL) AS cnpj
        FROM (SELECT {sql.trim("registro_ans")} AS member, {sql.extract_digits("cnpj")} AS cnpj FROM registry_raw)
        WHERE member != ''),
    reached AS (
        SELECT member AS registro_ans, member FROM ties
        UNION
        SELECT registro_ans, b.member FROM reached JOIN ties a USING (member) JOIN ties b ON a.cnpj = b.cnpj)
    SELECT registro_ans, min(member) AS group_id, count(DISTINCT member) AS n_registrations,
           count(DISTINCT cnpj) AS n_cnpjs
    FROM reached JOIN ties USING (member) GROUP BY registro_ans"""
