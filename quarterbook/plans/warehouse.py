"""Warehouse load and maintenance queries.

Maintenance queries modify the warehouse in ``out_dir``. If it does not exist yet, it is bootstrapped from the
``companies`` and ``expenses`` input tables, which are never modified.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from quarterbook.frames import union_all
from quarterbook.jobs import maintenance, warehouse
from quarterbook.operators import aggregates, constraints, merging
from quarterbook.plans import sql_terms as sql
from quarterbook.sources.database import Database
from quarterbook.sources.inputs import read_input, read_inputs
from quarterbook.sources.store import Store, Table

NEW_SINCE = datetime(2025, 1, 1, tzinfo=UTC)

_BOTH_TABLES = (warehouse.COMPANIES, warehouse.EXPENSES)


def load_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the staged exports into companies, expenses and aggregates, and return row counts and totals per table."""
    store = Store(spark, out_dir)
    warehouse.load(
        *read_inputs(spark, data_dir, "staged_companies", "staged_expenses"),
        store,
        strict,
    )
    return warehouse.summarize_tables(store.current())


LOAD_WAREHOUSE_SQL = f"""
    WITH loaded_companies AS ({sql.FIRST_VALID_COMPANIES}),
    loaded_expenses AS ({sql.deduplicate_expenses("src_order", "loaded_companies")})
    SELECT 'companies' AS tabela, count(*) AS registros,
           (SELECT count(*) FROM staged_companies) - count(*) AS rejeitados, NULL::DECIMAL(20,2) AS total_despesas
    FROM loaded_companies
    UNION ALL
    SELECT 'expenses', count(*), (SELECT count(*) FROM staged_expenses) - count(*), sum(valor_despesas)::DECIMAL(20,2)
    FROM loaded_expenses
    UNION ALL
    SELECT 'aggregates', count(DISTINCT (e.razao_social, uf)), 0, sum(valor_despesas)::DECIMAL(20,2)
    FROM loaded_expenses e JOIN loaded_companies USING (cnpj)"""


def company_stats_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse's statistics per company name and state, and return the stored table."""
    store = Store(spark, out_dir)
    warehouse.publish_aggregates(
        *read_inputs(spark, data_dir, "expenses", "companies"), store
    )
    return store.read(warehouse.AGGREGATES).select(
        *aggregates.GROUP, *aggregates.STATISTICS
    )


COMPANY_STATS_TABLE_SQL = f"""
    SELECT razao_social, coalesce(uf, 'N/A') AS uf, {sql.total()} AS total_despesas,
           {sql.mean("valor_despesas")} AS media_despesas, stddev_samp(valor_despesas)::DECIMAL(15,2) AS desvio_padrao,
           count(*) AS num_registros
    FROM ({sql.EXPENSES_WITH_STATE}) GROUP BY 1, 2"""


def refresh_aggregates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_since: datetime = NEW_SINCE,
) -> DataFrame:
    """Publish aggregates of the historical expenses, then incrementally merge those loaded since ``new_since``."""
    expenses_df, companies_df = read_inputs(spark, data_dir, "expenses", "companies")
    store = Store(spark, out_dir)
    is_new = col("created_at") >= new_since
    historical_df = expenses_df.filter(~is_new | isnull("created_at"))
    new_df = expenses_df.filter(is_new)
    warehouse.publish_aggregates(historical_df, companies_df, store)
    refreshed_df = warehouse.merge_into_aggregates(
        new_df, companies_df, store, f"since {new_since.isoformat()}"
    )
    return refreshed_df.select(*aggregates.GROUP, *aggregates.STATISTICS, "outcome")


REFRESH_AGGREGATES_SQL = f"""
    SELECT razao_social, coalesce(uf, 'N/A') AS uf, {sql.total()} AS total_despesas,
           {sql.mean("valor_despesas")} AS media_despesas, stddev_samp(valor_despesas) AS desvio_padrao,
           count(*) AS num_registros,
           CASE count(*) FILTER (created_at >= TIMESTAMPTZ '{NEW_SINCE.isoformat()}')
                WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
    FROM ({sql.EXPENSES_WITH_STATE}) GROUP BY 1, 2"""


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview :func:`reload_periods`: return the expenses it would add, drop, restate or rename."""
    expenses_df, staged_df, companies_df = read_inputs(
        spark, data_dir, "expenses", "staged_expenses", "companies"
    )
    return merging.find_restatements(
        expenses_df, constraints.select_loadable_expenses(staged_df, companies_df)
    )


RESTATEMENT_DIFF_SQL = f"""
    WITH sent AS ({sql.deduplicate_expenses("src_order")})
    SELECT cnpj, ano, trimestre,
           CASE WHEN kept.id IS NULL THEN 'added' WHEN sent.src_order IS NULL THEN 'dropped'
                WHEN kept.valor_despesas != sent.valor_despesas THEN 'restated'
                WHEN kept.razao_social != sent.razao_social THEN 'renamed' END AS outcome,
           kept.valor_despesas AS old_amount, sent.valor_despesas AS new_amount,
           (coalesce(new_amount, 0) - coalesce(old_amount, 0))::DECIMAL(20,2) AS difference
    FROM (FROM expenses SEMI JOIN sent USING (ano, trimestre)) kept FULL JOIN sent USING (cnpj, ano, trimestre)
    WHERE outcome IS NOT NULL"""


def reload_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite only the quarters present in the staged expenses, and return the full table."""
    store = _init_warehouse(spark, data_dir, out_dir, _BOTH_TABLES)
    reloaded_df = maintenance.reload_periods(
        read_input(spark, data_dir, "staged_expenses"), store
    )
    return reloaded_df.select(
        *constraints.EXPENSE_KEY, *constraints.EXPENSE_FIELDS, "reloaded"
    )


RELOAD_PERIODS_SQL = f"""
    WITH sent AS ({sql.deduplicate_expenses("src_order")})
    SELECT cnpj, ano, trimestre, razao_social, valor_despesas, true AS reloaded FROM sent
    UNION ALL
    SELECT cnpj, ano, trimestre, razao_social, valor_despesas, false
    FROM expenses ANTI JOIN sent USING (ano, trimestre)"""


def upsert_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged expenses by company and quarter, and return the full table with each row's outcome."""
    store = _init_warehouse(spark, data_dir, out_dir, _BOTH_TABLES)
    return maintenance.upsert_expenses(
        read_input(spark, data_dir, "staged_expenses"), store
    )


UPSERT_EXPENSES_SQL = f"""
    SELECT cnpj, ano, trimestre, coalesce(sent.razao_social, kept.razao_social) AS razao_social,
           coalesce(sent.valor_despesas, kept.valor_despesas) AS valor_despesas,
           CASE WHEN kept.id IS NULL THEN 'inserted'
                WHEN sent.razao_social != kept.razao_social OR sent.valor_despesas != kept.valor_despesas THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM expenses kept FULL JOIN ({sql.deduplicate_expenses("src_order DESC")}) sent USING (cnpj, ano, trimestre)"""


def registry_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview :func:`upsert_companies`: return the companies that are new, changed or absent in the staged registry."""
    companies_df, staged_df = read_inputs(
        spark, data_dir, "companies", "staged_companies"
    )
    return merging.diff_registry(
        companies_df, constraints.select_loadable_companies(staged_df)
    )


REGISTRY_DIFF_SQL = f"""
    WITH sent AS ({sql.FIRST_VALID_COMPANIES})
    SELECT cnpj, 'changed' AS outcome, [name FOR name IN [
        IF(kept.registro_ans IS DISTINCT FROM sent.registro_ans, 'registro_ans', NULL),
        IF(kept.razao_social IS DISTINCT FROM sent.razao_social, 'razao_social', NULL),
        IF(kept.modalidade IS DISTINCT FROM sent.modalidade, 'modalidade', NULL),
        IF(kept.uf IS DISTINCT FROM sent.uf, 'uf', NULL)] IF name IS NOT NULL] AS changed_columns
    FROM companies kept JOIN sent USING (cnpj) WHERE len(changed_columns) > 0
    UNION ALL SELECT cnpj, 'added', [] FROM sent ANTI JOIN companies USING (cnpj)
    UNION ALL SELECT cnpj, 'absent', [] FROM companies ANTI JOIN sent USING (cnpj)"""


def upsert_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged registry by tax ID, and return the full table with each row's outcome."""
    store = _init_warehouse(spark, data_dir, out_dir, (warehouse.COMPANIES,))
    return maintenance.upsert_companies(
        read_input(spark, data_dir, "staged_companies"), store
    )


UPSERT_COMPANIES_SQL = f"""
    WITH sent AS (SELECT cnpj, registro_ans, razao_social, modalidade, uf FROM ({sql.FIRST_VALID_COMPANIES})),
    kept AS (SELECT cnpj, registro_ans, razao_social, modalidade, uf FROM companies),
    changed AS (FROM sent EXCEPT FROM kept)
    SELECT *, IF(cnpj IN (SELECT cnpj FROM kept), 'updated', 'inserted') AS outcome FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM kept ANTI JOIN changed USING (cnpj)"""


def quarterly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Upsert both staged exports, rebuild the aggregates and dashboard, and return how each aggregate changed."""
    store = _init_warehouse(spark, data_dir, out_dir, _BOTH_TABLES)
    return maintenance.refresh_warehouse(
        *read_inputs(spark, data_dir, "staged_companies", "staged_expenses"),
        store,
        database,
    )


QUARTERLY_REFRESH_SQL = f"""
    WITH sent_companies AS ({sql.FIRST_VALID_COMPANIES}),
    merged_companies AS (
        FROM sent_companies UNION ALL BY NAME FROM companies ANTI JOIN sent_companies USING (cnpj)),
    sent AS ({sql.deduplicate_expenses("src_order DESC", "merged_companies")}),
    merged_expenses AS (FROM sent UNION ALL BY NAME FROM expenses ANTI JOIN sent USING (cnpj, ano, trimestre)),
    earlier AS ({COMPANY_STATS_TABLE_SQL}),
    later AS (WITH companies AS (FROM merged_companies), expenses AS (FROM merged_expenses) {COMPANY_STATS_TABLE_SQL})
    SELECT razao_social, uf, later.* EXCLUDE (razao_social, uf), earlier.total_despesas AS old_total,
           CASE WHEN earlier.num_registros IS NULL THEN 'inserted' WHEN later.num_registros IS NULL THEN 'removed'
                WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM later FULL JOIN earlier USING (razao_social, uf)"""


def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested companies and their expenses, and return the keys of the remaining rows."""
    store = Store(spark, out_dir)
    changes_df = read_input(spark, data_dir, "company_changes")
    maintenance.delete_companies(
        changes_df, store, _read_input_tables(spark, data_dir, _BOTH_TABLES)
    )
    return _read_stored_keys(store)


_STORED_KEYS_SQL = """
    SELECT 'companies' AS tabela, id, cnpj FROM companies UNION ALL SELECT 'expenses', id, cnpj FROM expenses"""

CASCADE_DELETE_SQL = f"FROM ({_STORED_KEYS_SQL}) ANTI JOIN (FROM company_changes WHERE op = 'delete') USING (cnpj)"


def cascade_rekey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the requested tax ID changes to companies and expenses, and return each row's old and new tax ID."""
    store = Store(spark, out_dir)
    changes_df = read_input(spark, data_dir, "company_changes")
    applied_df = maintenance.rekey_companies(
        changes_df, store, _read_input_tables(spark, data_dir, _BOTH_TABLES)
    )
    keys_df = _read_stored_keys(store).join(
        applied_df.selectExpr("new_cnpj AS cnpj", "cnpj AS old_cnpj"), "cnpj", "left"
    )
    return keys_df.selectExpr(
        "tabela", "id", "coalesce(old_cnpj, cnpj) AS old_cnpj", "cnpj"
    )


CASCADE_REKEY_SQL = rf"""
    WITH requests AS (
        SELECT cnpj, first(new_cnpj ORDER BY change_id DESC) AS new_cnpj FROM company_changes
        WHERE op = 'rekey' AND cnpj IN (SELECT cnpj FROM companies) GROUP BY cnpj),
    applied AS (
        FROM requests WHERE regexp_full_match(new_cnpj, '\d{{14}}') AND new_cnpj NOT IN (SELECT cnpj FROM companies)
        QUALIFY count(*) OVER (PARTITION BY new_cnpj) = 1)
    SELECT tabela, id, k.cnpj AS old_cnpj, coalesce(new_cnpj, k.cnpj) AS cnpj
    FROM ({_STORED_KEYS_SQL}) k LEFT JOIN applied USING (cnpj)"""


def _init_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None, tables: tuple[Table, ...]
) -> Store:
    store = Store(spark, out_dir)
    warehouse.bootstrap_tables(store, _read_input_tables(spark, data_dir, tables))
    return store


def _read_input_tables(
    spark: SparkSession, data_dir: str, tables: tuple[Table, ...]
) -> dict[Table, DataFrame]:
    return {table: read_input(spark, data_dir, table.name) for table in tables}


def _read_stored_keys(store: Store) -> DataFrame:
    release = store.current()
    key_dfs = (
        release.read(table).selectExpr(f"'{table.name}' AS tabela", "id", "cnpj")
        for table in _BOTH_TABLES
    )
    return union_all(*key_dfs)
