"""Reusable SQL fragments for the business rules shared by the DuckDB reference queries.

They are implemented independently of the Spark expressions, so that each can be validated against the other.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_number(expr: str) -> str:
    """Check whether the trimmed string is a number in dot-decimal notation."""
    return rf"regexp_full_match({trim(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"


def parse_amount(expr: str) -> str:
    """Parse a dot-decimal string to two decimal places, or null if it is invalid."""
    return (
        f"CASE WHEN {is_number(expr)} THEN TRY_CAST({trim(expr)} AS DECIMAL(15,2)) END"
    )


def parse_amount_any_notation(expr: str) -> str:
    """Parse a dot-decimal or comma-decimal string to two decimal places, or null if it is invalid."""
    comma_decimal = (
        rf"regexp_extract({trim(expr)}, '^[+-]?(\d+|\d{{1,3}}(\.\d{{3}})+),\d+$')"
    )
    return f"coalesce({parse_amount(expr)}, TRY_CAST(translate({comma_decimal}, ',.', '.') AS DECIMAL(15,2)))"


def parse_integer(expr: str) -> str:
    """Parse an optionally signed string of digits as an integer, or null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({trim(expr)}, '[+-]?\d+') THEN TRY_CAST({trim(expr)} AS INTEGER) END"


def extract_digits(expr: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace(coalesce({expr}, ''), '[^0-9]', '', 'g')"


def tax_id_status(cnpj: str) -> str:
    """Return the first check that a digits-only CNPJ fails, or ``valid``. Weights cycle 2 to 9 from the right."""

    def check_digit_mismatch(position: int) -> str:
        remainder = f"list_sum([{cnpj}[i]::INT * (2 + ({position - 1} - i) % 8) FOR i IN range(1, {position})]) % 11"
        return f"{cnpj}[{position}]::INT != CASE WHEN {remainder} < 2 THEN 0 ELSE 11 - {remainder} END"

    return f"""CASE WHEN length({cnpj}) != 14 THEN 'length' WHEN {cnpj} = repeat({cnpj}[1], 14) THEN 'repeated'
        WHEN {check_digit_mismatch(13)} THEN 'first_digit' WHEN {check_digit_mismatch(14)} THEN 'second_digit' ELSE 'valid' END"""


def ratio(dividend: str, divisor: str, data_type: str = "DECIMAL(20,2)") -> str:
    """Divide to two decimal places, ties away from zero. Uses integers because DuckDB divides decimals as doubles."""
    numerator, denominator = (
        f"(({operand})::DECIMAL(30,2) * 100)::HUGEINT"
        for operand in (dividend, divisor)
    )
    return f"(sign({numerator}) * ((200 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)) * 0.01)::{data_type}"


def mean(expr: str, data_type: str = "DECIMAL(15,2)") -> str:
    """Aggregate to the mean, rounded to two decimal places."""
    return ratio(f"sum({expr})", f"count({expr})", data_type)


def total(expr: str = "valor_despesas") -> str:
    """Aggregate to the sum, or 0 if there are no non-null values."""
    return f"coalesce(sum({expr}), 0)::DECIMAL(20,2)"


def growth_percent(initial: str, final: str) -> str:
    """Compute the percentage change from ``initial`` to ``final``."""
    return ratio(f"({final} - {initial})::DECIMAL(25,2) * 100", initial)


def format_currency(amount: str) -> str:
    """Format a non-negative amount as Brazilian currency, e.g. ``R$ 1.234,56``."""
    return f"'R$ ' || replace(format('{{:,}}', trunc({amount})::BIGINT), ',', '.') || ',' || right(({amount})::TEXT, 2)"


QUARTER_NUMBER = "(ano * 4 + trimestre[1]::INT - 1)"

CLASSIFIED_LINES = f"""
    SELECT *, CASE WHEN NOT coalesce(upper(descricao) LIKE '%EVENTO%' OR upper(descricao) LIKE '%SINISTRO%', false)
                       THEN 'other'
                   WHEN coalesce(reg_ans, '') IN ('', 'nan') THEN 'blank_key'
                   WHEN amount IS NULL THEN 'unparsable'
                   WHEN amount <= 0 THEN 'non_positive'
                   ELSE 'kept' END AS fate
    FROM (SELECT * REPLACE ({trim("reg_ans")} AS reg_ans), {parse_amount("vl_saldo_final")} AS amount FROM ledger_lines)"""

LINE_COUNTERS = "count(*) AS lines_read, " + ", ".join(
    f"count(*) FILTER (fate = '{status}') AS lines_{status}"
    for status in ("other", "blank_key", "unparsable", "non_positive", "kept")
)

FILER_SUMS = f"""
    SELECT reg_ans, ano, trimestre, count(*) AS n_lines, {total("amount")} AS valor_despesas
    FROM ({CLASSIFIED_LINES}) WHERE fate = 'kept' GROUP BY ALL"""

IDENTIFIED_SUMS = f"""
    SELECT sums.*, cnpj, razao_social, {tax_id_status("cnpj")} = 'valid' AND cnpj IS NOT NULL AS is_valid
    FROM ({FILER_SUMS}) sums LEFT JOIN (
        SELECT {trim("registro_ans")} AS reg_ans, {extract_digits("cnpj")} AS cnpj, nullif(razao_social, '') AS razao_social
        FROM registry_raw QUALIFY row_number() OVER (PARTITION BY {trim("registro_ans")} ORDER BY src_order) = 1
    ) USING (reg_ans)"""

CHECKED_COMPANIES = r"""
    SELECT *, [name FOR name IN [
        IF(regexp_full_match(cnpj, '\d{14}'), NULL, 'cnpj'),
        IF(length(registro_ans) > 50, 'registro_ans', NULL),
        IF(length(razao_social) <= 255, NULL, 'razao_social'),
        IF(length(modalidade) > 100, 'modalidade', NULL),
        IF(length(uf) != 2, 'uf', NULL)] IF name IS NOT NULL] AS violations
    FROM staged_companies"""

CHECKED_EXPENSES = f"""
    SELECT *, [name FOR name IN [
        IF(length(cnpj) <= 14, NULL, 'cnpj'),
        IF(length(razao_social) <= 255, NULL, 'razao_social'),
        IF(trimestre IN ('1T', '2T', '3T', '4T'), NULL, 'trimestre'),
        IF(ano BETWEEN 2020 AND 2030, NULL, 'ano'),
        IF(valor_despesas > 0, NULL, 'valor_despesas')] IF name IS NOT NULL] AS violations
    FROM (SELECT * REPLACE ({parse_integer("ano")} AS ano, {parse_amount("valor_despesas")} AS valor_despesas)
          FROM staged_expenses)"""

FIRST_VALID_COMPANIES = f"""
    SELECT * FROM ({CHECKED_COMPANIES}) WHERE len(violations) = 0
    QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY src_order) = 1"""


def deduplicate_expenses(order_by: str, companies_table: str = "companies") -> str:
    """Select the first valid staged expense per key by ``order_by``, with the key's row count as ``n_versions``."""
    return f"""
    SELECT *, count(*) OVER (PARTITION BY cnpj, ano, trimestre) AS n_versions FROM ({CHECKED_EXPENSES})
    WHERE len(violations) = 0 AND cnpj IN (SELECT cnpj FROM {companies_table})
    QUALIFY row_number() OVER (PARTITION BY cnpj, ano, trimestre ORDER BY {order_by}) = 1"""


EXPENSES_WITH_STATE = (
    "SELECT expenses.*, uf, modalidade FROM expenses LEFT JOIN companies USING (cnpj)"
)

COMPANY_GROWTH = f"""
    SELECT *, IF(despesa_inicial > 0 AND despesa_final > 0, {growth_percent("despesa_inicial", "despesa_final")}, NULL)
              AS crescimento_percentual
    FROM (SELECT cnpj, max(razao_social) AS razao_social, count(*) AS total_trimestres,
                 first(valor_despesas ORDER BY ano, trimestre) AS despesa_inicial,
                 last(valor_despesas ORDER BY ano, trimestre) AS despesa_final
          FROM expenses GROUP BY cnpj HAVING count(*) >= 2)"""

COMPANY_DETAILS = f"""
    SELECT c.id, cnpj, c.razao_social, registro_ans, modalidade, uf, {total()} AS total_despesas,
           count(e.id) AS num_trimestres
    FROM companies c LEFT JOIN expenses e USING (cnpj) GROUP BY ALL"""

TOP_COMPANIES = f"""
    SELECT row_number() OVER (ORDER BY total_despesas DESC, cnpj, razao_social)::INT AS pos, *
    FROM (SELECT cnpj, razao_social, {total()} AS total_despesas, uf FROM ({EXPENSES_WITH_STATE}) GROUP BY ALL)
    QUALIFY pos <= 5"""

STATE_SHARES = f"""
    SELECT uf, {total()} AS total_despesas, count(DISTINCT cnpj) AS num_operadoras,
           {ratio("sum(valor_despesas) * 100", "SELECT sum(valor_despesas) FROM expenses")}::DOUBLE AS percentual
    FROM ({EXPENSES_WITH_STATE}) WHERE uf IS NOT NULL GROUP BY uf"""
