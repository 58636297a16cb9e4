"""Run analysts' SQL scripts against the warehouse tables with Spark SQL.

Scripts use PostgreSQL syntax: double quotes delimit identifiers, and backslashes in single-quoted strings are literal.
"""

import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from quarterbook.errors import MissingInputError, ScriptError
from quarterbook.frames import union_all
from quarterbook.jobs.warehouse import compute_aggregates, drop_moments
from quarterbook.operators.ranking import with_row_number
from quarterbook.scratch import checkpoint

# View names for each table: the current name, and the Portuguese alias used by legacy scripts.
VIEW_NAMES = {
    "companies": ("companies", "operadoras_cadastro"),
    "expenses": ("expenses", "despesas_consolidadas"),
    "aggregates": ("aggregates", "despesas_agregadas"),
}

# NUMERIC without precision and scale has scale 0 in Spark, whereas PostgreSQL keeps all decimal places.
_DEFAULT_NUMERIC_CAST = "::decimal(38,10)"
_TOKEN_PATTERN = re.compile(
    r"""(?P<remark>--[^\n]*|/\*(?!\+).*?\*/|^[ \t]*\\echo\b[^\n]*)
      |(?P<numeric>::\s*numeric\b(?!\s*\())
      |"(?P<name>(?:[^"]|"")+)"
      |\be(?P<escaped>'(?:[^'\\]|''|\\.)*')
      |(?P<text>'(?:[^']|'')*')
      |`[^`]*`|.""",
    re.DOTALL | re.IGNORECASE | re.MULTILINE | re.VERBOSE,
)


def register_views(
    companies: DataFrame, expenses: DataFrame, aggregates: DataFrame | None = None
) -> None:
    """Register the three tables as temporary views. If ``aggregates`` is omitted, it is computed lazily."""
    if aggregates is None:
        aggregates = compute_aggregates(expenses, companies)
    tables = {
        "companies": companies,
        "expenses": expenses,
        "aggregates": drop_moments(aggregates),
    }
    for table, df in tables.items():
        for view_name in VIEW_NAMES[table]:
            df.createOrReplaceTempView(view_name)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, translating to Spark SQL and dropping ``\\echo``."""
    statement_tokens: list[list[str]] = [[]]
    for token in _TOKEN_PATTERN.finditer(script):
        if token[0] == ";":
            statement_tokens.append([])
        else:
            statement_tokens[-1].append(_translate_token(token))
    return [
        statement
        for tokens in statement_tokens
        if (statement := "".join(tokens).strip())
    ]


def run_script(spark: SparkSession, script: str) -> list[DataFrame]:
    """Run the statements in order and return their result sets, without collecting them to the driver.

    Each result is computed before the next statement starts. A failure raises ``ScriptError`` naming the statement.
    """
    results = []
    for statement_no, statement in enumerate(split_statements(script), 1):
        try:
            if (result := spark.sql(statement)).columns:
                results.append(checkpoint(result))
        except PySparkException as error:
            raise ScriptError(
                f"statement {statement_no} failed: {statement}\n{error}"
            ) from error
    if not results:
        raise MissingInputError("the script gives no result")
    return results


def build_report(results: list[DataFrame]) -> DataFrame:
    """Union all results into one DataFrame of ``result_no``, ``row_no``, ``header`` and ``fields`` cast to strings."""

    def to_report_rows(result_no: int, result: DataFrame) -> DataFrame:
        # Rename columns by position, since a result may have duplicate column names.
        column_names = [f"column_{i}" for i in range(len(result.columns))]
        fields = result.toDF(*column_names).select(
            array(*(col(name).cast("string") for name in column_names)).alias("fields")
        )
        metadata_columns = {"result_no": lit(result_no), "header": lit(result.columns)}
        return (
            with_row_number(fields, "row_no")
            .withColumns(metadata_columns)
            .select("result_no", "row_no", "header", "fields")
        )

    return union_all(
        *(
            to_report_rows(result_no, result)
            for result_no, result in enumerate(results, 1)
        )
    )


def _translate_token(token: re.Match) -> str:
    match token.lastgroup:
        case "remark":
            return " "
        case "numeric":
            return _DEFAULT_NUMERIC_CAST
        case "name":
            return "`" + token["name"].replace('""', '"').replace("`", "``") + "`"
        case "escaped":
            return token["escaped"]
        case "text":
            return token["text"].replace("\\", "\\\\")
    return token[0]
