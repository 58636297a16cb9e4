"""CSV export definitions (headers and dialect) and the typed reader used by the warehouse load."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from quarterbook.errors import ConstraintError
from quarterbook.frames import find_any_row, with_columns_no_pushdown
from quarterbook.functions.money import TOTAL_TYPE, dot_amount
from quarterbook.functions.text import whole_number
from quarterbook.sources.store import Table

Paths = str | Sequence[str]

# Write standard CSV and preserve text exactly. By default Spark trims values and escapes with backslashes.
_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline CSV is not splittable, so limit each part file to roughly one task's worth of records.
    "maxRecordsPerFile": "2000000",
}
_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would drop every NUL inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    # Unquoted empty fields are always null. A sentinel that appears in no file stops "" from being null too.
    "nullValue": uuid.uuid4().hex,
}


def _csv_export(name: str, columns: Mapping[str, tuple[str, str]]) -> Table:
    """Build a CSV export table from a mapping of column name to (header name, data type)."""
    return Table(
        name,
        {column: data_type for column, (_, data_type) in columns.items()},
        file_format="csv",
        header=tuple(header_name for header_name, _ in columns.values()),
        write_options=_WRITE_OPTIONS,
        read_options=_READ_OPTIONS,
    )


def with_string_columns(export: Table) -> Table:
    """Return a copy of the export with all columns as strings, for values that may not fit their declared types."""
    return replace(export, columns=dict.fromkeys(export.columns, "string"))


def with_byte_order_mark(export: Table) -> Table:
    """Return a copy of the export that starts each part file with a BOM, so spreadsheets decode accents correctly."""
    return replace(
        export, header=("\N{BYTE ORDER MARK}" + export.header[0], *export.header[1:])
    )


_EXPENSE_COLUMNS = {
    "cnpj": ("CNPJ", "string"),
    "razao_social": ("RazaoSocial", "string"),
    "trimestre": ("Trimestre", "string"),
    "ano": ("Ano", "int"),
    "valor_despesas": ("ValorDespesas", TOTAL_TYPE),
}

CONSOLIDATED = _csv_export("consolidated", _EXPENSE_COLUMNS)
CONSOLIDATED_GZIP = replace(
    CONSOLIDATED,
    name="consolidated_gzip",
    write_options={**_WRITE_OPTIONS, "compression": "gzip"},
)
REGISTRY = _csv_export(
    "registry",
    {
        name: (name, "string")
        for name in ("cnpj", "registro_ans", "razao_social", "modalidade", "uf")
    },
)
DIRECTORY = with_byte_order_mark(replace(REGISTRY, name="directory"))
ENRICHED = with_string_columns(
    _csv_export(
        "enriched",
        {
            **_EXPENSE_COLUMNS,
            "registro_ans": ("RegistroANS", "string"),
            "modalidade": ("Modalidade", "string"),
            "uf": ("UF", "string"),
        },
    )
)
AGGREGATED = _csv_export(
    "aggregated",
    {
        "razao_social": ("RazaoSocial", "string"),
        "uf": ("UF", "string"),
        "total_despesas": ("TotalDespesas", TOTAL_TYPE),
        "media_despesas": ("MediaDespesas", TOTAL_TYPE),
        "desvio_padrao": ("DesvioPadrao", "double"),
        "num_registros": ("NumRegistros", "bigint"),
    },
)


def read_text_export(spark: SparkSession, export: Table, paths: Paths) -> DataFrame:
    """Read CSV files in an export's layout as string columns, matched by position.

    A BOM and quoted line breaks are supported. The read fails if a path is missing or a record has
    the wrong number of fields.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.schema(with_string_columns(export).schema)
        .options(**export.read_options)
        .csv(paths)
        .toDF(*export.columns)
    )


def read_typed_expenses(
    spark: SparkSession, paths: Paths, strict: bool = False
) -> DataFrame:
    """Read a consolidated export, applying the warehouse's column types and length limits. Empty fields are null.

    Values that fail conversion become null, and ``bad_column`` names the first such column in each row.
    With ``strict``, the files are validated eagerly and any invalid value raises ``ConstraintError``.
    """
    raw_df = read_text_export(spark, CONSOLIDATED, paths)
    text_df = raw_df.selectExpr(
        *(f"nullif({name}, '') AS {name}_text" for name in raw_df.columns)
    )
    typed_df = with_columns_no_pushdown(
        text_df,
        cnpj=_null_if_too_long("cnpj_text", 14),
        razao_social=_null_if_too_long("razao_social_text", 255),
        trimestre=_null_if_too_long("trimestre_text", 2),
        ano=whole_number("ano_text"),
        valor_despesas=dot_amount("valor_despesas_text"),
    )
    when_clauses = " ".join(
        f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN '{name}'"
        for name in raw_df.columns
    )
    validated_df = typed_df.withColumn("bad_column", expr(f"CASE {when_clauses} END"))
    if strict and (
        bad_row := find_any_row(validated_df.filter("bad_column IS NOT NULL"))
    ):
        raise ConstraintError(
            f"{bad_row[f'{bad_row.bad_column}_text']!r} is not a valid {bad_row.bad_column}"
        )
    return validated_df.select(*raw_df.columns, "bad_column")


def _null_if_too_long(text_col: str, max_length: int) -> Column:
    return expr(f"IF(length({text_col}) <= {max_length}, {text_col}, NULL)")
