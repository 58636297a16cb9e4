"""Builders for small, synthetic test inputs: tables, archives, workbooks and tax IDs."""

import io
import zipfile
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.sources.inputs import SCHEMAS

_RELATIONSHIP = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(data_dir, table: str, rows) -> Path:
    """Append the rows to an input table as a new Parquet file and return its path."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), table_dir / "_landing")
    return (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def read_table(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def with_check_digits(digits: str) -> str:
    """Append the two check digits to a 12-digit CNPJ base."""
    for _ in range(2):
        remainder = (
            sum(int(digit) * (2 + i % 8) for i, digit in enumerate(reversed(digits)))
            % 11
        )
        digits += str(0 if remainder < 2 else 11 - remainder)
    return digits


def cnpj(number: int) -> str:
    """Return a valid, zero-padded tax ID. Larger numbers give larger IDs."""
    return with_check_digits(f"{number:08d}0001")


def make_company_rows(*companies) -> list[tuple]:
    """Build warehouse company rows from ``(number, name, uf)`` tuples."""
    return [
        (number, cnpj(number), f"R{number}", name, "Cooperativa", uf, None)
        for number, name, uf in companies
    ]


def make_expense_rows(*expenses) -> list[tuple]:
    """Build warehouse expense rows from ``(company number, name, period like "3T2025", amount)`` tuples."""
    return [
        (
            row_id,
            cnpj(number),
            name,
            period[:2],
            int(period[2:]),
            Decimal(amount),
            instant(f"{period[2:]}-12-31"),
        )
        for row_id, (number, name, period, amount) in enumerate(expenses, 1)
    ]


def with_row_numbers(rows, start: int = 1) -> list[tuple]:
    """Prepend a sequential row number to each row."""
    return [(number, *row) for number, row in enumerate(rows, start)]


def make_archive(members: dict, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def make_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first tab contains ``sheet_data`` but is stored after a dummy sheet in the archive."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{number}" Type="{_RELATIONSHIP}/{rel_type}" Target="{target}"/>'
            for number, (rel_type, target) in enumerate(targets, 1)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    def build_sheet(rows: str) -> str:
        return (
            f"<worksheet {_SHEET_NAMESPACE}><sheetData>{rows}</sheetData></worksheet>"
        )

    sheets_xml = (
        '<sheet name="a" sheetId="2" r:id="r2"/><sheet name="b" sheetId="1" r:id="r1"/>'
    )
    workbook_xml = f'<workbook {_SHEET_NAMESPACE} xmlns:r="{_RELATIONSHIP}"><sheets>{sheets_xml}</sheets></workbook>'
    return make_archive(
        {
            "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": workbook_xml,
            "xl/_rels/workbook.xml.rels": build_relationships(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/sheet1.xml": build_sheet(
                '<row><c r="A1"><v>1</v></c></row><row><c r="A2"><v>2</v></c></row>'
            ),
            "xl/worksheets/sheet2.xml": build_sheet(sheet_data),
            "xl/sharedStrings.xml": f"<sst {_SHEET_NAMESPACE}>{shared_strings}</sst>",
        }
    )


def make_workbook(rows) -> bytes:
    """Build a workbook of inline string cells, omitting cells whose value is ``None``."""

    def build_cells(row_no: int, row) -> str:
        return "".join(
            f'<c r="{chr(ord("A") + column)}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            for column, value in enumerate(row)
            if value is not None
        )

    return make_workbook_from_xml(
        "".join(
            f"<row>{build_cells(row_no, row)}</row>"
            for row_no, row in enumerate(rows, 1)
        )
    )


def make_listing_html(*links: str) -> str:
    return "".join(f'<a href="{link}">{link}</a>' for link in links)


def failing_once(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    return rows.mapInArrow(fail_first_attempt, rows.schema)
