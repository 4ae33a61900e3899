"""Test builders for small synthetic input tables and XLSX files."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.defaults import COLUMN_MAP, TAXONOMY
from claimlens.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<code:string,amount:double>>": pa.list_(
        pa.struct({"code": pa.string(), "amount": pa.float64()})
    ),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(schema: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing fields with null.

    ``schema`` is a flat DDL string or the name of an input table.
    """
    columns = re.split(r",\s", SCHEMAS.get(schema, schema))
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, columns)]
    records = [
        row if isinstance(row, Mapping) else dict(zip(dict(fields), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from rows using :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Sequence) -> str:
    """Write all input tables. Omitted tables are empty, except the column map and taxonomy, which use the defaults."""
    rows_by_table = {
        "column_map": COLUMN_MAP,
        "reason_taxonomy": [(*entry, n) for n, entry in enumerate(TAXONOMY)],
        **tables,
    }
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def filings(*lines: Mapping) -> list[dict]:
    """Build filing rows in the given order. By default, each is a distinct plan for the same issuer and year."""
    defaults = {
        "source_file": "a.xlsx",
        "plan_year": 2026,
        "received_at": datetime(2025, 9, 1),
        "issuer_id": 1,
    }
    return [
        {"line_id": n, "plan_id": f"P{n}", "state": "AA", **defaults, **line}
        for n, line in enumerate(lines, start=1)
    ]


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an XLSX file. Each sheet is rows of values or raw XML; ``shared_strings`` holds each shared string's XML.

    Worksheet parts are numbered in reverse tab order, so a reader has to resolve the workbook relationships.
    """
    sheet_elements, relationships, parts = [], [], {}
    for sheet_id, (name, content) in enumerate(sheets.items(), start=1):
        part = f"worksheets/sheet{len(sheets) + 1 - sheet_id}.xml"
        sheet_elements.append(
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        )
        relationships.append(
            f'<Relationship Id="rId{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
        )
        sheet_data = (
            content if isinstance(content, str) else _rows_to_sheet_xml(content)
        )
        parts[f"xl/{part}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
        )
    if shared_strings:
        relationships.append(
            f'<Relationship Id="strings" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        )
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_SPREADSHEET_NS}"><si>{"</si><si>".join(shared_strings)}</si></sst>'
        )
    sheets_xml = f"<sheets>{''.join(sheet_elements)}</sheets>"
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets_xml}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )

    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return content.getvalue()


def _rows_to_sheet_xml(rows: Sequence[Sequence]) -> str:
    def to_cell_xml(value: object) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(to_cell_xml, row))}</row>" for row in rows)
