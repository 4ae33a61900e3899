"""Executor-side XLSX parser that extracts cell text from one sheet.

Besides the compressed file, a task holds only one batch of rows in memory, regardless of sheet size.
"""

import functools
import io
import itertools
import json
import posixpath
import re
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa

MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
ROWS_PER_BATCH = 4096
STRINGS_PER_BLOCK, UNPACKED_BLOCKS = 128, 1024

DECODED_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("plan_year", pa.int32()),
        ("status", pa.string()),
        ("reason", pa.string()),
        ("withdraws", pa.bool_()),
        ("sheet_name", pa.string()),
        ("row_num", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ]
)

# Exceptions that a truncated, encrypted or otherwise corrupt archive can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_DUPLICATE_ID_OUTCOME = {
    "status": "shared_id",
    "reason": "Another workbook has the same id",
}

# XLSX escapes characters that XML can't represent as UTF-16 code units like _x000D_. A surrogate pair takes two.
_UTF16_ESCAPE_PATTERN = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")


def decode_batches(
    workbooks: Iterator[pa.RecordBatch], sheet_match: str
) -> Iterator[pa.RecordBatch]:
    """Yield the non-empty rows of each workbook's data sheet, followed by one ``status`` row for that workbook.

    Rows are emitted in batches as they are decoded. If corruption is detected after some have been emitted, the
    status row sets ``withdraws`` so they can be dropped downstream.
    """
    for batch in workbooks:
        for index in range(batch.num_rows):
            (workbook,) = batch.slice(index, 1).to_pylist()
            content = workbook.pop("file_bytes")
            has_duplicate_id = workbook.pop("shares_id")
            if has_duplicate_id:
                yield pa.RecordBatch.from_pylist(
                    [workbook | _DUPLICATE_ID_OUTCOME], DECODED_SCHEMA
                )
            else:
                yield from _decode_workbook(content, workbook, sheet_match)


def _decode_workbook(
    content: bytes, file_metadata: dict, sheet_match: str
) -> Iterator[pa.RecordBatch]:
    outcome = {
        "status": "no_sheet",
        "reason": f"No sheet name contains '{sheet_match}'",
    }
    has_emitted_rows = False
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
                "{*}sheets/{*}sheet"
            )
            if (
                sheet := next(
                    (sheet for sheet in sheets if sheet_match in sheet.attrib["name"]),
                    None,
                )
            ) is not None:
                row_metadata = file_metadata | {
                    "file_name": None,
                    "sheet_name": sheet.get("name"),
                }
                for rows in itertools.batched(
                    _iter_sheet_rows(archive, sheet), ROWS_PER_BATCH
                ):
                    records = [
                        row_metadata | {"row_num": row_num, "cells": cells}
                        for row_num, cells in rows
                    ]
                    yield pa.RecordBatch.from_pylist(records, DECODED_SCHEMA)
                    has_emitted_rows = True
                outcome = {"status": "ok", "sheet_name": sheet.get("name")}
    except _CORRUPT_FILE_ERRORS as error:
        outcome = {
            "status": "unreadable",
            "reason": f"{type(error).__name__}: {error}",
            "withdraws": has_emitted_rows,
        }
    yield pa.RecordBatch.from_pylist([file_metadata | outcome], DECODED_SCHEMA)


class _SharedStrings:
    """A workbook's shared string table, which cells reference by index.

    Any cell can reference any string, so all are kept in memory, compressed in blocks to about their size in the file.
    Decompressed blocks are held in an LRU cache. Strings are indexed by first occurrence, so most lookups hit it.
    """

    def __init__(self, strings: Iterable[str]) -> None:
        blocks = [
            zlib.compress(json.dumps(chunk).encode(), 1)
            for chunk in itertools.batched(strings, STRINGS_PER_BLOCK)
        ]
        self._unpacked = functools.lru_cache(UNPACKED_BLOCKS)(
            lambda index: json.loads(zlib.decompress(blocks[index]))
        )

    def __getitem__(self, number: int) -> str:
        if number < 0:
            raise IndexError(f"there is no shared string {number}")
        return self._unpacked(number // STRINGS_PER_BLOCK)[number % STRINGS_PER_BLOCK]


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet: ElementTree.Element
) -> Iterator[tuple[int, list[str | None]]]:
    parts_by_id, shared = {}, _SharedStrings(())
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared = _SharedStrings(
                itertools.starmap(
                    _parse_string_item, _iter_elements(archive, part, "sst", "si")
                )
            )
    relationship_id = {
        name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
    }["id"]
    return _rows(archive, parts_by_id[relationship_id], shared)


def _rows(
    archive: zipfile.ZipFile, part: str, shared: _SharedStrings
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield ``(row_num, cells)`` for each non-empty row. A row or cell with no reference follows the previous one."""
    row_num = 0
    column_number = functools.cache(_column_number)
    for row, namespace in _iter_elements(archive, part, "sheetData", "row"):
        row_num = int(row.get("r", row_num + 1))
        column = 0
        values_by_column = {}
        value_tag = f"{namespace}v"
        for cell in row.findall(f"{namespace}c"):
            column = column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
            cell_type = cell.get("t")
            value = cell.findtext(value_tag)
            if cell_type == "s" and value:
                value = shared[int(value)]
            elif (
                cell_type == "inlineStr"
                and (inline := cell.find(f"{namespace}is")) is not None
            ):
                value = _parse_string_item(inline, namespace)
            if value:
                values_by_column[column] = value
        if values_by_column:
            if not 1 <= row_num <= MAX_ROWS or max(values_by_column) > MAX_COLUMNS:
                raise ValueError(f"row {row_num} lies outside the sheet")
            yield row_num, list(
                map(values_by_column.get, range(1, max(values_by_column) + 1))
            )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, parent: str, tag: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Stream ``(element, namespace)`` for each ``tag`` child of ``parent``, freeing elements once processed."""
    with archive.open(part) as stream:
        events = ElementTree.iterparse(stream, ("start",))
        parent_element = next(
            (element for _, element in events if element.tag.endswith(f"}}{parent}")),
            None,
        )
        if parent_element is None:
            return
        # An element is fully parsed once the next one starts or the part ends.
        namespace, pending = parent_element.tag.removesuffix(parent), None
        qualified_tag = namespace + tag
        for _, element in events:
            if element.tag == qualified_tag:
                if pending is not None:
                    yield pending, namespace
                pending = element
                del parent_element[:]
        if pending is not None:
            yield pending, namespace


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Return a string item's plain text or concatenated rich-text runs, excluding phonetic guides."""
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return (
        _UTF16_ESCAPE_PATTERN.sub(_decode_utf16_escapes, text) if "_x" in text else text
    )


def _decode_utf16_escapes(units: re.Match) -> str:
    return bytes.fromhex(re.sub("[_x]", "", units[0])).decode("utf-16-be", "replace")


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + string.ascii_uppercase.index(letter) + 1
    return number
