"""Tests for XLSX decoding and harmonization, using synthetic workbooks, some deliberately corrupted."""

import csv
import gc
import io
import re
import tracemalloc
import zipfile
from pathlib import Path
from xml.dom import minidom

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimlens.fields import REASONS
from claimlens.plans import dashboard, harmonize
from claimlens.plans.outputs import Outputs
from claimlens.queries import jobs
from claimlens.queries.sql import definition
from claimlens.sources import workbooks, xlsx
from claimlens.sources.defaults import COLUMN_MAP, default_column_map
from claimlens.sources.tables import read_table, table_path
from tests import builders
from tests.comparing import assert_same_rows, run_sql

HEADER = [
    "Issuer_ID",
    " State ",
    "Plan_ID",
    "Plan_Number_Claims_Denied_Other",
    "Notes",
    'Rate_Review"',
]


def build_workbooks_df(spark, *contents, plan_year=2026):
    rows = [
        (file_id, f"{file_id}.xlsx", plan_year, content)
        for file_id, content in enumerate(contents)
    ]
    return builders.make_dataframe(spark, "filing_workbooks", rows)


def test_cell_text_is_preserved_across_storage_formats(spark):
    sheet_xml = """
        <row r="2"><c r="B2" t="s"><v>0</v></c><c r="D2" t="s"><v>1</v></c><c r="F2" t="s"><v>2</v></c></row>
        <row r="3"><c r="A3"/><c r="B3" t="s"><v>2</v></c></row>
        <row r="7"><c r="AB7"><f>1+1</f><v>2.50</v></c></row>
        <row><c t="inlineStr"><is><t xml:space="preserve"> </t></is></c><c t="str"><v>x</v></c></row>"""
    shared_strings = [
        "<t>A &amp; B_x000D_</t>",
        "<r><rPr><b/></rPr><t>Go</t></r><r><t>ld </t></r><rPh><t>no</t></rPh>",
        "<t/>",
    ]
    content = builders.make_workbook(
        {"ind qhp": [["no"]], "2026 Ind QHP": sheet_xml, "Ind QHP copy": [["no"]]},
        shared_strings,
    )
    rows = workbooks.select_decoded_rows(
        workbooks.decode_workbooks(build_workbooks_df(spark, content))
    ).collect()
    assert {row.sheet_name for row in rows} == {"2026 Ind QHP"}
    assert {row.row_num: row.cells for row in rows} == {
        2: [None, "A & B\r", None, "Gold "],
        7: [None] * 27 + ["2.50"],
        8: [" ", "x"],
    }


def test_large_sheet_is_fully_decoded(spark):
    content = builders.make_workbook(
        {"Ind QHP": [[row_num] for row_num in range(1, 9001)]}
    )
    decoded_df = workbooks.select_decoded_rows(
        workbooks.decode_workbooks(build_workbooks_df(spark, content))
    )
    assert decoded_df.filter("cells[0] = string(row_num)").distinct().count() == 9000


def test_invalid_files_are_logged_as_rejected_and_yield_no_rows(spark, tmp_path):
    valid_xlsx = builders.make_workbook({"Ind QHP": [["State"]]})
    files = {
        "filing_py2024_id1.xlsx": valid_xlsx,
        "filing_py2024_id2.xlsx": valid_xlsx[: len(valid_xlsx) // 2],
        "filing_py2024_id3.xlsx": builders.make_workbook({"Read me": [["State"]]}),
        "filing_py2024_id4.xlsx": builders.make_workbook(
            {"Ind QHP": "<row><c><v>1</v></c></row>" * 5000 + "<row>"}
        ),
        "filing_py2024_id5.xlsx": b"",
        "filing_py2024_id6.xlsx": valid_xlsx,
        "a 100% copy_py2025_id6.xlsx": valid_xlsx,
        "FILING_PY2025.XLSX": valid_xlsx,
        "no_year.xlsx": valid_xlsx,
        "notes.txt": b"not a workbook",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)

    outputs = Outputs(spark, str(tmp_path / "out"))
    scanned_df = harmonize.scan_workbooks(
        outputs, workbooks.read_workbooks(spark, str(tmp_path / "in"))
    )
    assert sorted(row.plan_year for row in scanned_df.collect()) == [2024, 2025]
    rejected_rows = outputs.read("rejected_workbooks").collect()
    assert all(row.reason for row in rejected_rows)
    assert {row.file_name: row.status for row in rejected_rows} == {
        "filing_py2024_id2.xlsx": "unreadable",
        "filing_py2024_id3.xlsx": "no_sheet",
        "filing_py2024_id4.xlsx": "unreadable",
        "filing_py2024_id5.xlsx": "unreadable",
        "filing_py2024_id6.xlsx": "shared_id",
        "a 100% copy_py2025_id6.xlsx": "shared_id",
        "no_year.xlsx": "no_plan_year",
    }


def test_decoded_rows_are_discarded_when_end_of_large_sheet_is_corrupt(spark, tmp_path):
    rows_xml = "<row><c><v>1</v></c></row>" * (2 * xlsx.ROWS_PER_BATCH)
    files_df = build_workbooks_df(
        spark,
        *(
            builders.make_workbook({"Ind QHP": rows_xml + suffix})
            for suffix in ("", "<row><c>", '<row r="x"/>')
        ),
    )
    outputs = Outputs(spark, str(tmp_path))
    scanned_df = harmonize.scan_workbooks(outputs, files_df)
    assert dict(scanned_df.groupBy("file_id").count().collect()) == {
        0: 2 * xlsx.ROWS_PER_BATCH
    }
    rejected_df = outputs.read("rejected_workbooks").select("file_id", "status")
    assert dict(rejected_df.collect()) == {1: "unreadable", 2: "unreadable"}


def test_decoder_memory_does_not_grow_with_row_count(monkeypatch):
    monkeypatch.setattr(xlsx, "ROWS_PER_BATCH", 256)
    monkeypatch.setattr(xlsx, "UNPACKED_BLOCKS", 4)

    def measure_peak_overhead(num_rows):
        sheet_xml = "".join(
            f'<row><c t="s"><v>{n}</v></c><c t="s"><v>0</v></c></row>'
            for n in range(num_rows)
        )
        content = builders.make_workbook(
            {"Ind QHP": sheet_xml}, [f"<t>Plan number {n}</t>" for n in range(num_rows)]
        )
        input_batch = pa.RecordBatch.from_pylist(
            [{"file_id": 1, "file_bytes": content, "shares_id": False}]
        )
        # Clear Python's free lists; otherwise objects allocated in one call are reused untraced by the next.
        gc.collect()
        tracemalloc.start()
        arrow_baseline = pa.total_allocated_bytes()
        arrow_peak = 0
        decoded_count = 0
        for batch in xlsx.decode_batches([input_batch], "Ind QHP"):
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
            for cells in batch["cells"].drop_null().to_pylist():
                assert cells == [f"Plan number {decoded_count}", "Plan number 0"]
                decoded_count += 1
        _, python_peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert decoded_count == num_rows
        return python_peak + arrow_peak - 2 * len(content)

    assert measure_peak_overhead(30_000) < 1.2 * measure_peak_overhead(2000)


def test_every_escaped_character_is_decoded(spark):
    content = builders.make_workbook(
        {"Ind QHP": [["a_x2028_b", "_xD83D__xde00_", "_x005F_x0041_", "_xD800_"]]}
    )
    decoded_df = workbooks.decode_workbooks(
        builders.make_dataframe(
            spark, "filing_workbooks", [(1, "a.xlsx", 2026, content)]
        )
    )
    assert workbooks.select_decoded_rows(decoded_df).first().cells == [
        "a\u2028b",
        "😀",
        "_x0041_",
        "\ufffd",
    ]


def test_similar_file_names_get_distinct_ids_and_duplicate_ids_are_rejected(
    spark, tmp_path
):
    def write_workbooks(*names):
        for name in names:
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(
                builders.make_workbook({"Ind QHP": [["State"]]})
            )

    write_workbooks(
        "filing_py2025_1.xlsx",
        "filing_py2026_1.xlsx",
        "late files/filing_py2026_1.xlsx",
        "a_py2026_id7.xlsx",
    )
    file_ids = [
        row.file_id for row in workbooks.read_workbooks(spark, str(tmp_path)).collect()
    ]
    assert len(file_ids) == len(set(file_ids)) == 4 and 7 in file_ids

    write_workbooks("b_py2025_id7.xlsx")
    decoded_df = workbooks.decode_workbooks(
        workbooks.read_workbooks(spark, str(tmp_path))
    ).filter("file_id = 7")
    assert [(row.status, row.row_num) for row in decoded_df.collect()] == [
        ("shared_id", None)
    ] * 2


def test_harmonization_accounts_for_every_file_row_and_column(spark, tmp_path):
    data_rows = [
        ["7.0", "aa", "P1", "**"],
        ["pending", "AA", "P2", 5],
        [" ", "AA", "P3"],
        ["* means withheld"],
    ]
    valid_xlsx = builders.make_workbook(
        {"Ind QHP": [["Title"]] * 5 + [HEADER, *data_rows]}
    )
    misplaced_header_xlsx = builders.make_workbook(
        {"Ind QHP": [["Title"]] * 6 + [HEADER, *data_rows]}
    )
    outputs = Outputs(spark, str(tmp_path))
    harmonize.harmonize_workbooks(
        outputs,
        build_workbooks_df(spark, valid_xlsx, misplaced_header_xlsx, b"junk"),
        default_column_map(spark),
    )

    assert_same_rows(
        outputs.read("plan_panel")
        .select("row_num", "issuer_id", "state", "den_other", "den_other_flag")
        .collect(),
        [
            (7, 7, "AA", None, "suppressed_small_cell"),
            (8, None, "AA", 5.0, None),
            (9, None, "AA", None, "blank"),
        ],
    )
    assert_same_rows(
        outputs.read("issuer_panel").select("issuer_id", "plan_count").collect(),
        [(7, 1), (None, 2)],
    )
    assert_same_rows(
        outputs.read("row_reconciliation").collect(),
        [(0, 2026, "GEN3", 4, 3, 2, 'Notes; Rate_Review"')],
    )
    assert_same_rows(
        outputs.read("rejected_workbooks").select("file_id", "status").collect(),
        [(1, "no_header"), (2, "unreadable")],
    )

    log_rows = [
        row
        for path in sorted(tmp_path.glob("releases/*/quality_log/*.csv"))
        for row in csv.DictReader(path.open())
    ]
    assert [(row["dq_id"], row["rows_affected"]) for row in log_rows] == [
        ("DQ-009", "3"),
        ("DQ-003", "4"),
        ("DQ-001", "2"),
        *[("DQ-005", "3")] * 9,
        ("DQ-004", "1"),
    ]


def test_default_column_map_matches_sample_tables(spark, small_tables):
    assert_same_rows(
        COLUMN_MAP, read_table(spark, small_tables, "column_map").collect()
    )


def test_full_refresh_of_sample_workbooks_matches_reference_implementation(
    spark, medium_tables, tmp_path
):
    """Expected results come from an independent parser and the SQL definitions, run on sheet rows and filing lines."""
    input_tables = {
        name: pq.read_table(table_path(medium_tables, name)).to_pylist()
        for name in (
            "reason_taxonomy",
            "inpatient_payments",
            "outpatient_payments",
            "physician_payments",
        )
    }
    files = pq.read_table(table_path(medium_tables, "filing_workbooks")).to_pylist()
    folder = builders.write_tables(
        tmp_path,
        sheet_rows=[row for file in files for row in read_sheet_rows_with_dom(file)],
    )
    loaded_file_ids = [row["file_id"] for row in read_records("sheet_headers", folder)]
    mapped_rows = sorted(
        read_records("schema_map", folder),
        key=lambda row: (row["file_id"], row["row_num"]),
    )
    id_matches = [
        re.fullmatch(r"\s*(\d+)(\.0)?\s*", row["issuer_id"]) for row in mapped_rows
    ]
    filing_rows = builders.filings(
        *(
            row | {"issuer_id": match and int(match[1])}
            for row, match in zip(mapped_rows, id_matches)
        )
    )
    # Lines with an unparseable issuer ID are grouped as one issuer. The SQL definitions need a numeric sentinel for it.
    filled_rows = [row | {"issuer_id": row["issuer_id"] or -1} for row in filing_rows]
    builders.write_tables(tmp_path, plan_filings=filled_rows, **input_tables)

    outputs = Outputs(spark, str(tmp_path / "out"))
    summary_df = jobs.full_refresh(spark, medium_tables, outputs.root)

    plans = sorted(read_records("plan_panel", folder), key=lambda row: row["line_id"])
    columns = ["file_id", "row_num", *list(plans[0])[1:]]
    expected = [
        source | plan | {"issuer_id": source["issuer_id"]}
        for source, plan in zip(filing_rows, plans)
    ]
    assert_same_rows(
        outputs.read("plan_panel").select(columns).collect(),
        [map(row.get, columns) for row in expected],
    )

    (headline,), (claim_value,) = read_records(
        "headline_metrics", folder
    ), read_records("claim_value_summary", folder)
    row_counts = [
        len(read_records(name, folder))
        for name in ("plan_panel", "issuer_panel", "fact_denials")
    ]
    metrics = map(
        headline.get,
        ["basis_year", "latest_denial_rate", "total_opportunity", "calibration_status"],
    )
    rejected_count = len(files) - len(loaded_file_ids)
    assert_same_rows(
        summary_df.collect(),
        [(rejected_count, *row_counts, claim_value["claim_value"], *metrics)],
    )

    totals_by_file = dict.fromkeys(loaded_file_ids, [0, 0, 0, 0, 0.0, 0.0])
    seen_issuer_keys = set()
    for line in expected:
        deltas = [
            1,
            line["reason_reconciles"],
            sum((line[reason] or 0) > 0 for reason in REASONS),
            0,
            0,
            0,
        ]
        if (line["plan_year"], line["issuer_id"]) not in seen_issuer_keys:
            seen_issuer_keys.add((line["plan_year"], line["issuer_id"]))
            deltas[3:] = (
                1,
                line["issuer_claims_received_total"] or 0,
                line["issuer_claims_denied_total"] or 0,
            )
        totals_by_file[line["file_id"]] = [
            total + delta
            for total, delta in zip(totals_by_file[line["file_id"]], deltas)
        ]
    dashboard.publish_provenance(outputs)
    sources_df = outputs.read("dashboard_sources").filter("source_kind = 'workbook'")
    loaded_df = sources_df.filter("status = 'ok'")
    provenance_df = loaded_df.selectExpr(
        "bigint(source_id)", "kept_rows", "reconciling_rows", *sources_df.columns[-4:]
    )
    assert_same_rows(
        provenance_df.collect(),
        [(file_id, *totals) for file_id, totals in totals_by_file.items()],
    )
    assert sources_df.count() == len(files)


def read_records(query_name, folder):
    columns, rows = run_sql(definition(query_name), folder)
    return [dict(zip(columns, row)) for row in rows]


def read_sheet_rows_with_dom(file_record):
    """Yield a workbook's data sheet as ``sheet_rows`` records, parsed independently of the library's decoder."""
    if not zipfile.is_zipfile(io.BytesIO(file_record["file_bytes"])):
        return
    archive = zipfile.ZipFile(io.BytesIO(file_record["file_bytes"]))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    relationships = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    column_letters = [
        prefix + letter
        for prefix in ("", "A", "B")
        for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ]
    for sheet in [
        sheet
        for sheet in find_elements("xl/workbook.xml", "sheet")
        if "Ind QHP" in sheet.getAttribute("name")
    ][:1]:
        for row in find_elements(
            f"xl/worksheets/{Path(relationships[sheet.getAttribute('r:id')]).name}",
            "row",
        ):
            cells = []
            for cell in row.getElementsByTagName("c"):
                value = get_text(cell, "v") + get_text(cell, "t")
                if value := (
                    shared_strings[int(value)]
                    if cell.getAttribute("t") == "s"
                    else value
                ):
                    column_index = column_letters.index(
                        cell.getAttribute("r").rstrip("0123456789")
                    )
                    cells += [None] * (column_index - len(cells)) + [value]
            if cells:
                location = {
                    "row_num": int(row.getAttribute("r")),
                    "sheet_name": sheet.getAttribute("name"),
                }
                yield file_record | location | {"cells": cells}
