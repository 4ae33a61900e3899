"""Harmonize stage: build both panels and the quality log from filings, and report excluded files and rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from claimlens.functions.rates import sum_or_zero
from claimlens.functions.sql import with_columns, double
from claimlens.operators import findings, panels, quality, sheets
from claimlens.operators.tallies import PanelMetrics
from claimlens.parallel import run_concurrently, ensure_min_partitions
from claimlens.plans.outputs import Outputs
from claimlens.sources.workbooks import (
    decode_workbooks,
    select_file_statuses,
    select_decoded_rows,
)
from claimlens.storage import materialize, temporary_table


class WorkbookLoad(NamedTuple):
    """Decoded workbooks: raw plan ``lines``, each sheet's layout, and each file's load status."""

    lines: DataFrame
    layouts: DataFrame
    outcomes: DataFrame


@contextmanager
def loaded(
    workbooks: DataFrame, column_map: DataFrame, spark: SparkSession
) -> Iterator[WorkbookLoad]:
    """Decode the workbooks once, into temporary tables scoped to the ``with`` block."""
    with temporary_table(decode_workbooks(workbooks), spark) as decoded:
        rows = select_decoded_rows(decoded)
        with temporary_table(
            sheets.resolve_layouts(sheets.find_headers(rows), column_map), spark
        ) as layouts:
            lines = sheets.as_plan_lines(sheets.map_rows(rows, layouts))
            yield WorkbookLoad(
                lines,
                layouts,
                sheets.resolve_workbook_outcomes(
                    select_file_statuses(decoded), layouts
                ),
            )


def scan_workbooks(outputs: Outputs, workbooks: DataFrame) -> DataFrame:
    """Publish the raw rows of the workbooks' data sheets and the list of rejected files. Return the stored rows."""
    with temporary_table(decode_workbooks(workbooks), outputs.spark) as decoded:
        rejected_files = select_file_statuses(decoded).filter("status <> 'ok'")
        outputs.write_all(
            sheet_rows=select_decoded_rows(decoded), rejected_workbooks=rejected_files
        )
    return outputs.read("sheet_rows")


def publish_plan_panel(outputs: Outputs, lines: DataFrame) -> DataFrame:
    """Build and publish the plan panel from plan lines, and return the stored panel."""
    return outputs.store("plan_panel", _build_plan_panel(lines))


def publish_panels(outputs: Outputs, lines: DataFrame) -> None:
    """Build the plan and issuer panels from plan lines and publish them in a single release."""
    with outputs.release() as release:
        release.write(
            "issuer_panel", panels.issuer_panel(publish_plan_panel(release, lines))
        )


def harmonize_filings(outputs: Outputs, filings: DataFrame) -> None:
    """Harmonize filings that already have canonical column names, in a single release."""
    with outputs.release() as release:
        lines = panels.plan_lines(filings)
        metrics = _write_panel_with_metrics(release, lines)
        _write_issuer_panel_and_quality_log(
            release, lines, metrics, findings.build_key_findings(filings)
        )


def harmonize_workbooks(
    outputs: Outputs, workbooks: DataFrame, column_map: DataFrame
) -> None:
    """Harmonize XLSX filings in a single release, listing rejected files and reconciling row counts per sheet."""
    with outputs.release() as release, loaded(
        workbooks, column_map, outputs.spark
    ) as load:
        metrics = _write_panel_with_metrics(release, load.lines)
        plans = release.read("plan_panel")
        with temporary_table(
            sheets.with_kept_row_count(load.layouts, plans), outputs.spark
        ) as layouts:
            row_findings = build_file_findings(layouts).unionByName(
                findings.build_key_findings(plans, is_line="true")
            )
            run_concurrently(
                outputs.spark,
                lambda: _write_issuer_panel_and_quality_log(
                    release, load.lines, metrics, row_findings
                ),
                lambda: release.write(
                    "row_reconciliation", sheets.row_reconciliation(layouts)
                ),
                lambda: release.write(
                    "rejected_workbooks", load.outcomes.filter("status <> 'ok'")
                ),
            )


def build_file_findings(layouts: DataFrame) -> DataFrame:
    """Build findings for dropped rows and header defects from sheet layouts that include ``kept_rows``."""
    footer_findings = findings.build_footer_findings(
        layouts.selectExpr("plan_year", "body_rows - kept_rows AS dropped")
    )
    return footer_findings.unionByName(
        findings.build_header_findings(sheets.find_header_defects(layouts))
    )


def _build_plan_panel(lines: DataFrame) -> DataFrame:
    return panels.plan_panel(
        ensure_min_partitions(lines, panels.line_position_expr(lines))
    )


def _write_panel_with_metrics(release: Outputs, lines: DataFrame) -> PanelMetrics:
    """Write the plan panel and collect data quality metrics in a single pass over the cells."""
    metrics = PanelMetrics(_build_plan_panel(lines))
    release.write("plan_panel", metrics.plans)
    return metrics


def _write_issuer_panel_and_quality_log(
    release: Outputs, lines: DataFrame, metrics: PanelMetrics, other_findings: DataFrame
) -> None:
    claims_observation = Observation()
    issuers = panels.issuer_panel(release.read("plan_panel"))
    observed_issuers = issuers.observe(
        claims_observation,
        expr(sum_or_zero("issuer_claims_received_total")).alias("once"),
    )
    _, materialized_findings = run_concurrently(
        release.spark,
        lambda: release.write("issuer_panel", observed_issuers),
        lambda: materialize(other_findings),
    )
    cell_counts = metrics.cell_census()
    cell_findings = findings.build_cell_findings(
        quality.cell_census(lines) if cell_counts is None else cell_counts
    )
    line_findings = findings.build_findings_from_totals(
        with_columns(metrics.line_totals(), once=double(claims_observation.get["once"]))
    )
    # The log has only a few dozen rows per plan year, so coalesce to one partition to sort without a shuffle.
    release.write(
        "quality_log",
        findings.union_logs(
            cell_findings.unionByName(line_findings)
            .unionByName(materialized_findings)
            .coalesce(1)
        ),
    )
