"""Incremental updates of published tables for one plan year, without decoding, parsing or writing other years."""

from pyspark.sql import DataFrame

from claimlens.functions.rates import sum_or_zero
from claimlens.functions.sql import aggregate_by
from claimlens.operators import dimensions, findings, panels, sheets
from claimlens.operators.tallies import PanelMetrics
from claimlens.parallel import run_concurrently, repartition_filtered
from claimlens.plans import harmonize
from claimlens.plans.outputs import DATASETS, Outputs
from claimlens.storage import materialize_summary, temporary_table


def reload_plan_year(outputs: Outputs, filings: DataFrame, plan_year: int) -> bool:
    """Rebuild one year of both stored panels from all its filing rows, and update the quality log if it exists.

    All changes are committed in one atomic release, so a failed reload changes nothing and open readers still see the
    old data. If the year has no plan lines, return False and leave it unchanged, so a missing delivery can't empty it.
    Resume the refresh afterwards to update the reports and star schema.

    Concurrent reloads of different years are safe for the panels. The quality log comes from the reload that started
    last, and lacks the other's changes until that year is reloaded again.
    """
    year_filings = filings.filter(_year_predicate(plan_year))
    lines = panels.plan_lines(year_filings)
    if lines.isEmpty():
        return False
    dropped_flags = year_filings.selectExpr(
        "plan_year", f"int(NOT {panels.IS_PLAN_LINE}) AS dropped"
    )
    with outputs.release() as release:
        metrics = _overwrite_panel_partitions(release, lines, plan_year)
        _rebuild_quality_log(
            release, plan_year, metrics, findings.build_footer_findings(dropped_flags)
        )
    return True


def reload_workbooks(
    outputs: Outputs, workbooks: DataFrame, column_map: DataFrame, plan_year: int
) -> bool:
    """Like :func:`reload_plan_year`, for XLSX filings. Also update the year's row reconciliation and rejected files."""
    spark = outputs.spark
    year_filter = _year_predicate(plan_year)
    with outputs.release() as release, harmonize.loaded(
        workbooks.filter(year_filter), column_map, spark
    ) as load:
        if load.lines.isEmpty():
            return False
        metrics = _overwrite_panel_partitions(release, load.lines, plan_year)
        plans = release.read("plan_panel").filter(year_filter)
        with temporary_table(
            sheets.with_kept_row_count(load.layouts, plans), spark
        ) as layouts:
            run_concurrently(
                spark,
                lambda: _rebuild_quality_log(
                    release, plan_year, metrics, harmonize.build_file_findings(layouts)
                ),
                lambda: _replace_year(
                    release,
                    "row_reconciliation",
                    year_filter,
                    sheets.row_reconciliation(layouts),
                ),
                lambda: _replace_year(
                    release,
                    "rejected_workbooks",
                    year_filter,
                    load.outcomes.filter("status <> 'ok'"),
                ),
            )
    return True


def summarize_stored_years(outputs: Outputs) -> DataFrame:
    """Return row counts and claim totals per plan year from the two stored panels."""
    plan_totals = aggregate_by(
        outputs.read("plan_panel"),
        ["plan_year"],
        plan_lines="count(*)",
        reconciling_lines="count_if(reason_reconciles)",
    )
    issuer_totals = aggregate_by(
        outputs.read("issuer_panel"),
        ["plan_year"],
        issuer_years="count(*)",
        claims_received=sum_or_zero("issuer_claims_received_total"),
        claims_denied=sum_or_zero("issuer_claims_denied_total"),
    )
    return plan_totals.join(issuer_totals, "plan_year", "full")


def merge_payer_year(outputs: Outputs, issuers: DataFrame) -> None:
    """Merge a new year's issuer rows into the payer history, creating it if needed. Existing keys are preserved."""
    outputs.write(
        "payer_history",
        dimensions.merge_payer_year(outputs.read("payer_history"), issuers),
    )


def _year_predicate(plan_year: int) -> str:
    return f"plan_year = {int(plan_year)}"


def _overwrite_panel_partitions(
    release: Outputs, lines: DataFrame, plan_year: int
) -> PanelMetrics:
    metrics = PanelMetrics(
        panels.plan_panel(repartition_filtered(lines, panels.line_block_expr(lines))),
        years=1,
    )
    release.amend("plan_panel", metrics.plans)
    release.amend(
        "issuer_panel",
        panels.issuer_panel(
            release.read("plan_panel").filter(_year_predicate(plan_year))
        ),
    )
    return metrics


def _rebuild_quality_log(
    release: Outputs, plan_year: int, metrics: PanelMetrics, file_findings: DataFrame
) -> None:
    """Rebuild the log using the year's cell counts from the write. Cross-year findings scan only a few columns."""
    if not (
        release.has("quality_log")
        and findings.has_filing_findings(quality_log := release.read("quality_log"))
    ):
        return
    plans = release.read("plan_panel")
    year_findings = findings.build_cell_findings(metrics.cell_census()).unionByName(
        file_findings
    )
    cross_year_findings = findings.build_measure_findings(plans).unionByName(
        findings.build_key_findings(plans, is_line="true")
    )
    updated_findings = materialize_summary(
        year_findings.unionByName(cross_year_findings)
    )
    release.write(
        "quality_log",
        findings.union_logs(
            findings.drop_stale_findings(quality_log, plan_year), updated_findings
        ),
    )


def _replace_year(
    release: Outputs, name: str, year_filter: str, new_rows: DataFrame
) -> None:
    """Rewrite a file-level dataset, replacing the rows that match ``year_filter`` with ``new_rows``."""
    dataset = DATASETS[name]
    retained_rows = dataset.read_if_present(release.spark, release.path(name)).filter(
        f"({year_filter}) IS NOT TRUE"
    )
    release.write(name, retained_rows.unionByName(dataset.conform(new_rows)))
