"""Build the data quality log: one row per finding, with its severity, treatment and affected row count."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, expr

from claimlens.functions.cells import SUPPRESSION_MARKERS
from claimlens.functions.rates import sum_or_zero
from claimlens.functions.sql import (
    case_when,
    with_columns,
    explode_rows,
    alias_exprs,
    aggregate_by,
    text,
    string_literals,
)
from claimlens.operators import quality
from claimlens.operators.ordering import rank_values
from claimlens.operators.panels import IS_PLAN_LINE, line_position_expr
from claimlens.operators.skew import salted_left_join
from claimlens.storage import materialize_table

SEVERITY_ORDER = {"Critical": 0, "High": 1, "Medium": 2, "Low": 3}
UNKNOWN_SEVERITY_ORDER = 9

# Maps each dq_id to its severity and the treatment applied during the load.
FINDING_KINDS = {
    "DQ-001": ("Medium", "The count is null and the marker is kept in the flag column"),
    "DQ-002": ("High", "The count is set to null"),
    "DQ-003": (
        "High",
        "The column is loaded only if the column map lists that spelling",
    ),
    "DQ-004": ("Low", "The rows are left out of the panels"),
    "DQ-005": ("Medium", "The reason is null on those rows"),
    "DQ-006": (
        "High",
        "The lines count towards volumes but not towards the reason mix",
    ),
    "DQ-007": ("High", "The counts stay, the denial rate is null"),
    "DQ-008": (
        "Medium",
        "All lines stay in the plan panel; the duplicate plan merge sums them",
    ),
    "DQ-009": (
        "Critical",
        "Issuer figures are taken once per issuer and year, from its first line",
    ),
    "DQ-010": (
        "Critical",
        "Routine outpatient claims are priced from professional services with an uplift",
    ),
}
_FILING_DQ_IDS = tuple(dq_id for dq_id in FINDING_KINDS if dq_id != "DQ-010")


def build_cell_findings(cell_counts: DataFrame) -> DataFrame:
    """Report suppressed cells (DQ-001) and negative counts (DQ-002) per year and measure."""
    breakdown = ", ".join(
        f"IF({label} > 0, concat('{label} ', {label}), NULL)"
        for label in SUPPRESSION_MARKERS
    )
    return _build_log(
        cell_counts,
        _finding_exprs(
            "DQ-001",
            "plan_year",
            "field",
            " + ".join(SUPPRESSION_MARKERS),
            f"concat('cells hold no figure: ', concat_ws(', ', {breakdown}))",
        ),
        _finding_exprs(
            "DQ-002",
            "plan_year",
            "field",
            "negative",
            "'cells hold a count below zero'",
        ),
    )


def build_footer_findings(dropped_counts: DataFrame) -> DataFrame:
    """Report legends and other rows dropped for missing ids (DQ-004) per year."""
    return _build_log(
        aggregate_by(dropped_counts, ["plan_year"], dropped="sum(dropped)"),
        _footer_finding_exprs("dropped"),
    )


def build_header_findings(defects: DataFrame) -> DataFrame:
    """Aggregate per-file header defects (DQ-003, DQ-005) by year and field."""
    yearly = aggregate_by(
        defects,
        ["dq_id", "severity", "plan_year", "field"],
        files="count(*)",
        n="sum(rows_affected)",
    )
    description = case_when(
        "dq_id",
        {
            "DQ-003": "'a header that ends in a quote'",
            "DQ-005": "'no column for this reason'",
        },
    )
    treatment = case_when(
        "dq_id",
        {dq_id: text(FINDING_KINDS[dq_id][1]) for dq_id in ("DQ-003", "DQ-005")},
    )
    return yearly.selectExpr(
        "dq_id",
        "severity",
        "string(plan_year) AS plan_year",
        "field",
        f"concat(files, ' file(s) have ', {description}) AS finding",
        f"{treatment} AS treatment",
        "n AS rows_affected",
    )


def build_measure_findings(plans: DataFrame) -> DataFrame:
    """Report unreconciled reasons (DQ-006), impossible rates (DQ-007) and denormalized issuer measures (DQ-009)."""
    issuer_totals = aggregate_by(
        plans,
        ["plan_year", "issuer_id"],
        plan_lines="count(*)",
        unreconciled=f"count_if({quality.IS_UNRECONCILED})",
        impossible=f"count_if({quality.IS_IMPOSSIBLE})",
        summed="sum(issuer_claims_received_total)",
        once=f"min_by(issuer_claims_received_total, {line_position_expr(plans)})",
    )
    return build_findings_from_totals(
        aggregate_by(
            issuer_totals,
            **{column: sum_or_zero(column) for column in issuer_totals.columns[2:]},
        )
    )


def build_findings_from_totals(totals: DataFrame) -> DataFrame:
    """Like :func:`build_measure_findings`, but from a single row of precomputed totals.

    ``summed`` is the issuer claim total over all lines; ``once`` is that total deduplicated by issuer and year.
    """
    overcount_description = (
        "format_string('lines repeat the figures of their issuer; summed they give %,.0f claims instead of %,.0f, "
        "%.1f times as many', summed, once, summed / greatest(once, 1D))"
    )
    return _build_log(
        totals,
        _finding_exprs(
            "DQ-006",
            "'all'",
            "'plan_denials_classified vs plan_claims_denied_total'",
            "unreconciled",
            "'lines have denial reasons that do not add up to their denials'",
        ),
        _finding_exprs(
            "DQ-007",
            "'all'",
            "'denial_rate'",
            "impossible",
            "'lines deny more claims than they received'",
        ),
        _finding_exprs(
            "DQ-009",
            "'all'",
            "'issuer_claims_* (denormalization)'",
            "plan_lines",
            overcount_description,
            always=True,
        ),
    )


def build_key_findings(df: DataFrame, is_line: str = IS_PLAN_LINE) -> DataFrame:
    """Report rows that aren't plan lines (DQ-004) and duplicate plans (DQ-008) in one pass over the id columns."""
    plan_counts = aggregate_by(
        df,
        ["plan_year", "plan_id"],
        copies=f"count_if({is_line})",
        dropped=f"count_if(NOT {is_line})",
    )
    aggregates = {
        "dropped": "sum(dropped)",
        "shared": "sum(IF(copies > 1, copies, 0))",
        "overall": "grouping(plan_year)",
    }
    return _build_log(
        plan_counts.rollup("plan_year").agg(*map(expr, alias_exprs(aggregates))),
        _footer_finding_exprs("dropped * (1 - overall)"),
        _finding_exprs(
            "DQ-008",
            "'all'",
            "'plan_year + plan_id'",
            "shared * overall",
            "'lines repeat a plan and year'",
        ),
    )


def build_price_scope_finding(scope: DataFrame) -> DataFrame:
    """Report that the outpatient prices in ``scope`` are not representative (DQ-010). This is always logged."""
    description = (
        "concat('priced outpatient rows cover only ', priced_apc_groups, ' groups of major procedures', "
        "coalesce(concat(', at $', format_number(mean_price, 0), ' per service'), ''))"
    )
    field = "'MUP_OUT Avg_Mdcr_Alowd_Amt (scope)'"
    return _build_log(
        scope,
        _finding_exprs(
            "DQ-010", "'n/a'", field, "priced_rows", description, always=True
        ),
    )


def union_logs(*logs: DataFrame) -> DataFrame:
    """Union the logs and sort the findings, most severe first."""
    combined = with_columns(
        reduce(DataFrame.unionByName, logs), _order=_severity_order_expr()
    )
    return _sort_findings(combined, "_order", "dq_id", "plan_year", "field").drop(
        "_order"
    )


def upsert(log: DataFrame, findings: DataFrame) -> DataFrame:
    """Upsert ``findings`` into the log, replacing all rows with a matching ``dq_id``. This is idempotent."""
    dq_ids = findings.selectExpr("collect_set(dq_id)").scalar()
    return union_logs(
        log.filter(log.dq_id.isNull() | ~array_contains(dq_ids, log.dq_id)), findings
    )


def has_filing_findings(log: DataFrame) -> bool:
    """Return whether the log covers a load of filings by checking for DQ-009, which every load emits."""
    return not log.filter("dq_id = 'DQ-009'").isEmpty()


def drop_stale_findings(log: DataFrame, plan_year: int) -> DataFrame:
    """Drop the filing findings that new filings for ``plan_year`` invalidate: those for that year or for ``all``."""
    is_stale = f"dq_id IN ({string_literals(_FILING_DQ_IDS)}) AND plan_year IN ('{int(plan_year)}', 'all')"
    return log.filter(f"({is_stale}) IS NOT TRUE")


def filter_by_severity(log: DataFrame, severities: Sequence[str] | None) -> DataFrame:
    """Return the findings with the given severities, or all findings if ``severities`` is None."""
    return (
        log if severities is None else log.filter(log.severity.isin(list(severities)))
    )


def rank_for_review(log: DataFrame, hide: Sequence[str] = ()) -> DataFrame:
    """Rank findings by severity and then ``dq_id``, excluding the severities in ``hide``. Tied rows share a rank."""
    filtered = (
        log.filter(f"(severity IN ({string_literals(hide)})) IS NOT TRUE")
        if hide
        else log
    )
    findings = with_columns(
        filtered,
        severity_order=_severity_order_expr(),
        kind="struct(severity_order, dq_id)",
    )
    kind_counts = aggregate_by(findings, ["kind"], ties="count(*)", whole_log="true")
    ranks = materialize_table(
        rank_values(kind_counts, ["whole_log"], "kind").selectExpr(
            "kind", "below + 1 AS review_rank"
        )
    )
    ranked = salted_left_join(
        findings,
        ranks,
        "kind",
        spread_by="plan_year, field, rows_affected, spark_partition_id()",
    )
    return _sort_findings(
        ranked.select("review_rank", "severity_order", *log.columns),
        "review_rank",
        "plan_year",
        "field",
    )


def _sort_findings(log: DataFrame, *sort_columns: str) -> DataFrame:
    """Sort the log, breaking ties by source partition id so that heavily repeated findings don't skew the sort."""
    return (
        with_columns(log, _origin="spark_partition_id()")
        .orderBy(*sort_columns, "_origin")
        .drop("_origin")
    )


def _severity_order_expr() -> str:
    order_by_severity = {
        severity: str(order) for severity, order in SEVERITY_ORDER.items()
    }
    return case_when("severity", order_by_severity, default=str(UNKNOWN_SEVERITY_ORDER))


def _finding_exprs(
    dq_id: str,
    plan_year: str,
    field: str,
    row_count: str,
    description: str,
    always: bool = False,
) -> dict[str, str]:
    """Return the SQL expressions for one log row. Its message is ``row_count`` followed by ``description``."""
    severity, treatment = FINDING_KINDS[dq_id]
    return {
        "dq_id": text(dq_id),
        "severity": text(severity),
        "plan_year": f"string({plan_year})",
        "field": field,
        "finding": f"concat(format_number({row_count}, 0), ' ', {description})",
        "treatment": text(treatment),
        "rows_affected": row_count,
        "logged": "true" if always else f"{row_count} > 0",
    }


def _footer_finding_exprs(row_count: str) -> dict[str, str]:
    return _finding_exprs(
        "DQ-004",
        "plan_year",
        "'issuer_id / plan_id'",
        row_count,
        "'rows have no issuer id or no plan id'",
    )


def _build_log(counts: DataFrame, *findings: dict[str, str]) -> DataFrame:
    return counts.selectExpr(explode_rows(findings)).filter("logged").drop("logged")
