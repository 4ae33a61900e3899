"""Data lineage for published metrics: which file supplied which rows, and which model inputs are assumptions."""

from pyspark.sql import DataFrame

from claimlens.fields import REASONS
from claimlens.functions.periods import schema_generation
from claimlens.functions.sql import with_columns, explode_rows, aggregate_by, text
from claimlens.operators import panels
from claimlens.operators.funnel import MODEL_RATES
from claimlens.operators.skew import cross_join_small_table
from claimlens.parameters import ASSUMPTIONS, DERIVED_FROM_PAYMENTS

_SOURCE_METRICS = (
    "reconciling_rows",
    "fact_denial_rows",
    "issuer_years",
    "claims_received",
    "claims_denied",
)


def build_workbook_lineage(
    reconciliation: DataFrame, rejected: DataFrame, plans: DataFrame
) -> DataFrame:
    """Build one lineage row per workbook. Loaded workbooks include per-stage row counts and their issuer metrics.

    Each issuer-year is attributed to the workbook containing its first line, so the metrics sum to the published totals.
    """
    denial_rows = " + ".join(f"int(({reason} > 0) IS TRUE)" for reason in REASONS)
    row_counts = aggregate_by(
        plans,
        ["file_id"],
        reconciling_rows="count_if(reason_reconciles)",
        fact_denial_rows=f"sum({denial_rows})",
    )
    issuer_totals = aggregate_by(
        panels.get_first_line_per_issuer_year(
            plans,
            ["file_id", "issuer_claims_received_total", "issuer_claims_denied_total"],
        ),
        ["file_id"],
        issuer_years="count(*)",
        claims_received="sum(issuer_claims_received_total)",
        claims_denied="sum(issuer_claims_denied_total)",
    )
    loaded_workbooks = with_columns(
        reconciliation.join(row_counts, "file_id", "left").join(
            issuer_totals, "file_id", "left"
        ),
        status="'ok'",
        kept_rows="rows_after_footer_drop",
        **{metric: f"coalesce({metric}, 0)" for metric in _SOURCE_METRICS},
    )
    rejected_workbooks = with_columns(
        rejected,
        schema_generation=f"IF(plan_year IS NULL, NULL, {schema_generation()})",
    )
    workbooks = loaded_workbooks.unionByName(
        rejected_workbooks, allowMissingColumns=True
    )
    return with_columns(
        workbooks, source_kind="'workbook'", source_id="string(file_id)"
    )


def build_payment_lineage(reconciliation: DataFrame) -> DataFrame:
    """Build one lineage row per payment table, with its total and priced row counts."""
    return with_columns(
        reconciliation,
        source_kind="'payments'",
        source_id="source_table",
        status="'ok'",
    )


def build_model_input_lineage(headline: DataFrame, reason_mix: DataFrame) -> DataFrame:
    """List each published valuation ``input`` with its ``value``, ``source`` and ``kind`` (observed, derived or assumed)."""
    rate_source = "concat('Issuer filings on experience year ', rate_basis.basis_year)"
    rate_rows = [
        {
            "input": text(rate),
            "value": f"rate_basis.model_rates.{rate}",
            "kind": "'Observed'",
            "source": rate_source,
        }
        for rate in MODEL_RATES
    ]
    assumption_rows = [
        {
            "input": text(assumption.name),
            "value": f"assumptions.{assumption.name}.value",
            "kind": f"IF(assumptions.{assumption.name}.source = {text(DERIVED_FROM_PAYMENTS)}, 'Derived', 'Assumed')",
            "source": f"assumptions.{assumption.name}.source",
        }
        for assumption in ASSUMPTIONS
    ]
    volume_row = {
        "input": "'annual_claims'",
        "value": "double(provider_opportunity.annual_claims)",
        "kind": "'Assumed'",
        "source": "'Size of the provider that the reports are valued for'",
    }
    share_source = "concat('Plan lines whose reasons add up: ', format_number(basis_plan_years, 0))"
    reason_inputs = {"share_of_denials": ("'Observed'", share_source)} | dict.fromkeys(
        ("preventability", "appealability", "effort_hours"),
        ("'Assumed'", "'Reason taxonomy'"),
    )
    reason_rows = [
        {
            "input": f"denial_reason || '.{column}'",
            "value": column,
            "kind": kind,
            "source": source,
        }
        for column, (kind, source) in reason_inputs.items()
    ]
    return headline.selectExpr(
        explode_rows([*rate_rows, *assumption_rows, volume_row])
    ).union(reason_mix.selectExpr(explode_rows(reason_rows)))


def with_scope_caveat(derivation: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Add the logged outpatient price warning as a ``caveat`` on the affected rows of the claim value derivation."""
    warning = aggregate_by(
        quality_log.filter("dq_id = 'DQ-010'"),
        warning="max(concat_ws('. ', finding, treatment))",
    )
    is_affected = "startswith(setting, 'outpatient') OR setting = 'BLENDED'"
    return with_columns(
        cross_join_small_table(derivation, warning),
        caveat=f"IF({is_affected}, warning, NULL)",
    ).drop("warning")
