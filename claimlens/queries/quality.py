"""Data quality queries on the filings and the quality log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import (
    audit,
    dimensions,
    findings,
    funnel,
    panels,
    quality,
    reasons,
    scenarios,
    valuation,
)
from claimlens.plans.harmonize import publish_panels
from claimlens.plans.outputs import Outputs
from claimlens.plans.price import upsert_price_scope_finding
from claimlens.queries.inputs import Tables


def quality_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all findings on the filings as CSV, most severe first, and read the log back."""
    tables = Tables(spark, data_dir)
    log_df = findings.union_logs(
        findings.build_cell_findings(quality.cell_census(tables.raw_lines())),
        findings.build_key_findings(tables["plan_filings"]),
        findings.build_measure_findings(tables.counted_lines()),
    )
    stored_df = Outputs.at(spark, output_dir).store("quality_log", log_df)
    return stored_df.select(
        "dq_id",
        "plan_year",
        "field",
        "severity",
        "finding",
        "treatment",
        "rows_affected",
    )


def dq_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing counts by plan year, measure and cause.

    The causes are each suppression marker, negative values, unparseable values and missing columns.
    """
    return quality.cell_census(Tables(spark, data_dir).raw_lines())


def dq_plan_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level rule violations behind the findings, for reporting back to the filers."""
    return quality.find_rule_violations(Tables(spark, data_dir)["plan_filings"])


def dq_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much summing the repeated issuer-level counts across plan lines would overstate claim volume."""
    return quality.compute_overstatement(
        panels.with_issuer_counts(Tables(spark, data_dir).raw_lines())
    )


def reconciliation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of lines whose denial reasons reconcile to their denial total, per plan year and overall."""
    return quality.reconciliation_rate(Tables(spark, data_dir).reconciled_lines())


def reason_denominator_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which denial total the reason counts sum to, to distinguish mapping errors from inconsistent filings."""
    return quality.compute_denominator_fit(Tables(spark, data_dir).counted_lines())


def issuer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether issuer-level counts match across an issuer's lines, and what share its plans account for."""
    return quality.check_issuer_consistency(Tables(spark, data_dir).raw_lines())


def dq_log_review(
    spark: SparkSession, data_dir: str, severities: Sequence[str] | None = None
) -> DataFrame:
    """Filter prior findings by severity (all except Low by default) and rank them for review."""
    filtered_df = findings.filter_by_severity(
        Tables(spark, data_dir)["prior_findings"], severities
    )
    return findings.rank_for_review(
        filtered_df, hide=["Low"] if severities is None else []
    )


def dq_log_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the quality log with prior findings and upsert the price scope finding.

    The upsert is idempotent and runs twice to simulate a rerun.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    outputs.write("quality_log", tables["prior_findings"])
    for _ in range(2):
        upsert_price_scope_finding(
            outputs, tables.payment_table("outpatient_procedural")
        )
    return outputs.read("quality_log")


def report_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export prior findings as CSV and read them back, treating empty strings as null as dashboards do."""
    stored_df = Outputs.at(spark, output_dir).store(
        "findings_export", Tables(spark, data_dir)["prior_findings"]
    )
    return stored_df.replace("", None)


def invariant_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the panels, payer dimension and valuation, run eleven acceptance checks, and publish their results."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    publish_panels(outputs, tables.raw_lines())
    plans = outputs.read("plan_panel")
    issuers = outputs.read("issuer_panel")
    taxonomy = tables.taxonomy()
    cases = scenarios.filter_accepted(tables.screened_scenarios())
    basis = valuation.rate_basis(
        cases, funnel.get_latest_rates(funnel.build_funnel(issuers))
    )
    results = audit.union_results(
        audit.check_plan_panel(plans),
        audit.check_issuer_panel(issuers),
        audit.check_payers(dimensions.dim_payer(issuers)),
        audit.check_recovery_model(
            valuation.recovery_model(basis, reasons.reason_mix(plans, taxonomy))
        ),
        audit.check_taxonomy(taxonomy),
        audit.check_quality_log(tables["prior_findings"]),
        audit.check_scenarios(tables["provider_scenarios"]),
    )
    return outputs.store("audit", results)
