"""Dashboard tables, built from the stored panels and quality log without reading the source filings."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimlens.operators import findings, funnel, panels, peers, provenance, quality
from claimlens.operators.ordering import with_dense_key
from claimlens.operators.skew import cross_join_small_table
from claimlens.parameters import MIN_CLAIMS_RANGE, TARGET_MIN_CLAIMS
from claimlens.plans.outputs import Outputs


@dataclass(frozen=True)
class Session:
    """One user's dashboard filters: minimum claims per payer and finding severities (all by default)."""

    name: str
    min_claims: int = TARGET_MIN_CLAIMS
    severities: Sequence[str] | None = None

    def __post_init__(self) -> None:
        lower_bound, upper_bound = MIN_CLAIMS_RANGE
        if not lower_bound <= self.min_claims <= upper_bound:
            raise ValueError(
                f"The minimum claims must lie between {lower_bound:,} and {upper_bound:,}"
            )
        if not re.fullmatch(r"[^\W_][\w-]*", self.name):
            raise ValueError(
                "A session's name becomes a folder's, so use only letters, digits, _ and -"
            )


def publish_overview(outputs: Outputs) -> None:
    """Publish the tables shared by all users: yearly trend, latest-year state summary and reason reconciliation."""
    outputs = outputs.pinned()
    issuers = outputs.read("issuer_panel")
    states = funnel.state_summary(panels.filter_latest_year(issuers)).filter(
        "denial_rate IS NOT NULL"
    )
    outputs.write_all(
        dashboard_trend=_with_percent_columns(funnel.build_funnel(issuers)).orderBy(
            "experience_year"
        ),
        dashboard_states=_with_percent_columns(states),
        dashboard_reconciliation=quality.reconciliation_rate(
            outputs.read("plan_panel")
        ).orderBy("plan_year"),
    )


def publish_provenance(outputs: Outputs) -> None:
    """Publish lineage for a refresh: row counts by source file, model inputs and the claim value derivation."""
    outputs = outputs.pinned()
    source_lineage = provenance.build_payment_lineage(
        outputs.read("payment_reconciliation")
    )
    if outputs.published_together("plan_panel", "row_reconciliation"):
        tables = map(
            outputs.read, ("row_reconciliation", "rejected_workbooks", "plan_panel")
        )
        source_lineage = provenance.build_workbook_lineage(*tables).unionByName(
            source_lineage, allowMissingColumns=True
        )
    derivation = outputs.read("claim_value_derivation")
    quality_log = outputs.read("quality_log")
    outputs.write_all(
        dashboard_sources=source_lineage,
        dashboard_inputs=provenance.build_model_input_lineage(
            outputs.read("headline_metrics"), outputs.read("reason_mix")
        ),
        dashboard_claim_value=provenance.with_scope_caveat(derivation, quality_log),
    )


def serve(outputs: Outputs, session: Session) -> DataFrame:
    """Publish a session's payer table and findings under ``sessions/<name>``, and return the stored payer table."""
    outputs = outputs.pinned()
    session_outputs = Outputs(outputs.spark, outputs.path(f"sessions/{session.name}"))
    quality_log = outputs.read("quality_log")
    session_findings = session_outputs.store(
        "dashboard_findings",
        findings.union_logs(
            findings.filter_by_severity(quality_log, session.severities)
        ),
    )
    cohort = peers.payer_quadrant(
        panels.filter_latest_year(outputs.read("issuer_panel")),
        session.min_claims,
        also=[
            "plan_count",
            "issuer_claims_denied_total AS claims_denied",
            "appeal_rate",
            "-denial_rate AS descending",
        ],
    )
    payers = with_dense_key(cohort, "position", ["descending", "issuer_id"]).selectExpr(
        "*",
        f"{int(session.min_claims)}L AS min_claims",
        "100 * overturn_rate AS overturn_pct",
        "100 * median_overturn_rate AS median_overturn_pct",
    )
    dashboard_payers = cross_join_small_table(
        _with_percent_columns(payers),
        session_findings.selectExpr("count(*) AS findings_shown"),
    )
    return session_outputs.store(
        "dashboard_payers", dashboard_payers.orderBy("position")
    )


def _with_percent_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"100 * {name} AS {name}_pct"
            for name in df.columns
            if name.endswith("_rate")
        ),
    )
