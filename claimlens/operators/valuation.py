"""Estimate the value of appeals and denial prevention to a provider, per denial reason.

All cases are valued in a single query plan. The observed inputs (one row of rates and ten rows of reason mix) are
attached to the cases in their existing partitions, so the model itself is column arithmetic with no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlens.fields import REASONS
from claimlens.functions.rates import safe_divide, sum_or_zero
from claimlens.functions.sql import with_columns, double, aggregate_by
from claimlens.operators.skew import cross_join_small_table
from claimlens.parameters import CALIBRATION_BAND

# Aggregate over recovery model rows: a case's gain from avoiding preventable denials and filing only profitable appeals.
TOTAL_OPPORTUNITY = sum_or_zero("total_opportunity_selective")

_MIX_COLUMNS = (
    "denial_reason",
    "root_cause",
    "owner",
    "x12_carc_examples",
    "share_of_denials",
    "preventability",
    "appealability",
    "effort_hours",
)

_REASON_VALUE_EXPRS = {
    "denials": "total_denials * share_of_denials",
    "appealable_denials": "denials * appealability",
    "currently_appealed": "denials * appeal_rate",
    "appeal_gap": "greatest(appealable_denials - currently_appealed, 0D)",
    "expected_overturned": "appeal_gap * internal_overturn_rate",
    "gross_recovery": "expected_overturned * at_risk_per_denial * collection_rate_on_overturn",
    "appeal_cost": "appeal_gap * effort_hours * appeal_cost_per_hour",
    "net_recovery": "gross_recovery - appeal_cost",
    "appeal_roi": "IF(appeal_cost > 0, gross_recovery / appeal_cost, NULL)",
    "appeal_recommended": "(appeal_roi > 1) IS TRUE",
    "preventable_denials": "denials * preventability",
    "prevention_value": (
        "preventable_denials * (at_risk_per_denial * write_off_share + resubmission_rate * rework_touch_cost)"
    ),
    "net_recovery_selective": "IF(appeal_recommended, net_recovery, 0D)",
    "total_opportunity": "net_recovery + prevention_value",
    "total_opportunity_selective": "net_recovery_selective + prevention_value",
}
MODEL_COLUMNS = tuple(_REASON_VALUE_EXPRS)

CALIBRATION_COLUMNS = (
    "gross_claim_value",
    "denial_write_off",
    "denial_loss_pct_of_revenue",
    "benchmark_low",
    "benchmark_high",
    "status",
)


def with_exposure(cases: DataFrame) -> DataFrame:
    """Add total denials, the write-off share after rework and appeals, and value at risk per denial to cases with rates."""
    return with_columns(
        cases,
        total_denials="annual_claims * denial_rate",
        write_off_share=(
            "greatest(1 - resubmission_rate * resubmission_success_rate - appeal_rate * internal_overturn_rate, 0D)"
        ),
        at_risk_per_denial="avg_allowed_amount_per_claim * denial_value_at_risk_share",
    )


def rate_basis(cases: DataFrame, rates: DataFrame, periods: int = 1) -> DataFrame:
    """Cross-join cases with the observed rates (at most ``periods`` rows) and add their exposure."""
    return with_exposure(cross_join_small_table(cases, rates, at_most=periods))


def with_reasons(basis: DataFrame, mix: DataFrame) -> DataFrame:
    """Expand each case to one row per denial reason, with the reason's share and weights."""
    return cross_join_small_table(
        basis, mix.select(*_MIX_COLUMNS), at_most=len(REASONS)
    )


def value_reasons(reasons: DataFrame) -> DataFrame:
    """Value unfiled appeals and preventable denials.

    Appealing every denial roughly breaks even, since clinical appeals cost more in labor than they recover. An appeal
    is recommended only if its recovery exceeds its cost, and the ``_selective`` amounts include only those appeals.
    """
    return with_columns(reasons, **_REASON_VALUE_EXPRS)


def recovery_model(basis: DataFrame, mix: DataFrame) -> DataFrame:
    """Value each case in a rate basis for each denial reason."""
    return value_reasons(with_reasons(basis, mix))


def with_calibration(
    basis: DataFrame, band: tuple[float, float] = CALIBRATION_BAND
) -> DataFrame:
    """Check modelled write-offs against the industry benchmark band. A failure indicates inconsistent assumptions."""
    return with_columns(
        basis,
        gross_claim_value="annual_claims * avg_allowed_amount_per_claim",
        denial_write_off="total_denials * write_off_share * at_risk_per_denial",
        denial_loss_pct_of_revenue=safe_divide("denial_write_off", "gross_claim_value"),
        benchmark_low=double(band[0]),
        benchmark_high=double(band[1]),
        status="IF(denial_loss_pct_of_revenue BETWEEN benchmark_low AND benchmark_high, 'PASS', 'FAIL')",
    )


def case_totals(
    basis: DataFrame, mix: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute each case's total opportunity, count of reasons worth appealing, calibration and any ``extra_aggs``."""
    return aggregate_by(
        recovery_model(with_calibration(basis), mix),
        [*keys, "denial_loss_pct_of_revenue", "status"],
        total_opportunity=TOTAL_OPPORTUNITY,
        categories_appeal_positive="count_if(appeal_recommended)",
        **extra_aggs,
    ).withColumnRenamed("status", "calibration_status")
