"""Sensitivity analysis: revalue cases under assumption bounds, what-if requests, state rates and payer rates.

Each variant of a case is a separate row evaluated by the same model, so appeal recommendations are recomputed per
variant. A case's variants are generated and partially aggregated in one task, before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlens.fields import REASONS
from claimlens.functions.rates import safe_divide, sum_or_zero
from claimlens.functions.sql import (
    case_when,
    with_columns,
    double,
    explode_rows,
    alias_exprs,
    aggregate_by,
    text,
)
from claimlens.functions.strings import clean_code
from claimlens.operators import valuation
from claimlens.operators.funnel import MODEL_RATES
from claimlens.operators.scenarios import base_value_exprs, repartition_cases
from claimlens.operators.skew import salted_left_join, cross_join_small_table
from claimlens.parameters import (
    ASSUMPTIONS,
    BENCHMARK_MIN_CLAIMS,
    STANDARD_ANNUAL_CLAIMS,
    Assumptions,
)
from claimlens.storage import materialize_table

BASE_CASE = "BASE CASE"

# Taxonomy weights are expert judgement with no stated bounds, so they are stressed up and down by this fraction.
WEIGHT_STRESS = 0.2


def compute_stress_totals(
    cases: DataFrame,
    rates: DataFrame,
    mix: DataFrame,
    keys: Sequence[str],
    assumptions: Assumptions = ASSUMPTIONS,
) -> DataFrame:
    """Compute each case's total opportunity at baseline and with one assumption at a time at its low or high bound."""
    base_exprs = {assumption.name: assumption.name for assumption in assumptions}
    variants = [
        {
            "assumption": text(BASE_CASE),
            "scenario": "'base'",
            "assumed_value": "double(NULL)",
            **base_exprs,
        }
    ]
    for assumption in assumptions:
        for side in ("low", "high"):
            bound = double(getattr(assumption, side))
            labels = {
                "assumption": text(assumption.name),
                "scenario": text(side),
                "assumed_value": bound,
            }
            variants.append(labels | base_exprs | {assumption.name: bound})

    stressed = cases.selectExpr(*keys, "annual_claims", explode_rows(variants))
    model = valuation.recovery_model(valuation.rate_basis(stressed, rates), mix)
    totals = aggregate_by(
        model,
        [*keys, "assumption", "scenario", "assumed_value"],
        total_opportunity=valuation.TOTAL_OPPORTUNITY,
    )
    base_total_expr = f"max(IF(scenario = 'base', total_opportunity, NULL)) OVER (PARTITION BY {', '.join(keys)})"
    return with_columns(totals, base_total=base_total_expr)


def compute_tornado(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each variant's relative change and each assumption's maximum swing from :func:`compute_stress_totals`."""
    changes = with_columns(
        totals,
        pct_change=f"IF(scenario = 'base', 0D, {safe_divide('total_opportunity - base_total', 'base_total')})",
    )
    swing_expr = f"max(IF(scenario = 'base', NULL, abs(pct_change))) OVER (PARTITION BY {', '.join(keys)}, assumption)"
    return with_columns(changes, max_swing=swing_expr).drop("base_total")


def compute_outcome_range(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each case's range of totals and its most sensitive assumption from :func:`compute_stress_totals`."""
    abs_change = "abs(total_opportunity - base_total)"
    return aggregate_by(
        totals,
        keys,
        base_total="max(base_total)",
        range_low="min(total_opportunity)",
        range_high="max(total_opportunity)",
        most_sensitive_assumption=f"min(IF(scenario = 'base', NULL, struct(-{abs_change}, assumption))).assumption",
        max_swing=safe_divide(f"max({abs_change})", "max(base_total)"),
    )


def compute_weight_sensitivity(
    basis: DataFrame, mix: DataFrame, keys: Sequence[str], stress: float = WEIGHT_STRESS
) -> DataFrame:
    """Compute the change in opportunity per case and reason when one taxonomy weight at a time is lowered or raised.

    A weight affects only its own reason, so that reason is revalued six times without revaluing the other nine.
    """
    base_weights = {
        weight: weight for weight in ("preventability", "appealability", "effort_hours")
    }
    variants = []
    for weight in base_weights:
        for side, factor in (("low", 1 - stress), ("high", 1 + stress)):
            scaled = f"{weight} * {double(factor)}"
            capped = scaled if weight == "effort_hours" else f"least({scaled}, 1D)"
            variants.append(
                {
                    "weight": text(weight),
                    "side": text(side),
                    "base_weight": weight,
                    **base_weights,
                    weight: capped,
                }
            )

    reasons = valuation.with_reasons(basis, mix)
    input_columns = [column for column in reasons.columns if column not in base_weights]
    stressed = valuation.value_reasons(reasons).selectExpr(
        *input_columns, "total_opportunity_selective AS at_base", explode_rows(variants)
    )
    change_expr = "total_opportunity_selective - at_base"
    return aggregate_by(
        valuation.value_reasons(stressed),
        [*keys, "denial_reason", "weight", "base_weight"],
        **{
            f"change_{side}": sum_or_zero(f"IF(side = '{side}', {change_expr}, NULL)")
            for side in ("low", "high")
        },
    )


def compute_break_even(model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the break-even value of each input for every case and reason with appeals to file.

    Appeal ROI is proportional to claim value and overturn rate, and inversely proportional to cost. A break-even
    overturn rate above 1 means the appeal is unprofitable even if it always succeeds.
    """
    cost = "effort_hours * appeal_cost_per_hour"
    recovery = "at_risk_per_denial * collection_rate_on_overturn"
    return model.filter("appeal_roi IS NOT NULL").selectExpr(
        *keys,
        "denial_reason",
        "appeal_roi",
        f"{safe_divide('avg_allowed_amount_per_claim', 'appeal_roi')} AS min_claim_value",
        f"{safe_divide(cost, recovery)} AS min_overturn_rate",
        "appeal_cost_per_hour * appeal_roi AS max_cost_per_hour",
        "effort_hours * appeal_roi AS max_effort_hours",
    )


def evaluate_what_if(
    requests: DataFrame,
    rates: DataFrame,
    mix: DataFrame,
    assumptions: Assumptions = ASSUMPTIONS,
) -> DataFrame:
    """Compare each validated request with its provider's base case. Rejected requests are kept with null metrics."""
    base_exprs = base_value_exprs(assumptions)
    variants = [
        {
            "requested": "true",
            "annual_claims": "annual_claims",
            **{name: name for name in base_exprs},
        },
        {"requested": "false", "annual_claims": "provider_claims", **base_exprs},
    ]
    cases = repartition_cases(
        requests.filter("status = 'ok'"), "scenario_id"
    ).selectExpr("scenario_id", explode_rows(variants))
    reason_totals = aggregate_by(
        valuation.recovery_model(valuation.rate_basis(cases, rates), mix),
        ["scenario_id", "denial_reason"],
        as_requested="sum(IF(requested, total_opportunity_selective, NULL))",
        at_base="sum(IF(requested, NULL, total_opportunity_selective))",
        flipped="count_if(appeal_recommended) = 1",
    )
    totals = aggregate_by(
        reason_totals,
        ["scenario_id"],
        as_requested="sum(as_requested)",
        at_base="sum(at_base)",
        flips="count_if(flipped)",
    )
    has_base = "status = 'ok' AND provider_claims > 0"
    return requests.join(totals, "scenario_id", "left").selectExpr(
        "scenario_id",
        "provider_id",
        "status",
        "IF(status = 'ok', coalesce(as_requested, 0D), NULL) AS total_opportunity",
        f"IF({has_base}, coalesce(at_base, 0D), NULL) AS base_opportunity",
        "total_opportunity - base_opportunity AS opportunity_change",
        f"IF({has_base}, coalesce(flips, 0), NULL) AS flipped_reasons",
    )


def value_with_state_rates(
    providers: DataFrame, state_funnel: DataFrame, rates: DataFrame, mix: DataFrame
) -> DataFrame:
    """Value each provider case under both its state's rates and the national ``rates``.

    State rates apply only if all four are present, since mixing sources would model payers that don't exist.
    """
    complete_states = state_funnel.dropna(subset=["state", *MODEL_RATES])
    # Materialize the state rates so the join is planned from their actual size and they get their own shuffle if large.
    state_rates = materialize_table(
        complete_states.selectExpr("state", f"struct({', '.join(MODEL_RATES)}) AS own")
    )
    cleaned = with_columns(providers, state=clean_code("state"))
    joined = repartition_cases(
        salted_left_join(cleaned, state_rates, "state", spread_by="provider_id"),
        "provider_id",
    )
    variants = [
        {
            "applied": "true",
            **{rate: f"IF(own IS NULL, {rate}, own.{rate})" for rate in MODEL_RATES},
        },
        {"applied": "false", **{rate: rate for rate in MODEL_RATES}},
    ]
    cases = cross_join_small_table(joined, rates).selectExpr(
        *providers.columns,
        "IF(own IS NULL, 'national', 'state') AS rate_source",
        explode_rows(variants),
    )
    return aggregate_by(
        valuation.recovery_model(
            valuation.with_calibration(valuation.with_exposure(cases)), mix
        ),
        ["provider_id", "state", "rate_source"],
        denial_rate="max(IF(applied, denial_rate, NULL))",
        total_opportunity=sum_or_zero("IF(applied, total_opportunity_selective, NULL)"),
        national_opportunity=sum_or_zero(
            "IF(applied, NULL, total_opportunity_selective)"
        ),
        calibration_status="IF(bool_or(applied AND status = 'PASS'), 'PASS', 'FAIL')",
    )


def value_appeals_by_payer(
    issuers: DataFrame,
    issuer_reasons: DataFrame,
    mix: DataFrame,
    annual_claims: int = STANDARD_ANNUAL_CLAIMS,
    min_claims: float = BENCHMARK_MIN_CLAIMS,
    assumptions: Assumptions = ASSUMPTIONS,
) -> DataFrame:
    """Value appeals for one year's issuers with at least ``min_claims`` claims, using their own rates and reason mix.

    ``issuer_reasons`` holds the reason totals per issuer. Issuers without any fall back to the national ``mix``.
    """
    rate_columns = ["denial_rate", "appeal_rate", "internal_overturn_rate"]
    cohort = issuers.filter(f"issuer_claims_received_total >= {min_claims}").dropna(
        subset=rate_columns
    )
    input_exprs = {
        "annual_claims": f"{int(annual_claims)}L",
        "resubmission_rate": "double(NULL)",
    }
    cases = cohort.selectExpr(
        "issuer_id",
        *rate_columns,
        *alias_exprs(input_exprs | base_value_exprs(assumptions)),
    )
    issuer_denials_expr = case_when(
        "denial_reason", {reason: reason for reason in REASONS}
    )
    reasons = with_columns(
        valuation.with_reasons(
            valuation.with_exposure(cases.join(issuer_reasons, "issuer_id", "left")),
            mix,
        ),
        mix_source="IF(all_reasons > 0, 'issuer', 'national')",
        share_of_denials=f"IF(all_reasons > 0, {issuer_denials_expr} / all_reasons, share_of_denials)",
    )
    return valuation.value_reasons(reasons).select(
        "issuer_id",
        "denial_reason",
        "mix_source",
        "share_of_denials",
        "denials",
        "appeal_gap",
        "appeal_roi",
        "appeal_recommended",
        "net_recovery_selective",
    )
