"""Recalibrate each provider's valuation from its own remittances where the sample size is sufficient."""

from pyspark.sql import DataFrame

from claimlens.fields import REASONS, UNCLASSIFIED
from claimlens.functions.rates import guarded_rate, sum_or_zero
from claimlens.functions.sql import (
    case_when,
    with_columns,
    explode_rows,
    aggregate_by,
    text,
)
from claimlens.operators import valuation
from claimlens.operators.scenarios import repartition_cases
from claimlens.operators.skew import cross_join_small_table
from claimlens.parameters import RATE_FLOORS, RateFloors

OBSERVABLE_RATES = (
    "resubmission_rate",
    "appeal_rate",
    "internal_overturn_rate",
    "resubmission_success_rate",
)

# Inputs that can have provider-specific values. Each reason name refers to that reason's share of denials.
_INPUTS = (*OBSERVABLE_RATES, *REASONS)


def compute_observed_inputs(
    claims: DataFrame, floors: RateFloors = RATE_FLOORS
) -> DataFrame:
    """Compute ``denied_claims`` and each ``own_<input>`` per provider. Inputs with too few claims are null."""
    resubmitted_count = "count_if(resubmissions > 0)"
    appealed_count = "count_if(appeals > 0)"
    numerators = {"resubmission_rate": resubmitted_count, "appeal_rate": appealed_count}
    numerators |= {
        reason: f"count_if(denial_reason = {text(reason)})" for reason in REASONS
    }
    return aggregate_by(
        claims,
        ["provider_id"],
        denied_claims="count(*)",
        **{
            f"own_{name}": guarded_rate(numerator, "count(*)", floors.claims)
            for name, numerator in numerators.items()
        },
        own_internal_overturn_rate=guarded_rate(
            "count_if(overturns > 0)", appealed_count, floors.appeals
        ),
        own_resubmission_success_rate=guarded_rate(
            "count_if(reworks > 0)", resubmitted_count, floors.claims
        ),
    )


def with_inputs(
    providers: DataFrame,
    observed_inputs: DataFrame,
    rates: DataFrame,
    reason_mix: DataFrame,
) -> DataFrame:
    """Join provider cases to their observed inputs and the national or assumed defaults."""
    share_exprs = {
        reason: f"max(IF(denial_reason = {text(reason)}, share_of_denials, NULL))"
        for reason in REASONS
    }
    cases = with_columns(
        providers.join(observed_inputs, "provider_id", "left"),
        denied_claims="coalesce(denied_claims, 0)",
    )
    return cross_join_small_table(
        cross_join_small_table(cases, rates), aggregate_by(reason_mix, **share_exprs)
    )


def resolve_applied_inputs(cases: DataFrame) -> DataFrame:
    """Return one row per provider and input, with the applied ``value`` and its source: own, national or assumed."""
    fallback_sources = dict.fromkeys(_INPUTS, "'national'") | {
        "resubmission_success_rate": "'assumed'"
    }
    applied_inputs = (
        {
            "input": text(name),
            "value": f"coalesce(own_{name}, {name})",
            "source": f"nvl2(own_{name}, 'own', {fallback})",
        }
        for name, fallback in fallback_sources.items()
    )
    denial_rate = {
        "input": "'denial_rate'",
        "value": "denial_rate",
        "source": "'national'",
    }
    return cases.selectExpr("provider_id", explode_rows([denial_rate, *applied_inputs]))


def revalue(cases: DataFrame, reason_mix: DataFrame) -> DataFrame:
    """Compute each provider's opportunity and calibration status from applied inputs, plus its national baseline."""
    variants = [
        {
            "applied": "true",
            **{name: f"coalesce(own_{name}, {name})" for name in _INPUTS},
        },
        {"applied": "false", **{name: name for name in _INPUTS}},
    ]
    passthrough_columns = [
        name for name in cases.columns if name.removeprefix("own_") not in _INPUTS
    ]
    case_variants = repartition_cases(cases, "provider_id").selectExpr(
        *passthrough_columns,
        f"nvl2(own_{UNCLASSIFIED}, 'provider', 'national') AS mix_source",
        explode_rows(variants),
    )
    case_reasons = with_columns(
        valuation.with_reasons(
            valuation.with_calibration(valuation.with_exposure(case_variants)),
            reason_mix,
        ),
        share_of_denials=case_when(
            "denial_reason", {reason: reason for reason in REASONS}
        ),
    )
    return aggregate_by(
        valuation.value_reasons(case_reasons),
        ["provider_id", "denied_claims", "mix_source"],
        unclassified_share=f"max(IF(applied, {UNCLASSIFIED}, NULL))",
        **{rate: f"max(IF(applied, {rate}, NULL))" for rate in OBSERVABLE_RATES},
        total_opportunity=sum_or_zero("IF(applied, total_opportunity_selective, NULL)"),
        national_opportunity=sum_or_zero(
            "IF(applied, NULL, total_opportunity_selective)"
        ),
        calibration_status="IF(bool_or(applied AND status = 'PASS'), 'PASS', 'FAIL')",
    )
