"""Analysis stage: build eight reports and the headline document from the stored panels and claim value."""

from pyspark.sql import DataFrame

from claimlens.operators import (
    funnel,
    panels,
    peers,
    priorities,
    quality,
    reasons,
    scenarios,
    sensitivity,
    valuation,
)
from claimlens.operators.headline import build_headline_document
from claimlens.parallel import run_concurrently
from claimlens.parameters import STANDARD_CASE, ReportCase, with_base_values
from claimlens.plans.outputs import Outputs
from claimlens.plans.price import load_published_assumptions
from claimlens.storage import materialize_summary

_CASE_KEYS = ["provider_id"]


def analyze(
    outputs: Outputs, taxonomy: DataFrame, provider: ReportCase = STANDARD_CASE
) -> None:
    """Publish all reports for one provider in a single release. A failed calibration is reported, not raised."""
    with outputs.release() as release:
        plans = release.read("plan_panel")
        issuers = release.read("issuer_panel")
        latest_issuers = panels.filter_latest_year(issuers)
        run_concurrently(
            outputs.spark,
            lambda: release.write_all(
                **valuation_reports(release, plans, issuers, taxonomy, provider)
            ),
            lambda: release.write(
                "issuer_scorecard", peers.issuer_scorecard(latest_issuers)
            ),
            lambda: release.write(
                "state_summary", funnel.state_summary(latest_issuers)
            ),
        )


def valuation_reports(
    outputs: Outputs,
    plans: DataFrame,
    issuers: DataFrame,
    taxonomy: DataFrame,
    provider: ReportCase = STANDARD_CASE,
) -> dict[str, DataFrame]:
    """Return the funnel, reason mix and valuation reports, keyed by dataset name, using the published claim value.

    The panels are aggregated and materialized first, so that the reports don't each rescan them.
    """
    spark = outputs.spark
    published_assumptions, yearly_funnel, reason_mix, vintage = run_concurrently(
        spark,
        lambda: load_published_assumptions(outputs),
        lambda: materialize_summary(funnel.build_funnel(issuers)),
        lambda: materialize_summary(reasons.reason_mix(plans, taxonomy)),
        lambda: materialize_summary(quality.data_vintage(plans)),
    )
    assumptions = with_base_values(published_assumptions, provider.assumed)
    case = scenarios.build_standard_case(spark, assumptions, provider.annual_claims)
    rates = funnel.get_latest_rates(yearly_funnel)
    rate_basis = valuation.rate_basis(case, rates)
    recovery_model = valuation.recovery_model(rate_basis, reason_mix)
    calibration = valuation.with_calibration(rate_basis)
    ranked_priorities, stress_totals = run_concurrently(
        spark,
        lambda: materialize_summary(priorities.prioritize(recovery_model, _CASE_KEYS)),
        lambda: materialize_summary(
            sensitivity.compute_stress_totals(
                case, rates, reason_mix, _CASE_KEYS, assumptions
            )
        ),
    )
    return {
        "national_funnel": yearly_funnel.orderBy("experience_year"),
        "reason_mix": reason_mix.orderBy(
            ["share_of_denials", "denial_reason"], ascending=[False, True]
        ),
        "recovery_model": recovery_model.orderBy(
            ["total_opportunity_selective", "denial_reason"], ascending=[False, True]
        ),
        "priorities": ranked_priorities.orderBy("rank"),
        "sensitivity": sensitivity.compute_tornado(stress_totals, _CASE_KEYS).orderBy(
            ["max_swing", "assumption", "scenario"], ascending=[False, True, True]
        ),
        "calibration": calibration,
        "headline_metrics": build_headline_document(
            calibrated=calibration,
            vintage=vintage,
            yearly=yearly_funnel,
            mix=reason_mix,
            opportunity=priorities.summarize_opportunity(
                ranked_priorities, _CASE_KEYS
            ).drop(*_CASE_KEYS),
            outcomes=sensitivity.compute_outcome_range(stress_totals, _CASE_KEYS),
            assumptions=assumptions,
        ),
    }
