"""Queries that estimate the value of appeals and prevention for each provider or what-if scenario."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from claimlens.functions.rates import sum_or_zero
from claimlens.operators import (
    funnel,
    priorities,
    reasons,
    scenarios,
    sensitivity,
    valuation,
)
from claimlens.plans.outputs import Outputs
from claimlens.queries.inputs import Tables
from claimlens.storage import materialize, materialize_summary

_SCENARIO_KEYS = ["scenario_id", "provider_id"]


def rate_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted scenario's resolved inputs, the observed rates, and the implied denials and write-offs."""
    return _build_scenario_basis(Tables(spark, data_dir))


def recovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of appeals and prevention for each accepted scenario and denial reason."""
    tables = Tables(spark, data_dir)
    label_columns = [
        "scenario_id",
        "denial_reason",
        "provider_id",
        "root_cause",
        "owner",
        "share_of_denials",
    ]
    return valuation.recovery_model(_build_scenario_basis(tables), tables.mix()).select(
        *label_columns, *valuation.MODEL_COLUMNS
    )


def calibration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted scenario's modelled denial loss is within the industry benchmark range."""
    calibrated_df = valuation.with_calibration(
        _build_scenario_basis(Tables(spark, data_dir))
    )
    return calibrated_df.select(*_SCENARIO_KEYS, *valuation.CALIBRATION_COLUMNS)


def root_cause_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each accepted scenario's root causes and assign them to rollout waves."""
    tables = Tables(spark, data_dir)
    model = valuation.recovery_model(
        valuation.rate_basis(_load_scenario_cases(tables), tables.rates()), tables.mix()
    )
    return priorities.prioritize(model, _SCENARIO_KEYS).select(
        "scenario_id",
        "root_cause",
        "owner",
        "provider_id",
        *priorities.PRIORITY_COLUMNS
    )


def opportunity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's annual opportunity from appeals and prevention, and its first rollout wave."""
    tables = Tables(spark, data_dir)
    keys = ["provider_id", "annual_claims"]
    model = valuation.recovery_model(
        valuation.rate_basis(_load_provider_cases(tables), tables.rates()), tables.mix()
    )
    summary = priorities.summarize_opportunity(priorities.prioritize(model, keys), keys)
    return summary.withColumn(
        "wave1_root_causes", array_join("wave1_root_causes", "; ")
    )


def sensitivity_tornado(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's opportunity, setting one assumption at a time to its low and high bounds."""
    tables = Tables(spark, data_dir)
    keys = ["provider_id"]
    totals = sensitivity.compute_stress_totals(
        _load_provider_cases(tables), tables.rates(), tables.mix(), keys
    )
    return sensitivity.compute_tornado(totals, keys)


def sensitivity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted scenario's outcome range and the assumption it is most sensitive to."""
    tables = Tables(spark, data_dir)
    totals = sensitivity.compute_stress_totals(
        _load_scenario_cases(tables), tables.rates(), tables.mix(), _SCENARIO_KEYS
    )
    return sensitivity.compute_outcome_range(totals, _SCENARIO_KEYS)


def taxonomy_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of each provider's opportunity to a +/-20% change in each taxonomy weight."""
    tables = Tables(spark, data_dir)
    basis = valuation.rate_basis(_load_provider_cases(tables), tables.rates())
    return sensitivity.compute_weight_sensitivity(basis, tables.mix(), ["provider_id"])


def appeal_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the break-even claim value, overturn rate, cost and effort of appeals by accepted scenario and reason."""
    tables = Tables(spark, data_dir)
    return sensitivity.compute_break_even(
        valuation.recovery_model(_build_scenario_basis(tables), tables.mix()),
        _SCENARIO_KEYS,
    )


def rate_period_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's valuation under yearly and pooled rates, to show the impact of the rate basis.

    If a period is missing a rate, ``rates_complete`` is false and metrics that depend on that rate are 0. Early years
    do not report resubmissions, so only their ``recovery_selective`` is comparable with other years.
    """
    tables = Tables(spark, data_dir)
    rates = funnel.get_rates_by_period(
        materialize_summary(funnel.build_funnel(tables.issuers()))
    )
    basis = valuation.rate_basis(
        _load_provider_cases(tables), rates, periods=rates.count()
    )
    recovery = sum_or_zero("net_recovery_selective")
    return valuation.case_totals(
        basis,
        tables.mix(),
        ["provider_id", *rates.columns],
        recovery_selective=recovery,
    )


def what_if_valuation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each what-if scenario against its provider's base case. Rejected scenarios are also quarantined."""
    tables = Tables(spark, data_dir)
    screened_df = materialize(tables.screened_scenarios())
    Outputs.at(spark, output_dir).write(
        "refused_scenarios", screened_df.filter("status <> 'ok'")
    )
    return sensitivity.evaluate_what_if(screened_df, tables.rates(), tables.mix())


def state_rate_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's valuation under its state's latest payer rates with that under national rates."""
    tables = Tables(spark, data_dir)
    issuers = materialize(tables.issuers(latest=True))
    return sensitivity.value_with_state_rates(
        scenarios.build_provider_cases(tables["provider_profiles"]),
        funnel.build_funnel(issuers, by=["state"]),
        funnel.get_latest_rates(funnel.build_funnel(issuers)),
        tables.mix(),
    )


def payer_appeal_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the denial reasons worth appealing for each large issuer, using its own rates and reason mix."""
    tables = Tables(spark, data_dir)
    issuer_reason_totals = reasons.compute_reason_totals(
        tables.reconciled_lines(), by=["issuer_id"]
    )
    return sensitivity.value_appeals_by_payer(
        tables.issuers(latest=True), issuer_reason_totals, tables.mix()
    )


def _build_scenario_basis(tables: Tables) -> DataFrame:
    return valuation.rate_basis(
        scenarios.filter_accepted(tables.screened_scenarios()), tables.rates()
    )


def _load_scenario_cases(tables: Tables) -> DataFrame:
    return scenarios.repartition_cases(
        scenarios.filter_accepted(tables.screened_scenarios()), "scenario_id"
    )


def _load_provider_cases(tables: Tables) -> DataFrame:
    return scenarios.repartition_cases(
        scenarios.build_provider_cases(tables["provider_profiles"]), "provider_id"
    )
