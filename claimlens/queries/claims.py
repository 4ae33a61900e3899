"""Claim-level denial queries, based on issuers' remittance data."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from claimlens.models import appeals
from claimlens.operators import (
    negotiation,
    peers,
    recalibration,
    remittances,
    scenarios,
)
from claimlens.parallel import run_concurrently
from claimlens.plans.outputs import Outputs
from claimlens.queries.inputs import Tables
from claimlens.storage import materialize_summary, materialize_table


def denied_claim_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a ledger of denied claims with their root causes and outcomes, and return the stored ledger.

    Also publishes monthly totals, rejected decisions and unknown adjustment codes.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    denials, follow_ups = _load_denials_and_decisions(tables)
    outputs.write_all(
        claim_ledger=remittances.build_ledger(
            remittances.denied_claims(denials, follow_ups), tables.taxonomy()
        ),
        refused_decisions=remittances.refused_decisions(
            tables["remittance_lines"], follow_ups
        ),
        unknown_adjustment_codes=remittances.find_unknown_codes(
            tables["remittance_lines"], tables["adjustment_codes"]
        ),
    )
    outputs.write(
        "monthly_denials",
        remittances.compute_monthly_totals(outputs.read("claim_ledger")),
    )
    return outputs.read("claim_ledger")


def provider_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Revalue each provider using its own reason mix and follow-up rates, and publish the inputs applied."""
    tables = Tables(spark, data_dir)
    observed = recalibration.compute_observed_inputs(
        remittances.denied_claims(*_load_denials_and_decisions(tables))
    )
    providers = scenarios.build_provider_cases(tables["provider_profiles"])
    mix = materialize_summary(tables.mix())
    cases = materialize_table(
        recalibration.with_inputs(providers, observed, tables.rates(), mix)
    )
    Outputs.at(spark, output_dir).write(
        "provider_inputs", recalibration.resolve_applied_inputs(cases)
    )
    return recalibration.revalue(cases, mix)


def claim_appeal_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict overturn probability and appeal ROI for the latest year's denied claims, training on prior years."""
    tables = Tables(spark, data_dir)
    path = Outputs.at(spark, output_dir).path("appeal_model")
    claims = materialize_table(
        remittances.denied_claims(*_load_denials_and_decisions(tables))
    )
    latest_year = claims.selectExpr("max(experience_year)").first()[0]
    appeals.fit(
        claims.filter(claims.experience_year < latest_year).filter("appeals > 0")
    ).write().overwrite().save(path)
    model = LogisticRegressionModel.load(path)
    scored = appeals.with_overturn_probability(
        model, claims.filter(claims.experience_year == latest_year)
    )
    return appeals.with_recommendation(scored, tables.taxonomy()).selectExpr(
        "claim_id",
        "provider_id",
        "issuer_id",
        "denial_reason",
        "denied_amount",
        "IF(appeals > 0, overturns > 0, NULL) AS overturned",
        "overturn_probability",
        "gross_recovery",
        "appeal_cost",
        "appeal_roi",
        "appeal_recommended",
    )


def payer_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's losses and appeal results per issuer with other providers and the public scorecard."""
    tables = Tables(spark, data_dir)
    decisions, scorecard = run_concurrently(
        spark,
        lambda: _load_denials_and_decisions(tables),
        lambda: peers.issuer_scorecard(tables.issuers_with_plans(latest=True)),
    )
    ledger = remittances.build_ledger(
        remittances.denied_claims(*decisions), tables.taxonomy()
    )
    return negotiation.build_payer_review(ledger, scorecard)


def _load_denials_and_decisions(tables: Tables) -> tuple[DataFrame, DataFrame]:
    denials = materialize_table(
        remittances.get_first_denials(
            tables["remittance_lines"], tables["adjustment_codes"]
        )
    )
    return denials, remittances.get_follow_up_decisions(
        tables["remittance_lines"], denials
    )
