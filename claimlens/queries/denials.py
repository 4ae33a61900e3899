"""Queries on denial volumes, denial reasons and issuer benchmarks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from claimlens.functions.sql import with_columns
from claimlens.functions.strings import or_unknown
from claimlens.operators import families, funnel, peers, reasons, sketches
from claimlens.parameters import BENCHMARK_MIN_CLAIMS, TARGET_MIN_CLAIMS
from claimlens.queries.inputs import Tables


def national_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received, denied, resubmitted, appealed and overturned claim counts and rates by experience year."""
    return funnel.build_funnel(Tables(spark, data_dir).issuers()).orderBy(
        "experience_year"
    )


def pooled_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool all years into an industry baseline. The resubmission rate uses only years that report resubmissions."""
    pooled = funnel.pool_years(funnel.build_funnel(Tables(spark, data_dir).issuers()))
    return pooled.withColumn(
        "reporting_years", expr("array_join(reporting_years, ',')")
    )


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stages of the pooled funnel, each with its share of claims received."""
    return funnel.build_funnel_stages(Tables(spark, data_dir).issuers())


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest year's denials, appeals and overturns by state."""
    return funnel.state_summary(Tables(spark, data_dir).issuers(latest=True))


def reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national share of each denial reason, with its root cause, owner and weights."""
    return (
        Tables(spark, data_dir)
        .mix()
        .orderBy(["share_of_denials", "denial_reason"], ascending=[False, True])
    )


def state_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the denial reason mix by state and year, since providers deal with the payers in their own state.

    Lines with no state are grouped under ``Unknown``, so state totals reconcile with the national mix.
    """
    tables = Tables(spark, data_dir)
    lines = with_columns(tables.reconciled_lines(), state=or_unknown("state"))
    mix = reasons.reason_mix(lines, tables.taxonomy(), by=["state", "experience_year"])
    return mix.drop(
        "x12_carc_examples", "preventability", "appealability", "effort_hours"
    )


def top_classified_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's top three denial reasons and its share of unclassified denials."""
    return reasons.get_top_classified_reasons(
        Tables(spark, data_dir).reconciled_lines(), by=["issuer_id"]
    )


def issuer_scorecard(
    spark: SparkSession, data_dir: str, min_claims: int = BENCHMARK_MIN_CLAIMS
) -> DataFrame:
    """Rank the latest year's issuers that meet ``min_claims`` against their peers, and score them as appeal targets."""
    return peers.issuer_scorecard(
        Tables(spark, data_dir).issuers_with_plans(latest=True), min_claims
    )


def payer_quadrant(
    spark: SparkSession, data_dir: str, min_claims: int = TARGET_MIN_CLAIMS
) -> DataFrame:
    """Return the latest year's large issuers, flagging those with above-median denial and overturn rates."""
    return peers.payer_quadrant(
        Tables(spark, data_dir).issuers(latest=True), min_claims
    )


def plan_peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plan's denial rate percentile within its year and metal level."""
    return peers.compute_plan_percentiles(Tables(spark, data_dir).rated_lines())


def network_denial_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-network and out-of-network denial rates by year and plan type."""
    return peers.compute_network_gap(Tables(spark, data_dir).rated_lines())


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of plan denial rates by year and plan type, without ranking the plans."""
    return sketches.rate_quantiles(Tables(spark, data_dir).rated_lines())


def issuer_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group issuers into corporate families by the hostnames of their claims policy URLs."""
    tables = Tables(spark, data_dir)
    return families.build_issuer_families(tables.issuers(), tables.raw_lines())
