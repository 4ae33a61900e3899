"""Star schema queries: dimension and fact tables, referential integrity and measures."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.fields import UNCLASSIFIED
from claimlens.functions.sql import with_columns
from claimlens.functions.strings import or_unknown
from claimlens.operators import dimensions, facts, measures
from claimlens.parallel import run_concurrently
from claimlens.plans.model import build_star
from claimlens.queries.inputs import Tables
from claimlens.storage import materialize


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year dimension shared by both fact tables."""
    return dimensions.dim_date(Tables(spark, data_dir).lines())


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state dimension shared by both fact tables."""
    return dimensions.dim_geography(Tables(spark, data_dir).lines())


def dim_denial_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denial reason dimension, with label, root cause, stage, owner and weights."""
    return dimensions.dim_denial_reason(Tables(spark, data_dir).taxonomy())


def dim_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan dimension, with dense surrogate keys assigned in order of first filing."""
    return dimensions.dim_plan(Tables(spark, data_dir).lines())


def dim_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 payer dimension, with a new version whenever an issuer's name changes."""
    return dimensions.dim_payer(Tables(spark, data_dir).issuer_names())


def fact_claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims and appeals per issuer and year, with foreign keys to year, current payer and state."""
    return facts.build_fact_claims(
        *_build_issuers_and_dimensions(Tables(spark, data_dir))
    )


def fact_claims_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims and appeals per issuer and year, with the payer name from a point-in-time join."""
    return facts.build_fact_claims_as_of(
        *_build_issuers_and_dimensions(Tables(spark, data_dir))
    )


def fact_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denials per plan line and reason, with all four dimension keys."""
    plans, states = run_concurrently(
        spark, lambda: dim_plan(spark, data_dir), lambda: dim_geography(spark, data_dir)
    )
    lines = Tables(spark, data_dir).reconciled_lines()
    return facts.fact_denials(lines, plans, dim_denial_reason(spark, data_dir), states)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with an unmatched foreign key for each of the star schema's seven relationships."""
    tables = Tables(spark, data_dir)
    star = build_star(
        tables.reconciled_lines(), tables.issuers_with_plans(), tables.taxonomy()
    )
    return facts.orphan_keys(facts.check_fact_integrity(star))


def measure_claims_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volumes, rates and unappealed denials by year and state, with all subtotals."""
    return measures.compute_claim_measures_cube(
        _load_claims(spark, data_dir), {"experience_year": "year", "state": "state"}
    )


def measure_peer_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's denial rate with its median payer's rate, and compute the excess denials."""
    return measures.compute_excess_denials(
        _load_claims(spark, data_dir).filter("state IS NOT NULL"), by=["state"]
    )


def measure_denial_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payer's year-over-year change in denial rate, labelled with its current name."""
    changes = measures.denial_rate_yoy(
        _load_claims(spark, data_dir), by=["issuer_id", "issuer_name"]
    )
    return changes.select(
        "issuer_id",
        "experience_year",
        "issuer_name",
        "denial_rate",
        "prior_denial_rate",
        "denial_rate_yoy",
    )


def measure_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classified reason's share of all denials (including unclassified) by year and metal level."""
    tables = Tables(spark, data_dir)
    metal_levels = dimensions.get_plan_attributes(tables.lines(), ["metal_level"]).drop(
        "first_seen"
    )
    denials = measures.build_denials_view_from_panel(
        tables.reconciled_lines(), dim_denial_reason(spark, data_dir), metal_levels
    )
    return measures.compute_reason_shares(
        denials,
        by=["experience_year", "metal_level"],
        reason_by=["denial_reason_code", "rcm_stage"],
        show=f"denial_reason_code <> '{UNCLASSIFIED}'",
    )


def measure_owner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preventable denials and appeal hours by year, state and accountable owner."""
    lines = with_columns(
        Tables(spark, data_dir).reconciled_lines(), state=or_unknown("state")
    )
    denials = measures.build_denials_view_from_panel(
        lines, dim_denial_reason(spark, data_dir)
    )
    return measures.compute_workload(
        denials, by=["experience_year", "state", "accountable_owner"]
    )


def _load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.build_claims_view_from_panel(Tables(spark, data_dir).issuers())


def _build_issuers_and_dimensions(tables: Tables) -> list[DataFrame]:
    return run_concurrently(
        tables.spark,
        lambda: materialize(tables.issuers_with_plans()),
        lambda: dimensions.dim_payer(tables.issuer_names()),
        lambda: dimensions.dim_geography(tables.lines()),
    )
