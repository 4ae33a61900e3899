"""Modeling stage: build the star schema from the stored panels and check referential integrity, in one release."""

import math

from pyspark.sql import DataFrame

from claimlens.functions.rates import sum_or_zero
from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.operators import dimensions, facts
from claimlens.operators.skew import find_hot_keys_from_counts
from claimlens.parallel import run_concurrently
from claimlens.plans.outputs import Outputs
from claimlens.storage import materialize, materialize_table

# Target plan lines per bucket of the denials fact, and maximum lines of one plan per salt value.
LINES_PER_BUCKET = 2_000_000
LINES_PER_SALT = 20_000


def build_star(
    plans: DataFrame, issuers: DataFrame, taxonomy: DataFrame
) -> facts.StarSchema:
    """Return the five dimensions and two facts by name. Surrogate keys are assigned eagerly; the facts stay lazy."""
    star = _build_salted_star(
        plans, issuers, taxonomy, _count_lines_by_year_and_state(plans), LINES_PER_SALT
    )
    return {name: df.drop("plan_salt", "plan_salts") for name, df in star.items()}


def publish_star(
    outputs: Outputs,
    plans: DataFrame,
    issuers: DataFrame,
    taxonomy: DataFrame,
    lines_per_salt: int = LINES_PER_SALT,
) -> None:
    """Atomically publish the seven tables as CSV, plus two Parquet copies for report queries.

    The copies are the denials fact, partitioned by year, and the plan dimension. Both are bucketed by plan, so they
    join without a shuffle. A plan with more than ``lines_per_salt`` lines is salted across several buckets, and its row
    in the dimension copy is replicated for each salt value.
    """
    spark = outputs.spark
    bucketed_names = facts.BUCKETED_TABLE_NAMES
    line_counts = _count_lines_by_year_and_state(plans)
    total_lines = line_counts.selectExpr(sum_or_zero("lines")).first()[0]
    parallelism = min(
        math.ceil(total_lines / lines_per_salt), spark.sparkContext.defaultParallelism
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(
        max(math.ceil(total_lines / LINES_PER_BUCKET), parallelism, 1), max_buckets
    )
    star = _build_salted_star(
        plans, issuers, taxonomy, line_counts, lines_per_salt, num_buckets
    )

    with outputs.release() as release:

        def publish_denials() -> None:
            release.write(
                bucketed_names["fact_denials"],
                star["fact_denials"],
                buckets=num_buckets,
            )
            release.write("fact_denials", release.read(bucketed_names["fact_denials"]))

        run_concurrently(
            spark,
            publish_denials,
            lambda: release.write(
                bucketed_names["dim_plan"],
                facts.explode_plan_salts(star["dim_plan"]),
                buckets=num_buckets,
            ),
            lambda: release.write_all(
                **{name: df for name, df in star.items() if name != "fact_denials"}
            ),
        )


def model(outputs: Outputs, taxonomy: DataFrame) -> DataFrame:
    """Publish the star schema and check the stored tables' foreign keys. Orphan rows are reported, not dropped.

    Returns one summary row per published table.
    """
    with outputs.release() as release:
        publish_star(
            release, release.read("plan_panel"), release.read("issuer_panel"), taxonomy
        )
        published_star = release.star()
        integrity = materialize(facts.check_fact_integrity(published_star))
        release.write("key_check", facts.orphan_keys(integrity))
    return facts.build_star_inventory(published_star, integrity)


def _count_lines_by_year_and_state(plans: DataFrame) -> DataFrame:
    """Count ``lines`` per year and state. This one scan feeds two dimensions, hot key detection and bucket sizing."""
    return materialize_table(
        aggregate_by(plans, ["experience_year", "state"], lines="count(*)")
    )


def _build_salted_star(
    plans: DataFrame,
    issuers: DataFrame,
    taxonomy: DataFrame,
    line_counts: DataFrame,
    lines_per_salt: int,
    num_buckets: int | None = None,
) -> facts.StarSchema:
    dim_payer, plans_with_counts, dim_geography, hot_states = run_concurrently(
        plans.sparkSession,
        lambda: dimensions.dim_payer(issuers),
        lambda: dimensions.dim_plan(plans, lines="count(*)"),
        lambda: dimensions.dim_geography(line_counts),
        lambda: find_hot_keys_from_counts(
            aggregate_by(line_counts, ["state"], lines="sum(lines)"), "state", "lines"
        ),
    )
    hot_keys = {
        "plan_id": find_hot_keys_from_counts(plans_with_counts, "plan_id", "lines"),
        "state": hot_states,
    }
    dim_plan = with_columns(
        plans_with_counts, plan_salts=f"int(ceil(lines / {lines_per_salt}))"
    ).drop("lines")
    dim_denial_reason = dimensions.dim_denial_reason(taxonomy)
    return {
        "dim_date": dimensions.dim_date(line_counts),
        "dim_payer": dim_payer,
        "dim_plan": dim_plan,
        "dim_geography": dim_geography,
        "dim_denial_reason": dim_denial_reason,
        "fact_claims_summary": facts.build_fact_claims(
            issuers, dim_payer, dim_geography
        ),
        "fact_denials": facts.build_salted_fact_denials(
            plans, dim_plan, dim_denial_reason, dim_geography, hot_keys, num_buckets
        ),
    }
