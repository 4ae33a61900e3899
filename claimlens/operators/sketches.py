"""Approximate distinct counts and quantiles using fixed-size, mergeable sketches built independently by each task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlens.functions.sql import (
    with_columns,
    double,
    aggregate_by,
    filter_without_pushdown,
)
from claimlens.functions.strings import or_unknown

# 2^14 HyperLogLog registers: a standard error of 0.8 percent in about 8 KB.
SKETCH_BITS = 14

# The rank error is at most the row count divided by this value.
RANK_ACCURACY = 1000

# Log-scale bucket width. Prices in the same bucket are within 0.2 percent of each other.
PRICE_BUCKET_WIDTH = 0.002


def build_vintage_sketches(plans: DataFrame) -> DataFrame:
    """Count plan lines and build HyperLogLog sketches of issuer and plan ids per plan year and state."""
    return aggregate_by(
        with_columns(plans, state=or_unknown("state")),
        ["plan_year", "state"],
        plan_lines="count(*)",
        issuer_sketch=f"hll_sketch_agg(issuer_id, {SKETCH_BITS})",
        plan_sketch=f"hll_sketch_agg(plan_id, {SKETCH_BITS})",
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct issuers and plans per state and for ``all`` from any subset of :func:`build_vintage_sketches`."""
    return aggregate_by(
        sketches.selectExpr(
            "* EXCEPT (state)", "explode(array(state, 'all')) AS state"
        ),
        ["state"],
        plan_lines="sum(plan_lines)",
        issuers="hll_sketch_estimate(hll_union_agg(issuer_sketch))",
        plans="hll_sketch_estimate(hll_union_agg(plan_sketch))",
    )


def rate_quantiles(
    plans: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate plan denial rate percentiles per year and plan type. Each result is a rate observed in its group."""
    rated_plans = with_columns(
        filter_without_pushdown(plans, "denial_rate IS NOT NULL"),
        plan_type=or_unknown("plan_type"),
    )
    probabilities = ", ".join(double(percentile / 100) for percentile in percentiles)
    groups = aggregate_by(
        rated_plans,
        ["experience_year", "plan_type"],
        rated_lines="count(*)",
        quantiles=f"approx_percentile(denial_rate, array({probabilities}), {RANK_ACCURACY})",
    )
    return with_columns(
        groups,
        **{f"p{p:02d}": f"quantiles[{index}]" for index, p in enumerate(percentiles)},
    ).drop("quantiles")


def price_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate volume-weighted unit price percentiles per setting.

    Spark's built-in sketch doesn't support weights, so volume is summed into logarithmic price buckets. The bucket
    count depends on the price range, not the row count: one cent to ten million dollars takes about ten thousand.
    """
    bucketed_payments = with_columns(
        payments.filter("volume > 0"),
        sign="signum(price)",
        bucket=f"floor(ln(abs(price)) / {double(PRICE_BUCKET_WIDTH)})",
    )
    buckets = aggregate_by(
        bucketed_payments,
        ["setting", "sign", "bucket"],
        n="count(*)",
        weight="sum(volume)",
        price="min(price)",
    )
    cumulative_shares = with_columns(
        buckets,
        reached="sum(weight) OVER (PARTITION BY setting ORDER BY price) / sum(weight) OVER (PARTITION BY setting)",
    )
    return aggregate_by(
        cumulative_shares,
        ["setting"],
        source_rows="sum(n)",
        observed_units="sum(weight)",
        **{
            f"p{p:02d}": f"min(IF(reached >= {double(p / 100)}, price, NULL))"
            for p in percentiles
        },
    )
