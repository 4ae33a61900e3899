"""Benchmarks of issuers and plans against their peers. Ranks and medians are exact, for peer groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlens.functions.rates import safe_divide
from claimlens.functions.sql import (
    with_columns,
    explode_rows,
    aggregate_by,
    text,
    filter_without_pushdown,
)
from claimlens.functions.strings import or_unknown
from claimlens.operators.ordering import compute_exact_medians, compute_percentile_ranks
from claimlens.operators.skew import (
    aggregate_salted,
    join_group_aggregates,
    with_salt,
    cross_join_small_table,
)
from claimlens.parameters import BENCHMARK_MIN_CLAIMS, TARGET_MIN_CLAIMS
from claimlens.storage import materialize, materialize_table

_SCORECARD_PERCENTILES = {
    "pct_denial_rate": "denial_rate",
    "pct_appeal_rate": "appeal_rate",
    "pct_overturn_rate": "internal_overturn_rate",
}


def with_peer_percentiles(
    df: DataFrame, by: list[str], value_column: str, salt_by: str
) -> DataFrame:
    """Add ``peers``, ``percentile`` and the group's ``median`` to rows whose grouping keys and value are not null.

    Only distinct values are ranked. The ranks are joined back with a salted join, as a common value could cause skew.
    """
    df = with_salt(df, salt_by)
    ranks = compute_percentile_ranks(
        aggregate_salted(df, [*by, value_column], ties="count(*)"), by, value_column
    )
    return join_group_aggregates(df, ranks.drop("ties", "below"), [*by, value_column])


def issuer_scorecard(
    issuers: DataFrame, min_claims: float = BENCHMARK_MIN_CLAIMS
) -> DataFrame:
    """Rank one year's issuers with at least ``min_claims`` claims by their rates, best appeal target first.

    An issuer with both high denial and high overturn rates is the best target: it has many reversible denials.
    """
    cohort = materialize(
        issuers.filter(f"issuer_claims_received_total >= {min_claims}").select(
            "issuer_id",
            "experience_year",
            "issuer_name",
            "state",
            "plan_count",
            "issuer_claims_received_total",
            "issuer_claims_denied_total",
            "issuer_internal_appeals_filed",
            "denial_rate",
            "appeal_rate",
            "internal_overturn_rate",
            "external_overturn_rate",
        )
    )
    ranks = aggregate_by(
        with_peer_percentiles(
            _unpivot_rates(cohort, *_SCORECARD_PERCENTILES.values()),
            ["metric"],
            "rate",
            "ranked_id",
        ),
        ["ranked_id"],
        **{
            pct: f"max(IF(metric = {text(rate)}, percentile, NULL))"
            for pct, rate in _SCORECARD_PERCENTILES.items()
        },
        excess_denial_rate="max(IF(metric = 'denial_rate', rate - median, NULL))",
    )
    scored = with_columns(
        cohort.join(ranks, cohort.issuer_id.eqNullSafe(ranks.ranked_id), "left").drop(
            "ranked_id"
        ),
        excess_denials_vs_median="excess_denial_rate * issuer_claims_received_total",
        appeal_target_score="coalesce(pct_denial_rate * pct_overturn_rate, 0D)",
    )
    return scored.orderBy(["appeal_target_score", "issuer_id"], ascending=[False, True])


def payer_quadrant(
    issuers: DataFrame, min_claims: float = TARGET_MIN_CLAIMS, also: Sequence[str] = ()
) -> DataFrame:
    """Flag one year's large issuers whose denial and overturn rates are both above the median.

    The result is sorted by descending denial rate. ``also`` lists additional issuer columns to select.
    """
    issuer_rates = issuers.selectExpr(
        "issuer_id",
        "issuer_name",
        "state",
        "issuer_claims_received_total AS claims_received",
        "denial_rate",
        "internal_overturn_rate AS overturn_rate",
        *also,
    )
    cohort = materialize(
        issuer_rates.filter(
            f"claims_received >= {min_claims} AND denial_rate IS NOT NULL AND overturn_rate IS NOT NULL"
        )
    )
    rates = ("denial_rate", "overturn_rate")
    medians = aggregate_by(
        compute_exact_medians(_unpivot_rates(cohort, *rates), ["metric"], "rate"),
        **{
            f"median_{rate}": f"max(IF(metric = {text(rate)}, median, NULL))"
            for rate in rates
        },
    )
    return with_columns(
        cross_join_small_table(cohort, medians),
        priority_target="denial_rate > median_denial_rate AND overturn_rate > median_overturn_rate",
    ).orderBy(["denial_rate", "issuer_id"], ascending=[False, True])


def compute_plan_percentiles(plans: DataFrame) -> DataFrame:
    """Rank plan lines with a non-null denial rate within their year and metal level, and compute excess denials."""
    columns = ["line_id", "plan_id", "experience_year", "metal_level", "denial_rate"]
    plans_with_rates = filter_without_pushdown(plans, "denial_rate IS NOT NULL").select(
        *columns, "plan_claims_received_total"
    )
    # A normalized metal level is never empty, so the empty string is a safe sentinel for null.
    grouped = with_columns(
        materialize_table(plans_with_rates), level="coalesce(metal_level, '')"
    )
    return with_peer_percentiles(
        grouped, ["experience_year", "level"], "denial_rate", "line_id"
    ).selectExpr(
        *columns,
        "peers",
        "percentile AS pct_denial_rate",
        "median AS peer_median",
        "(denial_rate - median) * plan_claims_received_total AS excess_denials",
    )


def compute_network_gap(plans: DataFrame) -> DataFrame:
    """Compare in-network and out-of-network denial rates by year and plan type, using lines that have both rates."""
    plans_with_rates = filter_without_pushdown(
        plans, "denial_rate_in IS NOT NULL AND denial_rate_out IS NOT NULL"
    )
    volumes = [
        f"{stage}_{network}"
        for network in ("in", "out")
        for stage in ("received", "denied")
    ]
    sums = aggregate_by(
        with_columns(plans_with_rates, plan_type=or_unknown("plan_type")),
        ["experience_year", "plan_type"],
        plan_lines="count(*)",
        **{volume: f"sum(plan_claims_{volume})" for volume in volumes},
    )
    return with_columns(
        sums,
        denial_rate_in=safe_divide("denied_in", "received_in"),
        denial_rate_out=safe_divide("denied_out", "received_out"),
        out_to_in_ratio=safe_divide("denial_rate_out", "denial_rate_in"),
    )


def _unpivot_rates(cohort: DataFrame, *rates: str) -> DataFrame:
    """Unpivot to one row per issuer and non-null rate, so that all rates are ranked in one pass."""
    unpivot_expr = explode_rows({"metric": text(rate), "rate": rate} for rate in rates)
    return cohort.selectExpr("issuer_id AS ranked_id", unpivot_expr).filter(
        "rate IS NOT NULL"
    )
