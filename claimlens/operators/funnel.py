"""Compute the denial funnel: claims received, denied, resubmitted, appealed and overturned.

All results derive from issuer-year rows. Rates are ratios of sums, with no floor or cap applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlens.functions.rates import safe_divide, sum_or_zero
from claimlens.functions.sql import with_columns, explode_rows, aggregate_by, text

# The four observed rates that drive a valuation.
MODEL_RATES = (
    "denial_rate",
    "resubmission_rate",
    "appeal_rate",
    "internal_overturn_rate",
)

STAGES = {
    "Claims received": "claims_received",
    "Claims denied": "claims_denied",
    "Resubmitted": "claims_resubmitted",
    "Appealed": "internal_appeals_filed",
    "Overturned": "internal_appeals_overturned",
}


def build_funnel(
    issuers: DataFrame,
    by: Sequence[str] = ("experience_year",),
    count: str = "count(issuer_id)",
) -> DataFrame:
    """Compute volumes and rates per group. Resubmissions stay null if unreported; other volumes default to 0.

    ``count`` is the SQL aggregate that counts issuers. Override it when the input rows are pre-aggregated.
    """
    appeal_columns = [
        f"{level}_appeals_{stage}"
        for level in ("internal", "external")
        for stage in ("filed", "overturned")
    ]
    volumes = aggregate_by(
        issuers,
        by,
        issuers=count,
        claims_received=sum_or_zero("issuer_claims_received_total"),
        claims_denied=sum_or_zero("issuer_claims_denied_total"),
        claims_resubmitted="sum(issuer_claims_resubmitted_total)",
        **{column: sum_or_zero(f"issuer_{column}") for column in appeal_columns},
    )
    return with_columns(
        volumes,
        denial_rate=safe_divide("claims_denied", "claims_received"),
        resubmission_rate=safe_divide("claims_resubmitted", "claims_denied"),
        appeal_rate=safe_divide("internal_appeals_filed", "claims_denied"),
        internal_overturn_rate=safe_divide(
            "internal_appeals_overturned", "internal_appeals_filed"
        ),
        external_overturn_rate=safe_divide(
            "external_appeals_overturned", "external_appeals_filed"
        ),
        denials_never_appealed="claims_denied - internal_appeals_filed",
        share_denials_never_appealed=safe_divide(
            "claims_denied - internal_appeals_filed", "claims_denied"
        ),
    )


def pool_years(yearly: DataFrame) -> DataFrame:
    """Aggregate the yearly funnel into a single row.

    Early filings don't collect resubmissions, so the resubmission rate only uses denials from years that report them.
    """
    reports_resubmissions = "claims_resubmitted IS NOT NULL"
    total_denied = sum_or_zero("claims_denied")
    total_appeals = sum_or_zero("internal_appeals_filed")
    denied_in_reporting_years = sum_or_zero(
        f"IF({reports_resubmissions}, claims_denied, NULL)"
    )
    return aggregate_by(
        yearly,
        claims_received=sum_or_zero("claims_received"),
        claims_denied=total_denied,
        denial_rate=safe_divide(total_denied, "sum(claims_received)"),
        appeal_rate=safe_divide(total_appeals, total_denied),
        overturn_rate=safe_divide("sum(internal_appeals_overturned)", total_appeals),
        denials_never_appealed=f"{total_denied} - {total_appeals}",
        share_never_appealed=safe_divide(
            f"{total_denied} - {total_appeals}", total_denied
        ),
        reporting_years=f"sort_array(collect_list(IF({reports_resubmissions}, experience_year, NULL)))",
        claims_resubmitted=sum_or_zero("claims_resubmitted"),
        denied_in_reporting_years=denied_in_reporting_years,
        resubmission_rate=safe_divide(
            sum_or_zero("claims_resubmitted"), denied_in_reporting_years
        ),
    )


def build_funnel_stages(issuers: DataFrame) -> DataFrame:
    """Return one row per funnel stage across all years, with its volume and share of claims received."""
    return build_funnel(issuers, by=()).selectExpr(
        explode_rows(
            {
                "stage": text(stage),
                "stage_order": str(order),
                "volume": f"coalesce({column}, 0D)",
                "share_of_initial": safe_divide(
                    f"coalesce({column}, 0D)", "claims_received"
                ),
            }
            for order, (stage, column) in enumerate(STAGES.items(), start=1)
        )
    )


def state_summary(issuers: DataFrame) -> DataFrame:
    """Summarize denials, appeals and overturns per non-null state and year, highest denial rate first."""
    state_summary = build_funnel(
        issuers.filter("state IS NOT NULL"), ["state", "experience_year"]
    ).selectExpr(
        "state",
        "experience_year",
        "issuers",
        "claims_received",
        "claims_denied",
        "internal_appeals_filed AS appeals_filed",
        "internal_appeals_overturned AS appeals_overturned",
        "denial_rate",
        "appeal_rate",
        "internal_overturn_rate AS overturn_rate",
    )
    return state_summary.orderBy(["denial_rate", "state"], ascending=[False, True])


def get_rates_by_period(yearly: DataFrame) -> DataFrame:
    """Return the ``MODEL_RATES`` for each funnel year and for all years ``pooled``, labeled by ``rate_period``."""
    yearly_rates = yearly.selectExpr(
        "string(experience_year) AS rate_period", *MODEL_RATES
    )
    pooled_rates = with_columns(
        pool_years(yearly),
        rate_period="'pooled'",
        internal_overturn_rate="overturn_rate",
    )
    period_rates = yearly_rates.unionByName(
        pooled_rates.filter(yearly.exists()).select(*yearly_rates.columns)
    )
    return with_columns(
        period_rates,
        rates_complete=" AND ".join(f"{rate} IS NOT NULL" for rate in MODEL_RATES),
    )


def get_latest_rates(yearly: DataFrame) -> DataFrame:
    """Return the latest year of a yearly funnel with its ``MODEL_RATES``, or no rows if the funnel is empty.

    Valuations are forward-looking, so they use current payer behavior and never the pooled rates.
    """
    latest = yearly.orderBy("experience_year", ascending=False).limit(1)
    return latest.selectExpr("experience_year AS rate_basis_year", *MODEL_RATES)
