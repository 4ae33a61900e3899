"""Compute dashboard measures grouped by any dimension attributes.

Measures take fact rows joined to their dimension attributes. :func:`build_claims_view` and :func:`build_denials_view`
build these views from a published star schema; :func:`build_claims_view_from_panel` and
:func:`build_denials_view_from_panel` build them directly from the panels, which avoids assigning surrogate keys. To
filter a measure, pass a star schema view one SQL predicate per dimension in ``where``; it then reads only the matching
part of the fact table. As in a BI tool, a sum over no values is null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimlens.functions.rates import sum_non_null, safe_divide
from claimlens.functions.sql import with_columns, alias_exprs, aggregate_by, text
from claimlens.functions.strings import trim_whitespace
from claimlens.operators.facts import (
    CLAIM_MEASURES,
    DIMENSION_BY_KEY,
    StarSchema,
    unpivot_denial_reasons,
    with_reason_dimension,
)
from claimlens.operators.ordering import compute_exact_medians
from claimlens.operators.panels import line_position_expr
from claimlens.operators.selection import Selection
from claimlens.operators.skew import salted_left_join
from claimlens.storage import materialize

VOLUMES = {
    "claims_received": "sum(claims_received)",
    "claims_denied": "sum(claims_denied)",
    "claims_resubmitted": "sum(claims_resubmitted)",
    "appeals_filed": "sum(internal_appeals_filed)",
    "appeals_overturned": "sum(internal_appeals_overturned)",
}

RATES = {
    "denial_rate": safe_divide("claims_denied", "claims_received"),
    "resubmission_rate": safe_divide("claims_resubmitted", "claims_denied"),
    "appeal_rate": safe_divide("appeals_filed", "claims_denied"),
    "overturn_rate": safe_divide("appeals_overturned", "appeals_filed"),
    "denials_never_appealed": sum_non_null(["claims_denied", "-appeals_filed"]),
    "share_never_appealed": safe_divide("denials_never_appealed", "claims_denied"),
}

WORKLOAD = {
    "denials": "sum(denials)",
    "preventable_denials": "sum(denials * preventability)",
    "appeal_effort_hours": "sum(denials * appealability * effort_hours_per_appeal)",
}


def build_claims_view(
    star: StarSchema, where: Mapping[str, str] | None = None
) -> DataFrame:
    """Join the claims fact to its date and geography attributes and the payer's id and current name."""
    columns = _get_attribute_columns(star, "dim_date", "dim_geography") | {
        "dim_payer": ["issuer_id", "issuer_name"]
    }
    return Selection.of(star, where).rows("fact_claims_summary", columns)


def build_denials_view(
    star: StarSchema, where: Mapping[str, str] | None = None
) -> DataFrame:
    """Join the denials fact to its dimension attributes, taking ``state`` from the line rather than ``dim_plan``."""
    columns = _get_attribute_columns(
        star, "dim_plan", "dim_denial_reason", "dim_date", "dim_geography"
    )
    columns["dim_plan"].remove("state")
    return Selection.of(star, where).rows("fact_denials", columns)


def build_claims_view_from_panel(issuers: DataFrame) -> DataFrame:
    """Like :func:`build_claims_view`, but built from issuer-year rows and without surrogate keys."""
    current_name_expr = f"max_by({trim_whitespace('issuer_name')}, experience_year) OVER (PARTITION BY issuer_id) AS issuer_name"
    return issuers.selectExpr(
        "experience_year",
        "state",
        "issuer_id",
        current_name_expr,
        *alias_exprs(CLAIM_MEASURES),
    )


def build_denials_view_from_panel(
    plans: DataFrame,
    dim_denial_reason: DataFrame,
    plan_attributes: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`build_denials_view`, but built from the plan panel and optionally joined to ``plan_attributes``."""
    id_columns = ["experience_year", "state", "reason_reconciles"]
    if plan_attributes is not None:
        attribute_columns = [
            column for column in plan_attributes.columns if column != "plan_id"
        ]
        plans = salted_left_join(
            plans.drop(*attribute_columns),
            plan_attributes,
            "plan_id",
            spread_by=line_position_expr(plans),
        )
        id_columns += attribute_columns
    return with_reason_dimension(
        unpivot_denial_reasons(plans, *id_columns), dim_denial_reason
    )


def compute_claim_measures(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute claim volumes, rates, and the count and share of denials never appealed per group."""
    return with_columns(aggregate_by(claims, by, **VOLUMES), **RATES)


def compute_claim_measures_cube(
    claims: DataFrame, grain_labels: Mapping[str, str]
) -> DataFrame:
    """Like :func:`compute_claim_measures`, with all subtotals.

    ``grain_labels`` maps each cube column to its label in ``grain``.
    """
    label_exprs = ", ".join(
        f"IF(grouping({column}) = 0, {text(label)}, NULL)"
        for column, label in grain_labels.items()
    )
    aggregates = {"grain": f"concat_ws('_', {label_exprs})", **VOLUMES}
    cube = claims.cube(*grain_labels).agg(*map(expr, alias_exprs(aggregates)))
    return with_columns(
        cube.selectExpr(
            "IF(grain = '', 'all', grain) AS grain", *grain_labels, *VOLUMES
        ),
        **RATES,
    )


def compute_excess_denials(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare each group's denial rate with its median payer's rate and convert the difference to excess denials."""
    keyed_claims = with_columns(claims, _group=f"struct({', '.join(by) or 'true'})")
    payer_totals = materialize(
        aggregate_by(
            keyed_claims,
            ["_group", "issuer_id"],
            received="sum(claims_received)",
            denied="sum(claims_denied)",
        )
    )
    medians = compute_exact_medians(
        with_columns(payer_totals, rate=safe_divide("denied", "received")),
        ["_group"],
        "rate",
    )
    group_totals = aggregate_by(
        payer_totals,
        ["_group"],
        claims_received="sum(received)",
        denial_rate=safe_divide("sum(denied)", "sum(received)"),
    )
    return group_totals.join(medians, "_group", "left").selectExpr(
        *(f"_group.{column}" for column in by),
        "coalesce(peers, 0) AS rated_payers",
        "claims_received",
        "denial_rate",
        "median AS median_payer_denial_rate",
        "denial_rate - median AS excess_denial_rate",
        "(denial_rate - median) * claims_received AS excess_denials",
    )


def denial_rate_yoy(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's year-over-year change in denial rate. The change is null if the prior year is missing."""
    rate_expr = safe_divide(VOLUMES["claims_denied"], VOLUMES["claims_received"])
    yearly = aggregate_by(claims, [*by, "experience_year"], denial_rate=rate_expr)
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    prior_rate_expr = f"max(denial_rate) OVER ({partition_clause} ORDER BY experience_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return with_columns(
        with_columns(yearly, prior_denial_rate=prior_rate_expr),
        denial_rate_yoy="denial_rate - prior_denial_rate",
    )


def compute_reason_shares(
    denials: DataFrame, by: Sequence[str], reason_by: Sequence[str], show: str = "true"
) -> DataFrame:
    """Compute denials, their share of the group total, and reconciled denials per group and reason attributes.

    ``show`` is a SQL predicate on reason attributes. It filters the output without changing the share's denominator.
    """
    reason_totals = aggregate_by(
        denials,
        [*by, *reason_by],
        shown=f"sum(IF({show}, denials, NULL))",
        unfiltered="sum(denials)",
        denials_reconciling=f"sum(IF(({show}) AND reason_reconciles, denials, NULL))",
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    shares = with_columns(
        reason_totals,
        reason_share=safe_divide("shown", f"sum(unfiltered) OVER ({partition_clause})"),
    )
    return shares.filter("shown IS NOT NULL").selectExpr(
        *by, *reason_by, "shown AS denials", "reason_share", "denials_reconciling"
    )


def compute_workload(denials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total denials, preventable denials, and the hours needed to appeal all appealable denials."""
    return aggregate_by(denials, by, **WORKLOAD)


def _get_attribute_columns(star: StarSchema, *dimensions: str) -> dict[str, list[str]]:
    return {
        name: [
            column for column in star[name].columns if column not in DIMENSION_BY_KEY
        ]
        for name in dimensions
    }
