"""Denial reason breakdowns. Lines whose reasons don't reconcile with total denials are excluded, never rescaled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from claimlens.fields import CLASSIFIED_REASONS, REASONS, UNCLASSIFIED
from claimlens.functions.rates import safe_divide, sum_or_zero
from claimlens.functions.sql import (
    with_columns,
    explode_rows,
    named_struct,
    aggregate_by,
    text,
    string_literals,
)

TAXONOMY_COLUMNS = (
    "root_cause",
    "owner",
    "x12_carc_examples",
    "preventability",
    "appealability",
    "effort_hours",
)


def with_taxonomy(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Join root cause, owner and weights on ``denial_reason``, broadcasting only rows for the ten known reasons."""
    known_reasons = taxonomy.filter(
        f"denial_reason IN ({string_literals(REASONS)})"
    ).select("denial_reason", *TAXONOMY_COLUMNS)
    return df.join(broadcast(known_reasons), "denial_reason", "left")


def compute_reason_totals(plans: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each reason and ``all_reasons`` per group. Aggregating before unpivoting avoids a tenfold row increase."""
    totals = aggregate_by(
        plans,
        by,
        basis_plan_years="count_if(reason_reconciles)",
        **{
            reason: sum_or_zero(f"IF(reason_reconciles, {reason}, NULL)")
            for reason in REASONS
        },
    )
    return with_columns(totals, all_reasons=" + ".join(REASONS))


def reason_mix(
    plans: DataFrame, taxonomy: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the denial count, share and taxonomy attributes for each of the ten reasons, per group or overall."""
    unpivot_expr = explode_rows(
        {
            "denial_reason": text(reason),
            "denials_observed": reason,
            "share_of_denials": safe_divide(reason, "all_reasons"),
        }
        for reason in REASONS
    )
    reason_mix = compute_reason_totals(plans, by).selectExpr(
        *by, unpivot_expr, "basis_plan_years"
    )
    return with_taxonomy(reason_mix, taxonomy).select(
        *reason_mix.columns, *TAXONOMY_COLUMNS
    )


def get_top_classified_reasons(
    plans: DataFrame, by: Sequence[str] = (), top_n: int = 3
) -> DataFrame:
    """Return the top classified denial reasons per group, with the unclassified share as a separate column."""
    reason_structs = ", ".join(
        named_struct(negated=f"-{reason}", denial_reason=text(reason))
        for reason in CLASSIFIED_REASONS
    )
    top_reasons = compute_reason_totals(plans, by).selectExpr(
        *by,
        "all_reasons",
        UNCLASSIFIED,
        f"posexplode(slice(sort_array(array({reason_structs})), 1, {top_n})) AS (place, leader)",
    )
    return top_reasons.filter("leader.negated < 0").selectExpr(
        *by,
        "place + 1 AS rank",
        "leader.denial_reason",
        "-leader.negated AS denials",
        "-leader.negated / all_reasons AS share_of_denials",
        f"{UNCLASSIFIED} / all_reasons AS unclassified_share",
    )
