"""Reallocate denials reported as 'other' to their likely root causes.

Denials are reported as 'other' in two ways. If a line has no count for a reason but still reconciles, all denials for
that reason must be included in 'other'. Issuers also report a fraction of every reason as 'other'. That fraction and
the reason distribution are estimated from the issuer's lines that report every reason. Bayes' rule then allocates each
line's unclassified denials.
"""

from pyspark.sql import DataFrame

from claimlens.fields import CLASSIFIED_REASONS, REASONS, UNCLASSIFIED
from claimlens.functions.rates import sum_or_zero
from claimlens.functions.sql import with_columns, explode_rows, aggregate_by, text
from claimlens.operators.reasons import with_taxonomy
from claimlens.operators.skew import cross_join_small_table
from claimlens.storage import materialize

# Prior weight of the national reason distribution, as a pseudo-count of issuer denials.
NATIONAL_WEIGHT = 500


def reallocate_by_reason(
    plans: DataFrame, national_weight: float = NATIONAL_WEIGHT
) -> DataFrame:
    """Return reported denials and denials reallocated from 'other', per issuer, year and classified reason."""
    null_bitmask = " + ".join(
        f"IF({reason} IS NULL, {1 << bit}, 0)"
        for bit, reason in enumerate(CLASSIFIED_REASONS)
    )
    flagged = with_columns(
        plans,
        hidden=f"IF(reason_reconciles, {null_bitmask}, 0)",
        complete=f"reason_reconciles AND hidden = 0 AND {UNCLASSIFIED} IS NOT NULL",
    )
    sum_exprs = {reason: sum_or_zero(reason) for reason in REASONS}
    # Lines missing the same reasons use the same allocation, so this leaves at most 513 rows per issuer-year.
    patterns = materialize(
        aggregate_by(
            flagged, ["issuer_id", "experience_year", "hidden", "complete"], **sum_exprs
        )
    )

    complete_sums = {reason: f"sum(IF(complete, {reason}, 0D))" for reason in REASONS}
    national_totals = aggregate_by(
        patterns,
        **{f"national_{reason}": f"{complete_sums[reason]} + 1" for reason in REASONS},
    )
    issuer_totals = with_columns(
        patterns,
        **{
            f"own_{reason}": f"{complete_sums[reason]} OVER (PARTITION BY issuer_id)"
            for reason in REASONS
        },
    )
    smoothed_shares = with_columns(
        cross_join_small_table(issuer_totals, national_totals),
        national_all=" + ".join(national_totals.columns),
        own_all=" + ".join(f"own_{reason}" for reason in REASONS),
        **{
            f"mix_{r}": f"(own_{r} + {national_weight} * national_{r} / national_all) / (own_all + {national_weight})"
            for r in REASONS
        },
    )
    odds_exprs = {
        f"odds_{reason}": f"mix_{reason} * IF(bit_get(hidden, {bit}) = 1, 1D, mix_{UNCLASSIFIED})"
        for bit, reason in enumerate(CLASSIFIED_REASONS)
    }
    allocations = with_columns(
        smoothed_shares, **odds_exprs, all_odds=" + ".join(odds_exprs)
    ).selectExpr(
        "issuer_id",
        "experience_year",
        explode_rows(
            {
                "denial_reason": text(r),
                "filed": r,
                "received": f"{UNCLASSIFIED} * odds_{r} / all_odds",
            }
            for r in CLASSIFIED_REASONS
        ),
    )
    return aggregate_by(
        allocations,
        ["issuer_id", "experience_year", "denial_reason"],
        classified_denials="sum(filed)",
        reallocated_denials="sum(received)",
    )


def reallocate_by_root_cause(plans: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return denials before and after reallocation per issuer, year, root cause and owner. Totals are preserved."""
    causes = aggregate_by(
        with_taxonomy(reallocate_by_reason(plans), taxonomy),
        ["issuer_id", "experience_year", "root_cause", "owner"],
        classified_denials="sum(classified_denials)",
        reallocated_denials="sum(reallocated_denials)",
        estimated_denials="sum(classified_denials + reallocated_denials)",
    )
    share_expr = "estimated_denials / sum(estimated_denials) OVER (PARTITION BY issuer_id, experience_year)"
    return with_columns(
        causes.filter("estimated_denials > 0"), estimated_share=share_expr
    )
