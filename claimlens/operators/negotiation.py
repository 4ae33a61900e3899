"""Payer negotiation metrics: each provider's losses and appeal outcomes per payer, benchmarked against its peers."""

from pyspark.sql import DataFrame

from claimlens.functions.rates import guarded_rate, safe_divide, sum_or_zero
from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.operators.ordering import with_dense_key
from claimlens.operators.skew import (
    aggregate_salted,
    join_group_aggregates,
    with_salt,
    cross_join_small_table,
)
from claimlens.parameters import RATE_FLOORS, RateFloors
from claimlens.storage import materialize_table

_TOTALS = {
    "denied_claims": "count(*)",
    "denied_amount": "sum(denied_amount)",
    "recovered_amount": "sum(recovered_amount)",
    "appealed": "count_if(appeals > 0)",
    "overturned": "count_if(outcome = 'overturned')",
}
_SCORECARD_COLUMNS = (
    "issuer_name",
    "denial_rate",
    "pct_denial_rate",
    "appeal_target_score",
)


def build_payer_review(
    ledger: DataFrame, scorecard: DataFrame, floors: RateFloors = RATE_FLOORS
) -> DataFrame:
    """Aggregate a claim ledger by provider and issuer, ranked within each provider by net loss rounded to cents.

    Each row has the provider's overturn rate and that of all other providers with the same issuer. An issuer is
    ``high_denial`` if its denial rate exceeds the scorecard median. If ``provider_high_share`` exceeds
    ``market_high_share``, such issuers account for a larger share of the provider's denials than of the market's. The
    ledger is scanned once, and salting keeps large providers and issuers from being concentrated in a single task.
    """
    flagged_scorecard = materialize_table(
        with_columns(scorecard, high_denial="excess_denial_rate > 0")
    )
    pair_totals = with_salt(
        materialize_table(_aggregate_by_provider_issuer(ledger)), "provider_id"
    )
    issuer_totals = aggregate_salted(
        pair_totals,
        ["issuer_id"],
        all_appealed="sum(appealed)",
        all_overturned="sum(overturned)",
    )
    issuer_stats = issuer_totals.join(
        flagged_scorecard.select("issuer_id", *_SCORECARD_COLUMNS, "high_denial"),
        "issuer_id",
        "left",
    )
    enriched = with_columns(
        join_group_aggregates(pair_totals, issuer_stats, ["issuer_id"]),
        balance="round(recovered_amount - denied_amount, 2)",
    )

    ranked = with_salt(
        with_dense_key(enriched, "line", ["provider_id", "balance", "issuer_id"]),
        "issuer_id",
    )
    provider_stats = aggregate_salted(
        ranked,
        ["provider_id"],
        top="min(line)",
        provider_high_share=_high_denial_share_expr("denied_claims"),
    )
    market_stats = aggregate_by(
        flagged_scorecard,
        market_high_share=_high_denial_share_expr("issuer_claims_denied_total"),
    )
    peer_rate_expr = guarded_rate(
        "all_overturned - overturned", "all_appealed - appealed", floors.appeals
    )
    return cross_join_small_table(
        join_group_aggregates(ranked, provider_stats, ["provider_id"]), market_stats
    ).selectExpr(
        "provider_id",
        "issuer_id",
        "denied_claims",
        "denied_amount",
        "recovered_amount",
        "line - top + 1 AS review_rank",
        "top_root_cause",
        f"{guarded_rate('overturned', 'appealed', floors.appeals)} AS overturn_rate",
        f"{peer_rate_expr} AS others_overturn_rate",
        *_SCORECARD_COLUMNS,
        "high_denial",
        "provider_high_share",
        "market_high_share",
    )


def _aggregate_by_provider_issuer(ledger: DataFrame) -> DataFrame:
    group_columns = ["provider_id", "issuer_id"]
    cause_totals = aggregate_by(
        ledger.dropna(subset=group_columns), [*group_columns, "root_cause"], **_TOTALS
    )
    top_cause_expr = "min(struct(-denied_claims AS fewest, root_cause)).root_cause"
    return aggregate_by(
        cause_totals,
        group_columns,
        **{name: f"sum({name})" for name in _TOTALS},
        top_root_cause=top_cause_expr,
    )


def _high_denial_share_expr(denials_column: str) -> str:
    """Return a SQL aggregate for the share of denials from high-denial issuers, among issuers with a denial rate."""
    return safe_divide(
        sum_or_zero(f"IF(high_denial, {denials_column}, NULL)"),
        f"sum(IF(high_denial IS NULL, NULL, {denials_column}))",
    )
