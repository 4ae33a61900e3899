"""Build a ledger of denied claims from issuers' claim-level decisions.

A claim's attributes come from its first denial. Resubmissions and appeals decided after it are its *follow-ups*.
Decisions are ordered by ``posted_at``, then ``remit_id``. Rows with the same ``remit_id`` represent one decision.
"""

from pyspark.sql import DataFrame

from claimlens.fields import UNCLASSIFIED
from claimlens.functions.cells import finite_or_null
from claimlens.functions.sql import (
    with_columns,
    aggregate_by,
    text,
    filter_without_pushdown,
)
from claimlens.functions.strings import trim_whitespace
from claimlens.operators.reasons import with_taxonomy
from claimlens.operators.skew import salted_left_join

# Standard lists of adjustment codes have a few hundred entries.
_MAX_KNOWN_CODES = 10_000

_SORT_KEY = "struct(posted_at, remit_id)"
_IS_FOLLOW_UP = "step IN ('resubmission', 'appeal')"
_HAS_PAYMENT = f"{finite_or_null('paid_amount')} > 0"


def get_first_denials(remittances: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each claim's first denial, with ``denied_amount`` and ``denial_reason`` derived from its adjustments.

    The largest adjustment with a known code sets the reason, regardless of ``filed_reason``. Ties use the lowest code.
    """
    detail_columns = "provider_id, issuer_id, experience_year, filed_reason, allowed_amount, adjustments"
    denials = remittances.filter("claim_id IS NOT NULL AND step = 'denial'")
    first_denials = aggregate_by(
        denials,
        ["claim_id"],
        denial=f"min_by(struct({_SORT_KEY} AS denied_at, {detail_columns}), {_SORT_KEY})",
    )
    map_expr = "map_from_entries(collect_list(struct(code, denial_reason)))"
    guarded_map_expr = f"IF(count(*) > {_MAX_KNOWN_CODES}, raise_error('Too many known adjustment codes'), {map_expr})"
    reason_by_code = (
        codes.limit(_MAX_KNOWN_CODES + 1)
        .selectExpr(guarded_map_expr)
        .scalar()
        .alias("reason_of")
    )
    sort_keys_expr = f"transform(unpaid, a -> named_struct('rank', -a.amount, 'code', {trim_whitespace('a.code')}))"
    denials_with_unpaid = with_columns(
        first_denials.select("claim_id", "denial.*", reason_by_code),
        unpaid=f"filter(adjustments, a -> {finite_or_null('a.amount')} > 0)",
    )
    return with_columns(
        denials_with_unpaid,
        allowed_amount=finite_or_null("allowed_amount"),
        denied_amount="coalesce(aggregate(sort_array(unpaid.amount), 0D, (total, amount) -> total + amount), 0D)",
        denial_reason=f"""coalesce(
            reason_of[array_min(filter({sort_keys_expr}, a -> map_contains_key(reason_of, a.code))).code],
            {text(UNCLASSIFIED)})""",
    ).drop("adjustments", "unpaid", "reason_of")


def get_follow_up_decisions(remittances: DataFrame, denials: DataFrame) -> DataFrame:
    """Deduplicate resubmissions and appeals, flagging those after the claim's first denial with ``follows``."""
    decisions = remittances.filter(f"claim_id IS NOT NULL AND {_IS_FOLLOW_UP}")
    deduplicated = decisions.select(
        "remit_id", "claim_id", "posted_at", "step", "paid_amount"
    ).distinct()
    joined = salted_left_join(
        deduplicated,
        denials.select("claim_id", "denied_at"),
        "claim_id",
        spread_by="remit_id",
    )
    return with_columns(joined, follows=f"({_SORT_KEY} > denied_at) IS TRUE").drop(
        "denied_at"
    )


def denied_claims(denials: DataFrame, follow_up_decisions: DataFrame) -> DataFrame:
    """Add follow-up counts, the recovered amount and the first recovery date to each first denial."""
    agg_exprs = {
        "resubmissions": "count_if(step = 'resubmission')",
        "appeals": "count_if(step = 'appeal')",
        "reworks": f"count_if(step = 'resubmission' AND {_HAS_PAYMENT})",
        "overturns": f"count_if(step = 'appeal' AND {_HAS_PAYMENT})",
        "recovered_amount": f"sum(IF({_HAS_PAYMENT}, paid_amount, 0D))",
    }
    follow_ups = filter_without_pushdown(follow_up_decisions, "follows")
    follow_up_totals = aggregate_by(
        follow_ups,
        ["claim_id"],
        **agg_exprs,
        recovered_on=f"date(min(IF({_HAS_PAYMENT}, posted_at, NULL)))",
    )
    return with_columns(
        denials.join(follow_up_totals, "claim_id", "left"),
        **{name: f"coalesce({name}, 0)" for name in agg_exprs},
    )


def build_ledger(claims: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Enrich denied claims with their root cause, owner and ``outcome``."""
    outcome_expr = """CASE WHEN overturns > 0 THEN 'overturned' WHEN reworks > 0 THEN 'reworked'
                      WHEN resubmissions + appeals > 0 THEN 'upheld' ELSE 'unworked' END"""
    return with_columns(
        with_taxonomy(claims, taxonomy),
        denied_on="date(denied_at.posted_at)",
        outcome=outcome_expr,
    )


def compute_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger claim counts and amounts by provider, denial month, root cause and owner."""
    return aggregate_by(
        with_columns(ledger, denied_month="trunc(denied_on, 'month')"),
        ["provider_id", "denied_month", "root_cause", "owner"],
        claims="count(*)",
        denied_amount="sum(denied_amount)",
        recovered_amount="sum(recovered_amount)",
    )


def refused_decisions(
    remittances: DataFrame, follow_up_decisions: DataFrame
) -> DataFrame:
    """Return the decisions rejected from the ledger, each with its rejection ``reason``."""
    columns = ["remit_id", "claim_id", "posted_at", "step"]
    invalid = remittances.filter(
        f"claim_id IS NULL OR (step = 'denial' OR {_IS_FOLLOW_UP}) IS NOT TRUE"
    ).select(columns)
    orphaned = filter_without_pushdown(follow_up_decisions, "NOT follows").selectExpr(
        *columns, "'follows_no_denial' AS reason"
    )
    return with_columns(
        invalid.distinct(), reason="IF(claim_id IS NULL, 'no_claim', 'unknown_step')"
    ).unionByName(orphaned)


def find_unknown_codes(remittances: DataFrame, codes: DataFrame) -> DataFrame:
    """Return trimmed adjustment codes missing from the lookup table, with the number of ``adjustments`` for each."""
    used_codes = remittances.selectExpr(
        "remit_id", "posexplode(adjustments.code) AS (place, code)"
    ).filter("code IS NOT NULL")
    unknown_codes = with_columns(used_codes, code=trim_whitespace("code")).join(
        codes, "code", "left_anti"
    )
    return aggregate_by(
        unknown_codes, ["code"], adjustments="count(DISTINCT remit_id, place)"
    )
