"""Rank root causes by priority within each case, and summarize each case's opportunity in one row.

``keys`` identify a case. A case has at most ten rows, so window partitions stay small regardless of the case count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlens.functions.rates import safe_divide, sum_or_zero
from claimlens.functions.sql import with_columns, double, aggregate_by, text
from claimlens.operators.valuation import TOTAL_OPPORTUNITY

SCORE_WEIGHTS = {"value_score": 0.55, "prob_score": 0.25, "ease_score": 0.20}

# Rollout waves, and the inclusive rank cutoff for each wave except the last.
WAVES = ("Wave 1 (0-90 days)", "Wave 2 (90-180 days)", "Wave 3 (180+ days)")
WAVE_RANK_CUTOFFS = (2, 4)

# Recovery probabilities differ only by floating-point error, which min-max scaling would amplify to the 0-1 range.
_EPSILON = 1e-12

_SUM_COLUMNS = (
    "denials",
    "appeal_gap",
    "expected_overturned",
    "appeal_cost",
    "net_recovery",
    "net_recovery_selective",
    "prevention_value",
)

PRIORITY_COLUMNS = (
    *_SUM_COLUMNS,
    "total_opportunity",
    "appeal_recommended",
    "recovery_probability",
    "effort_hours",
    "value_score",
    "ease_score",
    "prob_score",
    "priority_score",
    "rank",
    "wave",
)


def aggregate_by_root_cause(model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate a recovery model by case, root cause and owner. ``total_opportunity`` assumes selective appeals."""
    return aggregate_by(
        model,
        [*keys, "root_cause", "owner"],
        **{column: sum_or_zero(column) for column in _SUM_COLUMNS},
        total_opportunity=TOTAL_OPPORTUNITY,
        appeal_recommended="bool_or(appeal_recommended)",
        recovery_probability=safe_divide(
            sum_or_zero("expected_overturned"), "sum(appeal_gap)"
        ),
        effort_hours=safe_divide(
            sum_or_zero("appeal_cost"), "max(appeal_cost_per_hour)"
        ),
        reasons="count(*)",
        reasons_recommended="count_if(appeal_recommended)",
    )


def prioritize(model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score each case's root causes on value, recovery probability and ease, rank them, and assign rollout waves."""
    partition_clause = f"PARTITION BY {', '.join(keys)}"

    def min_max_scale(column: str) -> str:
        low = f"min({column}) OVER ({partition_clause})"
        high = f"max({column}) OVER ({partition_clause})"
        has_variation = (
            f"{high} - {low} > {double(_EPSILON)} * greatest(abs({low}), abs({high}))"
        )
        return f"IF({has_variation}, ({column} - {low}) / ({high} - {low}), 0.5D)"

    scored = with_columns(
        with_columns(
            aggregate_by_root_cause(model, keys),
            _probability="coalesce(recovery_probability, 0D)",
        ),
        value_score=min_max_scale("total_opportunity"),
        ease_score=f"1 - {min_max_scale('effort_hours')}",
        prob_score=min_max_scale("_probability"),
    )
    score = " + ".join(
        f"{double(weight)} * {column}" for column, weight in SCORE_WEIGHTS.items()
    )
    ranked = with_columns(
        with_columns(scored, priority_score=score),
        rank=f"row_number() OVER ({partition_clause} ORDER BY priority_score DESC, root_cause, owner)",
    )
    when_clauses = " ".join(
        f"WHEN rank <= {cutoff} THEN {text(wave)}"
        for wave, cutoff in zip(WAVES, WAVE_RANK_CUTOFFS)
    )
    return with_columns(
        ranked, wave=f"CASE {when_clauses} ELSE {text(WAVES[-1])} END"
    ).drop("_probability")


def summarize_opportunity(priorities: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize blanket and selective appeal recovery, prevention value and first-wave opportunity for each case."""
    is_first_wave = f"rank <= {WAVE_RANK_CUTOFFS[0]}"
    return aggregate_by(
        priorities,
        keys,
        annual_denials="sum(denials)",
        recovery_blanket="sum(net_recovery)",
        recovery_selective="sum(net_recovery_selective)",
        prevention_value="sum(prevention_value)",
        total_opportunity="sum(total_opportunity)",
        categories_appeal_positive="sum(reasons_recommended)",
        categories_total="sum(reasons)",
        prevention_to_appeal_ratio="sum(prevention_value) / greatest(sum(net_recovery_selective), 1D)",
        wave1_opportunity=f"sum(IF({is_first_wave}, total_opportunity, NULL))",
        wave1_root_causes=f"sort_array(collect_list(IF({is_first_wave}, struct(rank, root_cause), NULL))).root_cause",
    )
