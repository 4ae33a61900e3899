"""Data quality checks on built tables. Each table is scanned once, and a failing check never stops the others."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from claimlens.fields import MEASURES
from claimlens.functions.rates import sum_non_null
from claimlens.functions.sql import with_columns, explode_rows, aggregate_by, text
from claimlens.operators.scenarios import (
    assumptions_out_of_range_expr,
    deduplicate_scenarios,
)
from claimlens.parameters import ASSUMPTIONS, RATE_FLOORS, Assumptions, RateFloors

MONEY_TOLERANCE = 0.01
MAX_HOURS_PER_APPEAL = 24


def count_violations(df: DataFrame, /, weight: str = "1", **checks: str) -> DataFrame:
    """Return one row per check, counting the rows that match its violation condition, weighted by ``weight``."""
    counts = aggregate_by(
        df,
        _rows=f"coalesce(sum({weight}), 0)",
        **{
            name: f"coalesce(sum(IF({condition}, {weight}, 0)), 0)"
            for name, condition in checks.items()
        },
    )
    unpivot_expr = explode_rows(
        {"check_name": text(name), "rows_checked": "_rows", "violations": name}
        for name in checks
    )
    return with_columns(
        counts.selectExpr(unpivot_expr), status="IF(violations = 0, 'PASS', 'FAIL')"
    )


def check_plan_panel(plans: DataFrame, floors: RateFloors = RATE_FLOORS) -> DataFrame:
    """Check that suppressed values are null, and that rates meet their minimum denominator and lie in [0, 1]."""
    denominators = {
        "denial_rate": ("plan_claims_received_total", floors.claims),
        "denial_rate_in": ("plan_claims_received_in", floors.claims),
        "denial_rate_out": ("plan_claims_received_out", floors.claims),
    }
    flagged_has_value = " OR ".join(
        f"({m}_flag IS NOT NULL AND NOT {m} <=> {_withheld_has_value_expr(m)})"
        for m in MEASURES
    )
    return count_violations(
        plans,
        flagged_is_null=flagged_has_value,
        plan_rate_floor=_below_floor_expr(denominators),
        plan_rate_range=_out_of_range_expr(denominators),
    )


def check_issuer_panel(
    issuers: DataFrame, floors: RateFloors = RATE_FLOORS
) -> DataFrame:
    """Check that issuer-years are unique, and that rates meet their minimum denominator and lie in [0, 1]."""
    denominators = {
        "denial_rate": ("issuer_claims_received_total", floors.claims),
        "appeal_rate": ("issuer_claims_denied_total", floors.claims),
        "internal_overturn_rate": ("issuer_internal_appeals_filed", floors.appeals),
        "external_overturn_rate": ("issuer_external_appeals_filed", floors.appeals),
    }
    key_counts = aggregate_by(issuers, ["plan_year", "issuer_id"], copies="count(*)")
    rate_results = count_violations(
        issuers,
        issuer_rate_floor=_below_floor_expr(denominators),
        issuer_rate_range=_out_of_range_expr(denominators),
    )
    return count_violations(
        key_counts, weight="copies", issuer_year_unique="copies > 1"
    ).unionByName(rate_results)


def check_payers(dim_payer: DataFrame) -> DataFrame:
    """Check that every issuer has exactly one current version."""
    issuers = aggregate_by(
        dim_payer, ["issuer_id"], current_rows="count_if(is_current)"
    )
    return count_violations(issuers, one_current_payer="current_rows <> 1")


def check_recovery_model(model: DataFrame) -> DataFrame:
    """Check that net recovery equals gross recovery minus appeal cost."""
    abs_diff = "abs(net_recovery - (gross_recovery - appeal_cost))"
    return count_violations(
        model, net_is_gross_minus_cost=f"{abs_diff} > {MONEY_TOLERANCE}"
    )


def check_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Check that preventability and appealability lie in [0, 1], and that effort is positive and at most 24 hours."""
    is_valid = (
        "preventability BETWEEN 0 AND 1 AND appealability BETWEEN 0 AND 1 "
        f"AND effort_hours > 0 AND effort_hours <= {MAX_HOURS_PER_APPEAL}"
    )
    return count_violations(taxonomy, weights_in_range=f"({is_valid}) IS NOT TRUE")


def check_quality_log(log: DataFrame) -> DataFrame:
    """Check that every log entry has a severity, field, finding, treatment and affected row count."""
    is_populated = " AND ".join(
        f"{column} <> ''" for column in ("severity", "field", "finding", "treatment")
    )
    return count_violations(
        log, log_complete=f"({is_populated} AND rows_affected IS NOT NULL) IS NOT TRUE"
    )


def check_scenarios(
    scenarios: DataFrame, assumptions: Assumptions = ASSUMPTIONS
) -> DataFrame:
    """Check that every assumption set by a scenario is within its allowed range."""
    return count_violations(
        deduplicate_scenarios(scenarios, assumptions),
        assumptions_in_bounds=assumptions_out_of_range_expr(assumptions),
    )


def union_results(*results: DataFrame) -> DataFrame:
    """Union the results of several checks into one DataFrame."""
    return reduce(DataFrame.unionByName, results)


def _withheld_has_value_expr(measure: str) -> str:
    """Return SQL for a suppressed measure's expected value: the in- and out-of-network sum for a total, else null."""
    if not measure.endswith("_total"):
        return "NULL"
    prefix = measure.removesuffix("_total")
    return sum_non_null([f"{prefix}_in", f"{prefix}_out"])


def _below_floor_expr(denominators: Mapping[str, tuple[str, float]]) -> str:
    return " OR ".join(
        f"({rate} IS NOT NULL AND ({denominator} >= {floor}) IS NOT TRUE)"
        for rate, (denominator, floor) in denominators.items()
    )


def _out_of_range_expr(rates: Mapping[str, object]) -> str:
    return " OR ".join(f"{rate} < 0 OR {rate} > 1" for rate in rates)
