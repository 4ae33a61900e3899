"""Detect restatements by comparing a new release with previously published figures."""

from functools import reduce

from pyspark.sql import DataFrame

from claimlens.functions.sql import with_columns, double, aggregate_by, text
from claimlens.operators.facts import (
    BUCKET_KEY,
    BUCKETED_TABLE_NAMES,
    DENIALS_COLUMN_BY_FACT,
    DIMENSION_BY_KEY,
    GRAIN_KEY_BY_FACT,
    StarSchema,
)

# Sums within this absolute tolerance are treated as equal.
TOLERANCE = 0.001

# Surrogate keys may be renumbered between releases, so compare each fact on the natural key of its grain dimension.
_NATURAL_KEY_BY_FACT = {
    "fact_claims_summary": "string(issuer_id)",
    "fact_denials": "plan_id",
}

_RESULT_COLUMNS = (
    "basis_year",
    "total_opportunity",
    "calibration_status",
    "top_root_cause",
)


def diff_star_schemas(
    old: StarSchema, new: StarSchema, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compare row counts and denials per fact, year and plan or issuer, marking each added, restated or unchanged."""
    fact_totals = [
        _aggregate_fact(star, fact, side)
        for side, star in (("old", old), ("new", new))
        for fact in _NATURAL_KEY_BY_FACT
    ]
    comparison = aggregate_by(
        reduce(DataFrame.unionByName, fact_totals),
        ["fact", "experience_year", "member"],
        **{
            f"{side}_rows": f"sum(IF(side = '{side}', fact_rows, 0))"
            for side in ("old", "new")
        },
        **{
            f"{side}_denials": f"sum(IF(side = '{side}', denials, NULL))"
            for side in ("old", "new")
        },
    )
    is_restated = f"""old_rows <> new_rows OR (old_denials IS NULL) <> (new_denials IS NULL)
                  OR abs(old_denials - new_denials) > {double(tolerance)}"""
    change_expr = f"CASE WHEN old_rows = 0 THEN 'added' WHEN {is_restated} THEN 'restated' ELSE 'unchanged' END"
    return with_columns(comparison, change=change_expr)


def diff_what_if_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join each new what-if result to the scenario's previous result as ``old_`` columns, null if there is none."""
    previous_results = old.selectExpr(
        "scenario_id", *(f"{column} AS old_{column}" for column in _RESULT_COLUMNS)
    )
    return new.join(previous_results, "scenario_id", "left")


def _aggregate_fact(star: StarSchema, fact: str, side: str) -> DataFrame:
    """Pre-aggregate a fact to one row per year and grain key, then join its dimension to look up the natural key.

    If both tables were published with matching buckets, use the bucketed copies to avoid a shuffle.
    """
    table_names, join_keys = (fact, DIMENSION_BY_KEY[GRAIN_KEY_BY_FACT[fact]]), [
        GRAIN_KEY_BY_FACT[fact]
    ]
    if all(BUCKETED_TABLE_NAMES.get(table) in star for table in table_names):
        table_names, join_keys = map(BUCKETED_TABLE_NAMES.get, table_names), list(
            BUCKET_KEY
        )
    fact_df, dimension_df = (star[table] for table in table_names)
    totals = aggregate_by(
        fact_df,
        ["date_key", *join_keys],
        fact_rows="count(*)",
        denials=f"sum({DENIALS_COLUMN_BY_FACT[fact]})",
    )
    members = dimension_df.selectExpr(
        *join_keys, f"{_NATURAL_KEY_BY_FACT[fact]} AS member"
    )
    joined = totals.join(members, join_keys, "left").selectExpr(
        "date_key AS experience_year", "member", "fact_rows", "denials"
    )
    return with_columns(joined, fact=text(fact), side=text(side))
