"""Build valuation *cases*: rows with ``annual_claims`` and a value for each assumption.

A case is a provider with base assumptions, an accepted what-if request, or the standard provider used in reports.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from claimlens.functions.cells import finite_or_null
from claimlens.functions.sql import double, alias_exprs
from claimlens.operators.skew import salted_left_join
from claimlens.parameters import (
    ANNUAL_CLAIMS_RANGE,
    ASSUMPTIONS,
    STANDARD_ANNUAL_CLAIMS,
    Assumptions,
)

# Target number of cases per task. Each task aggregates its cases' reasons and variants in memory.
CASES_PER_TASK = 4_000


def base_value_exprs(assumptions: Assumptions = ASSUMPTIONS) -> dict[str, str]:
    """Map each assumption name to its base value as a SQL literal."""
    return {assumption.name: double(assumption.base) for assumption in assumptions}


def build_standard_case(
    spark: SparkSession,
    assumptions: Assumptions = ASSUMPTIONS,
    annual_claims: int = STANDARD_ANNUAL_CLAIMS,
) -> DataFrame:
    """Build a single case with provider ID 0 and base assumptions."""
    column_exprs = {
        "provider_id": "id",
        "annual_claims": f"{int(annual_claims)}L",
        **base_value_exprs(assumptions),
    }
    return spark.range(1, numPartitions=1).selectExpr(*alias_exprs(column_exprs))


def build_provider_cases(
    providers: DataFrame, assumptions: Assumptions = ASSUMPTIONS
) -> DataFrame:
    """Build a case with base assumptions for each provider with a positive claim volume."""
    active_providers = providers.filter("annual_claims > 0")
    return active_providers.selectExpr(
        "provider_id",
        "state",
        "annual_claims",
        *alias_exprs(base_value_exprs(assumptions)),
    )


def deduplicate_scenarios(
    requests: DataFrame, assumptions: Assumptions = ASSUMPTIONS
) -> DataFrame:
    """Deduplicate requests by ``scenario_id`` and set NaN or infinite assumptions to null. Supports streaming."""
    assumption_exprs = {
        assumption.name: finite_or_null(assumption.name) for assumption in assumptions
    }
    scenarios = requests.selectExpr(
        "scenario_id", "provider_id", "annual_claims", *alias_exprs(assumption_exprs)
    )
    return scenarios.dropDuplicates(["scenario_id"])


def assumptions_out_of_range_expr(assumptions: Assumptions = ASSUMPTIONS) -> str:
    """Return a SQL predicate that is true if any assumption is out of bounds. It never evaluates to null."""
    out_of_range = " OR ".join(
        f"{a.name} < {double(a.low)} OR {a.name} > {double(a.high)}"
        for a in assumptions
    )
    return f"(({out_of_range}) IS TRUE)"


def validate_scenarios(
    scenarios: DataFrame, providers: DataFrame, assumptions: Assumptions = ASSUMPTIONS
) -> DataFrame:
    """Assign each deduplicated scenario a ``status`` and fill its nulls from the provider and base assumptions.

    The join is salted to handle skew, since a few providers send most of the requests.
    """
    known_providers = providers.selectExpr(
        "provider_id", "annual_claims AS provider_claims", "true AS is_known"
    )
    min_claims, max_claims = ANNUAL_CLAIMS_RANGE
    status_expr = f"""CASE
        WHEN is_known IS NULL THEN 'unknown_provider'
        WHEN annual_claims < {min_claims} OR annual_claims > {max_claims} OR {assumptions_out_of_range_expr(assumptions)}
            THEN 'out_of_range'
        WHEN coalesce(annual_claims, provider_claims, 0) <= 0 THEN 'no_volume'
        ELSE 'ok' END"""
    return salted_left_join(
        scenarios, known_providers, "provider_id", spread_by="scenario_id"
    ).selectExpr(
        "scenario_id",
        "provider_id",
        f"{status_expr} AS status",
        "provider_claims",
        "coalesce(annual_claims, provider_claims) AS annual_claims",
        *(
            f"coalesce({name}, {base}) AS {name}"
            for name, base in base_value_exprs(assumptions).items()
        ),
    )


def filter_accepted(validated_scenarios: DataFrame) -> DataFrame:
    """Return the scenarios that passed validation."""
    return validated_scenarios.filter("status = 'ok'").drop("status", "provider_claims")


def repartition_cases(cases: DataFrame, key: str) -> DataFrame:
    """Repartition cases by their unique key before they are exploded into reasons and variants.

    Aggregations and windows over a case (up to 130 rows) then need no further shuffle. Partitions are sized by row
    count because Spark would size them by bytes before the explode and create too few.
    """
    return cases.repartition(max(math.ceil(cases.count() / CASES_PER_TASK), 1), key)
