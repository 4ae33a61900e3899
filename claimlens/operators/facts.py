"""Build the two fact tables of the star schema and check their referential integrity.

Key lookups never add or drop rows. The plan, payer and state dimensions grow with the data, so they have no broadcast
hint: Spark picks the join strategy from their measured size. Skewed plan and state keys are salted across tasks.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from claimlens.fields import REASONS
from claimlens.functions.rates import sum_or_zero
from claimlens.functions.sql import (
    with_columns,
    alias_exprs,
    named_struct,
    aggregate_by,
    text,
    string_literals,
    filter_without_pushdown,
)
from claimlens.operators.panels import line_position_expr
from claimlens.operators.skew import find_hot_keys, salted_left_join

CLAIM_MEASURES = {
    "claims_received": "issuer_claims_received_total",
    "claims_received_in_network": "issuer_claims_received_in",
    "claims_received_out_of_network": "issuer_claims_received_out",
    "claims_denied": "issuer_claims_denied_total",
    "claims_denied_in_network": "issuer_claims_denied_in",
    "claims_denied_out_of_network": "issuer_claims_denied_out",
    "claims_resubmitted": "issuer_claims_resubmitted_total",
    "internal_appeals_filed": "issuer_internal_appeals_filed",
    "internal_appeals_overturned": "issuer_internal_appeals_overturned",
    "external_appeals_filed": "issuer_external_appeals_filed",
    "external_appeals_overturned": "issuer_external_appeals_overturned",
}

DIMENSION_BY_KEY = {
    "date_key": "dim_date",
    "payer_key": "dim_payer",
    "plan_key": "dim_plan",
    "geo_key": "dim_geography",
    "reason_key": "dim_denial_reason",
}
FOREIGN_KEYS = {
    "fact_claims_summary": ("date_key", "payer_key", "geo_key"),
    "fact_denials": ("date_key", "plan_key", "reason_key", "geo_key"),
}
STAR_TABLES = (*DIMENSION_BY_KEY.values(), *FOREIGN_KEYS)

# Keys of the fixed-size dimensions, which have one row per year or per denial reason.
_FIXED_DIMENSION_KEYS = ("date_key", "reason_key")

GRAIN_KEY_BY_FACT = {"fact_claims_summary": "payer_key", "fact_denials": "plan_key"}
DENIALS_COLUMN_BY_FACT = {
    "fact_claims_summary": "claims_denied",
    "fact_denials": "denials",
}

# These two tables are also published as co-bucketed Parquet. The salt spreads skewed plans across buckets.
BUCKETED_TABLE_NAMES = {
    "dim_plan": "bucketed_plans",
    "fact_denials": "bucketed_denials",
}
BUCKET_KEY = ("plan_key", "plan_salt")

StarSchema = Mapping[str, DataFrame]


def build_fact_claims(
    issuers: DataFrame, dim_payer: DataFrame, dim_geography: DataFrame
) -> DataFrame:
    """Return one row per issuer-year, keyed to the current payer version so that its history forms a single series."""
    current_payers = dim_payer.filter("is_current").select("issuer_id", "payer_key")
    return _select_claims_columns(
        issuers.join(current_payers, "issuer_id", "left"), issuers, dim_geography
    )


def build_fact_claims_as_of(
    issuers: DataFrame, dim_payer: DataFrame, dim_geography: DataFrame
) -> DataFrame:
    """Return one row per issuer-year, keyed to the payer version valid in that year (a point-in-time join)."""
    payer_versions = dim_payer.drop("state").withColumnRenamed("issuer_id", "payer_id")
    join_condition = expr(
        "issuer_id = payer_id AND experience_year BETWEEN valid_from_year AND valid_to_year"
    )
    joined = issuers.drop("issuer_name").join(payer_versions, join_condition, "left")
    return _select_claims_columns(
        joined, issuers, dim_geography, "issuer_name", "is_current"
    )


def unpivot_denial_reasons(plans: DataFrame, *id_columns: str) -> DataFrame:
    """The ten reason columns as rows of ``denial_reason_code`` and ``denials``, for counts above 0."""
    exploded = plans.selectExpr(
        *id_columns, f"posexplode(array({', '.join(REASONS)})) AS (place, denials)"
    )
    return exploded.filter("denials > 0").selectExpr(
        *id_columns,
        f"array({string_literals(REASONS)})[place] AS denial_reason_code",
        "denials",
    )


def with_reason_dimension(
    denials: DataFrame, dim_denial_reason: DataFrame
) -> DataFrame:
    """Add the denial reason's key and attributes, broadcasting only the rows for the ten known reasons."""
    known_reasons = dim_denial_reason.filter(
        f"denial_reason_code IN ({string_literals(REASONS)})"
    )
    return denials.join(broadcast(known_reasons), "denial_reason_code", "left")


def fact_denials(
    plans: DataFrame,
    dim_plan: DataFrame,
    dim_denial_reason: DataFrame,
    dim_geography: DataFrame,
) -> DataFrame:
    """Return one row per plan line and reason with denials. Plan and state are joined before the unpivot adds rows."""
    return build_salted_fact_denials(
        plans, with_columns(dim_plan, plan_salts="1"), dim_denial_reason, dim_geography
    ).drop("plan_salt")


def build_salted_fact_denials(
    plans: DataFrame,
    dim_plan: DataFrame,
    dim_denial_reason: DataFrame,
    dim_geography: DataFrame,
    hot_keys: Mapping[str, Sequence[int]] | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Like :func:`fact_denials`, with a ``plan_salt`` that spreads each plan's lines over ``plan_salts`` values.

    ``plan_salts`` comes from ``dim_plan``. The ``hot_keys`` of ``plan_id`` and ``state`` are detected if not provided.
    If ``num_buckets`` is set, lines are repartitioned by the bucket key and sorted before the unpivot, while each is
    still one row, which minimizes the work left for a bucketed write.
    """
    columns = [
        "experience_year AS date_key",
        "plan_id",
        "state",
        "reason_reconciles",
        *REASONS,
    ]
    lines = plans.selectExpr(*columns, f"{line_position_expr(plans)} AS position")
    hot_keys = hot_keys or find_hot_keys(lines, ["plan_id", "state"])
    lines_with_denials = filter_without_pushdown(
        lines, f"greatest({', '.join(REASONS)}) > 0"
    )
    plan_keys = dim_plan.select("plan_id", "plan_key", "plan_salts")
    lines_with_plan = salted_left_join(
        lines_with_denials, plan_keys, "plan_id", "position", hot_keys["plan_id"]
    )
    joined = salted_left_join(
        lines_with_plan, dim_geography, "state", "position", hot_keys["state"]
    )
    salted = with_columns(joined, plan_salt="int(pmod(xxhash64(position), plan_salts))")
    if num_buckets:
        salted = salted.repartition(num_buckets, *BUCKET_KEY).sortWithinPartitions(
            "date_key", *BUCKET_KEY
        )
    denials = unpivot_denial_reasons(
        salted, "date_key", *BUCKET_KEY, "geo_key", "reason_reconciles"
    )
    return with_reason_dimension(denials, dim_denial_reason).select(
        *FOREIGN_KEYS["fact_denials"], "denials", "reason_reconciles", "plan_salt"
    )


def explode_plan_salts(dim_plan: DataFrame) -> DataFrame:
    """Explode the plan dimension to one row per plan and possible ``plan_salt``."""
    return dim_plan.selectExpr(
        "* EXCEPT (plan_salts)", "explode(sequence(0, plan_salts - 1)) AS plan_salt"
    )


def with_dimensions(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the fact to ``dimensions``, a mapping of join key to table, salting any skewed keys."""
    joined = fact
    salt_expr = ", ".join([*fact.columns, "spark_partition_id()"])
    for key, hot_keys in find_hot_keys(fact, list(dimensions)).items():
        joined = salted_left_join(joined, dimensions[key], key, salt_expr, hot_keys)
    return joined


def check_fact_integrity(star: StarSchema) -> DataFrame:
    """Count each fact table's rows, denials and orphan rows (overall and per foreign key) in a single scan."""
    results = []
    for fact_name, keys in FOREIGN_KEYS.items():
        # Aggregate each key away once it is checked. Fixed-size dimensions go first, during the scan, so that each task
        # shuffles one row per plan or payer. The high-cardinality key goes next, leaving few rows for the state check.
        df, group_columns = (
            star[fact_name].selectExpr(
                *keys, "1L AS copies", f"{DENIALS_COLUMN_BY_FACT[fact_name]} AS denials"
            ),
            keys,
        )
        for keys_to_check in (
            [key for key in keys if key in _FIXED_DIMENSION_KEYS],
            [GRAIN_KEY_BY_FACT[fact_name]],
        ):
            group_columns = [
                f"has_{column}" if column in keys_to_check else column
                for column in group_columns
            ]
            df = aggregate_by(
                _with_key_exists_flags(df, star, keys_to_check),
                group_columns,
                copies="sum(copies)",
                denials="sum(denials)",
            )
        df = _with_key_exists_flags(
            df, star, [key for key in keys if key in group_columns]
        )
        relationship_structs = ", ".join(
            named_struct(
                foreign_key=text(key),
                dimension_table=text(DIMENSION_BY_KEY[key]),
                orphan_rows=sum_or_zero(f"IF(has_{key}, 0, copies)"),
            )
            for key in keys
        )
        results.append(
            aggregate_by(
                df,
                fact_table=text(fact_name),
                fact_rows=sum_or_zero("copies"),
                denials=sum_or_zero("denials"),
                orphan_rows=sum_or_zero(
                    f"IF({' AND '.join(f'has_{key}' for key in keys)}, 0, copies)"
                ),
                relationships=f"array({relationship_structs})",
            )
        )
    return reduce(DataFrame.unionByName, results)


def orphan_keys(integrity: DataFrame) -> DataFrame:
    """Flatten the output of :func:`check_fact_integrity` to one row per relationship. Null keys count as orphans."""
    return integrity.selectExpr(
        "fact_table", "fact_rows", "inline(relationships)"
    ).selectExpr(
        "fact_table",
        "foreign_key",
        "dimension_table",
        "fact_rows",
        "orphan_rows",
        "IF(orphan_rows = 0, 'PASS', 'FAIL') AS status",
    )


def build_star_inventory(star: StarSchema, integrity: DataFrame) -> DataFrame:
    """Return each table's row count, plus the maximum key for dimensions and the denial and orphan counts for facts."""
    table_stats = [
        aggregate_by(
            star[name],
            table_name=text(name),
            row_count="count(*)",
            max_key=f"bigint(max({key}))",
        )
        for key, name in DIMENSION_BY_KEY.items()
    ]
    table_stats.append(
        integrity.selectExpr(
            "fact_table AS table_name",
            "fact_rows AS row_count",
            "denials",
            "orphan_rows",
        )
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        table_stats,
    )


def _with_key_exists_flags(
    df: DataFrame, star: StarSchema, keys: Sequence[str]
) -> DataFrame:
    """Add ``has_<key>``: whether the key exists in its dimension. Duplicate dimension keys do not duplicate rows."""
    dimensions = {key: star[DIMENSION_BY_KEY[key]] for key in keys}
    dimensions |= {
        key: broadcast(dimensions[key]) for key in keys if key in _FIXED_DIMENSION_KEYS
    }
    subqueries = {
        key: dimension.filter(col(key) == col(f"fact.{key}").outer())
        for key, dimension in dimensions.items()
    }
    return df.alias("fact").withColumns(
        {f"has_{key}": subquery.exists() for key, subquery in subqueries.items()}
    )


def _select_claims_columns(
    joined: DataFrame, issuers: DataFrame, dim_geography: DataFrame, *payer_columns: str
) -> DataFrame:
    """Join the geography dimension and select the claims fact columns.

    Skewed states are detected on ``issuers``, which has the same rows as ``joined`` and avoids evaluating the join.
    """
    hot_keys = find_hot_keys(issuers, ["state"])["state"]
    return salted_left_join(
        joined, dim_geography, "state", "issuer_id, experience_year", hot_keys
    ).selectExpr(
        "experience_year AS date_key",
        "payer_key",
        *payer_columns,
        "geo_key",
        "plan_count",
        *alias_exprs(CLAIM_MEASURES),
    )
