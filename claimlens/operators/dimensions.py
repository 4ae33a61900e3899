"""The five dimensions of the star schema. Surrogate keys are dense and deterministic, regardless of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlens.functions.sql import with_columns, alias_exprs, aggregate_by
from claimlens.functions.strings import to_title_case, trim_whitespace
from claimlens.operators.ordering import with_dense_key
from claimlens.operators.panels import line_position_expr
from claimlens.parameters import EXPERIENCE_LAG_YEARS
from claimlens.storage import materialize

OPEN_ENDED_YEAR = 9999

PLAN_ATTRIBUTES = ("issuer_id", "plan_type", "metal_level", "product_type", "state")
PAYER_COLUMNS = (
    "payer_key",
    "issuer_id",
    "issuer_name",
    "state",
    "valid_from_year",
    "valid_to_year",
    "is_current",
)


def dim_date(plans: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per experience year that has plan lines."""
    years = aggregate_by(
        plans.select("experience_year").distinct(),
        years="sort_array(collect_list(experience_year))",
    )
    return years.selectExpr(
        "explode(years) AS date_key", "array_max(years) AS newest"
    ).selectExpr(
        "date_key",
        "date_key AS experience_year",
        f"date_key + {EXPERIENCE_LAG_YEARS} AS plan_year_file",
        "date_key = newest AS is_latest",
    )


def dim_geography(plans: DataFrame) -> DataFrame:
    """Build the geography dimension from the plan lines' distinct states, keyed in alphabetical order."""
    return with_dense_key(
        plans.select("state").dropna().distinct(), "geo_key", ["state"]
    )


def dim_denial_reason(taxonomy: DataFrame) -> DataFrame:
    """Build the dimension of the ten denial reasons, keyed in taxonomy order, with labels and revenue cycle stages."""
    other_cols = ", ".join(
        column
        for column in taxonomy.columns
        if column not in ("list_order", "denial_reason")
    )
    sorted_entries = aggregate_by(
        taxonomy,
        entries=f"sort_array(collect_list(struct(list_order, denial_reason, {other_cols})))",
    )
    label = to_title_case(
        "replace(regexp_replace(entry.denial_reason, '^den_', ''), '_', ' ')"
    )
    stage = trim_whitespace("substring_index(entry.root_cause, ':', 1)")
    return sorted_entries.selectExpr(
        "posexplode(entries) AS (place, entry)"
    ).selectExpr(
        "place + 1L AS reason_key",
        "entry.denial_reason AS denial_reason_code",
        f"{label} AS denial_reason_label",
        "entry.root_cause AS rcm_root_cause",
        f"{stage} AS rcm_stage",
        "entry.owner AS accountable_owner",
        "entry.x12_carc_examples",
        "entry.preventability",
        "entry.appealability",
        "entry.effort_hours AS effort_hours_per_appeal",
    )


def get_plan_attributes(
    plans: DataFrame, attributes: Sequence[str] = PLAN_ATTRIBUTES, **extra_aggs: str
) -> DataFrame:
    """Return one row per plan with its first line's attributes and ``first_seen`` position, plus any ``extra_aggs``."""
    first_seen = (
        f"struct(plan_year, {line_position_expr(plans)} AS position) AS first_seen"
    )
    first_lines = aggregate_by(
        plans,
        ["plan_id"],
        line=f"min(struct({first_seen}, {', '.join(attributes)}))",
        **extra_aggs,
    )
    # Spreadsheet exports write a missing value as the string 'nan'.
    labels = {
        name: f"IF(lower(line.{name}) <> 'nan', line.{name}, 'Unknown')"
        for name in ("plan_type", "metal_level")
    }
    columns = {
        name: labels.get(name, f"line.{name}") for name in (*attributes, "first_seen")
    }
    return first_lines.selectExpr("plan_id", *alias_exprs(columns), *extra_aggs)


def dim_plan(plans: DataFrame, **extra_aggs: str) -> DataFrame:
    """Build the plan dimension, keyed in order of first filing, with any ``extra_aggs`` over each plan's lines."""
    return with_dense_key(
        get_plan_attributes(plans, **extra_aggs), "plan_key", ["first_seen"]
    ).drop("first_seen")


def payer_history(issuers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 payer dimension, starting a new version whenever an issuer's name changes.

    In addition to ``PAYER_COLUMNS``, it has ``last_seen_year`` and ``closed_in_year`` for :func:`merge_payer_year`.
    Each window partition covers one issuer, with at most one row per year.
    """
    year_window = "OVER (PARTITION BY issuer_id ORDER BY experience_year)"
    issuer_years = issuers.filter("issuer_id IS NOT NULL").selectExpr(
        "issuer_id",
        "experience_year",
        "state",
        f"{trim_whitespace('issuer_name')} AS issuer_name",
    )
    with_change_flag = with_columns(
        issuer_years, renamed=f"NOT issuer_name <=> lag(issuer_name) {year_window}"
    )
    runs = aggregate_by(
        with_columns(with_change_flag, run=f"count_if(renamed) {year_window}"),
        ["issuer_id", "run", "issuer_name"],
        valid_from_year="min(experience_year)",
        last_seen_year="max(experience_year)",
        first_state="min_by(state, experience_year)",
        last_state="max_by(state, experience_year)",
    )
    run_window = "OVER (PARTITION BY issuer_id ORDER BY run)"
    with_next_run = with_columns(
        runs,
        closed_in_year=f"lead(valid_from_year) {run_window}",
        next_state=f"lead(first_state) {run_window}",
    )
    versions = with_next_run.selectExpr(
        "issuer_id",
        "issuer_name",
        "IF(closed_in_year IS NULL, last_state, next_state) AS state",
        "valid_from_year",
        f"IF(closed_in_year IS NULL, {OPEN_ENDED_YEAR}, last_seen_year) AS valid_to_year",
        "closed_in_year IS NULL AS is_current",
        "last_seen_year",
        "closed_in_year",
    )
    return with_dense_key(versions, "payer_key", ["issuer_id", "valid_from_year"])


def dim_payer(issuers: DataFrame) -> DataFrame:
    """Return the published columns of :func:`payer_history`."""
    return payer_history(issuers).select(*PAYER_COLUMNS)


def merge_payer_year(history: DataFrame, issuers: DataFrame) -> DataFrame:
    """Upsert one new year of issuer filings into the payer history, preserving existing surrogate keys.

    Filings no newer than their issuer's ``last_seen_year`` are ignored, so the merge is idempotent.
    """
    filings = issuers.filter("issuer_id IS NOT NULL").selectExpr(
        "issuer_id",
        "experience_year AS filed_year",
        f"{trim_whitespace('issuer_name')} AS filed_name",
        "state AS filed_state",
    )
    joined = materialize(
        with_columns(
            history.join(filings, "issuer_id", "full"),
            is_news="(is_current AND filed_year > last_seen_year) IS TRUE",
            renamed="is_news AND NOT filed_name <=> issuer_name",
        )
    )
    updated_history = with_columns(
        joined.filter("payer_key IS NOT NULL"),
        state="IF(is_news, filed_state, state)",
        valid_to_year="IF(renamed, last_seen_year, valid_to_year)",
        is_current="is_current AND NOT renamed",
        last_seen_year="IF(is_news AND NOT renamed, filed_year, last_seen_year)",
        closed_in_year="IF(renamed, filed_year, closed_in_year)",
    )
    new_version_exprs = {
        "issuer_name": "filed_name",
        "state": "filed_state",
        "valid_from_year": "filed_year",
        "valid_to_year": str(OPEN_ENDED_YEAR),
        "is_current": "true",
        "last_seen_year": "filed_year",
        "closed_in_year": "int(NULL)",
    }
    inserts = joined.filter("payer_key IS NULL OR renamed").selectExpr(
        "issuer_id", *alias_exprs(new_version_exprs)
    )
    max_key = history.selectExpr("coalesce(max(payer_key), 0)").first()[0]
    keyed_inserts = with_dense_key(inserts, "payer_key", ["issuer_id"], after=max_key)
    return updated_history.select(*history.columns).unionByName(keyed_inserts)
