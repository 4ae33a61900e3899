"""Compute all twenty measures over both fact tables of a star schema, with arbitrary groupings and filters.

As in a BI tool, a grouping or filter applies only to facts that reference its dimension, so a fact's measures
repeat across the members of an unrelated dimension. The denials fact is scanned once per report, and the scan is
pruned by the filters.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from claimlens.functions.rates import safe_divide
from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.functions.strings import or_unknown
from claimlens.operators import measures
from claimlens.operators.facts import DIMENSION_BY_KEY, FOREIGN_KEYS, StarSchema
from claimlens.operators.selection import Selection
from claimlens.parallel import run_concurrently
from claimlens.storage import materialize_table

CLAIM_COLUMNS = (
    *measures.VOLUMES,
    *measures.RATES,
    "median_payer_denial_rate",
    "excess_denial_rate",
    "excess_denials",
)
DENIAL_COLUMNS = (
    "denials",
    "reason_share",
    "denials_reconciling",
    "preventable_denials",
    "appeal_effort_hours",
)

_YEAR_COLUMN = "experience_year"
_WEIGHT_COLUMNS = ("preventability", "appealability", "effort_hours_per_appeal")


def build_measure_report(
    star: StarSchema, by: Sequence[str] = (), where: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per group that has matching rows in a fact table related to its grouping attributes.

    ``by`` takes attributes such as ``dim_plan.metal_level``; missing strings appear as ``Unknown``. ``where`` maps
    dimensions to SQL predicates on their attributes. The ``reason_share`` denominator ignores reason filters and groupings.
    ``denial_rate_yoy`` ignores the date filter, and is null unless grouping by ``dim_date.experience_year``.
    """
    where = where or {}
    axes = {
        attribute: dimension
        for dimension, _, attribute in (name.partition(".") for name in by)
    }
    if not {*axes.values(), *where} <= set(DIMENSION_BY_KEY.values()) or len(
        axes
    ) < len(by):
        raise ValueError(
            f"Use attributes with distinct names, of {', '.join(DIMENSION_BY_KEY.values())}"
        )

    selection = Selection.of(star, where)
    # The year-over-year change also needs the year before each selected year.
    selected_years = selection.listed.get("dim_date")
    scan_years = (
        None
        if selected_years is None
        else [year - offset for year in selected_years for offset in (0, 1)]
    )
    claim_axes, denial_axes = (
        _get_applicable_axes(fact, axes)
        for fact in ("fact_claims_summary", "fact_denials")
    )

    def build_claim_measures() -> DataFrame:
        columns = _get_required_columns(star, axes, where, liftable="dim_date")
        claims = selection.lifted("dim_date", scan_years).rows(
            "fact_claims_summary", columns
        )
        return _aggregate_claims(
            _with_axis_labels(claims, claim_axes), claim_axes, axes
        )

    def build_denial_measures() -> DataFrame:
        columns = _get_required_columns(star, axes, where, liftable="dim_denial_reason")
        denial_totals = selection.lifted("dim_denial_reason").denial_sums(columns)
        return _aggregate_denials(
            _with_axis_labels(denial_totals, denial_axes), denial_axes, axes
        )

    has_exclusive_axes = [
        bool(set(fact_axes) - set(other_axes))
        for fact_axes, other_axes in (
            (claim_axes, denial_axes),
            (denial_axes, claim_axes),
        )
    ]
    join_type = {
        (False, False): "full",
        (True, False): "left",
        (False, True): "right",
        (True, True): "inner",
    }[tuple(has_exclusive_axes)]
    shared_axes = [axis for axis in claim_axes if axis in denial_axes]
    left, right = (
        df.selectExpr(
            f"struct({', '.join(shared_axes)}) AS _shared",
            f"* EXCEPT ({', '.join(shared_axes)})",
        )
        for df in run_concurrently(
            star["dim_date"].sparkSession, build_claim_measures, build_denial_measures
        )
    )
    joined = left.join(right, "_shared", join_type).select("_shared.*", "*")
    return joined.select(*axes, *CLAIM_COLUMNS, *DENIAL_COLUMNS, "denial_rate_yoy")


def _get_applicable_axes(fact: str, axes: Mapping[str, str]) -> list[str]:
    """Return the constant ``_all`` axis, followed by the axes whose dimension the fact references."""
    dimensions = [DIMENSION_BY_KEY[key] for key in FOREIGN_KEYS[fact]]
    return [
        "_all",
        *(axis for axis, dimension in axes.items() if dimension in dimensions),
    ]


def _get_required_columns(
    star: StarSchema, axes: Mapping[str, str], where: Mapping[str, str], liftable: str
) -> dict[str, list[str]]:
    """Return the columns needed per dimension. The ``liftable`` filter sets ``_passes`` instead of dropping rows."""
    columns = {
        dimension: [
            f"{axis} AS _axis_{axis}" for axis in axes if axes[axis] == dimension
        ]
        + [column for column in star[dimension].columns if column in _WEIGHT_COLUMNS]
        for dimension in DIMENSION_BY_KEY.values()
    }
    if liftable in where:
        columns[liftable].append(f"({where[liftable]}) AS _passes")
    return columns


def _with_axis_labels(df: DataFrame, applicable_axes: list[str]) -> DataFrame:
    """Add a column per axis, labelling missing strings as unknown, and flag rows passing the filter as ``_shown``."""
    label_exprs = {
        axis: (
            or_unknown(f"nullif(_axis_{axis}, '')")
            if (f"_axis_{axis}", "string") in df.dtypes
            else f"_axis_{axis}"
        )
        for axis in applicable_axes[1:]
    }
    return with_columns(
        df,
        _all="true",
        _shown="_passes IS TRUE" if "_passes" in df.columns else "true",
        **label_exprs,
    )


def _aggregate_claims(
    claims: DataFrame, by: list[str], axes: Mapping[str, str]
) -> DataFrame:
    # The fact references the payer's current version, so payer_key identifies the issuer across name changes.
    materialized = materialize_table(
        with_columns(claims, _by=f"struct({', '.join(by)})")
    )
    filtered = with_columns(materialized.filter("_shown"), issuer_id="payer_key")
    excess_denials = measures.compute_excess_denials(filtered, ["_by"]).drop(
        "claims_received", "denial_rate"
    )
    totals = (
        measures.compute_claim_measures(filtered, ["_by"])
        .join(excess_denials, "_by", "left")
        .select("_by.*", *CLAIM_COLUMNS)
    )
    if _YEAR_COLUMN not in by:
        return with_columns(totals, denial_rate_yoy="double(NULL)")
    series_key = (
        f"struct({', '.join(axis for axis in by if axes.get(axis) != 'dim_date')})"
    )
    yoy_changes = measures.denial_rate_yoy(
        with_columns(materialized, _series=series_key), ["_series"]
    )
    return with_columns(totals, _series=series_key).join(
        yoy_changes.drop("denial_rate"), ["_series", _YEAR_COLUMN], "left"
    )


def _aggregate_denials(
    denials: DataFrame, by: list[str], axes: Mapping[str, str]
) -> DataFrame:
    totals = aggregate_by(
        with_columns(
            denials, unfiltered="denials", denials="IF(_shown, denials, NULL)"
        ),
        by,
        **measures.WORKLOAD,
        denials_reconciling="sum(IF(reason_reconciles, denials, NULL))",
        unfiltered="sum(unfiltered)",
    )
    partition_columns = ", ".join(
        axis for axis in by if axes.get(axis) != "dim_denial_reason"
    )
    shares = with_columns(
        totals,
        reason_share=safe_divide(
            "denials", f"sum(unfiltered) OVER (PARTITION BY {partition_columns})"
        ),
    )
    return shares.filter("denials IS NOT NULL").select(*by, *DENIAL_COLUMNS)
