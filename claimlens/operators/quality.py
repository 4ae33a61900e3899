"""Data quality measurements on filings: why cells are empty, which lines are wrong, and by how much."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from claimlens.fields import ISSUER_MEASURES, LINE_POSITION_FIELDS, MEASURES
from claimlens.functions.cells import (
    SUPPRESSION_MARKERS,
    parse_flag,
    parse_number,
    is_flagged,
    is_plain_count,
)
from claimlens.functions.rates import is_within_tolerance, safe_divide, sum_or_zero
from claimlens.functions.sql import (
    with_columns,
    explode_rows,
    alias_exprs,
    named_struct,
    aggregate_by,
    text,
    string_literals,
    filter_without_pushdown,
)
from claimlens.operators import panels
from claimlens.operators.ordering import compute_exact_medians
from claimlens.operators.panels import IS_PLAN_LINE, line_position_expr
from claimlens.operators.skew import aggregate_salted, join_group_aggregates, with_salt
from claimlens.parameters import RATE_FLOORS
from claimlens.storage import materialize_table

CELL_CLASSES = ("absent", *SUPPRESSION_MARKERS, "negative", "counted", "unparseable")

# Fewer lines than NOT reason_reconciles, which also holds where there is nothing to compare.
IS_UNRECONCILED = "(plan_denials_classified IS NOT NULL AND plan_claims_denied_total IS NOT NULL AND NOT reason_reconciles)"
IS_IMPOSSIBLE = f"(plan_claims_received_total >= {RATE_FLOORS.claims} AND plan_claims_denied_total > plan_claims_received_total)"

DENOMINATOR_CANDIDATES = (
    "plan_claims_denied_total",
    "plan_claims_denied_in",
    "plan_claims_denied_out",
    "issuer_claims_denied_total",
)


def cell_census(lines: DataFrame) -> DataFrame:
    """Per plan year and measure, how many of the unparsed cells fall in each of ``CELL_CLASSES``.

    Ordinary counts are lumped together before grouping, so only the few distinct other texts get classified.
    """
    cells = lines.selectExpr(
        "plan_year", f"posexplode(array({', '.join(MEASURES)})) AS (measure, cell)"
    )
    lumped = with_columns(cells, cell=f"IF({is_plain_count('cell')}, '0', cell)")
    classified = with_columns(
        aggregate_by(lumped, ["plan_year", "measure", "cell"], cells="count(*)"),
        field=f"array({string_literals(MEASURES)})[measure]",
        number=parse_number("cell"),
        kind=f"""coalesce({parse_flag("cell")}, CASE
            WHEN cell IS NULL THEN 'absent'
            WHEN number < 0 THEN 'negative'
            WHEN number >= 0 THEN 'counted'
            ELSE 'unparseable' END)""",
    )
    classes = {kind: f"sum(IF(kind = {text(kind)}, cells, 0))" for kind in CELL_CLASSES}
    return aggregate_by(
        classified, ["plan_year", "field"], plan_lines="sum(cells)", **classes
    )


def find_rule_violations(filings: DataFrame) -> DataFrame:
    """One row per filed row and rule that it breaks, with the figure ``observed`` and the one ``expected``."""
    rules = (
        ("DQ-004", f"NOT {IS_PLAN_LINE}", "double(NULL)", "double(NULL)"),
        (
            "DQ-006",
            f"{IS_PLAN_LINE} AND {IS_UNRECONCILED}",
            "plan_denials_classified",
            "plan_claims_denied_total",
        ),
        (
            "DQ-007",
            f"{IS_PLAN_LINE} AND {IS_IMPOSSIBLE}",
            "plan_claims_denied_total",
            "plan_claims_received_total",
        ),
    )
    breaches = ", ".join(
        f"IF({broken}, {named_struct(dq_id=text(dq_id), observed=observed, expected=expected)}, NULL)"
        for dq_id, broken, observed, expected in rules
    )
    ids = ["line_id", "plan_year", "issuer_id", "plan_id"]
    parsed = panels.with_reason_counts(filings)
    own = parsed.selectExpr(*ids, f"inline(array_compact(array({breaches})))")

    key = ["plan_year", "plan_id"]
    lines = with_salt(panels.plan_lines(filings).select(*ids), "line_id")
    repeated = aggregate_salted(lines, key, observed="double(count(*))").filter(
        "observed > 1"
    )
    shared = with_columns(
        filter_without_pushdown(
            join_group_aggregates(lines, repeated, key), "observed > 1"
        ),
        dq_id="'DQ-008'",
        expected="1D",
    )
    return own.unionByName(shared).select(
        "line_id", "dq_id", *ids[1:], "observed", "expected"
    )


def compute_overstatement(lines: DataFrame) -> DataFrame:
    """Per plan year and over ``all``: issuer claims summed over lines, against counting each issuer once."""
    issuers = aggregate_by(
        lines,
        ["plan_year", "issuer_id"],
        plan_lines="count(*)",
        naive="sum(issuer_claims_received_total)",
        first=f"min_by(issuer_claims_received_total, {line_position_expr(lines)})",
    )
    years = _aggregate_by_year_and_overall(
        issuers,
        plan_lines="sum(plan_lines)",
        issuer_years="count(*)",
        naive_claims=sum_or_zero("naive"),
        true_claims=sum_or_zero("first"),
    )
    return with_columns(years, overstatement="naive_claims / greatest(true_claims, 1D)")


def reconciliation_rate(plans: DataFrame) -> DataFrame:
    """Per plan year and over ``all``: the lines whose reasons add up, don't, or can't be compared."""
    years = _aggregate_by_year_and_overall(
        plans,
        plan_lines="count(*)",
        reconciling="count_if(reason_reconciles)",
        unreconciled=f"count_if({IS_UNRECONCILED})",
    )
    return with_columns(
        years,
        not_comparable="plan_lines - reconciling - unreconciled",
        pct=f"bround({safe_divide('100 * reconciling', 'plan_lines')}, 1)",
    )


def compute_denominator_fit(
    plans: DataFrame, candidates: Sequence[str] = DENOMINATOR_CANDIDATES
) -> DataFrame:
    """Per plan year, how closely the sum of reasons matches each figure it might be meant to add up to.

    If another candidate fits far better than the plan's total, columns are mapped wrongly. If none fits, the
    filings themselves are inconsistent.
    """
    figures = materialize_table(
        plans.select("plan_year", "plan_denials_classified", *candidates)
    )
    comparisons = figures.selectExpr(
        "plan_year",
        explode_rows(
            {
                "candidate": text(candidate),
                "gap": f"abs(plan_denials_classified - {candidate})",
                "matches": is_within_tolerance("plan_denials_classified", candidate),
            }
            for candidate in candidates
        ),
    )
    key = ["plan_year", "candidate"]
    counts = aggregate_by(
        comparisons, key, comparable="count(gap)", matching="count_if(matches)"
    )
    return counts.join(
        compute_exact_medians(comparisons, key, "gap"), key, "left"
    ).selectExpr(
        *key,
        "comparable",
        "matching",
        f"{safe_divide('matching', 'comparable')} AS match_share",
        "median AS median_gap",
    )


def check_issuer_consistency(lines: DataFrame) -> DataFrame:
    """Per issuer-year, the lines whose issuer counts differ from the first line's, and what its plans cover.

    Lines with equal counts collapse into one *variant* first, so no line has to be joined to the first one.
    """
    key = ["plan_year", "issuer_id"]
    reported = [f"{measure}_reported" for measure in ISSUER_MEASURES]
    as_filed = with_columns(
        panels.with_parsed_counts(lines, ISSUER_MEASURES),
        **dict(zip(reported, ISSUER_MEASURES)),
    )
    variants = aggregate_by(
        panels.with_plan_counts(panels.with_network_totals(as_filed, "issuer")),
        [*key, *reported],
        copies="count(*)",
        first_seen=f"min({line_position_expr(lines)})",
        received="max(issuer_claims_received_total)",
        by_plans="sum(plan_claims_received_total)",
    )
    issuers = aggregate_by(
        variants,
        key,
        plan_lines="sum(copies)",
        deviating_lines="sum(copies) - min_by(copies, first_seen)",
        issuer_received="min_by(received, first_seen)",
        plan_received=sum_or_zero("by_plans"),
        any_received="count(received) > 0",
    )
    return with_columns(
        issuers,
        plan_coverage=safe_divide("plan_received", "issuer_received"),
        first_line_hides="issuer_received IS NULL AND any_received",
    ).drop("any_received")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column, its type and how much of it is populated. Flags and line positions are left out."""
    columns = [
        (c, dtype)
        for c, dtype in table.dtypes
        if not c.endswith("_flag") and c not in LINE_POSITION_FIELDS
    ]
    counts = table.selectExpr(
        "count(*) AS _rows",
        *alias_exprs({column: f"count({column})" for column, _ in columns}),
    )
    profile = counts.selectExpr(
        f"{text(name)} AS panel",
        explode_rows(
            {
                "field": text(column),
                "dtype": text(dtype),
                "panel_rows": "_rows",
                "non_null": column,
            }
            for column, dtype in columns
        ),
    )
    return with_columns(profile, populated=safe_divide("non_null", "panel_rows"))


def data_vintage(plans: DataFrame) -> DataFrame:
    """One row on what the plan lines cover. All counts are exact."""
    # Several distinct counts in one aggregate multiply its input, so that is made small first.
    issuer_states = aggregate_by(
        plans, ["experience_year", "issuer_id", "state"], copies="count(*)"
    )
    coverage = aggregate_by(
        issuer_states,
        first_experience_year="min(experience_year)",
        last_experience_year="max(experience_year)",
        plan_lines=sum_or_zero("copies"),
        issuer_years="count(DISTINCT struct(experience_year, issuer_id))",
        issuers="count(DISTINCT issuer_id)",
        states="count(DISTINCT state)",
    )
    distinct_plans = (
        aggregate_by(plans, plans="count(DISTINCT plan_id)").scalar().alias("plans")
    )
    return coverage.select(*coverage.columns[:-1], distinct_plans, "states")


def weekly_quality(filings: DataFrame) -> DataFrame:
    """Per week of arrival and plan year, the rows that are dropped, late, suppressed, unreconciled or impossible.

    It is a single aggregation, so it runs on a stream as well.
    """
    marked = with_columns(
        filings,
        suppressed=f"exists(array({', '.join(MEASURES)}), cell -> {is_flagged('cell')})",
    )
    parsed = panels.with_reason_counts(marked)
    return aggregate_by(
        with_columns(
            parsed, week_start="trunc(date(received_at), 'WEEK')", is_line=IS_PLAN_LINE
        ),
        ["week_start", "plan_year"],
        source_rows="count(*)",
        dropped_rows="count_if(NOT is_line)",
        late_lines="count_if(is_line AND year(received_at) >= plan_year)",
        suppressed_lines="count_if(is_line AND suppressed)",
        unreconciled_lines=f"count_if(is_line AND {IS_UNRECONCILED})",
        impossible_lines=f"count_if(is_line AND {IS_IMPOSSIBLE})",
    )


def _aggregate_by_year_and_overall(rows: DataFrame, /, **additive: str) -> DataFrame:
    """Additive aggregates per plan year, as text, and a row ``all``. Unlike a rollup's, it is there without rows."""
    years = with_columns(
        aggregate_by(rows, ["plan_year"], **additive), plan_year="string(plan_year)"
    )
    overall = named_struct(
        plan_year="'all'", **{name: sum_or_zero(name) for name in additive}
    )
    each = f"sort_array(collect_list(struct(plan_year, {', '.join(additive)})))"
    return aggregate_by(years, years=f"array_append({each}, {overall})").selectExpr(
        "inline(years)"
    )
