"""Transform raw filing lines into the two panels that every analysis is based on.

The *plan panel* has one row per filed plan line and is computed row by row, without a shuffle. The *issuer panel*
has one row per issuer and plan year. Each ``with_*`` transformation parses one group of columns, so a query that
doesn't need the full panel can apply only the steps it requires.
"""

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimlens.fields import (
    ISSUER_METRICS,
    ISSUER_MEASURES,
    LINE_POSITION_FIELDS,
    MEASURES,
    PLAN_MEASURES,
    REASONS,
)
from claimlens.functions.cells import (
    SUPPRESSION_MARKERS,
    parse_count,
    encode_cell,
    decode_flag_index,
)
from claimlens.functions.periods import experience_year, schema_generation
from claimlens.functions.rates import (
    sum_non_null,
    is_within_tolerance,
    guarded_rate,
    sum_or_zero,
)
from claimlens.functions.sql import with_columns, aggregate_by, string_literals
from claimlens.functions.strings import clean_code, clean_label
from claimlens.parallel import ensure_min_partitions
from claimlens.parameters import RATE_FLOORS, RECONCILE_TOLERANCE, RateFloors

# Legend and footnote rows below the table are missing one or both IDs.
IS_PLAN_LINE = "(issuer_id IS NOT NULL AND plan_id IS NOT NULL AND plan_id <> '')"

_ISSUER_YEAR_KEY = ("plan_year", "issuer_id")
_FIRST_LINE_COLUMNS = ("issuer_name", "state", *ISSUER_METRICS)
_PLAN_SUMS = {
    **{
        f"plan_claims_{stage}": f"plan_claims_{stage}_total"
        for stage in ("received", "denied")
    },
    **{reason: reason for reason in REASONS},
}


def plan_lines(filings: DataFrame) -> DataFrame:
    """Filter filings to the rows that describe a plan, leaving their cells unparsed."""
    return filings.filter(IS_PLAN_LINE)


def filter_latest_year(df: DataFrame) -> DataFrame:
    """Filter to the latest plan year. The predicate is pushed down to the scan, which skips other years' files."""
    return df.filter(
        col("plan_year").eqNullSafe(df.selectExpr("max(plan_year)").scalar())
    )


def get_latest_plan_year(df: DataFrame) -> int | None:
    """Collect the latest plan year for jobs that need it up front. Return None if the input is empty."""
    return df.selectExpr("max(plan_year)").first()[0]


def line_position_expr(lines: DataFrame) -> str:
    """Return a sort key expression that is unique per line and gives the filing order within a plan year."""
    columns = [column for column in LINE_POSITION_FIELDS if column in lines.columns]
    return columns[0] if len(columns) == 1 else f"struct({', '.join(columns)})"


def line_block_expr(lines: DataFrame) -> str:
    """Return a hash expression for blocks of up to 1,024 adjacent lines, which mostly share issuers and compress well."""
    columns = [column for column in LINE_POSITION_FIELDS if column in lines.columns]
    return f"xxhash64({', '.join(column if column == 'file_id' else f'{column} div 1024' for column in columns)})"


def with_period(df: DataFrame) -> DataFrame:
    """Add the experience year and schema generation, both derived from the plan year."""
    return with_columns(
        df, experience_year=experience_year(), schema_generation=schema_generation()
    )


def with_normalized_attributes(lines: DataFrame) -> DataFrame:
    """Add the period columns and normalize state, plan type and metal level."""
    return with_columns(
        with_period(lines),
        state=clean_code("state"),
        plan_type=clean_code("plan_type"),
        metal_level=clean_label("metal_level"),
    )


def with_parsed_counts(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse raw cells into counts. Suppression markers, invalid values and negative numbers become null."""
    return with_columns(
        lines, **{measure: parse_count(measure) for measure in measures}
    )


def with_network_totals(lines: DataFrame, *levels: str) -> DataFrame:
    """Add ``issuer`` or ``plan`` totals: the reported total (early filings), or else in- plus out-of-network counts."""
    return with_columns(lines, **_network_total_exprs(levels))


def with_plan_rates(lines: DataFrame, floors: RateFloors = RATE_FLOORS) -> DataFrame:
    """Add the plan's overall, in-network and out-of-network denial rates. Requires the plan totals."""
    return with_columns(lines, **_plan_rate_exprs(floors))


def with_reconciliation(
    lines: DataFrame, tolerance: float = RECONCILE_TOLERANCE
) -> DataFrame:
    """Sum the denial reason counts and flag whether they reconcile with the plan's total denials."""
    return with_columns(
        with_columns(lines, plan_denials_classified=sum_non_null(REASONS)),
        reason_reconciles=_reconciles_expr(tolerance),
    )


def with_issuer_counts(lines: DataFrame) -> DataFrame:
    """Parse the issuer-level claim and appeal counts and add the received, denied and resubmitted totals."""
    return with_network_totals(with_parsed_counts(lines, ISSUER_MEASURES), "issuer")


def with_plan_counts(lines: DataFrame, floors: RateFloors = RATE_FLOORS) -> DataFrame:
    """Parse the plan-level claim counts and add the received, denied and resubmitted totals and the denial rates."""
    return with_plan_rates(
        with_network_totals(with_parsed_counts(lines, PLAN_MEASURES), "plan"), floors
    )


def with_reason_counts(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Parse the plan counts, denial reasons and any measures in ``also``, then add totals, rates and reconciliation."""
    parsed = with_parsed_counts(lines, (*PLAN_MEASURES, *REASONS, *also))
    return with_reconciliation(with_plan_rates(with_network_totals(parsed, "plan")))


def plan_panel(
    lines: DataFrame,
    floors: RateFloors = RATE_FLOORS,
    tolerance: float = RECONCILE_TOLERANCE,
) -> DataFrame:
    """Build the full plan panel from plan lines: normalized attributes, counts, flags, totals, reconciliation and rates.

    Every measure is needed here, so all are parsed in one ``transform``; an expression per measure would take longer to
    plan and compile than most filings take to parse. The encoded ``readings`` are retained for :func:`cell_kind_expr`.
    All columns are derived from them in a single projection, since each extra one would copy the entire wide row.
    """
    cells = f"array({', '.join(MEASURES)})"
    labels = f"array({string_literals(SUPPRESSION_MARKERS)})"
    encoded = with_columns(
        with_normalized_attributes(lines),
        readings=f"transform({cells}, cell -> {encode_cell('cell')})",
    )
    readings = {measure: f"readings[{index}]" for index, measure in enumerate(MEASURES)}
    flags = {
        f"{measure}_flag": f"get({labels}, {decode_flag_index(reading)})"
        for measure, reading in readings.items()
    }
    metrics = {
        measure: f"IF({reading} >= 0, {reading}, NULL)"
        for measure, reading in readings.items()
    }
    metrics |= _network_total_exprs(("issuer", "plan"), metrics.get)
    metrics |= _plan_rate_exprs(floors, metrics.get)
    metrics["plan_denials_classified"] = sum_non_null(
        [metrics[reason] for reason in REASONS]
    )
    return with_columns(
        encoded,
        **flags,
        **metrics,
        reason_reconciles=_reconciles_expr(tolerance, metrics.get),
    )


def cell_kind_expr(measure: str) -> str:
    """Return an expression for a measure's ``FLAG_TYPES`` index on a :func:`plan_panel` row; null if unflagged."""
    return decode_flag_index(f"readings[{MEASURES.index(measure)}]")


def with_issuer_rates(
    issuers: DataFrame, floors: RateFloors = RATE_FLOORS
) -> DataFrame:
    """Add denial, appeal and overturn rates, subject to ``floors``. Expects one row per issuer and year."""
    overturn_rates = {
        f"{level}_overturn_rate": guarded_rate(
            f"issuer_{level}_appeals_overturned",
            f"issuer_{level}_appeals_filed",
            floors.appeals,
        )
        for level in ("internal", "external")
    }
    return with_columns(
        issuers,
        denial_rate=guarded_rate(
            "issuer_claims_denied_total", "issuer_claims_received_total", floors.claims
        ),
        appeal_rate=guarded_rate(
            "issuer_internal_appeals_filed", "issuer_claims_denied_total", floors.claims
        ),
        **overturn_rates,
    )


def get_first_line_per_issuer_year(
    lines: DataFrame, columns: Sequence[str], /, **summed: str
) -> DataFrame:
    """Return one row per issuer and plan year, with ``columns`` from its first line and totals of the ``summed`` values.

    Nulls on the first line stay null: mixing lines could pair one filing's denials with another's claims.

    Spark can only select a whole row per group by sorting all rows, but nearly all of an issuer's lines repeat the same
    values. A hash aggregation therefore deduplicates them first, recording the earliest position of each distinct
    combination, so little more than one row per issuer-year is compared. Both steps use partial aggregation before
    the shuffle, so a very large issuer does not cause skew.
    """
    # Row numbers are relative to a file, so file_id is part of the grouping key.
    file_keys = [
        column
        for column in lines.columns
        if column == "file_id" and column not in columns
    ]
    min_positions = {
        column: f"min({column})"
        for column in LINE_POSITION_FIELDS
        if column in lines.columns and column != "file_id"
    }
    subtotals = {name: f"sum({value})" for name, value in summed.items()}
    deduplicated = aggregate_by(
        lines, [*_ISSUER_YEAR_KEY, *file_keys, *columns], **min_positions, **subtotals
    )
    first_line_expr = (
        f"min_by(struct({', '.join(columns)}), {line_position_expr(deduplicated)})"
    )
    issuers = aggregate_by(
        deduplicated,
        _ISSUER_YEAR_KEY,
        first_line=first_line_expr,
        **{name: sum_or_zero(name) for name in summed},
    )
    return issuers.select(*_ISSUER_YEAR_KEY, "first_line.*", *summed)


def issuer_years(
    lines: DataFrame, floors: RateFloors = RATE_FLOORS, **summed: str
) -> DataFrame:
    """Apply :func:`get_first_line_per_issuer_year` to lines with parsed issuer counts, then add the period and rates."""
    return with_issuer_rates(
        with_period(
            get_first_line_per_issuer_year(lines, _FIRST_LINE_COLUMNS, **summed)
        ),
        floors,
    )


def get_issuers_from_filings(
    lines: DataFrame, cells: Sequence[str] = (), **summed: str
) -> DataFrame:
    """Return each issuer-year's period, name, normalized state and unparsed ``cells`` from raw plan lines."""
    issuers = get_first_line_per_issuer_year(
        lines, ["issuer_name", "state", *cells], **summed
    )
    return with_columns(with_period(issuers), state=clean_code("state"))


def build_issuer_years_from_filings(
    lines: DataFrame, floors: RateFloors = RATE_FLOORS, **summed: str
) -> DataFrame:
    """Build :func:`issuer_years` from raw plan lines, parsing only the first line of each issuer-year."""
    return with_issuer_rates(
        with_issuer_counts(get_issuers_from_filings(lines, ISSUER_MEASURES, **summed)),
        floors,
    )


def with_plan_count(issuers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each issuer-year's number of distinct plans.

    The count is aggregated separately so that only the three key columns are shuffled per plan, not every issuer metric.
    """
    plan_counts = aggregate_by(
        lines, ["plan_year", "issuer_id"], plan_count="count(DISTINCT plan_id)"
    )
    join_condition = expr("plan_year = _year AND issuer_id <=> _issuer")
    return issuers.join(
        plan_counts.toDF("_year", "_issuer", "plan_count"), join_condition, "left"
    ).drop("_year", "_issuer")


def issuer_panel(plans: DataFrame, floors: RateFloors = RATE_FLOORS) -> DataFrame:
    """Aggregate a plan panel by issuer-year, counting plans and summing their claims and denial reasons."""
    return with_plan_count(issuer_years(plans, floors, **_PLAN_SUMS), plans)


def build_issuer_panel_from_filings(
    lines: DataFrame, floors: RateFloors = RATE_FLOORS
) -> DataFrame:
    """Like :func:`issuer_panel`, but from raw lines. Parses issuer cells only on each issuer-year's first line."""
    # Adjacent lines mostly share an issuer, so keep them in the same partition for partial aggregation.
    parsed = with_reason_counts(ensure_min_partitions(lines, "line_id div 1024"))
    return with_plan_count(
        build_issuer_years_from_filings(parsed, floors, **_PLAN_SUMS), lines
    )


def merge_duplicate_plans(
    plans: DataFrame, floors: RateFloors = RATE_FLOORS
) -> DataFrame:
    """Merge lines into one row per plan and year, summing counts and recomputing the reconciliation and denial rate."""
    position = line_position_expr(plans)
    merged = aggregate_by(
        plans,
        ["plan_year", "plan_id"],
        merged_lines="count(*)",
        issuer_id=f"min_by(issuer_id, {position})",
        state=f"min_by(state, {position})",
        claims_received="sum(plan_claims_received_total)",
        claims_denied="sum(plan_claims_denied_total)",
        denials_classified="sum(plan_denials_classified)",
    )
    return with_columns(
        merged,
        reason_reconciles=f"{is_within_tolerance('denials_classified', 'claims_denied')} IS TRUE",
        denial_rate=guarded_rate("claims_denied", "claims_received", floors.claims),
    )


def _network_total_exprs(
    levels: Sequence[str], resolve: Callable[[str], str] = str
) -> dict[str, str]:
    """Build the total expressions. Here and below, ``resolve`` maps a metric name to SQL, by default its own column."""
    totals = {}
    for level, stage in product(levels, ("received", "denied", "resubmitted")):
        total, in_network, out_of_network = (
            f"{level}_claims_{stage}_{suffix}" for suffix in ("total", "in", "out")
        )
        network_sum = sum_non_null([resolve(in_network), resolve(out_of_network)])
        totals[total] = (
            f"coalesce({resolve(total)}, {network_sum})"
            if total in MEASURES
            else network_sum
        )
    return totals


def _plan_rate_exprs(
    floors: RateFloors, resolve: Callable[[str], str] = str
) -> dict[str, str]:
    return {
        rate: guarded_rate(
            resolve(f"plan_claims_denied_{suffix}"),
            resolve(f"plan_claims_received_{suffix}"),
            floors.claims,
        )
        for rate, suffix in (
            ("denial_rate", "total"),
            ("denial_rate_in", "in"),
            ("denial_rate_out", "out"),
        )
    }


def _reconciles_expr(tolerance: float, resolve: Callable[[str], str] = str) -> str:
    return f"{is_within_tolerance(resolve('plan_denials_classified'), resolve('plan_claims_denied_total'), tolerance)} IS TRUE"
