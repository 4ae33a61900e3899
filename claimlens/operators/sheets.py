"""Map raw sheet rows to the canonical schema: header detection, column mapping and load reconciliation.

Headers are resolved once per file into a *layout*, so body rows only need to index into their own cells. The join
to the layouts is salted by row block, which spreads a very large file over many tasks.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from claimlens.fields import CANONICAL_FIELDS, SCHEMA_GENERATIONS, REASONS
from claimlens.functions.cells import whole_number
from claimlens.functions.periods import experience_year, schema_generation
from claimlens.functions.rates import sum_or_zero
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
from claimlens.functions.strings import trim_whitespace
from claimlens.operators import panels
from claimlens.operators.skew import (
    SALTS,
    aggregate_salted,
    join_group_aggregates,
    with_salt,
    cross_join_small_table,
)

HEADER_MARKER = "State"
HEADER_PROBE_ROWS = 6

_ROW_BLOCK = "row_num div 1024"
_ID_COLUMNS = ("issuer_id", "plan_id")
_MAP_KEY = ["schema_generation", "source_column"]


def find_headers(
    rows: DataFrame, marker: str = HEADER_MARKER, probe_rows: int = HEADER_PROBE_ROWS
) -> DataFrame:
    """Return one header per file: the first of the top ``probe_rows`` rows with a trimmed cell equal to ``marker``.

    ``header_cells`` preserves column positions, while ``header_names`` omits blanks. If no header is found,
    ``status`` is ``no_header`` and both are null, as are ``header_row`` and ``body_rows``.
    """
    is_header = f"row_num <= {probe_rows} AND exists(cells, cell -> {trim_whitespace('cell')} = {text(marker)})"
    candidates = with_columns(
        with_salt(rows, _ROW_BLOCK),
        header=f"IF({is_header}, struct(row_num, cells), NULL)",
    )
    files = aggregate_salted(
        candidates,
        ["file_id"],
        plan_year="max(plan_year)",
        header="min(header)",
        all_rows="count(*)",
        top_rows=f"collect_set(IF(row_num <= {probe_rows}, row_num, NULL))",
    )
    return files.selectExpr(
        "file_id",
        "plan_year",
        f"{schema_generation()} AS schema_generation",
        "IF(header IS NULL, 'no_header', 'ok') AS status",
        "header.row_num AS header_row",
        f"transform(header.cells, cell -> nullif({trim_whitespace('cell')}, '')) AS header_cells",
        "array_compact(header_cells) AS header_names",
        "IF(header IS NULL, NULL, all_rows - size(filter(top_rows, top -> top <= header.row_num))) AS body_rows",
        SALTS,
    )


def explode_header_columns(headers: DataFrame, column_map: DataFrame) -> DataFrame:
    """Return one row per header column with its position (``place``), name and canonical field, if mapped."""
    columns = headers.selectExpr(
        "* EXCEPT (status, header_cells, header_names)",
        "posexplode(header_cells) AS (place, source_column)",
    )
    return columns.join(column_map, _MAP_KEY, "left")


def resolve_layouts(headers: DataFrame, column_map: DataFrame) -> DataFrame:
    """Return one row per file with a header, giving each canonical field's position and any header defects.

    For each canonical field, ``places`` holds the 1-based position of the leftmost column mapped to it, or 0 if none.
    """
    files = aggregate_by(
        explode_header_columns(headers, column_map),
        ["file_id", "plan_year", "schema_generation", "header_row", "body_rows"],
        columns="sort_array(collect_list(struct(place, source_column AS name, canonical_field AS field)))",
        **{SALTS: f"first({SALTS})"},
    )
    return with_columns(
        with_columns(files, fields="transform(columns, c -> c.field)"),
        places=f"transform(array({string_literals(CANONICAL_FIELDS)}), field -> int(array_position(fields, field)))",
        unmapped_names="filter(columns, c -> c.name IS NOT NULL AND c.field IS NULL).name",
        quoted_names="filter(columns.name, name -> endswith(name, '\"'))",
        absent_reasons=f"array_except(array({string_literals(REASONS)}), fields)",
    ).drop("columns", "fields")


def map_rows(
    rows: DataFrame, layouts: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Map body rows that have both an issuer id and a plan id to canonical columns, keeping the raw cell values.

    A field with no source column is null; a missing cell in a mapped column is an empty string. ``carry`` lists
    additional layout columns to pass through.
    """
    layout_lookup = layouts.select(
        "file_id", "schema_generation", "header_row", "places", SALTS, *carry
    )
    has_ids = " AND ".join(
        f"get(cells, places[{CANONICAL_FIELDS.index(key)}] - 1) <> ''"
        for key in _ID_COLUMNS
    )
    joined = join_group_aggregates(
        with_salt(rows, _ROW_BLOCK), layout_lookup, ["file_id"]
    )
    valid_rows = filter_without_pushdown(joined, f"row_num > header_row AND {has_ids}")
    # Use a single transform, because 45 separate lookups generate a method too large for the JVM to compile.
    extracted = with_columns(
        valid_rows,
        picked="transform(places, place -> IF(place > 0, coalesce(get(cells, place - 1), ''), NULL))",
    )
    period_exprs = [
        "plan_year",
        f"{experience_year()} AS experience_year",
        "schema_generation",
    ]
    field_exprs = {
        field: f"picked[{index}]" for index, field in enumerate(CANONICAL_FIELDS)
    }
    return extracted.selectExpr(
        "file_id", "row_num", *period_exprs, *carry, *alias_exprs(field_exprs)
    )


def as_plan_lines(mapped: DataFrame) -> DataFrame:
    """Convert mapped rows to panel input. A non-integer issuer id becomes null, but its row is kept."""
    return with_columns(mapped, issuer_id=whole_number("issuer_id"))


def with_kept_row_count(layouts: DataFrame, mapped: DataFrame) -> DataFrame:
    """Add each file's mapped row count to its layout as ``kept_rows``."""
    row_counts = aggregate_by(mapped, ["file_id"], kept_rows="count(*)")
    return with_columns(
        layouts.join(row_counts, "file_id", "left"), kept_rows="coalesce(kept_rows, 0)"
    )


def row_reconciliation(files: DataFrame) -> DataFrame:
    """Report each file's source and loaded row counts and its unmapped columns from :func:`with_kept_row_count`."""
    return files.selectExpr(
        "file_id",
        "plan_year",
        "schema_generation",
        "body_rows AS source_rows",
        "kept_rows AS rows_after_footer_drop",
        "bigint(size(unmapped_names)) AS unmapped_source_columns",
        "array_join(unmapped_names, '; ') AS unmapped_list",
    )


def find_header_defects(files: DataFrame) -> DataFrame:
    """Report trailing quotes in headers (DQ-003) and missing reason columns (DQ-005) from :func:`with_kept_row_count`."""
    trailing_quote = named_struct(
        dq_id="'DQ-003'",
        field="array_join(quoted_names, ', ')",
        severity="'High'",
        rows_affected="body_rows",
    )
    missing_reason = named_struct(
        dq_id="'DQ-005'", field="reason", severity="'Medium'", rows_affected="kept_rows"
    )
    defects_expr = f"array_append(transform(absent_reasons, reason -> {missing_reason}), {trailing_quote})"
    defects = files.selectExpr(
        "file_id", "plan_year", f"inline({defects_expr})"
    ).filter("field <> ''")
    return defects.select(
        "file_id", "dq_id", "field", "plan_year", "severity", "rows_affected"
    )


def resolve_workbook_outcomes(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each workbook's decoding status, set to ``no_header`` if the decoded sheet has no layout."""
    no_header = "status = 'ok' AND body_rows IS NULL"
    reason = text(
        f"None of the first {HEADER_PROBE_ROWS} rows has a '{HEADER_MARKER}' cell"
    )
    return with_columns(
        files.join(layouts.select("file_id", "body_rows"), "file_id", "left"),
        status=f"IF({no_header}, 'no_header', status)",
        reason=f"IF({no_header}, {reason}, reason)",
    )


def mapping_lineage(headers: DataFrame, column_map: DataFrame) -> DataFrame:
    """List each canonical field's source headers per schema generation, and count the files that contain it."""
    header_aggs = {
        generation.lower(): f"array_join(sort_array(collect_set(IF(schema_generation = {text(generation)}, "
        "source_column, NULL))), ' / ')"
        for generation in SCHEMA_GENERATIONS
    }
    mapped = explode_header_columns(headers, column_map).filter(
        "canonical_field IS NOT NULL"
    )
    lineage = aggregate_by(
        mapped, ["canonical_field"], **header_aggs, files="count(DISTINCT file_id)"
    )
    all_fields = (
        column_map.select("canonical_field")
        .distinct()
        .join(lineage, "canonical_field", "left")
    )
    return with_columns(
        all_fields,
        **{column: f"coalesce(nullif({column}, ''), '—')" for column in header_aggs},
        files="coalesce(files, 0)",
    )


def detect_header_drift(headers: DataFrame, column_map: DataFrame) -> DataFrame:
    """Classify header names as added, kept or dropped between consecutive plan years."""
    valid_headers = headers.filter("status = 'ok'")
    names = valid_headers.selectExpr(
        "plan_year AS filed_for",
        "explode(array_distinct(header_names)) AS source_column",
    )
    current_and_prior = aggregate_by(
        names, ["filed_for", "source_column"], uses="count(*)"
    ).selectExpr(
        "source_column",
        explode_rows(
            [
                {"plan_year": "filed_for", "files": "uses", "files_prior": "0L"},
                {"plan_year": "filed_for + 1", "files": "0L", "files_prior": "uses"},
            ]
        ),
    )
    file_counts = aggregate_by(
        current_and_prior,
        ["plan_year", "source_column"],
        files="sum(files)",
        files_prior="sum(files_prior)",
    )
    comparable = cross_join_small_table(
        file_counts, aggregate_by(valid_headers, years="collect_set(plan_year)")
    ).filter(
        "array_contains(years, plan_year) AND array_contains(years, plan_year - 1)"
    )
    mapped = with_columns(comparable, schema_generation=schema_generation()).join(
        column_map, _MAP_KEY, "left"
    )
    return mapped.selectExpr(
        "plan_year",
        "source_column AS header_name",
        "files",
        "files_prior",
        "CASE WHEN files_prior = 0 THEN 'added' WHEN files = 0 THEN 'dropped' ELSE 'kept' END AS drift",
        "canonical_field",
    )


def with_aliases(
    column_map: DataFrame, aliases: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Add ``(generation, header, field)`` aliases to the column map. Existing entries take precedence."""
    entries = [
        dict(zip([*_MAP_KEY, "canonical_field"], map(text, alias))) for alias in aliases
    ]
    if not entries:
        return column_map
    alias_map = column_map.sparkSession.range(1, numPartitions=1).selectExpr(
        explode_rows(entries)
    )
    return column_map.unionByName(alias_map.join(column_map, _MAP_KEY, "left_anti"))


def compare_mappings(
    rows: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Compare the denial and enrollment data that two column maps extract from the same sheets, per plan year.

    Both layouts of each file are attached in a single join, so the rows are shuffled only once.
    """
    headers = find_headers(rows)
    old_layouts, new_layouts = (
        with_columns(resolve_layouts(headers, column_map), mapping=text(name))
        for name, column_map in (("before", old_map), ("after", new_map))
    )
    mapped = map_rows(rows, old_layouts.unionByName(new_layouts), carry=["mapping"])
    lines = panels.with_reason_counts(mapped, also=["avg_monthly_enrollment"])
    versions = ("before", "after")
    return aggregate_by(
        lines,
        ["plan_year"],
        kept_rows="count_if(mapping = 'before')",
        **{
            f"classified_{v}": sum_or_zero(
                f"IF(mapping = '{v}', plan_denials_classified, NULL)"
            )
            for v in versions
        },
        **{
            f"reconciling_{v}": f"count_if(mapping = '{v}' AND reason_reconciles)"
            for v in versions
        },
        **{
            f"enrolled_{v}": f"count_if(mapping = '{v}' AND avg_monthly_enrollment IS NOT NULL)"
            for v in versions
        },
    )
