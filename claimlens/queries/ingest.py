"""Queries on raw source data: sheets, their headers, and payment CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import sheets
from claimlens.plans.outputs import Outputs
from claimlens.plans.price import ingest_payment_lines
from claimlens.queries.inputs import Tables
from claimlens.sources.defaults import HEADER_ALIASES
from claimlens.storage import materialize


def header_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each sheet's header row, column names and data row count, flagging sheets with no header."""
    headers = sheets.find_headers(Tables(spark, data_dir)["sheet_rows"])
    return headers.select(
        "file_id", "plan_year", "status", "header_row", "header_names", "body_rows"
    )


def schema_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map plan rows from every schema generation to the canonical columns, preserving raw cell values."""
    tables = Tables(spark, data_dir)
    return sheets.map_rows(tables["sheet_rows"], _resolve_layouts(tables))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's row counts before and after the load, and report its unmapped headers."""
    return sheets.row_reconciliation(_layouts_with_row_counts(Tables(spark, data_dir)))


def dq_header_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headers with stray quotes and missing denial reason columns for each sheet."""
    return sheets.find_header_defects(_layouts_with_row_counts(Tables(spark, data_dir)))


def mapping_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source headers that populated each canonical field in each schema generation."""
    tables = Tables(spark, data_dir)
    return sheets.mapping_lineage(_read_header_rows(tables), tables.column_map())


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headers added, retained or removed from one plan year to the next, with the fields they map to."""
    tables = Tables(spark, data_dir)
    return sheets.detect_header_drift(_read_header_rows(tables), tables.column_map())


def alias_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the denial and enrollment data recovered per plan year by mapping three additional header aliases."""
    tables = Tables(spark, data_dir)
    column_map = tables.column_map()
    return sheets.compare_mappings(
        tables["sheet_rows"],
        column_map,
        sheets.with_aliases(column_map, HEADER_ALIASES),
    )


def payment_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw payment CSV lines by column name, quarantining invalid ones. Return one row per line with its status."""
    ingested_lines = ingest_payment_lines(
        Outputs.at(spark, output_dir), Tables(spark, data_dir).payment_lines()
    )
    return ingested_lines.select(
        "file_id", "line_num", "setting", "status", "volume", "dollars"
    )


def _read_header_rows(tables: Tables) -> DataFrame:
    """Detect headers by scanning only each sheet's first rows. Use when data row counts aren't needed."""
    return sheets.find_headers(
        tables["sheet_rows"].filter(f"row_num <= {sheets.HEADER_PROBE_ROWS}")
    )


def _resolve_layouts(tables: Tables) -> DataFrame:
    return sheets.resolve_layouts(
        sheets.find_headers(tables["sheet_rows"]), tables.column_map()
    )


def _layouts_with_row_counts(tables: Tables) -> DataFrame:
    layouts = materialize(_resolve_layouts(tables))
    return sheets.with_kept_row_count(
        layouts, sheets.map_rows(tables["sheet_rows"], layouts)
    )
