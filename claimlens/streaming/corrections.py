"""Streaming upserts that maintain the latest version per plan and year as amended filings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.sql import aggregate_by
from claimlens.operators import panels
from claimlens.plans.outputs import Outputs
from claimlens.sources.formats import Dataset
from claimlens.sources.layers import LayeredTable
from claimlens.streaming import runtime

_TABLE_NAME = "current_plans"

_SCHEMA = """
    plan_year int, plan_id string, received_at timestamp_ntz, line_id bigint, source_file string, issuer_id bigint,
    claims_received double, claims_denied double, denial_rate double, versions bigint"""
_CURRENT_PLANS = Dataset("parquet", _SCHEMA, partition_by=("plan_year",))


def start_plan_corrections(
    filings_df: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of filing lines into ``current_plans``. The layered table itself holds the state."""
    writer = runtime.build_stream_writer(
        to_plan_versions(filings_df), outputs, _TABLE_NAME, every
    )
    return writer.foreachBatch(_open_layered_table(outputs).upsert).start()


def read_current_plans(outputs: Outputs) -> DataFrame:
    """Read the ``current_plans`` table."""
    return _open_layered_table(outputs).read()


def to_plan_versions(filings_df: DataFrame) -> DataFrame:
    """Convert each plan line to a version record with the ``current_plans`` schema."""
    lines_df = panels.with_plan_counts(panels.plan_lines(filings_df)).selectExpr(
        "*",
        "plan_claims_received_total AS claims_received",
        "plan_claims_denied_total AS claims_denied",
        "1L AS versions",
    )
    return _CURRENT_PLANS.conform(lines_df)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the last received version and version count per plan and year, breaking ties by highest ``line_id``."""
    latest_expr = "max(struct(received_at, line_id, source_file, issuer_id, claims_received, claims_denied, denial_rate))"
    plans_df = aggregate_by(
        versions, ["plan_year", "plan_id"], winner=latest_expr, versions="sum(versions)"
    )
    return plans_df.select("plan_year", "plan_id", "winner.*", "versions")


def _open_layered_table(outputs: Outputs) -> LayeredTable:
    return LayeredTable(
        outputs.spark, outputs.path(_TABLE_NAME), _CURRENT_PLANS, newest_versions
    )
