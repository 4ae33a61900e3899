"""Streaming jobs over filing lines: plan panel ingestion, the yearly funnel and weekly data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlens.fields import ISSUER_METRICS
from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.operators import funnel, panels, quality
from claimlens.plans.outputs import DATASETS, Outputs
from claimlens.sources.formats import Dataset
from claimlens.sources.layers import LayeredTable
from claimlens.sources.tables import SCHEMAS, columns_ddl
from claimlens.storage import temporary_table
from claimlens.streaming import runtime

ISSUER_BUCKETS = 4096

_BUCKET_KEYS = ("plan_year", "bucket")
_BUCKET_FIGURES_SCHEMA = (
    f"plan_year int, bucket int, {columns_ddl(ISSUER_METRICS, 'double')}"
)
_FIRST_LINES = Dataset(
    "parquet", f"{_BUCKET_FIGURES_SCHEMA}, issuer_id bigint, line_id bigint"
)
_SUBTOTALS = Dataset(
    "parquet", f"{_BUCKET_FIGURES_SCHEMA}, issuers bigint, batch bigint"
)
_QUARANTINE = Dataset("parquet", SCHEMAS["plan_filings"])
_WEEKLY_QUALITY = Dataset(
    "parquet",
    """week_start date, plan_year int, source_rows bigint, dropped_rows bigint, late_lines bigint,
    suppressed_lines bigint, unreconciled_lines bigint, impossible_lines bigint""",
)


def start_panel_ingest(
    filings: DataFrame, outputs: Outputs, every: str | None = None
) -> list[StreamingQuery]:
    """Append plan lines to the plan panel and all other rows to a quarantine table.

    Both are file sinks, whose commit logs make each batch visible to readers atomically and exactly once.
    """
    panel_dataset = DATASETS["plan_panel"]
    panel_df = panel_dataset.conform(panels.plan_panel(panels.plan_lines(filings)))
    quarantined_df = filings.filter(f"NOT {panels.IS_PLAN_LINE}")
    return [
        runtime.build_stream_writer(df, outputs, name, every).start(
            outputs.path(name), "parquet", partitionBy=list(partition_cols)
        )
        for name, df, partition_cols in (
            ("plan_panel", panel_df, panel_dataset.partition_by),
            ("quarantined_rows", quarantined_df, ()),
        )
    ]


def read_quarantined_rows(outputs: Outputs) -> DataFrame:
    """Read the raw rows that panel ingestion quarantined because of a missing issuer or plan id."""
    return _QUARANTINE.read(outputs.spark, outputs.path("quarantined_rows"))


def start_funnel(
    filings: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Publish the yearly funnel after each micro-batch.

    The job stores the lowest-id line seen per issuer and year, plus subtotals per issuer hash bucket. Each batch
    recomputes only the affected buckets, so a late-arriving first line replaces the stored one without a retraction.
    """
    first_lines = LayeredTable(
        outputs.spark,
        outputs.path("first_lines"),
        _FIRST_LINES,
        _get_first_issuer_lines,
        (*_BUCKET_KEYS, "issuer_id"),
    )
    subtotals = LayeredTable(
        outputs.spark,
        outputs.path("funnel_subtotals"),
        _SUBTOTALS,
        _get_latest_subtotals,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df, outputs.spark) as lines:
            first_lines.upsert(lines, batch_id)
            buckets_by_year = aggregate_by(
                lines, ["plan_year"], buckets="array_join(collect_set(bucket), ', ')"
            ).collect()
        bucket_filter = (
            " OR ".join(
                f"plan_year = {year} AND bucket IN ({buckets})"
                for year, buckets in buckets_by_year
            )
            or "false"
        )
        sum_exprs = {metric: f"sum({metric})" for metric in ISSUER_METRICS}
        bucket_totals_df = aggregate_by(
            first_lines.read(bucket_filter),
            _BUCKET_KEYS,
            batch=f"{batch_id}L",
            issuers="count(*)",
            **sum_exprs,
        )
        subtotals.upsert(bucket_totals_df, batch_id)
        funnel_df = funnel.build_funnel(
            panels.with_period(subtotals.read()), count="sum(issuers)"
        )
        runtime.open_snapshot_store(
            outputs, "running_funnel", DATASETS["national_funnel"]
        ).publish(funnel_df, version=batch_id)

    issuer_counts_df = panels.with_issuer_counts(panels.plan_lines(filings))
    bucketed_df = _FIRST_LINES.conform(
        with_columns(
            issuer_counts_df, bucket=f"pmod(hash(issuer_id), {ISSUER_BUCKETS})"
        )
    )
    return (
        runtime.build_stream_writer(bucketed_df, outputs, "running_funnel", every)
        .foreachBatch(process_batch)
        .start()
    )


def read_current_funnel(outputs: Outputs) -> DataFrame:
    """Read the latest funnel snapshot."""
    return runtime.open_snapshot_store(
        outputs, "running_funnel", DATASETS["national_funnel"]
    ).read()


def start_quality_monitor(
    filings: DataFrame, outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Publish quality metrics by arrival week after each micro-batch. State is one row per week and plan year."""
    weekly_quality_df = quality.weekly_quality(filings)
    return runtime.publish_each_batch(
        weekly_quality_df, outputs, "weekly_quality", _WEEKLY_QUALITY, every
    )


def read_current_quality(outputs: Outputs) -> DataFrame:
    """Read the latest snapshot of the weekly quality metrics."""
    return runtime.open_snapshot_store(
        outputs, "weekly_quality", _WEEKLY_QUALITY
    ).read()


def _get_first_issuer_lines(lines: DataFrame) -> DataFrame:
    first_exprs = {metric: f"min_by({metric}, line_id)" for metric in ISSUER_METRICS}
    return aggregate_by(
        lines, [*_BUCKET_KEYS, "issuer_id"], **first_exprs, line_id="min(line_id)"
    )


def _get_latest_subtotals(subtotals: DataFrame) -> DataFrame:
    latest_exprs = {
        column: f"max_by({column}, batch)" for column in (*ISSUER_METRICS, "issuers")
    }
    return aggregate_by(subtotals, _BUCKET_KEYS, **latest_exprs, batch="max(batch)")
