"""Queries that run an end-to-end job, or several of its stages, and report on the published outputs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, year

from claimlens.fields import UNCLASSIFIED
from claimlens.operators import dimensions, panels, pricing
from claimlens.operators.reports import build_measure_report
from claimlens.operators.skew import cross_join_small_table
from claimlens.parallel import run_concurrently
from claimlens.parameters import EXPERIENCE_LAG_YEARS
from claimlens.plans import (
    analyze,
    dashboard,
    harmonize,
    incremental,
    model,
    price,
    refresh,
)
from claimlens.plans.outputs import Outputs
from claimlens.queries.inputs import Tables
from claimlens.storage import materialize

_MAIN_DATASETS = (
    "plan_panel",
    "issuer_panel",
    "quality_log",
    "claim_value_derivation",
    "national_funnel",
    "reason_mix",
    "issuer_scorecard",
    "state_summary",
    "dim_payer",
    "dim_plan",
    "fact_claims_summary",
    "fact_denials",
)

# Report name -> (attribute to group by in addition to the year, filters by dimension).
_DEFAULT_REPORTS = {
    "state": (
        "dim_geography.state",
        {
            "dim_date": "is_latest",
            "dim_plan": "metal_level = 'Silver'",
            "dim_denial_reason": f"denial_reason_code <> '{UNCLASSIFIED}'",
        },
    ),
    "owner": (
        "dim_denial_reason.accountable_owner",
        {"dim_plan": "plan_type IN ('HMO', 'EPO')"},
    ),
    "payer": ("dim_payer.issuer_name", {}),
}

_DEFAULT_SESSIONS = (
    dashboard.Session("default"),
    dashboard.Session("wide", 10_000, ("Critical", "High")),
    dashboard.Session("narrow", 2_000_000, ("Medium", "Low")),
)


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stage, from workbooks and payment data to reports and star schema, and return a one-row summary."""
    outputs = Outputs.at(spark, output_dir)
    refresh.refresh(outputs, refresh.Inputs.from_folder(Tables(spark, data_dir)))
    return refresh.summarize_refresh(outputs)


def refresh_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop a refresh after pricing, resume it in a second run, and report which run built each main dataset.

    A third run is a no-op.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    inputs = refresh.Inputs(
        tables.payments(), tables.taxonomy(), filings=tables["plan_filings"]
    )
    for last_stage in ("price", None, None):
        refresh.refresh(outputs, inputs, resume=True, stop_after=last_stage)
    return refresh.count_published_rows(outputs, _MAIN_DATASETS)


def harmonize_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build both panels, the quality log and a row reconciliation from XLSX filings.

    Returns the main columns of the plan panel.
    """
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    harmonize.harmonize_workbooks(outputs, tables.workbooks(), tables.column_map())
    return outputs.read("plan_panel").select(
        "file_id",
        "row_num",
        "plan_year",
        "experience_year",
        "schema_generation",
        "issuer_id",
        "plan_id",
        "state",
        "metal_level",
        "issuer_claims_received_total",
        "issuer_claims_denied_total",
        "plan_claims_received_total",
        "plan_claims_denied_total",
        "den_other",
        "den_other_flag",
        "plan_denials_classified",
        "reason_reconciles",
        "denial_rate",
    )


def analysis_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all reports from the stored panels and derived claim value, and return the ranked action list."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    run_concurrently(
        spark,
        lambda: harmonize.publish_panels(outputs, tables.raw_lines()),
        lambda: _publish_claim_value(tables, outputs),
    )
    analyze.analyze(outputs, tables.taxonomy())
    basis = outputs.read("headline_metrics").selectExpr(
        "assumptions.avg_allowed_amount_per_claim.value AS claim_value",
        "rate_basis.basis_year AS rate_basis_year",
        "calibration.status AS calibration_status",
    )
    actions = outputs.read("priorities").select(
        "root_cause",
        "owner",
        "denials",
        "net_recovery_selective",
        "prevention_value",
        "total_opportunity",
        "priority_score",
        "rank",
        "wave",
    )
    return cross_join_small_table(actions, basis)


def headline_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the headline metrics as a nested JSON document, read it back and return its main fields."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    _publish_claim_value(tables, outputs)
    reports = analyze.valuation_reports(
        outputs, tables.reconciled_lines(), tables.issuers(), tables.taxonomy()
    )
    return outputs.store("headline_metrics", reports["headline_metrics"]).selectExpr(
        "data_vintage.issuers",
        "data_vintage.plan_lines",
        "national_all_years.denial_rate AS pooled_denial_rate",
        "national_all_years.overturn_rate AS pooled_overturn_rate",
        "resubmission_pooled.resubmission_rate AS pooled_resubmission_rate",
        "rate_basis.basis_year",
        "latest_year.denial_rate AS latest_denial_rate",
        "latest_year.internal_overturn_rate AS latest_overturn_rate",
        "reason_mix.unclassified_share",
        "array_join(reason_mix.top_classified.denial_reason, ',') AS top_classified",
        "provider_opportunity.total_opportunity",
        "provider_opportunity.wave1_opportunity",
        "provider_opportunity.prevention_to_appeal_ratio",
        "sensitivity.*",
        "calibration.status AS calibration_status",
    )


def star_schema_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema from the stored panels, and return row and orphan key counts for each table."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    harmonize.publish_panels(outputs, tables.raw_lines())
    return model.model(outputs, tables.taxonomy())


def star_measure_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema and query it for all measures by year for each state, owner and payer."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    model.publish_star(
        outputs,
        tables.reconciled_lines(),
        materialize(tables.issuers_with_plans()),
        tables.taxonomy(),
    )
    star = outputs.star()

    def build_report(name: str, attribute: str, filters: dict[str, str]) -> DataFrame:
        report = build_measure_report(
            star, ["dim_date.experience_year", attribute], filters
        )
        return report.withColumnRenamed(report.columns[1], "member").select(
            lit(name).alias("report"), "*"
        )

    reports = run_concurrently(
        spark,
        *(
            partial(build_report, name, *spec)
            for name, spec in _DEFAULT_REPORTS.items()
        ),
    )
    return reduce(DataFrame.unionByName, reports)


def dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sessions: Sequence[dashboard.Session] = _DEFAULT_SESSIONS,
) -> DataFrame:
    """Write the panels and quality log, build the dashboard tables from them, and return each session's payer table."""
    outputs = Outputs.at(spark, output_dir)
    harmonize.harmonize_filings(outputs, Tables(spark, data_dir)["plan_filings"])
    session_tasks = [partial(dashboard.serve, outputs, session) for session in sessions]
    _, *tables = run_concurrently(
        spark, partial(dashboard.publish_overview, outputs), *session_tasks
    )
    labelled = (
        payers.select(lit(session.name).alias("session"), "*")
        for session, payers in zip(sessions, tables)
    )
    return reduce(DataFrame.unionByName, labelled).orderBy("session", "position")


def source_provenance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a refresh and return the lineage from each workbook and payment table to the published rows and metrics.

    Also publishes dashboard tables for the model inputs with their sources, and the claim value derivation with its
    caveat.
    """
    outputs = Outputs.at(spark, output_dir)
    refresh.refresh(outputs, refresh.Inputs.from_folder(Tables(spark, data_dir)))
    dashboard.publish_provenance(outputs)
    return outputs.read("dashboard_sources")


def plan_year_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panels as of the start of the latest plan year, then reload that year with its late-arriving files.

    The reload is idempotent and runs twice to simulate a retry. Returns a per-year summary of the resulting panels.
    """
    lines = Tables(spark, data_dir).raw_lines()
    outputs = Outputs.at(spark, output_dir)
    latest_year = panels.get_latest_plan_year(lines)
    harmonize.publish_panels(outputs, lines.filter(year("received_at") < latest_year))
    if latest_year is not None:
        for _ in range(2):
            incremental.reload_plan_year(outputs, lines, latest_year)
    return incremental.summarize_stored_years(outputs).withColumn(
        "reloaded", col("plan_year") == latest_year
    )


def dim_payer_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payer dimension for prior years and merge in the latest year, preserving existing surrogate keys.

    The merge is idempotent and runs twice to simulate a retry. Returns each payer version with its merge action.
    """
    outputs = Outputs.at(spark, output_dir)
    issuers = materialize(Tables(spark, data_dir).issuer_names())
    latest_year = lit(panels.get_latest_plan_year(issuers))
    outputs.write(
        "payer_history",
        dimensions.payer_history(issuers.filter(issuers.plan_year < latest_year)),
    )
    for _ in range(2):
        incremental.merge_payer_year(
            outputs, issuers.filter(issuers.plan_year == latest_year)
        )
    merged_year = latest_year - EXPERIENCE_LAG_YEARS
    merge_action = (
        when(col("valid_from_year") == merged_year, "inserted")
        .when(col("closed_in_year") == merged_year, "closed")
        .otherwise("kept")
    )
    return outputs.read("payer_history").select(
        *dimensions.PAYER_COLUMNS, merge_action.alias("merge_action")
    )


def _publish_claim_value(tables: Tables, outputs: Outputs) -> None:
    totals = materialize(
        pricing.compute_feed_totals(pricing.usable_payments(tables.payments()))
    )
    price.publish_claim_value(outputs, pricing.build_claim_value_document(totals))
