"""Queries that build or profile the plan and issuer panels."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.fields import FLAGS
from claimlens.operators import panels, quality, sketches
from claimlens.plans.harmonize import publish_plan_panel
from claimlens.plans.outputs import Outputs
from claimlens.queries.inputs import Tables


def plan_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the plan panel and return the stored table without ``file_id``, ``row_num`` or the flag columns."""
    panel = publish_plan_panel(
        Outputs.at(spark, output_dir), Tables(spark, data_dir).raw_lines()
    )
    return panel.drop("file_id", "row_num", *FLAGS)


def issuer_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the issuer panel, deduplicated to one row per issuer and year, and return the stored table."""
    issuers = panels.build_issuer_panel_from_filings(
        Tables(spark, data_dir).raw_lines()
    )
    return Outputs.at(spark, output_dir).store("issuer_panel", issuers)


def duplicate_plan_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate lines into one row per plan and year, summing their counts."""
    return panels.merge_duplicate_plans(Tables(spark, data_dir).reconciled_lines())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each column in the plan and issuer panels."""
    lines = Tables(spark, data_dir).counted_lines().drop("source_file", "received_at")
    plan_profile = quality.column_profile(lines, "plan")
    return plan_profile.unionByName(
        quality.column_profile(panels.issuer_panel(lines), "issuer")
    )


def data_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the years, lines, issuers, plans and states covered by the filings."""
    return quality.data_vintage(Tables(spark, data_dir).lines())


def approx_vintage_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sketches per year and state, and estimate distinct issuer and plan counts from the sketches alone."""
    vintage_sketches = sketches.build_vintage_sketches(Tables(spark, data_dir).lines())
    return sketches.estimate_distinct_counts(
        Outputs.at(spark, output_dir).store("vintage_sketches", vintage_sketches)
    )
