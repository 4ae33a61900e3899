"""Queries for unit prices and the blended claim value derived from them."""

from pyspark.sql import DataFrame, SparkSession

from claimlens.functions.sql import double
from claimlens.operators import pricing, sketches
from claimlens.parameters import CARE_SETTINGS, CLAIM_VALUE
from claimlens.plans.outputs import Outputs
from claimlens.plans.price import price, publish_claim_value
from claimlens.queries.inputs import Tables
from claimlens.storage import materialize


def claim_value_derivation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the quality log with prior findings, run the pricing stage, and return the claim value derivation."""
    tables = Tables(spark, data_dir)
    outputs = Outputs.at(spark, output_dir)
    outputs.write("quality_log", tables["prior_findings"])
    price(outputs, tables.payments())
    return outputs.read("claim_value_derivation").select(
        "setting",
        "source_rows",
        "observed_units",
        "medicare_allowed_per_unit",
        "commercial_allowed_per_claim",
        "claim_mix_share",
        "weighted_contribution",
    )


def claim_value_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the claim value as JSON and read it back, falling back to the defaults if none can be derived."""
    outputs = Outputs.at(spark, output_dir)
    document = pricing.build_claim_value_document(
        materialize(pricing.compute_feed_totals(_load_usable_payments(spark, data_dir)))
    )
    publish_claim_value(outputs, document)
    if outputs.has("claim_value") and not outputs.read("claim_value").isEmpty():
        document = outputs.read("claim_value")
    return document.selectExpr(
        f"coalesce(claim_value, {double(CLAIM_VALUE.base)}) AS claim_value",
        f"coalesce(claim_value_low, {double(CLAIM_VALUE.low)}) AS claim_value_low",
        f"coalesce(claim_value_high, {double(CLAIM_VALUE.high)}) AS claim_value_high",
        *(
            f"unit_values.{setting.name} AS unit_{setting.name}"
            for setting in CARE_SETTINGS
        ),
        "distinct_source_rows",
        "claim_value IS NOT NULL AS derived",
    )


def dq_price_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outpatient price coverage: the number of priced rows and procedure groups, and their mean price."""
    return pricing.compute_price_scope(
        Tables(spark, data_dir).payment_table("outpatient_procedural")
    )


def service_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each care setting's unit price by diagnosis group, procedure group or specialty."""
    return pricing.compute_service_unit_prices(_load_usable_payments(spark, data_dir))


def state_claim_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blended claim value from each state's prices, and its ratio to the national value."""
    return pricing.state_claim_values(_load_usable_payments(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume-weighted unit price quantiles per care setting, to show how representative the mean is."""
    return sketches.price_quantiles(_load_usable_payments(spark, data_dir))


def _load_usable_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.usable_payments(Tables(spark, data_dir).payments())
