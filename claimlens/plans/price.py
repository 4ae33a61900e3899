"""Pricing stage: derive the claim value from payment data and publish it with its derivation and scope finding."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from claimlens.operators import findings, pricing
from claimlens.operators.payment_lines import parse_payment_lines
from claimlens.parallel import run_concurrently, ensure_min_partitions
from claimlens.parameters import ASSUMPTIONS, Assumptions, with_claim_value
from claimlens.plans.outputs import Outputs
from claimlens.storage import materialize_summary, temporary_table


def price(outputs: Outputs, payments: Mapping[str, DataFrame]) -> None:
    """Derive the claim value from the payment tables, keyed by care setting, and publish it with its derivation."""
    with outputs.release() as release:

        def publish_derivation() -> None:
            totals = materialize_summary(
                pricing.compute_feed_totals(pricing.union_payment_tables(payments))
            )
            run_concurrently(
                outputs.spark,
                lambda: release.write(
                    "payment_reconciliation", pricing.payment_reconciliation(totals)
                ),
                lambda: release.write(
                    "claim_value_derivation", pricing.claim_value_derivation(totals)
                ),
                lambda: publish_claim_value(
                    release, pricing.build_claim_value_document(totals)
                ),
            )

        outpatient = payments["outpatient_procedural"]
        run_concurrently(
            outputs.spark,
            publish_derivation,
            lambda: upsert_price_scope_finding(release, outpatient),
        )


def publish_claim_value(outputs: Outputs, document: DataFrame) -> None:
    """Publish the document if its claim value is non-null. Otherwise truncate any existing one to avoid stale reads."""
    valid_document = document.filter("claim_value IS NOT NULL")
    if outputs.has("claim_value") or not valid_document.isEmpty():
        outputs.write("claim_value", valid_document)


def load_published_assumptions(
    outputs: Outputs, assumptions: Assumptions = ASSUMPTIONS
) -> Assumptions:
    """Return the assumptions with the published claim value and bounds applied, or unchanged if none is published."""
    document = (
        outputs.read("claim_value").first() if outputs.has("claim_value") else None
    )
    if document is None:
        return assumptions
    return with_claim_value(
        document.claim_value,
        document.claim_value_low,
        document.claim_value_high,
        assumptions,
    )


def upsert_price_scope_finding(outputs: Outputs, outpatient: DataFrame) -> None:
    """Upsert the outpatient price scope finding into the quality log.

    The log is created if it doesn't exist, and is left unchanged if the write fails.
    """
    finding = materialize_summary(
        findings.build_price_scope_finding(pricing.compute_price_scope(outpatient))
    )
    outputs.write("quality_log", findings.upsert(outputs.read("quality_log"), finding))


def ingest_payment_lines(outputs: Outputs, lines: DataFrame) -> DataFrame:
    """Parse raw CSV lines, publish the valid ones and quarantine the rest. Return the union of both stored datasets."""
    with temporary_table(
        parse_payment_lines(ensure_min_partitions(lines, "struct(file_id, line_num)")),
        outputs.spark,
    ) as parsed:
        outputs.write_all(
            priced_lines=parsed.filter("status = 'ok'"),
            quarantined_payment_lines=parsed.filter("status <> 'ok'"),
        )
    priced_lines = outputs.read("priced_lines").selectExpr("*", "'ok' AS status")
    return outputs.read("quarantined_payment_lines").unionByName(
        priced_lines, allowMissingColumns=True
    )
