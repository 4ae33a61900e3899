"""Evaluate what-if requests against a published *basis*: the yearly funnel, the reason mix and the claim value.

These small datasets hold everything a valuation needs from the filings and payments. Each is tagged with a fingerprint
of its source files, and is recomputed only when that fingerprint changes.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from claimlens import __version__, storage
from claimlens.fields import PAYMENT_FEEDS
from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.operators import (
    funnel,
    panels,
    pricing,
    priorities,
    reasons,
    scenarios,
    valuation,
)
from claimlens.parallel import run_concurrently
from claimlens.parameters import (
    CARE_SETTINGS,
    CLAIM_VALUE,
    CLAIM_VALUE_BOUNDS,
    RECONCILE_TOLERANCE,
)
from claimlens.plans.harmonize import loaded
from claimlens.plans.outputs import Outputs
from claimlens.plans.price import load_published_assumptions
from claimlens.sources.fingerprints import compute_fingerprints
from claimlens.sources.folder import WORKBOOK_FILES, InputFolder
from claimlens.storage import materialize_summary, temporary_table

# Maps each basis dataset to the inputs it is computed from.
BASIS_DEPENDENCIES = {
    "national_funnel": ("filings",),
    "reason_mix": ("filings", "taxonomy"),
    "claim_value": ("payments",),
}

# Changing the package version or business rules invalidates the basis, just as changing its input files does.
_RULES_FINGERPRINT = repr(
    (__version__, RECONCILE_TOLERANCE, CARE_SETTINGS, CLAIM_VALUE_BOUNDS)
)

_CASE_COLUMNS = [
    "scenario_id",
    "provider_id",
    "annual_claims",
    "claim_value",
    "basis_year",
    "calibration_status",
]


def update_basis(
    outputs: Outputs, inputs: InputFolder, filings: InputFolder | None = None
) -> list[str]:
    """Recompute the stale basis datasets, publish them in one release and return their names.

    Filings may be in a separate folder. As in a refresh, workbooks take precedence over a ``plan_filings`` table. If
    nothing has changed, files are listed but not read. A file that arrives mid-run is picked up by the next call.
    """
    filings = filings or inputs
    filing_sources = (
        (WORKBOOK_FILES, "filing_workbooks")
        if filings.has_workbooks()
        else ("plan_filings",)
    )
    source_paths = {
        "filings": filings.locations(*filing_sources) + inputs.locations("column_map"),
        "taxonomy": inputs.locations("reason_taxonomy"),
        "payments": inputs.locations(*(feed.table for feed in PAYMENT_FEEDS.values())),
    }
    fingerprints = compute_fingerprints(outputs.spark, source_paths)
    markers = {
        name: _fingerprint_marker_name([fingerprints[source] for source in sources])
        for name, sources in BASIS_DEPENDENCIES.items()
    }

    with outputs.release() as release:

        def publish(name: str, df: DataFrame) -> None:
            release.write(name, df)
            storage.touch(outputs.spark, f"{release.path(name)}/{markers[name]}")

        def publish_filing_datasets(names: list[str]) -> None:
            with _load_plan_lines(filings, inputs.column_map()) as lines:
                datasets = {
                    "national_funnel": funnel.build_funnel(
                        panels.build_issuer_years_from_filings(lines)
                    ),
                    "reason_mix": reasons.reason_mix(
                        panels.with_reason_counts(lines), inputs.taxonomy()
                    ),
                }
                run_concurrently(
                    outputs.spark,
                    *(partial(publish, name, datasets[name]) for name in names),
                )

        stale = [
            name
            for name in BASIS_DEPENDENCIES
            if not storage.exists(
                outputs.spark, f"{release.path(name)}/{markers[name]}"
            )
        ]
        if stale_filing_datasets := [
            name for name in stale if "filings" in BASIS_DEPENDENCIES[name]
        ]:
            publish_filing_datasets(stale_filing_datasets)
        if "claim_value" in stale:
            totals = materialize_summary(
                pricing.compute_feed_totals(
                    pricing.union_payment_tables(inputs.payments())
                )
            )
            publish(
                "claim_value",
                pricing.build_claim_value_document(totals).filter(
                    "claim_value IS NOT NULL"
                ),
            )
    return stale


def answer(outputs: Outputs, requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Deduplicate, validate and evaluate requests, publish the results and rejections, and return the stored results.

    The basis may come from :func:`update_basis` or from a refresh; no filings or payments are read. The published claim
    value and its bounds override the defaults, including during validation. The result is empty if there is no basis
    year. Earlier results remain readable in their own release.
    """
    with outputs.release() as release:
        assumptions = load_published_assumptions(release)
        validated = scenarios.validate_scenarios(
            scenarios.deduplicate_scenarios(requests), providers, assumptions
        )
        with temporary_table(validated, outputs.spark) as staged:
            cases = scenarios.repartition_cases(
                scenarios.filter_accepted(staged), "scenario_id"
            )
            rates = funnel.get_latest_rates(release.read("national_funnel"))
            basis = with_columns(
                valuation.with_calibration(valuation.rate_basis(cases, rates)),
                claim_value=CLAIM_VALUE.name,
                basis_year="rate_basis_year",
                calibration_status="status",
            )
            causes = priorities.prioritize(
                valuation.recovery_model(basis, release.read("reason_mix")),
                _CASE_COLUMNS,
            )
            results = aggregate_by(
                causes,
                _CASE_COLUMNS,
                total_opportunity="sum(total_opportunity)",
                top_root_cause="min_by(root_cause, rank)",
            )
            release.write_all(
                what_if_answers=results,
                refused_scenarios=staged.filter("status <> 'ok'"),
            )
        return release.read("what_if_answers")


@contextmanager
def _load_plan_lines(
    filings: InputFolder, column_map: DataFrame
) -> Iterator[DataFrame]:
    if filings.has_workbooks():
        with loaded(filings.workbooks(), column_map, filings.spark) as load:
            yield load.lines
    else:
        yield panels.plan_lines(filings["plan_filings"])


def _fingerprint_marker_name(fingerprints: list[str]) -> str:
    """Return the name of the empty marker file stored with a dataset. The leading underscore makes readers skip it."""
    return f"_from-{hashlib.sha256(repr((fingerprints, _RULES_FINGERPRINT)).encode()).hexdigest()[:32]}"
