"""Shared views over the input tables. All are lazily evaluated and parse only the columns they reference."""

from pyspark.sql import DataFrame

from claimlens.fields import ENROLLMENT_MEASURES, ISSUER_MEASURES
from claimlens.operators import funnel, panels, reasons, scenarios
from claimlens.parallel import ensure_min_partitions
from claimlens.sources.folder import InputFolder


class Tables(InputFolder):
    """A folder of input tables, with the views that several queries share."""

    def raw_lines(self, latest: bool = False) -> DataFrame:
        """Return raw plan lines, optionally for the latest year only."""
        lines = panels.plan_lines(self["plan_filings"])
        return panels.filter_latest_year(lines) if latest else lines

    def lines(self, latest: bool = False) -> DataFrame:
        """Return plan lines with their period and normalized attributes, optionally for the latest year only."""
        return panels.with_normalized_attributes(self.raw_lines(latest))

    def rated_lines(self) -> DataFrame:
        """Return plan lines with plan-level claim counts and denial rates."""
        return panels.with_plan_counts(self.lines())

    def reconciled_lines(self) -> DataFrame:
        """Return plan lines with claim counts, denial rates and denial reason counts."""
        return panels.with_reason_counts(self.lines())

    def counted_lines(self) -> DataFrame:
        """Return the plan panel without its flag columns."""
        lines = panels.with_normalized_attributes(
            ensure_min_partitions(self.raw_lines(), "line_id div 1024")
        )
        lines_with_counts = panels.with_reason_counts(
            lines, also=(*ISSUER_MEASURES, *ENROLLMENT_MEASURES)
        )
        return panels.with_network_totals(lines_with_counts, "issuer")

    def issuers(self, latest: bool = False) -> DataFrame:
        """Return one row per issuer and year, optionally for the latest year only."""
        return panels.build_issuer_years_from_filings(self.raw_lines(latest))

    def issuer_names(self) -> DataFrame:
        """Return the name and state for each issuer-year, without reading any measure columns."""
        return panels.get_issuers_from_filings(self.raw_lines())

    def issuers_with_plans(self, latest: bool = False) -> DataFrame:
        """Return issuer-years with their plan counts."""
        return panels.with_plan_count(self.issuers(latest), self.lines(latest))

    def rates(self) -> DataFrame:
        """Return the latest year's national rates."""
        return funnel.get_latest_rates(funnel.build_funnel(self.issuers(latest=True)))

    def mix(self) -> DataFrame:
        """Return the national denial reason mix."""
        return reasons.reason_mix(self.reconciled_lines(), self.taxonomy())

    def screened_scenarios(self) -> DataFrame:
        """Return deduplicated what-if requests with their validation status."""
        return scenarios.validate_scenarios(
            scenarios.deduplicate_scenarios(self["provider_scenarios"]),
            self["provider_profiles"],
        )
