"""Formats and declared schemas of all published datasets, and the versioned output directory that stores them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimlens import storage
from claimlens.fields import FLAGS, ISSUER_METRICS, MEASURES, REASONS, TEXT_FIELDS
from claimlens.operators.facts import (
    BUCKET_KEY,
    BUCKETED_TABLE_NAMES,
    CLAIM_MEASURES,
    STAR_TABLES,
    StarSchema,
)
from claimlens.operators.funnel import MODEL_RATES, STAGES
from claimlens.operators.priorities import PRIORITY_COLUMNS
from claimlens.operators.valuation import CALIBRATION_COLUMNS, MODEL_COLUMNS
from claimlens.parallel import run_concurrently
from claimlens.parameters import ASSUMPTIONS, CARE_SETTINGS
from claimlens.sources.buckets import BucketedDataset
from claimlens.sources.formats import Dataset
from claimlens.sources.releases import ReleaseStore, resolve_latest_partitions
from claimlens.sources.tables import FINDING_SCHEMA, columns_ddl


def _double_columns_ddl(names, **type_overrides: str) -> str:
    """Return DDL for the columns, typed as double unless listed in ``type_overrides``."""
    return ", ".join(f"{name} {type_overrides.get(name, 'double')}" for name in names)


_CALIBRATION_SCHEMA = _double_columns_ddl(CALIBRATION_COLUMNS, status="string")
_PER_SETTING_STRUCT = (
    f"struct<{_double_columns_ddl(setting.name for setting in CARE_SETTINGS)}>"
)
_PAYER_SCHEMA = (
    "payer_key bigint, issuer_id bigint, issuer_name string, state string, valid_from_year int, valid_to_year int, "
    "is_current boolean"
)

_PLAN_SCHEMA = """
    plan_key bigint, plan_id string, issuer_id bigint, plan_type string, metal_level string, product_type string,
    state string"""

_DENIALS_SCHEMA = "date_key int, plan_key bigint, reason_key bigint, geo_key bigint, denials double, reason_reconciles boolean"

_DERIVATION_SCHEMA = """
    setting string, source_table string, source_rows bigint, observed_units double, unit string, uplift double,
    medicare_allowed_per_unit double, units_per_claim double, medicare_allowed_per_claim double,
    commercial_multiplier double, commercial_allowed_per_claim double, claim_mix_share double,
    weighted_contribution double"""

_PLAN_PANEL_SCHEMA = f"""
    line_id bigint, file_id bigint, row_num int, plan_year int, experience_year int, schema_generation string,
    issuer_id bigint, {columns_ddl(TEXT_FIELDS, "string")}, {_double_columns_ddl(MEASURES)},
    issuer_claims_resubmitted_total double, plan_claims_resubmitted_total double, plan_denials_classified double,
    reason_reconciles boolean, denial_rate double, denial_rate_in double, denial_rate_out double,
    {columns_ddl(FLAGS, "string")}"""

_ISSUER_PANEL_SCHEMA = f"""
    plan_year int, issuer_id bigint, experience_year int, schema_generation string, issuer_name string, state string,
    {_double_columns_ddl(ISSUER_METRICS)}, plan_count bigint, plan_claims_received double, plan_claims_denied double,
    {_double_columns_ddl(REASONS)}, denial_rate double, appeal_rate double, internal_overturn_rate double,
    external_overturn_rate double"""

_CLAIM_VALUE_SCHEMA = f"""
    claim_value double, claim_value_low double, claim_value_high double, unit_values {_PER_SETTING_STRUCT},
    source_rows struct<{columns_ddl((setting.name for setting in CARE_SETTINGS), "bigint")}>, distinct_source_rows bigint,
    parameters struct<
        {columns_ddl(("units_per_claim", "commercial_multiplier", "claim_mix_share", "uplift"), _PER_SETTING_STRUCT)}>"""

_HEADLINE_SCHEMA = f"""
    data_vintage struct<
        first_experience_year int, last_experience_year int, plan_lines bigint, issuer_years bigint, issuers bigint,
        plans bigint, states bigint>,
    national_all_years struct<
        claims_received double, claims_denied double, denial_rate double, appeal_rate double, overturn_rate double,
        denials_never_appealed double, share_never_appealed double>,
    resubmission_pooled struct<
        reporting_years array<int>, claims_resubmitted double, denied_in_reporting_years double,
        resubmission_rate double>,
    latest_year struct<experience_year int, {_double_columns_ddl(MODEL_RATES)}>,
    reason_mix struct<
        unclassified_share double, basis_plan_years bigint,
        top_classified array<struct<denial_reason string, share_of_denials double>>>,
    rate_basis struct<
        basis_year int, model_rates struct<{_double_columns_ddl(MODEL_RATES)}>,
        pooled_rates_for_contrast struct<denial_rate double, appeal_rate double, overturn_rate double>>,
    provider_opportunity struct<
        annual_claims bigint, write_off_share double, annual_denials double, recovery_blanket double,
        recovery_selective double, prevention_value double, total_opportunity double,
        categories_appeal_positive bigint, categories_total bigint, prevention_to_appeal_ratio double,
        wave1_opportunity double, wave1_root_causes array<string>>,
    sensitivity struct<range_low double, range_high double, most_sensitive_assumption string>,
    calibration struct<{_CALIBRATION_SCHEMA}>,
    assumptions struct<
        {columns_ddl((a.name for a in ASSUMPTIONS), "struct<value double, low double, high double, source string>")}>"""

DATASETS = {
    "sheet_rows": Dataset(
        "parquet",
        "file_id bigint, row_num int, plan_year int, sheet_name string, cells array<string>",
    ),
    "rejected_workbooks": Dataset(
        "csv",
        "file_id bigint, file_name string, plan_year int, status string, reason string",
    ),
    "row_reconciliation": Dataset(
        "csv",
        """file_id bigint, plan_year int, schema_generation string, source_rows bigint, rows_after_footer_drop bigint,
        unmapped_source_columns bigint, unmapped_list string""",
    ),
    "plan_panel": Dataset("parquet", _PLAN_PANEL_SCHEMA, partition_by=("plan_year",)),
    "issuer_panel": Dataset(
        "parquet", _ISSUER_PANEL_SCHEMA, partition_by=("plan_year",)
    ),
    "quality_log": Dataset("csv", FINDING_SCHEMA),
    "findings_export": Dataset("csv", FINDING_SCHEMA),
    "audit": Dataset(
        "csv",
        "check_name string, rows_checked bigint, violations bigint, status string",
    ),
    "vintage_sketches": Dataset(
        "parquet",
        "plan_year int, state string, plan_lines bigint, issuer_sketch binary, plan_sketch binary",
    ),
    "priced_lines": Dataset(
        "parquet",
        "file_id bigint, line_num int, setting string, volume double, dollars double",
    ),
    "quarantined_payment_lines": Dataset(
        "parquet",
        "file_id bigint, line_num int, setting string, status string, line_text string",
    ),
    "payment_reconciliation": Dataset(
        "csv", "source_table string, source_rows bigint, kept_rows bigint"
    ),
    "claim_value_derivation": Dataset("csv", _DERIVATION_SCHEMA),
    "claim_value": Dataset("json", _CLAIM_VALUE_SCHEMA),
    "national_funnel": Dataset(
        "csv",
        f"""experience_year int, issuers bigint, claims_received double, claims_denied double,
        claims_resubmitted double, internal_appeals_filed double, internal_appeals_overturned double,
        external_appeals_filed double, external_appeals_overturned double, {_double_columns_ddl(MODEL_RATES)},
        external_overturn_rate double, denials_never_appealed double, share_denials_never_appealed double""",
    ),
    "reason_mix": Dataset(
        "csv",
        """denial_reason string, denials_observed double, share_of_denials double, basis_plan_years bigint,
        root_cause string, owner string, x12_carc_examples string, preventability double, appealability double,
        effort_hours double""",
    ),
    "issuer_scorecard": Dataset(
        "csv",
        """issuer_id bigint, experience_year int, issuer_name string, state string, plan_count bigint,
        issuer_claims_received_total double, issuer_claims_denied_total double, issuer_internal_appeals_filed double,
        denial_rate double, appeal_rate double, internal_overturn_rate double, external_overturn_rate double,
        pct_denial_rate double, pct_appeal_rate double, pct_overturn_rate double, excess_denial_rate double,
        excess_denials_vs_median double, appeal_target_score double""",
    ),
    "state_summary": Dataset(
        "csv",
        """state string, experience_year int, issuers bigint, claims_received double, claims_denied double,
        appeals_filed double, appeals_overturned double, denial_rate double, appeal_rate double,
        overturn_rate double""",
    ),
    "recovery_model": Dataset(
        "csv",
        f"""denial_reason string, root_cause string, owner string, x12_carc_examples string, share_of_denials double,
        {_double_columns_ddl(MODEL_COLUMNS, appeal_recommended="boolean")}""",
    ),
    "priorities": Dataset(
        "csv",
        "root_cause string, owner string, "
        + _double_columns_ddl(
            PRIORITY_COLUMNS, appeal_recommended="boolean", rank="int", wave="string"
        ),
    ),
    "sensitivity": Dataset(
        "csv",
        """assumption string, scenario string, assumed_value double, total_opportunity double, pct_change double,
        max_swing double""",
    ),
    "calibration": Dataset("csv", _CALIBRATION_SCHEMA),
    "headline_metrics": Dataset("json", _HEADLINE_SCHEMA),
    "refused_scenarios": Dataset(
        "parquet", "scenario_id bigint, provider_id bigint, status string"
    ),
    "what_if_answers": Dataset(
        "parquet",
        """scenario_id bigint, provider_id bigint, annual_claims bigint, claim_value double, basis_year int,
        total_opportunity double, calibration_status string, top_root_cause string""",
    ),
    "claim_ledger": Dataset(
        "parquet",
        """claim_id bigint, provider_id bigint, issuer_id bigint, experience_year int, denied_on date,
        filed_reason string, denial_reason string, root_cause string, owner string, allowed_amount double,
        denied_amount double, resubmissions bigint, appeals bigint, outcome string, recovered_amount double,
        recovered_on date""",
    ),
    "monthly_denials": Dataset(
        "parquet",
        """provider_id bigint, denied_month date, root_cause string, owner string, claims bigint, denied_amount double,
        recovered_amount double""",
    ),
    "refused_decisions": Dataset(
        "parquet",
        "remit_id bigint, claim_id bigint, posted_at timestamp_ntz, step string, reason string",
    ),
    "unknown_adjustment_codes": Dataset("csv", "code string, adjustments bigint"),
    "provider_inputs": Dataset(
        "parquet", "provider_id bigint, input string, value double, source string"
    ),
    "dashboard_payers": Dataset(
        "csv",
        """issuer_id bigint, min_claims bigint, position bigint, issuer_name string, state string, plan_count bigint,
        claims_received double, claims_denied double, denial_rate_pct double, appeal_rate_pct double,
        overturn_pct double, median_denial_rate_pct double, median_overturn_pct double, priority_target boolean,
        findings_shown bigint""",
    ),
    "dashboard_findings": Dataset("csv", FINDING_SCHEMA),
    "dashboard_trend": Dataset(
        "csv",
        f"""experience_year int, issuers bigint, {_double_columns_ddl(STAGES.values())},
        {_double_columns_ddl(f"{rate}_pct" for rate in MODEL_RATES)}""",
    ),
    "dashboard_states": Dataset(
        "csv",
        """state string, issuers bigint, claims_received double, claims_denied double, denial_rate_pct double,
        appeal_rate_pct double, overturn_rate_pct double""",
    ),
    "dashboard_reconciliation": Dataset(
        "csv", "plan_year string, plan_lines bigint, reconciling bigint, pct double"
    ),
    "dashboard_sources": Dataset(
        "csv",
        """source_kind string, source_id string, plan_year int, schema_generation string, status string,
        source_rows bigint, kept_rows bigint, reconciling_rows bigint, unmapped_source_columns bigint,
        unmapped_list string, fact_denial_rows bigint, issuer_years bigint, claims_received double,
        claims_denied double""",
    ),
    "dashboard_inputs": Dataset(
        "csv", "input string, value double, kind string, source string"
    ),
    "dashboard_claim_value": Dataset("csv", f"{_DERIVATION_SCHEMA}, caveat string"),
    "dim_date": Dataset(
        "csv",
        "date_key int, experience_year int, plan_year_file int, is_latest boolean",
    ),
    "dim_payer": Dataset("csv", _PAYER_SCHEMA),
    "payer_history": Dataset(
        "parquet", f"{_PAYER_SCHEMA}, last_seen_year int, closed_in_year int"
    ),
    "dim_plan": Dataset("csv", _PLAN_SCHEMA),
    "dim_geography": Dataset("csv", "geo_key bigint, state string"),
    "dim_denial_reason": Dataset(
        "csv",
        """reason_key bigint, denial_reason_code string, denial_reason_label string, rcm_root_cause string,
        rcm_stage string, accountable_owner string, x12_carc_examples string, preventability double,
        appealability double, effort_hours_per_appeal double""",
    ),
    "fact_claims_summary": Dataset(
        "csv",
        f"date_key int, payer_key bigint, geo_key bigint, plan_count bigint, {_double_columns_ddl(CLAIM_MEASURES)}",
    ),
    "fact_denials": Dataset("csv", _DENIALS_SCHEMA),
    "bucketed_plans": BucketedDataset(
        "parquet", f"{_PLAN_SCHEMA}, plan_salt int", bucket_by=BUCKET_KEY
    ),
    "bucketed_denials": BucketedDataset(
        "parquet", f"{_DENIALS_SCHEMA}, plan_salt int", ("date_key",), BUCKET_KEY
    ),
    "key_check": Dataset(
        "csv",
        """fact_table string, foreign_key string, dimension_table string, fact_rows bigint, orphan_rows bigint,
        status string""",
    ),
}

# These datasets are updated from their previous version, so they read as empty before the first write.
_EMPTY_IF_MISSING = ("quality_log", "payer_history")


@dataclass(frozen=True)
class Outputs:
    """An output directory where ``DATASETS`` are published in atomic releases and never overwritten in place.

    Reads use the latest releases unless ``pinned_to`` is set. If ``draft`` is set, writes go to that draft release.
    """

    spark: SparkSession
    root: str
    pinned_to: tuple[str, ...] | None = None
    draft: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Outputs":
        """Return the outputs at ``root``, defaulting to a new directory in the cluster's shared scratch storage."""
        return cls(spark, root or storage.new_scratch_dir(spark, "outputs"))

    @property
    def releases(self) -> ReleaseStore:
        """The store holding this directory's full release history."""
        return ReleaseStore(self.spark, f"{self.root}/releases")

    def pinned(self) -> "Outputs":
        """Return a snapshot that ignores later releases. Use it for consistent reads across tables."""
        return replace(self, pinned_to=self._visible())

    def before(self, name: str) -> "Outputs":
        """Return a snapshot from just before the dataset was last published."""
        visible_releases = self._visible()
        release_id = self.releases.holder(name, visible_releases)
        return replace(
            self,
            pinned_to=(
                visible_releases[visible_releases.index(release_id) + 1 :]
                if release_id
                else ()
            ),
            draft=None,
        )

    @contextmanager
    def release(self) -> Iterator["Outputs"]:
        """Commit all of the block's writes on exit, or none if it fails. Nested blocks share the outer release.

        The block reads its own writes, and sees all other tables as of the time it started.
        """
        if self.draft:
            yield self
        else:
            draft = self.releases.begin()
            yield replace(self, pinned_to=(draft, *self._visible()), draft=draft)
            self.releases.commit(draft)

    def path(self, name: str) -> str:
        """Return the path of a dataset's latest files. Data in no release, like a streaming table, is at the root."""
        release_id = (
            self.releases.holder(name, self._visible()) if name in DATASETS else None
        )
        return (
            self.releases.path(release_id, name)
            if release_id
            else f"{self.root}/{name}"
        )

    def folders(self, name: str) -> list[str]:
        """Return a dataset's current directories: its :meth:`path`, or one per partition after :meth:`amend`."""
        partitions_by_dir = self._amended_partitions(name)
        if partitions_by_dir is None:
            return [self.path(name)]
        return [
            f"{directory}/{partition}"
            for directory, partitions in partitions_by_dir.items()
            for partition in partitions
        ]

    def has(self, name: str) -> bool:
        """Return whether the dataset has a committed write."""
        return storage.is_write_committed(self.spark, self.path(name))

    def published_together(self, *names: str) -> bool:
        """Return whether the current versions of the datasets all come from the same release."""
        visible_releases = self._visible()
        release_ids = {self.releases.holder(name, visible_releases) for name in names}
        return len(release_ids) == 1 and None not in release_ids

    def is_outdated(self, names: Sequence[str], sources: Sequence[str]) -> bool:
        """Return whether any of the ``sources`` was published or amended after any of the named datasets."""
        visible_releases = self._visible()
        latest_source_release = max(
            filter(
                None,
                (self.releases.holder(source, visible_releases) for source in sources),
            ),
            default=None,
        )
        return bool(latest_source_release) and any(
            (self.releases.holder(name, visible_releases) or "") < latest_source_release
            for name in names
        )

    def read(self, name: str) -> DataFrame:
        """Read the dataset with its declared schema. The returned DataFrame is unaffected by later releases."""
        dataset = DATASETS[name]
        partitions_by_dir = self._amended_partitions(name)
        if partitions_by_dir is not None:
            return dataset.read_partitions(self.spark, partitions_by_dir)
        return (dataset.read_if_present if name in _EMPTY_IF_MISSING else dataset.read)(
            self.spark, self.path(name)
        )

    def write(self, name: str, df: DataFrame, **layout_options: int) -> None:
        """Publish a new version of the dataset. For a bucketed dataset, pass the bucket count as ``buckets``."""
        with self.release() as release:
            DATASETS[name].write(
                df, self.releases.path(release.draft, name), **layout_options
            )

    def amend(self, name: str, df: DataFrame) -> None:
        """Publish new versions of the partitions present in ``df``. Other partitions are neither read nor copied."""
        if not _supports_partition_overwrite(DATASETS[name]):
            raise ValueError(f"{name} can only be published whole")
        with self.release() as release:
            release.write(name, df)
            self.releases.mark_amendment(release.draft, name)

    def write_all(self, /, **dfs: DataFrame) -> None:
        """Publish several datasets atomically."""
        with self.release() as release:
            run_concurrently(
                self.spark,
                *(partial(release.write, name, df) for name, df in dfs.items()),
            )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Publish the dataset and read it back from storage."""
        with self.release() as release:
            release.write(name, df)
            return release.read(name)

    def star(self) -> StarSchema:
        """Read the seven star schema tables from one snapshot, plus the bucketed copies if published with them."""
        snapshot = self.pinned()
        bucketed_names = (
            BUCKETED_TABLE_NAMES.values()
            if snapshot.published_together(
                *BUCKETED_TABLE_NAMES, *BUCKETED_TABLE_NAMES.values()
            )
            else ()
        )
        return {name: snapshot.read(name) for name in (*STAR_TABLES, *bucketed_names)}

    def register_views(self) -> None:
        """Register every published dataset as a temp view of the same name, all from one snapshot."""
        snapshot = self.pinned()
        for name in filter(snapshot.has, DATASETS):
            snapshot.read(name).createOrReplaceTempView(name)

    def _visible(self) -> tuple[str, ...]:
        return self.releases.committed() if self.pinned_to is None else self.pinned_to

    def _amended_partitions(self, name: str) -> dict[str, list[str]] | None:
        """Return the current partitions grouped by directory, or None if the dataset is in a single directory."""
        if not _supports_partition_overwrite(DATASETS[name]):
            return None
        amendment_paths, base_path = self.releases.lineage(name, self._visible())
        return (
            resolve_latest_partitions(
                self.spark, [*amendment_paths, base_path or f"{self.root}/{name}"]
            )
            if amendment_paths
            else None
        )


def _supports_partition_overwrite(dataset: Dataset) -> bool:
    return len(dataset.partition_by) == 1 and not isinstance(dataset, BucketedDataset)
