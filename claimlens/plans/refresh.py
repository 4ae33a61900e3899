"""Full refresh pipeline: harmonize, price, analyze and model. Each stage publishes one release for later stages."""

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from claimlens import storage
from claimlens.functions.sql import double, aggregate_by, text
from claimlens.operators.facts import STAR_TABLES
from claimlens.parameters import CLAIM_VALUE, STANDARD_CASE, ReportCase
from claimlens.plans.analyze import analyze
from claimlens.plans.harmonize import harmonize_filings, harmonize_workbooks
from claimlens.plans.model import model
from claimlens.plans.outputs import Outputs
from claimlens.plans.price import price, load_published_assumptions
from claimlens.sources.folder import InputFolder

_PANELS = ("plan_panel", "issuer_panel")
_PROGRESS_DIR = "progress"
_MARKER_PATTERN = re.compile(r"(?P<run>\d+)\.(?P<stage>\w+)\.(?P<event>\w+)")


@dataclass(frozen=True)
class Inputs:
    """Inputs to a refresh. Pass filings either as ``workbooks`` with a ``column_map``, or as a ``filings`` table."""

    payments: Mapping[str, DataFrame]
    taxonomy: DataFrame
    workbooks: DataFrame | None = None
    column_map: DataFrame | None = None
    filings: DataFrame | None = None
    provider: ReportCase = STANDARD_CASE

    def __post_init__(self) -> None:
        if (self.filings is None) == (
            self.workbooks is None or self.column_map is None
        ):
            raise ValueError("Give either filings, or workbooks with a column map")

    @classmethod
    def from_folder(
        cls, folder: InputFolder, provider: ReportCase = STANDARD_CASE
    ) -> "Inputs":
        """Load inputs from a folder, falling back to its ``plan_filings`` table if it has no workbooks."""
        make_inputs = partial(
            cls, folder.payments(), folder.taxonomy(), provider=provider
        )
        if folder.has_workbooks():
            return make_inputs(
                workbooks=folder.workbooks(), column_map=folder.column_map()
            )
        return make_inputs(filings=folder["plan_filings"])


@dataclass(frozen=True)
class Stage:
    """A refresh stage, with its required output datasets and their upstream dependencies."""

    run: Callable[[Outputs, Inputs], object]
    publishes: tuple[str, ...]
    reads: tuple[str, ...] = ()
    values_provider: bool = False


class StageFailed(RuntimeError):
    """Raised when a refresh fails at ``stage``. Earlier stages remain complete."""

    def __init__(self, stage: str):
        super().__init__(f"The refresh stopped in stage '{stage}'")
        self.stage = stage


def _harmonize(outputs: Outputs, inputs: Inputs) -> None:
    if inputs.filings is None:
        harmonize_workbooks(outputs, inputs.workbooks, inputs.column_map)
    else:
        harmonize_filings(outputs, inputs.filings)


STAGES = {
    "harmonize": Stage(_harmonize, (*_PANELS, "quality_log")),
    "price": Stage(
        lambda outputs, inputs: price(outputs, inputs.payments),
        ("claim_value_derivation",),
    ),
    "analyze": Stage(
        lambda outputs, inputs: analyze(outputs, inputs.taxonomy, inputs.provider),
        (
            "national_funnel",
            "reason_mix",
            "issuer_scorecard",
            "state_summary",
            "recovery_model",
            "priorities",
            "sensitivity",
            "calibration",
            "headline_metrics",
        ),
        reads=_PANELS,
        values_provider=True,
    ),
    "model": Stage(
        lambda outputs, inputs: model(outputs, inputs.taxonomy),
        (*STAR_TABLES, "key_check"),
        _PANELS,
    ),
}


def refresh(
    outputs: Outputs,
    inputs: Inputs,
    resume: bool = False,
    stop_after: str | None = None,
) -> None:
    """Run the stages in order through ``stop_after``, raising :class:`StageFailed` on the first failure.

    With ``resume``, skip stages that an earlier run completed in the same folder for the same provider.
    """
    names = list(STAGES)
    requested_stages = names[: names.index(stop_after) + 1] if stop_after else names
    completed_stages = get_completed_stages(outputs, inputs.provider) if resume else {}
    run_number = 1 + max(
        (number for number, _, _ in _read_progress_markers(outputs)), default=0
    )
    for name in requested_stages[len(completed_stages) :]:
        marker_prefix = outputs.path(f"{_PROGRESS_DIR}/{run_number:06d}.{name}")
        storage.touch(outputs.spark, f"{marker_prefix}.started")
        storage.touch(
            outputs.spark, f"{marker_prefix}.{_case_event_name(inputs.provider)}"
        )
        try:
            STAGES[name].run(outputs, inputs)
        except Exception as error:
            raise StageFailed(name) from error
        storage.touch(outputs.spark, f"{marker_prefix}.finished")


def get_completed_stages(
    outputs: Outputs, provider: ReportCase | None = None
) -> dict[str, int]:
    """Return the run number of each completed stage, stopping at the first stage that must be rerun.

    A stage is complete if its latest attempt finished, no upstream stage has run since, and its datasets are fully
    written and newer than any reloaded year. If ``provider`` is given, a stage that valued another one must be rerun.
    """
    markers = _read_progress_markers(outputs)
    completed = {}
    for name, stage in STAGES.items():
        last_run = max(
            (run for run, stage_name, _ in markers if stage_name == name), default=0
        )
        is_current = (last_run, name, "finished") in markers and last_run >= max(
            completed.values(), default=0
        )
        is_same_case = (
            not (provider and stage.values_provider)
            or (last_run, name, _case_event_name(provider)) in markers
        )
        has_outputs = all(map(outputs.has, stage.publishes))
        if not (is_current and is_same_case and has_outputs) or outputs.is_outdated(
            stage.publishes, stage.reads
        ):
            break
        completed[name] = last_run
    return completed


def count_published_rows(outputs: Outputs, datasets: Sequence[str]) -> DataFrame:
    """Return the stage, run number and row count for each of ``datasets`` published by a completed stage."""
    counts = [
        aggregate_by(
            outputs.read(dataset),
            output_name=text(dataset),
            stage=text(name),
            built_in_run=str(run_number),
            row_count="count(*)",
        )
        for name, run_number in get_completed_stages(outputs).items()
        for dataset in STAGES[name].publishes
        if dataset in datasets
    ]
    return reduce(DataFrame.unionByName, counts)


def summarize_refresh(outputs: Outputs) -> DataFrame:
    """Return a one-row summary of a completed refresh, built from its published datasets."""
    outputs = outputs.pinned()
    rejected = (
        outputs.read("rejected_workbooks")
        if outputs.has("rejected_workbooks")
        else outputs.spark.range(0)
    )
    denial_rows = (
        outputs.read("key_check")
        .filter("foreign_key = 'reason_key'")
        .select("fact_rows")
    )
    claim_value = next(
        a.base
        for a in load_published_assumptions(outputs)
        if a.name == CLAIM_VALUE.name
    )
    # headline_metrics is empty when there are no plan lines; a global aggregate still yields one row of defaults.
    headline = aggregate_by(
        outputs.read("headline_metrics"),
        plan_lines="coalesce(max(data_vintage.plan_lines), 0)",
        issuer_years="coalesce(max(data_vintage.issuer_years), 0)",
        claim_value=f"coalesce(max(assumptions.{CLAIM_VALUE.name}.value), {double(claim_value)})",
        basis_year="max(latest_year.experience_year)",
        denial_rate="max(latest_year.denial_rate)",
        total_opportunity="coalesce(max(provider_opportunity.total_opportunity), 0D)",
        calibration_status="coalesce(max(calibration.status), 'FAIL')",
    )
    return headline.select(
        rejected.selectExpr("count(*)").scalar().alias("rejected_files"),
        "plan_lines",
        "issuer_years",
        denial_rows.scalar().alias("fact_denial_rows"),
        "claim_value",
        "basis_year",
        "denial_rate",
        "total_opportunity",
        "calibration_status",
    )


def _case_event_name(provider: ReportCase) -> str:
    case_key = int(provider.annual_claims), sorted(
        (name, float(value)) for name, value in provider.assumed.items()
    )
    return f"case_{hashlib.sha256(repr(case_key).encode()).hexdigest()[:16]}"


def _read_progress_markers(outputs: Outputs) -> set[tuple[int, str, str]]:
    """Return ``(run, stage, event)`` for every marker file in the progress directory."""
    matches = map(
        _MARKER_PATTERN.fullmatch,
        storage.list_names(outputs.spark, outputs.path(_PROGRESS_DIR)),
    )
    return {
        (int(match["run"]), match["stage"], match["event"])
        for match in matches
        if match
    }
