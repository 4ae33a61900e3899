"""Streaming valuation of what-if scenario requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlens.operators import funnel, scenarios, valuation
from claimlens.plans.outputs import Outputs
from claimlens.sources.formats import Dataset
from claimlens.storage import temporary_table
from claimlens.streaming import runtime

_TABLE_NAME = "scenario_answers"
_SCENARIO_RESULTS = Dataset(
    "parquet",
    """scenario_id bigint, provider_id bigint, annual_claims bigint, total_opportunity double,
    categories_appeal_positive bigint, denial_loss_pct_of_revenue double, calibration_status string""",
)


def start_scenario_valuation(
    requests: DataFrame,
    providers: DataFrame,
    outputs: Outputs,
    every: str | None = None,
) -> StreamingQuery:
    """Evaluate each accepted request once, using the funnel and reason mix published in ``outputs`` at that time.

    Requests are deduplicated by scenario id. The state holds every id seen, so a resubmitted request never produces a
    second result, however late it arrives.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(batch_df, outputs.spark) as staged_df:
            pinned_outputs = outputs.pinned()
            cases_df = scenarios.repartition_cases(
                scenarios.filter_accepted(
                    scenarios.validate_scenarios(staged_df, providers)
                ),
                "scenario_id",
            )
            rate_basis_df = valuation.rate_basis(
                cases_df,
                funnel.get_latest_rates(pinned_outputs.read("national_funnel")),
            )
            keys = ["scenario_id", "provider_id", "annual_claims"]
            results_df = valuation.case_totals(
                rate_basis_df, pinned_outputs.read("reason_mix"), keys
            )
            runtime.append_batch(
                results_df, batch_id, outputs.path(_TABLE_NAME), _SCENARIO_RESULTS
            )

    return (
        runtime.build_stream_writer(
            scenarios.deduplicate_scenarios(requests), outputs, _TABLE_NAME, every
        )
        .foreachBatch(process_batch)
        .start()
    )


def read_scenario_results(outputs: Outputs) -> DataFrame:
    """Read all scenario results written so far."""
    return _SCENARIO_RESULTS.read_if_present(outputs.spark, outputs.path(_TABLE_NAME))
