"""Registry of streaming jobs by name, each reading from an input directory.

Files land in subdirectories named after their table, such as ``plan_filings/``; XLSX files land in ``workbooks/``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlens.fields import PAYMENT_FEEDS
from claimlens.plans.outputs import Outputs
from claimlens.sources.folder import WORKBOOK_FILES, InputFolder
from claimlens.streaming import corrections, filings, payments, scenarios, workbooks
from claimlens.streaming.runtime import read_file_stream


def _read_landing_stream(inputs: InputFolder, table: str) -> DataFrame:
    return read_file_stream(inputs.spark, inputs.path(table), table)


def _start_workbook_ingest(
    inputs: InputFolder, outputs: Outputs, every: str | None = None
) -> list[StreamingQuery]:
    return [
        workbooks.start_workbook_ingest(
            inputs.path(WORKBOOK_FILES), inputs.column_map(), outputs, every
        )
    ]


def _start_panel_ingest(
    inputs: InputFolder, outputs: Outputs, every: str | None = None
) -> list[StreamingQuery]:
    return filings.start_panel_ingest(
        _read_landing_stream(inputs, "plan_filings"), outputs, every
    )


def _start_funnel(
    inputs: InputFolder, outputs: Outputs, every: str | None = None
) -> list[StreamingQuery]:
    return [
        filings.start_funnel(
            _read_landing_stream(inputs, "plan_filings"), outputs, every
        )
    ]


def _start_plan_corrections(
    inputs: InputFolder, outputs: Outputs, every: str | None = None
) -> list[StreamingQuery]:
    return [
        corrections.start_plan_corrections(
            _read_landing_stream(inputs, "plan_filings"), outputs, every
        )
    ]


def _start_quality_monitor(
    inputs: InputFolder, outputs: Outputs, every: str | None = None
) -> list[StreamingQuery]:
    return [
        filings.start_quality_monitor(
            _read_landing_stream(inputs, "plan_filings"), outputs, every
        )
    ]


def _start_unit_prices(
    inputs: InputFolder, outputs: Outputs, every: str | None = None
) -> list[StreamingQuery]:
    payment_streams = {
        setting: _read_landing_stream(inputs, feed.table)
        for setting, feed in PAYMENT_FEEDS.items()
    }
    return [payments.start_unit_prices(payment_streams, outputs, every)]


def _start_scenario_valuation(
    inputs: InputFolder, outputs: Outputs, every: str | None = None
) -> list[StreamingQuery]:
    scenarios_df = _read_landing_stream(inputs, "provider_scenarios")
    return [
        scenarios.start_scenario_valuation(
            scenarios_df, inputs["provider_profiles"], outputs, every
        )
    ]


STREAMS = {
    "workbook_ingest": _start_workbook_ingest,
    "panel_ingest": _start_panel_ingest,
    "funnel": _start_funnel,
    "plan_corrections": _start_plan_corrections,
    "quality_monitor": _start_quality_monitor,
    "unit_prices": _start_unit_prices,
    "scenario_valuation": _start_scenario_valuation,
}
