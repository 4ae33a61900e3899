"""Streaming aggregation of unit prices over the three payment feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimlens.operators import pricing
from claimlens.plans.outputs import Outputs
from claimlens.sources.formats import Dataset
from claimlens.streaming import runtime

_UNIT_PRICES = Dataset(
    "parquet",
    "setting string, source_rows bigint, observed_units double, total_amount double, unit_value double",
)


def start_unit_prices(
    feeds: Mapping[str, DataFrame], outputs: Outputs, every: str | None = None
) -> StreamingQuery:
    """Publish the unit price per setting after each micro-batch. State holds dollar and unit totals, not averages."""
    subtotals_df = pricing.compute_price_subtotals(pricing.usable_payments(feeds))
    return runtime.publish_each_batch(
        subtotals_df, outputs, "unit_prices", _UNIT_PRICES, every, pricing.unit_values
    )


def read_current_unit_prices(outputs: Outputs) -> DataFrame:
    """Read the latest unit price snapshot."""
    return runtime.open_snapshot_store(outputs, "unit_prices", _UNIT_PRICES).read()
