"""Data quality metrics observed while the plan panel is written, avoiding a second scan.

Spark aggregates observed metrics across a job's tasks. In the final stage it counts each partition once, from the
successful attempt, so counts stay exact under retries and speculative execution. This doesn't hold upstream of a
shuffle, where recomputing lost output double-counts, so only observe a DataFrame immediately before writing it.
"""

from collections import defaultdict
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from claimlens.fields import MEASURES
from claimlens.functions.cells import FLAG_TYPES
from claimlens.functions.rates import sum_or_zero
from claimlens.functions.sql import with_columns, alias_exprs
from claimlens.operators import quality
from claimlens.operators.panels import cell_kind_expr

# Observations don't support grouping, so counts by year and cell kind use a frequent-items sketch. Its capacity is
# several times the number of items this many plan years can produce, so nothing is evicted and the counts are exact.
MAX_TALLIED_YEARS = 100

# Observed expressions run on every row without codegen, so they take precomputed codes covering three measures each:
# the plan year, followed by one digit per measure holding the 1-based index of its cell kind, or 0 if unflagged.
_MEASURE_GROUPS = {
    f"_cells{index}": measures for index, measures in enumerate(batched(MEASURES, 3))
}
_ENCODING_BASE = len(FLAG_TYPES) + 1

_LINE_TOTALS = {
    "plan_lines": "count(*)",
    "unreconciled": f"count_if({quality.IS_UNRECONCILED})",
    "impossible": f"count_if({quality.IS_IMPOSSIBLE})",
    "summed": sum_or_zero("issuer_claims_received_total"),
}


class PanelMetrics:
    """Observed metrics for a plan panel. Write the ``plans`` attribute once before reading the metrics."""

    def __init__(self, plans: DataFrame, years: int = MAX_TALLIED_YEARS) -> None:
        self._observation = Observation()
        self._years = years
        capacities = {
            name: 2 * years * _ENCODING_BASE ** len(measures)
            for name, measures in _MEASURE_GROUPS.items()
        }
        sketches = {
            name: f"approx_top_k({name}, {capacity}, {2 * capacity})"
            for name, capacity in capacities.items()
        }
        metrics = {
            **_LINE_TOTALS,
            "plan_years": "approx_count_distinct(plan_year)",
            **sketches,
        }
        encoded = with_columns(
            plans,
            **{
                name: _encode_cell_kinds_expr(measures)
                for name, measures in _MEASURE_GROUPS.items()
            },
        )
        self.plans = encoded.observe(
            self._observation, *map(expr, alias_exprs(metrics))
        ).drop(*_MEASURE_GROUPS)

    def line_totals(self) -> DataFrame:
        """Return one row of total, unreconciled and impossible line counts, plus issuer claims ``summed`` over all lines."""
        metrics = self._observation.get
        return self.plans.sparkSession.createDataFrame(
            pa.table({name: [metrics[name]] for name in _LINE_TOTALS})
        )

    def cell_census(self) -> DataFrame | None:
        """Count each marker type and negative cells per plan year and ``field``. Return None above the year limit."""
        metrics = self._observation.get
        counts = defaultdict(lambda: dict.fromkeys(FLAG_TYPES, 0))
        if metrics["plan_years"] > self._years:
            return None
        for name, measures in _MEASURE_GROUPS.items():
            for code, line_count in metrics[name] or ():
                for index, measure in enumerate(measures):
                    if code is not None and (
                        digit := code // _ENCODING_BASE**index % _ENCODING_BASE
                    ):
                        counts[code // _ENCODING_BASE ** len(measures), measure][
                            FLAG_TYPES[digit - 1]
                        ] += line_count
        schema = pa.schema(
            {
                "plan_year": pa.int32(),
                "field": pa.string(),
                **dict.fromkeys(FLAG_TYPES, pa.int64()),
            }
        )
        rows = [
            {"plan_year": year, "field": field, **flag_counts}
            for (year, field), flag_counts in counts.items()
        ]
        return self.plans.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, schema)
        )


def _encode_cell_kinds_expr(measures: tuple[str, ...]) -> str:
    digits = (
        f"coalesce({cell_kind_expr(measure)} + 1, 0) * {_ENCODING_BASE**index}"
        for index, measure in enumerate(measures)
    )
    return f"plan_year * {_ENCODING_BASE ** len(measures)}L + {' + '.join(digits)}"
