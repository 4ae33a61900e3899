"""Tests that quality metrics observed during the panel write match those from a separate scan."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from claimlens.fields import MEASURES
from claimlens.operators import panels, quality
from claimlens.operators.tallies import PanelMetrics
from claimlens.plans import harmonize
from claimlens.plans.outputs import Outputs
from claimlens.queries.inputs import Tables
from claimlens.queries.sql import definition
from tests import builders, executed
from tests.comparing import assert_matches_sql, assert_same_rows

FINDING_COUNT_COLUMNS = ("dq_id", "plan_year", "field", "severity", "rows_affected")


@pytest.mark.parametrize(
    "tables", ["small_tables", "awkward_tables", "tables_without_filings"]
)
def test_quality_log_is_correct_without_rescanning_cells(
    spark, request, tables, tmp_path, monkeypatch
):
    monkeypatch.delattr(quality, "cell_census")
    folder = request.getfixturevalue(tables)
    outputs = Outputs(spark, str(tmp_path))
    harmonize.harmonize_filings(outputs, Tables(spark, folder)["plan_filings"])
    assert_matches_sql(
        outputs.read("quality_log").select(*FINDING_COUNT_COLUMNS),
        definition("finding_counts"),
        folder,
    )


def test_task_retry_does_not_double_count_metrics(spark, small_tables, tmp_path):
    def fail_first_attempt(batches, marker_dir=str(tmp_path)):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            Path(marker_dir, f"failed-{task_context.partitionId()}").touch()
            raise OSError("made-up failure")

    lines_df = Tables(spark, small_tables).raw_lines()
    metrics = PanelMetrics(
        panels.plan_panel(
            lines_df.repartition(2, "line_id").mapInArrow(
                fail_first_attempt, lines_df.schema
            )
        )
    )
    Outputs(spark, str(tmp_path)).write("plan_panel", metrics.plans)
    assert len(list(tmp_path.glob("failed-*"))) == 2
    assert metrics.line_totals().first().plan_lines == lines_df.count()
    observed_df = metrics.cell_census()
    scanned_df = (
        quality.cell_census(lines_df)
        .select(observed_df.columns)
        .filter(" + ".join(observed_df.columns[2:]) + " > 0")
    )
    assert_same_rows(observed_df.collect(), scanned_df.collect())


def test_cell_counts_include_measures_without_anomalies(spark):
    valid_cells = dict.fromkeys(MEASURES, "1,200")
    edge_cases = (
        {**valid_cells, "den_other": cell}
        for cell in (" 1e3", "-1", " ** ", "junk", None)
    )
    rows = builders.filings(
        {**valid_cells, "plan_year": 2025}, valid_cells, *edge_cases
    )
    cell_counts = quality.cell_census(
        builders.make_dataframe(spark, "plan_filings", rows)
    ).collect()
    count_cols = ("plan_lines", *quality.CELL_CLASSES)
    actual = {
        row[:2]: {column: row[column] for column in count_cols if row[column]}
        for row in cell_counts
    }
    anomaly_counts = dict.fromkeys(
        ("negative", "suppressed_small_cell", "unparseable", "absent"), 1
    )
    assert actual == {
        **{
            (year, field): {"plan_lines": n, "counted": n}
            for year, n in ((2025, 1), (2026, 6))
            for field in MEASURES
        },
        (2026, "den_other"): {"plan_lines": 6, "counted": 2, **anomaly_counts},
    }


def test_falls_back_to_scan_when_plan_years_exceed_metrics_capacity(spark, tmp_path):
    cells = {"den_other": "**", "den_administrative": "-1"}
    rows = builders.filings(*({"plan_year": 1900 + n, **cells} for n in range(130)))
    outputs = Outputs(spark, str(tmp_path))
    harmonize.harmonize_filings(
        outputs, builders.make_dataframe(spark, "plan_filings", rows)
    )
    finding_counts = dict(
        outputs.read("quality_log").groupBy("dq_id").count().collect()
    )
    assert finding_counts == {"DQ-001": 130, "DQ-002": 130, "DQ-009": 1}


def test_metrics_handle_any_year_without_string_concatenation(spark):
    years = (-7, 0, 2026, 2**31 - 1)
    cells = {"den_other": "*", "den_administrative": "-1"}
    rows = builders.filings(*({"plan_year": year, **cells} for year in years))
    metrics = PanelMetrics(
        panels.plan_panel(builders.make_dataframe(spark, "plan_filings", rows))
    )
    (metrics_node,) = (
        node
        for node in executed.collect_physical_operators(metrics.plans)
        if node.nodeName() == "CollectMetrics"
    )
    assert "concat" not in metrics_node.simpleString(1000)
    expected = [
        (year, *counts)
        for year in years
        for counts in (("den_other", 1, 0), ("den_administrative", 0, 1))
    ]
    assert_same_rows(
        metrics.cell_census()
        .select("plan_year", "field", "not_available", "negative")
        .collect(),
        expected,
    )
