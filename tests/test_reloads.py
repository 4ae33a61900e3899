"""Tests for reloading a single plan year as a release that amends the panels. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from claimlens import cli
from claimlens.functions import cells
from claimlens.functions.sql import with_columns
from claimlens.operators import panels
from claimlens.plans import harmonize, price, refresh
from claimlens.plans.incremental import (
    reload_plan_year,
    reload_workbooks,
    summarize_stored_years,
)
from claimlens.plans.outputs import DATASETS, Outputs
from claimlens.queries.inputs import Tables
from claimlens.settings import TemporaryDefaults
from claimlens.sources.formats import Dataset
from claimlens.sources.tables import table_path
from tests import builders, executed
from tests.comparing import assert_same_rows


def lines(spark, *years):
    """Build one plan line per given year, each with a distinct issuer."""
    rows = builders.filings(
        *({"plan_year": year, "issuer_id": n} for n, year in enumerate(years))
    )
    return panels.plan_lines(builders.make_dataframe(spark, "plan_filings", rows))


def sizes(summary_df):
    return {
        row.plan_year: (row.plan_lines, row.issuer_years)
        for row in summary_df.collect()
    }


@pytest.fixture
def outputs(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path / "100% of years"))
    harmonize.publish_panels(outputs, lines(spark, 2025, 2026))
    return outputs


def test_reload_updates_panels_atomically_with_snapshot_isolation(
    spark, outputs, monkeypatch
):
    snapshot_df = summarize_stored_years(outputs)
    original_write = Dataset.write

    def fail_on_issuer_panel(dataset, df, path):
        if dataset is DATASETS["issuer_panel"]:
            raise OSError("made-up failure")
        original_write(dataset, df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Dataset, "write", fail_on_issuer_panel)
        reload_plan_year(outputs, lines(spark, 2026, 2026), 2026)
    assert sizes(summarize_stored_years(outputs)) == {2025: (1, 1), 2026: (1, 1)}

    reload_plan_year(outputs, lines(spark, 2026, 2026), 2026)
    assert sizes(summarize_stored_years(outputs)) == {2025: (1, 1), 2026: (2, 2)}
    assert (
        sizes(snapshot_df)
        == sizes(summarize_stored_years(outputs.before("plan_panel")))
        == {2025: (1, 1), 2026: (1, 1)}
    )
    assert executed.count_files_read(
        outputs.read("plan_panel").filter("plan_year = 2025"), "plan_panel"
    ) == [0, 1]


def test_concurrent_reloads_of_different_years_are_both_applied(spark, outputs):
    with outputs.release() as release_a, outputs.release() as release_b:
        reload_plan_year(release_a, lines(spark, 2025, 2025), 2025)
        reload_plan_year(release_b, lines(spark, 2027, 2027, 2027), 2027)
    assert sizes(summarize_stored_years(outputs)) == {
        2025: (2, 2),
        2026: (1, 1),
        2027: (3, 3),
    }


def test_release_is_superseded_only_when_it_has_no_current_partitions(
    spark, outputs, capsys
):
    for year in (2026, 2026, 2024):
        reload_plan_year(outputs, lines(spark, 2026, 2026), year)
    # 2024 has no lines, so reloading it did not create a release.
    second_reload, first_reload, full_load = (
        f"{outputs.releases.root}/{name}" for name in outputs.releases.committed()
    )
    assert outputs.releases.superseded() == [first_reload]
    cli.main(["tables", outputs.root])
    assert capsys.readouterr().out.splitlines()[:2] == [
        f"plan_panel\t{second_reload}/plan_panel/plan_year=2026",
        f"plan_panel\t{full_load}/plan_panel/plan_year=2025",
    ]

    harmonize.publish_panels(outputs, lines(spark, 2024))
    assert sizes(summarize_stored_years(outputs)) == {2024: (1, 1)}
    assert outputs.releases.superseded() == [full_load, first_reload, second_reload]


def test_amend_accepts_tables_outside_releases_and_rejects_unpartitioned_tables(
    spark, tmp_path
):
    def make_issuers_df(*rows):
        return builders.make_dataframe(spark, "plan_year int, issuer_id bigint", rows)

    outputs = Outputs(spark, str(tmp_path))
    DATASETS["issuer_panel"].write(
        make_issuers_df((2025, 1), (2026, 2)), outputs.path("issuer_panel")
    )
    outputs.amend("issuer_panel", make_issuers_df((2026, 3)))
    assert dict(
        outputs.read("issuer_panel").select("plan_year", "issuer_id").collect()
    ) == {2025: 1, 2026: 3}
    assert (
        Path(outputs.folders("issuer_panel")[1])
        == tmp_path / "issuer_panel" / "plan_year=2025"
    )
    for name in ("dim_plan", "bucketed_denials"):
        with pytest.raises(ValueError, match="whole"):
            outputs.amend(name, make_issuers_df())


def test_resume_after_reload_reruns_only_analyze_and_model_stages(
    spark, awkward_tables, tmp_path
):
    tables = Tables(spark, awkward_tables)
    outputs = Outputs(spark, str(tmp_path))
    inputs = refresh.Inputs(
        tables.payments(), tables.taxonomy(), filings=lines(spark, 2025)
    )
    refresh.refresh(outputs, inputs)
    reload_plan_year(outputs, lines(spark, 2026, 2026), 2026)
    refresh.refresh(outputs, inputs, resume=True)
    assert refresh.get_completed_stages(outputs) == {
        "harmonize": 1,
        "price": 1,
        "analyze": 2,
        "model": 2,
    }
    assert dict(
        outputs.read("national_funnel").select("experience_year", "issuers").collect()
    ) == {2023: 1, 2024: 2}
    assert outputs.read("fact_claims_summary").count() == 3


def test_reload_updates_quality_log_and_preserves_unrelated_findings(spark, tmp_path):
    prior_year_line = {"plan_year": 2025, "den_other": "*"}
    invalid_line = {
        "plan_claims_received_total": "200",
        "plan_claims_denied_total": "300",
        "den_other": "-1",
    }
    corrected_filings = builders.filings(
        prior_year_line,
        {"plan_id": "A", "den_other": "**"},
        {"plan_id": "A"},
        {"plan_id": None},
    )
    input_dir = str(tmp_path / "in")
    outputs = Outputs(spark, str(tmp_path / "out"))
    builders.make_dataframe(spark, "plan_filings", corrected_filings).write.parquet(
        table_path(input_dir, "plan_filings")
    )
    harmonize.harmonize_filings(
        outputs,
        builders.make_dataframe(
            spark, "plan_filings", builders.filings(prior_year_line, invalid_line)
        ),
    )
    price.upsert_price_scope_finding(
        outputs, builders.make_dataframe(spark, "outpatient_payments", [])
    )

    def collect_findings():
        return sorted(
            map(
                tuple,
                outputs.read("quality_log")
                .select("dq_id", "plan_year", "rows_affected")
                .collect(),
            )
        )

    assert {("DQ-002", "2026", 1), ("DQ-007", "all", 1)} < set(collect_findings())
    for _ in range(2):
        cli.main(["reload", input_dir, outputs.root, "--year", "2026"])
        assert collect_findings() == [
            ("DQ-001", "2025", 1),
            ("DQ-001", "2026", 1),
            ("DQ-004", "2026", 1),
            ("DQ-008", "all", 2),
            ("DQ-009", "all", 3),
            ("DQ-010", "n/a", 0),
        ]
    with pytest.raises(SystemExit, match="nothing was changed"):
        cli.main(["reload", input_dir, outputs.root, "--year", "2024"])


def test_incremental_workbook_reload_matches_full_load(spark, small_tables, tmp_path):
    tables = Tables(spark, small_tables)
    workbooks = tables.workbooks()
    column_map = tables.column_map()
    full_load, amended = (
        Outputs(spark, str(tmp_path / name)) for name in ("whole", "amended")
    )
    harmonize.harmonize_workbooks(full_load, workbooks, column_map)
    year, late_file_id = (
        full_load.read("plan_panel")
        .selectExpr("max(struct(plan_year, file_id))")
        .first()[0]
    )
    # Truncate one file for the initial load; the complete file arrives in a later reload.
    truncated_df = with_columns(
        workbooks,
        file_bytes=f"IF(file_id = {late_file_id}, substring(file_bytes, 1, 99), file_bytes)",
    )
    harmonize.harmonize_workbooks(amended, truncated_df, column_map)
    assert (
        amended.read("rejected_workbooks").filter(f"file_id = {late_file_id}").count()
        == 1
    )

    assert not reload_workbooks(
        amended, truncated_df.filter(f"file_id = {late_file_id}"), column_map, year
    )
    assert reload_workbooks(amended, workbooks, column_map, year)
    assert len(amended.releases.committed()) == 2
    for name in (
        "plan_panel",
        "issuer_panel",
        "quality_log",
        "row_reconciliation",
        "rejected_workbooks",
    ):
        assert_same_rows(amended.read(name).collect(), full_load.read(name).collect())


def test_reload_parallelizes_year_from_single_input_partition(spark, outputs):
    filings_df = spark.range(160_000, numPartitions=8).selectExpr(
        "id AS line_id",
        "int(2019 + id div 20000) AS plan_year",
        "id div 100 AS issuer_id",
        "string(id) AS plan_id",
    )
    reload_plan_year(outputs, filings_df.to(lines(spark).schema), 2026)
    file_names_df = (
        outputs.read("plan_panel")
        .filter("plan_year = 2026")
        .selectExpr("input_file_name() AS file")
    )
    rows_per_file = [
        size for _, size in file_names_df.groupBy("file").count().collect()
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 10_000


def test_plan_panel_matches_cell_parsing_expressions(spark):
    markers = [
        f"{pad}{marker}"
        for group in cells.SUPPRESSION_MARKERS.values()
        for marker in group
        for pad in ("", "\xa0")
    ]
    raw_values = [
        *markers,
        None,
        "0",
        "-0",
        "1,200.5",
        " $7",
        "-1",
        "-2",
        "-6",
        "-0.5",
        "1e999",
        "2f",
        "****",
        "junk",
    ]
    filings_df = builders.make_dataframe(
        spark,
        "plan_filings",
        builders.filings(*({"den_other": cell} for cell in raw_values)),
    )
    expected_df = filings_df.selectExpr(
        "line_id", cells.parse_count("den_other"), cells.parse_flag("den_other")
    )
    actual_df = panels.plan_panel(filings_df).select(
        "line_id", "den_other", "den_other_flag"
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("years", [5, 30])
def test_partitioned_write_uses_concurrent_writers_and_restores_session_config(
    spark, tmp_path, years
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"

    def assert_concurrent_writers(batches):
        assert int(TaskContext.get().getLocalProperty(config_key) or 0) >= 5
        yield from batches

    issuers = spark.range(300, numPartitions=1).selectExpr(
        f"int(2000 + id % {years}) AS plan_year", "id AS issuer_id"
    )
    stored_df = Outputs(spark, str(tmp_path)).store(
        "issuer_panel", issuers.mapInArrow(assert_concurrent_writers, issuers.schema)
    )
    assert_same_rows(stored_df.select(issuers.columns).collect(), issuers.collect())
    assert spark.conf.get(config_key, None) is None


def test_temporary_defaults_span_overlapping_contexts_without_overriding_session_config(
    spark, configure
):
    configure({"made.up.own": "kept"})
    defaults = TemporaryDefaults({"made.up.own": "1", "made.up.other": "2"})
    first_context = defaults.applied(spark)
    first_context.__enter__()
    with defaults.applied(spark):
        first_context.__exit__(None, None, None)
        assert (spark.conf.get("made.up.own"), spark.conf.get("made.up.other")) == (
            "kept",
            "2",
        )
    assert (spark.conf.get("made.up.own"), spark.conf.get("made.up.other", None)) == (
        "kept",
        None,
    )
