"""Test pipeline runs, reruns, resumes and reloads, using realistic input files with synthetic data."""

import json
from dataclasses import replace
from types import SimpleNamespace

import pytest

from claimlens import cli
from claimlens.fields import FLAGS
from claimlens.operators import panels
from claimlens.operators.facts import STAR_TABLES
from claimlens.parameters import (
    ASSUMPTIONS,
    STANDARD_CASE,
    ReportCase,
    with_base_values,
)
from claimlens.plans import harmonize, incremental, refresh
from claimlens.plans.outputs import DATASETS, Outputs
from claimlens.queries.catalog import QUERIES
from claimlens.queries.sql import definition
from tests import builders
from tests.comparing import assert_matches_sql, assert_same_rows

FILING_ROW = {
    "State": "AA",
    "Issuer_ID": 1,
    "Plan_ID": "P",
    "Issuer_Claims_Received_In_Network": 100_000,
    "Issuer_Claims_Denied_In_Network": 20_000,
    "Issuer_Claims_Resubmitted_In_Network": 7_000,
    "Issuer_Internal_Appeals_Filed": 50,
    "Issuer_Number_Internal_Appeals_Overturned": 20,
    "Plan_Number_Claims_Denied_In_Network": 100,
    "Plan_Number_Claims_Denied_Referral_Required": 40,
    "Plan_Number_Claims_Denied_Other": 60,
}
PAYMENT_FILES = {
    "inpatient_payments.csv": "Tot_Dschrgs,Avg_Tot_Pymt_Amt\n10,10000\n30,20000\n5,\n",
    "outpatient_payments.csv": "APC_Cd,CAPC_Srvcs,Avg_Mdcr_Alowd_Amt\n5072,10,5000\n5073,,\n",
    "physician_payments.csv": "Tot_Srvcs,Tot_Mdcr_Alowd_Amt\n100,4000\n",
}


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def published(outputs):
    return {
        name: sorted(map(repr, outputs.read(name).collect()))
        for name in DATASETS
        if outputs.has(name)
    }


def test_refresh_runs_end_to_end_and_is_idempotent(spark, tmp_path, capsys):
    source, target = tmp_path / "in", tmp_path / "out"
    (source / "workbooks").mkdir(parents=True)
    (source / "workbooks" / "filing_py2026.xlsx").write_bytes(
        builders.make_workbook({"Ind QHP": list(zip(*FILING_ROW.items()))})
    )
    for name, content in PAYMENT_FILES.items():
        (source / name).write_text(content)
    command = [
        "refresh",
        str(source),
        str(target),
        "--claims",
        "100000",
        "--assume",
        "appeal_cost_per_hour=80",
    ]
    cli.main(command)
    assert "PASS" in capsys.readouterr().out

    (metrics,) = [
        json.loads(path.read_text())
        for path in target.glob("releases/*/headline_metrics/*.json")
    ]
    claim_value = (
        17500 * 2.1 * 0.02
        + 5000 * 1.4 * 2.6 * 0.015
        + 40 * 1.9 * 3 * 2.6 * 0.3
        + 40 * 2.3 * 1.4 * 0.665
    )
    assert len(metrics) == 10
    assert metrics["assumptions"]["avg_allowed_amount_per_claim"]["value"] == round(
        claim_value, 2
    )
    assert metrics["provider_opportunity"]["annual_denials"] == pytest.approx(20_000)
    assert "null" not in json.dumps(metrics)

    outputs = Outputs(spark, str(target))
    referrals = (
        outputs.read("recovery_model")
        .filter("denial_reason = 'den_referral_required'")
        .first()
    )
    assert referrals.appeal_cost == pytest.approx(80 * referrals.appeal_gap)

    first_run = published(outputs)
    cli.main(command)
    assert published(outputs) == first_run

    mtimes_before = get_file_mtimes(target)
    cli.main([*command, "--resume"])
    assert get_file_mtimes(target) == mtimes_before

    outputs.register_views()
    owners_sql = "SELECT accountable_owner, denials FROM fact_denials JOIN dim_denial_reason USING (reason_key)"
    assert_same_rows(
        spark.sql(owners_sql).collect(),
        [("Patient Access", 40.0), ("Revenue Integrity", 60.0)],
    )
    assert spark.sql("SELECT * FROM quality_log WHERE dq_id = 'DQ-010'").count() == 1

    cli.main(["changes", str(target), "--save", str(tmp_path / "changes")])
    assert spark.read.parquet(str(tmp_path / "changes")).isEmpty()

    cli.main(["dashboard", str(target)])
    assert_same_rows(
        outputs.read("dashboard_sources")
        .select("source_kind", "source_rows", "kept_rows", "claims_denied")
        .collect(),
        [
            ("workbook", 1, 1, 20_000.0),
            ("payments", 3, 2, None),
            ("payments", 2, 1, None),
            ("payments", 1, 1, None),
        ],
    )
    inputs = {
        row.input: (row.value, row.kind)
        for row in outputs.read("dashboard_inputs").collect()
    }
    assert inputs["denial_rate"] == (0.2, "Observed") and inputs[
        "den_other.share_of_denials"
    ] == (0.6, "Observed")
    assert inputs["avg_allowed_amount_per_claim"] == (round(claim_value, 2), "Derived")
    assert inputs["appeal_cost_per_hour"] == (80, "Assumed")
    settings_with_caveats = {
        row.setting
        for row in outputs.read("dashboard_claim_value").collect()
        if row.caveat
    }
    assert settings_with_caveats == {
        "outpatient_procedural",
        "outpatient_ancillary",
        "BLENDED",
    }

    cli.main([*command, "--resume", "--claims", "200000"])
    doubled_opportunity = (
        outputs.read("headline_metrics").first().provider_opportunity.total_opportunity
    )
    assert doubled_opportunity == pytest.approx(
        2 * metrics["provider_opportunity"]["total_opportunity"]
    )


class TestProgress:
    """Test progress tracking in isolation, using stub stages that only write _SUCCESS markers."""

    @pytest.fixture(autouse=True)
    def stand_in_stages(self, spark, tmp_path, monkeypatch):
        self.outputs, self.ran, self.failing = Outputs(spark, str(tmp_path)), [], None
        for name, stage in refresh.STAGES.items():

            def run_stub(outputs, inputs, name=name, stage=stage):
                self.ran.append(name)
                if name == self.failing:
                    raise OSError("made-up failure")
                for dataset in stage.publishes:
                    dataset_dir = tmp_path / dataset
                    dataset_dir.mkdir(parents=True, exist_ok=True)
                    (dataset_dir / "_SUCCESS").touch()

            monkeypatch.setitem(refresh.STAGES, name, replace(stage, run=run_stub))

    def run(self, provider=STANDARD_CASE, **options):
        self.ran.clear()
        refresh.refresh(self.outputs, SimpleNamespace(provider=provider), **options)
        return self.ran

    def test_failure_reports_stage_name_and_skips_downstream_stages(self):
        self.failing = "price"
        with pytest.raises(refresh.StageFailed, match="price"):
            self.run()
        assert self.ran == ["harmonize", "price"]
        self.failing = None
        assert self.run(resume=True) == ["price", "analyze", "model"]
        assert refresh.get_completed_stages(self.outputs) == {
            "harmonize": 1,
            "price": 2,
            "analyze": 2,
            "model": 2,
        }

    def test_resume_reruns_stage_with_missing_success_marker(self, tmp_path):
        self.run()
        (tmp_path / "priorities" / "_SUCCESS").unlink()
        assert self.run(resume=True) == ["analyze", "model"]

    def test_resume_reruns_stale_downstream_stages(self):
        self.run()
        assert self.run(stop_after="harmonize") == ["harmonize"]
        assert self.run(resume=True) == ["price", "analyze", "model"]
        assert self.run(resume=True) == []

    def test_resume_reruns_analysis_when_provider_changes(self):
        self.run()
        other_provider = ReportCase(assumed={"rework_touch_cost": 30})
        assert self.run(other_provider, resume=True) == ["analyze", "model"]
        assert self.run(other_provider, resume=True) == []

    def test_failed_rerun_invalidates_completed_stages(self):
        self.run()
        self.failing = "harmonize"
        with pytest.raises(refresh.StageFailed):
            self.run()
        assert refresh.get_completed_stages(self.outputs) == {}


def test_reload_plan_year_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_lines(*years):
        rows = builders.filings(*({"plan_year": year} for year in years))
        return panels.plan_lines(builders.make_dataframe(spark, "plan_filings", rows))

    def get_2025_partition_mtimes():
        return {
            path: mtime
            for path, mtime in get_file_mtimes(tmp_path).items()
            if "plan_year=2025" in path.parts
        }

    outputs = Outputs(spark, str(tmp_path))
    harmonize.publish_panels(outputs, make_lines(2025, 2026))
    mtimes_before = get_2025_partition_mtimes()
    incremental.reload_plan_year(
        outputs, make_lines(2025, 2025, 2026, 2026, 2026), 2026
    )
    assert mtimes_before and get_2025_partition_mtimes() == mtimes_before
    assert dict(
        incremental.summarize_stored_years(outputs)
        .select("plan_year", "plan_lines")
        .collect()
    ) == {2025: 1, 2026: 3}
    assert outputs.has("plan_panel") and outputs.has("issuer_panel")


def test_rejects_unknown_or_out_of_range_assumptions():
    for overrides in ({"appeal_cost": 50}, {"appeal_cost_per_hour": 91}):
        with pytest.raises(ValueError, match="appeal_cost"):
            with_base_values(ASSUMPTIONS, overrides)


def test_cli_query_publishes_to_output_dir(spark, awkward_tables, tmp_path):
    cli.main(["query", "what_if_valuation", awkward_tables, "--output", str(tmp_path)])
    rejected_sql = f"SELECT scenario_id, provider_id, status FROM ({definition('what_if_valuation')}) WHERE status <> 'ok'"
    assert_matches_sql(
        Outputs(spark, str(tmp_path)).read("refused_scenarios"),
        rejected_sql,
        awkward_tables,
    )
    with pytest.raises(SystemExit, match="publishes no files"):
        cli.main(["query", "funnel_stages", awkward_tables, "--output", str(tmp_path)])


def test_cli_lists_queries_and_saves_results(spark, small_tables, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    cli.main(
        ["query", "funnel_stages", small_tables, "--save", str(tmp_path / "stages")]
    )
    assert spark.read.parquet(str(tmp_path / "stages")).count() == 5


def test_published_reports_and_star_tables_match_sql_definitions(
    spark, awkward_tables, tmp_path
):
    QUERIES["refresh_resume"](spark, awkward_tables, str(tmp_path))
    outputs = Outputs(spark, str(tmp_path))
    for name in (
        "issuer_panel",
        "national_funnel",
        "reason_mix",
        "issuer_scorecard",
        "state_summary",
        *STAR_TABLES,
    ):
        assert_matches_sql(outputs.read(name), definition(name), awkward_tables)
    assert_matches_sql(
        outputs.read("key_check"), definition("orphan_keys"), awkward_tables
    )

    standard_filter = "WHERE kind = 'standard'"
    change_expr = "CASE WHEN scenario = 'base' THEN 0 ELSE (total - base_total) / nullif(base_total, 0) END"
    swing_expr = f"max(abs({change_expr})) FILTER (scenario <> 'base') OVER (PARTITION BY assumption)"
    for name, source_sql in {
        "recovery_model": f"FROM ({definition('case_reasons')}) {standard_filter} AND scenario = 'base'",
        "priorities": f"FROM ({definition('case_priorities')}) {standard_filter}",
        "calibration": f"""SELECT *, calibration_status AS status,
                0.03::DOUBLE AS benchmark_low, 0.05::DOUBLE AS benchmark_high
            FROM ({definition("case_basis")}) {standard_filter} AND scenario = 'base'""",
        "sensitivity": f"""SELECT *, total AS total_opportunity, {change_expr} AS pct_change, {swing_expr} AS max_swing
            FROM ({definition("case_totals")}) {standard_filter}""",
    }.items():
        report_df = outputs.read(name)
        assert_matches_sql(
            report_df,
            f"SELECT {', '.join(report_df.columns)} FROM ({source_sql})",
            awkward_tables,
        )

    flags_df = (
        outputs.read("plan_panel")
        .unpivot("line_id", list(FLAGS), "field", "flag")
        .dropna()
    )
    flags_sql = f"SELECT line_id, field || '_flag' AS field, flag FROM ({definition('filed_cells')}) WHERE flag NOTNULL"
    assert_matches_sql(flags_df, flags_sql, awkward_tables)
