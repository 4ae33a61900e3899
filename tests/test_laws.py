"""Test queries against hand-calculated values and cross-query invariants, using three synthetic issuers."""

from collections import defaultdict

import pytest

from claimlens import cli
from claimlens.operators import scenarios
from claimlens.operators import valuation as model
from claimlens.operators.reports import build_measure_report
from claimlens.plans.outputs import Outputs
from claimlens.queries import denials, jobs, valuation
from claimlens.queries.inputs import Tables
from claimlens.sources.defaults import TAXONOMY
from tests import builders
from tests.comparing import assert_same_rows

# Amount recovered per overturned denial under the base assumptions.
RECOVERY_PER_OVERTURN = 1336.32 * 0.25 * 0.94


def make_issuer_row(issuer_id, state, received, denied, overturned, **overrides):
    counts = {
        "issuer_claims_received_total": received,
        "issuer_claims_denied_total": denied,
        "issuer_claims_resubmitted_in": denied // 2,
        "issuer_internal_appeals_filed": 100,
        "issuer_internal_appeals_overturned": overturned,
        "plan_claims_denied_total": 10,
        "den_referral_required" if issuer_id == 1 else "den_other": 10,
    }
    return {
        "issuer_id": issuer_id,
        "state": state,
        **{name: str(value) for name, value in counts.items()},
        **overrides,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write tables whose latest year has a national denial rate of 20%, appeal rate of 0.5% and overturn rate of 40%."""
    return builders.write_tables(
        tmp_path_factory.mktemp("by_hand"),
        plan_filings=builders.filings(
            make_issuer_row(1, "AA", 100_000, 40_000, 80),
            make_issuer_row(2, "BB", 160_000, 12_000, 30),
            make_issuer_row(3, None, 40_000, 8_000, 10),
            make_issuer_row(
                1,
                "AA",
                100_000,
                10_000,
                50,
                plan_year=2022,
                issuer_claims_resubmitted_in=None,
            ),
        ),
        reason_taxonomy=[
            (*entry[:4], 0.5, 0.5, 2.0, n) for n, entry in enumerate(TAXONOMY)
        ],
        provider_profiles=[(1, "", " aa", 1, 10_000), (2, "", "CC", 1, 10_000)],
        provider_scenarios=[
            {"scenario_id": n, "provider_id": 1, "appeal_cost_per_hour": n}
            for n in (62, 63)
        ],
        prior_findings=[("DQ-001", "Low"), ("DQ-002", "High"), ("DQ-003", "Medium")],
    )


def test_valuation_covers_all_periods_and_latest_matches_summary(spark, folder):
    valuation_df = valuation.rate_period_valuation(spark, folder).filter(
        "provider_id = 1"
    )
    periods = {row.rate_period: row for row in valuation_df.collect()}
    assert {name: row.rates_complete for name, row in periods.items()} == {
        "2020": False,
        "2024": True,
        "pooled": True,
    }
    assert periods["2020"].recovery_selective == pytest.approx(
        1000 * (0.5 - 0.01) * (0.5 * RECOVERY_PER_OVERTURN - 2 * 62)
    )
    summary = valuation.opportunity_summary(spark, folder).first()
    for metric in ("total_opportunity", "recovery_selective"):
        assert periods["2024"][metric] == pytest.approx(summary[metric])


def test_state_reason_mix_sums_to_national_mix(spark, folder):
    totals = defaultdict(float)
    for row in denials.state_reason_mix(spark, folder).collect():
        totals[row.denial_reason] += row.denials_observed
    assert totals == {
        row.denial_reason: row.denials_observed
        for row in denials.reason_mix(spark, folder).collect()
    }
    assert totals["den_other"] == 20


def test_break_even_claim_value_yields_roi_of_one(spark, folder):
    break_even = (
        valuation.appeal_break_even(spark, folder).filter("scenario_id = 62").first()
    )
    assert break_even[-3:] == pytest.approx(
        (
            124 / RECOVERY_PER_OVERTURN,
            0.4 * RECOVERY_PER_OVERTURN / 2,
            0.4 * RECOVERY_PER_OVERTURN / 62,
        )
    )
    tables = Tables(spark, folder)
    case_df = scenarios.build_standard_case(spark)
    case_df = case_df.withColumn(
        "avg_allowed_amount_per_claim", case_df.provider_id + break_even.min_claim_value
    )
    recovery_df = model.recovery_model(
        model.rate_basis(case_df, tables.rates()), tables.mix()
    ).dropna(subset="appeal_roi")
    assert [row.appeal_roi for row in recovery_df.collect()] == pytest.approx([1, 1])


def test_hourly_cost_above_break_even_flips_both_recommendations(spark, folder):
    baseline, higher_cost = (
        valuation.what_if_valuation(spark, folder).orderBy("scenario_id").collect()
    )
    assert (
        baseline.flipped_reasons,
        baseline.opportunity_change,
        higher_cost.flipped_reasons,
    ) == (0, 0, 2)
    assert higher_cost.opportunity_change == pytest.approx(
        -2000 * (0.5 - 0.005) * (0.4 * RECOVERY_PER_OVERTURN - 124)
    )


def test_taxonomy_weight_affects_only_dependent_terms(spark, folder):
    sensitivity_df = valuation.taxonomy_sensitivity(spark, folder).filter(
        "provider_id = 1 AND denial_reason = 'den_other'"
    )
    prevention_value = 500 * (
        1336.32 * 0.25 * (1 - 0.5 * 0.55 - 0.005 * 0.4) + 0.5 * 25
    )
    margin = 0.4 * RECOVERY_PER_OVERTURN - 124
    expected = [
        ("preventability", -0.2 * prevention_value, 0.2 * prevention_value),
        ("appealability", -100 * margin, 100 * margin),
        ("effort_hours", 495 * 0.2 * 124, -495 * margin),
    ]
    assert_same_rows(
        sensitivity_df.select("weight", "change_low", "change_high").collect(), expected
    )


def test_valuation_uses_state_rates_with_national_fallback(spark, folder):
    state_row, fallback_row = (
        valuation.state_rate_valuation(spark, folder).orderBy("provider_id").collect()
    )
    prevention_value = 2000 * (
        1336.32 * 0.25 * (1 - 0.5 * 0.55 - 0.0025 * 0.8) + 0.5 * 25
    )
    assert state_row.total_opportunity == pytest.approx(
        prevention_value + 4000 * (0.5 - 0.0025) * (0.8 * RECOVERY_PER_OVERTURN - 124)
    )
    assert (state_row.rate_source, fallback_row.rate_source) == ("state", "national")
    assert (
        fallback_row.total_opportunity
        == fallback_row.national_opportunity
        == state_row.national_opportunity
    )


def test_appeal_is_recommended_only_for_high_overturn_issuer(spark, folder):
    (recommended,) = (
        valuation.payer_appeal_value(spark, folder)
        .filter("appeal_recommended")
        .collect()
    )
    assert recommended[:4] == (1, "den_referral_required", "issuer", 1)
    assert recommended.appeal_roi == pytest.approx(0.8 * RECOVERY_PER_OVERTURN / 124)


def test_cli_forwards_min_claims_and_severity_options(spark, folder, tmp_path):
    assert [
        row.issuer_id for row in denials.payer_quadrant(spark, folder, 40_000).collect()
    ] == [1, 3, 2]
    cli.main(
        [
            "query",
            "payer_quadrant",
            folder,
            "--min-claims",
            "40000",
            "--save",
            str(tmp_path / "payers"),
        ]
    )
    payers_df = spark.read.parquet(str(tmp_path / "payers")).select(
        "issuer_id", "median_denial_rate", "priority_target"
    )
    assert_same_rows(
        payers_df.collect(), [(1, 0.2, True), (2, 0.2, False), (3, 0.2, False)]
    )

    severity_args = ["--severity", "Low", "--severity", "High"]
    cli.main(
        [
            "query",
            "dq_log_review",
            folder,
            *severity_args,
            "--save",
            str(tmp_path / "log"),
        ]
    )
    log_df = spark.read.parquet(str(tmp_path / "log"))
    assert dict(log_df.select("review_rank", "severity").collect()) == {
        1: "High",
        2: "Low",
    }
    with pytest.raises(SystemExit, match="takes no --severity"):
        cli.main(["query", "payer_quadrant", folder, *severity_args])


def test_dashboard_session_reads_published_outputs(spark, folder, tmp_path):
    rows = (
        jobs.dashboard_tables(spark, folder, str(tmp_path))
        .select("session", "issuer_id")
        .collect()
    )
    assert rows == [
        ("default", 1),
        ("default", 2),
        ("wide", 1),
        ("wide", 3),
        ("wide", 2),
    ]
    cli.main(
        [
            "dashboard",
            str(tmp_path),
            "--session",
            "me",
            "--min-claims",
            "150000",
            "--severity",
            "Critical",
        ]
    )
    shared_outputs = Outputs(spark, str(tmp_path))
    session_outputs = Outputs(spark, str(tmp_path / "sessions" / "me"))
    assert session_outputs.read("dashboard_payers").select(
        "issuer_id", "position", "findings_shown"
    ).collect() == [(2, 1, 1)]
    assert [
        row.dq_id for row in session_outputs.read("dashboard_findings").collect()
    ] == ["DQ-009"]
    assert dict(
        shared_outputs.read("dashboard_states")
        .select("state", "denial_rate_pct")
        .collect()
    ) == {"AA": 40, "BB": 7.5}
    assert {
        row.denial_rate_pct for row in shared_outputs.read("dashboard_trend").collect()
    } == {10, 20}
    assert {
        row.pct for row in shared_outputs.read("dashboard_reconciliation").collect()
    } == {100}
    for invalid_args in (
        ["--min-claims", "9999"],
        ["--min-claims", "2000001"],
        ["--session", "../plan_panel"],
    ):
        with pytest.raises(SystemExit):
            cli.main(["dashboard", str(tmp_path), *invalid_args])


def test_dimension_filter_applies_only_to_related_fact_tables(spark, folder, tmp_path):
    jobs.star_schema_build(spark, folder, str(tmp_path))
    group_by_args = [
        "--by",
        "dim_payer.issuer_id",
        "--by",
        "dim_denial_reason.denial_reason_code",
    ]
    filter_args = [
        "--where",
        "dim_payer",
        "issuer_id > 1",
        "--where",
        "dim_payer",
        "issuer_id < 3",
    ]
    cli.main(
        [
            "report",
            str(tmp_path),
            *group_by_args,
            *filter_args,
            "--save",
            str(tmp_path / "report"),
        ]
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert (
        report_df.select(
            "issuer_id", "claims_denied", "denials", "reason_share"
        ).collect()
        == [(2, 12_000, 20, 0.5)] * 2
    )

    star_schema = Outputs(spark, str(tmp_path)).star()
    (total,) = build_measure_report(
        star_schema, where={"dim_geography": "state = 'AA'"}
    ).collect()
    assert (total.claims_denied, total.denials, total.denial_rate_yoy) == (
        50_000,
        20,
        None,
    )
    with pytest.raises(ValueError, match="dim_plan"):
        build_measure_report(star_schema, ["metal_level"])
