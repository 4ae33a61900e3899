"""Tests for valuation invariants and regression tests against known results for the 2020-2024 public filings."""

import pytest

from claimlens.functions.sql import with_columns
from claimlens.operators import (
    funnel,
    pricing,
    priorities,
    reasons,
    scenarios,
    sensitivity,
    valuation,
)
from claimlens.parameters import with_claim_value
from claimlens.sources.defaults import default_taxonomy
from claimlens.sources.tables import columns_ddl
from claimlens.storage import materialize_summary
from tests.builders import make_dataframe

# National totals of the public filings, per experience year.
VOLUME_COLUMNS = (
    "issuer_claims_received_total",
    "issuer_claims_denied_total",
    "issuer_claims_resubmitted_total",
    "issuer_internal_appeals_filed",
    "issuer_internal_appeals_overturned",
    "issuer_external_appeals_filed",
    "issuer_external_appeals_overturned",
)
YEARLY_VOLUMES = (
    (2020, 230878009, 42309563, None, 60684, 22538, 1845, 542),
    (2021, 291594207, 48302000, None, 90599, 37364, 2205, 862),
    (2022, 386151728, 68632011, 24937339, 110084, 47322, 2336, 1029),
    (2023, 471049416, 98560422, 29813435, 376508, 164960, 5000, 1576),
    (2024, 495646850, 100974402, 35088036, 263021, 85807, 5881, 1929),
)

# Denial counts by reason, from the public filing lines that reconcile.
DENIALS_BY_REASON = {
    "den_referral_required": 6087169,
    "den_out_of_network": 2659842,
    "den_service_excluded": 11672393,
    "den_med_nec_other": 1933411,
    "den_med_nec_behavioral": 624953,
    "den_benefit_limit": 2635569,
    "den_member_not_covered": 2399037,
    "den_investigational": 62311,
    "den_administrative": 17279723,
    "den_other": 69314827,
}

ASSUMPTIONS = with_claim_value(1336.32, 1002.24, 1737.21)
CASE_KEY_COLUMNS = ["provider_id"]


def approx_to_cent(value):
    return pytest.approx(value, abs=0.005)


@pytest.fixture(scope="module")
def yearly(spark):
    totals_df = make_dataframe(
        spark,
        f"experience_year int, {columns_ddl(VOLUME_COLUMNS, 'double')}",
        YEARLY_VOLUMES,
    )
    return materialize_summary(
        funnel.build_funnel(with_columns(totals_df, issuer_id="1"))
    )


@pytest.fixture(scope="module")
def plans(spark):
    return with_columns(
        make_dataframe(
            spark, columns_ddl(DENIALS_BY_REASON, "double"), [DENIALS_BY_REASON]
        ),
        reason_reconciles="true",
    )


@pytest.fixture(scope="module")
def mix(spark, plans):
    return materialize_summary(reasons.reason_mix(plans, default_taxonomy(spark)))


@pytest.fixture(scope="module")
def basis(spark, yearly):
    return valuation.rate_basis(
        scenarios.build_standard_case(spark, ASSUMPTIONS),
        funnel.get_latest_rates(yearly),
    )


def test_claim_value(spark):
    prices = {
        "inpatient": 18359.985540580597,
        "outpatient_procedural": 5122.979248909524,
        "professional": 43.338625395919,
    }
    payments_df = make_dataframe(
        spark,
        "setting string, amount double, volume double",
        [(*item, 1) for item in prices.items()],
    )
    assert pricing.build_claim_value_document(
        pricing.compute_feed_totals(payments_df)
    ).first()[:3] == (1336.32, 1002.24, 1737.21)


def test_pooled_rates(yearly):
    pooled = funnel.pool_years(yearly).first()
    rates = (
        pooled.denial_rate,
        pooled.appeal_rate,
        pooled.overturn_rate,
        pooled.resubmission_rate,
    )
    assert rates == pytest.approx((0.191316, 0.002511, 0.397372, 0.335011), abs=5e-7)
    assert pooled.reporting_years == [2022, 2023, 2024]


def test_top_denial_reasons(plans):
    top_reasons = reasons.get_top_classified_reasons(plans).collect()
    expected = ["den_administrative", "den_service_excluded", "den_referral_required"]
    assert [row.denial_reason for row in top_reasons] == expected
    assert top_reasons[0].unclassified_share == pytest.approx(0.604476, abs=5e-7)


def test_calibration(basis):
    row = valuation.with_calibration(basis).first()
    assert row.total_denials == approx_to_cent(37484.94)
    assert (row.gross_claim_value, row.denial_write_off) == approx_to_cent(
        (245882880, 10118911.91)
    )
    assert row.status == "PASS"


def test_priorities_and_opportunity(basis, mix):
    ranked_df = priorities.prioritize(
        valuation.recovery_model(basis, mix), CASE_KEY_COLUMNS
    )
    expected_scores = [
        0.675,
        0.614686,
        0.425302,
        0.403092,
        0.370515,
        0.340412,
        0.326601,
        0.325,
        0.323723,
    ]
    assert [
        row.priority_score for row in ranked_df.orderBy("rank").collect()
    ] == pytest.approx(expected_scores, abs=5e-7)

    summary = priorities.summarize_opportunity(ranked_df, CASE_KEY_COLUMNS).first()
    expected_amounts = {
        "recovery_blanket": 21582.55,
        "recovery_selective": 287650.66,
        "prevention_value": 5063865.02,
        "total_opportunity": 5351515.68,
        "wave1_opportunity": 4004928.45,
    }
    assert {name: summary[name] for name in expected_amounts} == approx_to_cent(
        expected_amounts
    )
    assert (summary.categories_appeal_positive, summary.categories_total) == (5, 10)
    assert summary.wave1_root_causes == [
        "Unclassified",
        "Mid-Cycle: Coding & Claim Submission",
    ]


def test_sensitivity(spark, yearly, mix):
    case_df = scenarios.build_standard_case(spark, ASSUMPTIONS)
    rows = sensitivity.compute_stress_totals(
        case_df, funnel.get_latest_rates(yearly), mix, CASE_KEY_COLUMNS, ASSUMPTIONS
    ).collect()
    totals = {(row.assumption, row.scenario): row.total_opportunity for row in rows}
    for assumption, expected_totals in {
        "avg_allowed_amount_per_claim": (3984456.94, 7084840.37),
        "appeal_cost_per_hour": (5550498.58, 5228368.60),
        "collection_rate_on_overturn": (5296175.20, 5382312.01),
        "resubmission_success_rate": (5667989.92, 5035041.44),
        "rework_touch_cost": (5269416.28, 5477822.45),
        "denial_value_at_risk_share": (3166355.49, 9024392.59),
    }.items():
        assert (
            totals[assumption, "low"],
            totals[assumption, "high"],
        ) == approx_to_cent(expected_totals)


def test_doubling_claims_doubles_the_opportunity(spark, yearly, mix):
    doubled_df = valuation.rate_basis(
        scenarios.build_standard_case(spark, ASSUMPTIONS, 368_000),
        funnel.get_latest_rates(yearly),
    )
    assert valuation.case_totals(
        doubled_df, mix, CASE_KEY_COLUMNS
    ).first().total_opportunity / 2 == approx_to_cent(5351515.68)


def test_break_even_and_zero_cost_appeals_are_not_recommended(basis, mix):
    unit_factors = dict.fromkeys(
        ["internal_overturn_rate", "at_risk_per_denial", "collection_rate_on_overturn"],
        "1D",
    )
    edge_cases_df = with_columns(
        valuation.with_reasons(basis, mix),
        **unit_factors,
        appeal_cost_per_hour="1D",
        effort_hours="IF(denial_reason = 'den_other', 0D, 1D)",
    )
    outcomes = {
        (row.appeal_roi, row.appeal_recommended)
        for row in valuation.value_reasons(edge_cases_df).collect()
    }
    assert outcomes == {(1.0, False), (None, False)}


def test_calibration_bounds_are_inclusive(spark):
    denials_df = make_dataframe(
        spark, "total_denials double", [(0.0299,), (0.03,), (0.05,), (0.0501,), (None,)]
    )
    factor_cols = [
        "annual_claims",
        "avg_allowed_amount_per_claim",
        "write_off_share",
        "at_risk_per_denial",
    ]
    calibration_df = valuation.with_calibration(
        with_columns(denials_df, **dict.fromkeys(factor_cols, "1D"))
    )
    assert [row.status for row in calibration_df.collect()] == [
        "FAIL",
        "PASS",
        "PASS",
        "FAIL",
        "FAIL",
    ]


def test_missing_resubmission_rate_yields_zero_write_off_and_prevention_value(
    spark, yearly, mix
):
    rates_df = funnel.get_latest_rates(yearly.filter("experience_year < 2022"))
    pre_2022_basis_df = valuation.rate_basis(
        scenarios.build_standard_case(spark), rates_df
    )
    assert pre_2022_basis_df.first().write_off_share == 0
    totals = valuation.case_totals(pre_2022_basis_df, mix, CASE_KEY_COLUMNS).first()
    assert (totals.total_opportunity, totals.calibration_status) == (0, "FAIL")
