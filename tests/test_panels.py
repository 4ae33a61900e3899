"""Test the plan and issuer panels, the funnel aggregation and the audit checks."""

from claimlens.functions.sql import with_columns
from claimlens.operators import audit, funnel, panels
from claimlens.parameters import RateFloors
from tests.builders import filings, make_dataframe


def lines(spark, *rows):
    return panels.plan_lines(make_dataframe(spark, "plan_filings", filings(*rows)))


def violations(audit_df):
    return {
        row.check_name: (row.rows_checked, row.violations, row.status)
        for row in audit_df.collect()
    }


def test_total_prefers_reported_value_then_sums_available_network_counts(spark):
    counts = [("9", "1", "2"), ("**", "1", "2"), (None, "1", "*"), (None, None, None)]
    columns = [f"plan_claims_received_{suffix}" for suffix in ("total", "in", "out")]
    plans_df = panels.with_plan_counts(
        lines(spark, *(dict(zip(columns, values)) for values in counts))
    )
    assert [row.plan_claims_received_total for row in plans_df.collect()] == [
        9,
        3,
        1,
        None,
    ]


def test_rate_floors_and_tolerance_are_configurable(spark):
    lines_df = lines(
        spark,
        {
            "plan_claims_received_total": "50",
            "plan_claims_denied_total": "10",
            "den_other": "11",
        },
    )
    strict = panels.plan_panel(lines_df).first()
    lenient = panels.plan_panel(lines_df, RateFloors(claims=50), 0.1).first()
    assert (strict.denial_rate, strict.reason_reconciles) == (None, False)
    assert (lenient.denial_rate, lenient.reason_reconciles) == (0.2, True)


def test_issuer_deduplication_preserves_nulls_from_first_line(spark):
    lines_df = lines(
        spark,
        {"line_id": 9, "issuer_claims_received_total": "500"},
        {"issuer_claims_received_total": "**"},
    )
    row = funnel.build_funnel(
        panels.issuer_years(panels.with_issuer_counts(lines_df))
    ).first()
    assert (
        row.issuers,
        row.claims_received,
        row.claims_resubmitted,
        row.denial_rate,
    ) == (1, 0, None, None)


def test_duplicate_issuer_lines_do_not_inflate_funnel(spark):
    counts = {
        "issuer_claims_received_total": "1,000",
        "issuer_claims_denied_total": "200",
    }
    row = funnel.build_funnel(
        panels.issuer_years(panels.with_issuer_counts(lines(spark, *[counts] * 84)))
    ).first()
    assert (row.claims_received, row.denial_rate) == (1000, 0.2)


def test_audit_detects_invalid_panels(spark):
    valid_row = {
        "plan_claims_received_total": "**",
        "plan_claims_received_in": "200",
        "plan_claims_denied_total": "20",
    }
    plans_df = panels.plan_panel(
        lines(spark, valid_row, valid_row | {"den_other": "**"}, {})
    )
    # Inject violations: a suppressed value replaced with 0, a rate with no denominator, and a rate above 1.
    invalid_df = with_columns(
        plans_df,
        den_other="0D",
        denial_rate="CASE line_id WHEN 1 THEN 1.5D WHEN 3 THEN 0.1D END",
    )
    assert violations(audit.check_plan_panel(invalid_df)) == dict.fromkeys(
        ["flagged_is_null", "plan_rate_floor", "plan_rate_range"], (3, 1, "FAIL")
    )

    issuers_df = panels.issuer_years(plans_df)
    assert violations(
        audit.check_issuer_panel(
            issuers_df.unionByName(with_columns(issuers_df, appeal_rate="-0.1D"))
        )
    ) == {
        "issuer_year_unique": (2, 2, "FAIL"),
        "issuer_rate_floor": (2, 1, "FAIL"),
        "issuer_rate_range": (2, 1, "FAIL"),
    }


def test_audit_detects_invalid_payers_recoveries_and_weights(spark):
    payers_df = make_dataframe(
        spark,
        "issuer_id int, is_current boolean",
        [(1, True), (1, True), (2, False), (3, True)],
    )
    recovery_df = make_dataframe(
        spark,
        "gross_recovery double, appeal_cost double, net_recovery double",
        [(5, 2, 3.005), (5, 2, 4), (5, 2, None)],
    )
    weights_df = make_dataframe(
        spark,
        "preventability double, appealability double, effort_hours double",
        [(0, 1, 24), (1.1, 0, 1), (0, 0, 0)],
    )
    audit_df = audit.union_results(
        audit.check_payers(payers_df),
        audit.check_recovery_model(recovery_df),
        audit.check_taxonomy(weights_df),
    )
    assert violations(audit_df) == {
        "one_current_payer": (3, 2, "FAIL"),
        "net_is_gross_minus_cost": (3, 1, "FAIL"),
        "weights_in_range": (3, 2, "FAIL"),
    }
