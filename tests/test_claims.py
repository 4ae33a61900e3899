"""Test the denied-claim ledger and the analytics derived from it. The decisions built here are synthetic."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimlens.plans.outputs import Outputs
from claimlens.queries import claims
from claimlens.queries.sql import definition
from claimlens.sources.tables import table_path
from tests import builders
from tests.comparing import assert_same_rows, run_sql

CODES = [("16", "den_administrative"), ("197", "den_referral_required")]


def make_decision(remit_id, claim_id, day, step, paid=0.0, **adjustments):
    adjustment_rows = [
        {"code": code.replace("_", " "), "amount": amount}
        for code, amount in adjustments.items()
    ]
    return (
        remit_id,
        claim_id,
        datetime(2024, 3, day, 23, 59),
        step,
        1,
        5,
        2024,
        "den_other",
        900.0,
        paid,
        adjustment_rows,
    )


def test_ledger_tracks_denial_reason_and_outcome_and_quarantines_invalid_decisions(
    spark, configure, tmp_path
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    lines = [
        make_decision(1, 10, 1, "appeal", 500.0),
        *[make_decision(2, 10, 2, "denial", _X=300.0, _197=40.0, _16_=40.0)] * 2,
        make_decision(3, 10, 3, "denial", _197=999.0),
        *[make_decision(4, 10, 4, "resubmission", 30.0)] * 2,
        make_decision(5, 10, 5, "appeal"),
        make_decision(6, None, 1, "denial"),
        make_decision(7, 11, 1, "Denial"),
    ]
    input_dir = builders.write_tables(
        tmp_path, remittance_lines=lines, adjustment_codes=CODES
    )
    (entry,) = claims.denied_claim_ledger(
        spark, input_dir, str(tmp_path / "out")
    ).collect()
    assert (entry.denied_on, entry.denial_reason) == (
        date(2024, 3, 2),
        "den_administrative",
    )
    assert entry[-6:] == (380, 1, 1, "reworked", 30, date(2024, 3, 4))

    outputs = Outputs(spark, str(tmp_path / "out"))
    rejected_df = outputs.read("refused_decisions").select("remit_id", "reason")
    assert_same_rows(
        rejected_df.collect(),
        [(1, "follows_no_denial"), (6, "no_claim"), (7, "unknown_step")],
    )
    assert outputs.read("unknown_adjustment_codes").collect() == [("X", 1)]
    expected_monthly = (1, date(2024, 3, 1), entry.root_cause, entry.owner, 1, 380, 30)
    assert outputs.read("monthly_denials").collect() == [expected_monthly]


def test_provider_recalibration_records_source_of_each_input(
    spark, medium_tables, tmp_path
):
    provider_rows = claims.provider_recalibration(
        spark, medium_tables, str(tmp_path)
    ).collect()
    assert_same_rows(
        provider_rows, run_sql(definition("provider_recalibration"), medium_tables)[1]
    )
    inputs = {
        row[:2]: row[2:]
        for row in Outputs(spark, str(tmp_path)).read("provider_inputs").collect()
    }
    assert {source for _, source in inputs.values()} == {"own", "national", "assumed"}
    for row in provider_rows:
        source = "own" if row.denied_claims >= 100 else "national"
        assert inputs[row.provider_id, "den_other"] == (row.unclassified_share, source)
        assert row.denied_claims or row.total_opportunity == row.national_opportunity


def test_appeal_scores_beat_base_rate_on_held_out_year(spark, medium_tables, tmp_path):
    scored_pdf = claims.claim_appeal_scoring(spark, medium_tables).toPandas()
    yearly_counts_sql = "SELECT experience_year, count(*), count_if(overturned), count_if(appeals > 0) FROM ({}) GROUP BY 1"
    *train_counts, test_counts = sorted(
        run_sql(yearly_counts_sql.format(definition("denied_claims")), medium_tables)[1]
    )
    assert (
        len(scored_pdf) == test_counts[1]
        and scored_pdf.overturn_probability.between(0, 1, inclusive="neither").all()
    )
    assert list(scored_pdf.gross_recovery) == pytest.approx(
        list(scored_pdf.overturn_probability * scored_pdf.denied_amount * 0.94)
    )
    assert (
        scored_pdf.appeal_recommended
        == (scored_pdf.gross_recovery > scored_pdf.appeal_cost)
    ).all()

    def log_loss(probability):
        return -np.log(
            np.where(appealed_pdf.overturned.astype(bool), probability, 1 - probability)
        ).mean()

    appealed_pdf, (_, _, num_overturned, num_appealed) = scored_pdf.dropna(
        subset="overturned"
    ), np.sum(train_counts, axis=0)
    assert log_loss(appealed_pdf.overturn_probability) < 0.92 * log_loss(
        num_overturned / num_appealed
    )

    lines, codes = (
        pq.read_table(table_path(medium_tables, name))
        for name in ("remittance_lines", "adjustment_codes")
    )
    test_claim_ids = set(scored_pdf.claim_id)
    lines_without_test_outcomes = [
        line
        for line in lines.to_pylist()
        if line["step"] == "denial" or line["claim_id"] not in test_claim_ids
    ]
    input_dir = builders.write_tables(
        tmp_path,
        remittance_lines=lines_without_test_outcomes[::-1],
        adjustment_codes=codes.to_pylist(),
    )
    rescored_df = claims.claim_appeal_scoring(spark, input_dir).select(
        "claim_id", "overturn_probability"
    )
    assert dict(rescored_df.collect()) == dict(
        zip(scored_pdf.claim_id, scored_pdf.overturn_probability)
    )


@pytest.mark.parametrize("lines", [[], [make_decision(1, 10, 1, "denial", _16=100.0)]])
def test_overturn_probability_defaults_to_half_without_appeal_history(
    spark, tmp_path, lines
):
    input_dir = builders.write_tables(
        tmp_path, remittance_lines=lines, adjustment_codes=CODES
    )
    scored_rows = claims.claim_appeal_scoring(spark, input_dir).collect()
    assert [(row.overturned, row.overturn_probability) for row in scored_rows] == [
        (None, 0.5)
    ] * len(lines)
