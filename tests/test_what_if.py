"""Tests for what-if analysis on published basis tables, which are recomputed only when their inputs change."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimlens import cli
from claimlens.fields import PAYMENT_FEEDS
from claimlens.operators.restatements import diff_what_if_results
from claimlens.plans import what_if
from claimlens.plans.outputs import Outputs
from claimlens.sources.folder import InputFolder
from claimlens.sources.tables import table_path
from tests import builders
from tests.test_refresh import FILING_ROW

FILING_METRICS = {
    "issuer_claims_received_total": "100000",
    "issuer_claims_denied_total": "20000",
    "issuer_claims_resubmitted_in": "7000",
    "issuer_internal_appeals_filed": "50",
    "issuer_internal_appeals_overturned": "20",
    "plan_claims_denied_total": "100",
    "den_referral_required": "40",
    "den_other": "60",
}
REQUEST = {"provider_id": 1, "submitted_at": datetime(2026, 1, 1)}


@pytest.fixture
def inputs(spark, tmp_path):
    (tmp_path / "in").mkdir()
    folder = InputFolder(spark, str(tmp_path / "in"))
    price_override = {"scenario_id": 2, "avg_allowed_amount_per_claim": 900.0}
    overwrite_input_table(
        folder,
        "provider_scenarios",
        [REQUEST | {"scenario_id": 1}, REQUEST | price_override],
    )
    overwrite_input_table(
        folder, "provider_profiles", [{"provider_id": 1, "annual_claims": 100_000}]
    )
    overwrite_input_table(
        folder, "plan_filings", builders.filings(FILING_METRICS | {"plan_year": 2025})
    )
    for feed in PAYMENT_FEEDS.values():
        overwrite_input_table(folder, feed.table, [])
    return folder


def run_what_if(outputs, inputs):
    return what_if.answer(
        outputs, inputs["provider_scenarios"], inputs["provider_profiles"]
    )


def overwrite_input_table(inputs, table_name, rows):
    pq.write_table(
        builders.make_arrow_table(table_name, rows), table_path(inputs.root, table_name)
    )


def test_update_basis_rereads_only_changed_inputs(spark, inputs, tmp_path):
    outputs = Outputs(spark, str(tmp_path / "out"))
    assert what_if.update_basis(outputs, inputs) == list(what_if.BASIS_DEPENDENCIES)
    initial_df = run_what_if(outputs, inputs)

    # Corrupt the file but preserve its size and mtime, so it looks unchanged and any attempt to read it fails.
    filings_path = Path(table_path(inputs.root, "plan_filings"))
    original_stat = filings_path.stat()
    filings_path.write_bytes(bytes(original_stat.st_size))
    os.utime(filings_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert what_if.update_basis(outputs, inputs) == []
    assert run_what_if(outputs, inputs).collect() == initial_df.collect()

    overwrite_input_table(
        inputs,
        "inpatient_payments",
        [{"tot_dschrgs": 1.0, "avg_tot_pymt_amt": 20_000.0}],
    )
    overwrite_input_table(
        inputs,
        "outpatient_payments",
        [{"apc_cd": "1", "capc_srvcs": 1.0, "avg_mdcr_alowd_amt": 0.0}],
    )
    overwrite_input_table(
        inputs, "physician_payments", [{"tot_srvcs": 1.0, "tot_mdcr_alowd_amt": 0.0}]
    )
    assert what_if.update_basis(outputs, inputs) == ["claim_value"]

    overwrite_input_table(
        inputs,
        "plan_filings",
        builders.filings(FILING_METRICS | {"plan_year": 2025}, FILING_METRICS),
    )
    assert what_if.update_basis(outputs, inputs) == ["national_funnel", "reason_mix"]
    diff_df = diff_what_if_results(initial_df, run_what_if(outputs, inputs))
    actual = diff_df.select(
        "scenario_id", "claim_value", "basis_year", "old_basis_year"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 840.0, 2024, 2023),
        (2, 900.0, 2024, None),
    ]


def test_cli_detects_new_workbooks(spark, inputs, tmp_path, capsys):
    outputs = Outputs(spark, str(tmp_path / "out"))
    command = ["what-if", inputs.root, outputs.root]
    with pytest.raises(SystemExit, match="no rates yet"):
        cli.main(command)
    cli.main([*command, "--input", inputs.root])
    (table_result,) = outputs.read("what_if_answers").collect()

    (tmp_path / "in" / "workbooks").mkdir()
    content = builders.make_workbook({"Ind QHP": list(zip(*FILING_ROW.items()))})
    (tmp_path / "in" / "workbooks" / "filing_py2026.xlsx").write_bytes(content)
    cli.main([*command, "--input", inputs.root])
    assert "Published anew: national_funnel, reason_mix\n" in capsys.readouterr().out
    (workbook_result,) = outputs.read("what_if_answers").collect()
    assert (table_result.basis_year, workbook_result.basis_year) == (2023, 2024)
    assert workbook_result.total_opportunity == pytest.approx(
        table_result.total_opportunity
    )
