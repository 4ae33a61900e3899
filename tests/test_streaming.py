"""Tests for the streaming jobs, restarting each job between batches of synthetic input."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimlens import storage
from claimlens import cli
from claimlens.fields import PAYMENT_FEEDS
from claimlens.operators.funnel import build_funnel
from claimlens.plans.outputs import Outputs
from claimlens.queries.inputs import Tables
from claimlens.sources.defaults import default_column_map
from claimlens.streaming import corrections, filings, payments, scenarios, workbooks
from claimlens.streaming.runtime import (
    SMALL_STATE_PARTITIONS,
    read_file_stream,
    await_all,
)
from tests import builders
from tests.comparing import assert_same_rows


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes rows to a table's landing directory and returns a file stream over it."""

    def write_batch(table, rows):
        landing_dir = tmp_path / table
        landing_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                builders.make_arrow_table(table, rows), tmp_path / "in_transit"
            )
            (tmp_path / "in_transit").rename(
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            )
        return read_file_stream(spark, str(landing_dir), table)

    return write_batch


@pytest.fixture
def crash_before_commit(tmp_path):
    """Return a function that deletes each job's latest checkpoint commit, so its last batch is replayed on restart."""

    def delete_latest_commits():
        for commits_dir in tmp_path.glob("out/stream_progress/*/commits"):
            latest_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            for path in commits_dir.glob("*"):
                if path.name.lstrip(".").partition(".")[0] == latest_commit.name:
                    path.unlink()

    return delete_latest_commits


def test_each_row_is_written_exactly_once_to_panel_or_quarantine(
    outputs, land, crash_before_commit
):
    rows = builders.filings(
        {"den_other": "**"}, {"plan_id": ""}, {"plan_id": "P1"}, {"issuer_id": None}, {}
    )
    for batch in (rows[:2], rows[2:]):
        crash_before_commit()
        for query in filings.start_panel_ingest(land("plan_filings", batch), outputs):
            query.awaitTermination()
    assert_same_rows(
        outputs.read("plan_panel").select("line_id", "den_other_flag").collect(),
        [(1, "suppressed_small_cell"), (3, None), (5, None)],
    )
    assert sorted(
        row.line_id for row in filings.read_quarantined_rows(outputs).collect()
    ) == [2, 4]


def test_late_arriving_first_line_replaces_issuer_contribution(outputs, land):
    first_line, second_line, other_issuer_line = builders.filings(
        {"issuer_claims_received_total": "**"},
        {"issuer_claims_received_total": "500"},
        {"issuer_id": 2, "issuer_claims_received_total": "70"},
    )
    for batch, expected_claims in (
        ([second_line, other_issuer_line], 570),
        ([first_line], 70),
    ):
        filings.start_funnel(land("plan_filings", batch), outputs).awaitTermination()
        (funnel_row,) = filings.read_current_funnel(outputs).collect()
        assert (funnel_row.issuers, funnel_row.claims_received) == (2, expected_claims)


def test_late_file_with_old_modification_time_is_processed(outputs, land, tmp_path):
    first_row, late_row = builders.filings({}, {"issuer_id": 2})
    filings.start_funnel(land("plan_filings", [first_row]), outputs).awaitTermination()
    stream = land("plan_filings", [late_row])
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(tmp_path / "plan_filings" / "1.parquet", (old_mtime, old_mtime))
    filings.start_funnel(stream, outputs).awaitTermination()
    assert filings.read_current_funnel(outputs).first().issuers == 2


def test_upsert_keeps_latest_version_and_replay_is_idempotent(
    outputs, land, crash_before_commit, tmp_path
):
    newer = {"received_at": datetime(2026, 2, 1)}
    older = {"received_at": datetime(2026, 1, 1)}
    rows = builders.filings(
        {"plan_id": "A", **newer},
        {"plan_id": "B", **newer},
        {"plan_id": "A", "plan_year": 2025},
        {"plan_id": "A", **older},
        {"plan_id": "B", **newer},
    )
    corrections.start_plan_corrections(
        land("plan_filings", rows[:3]), outputs
    ).awaitTermination()
    other_partition_files = list(tmp_path.glob("out/current_plans/*/plan_year=2025/*"))
    corrections.start_plan_corrections(
        land("plan_filings", rows[3:]), outputs
    ).awaitTermination()
    crash_before_commit()
    replay_query = corrections.start_plan_corrections(land("plan_filings", []), outputs)
    replay_query.awaitTermination()

    assert [progress.batchId for progress in replay_query.recentProgress][:1] == [1]
    assert_same_rows(
        corrections.read_current_plans(outputs)
        .select("plan_year", "plan_id", "line_id", "versions")
        .collect(),
        [(2026, "A", 1, 2), (2026, "B", 5, 2), (2025, "A", 3, 1)],
    )
    assert other_partition_files and all(
        path.exists() for path in other_partition_files
    )


def test_single_row_batch_writes_one_row_per_table(
    outputs, land, crash_before_commit, tmp_path
):
    amended_row, *rows = builders.filings(
        {
            "plan_id": "P9",
            "issuer_id": 7,
            "issuer_claims_received_total": "5",
            "received_at": datetime(2026, 1, 1),
        },
        *({"issuer_id": n, "issuer_claims_received_total": "100"} for n in range(300)),
    )
    for batch in (rows, [amended_row]):
        files_before = set(tmp_path.glob("out/*/batches-*/**/*.parquet"))
        stream = land("plan_filings", batch)
        await_all(
            [
                corrections.start_plan_corrections(stream, outputs),
                filings.start_funnel(stream, outputs),
            ]
        )
    crash_before_commit()
    await_all(
        [
            corrections.start_plan_corrections(stream, outputs),
            filings.start_funnel(stream, outputs),
        ]
    )

    files_after = set(tmp_path.glob("out/*/batches-*/**/*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 3
    )
    assert filings.read_current_funnel(outputs).select(
        "issuers", "claims_received"
    ).first() == (300, 299 * 100 + 5)
    plans = {
        row.plan_id: (row.line_id, row.versions)
        for row in corrections.read_current_plans(outputs).collect()
    }
    assert len(plans) == 300 and plans["P9"] == (1, 2)


def test_very_late_row_updates_its_weekly_aggregate(outputs, land, configure):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "500",
        }
    )
    rows = builders.filings(
        {"received_at": datetime(2025, 12, 31, 23, 59)},
        {"received_at": datetime(2027, 6, 7), "den_other": "*"},
        {"received_at": datetime(2026, 1, 4, 23, 59)},
    )
    for batch in (rows[:2], rows[2:]):
        query = filings.start_quality_monitor(land("plan_filings", batch), outputs)
        query.awaitTermination()
        assert (
            query.lastProgress.stateOperators[0].numShufflePartitions
            == SMALL_STATE_PARTITIONS
        )
    assert outputs.spark.conf.get("spark.sql.shuffle.partitions") == "500"
    weekly_df = filings.read_current_quality(outputs)
    assert_same_rows(
        weekly_df.select(
            "week_start", "source_rows", "late_lines", "suppressed_lines"
        ).collect(),
        [(date(2025, 12, 29), 2, 1, 0), (date(2027, 6, 7), 1, 1, 1)],
    )


def test_unit_prices_are_volume_weighted_across_batches(outputs, land):
    def land_feeds(**rows):
        return {
            setting: land(feed.table, rows.get(setting, []))
            for setting, feed in PAYMENT_FEEDS.items()
        }

    query = payments.start_unit_prices(land_feeds(), outputs, every="100 milliseconds")
    try:
        for volume, price in ((1, 100), (3, 200)):
            land_feeds(
                inpatient=[
                    {"tot_dschrgs": volume, "avg_tot_pymt_amt": price},
                    {"tot_dschrgs": 9},
                ]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        payments.read_current_unit_prices(outputs).collect(),
        [("inpatient", 2, 4.0, 700.0, 175.0)],
    )


def test_scenario_requests_are_deduplicated(
    spark, small_tables, outputs, land, crash_before_commit
):
    tables = Tables(spark, small_tables)
    outputs.write_all(
        national_funnel=build_funnel(tables.issuers()), reason_mix=tables.mix()
    )
    providers_df = builders.make_dataframe(
        spark, "provider_profiles", [{"provider_id": 1, "annual_claims": 50_000}]
    )
    baseline = {"scenario_id": 1, "provider_id": 1}
    unknown_provider = {"scenario_id": 2, "provider_id": 9}
    doubled_claims = {"scenario_id": 3, "provider_id": 1, "annual_claims": 100_000}
    for batch in ([baseline, baseline, unknown_provider], [baseline, doubled_claims]):
        crash_before_commit()
        scenarios.start_scenario_valuation(
            land("provider_scenarios", batch), providers_df, outputs
        ).awaitTermination()

    baseline_row, doubled_row = (
        scenarios.read_scenario_results(outputs).orderBy("scenario_id").collect()
    )
    assert (baseline_row.scenario_id, doubled_row.scenario_id) == (1, 3)
    assert (
        baseline_row.total_opportunity > 0
        and doubled_row.total_opportunity
        == pytest.approx(2 * baseline_row.total_opportunity)
    )


def test_cli_processes_scenario_requests(spark, small_tables, outputs, land, tmp_path):
    input_dir = builders.write_tables(
        tmp_path, provider_profiles=[{"provider_id": 1, "annual_claims": 50_000}]
    )
    land("provider_scenarios", [{"scenario_id": 1, "provider_id": 1}])
    command = ["stream", "scenario_valuation", input_dir, outputs.root]
    with pytest.raises(StreamingQueryException, match="national_funnel"):
        cli.main(command)

    tables = Tables(spark, small_tables)
    outputs.write_all(
        national_funnel=build_funnel(tables.issuers()), reason_mix=tables.mix()
    )
    cli.main(command)
    assert [
        row.annual_claims for row in scenarios.read_scenario_results(outputs).collect()
    ] == [50_000]


def test_each_workbook_is_loaded_or_rejected_exactly_once(
    spark, outputs, crash_before_commit, tmp_path
):
    header = [
        "State",
        "Issuer_ID",
        "Plan_ID",
        "Plan_Number_Claims_Denied",
        "Plan_Number_Claims_Denied_Other",
    ]
    valid_xlsx = builders.make_workbook(
        {
            "Ind QHP": [
                header,
                ["AA", 1, "A", 5, 5],
                [],
                ["AA", 1, "B", 5, 9],
                ["Legend"],
            ]
        }
    )
    batches = (
        {0: b"", 1: valid_xlsx, 2: valid_xlsx[:99]},
        {
            3: builders.make_workbook({"Other": [header]}),
            4: builders.make_workbook({"Ind QHP": []}),
            5: builders.make_workbook({"Ind QHP": [header]}),
        },
    )
    (tmp_path / "in").mkdir()
    checkpoints_before = storage.list_names(spark, storage.get_checkpoint_dir(spark))
    for batch in batches:
        crash_before_commit()
        for file_id, content in batch.items():
            (tmp_path / "in" / f"filing_py2022_id{file_id}.xlsx").write_bytes(content)
        workbooks.start_workbook_ingest(
            str(tmp_path / "in"), default_column_map(spark), outputs
        ).awaitTermination()

    assert_same_rows(
        workbooks.read_ledger(outputs)
        .drop("file_name", "plan_year", "reason")
        .collect(),
        [
            (0, "unreadable", None, None, None),
            (1, "ok", 3, 2, 1),
            (2, "unreadable", None, None, None),
            (3, "no_sheet", None, None, None),
            (4, "no_header", None, None, None),
            (5, "ok", 0, 0, 0),
        ],
    )
    assert sorted(row.plan_id for row in outputs.read("plan_panel").collect()) == [
        "A",
        "B",
    ]
    assert (
        storage.list_names(spark, storage.get_checkpoint_dir(spark))
        == checkpoints_before
    )


def test_workbooks_with_duplicate_ids_are_rejected_and_others_loaded(
    spark, outputs, crash_before_commit, tmp_path
):
    valid_xlsx = builders.make_workbook(
        {"Ind QHP": [["State", "Issuer_ID", "Plan_ID"], ["AA", 1, "A"]]}
    )
    batches = (
        {
            "a_py2025_id1.xlsx": "shared_id",
            "a_py2026_id1.xlsx": "shared_id",
            "a 100%_py2026_id2.xlsx": "ok",
        },
        {"b_py2026_id2.xlsx": "shared_id", "b_py2026_id3.xlsx": "ok"},
    )
    (tmp_path / "in").mkdir()
    for batch in batches:
        crash_before_commit()
        for name in batch:
            (tmp_path / "in" / name).write_bytes(valid_xlsx)
        workbooks.start_workbook_ingest(
            str(tmp_path / "in"), default_column_map(spark), outputs
        ).awaitTermination()
    ledger_rows = workbooks.read_ledger(outputs).select("file_name", "status").collect()
    assert_same_rows(ledger_rows, (batches[0] | batches[1]).items())
    assert sorted(row.file_id for row in outputs.read("plan_panel").collect()) == [2, 3]
