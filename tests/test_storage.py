"""Tests for file formats, snapshots and scratch storage."""

import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from claimlens import storage
from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.operators.payment_lines import parse_payment_lines
from claimlens.parameters import ASSUMPTIONS
from claimlens.plans import price
from claimlens.plans.outputs import Outputs
from claimlens.queries import ingest, pricing, quality
from claimlens.queries.inputs import Tables
from claimlens.sources.formats import Dataset
from claimlens.sources.layers import LayeredTable
from claimlens.sources.payment_files import read_payment_csv
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, run_sql


def test_csv_round_trips_through_spark_and_python_readers(spark, tmp_path):
    # Synthetic strings covering edge cases that CSV writers often mishandle.
    texts = [
        "",
        " padded\t",
        "a,b",
        '"',
        'say "no"',
        "back\\",
        '\\"',
        "lone\rreturn",
        "two\r\nlines",
        "\n",
        "#é",
    ]
    texts += ['\0"\0', "x" * 99_000]
    texts += [
        "".join(chars)
        for size in (1, 2, 3, 4)
        for chars in product('"\0\ufdd0a,\n', repeat=size)
    ]
    dataset = Dataset("csv", "note string, n int")
    path = str(tmp_path / "notes")
    rows = [(note, n) for n, note in enumerate(texts)]
    dataset.write(make_dataframe(spark, dataset.schema, rows), path)

    assert_same_rows(dataset.read(spark, path).collect(), rows)
    files = [
        part.open(newline="", encoding="utf-8") for part in Path(path).glob("*.csv")
    ]
    assert_same_rows(
        [
            (row["note"], int(row["n"]))
            for file in files
            for row in csv.DictReader(file)
        ],
        rows,
    )


def test_upsert_replaces_only_findings_with_same_dq_id(spark, awkward_tables):
    log = quality.dq_log_upsert(spark, awkward_tables)
    _, other_findings = run_sql(
        "FROM prior_findings WHERE dq_id <> 'DQ-010'", awkward_tables
    )
    assert_same_rows(log.filter("dq_id <> 'DQ-010'").collect(), other_findings)
    (finding,) = log.filter("dq_id = 'DQ-010'").collect()
    assert finding[1:4] == ("Critical", "n/a", "MUP_OUT Avg_Mdcr_Alowd_Amt (scope)")
    assert (
        finding.rows_affected
        == pricing.dq_price_scope(spark, awkward_tables).first().priced_rows
    )


def test_quality_log_is_created_if_missing_and_unchanged_by_failed_write(
    spark, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    price.upsert_price_scope_finding(
        outputs, make_dataframe(spark, "outpatient_payments", [])
    )
    (log_row,) = outputs.read("quality_log").collect()
    assert log_row.rows_affected == 0 and log_row.finding and log_row.treatment

    with pytest.raises(Exception, match="made-up failure"):
        outputs.write(
            "quality_log",
            with_columns(
                outputs.read("quality_log"),
                field="raise_error('made-up failure') || ''",
            ),
        )
    assert outputs.read("quality_log").collect() == [log_row]


def test_stale_claim_value_is_not_reused(
    spark, small_tables, tables_without_filings, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    assert (
        not pricing.claim_value_summary(spark, tables_without_filings, outputs.root)
        .first()
        .derived
    )
    assert not list(tmp_path.rglob("claim_value"))

    derived_summary = pricing.claim_value_summary(
        spark, small_tables, outputs.root
    ).first()
    claim_value = price.load_published_assumptions(outputs)[0]
    assert (claim_value.base, claim_value.low, claim_value.high) == derived_summary[:3]

    assert (
        not pricing.claim_value_summary(spark, tables_without_filings, outputs.root)
        .first()
        .derived
    )
    assert price.load_published_assumptions(outputs) == ASSUMPTIONS


def test_payment_csv_files_are_read_by_column_name(spark, tmp_path):
    path = tmp_path / "outpatient.csv"
    lines = [
        "Avg_Mdcr_Alowd_Amt,Extra.Column,APC_CD,capc_srvcs",
        '12.5,"a, ""b""",007, 3 ',
        "12f,x,008,NaN",
    ]
    path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    payments = read_payment_csv(spark, str(path), "outpatient_procedural")
    assert_same_rows(
        payments.select(
            "apc_cd", "capc_srvcs", "avg_mdcr_alowd_amt", "provider_id"
        ).collect(),
        [("007", 3.0, 12.5, None), ("008", None, None, None)],
    )
    with pytest.raises(ValueError, match="tot_dschrgs"):
        read_payment_csv(spark, str(path), "inpatient")


def test_read_payment_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Tot_Srvcs,Tot_Mdcr_Alowd_Amt\n1,200\n")
    (tmp_path / "b.csv").write_text("Tot_Mdcr_Alowd_Amt,Tot_Srvcs\n200,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_payment_csv(spark, str(tmp_path), "professional").collect()


def test_line_ingestion_handles_different_headers_across_input_splits(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    input_dir = tmp_path / "payment_files" / "professional"
    input_dir.mkdir(parents=True)
    (input_dir / "a.csv").write_text(
        "Tot_Srvcs,Tot_Mdcr_Alowd_Amt\r\n"
        + "".join(f"{n},5\r\n" for n in range(2, 1500))
    )
    (input_dir / "b.csv").write_text("Tot_Mdcr_Alowd_Amt,Tot_Srvcs\n\n5,3\n")
    lines = ingest.payment_csv_ingest(spark, str(tmp_path)).select(
        "line_num", "volume", "dollars"
    )
    assert_same_rows(
        lines.collect(), [(n, float(n), 5.0) for n in (3, *range(2, 1500))]
    )


def test_line_with_malformed_quotes_yields_one_row(spark):
    texts = [
        "Tot_Srvcs,Name,Tot_Mdcr_Alowd_Amt",
        '1,"never closed,2',
        '1,"' + 'a""' * 50_000 + '",2',
    ]
    lines = make_dataframe(
        spark,
        "payment_csv_lines",
        [(1, "professional", n, line) for n, line in enumerate(texts, start=1)],
    )
    statuses = {
        row.line_num: row.status for row in parse_payment_lines(lines).collect()
    }
    assert sorted(statuses) == [2, 3] and statuses[3] == "ok"


def test_quarantined_payment_lines_preserve_raw_text(spark, awkward_tables, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    lines = Tables(spark, awkward_tables)["payment_csv_lines"]
    price.ingest_payment_lines(outputs, lines)
    quarantined_df = outputs.read("quarantined_payment_lines")
    assert {row.status for row in quarantined_df.collect()} == {
        "bad_header",
        "malformed",
        "unusable",
    }
    assert quarantined_df.select(lines.columns).exceptAll(lines).isEmpty()


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(storage.CHECKPOINT_SETTING) in storage.new_scratch_dir(
        spark, "test"
    )


def test_temporary_table_deletes_only_its_own_files(spark):
    materialized_df = storage.materialize_table(spark.range(3))
    with storage.temporary_table(materialized_df, spark) as temp_df:
        files = temp_df.inputFiles()
        assert temp_df.count() == 3
    assert files and not any(storage.exists(spark, file) for file in files)
    assert materialized_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    unconfigured_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_checkpoint_dir(unconfigured_session)


def test_layered_table_compacts_layers_and_upserts_idempotently(spark, tmp_path):
    dataset = Dataset("parquet", "k bigint, n bigint")
    table = LayeredTable(
        spark, str(tmp_path), dataset, lambda df: aggregate_by(df, ["k"], n="sum(n)")
    )
    assert table.read().collect() == []
    for batch_id in (0, 1, 1, 2, 3, 0, 4):
        table.upsert(
            make_dataframe(spark, dataset.schema, [(batch_id % 2, 1)]), batch_id
        )
    (latest_success_marker,) = tmp_path.glob("batches-*-4-*/_SUCCESS")
    latest_success_marker.unlink()
    assert dict(table.read().collect()) == {0: 2, 1: 2}
    table.upsert(make_dataframe(spark, dataset.schema, [(0, 1)]), 4)
    assert dict(table.read().collect()) == {0: 3, 1: 2}
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
