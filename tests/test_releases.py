"""Tests for atomic multi-table releases and for reports built on the published star schema."""

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from claimlens import cli
from claimlens.operators import measures, panels, selection
from claimlens.operators.facts import STAR_TABLES
from claimlens.operators.reports import build_measure_report
from claimlens.operators.restatements import diff_star_schemas
from claimlens.operators.selection import Selection
from claimlens.plans.model import publish_star
from claimlens.plans.outputs import DATASETS, Outputs
from claimlens.sources.buckets import BucketedDataset
from claimlens.sources.defaults import default_taxonomy
from claimlens.sources.formats import Dataset
from claimlens.storage import materialize_table
from tests import builders, executed
from tests.comparing import assert_same_rows

FILTERS = {
    "dim_date": "is_latest",
    "dim_plan": "metal_level = 'Silver'",
    "dim_geography": "state <> 'BB'",
}


def build_star_inputs(spark, *lines):
    plans = materialize_table(
        panels.plan_panel(
            builders.make_dataframe(spark, "plan_filings", builders.filings(*lines))
        )
    )
    return plans, materialize_table(panels.issuer_panel(plans)), default_taxonomy(spark)


def collect_star_rows(star):
    return {name: sorted(map(repr, star[name].collect())) for name in STAR_TABLES}


def make_states_df(spark, *names):
    return builders.make_dataframe(
        spark, "geo_key bigint, state string", list(enumerate(names))
    )


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    """Publish a skewed three-year star schema in which one plan has half of the lines."""
    lines = [
        {
            "plan_year": 2024 + n % 3,
            "plan_id": "hot" if n % 2 == 0 else f"P{n % 301}",
            "issuer_id": n % 7,
            "state": ("AA", "BB", "CC", None, "AA")[n % 5],
            "metal_level": "Gold" if n % 7 == 1 else "Silver",
            "issuer_claims_received_total": "1000",
            "issuer_claims_denied_total": str(n),
            "den_other": str(n),
            "den_administrative": "2",
        }
        for n in range(1200)
    ]
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("served") / "a 100% star"))
    publish_star(outputs, *build_star_inputs(spark, *lines), lines_per_salt=10)
    return outputs


def test_release_is_visible_only_after_successful_commit(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(OSError, match="made-up"), outputs.release() as release:
        release.write("dim_geography", make_states_df(spark, "lost"))
        raise OSError("made-up failure")
    assert not outputs.has("dim_geography")

    with outputs.release() as release:
        assert release.store("dim_geography", make_states_df(spark, "AA")).count() == 1
        assert not outputs.has("dim_geography")
    assert outputs.read("dim_geography").first().state == "AA"


def test_concurrent_releases_are_isolated(spark, tmp_path, capsys):
    outputs = Outputs(spark, str(tmp_path))
    names = ("dim_geography", "state_summary")
    with outputs.release() as release_a, outputs.release() as release_b:
        for release, name in zip(
            (release_a, release_b, release_b, release_a), names * 2
        ):
            release.write(name, make_states_df(spark, release.draft))
    superseded_id, current_id = sorted([release_a.draft, release_b.draft])
    assert {outputs.read(name).first().state for name in names} == {current_id}
    assert {outputs.before(name).read(name).first().state for name in names} == {
        superseded_id
    }

    cli.main(["tables", outputs.root, "--superseded"])
    assert capsys.readouterr().out.split() == [
        str(tmp_path / "releases" / superseded_id)
    ]


def test_star_schema_is_replaced_atomically(spark, tmp_path, monkeypatch):
    outputs = Outputs(spark, str(tmp_path))
    initial_lines = [
        {"plan_id": "B", "den_other": "5"},
        {"plan_id": "C", "den_other": "1"},
    ]
    publish_star(outputs, *build_star_inputs(spark, *initial_lines))
    old_star = outputs.star()
    old_rows = collect_star_rows(old_star)

    # The late-arriving lines come first in filing order, so every plan gets a new surrogate key.
    late_lines = [
        {"plan_id": "A", "plan_year": 2025, "den_other": "7"},
        {"plan_id": "B", "den_other": "2"},
    ]
    full_inputs = build_star_inputs(spark, *late_lines, *initial_lines)
    original_write = Dataset.write

    def fail_on_last_table(dataset, df, path):
        if dataset is DATASETS["fact_denials"]:
            raise OSError("made-up failure")
        original_write(dataset, df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Dataset, "write", fail_on_last_table)
        publish_star(outputs, *full_inputs)
    assert len(list(tmp_path.glob("releases/*/dim_plan/_SUCCESS"))) == 2
    assert collect_star_rows(outputs.star()) == old_rows

    publish_star(outputs, *full_inputs)
    assert collect_star_rows(old_star) == old_rows != collect_star_rows(outputs.star())
    assert_same_rows(
        diff_star_schemas(old_star, outputs.star()).collect(),
        [
            ("fact_denials", 2023, "A", 0, 1, None, 7.0, "added"),
            ("fact_denials", 2024, "B", 1, 2, 5.0, 7.0, "restated"),
            ("fact_denials", 2024, "C", 1, 1, 1.0, 1.0, "unchanged"),
            ("fact_claims_summary", 2023, "1", 0, 1, None, None, "added"),
            ("fact_claims_summary", 2024, "1", 1, 1, None, None, "unchanged"),
        ],
    )


def test_latest_year_report_prunes_partitions_and_scans_once(served, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        selection,
        "materialize_table",
        lambda df: materialized_dfs.append(df) or materialize_table(df),
    )
    star = served.star()
    group_cols = ["dim_date.experience_year", "dim_geography.state"]
    report = build_measure_report(star, group_cols, FILTERS)

    table_dir = Path(served.path("bucketed_denials"))
    latest_year_file_count = len(list(table_dir.glob("date_key=2024/*.parquet")))
    assert [
        executed.count_files_read(df, "bucketed_denials") for df in materialized_dfs
    ] == [[latest_year_file_count]]
    assert 3 * latest_year_file_count == len(list(table_dir.glob("*/*.parquet")))
    assert executed.count_files_read(report, "denials") == []
    csv_report = build_measure_report(
        {name: star[name] for name in STAR_TABLES}, group_cols, FILTERS
    )
    assert_same_rows(report.collect(), csv_report.collect())
    assert all(row.denial_rate_yoy is not None for row in report.collect())


@pytest.mark.parametrize("bucketed", [True, False])
@pytest.mark.parametrize("listed_keys", [0, selection.MAX_IN_LIST_KEYS])
def test_in_list_and_join_filters_match_inner_join(served, bucketed, listed_keys):
    star = {
        name: table
        for name, table in served.star().items()
        if bucketed or name in STAR_TABLES
    }
    expected_df = star["fact_denials"]
    for name, condition in FILTERS.items():
        expected_df = expected_df.join(
            star[name].filter(condition), star[name].columns[0]
        )
    actual_df = Selection.of(star, FILTERS, listed_keys).rows(
        "fact_denials", {"dim_plan": ["plan_id"]}
    )
    assert_same_rows(
        actual_df.collect(), expected_df.select(actual_df.columns).collect()
    )


def test_filter_with_no_matches_returns_no_rows(served):
    assert measures.compute_workload(
        measures.build_denials_view(served.star(), {"dim_date": "date_key < 0"}),
        ["state"],
    ).isEmpty()
    with pytest.raises(ValueError, match="dim_colour"):
        measures.build_denials_view(served.star(), {"dim_colour": "true"})


def test_bucketed_plan_join_avoids_shuffle_and_skew(spark, served, like_a_cluster):
    # Simulate a separate reader session, whose catalog has no entries for the written tables.
    for table in spark.catalog.listTables(pattern="claimlens_*"):
        spark.sql(f"DROP TABLE {table.name}")
    joined_df = Selection.of(served.star()).rows(
        "fact_denials", {"dim_plan": ["plan_id"]}
    )
    operator_names = executed.collect_operator_names(joined_df)
    assert "SortMergeJoinExec" in operator_names and not [
        name for name in operator_names if "Exchange" in name
    ]
    partition_sizes = [
        size
        for _, size in joined_df.filter("plan_id = 'hot'")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1199 and max(partition_sizes) < 0.45 * sum(
        partition_sizes
    )


def test_shuffles_only_lines_with_denials_before_unpivoting(
    spark, tmp_path, monkeypatch, like_a_cluster
):
    shuffle_counts = []
    original_write = BucketedDataset.write

    def record_shuffle_counts(dataset, df, path, buckets):
        if dataset is DATASETS["bucketed_denials"]:
            shuffle_counts.extend(
                executed.count_shuffled_rows(
                    df.repartition(buckets, *dataset.bucket_by)
                )
            )
        original_write(dataset, df, path, buckets)

    monkeypatch.setattr(BucketedDataset, "write", record_shuffle_counts)
    denial_line = {
        "plan_id": "A",
        "den_other": "1",
        "den_administrative": "2",
        "den_benefit_limit": "3",
    }
    outputs = Outputs(spark, str(tmp_path))
    publish_star(
        outputs,
        *build_star_inputs(
            spark, *[denial_line, {"plan_id": "B", "den_other": "0"}] * 200
        ),
        lines_per_salt=50,
    )
    assert max(shuffle_counts) == 200
    assert tuple(
        outputs.read("fact_denials").selectExpr("count(*)", "sum(denials)").first()
    ) == (600, 1200)


def test_diff_of_bucketed_and_unbucketed_star_reports_no_changes(served):
    star = served.star()
    changes = diff_star_schemas(star, {name: star[name] for name in STAR_TABLES})
    assert len(executed.count_files_read(changes, "bucketed_denials")) == 1
    assert {row.change for row in changes.collect()} == {"unchanged"}
    assert sum(row.old_rows for row in changes.collect() if row.member == "hot") == 1199
