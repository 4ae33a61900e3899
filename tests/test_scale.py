"""Tests for operators that partition large and skewed tables evenly, checked against plain Python."""

import random
import re
import statistics

import pytest
from pyspark.sql.functions import spark_partition_id

from claimlens.fields import REASONS
from claimlens.operators import facts, ordering, panels, peers, scenarios, sheets, skew
from claimlens.operators.components import with_component
from claimlens.queries.catalog import QUERIES
from claimlens.queries.inputs import Tables
from claimlens.sources.defaults import default_column_map
from tests import executed
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def capture_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.usefixtures("like_a_cluster")
class TestOnManyPartitions:
    def test_dense_keys_are_ordered_and_contiguous(self, spark):
        values = random.Random(0).sample(range(-(10**12), 10**12), 3000)
        keyed_df = ordering.with_dense_key(
            make_dataframe(spark, "v bigint", [(v,) for v in values]),
            "k",
            ["v"],
            after=10,
        )
        assert_same_rows(keyed_df.collect(), enumerate(sorted(values), start=11))
        assert largest_partition_share(keyed_df) < 0.15

    def test_ranks_and_medians_are_exact_across_partitions(self, spark):
        rng = random.Random(1)
        groups = {
            "huge": [rng.choice((0.25, rng.randrange(400) / 400)) for _ in range(3000)],
            "ties": [0.1, 0.2, 0.2, 0.4],
            "even": [0.1, 0.2, 0.3, 0.4],
            "one": [0.5],
        }
        members = [(name, value) for name, values in groups.items() for value in values]
        df = make_dataframe(
            spark,
            "id int, g string, v double",
            [(n, *member) for n, member in enumerate(members)],
        )
        percentiles_df = peers.with_peer_percentiles(df, ["g"], "v", "id")

        ranked = {name: sorted(values) for name, values in groups.items()}
        medians = {name: statistics.median(values) for name, values in groups.items()}
        expected = [
            (
                n,
                len(ranked[g]),
                (ranked[g].index(v) + (ranked[g].count(v) + 1) / 2) / len(ranked[g]),
                medians[g],
            )
            for n, (g, v) in enumerate(members)
        ]
        assert_same_rows(
            percentiles_df.select("id", "peers", "percentile", "median").collect(),
            expected,
        )
        assert largest_partition_share(percentiles_df) < 0.2

    def test_dimension_joins_avoid_skew_on_hot_keys(self, spark):
        fact = spark.range(30_000).selectExpr(
            "IF(id % 3 = 0, 0, id) AS plan_key", "id % 2 AS geo_key", "id AS denials"
        )
        for key in ("plan_key", "geo_key"):
            joined_df = facts.with_dimensions(
                fact,
                {key: spark.range(30_000).selectExpr(f"id AS {key}", "-id AS label")},
            )
            assert (
                joined_df.filter(f"label = -{key}").count()
                == joined_df.count()
                == 30_000
            )
            assert largest_partition_share(joined_df) < 0.2

    def test_fact_builds_avoid_skew_on_hot_state(self, spark):
        ids = spark.range(30_000).selectExpr(
            "id", "id AS issuer_id", "string(id) AS plan_id", "string(id) AS state"
        )
        lines = ids.selectExpr(
            "issuer_id",
            "plan_id",
            "IF(id % 3 = 0, '0', state) AS state",
            "id AS line_id",
            "2026 AS plan_year",
            "2024 AS experience_year",
            "true AS reason_reconciles",
            *(
                f"1D AS {count_col}"
                for count_col in (
                    "plan_count",
                    *facts.CLAIM_MEASURES.values(),
                    *REASONS,
                )
            ),
        )
        states = ids.selectExpr("state", "id AS geo_key")
        plans = ids.selectExpr("plan_id", "id AS plan_key")
        payers = ids.selectExpr("issuer_id", "id AS payer_key", "true AS is_current")
        reasons = make_dataframe(
            spark, "reason_key int, denial_reason_code string", list(enumerate(REASONS))
        )
        claims = facts.build_fact_claims(lines, payers, states)
        denials = facts.fact_denials(lines, plans, reasons, states)
        for fact, rows_per_line in ((claims, 1), (denials, len(REASONS))):
            counts = fact.selectExpr(
                "count(*)", "count(geo_key)", "count_if(geo_key = 0)"
            ).first()
            assert tuple(counts) == (
                30_000 * rows_per_line,
                30_000 * rows_per_line,
                10_000 * rows_per_line,
            )
            assert largest_partition_share(fact) < 0.2

    def test_group_aggregates_avoid_skew_on_hot_key(self, spark):
        df = spark.range(30_000).selectExpr("id", "IF(id % 2 = 0, -1, id div 10) AS k")
        counts_df = skew.with_group_aggregates(df, ["k"], "id", n="count(*)")
        assert_same_rows(
            counts_df.groupBy("n").count().collect(), [(15_000, 15_000), (5, 15_000)]
        )
        assert largest_partition_share(counts_df) < 0.2

    def test_large_sheet_is_mapped_in_parallel(self, spark):
        cells_expr = "IF(id = 1, array('State', 'Issuer_ID', 'Plan_ID'), array('AA', '1', string(id))) AS cells"
        df = spark.range(1, 100_002).selectExpr(
            "1L AS file_id", "2026 AS plan_year", "int(id) AS row_num", cells_expr
        )
        df = df.checkpoint()
        mapped_df = sheets.map_rows(
            df,
            sheets.resolve_layouts(sheets.find_headers(df), default_column_map(spark)),
        )
        assert mapped_df.filter("plan_id = string(row_num)").count() == 100_000
        assert largest_partition_share(mapped_df) < 0.25

    def test_salted_join_splits_hot_keys_and_matches_left_join(self, spark):
        df = spark.range(30_000).selectExpr(
            "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
        )
        lookup_df = spark.range(20_000).selectExpr("int(id) AS k", "-id AS v")
        joined_df = skew.salted_left_join(df, lookup_df, "k", spread_by="id")
        assert_same_rows(joined_df.collect(), df.join(lookup_df, "k", "left").collect())
        assert largest_partition_share(joined_df) < 0.2

    def test_scenario_validation_avoids_skew_on_hot_provider(self, spark, configure):
        configure({"spark.sql.adaptive.enabled": "false"})
        schema = make_dataframe(spark, "provider_scenarios", []).schema
        requests = spark.range(60_000).selectExpr(
            "id AS scenario_id", "IF(id % 2 = 0, 0, id) AS provider_id"
        )
        providers = spark.range(60_000).selectExpr(
            "id AS provider_id", "50000L AS annual_claims"
        )
        cases = scenarios.filter_accepted(
            scenarios.validate_scenarios(
                scenarios.deduplicate_scenarios(requests.to(schema)), providers
            )
        )
        assert cases.count() == 60_000
        assert largest_partition_share(cases) < 0.2


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    chain = random.Random(2).sample(range(1000), 120)
    edges = [
        (member, f"link{n + step}") for n, member in enumerate(chain) for step in (0, 1)
    ]
    edges += [(member, "hub") for member in range(2000, 2500)] * 2 + [
        (3000, None),
        (3001, None),
        (3002, "alone"),
    ]
    edges_df = make_dataframe(spark, "member int, via string", edges)
    components_df = with_component(
        edges_df.select("member").distinct(), edges_df, "member", "via", "root"
    )
    expected = [(m, min(chain)) for m in chain] + [(m, 2000) for m in range(2000, 2500)]
    assert_same_rows(
        components_df.collect(), expected + [(m, m) for m in (3000, 3001, 3002)]
    )


def test_connected_components_converge_after_many_iterations(spark):
    edges_df = spark.range(40_000).selectExpr(
        "id div 2 AS member", "(id + 1) div 2 AS via"
    )
    components_df = with_component(
        edges_df.select("member").distinct(), edges_df, "member", "via", "root"
    )
    assert_same_rows(components_df.groupBy("root").count().collect(), [(0, 20_000)])


@pytest.mark.parametrize("providers", [12_000, 60_000])
def test_repartition_cases_bounds_partition_size(spark, providers):
    profiles = spark.range(providers).selectExpr(
        "id AS provider_id", "'AA' AS state", "50000L AS annual_claims"
    )
    cases = scenarios.repartition_cases(
        scenarios.build_provider_cases(profiles), "provider_id"
    )
    partition_sizes = [
        size for _, size in cases.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == providers and max(partition_sizes) < 5_000


def test_cross_join_rejects_table_over_row_limit(spark):
    with pytest.raises(Exception, match="at most 2 row"):
        skew.cross_join_small_table(
            spark.range(1), spark.range(3).toDF("n"), at_most=2
        ).collect()


@pytest.mark.parametrize(
    "name",
    [
        "schema_map",
        "national_funnel",
        "sensitivity_summary",
        "payer_appeal_value",
        "state_claim_values",
    ],
)
def test_query_plans_avoid_python_udfs_and_cartesian_joins(
    spark, small_tables, capsys, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        capture_explain_output(QUERIES[name](spark, small_tables), capsys),
    )


@pytest.mark.parametrize(
    "name",
    ["schema_map", "alias_recovery", "dq_plan_exceptions", "plan_peer_percentiles"],
)
def test_joins_to_group_aggregates_do_not_broadcast_detail_rows(
    spark, small_tables, capsys, name
):
    assert "BuildLeft" not in capture_explain_output(
        QUERIES[name](spark, small_tables), capsys
    )


def test_query_prunes_unused_columns(spark, small_tables, capsys):
    plan = capture_explain_output(
        QUERIES["dq_overstatement"](spark, small_tables), capsys
    )
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    received_cols = {
        f"issuer_claims_received_{suffix}" for suffix in ("total", "in", "out")
    }
    assert set(re.findall(r"(\w+):", schema)) == {
        "line_id",
        "plan_year",
        "issuer_id",
        "plan_id",
        *received_cols,
    }
    assert "IsNotNull(issuer_id)" in plan


def test_issuer_lines_are_aggregated_before_sorting_or_parsing(spark, small_tables):
    tables = Tables(spark, small_tables)
    for issuers in (
        tables.issuers(),
        panels.issuer_years(panels.with_issuer_counts(tables.lines())),
    ):
        operators_bottom_up = executed.collect_operator_names(issuers)[::-1]
        assert (
            next(
                name
                for name in operators_bottom_up
                if "Aggregate" in name or "Sort" in name
            )
            == "HashAggregateExec"
        )
    plan_nodes = [
        operator.simpleString(1000)
        for operator in executed.collect_physical_operators(tables.issuers())
    ]
    last_agg_index = next(
        index for index, node in enumerate(plan_nodes) if "Aggregate" in node
    )
    assert "RLIKE" in "".join(plan_nodes[:last_agg_index]) and "RLIKE" not in "".join(
        plan_nodes[last_agg_index + 1 :]
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoinExec"), (9, "SortMergeJoinExec")]
)
def test_filter_by_keys_broadcasts_only_within_limit(
    spark, like_a_cluster, limit, join
):
    filtered_df = skew.filter_by_keys(
        spark.range(100), spark.range(95, 105), limit=limit
    )
    assert join in executed.collect_operator_names(filtered_df)
    assert_same_rows(filtered_df.collect(), [(n,) for n in range(95, 100)])
