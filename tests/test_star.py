"""Tests for the SCD Type 2 payer dimension, referential integrity and star schema measures."""

import random

import pytest

from claimlens.operators import dimensions, facts, measures
from claimlens.plans import incremental
from claimlens.plans.model import build_star
from claimlens.plans.outputs import Outputs
from claimlens.queries.inputs import Tables
from claimlens.queries.sql import definition
from claimlens.storage import materialize
from tests import executed
from tests.builders import make_dataframe
from tests.comparing import assert_matches_sql, assert_same_rows

ISSUER_YEAR_SCHEMA = (
    "issuer_id bigint, experience_year int, issuer_name string, state string"
)


@pytest.fixture(scope="module")
def star(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)
    star_tables = build_star(
        tables.reconciled_lines(),
        tables.issuers_with_plans(),
        tables["reason_taxonomy"],
    )
    return {name: materialize(table) for name, table in star_tables.items()}


def test_reverted_payer_name_creates_new_version(spark):
    issuer_years = [
        (1, 2020, "A", "AA"),
        (1, 2021, " A ", "BB"),
        (1, 2023, "B", "CC"),
        (1, 2024, "A", None),
    ]
    assert_same_rows(
        dimensions.dim_payer(
            make_dataframe(spark, ISSUER_YEAR_SCHEMA, issuer_years)
        ).collect(),
        [
            (1, 1, "A", "CC", 2020, 2021, False),
            (2, 1, "B", None, 2023, 2023, False),
            (3, 1, "A", None, 2024, 9999, True),
        ],
    )


def test_incremental_merge_preserves_surrogate_keys_and_matches_full_build(
    spark, tmp_path
):
    rng, years = random.Random(3), range(2020, 2024)
    issuer_years = [
        (
            issuer,
            year,
            rng.choice(("A", "A ", "B", None)),
            rng.choice(("AA", "BB", None)),
        )
        for issuer in range(40)
        for year in years
        if rng.random() < 0.7
    ]
    issuers = make_dataframe(spark, ISSUER_YEAR_SCHEMA, issuer_years)
    outputs = Outputs(spark, str(tmp_path))
    previous_keys = {}
    for year in years:
        incremental.merge_payer_year(
            outputs, issuers.filter(f"experience_year = {year}")
        )
        keys = {
            row.payer_key: (row.issuer_id, row.valid_from_year)
            for row in outputs.read("payer_history").collect()
        }
        assert previous_keys.items() <= keys.items() and sorted(keys) == list(
            range(1, len(keys) + 1)
        )
        previous_keys = keys
    assert_same_rows(
        outputs.read("payer_history").drop("payer_key").collect(),
        dimensions.payer_history(issuers).drop("payer_key").collect(),
    )


def test_orphan_check_flags_missing_dimension_keys_and_ignores_duplicates(star):
    plans = star["dim_plan"].filter("plan_key <> 1")
    checks = facts.orphan_keys(
        facts.check_fact_integrity(star | {"dim_plan": plans.union(plans)})
    )
    (row,) = checks.filter("foreign_key = 'plan_key'").collect()
    denials = star["fact_denials"]
    assert row[3:] == (denials.count(), denials.filter("plan_key = 1").count(), "FAIL")


def test_integrity_check_preaggregates_by_plan_and_counts_orphans_per_foreign_key(
    spark, like_a_cluster
):
    key_exprs = (
        "int(id % 5) AS date_key",
        "nullif(id div 5 % 10, 9) AS reason_key",
        "id div 50 % 4 AS geo_key",
    )
    denials = spark.range(10_000, numPartitions=2).selectExpr(
        *key_exprs, "id div 50 AS plan_key", "2D AS denials"
    )
    claims = denials.filter("plan_key = 0").selectExpr(
        "*", "plan_key AS payer_key", "denials AS claims_denied"
    )
    dimension_sizes = {
        "date_key": 4,
        "reason_key": 10,
        "geo_key": 3,
        "plan_key": 190,
        "payer_key": 1,
    }
    tables = {
        facts.DIMENSION_BY_KEY[key]: spark.range(size).toDF(key)
        for key, size in dimension_sizes.items()
    }
    integrity = facts.check_fact_integrity(
        tables | {"fact_denials": denials, "fact_claims_summary": claims}
    )
    # Each of the 200 plans has rows with and without a known year, and with and without a known reason.
    assert max(executed.count_shuffled_rows(integrity)) == 200 * 2 * 2
    (denials_check,) = (
        row for row in integrity.collect() if row.fact_table == "fact_denials"
    )
    assert denials_check[1:4] == (10_000, 20_000, 10_000 - 143 * 4 * 9)
    orphan_counts = {
        row.foreign_key: row.orphan_rows for row in denials_check.relationships
    }
    assert orphan_counts == {
        "date_key": 2000,
        "plan_key": 500,
        "reason_key": 1000,
        "geo_key": 2500,
    }


def test_claim_measures_match_reference_sql(star, awkward_tables):
    claims = measures.build_claims_view(star)
    cube = measures.compute_claim_measures_cube(
        claims, {"experience_year": "year", "state": "state"}
    )
    assert_matches_sql(cube, definition("measure_claims_cube"), awkward_tables)
    overall = measures.compute_claim_measures(claims)
    assert_same_rows(
        overall.collect(),
        cube.filter("grain = 'all'").select(overall.columns).collect(),
    )
    assert measures.compute_excess_denials(claims).first().denial_rate == pytest.approx(
        overall.first().denial_rate
    )


def test_denial_measures_match_reference_sql(star, awkward_tables):
    shares = measures.compute_reason_shares(
        measures.build_denials_view(star),
        ["experience_year", "metal_level"],
        ["denial_reason_code", "rcm_stage"],
        show="denial_reason_code <> 'den_other'",
    )
    assert_matches_sql(shares, definition("measure_reason_share"), awkward_tables)


def test_yoy_change_is_null_when_prior_year_is_missing(spark):
    claims = make_dataframe(
        spark,
        "experience_year int, claims_denied double, claims_received double",
        [(2020, 1, 10), (2021, 2, 10), (2023, 4, 10)],
    )
    changes = measures.denial_rate_yoy(claims).select(
        "experience_year", "denial_rate_yoy"
    )
    assert_same_rows(changes.collect(), [(2020, None), (2021, 0.1), (2023, None)])
