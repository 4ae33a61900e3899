"""Check that every query with an SQL definition returns exactly the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from itertools import product

import pytest

from claimlens.queries import quality, sql
from claimlens.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql

SQL_DEFINED_QUERIES = [
    name for name in QUERIES if resources.files(sql).joinpath(f"{name}.sql").is_file()
]

# Queries that return rows or defaults even when there are no filings.
EMPTY_FILINGS_QUERIES = (
    "claim_value_derivation",
    "claim_value_summary",
    "column_profile",
    "data_vintage",
    "dim_payer_merge",
    "dq_overstatement",
    "dq_price_scope",
    "funnel_stages",
    "mapping_lineage",
    "measure_claims_cube",
    "plan_year_reload",
    "pooled_funnel",
    "rate_basis",
    "reason_mix",
    "reconciliation_rate",
    "refresh_resume",
    "what_if_valuation",
)

CASES = [
    *product(["small_tables", "awkward_tables"], SQL_DEFINED_QUERIES),
    *product(["tables_without_filings"], EMPTY_FILINGS_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run all selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(data_dir, name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), sql.definition(name), data_dir
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(
                compare, request.getfixturevalue(case["tables"]), case["name"]
            )
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_sql_definition(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "tables", ["small_tables", "awkward_tables", "tables_without_filings"]
)
def test_quality_log_counts_and_describes_every_finding(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_df = quality.quality_log(spark, data_dir)
    assert_matches_sql(
        log_df.drop("finding", "treatment"), sql.definition("finding_counts"), data_dir
    )
    assert all(row.finding and row.treatment for row in log_df.collect())
