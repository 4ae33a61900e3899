"""Tests that sums and unit prices are deterministic regardless of row order."""

import math
import random

import pytest

from claimlens.functions.sql import aggregate_by
from claimlens.operators import pricing
from claimlens.operators.sums import ExactSums
from claimlens.queries.inputs import Tables
from tests.builders import make_dataframe

SUMS = ExactSums(("x",))


def collect_totals(partial_sums_df, group_cols):
    return aggregate_by(partial_sums_df, group_cols, total=SUMS.total("x")).collect()


def test_sums_are_order_independent_and_accurate_at_any_magnitude(spark):
    rng = random.Random(0)
    groups = {
        "prices": [round(rng.lognormvariate(5, 3), 2) for _ in range(3000)],
        "signed": [
            rng.uniform(-1, 2) * 10 ** rng.randint(-20, 20) for _ in range(3000)
        ],
        "borders": [
            math.nextafter(2.0 ** (8 * band), toward)
            for band in range(-3, 4)
            for toward in (0, math.inf)
        ],
        "cancelling": [1e18, 0.1, -1e18],
        "tiny": [5e-324, 1e-310, 3e-320],
        "huge": [1.7e308, -1e308, 1.0],
        "zero": [0.0, -0.0, None],
        "unbounded": [math.inf, 1.0],
        "none": [None],
    }
    rows = [(name, x) for name, values in groups.items() for x in values]
    results = []
    for num_partitions in (1, 3, 8):
        rng.shuffle(rows)
        df = make_dataframe(spark, "name string, x double", rows).repartition(
            num_partitions
        )
        results.append(dict(collect_totals(SUMS.parts(df, ["name"]), ["name"])))
    assert results[0] == results[1] == results[2]
    expected = {
        name: pytest.approx(math.fsum(filter(None, values)), rel=1e-15, abs=0)
        for name, values in groups.items()
    }
    assert results[0] == expected | {"none": None}

    subgroup_sums_df = SUMS.parts(
        df.selectExpr("*", "hash(x) % 9 AS part"), ["name", "part"]
    )
    assert (
        dict(collect_totals(SUMS.regrouped(subgroup_sums_df, ["name"]), ["name"]))
        == results[0]
    )


def test_unit_prices_are_bit_identical_under_any_partitioning(spark, medium_tables):
    payments = pricing.union_payment_tables(Tables(spark, medium_tables).payments())
    layouts = [
        payments,
        payments.repartition(7, "biller_id"),
        payments.orderBy("amount"),
        payments.coalesce(1),
    ]
    assert len({pricing.compute_feed_totals(df).first() for df in layouts}) == 1
    assert len({df.selectExpr("sum(amount)").first() for df in layouts}) > 1
