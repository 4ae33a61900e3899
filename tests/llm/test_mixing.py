"""Test per-source target sizes and the resampling that meets them."""

import re
from collections import Counter

import pytest

from claimlens.llm import mixing, queries
from tests.builders import make_dataframe
from tests.llm import corpus


def _reference_targets(sizes):
    """Compute targets from cyclic weights 5, 2, 1, repeatedly redistributing any excess over 3x a source's size."""
    weights = {
        name: (5, 2, 1)[n % 3]
        for n, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: (sum(sizes.values()) - sum(capped.values()))
            * uncapped[name]
            / sum(uncapped.values())
            for name in uncapped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes_df = make_dataframe(
        spark,
        "source string, size bigint",
        [("B", 10), ("a", 60), ("b", 0), ("é", 500), (None, 430)],
    )
    rates = {
        row.source: (row.target, row.rate)
        for row in queries.cycled_rates(sizes_df).collect()
    }
    assert (rates["B"], rates["a"], rates["b"]) == ((30, 3), (180, 3), (0, 0))
    assert (rates["é"][0], rates[None][0]) == pytest.approx((790 * 5 / 7, 790 * 2 / 7))


def test_query_and_mix_match_brute_force_on_edge_cases(spark, tmp_path):
    rows = corpus.make_edge_case_rows()
    docs_df = corpus.with_clashing_columns(
        corpus.make_docs_df(spark, rows), "size", "copies", "target"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    word_counts = {}
    source_by_id = {}
    sizes = Counter()
    for doc_id, text, _, source in rows:
        word_counts[doc_id], source_by_id[doc_id] = (
            len(corpus.ascii_lower_bytes(text).split()),
            source,
        )
        sizes[source] += word_counts[doc_id]

    plan_rows = queries.source_mix(spark, str(tmp_path)).collect()
    copies = Counter()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        source = source_by_id[row.doc_id]
        assert (row.size, row.source_size) == (word_counts[row.doc_id], sizes[source])
        assert row.target == pytest.approx(_reference_targets(sizes)[source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and row.taken == row.copies * row.size <= 3 * row.size
        )
        copies[row.doc_id] += row.copies

    mixed_rows = mixing.mix(
        docs_df, queries.cycled_rates(mixing.with_size(docs_df))
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == copies
    assert set(map(tuple, mixed_rows)) <= {
        (*row, *corpus.CLASHING_COLUMNS, "size", "copies", "target") for row in rows
    }


def test_skewed_source_meets_target_for_any_partitioning_without_python_udfs(
    spark, like_a_cluster
):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 7) + 1) AS text",
        "IF(id % 3 = 0, 'hot', string(id % 5)) AS source",
    )
    rates_df = queries.cycled_rates(mixing.with_size(docs_df))
    mixed_df = mixing.with_size(mixing.mix(docs_df, rates_df))
    sampled_sizes = dict(mixed_df.groupBy("source").sum("size").collect())
    assert sampled_sizes == pytest.approx(
        dict(rates_df.select("source", "target").collect()), rel=0.05
    )
    assert sampled_sizes == dict(
        mixing.source_sizes(
            mixing.with_size(mixing.mix(docs_df.repartition(7), rates_df))
        ).collect()
    )
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus.make_docs_df(spark, [])
    assert (
        mixing.mix(docs_df, queries.cycled_rates(mixing.with_size(docs_df))).collect()
        == []
    )
