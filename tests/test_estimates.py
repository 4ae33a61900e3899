"""Validate sketches against exact results, and models against brute force or held-out data."""

import math
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegressionModel

from claimlens import storage
from claimlens.fields import CLASSIFIED_REASONS, MEASURES, PLAN_MEASURES, REASONS
from claimlens.functions.sql import with_columns
from claimlens.models import overturns, price_fill, reallocation, segments
from claimlens.operators import sketches
from claimlens.queries import denials, estimates, filings, pricing
from claimlens.queries.inputs import Tables
from claimlens.queries.sql import definition
from claimlens.sources.tables import table_path
from tests import builders
from tests.comparing import assert_same_rows, run_sql


def run_reference_sql(name, data_dir):
    columns, rows = run_sql(definition(name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def copy_with_latest_year_perturbed(source_dir, target_dir, measures):
    """Copy the filings, overwriting the given measures with a dummy value for the latest year."""
    rows = pq.read_table(table_path(source_dir, "plan_filings")).to_pylist()
    latest_year = max(row["plan_year"] for row in rows)
    perturbed_rows = [
        row | dict.fromkeys(measures, "123") if row["plan_year"] == latest_year else row
        for row in rows
    ]
    return builders.write_tables(target_dir, plan_filings=perturbed_rows)


class TestSketches:
    def test_distinct_counts_are_within_five_percent(self, spark, medium_tables):
        plans = run_reference_sql("plan_panel", medium_tables).fillna(
            {"state": "Unknown"}
        )
        groups = dict(list(plans.groupby("state"))) | {"all": plans}
        rows = filings.approx_vintage_counts(spark, medium_tables).collect()
        assert {row.state: row.plan_lines for row in rows} == {
            state: len(group) for state, group in groups.items()
        }
        for row in rows:
            exact = (
                groups[row.state].issuer_id.nunique(),
                groups[row.state].plan_id.nunique(),
            )
            assert (row.issuers, row.plans) == pytest.approx(exact, rel=0.05, abs=2)

    def test_rate_quantile_rank_error_is_within_one_percent(self, spark, medium_tables):
        plans = (
            run_reference_sql("plan_panel", medium_tables)
            .dropna(subset="denial_rate")
            .fillna({"plan_type": "Unknown"})
        )
        groups = dict(list(plans.groupby(["experience_year", "plan_type"]).denial_rate))
        rows = denials.approx_rate_quantiles(spark, medium_tables).collect()
        assert {row[:2]: row.rated_lines for row in rows} == {
            key: len(rates) for key, rates in groups.items()
        }
        for row in rows:
            rates = groups[row[:2]].to_numpy()
            for quantile, value in zip(
                (0.1, 0.25, 0.5, 0.75, 0.9), row[3:], strict=True
            ):
                assert value in rates
                assert (rates < value).sum() <= (quantile + 0.01) * len(rates) + 1
                assert (rates <= value).sum() >= (quantile - 0.01) * len(rates) - 1

    @pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
    def test_price_quantiles_are_within_one_bucket_of_exact_values(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        payments = (
            run_reference_sql("usable_payments", data_dir)
            .query("volume > 0")
            .eval("price = amount / volume")
        )
        rows = pricing.approx_price_quantiles(spark, data_dir).collect()
        assert {
            row.setting: row.source_rows for row in rows
        } == payments.setting.value_counts().to_dict()
        for row in rows:
            group = payments[payments.setting == row.setting].sort_values("price")
            exact = [
                group.price[group.volume.cumsum() >= q * group.volume.sum()].iloc[0]
                for q in (0.05, 0.5, 0.95)
            ]
            assert row[2:] == pytest.approx(
                (group.volume.sum(), *exact), rel=sketches.PRICE_BUCKET_WIDTH
            )

    def test_negative_and_zero_prices_sort_below_positive_prices(self, spark):
        rows = [("s", 3, -50), ("s", 3, -2), ("s", 50, 0), ("s", 44, 2)]
        quantiles_df = sketches.price_quantiles(
            builders.make_dataframe(
                spark, "setting string, volume double, price double", rows
            )
        )
        assert quantiles_df.first()[3:] == (-2, 0, 2)


class TestRateModels:
    def test_forecast_beats_last_rate_baseline_without_leakage(
        self, spark, medium_tables, tmp_path
    ):
        forecast = (
            estimates.denial_rate_forecast(spark, medium_tables)
            .toPandas()
            .set_index("issuer_id")
            .sort_index()
        )
        issuers = (
            run_reference_sql("issuer_panel", medium_tables)
            .dropna(subset="denial_rate")
            .sort_values("plan_year")
        )
        history = issuers[issuers.plan_year < issuers.plan_year.max()]
        assert (
            forecast.last_rate.to_dict()
            == history.groupby("issuer_id").denial_rate.last().to_dict()
        )
        assert forecast.predicted_rate.between(0, 1).all()
        mae = forecast.sub(forecast.actual_rate, axis=0).abs().mean()
        assert mae.predicted_rate < mae.last_rate

        perturbed_df = estimates.denial_rate_forecast(
            spark, copy_with_latest_year_perturbed(medium_tables, tmp_path, MEASURES)
        )
        assert (
            dict(perturbed_df.select("issuer_id", "predicted_rate").collect())
            == forecast.predicted_rate.to_dict()
        )

    def test_imputation_beats_issuer_rate_baseline_without_leakage(
        self, spark, medium_tables, tmp_path
    ):
        imputed = (
            estimates.plan_rate_imputation(spark, medium_tables)
            .toPandas()
            .set_index("line_id")
        )
        plans = run_reference_sql("plan_panel", medium_tables)
        assert sorted(imputed.index) == sorted(
            plans.line_id[plans.plan_year == plans.plan_year.max()]
        )
        assert imputed.estimated_rate.between(0, 1).all()
        rates = imputed[["observed_rate", "issuer_rate", "estimated_rate"]].dropna()
        mae = rates.sub(rates.observed_rate, axis=0).abs().mean()
        assert mae.estimated_rate < 0.92 * mae.issuer_rate

        perturbed_dir = copy_with_latest_year_perturbed(
            medium_tables, tmp_path, (*PLAN_MEASURES, *REASONS)
        )
        perturbed_df = estimates.plan_rate_imputation(spark, perturbed_dir).select(
            "line_id", "estimated_rate"
        )
        assert dict(perturbed_df.collect()) == imputed.estimated_rate.to_dict()

    def test_falls_back_to_baseline_without_training_data(self, spark, tmp_path):
        counts = {
            "issuer_claims_received_total": "1000",
            "issuer_claims_denied_total": "250",
        }
        rows = builders.filings(
            counts | {"plan_year": 2025},
            counts | {"metal_level": "New"},
            {"issuer_id": 2},
        )
        data_dir = builders.write_tables(tmp_path, plan_filings=rows)
        assert [
            row.predicted_rate
            for row in estimates.denial_rate_forecast(spark, data_dir).collect()
        ] == [0.25]
        assert [
            row.estimated_rate
            for row in estimates.plan_rate_imputation(spark, data_dir).collect()
        ] == [0.25, 0.25]


class TestOverturnPrior:
    @staticmethod
    def assert_is_best(outcomes, alpha, beta):
        def mean_log_likelihood(a, b):
            rising_factorials = [(a, won) for _, won in outcomes] + [
                (b, filed - won) for filed, won in outcomes
            ]
            total = sum(
                math.lgamma(base + n) - math.lgamma(base)
                for base, n in rising_factorials
            )
            total -= sum(
                math.lgamma(a + b + filed) - math.lgamma(a + b) for filed, _ in outcomes
            )
            return total / len(outcomes)

        pooled_rate = sum(won for _, won in outcomes) / sum(
            filed for filed, _ in outcomes
        )
        means = np.clip([*np.linspace(0, 1, 51), pooled_rate], 1e-9, 1 - 1e-9)
        grid_max = max(
            mean_log_likelihood(mean * size, (1 - mean) * size)
            for mean in means
            for size in np.geomspace(1e-6, 1e8, 85)
        )
        assert mean_log_likelihood(alpha, beta) > grid_max - 5e-4

    def test_fits_prior_and_shrinks_rates_on_sample_tables(self, spark, medium_tables):
        rows = estimates.overturn_rate_estimate(spark, medium_tables).collect()
        ((alpha, beta),) = {(row.prior_alpha, row.prior_beta) for row in rows}
        self.assert_is_best([row[1:3] for row in rows], alpha, beta)
        for row in rows:
            low, high = sorted(
                (row.appeals_overturned / row.appeals_filed, alpha / (alpha + beta))
            )
            assert low <= row.estimated_rate <= high

    @pytest.mark.parametrize(
        "outcomes",
        [
            pytest.param(
                [(100_000, 31_416), (200_000, 62_832), (10, 3)], id="one shared rate"
            ),
            pytest.param([(40, 0), (25, 25), (9, 0)], id="all or nothing"),
            pytest.param([(5000, 0), (7, 0)], id="never overturned"),
            pytest.param([(1, 1)], id="one appeal"),
        ],
    )
    def test_fits_prior_when_optimum_is_on_boundary(self, spark, outcomes):
        outcomes_df = builders.make_dataframe(
            spark, "appeals_filed double, appeals_overturned double", outcomes
        )
        self.assert_is_best(outcomes, *overturns.fit_prior(outcomes_df))


class TestSegments:
    def test_segments_are_compact_ordered_and_converged(self, spark, medium_tables):
        payers = estimates.payer_segments(spark, medium_tables).toPandas()
        rates = payers[list(segments.BEHAVIOUR_RATES)]
        z_scores = (rates - rates.mean()) / rates.std(ddof=0)
        centroids = z_scores.groupby(payers.segment).mean()
        assert (
            list(centroids.index) == [1, 2, 3, 4]
            and centroids.denial_rate.is_monotonic_increasing
        )

        distances = np.linalg.norm(
            z_scores.to_numpy()[:, np.newaxis] - centroids.to_numpy(), axis=2
        )
        assert payers.distance.to_numpy() == pytest.approx(
            distances[np.arange(len(payers)), payers.segment - 1]
        )
        assert (distances.argmin(axis=1) + 1 == payers.segment).mean() >= 0.99
        assert (payers.distance**2).sum() <= 0.6 * (z_scores**2).to_numpy().sum()

    def test_assigns_one_segment_per_profile_when_few_are_distinct(self, spark):
        rows = [(0.1, 0.5, 0.5)] * 500 + [(0.1000001, 0.5, 0.5), (0.9, 0.5, 0.5)]
        payers_df = builders.make_dataframe(
            spark, "denial_rate double, appeal_rate double, overturn_rate double", rows
        )
        segments_df = (
            segments.with_segments(payers_df)
            .select("denial_rate", "segment")
            .distinct()
        )
        assert_same_rows(segments_df.collect(), [(0.1, 1), (0.1000001, 2), (0.9, 3)])


class TestPriceFill:
    @staticmethod
    def table(spark, rows):
        columns = ("provider_id", "apc_cd", "capc_srvcs", "avg_mdcr_alowd_amt")
        return builders.make_dataframe(
            spark, "outpatient_payments", [dict(zip(columns, row)) for row in rows]
        )

    @pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
    def test_estimates_match_provider_and_code_marginals(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        imputed = {
            row[:2]: row.estimated_price
            for row in estimates.outpatient_price_fill(spark, data_dir).collect()
        }
        _, pairs = run_sql(
            "SELECT DISTINCT provider_id, apc_cd FROM outpatient_payments WHERE apc_cd NOTNULL",
            data_dir,
        )
        assert set(imputed) == set(pairs)

        payments = run_reference_sql("usable_payments", data_dir).query(
            "setting == 'outpatient_procedural' and amount > 0"
        )
        payments["estimated"] = payments.volume * [
            imputed[pair] for pair in zip(payments.biller_id, payments.service)
        ]
        for group_key in ("biller_id", "service"):
            sums = payments.groupby(group_key)[["estimated", "amount"]].sum()
            assert sums.estimated.to_numpy() == pytest.approx(
                sums.amount.to_numpy(), rel=1e-9
            )

    def test_imputes_prices_only_within_connected_component(self, spark):
        rng = random.Random(4)
        provider_factors = [rng.uniform(0.2, 5) for _ in range(30)]
        code_prices = [rng.uniform(50, 9000) for _ in range(31)]
        chain = [
            (p, f"c{c}", rng.choice((1, 900)), provider_factors[p] * code_prices[c])
            for p in range(30)
            for c in (p, p + 1)
        ]
        unusable_rows = [
            (0, "c30", None, None),
            (0, "far", 5, 0),
            (0, "never", 5, None),
            (98, "c0", 0, 10),
            (0, None, 1, 1),
        ]
        rows = price_fill.impute_prices(
            self.table(spark, [*chain, (99, "far", 2, 70), *unusable_rows])
        ).collect()
        assert_same_rows(
            [
                row
                for row in rows
                if row.observed_price is None or row.provider_id == 99
            ],
            [
                (0, "c30", None, provider_factors[0] * code_prices[30]),
                (0, "far", None, None),
                (0, "never", None, None),
                (98, "c0", None, None),
                (99, "far", 70.0, 70.0),
            ],
        )

    @pytest.mark.parametrize("size", [1024, 1025, 5000])
    def test_converges_on_long_sparse_chain_with_skewed_provider(self, spark, size):
        rng = random.Random(size)
        provider_factors = [rng.uniform(0.2, 5) for _ in range(size)]
        code_prices = [rng.uniform(50, 9000) for _ in range(size)]
        edges = [(p, c) for p in range(size - 1) for c in (p, p + 1)] + [
            (size - 1, n % 50) for n in range(size)
        ]
        chain = [
            (p, f"c{c}", rng.choice((1, 900)), provider_factors[p] * code_prices[c])
            for p, c in edges
        ]
        checkpoint_dir = Path(storage.get_checkpoint_dir(spark).removeprefix("file:"))
        checkpoints_before = len(list(checkpoint_dir.iterdir()))
        rows = price_fill.impute_prices(
            self.table(spark, [*chain, (0, f"c{size - 1}", None, None)])
        ).collect()
        assert (
            len(rows) == len(set(edges)) + 1
            and len(list(checkpoint_dir.iterdir())) <= checkpoints_before + 5
        )
        expected = [
            provider_factors[row.provider_id] * code_prices[int(row.apc_cd[1:])]
            for row in rows
        ]
        assert [row.estimated_price for row in rows] == pytest.approx(
            expected, rel=1e-8
        )

    def test_matches_marginals_on_cycle_with_inconsistent_prices(self, spark):
        rng = random.Random(5)
        cycle = [
            (p, f"c{c % 400}", rng.choice((1, 900)), rng.uniform(50, 200))
            for p in range(400)
            for c in (p, p + 1)
        ]
        imputed = {
            row[:2]: row.estimated_price
            for row in price_fill.impute_prices(self.table(spark, cycle)).collect()
        }
        pairs = pd.DataFrame(
            [
                (p, c, volume * price, volume * imputed[p, c])
                for p, c, volume, price in cycle
            ]
        )
        for group_key in (0, 1):
            sums = pairs.groupby(group_key)[[2, 3]].sum()
            assert sums[3].to_numpy() == pytest.approx(sums[2].to_numpy(), rel=1e-9)

    def test_estimates_are_null_without_observed_prices(self, spark):
        imputed_df = price_fill.impute_prices(self.table(spark, [(1, "a", None, None)]))
        assert_same_rows(imputed_df.collect(), [(1, "a", None, None)])


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(overturns, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        overturns.fit_prior(
            builders.make_dataframe(
                spark,
                "appeals_filed double, appeals_overturned double",
                [(9, 1), (8, 6)],
            )
        )
    monkeypatch.setattr(segments, "_STARTS", 1)
    monkeypatch.setattr(segments, "_MAX_MISPLACED", -1)
    profiles = [(0.1, 0.2, 0.3), (0.4, 0.2, 0.3)]
    payers_df = builders.make_dataframe(
        spark, "denial_rate double, appeal_rate double, overturn_rate double", profiles
    )
    assert segments.with_segments(payers_df.limit(1)).first()[-2:] == (1, 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.with_segments(payers_df)


def test_latest_year_does_not_leak_into_imputation_model(spark, small_tables, tmp_path):
    def fit_and_load_coefficients(data_dir, run_name):
        estimates.plan_rate_imputation(spark, data_dir, str(tmp_path / run_name))
        model = LinearRegressionModel.load(
            str(tmp_path / run_name / "imputation_model")
        )
        return [model.intercept, *model.coefficients]

    perturbed_dir = copy_with_latest_year_perturbed(small_tables, tmp_path, MEASURES)
    assert fit_and_load_coefficients(perturbed_dir, "changed") == pytest.approx(
        fit_and_load_coefficients(small_tables, "given"), abs=1e-9
    )


class TestReallocation:
    def test_preserves_denial_totals(self, spark, awkward_tables):
        totals = defaultdict(float)
        shares = defaultdict(float)
        for row in estimates.unclassified_reallocation(spark, awkward_tables).collect():
            assert row.root_cause != "Unclassified" and row.reallocated_denials >= 0
            totals[row[:2]] += row.estimated_denials
            shares[row[:2]] += row.estimated_share
        expected = (
            run_reference_sql("line_denials", awkward_tables)
            .groupby(["issuer_id", "experience_year"])
            .denials.sum()
        )
        assert totals == pytest.approx(expected.to_dict())
        assert shares == pytest.approx(dict.fromkeys(totals, 1))

    def test_recovers_share_of_reason_merged_into_other(self, spark, medium_tables):
        lines_df = Tables(spark, medium_tables).reconciled_lines()
        merged_df = with_columns(
            lines_df,
            den_other="IF(plan_year = 2026, den_other + coalesce(den_administrative, 0), den_other)",
            den_administrative="IF(plan_year = 2026 AND den_other IS NOT NULL, NULL, den_administrative)",
        )

        def estimate_admin_share(plans_df):
            rows = reallocation.reallocate_by_reason(
                plans_df.checkpoint().where("reason_reconciles")
            ).toPandas()
            sums = rows[rows.experience_year == 2024].groupby("denial_reason").sum()
            estimated = sums.classified_denials + sums.reallocated_denials
            assert set(estimated.index) == set(CLASSIFIED_REASONS)
            return estimated["den_administrative"] / estimated.sum()

        assert estimate_admin_share(merged_df) == pytest.approx(
            estimate_admin_share(lines_df), rel=0.15
        )


@pytest.mark.parametrize(
    "query",
    [
        estimates.denial_rate_forecast,
        estimates.plan_rate_imputation,
        estimates.overturn_rate_estimate,
        estimates.payer_segments,
        estimates.outpatient_price_fill,
        estimates.unclassified_reallocation,
    ],
)
def test_empty_input_returns_no_estimates(spark, tables_without_filings, query):
    assert query(spark, tables_without_filings).isEmpty()
