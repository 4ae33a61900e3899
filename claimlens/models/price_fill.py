"""Impute suppressed outpatient prices as a provider factor times a procedure factor.

The factors are fitted so that estimated totals equal published totals for every provider and procedure. Provider-level
prices stay on the executors. The model holds only a few values per procedure code and is solved in :mod:`balance`.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.models.balance import fit_code_factors, build_spanning_forest
from claimlens.operators.ordering import with_dense_key
from claimlens.operators.pricing import usable_payments
from claimlens.operators.skew import salted_left_join
from claimlens.storage import materialize_table, temporary_table

_PAIR_KEY = ["provider_id", "apc_cd"]


def impute_prices(outpatient: DataFrame) -> DataFrame:
    """Return one row per provider and code with its ``observed_price``, if any, and its ``estimated_price``.

    Published prices link providers and codes into connected components, called *markets*. The estimate is null when
    the provider and code are in different markets, because the relative scale of two markets is not identifiable.
    """
    training = usable_payments({"outpatient_procedural": outpatient}).filter(
        "volume > 0 AND price > 0"
    )
    payments = training.selectExpr(
        "biller_id AS provider_id", "service AS apc_cd", "volume", "amount"
    )
    pairs = materialize_table(
        aggregate_by(payments, _PAIR_KEY, volume="sum(volume)", amount="sum(amount)")
    )
    code_factors = _compute_code_factors(pairs)
    provider_factors = aggregate_by(
        salted_left_join(pairs, code_factors, "apc_cd", spread_by="provider_id"),
        ["provider_id"],
        provider_market="min(market)",
        provider_factor="sum(amount) / sum(volume * code_factor)",
    )
    all_pairs = outpatient.filter("apc_cd IS NOT NULL").select(_PAIR_KEY).distinct()
    with_factors = salted_left_join(
        materialize_table(all_pairs.join(pairs, _PAIR_KEY, "left")),
        code_factors,
        "apc_cd",
        spread_by="provider_id",
    )
    return salted_left_join(
        with_factors,
        materialize_table(provider_factors),
        "provider_id",
        spread_by="apc_cd",
    ).selectExpr(
        *_PAIR_KEY,
        "amount / volume AS observed_price",
        "IF(provider_market = market, provider_factor * code_factor, NULL) AS estimated_price",
    )


def _compute_code_factors(pairs: DataFrame) -> DataFrame:
    """Return each code's ``market`` and ``code_factor``."""
    spark = pairs.sparkSession
    codes = with_dense_key(
        aggregate_by(pairs, ["apc_cd"], dollars="sum(amount)"),
        "code",
        ["apc_cd"],
        after=-1,
    )
    code_totals = (
        codes.select("code", "dollars").toArrow().sort_by("code")["dollars"].to_numpy()
    )
    if not len(code_totals):
        return with_columns(codes.select("apc_cd"), market="0L", code_factor="1D")
    # A provider's array holds each code at most once, so it is bounded by the model size regardless of row count.
    indexed_pairs = salted_left_join(
        pairs, codes.drop("dollars"), "apc_cd", spread_by="provider_id"
    )
    by_provider = aggregate_by(
        indexed_pairs,
        ["provider_id"],
        pairs="sort_array(collect_list(struct(code, volume, amount)))",
    )
    with temporary_table(by_provider.select("pairs"), spark) as provider_pairs:
        forest = build_spanning_forest(provider_pairs, code_totals)
        factors = fit_code_factors(provider_pairs, forest, code_totals)
    factor_table = pa.table(
        {
            "code": range(len(code_totals)),
            "market": forest.market,
            "code_factor": factors,
        }
    )
    return materialize_table(
        codes.join(spark.createDataFrame(factor_table), "code").drop("code", "dollars")
    )
