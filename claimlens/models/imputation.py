"""Impute a plan's denial rate from its attributes and its issuer's rate, without using its own claim counts."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.models.correction import RateCorrection
from claimlens.operators import panels
from claimlens.operators.skew import (
    SALT,
    SALTS,
    aggregate_salted,
    join_group_aggregates,
    with_salt,
    cross_join_small_table,
)
from claimlens.storage import materialize

_ATTRIBUTES = ("metal_level", "plan_type", "product_type")
_CORRECTION = RateCorrection(
    numeric=("baseline", "gap_to_usual"), categorical=(*_ATTRIBUTES, "baseline_source")
)


def build_plan_features(plans: DataFrame) -> DataFrame:
    """Return each plan line with its ``observed_rate``, its issuer-year's ``issuer_rate`` and the model features.

    The baseline is the issuer's rate for that year, falling back to its median over prior years and then to the mean
    of all issuers. For training years, that mean excludes the latest year, which is held out for testing.
    """
    key_cols = ["plan_year", "issuer_id"]
    salted_lines = with_salt(plans, "line_id div 256")
    issuer_rates = panels.issuer_years(plans).selectExpr(
        *key_cols, "denial_rate AS issuer_rate"
    )
    issuers = materialize(
        aggregate_salted(salted_lines, key_cols).join(issuer_rates, key_cols)
    )
    prior_years_window = "OVER (PARTITION BY issuer_id ORDER BY plan_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_median = with_columns(
        issuers, usual_rate=f"percentile(issuer_rate, 0.5) {prior_years_window}"
    )
    is_training_year = f"plan_year < {panels.get_latest_plan_year(issuers) or 0}"
    means = aggregate_by(
        issuers,
        any_rate="avg(issuer_rate)",
        earlier_rate=f"avg(IF({is_training_year}, issuer_rate, NULL))",
    )
    baselines = with_columns(
        cross_join_small_table(with_median, means),
        baseline=f"coalesce(issuer_rate, usual_rate, IF({is_training_year}, earlier_rate, any_rate), 0D)",
        baseline_source="nvl2(issuer_rate, 'issuer', nvl2(usual_rate, 'history', 'overall'))",
        gap_to_usual="coalesce(usual_rate - baseline, 0D)",
    )
    line_features = salted_lines.selectExpr(
        "line_id",
        *key_cols,
        "plan_id",
        *_ATTRIBUTES,
        "denial_rate AS observed_rate",
        SALT,
    )
    return join_group_aggregates(
        line_features, baselines.drop("usual_rate", *means.columns), key_cols
    )


def fit(features: DataFrame) -> LinearRegressionModel:
    """Train on the plan lines that have an observed rate."""
    return _CORRECTION.fit(
        features.filter("observed_rate IS NOT NULL"), "observed_rate"
    )


def estimate_rates(model: LinearRegressionModel, features: DataFrame) -> DataFrame:
    """Return each line's ``estimated_rate`` alongside its unchanged observed and issuer rates."""
    return _CORRECTION.apply(model, features, "estimated_rate").select(
        "line_id",
        "issuer_id",
        "plan_id",
        "observed_rate",
        "issuer_rate",
        "estimated_rate",
    )
