"""Forecast an issuer's next denial rate by shrinking its latest rate towards its historical mean and median."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from claimlens.functions.sql import with_columns
from claimlens.models.correction import RateCorrection

_CORRECTION = RateCorrection(numeric=("baseline", "gap_to_mean", "gap_to_median"))


def build_rate_history(issuers: DataFrame) -> DataFrame:
    """Build point-in-time features for issuer-years with a denial rate. ``next_rate`` is null on an issuer's last row."""
    cumulative_window = (
        "OVER (PARTITION BY issuer_id ORDER BY plan_year ROWS UNBOUNDED PRECEDING)"
    )
    return issuers.filter("denial_rate IS NOT NULL").selectExpr(
        "issuer_id",
        "denial_rate AS baseline",
        f"avg(denial_rate) {cumulative_window} - denial_rate AS gap_to_mean",
        f"percentile(denial_rate, 0.5) {cumulative_window} - denial_rate AS gap_to_median",
        "lead(denial_rate) OVER (PARTITION BY issuer_id ORDER BY plan_year) AS next_rate",
    )


def fit(history: DataFrame) -> LinearRegressionModel:
    """Train on every issuer-year that has a ``next_rate``."""
    return _CORRECTION.fit(history.filter("next_rate IS NOT NULL"), "next_rate")


def predict(model: LinearRegressionModel, history: DataFrame) -> DataFrame:
    """Return one row per issuer with its ``last_rate`` and the ``predicted_rate`` of its next filing."""
    latest = with_columns(history.filter("next_rate IS NULL"), last_rate="baseline")
    return _CORRECTION.apply(model, latest, "predicted_rate").select(
        "issuer_id", "last_rate", "predicted_rate"
    )
