"""Queries that impute missing or suppressed values and forecast future ones."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from claimlens.models import (
    forecast,
    imputation,
    overturns,
    price_fill,
    reallocation,
    segments,
)
from claimlens.operators import panels
from claimlens.plans.outputs import Outputs
from claimlens.queries.inputs import Tables
from claimlens.storage import materialize, materialize_table


def denial_rate_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each issuer's latest-year denial rate from prior years, and return it with the actual rate."""
    issuers = materialize(
        Tables(spark, data_dir)
        .issuers()
        .select("plan_year", "issuer_id", "denial_rate")
    )
    train_df, latest_df = _split_at_latest_year(issuers)
    history = materialize(forecast.build_rate_history(train_df))
    model = _save_and_reload(
        forecast.fit(history), Outputs.at(spark, output_dir).path("forecast_model")
    )
    actuals = latest_df.selectExpr("issuer_id", "denial_rate AS actual_rate")
    comparison = forecast.predict(model, history).join(actuals, "issuer_id", "left")
    return comparison.select("issuer_id", "last_rate", "actual_rate", "predicted_rate")


def plan_rate_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate a denial rate for each plan line in the latest year, using a model trained on prior years."""
    lines = panels.with_issuer_counts(Tables(spark, data_dir).rated_lines())
    train_df, latest_df = _split_at_latest_year(
        materialize_table(imputation.build_plan_features(lines))
    )
    model = _save_and_reload(
        imputation.fit(train_df), Outputs.at(spark, output_dir).path("imputation_model")
    )
    return imputation.estimate_rates(model, latest_df)


def overturn_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest year's overturn rate for each issuer with any appeals, using a prior fit on all of them."""
    outcomes = materialize(
        overturns.get_appeal_outcomes(Tables(spark, data_dir).issuers(latest=True))
    )
    return overturns.with_posterior_estimates(outcomes, *overturns.fit_prior(outcomes))


def payer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-volume issuer-years into four peer groups by denial, appeal and overturn behaviour."""
    return segments.with_segments(
        segments.get_payer_behaviour(Tables(spark, data_dir).issuers())
    )


def outpatient_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed and observed prices per provider and procedure group, including where the price is suppressed."""
    return price_fill.impute_prices(
        Tables(spark, data_dir).payment_table("outpatient_procedural")
    )


def unclassified_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported denials and the estimated allocation of 'other' denials by issuer, year and root cause."""
    tables = Tables(spark, data_dir)
    return reallocation.reallocate_by_root_cause(
        tables.reconciled_lines(), tables.taxonomy()
    )


def _split_at_latest_year(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest_year = panels.get_latest_plan_year(df)
    return df.filter(df.plan_year < latest_year), df.filter(df.plan_year == latest_year)


def _save_and_reload(model: LinearRegressionModel, path: str) -> LinearRegressionModel:
    """Save and reload the model, so that this job scores with the same artifact a later job would load."""
    model.write().overwrite().save(path)
    return LinearRegressionModel.load(path)
