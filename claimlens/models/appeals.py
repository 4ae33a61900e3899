"""Claim-level estimates of the probability that an appeal overturns a denial, and whether it is worth the cost."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.operators.reasons import with_taxonomy
from claimlens.operators.scenarios import base_value_exprs
from claimlens.parameters import ASSUMPTIONS, Assumptions
from claimlens.storage import materialize_table

# All features are known at denial time. With feature hashing, unseen or null issuers need no special handling.
_FEATURES = {
    "issuer": "string(issuer_id)",
    "traced": "denial_reason",
    "filed": "filed_reason",
    "size_band": "string(floor(log2(1 + denied_amount)))",
}
_HASH_BUCKETS = 1 << 18

# L2 penalty equivalent to about a dozen appeals showing no effect, so issuers with few appeals stay near the average.
_PRIOR_PRECISION = 3.0


def fit(appealed_claims: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on appealed claims. Claims with the same features and outcome form one weighted row."""
    labelled = with_columns(appealed_claims, **_FEATURES, label="double(overturns > 0)")
    # One pseudo-observation per class keeps the fit finite, even without any appeals.
    pseudo_counts = appealed_claims.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS weight"
    )
    counts = aggregate_by(labelled, [*_FEATURES, "label"], weight="count(*)")
    examples = materialize_table(
        counts.unionByName(pseudo_counts, allowMissingColumns=True).orderBy(
            *_FEATURES, "label"
        )
    )
    reg_param = _PRIOR_PRECISION / examples.selectExpr("sum(weight)").first()[0]
    return LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False
    ).fit(_hash_features(examples))


def with_overturn_probability(
    model: LogisticRegressionModel, claims: DataFrame
) -> DataFrame:
    """Add ``overturn_probability``, strictly between 0 and 1."""
    scored = model.transform(
        _hash_features(with_columns(claims, **_FEATURES))
    ).withColumn("odds", vector_to_array("probability"))
    # Round to six decimals, since further digits only reflect the floating-point summation order during fitting.
    return scored.selectExpr(
        *claims.columns,
        "least(greatest(round(odds[1], 6), 1e-6), 1 - 1e-6) overturn_probability",
    )


def with_recommendation(
    scored: DataFrame, taxonomy: DataFrame, assumptions: Assumptions = ASSUMPTIONS
) -> DataFrame:
    """Add each appeal's expected recovery, labor cost and ROI, and recommend it only if the ROI exceeds 1."""
    base_values = base_value_exprs(assumptions)
    return with_columns(
        with_taxonomy(scored, taxonomy),
        gross_recovery=f"overturn_probability * denied_amount * {base_values['collection_rate_on_overturn']}",
        appeal_cost=f"effort_hours * {base_values['appeal_cost_per_hour']}",
        appeal_roi="IF(appeal_cost > 0, gross_recovery / appeal_cost, NULL)",
        appeal_recommended="(appeal_roi > 1) IS TRUE",
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
    ).transform(df)
