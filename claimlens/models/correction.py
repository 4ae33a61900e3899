"""A linear model of the residual between a rate and a simple baseline estimate."""

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from claimlens.functions.sql import with_columns, double, alias_exprs

# The loss is linear rather than quadratic beyond two percentage points, so misreported rates don't dominate the fit.
_HUBER_THRESHOLD = 0.02
_IRLS_ITERATIONS = 2
_RIDGE_PENALTY = 1e-5

# Feature hashing needs no vocabulary, so unseen or missing values need no special handling at scoring time.
_HASH_BUCKETS = 512


@dataclass(frozen=True)
class RateCorrection:
    """The feature set of a residual model. Input rows need non-null ``baseline`` and ``numeric`` columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    def fit(self, df: DataFrame, rate_col: str) -> LinearRegressionModel:
        """Fit by iteratively reweighted least squares, one pass per iteration. Empty input gives a zero correction."""
        labelled = df.selectExpr(
            *self.numeric, *self.categorical, f"{rate_col} - baseline AS label"
        )
        zero_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
            *alias_exprs(dict.fromkeys((*self.numeric, "label"), "0D"))
        )
        training = self._with_features(
            labelled.unionByName(zero_row, allowMissingColumns=True)
        )
        regression = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
        )

        scored = with_columns(training, prediction="0D")
        for _ in range(_IRLS_ITERATIONS):
            weighted = with_columns(
                scored,
                weight=f"1 / greatest(abs(label - prediction), {double(_HUBER_THRESHOLD)})",
            )
            model = regression.fit(weighted.drop("prediction"))
            scored = model.transform(training)
        return model

    def apply(
        self, model: LinearRegressionModel, df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the corrected baseline, clipped to [0, 1]."""
        scored = model.transform(self._with_features(df))
        # Digits beyond nine decimals are floating-point noise that depends on the order of partial sums.
        corrected_expr = "round(least(greatest(baseline + prediction, 0D), 1D), 9)"
        return scored.selectExpr(*df.columns, f"{corrected_expr} AS {output_col}")

    def _with_features(self, df: DataFrame) -> DataFrame:
        input_cols = list(self.numeric)
        if self.categorical:
            hasher = FeatureHasher(
                inputCols=list(self.categorical),
                outputCol="hashed",
                numFeatures=_HASH_BUCKETS,
            )
            df = hasher.transform(df)
            input_cols = [*input_cols, "hashed"]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)
