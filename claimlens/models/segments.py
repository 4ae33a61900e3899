"""Segment payers into peer groups by k-means clustering on their standardized rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from claimlens.functions.sql import with_columns, double, aggregate_by
from claimlens.operators.skew import cross_join_small_table
from claimlens.parameters import BENCHMARK_MIN_CLAIMS
from claimlens.storage import materialize

BEHAVIOUR_RATES = ("denial_rate", "appeal_rate", "overturn_rate")
_Z_SCORE_COLUMNS = [f"z_{rate}" for rate in BEHAVIOUR_RATES]
_STARTS = 5

# Clustering has converged when at most this fraction of payers is closer to another segment's centroid.
_MAX_MISPLACED = 0.01


def get_payer_behaviour(
    issuers: DataFrame, min_claims: float = BENCHMARK_MIN_CLAIMS
) -> DataFrame:
    """Return the issuer-years that have at least ``min_claims`` claims and all three rates."""
    eligible = issuers.filter(f"issuer_claims_received_total >= {min_claims}")
    return eligible.selectExpr(
        "issuer_id",
        "experience_year",
        "denial_rate",
        "appeal_rate",
        "internal_overturn_rate AS overturn_rate",
    ).dropna(subset=BEHAVIOUR_RATES)


def with_segments(behaviour: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add ``segment``, numbered from 1 by mean denial rate, and the standardized ``distance`` to its centroid."""
    payers = materialize(behaviour)
    moments = aggregate_by(
        payers,
        **{f"mean_{rate}": f"avg({rate})" for rate in BEHAVIOUR_RATES},
        **{f"spread_{rate}": f"stddev_pop({rate})" for rate in BEHAVIOUR_RATES},
    )
    z_score_exprs = [
        f"coalesce(try_divide({r} - mean_{r}, spread_{r}), 0D) AS z_{r}"
        for r in BEHAVIOUR_RATES
    ]
    standardized = materialize(
        cross_join_small_table(payers, moments).selectExpr(
            *payers.columns, *z_score_exprs
        )
    )

    # Deduplicate identical payers into one weighted point so that a very common profile can't dominate initialization.
    assembler = VectorAssembler(inputCols=_Z_SCORE_COLUMNS, outputCol="features")
    points = assembler.transform(
        aggregate_by(standardized, _Z_SCORE_COLUMNS, weight="double(count(*))")
    )
    num_clusters = points.limit(num_segments).count()
    if num_clusters <= 1:
        return with_columns(payers, segment="1", distance="0D")

    # If a cluster is empty or the fit stops too early, retry with a new seed, more iterations and a tighter tolerance.
    for seed in range(_STARTS):
        stopping_params = {"maxIter": 200 << seed, "tol": 10.0 ** (-3 - seed)}
        model = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_segments,
            weightCol="weight",
            **stopping_params,
        ).fit(points)
        clustered = _with_distances(model.transform(assembler.transform(standardized)))
        num_found, misassigned_share = clustered.selectExpr(
            "max(segment)", "avg(int(array_min(distances) < distance))"
        ).first()
        if num_found == num_clusters and misassigned_share <= _MAX_MISPLACED:
            return clustered.select(*payers.columns, "segment", "distance")
    raise RuntimeError(
        f"The payers did not settle into {num_clusters} segments in {_STARTS} starts"
    )


def _with_distances(predictions: DataFrame) -> DataFrame:
    """Number the clusters, and add each row's ``distances`` to all centroids and ``distance`` to its assigned one."""
    cluster_means = aggregate_by(
        predictions,
        ["prediction"],
        **{column: f"avg({column})" for column in _Z_SCORE_COLUMNS},
    ).collect()
    centroids = sorted(cluster_means, key=lambda row: row[1:])
    squared_distances = (
        " + ".join(
            f"pow({column} - {double(row[column])}, 2)" for column in _Z_SCORE_COLUMNS
        )
        for row in centroids
    )
    return with_columns(
        predictions,
        segment=f"int(array_position(array({', '.join(str(row.prediction) for row in centroids)}), prediction))",
        distances=f"array({', '.join(f'sqrt({expr})' for expr in squared_distances)})",
        distance="element_at(distances, segment)",
    )
