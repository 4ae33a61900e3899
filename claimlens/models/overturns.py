"""Estimate overturn rates for issuers with few appeals by empirical Bayes shrinkage towards the all-issuer mean.

The beta prior is fitted by maximum likelihood using an adaptive grid search. Each pass scores a grid of priors on the
cluster and refines it around the best one. This also handles the flat likelihoods on which gradient methods struggle,
as when all issuers share one rate or each overturns either all or none of its appeals.
"""

import numpy as np
from pyspark.sql import DataFrame

from claimlens.functions.special import log_gamma
from claimlens.functions.sql import with_columns, double, aggregate_by
from claimlens.storage import materialize

# The search runs over the log-odds of the prior's mean and the logarithm of alpha + beta.
_START = np.array([0.0, 3.0])
_FIRST_STEP = np.array([1.0, 2.0])
_LOWEST = np.array([-30.0, -20.0])
_HIGHEST = np.array([30.0, 21.0])
_GRID_RADIUS = 4
_GRID_OFFSETS = np.array(
    [
        (dx, dy)
        for dx in range(-_GRID_RADIUS, _GRID_RADIUS + 1)
        for dy in range(-_GRID_RADIUS, _GRID_RADIUS + 1)
    ]
)

# The search converges when all neighbours of the best prior are within this tolerance, in log-likelihood per issuer.
_FLATNESS_TOLERANCE = 1e-4
_MAX_PASSES = 40


def get_appeal_outcomes(issuers: DataFrame) -> DataFrame:
    """Return the issuers whose internal appeal counts are valid binomial trials and successes."""
    return issuers.selectExpr(
        "issuer_id",
        "issuer_internal_appeals_filed AS appeals_filed",
        "issuer_internal_appeals_overturned AS appeals_overturned",
    ).filter(
        "appeals_filed >= 1 AND appeals_overturned <= appeals_filed "
        "AND appeals_filed = rint(appeals_filed) AND appeals_overturned = rint(appeals_overturned)"
    )


def fit_prior(outcomes: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood alpha and beta, or the uniform prior if ``outcomes`` is empty."""
    counts = materialize(
        aggregate_by(
            outcomes, ["appeals_filed", "appeals_overturned"], issuers="count(*)"
        )
    )
    if counts.isEmpty():
        return 1.0, 1.0

    centre, step = _START, _FIRST_STEP
    for _ in range(_MAX_PASSES):
        grid = np.clip(centre + _GRID_OFFSETS * step, _LOWEST, _HIGHEST)
        scores = _mean_log_likelihoods(counts, _to_beta_params(grid))
        best = max(
            range(len(grid)),
            key=lambda index: (scores[index], -np.abs(_GRID_OFFSETS[index]).sum()),
        )
        centre = grid[best]
        at_edge = np.abs(_GRID_OFFSETS[best]) == _GRID_RADIUS
        is_neighbour = np.abs(_GRID_OFFSETS - _GRID_OFFSETS[best]).max(axis=1) <= (
            _GRID_RADIUS if at_edge.any() else 1
        )
        if scores[best] - scores[is_neighbour].min() < _FLATNESS_TOLERANCE:
            break
        step = np.where(at_edge, step * 2, step / _GRID_RADIUS)
    else:
        raise RuntimeError(f"The overturn prior did not settle in {_MAX_PASSES} passes")
    alpha, beta = _to_beta_params(centre[np.newaxis])[0]
    return float(alpha), float(beta)


def with_posterior_estimates(
    outcomes: DataFrame, alpha: float, beta: float
) -> DataFrame:
    """Add the prior parameters and each issuer's posterior mean, which lies between its observed rate and the prior mean."""
    return with_columns(
        outcomes,
        prior_alpha=double(alpha),
        prior_beta=double(beta),
        estimated_rate="(appeals_overturned + prior_alpha) / (appeals_filed + prior_alpha + prior_beta)",
    )


def _to_beta_params(points: np.ndarray) -> np.ndarray:
    log_odds = points[:, :1]
    concentration = np.exp(points[:, 1:])
    return concentration / (1 + np.exp(np.hstack([-log_odds, log_odds])))


def _mean_log_likelihoods(counts: DataFrame, priors: np.ndarray) -> np.ndarray:
    """Return each prior's mean log-likelihood, omitting the binomial coefficient, which is constant across priors."""
    candidates = ", ".join(
        f"array({double(alpha)}, {double(beta)})" for alpha, beta in priors
    )
    terms = counts.selectExpr(
        "*", f"posexplode(array({candidates})) AS (candidate, prior)"
    ).selectExpr(
        "candidate",
        "issuers",
        """stack(3, 1, prior[0], appeals_overturned,
                    1, prior[1], appeals_filed - appeals_overturned,
                   -1, prior[0] + prior[1], appeals_filed) AS (sign, base, added)""",
    )
    log_rising_factorial = f"sign * ({log_gamma('base + added')} - {log_gamma('base')})"
    scores = dict(
        aggregate_by(
            terms,
            ["candidate"],
            score=f"sum(issuers * {log_rising_factorial}) / sum(issuers * sign)",
        ).collect()
    )
    return np.array([scores[index] for index in range(len(priors))])
