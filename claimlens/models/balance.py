"""Fit code factors to provider payments using Newton's method with preconditioned conjugate gradients.

Provider factors have a closed form given the code factors, so only the code factors are solved for. The input has one
row per provider, holding an array of (code, volume, amount) structs. As in any Spark regression, each pass ships a few
coefficients per code to the executors and aggregates a few sums per code. No matrix is materialized. Codes that share
a provider are adjacent in a graph whose maximum spanning forest is the preconditioner. It is exact on a path of any
length, where unpreconditioned iteration would converge slowly.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimlens.functions.sql import aggregate_by

# Newton's method converges quadratically, so the remaining error is about the square of this step size.
_STEP_TOLERANCE = 3e-6
_RESIDUAL_TOLERANCE = 1e-5
_DEVIANCE_TOLERANCE = 1e-11
_MAX_STEP_SIZE = 2.0
_MAX_ITERATIONS = 200

# Maps per-pair arrays (code, provider index, share of provider total, provider total, amount, volume) to per-pair terms.
_TermsFn = Callable[..., list[np.ndarray]]


@dataclass(frozen=True)
class SpanningForest:
    """One spanning tree per market (connected component), rooted at its highest-paid code.

    The root's factor is held fixed, which determines the scale of the market's other factors.
    """

    market: np.ndarray
    parent: np.ndarray
    order: list[int]

    def per_market(self, values: np.ndarray) -> np.ndarray:
        """Return, for each code, the sum of ``values`` over its market."""
        return np.bincount(self.market, values, len(values))[self.market]

    def solve(
        self, diagonal: np.ndarray, edge_weights: np.ndarray, rhs: np.ndarray
    ) -> np.ndarray:
        """Solve the preconditioner system, which keeps the full diagonal and only the child-parent off-diagonals."""
        pivots, weights, reduced_rhs, parents = (
            values.tolist() for values in (diagonal, edge_weights, rhs, self.parent)
        )
        for code in reversed(self.order):
            pivots[code] = max(pivots[code], weights[code])
            pivots[parents[code]] -= weights[code] ** 2 / pivots[code]
            reduced_rhs[parents[code]] += (
                weights[code] * reduced_rhs[code] / pivots[code]
            )
        solution = [0.0] * len(parents)
        for code in self.order:
            solution[code] = (
                reduced_rhs[code] + weights[code] * solution[parents[code]]
            ) / pivots[code]
        return np.array(solution)


def build_spanning_forest(
    provider_pairs: DataFrame, code_totals: np.ndarray
) -> SpanningForest:
    """Build a maximum spanning forest (Boruvka's algorithm) over edges from each provider's codes to its highest-paid one.

    Each pass finds every tree's maximum-weight outgoing edge, which at least halves the number of trees that have one.
    """
    representative = np.arange(len(code_totals))
    neighbours = [[] for _ in code_totals]

    def find(code: int) -> int:
        while representative[code] != code:
            representative[code] = code = representative[representative[code]]
        return code

    while len(
        edges := _find_max_weight_edges(
            provider_pairs, np.array([find(code) for code in range(len(code_totals))])
        )
    ):
        for code, neighbour in edges.tolist():
            if find(code) != find(neighbour):
                representative[find(code)] = find(neighbour)
                neighbours[code].append(neighbour)
                neighbours[neighbour].append(code)

    market = np.full(len(code_totals), -1)
    parent = np.arange(len(code_totals))
    order = []
    for root in np.argsort(-code_totals, kind="stable").tolist():
        queue = [root] if market[root] < 0 else []
        for code in queue:
            market[code] = root
            children = [
                neighbour for neighbour in neighbours[code] if neighbour != parent[code]
            ]
            parent[children] = code
            queue += children
        order += queue[1:]
    return SpanningForest(market, parent, order)


def fit_code_factors(
    provider_pairs: DataFrame, forest: SpanningForest, code_totals: np.ndarray
) -> np.ndarray:
    """Return the code factors that minimize the Poisson deviance, with step sizes and convergence checked per market.

    The first step starts from the observed prices and fits their logarithms. It is exact when the graph is a tree.
    """
    log_factors = _newton_step(provider_pairs, forest, None)[0]
    step = np.zeros(len(code_totals))
    best_deviance = np.inf
    for _ in range(_MAX_ITERATIONS):
        proposed_step, deviance = _newton_step(
            provider_pairs, forest, log_factors + step
        )
        overshot = deviance > best_deviance + _DEVIANCE_TOLERANCE * forest.per_market(
            code_totals
        )
        damping = np.ones(len(code_totals))
        np.maximum.at(
            damping,
            forest.market,
            np.abs(proposed_step - proposed_step[forest.parent]) / _MAX_STEP_SIZE,
        )
        log_factors = np.where(overshot, log_factors, log_factors + step)
        best_deviance = np.where(overshot, best_deviance, deviance)
        step = np.where(overshot, step / 2, proposed_step / damping[forest.market])
        if not overshot.any() and np.abs(step).max() < _STEP_TOLERANCE:
            return np.exp(log_factors + step)
    raise RuntimeError(f"Price factors did not balance in {_MAX_ITERATIONS} steps")


def _newton_step(
    provider_pairs: DataFrame, forest: SpanningForest, log_factors: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Newton step and each market's deviance at ``log_factors``."""
    parent = forest.parent
    num_codes = len(forest.parent)

    def newton_terms(code, provider, share, provider_total, amount, volume):
        error = (
            amount * np.log(amount / volume)
            if log_factors is None
            else amount - provider_total * share
        )
        # Make each provider's errors sum to zero so that its rounding error does not propagate along a path.
        error = error - share * np.bincount(provider, error)[provider]
        keys = provider * num_codes + code
        parent_keys = provider * num_codes + parent[code]
        parent_index = np.minimum(np.searchsorted(keys, parent_keys), len(keys) - 1)
        edge_weight = (
            provider_total
            * share
            * share[parent_index]
            * (keys[parent_index] == parent_keys)
        )
        return [
            error,
            provider_total * share * (1 - share),
            edge_weight,
            -amount * np.log(share),
        ]

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        def product_terms(code, provider, share, provider_total, *_):
            return [
                provider_total
                * share
                * (
                    direction[code]
                    - np.bincount(provider, share * direction[code])[provider]
                )
            ]

        return _sum_per_code(provider_pairs, log_factors, num_codes, product_terms)[0]

    residual, diagonal, edge_weights, deviance = _sum_per_code(
        provider_pairs, log_factors, num_codes, newton_terms
    )
    step, direction = np.zeros(num_codes), forest.solve(
        diagonal, edge_weights, residual
    )
    norm_sq = initial_norm_sq = forest.per_market(residual * direction)
    for _ in range(_MAX_ITERATIONS + 10 * num_codes):
        unconverged = norm_sq > _RESIDUAL_TOLERANCE**2 * initial_norm_sq
        if not unconverged.any():
            return step, forest.per_market(deviance)
        hvp = hessian_vector_product(direction)
        step_size = np.divide(
            norm_sq,
            forest.per_market(direction * hvp),
            out=np.zeros(num_codes),
            where=unconverged,
        )
        step = step + step_size * direction
        residual = residual - step_size * hvp
        preconditioned = forest.solve(diagonal, edge_weights, residual)
        norm_sq, prev_norm_sq = forest.per_market(residual * preconditioned), norm_sq
        direction = preconditioned + direction * np.divide(
            norm_sq, prev_norm_sq, out=np.zeros(num_codes), where=unconverged
        )
    raise RuntimeError(
        "Conjugate gradients did not settle on a step for the price factors"
    )


def _sum_per_code(
    provider_pairs: DataFrame,
    log_factors: np.ndarray | None,
    num_codes: int,
    terms_fn: _TermsFn,
) -> np.ndarray:
    """Sum each term by code in one pass, using fitted shares, or observed shares if ``log_factors`` is None."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, volume, amount = (
                column.to_numpy() for column in batch["pairs"].flatten().flatten()
            )
            provider = np.repeat(
                np.arange(batch.num_rows), batch["pairs"].value_lengths()
            )
            weight = (
                amount if log_factors is None else volume * np.exp(log_factors[code])
            )
            share = weight / np.bincount(provider, weight)[provider]
            provider_total = np.bincount(provider, amount)[provider]
            unique_codes, inverse = np.unique(code, return_inverse=True)
            for term_index, values in enumerate(
                terms_fn(code, provider, share, provider_total, amount, volume)
            ):
                yield pa.record_batch(
                    {
                        "cell": term_index * num_codes + unique_codes,
                        "part": np.bincount(inverse, values),
                    }
                )

    totals = aggregate_by(
        provider_pairs.mapInArrow(compute_partial_sums, "cell bigint, part double"),
        ["cell"],
        total="sum(part)",
    ).toArrow()
    return totals.sort_by("cell")["total"].to_numpy().reshape(-1, num_codes)


def _find_max_weight_edges(
    provider_pairs: DataFrame, tree_ids: np.ndarray
) -> np.ndarray:
    """Return the maximum-weight outgoing edge, as a pair of codes, of each tree that shares a provider with another."""

    def filter_outgoing_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src_tree, dst_tree = (
                tree_ids[batch["code"].to_numpy()],
                tree_ids[batch["largest"].to_numpy()],
            )
            yield from (
                batch.append_column("tree", pa.array(tree)).filter(src_tree != dst_tree)
                for tree in (src_tree, dst_tree)
            )

    top_code_expr = "pairs[array_position(pairs.amount, array_max(pairs.amount)) - 1].code AS largest"
    edges = (
        provider_pairs.selectExpr(top_code_expr, "pairs")
        .selectExpr("largest", "inline(pairs)")
        .drop("volume")
    )
    outgoing_edges = edges.mapInArrow(
        filter_outgoing_edges, "largest bigint, code bigint, amount double, tree bigint"
    )
    max_edges = (
        aggregate_by(outgoing_edges, ["tree"], tie="max(struct(amount, code, largest))")
        .select("tie.*")
        .toArrow()
    )
    sorted_edges = max_edges.sort_by(
        [("amount", "descending"), ("code", "ascending"), ("largest", "ascending")]
    )
    return np.column_stack(
        [sorted_edges["code"].to_numpy(), sorted_edges["largest"].to_numpy()]
    )
