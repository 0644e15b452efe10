"""Regularised logistic regression using Newton's method, with data passes shared across models.

Each Newton step is solved by conjugate gradients, where each Hessian-vector product takes one pass
over the category indexes. Neither the one-hot columns nor the Hessian are materialised, so the cost
per row does not depend on the vocabulary sizes.

The preconditioner pools each feature's categories into a bounded number of groups. It uses the
exact Hessian between groups, which captures the collinearity of the one-hot columns, and the
diagonal within groups. If every category has its own group, the preconditioner is the exact Hessian
and a step needs no extra passes.
"""

from collections.abc import Callable, Generator, Sequence
from functools import partial
from itertools import combinations, islice

import numpy as np

from creditloom.learning.blocks import Block, Blocks
from creditloom.learning.classifiers import LinearModel
from creditloom.learning.examples import FitSpec, TrainingSets
from creditloom.learning.families import LogisticSettings
from creditloom.learning.trees import sigmoid
from creditloom.operators.preprocessor import Encoding

CATEGORY_GROUPS = 192
MAX_PASSES = 1000
# A model has converged when the predicted relative decrease in the objective is below this value.
TOLERANCE = 1e-12

# Conjugate gradients stop when the squared residual falls to this fraction of its initial value.
_FORCING_TERM = 1e-2
_COEFFICIENTS_PER_PASS = 2_000_000

# A solver yields (coefficients, None) to request derivatives, or (coefficients, direction) to
# request a Hessian-vector product, and receives the results summed over all rows.
SolverRequest = tuple[np.ndarray, np.ndarray | None]
Solver = Generator[SolverRequest, list[np.ndarray], LinearModel]


class _DesignMatrix:
    """Design matrix with implicit one-hot columns, for blocks converted by `_group_by_categories`.

    Coefficients are ordered as the intercept, the numeric features, then each feature's categories.
    """

    def __init__(self, encoding: Encoding):
        self.encoding = encoding
        self.n_dense = 1 + encoding.n_numerics
        sizes = np.array(encoding.vocabulary_sizes, int)
        valid_caps = [
            n
            for n in range(1, CATEGORY_GROUPS)
            if sum(sizes.clip(0, n)) <= CATEGORY_GROUPS
        ]
        self._n_groups = sizes.clip(0, max(valid_caps, default=1))
        self._slots, self._groups = self._spans(sizes), self._spans(self._n_groups)
        features = zip(self._groups, sizes, self._n_groups)
        group_ids = [span.start + np.arange(size) % n for span, size, n in features]
        self.group_of = np.concatenate([np.arange(self.n_dense), *group_ids])
        self.width, self.pooled_width = len(self.group_of), self.group_of.max() + 1

    def times(self, block: Block, coefficients: np.ndarray) -> np.ndarray:
        dense, combo_ids, indexes = block.features
        terms = (
            coefficients[span].take(index) for span, index in zip(self._slots, indexes)
        )
        combo_sums = sum(terms, np.zeros(indexes.shape[1]))
        return coefficients[: self.n_dense] @ dense + combo_sums.take(combo_ids)

    def column_sums(self, block: Block, weights: np.ndarray) -> np.ndarray:
        dense, combo_ids, indexes = block.features
        combo_sums = np.bincount(combo_ids, weights)
        sizes = self.encoding.vocabulary_sizes
        category_sums = [
            np.bincount(index, combo_sums, size) for index, size in zip(indexes, sizes)
        ]
        return np.concatenate([dense @ weights, *category_sums])

    def pooled_products(self, block: Block, weights: np.ndarray) -> np.ndarray:
        """Return the upper triangle of the weighted Gram matrix, with columns pooled by group."""
        dense, combo_ids, indexes = block.features
        weighted = dense * weights
        combo_sums = [np.bincount(combo_ids, column) for column in weighted]
        gram = np.zeros((self.pooled_width, self.pooled_width))
        gram[: self.n_dense, : self.n_dense] = np.triu(weighted @ dense.T)
        features = list(
            zip(self._groups, indexes % self._n_groups[:, None], self._n_groups)
        )
        for span, group, n in features:
            gram[: self.n_dense, span] = [
                np.bincount(group, sums, n) for sums in combo_sums
            ]
            gram[span, span] = np.diag(gram[0, span])
        for (span, group, n), (other_span, other_group, m) in combinations(features, 2):
            pair_ids = group * m + other_group
            gram[span, other_span] = np.bincount(
                pair_ids, combo_sums[0], n * m
            ).reshape(n, m)
        return gram

    def _spans(self, sizes: np.ndarray) -> list[slice]:
        ends = self.n_dense + np.cumsum(sizes)
        return [slice(end - size, end) for size, end in zip(sizes, ends)]


def fit_logistic(
    sets: TrainingSets, fits: Sequence[FitSpec]
) -> dict[FitSpec, LinearModel]:
    """Fit each model on its training set. Raise `ArithmeticError` if one does not converge."""
    design = _DesignMatrix(sets.preprocessor.encoding)
    models = {}
    solvers = {fit: _minimize(fit.settings, design) for fit in fits}
    requests = {fit: next(solver) for fit, solver in solvers.items()}
    n_passes = dict.fromkeys(fits, 0)
    with Blocks(
        sets, 2 * len(fits), partial(_group_by_categories, design.encoding.n_numerics)
    ) as blocks:
        while requests:
            # Process very wide models in batches to limit the size of each task's result.
            batch = list(
                islice(requests, max(1, _COEFFICIENTS_PER_PASS // design.width))
            )
            points = [(sets.set_no(fit.held_out), *requests[fit]) for fit in batch]
            sums = iter(blocks.total(_compute_block_derivatives, design, points))
            for fit, (_, _, direction) in zip(batch, points):
                n_passes[fit] += 1
                if n_passes[fit] > MAX_PASSES:
                    raise ArithmeticError(
                        f"{fit.settings} did not converge in {MAX_PASSES} passes"
                    )
                response = list(islice(sums, 4 if direction is None else 1))
                try:
                    requests[fit] = solvers[fit].send(response)
                except StopIteration as stop:
                    models[fit] = stop.value
                    del requests[fit]
    return {fit: models[fit] for fit in fits}


def _minimize(settings: LogisticSettings, design: _DesignMatrix) -> Solver:
    c = settings.c
    penalty_mask = np.ones(design.width)
    penalty_mask[0] = settings.penalize_intercept
    coefficients = np.zeros(design.width)
    step = np.zeros(design.width)
    best_objective = np.inf
    while True:
        loss, loss_gradient, diagonal, upper_triangle = yield coefficients, None
        objective = c * loss + penalty_mask @ coefficients**2 / 2
        if objective > best_objective * (1 + TOLERANCE):
            # The last step increased the objective, so backtrack by half.
            step = step / 2
            coefficients = coefficients + step
            continue
        best_objective = float(objective)
        gradient = c * loss_gradient + penalty_mask * coefficients
        pooled_hessian = c * (upper_triangle + np.triu(upper_triangle, 1).T)
        pooled_hessian += np.diag(np.bincount(design.group_of, penalty_mask))
        precondition = _build_preconditioner(
            design, pooled_hessian, c * diagonal + penalty_mask
        )

        step = direction = precondition(gradient)
        if design.pooled_width < design.width:
            step, residual = np.zeros(design.width), gradient
            error = initial_error = residual @ direction
            while error > _FORCING_TERM * abs(initial_error):
                (product,) = yield coefficients, direction
                product = c * product + penalty_mask * direction
                step_size = error / (direction @ product)
                step = step + step_size * direction
                residual = residual - step_size * product
                preconditioned = precondition(residual)
                previous_error = error
                error = residual @ preconditioned
                direction = preconditioned + error / previous_error * direction

        coefficients = coefficients - step
        if gradient @ step <= TOLERANCE * objective:
            intercept, *weights = coefficients.tolist()
            return LinearModel(
                design.encoding, intercept, tuple(weights), best_objective
            )


def _build_preconditioner(
    design: _DesignMatrix, pooled_hessian: np.ndarray, diagonal: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate inverse Hessian from between-group and within-group corrections."""
    groups, weights = design.group_of, diagonal.copy()
    weights[: design.n_dense] = 1

    def precondition(residual: np.ndarray) -> np.ndarray:
        group_sums = np.bincount(groups, residual)
        within_group = (
            residual / weights - (group_sums / np.bincount(groups, weights))[groups]
        )
        return np.linalg.solve(pooled_hessian, group_sums)[groups] + within_group

    return precondition


def _group_by_categories(
    n_numerics: int, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dense columns, each row's combination ID, and each combination's category indexes.

    Rows with the same combination of categories share an ID, which is used to pre-aggregate sums.
    """
    numerics, indexes = np.split(features, [n_numerics])
    # Only held-out rows, which have zero weight, can have an unknown category (index -1).
    combos, combo_ids = np.unique(
        indexes.clip(0).astype(np.int32), axis=1, return_inverse=True
    )
    return np.vstack([np.ones(features.shape[1]), numerics]), combo_ids.ravel(), combos


def _compute_block_derivatives(
    block: Block, design: _DesignMatrix, points: list[tuple]
) -> list[np.ndarray]:
    """Compute a block's partial sums for each solver request.

    A request with a direction produces one Hessian-vector product. Otherwise it produces four
    results: the loss, the gradient, the Hessian diagonal and the pooled Hessian's upper triangle.
    """
    sums = []
    for set_no, coefficients, direction in points:
        weights = block.copies[set_no]
        margin = design.times(block, coefficients)
        p = sigmoid(margin)
        curvature = weights * p * (1 - p)
        if direction is None:
            sums.append(weights @ (np.logaddexp(0, margin) - block.label * margin))
            sums.append(design.column_sums(block, weights * (p - block.label)))
            sums += [
                design.column_sums(block, curvature),
                design.pooled_products(block, curvature),
            ]
        else:
            sums.append(
                design.column_sums(block, curvature * design.times(block, direction))
            )
    return sums
