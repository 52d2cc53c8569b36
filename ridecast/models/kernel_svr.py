"""Support vector regression with an RBF kernel."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ridecast.models.examples import Examples, make_rng
from ridecast.models.solving import FitMetadata, Solver, get_fit_metadata
from ridecast.models.tree_growth import factorize_rows

# Smooth the loss within this many passages of an epsilon-tube edge to keep row weights finite.
_SMOOTHING = 0.05

# Any relaxation factor below 2 still lowers the objective, and a large one needs fewer iterations.
_OVER_RELAXATION = 1.7

# Conjugate gradient runs to the accuracy of a direct solve, the fallback if it converges slowly.
_RESIDUAL, _MAX_ROUNDS = 1e-12, 24

# Update the cached inverse for the rows whose weights changed most, unless too many changed.
_NOTABLE_CHANGE = 0.02
_MAX_CORRECTED = 128
_MAX_CHANGED = 1000

# Factorize by fare and day only if their grid has at most this many cells per row.
_CELLS_PER_ROW = 8

# Blocks of this many days are small enough for BLAS to multiply without copying them first.
_DAYS_PER_PRODUCT = 192

_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class KernelSvr(Solver):
    """Minimises ``|w|^2 / 2 + cost * sum(max(0, |error| - epsilon))``; the intercept is unpenalised.

    The kernel ``exp(-gamma * distance^2)``, with ``gamma = 1 / (length * variance)``, is
    approximated by random Fourier features (Rahimi and Recht, 2007), so runtime is linear in the
    row count. Each iteration is a reweighted least-squares solve and never increases the objective.

    Training starts from zero and converges when the gradient norm is at most ``tolerance`` times
    the weight norm. Each row contributes at most ``cost`` to the gradient, so outliers from a
    faulty counter cannot skew the initialisation or the stopping criterion. A fit that does not
    converge fails.
    """

    cost: float = 1.0
    epsilon: float = 0.1
    frequencies: int = 128
    max_steps: int = 5000
    tolerance: float = 2e-3
    must_converge: bool = True

    def design(self, metadata: FitMetadata, vectors: np.ndarray) -> np.ndarray:
        angles = vectors @ self._frequencies(metadata)
        fourier = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies
        )
        return np.column_stack([np.ones(len(vectors)), fourier])

    def _frequencies(self, metadata: FitMetadata) -> np.ndarray:
        gamma = 1 / (metadata.length * metadata.variance)
        return np.sqrt(2 * gamma) * self._directions(metadata)

    def _directions(self, metadata: FitMetadata) -> np.ndarray:
        """Sample Gaussian directions in orthogonal blocks to reduce the error (Yu et al., 2016)."""
        rng = make_rng(metadata.seed)
        n_features = metadata.length
        blocks = rng.standard_normal(
            (-(-self.frequencies // n_features), n_features, n_features)
        )
        unit_vectors = np.hstack(np.linalg.qr(blocks).Q)[:, : self.frequencies]
        return unit_vectors * np.sqrt(rng.chisquare(n_features, self.frequencies))

    def start(self, metadata: FitMetadata) -> np.ndarray:
        return np.zeros(1 + 2 * self.frequencies)

    def summarize(
        self,
        metadata: FitMetadata,
        parameters: np.ndarray,
        design: np.ndarray,
        label: np.ndarray,
    ) -> np.ndarray:
        neg_gradient, weights = self._parabolas(label - design @ parameters)
        weighted = design * np.sqrt(weights)[:, None]
        return np.append(neg_gradient @ design, weighted.T @ weighted)

    def _parabolas(self, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's negative loss gradient and its weight in the next solve."""
        # The loss is the mean distance to the two epsilon-tube edges, minus a constant. Each
        # distance has a quadratic upper bound that is tangent at the current residual.
        edge_offsets = residual + [[-self.epsilon], [self.epsilon]]
        curvature = self.cost / np.maximum(np.abs(edge_offsets), _SMOOTHING)
        return (edge_offsets * curvature).mean(axis=0), curvature.mean(axis=0)

    def _has_converged(self, parameters: np.ndarray, descent: np.ndarray) -> bool:
        return np.linalg.norm(descent) <= self.tolerance * max(
            np.linalg.norm(parameters[1:]), 1
        )

    def advance(
        self, metadata: FitMetadata, parameters: np.ndarray, summary: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        n_params = len(parameters)
        penalised = np.arange(n_params) > 0
        hessian = summary[n_params:].reshape(n_params, n_params) + np.diag(penalised)
        descent = summary[:n_params] - penalised * parameters
        if self._has_converged(parameters, descent):
            return parameters, True
        return parameters + _OVER_RELAXATION * np.linalg.solve(hessian, descent), False

    def apply(
        self, metadata: FitMetadata, parameters: np.ndarray, design: np.ndarray
    ) -> np.ndarray:
        return design @ parameters

    def fit(self, training: Examples) -> np.ndarray:
        """Iterate as ``advance`` does, mostly skipping the Gram matrix only sharded fits need."""
        metadata = get_fit_metadata(training.fit)
        label = training.label
        fourier = _FourierFeatures(training, self._frequencies(metadata))
        parameters = self.start(metadata)
        for _ in range(self.max_steps):
            neg_gradient, weights = self._parabolas(label - fourier.predict(parameters))
            descent = fourier.gradient(neg_gradient) - fourier.penalised * parameters
            if self._has_converged(parameters, descent):
                return parameters
            parameters = parameters + _OVER_RELAXATION * fourier.solve(weights, descent)
        if self.must_converge:
            raise ArithmeticError(f"No convergence in {self.max_steps} steps")
        return parameters


class _FourierFeatures:
    """A design matrix stored as separate Fourier features for fares and for days.

    A row's angle is the sum of its fare and day angles, so its complex Fourier features are the
    product of the two factors. The factors fit in the CPU cache, unlike the full matrix.
    """

    def __init__(self, rows: Examples, frequencies: np.ndarray):
        vectors, features = rows.dense(), rows.features
        names = [
            name for name in features.categorical for _ in rows.fit["vocabulary"][name]
        ]
        is_fare = np.array(
            [name in features.of_fare for name in (*features.numeric, *names)]
        )
        (fare_rows, fare_idx), (day_rows, day_idx) = (
            factorize_rows(vectors[:, x]) for x in (is_fare, ~is_fare)
        )
        if len(fare_rows) * len(day_rows) > _CELLS_PER_ROW * len(rows):
            is_fare[:], fare_rows, fare_idx = False, [0], 0
            day_rows = day_idx = np.arange(len(rows))
        self._fares = np.exp(1j * ((vectors[fare_rows] * is_fare) @ frequencies))
        self._fares /= np.sqrt(frequencies.shape[1])
        self._days = np.exp(1j * ((vectors[day_rows] * ~is_fare) @ frequencies)).view(
            float
        )
        self._cell = day_idx * len(fare_rows) + fare_idx
        # The Hessian of the last direct solve, its updated inverse, and the weights it reflects.
        self._curvature = self._inverse = self._held = None
        self.penalised = np.arange(1 + 2 * frequencies.shape[1]) > 0

    def predict(self, parameters: np.ndarray) -> np.ndarray:
        return self._to_cells(parameters).take(self._cell)

    def gradient(self, row_gradients: np.ndarray) -> np.ndarray:
        return self._from_cells(self._lay_out(row_gradients))

    def solve(self, row_weights: np.ndarray, descent: np.ndarray) -> np.ndarray:
        """Solve for a weighted least-squares step. A direct solve preconditions later ones."""
        weights = self._lay_out(row_weights)

        def apply_hessian(step: np.ndarray) -> np.ndarray:
            return (
                self._from_cells(weights * self._to_cells(step)) + self.penalised * step
            )

        if self._correct_inverse(weights):
            if (
                step := _solve_conjugate_gradient(apply_hessian, self._inverse, descent)
            ) is not None:
                return step
        self._curvature, self._inverse, self._held = (
            self._products(weights),
            None,
            weights,
        )
        return np.linalg.solve(self._curvature, descent)

    def _products(self, weights: np.ndarray) -> np.ndarray:
        hessian = np.diag(self.penalised).astype(float)
        nonzero_cells = np.flatnonzero(weights)
        for cells in np.array_split(
            nonzero_cells, len(nonzero_cells) // _ROW_BATCH_SIZE + 1
        ):
            weighted = self._design(cells)
            weighted *= np.sqrt(weights.take(cells))[:, None]
            hessian += weighted.T @ weighted
        return hessian

    def _correct_inverse(self, weights: np.ndarray) -> bool:
        """Try a Woodbury update of the inverse. Only weights near the epsilon tube change much."""
        if self._held is None:
            return False
        delta = weights - self._held
        cells = np.flatnonzero(np.abs(delta) > _NOTABLE_CHANGE * (1 + weights))
        if len(cells) > _MAX_CHANGED:
            return False
        cells = cells[np.abs(delta.take(cells)).argsort()[-_MAX_CORRECTED:]]
        if self._inverse is None:
            self._inverse = np.linalg.inv(self._curvature)
        transformed = (design := self._design(cells)) @ self._inverse
        capacitance = np.diag(1 / delta.take(cells)) + transformed @ design.T
        self._inverse -= transformed.T @ (np.linalg.inv(capacitance) @ transformed)
        self._held.put(cells, weights.take(cells))
        return True

    def _design(self, cells: np.ndarray) -> np.ndarray:
        day_idx, fare_idx = np.divmod(cells, len(self._fares))
        fourier = self._days.view(complex)[day_idx] * self._fares[fare_idx]
        return np.column_stack([np.ones(len(cells)), fourier.real, fourier.imag])

    def _lay_out(self, values: np.ndarray) -> np.ndarray:
        n_days = len(self._days)
        n_fares = len(self._fares)
        return np.bincount(self._cell, values, n_days * n_fares).reshape(
            n_days, n_fares
        )

    def _to_cells(self, parameters: np.ndarray) -> np.ndarray:
        cos_weights, sin_weights = parameters[1:].reshape(2, -1)
        by_fare = (
            ((cos_weights + 1j * sin_weights) * self._fares.conj()).view(float).T.copy()
        )
        return parameters[0] + np.vstack(
            [self._days[block] @ by_fare for block in self._blocks()]
        )

    def _from_cells(self, grid: np.ndarray) -> np.ndarray:
        by_fare = sum(
            grid[block].T @ self._days[block] for block in self._blocks()[::-1]
        )
        sums = (by_fare.view(complex) * self._fares).sum(axis=0)
        return np.concatenate([[grid.sum()], sums.real, sums.imag])

    def _blocks(self) -> list[slice]:
        starts = range(0, len(self._days), _DAYS_PER_PRODUCT)
        return [slice(start, start + _DAYS_PER_PRODUCT) for start in starts]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    preconditioner: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray | None:
    """Solve ``matvec(x) = rhs``, or return None if it does not converge in ``_MAX_ROUNDS``."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction, prev_rho = solution, 1.0
    for _ in range(_MAX_ROUNDS):
        preconditioned = preconditioner @ residual
        rho = residual @ preconditioned
        direction = preconditioned + rho / prev_rho * direction
        prev_rho = rho
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual <= _RESIDUAL**2 * (rhs @ rhs):
            return solution
    return None
