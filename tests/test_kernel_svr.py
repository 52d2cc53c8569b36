"""Tests for the kernel SVR solver against a reference solver with the same objective."""

import numpy as np
import pyarrow as pa
import pytest

from ridecast.columns import PASSAGES, FeatureSet
from ridecast.models.examples import Examples, fit_encoder
from ridecast.models.kernel_svr import KernelSvr
from ridecast.models.solving import Solver, get_fit_metadata

FEATURES = FeatureSet(("temperature",), ("day_of_week",))


def build_examples(num_rows: int, first_label: float | None = None) -> Examples:
    rng = np.random.default_rng(3)
    temperature = rng.normal(size=num_rows)
    weekday = rng.integers(3, size=num_rows)
    label = 700 + 4 * np.sin(temperature) + 3 * weekday + rng.normal(size=num_rows)
    label[0] = first_label or label[0]
    table = pa.table(
        [temperature, weekday, label], ["temperature", "day_of_week", PASSAGES]
    )
    return Examples(table, {**fit_encoder(table, FEATURES), "seed": 42})


def solve_svr_dual(
    kernel: np.ndarray, label: np.ndarray, cost=1.0, epsilon=0.1
) -> np.ndarray:
    """Solve the SVR dual by proximal gradient and return the fitted values.

    The intercept is the Lagrange multiplier of the constraint that the weights sum to zero.
    """
    weights = np.zeros(len(label))
    step_size = 1 / np.linalg.norm(kernel, 2)
    for _ in range(1500):
        unconstrained = weights + step_size * (label - kernel @ weights)
        low = 600
        high = 800
        while high - low > 1e-7:
            intercept = (low + high) / 2
            shifted = unconstrained - step_size * intercept
            weights = np.sign(shifted) * np.clip(
                np.abs(shifted) - step_size * epsilon, 0, cost
            )
            low, high = (intercept, high) if weights.sum() > 0 else (low, intercept)
    return kernel @ weights + intercept


def test_fit_matches_reference_dual_solver():
    solver, examples = KernelSvr(), build_examples(41)
    fourier_features = solver.design(get_fit_metadata(examples.fit), examples.dense())[
        :, 1:
    ]
    expected = solve_svr_dual(fourier_features @ fourier_features.T, examples.label)
    assert (
        np.abs(solver.predict(examples, solver.fit(examples)) - expected).max() < 0.05
    )


def test_single_outlier_changes_mae_by_less_than_one_percent():
    solver, clean = KernelSvr(), build_examples(600)
    baseline_mae, outlier_mae = (
        np.abs(solver.predict(clean, solver.fit(examples)) - clean.label).mean()
        for examples in (clean, build_examples(600, first_label=5e9))
    )
    assert outlier_mae == pytest.approx(baseline_mae, rel=0.01)


def test_fit_raises_when_not_converged():
    with pytest.raises(ArithmeticError, match="No convergence"):
        KernelSvr(max_steps=2).fit(build_examples(41))


@pytest.mark.parametrize("fares", [4, 40])
def test_fit_matches_base_solver_without_calling_summarize(fares, monkeypatch):
    rng = np.random.default_rng(4)
    day = rng.integers(150, size=300)
    fare = rng.integers(fares, size=300)
    label = 700 + 90 * np.sin(day) + 40 * (fare % 4) + rng.normal(size=300)
    feature_names = ["temperature", "product_kind", "day_of_week"]
    table = pa.table([np.sin(day), fare, day % 7, label], [*feature_names, PASSAGES])
    encoder = fit_encoder(
        table, FeatureSet(tuple(feature_names[:1]), tuple(feature_names[1:]))
    )
    solver = KernelSvr()
    examples = Examples(table, {**encoder, "seed": 42})
    expected = solver.predict(examples, Solver.fit(solver, examples))
    monkeypatch.setattr(KernelSvr, "summarize", None)
    assert (
        np.abs(solver.predict(examples, solver.fit(examples)) - expected).max() < 0.01
    )
