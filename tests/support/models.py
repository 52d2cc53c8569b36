"""Low-iteration test configurations and minimum training row counts for all nine models."""

from dataclasses import replace

from ridecast.models.catalog import MODELS
from ridecast.models.kernel_svr import KernelSvr
from ridecast.models.neural import Perceptron
from ridecast.models.solving import SolverModel
from ridecast.models.tree_learners import Candidate

MIN_TRAIN_ROWS = {
    "linear": 1,
    "decision_tree": 1,
    "gradient_boosting": 1,
    "random_forest": 3,
    "boosted_deep": 3,
    "boosted_leaf_limited": 3,
    "kernel_svr": 1,
    "knn": 5,
    "mlp": 1,
}

_QUICK_TREE_CANDIDATES = {
    "gradient_boosting": (Candidate(3, learning_rate=0.1),),
    "random_forest": (
        Candidate(2, max_depth=1),
        Candidate(2, max_depth=4),
        Candidate(3),
    ),
    "boosted_deep": (Candidate(1, learning_rate=0.5), Candidate(2, learning_rate=0.5)),
    "boosted_leaf_limited": (
        Candidate(1, learning_rate=0.1),
        Candidate(1, learning_rate=0.5),
    ),
}

QUICK_MODELS = {
    **MODELS,
    **{
        name: replace(MODELS[name], candidates=candidates)
        for name, candidates in _QUICK_TREE_CANDIDATES.items()
    },
    "kernel_svr": SolverModel(
        KernelSvr(frequencies=16, max_steps=3, must_converge=False)
    ),
    "mlp": SolverModel(Perceptron(max_steps=3, batch_rows=32, lane_cells=10_000)),
}
