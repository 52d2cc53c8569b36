"""A small neural network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ridecast.models.examples import make_rng
from ridecast.models.solving import FitMetadata, Solver

# Adam's beta1 and beta2 moment decay rates, and its epsilon (Kingma and Ba, 2015).
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.999
_FLOOR = 1e-8


@dataclass(frozen=True)
class Perceptron(Solver):
    """An MLP with one ReLU hidden layer, trained by mini-batch Adam on standardised labels.

    Each step is one epoch. Every lane (a partition of the rows) trains independently, and the
    results are averaged (McDonald et al., 2010). Training stops early after ``patience``
    consecutive epochs improve the loss by less than ``tolerance`` times the label variance.

    The parameters are four state values (epochs, epochs without improvement, best loss, updates),
    followed by the weights and their two Adam moments.
    """

    hidden: int = 100
    max_steps: int = 200
    batch_rows: int = 200
    learning_rate: float = 0.003
    weight_decay: float = 0.001
    tolerance: float = 0.001
    patience: int = 10
    lane_cells: int = 2**21

    def design(self, metadata: FitMetadata, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.ones(len(vectors))]).astype(np.float32)

    def _layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the hidden weights (including biases), output weights and output bias."""
        w_hidden, w_output, bias = np.split(weights, [-self.hidden - 1, -1])
        return w_hidden.reshape(-1, self.hidden), w_output, bias

    def start(self, metadata: FitMetadata) -> np.ndarray:
        n_weights = (metadata.length + 2) * self.hidden + 1
        limit = np.sqrt(6 / (metadata.length + self.hidden))
        weights = make_rng(metadata.seed).uniform(-limit, limit, n_weights)
        return np.concatenate([[0, 0, np.inf, 0], weights, np.zeros(2 * n_weights)])

    def summarize(
        self,
        metadata: FitMetadata,
        parameters: np.ndarray,
        design: np.ndarray,
        label: np.ndarray,
    ) -> np.ndarray:
        epoch = int(parameters[0])
        n_updates = float(parameters[3])
        state = parameters[4:].astype(np.float32).reshape(3, -1)
        weights, moment1, moment2 = state
        w_hidden, w_output, bias = self._layers(weights)
        order = make_rng(metadata.seed, 1, epoch).permutation(len(label))
        target = (
            (label - metadata.label_mean) / (metadata.label_deviation or 1)
        ).astype(np.float32)
        loss = 0.0
        for batch in np.split(
            order, range(self.batch_rows, len(order), self.batch_rows)
        ):
            inputs = design[batch]
            activations = np.maximum(inputs @ w_hidden, 0)
            error = activations @ w_output + bias - target[batch]
            loss += float(error @ error)
            error /= len(batch)
            grad_hidden = (
                (inputs.T * error) @ (activations > 0).astype(np.float32) * w_output
            )
            grad_output = error @ activations
            grad_bias = error.sum(keepdims=True)
            gradient = np.concatenate([grad_hidden.ravel(), grad_output, grad_bias])
            gradient += self.weight_decay * weights
            moment1 += (1 - _FIRST_DECAY) * (gradient - moment1)
            moment2 += (1 - _SECOND_DECAY) * (gradient * gradient - moment2)
            n_updates += 1
            bias_correction = (1 - _SECOND_DECAY**n_updates) ** 0.5 / (
                1 - _FIRST_DECAY**n_updates
            )
            weights -= (
                self.learning_rate
                * bias_correction
                * moment1
                / (np.sqrt(moment2) + _FLOOR)
            )
        return np.append([len(label), loss], len(label) * np.append(n_updates, state))

    def advance(
        self, metadata: FitMetadata, parameters: np.ndarray, summary: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        epoch, bad_epochs, best_loss = parameters[:3]
        loss = summary[1] / summary[0]
        avg_state = summary[2:] / summary[0]
        bad_epochs = 0 if loss < best_loss - self.tolerance else bad_epochs + 1
        return (
            np.append([epoch + 1, bad_epochs, min(best_loss, loss)], avg_state),
            bad_epochs >= self.patience,
        )

    def apply(
        self, metadata: FitMetadata, parameters: np.ndarray, design: np.ndarray
    ) -> np.ndarray:
        w_hidden, w_output, bias = self._layers(parameters[4:].reshape(3, -1)[0])
        scaled_predictions = np.maximum(design @ w_hidden, 0) @ w_output + bias
        return metadata.label_mean + metadata.label_deviation * scaled_predictions
