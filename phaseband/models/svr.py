"""Support-vector regression with a Gaussian kernel that scales linearly with the row count.

An exact solver needs a kernel value for every pair of rows. This module uses the Nystroem
approximation with a fixed number of landmarks (Williams and Seeger, 2001) and minimises the
epsilon-insensitive loss over all rows by iteratively reweighted least squares (IRLS). Each
iteration is one pass in which the tasks compute partial sums of the normal equations.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phaseband.functions.draws import DEFAULT_SEED, uniform
from phaseband.models.fitted import CompactRegressor, TrainingSet
from phaseband.models.predictors import KernelMachine, dense_inputs, gaussian_kernel
from phaseband.operators.arrow import (
    slice_batches,
    to_matrix,
    sum_over_partitions,
    vector,
)
from phaseband.operators.sizing import repartition_if_small
from phaseband.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are numerical noise.
EIGENVALUE_CUTOFF = 1e-9

# Caps the weight of a residual that lies on the boundary of the epsilon tube.
MIN_EDGE_DISTANCE = 1e-3

BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class SupportVectorRegression:
    """Minimises half the squared weight norm plus ``cost`` times the epsilon-insensitive loss."""

    cost: float = 100.0
    gamma: float = 0.1
    epsilon: float = 0.1
    n_landmarks: int = 384
    max_iterations: int = 50
    tolerance: float = 0.002
    seed: int = DEFAULT_SEED

    def fit(self, training_set: TrainingSet) -> CompactRegressor:
        """Fit the model, stopping once the objective's relative decrease is at most ``tolerance``."""
        train_df = checkpoint_dataframe(repartition_if_small(training_set.rows))
        landmarks = self._landmarks(train_df, training_set)
        eigenvalues, eigenvectors = np.linalg.eigh(
            gaussian_kernel(landmarks, landmarks, self.gamma)
        )
        above_cutoff = eigenvalues > EIGENVALUE_CUTOFF * eigenvalues[-1]
        whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
        surrogate = _Surrogate(
            landmarks, whitening, self.cost, self.gamma, self.epsilon
        )
        # The last coefficient is the intercept, which is not penalised.
        penalty = np.diag([*np.ones(whitening.shape[1]), 0])
        coefs, prev_objective = None, math.inf
        for iteration in range(1, self.max_iterations + 1):
            totals = sum_over_partitions(train_df, partial(surrogate.equations, coefs))
            gram, rhs, [loss] = np.split(totals, [penalty.size, -1])
            objective = (
                math.inf if coefs is None else coefs @ penalty @ coefs / 2 + loss
            )
            coefs = np.linalg.solve(gram.reshape(penalty.shape) + penalty, rhs)
            log.debug("Iteration %d started from objective %.6g", iteration, objective)
            if (
                math.isfinite(prev_objective)
                and prev_objective - objective <= self.tolerance * objective
            ):
                break
            prev_objective = objective
        predictor = KernelMachine(
            landmarks, whitening @ coefs[:-1], coefs[-1], self.gamma
        )
        return CompactRegressor(training_set.encoder, predictor)

    def _landmarks(self, df: DataFrame, training_set: TrainingSet) -> np.ndarray:
        """Randomly sample up to ``n_landmarks`` rows and return their distinct feature vectors."""
        randomized_df = df.selectExpr(
            "*", f"{uniform('key', self.seed, 'landmark')} AS draw"
        )
        candidates_df = randomized_df.filter(
            f"draw < {2 * self.n_landmarks / training_set.n_rows}"
        )
        sample = candidates_df.orderBy("draw").limit(self.n_landmarks).toArrow()
        measures = to_matrix(sample["measures"])
        categories = vector(sample["category"])
        return np.unique(
            dense_inputs(measures, categories, training_set.encoder.n_inputs), axis=0
        )


@dataclass(frozen=True)
class _Surrogate:
    """The weighted least-squares surrogate that majorises the loss at the current coefficients.

    The loss of a residual is its mean distance to the two boundaries of the epsilon tube, minus
    epsilon. Each of these distances has a quadratic upper bound.
    """

    landmarks: np.ndarray
    whitening: np.ndarray
    cost: float
    gamma: float
    epsilon: float

    def equations(
        self, coefs: np.ndarray | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        """Yield the partition's Gram matrix, right-hand side and loss as one flat vector.

        If ``coefs`` is None, the problem reduces to ordinary least squares.
        """
        n_coefs = self.whitening.shape[1] + 1
        gram = np.zeros((n_coefs, n_coefs))
        rhs = np.zeros(n_coefs)
        loss = 0.0
        feature_buffer = np.empty((BLOCK_ROWS, n_coefs))
        for block in slice_batches(batches, BLOCK_ROWS):
            measures = to_matrix(block["measures"])
            labels = vector(block["label"])
            inputs = dense_inputs(
                measures, vector(block["category"]), self.landmarks.shape[1]
            )
            features = feature_buffer[: len(block)]
            self._write_features(inputs, features)
            weights = np.full(len(block), self.cost)
            targets = labels
            if coefs is not None:
                residuals = labels - features @ coefs
                upper_weights = 1 / np.maximum(
                    np.abs(residuals - self.epsilon), MIN_EDGE_DISTANCE
                )
                lower_weights = 1 / np.maximum(
                    np.abs(residuals + self.epsilon), MIN_EDGE_DISTANCE
                )
                weights = self.cost * (upper_weights + lower_weights) / 2
                targets = labels - self.epsilon * (upper_weights - lower_weights) / (
                    upper_weights + lower_weights
                )
                loss += (
                    self.cost * np.maximum(np.abs(residuals) - self.epsilon, 0).sum()
                )
            rhs += (weights * targets) @ features
            features *= np.sqrt(weights)[:, None]
            gram += features.T @ features
        yield np.concatenate([gram.ravel(), rhs, [loss]])

    def _write_features(self, inputs: np.ndarray, out: np.ndarray) -> None:
        """Fill ``out`` with each row's whitened kernel values and a 1 for the intercept."""
        kernel = gaussian_kernel(inputs, self.landmarks, self.gamma)
        np.matmul(kernel, self.whitening, out=out[:, :-1])
        out[:, -1] = 1
