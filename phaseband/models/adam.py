"""Mini-batch Adam for a dense network on one shard of rows, inside a task."""

from dataclasses import replace
from typing import NamedTuple

import numpy as np

from phaseband.models.predictors import ACTIVATIONS, Network, normal_cdf, normal_pdf
from phaseband.operators.metrics import PROBABILITY_EPSILON

# The decay of the two moment estimates, and the guard against division by zero (Kingma and Ba,
# 2015).
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7

# Added to every gradient. Without it the moments of a dead unit decay into denormal numbers, on
# which arithmetic is many times slower.
GRADIENT_FLOOR = 1e-15

CACHE_LINE_BYTES = 64


class BatchMetrics(NamedTuple):
    """A batch's mean loss, and the mean distance of its outputs from their targets."""

    loss: float
    absolute: float


class Adam:
    """Trains a copy of a network in single precision.

    ``state`` has three rows, which are updated in place: the parameters and their two moments.
    """

    def __init__(
        self, shape: Network, state: np.ndarray, steps_done: int, learning_rate: float
    ):
        rows = _allocate_aligned_rows(len(state) + 1, state.shape[1])
        self.state = rows[:-1]
        self.state[:] = state
        self.network = replace(shape, parameters=self.state[0])
        self._gradient = replace(shape, parameters=rows[-1])
        self._steps = steps_done
        self._learning_rate = learning_rate

    def step(
        self, inputs: np.ndarray, targets: np.ndarray, kept: np.ndarray
    ) -> BatchMetrics:
        """Learn from a batch and return its errors. ``kept`` is the first layer's dropout mask."""
        errors = backpropagate(self.network, inputs, targets, kept, into=self._gradient)
        self._steps += 1
        parameters, first, second = self.state
        work = self._gradient.parameters
        work += GRADIENT_FLOOR
        # The moments are kept as decayed sums; the scalars below turn them into unbiased means.
        first *= BETA_1
        first += work
        second *= BETA_2
        second += np.square(work, out=work)
        first_scale = (1 - BETA_1) / (1 - BETA_1**self._steps)
        second_scale = ((1 - BETA_2) / (1 - BETA_2**self._steps)) ** 0.5
        np.sqrt(second, out=work)
        work += EPSILON / second_scale
        np.divide(first, work, out=work)
        work *= self._learning_rate * first_scale / second_scale
        parameters -= work
        return errors


def backpropagate(
    network: Network,
    inputs: np.ndarray,
    targets: np.ndarray,
    kept: np.ndarray,
    into: Network,
) -> BatchMetrics:
    """Return the batch's errors, and write its gradient into a network of the same shape.

    The loss is cross-entropy after a softmax, where targets are classes, and else squared error.
    """
    signals, slopes = [inputs], []
    for (weights, biases), activation in zip(
        network.layers[:-1], network.activations, strict=False
    ):
        z = signals[-1] @ weights
        z += biases
        signal, slope = _activate(activation, z)
        if not slopes:
            signal *= kept
            slope *= kept
        signals.append(signal)
        slopes.append(slope)
    weights, biases = network.layers[-1]
    error = ACTIVATIONS[network.activations[-1]](signals[-1] @ weights + biases)
    if network.activations[-1] == "softmax":
        of_label = np.arange(len(error)), targets.astype(np.intp)
        losses = -np.log(np.maximum(error[of_label], PROBABILITY_EPSILON))
        error[of_label] -= 1
        misses = -error[of_label]
    else:
        error -= targets[:, None]
        losses, misses = np.square(error), np.abs(error)
        error *= 2
    error /= len(inputs)
    for layer in reversed(range(len(signals))):
        weight_gradient, bias_gradient = into.layers[layer]
        np.matmul(signals[layer].T, error, out=weight_gradient)
        error.sum(axis=0, out=bias_gradient)
        if layer:
            # Transposing the batch costs less than transposing the weights.
            slopes[layer - 1] *= np.dot(network.layers[layer][0], error.T).T
            error = slopes[layer - 1]
    return BatchMetrics(
        float(losses.sum()) / len(inputs), float(misses.sum()) / len(inputs)
    )


def _allocate_aligned_rows(n_rows: int, width: int) -> np.ndarray:
    """Single-precision rows that each start on a cache line, where vector arithmetic is fastest."""
    stride = -(-4 * width // CACHE_LINE_BYTES) * CACHE_LINE_BYTES
    room = np.zeros(n_rows * stride + CACHE_LINE_BYTES, np.uint8)
    offset = -room.ctypes.data % CACHE_LINE_BYTES
    return np.ndarray((n_rows, width), np.float32, room, offset, (stride, 4))


def _activate(activation: str, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hidden layer's outputs and their derivatives."""
    if activation == "relu":
        return np.maximum(z, 0), (z > 0).astype(z.dtype)
    if activation == "gelu":
        cdf, slope = normal_cdf(z), normal_pdf(z)
        slope *= z
        slope += cdf
        cdf *= z
        return cdf, slope
    raise ValueError(f"Hidden layers must be relu or gelu: {activation!r}")
