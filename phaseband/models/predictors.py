"""What fixed-size models compute for a block of input vectors, inside a task."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# NumPy has no error function, so the normal distribution is a Taylor series around the nearest
# point of a grid. Beyond the grid's ends it is 0 or 1 to double precision.
_GRID_STEPS = 256
_GRID_END = 9


def _taylor_coefficients() -> np.ndarray:
    """For each power of the offset in grid steps, from 3 down to 0, its factor at each point."""
    grid = (
        np.arange(-_GRID_END * _GRID_STEPS, _GRID_END * _GRID_STEPS + 1) / _GRID_STEPS
    )
    cdf = [math.erfc(-point / math.sqrt(2)) / 2 for point in grid]
    pdf = normal_pdf(grid)
    factors = np.array([pdf * (grid**2 - 1) / 6, -pdf * grid / 2, pdf, cdf])
    return factors / _GRID_STEPS ** np.arange(3, -1, -1)[:, None]


def normal_pdf(z: np.ndarray) -> np.ndarray:
    """The standard normal density, kept out of the slow range of denormal numbers."""
    density = np.square(z)
    density.clip(0.0, float(_GRID_END**2), out=density)
    density *= -0.5
    np.exp(density, out=density)
    density /= math.sqrt(2 * math.pi)
    return density


_TAYLOR_DOUBLE = _taylor_coefficients()
_TAYLOR_SINGLE = _TAYLOR_DOUBLE[2:].astype(np.float32)


def normal_cdf(z: np.ndarray) -> np.ndarray:
    """The standard normal distribution, to twelve digits in double precision and six in single."""
    highest, *lower = _TAYLOR_SINGLE if z.dtype == np.float32 else _TAYLOR_DOUBLE
    offset = np.clip(z, -_GRID_END, _GRID_END)
    offset *= _GRID_STEPS
    work = np.rint(offset)
    offset -= work
    work += _GRID_END * _GRID_STEPS
    point = work.astype(np.intp)
    total = highest.take(point, mode="clip")
    for factors in lower:
        total *= offset
        total += factors.take(point, mode="clip", out=work)
    return total


def softmax(z: np.ndarray) -> np.ndarray:
    """Each row as probabilities."""
    powers = np.exp(z - z.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


ACTIVATIONS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "linear": lambda z: z,
    "relu": lambda z: np.maximum(z, 0),
    "gelu": lambda z: z * normal_cdf(z),
    "softmax": softmax,
}


def dense_inputs(
    measures: np.ndarray, categories: np.ndarray, n_inputs: int
) -> np.ndarray:
    """Full input vectors from encoded rows. A negative category sets no indicator."""
    inputs = np.zeros((len(measures), n_inputs), measures.dtype)
    inputs[:, : measures.shape[1]] = measures
    known = np.flatnonzero(categories >= 0)
    inputs[known, measures.shape[1] + categories[known]] = 1
    return inputs


def apply_in_blocks(
    function: Callable[..., np.ndarray], *arrays: np.ndarray, size: int = 96
) -> np.ndarray:
    """Apply a row-wise function to blocks of one size, repeating rows to fill the last.

    Small blocks stay in the processor's cache. Equal ones take the same path through BLAS, so a
    row's result does not depend on where a batch happens to end.
    """
    n_rows = len(arrays[0])
    blocks = np.minimum(np.arange(math.ceil(n_rows / size) * size), n_rows - 1).reshape(
        -1, size
    )
    return np.concatenate(
        [function(*(array[rows] for array in arrays)) for rows in blocks]
    )[:n_rows]


@dataclass(frozen=True)
class Network:
    """Dense layers. ``parameters`` has each layer's weights, input by input, then its biases."""

    widths: list[int]
    activations: list[str]
    parameters: np.ndarray

    @cached_property
    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's weights and biases, as views of ``parameters``."""
        views, start = [], 0
        for n_in, n_out in zip(self.widths, self.widths[1:], strict=False):
            block = self.parameters[start : start + (n_in + 1) * n_out].reshape(
                n_in + 1, n_out
            )
            views.append((block[:-1], block[-1]))
            start += block.size
        return views

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """The outputs of the last layer."""
        for (weights, biases), activation in zip(
            self.layers, self.activations, strict=True
        ):
            inputs = ACTIVATIONS[activation](inputs @ weights + biases)
        return inputs

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """The output of a regression network."""
        return self.outputs(inputs)[:, 0]


@dataclass(frozen=True)
class TreeEnsemble:
    """Binary trees in shared node arrays. A leaf has a negative entry in ``input_nos``.

    ``children`` has a node's left child, for inputs up to its threshold, and its right child.
    """

    roots: np.ndarray
    input_nos: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    intercept: float = 0.0
    tree_weight: float = 1.0

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """The nodes that split, by depth."""
        levels, nodes = [], self.roots
        while len(nodes := nodes[self.input_nos[nodes] >= 0]):
            levels.append(nodes)
            nodes = self.children[nodes].ravel()
        return levels

    @cached_property
    def _moves(self) -> tuple[np.ndarray, np.ndarray]:
        """The input to test and the next nodes, arranged so that a leaf leads to itself."""
        stay = np.arange(len(self.values))[:, None]
        moves = np.where(self.input_nos[:, None] < 0, stay, self.children)
        return np.maximum(self.input_nos, 0).astype(np.intp), moves.ravel()

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches in each tree."""
        tested, moves = self._moves
        row_starts = np.arange(len(inputs))[:, None] * inputs.shape[1]
        nodes = np.tile(self.roots.astype(np.intp), (len(inputs), 1))
        for _ in self.levels:
            goes_right = (
                inputs.ravel()[row_starts + tested[nodes]] > self.thresholds[nodes]
            )
            nodes = moves[2 * nodes + goes_right]
        return nodes

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """The intercept plus the weighted sum of the leaves."""
        return self.intercept + self.tree_weight * self.values[self.leaves(inputs)].sum(
            axis=1
        )

    def stages(self, inputs: np.ndarray) -> np.ndarray:
        """The predictions of the first tree, of the first two, and so on."""
        return self.intercept + self.tree_weight * self.values[
            self.leaves(inputs)
        ].cumsum(axis=1)


def squared_distances(inputs: np.ndarray, points: np.ndarray) -> np.ndarray:
    """From each row to each point, by one matrix product."""
    squares = inputs @ (-2 * points.T)
    squares += np.square(inputs).sum(axis=-1, keepdims=True)
    squares += np.square(points).sum(axis=1)
    return squares


def gaussian_kernel(inputs: np.ndarray, points: np.ndarray, gamma: float) -> np.ndarray:
    """The similarity of each row to each point."""
    exponents = squared_distances(inputs, points)
    exponents *= -gamma
    return np.exp(exponents, out=exponents)


@dataclass(frozen=True)
class KernelMachine:
    """An intercept plus a weighted sum of Gaussian bumps around fixed points."""

    points: np.ndarray
    coefficients: np.ndarray
    intercept: float
    gamma: float

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """The value of the sum at each row."""
        # One product for each row. Large coefficients would magnify the rounding differences
        # between the rows of a single product, and equal inputs must get equal predictions.
        kernels = gaussian_kernel(inputs[:, None], self.points, self.gamma)
        return self.intercept + (kernels @ self.coefficients)[:, 0]


@dataclass(frozen=True)
class KnnPredictor:
    """A fixed set of labelled points that predicts the mean label of the ``k`` nearest."""

    points: np.ndarray
    labels: np.ndarray
    k: int = 5

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """The mean label around each row. The earlier point wins a tie."""
        k = min(self.k, len(self.points))
        squares = squared_distances(inputs, self.points)
        kth = np.partition(squares, k - 1, axis=1)[:, k - 1 : k]
        # The product is fast but inexact, so it only shortlists; differences decide.
        row, point = np.nonzero(~(squares > kth + 1e-9 * (1 + kth)))
        exact = np.square(inputs[row] - self.points[point]).sum(axis=1)
        ranked = point[np.lexsort((point, exact, row))]
        firsts = np.searchsorted(row, np.arange(len(inputs)))
        return self.labels[ranked[firsts[:, None] + np.arange(k)]].mean(axis=1)


Predictor = Network | TreeEnsemble | KernelMachine | KnnPredictor
