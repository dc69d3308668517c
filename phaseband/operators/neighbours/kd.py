"""k-d tree splits and bounding boxes for the nearest-neighbour join.

The same two structures partition space into cells for Spark's shuffle, and each cell into leaves
within a task. Both are array-backed complete binary trees: the root is 1 and node i has children
2i and 2i + 1.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

LEAF_ROWS = 32
PROBE_BATCH_SIZE = 512
PAIRS_AT_ONCE = 16_384


@dataclass(frozen=True)
class Splits:
    """Median splits of a k-d tree that assign any point to exactly one cell."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, max_cell_size: int) -> tuple[Self, np.ndarray]:
        """Split at the median until each cell has at most ``max_cell_size`` points.

        Also returns the row indices in each cell. Indices past the last point are padding.
        """
        depth = (math.ceil(len(points) / max_cell_size) - 1).bit_length()
        indices = np.arange(math.ceil(len(points) / 2**depth) << depth)[None]
        axes = np.zeros(2**depth, np.intp)
        thresholds = np.zeros(2**depth)
        for _ in range(depth):
            n_nodes = len(indices)
            half = indices.shape[1] // 2
            node_points = points[indices % len(points)]
            # Use mean absolute deviation so that a few outliers do not determine the split axis.
            axis = (
                np.abs(node_points - node_points.mean(1, keepdims=True))
                .sum(1)
                .argmax(1)
            )
            axis_values = node_points[np.arange(n_nodes), :, axis]
            order = np.argpartition(axis_values, half, axis=1)
            axes[n_nodes : 2 * n_nodes] = axis
            thresholds[n_nodes : 2 * n_nodes] = axis_values[
                np.arange(n_nodes), order[:, half]
            ]
            indices = np.take_along_axis(indices, order, axis=1).reshape(
                2 * n_nodes, half
            )
        return cls(axes, thresholds), indices

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based ID of the cell containing each point."""
        row_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[row_idx, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.axes)


@dataclass(frozen=True)
class BoundingBoxes:
    """A bounding box hierarchy: each leaf bounds a cell's points and each parent its children."""

    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def around(
        cls, cells: np.ndarray, cell_lows: np.ndarray, cell_highs: np.ndarray
    ) -> Self:
        """Build the tree from the bounding boxes of the non-empty cells."""
        n_cells = 1 << int(cells.max()).bit_length()
        lows = np.full((2 * n_cells, cell_lows.shape[1]), np.inf)
        highs = -lows
        lows[n_cells + cells], highs[n_cells + cells] = cell_lows, cell_highs
        for level in reversed(range(n_cells.bit_length() - 1)):
            nodes = np.arange(2**level, 2 ** (level + 1))
            lows[nodes] = np.minimum(lows[2 * nodes], lows[2 * nodes + 1])
            highs[nodes] = np.maximum(highs[2 * nodes], highs[2 * nodes + 1])
        return cls(lows, highs)

    @property
    def n_cells(self) -> int:
        """The number of cells, including empty ones."""
        return len(self.lows) // 2

    def closest(self, points: np.ndarray) -> np.ndarray:
        """Choose the first cell to search for each point by greedy descent to the nearer box."""
        nodes = np.ones(len(points), np.intp)
        for _ in range(self.n_cells.bit_length() - 1):
            nodes = 2 * nodes + (
                self._gaps(points, 2 * nodes + 1) < self._gaps(points, 2 * nodes)
            )
        return nodes - self.n_cells

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row indices and cell IDs for every box within each point's radius."""
        row_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.intp)
        for _ in range(self.n_cells.bit_length() - 1):
            row_idx = np.repeat(row_idx, 2)
            nodes = (2 * nodes[:, None] + (0, 1)).ravel()
            in_radius = self._gaps(points[row_idx], nodes) <= squared_radii[row_idx]
            row_idx = row_idx[in_radius]
            nodes = nodes[in_radius]
        return row_idx, nodes - self.n_cells

    def _gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        offsets = np.maximum(
            np.maximum(self.lows[nodes] - points, points - self.highs[nodes]), 0
        )
        return np.einsum("ij,ij->i", offsets, offsets)


class Leaves(NamedTuple):
    """A cell's points in equal-sized leaves: row indices, padded coordinates and bounding boxes."""

    numbers: np.ndarray
    padded: np.ndarray
    boxes: BoundingBoxes

    @classmethod
    def of(cls, points: np.ndarray, k: int) -> Self:
        """Partition the points into leaves sized for a ``k``-nearest-neighbour search."""
        _, indices = Splits.fit(points, max(LEAF_ROWS, 4 * k))
        padded = points[indices % len(points)]
        boxes = BoundingBoxes.around(
            np.arange(len(indices)), padded.min(1), padded.max(1)
        )
        # Padding gets NaN distances, which sort last and fail every radius check.
        padded[indices >= len(points)] = np.nan
        return cls(indices, padded, boxes)


def squared_search_radius(distances: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the squared radius covering every point that may tie or be closer after rounding."""
    return (distances * (1 + 1e-12) + 2e-9) ** 2 - penalties


def nearest_in_cell(
    points: np.ndarray,
    keys: np.ndarray,
    probes: np.ndarray,
    penalties: np.ndarray,
    k: int,
    prepared: Leaves | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each probe's ``k`` nearest points as probe indices, point indices and distances.

    A probe's penalty is added to its squared distances. The result is ordered by probe, then by
    distance rounded to nine decimals, then by key. Pass ``prepared`` leaves to reuse them across
    searches of the same points.
    """
    leaf_indices, padded, boxes = prepared or Leaves.of(points, k)

    def compute_sq_distances(probe_idx: np.ndarray, leaf_idx: np.ndarray) -> np.ndarray:
        offsets = padded[leaf_idx]
        offsets -= probes[probe_idx, None]
        return np.einsum("ijk,ijk->ij", offsets, offsets)

    def select_top_k(
        probe_idx: np.ndarray, point_idx: np.ndarray, distances: np.ndarray
    ):
        order = np.lexsort((keys[point_idx], np.rint(distances * 1e9), probe_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            probe_idx[order], probe_idx[order]
        )
        return (
            probe_idx[order[ranks < k]],
            point_idx[order[ranks < k]],
            distances[order[ranks < k]],
        )

    candidates = []
    for batch in _slices(len(probes), PROBE_BATCH_SIZE):
        # As in the distributed join, get a search radius from the closest leaf, then search all
        # leaves within that radius.
        initial_sq_distances = np.sort(
            compute_sq_distances(batch, boxes.closest(probes[batch])), axis=1
        )[:, :k]
        kth_distances = np.sqrt(
            np.nan_to_num(initial_sq_distances[:, -1], nan=np.inf) + penalties[batch]
        )
        radii = squared_search_radius(kth_distances, penalties[batch])
        row_idx, candidate_leaves = boxes.within(probes[batch], radii)
        for pairs in _slices(len(row_idx), PAIRS_AT_ONCE):
            probe_idx, leaf_idx = batch[row_idx[pairs]], candidate_leaves[pairs]
            sq_distances = compute_sq_distances(probe_idx, leaf_idx)
            pair_idx, slot = np.nonzero(sq_distances <= radii[row_idx[pairs], None])
            distances = np.sqrt(
                sq_distances[pair_idx, slot] + penalties[probe_idx[pair_idx]]
            )
            candidates.append(
                select_top_k(
                    probe_idx[pair_idx],
                    leaf_indices[leaf_idx[pair_idx], slot],
                    distances,
                )
            )
    return select_top_k(*map(np.concatenate, zip(*candidates, strict=True)))


def _slices(length: int, batch_size: int) -> list[np.ndarray]:
    return [
        np.arange(start, min(start + batch_size, length))
        for start in range(0, length, batch_size)
    ]
