"""Gradient-boosted trees with squared loss, trained on a single aggregation of the training rows.

Histogram-based boosting cannot distinguish rows that fall in the same bin for every feature, and
with squared loss it needs only their count and label sum. Spark therefore aggregates the table once
into *cells*, one per combination of bins, with a map-side combine, whereas MLlib rescans it for
every level of every tree. The number of cells is bounded by the bins, not by the row count. The
cells stay cached on the executors, and only their histograms are collected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phaseband.models.bins import SlotLayout, fit_slots
from phaseband.models.fitted import CompactRegressor, TrainingSet
from phaseband.models.predictors import TreeEnsemble
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import Batches, sum_over_partitions, vector
from phaseband.workspace import checkpoint_dataframe

# Reapplying pending trees in each pass is cheaper than checkpointing residuals after every tree.
TREES_PER_CHECKPOINT = 32
BATCHES_PER_BLOCK = 8

# Above this many slot pairs, a pairwise histogram costs more than the passes it saves.
MAX_PAIRS = 50_000

_BLOCK_SCHEMA = "cell_slots binary, counts binary, residuals binary"


@dataclass(frozen=True)
class GradientBoosting:
    """Estimator that starts from the mean label and adds trees fitted to residuals, with shrinkage.

    A histogram over slot pairs determines two tree levels in one pass. It is computed separately for
    each side of a predicted root split, and determines a third level if that prediction is correct.

    With ``overlap``, each pass over the cells adds one level to each of ``max_depth`` consecutive
    trees, so training takes one pass per tree instead of one per level. A tree's last splits and
    leaves still fit the exact residuals, but its upper splits are chosen before the immediately
    preceding trees are complete.
    """

    n_trees: int = 200
    max_depth: int = 3
    learning_rate: float = 0.1
    n_bins: int = 64
    overlap: bool = False

    def __post_init__(self):
        if min(self.n_trees, self.max_depth, self.n_bins - 1) < 1:
            raise ValueError(f"Invalid boosting settings: {self}")

    def fit(self, training: TrainingSet) -> CompactRegressor:
        """Aggregate the training rows into cells and fit the ensemble on them."""
        slots = fit_slots(training, self.n_bins)
        cells = _Cells(training.rows, slots)
        use_pairs = not self.overlap and 0 < _count_slot_pairs(slots) <= MAX_PAIRS
        try:
            stages = (self._grow_by_pairs if use_pairs else self._grow_by_levels)(
                cells, slots
            )
        finally:
            cells.release()
        return CompactRegressor(
            training.encoder, _to_ensemble(stages, slots, cells.mean_label)
        )

    def _grow_by_levels(self, cells: "_Cells", slots: SlotLayout) -> list["_Stage"]:
        stages, growing = [], []
        while len(stages) < self.n_trees:
            if len(stages) + len(growing) < self.n_trees and (
                self.overlap or not growing
            ):
                growing.append(_Stage(slots, self.max_depth, self.learning_rate))
            for stage, histogram in zip(
                growing, cells.histograms(growing), strict=True
            ):
                stage.deepen(histogram)
            if growing[0].depth == self.max_depth:
                stages.append(growing.pop(0))
                cells.subtract(stages[-1])
        return stages

    def _grow_by_pairs(self, cells: "_Cells", slots: SlotLayout) -> list["_Stage"]:
        stages, predicted_root_split = [], slots.leaf
        for _ in range(self.n_trees):
            stage = _Stage(slots, self.max_depth, self.learning_rate)
            pairs_by_side = cells.pair_histograms(predicted_root_split)
            pairs = pairs_by_side.sum(axis=1, keepdims=True)
            stage.deepen(histogram := pairs.diagonal(axis1=2, axis2=3))
            if stage.depth < self.max_depth and stage.splits[0] == predicted_root_split:
                pairs = pairs_by_side
                stage.deepen(histogram := pairs.diagonal(axis1=2, axis2=3))
            if stage.depth < self.max_depth:
                stage.deepen(histogram := stage.of_children(pairs))
            while stage.depth < self.max_depth:
                stage.deepen(histogram := cells.histograms([stage])[0])
            stages.append(stage)
            cells.subtract(stage)
            predicted_root_split = stage.likely_next_root(histogram)
        return stages


class _Stage:
    """A boosting stage: a complete binary tree over slots. Node i has children 2i + 1 and 2i + 2.

    An unsplit node routes all its cells to its left child.
    """

    def __init__(self, slots: SlotLayout, max_depth: int, learning_rate: float):
        self.slots = slots
        self.rate = learning_rate
        self.depth = 0
        self.splits = np.full(2 ** (max_depth + 1) - 1, slots.leaf)
        self.values = np.zeros(len(self.splits))

    def nodes(self, cell_slots: np.ndarray) -> np.ndarray:
        """Return the index of the node that each cell reaches at the current depth.

        In a shallow tree, evaluating every split on whole columns is faster than a per-cell lookup.
        """
        nodes = np.zeros(cell_slots.shape[1], np.min_scalar_type(len(self.splits)))
        for depth in range(self.depth):
            children = 2 * nodes + 1
            for node in range(2**depth - 1, 2 ** (depth + 1) - 1):
                children += (nodes == node) & self.slots.right_of(
                    self.splits[node], cell_slots
                )
            nodes = children
        return nodes.astype(np.intp)

    def histogram(self, cell_slots: np.ndarray, *stats: np.ndarray) -> np.ndarray:
        """Sum each statistic by node and slot at the current depth."""
        n_nodes, n_slots = 2**self.depth, self.slots.count
        indices = (self.nodes(cell_slots) - (n_nodes - 1)) * n_slots + cell_slots
        return np.array(
            [
                sum(np.bincount(idx, stat, n_nodes * n_slots) for idx in indices)
                for stat in stats
            ]
        )

    def deepen(self, histogram: np.ndarray) -> None:
        """Split the deepest level, given its histogram of row counts and residuals."""
        slots = self.slots
        nodes = np.arange(2**self.depth - 1, 2 ** (self.depth + 1) - 1)
        histogram = histogram.reshape(2, len(nodes), slots.count)
        prefix_sums = np.cumulative_sum(histogram, axis=2, include_initial=True)
        right = prefix_sums[..., slots.right_to] - prefix_sums[..., slots.right_from]
        left = histogram[..., slots.axes == 0].sum(axis=2, keepdims=True) - right
        gains = left[0] * right[0] * (_mean(left) - _mean(right)) ** 2
        # Break near-ties in gain by lowest index, so the result does not depend on summation order.
        best = (gains >= gains.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
        is_reachable = (nodes == 0) | (self.splits[(nodes - 1) // 2] != slots.leaf)
        self.splits[nodes] = best = np.where(
            is_reachable & (gains.max(axis=1) > 0), best, slots.leaf
        )
        for child, child_stats in ((2 * nodes + 1, left), (2 * nodes + 2, right)):
            self.values[child] = _mean(child_stats)[np.arange(len(nodes)), best]
        for node in reversed(
            np.flatnonzero(self.splits[: nodes[-1] + 1] == slots.leaf)
        ):
            self.values[node] = self.values[2 * node + 1]
        self.depth += 1

    def of_children(self, pair_histograms: np.ndarray) -> np.ndarray:
        """Derive the deepest level's histogram from the pairwise histograms of its parent level."""
        return np.einsum("ncs,anst->anct", self._sides(), pair_histograms)

    def likely_next_root(self, histogram: np.ndarray) -> int:
        """Predict the next tree's root split from the histogram used for this tree's last splits.

        This tree's residual update per slot is known only along each node's split axis. On the
        other axes it is approximated by the node's mean.
        """
        slots, side_masks = self.slots, self._sides()
        counts, residuals = histogram = histogram.reshape(
            2, len(side_masks), slots.count
        )
        leaf_values = self.values[-2 * len(side_masks) :].reshape(-1, 2, 1)
        means = _mean(histogram.sum(axis=2, keepdims=True))
        fitted = np.where(
            side_masks.any(axis=1), (side_masks * leaf_values).sum(axis=1), means
        )
        stump = _Stage(slots, 1, self.rate)
        stump.deepen(np.sum([counts, residuals - self.rate * counts * fitted], axis=1))
        return stump.splits[0]

    def _sides(self) -> np.ndarray:
        """Return 0/1 masks of the slots routed left and right by each of the deepest splits."""
        slots = self.slots
        slot_ids = np.arange(self.slots.count)
        splits = self.splits[2 ** (self.depth - 1) - 1 : 2**self.depth - 1, None]
        right = (slot_ids >= slots.right_from[splits]) & (
            slot_ids < slots.right_to[splits]
        )
        return np.stack(
            [(slots.axes == slots.axes[splits]) & ~right, right], axis=1, dtype=float
        )


class _Cells:
    """The cached cells and the completed trees not yet subtracted from their residuals.

    Each row stores a block of cells as packed arrays, so the hundreds of training passes only copy
    bytes to Python. With one row per cell, every pass would have to convert each cell again.
    """

    def __init__(self, rows: DataFrame, slots: SlotLayout):
        cells = checkpoint_dataframe(
            summarize(rows, slots.of_row(), n_rows="count(*)", total="sum(label)")
        )
        (self.mean_label,) = cells.selectExpr("sum(total) / sum(n_rows)").first()
        self._blocks = cells.mapInArrow(
            partial(_pack_blocks, slots, self.mean_label), _BLOCK_SCHEMA
        ).persist()
        self._slots = slots
        self._pending: tuple[_Stage, ...] = ()

    def histograms(self, stages: Sequence[_Stage]) -> list[np.ndarray]:
        """Compute the histogram of each stage's deepest level in a single pass."""
        partition_fn = partial(_compute_histograms, self._slots, self._pending, stages)
        totals = sum_over_partitions(self._blocks, partition_fn).reshape(2, -1)
        end_offsets = accumulate(
            self._slots.count << stage.depth for stage in stages[:-1]
        )
        return np.split(totals, list(end_offsets), axis=1)

    def pair_histograms(self, split: int) -> np.ndarray:
        """Aggregate row counts and residuals by side of ``split`` and slot pair in a single pass.

        The diagonal is the ordinary per-slot histogram.
        """
        slots = self._slots
        slot_ids = np.arange(self._slots.count)
        partition_fn = partial(_compute_pair_histograms, slots, self._pending, split)
        totals = sum_over_partitions(self._blocks, partition_fn).reshape(2, 2, -1)
        pairs = np.zeros((2, 2, slots.count, slots.count))
        start = 0
        for slice_a, slice_b in combinations(_get_axis_slices(slots), 2):
            view = pairs[..., slice_a, slice_b]
            view[:] = totals[..., start : (start := start + view[0, 0].size)].reshape(
                view.shape
            )
            pairs[..., slice_b, slice_a] = view.swapaxes(2, 3)
        pairs[..., slot_ids, slot_ids] = pairs.sum(axis=3) / (len(slots.columns) - 1)
        return pairs

    def subtract(self, stage: _Stage) -> None:
        self._pending = (*self._pending, stage)
        if len(self._pending) == TREES_PER_CHECKPOINT:
            update_fn = partial(_update_residuals, self._slots, self._pending)
            updated_blocks = checkpoint_dataframe(
                self._blocks.mapInArrow(update_fn, _BLOCK_SCHEMA)
            )
            self.release()
            self._blocks, self._pending = updated_blocks.persist(), ()

    def release(self) -> None:
        self._blocks.unpersist()


class _Block(NamedTuple):
    """A block of cells with their per-axis slots, row counts and residual sums."""

    cell_slots: np.ndarray
    counts: np.ndarray
    residuals: np.ndarray

    def as_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in self._asdict().items()}
        )


def _pack_blocks(slots: SlotLayout, mean_label: float, cells: Batches) -> Batches:
    for batch in map(pa.concat_batches, batched(cells, BATCHES_PER_BLOCK)):
        cell_slots = np.array(
            [vector(batch[name]) for name in slots.columns], slots.dtype
        )
        counts = vector(batch["n_rows"]).astype(np.float64)
        yield _Block(
            cell_slots, counts, vector(batch["total"]) - counts * mean_label
        ).as_row()


def _unpack_blocks(
    slots: SlotLayout, pending: Sequence[_Stage], blocks: Batches
) -> Iterator[_Block]:
    """Deserialize the blocks and subtract the pending trees' predictions from their residuals."""
    for row in (row for batch in blocks for row in batch.to_pylist()):
        cell_slots = np.frombuffer(row["cell_slots"], slots.dtype).reshape(
            len(slots.columns), -1
        )
        counts = np.frombuffer(row["counts"])
        residuals = np.frombuffer(row["residuals"])
        fitted = sum(
            (stage.rate * stage.values).take(stage.nodes(cell_slots))
            for stage in pending
        )
        yield _Block(cell_slots, counts, residuals - counts * fitted)


def _compute_histograms(
    slots: SlotLayout,
    pending: Sequence[_Stage],
    growing: Sequence[_Stage],
    blocks: Batches,
) -> Iterator[np.ndarray]:
    for block in _unpack_blocks(slots, pending, blocks):
        yield np.hstack([stage.histogram(*block) for stage in growing])


def _compute_pair_histograms(
    slots: SlotLayout, pending: Sequence[_Stage], split: int, blocks: Batches
) -> Iterator[np.ndarray]:
    sizes = np.bincount(slots.axes)
    offsets = [[span.start] for span in _get_axis_slices(slots)]
    for cell_slots, *stats in _unpack_blocks(slots, pending, blocks):
        side = slots.right_of(split, cell_slots)
        bins = cell_slots - offsets
        histograms = []
        for axis_a, axis_b in combinations(range(len(sizes)), 2):
            indices = (side * sizes[axis_a] + bins[axis_a]) * sizes[axis_b] + bins[
                axis_b
            ]
            sums = [
                np.bincount(indices, stat, 2 * sizes[axis_a] * sizes[axis_b])
                for stat in stats
            ]
            histograms.append(np.reshape(sums, (2, 2, -1)))
        yield np.concatenate(histograms, axis=2)


def _get_axis_slices(slots: SlotLayout) -> list[slice]:
    """Return the slice of slot indices for each axis."""
    sizes = np.bincount(slots.axes)
    return [
        slice(end - size, end)
        for size, end in zip(sizes, np.cumsum(sizes), strict=True)
    ]


def _count_slot_pairs(slots: SlotLayout) -> int:
    return sum(
        size_a * size_b for size_a, size_b in combinations(np.bincount(slots.axes), 2)
    )


def _update_residuals(
    slots: SlotLayout, pending: Sequence[_Stage], blocks: Batches
) -> Batches:
    return (block.as_row() for block in _unpack_blocks(slots, pending, blocks))


def _mean(counts_and_sums: np.ndarray) -> np.ndarray:
    return counts_and_sums[1] / np.maximum(counts_and_sums[0], 1)


def _to_ensemble(
    stages: Sequence[_Stage], slots: SlotLayout, intercept: float
) -> TreeEnsemble:
    nodes_per_tree = len(stages[0].splits)
    splits = np.concatenate([stage.splits for stage in stages])
    roots = nodes_per_tree * np.arange(len(stages))
    children = roots[:, None, None] + 2 * np.arange(nodes_per_tree)[:, None] + (1, 2)
    values = np.concatenate([stage.values for stage in stages])
    return TreeEnsemble(
        roots,
        slots.input_nos[splits],
        slots.thresholds[splits],
        children.reshape(-1, 2),
        values,
        intercept,
        stages[0].rate,
    )
