"""Histogram-based split selection shared by all nodes of a forest."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np

from phaseband.models.bins import SlotLayout
from phaseband.models.forest.samples import TreeConfig
from phaseband.operators.arrow import take_columns, run_starts

NODE_MASK = 2**32 - 1

# Histogram statistics: distinct row count, row count including repeats, and weighted label sum.
SAMPLE_STAT_COLUMNS = ("n_rows", "weight", "total")

# Approximate total entries in the pool of random feature permutations that nodes select from.
ORDER_ENTRIES = 1 << 18


class Nodes(NamedTuple):
    """Per-node split slot, mean label, squared error reduction and distinct row count."""

    id: np.ndarray
    slot: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    n_rows: np.ndarray


def get_left_child_ids(node_ids: np.ndarray) -> np.ndarray:
    """Return each node's left child ID. The right child ID is the left child ID plus one."""
    return node_ids + (node_ids & NODE_MASK)


def sum_sample_stats(
    bin_indices: np.ndarray, stats: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return the exact sum of each statistic per bin. Each sample has one bin index per axis."""
    n_rows, weight, label_sum = stats
    sums = np.zeros((len(stats), n_bins), np.int64)
    # When overflow is impossible, pack both counts into one int64 and sum them in a single pass.
    is_packed = weight.sum() < 2**31
    addends = (
        {1: n_rows << 32 | weight, 2: label_sum}
        if is_packed
        else dict(enumerate(stats))
    )
    for axis_bins in bin_indices:
        for row, values in addends.items():
            np.add.at(sums[row], axis_bins, values)
    if is_packed:
        np.right_shift(sums[1], 32, out=sums[0])
        sums[1] &= 2**32 - 1
    return sums


class SplitRule:
    """Selects each node's best split among the first ``n_tried`` features of a random permutation.

    If none of them gives a valid split, it falls back to the next feature that does. The
    permutation depends only on the tree's seed and the node's position, and all sums are exact, so
    the result is independent of partitioning and batching.
    """

    def __init__(
        self, trees: Sequence[TreeConfig], slots: SlotLayout, label_scale: float
    ):
        self.slots, self._unit = slots, label_scale
        self._trees = TreeConfig(*np.array(trees).T.copy())

    def split(
        self, node_ids: np.ndarray, slot_ids: np.ndarray, stats: np.ndarray
    ) -> Nodes:
        """Split nodes using their non-empty histogram slots, which must be ordered by node."""
        slots = self.slots
        prefix_sums = np.cumulative_sum(stats, axis=1, include_initial=True)
        is_node_start = run_starts(node_ids)
        node_ids = node_ids[is_node_start]
        node_idx = np.cumsum(is_node_start) - 1
        boundary_sums = take_columns(
            prefix_sums, np.append(np.flatnonzero(is_node_start), -1)
        )
        totals = np.diff(boundary_sums) // len(slots.columns)

        # One side of a split is a single category, or all bins of a numeric feature up to this one.
        is_start = (
            is_node_start
            | run_starts(slots.axes[slot_ids])
            | slots.is_category[slot_ids]
        )
        start_idx = np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
        split_idx = np.flatnonzero(
            prefix_sums[0, 1:] - prefix_sums[0][start_idx] < totals[0][node_idx]
        )
        side_stats = take_columns(prefix_sums, split_idx + 1) - take_columns(
            prefix_sums, start_idx[split_idx]
        )
        return self._choose(
            node_ids, totals, node_idx[split_idx], side_stats, slot_ids, split_idx
        )

    def split_sorted(
        self,
        node_ids: np.ndarray,
        node_idx: np.ndarray,
        sample_idx: np.ndarray,
        slot_ids: np.ndarray,
        stats: np.ndarray,
    ) -> Nodes:
        """Split nodes directly from sorted samples when they are too small to fill a histogram.

        ``sample_idx`` and ``slot_ids`` have one row per axis, sorted by ``node_idx``, then by slot.
        """
        is_node_start = run_starts(node_idx)
        starts = np.flatnonzero(is_node_start)
        has_next = np.append(~is_node_start[1:], False)
        ends = np.append(starts[1:], len(node_idx)) - 1
        is_candidate = np.append(
            slot_ids.ravel()[1:] != slot_ids.ravel()[:-1], False
        ).reshape(slot_ids.shape)
        is_candidate &= has_next

        # If a node has multiple categories, its last category is also a split candidate.
        is_multi_category = slot_ids[-1][starts] != slot_ids[-1][ends]
        is_candidate[-1] |= ~has_next & is_multi_category.take(node_idx)
        split_idx = np.flatnonzero(is_candidate)
        split_node_idx = np.tile(node_idx, len(slot_ids))[split_idx]
        start_idx = split_idx // len(node_idx) * len(node_idx) + starts[split_node_idx]
        offset = np.searchsorted(split_idx, slot_ids.size - len(node_idx)) + 1
        np.maximum(
            start_idx[offset:], split_idx[offset - 1 : -1] + 1, out=start_idx[offset:]
        )

        # Per-side row counts are only needed when min_leaf > 1.
        n_rows = np.diff(np.cumsum(stats[0][sample_idx[0]])[ends], prepend=0)
        required_stats = (
            stats if self._trees.min_leaf[node_ids >> 32].max() > 1 else stats[1:]
        )
        prefix_sums = take_columns(required_stats, sample_idx.ravel())
        np.cumsum(prefix_sums, axis=1, out=prefix_sums)
        totals = np.vstack(
            [n_rows, np.diff(take_columns(prefix_sums[-2:], ends), prepend=0)]
        )
        side_stats = take_columns(prefix_sums, split_idx)
        # A range starting at 0 reads its preceding sum from index -1, so zero the last column.
        prefix_sums[:, -1] = 0
        side_stats -= take_columns(prefix_sums, start_idx - 1)
        return self._choose(
            node_ids, totals, split_node_idx, side_stats, slot_ids.ravel(), split_idx
        )

    def min_leaf(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the minimum row count required on both sides of each node's split."""
        return self._trees.min_leaf[node_ids >> 32]

    def is_lowest(self, node_ids: np.ndarray) -> np.ndarray:
        """Return whether each node is at its tree's maximum depth."""
        return (node_ids & NODE_MASK) >> self._trees.max_depth[node_ids >> 32] > 0

    def leaves(self, node_ids: np.ndarray, totals: np.ndarray) -> Nodes:
        """Build leaf nodes from their summed sample statistics."""
        leaf_slots = np.full(len(node_ids), self.slots.leaf, np.int32)
        return Nodes(
            node_ids,
            leaf_slots,
            totals[2] / totals[1] * self._unit,
            np.zeros(len(node_ids)),
            totals[0],
        )

    def _choose(
        self,
        node_ids: np.ndarray,
        totals: np.ndarray,
        node_idx: np.ndarray,
        side_stats: np.ndarray,
        slot_ids: np.ndarray,
        split_idx: np.ndarray,
    ) -> Nodes:
        """Select the best candidate split for each node.

        Each candidate splits the node at ``node_idx`` after ``slot_ids[split_idx]``, and
        ``side_stats`` holds the statistics for one side of that split.
        """
        slots = self.slots
        trees = self._trees
        n_inputs = self._turns.shape[1]
        tree_ids = node_ids >> 32
        positions = node_ids & NODE_MASK
        weight = side_stats[-2].astype(float)
        other_weight = (totals[1][node_idx] - side_stats[-2]).astype(float)
        mean_diff = (
            side_stats[-1] / weight
            - (totals[2][node_idx] - side_stats[-1]) / other_weight
        )
        gain = mean_diff**2 / (1 / weight + 1 / other_weight)
        is_valid = np.abs(mean_diff) > 0.01
        if (min_leaf := trees.min_leaf[tree_ids]).max() > 1:
            is_valid &= (
                np.minimum(side_stats[0], totals[0][node_idx] - side_stats[0])
                >= min_leaf[node_idx]
            )

        node_hash = (trees.seed[tree_ids] * (positions + 1)).astype(
            np.uint64
        ) * np.uint64(0x9E3779B97F4A7C15)
        rank_offsets = (node_hash >> 32).astype(np.intp) % len(self._turns) * n_inputs
        input_nos = slots.input_nos % n_inputs

        def get_feature_ranks(
            node_idx: np.ndarray, split_idx: np.ndarray
        ) -> np.ndarray:
            return self._turns.take(
                rank_offsets[node_idx] + input_nos[slot_ids.take(split_idx)]
            )

        if (max_features := trees.n_tried[tree_ids]).min() < n_inputs:
            ranks = (
                get_feature_ranks(node_idx, split_idx) + np.int32(n_inputs) * ~is_valid
            )
            is_valid &= (
                ranks
                <= np.maximum(
                    _min_by_group(ranks, node_idx, len(node_ids)), max_features - 1
                )[node_idx]
            )
        loss = -gain * is_valid
        can_split = ~self.is_lowest(node_ids) & (totals[0] >= trees.min_split[tree_ids])
        min_loss = _min_by_group(loss, node_idx, len(node_ids)) * can_split
        best = np.flatnonzero(is_valid & (loss == min_loss[node_idx]))
        node_idx, split_idx = node_idx[best], split_idx[best]
        tiebreaker = (
            get_feature_ranks(node_idx, split_idx).astype(np.int64) * len(slot_ids)
            + split_idx
        )
        selected = np.flatnonzero(
            tiebreaker == _min_by_group(tiebreaker, node_idx, len(node_ids))[node_idx]
        )
        node_idx, split_idx, nodes = (
            node_idx[selected],
            split_idx[selected],
            self.leaves(node_ids, totals),
        )

        split_slots = slot_ids.take(split_idx).astype(np.intp)
        midpoints = (split_slots + slot_ids.take(split_idx + 1, mode="clip") - 1) // 2
        nodes.slot[node_idx] = np.where(
            slots.is_category.take(split_slots), split_slots, midpoints
        )
        nodes.gain[node_idx] = gain[best[selected]] * self._unit**2
        return nodes

    @cached_property
    def _turns(self) -> np.ndarray:
        n_inputs = self.slots.input_nos.max() + 1
        ranks = np.tile(
            np.arange(n_inputs, dtype=np.int32), (ORDER_ENTRIES // n_inputs + 64, 1)
        )
        return np.random.default_rng(0).permuted(ranks, axis=1)


def _min_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the minimum value per group. Only results for non-empty groups are meaningful."""
    minimums = np.full(n_groups, values.max(initial=0))
    np.minimum.at(minimums, groups, values)
    return minimums
