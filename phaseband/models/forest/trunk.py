"""Grow the upper levels of each tree (the top tree) from histograms aggregated by node in Spark."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, groupby, takewhile
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phaseband.models.bins import SlotLayout
from phaseband.models.forest.parcels import (
    NODE_BLOCK_SCHEMA,
    NodeBlock,
    chunk_by_size,
    packed,
    iter_rows,
)
from phaseband.models.forest.samples import (
    SLICE_CELLS,
    TreeConfig,
    root_of,
    iter_slices_by_tree,
)
from phaseband.models.forest.splitting import (
    SAMPLE_STAT_COLUMNS,
    NODE_MASK,
    Nodes,
    SplitRule,
    get_left_child_ids,
    sum_sample_stats,
)
from phaseband.operators.aggregates import create_summary_df
from phaseband.operators.arrow import Batches, take_columns, vector
from phaseband.operators.sizing import num_cores
from phaseband.workspace import checkpoint_dataframe

# Minimum number of levels to split before assigning a node to one task, regardless of sample size.
MIN_DEPTH = 2

HISTOGRAMS_PER_BATCH = 64

# Masking full columns is faster than gathering a node's cells until their share drops below this.
MIN_MASKED_SHARE = 1 / 16

# Offset between the IDs of nodes at the same position in consecutive trees.
TREE_ID_STRIDE = 1 << 32

_NODE_SCHEMA = "id bigint, slot int, value double, gain double, n_rows bigint"
_NEXT_LEVEL_SCHEMA = "large array<bigint>, smaller bigint, parent_sums binary"
_HISTOGRAM_SCHEMA = "id bigint, sums binary"


class StoppingCriteria(NamedTuple):
    """Stricter stopping rules, applied at scoring time as if the tree had been grown with them."""

    max_depth: int
    min_split: int


class TopTreeSplits(NamedTuple):
    """Top-tree nodes for one batch of trees, keyed by ID and sent to tasks to route cells.

    ``heirs`` holds the trees that differ from the previous tree only by a larger ``min_leaf``.
    """

    nodes: dict[int, dict]
    slots: SlotLayout
    heirs: frozenset[int] = frozenset()

    def repeats(self, node: int) -> bool:
        """Return whether this node gets the same cells as its counterpart in the previous tree."""
        pairs = (
            (self.nodes.get(ancestor), self.nodes.get(ancestor - TREE_ID_STRIDE))
            for ancestor in _ancestor_ids(node)
        )
        splits_match = (
            curr and prev and curr["slot"] == prev["slot"] for curr, prev in pairs
        )
        return node >> 32 in self.heirs and all(splits_match)

    def inherits(self, node: int) -> bool:
        """Return whether this node is a subtree root that can reuse the previous tree's blocks."""
        return (
            node not in self.nodes
            and node - TREE_ID_STRIDE not in self.nodes
            and self.repeats(node)
        )

    def exits(self) -> Iterator[int]:
        """Yield the IDs of the exit nodes: top-tree leaves and subtree roots."""
        for node, record in self.nodes.items():
            if record["slot"] == self.slots.leaf:
                yield node
            else:
                children = (get_left_child_ids(node) + side for side in (0, 1))
                yield from (child for child in children if child not in self.nodes)

    def parcels(
        self,
        tree_id: int,
        cell_slots: np.ndarray,
        values: np.ndarray,
        is_probe: bool = False,
    ) -> Iterator[NodeBlock]:
        """Group cells into blocks by exit node, skipping nodes that reuse the previous tree's."""
        for node, indices in self.descend(tree_id, cell_slots):
            if not self.inherits(node):
                yield NodeBlock(
                    node,
                    is_probe,
                    take_columns(cell_slots, indices),
                    take_columns(values, indices),
                )

    def descend(
        self,
        tree_id: int,
        cell_slots: np.ndarray,
        allowed_nodes: set[int] | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the top tree and yield each exit node reached, with its cell indices.

        If ``allowed_nodes`` is given, only those nodes are visited.
        """
        slots, n_cells = self.slots, cell_slots.shape[1]
        stack = [
            (root_of(tree_id), np.arange(n_cells), cell_slots, np.ones(n_cells, bool))
        ]
        while stack:
            node, cell_idx, slot_ids, mask = stack.pop()
            if (
                allowed_nodes is not None and node not in allowed_nodes
            ) or not mask.any():
                continue
            if (
                node not in self.nodes
                or (split_slot := self.nodes[node]["slot"]) == slots.leaf
            ):
                yield node, cell_idx.compress(mask)
                continue
            if np.count_nonzero(mask) < MIN_MASKED_SHARE * len(cell_idx):
                idx = np.flatnonzero(mask)
                cell_idx = cell_idx[idx]
                slot_ids = take_columns(slot_ids, idx)
                mask = mask[idx]
            right_mask = slots.right_of(split_slot, slot_ids) & mask
            left_id = get_left_child_ids(node)
            stack += [
                (left_id, cell_idx, slot_ids, mask ^ right_mask),
                (left_id + 1, cell_idx, slot_ids, right_mask),
            ]

    def settled(self, node: int, criteria: StoppingCriteria) -> float | None:
        """Return the prediction if a leaf or ``criteria`` ends the top-tree path to ``node``."""
        position = node & NODE_MASK
        for depth, shift in enumerate(reversed(range(position.bit_length()))):
            path_node = self.nodes.get(node - position + (position >> shift))
            if path_node and (
                path_node["slot"] == self.slots.leaf
                or depth >= criteria.max_depth
                or path_node["n_rows"] < criteria.min_split
            ):
                return path_node["value"]
        return None


@dataclass(frozen=True)
class TopTree:
    """A table of the ``n_nodes`` nodes in the first ``depth`` levels that Spark has split."""

    nodes: DataFrame
    n_nodes: int
    depth: int
    slots: SlotLayout

    @classmethod
    def of(cls, nodes_df: DataFrame, slots: SlotLayout) -> Self:
        """Build a ``TopTree`` from a node table, computing its node count and depth."""
        n_nodes, max_position = nodes_df.selectExpr(
            "count(*)", f"coalesce(max(id & {NODE_MASK}), 0)"
        ).first()
        return cls(nodes_df, n_nodes, max_position.bit_length(), slots)

    def forks(self, tree_ids: Sequence[int]) -> TopTreeSplits:
        """Collect the nodes for a contiguous range of trees to the driver."""
        nodes = self.nodes.filter(
            f"id >> 32 BETWEEN {tree_ids[0]} AND {tree_ids[-1]}"
        ).toArrow()
        return TopTreeSplits(
            {node["id"]: node for node in nodes.to_pylist()}, self.slots
        )


def grow_top_trees(
    tiles: DataFrame,
    trees: Sequence[TreeConfig],
    tree_ids: Sequence[int],
    rule: SplitRule,
    task_rows: int,
    derived_tree_ids: frozenset[int] = frozenset(),
) -> TopTreeSplits:
    """Split the nodes of a batch of trees until none has more than ``task_rows`` samples.

    Each level scans the cells once for all trees and shuffles only histograms, which also give the
    child sizes. Only the smaller child is sampled and aggregated; its sibling's histogram is
    derived by subtraction from the parent's. The number of samples per batch is bounded, so the
    number of top-tree nodes is too.
    """
    forks = TopTreeSplits({}, rule.slots, derived_tree_ids)
    large = set(map(root_of, tree_ids))
    smaller, parents_df = large, None
    while large:
        repeated = {
            node
            for node in smaller
            if node - TREE_ID_STRIDE in smaller and forks.repeats(node)
        }
        counted = smaller - repeated
        histograms_df = tiles.mapInArrow(
            partial(_partial_histograms, forks, trees, counted), _HISTOGRAM_SCHEMA
        )
        if parents_df is not None:
            histograms_df = histograms_df.unionByName(
                parents_df, allowMissingColumns=True
            )
        partitioned_df = histograms_df.repartition(
            num_cores(tiles), "id"
        ).sortWithinPartitions("id")
        split_partition = partial(
            _split_nodes, rule, counted, repeated, large, task_rows
        )
        level_df = checkpoint_dataframe(
            partitioned_df.mapInArrow(
                split_partition, f"{_NODE_SCHEMA}, {_NEXT_LEVEL_SCHEMA}"
            )
        )
        parents_df = level_df.filter("smaller IS NOT NULL").selectExpr(
            "smaller AS id", "parent_sums"
        )
        large, smaller = set(), set()
        for node in level_df.drop("parent_sums").toArrow().to_pylist():
            large.update(node.pop("large"))
            if child := node.pop("smaller"):
                smaller.add(child)
            forks.nodes[node["id"]] = node
    return forks


def build_top_tree_table(tiles: DataFrame, forks: TopTreeSplits) -> DataFrame:
    """Return the nodes grown from ``tiles`` as a checkpointed DataFrame for ``TopTree``."""
    nodes = [tuple(node.values()) for node in forks.nodes.values()]
    return checkpoint_dataframe(
        create_summary_df(tiles.sparkSession, nodes, _NODE_SCHEMA)
    )


def build_node_blocks(
    tiles: DataFrame, trees: Sequence[TreeConfig], forks: TopTreeSplits
) -> DataFrame:
    """Build training blocks for each tree's subtrees and probe blocks for its held-out cells."""
    active_tree_ids = {node >> 32 for node in forks.exits() if not forks.inherits(node)}

    def iter_blocks(batches: Batches) -> Iterator[NodeBlock]:
        for tree_id, cells in iter_slices_by_tree(batches, forks.slots):
            if tree_id not in active_tree_ids:
                continue
            sample_blocks = forks.parcels(tree_id, *cells.sample(trees[tree_id]))
            yield from (block for block in sample_blocks if block.id not in forks.nodes)
            yield from forks.parcels(
                tree_id, *cells.held_out(trees[tree_id]), is_probe=True
            )

    return tiles.mapInArrow(
        lambda batches: packed(iter_blocks(batches)), NODE_BLOCK_SCHEMA
    )


def route_to_subtrees(
    df: DataFrame, value_col: str, tree_ids: Sequence[int], forks: TopTreeSplits
) -> DataFrame:
    """Route binned rows to each top tree's exit nodes, with ``value_col`` bit-cast to int64."""
    slots = forks.slots

    def iter_blocks(batches: Batches) -> Iterator[NodeBlock]:
        for batch in map(pa.concat_batches, chunk_by_size(batches, len, SLICE_CELLS)):
            cell_slots = np.array(
                [vector(batch[name]) for name in slots.columns], slots.dtype
            )
            values = vector(batch[value_col]).view(np.int64)[None]
            for tree_id in tree_ids:
                yield from forks.parcels(tree_id, cell_slots, values, is_probe=True)

    return df.mapInArrow(
        lambda batches: packed(iter_blocks(batches)), NODE_BLOCK_SCHEMA
    )


def _ancestor_ids(node: int) -> Iterator[int]:
    position = node & NODE_MASK
    return (
        node - position + (position >> shift)
        for shift in range(1, position.bit_length())
    )


def _partial_histograms(
    forks: TopTreeSplits, trees: Sequence[TreeConfig], counted: set[int], tiles: Batches
) -> Batches:
    """Yield a sparse histogram of sample counts and statistics per slice and ``counted`` node."""
    slots = forks.slots
    allowed_nodes = counted.union(*map(_ancestor_ids, counted))

    def iter_histograms() -> Iterator[dict]:
        for tree_id, cells in iter_slices_by_tree(tiles, slots):
            if root_of(tree_id) not in allowed_nodes:
                continue
            for node, cell_idx in forks.descend(
                tree_id, cells.cell_slots, allowed_nodes
            ):
                cell_slots, stats = cells.sample(trees[tree_id], cell_idx)
                bin_indices = cell_slots.astype(np.intp)
                counts = np.bincount(bin_indices.ravel(), minlength=slots.count)
                histogram = np.vstack(
                    [counts, sum_sample_stats(bin_indices, stats, slots.count)]
                )
                yield {"id": node, "sums": _serialize_sparse_histogram(histogram)}

    for rows in batched(iter_histograms(), HISTOGRAMS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))


def _serialize_sparse_histogram(histogram: np.ndarray) -> bytes:
    nonempty_slots = np.flatnonzero(histogram[0])
    return np.vstack([nonempty_slots, histogram[:, nonempty_slots]]).tobytes()


def _merge_histograms(
    slots: SlotLayout, counted: set[int], repeated: set[int], parts: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield merged histograms for ``counted`` nodes, their ``repeated`` copies and siblings."""
    for node, node_rows in groupby(iter_rows(parts), itemgetter("id")):
        if node not in counted:
            continue
        node_sums, parent_sums = np.zeros(
            (2, 1 + len(SAMPLE_STAT_COLUMNS), slots.count), np.int64
        )
        for row in node_rows:
            sums, column = (
                (parent_sums, "parent_sums")
                if row["sums"] is None
                else (node_sums, "sums")
            )
            entries = np.frombuffer(row[column], np.int64).reshape(1 + len(sums), -1)
            sums[:, entries[0]] += entries[1:]
        for target_id in (
            node,
            *takewhile(
                repeated.__contains__, count(node + TREE_ID_STRIDE, TREE_ID_STRIDE)
            ),
        ):
            if node_sums.any():
                yield target_id, node_sums
            if parent_sums.any():
                yield target_id ^ 1, parent_sums - node_sums


def _split_nodes(
    rule: SplitRule,
    counted: set[int],
    repeated: set[int],
    large: set[int],
    task_rows: int,
    parts: Batches,
) -> Batches:
    """Yield each large node's split, plus the state for the next level if it has large children."""
    slots = rule.slots

    def plan_next_level(node: int, split_slot: int, histogram: np.ndarray) -> tuple:
        left_id = get_left_child_ids(node)
        force_split = node & NODE_MASK < 1 << (MIN_DEPTH - 1)
        n_right = histogram[
            0, slots.right_from[split_slot] : slots.right_to[split_slot]
        ].sum()
        sizes = {
            left_id: histogram[0, slots.axes == 0].sum() - n_right,
            left_id + 1: n_right,
        }
        children = [
            child for child, size in sizes.items() if size > task_rows or force_split
        ]
        if split_slot == slots.leaf or not children:
            return [], None, None
        return (
            children,
            min(sizes, key=sizes.get),
            _serialize_sparse_histogram(histogram),
        )

    merged = _merge_histograms(slots, counted, repeated, parts)
    for batch in batched(
        (pair for pair in merged if pair[0] in large), HISTOGRAMS_PER_BATCH
    ):
        node_ids, histograms = map(np.array, zip(*batch, strict=True))
        node_idx, slot_ids = np.nonzero(histograms[:, 0])
        splits = rule.split(
            node_ids[node_idx], slot_ids, histograms[node_idx, 1:, slot_ids].T
        )
        next_level = zip(
            *map(plan_next_level, node_ids.tolist(), splits.slot, histograms),
            strict=True,
        )
        types = pa.list_(pa.int64()), pa.int64(), pa.binary()
        columns = [*splits, *map(pa.array, next_level, types)]
        yield pa.record_batch(
            columns, [*Nodes._fields, "large", "smaller", "parent_sums"]
        )
