"""Subtrees below the top tree, each trained and later scored in the task that holds its root.

A subtree is stored as one row with packed arrays of its nodes in id order. That order is
breadth-first, so the nth split has the children 2n - 1 and 2n, and ids need not be stored.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaseband.models.bins import SlotLayout
from phaseband.models.forest.parcels import (
    NodeBlock,
    chunk_by_size,
    iter_rows,
    unpack_node_block,
)
from phaseband.models.forest.splitting import (
    NODE_MASK,
    Nodes,
    SplitRule,
    get_left_child_ids,
    sum_sample_stats,
)
from phaseband.models.forest.trunk import (
    TREE_ID_STRIDE,
    TopTreeSplits,
    StoppingCriteria,
)
from phaseband.operators import sizing
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import Batches, take_columns, vector
from phaseband.workspace import checkpoint_dataframe

ROWS_PER_CHUNK = 1 << 14
ROWS_PER_TASK = 2_000_000
STEPS_PER_PASS = 4

# Use histogram-based splitting while a node has fewer than this many slots per sample.
SLOTS_PER_SAMPLE = 8

# The maximum number of adjacent trees that share a task, and the number of their predictions
# to pre-aggregate by row before a shuffle.
MAX_TREES_PER_GROUP = 50
PREDICTIONS_PER_CHUNK = 1 << 20

_SUBTREE_SCHEMA = (
    "root bigint, n_nodes bigint, splits binary, node_values binary, gains binary"
)


def grow_crowns(samples: DataFrame, n_samples: int, rule: SplitRule) -> DataFrame:
    """Grow a subtree from each node's sample blocks, returning one row per ``root``."""
    partitioned_df = samples.repartition(
        _choose_task_count(samples, n_samples), "id"
    ).sortWithinPartitions("id")
    return partitioned_df.mapInArrow(
        partial(_build_subtree_rows, rule), _SUBTREE_SCHEMA
    )


def pack_subtrees(saved_df: DataFrame, slots: SlotLayout) -> DataFrame:
    """Return saved subtrees in packed form, converting from array columns if necessary."""

    def pack(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            columns = (np.array(row[name]) for name in ("slot", "value", "gain"))
            yield _serialize_subtree(row["root"], *columns, slots)

    return (
        saved_df
        if "splits" in saved_df.columns
        else saved_df.mapInArrow(pack, _SUBTREE_SCHEMA)
    )


def unpack_subtree_nodes(crowns: DataFrame, slots: SlotLayout) -> DataFrame:
    """Expand subtrees to one row per node, with ``id``, ``slot``, ``value`` and ``gain``."""

    def unpack(batches: Batches) -> Batches:
        for row in iter_rows(batches):
            splits, values = _deserialize_subtree(row, slots)
            gains = np.zeros(len(splits))
            gains[splits != slots.leaf] = np.frombuffer(row["gains"])
            columns = [
                _compute_node_ids(row["root"], splits, slots),
                splits.astype(np.int32),
                values,
                gains,
            ]
            yield pa.record_batch(columns, Nodes._fields[:-1])

    return crowns.mapInArrow(unpack, "id bigint, slot int, value double, gain double")


def with_probes(
    crowns: DataFrame, probes: DataFrame, n_rows: int, wave: Sequence[int]
) -> DataFrame:
    """Co-partition a tree batch's subtrees and probes, sorting each subtree before its probes.

    A subtree with too many probes for one task is salted and replicated for each salt value.
    """
    batch_subtrees = crowns.filter(f"root >> 32 BETWEEN {wave[0]} AND {wave[-1]}")
    subtree_rows = batch_subtrees.selectExpr(
        "root AS id", "false AS is_probe", "splits", "node_values"
    )
    rows = subtree_rows.unionByName(probes, allowMissingColumns=True)
    salt = "0"
    if n_rows > sizing.MAX_PROBES_PER_TASK:
        n_slices = f"int(ceil(sum(size) / {sizing.MAX_PROBES_PER_TASK}))"
        skewed_roots = checkpoint_dataframe(
            summarize(probes, ["id"], n_slices=n_slices).filter("n_slices > 1")
        )
        if n_skewed := skewed_roots.count():
            rows = rows.join(
                sizing.broadcast_if_small(skewed_roots, n_skewed), "id", "left"
            )
            salt = """explode(CASE WHEN n_slices IS NULL THEN array(0)
                                   WHEN is_probe THEN array(pmod(hash(figures), n_slices))
                                   ELSE sequence(0, n_slices - 1) END)"""
    return _colocate_adjacent_trees(rows, n_rows, len(wave), salt)


def votes_by_key(asked: DataFrame, forks: TopTreeSplits) -> DataFrame:
    """Score keyed probes and return partial tree counts and prediction sums per ``key``."""

    def sum_predictions(batches: Batches) -> Batches:
        predictions = (
            (0, probes.figures[0], values[leaves][None])
            for probes, _, values, leaves in _iter_probe_leaves(forks, batches)
        )
        for _, *columns in _sum_by_key(predictions):
            yield pa.record_batch(columns, ["key", "n_trees", "total"])

    return asked.mapInArrow(sum_predictions, "key bigint, n_trees bigint, total double")


def labels_by_leaf(asked: DataFrame, forks: TopTreeSplits) -> DataFrame:
    """Route labelled probes and return partial row counts and label sums per leaf ``id``."""

    def sum_labels(batches: Batches) -> Batches:
        leaf_labels = (
            (
                0,
                _compute_node_ids(probes.id, splits, forks.slots)[leaves],
                probes.figures.view(np.float64),
            )
            for probes, splits, _, leaves in _iter_probe_leaves(forks, batches)
        )
        for _, *columns in _sum_by_key(leaf_labels):
            yield pa.record_batch(columns, ["id", "n_rows", "total"])

    return asked.mapInArrow(sum_labels, "id bigint, n_rows bigint, total double")


def sum_held_out_predictions(
    blocks: DataFrame,
    n_cells: int,
    group_by_tree: dict[int, int],
    forks: TopTreeSplits,
    rule: SplitRule,
    stopping_criteria: Sequence[StoppingCriteria],
) -> DataFrame:
    """Return partial sums of held-out predictions, grouped by ``panel`` and ``cell``.

    The result has ``n_trees`` and one ``total_<n>`` per entry in ``stopping_criteria``.
    ``group_by_tree`` maps each tree to the group (``panel``) that its predictions count towards.
    Subtrees are grown and scored in the same task, so they are never shuffled.
    """
    total_columns = [f"total_{index}" for index in range(len(stopping_criteria))]

    def sum_predictions(batches: Batches) -> Batches:
        predictions = (
            (group_by_tree[probes.id >> 32], probes.figures[0], values)
            for chunk in _group_blocks_by_subtree(batches, rule.slots)
            for probes, values in _predict_held_out(
                rule, forks, stopping_criteria, chunk
            )
        )
        for group, cells, *sums in _merge_partial_sums(_sum_by_key(predictions)):
            columns = [np.full(len(cells), group), cells, *sums]
            yield pa.record_batch(columns, ["panel", "cell", "n_trees", *total_columns])

    schema = ", ".join(
        [
            "panel long, cell long, n_trees long",
            *(f"{name} double" for name in total_columns),
        ]
    )
    return _colocate_adjacent_trees(blocks, n_cells, len(group_by_tree)).mapInArrow(
        sum_predictions, schema
    )


def _choose_task_count(rows: DataFrame, n_rows: int) -> int:
    return max(3 * sizing.num_cores(rows), n_rows // ROWS_PER_TASK)


def _colocate_adjacent_trees(
    rows: DataFrame, n_rows: int, n_trees: int, salt: str = "0"
) -> DataFrame:
    """Co-partition the same node position in adjacent trees, since their cells largely overlap."""
    trees_per_group = min(n_trees // sizing.num_cores(rows) + 1, MAX_TREES_PER_GROUP)
    partition_keys = F.expr(f"(id >> 32) div {trees_per_group}"), F.expr(
        f"id & {NODE_MASK}"
    )
    salted_df = rows.selectExpr("*", f"{salt} AS salt")
    partitioned_df = salted_df.repartition(
        _choose_task_count(rows, n_rows * n_trees), *partition_keys, "salt"
    )
    return partitioned_df.sortWithinPartitions("id", "salt", "is_probe")


def _group_blocks_by_subtree(
    batches: Batches, slots: SlotLayout
) -> Iterator[list[NodeBlock]]:
    """Yield chunks containing all blocks of one large subtree or of several small ones."""
    blocks = (unpack_node_block(row, slots) for row in iter_rows(batches))
    subtrees = (
        list(subtree_blocks) for _, subtree_blocks in groupby(blocks, attrgetter("id"))
    )
    for chunk in chunk_by_size(
        subtrees, lambda subtree: sum(map(NodeBlock.size, subtree)), 3 * ROWS_PER_CHUNK
    ):
        yield [block for subtree in chunk for block in subtree]


def _concat_blocks(blocks: Sequence[NodeBlock]) -> tuple[np.ndarray, np.ndarray]:
    _, _, cell_slots, payloads = zip(*blocks, strict=True)
    return np.hstack(cell_slots), np.hstack(payloads)


def _grow_subtrees(rule: SplitRule, samples: Sequence[NodeBlock]) -> Nodes:
    """Grow the subtrees rooted at the samples' nodes and return all their nodes in id order."""
    ids, node = np.unique([block.id for block in samples], return_inverse=True)
    node = node.repeat([block.size() for block in samples])
    return _sort_nodes_by_id(
        _grow_from_nodes(rule, ids, node, *_concat_blocks(samples))
    )


def _regrow_subtrees(
    rule: SplitRule, nodes: Nodes, samples: Sequence[NodeBlock]
) -> Nodes:
    """Return the same result as ``_grow_subtrees`` by reusing the previous tree's ``nodes``.

    That tree used the same samples but allowed smaller leaves. Its splits remain optimal wherever
    both children have enough rows, so only the subtrees of the other splits are regrown.
    """
    nodes = nodes._replace(id=nodes.id + TREE_ID_STRIDE)
    slots = rule.slots
    left_indices = _get_left_child_indices(nodes, rule.slots)
    min_child_rows = np.minimum(
        nodes.n_rows[left_indices], nodes.n_rows.take(left_indices + 1, mode="clip")
    )
    is_invalid = (nodes.slot != slots.leaf) & (min_child_rows < rule.min_leaf(nodes.id))
    splits = np.where(is_invalid, slots.leaf, nodes.slot)
    level, levels = (
        np.searchsorted(nodes.id, np.unique([block.id for block in samples])),
        [],
    )
    while len(level := level[~is_invalid[level]]):
        levels.append(Nodes(*(column[level] for column in nodes)))
        level = (
            left_indices[level[splits[level] != slots.leaf], None] + (0, 1)
        ).ravel()
    cell_slots, stats = _concat_blocks(samples)
    leaves = _traverse_to_leaves(
        splits, left_indices, _starts(nodes, samples), cell_slots, slots
    )
    if len(active := np.flatnonzero(is_invalid[leaves])):
        is_root = np.bincount(leaves[active], minlength=len(left_indices)) > 0
        node = (np.cumsum(is_root) - 1)[leaves[active]]
        subset = take_columns(cell_slots, active), take_columns(stats, active)
        levels += _grow_from_nodes(rule, nodes.id[is_root], node, *subset)
    return _sort_nodes_by_id(levels)


def _sort_nodes_by_id(levels: Sequence[Nodes]) -> Nodes:
    columns = [np.concatenate(column) for column in zip(*levels, strict=True)]
    order = np.argsort(columns[0])
    return Nodes(*(column[order] for column in columns))


def _grow_from_nodes(
    rule: SplitRule,
    ids: np.ndarray,
    node: np.ndarray,
    cell_slots: np.ndarray,
    stats: np.ndarray,
) -> list[Nodes]:
    """Grow the subtrees rooted at ``ids``, with each sample starting at ``ids[node]``."""
    active = np.arange(len(node))
    sizes = np.bincount(node)
    levels = []
    small_nodes = []
    slots, parents = rule.slots, None
    while True:
        if (at_max_depth := rule.is_lowest(ids) & (sizes > 0)).any():
            indices = np.flatnonzero(at_max_depth.take(node))
            sums = sum_sample_stats(
                node[None, indices], take_columns(stats, active[indices]), len(ids)
            )
            levels.append(rule.leaves(ids[at_max_depth], sums[:, at_max_depth]))
        is_large = ~at_max_depth & (sizes * SLOTS_PER_SAMPLE > slots.count)
        is_small = ~at_max_depth & ~is_large & (sizes > 0)
        deferred = np.flatnonzero(is_small.take(node))
        by_node = np.sort(node[deferred] << 32 | active[deferred]) & NODE_MASK
        small_nodes.append((ids[is_small], sizes[is_small], by_node))
        if not is_large.any():
            break
        parents = _compute_histograms(
            parents, sizes, is_large, node, active, cell_slots, stats, slots
        )
        remaining = np.flatnonzero(is_large.take(node))
        active = active[remaining]
        node = (np.cumsum(is_large) - 1)[node[remaining]]
        nonempty = np.flatnonzero(parents[0] > 0)
        bin_node = nonempty // slots.count
        sums = take_columns(parents.reshape(len(stats), -1), nonempty)
        levels.append(
            rule.split(ids[is_large][bin_node], nonempty - bin_node * slots.count, sums)
        )
        ids, sizes, node = _route_to_children(
            levels[-1], node, cell_slots, active, slots
        )
    ids, sizes, sample_indices = map(np.concatenate, zip(*small_nodes, strict=True))
    starts = np.cumsum(sizes) - sizes
    chunk_ids = (
        starts
        * (len(sample_indices) // ROWS_PER_CHUNK + 1)
        // max(len(sample_indices), 1)
    )
    for chunk_id in np.unique(chunk_ids):
        roots = np.flatnonzero(chunk_ids == chunk_id)
        chunk_indices = sample_indices[starts[roots[0]] :][: sizes[roots].sum()]
        subset = take_columns(cell_slots, chunk_indices), take_columns(
            stats, chunk_indices
        )
        levels += _grow_small_subtrees(rule, ids[roots], sizes[roots], *subset)
    return levels


def _grow_small_subtrees(
    rule: SplitRule,
    ids: np.ndarray,
    sizes: np.ndarray,
    cell_slots: np.ndarray,
    stats: np.ndarray,
) -> Iterator[Nodes]:
    """Grow the subtrees rooted at ``ids`` from samples stored contiguously by node.

    Every sample has an entry on each axis. Stably partitioning the entries into left and right
    keeps them grouped by node and sorted by slot from level to level.
    """
    slots, (n_axes, n_samples) = rule.slots, cell_slots.shape
    node = np.arange(len(ids)).repeat(sizes)
    order = (
        np.sort((node * slots.count + cell_slots) << 32 | np.arange(n_samples))
        & NODE_MASK
    )
    axis_starts = np.arange(n_axes)[:, None] * n_samples
    sample_sides = np.empty(n_samples, np.int8)
    while len(ids):
        slot = cell_slots.take(order + axis_starts)
        yield (nodes := rule.split_sorted(ids, node, order, slot, stats))
        ids, sizes, node = _route_to_children(nodes, node, cell_slots, order[0], slots)
        node_sizes = sizes[node]
        singletons = np.flatnonzero(node_sizes == 1)
        yield rule.leaves(
            ids[node[singletons]], take_columns(stats, order[0][singletons])
        )
        sample_sides[order[0]] = (node_sizes > 1).view(np.int8) << (
            node >= len(nodes.id)
        )
        entry_sides = sample_sides.take(order.ravel())
        order = np.hstack(
            [order.compress(entry_sides == side).reshape(n_axes, -1) for side in (1, 2)]
        )
        remaining = np.flatnonzero(sizes > 1)
        ids = ids[remaining]
        node = np.arange(len(remaining)).repeat(sizes[remaining])


def _compute_histograms(
    parents: np.ndarray | None,
    sizes: np.ndarray,
    is_selected: np.ndarray,
    node: np.ndarray,
    samples: np.ndarray,
    cell_slots: np.ndarray,
    stats: np.ndarray,
    slots: SlotLayout,
) -> np.ndarray:
    """Sum each sample statistic by selected node and slot.

    Only the smaller child is scanned. Its sibling's histogram is derived by subtraction from the
    parent's.
    """
    is_scanned = is_selected
    selected = np.flatnonzero(is_selected)
    if parents is not None:
        is_left_smaller = np.less_equal(*sizes.reshape(2, -1))
        is_scanned = (
            np.array([is_left_smaller, ~is_left_smaller])
            & is_selected.reshape(2, -1).any(axis=0)
        ).ravel()
    hist_index = np.cumsum(is_scanned) - 1
    indices = np.flatnonzero(is_scanned.take(node))
    bin_indices = (hist_index * slots.count)[node[indices]] + take_columns(
        cell_slots, samples[indices]
    )
    sums = sum_sample_stats(
        bin_indices,
        take_columns(stats, samples[indices]),
        (hist_index[-1] + 1) * slots.count,
    )
    sums = sums.reshape(len(stats), -1, slots.count)
    if parents is None:
        return sums
    is_derived = ~is_scanned[selected]
    n_parents = parents.shape[1]
    sums = sums.take(
        hist_index[(selected + n_parents * is_derived) % len(sizes)], axis=-2
    )
    sums[:, is_derived] = (
        parents[:, selected[is_derived] % n_parents] - sums[:, is_derived]
    )
    return sums


def _route_to_children(
    nodes: Nodes,
    node: np.ndarray,
    cell_slots: np.ndarray,
    cells: np.ndarray,
    slots: SlotLayout,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return child ids and sizes (all left, then all right) and each cell's child index."""
    left_ids = get_left_child_ids(nodes.id)
    splits = nodes.slot.astype(np.intp)
    child = node + len(left_ids) * slots.router(splits, cell_slots)(node, cells)
    sizes = np.bincount(child, minlength=2 * len(left_ids)).reshape(2, -1) * (
        splits != slots.leaf
    )
    return np.concatenate([left_ids, left_ids + 1]), sizes.ravel(), child


def _build_subtree_rows(rule: SplitRule, batches: Batches) -> Batches:
    def get_sort_keys(ids: np.ndarray) -> np.ndarray:
        """Return each node's leftmost descendant id at depth 31, which sorts left to right."""
        return ids & ~NODE_MASK | (ids & NODE_MASK) << (31 - _get_node_depths(ids))

    for samples in _group_blocks_by_subtree(batches, rule.slots):
        nodes, roots = _grow_subtrees(rule, samples), np.unique(
            [block.id for block in samples]
        )
        subtree_index = np.searchsorted(
            np.sort(get_sort_keys(roots))[1:], get_sort_keys(nodes.id), side="right"
        )
        order = np.argsort(subtree_index, kind="stable")
        for indices in np.split(order, np.cumsum(np.bincount(subtree_index))[:-1]):
            columns = (
                column[indices] for column in (nodes.slot, nodes.value, nodes.gain)
            )
            yield _serialize_subtree(nodes.id[indices[0]], *columns, rule.slots)


def _serialize_subtree(
    root: int,
    splits: np.ndarray,
    values: np.ndarray,
    gains: np.ndarray,
    slots: SlotLayout,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "root": [root],
            "n_nodes": [len(splits)],
            "splits": [splits.astype(slots.dtype).tobytes()],
            "node_values": [values.tobytes()],
            "gains": [gains.compress(splits != slots.leaf).tobytes()],
        }
    )


def _deserialize_subtree(row: dict, slots: SlotLayout) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["splits"], slots.dtype), np.frombuffer(row["node_values"])


def _compute_node_ids(root: int, splits: np.ndarray, slots: SlotLayout) -> np.ndarray:
    levels, start = [np.array([root])], 0
    while size := len(levels[-1]):
        parents = levels[-1][splits[start : start + size] != slots.leaf]
        levels.append((get_left_child_ids(parents)[:, None] + (0, 1)).ravel())
        start += size
    return np.concatenate(levels)


def _get_node_depths(ids: np.ndarray) -> np.ndarray:
    return np.frexp(ids & NODE_MASK)[1] - 1


def _get_left_child_indices(nodes: Nodes, slots: SlotLayout) -> np.ndarray:
    """Return the index of each node's left child, or 0 for a leaf."""
    left_indices = np.zeros(len(nodes.id), np.intp)
    internal = np.flatnonzero(nodes.slot != slots.leaf)
    left_indices[internal] = np.searchsorted(
        nodes.id, get_left_child_ids(nodes.id[internal])
    )
    return left_indices


def _starts(nodes: Nodes, blocks: Sequence[NodeBlock]) -> np.ndarray:
    """Return the index of each cell's starting node."""
    sizes = [block.size() for block in blocks]
    return np.searchsorted(nodes.id, [block.id for block in blocks]).repeat(sizes)


def _traverse_to_leaves(
    splits: np.ndarray,
    left_indices: np.ndarray,
    starts: np.ndarray,
    cell_slots: np.ndarray,
    slots: SlotLayout,
) -> np.ndarray:
    """Return the index of the leaf that each cell reaches from its starting node."""
    is_internal = splits != slots.leaf
    go_right = slots.router(splits, cell_slots)
    # Leaves point to themselves, so finished cells need not be filtered out at every step.
    left_indices = np.where(is_internal, left_indices, np.arange(len(splits)))
    leaves = starts.copy()
    current = starts
    cells = np.arange(len(starts))
    while len(remaining := np.flatnonzero(is_internal.take(current))):
        current = current[remaining]
        cells = cells[remaining]
        for _ in range(STEPS_PER_PASS):
            current = left_indices.take(current, mode="wrap") + go_right(current, cells)
        leaves[cells] = current
    return leaves


def _iter_probe_leaves(
    forks: TopTreeSplits, batches: Batches
) -> Iterator[tuple[NodeBlock, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe chunks with their subtree's splits and values, and each probe's leaf index."""
    slots = forks.slots
    for (root, _), rows in groupby(iter_rows(batches), itemgetter("id", "salt")):
        if root in forks.nodes:
            splits = np.array([slots.leaf])
            values = np.array([forks.nodes[root]["value"]])
        elif (subtree := next(rows))["is_probe"]:
            continue
        else:
            splits, values = _deserialize_subtree(subtree, slots)
        left_indices = 2 * np.cumsum(splits != slots.leaf) - 1
        for chunk in chunk_by_size(
            (unpack_node_block(row, slots) for row in rows),
            NodeBlock.size,
            ROWS_PER_CHUNK,
        ):
            probes = NodeBlock(root, True, *_concat_blocks(chunk))
            starts = np.zeros(probes.size(), np.intp)
            yield probes, splits, values, _traverse_to_leaves(
                splits, left_indices, starts, probes.cell_slots, slots
            )


def _sum_by_key(
    records: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> Iterator[tuple]:
    """Aggregate chunks of ``(group, keys, values)`` to ``(group, unique_keys, counts, *sums)``."""
    for chunk in chunk_by_size(
        records, lambda record: len(record[1]), PREDICTIONS_PER_CHUNK
    ):
        by_group = defaultdict(list)
        for group, *record in chunk:
            by_group[group].append(record)
        for group, group_records in by_group.items():
            keys, values = zip(*group_records, strict=True)
            encoded_keys = pa.array(np.concatenate(keys)).dictionary_encode()
            key_indices = vector(encoded_keys.indices).astype(np.intp)
            sums = [
                np.bincount(key_indices, np.concatenate(row))
                for row in zip(*values, strict=True)
            ]
            yield group, encoded_keys.dictionary, np.bincount(key_indices), *sums


def _merge_partial_sums(sums: Iterable[tuple]) -> Iterator[tuple]:
    """Merge consecutive partial aggregates from ``_sum_by_key``."""
    records = ((group, vector(keys), columns) for group, keys, *columns in sums)
    for group, keys, _, counts, *totals in _sum_by_key(records):
        yield group, keys, counts.astype(np.int64), *totals


def _predict_held_out(
    rule: SplitRule,
    forks: TopTreeSplits,
    stopping_criteria: Sequence[StoppingCriteria],
    blocks: Sequence[NodeBlock],
) -> Iterator[tuple[NodeBlock, np.ndarray]]:
    """Yield predictions from the blocks' own trees and subsequent trees that reuse the blocks."""
    nodes = None
    while blocks:
        if samples := [block for block in blocks if not block.is_probe]:
            nodes = (
                _grow_subtrees(rule, samples)
                if nodes is None
                else _regrow_subtrees(rule, nodes, samples)
            )
        yield from _predict_probes(nodes, forks, stopping_criteria, blocks)
        next_tree_blocks = (
            block._replace(id=block.id + TREE_ID_STRIDE) for block in blocks
        )
        blocks = [block for block in next_tree_blocks if forks.inherits(block.id)]


def _predict_probes(
    nodes: Nodes | None,
    forks: TopTreeSplits,
    stopping_criteria: Sequence[StoppingCriteria],
    blocks: Sequence[NodeBlock],
) -> Iterator[tuple[NodeBlock, np.ndarray]]:
    """Yield each probe block whose tree exists, with predictions for each set of criteria."""
    roots = {block.id for block in blocks if not block.is_probe}
    subtree_probes = [block for block in blocks if block.is_probe and block.id in roots]
    predictions = iter(
        subtree_probes
        and _predict_with_limits(nodes, subtree_probes, stopping_criteria, forks.slots)
    )
    for root, root_probes in groupby(
        (block for block in blocks if block.is_probe), attrgetter("id")
    ):
        if root not in roots and root not in forks.nodes:
            continue
        top_tree_values = [
            forks.settled(root, criteria) for criteria in stopping_criteria
        ]
        for probes in root_probes:
            values = (
                next(predictions)
                if root in roots
                else np.empty((len(stopping_criteria), probes.size()))
            )
            for row, value in zip(values, top_tree_values, strict=True):
                if value is not None:
                    row[:] = value
            yield probes, values


def _predict_with_limits(
    nodes: Nodes,
    probes: Sequence[NodeBlock],
    stopping_criteria: Sequence[StoppingCriteria],
    slots: SlotLayout,
) -> list[np.ndarray]:
    """Return one prediction array per block, indexed by stopping criteria and probe.

    Each prediction is the value of the first node on the probe's path where the criteria stop it.
    """
    all_indices = np.arange(len(nodes.id))
    internal = np.flatnonzero(nodes.slot != slots.leaf)
    left_indices = _get_left_child_indices(nodes, slots)
    parents = all_indices.copy()
    parents[left_indices[internal]] = parents[left_indices[internal] + 1] = internal
    sizes = [block.size() for block in probes]
    leaves = _traverse_to_leaves(
        nodes.slot,
        left_indices,
        _starts(nodes, probes),
        _concat_blocks(probes)[0],
        slots,
    )

    def find_stop_nodes(should_stop: np.ndarray) -> np.ndarray:
        current = leaves
        next_indices = np.where(should_stop[parents], parents, all_indices)
        while not np.array_equal(current, ancestors := next_indices[current]):
            current = ancestors
        return current

    depths, (max_depths, min_splits) = _get_node_depths(nodes.id), zip(
        *stopping_criteria, strict=True
    )
    by_depth = {depth: find_stop_nodes(depths >= depth) for depth in set(max_depths)}
    by_size = {size: find_stop_nodes(nodes.n_rows < size) for size in set(min_splits)}
    # Ancestors precede descendants in id order, so the smaller index is the earlier stop.
    stop_nodes = np.array(
        [
            np.minimum(by_depth[depth], by_size[size])
            for depth, size in stopping_criteria
        ]
    )
    return np.split(nodes.value[stop_nodes], np.cumsum(sizes)[:-1], axis=1)
