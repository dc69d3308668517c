"""Binned training data and per-tree bootstrap sampling.

Rows with identical bins are hashed into a few random groups called *cells*, so the size of the cell
table is bounded by the bins regardless of the row count. A cell's bootstrap weight is a Poisson
variable with mean 1 (Oza and Russell, 2001), derived deterministically from the cell and the tree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaseband.functions.draws import seeded_hash
from phaseband.functions.literals import array_literal, number
from phaseband.models.bins import SlotLayout, fit_slots
from phaseband.models.fitted import TrainingSet
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import Batches, take_columns, run_starts, vector
from phaseband.operators.scaling import ColumnStatistics, column_statistics
from phaseband.operators.sizing import num_cores
from phaseband.session import run_concurrently
from phaseband.workspace import checkpoint_dataframe

N_BINS = 128
CELLS_PER_BIN = 16
NO_FOLD = -1

# Trees are processed in batches so that the replicated rows fit on the cluster's disks.
WAVE_ROWS_PER_CORE = 25_000_000

# Cells per slice, chosen so that a task's histograms are far smaller than its input slice.
SLICE_CELLS = 250_000

_CELL_STAT_COLUMNS = ("cell", "draw", "fold", "n_rows", "total")

# Random draws are residues modulo this prime. A cell's bootstrap weight is the number of Poisson
# CDF thresholds that its draw reaches.
_PRIME = 2**31 - 1
_POISSON_THRESHOLDS = [
    int(_PRIME * cdf)
    for cdf in accumulate(1 / (math.e * math.factorial(k)) for k in range(10))
]


class TreeConfig(NamedTuple):
    """A tree's settings. ``seed`` determines its sample, which excludes the ``held_out`` fold."""

    seed: int
    max_depth: int
    min_split: int
    min_leaf: int
    n_tried: int
    held_out: int = NO_FOLD


class CellSlice:
    """A task's cells, sorted by bin, which any tree can sample without copying the slice."""

    def __init__(self, packed: bytes, slots: SlotLayout):
        columns = np.frombuffer(packed, np.int64).reshape(
            len(_CELL_STAT_COLUMNS) + len(slots.columns), -1
        )
        self.cell, self.draw, self.fold, self.n_rows, self.total = columns[
            : len(_CELL_STAT_COLUMNS)
        ]
        self.cell_slots = columns[len(_CELL_STAT_COLUMNS) :].astype(slots.dtype)
        self._bin = np.cumsum(run_starts(*self.cell_slots))

    def drawn(
        self, tree: TreeConfig, candidates: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sampled cells' indices and statistics (row count, weight, weighted total).

        ``candidates`` restricts sampling to the given cell indices, which must be ascending.
        """
        selection = slice(None) if candidates is None else candidates
        product = self.draw[selection] * tree.seed
        product -= product // _PRIME * _PRIME
        residue, is_training = (
            product.astype(np.int32),
            self.fold[selection] != tree.held_out,
        )
        indices = np.flatnonzero((residue >= _POISSON_THRESHOLDS[0]) & is_training)
        residue, cells = residue[indices], (
            indices if candidates is None else candidates[indices]
        )
        bootstrap_weights = sum(
            (residue >= threshold).view(np.int8) for threshold in _POISSON_THRESHOLDS
        )
        stats = np.empty((3, len(cells)), np.int64)
        self.n_rows.take(cells, out=stats[0], mode="wrap")
        np.multiply(stats[0], bootstrap_weights, out=stats[1])
        np.multiply(self.total[cells], bootstrap_weights, out=stats[2])
        return cells, stats

    def sample(
        self, tree: TreeConfig, candidates: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bootstrap sample's slots and statistics, merging cells with identical bins."""
        cells, stats = self.drawn(tree, candidates)
        run_ends = np.flatnonzero(np.roll(run_starts(self._bin[cells]), -1))
        sums = take_columns(np.cumsum(stats, axis=1, out=stats), run_ends)
        sums[:, 1:] -= sums[:, :-1]
        return take_columns(self.cell_slots, cells[run_ends]), sums

    def held_out(self, tree: TreeConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and ids of the cells in the tree's held-out fold."""
        cells = np.flatnonzero(self.fold == tree.held_out)
        return take_columns(self.cell_slots, cells), self.cell[cells][None]


@dataclass(frozen=True)
class BinnedDataset:
    """The aggregated cell ``table``, and the training ``rows`` tagged with their ``cell`` id.

    Labels are summed as integer multiples of ``unit``, so that sums are order-independent.
    """

    rows: DataFrame
    table: DataFrame
    count: int
    slots: SlotLayout
    labels: ColumnStatistics
    unit: float

    @classmethod
    def of(cls, training: TrainingSet, seed: int) -> Self:
        """Bin the rows and aggregate them into cells, grouping by ``fold`` if present."""
        slots, label_stats = run_concurrently(
            training.rows.sparkSession,
            lambda: fit_slots(training, N_BINS),
            lambda: column_statistics(training.rows, ["label"])["label"],
        )
        max_terms = training.n_rows * len(_POISSON_THRESHOLDS) * len(slots.columns)
        _, exponent = math.frexp(max(label_stats.max_value, -label_stats.min_value))
        unit = 2.0 ** (exponent - min(40, 62 - max_terms.bit_length()))
        bucket_expr = f"pmod({seeded_hash('key', seed, 'cell')}, {CELLS_PER_BIN})"
        hash_expr = seeded_hash(
            ", ".join([*slots.columns, bucket_expr]), seed, "bootstrap"
        )
        fold_expr = "fold" if "fold" in training.rows.columns else "0 AS fold"
        rows = training.rows.selectExpr(
            "key", "label", fold_expr, *slots.of_row()
        ).selectExpr(
            "*",
            f"xxhash64({hash_expr}, fold) AS cell",
            f"1 + pmod({hash_expr}, {_PRIME - 1}) AS draw",
        )
        cells = summarize(
            rows,
            by=["cell", "draw", "fold", *slots.columns],
            n_rows="count(*)",
            total=f"sum(bigint(rint(label / {number(unit)})))",
        )
        table = checkpoint_dataframe(cells)
        return cls(rows, table, table.count(), slots, label_stats, unit)

    def for_trees(self, tree_batch: Sequence[int]) -> DataFrame:
        """Build task inputs that pair a packed slice of ``cells`` with the ``trees`` sampling it.

        Extra parallelism comes from dividing the trees into groups. Smaller slices would each still
        touch every bin of every tree, so their histograms would not shrink before the shuffle.
        """
        n_slices = self._n_slices
        n_groups = math.ceil(
            min(2 * num_cores(self.table) / n_slices, len(tree_batch) / 10)
        )
        # Round-robin assignment could put all trees that sample on behalf of adjacent trees in
        # just a few groups, so assign them randomly.
        tree_groups = np.array_split(
            np.random.default_rng(0).permutation(tree_batch), n_groups
        )
        groups_expr = array_literal(
            [sorted(group.tolist()) for group in tree_groups], "array<int>"
        )
        replicated_df = self._slices.selectExpr(
            "*", f"posexplode({groups_expr}) AS (team, trees)"
        )
        task_inputs = replicated_df.repartitionById(
            n_groups * n_slices, F.expr(f"team * {n_slices} + slice")
        )
        return checkpoint_dataframe(task_inputs.select("cells", "trees"))

    def samples(self, task_inputs: DataFrame, trees: Sequence[TreeConfig]) -> DataFrame:
        """Expand ``for_trees`` output to one row per tree and sampled cell, with its root ``id``."""
        slots = self.slots
        names = ["id", *slots.columns, "n_rows", "weight", "total"]

        def expand_samples(batches: Batches) -> Batches:
            for tree, cells in iter_slices_by_tree(batches, slots):
                indices, stats = cells.drawn(trees[tree])
                columns = [
                    np.full(len(indices), root_of(tree)),
                    cells.cell_slots[:, indices],
                    stats,
                ]
                yield pa.record_batch(
                    list(np.ascontiguousarray(np.vstack(columns))), names
                )

        return task_inputs.mapInArrow(
            expand_samples, ", ".join(f"{name} bigint" for name in names)
        )

    @property
    def _n_slices(self) -> int:
        return self.count // SLICE_CELLS + 2

    @cached_property
    def _slices(self) -> DataFrame:
        bin_columns = self.slots.columns
        partitioned_df = self.table.select(
            *_CELL_STAT_COLUMNS, *bin_columns
        ).repartition(self._n_slices, *bin_columns)
        packed_df = partitioned_df.mapInArrow(
            partial(_pack_cells, self.slots), "cells binary"
        )
        return checkpoint_dataframe(
            packed_df.selectExpr("cells", "spark_partition_id() AS slice")
        )


def iter_slices_by_tree(
    batches: Batches, slots: SlotLayout
) -> Iterator[tuple[int, CellSlice]]:
    """Yield (tree index, cell slice) pairs from one partition of ``for_trees`` output."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        cells = CellSlice(row["cells"], slots)
        yield from ((tree, cells) for tree in row["trees"])


def generate_tree_seeds(n_trees: int, seed: int) -> list[int]:
    """Generate one seed per tree. A smaller forest's seeds are a prefix of a larger forest's."""
    return np.random.default_rng(seed).integers(1, _PRIME, n_trees).tolist()


def iter_tree_batches(
    rows: DataFrame, n_rows: int, n_trees: int
) -> Iterator[Sequence[int]]:
    """Split tree indices into batches small enough to replicate the rows for every tree."""
    batch_size = math.ceil(WAVE_ROWS_PER_CORE * num_cores(rows) / max(n_rows, 1))
    return batched(range(n_trees), min(batch_size, n_trees))


def root_of(tree: int) -> int:
    """Return the id of a tree's root node.

    A node id stores the tree index in its upper 32 bits. In the lower 32 bits the root is 1, and
    node i has the children 2i and 2i + 1.
    """
    return tree << 32 | 1


def _pack_cells(slots: SlotLayout, batches: Batches) -> Batches:
    if input_batches := list(batches):
        cells = pa.concat_batches(input_batches)
        # Narrow integer keys allow a radix sort, which is much faster than comparing rows.
        keys = [
            vector(cells[name]).astype(slots.dtype) for name in reversed(slots.columns)
        ]
        order = np.lexsort(keys)
        columns = np.array(
            [vector(column)[order] for column in cells.columns], np.int64
        )
        yield pa.record_batch({"cells": [columns.tobytes()]})
