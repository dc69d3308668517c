"""Histogram bins and candidate splits for tree learners."""

from collections.abc import Callable

import numpy as np

from phaseband.functions.arrays import count_below
from phaseband.models.fitted import TrainingSet
from phaseband.operators.aggregates import summarize
from phaseband.operators.sizing import collect_bounded

# Z-scores are first bucketed on a fixed grid whose step size is 0.2% of the distance from 0. No
# z-score exceeds a million even with a trillion rows, which bounds the number of steps per feature.
_GRID_STEP_EXPR = "floor(512 * asinh(1024 * value))"
_MAX_GRID_STEPS = 25_000


class SlotLayout:
    """Assigns consecutive slot indices to the bins of all numeric features, then the categories.

    Each slot also identifies a split: a threshold at a bin's upper edge, or one-vs-rest for a
    category. The last slot holds unseen categories; as a split it marks the node as a ``leaf``.
    """

    def __init__(self, edges: list[list[float]], n_categories: int):
        self.edges = edges
        slots_per_axis = [
            *(len(axis_edges) + 1 for axis_edges in edges),
            n_categories + 1,
        ]
        self.count = sum(slots_per_axis)
        self.leaf = self.count - 1
        self.dtype = np.min_scalar_type(self.count)
        self.columns = [f"slot_{axis}" for axis in range(len(slots_per_axis))]
        self._starts = np.cumsum(slots_per_axis) - slots_per_axis
        slot_indices = np.arange(self.count)
        self.axes = np.repeat(np.arange(len(slots_per_axis)), slots_per_axis)
        self.is_category = self.axes == len(edges)
        self.input_nos = self.axes + self.is_category * (
            slot_indices - self._starts[-1]
        )
        self.input_nos[-1] = -1
        thresholds = [
            *([*axis_edges, 0.0] for axis_edges in edges),
            np.full(slots_per_axis[-1], 0.5),
        ]
        self.thresholds = np.concatenate(thresholds)
        # A split routes slots in the range [right_from, right_to) to the right child.
        self.right_from = np.where(self.is_category, slot_indices, slot_indices + 1)
        self.right_to = np.where(
            self.is_category, slot_indices + 1, np.cumsum(slots_per_axis)[self.axes]
        )
        self.right_to[-1] = self.right_from[-1]

    def of_row(self) -> list[str]:
        """Return SQL expressions for ``columns``, which hold an encoded row's slot on each axis."""
        bin_exprs = (
            count_below(edges, "double", f"measures[{axis}]")
            for axis, edges in enumerate(self.edges)
        )
        index_exprs = (*bin_exprs, f"pmod(category, {self.count - self._starts[-1]})")
        return [
            f"{start} + {index_expr} AS {name}"
            for start, index_expr, name in zip(
                self._starts, index_exprs, self.columns, strict=True
            )
        ]

    def router(
        self, splits: np.ndarray, cell_slots: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a function testing whether the given splits route ``cell_slots`` columns right."""
        flat_slots = cell_slots.ravel()
        offsets = (self.axes * cell_slots.shape[1]).take(splits)
        lower_bounds = self.right_from.astype(self.dtype).take(splits)
        widths = (self.right_to - self.right_from).astype(self.dtype).take(splits)

        def routes_right(
            split_indices: np.ndarray, cell_indices: np.ndarray
        ) -> np.ndarray:
            flat_indices = offsets.take(split_indices, mode="wrap")
            flat_indices += cell_indices
            slots = flat_slots.take(flat_indices, mode="wrap").astype(
                self.dtype, copy=False
            )
            # The dtype is unsigned, so a slot below the range wraps around to a value above it.
            slots -= lower_bounds.take(split_indices, mode="wrap")
            return slots < widths.take(split_indices, mode="wrap")

        return routes_right

    def right_of(self, split: int, cell_slots: np.ndarray) -> np.ndarray:
        """Return a mask of the ``cell_slots`` columns that ``split`` routes to the right child."""
        slots = cell_slots[self.axes[split]]
        return (slots >= int(self.right_from[split])) & (
            slots < int(self.right_to[split])
        )


def fit_slots(training_set: TrainingSet, n_bins: int) -> SlotLayout:
    """Fit bin edges, placing most at quantiles and spacing the rest evenly to resolve sparse tails.

    Quantiles come from exact counts over all rows, so they do not depend on partitioning or order.
    """
    values_df = training_set.rows.selectExpr("posexplode(measures) AS (axis, value)")
    histogram_df = summarize(
        values_df,
        ["axis", f"{_GRID_STEP_EXPR} AS step"],
        n="count(*)",
        top="max(value)",
    )
    max_rows = _MAX_GRID_STEPS * training_set.encoder.n_measures
    histogram = (
        collect_bounded(histogram_df, max_rows, "grid steps")
        .to_pandas()
        .sort_values("step")
    )
    n_uniform, edges = n_bins // 4, []
    for _, axis_histogram in histogram.groupby("axis"):
        ranks = np.linspace(0, axis_histogram.n.sum(), n_bins - n_uniform)
        quantiles = axis_histogram.top.to_numpy()[
            np.searchsorted(axis_histogram.n.cumsum(), ranks)
        ]
        uniform_edges = np.linspace(quantiles[0], quantiles[-1], n_uniform + 2)
        edges.append(np.union1d(quantiles, uniform_edges)[:-1].tolist())
    return SlotLayout(edges, len(training_set.encoder.categories.values))
