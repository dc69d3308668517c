"""Spatial partitioning of the history into cells that each fit in one task."""

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from phaseband.functions.arrays import array_of
from phaseband.functions.draws import DEFAULT_SEED, uniform
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import to_matrix, vector
from phaseband.operators.encoding import MAX_CATEGORIES
from phaseband.operators.neighbours.kd import BoundingBoxes, Splits
from phaseband.operators.sizing import collect_bounded, num_cores, probe_groups
from phaseband.workspace import checkpoint_dataframe

# Search spaces in addition to the per-category ones: rows with no category, and all rows with one.
NO_CATEGORY = -1
ANY_CATEGORY = -2

# Bounding boxes for at most MAX_CELLS cells are shipped to tasks. If any cell then exceeds twice
# MAX_CELL_ROWS, cells are subdivided into parts, whose bounding boxes stay in a DataFrame.
MAX_CELL_ROWS = 250_000
MIN_CELLS = 16
MAX_CELLS = 1 << 16
SAMPLES_PER_CELL = 32
ROWS_PER_TASK = 1_000_000

CELL_KEYS = ["space", "cell"]

_INDEXED_ROW_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "measures": pa.list_(pa.float64()),
        "category": pa.int32(),
        "label": pa.float64(),
        **dict.fromkeys([*CELL_KEYS, "part"], pa.int32()),
    }
)


class Region(NamedTuple):
    """Bounding ``boxes`` for the cells of a space or the parts of a cell.

    ``homes`` includes only those with enough rows to give an initial search radius.
    """

    boxes: BoundingBoxes
    homes: BoundingBoxes

    @classmethod
    def of(cls, bounds: pa.Table, number: str, k: int) -> Self:
        """Build a region from a table of bounding boxes whose ID column is named by ``number``."""
        n_rows = vector(bounds["n_rows"])
        columns = (
            vector(bounds[number]),
            to_matrix(bounds["lows"]),
            to_matrix(bounds["highs"]),
        )
        has_enough_rows = n_rows >= min(k, n_rows.max())
        return cls(
            BoundingBoxes.around(*columns),
            BoundingBoxes.around(*(column[has_enough_rows] for column in columns)),
        )


class SpatialIndex(NamedTuple):
    """History rows, replicated once per search space and tagged with ``space``, ``cell``, ``part``.

    ``parts`` holds each part's bounding box, or is None if every cell consists of part 0 only.
    """

    members: DataFrame
    spaces: dict[int, Region]
    parts: DataFrame | None
    n_cells: int
    n_tasks: int


def build_spatial_index(history: DataFrame, k: int, min_cell_rows: int) -> SpatialIndex:
    """Partition each space using a sample of the history, then compute cell bounds on all rows.

    The sample affects only load balancing, never which neighbours are found.
    """
    spaces_expr = (
        f"array_distinct(array(category, if(category < 0, category, {ANY_CATEGORY})))"
    )
    members = history.selectExpr("*", f"explode({spaces_expr}) AS space")
    n_rows, n_measures = history.selectExpr("count(*)", "max(size(measures))").first()
    if not n_rows:
        return SpatialIndex(
            members.selectExpr("*", "0 AS cell", "0 AS part"), {}, None, 0, 1
        )
    target_cell_rows = min(max(n_rows // MIN_CELLS, min_cell_rows), MAX_CELL_ROWS)
    sample = _sample(members, max(target_cell_rows, 4 * n_rows // MAX_CELLS), "cells")
    points = sample.select("key", "space", "measures")
    sample_table = collect_bounded(
        points, MAX_CELLS * SAMPLES_PER_CELL, "sampled points"
    ).sort_by("key")
    partitioners = {
        space: Splits.fit(
            to_matrix(sample_table["measures"].take(indices)), SAMPLES_PER_CELL
        )[0].cell_of
        for space, indices in group_by_space(sample_table["space"])
    }
    return _index_with_bounds(with_cell(members, partitioners), n_measures, k)


def with_cell(
    rows: DataFrame, partitioners: Mapping[int, Callable[[np.ndarray], np.ndarray]]
) -> DataFrame:
    """Add a ``cell`` column from the partitioner for each row's ``space``, or 0 if it has none."""

    @F.arrow_udf(IntegerType())
    def assign_cell(space: pa.Array, measures: pa.Array) -> pa.Array:
        points = to_matrix(measures)
        cells = np.zeros(len(space), np.int32)
        for space_id, indices in group_by_space(space):
            if space_id in partitioners:
                cells[indices] = partitioners[space_id](points[indices])
        return pa.array(cells)

    return rows.withColumn("cell", assign_cell("space", "measures"))


def group_by_space(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct space ID in the column with its row indices."""
    order = np.argsort(vector(column), kind="stable")
    spaces, starts = np.unique(vector(column)[order], return_index=True)
    return zip(spaces.tolist(), np.split(order, starts)[1:], strict=True)


def _sample(members: DataFrame, rows_per_cell: int, purpose: str) -> DataFrame:
    return members.filter(
        f"{uniform('key', DEFAULT_SEED, purpose)} < {SAMPLES_PER_CELL / rows_per_cell}"
    )


def _index_with_bounds(members: DataFrame, n_measures: int, k: int) -> SpatialIndex:
    def compute_bounds(rows: DataFrame, group_keys: list[str]) -> DataFrame:
        return summarize(
            rows,
            by=group_keys,
            n_rows="count(*)",
            lows=array_of(f"min(measures[{axis}])" for axis in range(n_measures)),
            highs=array_of(f"max(measures[{axis}])" for axis in range(n_measures)),
        )

    cells = collect_bounded(
        compute_bounds(members, CELL_KEYS), 2 * MAX_CELLS + MAX_CATEGORIES, "cells"
    )
    spaces = {
        space_id: Region.of(cells.take(indices), "cell", k)
        for space_id, indices in group_by_space(cells["space"])
    }
    cell_sizes = vector(cells["n_rows"])
    n_tasks = max(num_cores(members), int(cell_sizes.sum()) // ROWS_PER_TASK)
    if cell_sizes.max() <= 2 * MAX_CELL_ROWS:
        return SpatialIndex(
            members.selectExpr("*", "0 AS part"), spaces, None, len(cells), n_tasks
        )
    sample = _sample(members, MAX_CELL_ROWS, "parts")
    partitioned = checkpoint_dataframe(
        probe_groups(
            members,
            sample,
            CELL_KEYS,
            _assign_parts,
            _INDEXED_ROW_SCHEMA,
            int(cell_sizes.max()),
            n_tasks,
        )
    )
    part_bounds = checkpoint_dataframe(
        compute_bounds(partitioned, [*CELL_KEYS, "part"])
    )
    return SpatialIndex(partitioned, spaces, part_bounds, len(cells), n_tasks)


def _assign_parts(members: pa.Table, sample: pa.Table) -> pa.Table:
    """Add ``part`` to a subset of a cell's rows. Every task fits the same splits to its sample."""
    parts = np.zeros(len(members), np.int32)
    if len(sample):
        splits, _ = Splits.fit(
            to_matrix(sample.sort_by("key")["measures"]), SAMPLES_PER_CELL
        )
        parts[:] = splits.cell_of(to_matrix(members["measures"]))
    return pa.table(
        [*members.select(_INDEXED_ROW_SCHEMA.names[:-1]).columns, parts],
        _INDEXED_ROW_SCHEMA,
    )
