"""k-nearest-neighbour join: route queries to history cells and merge the per-cell results."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaseband.functions.arrays import array_of
from phaseband.functions.numbers import rounded_sort_key
from phaseband.operators.aggregates import top_n_per_group
from phaseband.operators.arrow import slice_batches, to_matrix, vector
from phaseband.operators.neighbours.cells import (
    ANY_CATEGORY,
    CELL_KEYS,
    NO_CATEGORY,
    SpatialIndex,
    Region,
    group_by_space,
    build_spatial_index,
    with_cell,
)
from phaseband.operators.neighbours.kd import (
    PROBE_BATCH_SIZE,
    Leaves,
    nearest_in_cell,
    squared_search_radius,
)
from phaseband.operators.sizing import MAX_PROBES_PER_TASK, probe_groups
from phaseband.session import run_concurrently
from phaseband.workspace import checkpoint_dataframe

# Minimum target cell sizes. A single-pass search needs larger cells, so that few neighbours fall
# across a cell boundary.
MIN_CELL_ROWS = 1_024
MIN_SINGLE_PASS_CELL_ROWS = 8_192

_NEIGHBOUR_TYPE = pa.struct(
    {"neighbour": pa.int64(), "label": pa.float64(), "distance": pa.float64()}
)
_PROBE_FIELDS = {
    "key": pa.int64(),
    "measures": pa.list_(pa.float64()),
    "category": pa.int32(),
    "space": pa.int32(),
    "penalty": pa.float64(),
    "cell": pa.int32(),
    "part": pa.int32(),
}
_RESULT_SCHEMA = pa.schema(
    {**_PROBE_FIELDS, "bound": pa.float64(), "found": pa.list_(_NEIGHBOUR_TYPE)}
)


def nearest_neighbours(
    queries: DataFrame, history: DataFrame, k: int = 5, exact: bool = True
) -> DataFrame:
    """Return the ``k`` nearest history rows for each query, or all of them if there are fewer.

    Both inputs are encoded rows with a unique ``key``, and the history also has a ``label``. The
    result has ``key``, ``neighbour``, ``label``, ``distance`` and ``neighbour_rank``. Ranking is by
    distance rounded to nine decimals, with ties broken by neighbour key. If ``exact`` is false,
    only queries that still have too few neighbours search beyond their closest cell.
    """
    index, (queries, n_queries) = run_concurrently(
        history.sparkSession,
        lambda: _build_history_index(history, k, exact),
        lambda: _materialize_and_count(queries),
    )
    initial_probes = _initial_probes(queries, index.spaces)
    results = checkpoint_dataframe(
        _search(index, initial_probes, _closest_part, k, n_queries)
    )
    refinement_probes, n_refinements = _materialize_and_count(
        _refinement_probes(results, index, exact)
    )
    if n_refinements:
        results = results.unionByName(
            _search(index, refinement_probes, _parts_within_radius, k, n_refinements)
        )
    candidates = results.selectExpr("key", "inline(found)")
    return top_n_per_group(
        candidates,
        ["key"],
        f"{rounded_sort_key('distance')}, neighbour",
        k,
        "neighbour_rank",
    )


def _materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed = checkpoint_dataframe(rows)
    return checkpointed, checkpointed.count()


def _build_history_index(history: DataFrame, k: int, exact: bool) -> SpatialIndex:
    # Among rows with identical features, only the k lowest keys can be returned for any query.
    # The hash comes first because Spark sorts numbers much faster than arrays.
    feature_keys = ["xxhash64(measures)", "measures", "category"]
    candidates = checkpoint_dataframe(
        top_n_per_group(history, feature_keys, "key", k, "copy_no").drop("copy_no")
    )
    return build_spatial_index(
        candidates, k, MIN_CELL_ROWS if exact else MIN_SINGLE_PASS_CELL_ROWS
    )


def _initial_probes(queries: DataFrame, spaces: Mapping[int, Region]) -> DataFrame:
    """Build one probe per query and required search space, routed to that space's closest cell."""
    shared_spaces = [
        str(space) for space in (NO_CATEGORY, ANY_CATEGORY) if space in spaces
    ]
    spaces_expr = f"array_distinct({array_of(['category', *shared_spaces])})"
    penalty_expr = (
        f"if(space = category, 0D, int(category >= 0) + int(space = {ANY_CATEGORY}))"
    )
    probes = queries.selectExpr(
        "key", "measures", "category", f"explode({spaces_expr}) AS space"
    )
    partitioners = {
        space_id: region.homes.closest for space_id, region in spaces.items()
    }
    return with_cell(probes, partitioners).selectExpr(
        "*", f"{penalty_expr} AS penalty", "0 AS part"
    )


def _refinement_probes(
    results: DataFrame, index: SpatialIndex, exact: bool
) -> DataFrame:
    """Reroute each probe to every cell whose unsearched rows could improve its result.

    Each probe gains a squared ``radius``. If cells are subdivided, its ``part`` is the one already
    searched in that cell, or -1 if there is none.
    """
    spaces = index.spaces
    has_parts = index.parts is not None

    def reroute_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for probes in slice_batches(batches, PROBE_BATCH_SIZE):
            bounds = vector(probes["bound"])
            radii = np.where(
                exact | np.isinf(bounds),
                squared_search_radius(bounds, vector(probes["penalty"])),
                0,
            )
            row_idx, cell = _cells_within_radius(probes, radii, spaces)
            columns = {name: probes[name].take(row_idx) for name in _PROBE_FIELDS}
            is_new_cell = cell != vector(columns["cell"])
            part = np.where(is_new_cell & has_parts, -1, vector(columns["part"]))
            routed = pa.record_batch(
                {**columns, "cell": cell, "part": part, "radius": radii[row_idx]}
            )
            yield routed.filter(is_new_cell | has_parts)

    schema = results.selectExpr(*_PROBE_FIELDS, "bound AS radius").schema
    return results.drop("found").mapInArrow(reroute_probes, schema)


def _cells_within_radius(
    probes: pa.RecordBatch, squared_radii: np.ndarray, spaces: Mapping[int, Region]
) -> np.ndarray:
    """Return a 2 x N array of row indices and cell IDs for the cells within each probe's radius."""
    points = to_matrix(probes["measures"])
    pairs = [np.empty((2, 0), np.int32)]
    for space_id, indices in group_by_space(probes["space"]):
        match_idx, cells = spaces[space_id].boxes.within(
            points[indices], squared_radii[indices]
        )
        pairs.append(np.array([indices[match_idx], cells], np.int32))
    return np.hstack(pairs)


def _closest_part(probes: pa.Table, cell: Region) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(probes)), cell.homes.closest(to_matrix(probes["measures"]))


def _parts_within_radius(
    probes: pa.Table, cell: Region
) -> tuple[np.ndarray, np.ndarray]:
    row_idx, part = cell.boxes.within(
        to_matrix(probes["measures"]), vector(probes["radius"])
    )
    is_new_part = part != vector(probes["part"])[row_idx]
    return row_idx[is_new_part], part[is_new_part]


def _search(
    index: SpatialIndex,
    probes: DataFrame,
    select_parts: Callable,
    k: int,
    max_probes: int,
) -> DataFrame:
    """Search each probe's selected parts, adding its ``found`` neighbours and distance ``bound``."""
    n_tasks = max(index.n_tasks, max_probes // MAX_PROBES_PER_TASK)
    members = index.members
    schema = pa.schema(_PROBE_FIELDS)
    if max_probes < index.n_cells:
        # Most cells get no probe, so prune them before the shuffle. The broadcast is safe because
        # the number of cells is bounded.
        members = members.join(
            F.broadcast(probes.select(CELL_KEYS).distinct()), CELL_KEYS, "left_semi"
        )

    def route_to_parts(cell_probes: pa.Table, part_bounds: pa.Table) -> pa.Table:
        if not part_bounds.num_rows:
            return schema.empty_table()
        row_idx, part = select_parts(cell_probes, Region.of(part_bounds, "part", k))
        return pa.table(
            [*cell_probes.select(schema.names[:-1]).take(row_idx).columns, part], schema
        )

    if index.parts is not None:
        probes = checkpoint_dataframe(
            probe_groups(
                probes,
                index.parts,
                CELL_KEYS,
                route_to_parts,
                schema,
                max_probes,
                n_tasks,
            )
        )
    search_fn = partial(_search_cell, k)
    return probe_groups(
        probes,
        members,
        [*CELL_KEYS, "part"],
        search_fn,
        _RESULT_SCHEMA,
        max_probes,
        n_tasks,
    )


def _search_cell(k: int, probes: pa.Table, members: pa.Table) -> pa.Table:
    """Search a cell in batches of probes, so only finished results accumulate in task memory."""
    if not members.num_rows:
        return _RESULT_SCHEMA.empty_table()
    points = to_matrix(members["measures"])
    keys, labels, categories = (
        vector(members[name]) for name in ("key", "label", "category")
    )
    search_fn = partial(
        nearest_in_cell, points, keys, k=k, prepared=Leaves.of(points, k)
    )
    results = (
        _search_probe_batch(k, batch, search_fn, keys, labels, categories)
        for batch in slice_batches(probes.to_batches(), PROBE_BATCH_SIZE)
    )
    return pa.Table.from_batches(results, _RESULT_SCHEMA)


def _search_probe_batch(
    k: int,
    probes: pa.RecordBatch,
    search_fn: Callable,
    keys: np.ndarray,
    labels: np.ndarray,
    categories: np.ndarray,
) -> pa.RecordBatch:
    penalties = vector(probes["penalty"])
    probe_idx, member_idx, distances = search_fn(
        to_matrix(probes["measures"]), penalties
    )
    counts = np.bincount(probe_idx, minlength=len(probes))
    bounds = np.where(counts == k, distances[np.cumsum(counts) - 1], np.inf)
    # Rows in the query's own category are returned only by that category's unpenalized probe.
    is_other_category = categories[member_idx] != vector(probes["category"])[probe_idx]
    mask = is_other_category | (penalties[probe_idx] == 0)
    columns = [keys[member_idx[mask]], labels[member_idx[mask]], distances[mask]]
    offsets = np.searchsorted(probe_idx[mask], np.arange(len(probes) + 1)).astype(
        np.int32
    )
    neighbours = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, type=_NEIGHBOUR_TYPE)
    )
    return pa.record_batch(
        [*(probes[name] for name in _PROBE_FIELDS), bounds, neighbours],
        schema=_RESULT_SCHEMA,
    )
