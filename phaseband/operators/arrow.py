"""Convert between Arrow batches and NumPy inside tasks, and aggregate per-partition results."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maximum number of partial sums merged by one task or by the driver.
FAN_IN = 32

Batches = Iterator[pa.RecordBatch]
Contributions = Callable[[Batches], Iterable[np.ndarray]]


def vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a NumPy array; nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to matrix rows; null elements become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return vector(column.flatten()).reshape(len(column), -1)


def to_array_column(rows: np.ndarray, is_null: np.ndarray | None = None) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(offsets, rows.ravel(), mask=mask)


def take_columns(rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select matrix columns by index. Wrapping indices is much faster than bounds checking."""
    return rows.take(indices, axis=1, mode="wrap")


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` rows."""
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no key spans two batches. The input must be sorted by the numeric ``key``."""
    buffered = []
    for batch in filter(len, batches):
        keys = vector(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start and sum(map(len, buffered)) + last_group_start >= min_rows:
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = [batch.slice(last_group_start)]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sum_over_partitions(rows: DataFrame, contributions: Contributions) -> np.ndarray:
    """Sum the equal-sized arrays that ``contributions`` yields per partition into one flat array.

    Uses tree aggregation, so no process receives more than ``FAN_IN`` partial sums regardless of
    the partition count.
    """
    n_partitions = rows.rdd.getNumPartitions()
    partial_sums_df = rows.mapInArrow(
        partial(_sum_contributions, contributions), "total binary"
    )
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        shuffled_df = partial_sums_df.repartition(n_partitions)
        partial_sums_df = shuffled_df.mapInArrow(
            partial(_sum_contributions, _decode_partial_sums), "total binary"
        )
    # Collect via Arrow; collecting rows would pickle the large binary values one at a time.
    return sum(_decode_partial_sums(partial_sums_df.toArrow().to_batches()))


def _sum_contributions(contributions: Contributions, batches: Batches) -> Batches:
    total = sum(
        np.asarray(contribution, np.float64) for contribution in contributions(batches)
    )
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": [total.tobytes()]})


def _decode_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from map(np.frombuffer, batch["total"].to_pylist())
