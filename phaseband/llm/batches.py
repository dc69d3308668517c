"""Arrow rebatching helpers that keep per-task memory bounded."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from phaseband.operators.arrow import run_starts, vector

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size unless already configured, and return ``df`` unchanged.

    Text data fills Spark's 64 MB default, and each task holds several off-heap copies of a batch.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Yield slices with at most ``max_bytes`` in ``column``, not counting each slice's last row."""
    for batch in batches:
        lengths = vector(pc.binary_length(batch[column])).astype(np.int64)
        offsets = np.flatnonzero(
            run_starts((np.cumsum(lengths) - lengths) // max_bytes)
        )
        for start, end in pairwise([*offsets, len(batch)]):
            yield batch.slice(start, end - start)


def find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal rows."""
    is_start = run_starts(*columns)
    return np.append(np.flatnonzero(is_start), len(is_start))[np.cumsum(is_start)]


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
