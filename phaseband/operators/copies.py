"""Deduplicate redelivered rows, which are exact duplicates with the same id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phaseband.operators.arrow import vector


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on the bigint column ``key``.

    Duplicates are dropped before the shuffle so that a retry storm does not overload one task.
    Spark does this automatically for batch queries. Streaming deduplication has no map-side step,
    so one is added here.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(vector(batch[key]), return_index=True)[1])

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([key])
