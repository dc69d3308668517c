"""Streaming ingestion of write requests into the time-series store."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.operators.point_bodies import decode_writes
from phaseband.plans.grid.store import apply_writes
from phaseband.sources.point_store import KEY_COLUMNS, VALUE_COLUMNS, PointStore
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.snapshots import BatchId
from phaseband.sources.tables import get_table_path
from phaseband.streaming.runner import for_each_batch, read_stream
from phaseband.workspace import scratch_folder

# Between rewrites of the daily partitions, batches are only staged, so cost scales with batch size.
BATCHES_PER_REWRITE = 200


def ingest_writes(
    spark: SparkSession, writes: str, store: str, output: str, follow: bool = False
) -> DataFrame:
    """Upsert valid writes into the store and record each invalid write once in ``quarantine``.

    The job is stateless: each stored point carries its ``write_id``, so a retried, stale or
    replayed write is a no-op. Returns the store's points.
    """
    point_store = PointStore(spark, store)

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        write_fn = point_store.stage if point_store.days() else point_store.upsert
        apply_writes(batch_df, write_fn, f"{output}/quarantine")
        if (batch_id.number + 1) % BATCHES_PER_REWRITE == 0:
            point_store.settle()

    stream_df = read_stream(spark, writes, SCHEMAS["point_writes"], output)
    for_each_batch(stream_df, write_batch, output, follow, prepare=decode_writes)
    point_store.settle()
    point_store.set_aside_unused()
    return point_store.read().select(*KEY_COLUMNS, "write_id", *VALUE_COLUMNS)


def stream_point_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``point_writes`` into an empty store and return the stored points."""
    output = scratch_folder(spark, "point-ingest")
    return ingest_writes(
        spark, get_table_path(folder, "point_writes"), f"{output}/store", output
    )
