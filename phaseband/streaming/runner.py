"""Read tables as streams and run streaming queries until they finish or are interrupted."""

import logging
import signal
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from phaseband.session import is_local_mode
from phaseband.sources.files import REPLACED, Document, Location
from phaseband.sources.snapshots import BatchId, SnapshotTable

log = logging.getLogger(__name__)

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 << 30
LIVE_TRIGGER = "1 second"
POLL_SECONDS = 0.5

# Duplicates can arrive arbitrarily late, so deduplication state never expires. RocksDB stores it on
# disk instead of the heap and checkpoints only each batch's changes. Session configs take priority.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, location: str, schema: str, output: str
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream with an explicit schema.

    The file source treats every new file as new rows, so this rejects snapshot tables and any table
    that was overwritten after the job with this ``output`` started reading it.
    """
    if SnapshotTable(spark, location).exists():
        raise ValueError(
            f"Merges rewrite the files of {location}, so it cannot be streamed."
        )
    source_state = {
        "replaced": sorted(Location(spark, f"{location}/{REPLACED}").names())
    }
    initial_state = Document(spark, f"{output}/source")
    if not initial_state.edition:
        initial_state.save(source_state)
    if not set(source_state["replaced"]) <= set(initial_state.load()["replaced"]):
        raise ValueError(
            f"{location} has been replaced. Start again with a new output folder."
        )
    if Location(spark, location).is_file():
        # The file source only accepts directories and glob patterns.
        folder, _, filename = location.rpartition("/")
        location = f"{folder or '.'}/{{{filename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # Files that are moved in with an old modification time would otherwise be ignored.
    return reader.option("maxFileAge", "36500d").parquet(location)


def append_to_files(
    stream_df: DataFrame, output: str, name: str, follow: bool
) -> DataFrame:
    """Append the stream exactly once to the Parquet table ``name`` and return that table."""
    spark = stream_df.sparkSession
    table_path = f"{output}/{name}"
    _run_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", table_path),
        output,
        follow,
    )
    return spark.read.schema(stream_df.schema).parquet(table_path)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    output: str,
    follow: bool,
    mode: str = "append",
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``prepare`` to each micro-batch, cache it, and pass it to ``handler`` if non-empty.

    A restart may replay the last batch, so the handler must be idempotent by key or by batch ID.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # AQE is disabled in a stateful query's session, so it cannot split skewed partitions or
        # join keys. A union with an empty DataFrame rebinds the batch to the caller's session.
        rebound_df = spark.read.schema(batch_df.schema).parquet().unionByName(batch_df)
        batch_df = prepare(rebound_df).persist()
        try:
            # Counting also commits every partition's state, regardless of what the handler reads.
            if batch_df.count():
                handler(batch_df, BatchId(query_id, batch_number))
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    _run_query(spark, writer, output, follow)


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, follow: bool
) -> None:
    trigger = {"processingTime": LIVE_TRIGGER} if follow else {"availableNow": True}
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Each partition commits its own state store; more partitions than cores only adds overhead.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_conf_defaults(spark, settings):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )
    with _trap_stop_signals() as interrupted:
        try:
            while not (query.awaitTermination(POLL_SECONDS) or interrupted.is_set()):
                pass
        finally:
            query.stop()
    if interrupted.is_set():
        log.info(
            "Stopped on request. The next start resumes from %s/checkpoint.", output
        )
        if not follow:
            raise KeyboardInterrupt


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that SIGINT and SIGTERM set instead of interrupting a Spark call."""
    stop_event = threading.Event()
    on_main_thread = threading.current_thread() is threading.main_thread()
    signals = (signal.SIGINT, signal.SIGTERM) if on_main_thread else ()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler or signal.SIG_DFL)
