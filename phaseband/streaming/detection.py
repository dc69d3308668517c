"""Streaming fault detection: classify each reading, report its status and store it exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.grid import is_complete, status_message
from phaseband.models.deployed import load_deployed_classifier
from phaseband.models.fitted import FaultClassifier
from phaseband.models.saving import has_model, load_model, save_model
from phaseband.operators.readings import POINT_TIME, distinct_readings
from phaseband.plans.grid.training import fit_classifier
from phaseband.session import run_concurrently
from phaseband.sources.point_store import PointStore
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.snapshots import BatchId, SnapshotTable
from phaseband.sources.tables import read_table, get_table_path
from phaseband.streaming.runner import for_each_batch, read_stream
from phaseband.workspace import scratch_folder

log = logging.getLogger(__name__)

_READING_SCHEMA = "reading_id bigint, sensor_id bigint, read_at timestamp"


def classify_feed(
    spark: SparkSession,
    classifier: FaultClassifier,
    feed: str,
    store: str,
    output: str,
    follow: bool,
) -> None:
    """Append complete readings that are not yet in the store, tagged with their predicted class.

    Statuses are written to the ``messages`` table, and status counts are logged for each batch.
    Incomplete readings are written to ``quarantine``.
    """
    readings = distinct_readings(
        read_stream(spark, feed, SCHEMAS["grid_readings"], output)
    )
    classified = readings.withColumn("predicted", classifier.likeliest_class())

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        scored = batch_df.filter(is_complete())
        points = scored.selectExpr(
            "*", f"{POINT_TIME} AS point_time", "string(predicted) AS fault_type"
        )
        messages = scored.selectExpr(
            "reading_id",
            "sensor_id",
            "read_at",
            "predicted AS fault_type",
            f"{status_message('predicted')} AS message",
        )
        incomplete = batch_df.filter(f"NOT {is_complete()}").drop("predicted")
        run_concurrently(
            spark,
            lambda: PointStore(spark, store).append_new(points, "reading_id", batch_id),
            lambda: SnapshotTable(spark, f"{output}/messages").append(
                messages, batch_id
            ),
            lambda: SnapshotTable(spark, f"{output}/quarantine").append(
                incomplete, batch_id
            ),
        )
        if log.isEnabledFor(logging.INFO):
            for message, n_readings in sorted(
                messages.groupBy("message").count().collect()
            ):
                log.info("Batch %d: %d x %s", batch_id.number, n_readings, message)

    for_each_batch(classified, write_batch, output, follow)


def score_feed(
    spark: SparkSession,
    models: str,
    feed: str,
    store: str,
    output: str,
    follow: bool = False,
) -> DataFrame:
    """Classify the feed with the deployed model and return the stored readings."""
    classify_feed(
        spark, load_deployed_classifier(spark, models), feed, store, output, follow
    )
    stored = PointStore(spark, store).read().filter("reading_id IS NOT NULL")
    message_expr = f"{status_message('try_cast(fault_type AS int)')} AS message"
    return stored.selectExpr(
        "reading_id", "sensor_id", "point_time", "fault_type", message_expr
    )


def fault_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``grid_readings`` through the deployed classifier and return the stored readings."""
    output = scratch_folder(spark, "stream-scoring")
    return score_feed(
        spark,
        folder,
        get_table_path(folder, "grid_readings"),
        f"{output}/store",
        output,
    )


def detect_faults(
    spark: SparkSession,
    labelled_path: str,
    feed: str,
    store: str,
    output: str,
    follow: bool = False,
) -> DataFrame:
    """Train a classifier, or reuse the one saved as ``model``, and classify the feed.

    Returns every reading processed so far with its class, which is null for unscored readings.
    """
    model_path = f"{output}/model"
    if has_model(spark, model_path):
        log.info("Reusing the classifier in %s.", model_path)
    else:
        samples = read_table(spark, labelled_path, SCHEMAS["grid_labelled"])
        save_model(spark, fit_classifier(samples).classifier, model_path)
    classify_feed(spark, load_model(spark, model_path), feed, store, output, follow)
    scored = SnapshotTable(spark, f"{output}/messages").read(
        schema=f"{_READING_SCHEMA}, fault_type int"
    )
    quarantined = SnapshotTable(spark, f"{output}/quarantine").read(
        schema=_READING_SCHEMA
    )
    return scored.unionByName(quarantined, allowMissingColumns=True).selectExpr(
        "* EXCEPT (fault_type)", "fault_type IS NOT NULL AS scored", "fault_type"
    )


def fault_live_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the ``grid_readings`` stream with a model trained on ``grid_labelled``."""
    labelled_path = get_table_path(folder, "grid_labelled")
    feed = get_table_path(folder, "grid_readings")
    output = scratch_folder(spark, "live-detection")
    return detect_faults(spark, labelled_path, feed, f"{output}/store", output)
