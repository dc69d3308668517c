"""Jobs that read, export and idempotently update the time-series store."""

from collections.abc import Callable
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaseband.functions.grid import feature_array, rule_class
from phaseband.functions.times import SECONDS_PER_HOUR, floor_timestamp, to_utc_date
from phaseband.models.deployed import load_deployed_classifier
from phaseband.operators.aggregates import summarize
from phaseband.operators.point_bodies import (
    decode_writes,
    encode_bodies,
    invalid_writes,
    valid_writes,
)
from phaseband.operators.readings import POINT_TIME, with_neutral_current
from phaseband.operators.sizing import repartition_if_small, lookup_join
from phaseband.plans.upkeep import compact_table
from phaseband.session import run_concurrently
from phaseband.sources.merges import append_new
from phaseband.sources.point_store import (
    KEY_COLUMNS,
    VALUE_COLUMNS,
    PointStore,
    read_points,
)
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.snapshots import SnapshotTable
from phaseband.sources.tables import load, publish_tables, read_table, get_table_path
from phaseband.workspace import checkpoint_dataframe, scratch_folder

DAYS_PER_STEP = 31

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def import_points(spark: SparkSession, points_path: str, store_path: str) -> DataFrame:
    """Append a plain table's points, skipping existing ones, and return the store's contents."""
    store = PointStore(spark, store_path)
    store.append_new(
        read_table(spark, points_path, SCHEMAS["grid_points"]), origin="point_id"
    )
    return store.read()


def scan_store(
    spark: SparkSession,
    store_path: str,
    start: datetime | None = None,
    end: datetime | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Read stored points as eight-feature vectors, optionally filtered by time range and tag."""
    points = PointStore.existing(spark, store_path).read(start, end, tag)
    return points.selectExpr(
        "point_id", *KEY_COLUMNS, "fault_type", f"{feature_array()} AS observation"
    )


def point_store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``grid_points`` to a new store and read all points back."""
    return scan_store(spark, _create_point_store(spark, folder))


def append_backlog(spark: SparkSession, feed_path: str, store_path: str) -> DataFrame:
    """Tag recorded readings with the voltage rule and append those not already in the store.

    Returns the point count and time range for each day and tag in the store.
    """
    readings = with_neutral_current(
        read_table(spark, feed_path, SCHEMAS["grid_readings"])
    )
    points = readings.selectExpr(
        "*", f"{POINT_TIME} AS point_time", f"string({rule_class()}) AS fault_type"
    )
    store = PointStore(spark, store_path)
    store.append_new(points, origin="reading_id")
    return summarize(
        store.read(),
        by=["point_day", "coalesce(fault_type, '(none)') AS fault_type"],
        n_points="count(*)",
        first_time="min(point_time)",
        last_time="max(point_time)",
    )


def point_store_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the recorded feed to a store of ``grid_points`` and summarize it by day and tag."""
    return append_backlog(
        spark,
        get_table_path(folder, "grid_readings"),
        _create_point_store(spark, folder),
    )


def validate_writes(spark: SparkSession, writes: str, output: str) -> DataFrame:
    """Publish valid write requests as typed ``points`` and invalid ones to ``quarantine``."""
    decoded_df = checkpoint_dataframe(_read_decoded_writes(spark, writes).distinct())
    valid_df, invalid_df = publish_tables(
        spark,
        output,
        points=valid_writes(decoded_df),
        quarantine=invalid_writes(decoded_df),
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).selectExpr(
        "write_id", *KEY_COLUMNS, "reason IS NULL AS is_valid", *VALUE_COLUMNS, "reason"
    )


def point_write_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each write request as a typed point, or with its rejection reason if invalid."""
    return validate_writes(
        spark, get_table_path(folder, "point_writes"), scratch_folder(spark, "writes")
    )


def apply_writes(
    decoded_df: DataFrame, sink: Callable[[DataFrame], None], quarantine_path: str
) -> None:
    """Pass valid writes to ``sink`` and quarantine invalid ones that are not yet quarantined.

    ``decoded_df`` is read several times, so it should be checkpointed or cached.
    """
    spark = decoded_df.sparkSession
    invalid_df = invalid_writes(decoded_df).selectExpr(
        "*", f"{to_utc_date('point_time')} AS point_day"
    )
    run_concurrently(
        spark,
        lambda: sink(valid_writes(decoded_df)),
        lambda: append_new(
            SnapshotTable(spark, quarantine_path, ["point_day"]),
            invalid_df,
            ["write_id"],
        ),
    )


def merge_writes(
    spark: SparkSession, writes: str, store_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert write requests into the store, keeping the latest valid write for each point.

    Returns the store's contents, with each point marked as ``kept``, ``updated`` or ``inserted``.
    """
    store = PointStore(spark, store_path)
    apply_writes(
        checkpoint_dataframe(_read_decoded_writes(spark, writes)),
        store.upsert,
        quarantine_path,
    )
    store.set_aside_unused()
    outcome_expr = """CASE WHEN write_id IS NULL THEN 'kept'
                      WHEN coalesce(point_id, reading_id) IS NULL THEN 'inserted'
                      ELSE 'updated' END AS outcome"""
    return store.read().selectExpr(
        *KEY_COLUMNS, outcome_expr, "write_id", *VALUE_COLUMNS
    )


def point_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert ``point_writes`` into a store of ``grid_points`` and return its contents."""
    store_path = _create_point_store(spark, folder)
    quarantine_path = scratch_folder(spark, "quarantine")
    return merge_writes(
        spark, get_table_path(folder, "point_writes"), store_path, quarantine_path
    )


def rescore_store(
    spark: SparkSession,
    store_path: str,
    models_path: str,
    days_per_step: int = DAYS_PER_STEP,
) -> DataFrame:
    """Retag every stored point with the deployed classifier; incomplete points keep their tags.

    Daily partitions are overwritten in batches of ``days_per_step``, each batch atomically. Returns
    each point with its originally written tag and its current tag.
    """
    predicted = load_deployed_classifier(spark, models_path).likeliest_class()
    new_tag = F.coalesce(predicted.cast("string"), "fault_type")
    store = PointStore.existing(spark, store_path)
    for days in batched(store.days(), days_per_step):
        store.retag(new_tag, days)
    store.set_aside_unused()
    return store.read().selectExpr(
        "point_id",
        "written_tag AS old_tag",
        "fault_type AS new_tag",
        "NOT written_tag <=> fault_type AS changed",
    )


def point_store_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the tags of ``grid_points`` with the deployed model and return old and new tags."""
    return rescore_store(spark, _create_point_store(spark, folder), folder)


def point_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``grid_points`` to a store as hourly files, compact it and return the points.

    Each point includes the file count of its day and tag partition before and after compaction.
    """
    store_path = scratch_folder(spark, "store")
    hour_expr = f"unix_seconds({floor_timestamp('point_time', SECONDS_PER_HOUR)})"
    PointStore(spark, store_path).append(
        load(spark, folder, "grid_points"), file_per=hour_expr
    )
    file_counts = compact_table(spark, store_path)
    points = lookup_join(
        PointStore(spark, store_path).read(),
        file_counts,
        ["point_day", "tag"],
        "point_id",
    )
    return points.select(
        "point_id", *KEY_COLUMNS, *VALUE_COLUMNS, "files_before", "files_after"
    )


def export_bodies(spark: SparkSession, points_path: str, output: str) -> DataFrame:
    """Write each point's JSON request body, sensor and timestamp to a new folder as JSON Lines."""
    encoded_df = encode_bodies(repartition_if_small(read_points(spark, points_path)))
    bodies = encoded_df.select("point_id", *KEY_COLUMNS, "n_fields", "body")
    bodies.write.options(**_JSON_TIMESTAMP_OPTIONS).json(output)
    return (
        spark.read.schema(bodies.schema).options(**_JSON_TIMESTAMP_OPTIONS).json(output)
    )


def point_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each row of ``grid_points`` as a write request body for a time-series database."""
    return export_bodies(
        spark, get_table_path(folder, "grid_points"), scratch_folder(spark, "bodies")
    )


def _read_decoded_writes(spark: SparkSession, writes: str) -> DataFrame:
    return decode_writes(read_table(spark, writes, SCHEMAS["point_writes"]))


def _create_point_store(spark: SparkSession, folder: str) -> str:
    """Create a store from the folder's ``grid_points`` and return its path."""
    store_path = scratch_folder(spark, "store")
    PointStore(spark, store_path).append(load(spark, folder, "grid_points"))
    return store_path
