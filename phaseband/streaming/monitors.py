"""Streaming monitoring tables for the sensor feed.

No watermark is set, because late readings must never be dropped. Each micro-batch emits only
the rows that it changed, and only the partitions containing those rows are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.grid import (
    FEATURE_COLUMNS,
    MEASUREMENT_COLUMNS,
    is_complete,
    rule_class,
)
from phaseband.functions.times import SECONDS_PER_HOUR, floor_timestamp, to_utc_date
from phaseband.models.deployed import load_deployed_classifier
from phaseband.operators.aggregates import summarize, top_n_per_group
from phaseband.operators.episodes import (
    MAX_GAP_SECONDS,
    aggregate_alert_spans,
    merge_incidents,
)
from phaseband.operators.readings import (
    distinct_readings,
    deduplicate_readings,
    with_neutral_current,
)
from phaseband.plans.grid.scoring import with_reward
from phaseband.sources.merges import (
    repartition_for_write,
    find_affected_partitions,
    upsert,
)
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.snapshots import BatchId, SnapshotTable
from phaseband.sources.tables import get_table_path
from phaseband.streaming.runner import for_each_batch, read_stream
from phaseband.workspace import checkpoint_dataframe, scratch_folder

# Compaction interval. Batches only append their sensors' rows; compaction drops superseded rows.
BATCHES_PER_REWRITE = 200

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"

# Column names for the per-window counts of classes 0 to 3.
CLASS_COUNTS = ("n_normal", "n_line_ground", "n_line_line", "n_three_phase")

LATEST_SCHEMA = (
    "sensor_id bigint, reading_id bigint, read_at timestamp, predicted int, rule_class int, "
    "reward double"
)
INCIDENT_SCHEMA = "sensor_id bigint, started_at timestamp, ended_at timestamp, n_alerts bigint, worst_fault int"


def track_latest_rewards(
    spark: SparkSession, feed: str, models: str, output: str, follow: bool = False
) -> DataFrame:
    """Maintain the ``latest`` table: each sensor's latest complete reading, classes and reward.

    The state holds one reading per sensor, and only that reading is scored. A sensor's new row
    supersedes its earlier ones, so read the table with ``show_latest_rewards``.
    """
    valid_readings = _read_feed(spark, feed, output).filter(
        f"read_at IS NOT NULL AND {is_complete(MEASUREMENT_COLUMNS)}"
    )
    latest_readings = summarize(
        with_neutral_current(valid_readings),
        by=["sensor_id"],
        newest=f"max(struct(read_at, reading_id, {', '.join(FEATURE_COLUMNS)}))",
    ).select("sensor_id", "newest.*")
    latest_rewards = with_reward(
        latest_readings, load_deployed_classifier(spark, models)
    ).select("sensor_id", "reading_id", "read_at", "predicted", "rule_class", "reward")
    table = SnapshotTable(spark, f"{output}/latest")

    def append_and_compact(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.append(repartition_for_write(table, batch_df), batch_id)
        if (batch_id.number + 1) % BATCHES_PER_REWRITE == 0:
            table.replace(
                repartition_for_write(table, show_latest_rewards(spark, output))
            )

    for_each_batch(latest_rewards, append_and_compact, output, follow, mode="update")
    table.set_aside_unused()
    return show_latest_rewards(spark, output)


def show_latest_rewards(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest row per sensor that ``track_latest_rewards`` wrote under ``output``."""
    df = SnapshotTable(spark, f"{output}/latest").read(schema=LATEST_SCHEMA)
    return top_n_per_group(
        df, ["sensor_id"], "read_at DESC, reading_id DESC", 1, "age"
    ).drop("age")


def stream_latest_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``grid_readings`` and return each sensor's latest reading and its reward."""
    output = scratch_folder(spark, "latest-rewards")
    return track_latest_rewards(
        spark, get_table_path(folder, "grid_readings"), folder, output
    )


def track_reward_totals(
    spark: SparkSession, feed: str, models: str, output: str, follow: bool = False
) -> DataFrame:
    """Maintain the ``totals`` table: the classifier's agreement with the rule, by arrival hour."""
    readings = distinct_readings(
        _read_feed(spark, feed, output).filter(is_complete(MEASUREMENT_COLUMNS))
    )
    totals = summarize(
        with_reward(readings, load_deployed_classifier(spark, models)),
        by=[
            f"{floor_timestamp('received_at', SECONDS_PER_HOUR)} AS hour_start",
            "rule_class",
        ],
        n_readings="count(*)",
        total_reward="sum(reward)",
    )
    keys = ["hour_start", "rule_class"]
    return _upsert_aggregate(
        totals, keys, to_utc_date("hour_start"), output, "totals", follow
    )


def stream_reward_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return the deployed classifier's hourly reward per rule class."""
    output = scratch_folder(spark, "reward-totals")
    return track_reward_totals(
        spark, get_table_path(folder, "grid_readings"), folder, output
    )


def track_window_counts(
    spark: SparkSession, feed: str, output: str, follow: bool = False
) -> DataFrame:
    """Maintain the ``windows`` table: counts per rule class over sliding event-time windows."""
    counts = summarize(
        deduplicate_readings(
            _classify_timestamped_readings(_read_feed(spark, feed, output)).drop(
                "sensor_id"
            )
        ),
        by=[f"window(read_at, '{WINDOW_LENGTH}', '{WINDOW_SLIDE}')"],
        **{
            name: f"count_if(fault_type = {fault})"
            for fault, name in enumerate(CLASS_COUNTS)
        },
        fault_share="count_if(fault_type != 0) / count(*)",
    ).selectExpr("window.start AS window_start", *CLASS_COUNTS, "fault_share")
    return _upsert_aggregate(
        counts, ["window_start"], to_utc_date("window_start"), output, "windows", follow
    )


def stream_fault_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return fault counts over 10-minute windows with a 5-minute slide."""
    output = scratch_folder(spark, "window-counts")
    return track_window_counts(spark, get_table_path(folder, "grid_readings"), output)


def track_incidents(
    spark: SparkSession, feed: str, output: str, follow: bool = False
) -> DataFrame:
    """Maintain the ``incidents`` table by sessionizing each sensor's alerts.

    A late alert can merge two incidents. Spark's session windows would have to emit every incident
    in every batch to support that, so the table itself holds the state. It is partitioned by
    incident end date. A batch recomputes only its own sensors' incidents, looking back as far as
    the maximum gap before its earliest alert, and rewrites only the partitions that change.
    """
    alerts = deduplicate_readings(
        _classify_timestamped_readings(_read_feed(spark, feed, output)).filter(
            "fault_type != 0"
        )
    )
    table = SnapshotTable(spark, f"{output}/incidents", partition_by=["ended_day"])

    def with_ended_day(incidents: DataFrame) -> DataFrame:
        return incidents.selectExpr("*", f"{to_utc_date('ended_at')} AS ended_day")

    def merge_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        cutoff_expr = f"min(read_at) - INTERVAL {MAX_GAP_SECONDS} SECONDS"
        (first_day,) = batch_df.selectExpr(
            f"string({to_utc_date(cutoff_expr)})"
        ).first()
        candidates = table.read(
            [day for day in table.parts() if day >= first_day], INCIDENT_SCHEMA
        )
        sensors = batch_df.select("sensor_id").distinct()
        existing = candidates.join(sensors, "sensor_id", "left_semi")
        merged = checkpoint_dataframe(
            merge_incidents(existing.unionByName(aggregate_alert_spans(batch_df)))
        )
        affected_days = find_affected_partitions(
            table,
            with_ended_day(merged.subtract(existing).union(existing.subtract(merged))),
        )
        unaffected = table.read(affected_days, INCIDENT_SCHEMA).join(
            sensors, "sensor_id", "left_anti"
        )
        combined = with_ended_day(unaffected.unionByName(merged))
        replacement_rows = combined.filter(
            combined["ended_day"].cast("string").isin(affected_days)
        )
        table.replace(
            repartition_for_write(table, replacement_rows), affected_days, batch_id
        )

    for_each_batch(alerts, merge_batch, output, follow)
    table.set_aside_unused()
    return table.read(schema=INCIDENT_SCHEMA)


def stream_fault_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return each sensor's incidents, including open ones."""
    return track_incidents(
        spark,
        get_table_path(folder, "grid_readings"),
        scratch_folder(spark, "incidents"),
    )


def _read_feed(spark: SparkSession, location: str, output: str) -> DataFrame:
    return read_stream(spark, location, SCHEMAS["grid_readings"], output)


def _classify_timestamped_readings(feed: DataFrame) -> DataFrame:
    timestamped = feed.filter("read_at IS NOT NULL")
    return timestamped.selectExpr(
        "reading_id", "sensor_id", "read_at", f"{rule_class()} AS fault_type"
    )


def _upsert_aggregate(
    updates: DataFrame, keys: list[str], part: str, output: str, name: str, follow: bool
) -> DataFrame:
    """Upsert aggregate updates into a table partitioned by expression ``part`` and return it."""
    table = SnapshotTable(
        updates.sparkSession, f"{output}/{name}", partition_by=["part"]
    )
    with_partition = updates.selectExpr("*", f"{part} AS part")
    for_each_batch(
        with_partition,
        lambda batch_df, _: upsert(table, batch_df, keys),
        output,
        follow,
        mode="update",
    )
    table.set_aside_unused()
    return table.read(schema=updates.schema)
