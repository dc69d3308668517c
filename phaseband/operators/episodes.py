"""Sessionize faulty readings into episodes (one fault type) and incidents (any fault type)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from phaseband.functions.grid import VOLTAGE_COLUMNS, rule_class
from phaseband.functions.times import follows_within, floor_timestamp
from phaseband.operators.aggregates import summarize
from phaseband.operators.ordering import range_bucket_expr
from phaseband.operators.readings import deduplicate_readings

MAX_GAP_SECONDS = 60


def find_episodes(
    readings_df: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Group each sensor's consecutive readings with the same fault type into an episode.

    An episode ends when the fault type changes or a gap exceeds ``max_gap_seconds``. To handle
    skew, no task sorts a high-volume sensor's full history: runs are found within range buckets,
    and then only the runs at bucket boundaries are merged across buckets.
    """
    timestamped_df = readings_df.filter("read_at IS NOT NULL")
    bucket_expr = range_bucket_expr(
        timestamped_df, ["sensor_id", "unix_micros(read_at)", "reading_id"]
    )
    classified_df = timestamped_df.selectExpr(
        "reading_id",
        "sensor_id",
        "read_at",
        f"{rule_class()} AS fault_type",
        f"least({', '.join(VOLTAGE_COLUMNS)}) AS min_voltage",
    )
    initial_runs_df = deduplicate_readings(classified_df).selectExpr(
        "sensor_id",
        "fault_type",
        "min_voltage",
        f"{bucket_expr} AS range_no",
        "reading_id AS first_reading_id",
        "read_at AS started_at",
        "read_at AS ended_at",
        "1L AS n_readings",
        "true AS may_continue",
    )
    bucket_cols = ["sensor_id", "range_no"]
    runs_df = _merge_adjacent_runs(
        initial_runs_df, bucket_cols, max_gap_seconds
    ).selectExpr(
        "*",
        f"lag(fault_type) OVER ({_time_window_spec(bucket_cols)}) IS NULL AS may_continue",
        f"lead(fault_type) OVER ({_time_window_spec(bucket_cols)}) IS NULL AS is_last",
    )
    candidate_runs_df = runs_df.filter(
        "may_continue OR is_last OR fault_type != 0"
    ).selectExpr("*", "if(may_continue OR is_last, -1, range_no) AS inner_range_no")
    episodes_df = _merge_adjacent_runs(
        candidate_runs_df, ["sensor_id", "inner_range_no"], max_gap_seconds
    )
    return episodes_df.filter("fault_type != 0").select(
        "first_reading_id",
        "sensor_id",
        "fault_type",
        "started_at",
        "ended_at",
        "n_readings",
        "min_voltage",
    )


def aggregate_alert_spans(
    alerts_df: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate alerts into one span per sensor and tumbling window of ``max_gap_seconds``.

    Alerts in the same window always belong to one incident. After this aggregation a sensor's row
    count is bounded by the time range covered, not by its reporting frequency.
    """
    return summarize(
        alerts_df,
        by=["sensor_id", f"{floor_timestamp('read_at', max_gap_seconds)} AS period"],
        started_at="min(read_at)",
        ended_at="max(read_at)",
        n_alerts="count(*)",
        worst_fault="max(fault_type)",
    ).drop("period")


def merge_incidents(
    spans_df: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge each sensor's spans and existing incidents that overlap or are within the gap limit."""
    window_spec = "PARTITION BY sensor_id ORDER BY started_at"
    prev_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_continuation = follows_within("started_at", prev_max_end, max_gap_seconds)
    sessionized_df = spans_df.selectExpr(
        "*", f"if({is_continuation}, 0, 1) AS opens"
    ).selectExpr("*", f"sum(opens) OVER ({window_spec}) AS incident_no")
    return summarize(
        sessionized_df,
        by=["sensor_id", "incident_no"],
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        n_alerts="sum(n_alerts)",
        worst_fault="max(worst_fault)",
    ).drop("incident_no")


def _time_window_spec(partition_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY started_at, first_reading_id"


def _merge_adjacent_runs(
    runs_df: DataFrame, partition_cols: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge each run flagged ``may_continue`` into the previous run.

    The runs must have the same fault type and be within ``max_gap_seconds`` of each other.
    """
    window_spec = _time_window_spec(partition_cols)
    is_within_gap = follows_within(
        "started_at", f"lag(ended_at) OVER ({window_spec})", max_gap_seconds
    )
    is_continuation = f"may_continue AND fault_type = lag(fault_type) OVER ({window_spec}) AND {is_within_gap}"
    sessionized_df = runs_df.selectExpr(
        "*", f"if({is_continuation}, NULL, first_reading_id) AS opener"
    ).selectExpr(
        "*",
        f"last(opener, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS opened_by",
    )
    return summarize(
        sessionized_df,
        by=[*partition_cols, "fault_type", "opened_by AS first_reading_id"],
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        n_readings="sum(n_readings)",
        min_voltage="min(min_voltage)",
    )
