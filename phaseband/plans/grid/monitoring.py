"""Feed and store reports that need no model: rule-based faults, data quality and drift."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.arrays import array_of
from phaseband.functions.grid import (
    FEATURE_COLUMNS,
    MEASUREMENT_COLUMNS,
    is_valid_class,
    is_valid_class_tag,
    neutral_current,
    rule_class,
    status_message,
)
from phaseband.functions.literals import number, text
from phaseband.functions.numbers import finite_or_null
from phaseband.functions.times import to_utc_date
from phaseband.operators.aggregates import unpivot, summarize, top_n_per_group
from phaseband.operators.episodes import find_episodes
from phaseband.operators.metrics import quantiles
from phaseband.operators.readings import deduplicate_readings, invalid_reason_expr
from phaseband.operators.scaling import column_statistics
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.tables import load, publish_tables, read_table, get_table_path
from phaseband.workspace import scratch_folder

FEATURE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def fault_rule_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each reading with the voltage rule and add its status message."""
    classified_df = load(spark, folder, "grid_readings").selectExpr(
        "reading_id", f"{rule_class()} AS fault_type"
    )
    return deduplicate_readings(classified_df).selectExpr(
        "*", f"{status_message('fault_type')} AS message"
    )


def fault_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reading count, mean neutral current and latest timestamp per fault type."""
    classified_df = load(spark, folder, "grid_readings").selectExpr(
        "reading_id",
        "read_at",
        f"{rule_class()} AS fault_type",
        f"{neutral_current()} AS neutral",
    )
    summary_df = summarize(
        deduplicate_readings(classified_df),
        by=["fault_type"],
        n_readings="count(*)",
        mean_neutral_current="avg(neutral)",
        last_seen="max(read_at)",
    )
    return summary_df.selectExpr(
        "fault_type",
        f"{status_message('fault_type')} AS message",
        "* EXCEPT (fault_type)",
    )


def fault_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize readings into per-sensor fault episodes with start, end and minimum voltage."""
    return find_episodes(load(spark, folder, "grid_readings"))


def validate_feed(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Deduplicate readings, publishing valid ones to ``sound`` and the rest to ``quarantine``.

    Quarantined rows include a rejection reason. Returns data quality counts per sensor.
    """
    readings = read_table(spark, feed, SCHEMAS["grid_readings"])

    def filter_and_deduplicate(reason_condition: str) -> DataFrame:
        agg_exprs = {
            name: f"first({name})" for name in readings.columns if name != "reading_id"
        }
        filtered_df = readings.filter(f"{invalid_reason_expr()} {reason_condition}")
        return summarize(
            filtered_df, by=["reading_id"], **agg_exprs, n_copies="count(*) - 1"
        )

    valid_df, invalid_df = publish_tables(
        spark,
        output,
        sound=filter_and_deduplicate("IS NULL"),
        quarantine=filter_and_deduplicate("IS NOT NULL").selectExpr(
            "*", f"{invalid_reason_expr()} AS reason"
        ),
    )
    return summarize(
        invalid_df.unionByName(valid_df, allowMissingColumns=True),
        by=["sensor_id"],
        n_readings="count(*)",
        n_copies="sum(n_copies)",
        n_missing="count_if(reason = 'missing')",
        n_out_of_range="count_if(reason = 'out_of_range')",
        n_no_time="count_if(reason = 'no_time')",
        n_sound="count_if(reason IS NULL)",
    )


def reading_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sensor's valid readings, duplicates and invalid readings by rejection reason."""
    return validate_feed(
        spark,
        get_table_path(folder, "grid_readings"),
        scratch_folder(spark, "validation"),
    )


def feed_range_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feed values outside the scaler's fitted range, per day and feature."""
    training_stats = column_statistics(
        load(spark, folder, "grid_labelled"), MEASUREMENT_COLUMNS
    )
    readings = deduplicate_readings(load(spark, folder, "grid_readings")).selectExpr(
        f"{to_utc_date('received_at')} AS received_day",
        *(f"{finite_or_null(name)} AS {name}" for name in MEASUREMENT_COLUMNS),
    )
    drift_exprs = (
        f"""struct({text(name)} AS feature,
                   {number(stats.min_value)} AS fitted_min,
                   {number(stats.max_value)} AS fitted_max,
                   count({name}) AS n_values,
                   count_if({name} < {number(stats.min_value)}) AS n_below,
                   count_if({name} > {number(stats.max_value)}) AS n_above)"""
        for name, stats in training_stats.items()
    )
    daily_df = summarize(readings, by=["received_day"], features=array_of(drift_exprs))
    return daily_df.selectExpr("received_day", "inline(features)")


def reading_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate feature quantiles per label to check the voltage rule's thresholds."""
    samples = load(spark, folder, "grid_labelled").filter(is_valid_class("fault_type"))
    unpivoted_df = unpivot(
        samples,
        ["fault_type"],
        {name: finite_or_null(name) for name in FEATURE_COLUMNS},
        "feature",
        "value",
    )
    return quantiles(
        unpivoted_df, ["fault_type", "feature"], "value", FEATURE_QUANTILES, "n_values"
    )


def latest_point_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's latest stored point and its lag behind the latest point overall."""
    points = load(spark, folder, "grid_points")
    latest_df = top_n_per_group(
        points, ["sensor_id"], "point_time DESC, point_id DESC", 1, "recency"
    )
    max_time_micros = points.selectExpr("unix_micros(max(point_time))").scalar()
    return latest_df.withColumn("now", max_time_micros).selectExpr(
        "sensor_id",
        "point_id",
        "point_time",
        "fault_type",
        *FEATURE_COLUMNS,
        "now - unix_micros(point_time) AS age_micros",
    )


def stored_tag_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize agreement between the stored tags and the voltage rule, per sensor and day."""
    points = load(spark, folder, "grid_points").selectExpr(
        "*", f"{rule_class()} AS rule_class"
    )
    matches_rule = "fault_type = string(rule_class)"
    is_alarm = f"{is_valid_class_tag('fault_type')} AND fault_type != '0'"
    return summarize(
        points,
        by=["sensor_id", f"{to_utc_date('point_time')} AS point_day"],
        n_points="count(*)",
        n_agree=f"count_if({matches_rule})",
        n_missed="count_if(fault_type = '0' AND rule_class != 0)",
        n_false_alarms=f"count_if({is_alarm} AND rule_class = 0)",
        total_reward=f"sum(if({matches_rule}, 1D, -1D))",
    )
