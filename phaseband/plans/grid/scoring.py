"""Score with the deployed fault classifier and evaluate it against labels and the voltage rule."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.arrays import argmax
from phaseband.functions.grid import (
    CLASS_PATTERNS,
    MEASUREMENT_COLUMNS,
    N_CLASSES,
    is_complete,
    is_valid_sample,
    feature_array,
    reward,
    rule_class,
    sag_pattern,
)
from phaseband.functions.literals import array_literal, text
from phaseband.models.deployed import load_deployed_classifier
from phaseband.models.fitted import FaultClassifier
from phaseband.operators.aggregates import mark_best, summarize
from phaseband.operators.metrics import classifier_metrics, confusion_matrix
from phaseband.operators.ordering import with_running_totals
from phaseband.operators.readings import distinct_readings
from phaseband.sources.point_store import read_points
from phaseband.sources.tables import load, get_table_path
from phaseband.workspace import checkpoint_dataframe

THRESHOLD_PERCENTS = range(10, 101, 10)


def with_reward(df: DataFrame, classifier: FaultClassifier) -> DataFrame:
    """Add the ``predicted`` class, the ``rule_class`` and the ``reward`` for their agreement."""
    predictions = df.withColumn("predicted", classifier.likeliest_class())
    classified_df = predictions.selectExpr("*", f"{rule_class()} AS rule_class")
    return classified_df.selectExpr(
        "*", f"{reward('predicted', 'rule_class')} AS reward"
    )


def with_probabilities(df: DataFrame, classifier: FaultClassifier) -> DataFrame:
    """Add the class ``probabilities`` and the ``predicted`` class."""
    scored_df = df.withColumn("probabilities", classifier.probabilities())
    return scored_df.selectExpr("*", f"{argmax('probabilities')} AS predicted")


def fault_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class probabilities and predicted fault for each reading in a recorded feed."""
    readings = distinct_readings(load(spark, folder, "grid_readings"))
    scored_df = with_probabilities(readings, load_deployed_classifier(spark, folder))
    return scored_df.select("reading_id", "probabilities", "predicted")


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deployed classifier's accuracy and cross-entropy on the labelled readings."""
    samples = load(spark, folder, "grid_labelled").withColumnRenamed(
        "fault_type", "label"
    )
    return classifier_metrics(
        with_probabilities(samples, load_deployed_classifier(spark, folder))
    )


def fault_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the deployed classifier's confusion matrix; the diagonal holds recall and precision."""
    samples = load(spark, folder, "grid_labelled").filter(is_valid_sample())
    scored_df = samples.withColumn(
        "predicted", load_deployed_classifier(spark, folder).likeliest_class()
    )
    return confusion_matrix(
        scored_df.withColumnRenamed("fault_type", "label"), N_CLASSES
    )


def prediction_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Score the deployed classifier's agreement with the voltage rule on every stored point."""
    rewards_df = with_reward(
        load(spark, folder, "grid_points"), load_deployed_classifier(spark, folder)
    )
    return rewards_df.select("point_id", "predicted", "rule_class", "reward")


def reward_latest_point(
    spark: SparkSession, store_path: str, models_path: str
) -> DataFrame:
    """Classify the latest point in a store or plain table of points and compute the reward."""
    points = read_points(spark, store_path, newest_day_suffices=True)
    # Use an aggregate: a limit before the classifier would make Spark sort the whole table.
    agg_df = points.selectExpr(
        "max_by(struct(*), struct(point_time, point_id, sensor_id)) AS point"
    )
    latest_df = agg_df.filter("point IS NOT NULL").select("point.*")
    return with_reward(
        latest_df, load_deployed_classifier(spark, models_path)
    ).selectExpr(
        "point_id",
        "sensor_id",
        "point_time",
        f"{feature_array()} AS observation",
        "predicted",
        "rule_class",
        "reward",
    )


def latest_point_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored point with its predicted class, rule class and reward."""
    return reward_latest_point(spark, get_table_path(folder, "grid_points"), folder)


def sensor_running_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative reward over each sensor's complete points in time order."""
    points = load(spark, folder, "grid_points").filter(is_complete())
    rewards_df = with_reward(points, load_deployed_classifier(spark, folder))
    steps = checkpoint_dataframe(
        rewards_df.select("point_id", "sensor_id", "point_time", "reward")
    )
    total_exprs = {"step_no": "1L", "total_reward": "reward"}
    cumulative_df = with_running_totals(
        steps, "sensor_id", ["unix_micros(point_time)", "point_id"], total_exprs
    )
    return cumulative_df.select(
        "point_id", "sensor_id", "step_no", "reward", "total_reward"
    )


def rule_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Report sag patterns the rule treats as normal and how often the classifier flags them."""
    is_unknown = f"{sag_pattern()} NOT IN ({', '.join(map(text, CLASS_PATTERNS))})"
    sags = load(spark, folder, "grid_readings").filter(
        f"{is_complete(MEASUREMENT_COLUMNS)} AND {is_unknown}"
    )
    classifier = load_deployed_classifier(spark, folder)
    return summarize(
        distinct_readings(sags).withColumn("predicted", classifier.likeliest_class()),
        by=[f"{sag_pattern()} AS sag_pattern"],
        n_readings="count(*)",
        n_sensors="count(DISTINCT sensor_id)",
        n_flagged="count_if(predicted != 0)",
    )


def fault_threshold_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each class's reward at probability thresholds in steps of 0.1 and mark the best.

    The voltage rule provides the ground truth. Points are pre-aggregated by the number of
    thresholds they exceed, and the 40 output rows are derived from those counts.
    """
    points = load(spark, folder, "grid_points").filter(is_complete())
    scored_df = points.withColumn(
        "probabilities", load_deployed_classifier(spark, folder).probabilities()
    )
    class_probabilities = scored_df.selectExpr(
        f"{rule_class()} AS rule_class",
        "posexplode(probabilities) AS (fault_type, probability)",
    )
    n_passed_expr = " + ".join(
        f"int(probability > {pct / 100}D)" for pct in THRESHOLD_PERCENTS
    )
    counts = summarize(
        class_probabilities,
        by=[
            "fault_type",
            "fault_type = rule_class AS is_due",
            f"{n_passed_expr} AS n_passed",
        ],
        n_points="count(*)",
    )
    zero_counts = spark.range(0, N_CLASSES, 1, 1).selectExpr(
        "int(id)", "false", "0", "0L"
    )
    percents = array_literal(THRESHOLD_PERCENTS, "int")
    thresholds_expr = f"posexplode({percents}) AS (place, threshold_pct)"
    metrics_df = summarize(
        counts.union(zero_counts).selectExpr("*", thresholds_expr),
        by=["fault_type", "threshold_pct"],
        n_hits="sum(if(n_passed > place AND is_due, n_points, 0))",
        n_false_alarms="sum(if(n_passed > place AND NOT is_due, n_points, 0))",
        n_missed="sum(if(n_passed <= place AND is_due, n_points, 0))",
        total_reward="double(sum(if((n_passed > place) = is_due, n_points, -n_points)))",
    )
    return mark_best(metrics_df, "total_reward DESC, threshold_pct", by=["fault_type"])
