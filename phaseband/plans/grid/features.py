"""Feature vectors and training tables from three-phase readings."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.arrays import array_of, indicators
from phaseband.functions.draws import DEFAULT_SEED
from phaseband.functions.grid import (
    FEATURE_COLUMNS,
    N_CLASSES,
    is_valid_class,
    is_complete,
    is_valid_sample,
    feature_array,
)
from phaseband.operators.readings import (
    distinct_readings,
    healthy_readings,
    with_injected_faults,
)
from phaseband.operators.scaling import Scaler
from phaseband.sources.files import Document
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.tables import load, publish_tables, read_table, get_table_path
from phaseband.workspace import scratch_folder


def reading_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's neutral current and a vector of its eight unscaled features."""
    return distinct_readings(load(spark, folder, "grid_readings")).selectExpr(
        "reading_id",
        "neutral_current",
        f"{feature_array()} AS features",
        f"{is_complete()} AS is_complete",
    )


def scale_feed(spark: SparkSession, labelled: str, feed: str, output: str) -> DataFrame:
    """Fit a min-max scaler on labelled readings, save it as ``scaler`` and apply it to the feed."""
    scaler = Scaler.fit_minmax(
        read_table(spark, labelled, SCHEMAS["grid_labelled"]), FEATURE_COLUMNS
    )
    Document(spark, f"{output}/scaler").save(scaler.to_json())
    readings = distinct_readings(read_table(spark, feed, SCHEMAS["grid_readings"]))
    return scaler.transform(readings.select("reading_id", *FEATURE_COLUMNS))


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale each reading's features using the ranges of the labelled readings."""
    labelled_path = get_table_path(folder, "grid_labelled")
    feed_path = get_table_path(folder, "grid_readings")
    return scale_feed(spark, labelled_path, feed_path, scratch_folder(spark, "scaling"))


def build_training_set(spark: SparkSession, labelled: str, output: str) -> DataFrame:
    """Publish the valid ``samples`` with scaled features and one-hot targets.

    Also saves the fitted ``scaler`` and publishes the invalid samples to ``quarantine``.
    """
    samples = read_table(spark, labelled, SCHEMAS["grid_labelled"])
    valid_df = samples.filter(is_valid_sample())
    scaler = Scaler.fit_minmax(valid_df, FEATURE_COLUMNS)
    Document(spark, f"{output}/scaler").save(scaler.to_json())
    reason_expr = f"if({is_valid_class('fault_type')}, 'missing feature', 'unknown class') AS reason"
    training_df, _ = publish_tables(
        spark,
        output,
        samples=valid_df.selectExpr(
            "sample_id",
            f"{array_of(scaler.scaled())} AS features",
            "fault_type AS label",
            f"{indicators('fault_type', N_CLASSES)} AS target",
        ),
        quarantine=samples.filter(f"NOT {is_valid_sample()}").selectExpr(
            "*", reason_expr
        ),
    )
    return training_df


def fault_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table for the fault classifier."""
    output = scratch_folder(spark, "training-set")
    return build_training_set(spark, get_table_path(folder, "grid_labelled"), output)


def inject_faults(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate labelled training data by injecting voltage faults into 30% of healthy readings."""
    return with_injected_faults(
        healthy_readings(load(spark, folder, "grid_readings")), seed=seed
    )
