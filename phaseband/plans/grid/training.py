"""Training jobs and queries for the neural fault classifier."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.arrays import argmax
from phaseband.functions.grid import is_valid_sample
from phaseband.models.fitted import FaultClassifier
from phaseband.models.neural import ClassifierEpoch, FaultNetwork
from phaseband.models.saving import save_model
from phaseband.models.settings import configured
from phaseband.operators.aggregates import create_summary_df
from phaseband.plans.grid.features import inject_faults
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.tables import load, read_table, get_table_path
from phaseband.workspace import checkpoint_dataframe, scratch_folder

log = logging.getLogger(__name__)


class TrainedClassifier(NamedTuple):
    """A fitted classifier with its per-epoch metrics and training sample count."""

    classifier: FaultClassifier
    history: list[ClassifierEpoch]
    n_samples: int


def fit_classifier(
    samples_df: DataFrame, key: str = "sample_id", settings: dict | None = None
) -> TrainedClassifier:
    """Fit the classifier on valid samples and log the valid and invalid counts."""
    n_rows, n_valid = samples_df.selectExpr(
        "count(*)", f"count_if({is_valid_sample()})"
    ).first()
    log.info("Training on %d samples; %d are unusable.", n_valid, n_rows - n_valid)
    estimator = configured(FaultNetwork(), settings)
    classifier, history = estimator.fit(
        samples_df.filter(is_valid_sample()), key, n_valid
    )
    return TrainedClassifier(classifier, history, n_valid)


def train_classifier(
    spark: SparkSession, labelled: str, output: str, settings: dict | None = None
) -> DataFrame:
    """Train the classifier, save it as ``model`` and return predictions for the valid samples.

    ``settings`` overrides the default hyperparameters, e.g. ``{"epochs": 20}``.
    """
    samples_df = read_table(spark, labelled, SCHEMAS["grid_labelled"])
    classifier = fit_classifier(samples_df, settings=settings).classifier
    save_model(spark, classifier, f"{output}/model")
    scored_df = samples_df.filter(is_valid_sample()).withColumn(
        "probabilities", classifier.probabilities()
    )
    return scored_df.selectExpr(
        "sample_id",
        "fault_type AS label",
        "probabilities",
        f"{argmax('probabilities')} AS predicted",
    )


def fault_classifier_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier and return its class probabilities for the training samples."""
    output = scratch_folder(spark, "classifier")
    return train_classifier(spark, get_table_path(folder, "grid_labelled"), output)


def classifier_epoch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the classifier's loss and accuracy after each of its ten epochs."""
    trained = fit_classifier(load(spark, folder, "grid_labelled"))
    return create_summary_df(
        spark,
        [
            (epoch, trained.n_samples, *metrics)
            for epoch, metrics in enumerate(trained.history, 1)
        ],
        "epoch int, n_samples bigint, loss double, accuracy double",
    )


def fault_classifier_from_healthy(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier using only injected faults, then score the real labelled samples."""
    trained = fit_classifier(
        checkpoint_dataframe(inject_faults(spark, folder)), key="reading_id"
    )
    labelled_df = load(spark, folder, "grid_labelled").filter(is_valid_sample())
    scored_df = labelled_df.withColumn(
        "predicted", trained.classifier.likeliest_class()
    )
    return scored_df.selectExpr("sample_id", "fault_type AS label", "predicted")
