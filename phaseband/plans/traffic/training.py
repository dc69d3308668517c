"""Train a bandwidth regressor and evaluate it on a held-out test set."""

import logging

from pyspark.sql import DataFrame, SparkSession

from phaseband.models.boosting import GradientBoosting
from phaseband.models.fitted import TrainingSet
from phaseband.models.forest.regression import RandomForest
from phaseband.models.knn import NearestNeighbours
from phaseband.models.neural import NeuralRegression, RegressorEpoch
from phaseband.models.saving import Regressor, save_model
from phaseband.models.settings import configured
from phaseband.models.svr import SupportVectorRegression
from phaseband.operators.aggregates import create_summary_df
from phaseband.operators.metrics import regression_metrics
from phaseband.operators.splits import HELD_OUT_FRACTION, Split, hold_out, hold_out_tail
from phaseband.operators.traffic import ACTUAL
from phaseband.session import run_concurrently
from phaseband.sources.tables import publish, read_table, get_table_path
from phaseband.workspace import scratch_folder

log = logging.getLogger(__name__)

Learner = SupportVectorRegression | GradientBoosting | NearestNeighbours | RandomForest

LEARNERS: dict[str, Learner] = {
    "svm": SupportVectorRegression(),
    "gbt": GradientBoosting(),
    "knn": NearestNeighbours(),
    "forest": RandomForest(),
}


def train_regressor(
    spark: SparkSession,
    traffic: str,
    output: str,
    kind: str,
    settings: dict | None = None,
) -> DataFrame:
    """Train an ``svm``, ``gbt``, ``knn`` or ``forest`` on 80% of the traffic and test on the rest.

    ``settings`` overrides the default hyperparameters, e.g. ``{"n_trees": 50}``. Saves the
    ``model`` and publishes the test set ``predictions``. Returns every row with its split and
    label; only test rows have a prediction.
    """
    if kind not in LEARNERS:
        raise ValueError(f"The kind of model must be one of {list(LEARNERS)}: {kind!r}")
    learner = configured(LEARNERS[kind], settings)
    split = hold_out(read_table(spark, traffic), "row_id")
    return _save_and_test(learner.fit(TrainingSet.from_split(split)), split, output)


def train_network(
    spark: SparkSession, traffic: str, output: str, settings: dict | None = None
) -> DataFrame:
    """Train the network as in ``train_regressor``, with a validation set for early stopping."""
    split = hold_out(
        read_table(spark, traffic), "row_id", validation_share=HELD_OUT_FRACTION
    )
    model, _ = _fit_network(split, settings)
    return _save_and_test(model, split, output)


def trace_network_training(
    spark: SparkSession, traffic: str, output: str, settings: dict | None = None
) -> DataFrame:
    """Train the network on the first 80% of the traffic, validating on the rest.

    Saves the best epoch's ``model`` and returns the learning curve.
    """
    split = hold_out_tail(read_table(spark, traffic), "row_id")
    model, history = _fit_network(split, settings)
    save_model(spark, model, f"{output}/model")
    best_epoch = min(history, key=lambda epoch: epoch.val_loss)
    return create_summary_df(
        spark,
        [
            (epoch_no, *split.sizes.values(), *epoch, epoch is best_epoch)
            for epoch_no, epoch in enumerate(history, 1)
        ],
        "epoch int, n_train bigint, n_validation bigint, loss double, mae double, "
        "val_loss double, val_mae double, is_best boolean",
    )


def report_test_errors(predictions_df: DataFrame) -> None:
    """Log the MSE and MAE of ``predicted`` against ``actual``."""
    metrics = regression_metrics(predictions_df).first()
    log.info(
        "On %d test rows: MSE %.2f, MAE %.2f", metrics.n_rows, metrics.mse, metrics.mae
    )


def bandwidth_forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train a random forest of 100 trees of unlimited depth and score the test set."""
    return _train_from_folder(spark, folder, "forest")


def bandwidth_boosted_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train 200 gradient-boosted trees of depth 3 and score the test set."""
    return _train_from_folder(spark, folder, "gbt")


def bandwidth_svr_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train a support vector regressor with an RBF kernel and score the test set."""
    return _train_from_folder(spark, folder, "svm")


def bandwidth_knn_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test row as the mean label of its five nearest training neighbours."""
    return _train_from_folder(spark, folder, "knn")


def bandwidth_network_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train a neural network and score the test set with the best epoch's weights."""
    return train_network(
        spark, get_table_path(folder, "traffic"), scratch_folder(spark, "network")
    )


def network_early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network's training and validation errors per epoch, up to early stopping."""
    output = scratch_folder(spark, "learning-curve")
    return trace_network_training(
        spark, get_table_path(folder, "traffic"), output
    ).drop("mae")


def _train_from_folder(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return train_regressor(
        spark, get_table_path(folder, "traffic"), scratch_folder(spark, kind), kind
    )


def _fit_network(
    split: Split, settings: dict | None
) -> tuple[Regressor, list[RegressorEpoch]]:
    training_set = TrainingSet.from_split(split)
    validation_set = TrainingSet.from_split(split, "validation", training_set.encoder)
    return configured(NeuralRegression(), settings).fit(training_set, validation_set)


def _save_and_test(model: Regressor, split: Split, output: str) -> DataFrame:
    spark = split.rows.sparkSession
    base_exprs = (split.key, "split", f"{ACTUAL} AS actual")

    def evaluate() -> DataFrame:
        scored_df = model.predict(split.part("test"), split.key)
        published_df = publish(
            scored_df.selectExpr(*base_exprs, "predicted"), f"{output}/predictions"
        )
        report_test_errors(published_df)
        return published_df

    test_df, _ = run_concurrently(
        spark, evaluate, lambda: save_model(spark, model, f"{output}/model")
    )
    non_test_df = split.rows.filter("split != 'test'").selectExpr(*base_exprs)
    return test_df.unionByName(non_test_df, allowMissingColumns=True)
