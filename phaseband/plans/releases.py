"""Release newly trained models alongside, or in place of, the deployed models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaseband.models.boosting import GradientBoosting
from phaseband.models.deployed import load_deployed_regressors
from phaseband.models.fitted import TrainingSet
from phaseband.models.neural import NeuralRegression
from phaseband.models.release import write_release
from phaseband.models.saving import Regressor, load_model
from phaseband.models.settings import all_configured
from phaseband.operators.encoding import InputEncoder
from phaseband.operators.splits import hold_out, hold_out_tail
from phaseband.operators.traffic import deduplicate_requests
from phaseband.plans.traffic.evaluation import evaluate_models
from phaseband.plans.traffic.scoring import predictions_by_model
from phaseband.plans.traffic.selection import TUNED_FOREST
from phaseband.plans.traffic.training import LEARNERS
from phaseband.session import run_concurrently
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.tables import load, read_table, get_table_path
from phaseband.workspace import scratch_folder

CHALLENGER = "gbt_retrained"

RETRAIN_LEARNERS = {
    "svm_new": LEARNERS["svm"],
    "gbt_new": LEARNERS["gbt"],
    "knn_new": LEARNERS["knn"],
    "forest_new": TUNED_FOREST,
    "network_new": NeuralRegression(),
}


def release_model(
    spark: SparkSession, model: str, name: str, models: str, output: str
) -> DataFrame:
    """Write a release containing the models in ``models`` plus a saved model under ``name``.

    ``output`` can then be passed to any job that takes a model folder.
    """
    write_release(spark, {name: load_model(spark, model)}, models, output)
    return _list_models(spark, output)


def retrain_models(
    spark: SparkSession,
    traffic: str,
    models: str,
    output: str,
    names: Sequence[str] = tuple(RETRAIN_LEARNERS),
    settings: dict | None = None,
) -> DataFrame:
    """Train bandwidth models on all traffic and release them alongside those in ``models``.

    ``names`` selects from ``svm_new``, ``gbt_new``, ``knn_new``, ``forest_new`` and
    ``network_new``, and ``settings`` overrides hyperparameters by model name. The neural network
    holds out the last 20% of rows for early stopping. A rerun overwrites the same models.
    Returns a listing of the models in ``output``.
    """
    estimators = all_configured(
        {name: RETRAIN_LEARNERS[name] for name in names}, settings
    )
    traffic_df = read_table(spark, traffic, SCHEMAS["traffic"])
    encoder = InputEncoder.fit(traffic_df).portable()
    training_set = TrainingSet.of(traffic_df, "row_id", traffic_df.count(), encoder)

    def train_model(name: str) -> Regressor:
        if not isinstance(estimators[name], NeuralRegression):
            return estimators[name].fit(training_set)
        split = hold_out_tail(traffic_df, "row_id")
        subsets = (
            TrainingSet.from_split(split, part, encoder)
            for part in ("train", "validation")
        )
        return estimators[name].fit(*subsets)[0]

    fitted_models = run_concurrently(
        spark, *(partial(train_model, name) for name in estimators)
    )
    write_release(
        spark, dict(zip(estimators, fitted_models, strict=True)), models, output
    )
    return _list_models(spark, output)


def model_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release five new models and score each request using only the released model tables."""
    output = scratch_folder(spark, "release")
    models_df = retrain_models(spark, get_table_path(folder, "traffic"), folder, output)
    requests_df = deduplicate_requests(load(spark, folder, "traffic_requests"))
    released_models = load_deployed_regressors(spark, output, list(RETRAIN_LEARNERS))
    scored_df = predictions_by_model(
        requests_df, released_models, ["request_id"], key="request_id"
    )
    model_order_df = F.broadcast(
        models_df.filter(models_df["model_name"].isin(*RETRAIN_LEARNERS))
    )
    return scored_df.join(model_order_df, "model_name").select(
        "request_id", "model_name", "model_order", "predicted"
    )


def bandwidth_challenger_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a retrained gradient boosting model with the deployed models on held-out traffic.

    Ties are resolved in favour of a deployed model.
    """
    split = hold_out(load(spark, folder, "traffic"), "row_id")
    training_set = TrainingSet.from_split(split)
    models = {
        **load_deployed_regressors(spark, folder),
        CHALLENGER: GradientBoosting().fit(training_set),
    }
    return evaluate_models(split.part("test"), models)


def _list_models(spark: SparkSession, models: str) -> DataFrame:
    return load(spark, models, "saved_models").select(
        "model_name", "model_order", "task", "kind"
    )
