"""Train and save candidate bandwidth models, and report on saved models without retraining."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaseband.functions.numbers import finite_or_null
from phaseband.functions.times import parse_time_of_day
from phaseband.models.deployed import load_deployed_regressor
from phaseband.models.fitted import CompactRegressor, TrainingSet
from phaseband.models.forest.regression import ForestRegressor
from phaseband.models.importance import compute_feature_importances, split_gains
from phaseband.models.predictors import TreeEnsemble
from phaseband.models.saving import load_model, save_model
from phaseband.models.settings import all_configured
from phaseband.operators.metrics import metrics_report, rank_models
from phaseband.operators.sizing import repartition_if_small
from phaseband.operators.splits import hold_out
from phaseband.operators.traffic import ACTUAL
from phaseband.plans.traffic.scoring import predictions_by_model
from phaseband.plans.traffic.selection import CONTENDERS
from phaseband.session import run_concurrently
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.tables import publish, read_table, get_table_path
from phaseband.workspace import scratch_folder


def train_compared_models(
    spark: SparkSession, traffic: str, output: str, settings: dict | None = None
) -> DataFrame:
    """Train ``svm``, ``gbt``, ``knn`` and ``forest`` on 80% of the traffic.

    ``settings`` overrides hyperparameters by model name, e.g. ``{"forest": {"n_trees": 50}}``.
    Saves each model to ``models/<name>``, then publishes the test set as ``held_out`` and
    returns it.
    """
    estimators = all_configured(CONTENDERS, settings)
    split = hold_out(read_table(spark, traffic, SCHEMAS["traffic"]), "row_id")
    training_set = TrainingSet.from_split(split)

    def train_and_save(name: str) -> None:
        save_model(spark, estimators[name].fit(training_set), f"{output}/models/{name}")

    run_concurrently(spark, *(partial(train_and_save, name) for name in estimators))
    return publish(split.part("test").drop("split"), f"{output}/held_out")


def report_saved_models(
    spark: SparkSession,
    traffic: str,
    models: str,
    output: str,
    names: Sequence[str] = tuple(CONTENDERS),
) -> DataFrame:
    """Score labelled traffic with the named models saved in ``models``, without retraining.

    Publishes ``timeline``, partitioned by model, and ``metrics``, which ``look_up_model`` reads.
    Returns the timeline joined with each model's error metrics.
    """
    traffic_df = read_table(spark, traffic, SCHEMAS["traffic"])
    timeline_exprs = [
        "row_id",
        f"{parse_time_of_day('time_of_day')} AS time_of_day",
        f"{finite_or_null('required_bandwidth')} AS required_bandwidth",
        f"{ACTUAL} AS actual",
    ]
    saved_models = {name: load_model(spark, f"{models}/{name}") for name in names}
    timeline_df = publish(
        predictions_by_model(traffic_df, saved_models, timeline_exprs),
        f"{output}/timeline",
        ["model_name"],
    )
    ranked_df = rank_models(timeline_df, names).selectExpr(
        "*", f"{metrics_report()} AS report"
    )
    # The metrics table has one row per model, so it is small enough to broadcast.
    metrics_df = publish(ranked_df, f"{output}/metrics").select(
        "model_name", "mse", "mae", "is_best"
    )
    return timeline_df.join(F.broadcast(metrics_df), "model_name").selectExpr(
        "row_id", "* EXCEPT (row_id)"
    )


def trained_model_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload four models, and return their test set timeline and error metrics."""
    output = scratch_folder(spark, "dashboard")
    train_compared_models(spark, get_table_path(folder, "traffic"), output)
    return report_saved_models(spark, f"{output}/held_out", f"{output}/models", output)


def explain_forest(
    spark: SparkSession, traffic: str, model: str, name: str | None = None
) -> DataFrame:
    """Compute a saved forest's feature importances on labelled traffic, without retraining.

    ``model`` is the path of a forest saved by a training job or, if ``name`` is given, a folder of
    deployed models. A feature's importance is its share of each tree's reduction in squared error
    on these rows, averaged over the trees with a nonzero reduction.
    """
    forest = (
        load_deployed_regressor(spark, model, name)
        if name
        else load_model(spark, model)
    )
    traffic_df = read_table(spark, traffic, SCHEMAS["traffic"])
    match forest:
        case ForestRegressor(encoder=encoder):
            compute_gains = forest.split_gains
        case CompactRegressor(encoder, TreeEnsemble() as trees):
            compute_gains = partial(split_gains, trees, encoder.n_inputs)
        case _:
            raise ValueError(f"{name or model} is not made of trees.")
    encoded_df = encoder.encode(
        repartition_if_small(traffic_df), "row_id", f"{ACTUAL} AS label"
    )
    return compute_feature_importances(compute_gains(encoded_df), encoder.names())


def saved_forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deployed forest's split counts and feature importances on the traffic table."""
    return explain_forest(spark, get_table_path(folder, "traffic"), folder, "forest")
