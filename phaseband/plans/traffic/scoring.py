"""Batch bandwidth predictions from the deployed models, and the tables used to chart them."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.numbers import (
    finite_or_null,
    format_shortest_decimal,
    two_decimals,
)
from phaseband.functions.times import parse_time_of_day
from phaseband.models.deployed import load_deployed_regressor, load_deployed_regressors
from phaseband.models.fitted import CompactRegressor
from phaseband.models.saving import Regressor, load_model
from phaseband.operators.aggregates import unpivot, summarize
from phaseband.operators.ordering import RowOrder
from phaseband.operators.sizing import repartition_if_small
from phaseband.operators.traffic import ACTUAL, deduplicate_requests
from phaseband.session import run_concurrently
from phaseband.sources.schemas import BANDWIDTHS, SCHEMAS
from phaseband.sources.tables import load, publish, read_table, get_table_path
from phaseband.workspace import scratch_folder

log = logging.getLogger(__name__)

TIMELINE_MODELS = ("svm", "gbt", "knn", "forest")
SERVING_MODELS = (*TIMELINE_MODELS, "network")
N_SAMPLES_SHOWN = 10


def with_predictions(
    df: DataFrame, key: str, models: Mapping[str, Regressor]
) -> DataFrame:
    """Add a prediction column named after each model. ``key`` must be a unique bigint column.

    Models small enough to ship to tasks score each batch in a single round trip to the Python
    worker. Predictions from table-backed models are joined on ``key``.
    """
    compact_models = {
        name: model
        for name, model in models.items()
        if isinstance(model, CompactRegressor)
    }
    scored_df = repartition_if_small(df).select(
        "*", *(compact_models[name].prediction().alias(name) for name in compact_models)
    )
    table_model_names = [name for name in models if name not in compact_models]
    prediction_dfs = run_concurrently(
        df.sparkSession,
        *(partial(models[name].predict, df, key) for name in table_model_names),
    )
    for name, prediction_df in zip(table_model_names, prediction_dfs, strict=True):
        scored_df = scored_df.join(
            prediction_df.select(key, prediction_df["predicted"].alias(name)), key
        )
    return scored_df


def predictions_by_model(
    df: DataFrame,
    models: Mapping[str, Regressor],
    keep: Sequence[str],
    key: str = "row_id",
) -> DataFrame:
    """Return the ``keep`` expressions, ``model_name`` and ``predicted`` per input row and model."""
    prediction_cols = {name: f"_predicted_{index}" for index, name in enumerate(models)}
    scored_df = with_predictions(
        df, key, {prediction_cols[name]: model for name, model in models.items()}
    )
    return unpivot(scored_df, keep, prediction_cols, "model_name", "predicted")


def predict_requests(
    spark: SparkSession, requests: str, models: str, output: str
) -> DataFrame:
    """Score each request with the five deployed models stored in the ``models`` directory.

    Publishes one column per model to ``output``; a rerun overwrites the table.
    """
    regressors = load_deployed_regressors(spark, models, SERVING_MODELS)
    requests_df = deduplicate_requests(
        read_table(spark, requests, SCHEMAS["traffic_requests"])
    )
    scored_df = with_predictions(requests_df, "request_id", regressors)
    return publish(scored_df.select("request_id", *regressors), output)


def bandwidth_batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with every deployed bandwidth model."""
    output = scratch_folder(spark, "predictions")
    return predict_requests(
        spark, get_table_path(folder, "traffic_requests"), folder, output
    )


def predict_with_saved_model(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Score each request with a model saved by a training job and publish the predictions."""
    requests_df = deduplicate_requests(
        read_table(spark, requests, SCHEMAS["traffic_requests"])
    )
    scored_df = load_model(spark, model).predict(requests_df, "request_id")
    return publish(scored_df.select("request_id", "predicted"), output)


def write_timeline(
    spark: SparkSession, traffic: str, models: str, output: str
) -> DataFrame:
    """Publish required and allocated bandwidth with four models' predictions, by time of day.

    The table is partitioned by ``model_name``, so filtering on a model prunes the other partitions.
    """
    traffic_df = read_table(spark, traffic, SCHEMAS["traffic"])
    time_expr = parse_time_of_day("time_of_day")
    bandwidth_exprs = (f"{finite_or_null(name)} AS {name}" for name in BANDWIDTHS)
    timeline_df = predictions_by_model(
        traffic_df.selectExpr("* EXCEPT (time_of_day)", f"{time_expr} AS time_of_day"),
        load_deployed_regressors(spark, models, TIMELINE_MODELS),
        keep=["row_id", "time_of_day", *bandwidth_exprs],
    ).select("row_id", "model_name", "time_of_day", *BANDWIDTHS, "predicted")
    published_df, n_invalid_times = run_concurrently(
        spark,
        lambda: publish(timeline_df, output, partition_by=["model_name"]),
        traffic_df.filter(f"{time_expr} IS NULL").count,
    )
    log.info("%d rows have no readable time of day.", n_invalid_times)
    return published_df


def bandwidth_prediction_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return required, allocated and predicted bandwidth per traffic row and timeline model."""
    return write_timeline(
        spark,
        get_table_path(folder, "traffic"),
        folder,
        scratch_folder(spark, "timeline"),
    )


def bandwidth_by_minute(
    spark: SparkSession, folder: str, model: str = "gbt"
) -> DataFrame:
    """Aggregate the timeline by minute of day, so it can be charted regardless of input size."""
    minute_expr = f"left({parse_time_of_day('time_of_day')}, 5) AS minute_of_day"
    traffic_df = repartition_if_small(load(spark, folder, "traffic")).selectExpr(
        "*", minute_expr
    )
    valid_df = traffic_df.filter("minute_of_day IS NOT NULL")
    return summarize(
        load_deployed_regressor(spark, folder, model).predict(valid_df, "row_id"),
        by=["minute_of_day"],
        n_rows="count(*)",
        mean_required=f"avg({finite_or_null('required_bandwidth')})",
        mean_allocated=f"avg({finite_or_null('allocated_bandwidth')})",
        mean_predicted="avg(predicted)",
    )


def actual_vs_predicted(
    spark: SparkSession, folder: str, model: str = "svm"
) -> DataFrame:
    """Compare a deployed model's predictions with the actual allocations, by sample index."""
    regressor, row_order = run_concurrently(
        spark,
        lambda: load_deployed_regressor(spark, folder, model),
        lambda: RowOrder.by(load(spark, folder, "traffic"), "row_id"),
    )
    return regressor.predict(
        repartition_if_small(row_order.indexed("sample_index")), "row_id"
    ).selectExpr(
        "row_id",
        "sample_index",
        f"{ACTUAL} AS actual",
        "predicted",
        f"{ACTUAL} - predicted AS residual",
    )


def sample_predictions(
    spark: SparkSession, folder: str, model: str = "network"
) -> DataFrame:
    """Format the first ten actual and predicted bandwidths as report lines for a spot check."""
    sample_df = load(spark, folder, "traffic").orderBy("row_id").limit(N_SAMPLES_SHOWN)
    indexed_df = sample_df.selectExpr(
        "*", "row_number() OVER (ORDER BY row_id) - 1L AS sample_index"
    )
    scored_df = load_deployed_regressor(spark, folder, model).predict(
        indexed_df, "row_id"
    )
    actual_expr = format_shortest_decimal(ACTUAL)
    predicted_expr = two_decimals("predicted")
    report_expr = (
        f"concat('Actual: ', {actual_expr}, ', Predicted: ', {predicted_expr})"
    )
    return scored_df.selectExpr(
        "sample_index",
        "row_id",
        f"{ACTUAL} AS actual",
        "predicted",
        f"{report_expr} AS report",
    )
