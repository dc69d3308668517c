"""Evaluate the deployed bandwidth models on labelled traffic."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.literals import number, text
from phaseband.functions.numbers import rounded_sort_key
from phaseband.models.deployed import load_deployed_regressor, load_deployed_regressors
from phaseband.models.predictors import dense_inputs
from phaseband.models.saving import Regressor
from phaseband.operators.aggregates import mark_best, summarize, top_n_per_group
from phaseband.operators.arrow import slice_batches, to_matrix, vector
from phaseband.operators.metrics import metrics_report, quantiles, rank_models
from phaseband.operators.sizing import repartition_if_small
from phaseband.operators.traffic import (
    ACTUAL,
    REPORTED_APPLICATION,
    deduplicate_requests,
)
from phaseband.plans.traffic.scoring import predictions_by_model
from phaseband.sources.schemas import APPLICATION, SCHEMAS
from phaseband.sources.tables import load, publish, read_table, get_table_path
from phaseband.workspace import scratch_folder

N_WORST = 10
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
STAGED_BLOCK_ROWS = 128


def evaluate_models(
    traffic_df: DataFrame, models: Mapping[str, Regressor]
) -> DataFrame:
    """Compute each model's error metrics on labelled traffic in one pass and flag the best."""
    return rank_models(
        predictions_by_model(traffic_df, models, [f"{ACTUAL} AS actual"]), list(models)
    )


def compare_models(
    spark: SparkSession, traffic: str, models: str, output: str
) -> DataFrame:
    """Publish error metrics for all deployed bandwidth models on one table and flag the best."""
    ranked_df = evaluate_models(
        read_table(spark, traffic, SCHEMAS["traffic"]),
        load_deployed_regressors(spark, models),
    )
    return publish(ranked_df.selectExpr("*", f"{metrics_report()} AS report"), output)


def look_up_model(spark: SparkSession, metrics: str, model: str) -> DataFrame:
    """Return one model's row from a published metrics table, without rescoring."""
    return read_table(spark, metrics).filter(f"model_name = {text(model)}")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Return MSE, MAE, R-squared and a formatted summary for each deployed bandwidth model."""
    return compare_models(
        spark,
        get_table_path(folder, "traffic"),
        folder,
        scratch_folder(spark, "metrics"),
    )


def best_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request using the deployed model with the lowest MSE on historical traffic."""
    models = load_deployed_regressors(spark, folder)
    best_row = (
        evaluate_models(load(spark, folder, "traffic"), models)
        .filter("is_best")
        .first()
    )
    if best_row is None:
        raise ValueError("There is no labelled traffic to choose a model by.")
    requests_df = repartition_if_small(
        deduplicate_requests(load(spark, folder, "traffic_requests"))
    )
    return (
        models[best_row.model_name]
        .predict(requests_df, "request_id")
        .selectExpr(
            "request_id",
            f"{text(best_row.model_name)} AS model_name",
            f"{number(best_row.mse)} AS model_mse",
            "predicted",
        )
    )


def error_by_application(spark: SparkSession, folder: str) -> DataFrame:
    """Compute deployed model error metrics by application and flag the best model for each."""
    models = load_deployed_regressors(spark, folder)
    select_exprs = [f"{REPORTED_APPLICATION} AS {APPLICATION}", f"{ACTUAL} AS actual"]
    scored_df = predictions_by_model(
        load(spark, folder, "traffic"), models, select_exprs
    )
    return rank_models(scored_df, list(models), by=[APPLICATION])


def error_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 absolute error of each deployed model."""
    models = load_deployed_regressors(spark, folder)
    scored_df = predictions_by_model(
        load(spark, folder, "traffic"), models, [f"{ACTUAL} AS actual"]
    )
    return quantiles(
        scored_df, ["model_name"], "abs(actual - predicted)", ERROR_QUANTILES, "n_rows"
    )


def worst_predictions(
    spark: SparkSession, folder: str, model: str = "forest"
) -> DataFrame:
    """Return the ten rows per application with the largest absolute error for a deployed model."""
    scored_df = load_deployed_regressor(spark, folder, model).predict(
        repartition_if_small(load(spark, folder, "traffic")), "row_id"
    )
    errors_df = scored_df.selectExpr(
        f"{REPORTED_APPLICATION} AS {APPLICATION}",
        "row_id",
        f"{ACTUAL} AS actual",
        "predicted",
        f"abs({ACTUAL} - predicted) AS abs_error",
    )
    order_by = f"{rounded_sort_key('abs_error')} DESC, row_id"
    worst_df = top_n_per_group(
        errors_df, [APPLICATION], order_by, N_WORST, "error_rank"
    )
    return worst_df.select(
        APPLICATION, "error_rank", "row_id", "actual", "predicted", "abs_error"
    )


def boosting_stage_errors(
    spark: SparkSession, folder: str, model: str = "gbt"
) -> DataFrame:
    """Compute MSE and MAE at each boosting stage to help choose the number of trees.

    Each tree is traversed once per row, and each task emits one row of partial sums per stage.
    """
    regressor = load_deployed_regressor(spark, folder, model)
    trees = regressor.predictor
    n_inputs = regressor.encoder.n_inputs

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stages = np.arange(1, len(trees.roots) + 1, dtype=np.int32)
        n_rows, squared_sums, abs_sums = np.zeros((3, len(stages)))
        for batch in slice_batches(batches, STAGED_BLOCK_ROWS):
            inputs = dense_inputs(
                to_matrix(batch["measures"]), vector(batch["category"]), n_inputs
            )
            abs_errors = np.abs(trees.stages(inputs) - vector(batch["actual"])[:, None])
            n_rows += len(batch)
            squared_sums += np.square(abs_errors).sum(axis=0)
            abs_sums += abs_errors.sum(axis=0)
        if n_rows.any():
            yield pa.record_batch(
                {
                    "n_trees": stages,
                    "n_rows": n_rows,
                    "squared": squared_sums,
                    "absolute": abs_sums,
                }
            )

    traffic_df = repartition_if_small(load(spark, folder, "traffic"))
    sums_df = regressor.encoder.encode(
        traffic_df, "row_id", f"{ACTUAL} AS actual"
    ).mapInArrow(
        sum_errors, "n_trees int, n_rows double, squared double, absolute double"
    )
    metrics_df = summarize(
        sums_df,
        by=["n_trees"],
        mse="sum(squared) / sum(n_rows)",
        mae="sum(absolute) / sum(n_rows)",
    )
    return mark_best(metrics_df, "mse, n_trees")
