"""Streaming jobs that clean, score and aggregate network traffic."""

from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.arrays import array_of
from phaseband.functions.literals import text
from phaseband.functions.numbers import finite_or_null
from phaseband.models.deployed import load_deployed_regressor
from phaseband.models.fitted import CompactRegressor
from phaseband.operators.aggregates import summarize
from phaseband.operators.cleaning import clean_traffic
from phaseband.operators.copies import deduplicate
from phaseband.operators.scaling import statistics_expr
from phaseband.sources.schemas import MEASURES, SCHEMAS
from phaseband.sources.snapshots import SnapshotTable
from phaseband.sources.tables import get_table_path
from phaseband.streaming.runner import append_to_files, for_each_batch, read_stream
from phaseband.workspace import scratch_folder


def clean_measurements(
    spark: SparkSession, source: str, output: str, follow: bool = False
) -> DataFrame:
    """Append all raw measurements to the typed ``traffic`` table, nulling out invalid values."""
    raw_df = read_stream(spark, source, SCHEMAS["traffic_text"], output)
    return append_to_files(
        clean_traffic(raw_df, keep=["row_id"]), output, "traffic", follow
    )


def stream_traffic_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``traffic_text`` and return the cleaned, typed table."""
    return clean_measurements(
        spark, get_table_path(folder, "traffic_text"), scratch_folder(spark, "cleaning")
    )


def answer_requests(
    spark: SparkSession,
    requests: str,
    models: str,
    output: str,
    model: str = "network",
    follow: bool = False,
) -> DataFrame:
    """Score deduplicated requests with a deployed model and append them to ``predictions``."""
    stream_df = read_stream(spark, requests, SCHEMAS["traffic_requests"], output)
    unique_requests = deduplicate(stream_df.drop("time_of_day"), "request_id")
    regressor = load_deployed_regressor(spark, models, model)
    if not isinstance(regressor, CompactRegressor):
        raise ValueError(
            f"{model} is too large to score a stream; use it in a batch job."
        )
    predictions = regressor.predict(unique_requests).selectExpr(
        "request_id",
        f"{finite_or_null('required_bandwidth')} AS required_bandwidth",
        "predicted",
    )
    return append_to_files(predictions, output, "predictions", follow)


def stream_bandwidth_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``traffic_requests`` and return the deployed network's predictions."""
    output = scratch_folder(spark, "answers")
    return answer_requests(
        spark, get_table_path(folder, "traffic_requests"), folder, output
    )


def track_statistics(
    spark: SparkSession, traffic: str, output: str, follow: bool = False
) -> DataFrame:
    """Maintain the ``statistics`` table: running statistics for z-score and min-max scaling."""
    stream_df = read_stream(spark, traffic, SCHEMAS["traffic"], output)
    finite_df = stream_df.selectExpr(
        *(f"{finite_or_null(name)} AS {name}" for name in MEASURES)
    )
    feature_stats_expr = array_of(
        f"struct({text(name)} AS feature, {statistics_expr(name)})" for name in MEASURES
    )
    statistics = summarize(finite_df, features=feature_stats_expr).selectExpr(
        "inline(features)"
    )
    table = SnapshotTable(spark, f"{output}/statistics")
    for_each_batch(
        statistics,
        lambda batch_df, _: table.replace(batch_df.coalesce(1)),
        output,
        follow,
        mode="complete",
    )
    table.set_aside_unused()
    return table.read(schema=statistics.schema)


def stream_scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``traffic`` and return each measure's count, mean, standard deviation and range."""
    return track_statistics(
        spark, get_table_path(folder, "traffic"), scratch_folder(spark, "statistics")
    )
