"""K-nearest-neighbour (KNN) queries against historical traffic measurements."""

from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from phaseband.models.knn import DEFAULT_NEIGHBOURS, average_neighbour_labels
from phaseband.operators.aggregates import create_summary_df
from phaseband.operators.encoding import InputEncoder
from phaseband.operators.neighbours.join import nearest_neighbours
from phaseband.operators.splits import N_FOLDS, contiguous_folds
from phaseband.operators.traffic import ACTUAL, deduplicate_requests
from phaseband.session import run_concurrently
from phaseband.sources.tables import load

NEIGHBOUR_COUNTS = (1, 3, 5, 7, 9)

_MATCH_COLUMNS = (
    "key AS request_id",
    "neighbour_rank",
    "neighbour AS row_id",
    "distance",
)


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find each request's five exact nearest neighbours in historical traffic."""
    return _find_request_neighbours(spark, folder, exact=True).selectExpr(
        *_MATCH_COLUMNS
    )


def knn_join_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate neighbours per request in one pass; may miss some at cell edges."""
    return _find_request_neighbours(spark, folder, exact=False).selectExpr(
        *_MATCH_COLUMNS
    )


def knn_request_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each request's bandwidth as the mean allocation of its five nearest neighbours."""
    neighbours_df = _find_request_neighbours(spark, folder, exact=True)
    return average_neighbour_labels(neighbours_df, [DEFAULT_NEIGHBOURS]).toDF(
        "request_id", "predicted"
    )


def knn_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cross-validated MAE for each ``k`` over three contiguous folds.

    Each fold is joined once with the largest ``k``; smaller values reuse the top-ranked neighbours.
    """
    folds_df = contiguous_folds(load(spark, folder, "traffic"), "row_id")
    maes_by_fold = run_concurrently(
        spark, *(partial(_fold_errors, folds_df, fold) for fold in range(N_FOLDS))
    )
    maes_by_k = dict(
        zip(NEIGHBOUR_COUNTS, zip(*maes_by_fold, strict=True), strict=True)
    )
    best_k = min(maes_by_k, key=lambda k: fmean(maes_by_k[k]))
    return create_summary_df(
        spark,
        [
            (k, fold_maes, fmean(fold_maes), k == best_k)
            for k, fold_maes in maes_by_k.items()
        ],
        "k int, fold_maes array<double>, mean_mae double, is_best boolean",
    )


def _find_neighbours(
    queries_df: DataFrame, key_col: str, history_df: DataFrame, k: int, exact: bool
) -> DataFrame:
    encoder = InputEncoder.fit(history_df)
    examples_df = encoder.encode(history_df, "row_id", f"{ACTUAL} AS label")
    return nearest_neighbours(
        encoder.encode(queries_df, key_col), examples_df, k, exact
    )


def _find_request_neighbours(
    spark: SparkSession, folder: str, exact: bool
) -> DataFrame:
    requests_df = deduplicate_requests(load(spark, folder, "traffic_requests"))
    history_df = load(spark, folder, "traffic")
    return _find_neighbours(
        requests_df, "request_id", history_df, DEFAULT_NEIGHBOURS, exact
    )


def _fold_errors(folded: DataFrame, fold: int) -> tuple[float, ...]:
    validation_df = folded.filter(f"fold = {fold}")
    train_df = folded.filter(f"fold != {fold}")
    neighbours_df = _find_neighbours(
        validation_df, "row_id", train_df, max(NEIGHBOUR_COUNTS), exact=True
    )
    actuals_df = validation_df.selectExpr("row_id AS key", f"{ACTUAL} AS actual")
    scored_df = average_neighbour_labels(neighbours_df, NEIGHBOUR_COUNTS).join(
        actuals_df, "key"
    )
    maes = scored_df.selectExpr(
        *(f"avg(abs(actual - mean_{k}))" for k in NEIGHBOUR_COUNTS)
    ).first()
    if maes[0] is None:
        raise ValueError(f"There are too few rows to fill {N_FOLDS} folds.")
    return tuple(maes)
