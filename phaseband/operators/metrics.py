"""Regression and classification metrics, computed with map-side partial aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from phaseband.functions.literals import array_literal, number
from phaseband.functions.numbers import two_decimals
from phaseband.operators.aggregates import mark_best, summarize

# Probabilities are clipped to [epsilon, 1 - epsilon] when computing cross-entropy.
PROBABILITY_EPSILON = 1e-7

# A quantile's relative rank error is at most 1 / SKETCH_ACCURACY + 0.5 / SKETCH_QUANTILE_POINTS.
SKETCH_ACCURACY = 2_000
SKETCH_QUANTILE_POINTS = 500
SKETCH_BUCKETS = 256


def regression_metrics(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``mae`` and ``r2`` of ``predicted`` against ``actual``.

    With constant labels, R² is 1 for a perfect fit and 0 otherwise.
    """
    stats_df = summarize(
        predictions_df.selectExpr(*by, "actual", "actual - predicted AS error"),
        by=by,
        n_rows="count(*)",
        mse="avg(error * error)",
        mae="avg(abs(error))",
        variance="if(min(actual) = max(actual), 0D, var_pop(actual))",
    )
    r2_expr = "if(variance > 0, 1 - mse / variance, double(mse = 0)) AS r2"
    return stats_df.selectExpr(*by, "n_rows", "mse", "mae", r2_expr)


def rank_models(
    predictions_df: DataFrame, model_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics per ``model_name`` and flag the lowest MSE in each group as ``is_best``.

    Ties are broken by the order of ``model_names``.
    """
    order_by = f"mse NULLS LAST, array_position({array_literal(model_names, 'string')}, model_name)"
    return mark_best(
        regression_metrics(predictions_df, [*by, "model_name"]), order_by, by
    )


def metrics_report() -> str:
    """Return a SQL expression that formats ``mse``, ``mae`` and ``r2`` as one readable line."""
    mse, mae, r2 = map(two_decimals, ("mse", "mae", "r2"))
    return f"concat('MSE: ', {mse}, ', MAE: ', {mae}, ', R²: ', {r2})"


def classifier_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy and cross-entropy from ``label``, ``predicted`` and ``probabilities``.

    Rows with missing probabilities or an invalid class label are counted as skipped.
    """
    low = number(PROBABILITY_EPSILON)
    high = number(1 - PROBABILITY_EPSILON)
    clipped_expr = (
        f"CASE WHEN p < {low} THEN {low} WHEN p > {high} THEN {high} ELSE p END"
    )
    return summarize(
        predictions_df.selectExpr(
            "label = predicted AS is_right", "get(probabilities, label) AS p"
        ),
        n_samples="count(p)",
        n_skipped="count(*) - count(p)",
        accuracy="avg(if(p IS NULL, NULL, double(is_right)))",
        cross_entropy=f"avg(-ln({clipped_expr}))",
    )


def confusion_matrix(predictions_df: DataFrame, n_classes: int) -> DataFrame:
    """Count every (``label``, ``predicted``) pair, with its share of the row and column totals."""
    class_pairs_df = predictions_df.sparkSession.range(
        0, n_classes**2, 1, 1
    ).selectExpr(
        f"int(id div {n_classes}) AS label",
        f"int(id % {n_classes}) AS predicted",
        "0 AS weight",
    )
    weighted_df = predictions_df.selectExpr(
        "label", "predicted", "1 AS weight"
    ).unionByName(class_pairs_df)
    return summarize(
        weighted_df, by=["label", "predicted"], n_samples="sum(weight)"
    ).selectExpr(
        "*",
        *(
            f"try_divide(n_samples, sum(n_samples) OVER (PARTITION BY {axis})) AS share_of_{axis}"
            for axis in ("label", "predicted")
        ),
    )


def quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_expr: str,
    levels: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Compute the named approximate quantiles per group, with an exact count in ``count_col``.

    With few groups, one task would have to merge a sketch from every input task. To avoid this,
    sketches are first merged in salted buckets, and each bucket emits evenly spaced quantile
    points weighted by its row count.
    """
    grid_expr = array_literal(
        [(i + 0.5) / SKETCH_QUANTILE_POINTS for i in range(SKETCH_QUANTILE_POINTS)],
        "double",
    )
    salted_df = df.filter(f"{value_expr} IS NOT NULL").selectExpr(
        *by,
        f"{value_expr} AS value",
        f"spark_partition_id() % {SKETCH_BUCKETS} AS slice",
    )
    sketches_df = summarize(
        salted_df,
        by=[*by, "slice"],
        weight="count(*)",
        marks=f"percentile_approx(value, {grid_expr}, {SKETCH_ACCURACY})",
    )
    partition_clause = f"PARTITION BY {', '.join(by)}"
    cdf_df = sketches_df.selectExpr(*by, "weight", "explode(marks) AS mark").selectExpr(
        "*",
        f"sum(weight) OVER ({partition_clause} ORDER BY mark) / sum(weight) OVER ({partition_clause}) AS share",
    )
    quantile_exprs = {
        name: f"min(if(share >= {level}, mark, NULL))" for name, level in levels.items()
    }
    return summarize(
        cdf_df,
        by=by,
        **{count_col: f"sum(weight) div {SKETCH_QUANTILE_POINTS}"},
        **quantile_exprs,
    )
