"""Gain-based feature importances for tree ensembles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phaseband.functions.literals import array_literal
from phaseband.models.predictors import TreeEnsemble, dense_inputs
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import slice_batches, to_matrix, vector

BLOCK_ROWS = 512

# Squared error reduction, computed from the row counts and label sums on both sides of a split.
# Means that differ only by rounding error are treated as equal.
_LEFT, _RIGHT = (
    f"try_divide({side}_total, {side}_n_rows)" for side in ("left", "right")
)
SPLIT_GAIN = f"""if(abs({_LEFT} - {_RIGHT}) > 1e-10 * abs({_LEFT}),
    pow({_LEFT} - {_RIGHT}, 2) * left_n_rows * try_divide(right_n_rows, left_n_rows + right_n_rows),
    0D)"""


def compute_feature_importances(
    splits_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute ``n_splits`` and ``importance`` for each feature from the per-split ``gain``.

    Importance is the feature's share of each tree's total gain, averaged over trees with any gain.
    """
    tree_gains_df = summarize(
        splits_df, ["tree", "input_no"], n_splits="count(*)", gain="sum(gain)"
    )
    shares_df = tree_gains_df.selectExpr(
        "input_no AS feature_no",
        "n_splits",
        "try_divide(gain, sum(gain) OVER (PARTITION BY tree)) AS share",
    )
    defaults_df = splits_df.sparkSession.range(0, len(feature_names), 1, 1).selectExpr(
        "int(id)", "0L", "0D"
    )
    totals_df = summarize(
        shares_df.union(defaults_df),
        ["feature_no"],
        n_splits="sum(n_splits)",
        share="sum(share)",
    )
    return totals_df.selectExpr(
        "feature_no",
        f"{array_literal(feature_names, 'string')}[feature_no] AS feature",
        "n_splits",
        "coalesce(try_divide(share, sum(share) OVER ()), 0D) AS importance",
    )


def split_gains(trees: TreeEnsemble, n_inputs: int, rows: DataFrame) -> DataFrame:
    """Return each split's ``tree``, ``input_no`` and ``gain`` on encoded rows with a ``label``.

    The input is not shuffled. Each task runs its rows through the trees and emits one row of
    partial sums per split.
    """
    split_nodes = np.flatnonzero(trees.input_nos >= 0)
    stat_cols = [
        f"{side}_{name}" for name in ("n_rows", "total") for side in ("left", "right")
    ]

    def sum_split_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(trees.values)))
        for block in slice_batches(batches, BLOCK_ROWS):
            inputs = dense_inputs(
                to_matrix(block["measures"]), vector(block["category"]), n_inputs
            )
            leaves = trees.leaves(inputs).ravel()
            np.add.at(sums[0], leaves, 1.0)
            np.add.at(sums[1], leaves, vector(block["label"]).repeat(len(trees.roots)))
        for level in reversed(trees.levels):
            sums[:, level] = sums[:, trees.children[level]].sum(axis=2)
        tree_ids = np.searchsorted(trees.roots, split_nodes, side="right")
        child_stats = sums[:, trees.children[split_nodes].T].reshape(4, -1)
        columns = [
            split_nodes,
            tree_ids,
            trees.input_nos[split_nodes].astype(np.int32),
            *child_stats,
        ]
        yield pa.record_batch(columns, ["node", "tree", "input_no", *stat_cols])

    defaults_df = rows.sparkSession.createDataFrame(
        pa.Table.from_batches(sum_split_stats(iter(())))
    )
    partial_sums_df = rows.mapInArrow(sum_split_stats, defaults_df.schema).union(
        defaults_df
    )
    agg_exprs = {name: f"sum({name})" for name in stat_cols}
    split_stats_df = summarize(
        partial_sums_df, ["node", "tree", "input_no"], **agg_exprs
    )
    return split_stats_df.selectExpr("tree", "input_no", f"{SPLIT_GAIN} AS gain")
