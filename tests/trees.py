"""Reference regression tree and synthetic training data for testing the distributed learners."""

import numpy as np

from phaseband.models.fitted import TrainingSet
from phaseband.models.predictors import dense_inputs
from phaseband.operators.encoding import Categories, InputEncoder
from phaseband.operators.scaling import Scaler
from phaseband.sources.schemas import APPLICATION, MEASURES
from tests.support import make_df, to_sorted_tuples

# Use identity scaling so that expected values can be computed from the raw measures.
ENCODER = InputEncoder(
    Scaler(list(MEASURES), [0.0] * 3, [1.0] * 3), Categories(APPLICATION, list("abc"))
)


class Sample:
    """Synthetic dataset whose label depends on two measures and one application category."""

    def __init__(
        self, n_rows: int, n_values: int = 12, n_equal: int = 0, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        measures = rng.integers(0, n_values, (n_rows, 3)) * 4 / n_values - 2
        self.categories = rng.integers(0, 3, n_rows)
        measures[:n_equal], self.categories[:n_equal] = 0.0, 1
        self.inputs = dense_inputs(measures, self.categories, ENCODER.n_inputs)
        signal = (
            3 * measures[:, 2]
            + measures[:, 0] * measures[:, 2]
            + 2 * (self.categories == 2)
        )
        self.labels = signal + rng.normal(0, 0.3, n_rows)

    def traffic(self, spark):
        rows = zip(self.categories, self.inputs, self.labels, strict=True)
        return make_df(
            spark,
            [
                (row_id, None, "abc"[c], *x[:3], y)
                for row_id, (c, x, y) in enumerate(rows)
            ],
            "traffic",
        ).coalesce(2)

    def training_set(self, spark, keep=()) -> TrainingSet:
        return TrainingSet.of(
            self.traffic(spark), "row_id", len(self.labels), ENCODER, keep
        )

    def predicted_by(self, spark, model) -> np.ndarray:
        predictions_df = model.predict(self.traffic(spark), "row_id").select(
            "row_id", "predicted"
        )
        return np.array(
            [predicted for _, predicted in to_sorted_tuples(predictions_df)]
        )


def fit_tree(inputs, labels, weights, max_depth, min_split=2, min_leaf=1):
    """Fit a weighted regression tree recursively.

    Return the fitted value per row (NaN for zero-weight rows) and the total reduction in squared
    error per feature.
    """
    fitted = np.full(len(labels), np.nan)
    gains = np.zeros(inputs.shape[1])

    def squared_error(rows):
        return (
            weights[rows]
            @ (labels[rows] - np.average(labels[rows], weights=weights[rows])) ** 2
        )

    def fit_node(rows, depth):
        fitted[rows] = np.average(labels[rows], weights=weights[rows])
        if depth >= max_depth or len(rows) < min_split:
            return
        candidate_splits = [
            (squared_error(rows[left]) + squared_error(rows[~left]), feature_idx, left)
            for feature_idx, column in enumerate(inputs[rows].T)
            for left in (column <= threshold for threshold in np.unique(column))
            if min(left.sum(), (~left).sum()) >= min_leaf
        ]
        if candidate_splits:
            split_error, feature_idx, left = min(
                candidate_splits, key=lambda split: split[0]
            )
            gains[feature_idx] += squared_error(rows) - split_error
            fit_node(rows[left], depth + 1)
            fit_node(rows[~left], depth + 1)

    fit_node(np.flatnonzero(weights), 0)
    return fitted, gains
