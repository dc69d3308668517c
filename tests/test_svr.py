"""Test distributed support vector regression against an exact solver of the dual problem."""

import tracemalloc

import numpy as np
import pyarrow as pa

from phaseband.models import svr
from phaseband.models.predictors import gaussian_kernel
from phaseband.models.svr import SupportVectorRegression
from phaseband.operators.arrow import to_array_column
from tests.trees import Sample


def fit_reference_svr(inputs, labels, cost, gamma, epsilon):
    """Fit SVR by dual coordinate descent. A large kernel constant approximates the intercept."""
    kernel = np.exp(-gamma * np.square(inputs[:, None] - inputs).sum(axis=2)) + 30
    coefficients = np.zeros(len(labels))
    predictions = np.zeros(len(labels))
    for i in np.random.default_rng(0).integers(0, len(labels), 300_000):
        partial_residual = labels[i] - predictions[i] + kernel[i, i] * coefficients[i]
        magnitude = min(max(abs(partial_residual) - epsilon, 0) / kernel[i, i], cost)
        delta = np.copysign(magnitude, partial_residual) - coefficients[i]
        coefficients[i] += delta
        predictions += delta * kernel[i]
    return predictions


def test_fit_matches_exact_solver_when_all_rows_are_landmarks(spark):
    sample = Sample(80)
    estimator = SupportVectorRegression(cost=5, tolerance=1e-5)
    predictions = sample.predicted_by(spark, estimator.fit(sample.training_set(spark)))
    assert (
        np.abs(
            predictions - fit_reference_svr(sample.inputs, sample.labels, 5, 0.1, 0.1)
        ).max()
        < 0.05
    )


def test_fit_is_robust_to_label_outliers(spark):
    sample = Sample(3_000, n_equal=1_000)
    held_out = Sample(300, seed=1)
    sample.labels[::25] += 500
    predictions = held_out.predicted_by(
        spark, SupportVectorRegression().fit(sample.training_set(spark))
    )
    assert np.mean((predictions - held_out.labels) ** 2) < 0.15


def test_task_accumulates_blocks_without_copying_kernel_matrix():
    sample = Sample(2_500)
    landmarks = sample.inputs[:300]
    whitening = np.eye(300, 20)
    columns = [to_array_column(sample.inputs[:, :3]), sample.categories, sample.labels]
    batch = pa.record_batch(columns, ["measures", "category", "label"])
    tracemalloc.start()
    totals = sum(
        svr._Surrogate(landmarks, whitening, 2.0, 0.1, 0.1).equations(None, [batch])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    kernel = gaussian_kernel(sample.inputs, landmarks[:20], 0.1)
    features = np.column_stack([kernel, np.ones(2_500)])
    expected = [
        *(2 * features.T @ features).ravel(),
        *(2 * sample.labels @ features),
        0,
    ]
    assert np.allclose(totals, expected)
    assert peak_bytes < 1.5 * svr.BLOCK_ROWS * 300 * 8
