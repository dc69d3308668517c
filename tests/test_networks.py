"""Tests for gradients, the optimiser, early stopping and the models' numerical helpers."""

import math
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from phaseband.models import neural
from phaseband.models.adam import Adam, backpropagate
from phaseband.models.predictors import (
    KnnPredictor,
    KernelMachine,
    Network,
    apply_in_blocks,
    normal_cdf,
)
from phaseband.models.saving import load_model, save_model
from tests.trees import Sample

SMALL_NETWORK_SETTINGS = neural.NetworkSettings(
    hidden=(16, 8), activation="gelu", dropout=0.1, learning_rate=0.02
)


def make_network_and_batch(activations, n_outputs):
    rng = np.random.default_rng(0)
    network = Network(
        [3, 5, 4, n_outputs], activations, rng.normal(0, 0.5, 44 + 5 * n_outputs)
    )
    batch = (
        rng.normal(size=(7, 3)),
        rng.integers(0, 3, 7) * 1.0,
        rng.integers(0, 2, (7, 5)) * 2.0,
    )
    return network, batch


def compute_loss_and_gradient(network, batch):
    gradient = replace(network, parameters=np.zeros_like(network.parameters))
    return backpropagate(network, *batch, into=gradient).loss, gradient.parameters


def test_normal_cdf_is_accurate():
    points = np.concatenate([np.linspace(-12, 12, 20_001), [-1e300, 1e300]])
    expected = [math.erfc(-point / math.sqrt(2)) / 2 for point in points]
    assert np.abs(normal_cdf(points) - expected).max() < 1e-12


@pytest.mark.parametrize(
    ("activations", "n_outputs"),
    [
        (["gelu", "gelu", "linear"], 1),
        (["relu", "relu", "softmax"], 3),
    ],
)
def test_gradients_match_finite_differences(activations, n_outputs):
    network, batch = make_network_and_batch(activations, n_outputs)

    def loss_at(delta):
        return compute_loss_and_gradient(
            replace(network, parameters=network.parameters + delta), batch
        )[0]

    numeric_grad = np.array(
        [
            (loss_at(delta) - loss_at(-delta)) / 2e-6
            for delta in 1e-6 * np.eye(len(network.parameters))
        ]
    )
    assert np.linalg.norm(
        compute_loss_and_gradient(network, batch)[1] - numeric_grad
    ) < 1e-6 * np.linalg.norm(numeric_grad)


def test_adam_steps_match_reference_formula():
    network, batch = make_network_and_batch(["relu", "relu", "linear"], 1)
    weights = network.parameters.copy()
    moment1 = 0
    moment2 = 0
    adam = Adam(network, np.stack([weights, 0 * weights, 0 * weights]), 0, 0.01)
    for step in range(1, 6):
        adam.step(*(array.astype(np.float32) for array in batch))
        _, gradient = compute_loss_and_gradient(
            replace(network, parameters=weights), batch
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        weights = weights - 0.01 * moment1 / (1 - 0.9**step) / (
            np.sqrt(moment2 / (1 - 0.999**step)) + 1e-7
        )
    assert adam.state[0] == pytest.approx(weights, abs=1e-5)


def test_early_stopping_respects_patience_and_restores_best_weights(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neural, "MAX_SHARD_ROWS", 200)
    training = Sample(800)
    validation = Sample(200, seed=1)
    estimator = neural.NeuralRegression(SMALL_NETWORK_SETTINGS, patience=3)
    model, history = estimator.fit(
        training.training_set(spark), validation.training_set(spark)
    )
    losses = [epoch.val_loss for epoch in history]
    epochs_since_best = [
        epoch - np.argmin(losses[: epoch + 1]) for epoch in range(len(losses))
    ]
    assert epochs_since_best[-1] == 3 and max(epochs_since_best[:-1]) < 3
    assert min(losses) < validation.labels.var() / 20

    save_model(spark, model, str(tmp_path))
    errors = (
        validation.predicted_by(spark, load_model(spark, str(tmp_path)))
        - validation.labels
    )
    assert np.mean(errors**2) == pytest.approx(min(losses), rel=1e-4)


def test_training_stops_at_max_epochs_and_is_reproducible(spark):
    training = Sample(100).training_set(spark)
    estimator = neural.NeuralRegression(SMALL_NETWORK_SETTINGS, max_epochs=4)
    _, history = estimator.fit(training, training)
    assert len(history) == 4
    assert np.allclose(
        history,
        estimator.fit(replace(training, rows=training.rows.repartition(3)), training)[
            1
        ],
    )


def test_training_runs_no_extra_epochs(spark):
    training = Sample(100).training_set(spark)
    trainer_cls = neural._Trainer
    with mock.patch.object(
        trainer_cls, "advance", autospec=True, side_effect=trainer_cls.advance
    ) as advance_spy:
        _, history = neural.NeuralRegression(
            SMALL_NETWORK_SETTINGS, max_epochs=3, patience=1
        ).fit(training, training)
    assert advance_spy.call_count == len(history)


def test_each_epoch_resumes_from_averaged_weights_regardless_of_parallelism(
    spark, monkeypatch
):
    training = Sample(3_000).training_set(spark)
    sum_spy = mock.Mock(wraps=neural.sum_over_partitions)
    monkeypatch.setattr(neural, "sum_over_partitions", sum_spy)
    trainer = neural._Trainer(
        SMALL_NETWORK_SETTINGS, 6, 1, training.rows, training.n_rows
    )
    errors = [trainer.advance()[1] for _ in range(3)]
    assert sum_spy.call_count == 3 and trainer.shards.rdd.getNumPartitions() == 2

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    _, history = neural.NeuralRegression(SMALL_NETWORK_SETTINGS, max_epochs=3).fit(
        training, training
    )
    assert np.allclose([(epoch.loss, epoch.mae) for epoch in history], errors)
    assert all(0 < epoch.mae < math.sqrt(epoch.loss) for epoch in history)


def test_identical_rows_get_identical_predictions_at_any_batch_position():
    rng = np.random.default_rng(0)
    network = Network(
        [21, 256, 128, 1], ["gelu", "gelu", "linear"], rng.normal(size=38_657)
    )
    kernel_model = KernelMachine(
        rng.normal(size=(377, 21)), rng.normal(size=377), 0.0, 0.1
    )
    row = rng.normal(size=21)
    for model in (network, kernel_model):
        outputs = [
            apply_in_blocks(model.predict, np.tile(row, (n_rows, 1)))
            for n_rows in (1, 7, 250)
        ]
        assert len(set(np.concatenate(outputs))) == 1


def test_knn_breaks_distance_ties_by_lowest_index():
    points = np.array([[0.1, 1.0], [0.1, -1.0], [1.1, 0.0], [0.1, 1.0], [0.1, 0.0]])
    assert (
        KnnPredictor(points, np.array([1.0, 2, 4, 8, 16]), k=3).predict(
            np.array([[0.1, 0.0]])
        )
        == 19 / 3
    )
