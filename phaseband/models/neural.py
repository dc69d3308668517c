"""Data-parallel training of dense networks using local Adam and model averaging.

MLlib has no neural regressor, and its classifier has no ReLU, dropout or Adam. This module
partitions the rows into random shards of bounded size. In each epoch every task trains a copy of
the network on its shard, and the copies are averaged, weighted by row count (McMahan et al., 2017).
Tasks return only weights and sums, and a failed task is retried from the checkpointed shard.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phaseband.functions.arrays import array_of
from phaseband.functions.draws import DEFAULT_SEED, seeded_hash
from phaseband.functions.grid import FEATURE_COLUMNS, N_CLASSES
from phaseband.models.adam import Adam
from phaseband.models.fitted import CompactRegressor, FaultClassifier, TrainingSet
from phaseband.models.predictors import Network, dense_inputs
from phaseband.operators.arrow import (
    slice_batches,
    to_matrix,
    sum_over_partitions,
    vector,
)
from phaseband.operators.metrics import PROBABILITY_EPSILON
from phaseband.operators.scaling import Scaler
from phaseband.session import run_concurrently
from phaseband.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

# Shard size grows with the number of shards, from MIN_SHARD_ROWS up to MAX_SHARD_ROWS.
MIN_SHARD_ROWS = 1_024
MAX_SHARD_ROWS = 1_000_000

EVALUATION_BLOCK_ROWS = 128

# Inputs and dropout masks are precomputed for chunks of mini-batches with about this many entries.
MAX_PREPARED_ENTRIES = 1 << 19


class RegressorEpoch(NamedTuple):
    """Training MSE and MAE during an epoch, and validation MSE and MAE after it."""

    loss: float
    mae: float
    val_loss: float
    val_mae: float


class ClassifierEpoch(NamedTuple):
    """Cross-entropy and accuracy on all training samples after an epoch."""

    loss: float
    accuracy: float


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for the hidden layers, dropout (first hidden layer only) and Adam."""

    hidden: Sequence[int]
    activation: str
    dropout: float
    batch_size: int = 32
    learning_rate: float = 0.001
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class NeuralRegression:
    """Trains a regression network on squared loss, with early stopping on validation loss."""

    settings: NetworkSettings = NetworkSettings(
        hidden=(256, 128), activation="gelu", dropout=0.3
    )
    max_epochs: int = 500
    patience: int = 10

    def fit(
        self, training: TrainingSet, validation: TrainingSet
    ) -> tuple[CompactRegressor, list[RegressorEpoch]]:
        """Train and return the first model with the lowest validation loss, plus epoch metrics."""
        trainer = _Trainer(
            self.settings, training.encoder.n_inputs, 1, training.rows, training.n_rows
        )
        val_df = _repartition_into_shards(
            validation.rows, validation.n_rows, self.settings.seed
        )
        history: list[RegressorEpoch] = []
        best_network = None
        best_epoch = 0
        best_loss = math.inf
        next_results = []
        while len(history) < (
            last_epoch := min(best_epoch + self.patience, self.max_epochs)
        ):
            network, train_metrics = (
                next_results[0] if next_results else trainer.advance()
            )
            # Train the next epoch while validating this one, unless this one may be the last.
            train_jobs = [trainer.advance] if len(history) + 1 < last_epoch else []
            [val_metrics], *next_results = run_concurrently(
                val_df.sparkSession, partial(_evaluate, [network], val_df), *train_jobs
            )
            history.append(metrics := RegressorEpoch(*train_metrics, *val_metrics))
            log.info(
                "Epoch %d: MAE %.4f, validation MAE %.4f",
                len(history),
                metrics.mae,
                metrics.val_mae,
            )
            if metrics.val_loss < best_loss:
                best_network = network
                best_epoch = len(history)
                best_loss = metrics.val_loss
        if best_network is None:
            raise ArithmeticError(
                "Training diverged: no epoch had a finite validation loss."
            )
        log.info(
            "Stopped at epoch %d; keeping the weights of epoch %d.",
            len(history),
            best_epoch,
        )
        return CompactRegressor(training.encoder, best_network), history


@dataclass(frozen=True)
class FaultNetwork:
    """Trains the fault classifier with min-max scaling, cross-entropy and a fixed epoch count."""

    settings: NetworkSettings = NetworkSettings(
        hidden=(64, 32, 16), activation="relu", dropout=0.2
    )
    epochs: int = 10

    def fit(
        self, samples: DataFrame, key: str, n_samples: int
    ) -> tuple[FaultClassifier, list[ClassifierEpoch]]:
        """Train on complete samples with a ``fault_type``. Return the model and epoch metrics."""
        if not n_samples:
            raise ValueError("There are no samples to train on.")
        scaler = Scaler.fit_minmax(samples, FEATURE_COLUMNS)
        train_df = samples.selectExpr(
            f"{key} AS key",
            f"{array_of(scaler.scaled())} AS measures",
            "-1 AS category",
            "double(fault_type) AS label",
        )
        trainer = _Trainer(
            self.settings, len(FEATURE_COLUMNS), N_CLASSES, train_df, n_samples
        )
        networks = [trainer.advance()[0] for _ in range(self.epochs)]
        history = [
            ClassifierEpoch(*scores) for scores in _evaluate(networks, trainer.shards)
        ]
        for epoch, metrics in enumerate(history, start=1):
            log.info("Epoch %d: loss %.4f, accuracy %.4f", epoch, *metrics)
        return FaultClassifier(scaler, networks[-1]), history


class _Trainer:
    """Holds the averaged weights and Adam moments between epochs."""

    def __init__(
        self,
        settings: NetworkSettings,
        n_inputs: int,
        n_outputs: int,
        rows: DataFrame,
        n_rows: int,
    ):
        self.shards = _repartition_into_shards(rows, n_rows, settings.seed)
        self._settings = settings
        self._n_rows = n_rows
        self._epoch_steps = math.ceil(n_rows / _n_shards(n_rows) / settings.batch_size)
        self._epochs_done = 0
        widths = [n_inputs, *settings.hidden, n_outputs]
        output_activation = "softmax" if n_outputs > 1 else "linear"
        activations = [
            *(settings.activation for _ in settings.hidden),
            output_activation,
        ]
        self._shape = Network(widths, activations, np.empty(0))
        parameters = _initial_parameters(widths, settings.seed)
        self._state = np.stack([parameters, 0 * parameters, 0 * parameters])

    def advance(self) -> tuple[Network, list[float]]:
        """Train one epoch from the averaged state. Return the new network and training metrics."""
        settings = self._settings
        architecture = self._shape
        state = self._state.astype(np.float32)
        global_step = self._epochs_done * self._epoch_steps

        def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            if shard_batches := list(batches):
                shard = pa.Table.from_batches(shard_batches).sort_by("key")
                optimizer = Adam(
                    architecture, state, global_step, settings.learning_rate
                )
                error_sums = _train_shard(optimizer, shard, settings, global_step)
                yield np.append(
                    error_sums, len(shard) * optimizer.state.astype(np.float64)
                )

        average = sum_over_partitions(self.shards, train_partition) / self._n_rows
        self._state = average[2:].reshape(3, -1)
        self._epochs_done += 1
        return replace(architecture, parameters=self._state[0]), average[:2].tolist()


def _n_shards(n_rows: int) -> int:
    return math.ceil(max(math.sqrt(n_rows / MIN_SHARD_ROWS), n_rows / MAX_SHARD_ROWS))


def _repartition_into_shards(rows: DataFrame, n_rows: int, seed: int) -> DataFrame:
    shard_key = F.expr(seeded_hash("key", seed, "shard"))
    return checkpoint_dataframe(rows.repartition(_n_shards(n_rows), shard_key))


def _initial_parameters(widths: Sequence[int], seed: int) -> np.ndarray:
    """Return Glorot uniform weights (Glorot and Bengio, 2010) and zero biases."""
    rng = np.random.default_rng(seed)
    layer_params = []
    for n_in, n_out in zip(widths, widths[1:], strict=False):
        limit = math.sqrt(6 / (n_in + n_out))
        layer_params += [rng.uniform(-limit, limit, n_in * n_out), np.zeros(n_out)]
    return np.concatenate(layer_params)


def _train_shard(
    optimizer: Adam, shard: pa.Table, settings: NetworkSettings, global_step: int
) -> np.ndarray:
    """Train on a shard for one epoch and return the summed loss and absolute error."""
    measures = to_matrix(shard["measures"]).astype(np.float32)
    categories = vector(shard["category"])
    labels = vector(shard["label"]).astype(np.float32)
    rng = np.random.default_rng(
        [settings.seed, global_step, abs(shard["key"][0].as_py())]
    )
    n_inputs, n_units = optimizer.network.widths[:2]
    dropout_scale = np.float32(1 / (1 - settings.dropout))
    shuffled_idx = rng.permutation(len(shard))
    error_sums = np.zeros(2)
    batch_size = settings.batch_size
    chunk_size = batch_size * math.ceil(
        MAX_PREPARED_ENTRIES / (batch_size * (n_inputs + n_units))
    )
    for chunk in np.split(
        shuffled_idx, range(chunk_size, len(shuffled_idx), chunk_size)
    ):
        keep_mask = rng.random((len(chunk), n_units), np.float32) >= settings.dropout
        inputs, targets = (
            dense_inputs(measures[chunk], categories[chunk], n_inputs),
            labels[chunk],
        )
        for start in range(0, len(chunk), batch_size):
            batch = slice(start, start + batch_size)
            mask = keep_mask[batch].astype(np.float32)
            mask *= dropout_scale
            error_sums += [
                len(mask) * mean
                for mean in optimizer.step(inputs[batch], targets[batch], mask)
            ]
    return error_sums


def _evaluate(networks: Sequence[Network], rows: DataFrame) -> list[list[float]]:
    """Evaluate all networks in a single pass over the rows.

    Return cross-entropy and accuracy for each classifier, or MSE and MAE for each regressor.
    """
    fp32_networks = [
        replace(network, parameters=network.parameters.astype(np.float32))
        for network in networks
    ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in slice_batches(batches, EVALUATION_BLOCK_ROWS):
            measures, labels = to_matrix(block["measures"]).astype(np.float32), vector(
                block["label"]
            )
            inputs = dense_inputs(
                measures, vector(block["category"]), fp32_networks[0].widths[0]
            )
            yield np.array(
                [
                    _metric_sums(network.outputs(inputs), labels)
                    for network in fp32_networks
                ]
            )

    totals = sum_over_partitions(rows, score_partition).reshape(len(networks), 3)
    return (totals[:, 1:] / totals[:, :1]).tolist()


def _metric_sums(outputs: np.ndarray, labels: np.ndarray) -> tuple[int, float, float]:
    if outputs.shape[1] == 1:
        errors = outputs[:, 0] - labels
        return len(labels), errors @ errors, np.abs(errors).sum()
    label_probs = outputs[np.arange(len(labels)), labels.astype(np.intp)].astype(
        np.float64
    )
    cross_entropy = -np.log(
        np.clip(label_probs, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    )
    return (
        len(labels),
        cross_entropy.sum(),
        np.count_nonzero(outputs.argmax(axis=1) == labels),
    )
