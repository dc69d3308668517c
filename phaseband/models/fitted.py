"""Fixed-size models with their feature scaling, applied as batch or streaming DataFrame columns."""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Self, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from phaseband.functions.arrays import array_of
from phaseband.models.predictors import (
    Network,
    Predictor,
    dense_inputs,
    apply_in_blocks,
)
from phaseband.operators.arrow import to_array_column, to_matrix, vector
from phaseband.operators.encoding import InputEncoder
from phaseband.operators.scaling import Scaler
from phaseband.operators.splits import Split
from phaseband.operators.traffic import ACTUAL

CLASSIFIER_BLOCK_ROWS = 384


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows with ``key``, ``measures``, ``category`` and ``label``, and their encoder."""

    encoder: InputEncoder
    rows: DataFrame
    n_rows: int

    @classmethod
    def of(
        cls,
        traffic: DataFrame,
        key: str,
        n_rows: int,
        encoder: InputEncoder | None = None,
        extra_cols: Sequence[str] = (),
    ) -> Self:
        """Encode ``n_rows`` labelled measurements, fitting an encoder on them if none is given."""
        if not n_rows:
            raise ValueError("There are too few rows to train on.")
        encoder = encoder or InputEncoder.fit(traffic)
        return cls(
            encoder,
            encoder.encode(traffic, key, f"{ACTUAL} AS label", *extra_cols),
            n_rows,
        )

    @classmethod
    def from_split(
        cls, split: Split, part: str = "train", encoder: InputEncoder | None = None
    ) -> Self:
        """Encode one subset of a dataset split, by default the training subset."""
        return cls.of(split.part(part), split.key, split.sizes[part], encoder)


@dataclass(frozen=True)
class CompactRegressor:
    """A bandwidth model that can be sent to tasks, as its size is independent of the data size."""

    encoder: InputEncoder
    predictor: Predictor

    def prediction(self) -> Column:
        """Return a column that predicts bandwidth from raw measurements."""
        predictor = self.predictor
        n_inputs = self.encoder.n_inputs

        def predict_block(measures: np.ndarray, categories: np.ndarray) -> np.ndarray:
            return predictor.predict(dense_inputs(measures, categories, n_inputs))

        @F.arrow_udf(DoubleType())
        def predict_bandwidth(measures: pa.Array, categories: pa.Array) -> pa.Array:
            return pa.array(
                apply_in_blocks(predict_block, to_matrix(measures), vector(categories))
            )

        input_exprs = (self.encoder.measures(), self.encoder.categories.position())
        return predict_bandwidth(*map(F.expr, input_exprs))

    def predict(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Add a ``predicted`` column. No shuffle or join is needed, so ``key`` is unused."""
        return df.withColumn("predicted", self.prediction())

    def export(self, location: str) -> dict:
        """Serialize the entire model to a JSON-compatible dict."""
        return {
            "encoder": self.encoder.to_json(),
            "predictor": _to_json(self.predictor),
        }

    @classmethod
    def restore(cls, spark: SparkSession, location: str, data: dict) -> Self:
        """Deserialize a model from the output of ``export``."""
        return cls(
            InputEncoder.from_json(data["encoder"]), _from_json(data["predictor"])
        )


@dataclass(frozen=True)
class FaultClassifier:
    """A neural network over scaled reading features. Outputs null if any feature is missing."""

    scaler: Scaler
    network: Network

    def probabilities(self) -> Column:
        """Return a column of class probabilities computed from unscaled features."""
        network = self.network

        @F.arrow_udf(ArrayType(DoubleType()))
        def class_probabilities(features: pa.Array) -> pa.Array:
            return to_array_column(*_classify(network, features))

        return class_probabilities(self._inputs())

    def likeliest_class(self) -> Column:
        """Return a column with the most probable class, breaking ties by lowest class index."""
        network = self.network

        @F.arrow_udf(IntegerType())
        def likeliest_class(features: pa.Array) -> pa.Array:
            probabilities, has_missing = _classify(network, features)
            return pa.array(
                probabilities.argmax(axis=1).astype(np.int32), mask=has_missing
            )

        return likeliest_class(self._inputs())

    def export(self, location: str) -> dict:
        """Serialize the entire model to a JSON-compatible dict."""
        return {"scaler": self.scaler.to_json(), "network": _to_json(self.network)}

    @classmethod
    def restore(cls, spark: SparkSession, location: str, data: dict) -> Self:
        """Deserialize a model from the output of ``export``."""
        return cls(Scaler(**data["scaler"]), _from_json(data["network"]))

    def _inputs(self) -> Column:
        return F.expr(array_of(self.scaler.scaled()))


def _classify(network: Network, features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    inputs = to_matrix(features)
    is_missing = np.isnan(inputs)
    outputs = apply_in_blocks(
        network.outputs, np.where(is_missing, 0, inputs), size=CLASSIFIER_BLOCK_ROWS
    )
    return outputs, is_missing.any(axis=1)


def _to_json(predictor: Predictor) -> dict:
    state = {field.name: getattr(predictor, field.name) for field in fields(predictor)}
    serialized = {name: np.asarray(value).tolist() for name, value in state.items()}
    return {"kind": type(predictor).__name__, **serialized}


def _from_json(data: dict) -> Predictor:
    predictor_cls = {cls.__name__: cls for cls in get_args(Predictor)}[data["kind"]]
    return predictor_cls(
        *(
            np.array(data[field.name]) if field.type is np.ndarray else data[field.name]
            for field in fields(predictor_cls)
        )
    )
