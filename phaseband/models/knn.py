"""K-nearest-neighbour regression, implemented as a join against the training table."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from phaseband.models.fitted import TrainingSet
from phaseband.operators.aggregates import summarize
from phaseband.operators.encoding import InputEncoder
from phaseband.operators.neighbours.join import nearest_neighbours
from phaseband.operators.ordering import RowOrder

DEFAULT_NEIGHBOURS = 5


def average_neighbour_labels(
    neighbours_df: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Average the k nearest neighbours' labels as ``mean_<k>``, for each query ``key`` and k."""

    def build_mean_expr(k: int) -> str:
        label = f"if(neighbour_rank <= {k}, label, NULL)"
        # Clamp to the label range: rounding can push the mean of equal labels just outside it.
        return f"greatest(least(avg({label}), max({label})), min({label}))"

    return summarize(
        neighbours_df, by=["key"], **{f"mean_{k}": build_mean_expr(k) for k in k_values}
    )


@dataclass(frozen=True)
class NeighbourRegressor:
    """Predicts the unweighted mean label of the exact ``k`` nearest encoded ``examples``."""

    encoder: InputEncoder
    examples: DataFrame
    k: int = DEFAULT_NEIGHBOURS

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``predicted`` column to ``df``. ``key`` must name a unique bigint column."""
        neighbours_df = nearest_neighbours(
            self.encoder.encode(df, key), self.examples, self.k
        )
        return df.join(
            average_neighbour_labels(neighbours_df, [self.k]).toDF(key, "predicted"),
            key,
            "left",
        )

    def points(self) -> DataFrame:
        """Return the examples as dense feature vectors, indexed from 0 in key order."""
        indexed_df = RowOrder.by(self.examples, "key").indexed("point_no")
        coords_expr = f"{self.encoder.features()} AS coords"
        return indexed_df.selectExpr("point_no", coords_expr, "label AS point_value")

    @classmethod
    def of_points(cls, encoder: InputEncoder, points_df: DataFrame) -> Self:
        """Rebuild a model from the output of ``points``."""
        one_hot_expr = f"slice(coords, {encoder.n_measures + 1}, size(coords))"
        examples_df = points_df.selectExpr(
            "point_no AS key",
            f"slice(coords, 1, {encoder.n_measures}) AS measures",
            f"int(array_position({one_hot_expr}, 1D)) - 1 AS category",
            "point_value AS label",
        )
        return cls(encoder, examples_df)

    def export(self, path: str) -> dict:
        """Write the examples as Parquet under ``path`` and return serializable model metadata."""
        folder = f"examples-{uuid.uuid4().hex[:12]}"
        self.examples.write.parquet(f"{path}/{folder}")
        return {"encoder": self.encoder.to_json(), "examples": folder, "k": self.k}

    @classmethod
    def restore(cls, spark: SparkSession, path: str, metadata: dict) -> Self:
        """Load a model saved by ``export``."""
        examples_df = spark.read.parquet(f"{path}/{metadata['examples']}")
        return cls(
            InputEncoder.from_json(metadata["encoder"]), examples_df, metadata["k"]
        )


@dataclass(frozen=True)
class NearestNeighbours:
    """Estimator for ``NeighbourRegressor``. All computation is deferred until prediction."""

    k: int = DEFAULT_NEIGHBOURS

    def fit(self, training: TrainingSet) -> NeighbourRegressor:
        """Return a regressor that uses all training rows as examples."""
        return NeighbourRegressor(training.encoder, training.rows, self.k)
