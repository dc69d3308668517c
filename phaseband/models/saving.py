"""Save and load trained models together with their scalers and encoders."""

from typing import get_args

from pyspark.sql import SparkSession

from phaseband.models.fitted import CompactRegressor, FaultClassifier
from phaseband.models.forest.regression import ForestRegressor
from phaseband.models.knn import NeighbourRegressor
from phaseband.sources.files import Document

Regressor = CompactRegressor | ForestRegressor | NeighbourRegressor
Model = Regressor | FaultClassifier


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a new model version at ``path``. Readers see the previous one until this completes."""
    Document(spark, path).save({"model": type(model).__name__, **model.export(path)})


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been saved at ``path``."""
    return Document(spark, path).edition > 0


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model version saved at ``path``."""
    data = Document(spark, path).load()
    model_classes = {
        model_class.__name__: model_class for model_class in get_args(Model)
    }
    return model_classes[data["model"]].restore(spark, path, data)
