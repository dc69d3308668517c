"""Load deployed models from the four model tables.

``saved_models`` is the registry, with one row per model: the ``centers`` and ``spreads`` that scale
its inputs, the ``categories`` for one-hot encoding, and its scalar parameters. The ``kind`` column
determines which table stores the remaining parameters:

* ``layers``: ``model_units`` stores each unit's activation, bias and weights.
* ``trees``: ``model_trees`` stores each tree's nodes as arrays. The prediction is ``intercept``
  plus ``tree_weight`` times the sum of the leaf values reached.
* ``kernel``: ``model_points`` stores the support vectors and their coefficients.
* ``neighbours``: ``model_points`` stores labelled examples, of which the five nearest are averaged.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from phaseband.functions.grid import FEATURE_COLUMNS
from phaseband.functions.literals import text
from phaseband.models.fitted import CompactRegressor, FaultClassifier
from phaseband.models.knn import NeighbourRegressor
from phaseband.models.predictors import (
    KnnPredictor,
    KernelMachine,
    Network,
    TreeEnsemble,
)
from phaseband.models.saving import Model, Regressor
from phaseband.operators.arrow import to_matrix, vector
from phaseband.operators.encoding import Categories, InputEncoder
from phaseband.operators.scaling import Scaler
from phaseband.operators.sizing import collect_bounded
from phaseband.session import run_concurrently
from phaseband.sources.schemas import APPLICATION, MEASURES
from phaseband.sources.tables import load

FAULT_MODEL_NAME = "fault_net"

TABLE_BY_MODEL_KIND = {
    "layers": "model_units",
    "trees": "model_trees",
    "kernel": "model_points",
    "neighbours": "model_points",
}

# A deployed model is serialized to every task, so its size is capped. If a KNN model has too many
# examples for a brute-force search within a task, they stay in a DataFrame and are joined instead.
MAX_MODEL_VALUES = 16_000_000
MAX_CARRIED_EXAMPLES = 4_096
MAX_MODELS = 10_000

_VALUE_COUNT_EXPRS = {
    "model_units": "size(weights) + 1",
    "model_trees": "5 * size(input_nos)",
    "model_points": "size(coords) + 1",
}


def load_deployed_regressors(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> dict[str, Regressor]:
    """Load the named bandwidth models, or by default all of them in registration order."""
    return load_deployed_models(spark, folder, ["bandwidth"], names)


def load_deployed_regressor(spark: SparkSession, folder: str, name: str) -> Regressor:
    """Load a single bandwidth model by name."""
    return load_deployed_regressors(spark, folder, [name])[name]


def load_deployed_classifier(
    spark: SparkSession, folder: str, name: str = FAULT_MODEL_NAME
) -> FaultClassifier:
    """Load the fault classifier."""
    return load_deployed_models(spark, folder, ["fault"], [name])[name]


def load_deployed_models(
    spark: SparkSession,
    folder: str,
    tasks: Sequence[str] = ("bandwidth", "fault"),
    names: Sequence[str] | None = None,
) -> dict[str, Model]:
    """Load the named models for ``tasks``, or by default all of them in registration order."""
    entries = read_model_registry(spark, folder)
    available = {
        entry["model_name"]: entry for entry in entries if entry["task"] in tasks
    }
    requested = list(available if names is None else names)
    if not requested or not available.keys() >= set(requested):
        raise LookupError(
            f"Wanted {requested or 'a model'}, but for {tasks} {folder} has {list(available)}."
        )
    models = run_concurrently(
        spark,
        *(partial(_load_model, spark, folder, available[name]) for name in requested),
    )
    return dict(zip(requested, models, strict=True))


def read_model_registry(spark: SparkSession, folder: str) -> list[dict]:
    """Return the rows of ``saved_models`` in registration order."""
    entries = collect_bounded(
        load(spark, folder, "saved_models"), MAX_MODELS, "deployed models"
    )
    return entries.sort_by("model_order").to_pylist()


def _load_model(spark: SparkSession, folder: str, entry: dict) -> Model:
    name = entry["model_name"]
    kind = entry["kind"]
    table = TABLE_BY_MODEL_KIND[entry["kind"]]
    columns = FEATURE_COLUMNS if entry["task"] == "fault" else MEASURES
    scaler = Scaler(list(columns), entry["centers"], entry["spreads"])
    encoder = InputEncoder(scaler, Categories(APPLICATION, entry["categories"]))
    model_df = load(spark, folder, table).filter(f"model_name = {text(name)}")
    n_rows, n_values = model_df.selectExpr(
        "count(*)", f"sum({_VALUE_COUNT_EXPRS[table]})"
    ).first()
    if kind == "neighbours" and n_rows > MAX_CARRIED_EXAMPLES:
        return NeighbourRegressor.of_points(encoder, model_df)
    if n_values > MAX_MODEL_VALUES:
        raise ValueError(
            f"{name} holds {n_values:,} numbers, too large to send to tasks."
        )
    predictor = _BUILDERS[kind](entry, model_df.toArrow())
    if entry["task"] == "fault":
        return FaultClassifier(scaler, predictor)
    return CompactRegressor(encoder, predictor)


def _build_network(entry: dict, units: pa.Table) -> Network:
    layers = [
        units.filter(pc.field("layer_no") == layer_no).sort_by("unit_no")
        for layer_no in np.unique(vector(units["layer_no"]))
    ]
    params = [
        np.vstack([to_matrix(layer["weights"]).T, vector(layer["bias"])])
        for layer in layers
    ]
    activations = [
        name for layer in layers for name in layer["activation"].unique().to_pylist()
    ]
    if len(activations) != len(layers):
        raise ValueError(f"A layer of {entry['model_name']} mixes activations.")
    widths = [len(params[0]) - 1, *map(len, layers)]
    return Network(
        widths, activations, np.concatenate([matrix.ravel() for matrix in params])
    )


def _trees(entry: dict, trees: pa.Table) -> TreeEnsemble:
    trees = trees.sort_by("tree_no")
    node_counts = vector(pc.list_value_length(trees["input_nos"]))
    roots = np.cumsum(node_counts) - node_counts

    def flatten_column(column: str) -> np.ndarray:
        return vector(pc.list_flatten(trees[column]))

    children = np.column_stack(
        [flatten_column("left_nos"), flatten_column("right_nos")]
    )
    return TreeEnsemble(
        roots,
        flatten_column("input_nos"),
        flatten_column("thresholds"),
        children + np.repeat(roots, node_counts)[:, None],
        flatten_column("leaf_values"),
        entry["intercept"],
        entry["tree_weight"],
    )


def _points_to_arrays(points: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    points = points.sort_by("point_no")
    return to_matrix(points["coords"]), vector(points["point_value"])


def _build_kernel_machine(entry: dict, points: pa.Table) -> KernelMachine:
    return KernelMachine(*_points_to_arrays(points), entry["intercept"], entry["gamma"])


def _build_knn_examples(entry: dict, points: pa.Table) -> KnnPredictor:
    return KnnPredictor(*_points_to_arrays(points))


_BUILDERS = {
    "layers": _build_network,
    "trees": _trees,
    "kernel": _build_kernel_machine,
    "neighbours": _build_knn_examples,
}
