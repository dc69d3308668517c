"""Write models to the four tables from which ``deployed`` loads them."""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.literals import array_literal, text
from phaseband.models.deployed import TABLE_BY_MODEL_KIND, read_model_registry
from phaseband.models.fitted import CompactRegressor, FaultClassifier
from phaseband.models.forest.regression import ForestRegressor
from phaseband.models.knn import DEFAULT_NEIGHBOURS, NeighbourRegressor
from phaseband.models.predictors import (
    KnnPredictor,
    KernelMachine,
    Network,
    TreeEnsemble,
)
from phaseband.models.saving import Model
from phaseband.operators.aggregates import summarize, create_summary_df
from phaseband.session import run_concurrently
from phaseband.sources.schemas import SCHEMAS
from phaseband.sources.tables import load, publish, get_table_path


def write_release(
    spark: SparkSession, models: Mapping[str, Model], base_dir: str, output_dir: str
) -> None:
    """Upsert ``models`` into the model tables read from ``base_dir`` and publish to ``output_dir``.

    A model with an existing name replaces that entry and keeps its order; new models are appended.
    Table-backed models are never collected to the driver. A rerun overwrites the release.
    """
    registry = {
        entry["model_name"]: tuple(entry.values())
        for entry in read_model_registry(spark, base_dir)
    }
    order_counter = count(max((entry[1] for entry in registry.values()), default=0) + 1)
    tables = {
        name: load(spark, base_dir, name) for name in TABLE_BY_MODEL_KIND.values()
    }
    tables = {
        name: df.filter(~df.model_name.isin(*models)) for name, df in tables.items()
    }
    for name, model in models.items():
        kind, scalar_params, rows = _serialize_model(model)
        table_name = TABLE_BY_MODEL_KIND[kind]
        if isinstance(rows, DataFrame):
            model_df = rows.selectExpr(text(name), "*")
        else:
            model_df = create_summary_df(
                spark, [(name, *row) for row in rows], SCHEMAS[table_name]
            )
        tables[table_name] = tables[table_name].union(model_df)
        order = registry[name][1] if name in registry else next(order_counter)
        task, *preprocessing_params = _inputs(model)
        registry[name] = (
            name,
            order,
            task,
            kind,
            *preprocessing_params,
            *scalar_params,
        )
    writes = (
        partial(publish, df, get_table_path(output_dir, name))
        for name, df in tables.items()
    )
    run_concurrently(spark, *writes)
    # Publish the registry last so that a new model is not listed until it is fully written.
    registry_df = create_summary_df(
        spark, list(registry.values()), SCHEMAS["saved_models"]
    )
    publish(registry_df.coalesce(1), get_table_path(output_dir, "saved_models"))


def _inputs(model: Model) -> tuple[str, list, list, list]:
    """Return the model's task, scaler centers, scaler spreads and category values."""
    if isinstance(model, FaultClassifier):
        return "fault", model.scaler.centers, model.scaler.spreads, []
    scaler = model.encoder.scaler
    return "bandwidth", scaler.centers, scaler.spreads, model.encoder.categories.values


def _serialize_model(
    model: Model,
) -> tuple[str, tuple[float, ...], DataFrame | Iterator[tuple]]:
    """Return the model's kind, its (intercept, tree weight, gamma) and its table rows."""
    placeholder_params = (0.0, 0.0, 0.0)
    match model:
        case FaultClassifier(network=network) | CompactRegressor(
            predictor=Network() as network
        ):
            return "layers", placeholder_params, _network_unit_rows(network)
        case CompactRegressor(predictor=TreeEnsemble() as trees):
            return "trees", (trees.intercept, trees.tree_weight, 0.0), _trees(trees)
        case CompactRegressor(
            predictor=KernelMachine(points, values, intercept, gamma)
        ):
            return "kernel", (intercept, 0.0, gamma), _point_rows(points, values)
        case CompactRegressor(predictor=KnnPredictor(points, values)):
            return "neighbours", placeholder_params, _point_rows(points, values)
        case ForestRegressor() if n_trees := len(model.tree_numbers()):
            return "trees", (0.0, 1 / n_trees, 0.0), _forest_tree_rows(model)
        case ForestRegressor(labels=labels):
            return (
                "trees",
                (0.0, 1.0, 0.0),
                [(0, [-1], [0.0], [-1], [-1], [labels.mean_value])],
            )
        case NeighbourRegressor(k=k) if k == DEFAULT_NEIGHBOURS:
            return "neighbours", placeholder_params, model.points()
    raise ValueError(
        f"The model tables hold only models of {DEFAULT_NEIGHBOURS} neighbours."
    )


def _network_unit_rows(network: Network) -> Iterator[tuple]:
    for layer_no, (weights, biases) in enumerate(network.layers):
        for unit_no, bias in enumerate(biases):
            yield (
                layer_no,
                unit_no,
                network.activations[layer_no],
                bias,
                weights[:, unit_no].tolist(),
            )


def _trees(trees: TreeEnsemble) -> Iterator[tuple]:
    for tree_no, (root, end) in enumerate(pairwise([*trees.roots, len(trees.values)])):
        feature_indices = trees.input_nos[root:end]
        children = np.where(feature_indices < 0, -1, trees.children[root:end].T - root)
        node_columns = (
            feature_indices,
            trees.thresholds[root:end],
            *children,
            trees.values[root:end],
        )
        yield tree_no, *(column.tolist() for column in node_columns)


def _forest_tree_rows(forest: ForestRegressor) -> DataFrame:
    """Return one row per tree, with its node fields as arrays.

    Node ids are in breadth-first order, so the nth split has children 2n - 1 and 2n.
    """
    split_count_expr = (
        "int(count_if(input_no >= 0) OVER (PARTITION BY tree ORDER BY id))"
    )
    nodes_df = forest.nodes().selectExpr(
        "*",
        f"if(input_no < 0, -1, 2 * {split_count_expr} - 1) AS left_no",
        f"if(input_no < 0, -1, 2 * {split_count_expr}) AS right_no",
    )
    fields = ("input_no", "threshold", "left_no", "right_no", "value")
    nodes_expr = f"sort_array(collect_list(struct(id, {', '.join(fields)})))"
    return summarize(nodes_df, ["tree"], nodes=nodes_expr).selectExpr(
        f"array_position({array_literal(forest.tree_numbers(), 'bigint')}, tree) - 1",
        *(f"nodes.{field}" for field in fields),
    )


def _point_rows(points: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
    return zip(range(len(points)), points.tolist(), values.tolist(), strict=True)
