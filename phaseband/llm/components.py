"""Distributed connected components over an edge list, without collecting the graph."""

import numpy as np
from pyspark.sql import DataFrame

from phaseband.llm.frames import join_lookup
from phaseband.operators.aggregates import summarize
from phaseband.workspace import checkpoint_dataframe


class SpanningForest:
    """Union-find over the nodes of one batch, so that a task emits only one edge per node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._node_of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of the nodes at each pair of row indices."""
        edge_roots = self._roots[self._node_of_row[np.stack([left_rows, right_rows])]]
        while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
            np.minimum.at(self._roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            edge_roots = self._roots[edge_roots]

    def leaders(self) -> np.ndarray:
        """Return the smallest node in each row's component."""
        return self._nodes[self._roots[self._node_of_row]]


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``, the smallest member id in each row's connected component.

    Each member maps to a bigint ``node``, which need not be unique. ``edges`` has the endpoint
    columns ``node`` and ``other``. Null ids are ignored unless all ids in a component are null.
    """
    labelled = join_lookup(
        members, find_connected_components(edges), "node", id_column, is_stored=True
    )
    labelled = checkpoint_dataframe(
        labelled.selectExpr(*members.columns, "coalesce(label, node) AS label")
    )
    component_stats = summarize(
        labelled, by=["label"], smallest=f"min({id_column})", size="count(*)"
    )
    non_singletons = component_stats.filter("size > 1").drop("size")
    return join_lookup(
        labelled, non_singletons, "label", spread_by=id_column
    ).selectExpr(*members.columns, f"coalesce(smallest, {id_column}) AS component_id")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to a ``label``, the representative node of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled with the
    lowest-ranked node in its neighbourhood, and self-loops are dropped. A new random ordering in
    each iteration shrinks any graph by a constant factor, including long chains.
    """
    label_maps = []
    edges = checkpoint_dataframe(edges.select("node", "other").filter("node <> other"))
    while not label_maps or not edges.isEmpty():
        # Task edges point to the local minimum, so a first pass in id order resolves most nodes.
        sort_key = f"xxhash64({len(label_maps)}, other)" if label_maps else "other"
        neighbourhoods = edges.selectExpr(
            "stack(4, node, node, node, other, other, node, other, other) AS (node, other)"
        )
        label_map = checkpoint_dataframe(
            summarize(neighbourhoods, ["node"], label=f"min_by(other, {sort_key})")
        )
        label_maps.append(label_map)
        edges = checkpoint_dataframe(_relabel_edges(edges, label_map))
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        later_labels = labels.selectExpr("node AS label", "label AS later_label")
        relabelled = join_lookup(
            label_map, later_labels, "label", spread_by="node", is_stored=True
        )
        labels = checkpoint_dataframe(
            relabelled.selectExpr("node", "coalesce(later_label, label) AS label")
        )
    return labels


def _relabel_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    """Replace both endpoints with their labels, then drop self-loops and duplicate edges."""
    for _ in range(2):
        labelled = join_lookup(
            edges, label_map, "node", spread_by="other", is_stored=True
        )
        edges = labelled.selectExpr("other AS node", "label AS other")
    canonical_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return canonical_edges.filter("node <> other").distinct()
