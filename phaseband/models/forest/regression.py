"""Random forest regression: training and prediction."""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from itertools import batched
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from phaseband.functions.draws import DEFAULT_SEED
from phaseband.functions.literals import array_literal, number
from phaseband.models.bins import SlotLayout
from phaseband.models.fitted import CompactRegressor, TrainingSet
from phaseband.models.forest.crowns import (
    unpack_subtree_nodes,
    grow_crowns,
    labels_by_leaf,
    pack_subtrees,
    votes_by_key,
    with_probes,
)
from phaseband.models.forest.samples import (
    BinnedDataset,
    TreeConfig,
    generate_tree_seeds,
    iter_tree_batches,
)
from phaseband.models.forest.splitting import NODE_MASK, SplitRule, get_left_child_ids
from phaseband.models.forest.trunk import (
    TopTreeSplits,
    TopTree,
    grow_top_trees,
    route_to_subtrees,
    build_node_blocks,
    build_top_tree_table,
)
from phaseband.models.importance import SPLIT_GAIN, compute_feature_importances
from phaseband.models.predictors import TreeEnsemble
from phaseband.operators.aggregates import summarize
from phaseband.operators.arrow import vector
from phaseband.operators.encoding import InputEncoder
from phaseband.operators.scaling import ColumnStatistics
from phaseband.operators.sizing import repartition_if_small
from phaseband.workspace import checkpoint_dataframe

# The effective depth limit when max_depth is 0 (unlimited).
UNLIMITED_DEPTH = 30

# For each max_features setting, how many of n features a split considers.
MAX_FEATURES_STRATEGIES = {
    "sqrt": math.isqrt,
    "log2": lambda n: max(1, n.bit_length() - 1),
    "all": int,
}

# Nodes with more cells than this are split across the cluster instead of within a single task.
TASK_ROWS = 100_000

# Forests with at most this many nodes are sent to each task, instead of shuffling rows to subtrees.
MAX_CARRIED_NODES = 1_000_000

# Larger forests are scored in batches of trees with at most roughly this many top-tree nodes.
MAX_BROADCAST_SPLITS = 100_000

# Reading saved subtrees loads a whole Parquet row group into memory.
ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class RandomForest:
    """Random forest estimator that fits squared-error trees on bootstrap samples.

    A split requires ``min_split`` rows in the node and at least ``min_leaf`` in each child.
    ``max_features`` is ``sqrt``, ``log2`` or ``all``, and a ``max_depth`` of 0 means no limit.
    ``task_rows`` bounds the memory of a task and has no effect on the trees.
    """

    max_depth: int = 0
    max_features: str = "all"
    min_leaf: int = 1
    min_split: int = 2
    n_trees: int = 100
    seed: int = DEFAULT_SEED
    task_rows: int = TASK_ROWS

    def __post_init__(self):
        is_valid = (
            0 <= self.max_depth <= UNLIMITED_DEPTH
            and self.max_features in MAX_FEATURES_STRATEGIES
            and min(self.min_leaf, self.min_split - 1, self.n_trees, self.task_rows)
            >= 1
        )
        if not is_valid:
            raise ValueError(f"Invalid forest settings: {self}")

    def fit(self, training: TrainingSet) -> "ForestRegressor":
        """Fit the forest on all training rows."""
        dataset = BinnedDataset.of(training, self.seed)
        trees = self.trees(training.encoder.n_inputs)
        rule = SplitRule(trees, dataset.slots, dataset.unit)
        top_tree_dfs = []
        subtree_dfs = []
        for tree_batch in iter_tree_batches(dataset.table, dataset.count, self.n_trees):
            task_inputs = dataset.for_trees(tree_batch)
            top_splits = grow_top_trees(
                task_inputs, trees, tree_batch, rule, self.task_rows
            )
            blocks = build_node_blocks(task_inputs, trees, top_splits)
            top_tree_dfs.append(build_top_tree_table(task_inputs, top_splits))
            subtree_dfs.append(
                checkpoint_dataframe(
                    grow_crowns(blocks, dataset.count * len(tree_batch), rule)
                )
            )
        top_tree = TopTree.of(reduce(DataFrame.union, top_tree_dfs), dataset.slots)
        subtrees = reduce(DataFrame.union, subtree_dfs)
        return ForestRegressor(
            self, training.encoder, dataset.labels, top_tree, subtrees
        )

    def trees(self, n_inputs: int) -> list[TreeConfig]:
        """Build each tree's configuration for the given number of input features."""
        limits = (self.max_depth or UNLIMITED_DEPTH, self.min_split, self.min_leaf)
        n_candidates = MAX_FEATURES_STRATEGIES[self.max_features](n_inputs)
        return [
            TreeConfig(seed, *limits, n_candidates)
            for seed in generate_tree_seeds(self.n_trees, self.seed)
        ]


@dataclass(frozen=True)
class ForestRegressor:
    """A fitted forest, stored as DataFrames, that averages its trees' predictions.

    With very few training rows a bootstrap sample may be empty, in which case its tree is omitted.
    """

    settings: RandomForest
    encoder: InputEncoder
    labels: ColumnStatistics
    trunk: TopTree
    crowns: DataFrame

    def predict(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a ``predicted`` column to the rows. ``key`` must name a unique bigint column."""
        if self._compact:
            scored = self._compact.predict(repartition_if_small(rows))
        else:
            batch_sums = (
                checkpoint_dataframe(
                    summarize(
                        batch_df, ["key"], total="sum(total)", n_trees="sum(n_trees)"
                    )
                )
                for batch_df in self._ask(
                    self.encoder.encode(rows, key), "bigint(key)", votes_by_key
                )
            )
            all_sums = reduce(DataFrame.union, batch_sums)
            means = summarize(
                all_sums, [f"key AS {key}"], predicted="sum(total) / sum(n_trees)"
            )
            scored = rows.join(means, key, "left")
        # A floating-point mean can fall just outside the range of the labels.
        low = number(self.labels.min_value)
        high = number(self.labels.max_value)
        clipped = f"greatest(least(predicted, {high}), {low}) AS predicted"
        return scored.selectExpr("* EXCEPT (predicted)", clipped)

    def tree_numbers(self) -> list[int]:
        """Return the sorted indices of the trees present in the forest."""
        roots = self.trunk.nodes.filter(f"id & {NODE_MASK} = 1").selectExpr("id >> 32")
        return sorted(tree for (tree,) in roots.collect())

    def nodes(self) -> DataFrame:
        """Return one row per node.

        Columns are ``id``, ``tree``, ``input_no`` (-1 for a leaf), ``threshold``, ``value`` and
        ``gain``.
        """
        slots = self.trunk.slots
        subtree_nodes = unpack_subtree_nodes(self.crowns, slots)
        return subtree_nodes.union(
            self.trunk.nodes.select(subtree_nodes.columns)
        ).selectExpr(
            "id",
            "id >> 32 AS tree",
            f"{array_literal(slots.input_nos.tolist(), 'int')}[slot] AS input_no",
            f"{array_literal(slots.thresholds.tolist(), 'double')}[slot] AS threshold",
            "value",
            "gain",
        )

    def importances(self) -> DataFrame:
        """Return each feature's share of the training error reduction, averaged over trees."""
        splits = self.nodes().filter("input_no >= 0")
        return compute_feature_importances(splits, self.encoder.names()).drop(
            "n_splits"
        )

    def split_gains(self, rows: DataFrame) -> DataFrame:
        """Return each split's ``tree``, ``input_no`` and ``gain``, evaluated on ``rows``.

        The rows must be encoded and have a ``label`` column.
        """
        batch_sums = (
            checkpoint_dataframe(
                summarize(leaves, ["id"], n_rows="sum(n_rows)", total="sum(total)")
            )
            for leaves in self._ask(rows, "double(label)", labels_by_leaf)
        )
        ancestor_steps = reduce(DataFrame.union, batch_sums).selectExpr(
            "*", f"explode(sequence(0, {UNLIMITED_DEPTH - 1})) AS up"
        )
        children = ancestor_steps.selectExpr(
            "*", f"(id & {NODE_MASK}) >> up AS child"
        ).filter("child > 1")
        child_stats = summarize(
            children,
            by=[f"(id & {~NODE_MASK}) + child div 2 AS id"],
            **{
                f"{side}_{name}": f"sum(if(child % 2 = {parity}, {name}, 0))"
                for parity, side in enumerate(("left", "right"))
                for name in ("n_rows", "total")
            },
        )
        splits = self.nodes().filter("input_no >= 0").join(child_stats, "id", "left")
        return splits.selectExpr("tree", "input_no", f"{SPLIT_GAIN} AS gain")

    def export(self, location: str) -> dict:
        """Write the forest's tables under ``location`` and return the model metadata."""
        folder = f"forest-{uuid.uuid4().hex[:12]}"
        # A row can hold many megabytes, so the writer must check its buffer size after every row.
        options = {
            "parquet.page.size.row.check.min": 1,
            "parquet.block.size": ROW_GROUP_BYTES,
        }
        self.crowns.write.options(**options).parquet(f"{location}/{folder}/crowns")
        self.trunk.nodes.write.parquet(f"{location}/{folder}/trunk")
        return {
            "settings": asdict(self.settings),
            "encoder": self.encoder.to_json(),
            "labels": asdict(self.labels),
            "edges": self.trunk.slots.edges,
            "tables": folder,
        }

    @classmethod
    def restore(cls, spark: SparkSession, location: str, data: dict) -> Self:
        """Load a model from the tables and metadata produced by ``export``."""
        folder = f"{location}/{data['tables']}"
        encoder = InputEncoder.from_json(data["encoder"])
        slots = SlotLayout(data["edges"], len(encoder.categories.values))
        return cls(
            RandomForest(**data["settings"]),
            encoder,
            ColumnStatistics(**data["labels"]),
            TopTree.of(spark.read.parquet(f"{folder}/trunk"), slots),
            pack_subtrees(spark.read.parquet(f"{folder}/crowns"), slots),
        )

    @cached_property
    def _compact(self) -> CompactRegressor | None:
        """An in-memory copy of the forest to send to tasks, or None if it has too many nodes."""
        (n_subtree_nodes,) = self.crowns.selectExpr("coalesce(sum(n_nodes), 0)").first()
        if self.trunk.n_nodes + n_subtree_nodes > MAX_CARRIED_NODES:
            return None
        nodes = (
            self.nodes()
            .select("id", "input_no", "threshold", "value")
            .toArrow()
            .sort_by("id")
        )
        ids, feature_indices, thresholds, values = map(vector, nodes.columns)
        roots = np.flatnonzero(ids & NODE_MASK == 1)
        children = np.searchsorted(ids, get_left_child_ids(ids))[:, None] + (0, 1)
        weights = (0.0, 1 / len(roots)) if len(roots) else (self.labels.mean_value, 0.0)
        trees = TreeEnsemble(
            roots, feature_indices, thresholds, children, values, *weights
        )
        return CompactRegressor(self.encoder, trees)

    def _ask(
        self,
        rows: DataFrame,
        payload_expr: str,
        aggregate: Callable[[DataFrame, TopTreeSplits], DataFrame],
    ) -> Iterator[DataFrame]:
        """Route encoded rows through each batch of trees and yield the result of ``aggregate``.

        Each row is tagged with the value of ``payload_expr``, and dropped if that is null.
        """
        select_exprs = (f"{payload_expr} AS figure", *self.trunk.slots.of_row())
        binned_df = checkpoint_dataframe(
            repartition_if_small(rows)
            .selectExpr(*select_exprs)
            .filter("figure IS NOT NULL")
        )
        n_rows = binned_df.count()
        n_trees = self.settings.n_trees
        max_trees = math.ceil(
            n_trees * MAX_BROADCAST_SPLITS / max(self.trunk.n_nodes, 1)
        )
        for tree_batch in iter_tree_batches(rows, n_rows, n_trees):
            for sub_batch in batched(tree_batch, min(max_trees, n_trees)):
                top_splits = self.trunk.forks(sub_batch)
                probes = route_to_subtrees(binned_df, "figure", sub_batch, top_splits)
                yield aggregate(
                    with_probes(self.crowns, probes, n_rows, sub_batch), top_splits
                )
