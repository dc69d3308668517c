"""Tests for the distributed random forest, using a simple recursive tree as the reference."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from phaseband.models.bins import SlotLayout, fit_slots
from phaseband.models.forest import crowns, regression, samples
from phaseband.models.forest.parcels import NodeBlock
from phaseband.models.forest.regression import RandomForest
from phaseband.models.forest.splitting import NODE_MASK, SplitRule, sum_sample_stats
from phaseband.models.forest.trunk import grow_top_trees
from phaseband.models.saving import load_model, save_model
from phaseband.operators import sizing
from phaseband.operators.aggregates import summarize
from tests.support import to_sorted_tuples
from tests.trees import ENCODER, Sample, fit_tree


def bootstrap_counts(training, forest):
    """Return how many times each row appears in each tree's bootstrap sample."""
    binned = samples.BinnedDataset.of(training, forest.seed)
    trees = forest.trees(ENCODER.n_inputs)
    per_row = replace(
        binned, table=binned.rows.selectExpr("*", "1 AS n_rows", "key AS total")
    )
    sampled = (
        per_row.samples(per_row.for_trees(range(forest.n_trees)), trees)
        .toArrow()
        .to_pandas()
    )
    counts = np.zeros((forest.n_trees, training.n_rows), int)
    counts[sampled.id.to_numpy() >> 32, sampled.total // sampled.weight] = (
        sampled.weight
    )
    return counts


def test_bootstrap_counts_are_independent_poisson(spark):
    training = Sample(20_000, n_values=1_000).training_set(spark)
    counts = bootstrap_counts(training, RandomForest(n_trees=20))
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.01
    )
    assert np.abs(np.corrcoef(counts) - np.eye(20)).max() < 0.04


def test_bin_edges_use_all_rows_regardless_of_partitioning(spark):
    sample = Sample(60_000, n_values=10**9)
    training = sample.training_set(spark)
    edges = fit_slots(training, 64).edges
    assert (
        edges
        == fit_slots(replace(training, rows=training.rows.repartition(5)), 64).edges
    )
    assert (
        np.bincount(np.searchsorted(edges[0], sample.inputs[:, 0])).max() < 60_000 / 44
    )


@pytest.mark.parametrize(
    "forest",
    [
        RandomForest(n_trees=1),
        RandomForest(n_trees=1, max_depth=6, min_leaf=4, min_split=10),
        RandomForest(n_trees=1, max_depth=6, min_leaf=4, min_split=10, task_rows=80),
        RandomForest(n_trees=1, max_depth=2, task_rows=20),
    ],
    ids=["full", "limited", "trunk and crowns", "trunk only"],
)
def test_tree_matches_recursive_reference_on_bootstrap_sample(spark, forest):
    sample = Sample(600)
    [weights] = bootstrap_counts(sample.training_set(spark), forest)
    expected, _ = fit_tree(
        sample.inputs,
        sample.labels,
        weights,
        forest.max_depth or 30,
        forest.min_split,
        forest.min_leaf,
    )
    actual = sample.predicted_by(spark, forest.fit(sample.training_set(spark)))
    assert actual[weights > 0] == pytest.approx(expected[weights > 0], abs=1e-8)


@pytest.mark.parametrize("max_features", ["sqrt", "all"])
def test_continuous_features_give_same_trees_for_any_task_size_and_parallelism(
    spark, monkeypatch, max_features
):
    training = Sample(1_500, n_values=10**9).training_set(spark)
    forest = RandomForest(n_trees=4, max_features=max_features)
    baseline = forest.fit(training)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 11)
    repartitioned = replace(training, rows=training.rows.repartition(3))
    refitted = replace(forest, task_rows=150).fit(repartitioned)
    assert refitted.trunk.depth > baseline.trunk.depth
    assert (
        refitted.nodes()
        .toArrow()
        .sort_by("id")
        .equals(baseline.nodes().toArrow().sort_by("id"))
    )
    assert baseline.crowns.where(f"root & {NODE_MASK} < 4").isEmpty()


def test_small_forest_scores_without_shuffle_and_matches_join_based_scoring(
    spark, monkeypatch
):
    sample = Sample(600, n_values=10**9)
    holdout = Sample(200, n_values=10**9, seed=1)
    model = RandomForest(n_trees=2, max_depth=3, task_rows=50).fit(
        sample.training_set(spark)
    )
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    plan = (
        model.predict(holdout.traffic(spark), "row_id")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString()
    expected = holdout.predicted_by(spark, model)
    monkeypatch.setattr(regression, "MAX_CARRIED_NODES", 2)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    assert holdout.predicted_by(spark, replace(model)) == pytest.approx(expected)


@pytest.mark.parametrize("task_rows", [150, 5_000], ids=["deep trunk", "short trunk"])
def test_feature_importances_average_normalised_gains_across_trees(spark, task_rows):
    sample = Sample(900)
    forest = RandomForest(n_trees=20, max_depth=3, task_rows=task_rows)
    gains = [
        fit_tree(sample.inputs, sample.labels, weights, 3)[1]
        for weights in bootstrap_counts(sample.training_set(spark), forest)
    ]
    _, names, importances = zip(
        *to_sorted_tuples(forest.fit(sample.training_set(spark)).importances()),
        strict=True,
    )
    assert list(names) == ENCODER.names()
    assert importances == pytest.approx(
        np.mean([gain / gain.sum() for gain in gains], axis=0)
    )


def test_duplicate_rows_are_aggregated_before_per_tree_replication(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_PROBES_PER_TASK", 200)
    monkeypatch.setattr(regression, "MAX_CARRIED_NODES", 2)
    sample = Sample(1_500, n_values=2, n_equal=500)
    training = sample.training_set(spark)
    assert (
        samples.BinnedDataset.of(training, 0).count <= 2**3 * 3 * samples.CELLS_PER_BIN
    )
    save_model(
        spark, RandomForest(n_trees=3, task_rows=200).fit(training), str(tmp_path)
    )
    predicted = sample.predicted_by(spark, load_model(spark, str(tmp_path)))
    assert np.ptp(predicted[:500]) < 1e-12
    assert np.mean((predicted - sample.labels) ** 2) < 0.12


def test_split_samples_candidate_features_uniformly():
    trees = [tree._replace(n_tried=2) for tree in RandomForest(n_trees=900).trees(6)]
    slots = SlotLayout([[0.0]] * 6, n_categories=0)
    totals = [
        total for contrast in (1, 2, 9, 3, 4, 5) for total in (-contrast, contrast)
    ] + [0]
    stats = np.tile([[5] * 12 + [10], [5] * 12 + [10], totals], 900)
    roots = (np.arange(900) << 32 | 1).repeat(slots.count)
    nodes = SplitRule(trees, slots, 1.0).split(
        roots, np.tile(np.arange(slots.count), 900), stats
    )
    # The highest-gain feature is chosen whenever it is one of the two sampled out of six.
    assert np.mean(slots.input_nos[nodes.slot] == 2) == pytest.approx(1 / 3, abs=0.05)


@pytest.mark.parametrize("n_rows", [1, 30])
def test_constant_labels_give_no_splits_and_zero_importance(spark, n_rows):
    sample = Sample(n_rows)
    sample.labels[:] = 0.1
    model = RandomForest(n_trees=10).fit(sample.training_set(spark))
    assert set(sample.predicted_by(spark, model)) == {0.1}
    assert {importance for *_, importance in to_sorted_tuples(model.importances())} == {
        0
    }


def test_samples_are_shuffled_to_subtrees_in_blocks_without_per_level_joins(
    spark, monkeypatch
):
    grow_spy = mock.Mock(wraps=regression.grow_crowns)
    monkeypatch.setattr(regression, "grow_crowns", grow_spy)
    model = RandomForest(n_trees=2, task_rows=200).fit(
        Sample(2_000).training_set(spark)
    )
    shuffled_df = grow_spy.call_args.args[0]
    assert model.trunk.depth > 2 and shuffled_df.count() < 100
    assert "Join" not in shuffled_df._jdf.queryExecution().executedPlan().toString()


def test_forest_saved_with_unpacked_arrays_still_loads(spark, tmp_path):
    model = RandomForest(n_trees=2).fit(Sample(200).training_set(spark))
    metadata = model.export(str(tmp_path))
    node_index = f"(id & {NODE_MASK})"
    summarize(
        regression.unpack_subtree_nodes(model.crowns, model.trunk.slots),
        by=[
            f"id - {node_index} + shiftright({node_index}, length(bin({node_index})) - 3) AS root"
        ],
        nodes="sort_array(collect_list(struct(id, slot, value, gain)))",
    ).select(
        "root", "nodes.id", "nodes.slot", "nodes.value", "nodes.gain"
    ).write.parquet(
        f"{tmp_path}/arrays/crowns"
    )
    model.trunk.nodes.write.parquet(f"{tmp_path}/arrays/trunk")
    loaded = model.restore(spark, str(tmp_path), {**metadata, "tables": "arrays"})
    assert to_sorted_tuples(loaded.nodes()) == to_sorted_tuples(model.nodes())


def test_samples_with_identical_bins_are_shuffled_once_per_tree(spark, monkeypatch):
    grow_spy = mock.Mock(wraps=regression.grow_crowns)
    monkeypatch.setattr(regression, "grow_crowns", grow_spy)
    RandomForest(n_trees=2, max_depth=20).fit(
        Sample(1_000, n_values=2).training_set(spark)
    )
    (n_samples,) = grow_spy.call_args.args[0].selectExpr("sum(size)").first()
    assert n_samples == 2 * 2**3 * 3


def test_large_saved_forest_scores_rows_in_blocks(spark, tmp_path, monkeypatch):
    sample = Sample(2_000)
    probes_spy = mock.Mock(wraps=regression.with_probes)
    model = RandomForest(n_trees=2).fit(sample.training_set(spark))
    save_model(spark, model, str(tmp_path))
    expected = sample.predicted_by(spark, model)
    monkeypatch.setattr(regression, "MAX_CARRIED_NODES", 2)
    monkeypatch.setattr(regression, "with_probes", probes_spy)
    assert sample.predicted_by(
        spark, load_model(spark, str(tmp_path))
    ) == pytest.approx(expected)
    probes_df = probes_spy.call_args.args[1]
    assert probes_df.count() <= 2 * 4 * sizing.num_cores(probes_df)


def test_unbalanced_top_trees_take_one_scan_per_level(spark):
    binned = samples.BinnedDataset.of(Sample(2_000).training_set(spark), 0)
    trees = RandomForest(max_depth=10, max_features="sqrt", n_trees=3).trees(
        ENCODER.n_inputs
    )
    df_spy = mock.Mock(wraps=binned.for_trees(range(3)), sparkSession=spark)
    top_trees = grow_top_trees(
        df_spy, trees, range(3), SplitRule(trees, binned.slots, binned.unit), 100
    )
    assert (
        df_spy.mapInArrow.call_count
        == max(n & NODE_MASK for n in top_trees.nodes).bit_length()
        > 3
    )


@pytest.mark.parametrize("min_leaf", [1, 3])
@pytest.mark.parametrize("max_features", ["sqrt", "all"])
def test_histogram_and_sort_based_splits_match_on_wide_table(
    monkeypatch, max_features, min_leaf
):
    rng = np.random.default_rng(0)
    slots = SlotLayout([list(range(9))] * 7, n_categories=9)
    sample_slots = rng.integers(0, 10, (8, 1_000)) + 10 * np.arange(8)[:, None]
    weights = rng.integers(1, 4, 1_000)
    stats = np.array([weights**0, weights, weights * rng.integers(-5, 5, 1_000)])
    forest = RandomForest(max_features=max_features, min_leaf=min_leaf, n_trees=1)
    rule = SplitRule(forest.trees(16), slots, 1.0)
    subtrees = []
    for slots_per_sample in (0, 8, slots.count):
        monkeypatch.setattr(crowns, "SLOTS_PER_SAMPLE", slots_per_sample)
        subtrees.append(
            crowns._grow_subtrees(rule, [NodeBlock(1, False, sample_slots, stats)])
        )
    assert np.array_equal(subtrees[0], subtrees[1]) and np.array_equal(
        subtrees[0], subtrees[2]
    )


def test_only_smaller_child_is_aggregated_below_root(spark):
    binned = samples.BinnedDataset.of(Sample(2_000).training_set(spark), 0)
    trees = RandomForest(max_depth=10, max_features="sqrt", n_trees=3).trees(
        ENCODER.n_inputs
    )
    source_df, scans = binned.for_trees(range(3)), []

    def record_scan(*args):
        scans.append(source_df.mapInArrow(*args))
        return scans[-1]

    df_spy = mock.Mock(mapInArrow=record_scan, sparkSession=spark)
    top_trees = grow_top_trees(
        df_spy, trees, range(3), SplitRule(trees, binned.slots, binned.unit), 5_000
    )
    _, second_scan = scans
    n_aggregated_nodes = second_scan.select("id").distinct().count()
    assert (len(top_trees.nodes), n_aggregated_nodes) == (9, 3)


def test_histograms_are_skipped_at_max_depth():
    rng = np.random.default_rng(0)
    slots = SlotLayout([list(range(9))] * 7, n_categories=9)
    sample_slots = rng.integers(0, 10, (8, 5_000)) + 10 * np.arange(8)[:, None]
    stats = np.array([*np.ones((2, 5_000), int), sample_slots[:3].sum(axis=0)])
    rule = SplitRule(RandomForest(max_depth=3, n_trees=1).trees(16), slots, 1.0)
    with mock.patch.object(rule, "split", wraps=rule.split) as split_spy:
        nodes = crowns._grow_subtrees(rule, [NodeBlock(1, False, sample_slots, stats)])
    assert split_spy.call_count == 3 and list(nodes.id) == list(range(1, 16))
    assert nodes.value[7:] @ nodes.n_rows[7:] == pytest.approx(stats[2].sum())


@pytest.mark.parametrize("n_rows", [3, 2**29 - 1, 2**40])
def test_sample_stats_are_summed_exactly_for_any_row_count(n_rows):
    stats = np.array([[n_rows, n_rows, 1], [n_rows, 3 * n_rows, 2], [-5, 2**60, -7]])
    expected = [[2 * n_rows, 1], [4 * n_rows, 2], [2**60 - 5, -7]]
    assert sum_sample_stats(np.array([[0, 0, 1]]), stats, 2).tolist() == expected
