"""Tests for the k-nearest-neighbour join against a brute-force search."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phaseband.models.predictors import dense_inputs
from phaseband.operators import sizing
from phaseband.operators.arrow import to_array_column
from phaseband.operators.neighbours import cells, join
from phaseband.operators.neighbours.join import nearest_neighbours
from phaseband.operators.neighbours.kd import nearest_in_cell
from phaseband.plans.traffic.neighbours import knn_join, knn_join_approx
from tests.support import assert_rows, make_df, to_sorted_tuples

ENCODED_SCHEMA = "key bigint, measures array<double>, category int, label double"
N_CATEGORIES = 5


def generate_encoded_rows(seed, n_rows, categories):
    """Generate points on a coarse grid to force distance ties; a third are duplicates, a few outliers."""
    rng = np.random.default_rng(seed)
    features = np.round(rng.normal(size=(n_rows, 3)), 1)
    row_categories = rng.choice(categories, n_rows)
    features[: n_rows // 3], row_categories[: n_rows // 3] = 0.2, categories[0]
    features[-3:] *= 60
    return rng.permutation(n_rows) * 2**40, features, row_categories


def make_encoded_df(spark, keys, features, categories):
    return make_df(
        spark, zip(keys, features, categories, 0.0 * keys, strict=True), ENCODED_SCHEMA
    )


def brute_force_knn(queries, history, k):
    history_vectors = dense_inputs(history[1], history[2], 3 + N_CATEGORIES)
    for key, query_vector in zip(
        queries[0], dense_inputs(queries[1], queries[2], 3 + N_CATEGORIES), strict=True
    ):
        distances = np.linalg.norm(history_vectors - query_vector, axis=1)
        for rank, row in enumerate(
            np.lexsort((history[0], distances.round(9)))[:k], start=1
        ):
            yield int(key), rank, int(history[0][row]), float(distances[row])


def run_knn_join(spark, queries, history, k, exact=True):
    neighbours_df = nearest_neighbours(
        make_encoded_df(spark, *queries), make_encoded_df(spark, *history), k, exact
    )
    return neighbours_df.select("key", "neighbour_rank", "neighbour", "distance")


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(1, 700),
    st.integers(1, 12),
    st.sampled_from([0.0, 1.0, 2.0]),
    st.integers(0, 99),
)
def test_nearest_in_cell_matches_brute_force(n_points, k, penalty, seed):
    keys, points, _ = generate_encoded_rows(seed, n_points, [0])
    _, probes, _ = generate_encoded_rows(seed + 1, 20, [0])
    _, actual, _ = nearest_in_cell(
        points, keys, probes, np.full(len(probes), penalty), k
    )
    distances = np.sqrt(np.square(probes[:, None] - points).sum(axis=2) + penalty)
    assert actual.tolist() == [
        row
        for probe_dists in distances
        for row in np.lexsort((keys, probe_dists.round(9)))[:k]
    ]


def test_cell_search_peak_memory_is_under_twice_the_output_size():
    rng, n_probes = np.random.default_rng(0), 30_000
    zeros = np.zeros(n_probes, np.int32)
    probes = pa.table(
        {
            "key": np.arange(n_probes),
            "measures": to_array_column(rng.random((n_probes, 3))),
            **dict.fromkeys(["category", "space", "cell", "part"], zeros),
            **dict.fromkeys(["penalty", "label"], 0.0 * zeros),
        }
    )
    tracemalloc.start()
    results = join._search_cell(9, probes, probes.slice(0, 100))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert results["key"].equals(probes["key"])
    assert peak_bytes < 2 * results["found"].nbytes


def test_join_is_exact_with_many_split_cells_and_skewed_queries(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CELL_ROWS", 40)
    monkeypatch.setattr(cells, "MAX_CELLS", 64)
    monkeypatch.setattr(sizing, "MAX_PROBES_PER_TASK", 60)
    history = generate_encoded_rows(1, 3_000, [0, 1, 2, -1])
    queries = generate_encoded_rows(2, 600, [3, 0, 1, 2, 4, -1])
    history[2][1_500:1_502] = 3
    assert_rows(
        run_knn_join(spark, queries, history, 5), brute_force_knn(queries, history, 5)
    )


def test_probes_per_query_stay_bounded_when_history_exceeds_cell_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "MAX_CELL_ROWS", 100)
    monkeypatch.setattr(cells, "MAX_CELLS", 8)
    probes_spy = mock.Mock(wraps=join.probe_groups)
    monkeypatch.setattr(join, "probe_groups", probes_spy)
    rng, n_probes = np.random.default_rng(0), []
    queries, *histories = (
        (np.arange(n), rng.random((n, 3)), np.full(n, -1)) for n in (100, 2_000, 16_000)
    )
    for history in histories:
        assert_rows(
            run_knn_join(spark, queries, history, 5),
            brute_force_knn(queries, history, 5),
        )
        calls = (call.args for call in probes_spy.call_args_list)
        n_probes.append(
            sum(probes.count() for probes, _, keys, *_ in calls if "part" in keys)
        )
        probes_spy.reset_mock()
    assert n_probes[1] < 1.5 * n_probes[0] < 600


def test_join_is_exact_with_few_queries_and_many_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CELL_ROWS", 40)
    history = generate_encoded_rows(8, 2_000, [0, 1])
    queries = generate_encoded_rows(9, 8, [0, 1, -1])
    assert_rows(
        run_knn_join(spark, queries, history, 5), brute_force_knn(queries, history, 5)
    )


@pytest.mark.parametrize("exact", [True, False])
def test_returns_all_history_rows_when_fewer_than_k(spark, exact):
    history = generate_encoded_rows(3, 4, [0, 1])
    queries = generate_encoded_rows(4, 9, [0, 1, -1])
    assert_rows(
        run_knn_join(spark, queries, history, 5, exact),
        brute_force_knn(queries, history, 5),
    )


@pytest.mark.parametrize(("n_queries", "n_history"), [(0, 9), (9, 0)])
def test_returns_no_rows_when_either_side_is_empty(spark, n_queries, n_history):
    assert_rows(
        run_knn_join(
            spark,
            generate_encoded_rows(5, n_queries, [0]),
            generate_encoded_rows(6, n_history, [0]),
            5,
        ),
        [],
    )


def recall(approximate, exact):
    assert [row[:2] for row in approximate] == [row[:2] for row in exact]
    assert len({(key, neighbour) for key, _, neighbour, _ in approximate}) == len(
        approximate
    )
    kth_distance = {key: distance for key, _, _, distance in exact}
    return np.mean(
        [distance <= kth_distance[key] + 1e-9 for key, _, _, distance in approximate]
    )


def test_approximate_join_has_high_recall_and_is_independent_of_parallelism(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    history, queries = (
        (np.arange(n), rng.normal(size=(n, 3)), np.zeros(n, int)) for n in (70_000, 300)
    )
    approximate = to_sorted_tuples(
        run_knn_join(spark, queries, history, 5, exact=False)
    )
    assert recall(approximate, sorted(brute_force_knn(queries, history, 5))) >= 0.9
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert (
        to_sorted_tuples(run_knn_join(spark, queries, history, 5, exact=False))
        == approximate
    )


def test_approximate_query_returns_k_neighbours_per_request(spark, awkward_folder):
    assert (
        recall(
            to_sorted_tuples(knn_join_approx(spark, awkward_folder)),
            to_sorted_tuples(knn_join(spark, awkward_folder)),
        )
        >= 0.9
    )
