"""Test embedding deduplication against brute force, and the quality of learned binary codes."""

import numpy as np
import pyarrow as pa
import pytest

from phaseband.llm import bucket_join, queries
from phaseband.llm.binary_codes import (
    DenseClusters,
    Quantiser,
    fit_codes,
    learn_rotation,
    normalize_vectors,
)
from phaseband.llm.embedding_dedup import cluster_embeddings
from tests.llm.support import get_component_min_ids, make_partitioned_df, read_test_rows
from tests.support import assert_rows, to_sorted_tuples


def embeddings(spark, ids, vectors):
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(list(vectors), pa.list_(pa.float64())),
    ]
    return make_partitioned_df(spark, pa.table(columns, ["vec_id", "embedding"]))


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """Return a random vector with exactly the given cosine similarity to each unit vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * np.vecdot(noise, unit_vectors)[:, None]
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = get_component_min_ids(ids, np.argwhere(adjacency).tolist())
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, n, min_id, i == min_id)
        for i, n, min_id in zip(ids, degrees, component_ids, strict=True)
    ]


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bucket_join, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(0)
    bases = normalize_vectors(rng.standard_normal((300, 32)))
    dense_cluster = make_vectors_at_cosine(bases[[0] * 200], 0.9995, rng)
    border_points = make_vectors_at_cosine(bases[[0] * 3], 0.97, rng)
    small_cluster = make_vectors_at_cosine(bases[[1] * 12], 0.999, rng)
    angles = 0.18 * np.arange(1, 9)[:, None]
    chain = np.cos(angles) * bases[2] + np.sin(angles) * make_vectors_at_cosine(
        bases[[2]], 0, rng
    )
    vectors = np.vstack(
        [
            bases,
            dense_cluster,
            border_points,
            small_cluster,
            chain,
            dense_cluster[:5],
            3 * small_cluster[:2],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    assert_rows(
        cluster_embeddings(embeddings(spark, ids, vectors)),
        brute_force_dedup(ids, vectors),
    )


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    bases = normalize_vectors(rng.standard_normal((2_000, 64)))
    vectors = np.vstack(
        [
            bases,
            make_vectors_at_cosine(bases[:1_000], 0.9501, rng),
            make_vectors_at_cosine(bases[1_000:], 0.9499, rng),
        ]
    )
    result_df = cluster_embeddings(
        embeddings(spark, range(4_000), vectors), sample_size=1_000
    )
    degrees_above, degrees_below, *paired_degrees = np.reshape(
        [row[1] for row in to_sorted_tuples(result_df)], (4, -1)
    )
    assert (
        degrees_above.mean() >= 0.95
        and degrees_above.max() == 1
        and not degrees_below.any()
    )
    assert np.array_equal([degrees_above, degrees_below], paired_degrees)


def test_invalid_vectors_are_unmatched_and_extreme_magnitudes_match_by_direction(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ] * 2
    valid_vectors = [
        [3.0, 4.0],
        [3e300, 4e300],
        [3e-310, 4e-310],
        [3.0, 4.0, 0.0],
        *[[-3.0, -4.0]] * 3,
    ]
    result_df = cluster_embeddings(
        embeddings(
            spark,
            [*range(14), 22, 21, 20, 23, 24, 24, None],
            invalid_vectors + valid_vectors,
        )
    )
    matched = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (None, 2, 24, False),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(14), 23)]
    assert_rows(result_df, [*singletons, *matched, *[(24, 2, 24, True)] * 2])


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [], [])).isEmpty()


def test_learned_rotation_improves_quantisation_and_bits_are_balanced():
    rng = np.random.default_rng(2)
    sample = normalize_vectors(
        1 + rng.standard_normal((4_000, 100)) * np.linspace(0.1, 3, 100)
    )
    components = sample[:, -16:] - sample[:, -16:].mean(axis=0)
    l1_norms = [
        np.abs(
            components
            @ learn_rotation(components, np.random.default_rng(0), n_iterations)
        ).sum()
        for n_iterations in (0, 3, 30)
    ]
    assert l1_norms[0] < l1_norms[1] < l1_norms[2]
    bits = np.unpackbits(
        Quantiser.fit(sample, rng).encode(sample).view(np.uint8), axis=1
    )
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.06


@pytest.mark.parametrize(("width", "offset"), [(2, 0), (64, 0), (64, 2), (384, 0.5)])
def test_hash_tables_maintain_recall_across_dimensions_and_anisotropy(width, offset):
    rng = np.random.default_rng(3)
    sample, holdout = np.split(
        normalize_vectors(offset + rng.standard_normal((4_000, width))), 2
    )
    quantiser, tables = fit_codes(sample, 0.95, n_tables=32, recall=0.98, seed=0)
    differing_bits = quantiser.encode(holdout) ^ quantiser.encode(
        make_vectors_at_cosine(holdout, 0.95, rng)
    )
    assert np.mean(tables.first_match(differing_bits) >= 0) >= 0.95


def test_all_pairs_in_dense_cluster_meet_threshold():
    rng = np.random.default_rng(4)
    unit_vectors = normalize_vectors(
        np.array([1.0, 0, 0]) + 0.12 * rng.standard_normal((2_000, 3))
    )
    members = unit_vectors[
        DenseClusters.find(unit_vectors, 0.95).assign(unit_vectors) == 0
    ]
    assert len(members) > 500 and 0.95 <= (members @ members.T).min() < 0.951


def test_query_matches_brute_force(spark, medium_folder):
    ids, vectors = zip(
        *read_test_rows(medium_folder, "embeddings", "vec_id", "embedding"), strict=True
    )
    result_df = queries.embedding_near_duplicates(spark, medium_folder)
    assert_rows(result_df, brute_force_dedup(ids, np.array(vectors)))
