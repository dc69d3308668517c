"""Tests for weight distribution, rebalancing and slot assignment in the weighted hash tree."""

import zlib
from collections import Counter

import numpy as np
import pytest

from phaseband.llm import queries
from phaseband.llm.sharding import Shard, Topology, assign_shards, with_shard
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    read_test_rows,
)
from tests.support import assert_rows, to_sorted_tuples

TOPOLOGY = Topology.regular(n_regions=3, racks_per_region=2, shards_per_rack=2)


def get_shard_assignments(spark, topology):
    keys_df = spark.range(60_000).toDF("doc_id")
    return with_shard(keys_df, topology).toArrow().sort_by("doc_id")["shard"].to_numpy()


def assert_contiguous_slots(placements):
    shard_sizes = Counter(shard for shard, _ in placements)
    assert sorted(placements) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_unbalanced_topology_distributes_rows_by_weight_regardless_of_shard_order(
    spark,
):
    specs = [
        ("eu", "a", 1),
        ("eu", "a", 3),
        ("eu", "b", 0.5),
        ("us", "a", 5.5),
        ("us", "b", 0),
    ]
    shards = tuple(Shard(shard_id, *spec) for shard_id, spec in enumerate(specs))
    actual = get_shard_assignments(spark, Topology(shards))
    assert np.bincount(actual) / len(actual) == pytest.approx(
        [0.1, 0.3, 0.05, 0.55], abs=0.01
    )
    assert np.array_equal(actual, get_shard_assignments(spark, Topology(shards[::-1])))


def test_distributes_rows_evenly_across_thousands_of_shards(spark):
    sizes = np.bincount(get_shard_assignments(spark, Topology.regular(5, 20, 20)))
    assert len(sizes) == 2_000 and sizes.var() == pytest.approx(sizes.mean(), rel=0.15)


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark):
    extended = TOPOLOGY.extended(Shard(12, "region-0", "rack-1"))
    topologies = (
        TOPOLOGY,
        extended,
        extended.extended(Shard(13, "region-0", "rack-1")),
    )
    first, second, third = (
        get_shard_assignments(spark, topology) for topology in topologies
    )
    assert set(second[first != second]) == {12} and set(third[second != third]) == {13}
    assert np.bincount(third) / len(third) == pytest.approx([1 / 14] * 14, abs=0.005)


def test_rows_move_only_within_or_into_reweighted_subtrees(spark):
    before = get_shard_assignments(spark, TOPOLOGY)

    def get_sources_and_targets(weights):
        after = get_shard_assignments(spark, TOPOLOGY.reweighted(weights))
        return set(before[before != after]), set(after[before != after])

    assert get_sources_and_targets({0: 1.5, 1: 0.5}) == ({1}, {0})
    assert get_sources_and_targets({0: 1.5, 1: 1.5, 2: 0.5, 3: 0.5}) == ({2, 3}, {0, 1})
    assert get_sources_and_targets({0: 3})[1] <= {0, 1, 2, 3}


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    corpus = documents(spark, make_edge_case_documents() + [(7, "same id", "a")] * 40)
    actual = assign_shards(
        corpus.selectExpr("*", "'old' AS shard", "'old' AS slot"), TOPOLOGY
    ).toArrow()
    assert_rows(actual.drop_columns(["shard", "slot"]), corpus)
    assert_contiguous_slots(to_sorted_tuples(actual.select(["shard", "slot"])))
    assert len(set(to_sorted_tuples(actual.select(["doc_id", "shard"])))) == len(
        actual["doc_id"].unique()
    )
    assert assign_shards(documents(spark, []), TOPOLOGY).isEmpty()


def test_rejects_invalid_topologies():
    with pytest.raises(ValueError, match="same number"):
        TOPOLOGY.extended(Shard(0, "a", "b"))
    with pytest.raises(ValueError, match="Weights"):
        TOPOLOGY.reweighted({0: -1})


def test_query_assigns_every_document_without_python_udfs(spark, medium_folder):
    placement_df = queries.shard_placement(spark, medium_folder)
    actual = placement_df.toArrow()
    texts = [
        (n, text.encode())
        for n, text in read_test_rows(medium_folder, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in texts
    ]
    assert_rows(actual.select(["doc_id", "size", "text_crc32", "law"]), expected)
    assert_contiguous_slots(to_sorted_tuples(actual.select(["shard", "slot"])))
    assert "ReadSchema: struct<doc_id:bigint>" in get_physical_plan(placement_df)
    expected_moves = {
        (shard, new_shard) for shard in range(8) for new_shard in (shard, 8)
    }
    assert (
        set(to_sorted_tuples(actual.select(["shard", "grown_shard"]))) == expected_moves
    )
    assert not any(
        node in get_physical_plan(placement_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )
