"""Test the bucket join and connected components against brute-force enumeration."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from phaseband.llm import bucket_join, frames
from phaseband.llm.components import with_component_ids
from phaseband.operators import sizing
from phaseband.operators.arrow import rebatch_by_key
from tests.llm.support import get_component_min_ids
from tests.support import assert_rows, make_df


def test_splits_hot_buckets_into_small_cells_and_emits_each_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr(bucket_join, "BLOCK_ROWS", 10)
    monkeypatch.setattr(bucket_join, "PAIRS_AT_ONCE", 50)
    node_keys = (
        [(1, -1)] * 80
        + [(1, 0)] * 40
        + [(1, 1)] * 25
        + [(2, 0)] * 300
        + [(2, -1), (3, -1)] * 3
    )
    rows = [(node, *key) for node, key in enumerate(node_keys)]
    entries_df = make_df(spark, rows, "node bigint, bucket bigint, party int")
    cells = (
        bucket_join.assign_join_cells(entries_df)
        .orderBy("cell", "party", "node")
        .toArrow()
    )
    pair_counts = Counter(
        tuple(sorted(batch["node"].take(list(pair)).to_pylist()))
        for batch in rebatch_by_key(cells.to_batches(max_chunksize=7), "cell")
        for pairs in bucket_join.iter_pair_indices(batch)
        for pair in zip(*pairs, strict=True)
    )
    assert pair_counts == Counter(
        (left, right)
        for (left, left_key), (right, right_key) in combinations(
            enumerate(node_keys), 2
        )
        if left_key[0] == right_key[0]
        and (left_key[1] != right_key[1] or left_key[1] == -1)
    )
    assert max(Counter(cells["cell"].to_pylist()).values()) < 45
    assert sum(node_keys[node] == (2, 0) for node in cells["node"].to_pylist()) == 300


def test_size_estimates_split_hot_bucket_without_losing_pairs(spark):
    entries_df = spark.range(12_000).selectExpr(
        "id AS node",
        "if(id < 4000, -1, id div 2) AS bucket",
        f"{bucket_join.NO_GROUP} AS party",
    )
    cells = (
        bucket_join.assign_join_cells(entries_df)
        .orderBy("cell", "party", "node")
        .toArrow()
    )
    degrees = sum(
        np.bincount(batch["node"].take(np.concatenate(pairs)), minlength=12_000)
        for batch in rebatch_by_key(cells.to_batches(), "cell")
        for pairs in bucket_join.iter_pair_indices(batch)
    )
    assert degrees.tolist() == [3_999] * 4_000 + [1] * 8_000
    assert max(Counter(cells["cell"].to_pylist()).values()) < 3 * bucket_join.BLOCK_ROWS


def test_finds_components_of_path_and_star_graphs_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(sizing, "MAX_PROBES_PER_TASK", 40)
    nodes = np.random.default_rng(0).permutation(200).tolist()
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *((nodes[70], n) for n in nodes[70:190]),
    ]
    ids = [None, *range(1_199, 1_000, -1)]
    nodes_df = spark.createDataFrame(pa.table({"id": ids, "node": range(200)}))
    result_df = with_component_ids(
        nodes_df, make_df(spark, edges * 2, "node bigint, other bigint"), "id"
    )
    assert_rows(
        result_df, zip(ids, range(200), get_component_min_ids(ids, edges), strict=True)
    )
