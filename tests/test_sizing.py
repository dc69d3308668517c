"""Test handling of tables too large to broadcast and groups too large for a single task."""

import numpy as np
import pytest

from phaseband.operators import arrow, sizing
from tests.support import assert_rows


@pytest.fixture
def rows(spark):
    return spark.range(3_000).selectExpr(
        "id", "if(id < 1000, 0, nullif(id % 50, 7)) AS g"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(45).selectExpr("id AS g", "id * 10 AS found")


@pytest.mark.parametrize(
    "at_once", [2, 256], ids=["copied in two steps", "copied in one"]
)
def test_lookup_join_without_broadcast_matches_left_join(
    rows, lookup, monkeypatch, at_once
):
    monkeypatch.setattr(sizing, "MAX_COPIES_IN_ONE_STEP", at_once)
    monkeypatch.setattr(sizing, "MAX_PROBES_PER_TASK", 100)
    joined_df = sizing.lookup_join(rows, lookup, ["g"], "id", max_broadcast_bytes=0)
    assert_rows(joined_df, rows.join(lookup, "g", "left"))


def test_only_skewed_groups_are_salted(rows, lookup, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_PROBES_PER_TASK", 100)
    salted_df, salted_lookup_df = sizing.salt_skewed_groups(rows, lookup, ["g"], "id")
    assert salted_df.count() == 3_000
    assert salted_df.groupBy("g", "salt").count().filter("count > 150").isEmpty()
    # Group 0's 1,040 rows need 11 salt buckets; the other 44 lookup rows are not replicated.
    assert salted_lookup_df.count() == 44 + 11


def test_salting_with_sampled_sizes_splits_skewed_groups_and_preserves_rows(
    rows, lookup, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_PROBES_PER_TASK", 200)
    monkeypatch.setattr(sizing, "SAMPLES_PER_SLICE", 20)
    salted_df, salted_lookup_df = sizing.salt_skewed_groups(rows, lookup, ["g"], "id")
    assert salted_df.groupBy("g", "salt").count().filter("count > 300").isEmpty()
    joined_df = salted_df.join(salted_lookup_df, ["g", "salt"], "left").drop("salt")
    assert_rows(joined_df, rows.join(lookup, "g", "left"))


def test_collect_bounded_raises_instead_of_truncating(rows):
    assert sizing.collect_bounded(rows, 3_000, "rows").num_rows == 3_000
    with pytest.raises(ValueError, match="more than 2,999 rows"):
        sizing.collect_bounded(rows, 2_999, "rows")


def test_partial_sums_are_tree_aggregated(spark, monkeypatch):
    monkeypatch.setattr(arrow, "FAN_IN", 3)
    df_with_empty_partitions = spark.range(0, 100, 1, 20).filter("id >= 30")
    total = arrow.sum_over_partitions(
        df_with_empty_partitions,
        lambda batches: (
            np.array([len(batch), np.sum(batch["id"].to_numpy())]) for batch in batches
        ),
    )
    assert total.tolist() == [70, sum(range(30, 100))]


def test_large_partial_sums_are_collected_in_order_without_pickling(spark, monkeypatch):
    def make_weights(seed):
        return np.random.default_rng(seed).normal(size=100_000)

    df = spark.range(0, 5, 1, 5)
    monkeypatch.setattr(type(df), "collect", None)
    total = arrow.sum_over_partitions(
        df, lambda batches: (make_weights(batch["id"][0].as_py()) for batch in batches)
    )
    assert np.array_equal(total, sum(map(make_weights, range(5))))
