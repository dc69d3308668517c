"""Test row indexes, splits and running totals against a sorted Python reference."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby

import pytest

from phaseband.operators import splits
from phaseband.operators.ordering import (
    RowOrder,
    range_bucket_expr,
    with_running_totals,
)
from phaseband.plans.traffic.splits import stable_train_test_split, train_test_split
from tests.support import assert_rows, make_df, to_sorted_tuples


@pytest.fixture(scope="module")
def skewed():
    """Return (group, unique key) pairs with about half of the rows in group 5."""
    rng = random.Random(1)
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**61), 2**61), 8_000)]
    return [(rng.choice([5, rng.randrange(40)]), key) for key in keys]


def test_row_index_follows_composite_key_order(spark, skewed):
    indexed_df = RowOrder.by(
        make_df(spark, skewed, "g bigint, k bigint"), "g", "k"
    ).indexed("place")
    assert_rows(
        indexed_df, [(*pair, index) for index, pair in enumerate(sorted(skewed))]
    )


def test_skewed_group_is_spread_across_range_buckets(spark, skewed):
    df = make_df(spark, skewed, "g bigint, k bigint")
    bucket_sizes = Counter(
        to_sorted_tuples(df.selectExpr(range_bucket_expr(df, ["g", "k"])))
    )
    assert max(bucket_sizes.values()) < len(skewed) / 10


def test_running_totals_accumulate_across_range_buckets(spark, skewed):
    actual = with_running_totals(
        make_df(spark, skewed, "g bigint, k bigint"),
        "g",
        ["k"],
        {"total": "pmod(k, 7) - 3"},
    )
    expected = []
    for _, group_rows in groupby(sorted(skewed), key=lambda pair: pair[0]):
        pairs = list(group_rows)
        totals = accumulate(key % 7 - 3 for _, key in pairs)
        expected += [(*pair, total) for pair, total in zip(pairs, totals, strict=True)]
    assert_rows(actual, expected)


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(0, []), (1, [1]), (2, [1, 1]), (10, [4, 3, 3])]
)
def test_fold_sizes(spark, n_rows, sizes):
    folds = [
        fold
        for _, fold in to_sorted_tuples(
            splits.contiguous_folds(spark.range(n_rows), "id")
        )
    ]
    assert folds == [fold for fold, size in enumerate(sizes) for _ in range(size)]


def test_held_out_sizes_are_exact():
    assert [splits.held_out_size(n) for n in (0, 1, 11, 15, 5 * 10**17 + 1)] == [
        0,
        1,
        3,
        3,
        10**17 + 1,
    ]


def test_shuffled_splits_share_row_order_regardless_of_partitioning(spark):
    df = spark.range(0, 3_003, 3)
    reordered_df = spark.range(3_000, -1, -3).repartition(5)
    shuffled_ids = [
        key
        for _, key in to_sorted_tuples(
            splits.shuffle_split(df, "id").select("shuffle_index", "id")
        )
    ]

    split = splits.hold_out(reordered_df, "id", validation_share=0.2)
    assert split.sizes == {"test": 201, "train": 640, "validation": 160}
    assert_rows(
        split.rows, zip(shuffled_ids, Counter(split.sizes).elements(), strict=True)
    )

    folds_df, n_train = splits.training_folds(reordered_df, "id")
    assert n_train == 800
    assert_rows(
        folds_df,
        zip(shuffled_ids[201:], [0] * 267 + [1] * 267 + [2] * 266, strict=True),
    )


def _has_expected_test_fraction(splits_drawn):
    n_rows = len(splits_drawn)
    return abs(splits_drawn.count("test") - n_rows / 5) <= 2 * math.sqrt(n_rows)


def _split_into_deciles(values):
    return [
        values[len(values) * decile // 10 : len(values) * (decile + 1) // 10]
        for decile in range(10)
    ]


def test_shuffle_is_an_unbiased_permutation(spark, folder):
    rows = to_sorted_tuples(train_test_split(spark, folder))
    assert sorted(index for _, index, _ in rows) == list(range(len(rows)))
    assert all(
        (split == "test") == (index < math.ceil(len(rows) / 5))
        for _, index, split in rows
    )
    assert all(
        map(
            _has_expected_test_fraction,
            _split_into_deciles([split for *_, split in rows]),
        )
    )


def test_stable_split_is_unbiased(spark, folder):
    rows = to_sorted_tuples(stable_train_test_split(spark, folder))
    assignments = [split for _, split in rows]
    by_remainder = [
        [split for key, split in rows if key % 10 == remainder]
        for remainder in range(10)
    ]
    assert all(
        map(
            _has_expected_test_fraction,
            [assignments, *_split_into_deciles(assignments), *by_remainder],
        )
    )


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before, after = (
        to_sorted_tuples(splits.stable_split(spark.range(n), "id"))
        for n in (100, 1_000)
    )
    assert after[:100] == before
