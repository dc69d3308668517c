"""Test source mixing against hand-computed targets and an iterative redistribution reference."""

import re
from collections import Counter

import pytest

from phaseband.llm import queries
from phaseband.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_test_rows,
)
from tests.support import assert_rows, to_sorted_tuples


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def totals(pairs):
    totals_by_key = Counter()
    for key, amount in pairs:
        totals_by_key[key] += amount
    return totals_by_key


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_exact_budgets(allocations, rows):
    sizes = totals((source, count_words(text)) for _, text, source in rows)
    targets = reference_targets(sizes)
    expected = [
        (n, count_words(text), sizes[s], float(targets[s]), s) for n, text, s in rows
    ]
    assert_rows(allocations.drop_columns("taken"), expected)
    actual = to_sorted_tuples(allocations)
    assert totals(
        (source, n_sampled) for *_, n_sampled, source in actual
    ) == pytest.approx(targets, abs=0.5)
    for _, doc_size, source_size, target, n_sampled, _ in actual:
        epochs = round(target) // max(source_size, 1)
        assert epochs * doc_size <= n_sampled <= min(epochs + 1, 3) * doc_size


def test_edge_case_documents_fill_budgets_regardless_of_partitioning(spark):
    rows = make_edge_case_documents()
    corpus_df = documents(spark, rows)
    mix = queries.plan_weighted_mix(corpus_df)
    allocations = mix.allotments().toArrow()
    mixed = mix.mixed_documents().toArrow()
    assert_exact_budgets(allocations, rows)
    assert_rows(
        queries.plan_weighted_mix(documents(spark, rows[::-1], 7)).allotments(),
        allocations,
    )

    assert mixed.column_names == [*corpus_df.columns, "epoch"]
    sampled_rows = to_sorted_tuples(mixed.select(["doc_id", "text"]))
    allocated_words = totals(to_sorted_tuples(allocations.select(["doc_id", "taken"])))
    assert (
        totals((doc_id, count_words(text)) for doc_id, text in sampled_rows)
        == +allocated_words
    )
    assert all(
        any(n == row[0] and row[1].startswith(text) for row in rows)
        for n, text in sampled_rows
    )


def test_redistributes_excess_budget_of_small_source_by_weight(spark):
    sources = ["tiny"] + ["large"] * 30 + [None] * 8 + ["unwanted"]
    corpus_df = documents(
        spark, [(n, generate_text(n, 10), source) for n, source in enumerate(sources)]
    )
    mix = plan_mix(corpus_df, {"tiny": 6, "large": 3, None: 1}, share=0.5, max_epochs=2)
    words_by_source = totals(
        to_sorted_tuples(mix.allotments().select("source", "taken"))
    )
    assert words_by_source == {"tiny": 20, "large": 135, None: 45, "unwanted": 0}


def test_duplicate_rows_at_cutoff_split_remaining_budget(spark):
    mix = plan_mix(documents(spark, [(1, " a b\nc d", "s")] * 3), {"s": 1}, share=0.6)
    assert (
        to_sorted_tuples(mix.mixed_documents().select("text", "epoch"))
        == [(" a b", 0)] * 3
    )


def test_many_sources_are_weighted_in_code_point_order(spark):
    names = [*sorted(f"{letter}{n}" for letter in "aZ～😀" for n in range(500)), None]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        weights_df = assign_cyclic_weights(
            documents(spark, [(0, "", name) for name in names * 2]), (5, 2, 1)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows(
        weights_df, [(name, (5.0, 2.0, 1.0)[i % 3]) for i, name in enumerate(names)]
    )


def test_empty_input_returns_empty_mix(spark):
    assert queries.plan_weighted_mix(documents(spark, [])).allotments().isEmpty()


def test_query_fills_each_source_budget(spark, medium_folder):
    rows = read_test_rows(medium_folder, "documents", "doc_id", "text", "source")
    assert_exact_budgets(queries.source_mix(spark, medium_folder).toArrow(), rows)
