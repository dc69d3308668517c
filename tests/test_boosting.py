"""Tests for gradient boosting on pre-aggregated data against a row-level reference."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from phaseband.models import boosting
from phaseband.models.saving import load_model, save_model
from phaseband.plans.traffic.training import LEARNERS
from tests.trees import Sample, fit_tree


def fit_boosted_trees(sample, n_trees, max_depth):
    predictions = np.full(len(sample.labels), sample.labels.mean())
    for _ in range(n_trees):
        predictions += (
            0.1
            * fit_tree(
                sample.inputs,
                sample.labels - predictions,
                np.ones(len(predictions)),
                max_depth,
            )[0]
        )
    return predictions


def test_aggregated_boosting_matches_row_level_reference(spark, tmp_path):
    sample = Sample(2_000, n_values=6, n_equal=700)
    learner = boosting.GradientBoosting(n_trees=30)
    save_model(spark, learner.fit(sample.training_set(spark)), str(tmp_path))
    assert sample.predicted_by(
        spark, load_model(spark, str(tmp_path))
    ) == pytest.approx(fit_boosted_trees(sample, 30, 3))


def test_bandwidth_learner_matches_reference(spark):
    sample = Sample(2_000, n_values=6, n_equal=700)
    model = replace(LEARNERS["gbt"], n_trees=20).fit(sample.training_set(spark))
    assert sample.predicted_by(spark, model) == pytest.approx(
        fit_boosted_trees(sample, 20, 3)
    )


def test_checkpointing_preserves_residuals_with_small_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    sample = Sample(2_000, n_values=6, n_equal=700)
    model = boosting.GradientBoosting(n_trees=8).fit(sample.training_set(session))
    assert sample.predicted_by(spark, model) == pytest.approx(
        fit_boosted_trees(sample, 8, 3)
    )


def test_overlapping_trees_take_one_pass_each_with_comparable_r2(spark, monkeypatch):
    aggregate_spy = mock.Mock(wraps=boosting.sum_over_partitions)
    monkeypatch.setattr(boosting, "sum_over_partitions", aggregate_spy)
    sample = Sample(1_000)
    model = boosting.GradientBoosting(n_trees=60, overlap=True).fit(
        sample.training_set(spark)
    )
    assert aggregate_spy.call_count == 62
    predictions = sample.predicted_by(spark, model), fit_boosted_trees(sample, 60, 3)
    overlapped_r2, sequential_r2 = (
        1 - np.mean((y_pred - sample.labels) ** 2) / sample.labels.var()
        for y_pred in predictions
    )
    assert overlapped_r2 > sequential_r2 - 0.005


def test_predicts_label_mean_for_identical_features(spark):
    sample = Sample(20, n_equal=20)
    model = boosting.GradientBoosting(n_trees=3).fit(sample.training_set(spark))
    assert sample.predicted_by(spark, model) == pytest.approx(
        np.full(20, sample.labels.mean())
    )


@pytest.mark.parametrize(
    ("max_depth", "most_passes"), [(1, 8), (2, 8), (3, 15), (4, 23)]
)
def test_pair_histograms_match_reference_in_fewer_passes(
    spark, monkeypatch, max_depth, most_passes
):
    aggregate_spy = mock.Mock(wraps=boosting.sum_over_partitions)
    monkeypatch.setattr(boosting, "sum_over_partitions", aggregate_spy)
    sample = Sample(1_000, n_values=6)
    model = boosting.GradientBoosting(8, max_depth).fit(sample.training_set(spark))
    assert aggregate_spy.call_count <= most_passes
    assert sample.predicted_by(spark, model) == pytest.approx(
        fit_boosted_trees(sample, 8, max_depth)
    )


def test_level_wise_fallback_matches_reference_when_max_pairs_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "MAX_PAIRS", 10)
    sample = Sample(1_000, n_values=6)
    model = boosting.GradientBoosting(n_trees=4).fit(sample.training_set(spark))
    assert sample.predicted_by(spark, model) == pytest.approx(
        fit_boosted_trees(sample, 4, 3)
    )
