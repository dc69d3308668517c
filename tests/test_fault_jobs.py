"""Tests for fault injection, classifier training and approximate quantiles."""

import numpy as np
import pytest

from phaseband.functions.grid import CURRENT_COLUMNS, FEATURE_COLUMNS, VOLTAGE_COLUMNS
from phaseband.models.saving import load_model
from phaseband.operators.metrics import classifier_metrics, confusion_matrix, quantiles
from phaseband.operators.readings import healthy_readings, with_injected_faults
from phaseband.plans.grid import training
from phaseband.plans.grid.features import inject_faults
from phaseband.plans.grid.features_sql import IS_COMPLETE, READINGS, USABLE_SAMPLES
from phaseband.plans.grid.monitoring import reading_quantiles_approx
from phaseband.plans.grid.monitoring_sql import RULE_CLASS
from phaseband.sources.tables import load, get_table_path
from tests.support import (
    assert_quantiles,
    assert_rows,
    make_df,
    read_finite,
    run_sql,
    to_sorted_tuples,
)


def test_injection_sags_only_the_phases_of_each_fault_class(spark, folder):
    in_range = " AND ".join(
        f"{phase} >= 220 AND {phase} < 250" for phase in VOLTAGE_COLUMNS
    )
    healthy = run_sql(
        folder,
        f"FROM {READINGS} WHERE {IS_COMPLETE} AND {in_range} ORDER BY reading_id",
    ).to_pandas()
    injected = inject_faults(spark, folder).orderBy("reading_id").toPandas()
    unchanged_cols = ["reading_id", *CURRENT_COLUMNS, "neutral_current", "frequency"]
    assert injected[unchanged_cols].equals(healthy[unchanged_cols])
    for fault, fraction in enumerate([0.7, 0.1, 0.1, 0.1]):
        mask = injected.fault_type == fault
        assert abs(mask.mean() - fraction) < 5 * np.sqrt(
            fraction * (1 - fraction) / len(mask)
        )
        sagged_cols = list(VOLTAGE_COLUMNS[:fault])
        healthy_cols = list(VOLTAGE_COLUMNS[fault:])
        assert injected[mask][healthy_cols].equals(healthy[mask][healthy_cols])
        sag_voltages = injected[mask][sagged_cols].to_numpy()
        assert np.all((sag_voltages >= 0) & (sag_voltages < 50))
        assert len(np.unique(sag_voltages)) == mask.sum() * [0, 1, 1, 3][fault]
    assert injected[injected.fault_type > 0].voltage_r.mean() == pytest.approx(
        25, abs=4
    )


def test_injection_depends_on_seed_but_not_on_partitioning(spark, small_folder):
    healthy_df = healthy_readings(load(spark, small_folder, "grid_readings"))
    assert_rows(
        with_injected_faults(healthy_df.repartition(7)),
        with_injected_faults(healthy_df),
    )
    assert to_sorted_tuples(
        with_injected_faults(healthy_df, seed=1)
    ) != to_sorted_tuples(with_injected_faults(healthy_df))


@pytest.mark.parametrize(
    "query",
    [training.fault_classifier_training, training.fault_classifier_from_healthy],
)
def test_classifiers_predict_all_four_classes(spark, medium_folder, query):
    actual = query(spark, medium_folder).toArrow()
    expected = run_sql(
        medium_folder, f"SELECT sample_id, fault_type AS label FROM {USABLE_SAMPLES}"
    )
    assert_rows(actual.select(["sample_id", "label"]), expected)
    predictions = actual.to_pandas()
    assert (predictions.label == predictions.predicted).mean() >= 0.95
    assert set(predictions.predicted) == {0, 1, 2, 3}


def test_classifier_from_healthy_readings_ignores_anomalous_samples(
    spark, awkward_folder
):
    samples = run_sql(
        awkward_folder, f"SELECT *, {RULE_CLASS} AS by_rule FROM {USABLE_SAMPLES}"
    )
    predictions = training.fault_classifier_from_healthy(
        spark, awkward_folder
    ).toPandas()
    joined = samples.to_pandas().merge(predictions, validate="one_to_one")
    assert len(joined) == len(predictions) == len(samples)
    rule_faults = joined[joined.by_rule > 0]
    assert (rule_faults.predicted == rule_faults.by_rule).mean() >= 0.95


def test_saved_classifier_matches_reported_predictions_and_metrics(
    spark, awkward_folder, tmp_path, caplog
):
    with caplog.at_level("INFO", "phaseband"):
        predictions_df = training.train_classifier(
            spark, get_table_path(awkward_folder, "grid_labelled"), str(tmp_path)
        )
    assert "are unusable" in caplog.text and "Epoch 10: loss" in caplog.text
    samples_df = load(spark, awkward_folder, "grid_labelled").join(
        predictions_df, "sample_id", "left_semi"
    )
    rescored_df = samples_df.select(
        "sample_id",
        load_model(spark, f"{tmp_path}/model").probabilities().alias("probabilities"),
    )
    assert_rows(rescored_df, predictions_df.select("sample_id", "probabilities"))
    assert np.sum(
        [row[1] for row in to_sorted_tuples(rescored_df)], axis=1
    ) == pytest.approx(1)

    history = to_sorted_tuples(training.classifier_epoch_history(spark, awkward_folder))
    metrics = classifier_metrics(predictions_df).first()
    assert [row[:2] for row in history] == [
        (epoch, metrics.n_samples) for epoch in range(1, 11)
    ]
    assert history[-1][2:] == pytest.approx(
        (metrics.cross_entropy, metrics.accuracy), rel=1e-4
    )
    assert history[-1][2] < history[0][2]


def test_training_raises_without_usable_samples(spark):
    with pytest.raises(ValueError, match="no samples"):
        training.fit_classifier(make_df(spark, [(1, *[1.0] * 8, 9)], "grid_labelled"))


def test_metrics_without_valid_samples(spark):
    invalid_df = make_df(
        spark,
        [(None, 0, [1.0, 0.0]), (1, None, None)],
        "label int, predicted int, probabilities array<double>",
    )
    assert_rows(classifier_metrics(invalid_df), [(0, 2, None, None)])
    expected = [
        (label, predicted, 0, None, None)
        for label in range(2)
        for predicted in range(2)
    ]
    assert_rows(confusion_matrix(invalid_df.limit(0), 2), expected)


def test_quantiles_weight_skewed_partitions(spark):
    ids = np.arange(40_000)
    mask = (ids < 5_000) | (ids % 50 == 0)
    skewed_df = spark.range(0, 40_000, 1, 16).where("id < 5000 OR id % 50 = 0")
    keyed_df = skewed_df.selectExpr("id = 0 AS is_alone", "double(id) AS x")
    levels = {"low": 0.01, "middle": 0.5, "high": 0.99}
    large_group, singleton_group = to_sorted_tuples(
        quantiles(keyed_df, ["is_alone"], "x", levels, "n")
    )
    assert (singleton_group, large_group[1]) == ((True, 1, 0, 0, 0), mask.sum() - 1)
    assert_quantiles(
        ids[mask][1:], dict(zip(levels.values(), large_group[2:], strict=True))
    )


def test_feature_quantiles_are_within_tolerance(spark, folder):
    samples = read_finite(folder, "grid_labelled").query("0 <= fault_type <= 3")
    values = (
        samples.melt("fault_type", list(FEATURE_COLUMNS))
        .dropna()
        .groupby(["fault_type", "variable"])
        .value
    )
    actual = to_sorted_tuples(reading_quantiles_approx(spark, folder))
    assert [(row[:2], row[2]) for row in actual] == list(values.size().items())
    for fault, feature, _, *estimates in actual:
        assert_quantiles(
            values.get_group((fault, feature)),
            dict(zip((0.01, 0.5, 0.99), estimates, strict=True)),
        )
