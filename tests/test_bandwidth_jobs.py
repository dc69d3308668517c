"""End-to-end tests for the bandwidth training jobs, evaluated on held-out rows."""

import math

import numpy as np
import pytest
from phaseband.operators.metrics import rank_models, regression_metrics
from phaseband.plans.traffic import evaluation, training
from phaseband.plans.traffic.exports_sql import TYPED_RECORDS
from phaseband.plans.traffic.scoring import predict_with_saved_model
from phaseband.plans.traffic.scoring_sql import ALL_MODELS, scored_traffic
from phaseband.sources.schemas import LABEL, MEASURES
from phaseband.sources.tables import read_table, get_table_path
from tests.support import (
    assert_quantiles,
    assert_rows,
    make_df,
    read_finite,
    run_sql,
    to_sorted_tuples,
)


def join_traffic(predictions_df, folder):
    traffic = read_finite(folder, "traffic")
    joined = traffic.merge(
        predictions_df.toArrow().to_pandas(), on="row_id", validate="one_to_one"
    )
    assert len(joined) == len(traffic)
    assert joined.actual.equals(joined[LABEL].fillna(0))
    assert (joined.split == "test").sum() == math.ceil(len(joined) / 5)
    assert np.isfinite(joined.predicted).equals(joined.split == "test")
    return joined.sort_values("row_id")


@pytest.mark.parametrize(
    "query",
    [
        training.bandwidth_forest_regression,
        training.bandwidth_boosted_regression,
        training.bandwidth_svr_regression,
        training.bandwidth_network_regression,
    ],
)
def test_regressors_meet_r2_threshold_on_held_out_rows(spark, folder, query):
    holdout = join_traffic(query(spark, folder), folder).dropna(
        subset=[*MEASURES, LABEL, "predicted"]
    )
    assert (
        1 - np.mean((holdout.actual - holdout.predicted) ** 2) / np.var(holdout.actual)
        >= 0.85
    )
    predictions_by_input = holdout.groupby(["application_type", *MEASURES]).predicted
    assert (predictions_by_input.max() - predictions_by_input.min()).max() < 1e-12


def test_knn_regression_matches_brute_force_on_same_split(spark, awkward_folder):
    rows = join_traffic(
        training.bandwidth_knn_regression(spark, awkward_folder), awkward_folder
    )
    is_train = (rows.split == "train").to_numpy()
    measures = rows[list(MEASURES)]
    z_scores = (
        (measures - measures[is_train].mean()) / measures[is_train].std(ddof=0)
    ).fillna(0)
    applications = rows.application_type.map(repr).to_numpy()
    features = np.hstack(
        [z_scores, applications[:, None] == np.unique(applications[is_train])]
    )
    distances = np.linalg.norm(
        features[~is_train, None] - features[is_train], axis=2
    ).round(9)
    neighbour_indices = np.argsort(distances, axis=1, kind="stable")[:, :5]
    expected = rows.actual.to_numpy()[is_train][neighbour_indices].mean(axis=1)
    assert rows.predicted.to_numpy()[~is_train] == pytest.approx(expected)


@pytest.mark.parametrize("kind", training.LEARNERS)
def test_saved_model_reproduces_held_out_predictions(
    spark, small_folder, tmp_path, caplog, kind
):
    with caplog.at_level("INFO", "phaseband"):
        predictions_df = training.train_regressor(
            spark, get_table_path(small_folder, "traffic"), str(tmp_path), kind
        )
    assert "MSE" in caplog.text
    holdout = (
        join_traffic(predictions_df, small_folder)
        .query("split == 'test'")
        .rename(columns={"row_id": "request_id"})
    )
    holdout.to_parquet(tmp_path / "requests.parquet")
    rescored_df = predict_with_saved_model(
        spark,
        f"{tmp_path}/requests.parquet",
        f"{tmp_path}/model",
        f"{tmp_path}/answers",
    )
    assert_rows(rescored_df, zip(holdout.request_id, holdout.predicted, strict=True))


def test_early_stopping_triggers_ten_epochs_after_best_epoch(spark, folder):
    curve = training.network_early_stopping(spark, folder).toPandas()
    labels = read_finite(folder, "traffic").sort_values("row_id")[LABEL].fillna(0)
    n_train = 4 * len(labels) // 5
    assert curve.epoch.tolist() == list(range(1, len(curve) + 1))
    assert set(zip(curve.n_train, curve.n_validation, strict=True)) == {
        (n_train, len(labels) - n_train)
    }
    assert (
        curve.index[curve.is_best].tolist()
        == [curve.val_loss.idxmin()]
        == [len(curve) - 11]
    )
    assert curve.val_loss.min() < labels[n_train:].var() / 4


def test_metrics_match_known_values_for_varied_and_constant_labels(spark):
    pairs = {
        "varied": [(1, 1), (2, 2), (3, 5)],
        "exact": [(0.1, 0.1)] * 3,
        "off": [(0.1, 1.1)] * 3,
    }
    rows = [(case, *pair) for case, case_pairs in pairs.items() for pair in case_pairs]
    actual = regression_metrics(
        make_df(spark, rows, "kind string, actual double, predicted double"), ["kind"]
    )
    assert_rows(
        actual,
        [
            ("varied", 3, 4 / 3, 2 / 3, -1.0),
            ("exact", 3, 0.0, 0.0, 1.0),
            ("off", 3, 1.0, 1.0, 0.0),
        ],
    )


def test_model_ranking_breaks_ties_by_registration_order(spark):
    scored_df = make_df(
        spark,
        [("a", 1, 2), ("b", 1, 0)],
        "model_name string, actual double, predicted double",
    )
    assert rank_models(scored_df, ["b", "a"]).where("is_best").first().model_name == "b"


def test_model_lookup_reads_published_metrics(spark, small_folder, tmp_path):
    metrics_df = evaluation.compare_models(
        spark, get_table_path(small_folder, "traffic"), small_folder, str(tmp_path)
    )
    actual = evaluation.look_up_model(spark, str(tmp_path), "gbt")
    assert_rows(actual, metrics_df.where("model_name = 'gbt'"))
    assert all(tmp_path.name in path for path in actual.inputFiles())


def test_error_quantiles_are_within_tolerance(spark, awkward_folder):
    statement = f"SELECT model_name, abs(actual - predicted) AS miss FROM {scored_traffic(*ALL_MODELS)}"
    errors = run_sql(awkward_folder, statement).to_pandas().groupby("model_name").miss
    actual = to_sorted_tuples(evaluation.error_quantiles_approx(spark, awkward_folder))
    assert [row[:2] for row in actual] == list(errors.size().items())
    for model_name, _, *estimates in actual:
        assert_quantiles(
            errors.get_group(model_name),
            dict(zip((0.5, 0.9, 0.99), estimates, strict=True)),
        )
