"""Test loading deployed models and releasing new ones."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from phaseband.models import deployed
from phaseband.models.boosting import GradientBoosting
from phaseband.models.forest.regression import RandomForest
from phaseband.models.knn import NearestNeighbours
from phaseband.models.release import write_release
from phaseband.models.saving import save_model
from phaseband.plans import releases
from phaseband.plans.traffic import dashboard
from phaseband.plans.traffic.evaluation import look_up_model
from phaseband.plans.traffic.scoring_sql import ALL_MODELS, predictions, scored_traffic
from phaseband.plans.traffic.training import bandwidth_boosted_regression
from phaseband.sources.tables import read_table, get_table_path
from tests.support import assert_rows, read_finite, run_sql, to_sorted_tuples
from tests.trees import Sample


def test_deployed_models_round_trip(spark, small_folder, tmp_path):
    models = deployed.load_deployed_models(spark, small_folder)
    for base_folder in (small_folder, str(tmp_path)):
        write_release(spark, models, base_folder, str(tmp_path))
    for table_name in ("saved_models", "model_units", "model_trees", "model_points"):
        assert_rows(
            *(
                pq.read_table(get_table_path(str(folder), table_name))
                for folder in (tmp_path, small_folder)
            )
        )


def test_release_replaces_model_with_same_name(spark, small_folder, tmp_path):
    sample = Sample(300, n_values=2)
    model = GradientBoosting(n_trees=5, max_depth=6).fit(sample.training_set(spark))
    save_model(spark, model, f"{tmp_path}/model")
    models_df = releases.release_model(
        spark, f"{tmp_path}/model", "knn", small_folder, f"{tmp_path}/next"
    )
    assert ("knn", 3, "bandwidth", "trees") in to_sorted_tuples(
        models_df
    ) and models_df.count() == 6
    released_model = deployed.load_deployed_regressor(spark, f"{tmp_path}/next", "knn")
    assert np.array_equal(
        sample.predicted_by(spark, released_model), sample.predicted_by(spark, model)
    )


def test_unknown_and_oversized_models_are_rejected(spark, small_folder, monkeypatch):
    with pytest.raises(LookupError, match="fault_net"):
        deployed.load_deployed_regressor(spark, small_folder, "fault_net")
    monkeypatch.setattr(deployed, "MAX_MODEL_VALUES", 10_000)
    deployed.load_deployed_classifier(spark, small_folder)
    with pytest.raises(ValueError, match="too large"):
        deployed.load_deployed_regressor(spark, small_folder, "network")


def test_challenger_and_deployed_models_are_evaluated_on_same_rows(
    spark, awkward_folder
):
    challenger = (
        bandwidth_boosted_regression(spark, awkward_folder)
        .where("split = 'test'")
        .toPandas()
    )
    baselines = run_sql(
        awkward_folder, f"FROM {scored_traffic(*ALL_MODELS)}"
    ).to_pandas()
    baselines = baselines[baselines.row_id.isin(challenger.row_id)]
    expected = (
        ((baselines.actual - baselines.predicted) ** 2)
        .groupby(baselines.model_name)
        .mean()
        .to_dict()
    )
    expected[releases.CHALLENGER] = np.mean(
        (challenger.actual - challenger.predicted) ** 2
    )
    comparison_df = releases.bandwidth_challenger_comparison(
        spark, awkward_folder
    ).select("model_name", "mse", "is_best")
    assert_rows(
        comparison_df,
        [(name, mse, mse == min(expected.values())) for name, mse in expected.items()],
    )


def test_release_preserves_predictions_and_explanations_of_table_backed_models(
    spark, small_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(deployed, "MAX_CARRIED_EXAMPLES", 10)
    training_set = Sample(300, n_values=10**9).training_set(spark)
    held_out = Sample(80, 10**9, seed=1)
    models = {
        "wood": RandomForest(n_trees=3).fit(training_set),
        "near": NearestNeighbours().fit(training_set),
    }
    write_release(spark, models, small_folder, str(tmp_path))
    for name, released_model in deployed.load_deployed_regressors(
        spark, str(tmp_path), list(models)
    ).items():
        expected = held_out.predicted_by(spark, models[name])
        assert held_out.predicted_by(spark, released_model) == pytest.approx(expected)

    held_out.traffic(spark).write.parquet(f"{tmp_path}/unseen")
    save_model(spark, models["wood"], f"{tmp_path}/wood")
    assert_rows(
        dashboard.explain_forest(spark, f"{tmp_path}/unseen", f"{tmp_path}/wood"),
        dashboard.explain_forest(spark, f"{tmp_path}/unseen", str(tmp_path), "wood"),
    )


def test_retrained_model_predictions_match_sql_over_released_tables(
    spark, awkward_folder, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(releases, "scratch_folder", lambda *_: str(tmp_path))
    with caplog.at_level("INFO", "phaseband"):
        actual = releases.model_release(spark, awkward_folder).toArrow()
    assert "Epoch 1: MAE" in caplog.text
    model_orders = set(to_sorted_tuples(actual.select(["model_order", "model_name"])))
    assert model_orders == set(enumerate(releases.RETRAIN_LEARNERS, start=7))

    requests = pq.read_table(get_table_path(awkward_folder, "traffic_requests"))
    pq.write_table(requests, get_table_path(str(tmp_path), "traffic_requests"))
    reference_sql = f"FROM {predictions('traffic_requests', 'request_id', *ALL_MODELS)}"
    for name in ALL_MODELS:
        reference_sql = reference_sql.replace(f"'{name}'", f"'{name}_new'")
    expected = run_sql(
        str(tmp_path), reference_sql, [path.stem for path in tmp_path.iterdir()]
    )
    actual, expected = to_sorted_tuples(
        actual.drop_columns("model_order")
    ), to_sorted_tuples(expected)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-6
    )


def test_dashboard_reports_metrics_for_four_saved_models(
    spark, medium_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(dashboard, "scratch_folder", lambda *_: str(tmp_path))
    report = (
        dashboard.trained_model_dashboard(spark, medium_folder).toArrow().to_pandas()
    )
    traffic = read_finite(medium_folder, "traffic")
    assert sorted(report.model_name.unique()) == ["forest", "gbt", "knn", "svm"]
    for name, rows in report.groupby("model_name"):
        errors = rows.actual - rows.predicted
        assert len(rows) == rows.row_id.nunique() == -(-len(traffic) // 5)
        assert np.allclose(rows.mse, (errors**2).mean()) and np.allclose(
            rows.mae, errors.abs().mean()
        )
        assert rows.is_best.equals(rows.mse == report.mse.min())
        is_complete = rows.row_id.isin(traffic.dropna().row_id)
        assert (
            1 - (errors[is_complete] ** 2).mean() / rows.actual[is_complete].var(ddof=0)
            >= 0.85
        )
        assert (
            look_up_model(spark, f"{tmp_path}/metrics", name).first().mse
            == rows.mse.max()
        )
    assert (
        read_table(spark, f"{tmp_path}/timeline/model_name=knn").count()
        == len(report) // 4
    )
