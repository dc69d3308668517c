"""Test the physical plan properties that determine behaviour at scale."""

import re

import pytest

from phaseband.operators import sizing
from phaseband.plans.grid import features, monitoring, scoring
from phaseband.plans.traffic import cleaning, evaluation, exports, splits

# Expected (shuffle count, Python operator count) in each query's final plan.
PLAN_BUDGETS = {
    cleaning.coerce_numeric: (0, 0),
    cleaning.feature_label_split: (0, 0),
    cleaning.traffic_cell_quality: (1, 0),
    exports.csv_column_types: (1, 0),
    exports.csv_sample_index: (1, 0),
    splits.stable_train_test_split: (0, 0),
    splits.kfold_assign: (0, 0),
    splits.train_test_split: (1, 0),
    evaluation.error_by_application: (2, 1),
    evaluation.worst_predictions: (1, 1),
    evaluation.boosting_stage_errors: (2, 1),
    features.inject_faults: (1, 0),
    features.minmax_scale: (1, 0),
    monitoring.fault_summary: (2, 0),
    monitoring.fault_episodes: (3, 0),
    monitoring.stored_tag_agreement: (1, 0),
    scoring.prediction_reward: (0, 1),
    scoring.fault_batch_scoring: (1, 1),
    scoring.classification_metrics: (1, 1),
    scoring.latest_point_reward: (1, 1),
}


@pytest.fixture
def plan_of(spark, medium_folder, monkeypatch):
    """Return a function that gets a query's physical plan as if its inputs were large."""
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def get_physical_plan(query):
        return (
            query(session, medium_folder)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    return get_physical_plan


@pytest.mark.parametrize("query", PLAN_BUDGETS, ids=lambda query: query.__name__)
def test_shuffle_and_python_operator_counts_match_budget(plan_of, query):
    plan = plan_of(query)
    n_shuffles = len(re.findall(r"\bExchange ", plan))
    n_python_operators = len(re.findall("ArrowEvalPython|MapInArrow", plan))
    assert (n_shuffles, n_python_operators) == PLAN_BUDGETS[query]
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|rangepartitioning", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        splits.validation_split,
        exports.csv_sample_index,
        scoring.sensor_running_reward,
        monitoring.fault_episodes,
    ],
)
def test_ordered_queries_avoid_single_partition(plan_of, query):
    assert "SinglePartition" not in plan_of(query)


@pytest.mark.parametrize(
    "query", [evaluation.worst_predictions, monitoring.latest_point_per_sensor]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(query))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<row_id:bigint>" in plan_of(splits.train_test_split)
    assert "current_r" not in plan_of(monitoring.fault_episodes)
    assert "GreaterThanOrEqual(voltage_r,220.0)" in plan_of(features.inject_faults)
