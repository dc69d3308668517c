"""Check that every query expressible in SQL returns the same result as its reference SQL."""

import pytest

from phaseband.plans.grid import features as grid_features
from phaseband.plans.grid import features_sql as grid_features_sql
from phaseband.plans.grid import monitoring, monitoring_sql, store, store_sql
from phaseband.plans.grid import scoring as fault_scoring
from phaseband.plans.grid import scoring_sql as fault_scoring_sql
from phaseband.plans.traffic import (
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    neighbours,
    neighbours_sql,
    scoring,
    scoring_sql,
    splits,
    splits_sql,
)
from phaseband.streaming import (
    detection,
    detection_sql,
    monitors,
    monitors_sql,
    points,
    points_sql,
    traffic,
    traffic_sql,
)
from tests.support import assert_rows, run_sql

REFERENCE_SQL = {
    exports.traffic_csv_ingest: exports_sql.TYPED_RECORDS,
    exports.csv_optional_columns: exports_sql.OPTIONAL_STEPS,
    exports.csv_column_types: exports_sql.COLUMN_TYPES,
    exports.csv_sample_index: exports_sql.RECORD_INDEX,
    cleaning.bandwidth_to_mbps: cleaning_sql.REQUIRED_MBPS,
    cleaning.time_of_day_format: cleaning_sql.PADDED_TIMES,
    cleaning.coerce_numeric: cleaning_sql.CELLS_AS_NUMBERS,
    cleaning.feature_label_split: cleaning_sql.FEATURES_AND_LABEL,
    cleaning.traffic_cell_quality: cleaning_sql.CELL_QUALITY,
    features.bandwidth_feature_table: features_sql.FEATURE_TABLE,
    features.standard_scale: features_sql.SCALED_REQUESTS,
    features.one_hot_encode: features_sql.ENCODED_REQUESTS,
    splits.validation_split: splits_sql.TAIL_SPLIT,
    splits.kfold_assign: splits_sql.CONTIGUOUS_FOLDS,
    neighbours.knn_join: neighbours_sql.NEAREST_MEASUREMENTS,
    neighbours.knn_request_prediction: neighbours_sql.NEIGHBOUR_MEANS,
    neighbours.knn_cross_validation: neighbours_sql.ERRORS_BY_NEIGHBOUR_COUNT,
    dashboard.saved_forest_importance: dashboard_sql.FOREST_FEATURE_IMPORTANCES,
    scoring.bandwidth_batch_predict: scoring_sql.REQUEST_PREDICTIONS,
    scoring.bandwidth_prediction_timeline: scoring_sql.TIMELINE,
    scoring.bandwidth_by_minute: scoring_sql.MINUTE_MEANS,
    scoring.actual_vs_predicted: scoring_sql.RESIDUALS,
    scoring.sample_predictions: scoring_sql.FIRST_PREDICTIONS,
    evaluation.model_comparison: evaluation_sql.MODEL_METRICS,
    evaluation.best_model_scoring: evaluation_sql.BEST_MODEL_PREDICTIONS,
    evaluation.error_by_application: evaluation_sql.APPLICATION_METRICS,
    evaluation.worst_predictions: evaluation_sql.LARGEST_ERRORS,
    evaluation.boosting_stage_errors: evaluation_sql.STAGE_ERRORS,
    grid_features.reading_feature_vectors: grid_features_sql.FEATURE_VECTORS,
    grid_features.minmax_scale: grid_features_sql.SCALED_READINGS,
    grid_features.fault_training_set: grid_features_sql.TRAINING_TABLE,
    fault_scoring.fault_batch_scoring: fault_scoring_sql.CLASS_PROBABILITIES,
    fault_scoring.classification_metrics: fault_scoring_sql.CLASSIFIER_METRICS,
    fault_scoring.fault_confusion_matrix: fault_scoring_sql.CONFUSION_MATRIX,
    fault_scoring.prediction_reward: fault_scoring_sql.POINT_REWARDS,
    fault_scoring.latest_point_reward: fault_scoring_sql.LATEST_POINT_REWARD,
    fault_scoring.sensor_running_reward: fault_scoring_sql.RUNNING_REWARDS,
    fault_scoring.rule_blind_spots: fault_scoring_sql.UNKNOWN_SAGS,
    fault_scoring.fault_threshold_tuning: fault_scoring_sql.THRESHOLD_REWARDS,
    monitoring.fault_rule_messages: monitoring_sql.RULE_MESSAGES,
    monitoring.fault_summary: monitoring_sql.FAULT_TOTALS,
    monitoring.fault_episodes: monitoring_sql.EPISODES,
    monitoring.reading_validation: monitoring_sql.SENSOR_QUALITY,
    monitoring.feed_range_drift: monitoring_sql.RANGE_DRIFT,
    monitoring.latest_point_per_sensor: monitoring_sql.LATEST_POINTS,
    monitoring.stored_tag_agreement: monitoring_sql.TAG_AGREEMENT,
    store.point_store_scan: store_sql.STORED_OBSERVATIONS,
    store.point_store_append: store_sql.POINTS_BY_DAY_AND_TAG,
    store.point_store_upsert: store_sql.MERGED_STORE,
    store.point_store_rescore: store_sql.NEW_TAGS,
    detection.fault_stream_scoring: detection_sql.STORED_READINGS,
    monitors.stream_latest_reward: monitors_sql.LATEST_REWARDS,
    monitors.stream_reward_totals: monitors_sql.HOURLY_REWARDS,
    monitors.stream_fault_window_counts: monitors_sql.WINDOW_COUNTS,
    monitors.stream_fault_incidents: monitors_sql.INCIDENTS,
    points.stream_point_ingest: points_sql.WRITTEN_POINTS,
    traffic.stream_traffic_cleaning: traffic_sql.CLEANED_TRAFFIC,
    traffic.stream_bandwidth_scoring: traffic_sql.ANSWERED_REQUESTS,
    traffic.stream_scaler_statistics: traffic_sql.MEASURE_STATISTICS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_rows(query(spark, folder), run_sql(folder, REFERENCE_SQL[query]))
