"""Tests for queries and job outputs on small inputs with hand-computed results."""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from phaseband.operators.scaling import Scaler
from phaseband.plans.grid import features as grid_features
from phaseband.plans.grid import monitoring, store
from phaseband.plans.grid import scoring as fault_scoring
from phaseband.plans.traffic import (
    dashboard,
    evaluation,
    exports,
    features,
    neighbours,
    scoring,
)
from phaseband.sources.files import Document
from phaseband.sources.tables import read_table, get_table_path
from tests.awkward_tables import make_write_body
from tests.support import assert_rows, at, append_parquet_file, to_sorted_tuples

HEALTHY = (230, 230, 230)
ONE_DOWN = (10, 230, 230)
TWO_DOWN = (20, 30, 230)


def make_stump(
    model_name, tree_index, feature_index, threshold, left_value, right_value
):
    children = [1, -1, -1], [2, -1, -1]
    return (
        model_name,
        tree_index,
        [feature_index, -1, -1],
        [threshold, 0, 0],
        *children,
        [0, left_value, right_value],
    )


# The classifier predicts class 1 (probability 0.95) if phase R is below about 100 V, else class 0.
# In both ensembles, the first tree splits on required bandwidth > 5 and the second on latency > 50.
MODELS = {
    "saved_models": [
        ("gbt", 1, "bandwidth", "trees", [0, 0, 0], [1, 1, 1], ["web"], 4, 0.5, 0),
        ("forest", 2, "bandwidth", "trees", [0, 0, 0], [1, 1, 1], ["web"], 0, 0.5, 0),
        ("fault_net", 3, "fault", "layers", [0] * 8, [1] * 8, [], 0, 0, 0),
    ],
    "model_trees": [
        *(make_stump("gbt", *tree) for tree in [(0, 2, 5, -4, 8), (1, 1, 50, 0, 20)]),
        *(make_stump("forest", *tree) for tree in [(0, 2, 5, 2, 10), (1, 1, 50, 4, 6)]),
    ],
    "model_units": [
        ("fault_net", 0, 0, "softmax", -100, [1, *[0] * 7]),
        ("fault_net", 0, 1, "softmax", 0, [0] * 8),
        ("fault_net", 1, 0, "softmax", 0, [np.log(57), 0]),
        ("fault_net", 1, 1, "softmax", 0, [0, np.log(57)]),
        *(("fault_net", 1, unit, "softmax", 0, [0, 0]) for unit in (2, 3)),
    ],
}
TRAFFIC = [
    (1, "9:5:3", "web", -70, 10, 2, 1),
    (2, "09:05:59", "web", -70, 10, 4, 3),
    (3, "10:00:00", None, -70, 90, 8, None),
    (4, "25:00:00", "web", -70, 10, 9, 8),
]


def make_reading(reading_id, seconds, voltages, sensor=1, arrives=0):
    read_at = None if seconds is None else at(seconds)
    return reading_id, sensor, read_at, at(arrives), *voltages, 3, 3, 3, 50


def point(point_id, tag, voltages, seconds=0):
    return point_id, 1, at(seconds + point_id), tag, *voltages, 3, 3, 3, 1, 50


def sample(sample_id, voltages, label):
    return sample_id, *voltages, 3, 3, 3, 1, 50, label


@pytest.fixture
def folder_of(tmp_path):
    def write_tables(**tables):
        for name, rows in (MODELS | tables).items():
            append_parquet_file(tmp_path / f"{name}.parquet", rows, name)
        return str(tmp_path)

    return write_tables


def test_infers_csv_column_types(spark, folder_of):
    lines = ["a,b,c", "1,2.5,x", "-3,n/a,4", "too,short", "", '"7",,NaN']
    folder = folder_of(
        traffic_lines=[(1, line_no, line) for line_no, line in enumerate(lines, 1)]
    )
    expected = [
        ("a", "bigint", 0, 3, 0),
        ("b", "double", 2, 1, 0),
        ("c", "string", 1, 1, 1),
    ]
    assert_rows(
        exports.csv_column_types(spark, folder),
        [(1, n, *e) for n, e in enumerate(expected)],
    )


def test_fault_episodes_end_on_time_gap_or_class_change(spark, folder_of):
    sags = [
        (0, ONE_DOWN),
        (60, (5, 230, 230)),
        (121, ONE_DOWN),
        (122, HEALTHY),
        (123, TWO_DOWN),
    ]
    readings = [
        make_reading(i, *sag) for i, sag in enumerate([*sags, (None, TWO_DOWN)])
    ]
    assert_rows(
        monitoring.fault_episodes(spark, folder_of(grid_readings=readings * 2)),
        [
            (0, 1, 1, at(0), at(60), 2, 5.0),
            (2, 1, 1, at(121), at(121), 1, 10.0),
            (4, 1, 2, at(123), at(123), 1, 20.0),
        ],
    )


def test_range_drift_and_saved_feed_scaler(spark, folder_of):
    folder = folder_of(
        grid_labelled=[sample(1, (100, 230, 230), 0), sample(2, (200, 230, 230), 0)],
        grid_readings=[
            *[make_reading(1, 0, ONE_DOWN)] * 2,
            make_reading(2, 0, (200, 230, 230)),
            make_reading(3, 0, HEALTHY, arrives=86_400),
        ],
    )
    drift_df = (
        monitoring.feed_range_drift(spark, folder)
        .filter("feature = 'voltage_r'")
        .drop("feature")
    )
    days = date(2025, 3, 2), date(2025, 3, 3)
    assert_rows(
        drift_df, [(days[0], 100.0, 200.0, 2, 1, 0), (days[1], 100.0, 200.0, 1, 0, 1)]
    )
    table_paths = (
        get_table_path(folder, name) for name in ("grid_labelled", "grid_readings")
    )
    scaled_df = grid_features.scale_feed(spark, *table_paths, f"{folder}/out")
    assert_rows(
        scaled_df.select("reading_id", "voltage_r"), [(1, -0.9), (2, 1.0), (3, 1.3)]
    )
    scaler = Scaler(**Document(spark, f"{folder}/out/scaler").load())
    assert (scaler.centers[:2], scaler.spreads[:2]) == ([100, 230], [100, 0])


def test_rule_blind_spots_reports_uncovered_voltage_patterns(spark, folder_of):
    sags = [
        (230, 10, 230),
        (230, 20, 230),
        (10, 230, 10),
        (50, 210, 230),
        HEALTHY,
        ONE_DOWN,
    ]
    readings = [
        make_reading(i, 0, voltages, sensor=i % 2) for i, voltages in enumerate(sags)
    ]
    actual_df = fault_scoring.rule_blind_spots(
        spark, folder_of(grid_readings=readings * 2)
    )
    assert_rows(actual_df, [("HLH", 2, 2, 0), ("LHL", 1, 1, 1), ("MMH", 1, 1, 1)])


def test_tag_agreement_and_threshold_rewards(spark, folder_of):
    tagged_voltages = [
        ("0", HEALTHY),
        ("0", ONE_DOWN),
        ("2", HEALTHY),
        ("02", TWO_DOWN),
    ]
    points = [point(i, *fields) for i, fields in enumerate(tagged_voltages)]
    folder = folder_of(
        grid_points=[*points, point(9, "0", (None, 1, 1), seconds=86_400)]
    )
    assert_rows(
        monitoring.stored_tag_agreement(spark, folder),
        [
            (1, date(2025, 3, 2), 4, 1, 1, 1, -2.0),
            (1, date(2025, 3, 3), 1, 1, 0, 0, 1.0),
        ],
    )
    flagged = [(2, 0, 0, 4.0), (1, 1, 0, 2.0), (0, 0, 1, 2.0), (0, 0, 0, 4.0)]
    unflagged = [(0, 0, 2, 0.0), (0, 0, 1, 2.0), *flagged[2:]]
    assert_rows(
        fault_scoring.fault_threshold_tuning(spark, folder),
        [
            (fault, pct, *(unflagged if pct == 100 else flagged)[fault], pct == 10)
            for fault in range(4)
            for pct in range(10, 101, 10)
        ],
    )


def test_jobs_quarantine_rejected_rows(spark, folder_of):
    voltages = [HEALTHY, (None, 301, 230), (301, 230, 230)]
    folder = folder_of(
        grid_readings=[
            *(make_reading(n, 0, v) for n, v in enumerate(voltages)),
            *[make_reading(3, None, HEALTHY)] * 2,
        ],
        grid_labelled=[
            sample(1, HEALTHY, 0),
            sample(2, voltages[1], 1),
            sample(3, HEALTHY, 4),
        ],
        point_writes=[(1, 1, at(0), make_write_body()), *[(2, 1, at(0), "[]")] * 2],
    )

    def run_job(job, table, key):
        result = job(spark, get_table_path(folder, table), f"{folder}/{table}")
        return result, to_sorted_tuples(
            read_table(spark, f"{folder}/{table}/quarantine").select(key, "reason")
        )

    report_df, rejected = run_job(
        monitoring.validate_feed, "grid_readings", "reading_id"
    )
    assert_rows(report_df, [(1, 4, 1, 1, 1, 1, 1)])
    assert rejected == [(1, "missing"), (2, "out_of_range"), (3, "no_time")]
    _, rejected = run_job(
        grid_features.build_training_set, "grid_labelled", "sample_id"
    )
    assert rejected == [(2, "missing feature"), (3, "unknown class")]
    _, rejected = run_job(store.validate_writes, "point_writes", "body")
    assert rejected == [("[]", "the body is not a list of one point")]


def test_tree_model_reports(spark, folder_of):
    folder = folder_of(traffic=TRAFFIC)
    expected_minutes = [("09:05", 2, 3.0, 2.0, 2.0), ("10:00", 1, 8.0, None, 18.0)]
    assert_rows(scoring.bandwidth_by_minute(spark, folder), expected_minutes)
    expected_stages = [(1, 66 / 4, 10 / 4, True), (2, 326 / 4, 20 / 4, False)]
    assert_rows(evaluation.boosting_stage_errors(spark, folder), expected_stages)
    worst_df = evaluation.worst_predictions(spark, folder).drop(
        "application_type", "actual"
    )
    assert_rows(
        worst_df,
        [(1, 1, 3.0, 2.0), (2, 4, 7.0, 1.0), (3, 2, 3.0, 0.0), (1, 3, 8.0, 8.0)],
    )
    importances_df = dashboard.saved_forest_importance(spark, folder).drop("feature")
    assert_rows(importances_df, [(0, 0, 0.0), (1, 1, 0.5), (2, 1, 0.5), (3, 0, 0.0)])


@pytest.mark.parametrize("n_rows", [0, 50])
def test_saved_forest_importance_is_zero_for_constant_labels(spark, folder_of, n_rows):
    folder = folder_of(
        traffic=[(n, None, None, 0, 3 * n, n % 9, 0.1) for n in range(n_rows)]
    )
    importances_df = dashboard.saved_forest_importance(spark, folder).drop("feature")
    assert_rows(importances_df, [(0, 0, 0.0), (1, 1, 0.0), (2, 1, 0.0), (3, 0, 0.0)])


def test_knn_cross_validation_and_saved_request_scaler(spark, folder_of):
    rows = [
        (n, None, "web", -70, 10, value, value) for n, value in enumerate((0, 1, 5))
    ]
    folder = folder_of(traffic=rows, traffic_requests=[rows[0][:-1]])
    two_neighbour_results = [(k, [3.0, 1.5, 4.5], 3.0, False) for k in (3, 5, 7, 9)]
    expected = [(1, [1.0, 1.0, 4.0], 2.0, True), *two_neighbour_results]
    assert_rows(neighbours.knn_cross_validation(spark, folder), expected)
    table_paths = (
        get_table_path(folder, name) for name in ("traffic", "traffic_requests")
    )
    features.scale_requests(spark, *table_paths, f"{folder}/out")
    scaler = Scaler(**Document(spark, f"{folder}/out/scaler").load())
    assert scaler.centers + scaler.spreads == pytest.approx(
        [-70, 10, 2, 0, 0, np.sqrt(14 / 3)]
    )


def test_timeline_logs_invalid_time_count_and_is_partitioned_by_model(
    spark, folder_of, small_folder, caplog
):
    folder = folder_of(traffic=TRAFFIC)
    with caplog.at_level("INFO", "phaseband"):
        scoring.write_timeline(
            spark, get_table_path(folder, "traffic"), small_folder, f"{folder}/out"
        )
    assert "1 rows have no readable time" in caplog.text
    knn_df = spark.read.parquet(f"{folder}/out/model_name=knn").select(
        "row_id", "time_of_day"
    )
    assert_rows(knn_df, [(1, "09:05:03"), (2, "09:05:59"), (3, "10:00:00"), (4, None)])


def test_constant_column_scaling_is_independent_of_file_layout(
    spark, medium_folder, tmp_path
):
    traffic = pq.read_table(get_table_path(medium_folder, "traffic"))
    requests = pq.read_table(get_table_path(medium_folder, "traffic_requests")).slice(
        0, 40
    )

    def make_constant_column(value):
        return pa.array(
            np.full(len(traffic), value), mask=np.arange(len(traffic)) % 97 == 0
        )

    traffic = traffic.drop_columns("latency").append_column(
        "latency", make_constant_column(7.7)
    )
    traffic = traffic.append_column("twice", make_constant_column(15.4)).append_column(
        "other", make_constant_column(30.1)
    )
    for name, offsets in {"one": [0], "four": [0, 1_237, 2_900, 4_411]}.items():
        append_parquet_file(
            tmp_path / name / "traffic_requests.parquet", requests, "traffic_requests"
        )
        for start, end in zip(offsets, [*offsets[1:], len(traffic)], strict=True):
            append_parquet_file(
                tmp_path / name / "traffic.parquet", traffic[start:end], "traffic"
            )
    multi_file_df = spark.read.parquet(f"{tmp_path}/four/traffic.parquet")
    scaler = Scaler.fit_standard(multi_file_df, ["latency", "twice", "other"])
    assert (scaler.centers, scaler.spreads) == ([7.7, 15.4, 30.1], [0, 0, 0])
    for query in (
        features.standard_scale,
        features.bandwidth_feature_table,
        neighbours.knn_join,
    ):
        assert_rows(query(spark, f"{tmp_path}/four"), query(spark, f"{tmp_path}/one"))
