"""Test the time-series store and its JSON write bodies. The malformed bodies are synthetic."""

import json
import math
import random

import pyarrow.parquet as pq
import pytest

from phaseband.functions.grid import FEATURE_COLUMNS
from phaseband.operators.point_bodies import FIELD_NAMES, decode_writes, valid_writes
from phaseband.plans import upkeep
from phaseband.plans.grid import scoring, store, store_sql
from phaseband.sources.files import Document
from phaseband.sources.point_store import PointStore
from phaseband.sources.tables import load, read_table, get_table_path
from phaseband.streaming.detection import score_feed
from tests.awkward_tables import make_write_body
from tests.support import (
    assert_rows,
    at,
    append_parquet_file,
    make_df,
    run_sql,
    stop_at_call,
    to_sorted_tuples,
)


@pytest.fixture
def filled(spark, awkward_folder, tmp_path):
    store_path = str(tmp_path / "store")
    store.import_points(
        spark, get_table_path(awkward_folder, "grid_points"), store_path
    )
    return store_path


def reference_decode(body):
    """Return the tag and feature values of a JSON body, or None if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None
    match parsed:
        case [
            {
                "measurement": "grid_data",
                "tags": {"fault_type": "0" | "1" | "2" | "3" as tag},
                "fields": {**fields},
            }
        ]:
            values = [fields.get(name) for name in FIELD_NAMES.values()]
            if all(
                isinstance(value, float) and math.isfinite(value) for value in values
            ):
                return tag, *values
    return None


def test_write_validation_matches_strict_json_parser(spark, folder):
    expected = []
    for *metadata, body in set(
        to_sorted_tuples(pq.read_table(get_table_path(folder, "point_writes")))
    ):
        point = reference_decode(body)
        expected.append(
            (*metadata, bool(point), *(point or [None] * 9), None if point else True)
        )
    actual = store.point_write_validation(spark, folder)
    assert_rows(actual.selectExpr("* EXCEPT (reason)", "length(reason) > 0"), expected)


def test_decoding_fuzzed_bodies_matches_strict_json_parser(spark):
    rng = random.Random(0)
    valid_body = make_write_body(voltage_R=-12.25, frequency=50, note="a b")
    bodies = []
    for offset in rng.choices(range(len(valid_body) + 1), k=10_000):
        patch = "".join(
            rng.choices('0189eE+-.,:[]{}"\\/ \t\n\x00é', k=rng.randrange(3))
        )
        bodies.append(
            valid_body[:offset] + patch + valid_body[offset + rng.randrange(3) :]
        )
    writes = make_df(
        spark,
        [(write_id, 1, at(0), body) for write_id, body in enumerate(bodies)],
        "point_writes",
    )
    expected = [
        (write_id, *(reference_decode(body) or [None] * 9))
        for write_id, body in enumerate(bodies)
    ]
    assert_rows(
        decode_writes(writes).select("write_id", "fault_type", *FEATURE_COLUMNS),
        expected,
    )


def test_points_round_trip_through_json_encoding(spark, awkward_folder):
    points = to_sorted_tuples(
        pq.read_table(get_table_path(awkward_folder, "grid_points"))
    )
    for point, actual in zip(
        points, to_sorted_tuples(store.point_encode(spark, awkward_folder)), strict=True
    ):
        tag, field_items = point[3], zip(FIELD_NAMES.values(), point[4:], strict=True)
        fields = {
            name: value
            for name, value in field_items
            if value is not None and math.isfinite(value)
        }
        tags = {} if tag is None else {"fault_type": tag}
        assert actual[:4] == (*point[:3], len(fields))
        assert json.loads(actual[4]) == [
            {"measurement": "grid_data", "tags": tags, "fields": fields}
        ]


def test_scan_by_time_and_tag_prunes_partitions(spark, filled):
    all_rows = to_sorted_tuples(store.scan_store(spark, filled))
    times = sorted(row[2] for row in all_rows if at(0) <= row[2] < at(80_000))
    for tag in ("1", "01", ""):
        actual = store.scan_store(
            spark, filled, times[0], times[-1].replace(tzinfo=None), tag
        )
        assert_rows(
            actual,
            [
                row
                for row in all_rows
                if times[0] <= row[2] < times[-1] and row[3] == tag
            ],
        )
        scan = actual._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() == 1


def test_scanning_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no store"):
        store.scan_store(spark, str(tmp_path))


def test_append_backlog_is_idempotent_and_preserves_existing_files(
    spark, awkward_folder, filled
):
    original_files = set(PointStore(spark, filled).read().inputFiles())
    for _ in range(2):
        summary = store.append_backlog(
            spark, get_table_path(awkward_folder, "grid_readings"), filled
        )
        assert_rows(summary, run_sql(awkward_folder, store_sql.POINTS_BY_DAY_AND_TAG))
    fragmented_df = PointStore(spark, filled).read()
    fragmented_files = fragmented_df.inputFiles()
    rows_before = to_sorted_tuples(fragmented_df)
    assert original_files < set(fragmented_files)

    upkeep.compact_table(spark, filled)
    compacted_df = PointStore(spark, filled).read()
    assert_rows(compacted_df, rows_before)
    assert len(compacted_df.inputFiles()) < len(fragmented_files)


def test_interrupted_merge_preserves_data_and_can_be_retried(
    spark, awkward_folder, filled, tmp_path
):
    def merge():
        return store.merge_writes(
            spark,
            get_table_path(awkward_folder, "point_writes"),
            filled,
            f"{tmp_path}/refused",
        )

    rows_before = to_sorted_tuples(PointStore(spark, filled).read())
    with stop_at_call(Document, "save", 1):
        merge()
    assert_rows(PointStore(spark, filled).read(), rows_before)
    for _ in range(2):
        assert_rows(merge(), run_sql(awkward_folder, store_sql.MERGED_STORE))
    writes = set(
        to_sorted_tuples(
            pq.read_table(
                get_table_path(awkward_folder, "point_writes"),
                columns=["write_id", "body"],
            )
        )
    )
    rejected_df = read_table(spark, f"{tmp_path}/refused").select("write_id", "body")
    assert_rows(
        rejected_df, [write for write in writes if not reference_decode(write[1])]
    )


def test_staged_writes_are_visible_before_during_and_after_merge(
    spark, awkward_folder, filled
):
    expected = run_sql(awkward_folder, store_sql.MERGED_STORE).drop_columns("outcome")

    def assert_merged():
        assert_rows(
            PointStore(spark, filled).read().select(expected.column_names), expected
        )

    base_files = read_table(spark, filled).inputFiles()
    writes = valid_writes(
        decode_writes(load(spark, awkward_folder, "point_writes")).checkpoint()
    )
    for predicate in ("write_id > 0", "write_id <= 0"):
        PointStore(spark, filled).stage(writes.where(predicate))
    assert read_table(spark, filled).inputFiles() == base_files
    assert_merged()
    assert store.scan_store(spark, filled, tag="2").count() == expected[
        "fault_type"
    ].to_pylist().count("2")

    with stop_at_call(Document, "save", 2):
        PointStore(spark, filled).settle()
    assert_merged()
    PointStore(spark, filled).settle()
    assert_merged()
    assert not any(
        "/_staged/" in path for path in PointStore(spark, filled).read().inputFiles()
    )


def test_interrupted_backfill_gives_same_result_on_retry(spark, awkward_folder, filled):
    with stop_at_call(Document, "save", 3):
        store.rescore_store(spark, filled, awkward_folder, days_per_step=1)
    store.rescore_store(spark, filled, awkward_folder)
    stored_df = PointStore(spark, filled).read()
    expected_tags = run_sql(
        awkward_folder,
        f"SELECT point_id, new_tag AS fault_type FROM ({store_sql.NEW_TAGS})",
    )
    assert_rows(stored_df.select("point_id", "fault_type"), expected_tags)
    unchanged_cols = ["point_id", "sensor_id", "point_time", *FEATURE_COLUMNS]
    assert_rows(
        stored_df.select(unchanged_cols),
        load(spark, awkward_folder, "grid_points").select(unchanged_cols),
    )
    assert stored_df.where(
        "tag != fault_type AND fault_type IN ('0', '1', '2', '3')"
    ).isEmpty()


def test_retried_writes_do_not_undo_a_backfill(spark, awkward_folder, filled, tmp_path):
    writes_path = get_table_path(awkward_folder, "point_writes")
    store.merge_writes(spark, writes_path, filled, f"{tmp_path}/refused")
    assert (
        not store.rescore_store(spark, filled, awkward_folder)
        .where("changed")
        .isEmpty()
    )
    backfilled_rows = to_sorted_tuples(PointStore(spark, filled).read())
    assert spark.read.parquet(filled).count() == len(backfilled_rows)
    store.merge_writes(spark, writes_path, filled, f"{tmp_path}/refused")
    assert_rows(PointStore(spark, filled).read(), backfilled_rows)


def test_reward_latest_point_handles_populated_and_empty_stores(
    spark, awkward_folder, filled, tmp_path
):
    actual = scoring.reward_latest_point(spark, filled, awkward_folder)
    assert_rows(actual, scoring.latest_point_reward(spark, awkward_folder))
    assert all("point_day=2025-03-03" in path for path in actual.inputFiles())

    PointStore(spark, f"{tmp_path}/empty").append(
        load(spark, awkward_folder, "grid_points").limit(0)
    )
    assert_rows(
        scoring.reward_latest_point(spark, f"{tmp_path}/empty", awkward_folder), []
    )


def test_write_with_duplicate_unknown_json_key_is_valid(spark):
    body = make_write_body().replace("{", '{"note": 1, "note": 2, ')
    writes = make_df(spark, [(1, 1, at(0), body)], "point_writes")
    assert_rows(
        decode_writes(writes).select("fault_type", *FEATURE_COLUMNS),
        [reference_decode(body)],
    )


def test_readings_are_deduplicated_across_backlog_merge_and_stream(
    spark, small_folder, tmp_path
):
    def make_reading(reading_id, seconds):
        return reading_id, 1, at(seconds), at(seconds), 230, 230, 230, 1, 1, 1, 50

    def read_stored_ids():
        return PointStore(spark, store_path).read().select("reading_id", "write_id")

    store_path = f"{tmp_path}/store"
    feed_path = append_parquet_file(
        tmp_path / "feed",
        [make_reading(1, 0), make_reading(2, 0), make_reading(3, 9)],
        "grid_readings",
    )
    writes_path = append_parquet_file(
        tmp_path / "writes", [(7, 1, at(0), make_write_body())], "point_writes"
    )
    store.append_backlog(spark, feed_path, store_path)
    store.merge_writes(spark, writes_path, store_path, f"{tmp_path}/refused")
    store.append_backlog(spark, feed_path, store_path)
    assert_rows(read_stored_ids(), [(2, 7), (3, None)])
    append_parquet_file(tmp_path / "feed", [make_reading(4, 5)], "grid_readings")
    score_feed(spark, small_folder, feed_path, store_path, f"{tmp_path}/out")
    assert_rows(read_stored_ids(), [(2, 7), (3, None), (4, None)])


def test_compaction_preserves_points_and_leaves_one_file_per_partition(spark, folder):
    actual = store.point_store_compaction(spark, folder).toArrow()
    assert_rows(
        actual.drop_columns(["files_before", "files_after"]),
        load(spark, folder, "grid_points"),
    )
    points = actual.to_pandas()
    times = points.point_time.dt.tz_convert("UTC")
    hours_by_partition = times.dt.hour.groupby(
        [times.dt.date, points.fault_type], dropna=False
    )
    assert (points.files_before >= hours_by_partition.transform("nunique")).all()
    assert set(points.files_after) == {1}


def test_compaction_survives_interruption_and_skips_compacted_partitions(spark, filled):
    def get_data_files():
        return set(PointStore(spark, filled).read().inputFiles())

    original_files = get_data_files()
    PointStore(spark, filled).append(
        make_df(spark, [(-5, 1, at(1), "1", *[0.0] * 8)], "grid_points")
    )
    rows_before = to_sorted_tuples(PointStore(spark, filled).read())
    with stop_at_call(Document, "save", 1):
        upkeep.compact_table(spark, filled)
    assert_rows(PointStore(spark, filled).read(), rows_before)

    upkeep.compact_table(spark, filled)
    compacted_files = get_data_files()
    assert (
        len(compacted_files - original_files)
        == len(original_files - compacted_files)
        == 1
    )
    assert_rows(PointStore(spark, filled).read(), rows_before)
    assert spark.read.parquet(filled).count() == len(rows_before)
    upkeep.compact_table(spark, filled)
    assert get_data_files() == compacted_files
