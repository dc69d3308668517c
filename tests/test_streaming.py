"""Streams that get their input in shuffled pieces, crash and restart end where one pass does."""

import math
import os
import signal
import threading
import time

import pyarrow.parquet as pq
import pytest

from phaseband.plans.grid import store_sql
from phaseband.plans.grid.features_sql import IS_COMPLETE, READINGS
from phaseband.sources.files import Document
from phaseband.sources.point_store import PointStore
from phaseband.sources.snapshots import SnapshotTable
from phaseband.sources.tables import load, publish, read_table, get_table_path
from phaseband.streaming import (
    detection,
    detection_sql,
    monitors,
    monitors_sql,
    points,
    runner,
    traffic,
    traffic_sql,
)
from tests.support import assert_rows, at, append_parquet_file, run_sql, stop_at_call

# Each job with its input table, the names of its location arguments, and its final result.
STREAMS = {
    detection.score_feed: (
        "grid_readings",
        "models source store",
        detection_sql.STORED_READINGS,
    ),
    monitors.track_latest_rewards: (
        "grid_readings",
        "source models",
        monitors_sql.LATEST_REWARDS,
    ),
    monitors.track_reward_totals: (
        "grid_readings",
        "source models",
        monitors_sql.HOURLY_REWARDS,
    ),
    monitors.track_window_counts: (
        "grid_readings",
        "source",
        monitors_sql.WINDOW_COUNTS,
    ),
    monitors.track_incidents: ("grid_readings", "source", monitors_sql.INCIDENTS),
    points.ingest_writes: ("point_writes", "source store", store_sql.LATEST_WRITES),
    traffic.clean_measurements: ("traffic_text", "source", traffic_sql.CLEANED_TRAFFIC),
    traffic.answer_requests: (
        "traffic_requests",
        "source models",
        traffic_sql.ANSWERED_REQUESTS,
    ),
    traffic.track_statistics: ("traffic", "source", traffic_sql.MEASURE_STATISTICS),
}


def split_into_thirds(folder, name):
    table = pq.read_table(get_table_path(folder, name))
    size = math.ceil(len(table) / 3)
    return [table.slice(start, size) for start in range(0, len(table), size)]


def delete_last_commit(output):
    """Leave the checkpoint as a crash between writing a batch and recording that would."""
    last = max(
        (output / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in last.parent.glob(f"*{last.name}*"):
        path.unlink()


def make_alert(reading_id, seconds, volts=(10, 230, 230), sensor=1):
    return (reading_id, sensor, at(seconds), at(seconds), *volts, 1, 1, 1, 50)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_batches_replays_and_restarts_change_nothing(
    spark, awkward_folder, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(runner, "MAX_BATCH_BYTES", 1)
    table, arguments, statement = STREAMS[job]
    locations = {
        "source": f"{tmp_path}/source",
        "models": awkward_folder,
        "store": f"{tmp_path}/store",
    }

    def start():
        return job(
            spark, *(locations[name] for name in arguments.split()), f"{tmp_path}/out"
        )

    *early, late = split_into_thirds(awkward_folder, table)
    for piece in early:
        append_parquet_file(tmp_path / "source", piece, table)
    start()
    delete_last_commit(tmp_path / "out")
    append_parquet_file(tmp_path / "source", late, table)
    assert_rows(start(), run_sql(awkward_folder, statement))
    if (tmp_path / "out" / "quarantine").exists():
        quarantined = read_table(spark, f"{tmp_path}/out/quarantine")
        assert 0 < quarantined.count() == quarantined.distinct().count()


def test_a_late_alert_joins_two_incidents_across_midnight(spark, tmp_path):
    feed = append_parquet_file(
        tmp_path / "feed",
        [make_alert(1, -50), make_alert(2, 70), make_alert(3, 130.000001)],
        "grid_readings",
    )
    assert monitors.track_incidents(spark, feed, f"{tmp_path}/out").count() == 3
    append_parquet_file(
        tmp_path / "feed",
        [make_alert(4, 10, (1, 1, 1)), make_alert(1, -50)],
        "grid_readings",
    )
    expected = [(1, at(-50), at(70), 3, 3), (1, at(130.000001), at(130.000001), 1, 1)]
    assert_rows(monitors.track_incidents(spark, feed, f"{tmp_path}/out"), expected)


def test_a_late_alert_rewrites_only_the_day_whose_incidents_change(spark, tmp_path):
    alerts = [
        make_alert(10 * day + n, 86_400 * day + 500, sensor=n)
        for day in range(3)
        for n in (1, 2)
    ]
    feed = append_parquet_file(tmp_path / "feed", alerts, "grid_readings")
    before = set(monitors.track_incidents(spark, feed, f"{tmp_path}/out").inputFiles())
    append_parquet_file(tmp_path / "feed", [make_alert(99, 520)], "grid_readings")
    after = monitors.track_incidents(spark, feed, f"{tmp_path}/out")
    [rewritten] = before.difference(after.inputFiles())
    assert "ended_day=2025-03-02" in rewritten
    assert_rows(after.groupBy("n_alerts").count(), [(1, 5), (2, 1)])


def test_a_batch_of_few_sensors_writes_only_their_rows(
    spark, small_folder, tmp_path, monkeypatch
):
    def after(*alerts):
        feed = append_parquet_file(tmp_path / "feed", alerts, "grid_readings")
        latest = monitors.track_latest_rewards(
            spark, feed, small_folder, f"{tmp_path}/out"
        )
        written = spark.read.parquet(f"{tmp_path}/out/latest").count()
        return (*latest.selectExpr("count(*)", "max(reading_id)").first(), written)

    monkeypatch.setattr(monitors, "BATCHES_PER_REWRITE", 3)
    assert after(*(make_alert(n, 0, sensor=n) for n in range(50))) == (50, 49, 50)
    assert after(make_alert(70, 5, sensor=3), make_alert(71, 5, sensor=4)) == (
        50,
        71,
        52,
    )
    assert after(make_alert(72, 6, sensor=3)) == (50, 72, 50)


def test_a_stream_counts_a_rerun_table_once_or_refuses_it(
    spark, small_folder, tmp_path
):
    rows = load(spark, small_folder, "traffic")
    table = f"{tmp_path}/table"
    for _ in range(2):
        publish(rows, table)
    found = traffic.track_statistics(spark, table, f"{tmp_path}/out")
    assert_rows(found.selectExpr("n_values + n_missing").distinct(), [(rows.count(),)])
    publish(rows, table)
    with pytest.raises(ValueError, match="has been replaced"):
        traffic.track_statistics(spark, table, f"{tmp_path}/out")
    SnapshotTable(spark, f"{tmp_path}/merged").append(rows)
    with pytest.raises(ValueError, match="cannot be streamed"):
        traffic.track_statistics(spark, f"{tmp_path}/merged", f"{tmp_path}/other")


@pytest.mark.parametrize(
    "job",
    [
        monitors.track_window_counts,
        monitors.track_incidents,
        traffic.clean_measurements,
    ],
)
def test_a_source_without_files_gives_an_empty_table(spark, tmp_path, job):
    (tmp_path / "source").mkdir()
    assert_rows(job(spark, f"{tmp_path}/source", f"{tmp_path}/out"), [])


def test_live_detection_survives_a_crash_between_its_tables(
    spark, medium_folder, tmp_path
):
    def start(labelled):
        return detection.detect_faults(
            spark, labelled, f"{tmp_path}/feed", f"{tmp_path}/store", f"{tmp_path}/out"
        )

    first, *others = split_into_thirds(medium_folder, "grid_readings")
    append_parquet_file(tmp_path / "feed", first, "grid_readings")
    with stop_at_call(Document, "save", 3):
        start(get_table_path(medium_folder, "grid_labelled"))
    for piece in (*others, first):
        append_parquet_file(tmp_path / "feed", piece, "grid_readings")
    found = start(f"{tmp_path}/not needed once there is a model")

    expected = f"SELECT reading_id, sensor_id, read_at, {IS_COMPLETE} AS scored FROM {READINGS}"
    assert_rows(found.drop("fault_type"), run_sql(medium_folder, expected))
    stored = (
        PointStore(spark, f"{tmp_path}/store")
        .read()
        .selectExpr("reading_id", "int(fault_type) AS fault_type")
    )
    assert_rows(stored, found.where("scored").select("reading_id", "fault_type"))
    readings = (
        run_sql(medium_folder, f"FROM {READINGS}").to_pandas().merge(stored.toPandas())
    )
    volts = readings[["voltage_r", "voltage_y", "voltage_b"]].to_numpy()
    for fault in range(4):
        is_clear = (volts[:, :fault] < 50).all(axis=1) & (volts[:, fault:] > 210).all(
            axis=1
        )
        assert (readings.fault_type[is_clear] == fault).mean() >= 0.95


def test_live_detection_accounts_for_every_odd_reading_once(spark, awkward_folder):
    found = detection.fault_live_detection(spark, awkward_folder)
    expected = f"SELECT reading_id, sensor_id, read_at, {IS_COMPLETE} AS scored FROM {READINGS}"
    assert_rows(found.drop("fault_type"), run_sql(awkward_folder, expected))


def test_a_following_job_picks_up_new_files_and_stops_on_interrupt(spark, tmp_path):
    feed = append_parquet_file(tmp_path / "feed", [make_alert(1, 0)], "grid_readings")

    def await_batch(number):
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / f"out/checkpoint/commits/{number}").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    def deliver_then_interrupt():
        await_batch(0)
        append_parquet_file(tmp_path / "feed", [make_alert(2, 30)], "grid_readings")
        await_batch(1)
        os.kill(os.getpid(), signal.SIGINT)

    handler = signal.getsignal(signal.SIGINT)
    threading.Thread(target=deliver_then_interrupt, daemon=True).start()
    assert_rows(
        monitors.track_incidents(spark, feed, f"{tmp_path}/out", follow=True),
        [(1, at(0), at(30), 2, 1)],
    )
    assert not spark.streams.active
    assert signal.getsignal(signal.SIGINT) is handler
    assert list((tmp_path / "out/checkpoint/state").rglob("*.changelog"))
