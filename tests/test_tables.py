"""Tests for atomic table replacement, batch replays and CSV ingestion. CSV data is synthetic."""

import gzip
from datetime import date
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from phaseband.plans.traffic.exports import ingest_exports, prepare_optional_columns
from phaseband.plans.upkeep import compact_table
from phaseband.sources import csv_files
from phaseband.sources.files import Document, Location
from phaseband.sources.merges import append_new, repartition_for_write, upsert
from phaseband.sources.snapshots import BatchId, SnapshotTable
from phaseband.sources.tables import publish, read_table
from tests.support import assert_rows, make_df, stop_at_call

HEADER = "Timestamp,Application_Type,Signal_Strength,Latency,Required_Bandwidth,Allocated_Bandwidth"


def make_dated_df(spark, *rows):
    df = make_df(spark, rows, "id bigint, content string, day_no int")
    return df.selectExpr("id", "content", "make_date(2025, 3, day_no) AS day")


def test_versioned_document_loads_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Document(spark, str(tmp_path)).load()
    for version in range(1, 10):
        Document(spark, str(tmp_path)).save({"number": version})
        assert Document(spark, str(tmp_path)).load() == {"number": version}


def test_republish_replaces_table_for_all_readers_without_deleting_files(
    spark, tmp_path
):
    (tmp_path / "_notes.txt").write_text("not the table's")
    publish(spark.range(3), str(tmp_path))
    publish(spark.range(5, 7), str(tmp_path))
    for read in (partial(read_table, spark), spark.read.parquet, pq.read_table):
        assert_rows(read(str(tmp_path)), [(5,), (6,)])
    assert (tmp_path / "_notes.txt").exists()
    [replaced_dir] = (tmp_path / "_replaced").iterdir()
    assert_rows(spark.read.parquet(str(replaced_dir)), [(0,), (1,), (2,)])


def test_interrupted_publish_is_detected_and_recovers_on_rerun(spark, tmp_path):
    publish(make_dated_df(spark, (1, "a", 1)), str(tmp_path), ["day"])
    with stop_at_call(Location, "move", 3):
        publish(make_dated_df(spark, (2, "b", 2)), str(tmp_path), ["day"])
    with pytest.raises(FileNotFoundError, match="Run it again"):
        read_table(spark, str(tmp_path))
    assert publish(make_dated_df(spark), str(tmp_path), ["day"]).isEmpty()
    assert read_table(spark, str(tmp_path)).isEmpty()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException, match="lost"):
        publish(
            spark.range(80).selectExpr("if(id = 79, raise_error('lost'), id) AS id"),
            str(tmp_path),
        )
    assert_rows(read_table(spark, str(tmp_path)), [(0,), (1,)])


def test_second_concurrent_writer_fails_on_commit_conflict(spark, tmp_path):
    first = SnapshotTable(spark, str(tmp_path))
    second = SnapshotTable(spark, str(tmp_path))
    first.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second.append(spark.range(9))
    assert_rows(read_table(spark, str(tmp_path)), [(0,)])


def test_batch_replay_is_idempotent(spark, tmp_path):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("b", 0),
        BatchId("a", 1),
    ):
        SnapshotTable(spark, str(tmp_path)).append(spark.range(1), batch_id)
    assert read_table(spark, str(tmp_path)).count() == 3


def test_appends_keep_existing_files_active_until_compaction(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for i in range(70):
        table.append(spark.range(i, i + 1, 1, 1), BatchId("a", i))
    assert len(table.read().inputFiles()) == len(list(tmp_path.glob("write=*"))) == 70
    assert_rows(compact_table(spark, str(tmp_path)), [(70, 1)])
    SnapshotTable(spark, str(tmp_path)).append(spark.range(1), BatchId("a", 69))
    assert_rows(read_table(spark, str(tmp_path)), [(i,) for i in range(70)])
    assert len(list(tmp_path.rglob("part-*"))) == 1


def test_compaction_does_not_delete_files_from_other_runs(spark, tmp_path, monkeypatch):
    for i in range(2):
        SnapshotTable(spark, str(tmp_path)).append(spark.range(i, i + 1, 1, 1))
    monkeypatch.setattr("phaseband.sources.snapshots._own_writes", set())
    compact_table(spark, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2
    assert len(list((tmp_path / "_replaced").rglob("part-*"))) == 2


def test_skewed_partition_of_large_table_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("phaseband.operators.sizing.SMALL_INPUT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    table = SnapshotTable(session, str(tmp_path), ["part"])
    table.append(
        repartition_for_write(
            table,
            session.range(0, 40_000, 1, 8).selectExpr("id", "int(id > 9) AS part"),
        )
    )
    assert (
        len(table.read(["0"]).inputFiles()) == 1 < len(table.read(["1"]).inputFiles())
    )


def test_merges_do_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ["day"])
    append_new(
        table, make_dated_df(spark, (1, "a", 1), (2, "b", 2), (3, "c", 2)), ["id"]
    )
    original_files = table.read(["2025-03-01"]).inputFiles()
    append_new(table, make_dated_df(spark, (2, "ignored", 2), (4, "d", 3)), ["id"])
    upsert(table, make_dated_df(spark, (3, "new", 2)), ["id"])
    assert_rows(table.read().drop("day"), [(1, "a"), (2, "b"), (3, "new"), (4, "d")])
    assert_rows(table.read(["2025-03-03"]), [(4, "d", date(2025, 3, 3))])
    assert table.read(["2025-03-01"]).inputFiles() == original_files


def test_read_lines_preserves_line_numbers_across_input_splits(spark, tmp_path):
    input_lines = [
        f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 3_000)
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(input_lines), newline="")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("﻿only\n".encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    expected = [(1, line_no, line) for line_no, line in enumerate(input_lines, start=1)]
    with mock.patch.object(
        csv_files, "lookup_join", wraps=csv_files.lookup_join
    ) as join_spy:
        lines_df = csv_files.read_lines(session, str(tmp_path), "csv")
    assert_rows(lines_df, [*expected, (2, 1, "only")])
    lookup_plan = (
        join_spy.call_args.args[1]._jdf.queryExecution().executedPlan().toString()
    )
    assert "SinglePartition" not in lookup_plan


def test_csv_directory_ingestion_is_idempotent(spark, tmp_path):
    source = tmp_path / "exports"
    source.mkdir()
    (source / "a.csv").write_text(
        f'{HEADER}\n9:5:3,"web, fast",-80,n/a,500 Kbps,2\n\nshort,line\n'
    )
    (source / "b.csv").write_text("Timestamp,Latency\n1:1:1,5\n")
    for _ in range(2):
        ingest_exports(spark, str(source), f"{tmp_path}/out", "csv")
    parsed_row = (1, 2, "09:05:03", "web, fast", -80.0, None, 0.5, 2.0)
    assert_rows(
        read_table(spark, f"{tmp_path}/out/traffic").drop("status", "line"),
        [parsed_row],
    )
    rejected_rows = [(1, 4, "bad_line", "short,line"), (2, 2, "bad_header", "1:1:1,5")]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows(
        quarantine_df.select("file_id", "line_no", "status", "line"), rejected_rows
    )


def test_transforms_are_skipped_for_files_missing_their_input_columns(
    spark, tmp_path, caplog
):
    source = tmp_path / "exports"
    source.mkdir()
    (source / "a.csv").write_text('Application_Type\nweb\n""\ngaming\nweb\n')
    (source / "b.csv").write_text("Required_Bandwidth\n500 Kbps\n")
    prepare_optional_columns(spark, str(source), f"{tmp_path}/out", "csv")
    records = (
        read_table(spark, f"{tmp_path}/out/records")
        .orderBy("file_id", "line_no")
        .collect()
    )
    encoded = [
        ({f"Application_Type_{name}": 1}, None) for name in ("web", "", "gaming", "web")
    ]
    assert [(row.indicators, row.required_mbps) for row in records] == [
        *encoded,
        (None, 0.5),
    ]
    assert "Skipped the encoding in 1 " in caplog.text
    assert "Skipped the unit conversion in 1 " in caplog.text
