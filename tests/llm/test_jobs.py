"""Test the corpus CLI jobs, chained through their input and output paths."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from phaseband import cli
from phaseband.llm import jobs
from tests.llm.support import generate_text
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_secret_scan import FAKE_ACCESS_KEY
from tests.support import append_parquet_file, to_sorted_tuples

TEXT_SCHEMA = "doc_id bigint, text string"


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_option, input_name, output_name, *extra_args):
        path_args = [
            input_option,
            f"{tmp_path}/{input_name}",
            "--output",
            f"{tmp_path}/{output_name}",
        ]
        cli.main([command, *path_args, *extra_args], spark, modules=[jobs])

    return run_command


def test_jobs_remove_repeats_then_pack_and_shard(run, tmp_path):
    rows = [(1, f"First{generate_text(0, 80)}."), (2, f"Second{generate_text(0, 80)}!")]
    append_parquet_file(tmp_path / "raw", rows, TEXT_SCHEMA)
    run("cut-repeats", "--documents", "raw", "cut")
    run("pack-for-training", "--documents", "cut", "packed", "--end-id", "7")
    run("write-shards", "--table", "packed/sequences", "shards", "--key", "sequence_id")

    [(ids,)] = to_sorted_tuples(pq.read_table(tmp_path / "shards", columns=["ids"]))
    first_ids, second_ids = (
        [*reference_token_ids(text), 7] for text in ("First.", "Second!")
    )
    assert memoryview(ids).cast("I").tolist() in (
        first_ids + second_ids,
        second_ids + first_ids,
    )


def test_findings_output_omits_secret_values(run, tmp_path):
    rows = [(1, f"key {FAKE_ACCESS_KEY}", "ann"), (2, None, None)]
    append_parquet_file(tmp_path / "raw", rows, f"{TEXT_SCHEMA}, team string")
    run("find-secrets", "--documents", "raw", "found", "--owner", "team")

    findings = pq.read_table(tmp_path / "found")
    assert to_sorted_tuples(findings.select(["doc_id", "start", "end", "verdict"])) == [
        (1, 4, 24, "live")
    ]
    assert FAKE_ACCESS_KEY not in str(findings.to_pylist())


def test_groups_embeddings_at_given_cosine_threshold(run, tmp_path):
    vectors = {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [12.0, 5.0], [0.0, -1.0]]}
    pq.write_table(pa.table(vectors), tmp_path / "vectors")
    run("group-embeddings", "--embeddings", "vectors", "groups", "--threshold", "0.8")

    groups = pq.read_table(tmp_path / "groups", columns=["vec_id", "component_id"])
    assert sorted(to_sorted_tuples(groups)) == [(1, 1), (2, 1), (3, 3)]


def test_updates_saved_index_with_new_and_replaced_documents(spark, tmp_path):
    append_parquet_file(
        tmp_path / "monday", [(1, "same"), (2, "same"), (3, "other")], TEXT_SCHEMA
    )
    append_parquet_file(
        tmp_path / "tuesday", [(2, "corrected"), (4, "other")], TEXT_SCHEMA
    )
    append_parquet_file(tmp_path / "withdrawn", [(2,)], "doc_id bigint")
    initial_path, updates_path, deletes_path, index_v1_path, index_v2_path = (
        str(tmp_path / name)
        for name in ("monday", "tuesday", "withdrawn", "first", "second")
    )
    before_df = jobs.update_index(spark, initial_path, index_v1_path)
    after_df = jobs.update_index(
        spark, updates_path, index_v2_path, index=index_v1_path, withdrawn=deletes_path
    )

    assert dict(after_df.select("doc_id", "keep_id").collect()) == {
        1: 1,
        2: 2,
        3: 4,
        4: 4,
    }
    assert dict(before_df.select("doc_id", "keep_id").collect()) == {1: 2, 2: 2, 3: 3}
