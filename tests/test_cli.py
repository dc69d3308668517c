"""Tests for the CLI and for resolving checkpoint and scratch directories."""

from types import SimpleNamespace

import pytest

from phaseband import cli, workspace
from phaseband.models.saving import load_model
from phaseband.sources.tables import read_table, get_table_path


def test_help_lists_commands():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in ("select-model", "detect-faults", "knn-join", "compact-table")
    )
    assert "read-stream" not in help_text


def test_commands_chain_through_input_and_output_paths(
    spark, awkward_folder, tmp_path, capsys
):
    store = f"{tmp_path}/store"
    cli.main(
        [
            "import-points",
            "--points",
            get_table_path(awkward_folder, "grid_points"),
            "--store",
            store,
        ],
        spark,
    )
    assert "point_time" in capsys.readouterr().out
    filter_args = ["--start", "2025-03-02T00:00", "--tag", "1"]
    cli.main(
        ["scan-store", "--store", store, *filter_args, "--result", f"{tmp_path}/found"],
        spark,
    )
    expected = read_table(spark, store).filter(
        "fault_type = '1' AND point_day >= '2025-03-02'"
    )
    assert read_table(spark, f"{tmp_path}/found").count() == expected.count() > 0


def test_training_commands_accept_json_settings(spark, small_folder, tmp_path):
    command = [
        "train-regressor",
        "--traffic",
        get_table_path(small_folder, "traffic"),
        "--kind",
        "gbt",
    ]
    cli.main(
        [*command, "--output", str(tmp_path), "--settings", '{"n_trees": 2}'], spark
    )
    assert len(load_model(spark, f"{tmp_path}/model").predictor.roots) == 2
    with pytest.raises(ValueError, match="no settings named"):
        cli.main(
            [*command, "--output", str(tmp_path), "--settings", '{"trees": 2}'], spark
        )


def test_reports_missing_path_arguments(capsys):
    with pytest.raises(SystemExit):
        cli.main(["predict-requests", "--requests", "somewhere"])
    assert "--models, --output" in capsys.readouterr().err


def test_scratch_folders_are_unique_and_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.scratch_folder(spark, "x").startswith(checkpoint_dir)
    assert workspace.scratch_folder(spark, "x") != workspace.scratch_folder(spark, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]", "local[2]"]
)
def test_checkpoint_dir_is_required_except_in_local_mode(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    if master == "local[2]":
        assert workspace.get_checkpoint_dir(session).startswith("file:")
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(session)
