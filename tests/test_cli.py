"""Test the command-line interface."""

import pytest

from tastegrid.cli import find_jobs, main
from tests.helpers import read_input


def test_every_job_has_help(capsys):
    for args in [[], *([name] for name in find_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--learning-rate" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, awkward_data, tmp_path):
    table_args = ["--table", "served_lists", f"{awkward_data}/served_lists.parquet"]
    main(
        [
            "dedupe_recommendations",
            *table_args,
            "--k",
            "2",
            "--save",
            f"{tmp_path}/lists.parquet",
        ]
    )
    assert set(read_input(tmp_path, "lists")["rank"].to_pylist()) == {1, 2}

    training_args = ["--epochs", "2", "--batch-size", "5"]
    main(
        [
            "shuffle_batches",
            "--data",
            awkward_data,
            *training_args,
            "--save",
            f"{tmp_path}/batches.parquet",
        ]
    )
    batches = read_input(tmp_path, "batches").to_pydict()
    assert (max(batches["epoch"]), max(batches["slot_no"])) == (2, 4)


def test_invalid_input_exits_with_error_message(spark, awkward_data, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["recommend_one_user", "--data", awkward_data, "--user-id", "nobody"])
    assert exc_info.value.code == 1
    assert "'nobody'" in capsys.readouterr().err
