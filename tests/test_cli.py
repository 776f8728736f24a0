"""The CLI exposes every job and its parameters."""

from pathlib import Path

import pytest

from clickrank import cli
from tests import brute_force
from tests.helpers import read_table_records


def test_options_are_parsed_using_parameter_types():
    command = (
        "build-heldout-samples --data-dir data --splits dev test --title-len 9 --force"
    )
    options = cli.build_parser().parse_args(command.split())
    assert (options.splits, options.title_len, options.force) == (
        ["dev", "test"],
        9,
        True,
    )
    assert (options.store_dir, options.hist_slots) == (None, 50)


def test_missing_input_dir_option_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["convert-dataset"])
    assert "--input-dir" in capsys.readouterr().err


def test_save_to_writes_job_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "titles.parquet")
    cli.main(["tokenize-titles", "--data-dir", awkward_dir, "--save-to", output_path])
    assert {
        row["line_no"]: row["words"] for row in read_table_records(tmp_path, "titles")
    } == {
        row["line_no"]: brute_force.words_of(row["title"])
        for row in read_table_records(awkward_dir, "news")
    }


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
