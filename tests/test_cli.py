"""Tests for the command-line interface."""

import pytest

from reviewlens import cli
from reviewlens.cli import JOBS
from tests.odd_rows import CSV_HEADER
from tests.support import JobOutput


@pytest.fixture(autouse=True)
def shared_session(spark):
    """Ensure the shared SparkSession is running so that the CLI reuses it."""


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_missing_input_prints_error_without_traceback(tmp_path, capsys):
    assert (
        cli.main(["run", "--input", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    assert "The input table 'reviews' is missing" in capsys.readouterr().err


def test_loads_csv_and_writes_job_output(spark, tmp_path, capsys):
    # The review data is synthetic.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "KETTLE.csv").write_text(
        f"{CSV_HEADER}\nAnn,5,<b>Boils FAST</b>,,,\n"
    )
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(["load", "--input", str(tmp_path / "in"), "--output", output_dir]) == 0
    )
    reviews_dir = JobOutput(spark, output_dir, "reviews").folder
    assert (
        cli.main(
            ["job", "clean_review_text", "--input", reviews_dir, "--output", output_dir]
        )
        == 0
    )
    assert "boils fast" in capsys.readouterr().out
    result_df = JobOutput(spark, output_dir, "results/clean_review_text").read("table")
    assert result_df.collect() == [(1, "boils fast")]
